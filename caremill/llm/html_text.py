"""Extract the main text of web pages using shallow text features (Kohlschütter, Fankhauser and Nejdl, WSDM 2010).

A page is flattened into blocks. A decision tree then classifies each block from its word count and link density, those
of the previous and next blocks, and any markup hints about its region. The tree is compiled into a SQL expression over
the page's array of blocks, so extraction needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from caremill.llm.html_blocks import extract_text_blocks
from caremill.llm.runtime import given, apply_arrow_udf, save
from caremill.storage.folders import get_checkpoint_folder

FEATURES = (
    "furniture",
    "in_article",
    "beside_article",
    "link_density",
    "words",
    "heading",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
)

_BLOCKS_SCHEMA = "array<struct<text: string, words: int, link_density: double, heading: int, furniture: int, article: int>>"
_MARKUP_FIELDS = dict.fromkeys(["heading", "furniture", "article"], pa.int32())
_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.int32(),
        "link_density": pa.float64(),
        **_MARKUP_FIELDS,
    }
)


@dataclass(frozen=True)
class TreeSplit:
    """An internal decision tree node. Leaves are booleans that indicate whether to keep the block."""

    feature: str
    threshold: float
    at_most: TreeSplit | bool
    above: TreeSplit | bool


@dataclass(frozen=True)
class BlockClassifier:
    tree: TreeSplit | bool

    @classmethod
    def fit(
        cls, labelled_pages: DataFrame, max_depth: int = 7, min_leaf_blocks: int = 6
    ) -> BlockClassifier:
        """Train on pages (``html``) and the texts of their ``main_blocks``. With no blocks, the model keeps all text."""
        blocks = labelled_pages.select(
            "main_blocks", inline(extract_block_features(col("html")))
        )
        label = (
            coalesce(array_contains("main_blocks", col("text")), lit(False))
            .cast("double")
            .alias("label")
        )
        examples = save(blocks.select(label, *FEATURES).hint("rebalance"))
        if examples.isEmpty():
            return cls(True)
        estimator = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=min_leaf_blocks, maxBins=64, seed=0
        )
        model = estimator.fit(
            VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
                examples
            )
        )
        model_dir = (
            get_checkpoint_folder(labelled_pages.sparkSession).session_child() / "tree"
        )
        model.save(model_dir.uri)
        nodes = labelled_pages.sparkSession.read.parquet(
            f"{model_dir.uri}/data"
        ).collect()
        return cls(_build_subtree({node.id: node for node in nodes}))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace ``text`` with the main-content blocks of the full ``html``, space-joined in page order.

        The text is empty for null pages and pages with no main content. Malformed HTML is parsed on a best-effort basis.
        """
        content_blocks = F.filter(
            extract_block_features(col("html")),
            lambda block: _evaluate_tree(self.tree, block),
        )
        return pages.withColumn("text", concat_ws(" ", content_blocks["text"]))


def extract_block_features(html: Column) -> Column:
    """Return a page's blocks, each with its ``text`` and all :data:`FEATURES`. Missing neighbours default to zero."""

    def build_page_features(blocks: Column) -> Column:
        max_article_level = array_max(
            transform(blocks, lambda block: block["article"] * (1 - block["furniture"]))
        )
        return given(
            max_article_level,
            lambda level: transform(
                blocks, lambda _, i: _build_feature_struct(blocks, i, level)
            ),
        )

    return given(
        apply_arrow_udf(_parse_blocks, _BLOCKS_SCHEMA, html), build_page_features
    )


def _build_feature_struct(
    blocks: Column, index: Column, max_article_level: Column
) -> Column:
    block_features = [
        blocks[index][name].alias(name)
        for name in ("text", "furniture", "link_density", "words", "heading")
    ]
    neighbour_features = [
        coalesce(get(blocks, index + offset)[name], lit(0)).alias(f"{side}_{name}")
        for side, offset in (("previous", -1), ("next", 1))
        for name in ("link_density", "words")
    ]
    in_article = (
        ((blocks[index]["article"] >= max_article_level) & (max_article_level > 0))
        .cast("int")
        .alias("in_article")
    )
    outside_article = (
        (blocks[index]["article"] < max_article_level)
        .cast("int")
        .alias("beside_article")
    )
    return struct(*block_features, *neighbour_features, in_article, outside_article)


def _parse_blocks(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_text_blocks(html) for html in pages.to_pylist()], pa.list_(_BLOCK_TYPE)
    )


def _build_subtree(nodes: dict, node_id: int = 0) -> TreeSplit | bool:
    node = nodes[node_id]
    if node.leftChild < 0:
        return node.prediction == 1
    feature, (threshold,) = (
        FEATURES[node.split.featureIndex],
        node.split.leftCategoriesOrThreshold,
    )
    return TreeSplit(
        feature,
        threshold,
        _build_subtree(nodes, node.leftChild),
        _build_subtree(nodes, node.rightChild),
    )


def _evaluate_tree(tree: TreeSplit | bool, block: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    at_most_threshold = block[tree.feature] <= tree.threshold
    return when(at_most_threshold, _evaluate_tree(tree.at_most, block)).otherwise(
        _evaluate_tree(tree.above, block)
    )
