"""Queries that run each operator with its production settings on a full table of the corpus in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length, lit, sha2, size

from caremill.llm import bpe, corpus
from caremill.llm.corpus import table
from caremill.llm.curve_index import CurveIndex
from caremill.llm.html_text import BlockClassifier
from caremill.llm.jaccard_join import JaccardJoin
from caremill.llm.labelled_pages import generate_labelled_pages
from caremill.llm.labels import is_held_out
from caremill.llm.token_files import TokenFiles, crc32_of_ids
from caremill.llm.vector_dedup import NNDescentConfig, near_duplicates
from caremill.storage.folders import get_checkpoint_folder


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality as training data. The labels of ``held_out`` documents are not used."""
    scored = corpus.fit_quality_model(spark, data_dir).score(
        table(spark, data_dir, "documents")
    )
    return _select_predictions(scored, "content_score", "metadata_score").withColumn(
        "kept", col("predicted") == 1
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, linking pairs with cosine similarity of at least 0.93."""
    duplicates = near_duplicates(
        table(spark, data_dir, "embeddings"),
        NNDescentConfig(threshold=0.93),
        within="label",
    )
    return duplicates.vectors.withColumn("audited_recall", lit(duplicates.recall))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate toxic passages. The labels of ``held_out`` documents are not used."""
    return _select_predictions(
        corpus.fit_toxicity_model(spark, data_dir).score(
            table(spark, data_dir, "documents")
        ),
        "passages",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = BlockClassifier.fit(generate_labelled_pages(spark)).extract(
        table(spark, data_dir, "pages")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and read back each document's start offset, token count and checksum."""
    folder = get_checkpoint_folder(spark).session_child()
    tokenizer_path = corpus.get_tokenizer_path(corpus.WORD_TOKENIZER)
    files = TokenFiles.write(
        table(spark, data_dir, "documents"),
        folder.uri,
        tokenizer_path,
        end_id=2,
        by_word=True,
    )
    return files.read().select(
        "doc_id", "start", "n_tokens", crc32_of_ids("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return corpus.build_source_mix(table(spark, data_dir, "documents")).report()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = table(spark, data_dir, "embeddings")
    result = CurveIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )
    return result.neighbours.withColumns(
        {"radius": lit(result.radius), "audited_recall": lit(result.recall)}
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    tokenizer_path = corpus.get_tokenizer_path(corpus.BYTE_TOKENIZER)
    return bpe.encode(
        table(spark, data_dir, "documents"), tokenizer_path, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return JaccardJoin.of(
        table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).components()


def _select_predictions(scored: DataFrame, *extra_cols: str) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
