"""Corpus and tokenizer paths, and configuration shared by the queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from caremill.llm.labels import is_held_out
from caremill.llm.mixing import SourceMix, assign_cyclic_weights
from caremill.llm.quality import QualityModel
from caremill.llm.toxicity import ToxicityModel

SOURCE_WEIGHTS = (5, 2, 1)
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return QualityModel.fit(
        table(spark, data_dir, "documents"), _load_training_labels(spark, data_dir)
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return ToxicityModel.fit(
        table(spark, data_dir, "documents"), _load_training_labels(spark, data_dir)
    )


def build_source_mix(docs: DataFrame) -> SourceMix:
    """Plan a source mix with a budget equal to the word count of ``docs`` and at most three copies per document."""
    return SourceMix.plan(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.0, max_copies=3
    )


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").filter(~is_held_out())
