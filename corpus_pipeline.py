"""Build a tokenised training mix: quality and toxicity filtering, near-duplicate removal, source mixing and BPE.

Each stage takes ``(spark, docs, sf_dir)``. The two classifiers are trained on the ``documents`` and ``labels`` tables
in ``sf_dir`` and applied to ``docs``. All stages except the last preserve their input columns. Edge-case rows are
handled as documented by each operator, and an empty input produces an empty output.

``python corpus_pipeline.py CORPUS OUTPUT`` persists every stage's output and resumes after an interruption.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from caremill.llm import bpe, corpus
from caremill.llm.jaccard_join import deduplicate_documents
from caremill.llm.runtime import save
from caremill.session import build_session
from caremill.storage.folders import HadoopPath


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the co-trained classifier predicts to be high quality."""
    return corpus.fit_quality_model(spark, sf_dir).keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely clean than toxic."""
    return corpus.fit_toxicity_model(spark, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component of near duplicates (five-word shingle Jaccard >= 0.8)."""
    return deduplicate_documents(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero to three times and keeps its id."""
    return corpus.build_source_mix(docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row into ``ids`` and flag whether they decode back to the original text."""
    encoded_df = bpe.encode(
        docs, corpus.get_tokenizer_path(corpus.BYTE_TOKENIZER), with_decoded=True
    )
    round_trips = (col("decoded") == coalesce("text", lit(""))).alias("decodes_to_text")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        round_trips,
    )


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the shared checkpoint directory and read back."""
    docs = corpus.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Like :func:`run`, but persist each result in a subdirectory of ``output`` and return them by stage name.

    Each result is written to a staging directory and then renamed, so a restarted build skips completed stages and
    never reads partial output. Use a new ``output`` whenever the corpus changes.
    """
    root = HadoopPath(spark, output)
    docs = corpus.table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        result_path = root / name
        if not result_path.exists():
            with (root / "_incoming").temporary_child() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet((staging_dir / name).uri)
                (staging_dir / name).rename_to(result_path)
        docs = results[name] = spark.read.parquet(result_path.uri)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that receives one table per stage")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, df in build(spark, args.corpus, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
