"""Build a training mix from raw documents in five stages, each materialized to Parquet.

Each stage takes the Spark session, the previous stage's output, and the data directory, which
contains ``labels`` and ``benchmark``. All stages except the last preserve their input columns,
including any extra ones. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm import decontamination, mixing, privacy, queries, simhash, toxicity
from tallydesk.session import build_session
from tallydesk.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null texts, empty texts and duplicates are kept."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitize texts containing PII and recompute their ``n_chars``. No rows are dropped."""
    sanitized_df = privacy.sanitise(docs)
    spans_col = sanitized_df.columns[-1]
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        sanitized_df = sanitized_df.withColumn("n_chars", n_chars)
    return sanitized_df.drop(spans_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; ``epoch`` numbers the copies.

    Null is treated as a separate source. Sources with no words are excluded.
    """
    return mixing.build_mix(docs, *queries.plan_training_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", remove_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training mix of a data folder as a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to write the mix; it must not exist yet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
