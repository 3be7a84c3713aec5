"""Queries that run each operator on a full table in a data directory with production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.llm import (
    decontamination,
    embeddings,
    mixing,
    passages,
    privacy,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
)
from tallydesk.llm.columns import WORD_PATTERN, text_or_empty
from tallydesk.llm.identifiers import BASE_DETECTORS
from tallydesk.sources.files import join, literal_path

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
WINDOW_WORDS = 35
MIN_COSINE = 0.98

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data directory."""
    return spark.read.parquet(literal_path(join(sf_dir, f"{name}.parquet")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, allowing up to 10% edit distance."""
    return decontamination.find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def plan_training_mix(documents: DataFrame) -> tuple[mixing.CorpusStats, DataFrame]:
    """Return corpus stats and a plan for `MIX_SIZE_RATIO` times the corpus, using `SOURCE_WEIGHTS`."""
    stats = mixing.compute_corpus_stats(documents)
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    weights = stats.sources.select("source", weight.alias("weight"))
    return stats, mixing.plan_mix(
        stats, weights, MIX_SIZE_RATIO * stats.words, MAX_EPOCHS
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's selected word count and source target under `plan_training_mix`."""
    return mixing.compute_repetitions(
        *plan_training_mix(read_table(spark, sf_dir, "documents"))
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining words."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), WINDOW_WORDS
    )
    remaining_text = F.array_join(
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0), " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID among its near duplicates."""
    documents = read_table(spark, sf_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        documents, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its cluster's minimum ID."""
    return embeddings.cluster_near_duplicates(
        read_table(spark, sf_dir, "embeddings"), MIN_COSINE
    )


def train_toxicity_model(documents: DataFrame, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the directory's labels, excluding the 20% held out for testing."""
    labels = read_table(documents.sparkSession, sf_dir, "labels")
    return toxicity.train(documents, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's holdout flag, score and prediction, using `train_toxicity_model`."""
    documents = read_table(spark, sf_dir, "documents")
    scores = toxicity.score_documents(
        documents, train_toxicity_model(documents, sf_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, directly or through an alias."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("host", "path", "verdict")
    )
    return url_filter.classify_pages(read_table(spark, sf_dir, "pages"), rules_df)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the credentials found in each document, formatted by `build_span_report`."""
    detections = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))
    return build_span_report(detections, [rule.kind for rule in secret_scan.BASE_RULES])


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII and the terms that disclose it, formatted by `build_span_report`."""
    detections = privacy.sanitise(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return build_span_report(detections, [detector.kind for detector in BASE_DETECTORS])


def build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return span counts per base kind, a hash of those spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
