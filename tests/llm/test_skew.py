"""Test per-task load under data skew, such as a third of rows being exact or near duplicates."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydesk.llm import chat, embeddings, mixing, passages, simhash
from tests.llm.corpus import make_dataframe


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with many shuffle partitions, and with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_mixing_spreads_hot_source_across_partitions(wide, large_plans):
    corpus = wide.range(0, 9_000, numPartitions=24).selectExpr(
        "id AS doc_id",
        "'a b c' AS text",
        "IF(id % 3 = 0, 'hot', string(id % 200)) AS source",
    )
    stats = mixing.compute_corpus_stats(corpus)
    weights = stats.sources.selectExpr("source", "source_size AS weight")
    plan = mixing.plan_mix(stats, weights, 1.5 * stats.words, max_epochs=2)
    assert max_partition_share(mixing.build_mix(corpus, stats, plan)) < 0.15


def test_dense_fingerprint_cluster_avoids_quadratic_edge_count(spark):
    cluster_size = 1 << 11
    fingerprints = spark.range(cluster_size).selectExpr("id AS fingerprint")
    close_pair_count = cluster_size * (11 + 55 + 165 + 330) // 2
    assert (
        cluster_size - 1
        <= simhash.build_fingerprint_edges(fingerprints).count()
        < close_pair_count / 20
    )


def test_hot_key_with_unrelated_fingerprints_is_split_without_tiling(spark):
    keyed_fingerprints = spark.range(20_000).selectExpr(
        "0L AS key", "xxhash64(id) AS fingerprint"
    )
    bucket_sizes = (
        simhash._split_large_buckets(keyed_fingerprints, 4, block_size=100)
        .groupBy("bucket")
        .count()
    )
    total_rows, max_bucket_size = bucket_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 5 * 20_000
    assert max_bucket_size < 30


def test_passage_dedup_spreads_duplicate_rows_across_partitions(wide, large_plans):
    corpus = wide.range(0, 9_000, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "IF(id % 3 = 0, 'a b c', 'a b ' || id) AS text",
    )
    assert (
        max_partition_share(
            passages.remove_repeated_passages(corpus, 3, shard_bytes=4_000)
        )
        < 0.15
    )


def test_dense_vector_cluster_is_split_into_bounded_tiles(spark):
    points = 1 + 1e-3 * np.random.default_rng(0).normal(size=(1_500, 8))
    rows = [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]
    vectors = make_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    config = embeddings.PartitionConfig(max_pivots=0, block_size=100)
    tiles = embeddings._assign_tiles(
        embeddings._deduplicate_vectors(vectors), 0.98, config
    )
    assert (
        tiles.groupBy("cell", "low", "high").count().agg(F.max("count")).first()[0]
        < 300
    )


def test_long_conversation_is_formatted_in_bounded_chunks(wide):
    turns = wide.range(30_000).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role", "'a' AS text"
    )
    lengths = chat.format_conversations(turns).select(F.length("formatted")).collect()
    assert lengths == [(1_000 * len("<|im_start|>user\na<|im_end|>\n"),)] * 30
