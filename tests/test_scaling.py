"""Test the query plan properties that let jobs scale to large, skewed tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tallydesk.analytics.queries import channel_mix
from tallydesk.audits.queries import column_profile
from tallydesk.models.additive import AdditiveModel, backfit
from tallydesk.operators.joins import semi_join
from tallydesk.operators.repair import repair_ids
from tallydesk.operators.replay import replay_changes, with_key_aggregates
from tallydesk.operators.versions import lifetimes_by_file, build_row_versions
from tallydesk.plans.incremental import StoredTable
from tallydesk.plans.report import report_of
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import INTERACTIONS
from tallydesk.sources.deliveries import open_source
from tallydesk.sources.files import Files
from tallydesk.sources.workspace import (
    materialize,
    get_shared_folder,
    short_lived_results,
)
from tests.folders import (
    make_change,
    make_interaction,
    write_csv_layout,
    write_parquet_layout,
)

ROW_COUNT = 120_000

# Row-level operators under test. Each takes a history DataFrame skewed on its ``key`` column.
OPERATORS = {
    "replay": lambda history: replay_changes(history.limit(0), history, "key"),
    "versions": lambda history: build_row_versions(history, "key", lifetimes_by_file),
    "key values": lambda history: with_key_aggregates(history, "key", size="count(*)"),
    "keep keys": lambda history: semi_join(history, history, ["key"]),
    "repair": lambda history: repair_ids(history, history, "key"),
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def miniature(spark):
    """Return a session with auto-broadcast disabled and 64 KB AQE partition size thresholds."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }.items():
        session.conf.set(name, value)
    return session


def assert_balanced(df):
    """Assert that every partition holds less than 10% of ``ROW_COUNT``."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    assert len(partition_ids) >= ROW_COUNT * 2 / 3
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist()) < ROW_COUNT / 10
    )


def make_skewed_history(spark, hot_key, value_expr):
    return spark.range(0, ROW_COUNT, numPartitions=16).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, string(id DIV 3)) AS key",
        f"{value_expr} AS value",
        "IF(id % 3 = 1, 'update', 'add') AS action",
        "'table_202502.csv' AS file_name",
    )


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
@pytest.mark.parametrize("operator", OPERATORS)
def test_hot_key_is_distributed_across_partitions(miniature, operator, hot_key):
    assert_balanced(
        OPERATORS[operator](make_skewed_history(miniature, hot_key, "md5(string(id))"))
    )


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_replay_distributes_duplicate_rows_without_aqe(spark, hot_key, large_plans):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    assert_balanced(
        OPERATORS["replay"](make_skewed_history(session, hot_key, "'same'"))
    )


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_scoring_distributes_seen_and_unseen_hot_keys(
    spark, tmp_path, hot_key, large_plans
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    model = AdditiveModel(session, str(tmp_path))
    model.save(
        backfit(
            make_skewed_history(session, "'hot'", "id % 7"), "value", ["key"], passes=1
        )
    )
    assert_balanced(model.score(make_skewed_history(session, hot_key, "0")))


def test_csv_is_materialized_as_parquet_with_same_rows_for_repeated_scans(
    spark, tmp_path, plan_of
):
    change_log = [
        make_change("update", "202502", "1"),
        make_change("purge", "202503", "2"),
    ]
    write_csv_layout(
        tmp_path, interactions=[make_interaction("1")], interactions_delta=change_log
    )
    csv_source = open_source(spark, str(tmp_path))
    materialized_source = csv_source.for_several_scans()
    for method in ("snapshot", "change_log"):
        df = getattr(materialized_source, method)(INTERACTIONS)
        assert "Scan text" not in plan_of(df) and "Scan parquet" in plan_of(df)
        assert Counter(df.collect()) == Counter(
            getattr(csv_source, method)(INTERACTIONS).collect()
        )


def test_millions_of_duplicates_are_distributed_across_partitions(spark, tmp_path):
    session = spark.newSession()
    num_duplicates = 2_000_000
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.minPartitionNum", "32")
    data_dir = write_parquet_layout(tmp_path)
    change_log_path = tmp_path / "interactions_delta.parquet"
    session.range(0, num_duplicates, numPartitions=32).selectExpr(
        "'hot' AS interaction_id",
        "'add' AS action",
        "'interactions_202502.csv' AS file_name",
    ).write.parquet(str(change_log_path), mode="overwrite")
    current_df = open_star_schema(session, data_dir).current(INTERACTIONS)
    partition_counts = (
        current_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == num_duplicates
    assert max(count for _, count in partition_counts) <= num_duplicates / 4


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    """Return a million-row stored table and a batch of ten deletes already merged into it."""
    table = StoredTable(spark, str(tmp_path_factory.mktemp("store")), INTERACTIONS)
    table.stage(spark.range(1_000_000).selectExpr("string(id) AS interaction_id"))
    batch_df = spark.range(0, 1_000_000, 100_000).selectExpr(
        "string(id) AS interaction_id", "'delete' AS action", "'a.csv' AS file_name"
    )
    table.stage(batch_df)
    return table, batch_df


def collect_plan_metrics(df, metric_name):
    """Execute ``df`` and sum the given metric by operator type in its final physical plan."""
    execution = df._jdf.queryExecution()
    totals = Counter()
    execution.toRdd().count()
    stack = [execution.executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        children = node.children()
        stack += [children.apply(index) for index in range(children.size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else []
        if node.metrics().contains(metric_name):
            totals[node.nodeName().strip()] += node.metrics().apply(metric_name).value()
    return totals


def test_small_batch_lookup_avoids_full_table_scan(large_store):
    table, batch_df = large_store
    matched_df = table.store.layers("rows").matching(batch_df)
    assert matched_df.count() == 20
    assert (
        0 < collect_plan_metrics(matched_df, "numOutputRows")["Scan parquet"] < 100_000
    )


def test_stored_table_read_does_not_shuffle_base_layer(large_store):
    current_df = large_store[0].current()
    assert current_df.count() == 1_000_000 - 10
    assert collect_plan_metrics(current_df, "shuffleRecordsWritten")["Exchange"] <= 20


def test_replay_scans_snapshot_once_and_shuffles_only_change_log(spark, tmp_path):
    snapshot = [make_interaction(str(n)) for n in range(5_000)]
    change_log = [make_change("update", code, "1") for code in ("202502", "202503")]
    data_dir = write_parquet_layout(
        tmp_path, interactions=snapshot, interactions_delta=change_log
    )
    star = open_star_schema(spark, data_dir)
    assert (
        collect_plan_metrics(star.final(INTERACTIONS), "numOutputRows")["Scan parquet"]
        < 5_100
    )
    assert (
        collect_plan_metrics(star.final(INTERACTIONS), "shuffleRecordsWritten")[
            "Exchange"
        ]
        <= 3
    )


def test_more_change_files_add_no_scans_or_shuffles(
    spark, tmp_path, plan_of, large_plans
):
    def get_scans_and_exchanges(num_files):
        change_log = [
            make_change("update", f"2025{month:02d}", "1")
            for month in range(1, num_files + 1)
        ]
        data_dir = tmp_path / str(num_files)
        write_csv_layout(
            data_dir,
            interactions=[make_interaction("1")],
            interactions_delta=change_log,
        )
        plan = plan_of(open_star_schema(spark, str(data_dir)).current(INTERACTIONS))
        return re.findall(r"^\(\d+\) (Scan text|\w*Exchange)", plan, re.MULTILINE)

    assert get_scans_and_exchanges(12) == get_scans_and_exchanges(2) != []


def test_analytics_query_prunes_unused_columns(spark, sample_dir, plan_of, large_plans):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(channel_mix(spark, sample_dir))
    )
    assert set(re.findall(r"(\w+):string", ",".join(schemas))) == {
        "interaction_id",
        "channel",
        "contact_center_id",
        "interaction_end",
        "action",
        "file_name",
        "_last",
    }


def test_column_profile_reads_one_column_per_scan(spark, tmp_path, plan_of):
    change_log = [make_change("add", "202502", "2")]
    data_dir = write_parquet_layout(
        tmp_path, interactions=[make_interaction("1")], interactions_delta=change_log
    )
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(column_profile(spark, data_dir))
    )
    scanned_columns = [
        set(re.findall(r"(\w+):string", schema)) - {"file_name"} for schema in schemas
    ]
    assert scanned_columns == [
        {name} for name in INTERACTIONS.columns for _ in ("snapshot", "log")
    ]


def test_column_profile_counts_exactly_without_shuffling_every_value(spark, tmp_path):
    ratings = ["0", "-0.0", "14", "14.0", " ", "NA"]
    snapshot = [
        make_interaction(str(n), satisfaction_rating=ratings[n % 6])
        for n in range(30_000)
    ]
    profile_df = column_profile(
        spark, write_parquet_layout(tmp_path, interactions=snapshot)
    )
    assert collect_plan_metrics(profile_df, "shuffleRecordsWritten")["Exchange"] < 3_000
    stats_by_column = {row.column_name: row[2:] for row in profile_df.collect()}
    assert stats_by_column["interaction_id"] == (30_000, 0, 0, 30_000)
    assert stats_by_column["satisfaction_rating"] == (30_000, 5_000, 5_000, 2)


def test_report_plan_uses_only_joins_and_aggregates(
    miniature, sample_dir, plan_of, large_plans
):
    plan = plan_of(report_of(open_star_schema(miniature, sample_dir)))
    assert not re.findall("Broadcast|Cartesian|Window|Python|SinglePartition", plan)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_short_lived_results_cleans_up_only_its_own_files(spark, tmp_path):
    before_df = materialize(spark.range(3))
    with short_lived_results():
        scoped_df = materialize(before_df)
    after_df = materialize(before_df)
    files = Files(spark, get_shared_folder(spark))
    file_exists = [
        files.exists(df.inputFiles()[0]) for df in (before_df, scoped_df, after_df)
    ]
    assert file_exists == [True, False, True]

    Files(spark, str(tmp_path)).remove_transient_folder(str(tmp_path))
    assert tmp_path.exists()
