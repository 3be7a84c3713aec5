"""Steps that select, validate and apply changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.audits.deliveries import union_changes
from tallydesk.functions.changes import month_code, normalized_action
from tallydesk.functions.expressions import aliased_exprs
from tallydesk.operators.joins import union_all
from tallydesk.operators.replay import replay_changes
from tallydesk.plans.queries import FIRST_QUARTER
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import AGENTS, CHANGE_COLUMNS, INTERACTIONS, TABLES
from tallydesk.sources.deliveries import open_source
from tallydesk.sources.formats import read_parquet_or_empty
from tallydesk.sources.workspace import new_scratch_path


def batch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change files and rows per table and month code."""
    file_counts = (
        union_changes(open_source(spark, data_dir))
        .groupBy("table_name", "file_name")
        .count()
    )
    by_month = file_counts.withColumn("month_code", month_code()).groupBy(
        "table_name", "month_code"
    )
    return by_month.agg(*aliased_exprs(files="count(*)", row_count="sum(count)"))


def filter_months(
    spark: SparkSession, data_dir: str, months: str = FIRST_QUARTER
) -> DataFrame:
    """Return the valid interaction changes for the given months."""
    return open_star_schema(spark, data_dir, months).changes(INTERACTIONS)


def normalize_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw action value in the change logs with its normalized form and row count."""
    action_counts = (
        union_changes(open_source(spark, data_dir)).groupBy("action").count()
    )
    return action_counts.withColumn("normalized", normalized_action()).selectExpr(
        "action AS delivered", "normalized", "count AS row_count"
    )


def split_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid interaction changes partitioned by action, and read them back."""
    changes = open_star_schema(spark, data_dir).changes(INTERACTIONS)
    out_dir = new_scratch_path(spark, "by-action")
    changes.write.partitionBy("action").parquet(out_dir)
    return read_parquet_or_empty(spark, out_dir, dict(changes.dtypes))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the agents snapshot with its valid changes by column name."""
    return open_star_schema(spark, data_dir).history(AGENTS)


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the deletes to the interactions snapshot."""
    return _apply_single_action(spark, data_dir, "delete")


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the updates into the interactions snapshot; unmatched keys are inserted."""
    return _apply_single_action(spark, data_dir, "update")


def apply_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the adds into the interactions snapshot; existing keys are overwritten."""
    return _apply_single_action(spark, data_dir, "add")


def apply_batch(spark: SparkSession, data_dir: str, month: str = "202502") -> DataFrame:
    """Apply one month's changes to the interactions: deletes, then updates, then adds."""
    return open_star_schema(spark, data_dir, month).current(INTERACTIONS)


def replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's current rows by source file, which is null for snapshot rows."""
    star = open_star_schema(spark, data_dir)
    row_sources = union_all(
        star.surviving(table).select(
            *aliased_exprs(table_name=f"'{table.name}'", source_file="file_name")
        )
        for table in TABLES
    )
    return row_sources.groupBy("table_name", "source_file").agg(
        *aliased_exprs(row_count="count(*)")
    )


def _apply_single_action(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    star = open_star_schema(spark, data_dir)
    changes = star.changes(INTERACTIONS).filter(f"action = '{action}'")
    merged_df = replay_changes(star.snapshot(INTERACTIONS), changes, INTERACTIONS.key)
    return merged_df.drop(*CHANGE_COLUMNS)
