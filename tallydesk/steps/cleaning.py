"""Cleaning steps that fill blanks, repair orphaned foreign keys and convert timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.audits.deliveries import union_dimension_keys
from tallydesk.functions.cells import parse_column
from tallydesk.functions.times import local_text
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import INTERACTIONS, TIME


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank strings in the current interactions with ``Unknown``."""
    star = open_star_schema(spark, data_dir)
    return star.fill(INTERACTIONS, star.current(INTERACTIONS))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct agent, center and category keys that interactions can reference."""
    return (
        union_dimension_keys(open_star_schema(spark, data_dir).current)
        .filter("id IS NOT NULL")
        .distinct()
    )


def repair_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace orphaned foreign keys in the current interactions with ``Unknown``."""
    star = open_star_schema(spark, data_dir)
    return star.repair(star.current(INTERACTIONS))


def final_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final interactions, with blanks filled and keys repaired, without publishing."""
    return open_star_schema(spark, data_dir).final(INTERACTIONS)


def parse_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed end timestamp of each interaction change."""
    change_log = open_star_schema(spark, data_dir).deliveries.change_log(INTERACTIONS)
    end_times = change_log.selectExpr("file_name", "interaction_end AS delivered")
    return end_times.withColumn("instant", parse_column("delivered", TIME))


def to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current interaction's end timestamp and the local time it is published as."""
    current_df = open_star_schema(spark, data_dir).current(INTERACTIONS)
    end_times = current_df.select("interaction_id", "interaction_end")
    return end_times.withColumn("local_end", local_text("interaction_end"))


def localize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all timestamp columns of the current interactions as local time strings."""
    current_df = open_star_schema(spark, data_dir).current(INTERACTIONS)
    timestamp_columns = set(current_df.columns) & set(INTERACTIONS.columns_of(TIME))
    return current_df.withColumns(
        {name: local_text(name) for name in timestamp_columns}
    )
