"""Steps that build the report from the final tables and answer business questions from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators.joins import union_all
from tallydesk.plans.answers import average_call_by_center, sum_measures_by, get_top_row
from tallydesk.plans.report import (
    LABEL_COLUMNS,
    sort_report,
    report_of,
    with_final_label,
)
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import (
    AGENTS,
    CATEGORIES,
    CENTERS,
    INTERACTIONS,
    REPORT_KEYS,
    Table,
)


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month of each current interaction."""
    interactions = open_star_schema(spark, data_dir).measured_interactions()
    return interactions.select("interaction_id", "interaction_end", "month")


def flag_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each current interaction with 1 if it counts as a call, or 0 otherwise."""
    interactions = open_star_schema(spark, data_dir).measured_interactions()
    return interactions.selectExpr(
        "interaction_id", "channel", "int(is_call) AS is_call"
    )


def project_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and report label of each row in the final dimension tables."""
    star = open_star_schema(spark, data_dir)
    label_dfs = (
        star.final(table).selectExpr(f"'{table.name}'", table.key, label)
        for table, label in {AGENTS: "full_name", **LABEL_COLUMNS}.items()
    )
    return union_all(df.toDF("table_name", "id", "label") for df in label_dfs)


def join_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each interaction to the center names it is reported under."""
    return _label_interactions(spark, data_dir, CENTERS)


def join_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each interaction to the departments it is reported under."""
    return _label_interactions(spark, data_dir, CATEGORIES)


def group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report directly from the source data, without publishing anything."""
    return report_of(open_star_schema(spark, data_dir))


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report in its published sort order."""
    return sort_report(group_metrics(spark, data_dir))


def regroup_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly interaction and call totals used to find the busiest month."""
    return sum_measures_by(
        group_metrics(spark, data_dir), "month", "total_interactions", "total_calls"
    )


def avg_call_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average call duration per center, used to find the highest average."""
    return average_call_by_center(group_metrics(spark, data_dir))


def top_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report row with the most interactions."""
    return get_top_row(
        group_metrics(spark, data_dir), "total_interactions", *REPORT_KEYS
    )


def _label_interactions(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    star = open_star_schema(spark, data_dir)
    keys_df = star.current(INTERACTIONS).select(INTERACTIONS.key, table.key)
    return with_final_label(star.fill(INTERACTIONS, keys_df), star.final(table), table)
