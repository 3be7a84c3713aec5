"""Stage two: aggregate interactions, calls and call minutes by month, center and department.

Interactions are pre-aggregated by month and dimension ids before any join, so the fact table is
reduced during the scan and only the totals are joined to the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.functions.measures import with_month_and_call_flag
from tallydesk.functions.times import LOCAL_ZONE
from tallydesk.operators.joins import join_dimension, union_all
from tallydesk.operators.repair import repair_ids
from tallydesk.plans.final_tables import read_final_table
from tallydesk.plans.star import StarSchema
from tallydesk.schema import (
    CATEGORIES,
    CENTERS,
    INTERACTIONS,
    REPORT_COLUMNS,
    REPORT_KEYS,
    Table,
)
from tallydesk.session import parallel_map
from tallydesk.sources.files import join
from tallydesk.sources.formats import check_format, read_table, write_table

# Tolerance, in minutes, for floating-point differences caused by summation order.
DURATION_TOLERANCE = 0.001

LABEL_COLUMNS = {CENTERS: "contact_center_name", CATEGORIES: "department"}
TOTAL_KEYS = ("month", CENTERS.key, CATEGORIES.key)
SUMMED_MEASURES = {
    "total_interactions": "sum(total_interactions)",
    "total_calls": "sum(total_calls)",
    "total_call_duration": "coalesce(sum(total_call_duration), 0D)",
}

# Interaction columns required to build the report.
REPORTED_COLUMNS = (
    INTERACTIONS.key,
    CENTERS.key,
    CATEGORIES.key,
    "channel",
    "interaction_end",
    "call_duration_minutes",
)
_REQUIRED_COLUMNS = {
    INTERACTIONS: REPORTED_COLUMNS,
    **{table: (table.key, label) for table, label in LABEL_COLUMNS.items()},
}


def build_report(
    spark: SparkSession,
    final_dir: str,
    report_dir: str,
    file_format: str = "csv",
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Build the report from the final tables published in ``final_dir``; return it as written."""

    def read_input(table: Table) -> DataFrame:
        return read_final_table(
            spark, final_dir, table, file_format, _REQUIRED_COLUMNS[table]
        )

    interactions, centers, categories = parallel_map(
        spark, read_input, _REQUIRED_COLUMNS
    )
    report = summarize(aggregate_totals_by_id(interactions, zone), centers, categories)
    return write_report(report, report_dir, file_format)


def report_path(report_dir: str, file_format: str = "csv") -> str:
    """Return the output path of the report."""
    return join(report_dir, f"support_report.{check_format(file_format)}")


def write_report(
    report: DataFrame, report_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Publish ``report`` in order, replacing earlier output, and return it as read back."""
    path = report_path(report_dir, file_format)
    write_table(sort_report(report), path)
    return read_report(report.sparkSession, path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a published report, inferring the format from the file extension."""
    return read_table(spark, path, REPORT_COLUMNS, required=REPORT_COLUMNS)


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by month, center name and department, ascending with nulls last."""
    return report.orderBy(*map(F.asc_nulls_last, REPORT_KEYS))


def aggregate_totals_by_id(
    interactions: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate the report measures by month, center id and category id.

    The interaction count excludes rows with a null id; minutes are summed over all channels.
    """
    measures = aliased_exprs(
        total_interactions=f"count({INTERACTIONS.key})",
        total_calls="count_if(is_call)",
        total_call_duration="sum(call_duration_minutes)",
    )
    return (
        with_month_and_call_flag(interactions, zone).groupBy(*TOTAL_KEYS).agg(*measures)
    )


def with_label(df: DataFrame, dimension: DataFrame, table: Table) -> DataFrame:
    """Left join a dimension's report label: one row per match, or a null label if unmatched."""
    return join_dimension(
        df, dimension.selectExpr(table.key, LABEL_COLUMNS[table]), [table.key]
    )


def with_labels(df: DataFrame, centers: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the center name and department. Duplicate dimension keys cause join fan-out."""
    return with_label(with_label(df, centers, CENTERS), categories, CATEGORIES)


def with_final_label(df: DataFrame, dimension: DataFrame, table: Table) -> DataFrame:
    """Repair foreign keys and add the label that the final rows would have.

    An orphaned foreign key becomes ``Unknown``, which may itself be a key in the final dimension.
    """
    return with_label(repair_ids(df, dimension, table.key), dimension, table)


def summarize(
    totals: DataFrame, centers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up `aggregate_totals_by_id` of final interactions, combining ids with the same label."""
    labeled = with_labels(totals, centers, categories)
    return labeled.groupBy(*REPORT_KEYS).agg(*aliased_exprs(**SUMMED_MEASURES))


def repair_and_summarize(
    totals: DataFrame, centers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Repair the center and category ids in ``totals``, then `summarize` the result."""
    repaired = repair_ids(
        repair_ids(totals, centers, CENTERS.key), categories, CATEGORIES.key
    )
    return summarize(repaired, centers, categories)


def report_of(star: StarSchema, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the same rows as `build_report` without publishing the final tables first."""

    def load_and_fill(table: Table) -> DataFrame:
        return star.fill(table, star.current(table))

    interactions, centers, categories = parallel_map(
        star.spark, load_and_fill, _REQUIRED_COLUMNS
    )
    return repair_and_summarize(
        aggregate_totals_by_id(interactions, zone), centers, categories
    )


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the groups that are ``new``, ``gone`` or ``changed``, with their old and new measures."""
    measures = {
        "interactions": "total_interactions",
        "calls": "total_calls",
        "duration": "total_call_duration",
    }
    reports = {"old": old, "new": new}
    combined = union_all(
        report.selectExpr("*", f"'{side}' AS side") for side, report in reports.items()
    )
    pivot_exprs = {
        f"{side}_{name}": f"max({measure}) FILTER (WHERE side = '{side}')"
        for name, measure in measures.items()
        for side in reports
    }
    status_expr = f"""
        CASE
            WHEN old_calls IS NULL THEN 'new'
            WHEN new_calls IS NULL THEN 'gone'
            WHEN old_interactions != new_interactions OR old_calls != new_calls
                OR abs(old_duration - new_duration) > {DURATION_TOLERANCE}D THEN 'changed'
        END"""
    return (
        combined.groupBy(*REPORT_KEYS)
        .agg(*aliased_exprs(**pivot_exprs))
        .selectExpr(*REPORT_KEYS, f"{status_expr} AS status", *pivot_exprs)
        .filter("status IS NOT NULL")
    )
