"""Stage three: answer the business questions using only the report.

Rows with a null center name or month are excluded from queries that group by that column. No date
filter is applied; filter the report first to query a single quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.operators.joins import union_all
from tallydesk.plans.report import read_report


def answer_questions(spark: SparkSession, report_path: str) -> DataFrame:
    """Run all queries on the report at ``report_path``; return ``question``, ``subject``, ``value``."""
    report = read_report(spark, report_path)
    questions = (
        (interactions_by_center, "contact_center_name", "total_interactions"),
        (busiest_month, "month", "total_interactions"),
        (longest_avg_call, "contact_center_name", "avg_call_duration"),
    )
    return union_all(
        query(report).select(
            *aliased_exprs(
                question=f"'{query.__name__}'",
                subject=subject_col,
                value=f"double({value_col})",
            )
        )
        for query, subject_col, value_col in questions
    )


def interactions_by_center(report: DataFrame) -> DataFrame:
    """Return the total number of interactions per center."""
    return sum_measures_by(report, "contact_center_name", "total_interactions")


def busiest_month(report: DataFrame) -> DataFrame:
    """Return the month with the most interactions, breaking ties by earliest month."""
    return get_top_row(
        sum_measures_by(report, "month", "total_interactions"),
        "total_interactions",
        "month",
    )


def longest_avg_call(report: DataFrame) -> DataFrame:
    """Return the center with the longest average call, breaking ties by ascending name."""
    return get_top_row(
        average_call_by_center(report), "avg_call_duration", "contact_center_name"
    )


def average_call_by_center(report: DataFrame) -> DataFrame:
    """Compute average minutes per call for each center, or null if it has no calls."""
    measures = ("total_call_duration", "total_calls")
    center_totals = sum_measures_by(report, "contact_center_name", *measures)
    return center_totals.withColumn("avg_call_duration", F.try_divide(*measures))


def sum_measures_by(report: DataFrame, key: str, *measures: str) -> DataFrame:
    """Sum report measures per non-null value of ``key``."""
    sum_exprs = aliased_exprs(**{measure: f"sum({measure})" for measure in measures})
    return report.filter(f"{key} IS NOT NULL").groupBy(key).agg(*sum_exprs)


def get_top_row(df: DataFrame, measure: str, *tie_breakers: str) -> DataFrame:
    """Return the top row by descending ``measure``, then ascending ``tie_breakers``, nulls last."""
    return df.orderBy(
        F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)
    ).limit(1)
