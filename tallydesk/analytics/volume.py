"""Monthly volume and satisfaction analytics: trends, rollups and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.functions.times import local_month
from tallydesk.operators.joins import null_safe_join, join_dimension, union_all
from tallydesk.plans.report import SUMMED_MEASURES, with_final_label
from tallydesk.schema import CATEGORIES
from tallydesk.sources.workspace import materialize

CHANNELS = ("phone", "web", "email")

# Ratings at or above this threshold count as satisfied.
MIN_SATISFIED_RATING = 4

_QUARTER_SQL = (
    "substring_index(month, '-', 1) || '-Q' || string((int(right(month, 2)) + 2) DIV 3)"
)


def quarter_rollup(report: DataFrame) -> DataFrame:
    """Roll up the report by calendar quarter; ``level`` separates subtotals from null labels."""
    keys = ("quarter", "contact_center_name", "department")
    level_sql = (
        "array('department', 'center', 'quarter', 'total')[bit_count(grouping_id())]"
    )
    return (
        report.withColumn("quarter", F.expr(_QUARTER_SQL))
        .rollup(*keys)
        .agg(*aliased_exprs(level=level_sql, **SUMMED_MEASURES))
        .filter("total_calls IS NOT NULL")
        .selectExpr("level", *keys, *SUMMED_MEASURES)
    )


def answers_by_quarter(report: DataFrame) -> DataFrame:
    """Return volume by center, the busiest month and the longest average call per calendar quarter.

    As in the full-report answers, null subjects are excluded and ties go to the smallest subject.
    """
    with_quarter_df = report.filter("month IS NOT NULL").withColumn(
        "quarter", F.expr(_QUARTER_SQL)
    )

    def aggregate_by_subject(
        question: str, subject_col: str, value_sql: str
    ) -> DataFrame:
        keys = aliased_exprs(question=f"'{question}'", subject=subject_col)
        aggregated_df = with_quarter_df.groupBy("quarter", *keys).agg(
            *aliased_exprs(value=f"double({value_sql})")
        )
        return aggregated_df.filter("subject IS NOT NULL")

    def get_top_per_quarter(df: DataFrame) -> DataFrame:
        rank_sql = "row_number() OVER (PARTITION BY quarter ORDER BY value DESC NULLS LAST, subject)"
        return (
            df.withColumn("place", F.expr(rank_sql)).filter("place = 1").drop("place")
        )

    avg_duration_sql = "try_divide(sum(total_call_duration), sum(total_calls))"
    return union_all(
        [
            aggregate_by_subject(
                "interactions_by_center",
                "contact_center_name",
                "sum(total_interactions)",
            ),
            get_top_per_quarter(
                aggregate_by_subject(
                    "busiest_month", "month", "sum(total_interactions)"
                )
            ),
            get_top_per_quarter(
                aggregate_by_subject(
                    "longest_avg_call", "contact_center_name", avg_duration_sql
                )
            ),
        ]
    )


def month_over_month(report: DataFrame) -> DataFrame:
    """Compute each center's monthly volume, month-over-month growth and year-to-date total.

    Missing months between a center's first and last month are filled with zero volume.
    """
    center_window_sql = "PARTITION BY contact_center_name ORDER BY period"
    month_index_sql = (
        "12 * int(substring_index(month, '-', 1)) + int(right(month, 2)) - 1"
    )
    monthly_df = (
        report.filter("month IS NOT NULL AND contact_center_name IS NOT NULL")
        .groupBy("contact_center_name", *aliased_exprs(period=month_index_sql))
        .agg(*aliased_exprs(volume="sum(total_interactions)"))
        .withColumn(
            "through",
            F.expr(f"coalesce(lead(period) OVER ({center_window_sql}) - 1, period)"),
        )
    )
    gap_filled_df = (
        monthly_df.selectExpr("*", "explode(sequence(period, through)) AS covered")
        .select(
            "contact_center_name",
            *aliased_exprs(
                period="covered", interactions="IF(covered = period, volume, 0)"
            ),
        )
        .withColumn("previous", F.expr(f"lag(interactions) OVER ({center_window_sql})"))
    )
    ytd_window_sql = "PARTITION BY contact_center_name, period DIV 12 ORDER BY period"
    return gap_filled_df.select(
        "contact_center_name",
        *aliased_exprs(
            month="format_string('%04d-%02d', period DIV 12, period % 12 + 1)",
            interactions="interactions",
            previous_interactions="previous",
            growth="try_divide(interactions - previous, previous)",
            year_to_date=f"sum(interactions) OVER ({ytd_window_sql})",
        ),
    )


def month_boundary_shift(interactions: DataFrame) -> DataFrame:
    """Count interactions and calls by the UTC month and local month of their end time."""
    return (
        interactions.withColumn("utc_month", local_month("interaction_end", "UTC"))
        .groupBy("utc_month", *aliased_exprs(local_month="month"))
        .agg(*aliased_exprs(interactions="count(*)", calls="count_if(is_call)"))
        .withColumn("shifted", F.expr("utc_month IS DISTINCT FROM local_month"))
        .select("utc_month", "local_month", "shifted", "interactions", "calls")
    )


def channel_mix(interactions: DataFrame) -> DataFrame:
    """Count interactions by channel and compute the phone share per month and center."""
    count_sql_by_channel = {
        channel: f"count_if(lower(channel) = '{channel}')" for channel in CHANNELS
    }
    return interactions.groupBy("month", "contact_center_id").agg(
        *aliased_exprs(
            **count_sql_by_channel,
            other=" - ".join(["count(*)", *count_sql_by_channel.values()]),
            phone_share=f"{count_sql_by_channel['phone']} / count(*)",
        )
    )


def top_categories(
    interactions: DataFrame, categories: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` categories by volume per month and center, with their shares."""
    keys = ["month", "contact_center_id"]
    counts_df = materialize(interactions.groupBy(*keys, "category_id").count())
    rank_window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY count DESC, category_id"
    top_categories_df = (
        counts_df.filter("category_id IS NOT NULL")
        .withColumn("position", F.expr(f"row_number() OVER ({rank_window_sql})"))
        .filter(f"position <= {top_n:d}")
    )
    totals_df = counts_df.groupBy(*keys).agg(*aliased_exprs(total="sum(count)"))
    category_names_df = categories.groupBy("category_id").agg(
        *aliased_exprs(category_name="min(category_name)")
    )
    return join_dimension(
        null_safe_join(top_categories_df, totals_df, keys),
        category_names_df,
        ["category_id"],
    ).selectExpr(
        *keys,
        "position",
        "category_id",
        "category_name",
        "count AS interactions",
        "count / total AS share",
    )


def satisfaction_by_department(
    interactions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the response rate, mean rating and satisfied share per month and final department."""
    category_totals_df = interactions.groupBy("month", CATEGORIES.key).agg(
        *aliased_exprs(
            size="count(*)",
            answers="count(rating)",
            points="sum(rating)",
            satisfied=f"count_if(rating >= {MIN_SATISFIED_RATING})",
        )
    )
    measures = aliased_exprs(
        interactions="sum(size)",
        rated="sum(answers)",
        response_rate="sum(answers) / sum(size)",
        avg_rating="try_divide(sum(points), sum(answers))",
        satisfied_share="try_divide(sum(satisfied), sum(answers))",
    )
    labeled_df = with_final_label(category_totals_df, categories, CATEGORIES)
    return labeled_df.groupBy("month", "department").agg(*measures)
