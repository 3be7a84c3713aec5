"""Call duration analytics by center: outliers, wrap-up delays and category mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs, select_with_pushdown_barrier
from tallydesk.operators.joins import null_safe_join
from tallydesk.operators.quantiles import exact_quantiles
from tallydesk.plans.report import with_final_label
from tallydesk.schema import CENTERS
from tallydesk.sources.workspace import materialize

_DURATION_COLUMN = "call_duration_minutes"

# Minutes by which a duration must exceed the upper Tukey fence, so that floating-point rounding
# does not produce false outliers.
_FENCE_TOLERANCE = 1e-6


def _aggregate_by_center_name(
    df: DataFrame, centers: DataFrame, **aggregates: str
) -> DataFrame:
    """Compute additive aggregates per final center name; pre-aggregate by id to shrink the join."""
    by_id_df = df.groupBy(CENTERS.key).agg(*aliased_exprs(**aggregates))
    sum_exprs = aliased_exprs(**{name: f"sum({name})" for name in aggregates})
    return (
        with_final_label(by_id_df, centers, CENTERS)
        .groupBy("contact_center_name")
        .agg(*sum_exprs)
    )


def long_calls(
    interactions: DataFrame, centers: DataFrame, quantile: float = 0.75
) -> DataFrame:
    """Count calls per center name, in total and above the exact global duration ``quantile``."""
    histogram_df = materialize(
        interactions.filter("is_call").groupBy(CENTERS.key, _DURATION_COLUMN).count()
    )
    (threshold,) = exact_quantiles(
        histogram_df, [], _DURATION_COLUMN, threshold=quantile
    ).first()
    threshold_expr = F.lit(threshold).cast("double")
    counts_df = _aggregate_by_center_name(
        histogram_df.withColumn("threshold", threshold_expr),
        centers,
        calls="sum(count)",
        long_calls=f"sum(IF({_DURATION_COLUMN} > threshold, count, 0))",
    )
    return counts_df.withColumn("threshold", threshold_expr)


def wrap_up_delay(interactions: DataFrame, centers: DataFrame) -> DataFrame:
    """Count calls that stay open after resolution and compute their mean delay per center name."""
    totals_df = _aggregate_by_center_name(
        interactions.filter("is_call"),
        centers,
        calls="count(*)",
        timed_calls="count(delay_seconds)",
        delayed_calls="count_if(delay_seconds > 0)",
        seconds="sum(greatest(delay_seconds, 0))",
    )
    avg_delay = F.expr("try_divide(seconds, 60 * delayed_calls)")
    return totals_df.withColumn("avg_delay_minutes", avg_delay).drop("seconds")


def agent_work_time(interactions: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute and rank the mean minutes to resolution and mean logged minutes per center name."""
    totals_df = _aggregate_by_center_name(
        interactions.filter("is_call"),
        centers,
        calls="count(*)",
        worked="count(work_seconds)",
        seconds="sum(work_seconds)",
        logged=f"count({_DURATION_COLUMN})",
        minutes=f"sum({_DURATION_COLUMN})",
    )
    mean_exprs = aliased_exprs(
        avg_work_minutes="try_divide(seconds, 60 * worked)",
        avg_logged_minutes="try_divide(minutes, logged)",
    )
    rank_exprs = {
        "work_rank": _rank_by_mean("avg_work_minutes"),
        "logged_rank": _rank_by_mean("avg_logged_minutes"),
    }
    return totals_df.select("contact_center_name", "calls", *mean_exprs).withColumns(
        rank_exprs
    )


def _rank_by_mean(mean_col: str) -> Column:
    """Rank centers by ``mean_col`` descending. The global window has one row per center name."""
    rank_window = Window.orderBy(F.round(mean_col, 6).desc_nulls_last())
    return F.when(F.isnotnull(mean_col), F.rank().over(rank_window))


def find_duration_outliers(
    interactions: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return calls longer than their category's upper ``fence``: Q3 + ``iqr_multiplier`` * IQR."""
    output_cols = (
        "interaction_id",
        "contact_center_id",
        "category_id",
        _DURATION_COLUMN,
    )
    calls_df = materialize(
        interactions.filter("is_call").selectExpr(*output_cols, "delay_seconds")
    )
    histogram_df = calls_df.groupBy("category_id", _DURATION_COLUMN).count()
    quartiles_df = exact_quantiles(
        histogram_df, ["category_id"], _DURATION_COLUMN, q1=0.25, q3=0.75
    )
    fences_df = quartiles_df.selectExpr(
        "category_id", f"q3 + {iqr_multiplier!r}D * (q3 - q1) AS fence"
    )
    is_outlier_sql = f"{_DURATION_COLUMN} - fence > {_FENCE_TOLERANCE!r}D"
    outliers_df = null_safe_join(
        calls_df, materialize(fences_df), ["category_id"], where=is_outlier_sql
    )
    return outliers_df.selectExpr(*output_cols, "fence", "delay_seconds")


def wrap_up_by_survey(interactions: DataFrame) -> DataFrame:
    """Summarize the delay after resolution per center, separately for rated and unrated calls.

    If only rated calls are delayed, the line is being kept open for the satisfaction survey.
    """
    keys = ["contact_center_id", "rated"]
    calls_df = interactions.filter("is_call").withColumn("rated", F.isnotnull("rating"))
    histogram_df = materialize(calls_df.groupBy(*keys, "delay_seconds").count())
    known_delays_df = histogram_df.filter("delay_seconds IS NOT NULL")
    delayed_share_sql = "sum(IF(delay_seconds > 0, count, 0)) / sum(count)"
    shares_df = known_delays_df.groupBy(*keys).agg(
        *aliased_exprs(calls="sum(count)", delayed_share=delayed_share_sql)
    )
    medians_df = exact_quantiles(
        known_delays_df, keys, "delay_seconds", median_delay_seconds=0.5
    )
    return null_safe_join(shares_df, medians_df, keys)


def mix_adjusted_duration(interactions: DataFrame) -> DataFrame:
    """Compare each center's mean call duration with the mean expected from its category mix.

    A ``duration_ratio`` above 1 means the center is slow even after adjusting for category mix.
    """
    totals_df = materialize(
        select_with_pushdown_barrier(
            interactions.filter("is_call"),
            "contact_center_id",
            "category_id",
            _DURATION_COLUMN,
        )
        .filter(f"{_DURATION_COLUMN} >= 0")
        .groupBy("contact_center_id", "category_id")
        .agg(*aliased_exprs(size="count(*)", minutes=f"sum({_DURATION_COLUMN})"))
    )
    category_means_df = totals_df.groupBy("category_id").agg(
        *aliased_exprs(usual="sum(minutes) / sum(size)")
    )
    return (
        null_safe_join(totals_df, category_means_df, ["category_id"])
        .groupBy("contact_center_id")
        .agg(
            *aliased_exprs(
                calls="sum(size)",
                avg_minutes="sum(minutes) / sum(size)",
                expected_minutes="sum(size * usual) / sum(size)",
            )
        )
        .withColumn("duration_ratio", F.try_divide("avg_minutes", "expected_minutes"))
    )


def approx_duration_quantiles(
    interactions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute the approximate p50, p75 and p95 of call duration per month and center."""
    percentiles_sql = f"percentile_approx({_DURATION_COLUMN}, array(0.5, 0.75, 0.95), {round(1 / rank_error)})"
    return (
        interactions.filter("is_call")
        .groupBy("month", "contact_center_id")
        .agg(*aliased_exprs(calls=f"count({_DURATION_COLUMN})", found=percentiles_sql))
        .filter("calls > 0")
        .select("*", *aliased_exprs(p50="found[0]", p75="found[1]", p95="found[2]"))
        .drop("found")
    )


def sample_calls_for_review(
    interactions: DataFrame, sample_size: int = 5, seed: int = 42
) -> DataFrame:
    """Draw a uniform sample of ``sample_size`` distinct call ids per month and center.

    The ids with the smallest seeded hashes are selected, so the sample is deterministic regardless
    of duplicates and row order. Each task emits only its local top k, so a whole stratum is never
    shuffled to one partition.
    """
    stratum_keys = ["month", "contact_center_id"]
    calls_df = interactions.filter("is_call AND interaction_id IS NOT NULL")
    call_ids_df = calls_df.select(*stratum_keys, "interaction_id").distinct()
    hash_order_sql = f"xxhash64({seed:d}L, interaction_id), interaction_id"
    sample_rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(stratum_keys)} ORDER BY {hash_order_sql})"
    )
    sampled_ids_df = call_ids_df.withColumn("sample_no", sample_rank).filter(
        f"sample_no <= {sample_size:d}"
    )
    stratum_sizes_df = call_ids_df.groupBy(*stratum_keys).agg(
        *aliased_exprs(stratum_size="count(*)")
    )
    sample_df = null_safe_join(sampled_ids_df, stratum_sizes_df, stratum_keys)
    return sample_df.select(
        *stratum_keys, "sample_no", "interaction_id", "stratum_size"
    )
