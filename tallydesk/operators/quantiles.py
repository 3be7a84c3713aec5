"""Exact quantiles without collecting a group's values in a single task.

Spark's ``percentile`` keeps all distinct values of a group in one buffer. Here, value counts are
aggregated into narrow ordered buckets, and only the buckets that contain a target rank are
sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.operators.joins import null_safe_join

# Values in a bucket differ by under 0.1%, and the full double range needs under five million buckets.
_VALUE_BUCKET_EXPR = "CAST(signum(_value) * floor((coalesce(log2(abs(_value)), 0) + 1100) * 1024) AS bigint)"


def exact_quantiles(
    histogram: DataFrame, group_cols: Sequence[str], value: str, **quantiles: float
) -> DataFrame:
    """Return one row per group with non-null values, and one column per named quantile.

    ``histogram`` has the group columns, ``value`` and ``count``, the number of rows with that
    value; it is read twice. Quantile ``p`` is the linearly interpolated value at zero-based
    position ``p * (n - 1)`` among a group's ``n`` sorted non-null values.
    """
    value_counts = (
        histogram.select(
            *group_cols,
            *aliased_exprs(_value=f"CAST({value} AS double)", _count="count"),
        )
        .filter("_value IS NOT NULL")
        .withColumn("_band", F.expr(_VALUE_BUCKET_EXPR))
    )
    positions = {
        name: f"({probability!r}D * (_total - 1))"
        for name, probability in quantiles.items()
    }

    group_window = Window.partitionBy(*group_cols)
    contains_target_rank = " OR ".join(
        f"(_below <= ceil({position}) AND floor({position}) < _below + _size)"
        for position in positions.values()
    )
    target_buckets = (
        value_counts.groupBy(*group_cols, "_band")
        .agg(*aliased_exprs(_size="sum(_count)"))
        .withColumns(
            {
                "_below": F.sum("_size").over(group_window.orderBy("_band"))
                - F.col("_size"),
                "_total": F.sum("_size").over(group_window),
            }
        )
        .filter(contains_target_rank)
    )

    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy("_value")
    ranked = null_safe_join(
        value_counts, target_buckets, [*group_cols, "_band"]
    ).withColumn("_through", F.col("_below") + F.sum("_count").over(bucket_window))
    quantile_exprs = {
        name: _interpolate(position) for name, position in positions.items()
    }
    return ranked.groupBy(*group_cols).agg(*aliased_exprs(**quantile_exprs))


def _interpolate(position: str) -> str:
    lower = f"min(_value) FILTER (WHERE _through > floor({position}))"
    upper = f"min(_value) FILTER (WHERE _through > ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
