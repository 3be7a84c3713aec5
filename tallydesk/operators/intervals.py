"""Sessionization, coverage and concurrency of time intervals.

Rows are pre-aggregated to one per key and second or time bucket. Window partition sizes are
therefore bounded by the time range, not by the row count of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import identifier, aliased_exprs
from tallydesk.functions.times import LOCAL_ZONE, local_date

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _window_spec(keys: Sequence[str], order_by: str) -> str:
    return f"PARTITION BY {', '.join(map(identifier, keys))} ORDER BY {order_by}"


def with_time_bucket(
    df: DataFrame, timestamp_col: str, bucket_seconds: int
) -> DataFrame:
    """Add ``slot``, a time bucket index. Rows in a bucket are less than ``bucket_seconds`` apart."""
    return df.withColumn(
        "slot", F.expr(f"floor(unix_seconds({timestamp_col}) / {bucket_seconds})")
    )


def with_session_id(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Add ``chain``, a per-key session ID that increments after each gap longer than ``gap_seconds``.

    To sessionize point events, first aggregate them into one interval per `with_time_bucket`
    bucket of width ``gap_seconds``.
    """
    window = _window_spec(keys, f"{start_col}, {end_col}")
    gap_expr = f"unix_seconds({start_col}) - unix_seconds(max({end_col}) OVER ({window} {_PRECEDING_ROWS_FRAME}))"
    return (
        intervals.withColumn("_gap", F.expr(gap_expr))
        .withColumn("chain", F.expr(f"count_if(_gap > {gap_seconds}) OVER ({window})"))
        .drop("_gap")
    )


def compute_interval_coverage(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute the count, total duration and union duration of each key's intervals.

    These are returned as ``spans``, ``summed_seconds`` and ``covered_seconds``. Intervals must end
    after they start. Include the start date in ``keys``.
    """
    by_start = intervals.groupBy(
        *keys, *aliased_exprs(_start=f"unix_seconds({start_col})")
    ).agg(
        *aliased_exprs(
            _end=f"max(unix_seconds({end_col}))",
            spans="count(*)",
            seconds=f"sum(unix_seconds({end_col}) - unix_seconds({start_col}))",
        )
    )
    max_previous_end = F.expr(
        f"max(_end) OVER ({_window_spec(keys, '_start')} {_PRECEDING_ROWS_FRAME})"
    )
    return (
        by_start.withColumn("_reached", max_previous_end)
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                spans="sum(spans)",
                summed_seconds="sum(seconds)",
                covered_seconds="sum(greatest(_end - greatest(_start, _reached), 0))",
            )
        )
    )


def compute_daily_peak_concurrency(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    time_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute the number of intervals ``started`` and the ``peak`` concurrency per key and local ``day``.

    The peak is the maximum number of active intervals at any of the day's start times, first
    reached at ``peak_at``. Days with no starts are omitted. Intervals are end-exclusive and must
    end after they start. A sweep line runs over each day independently; intervals still active at
    midnight are then carried over using the cumulative net change of previous days.
    """
    events = intervals.selectExpr(
        *map(identifier, keys),
        f"stack(2, {start_col}, 1, {end_col}, -1) AS (_at, _step)",
    )
    running_counts = (
        events.groupBy(*keys, "_at")
        .agg(*aliased_exprs(_net="sum(_step)", started="count_if(_step = 1)"))
        .withColumn("day", local_date("_at", time_zone))
        .withColumn(
            "_level", F.expr(f"sum(_net) OVER ({_window_spec([*keys, 'day'], '_at')})")
        )
    )
    daily_stats = running_counts.groupBy(*keys, "day").agg(
        *aliased_exprs(
            _net="sum(_net)",
            started="sum(started)",
            _top="min(struct(-_level AS depth, _at)) FILTER (WHERE started > 0)",
        )
    )
    carryover_expr = f"coalesce(sum(_net) OVER ({_window_spec(keys, 'day')} {_PRECEDING_ROWS_FRAME}), 0)"
    peak_cols = aliased_exprs(peak=f"{carryover_expr} - _top.depth", peak_at="_top._at")
    return daily_stats.select(*keys, "day", "started", *peak_cols).filter("started > 0")
