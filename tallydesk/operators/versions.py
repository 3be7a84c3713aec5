"""Row versions and validity ranges, derived in a single pass over a table's history.

Rows are aggregated per key and file before any window function runs. A key's window partition is
therefore bounded by the number of change files, regardless of how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.changes import action_order, month_code
from tallydesk.functions.expressions import identifier, aliased_exprs
from tallydesk.operators.joins import join_key_summary
from tallydesk.operators.replay import drop_deletes

ACTION_COUNTS = {
    "adds": "count_if(action = 'add')",
    "updates": "count_if(action = 'update')",
    "deletes": "count_if(action = 'delete')",
}


def file_order_window(key: str) -> str:
    """Return a SQL window spec partitioned by ``key`` and ordered by file name, snapshot first."""
    return f"PARTITION BY {identifier(key)} ORDER BY file_name NULLS FIRST"


def summarize_steps(history: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Aggregate a history to one row per key and file. The snapshot step has a null file name.

    ``action`` is the last action applied in the step, null for the snapshot, and ``row_count`` is
    the number of rows the key has afterwards. Each of ``aggregates`` is a SQL aggregate over those rows.
    """
    final_action_expr = """
        CASE
            WHEN {adds} > 0 THEN 'add'
            WHEN {updates} > 0 THEN 'update'
            WHEN {deletes} > 0 THEN 'delete'
        END""".format_map(ACTION_COUNTS)
    agg_exprs = {
        name: f"""IF(
            {ACTION_COUNTS["adds"]} > 0,
            {aggregate} FILTER (WHERE action = 'add'),
            {aggregate} FILTER (WHERE action = 'update' OR action IS NULL))"""
        for name, aggregate in {"row_count": "count(*)", **aggregates}.items()
    }
    return history.groupBy(key, "file_name").agg(
        *aliased_exprs(action=final_action_expr, **agg_exprs)
    )


def lifetimes_by_file(groups: DataFrame, key: str) -> DataFrame:
    """Return the groups of rows that were ever current, with their validity ranges by file.

    ``groups`` is a history aggregated to a few rows per key, ``file_name`` and ``action``.
    ``version`` numbers a key's versions from 1. ``valid_from_file`` is null for the snapshot, and
    ``valid_to_file``, the next file to change the key, is null for current rows.
    """
    versions = _with_validity_range(
        groups, key, F.col("file_name"), "valid_from_file", "valid_to_file"
    )
    return versions.withColumn(
        "version", F.expr(f"dense_rank() OVER ({file_order_window(key)})")
    )


def lifetimes_by_month(groups: DataFrame, key: str) -> DataFrame:
    """Compute validity ranges like `lifetimes_by_file`, but by month code.

    The table as of a code is its snapshot with all files up to and including that code applied in
    name order. A row is therefore valid from its own code, ``valid_from_month`` (null for the
    snapshot), until ``valid_to_month``, the smallest code among the subsequent files that change
    its key. Files without a code are ignored.
    """
    applicable_groups = groups.filter(F.isnull("file_name") | F.isnotnull(month_code()))
    return _with_validity_range(
        applicable_groups, key, month_code(), "valid_from_month", "valid_to_month"
    )


def _with_validity_range(
    groups: DataFrame, key: str, effective_at: Column, start_col: str, end_col: str
) -> DataFrame:
    """Keep the groups with the final action per key and file, except deletes, and add validity ranges.

    A range starts at the group's ``effective_at`` and ends at the minimum ``effective_at`` among
    the key's later files.
    """
    newest_first_window = Window.partitionBy(key).orderBy(
        F.desc_nulls_last("file_name")
    )
    file_rank_window = Window.partitionBy(key).orderBy("_age")
    same_file_window = file_rank_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    later_files_window = file_rank_window.rangeBetween(Window.unboundedPreceding, -1)
    with_start = groups.withColumns(
        {
            start_col: effective_at,
            "_order": action_order(),
            "_age": F.dense_rank().over(newest_first_window),
        }
    )
    with_range = with_start.withColumns(
        {
            end_col: F.min(start_col).over(later_files_window),
            "_last": F.max("_order").over(same_file_window),
        }
    )
    return drop_deletes(with_range.filter("_order <=> _last")).drop(
        "_order", "_age", "_last"
    )


def build_row_versions(
    history: DataFrame, key: str, validity_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Return every row version, with its validity range by file or month from ``validity_fn``."""
    step_cols = [key, "file_name", "action"]
    step_counts = history.groupBy(*step_cols).agg(*aliased_exprs(_rows="count(*)"))
    return join_key_summary(history, validity_fn(step_counts, key), step_cols)


def valid_at(point: str, start: str, end: str) -> str:
    """Return a SQL predicate for ``point`` being in ``[start, end)``. A null bound means unbounded."""
    return f"({start} IS NULL OR {start} <= {point}) AND ({end} IS NULL OR {point} < {end})"


def explode_intervals(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    points: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Explode each row into one row per point in ``[start_col, end_col)``, stored in ``output_col``.

    Aggregate by interval first, because each row fans out by the number of points it covers.
    """
    explode_expr = (
        f"explode(filter(_points, point -> {valid_at('point', start_col, end_col)}))"
    )
    with_points = intervals.withColumn(
        "_points", F.lit(list(points)).cast("array<string>")
    )
    return with_points.withColumn(output_col, F.expr(explode_expr)).drop("_points")
