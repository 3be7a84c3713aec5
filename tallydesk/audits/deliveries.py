"""Audits of the source files before any changes are applied."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.cells import parse_column, parse_columns
from tallydesk.functions.changes import (
    IS_VALID_ACTION,
    month_code,
    normalized_action,
    parse_months,
)
from tallydesk.functions.expressions import (
    identifier,
    literal,
    to_sql_literals,
    aliased_exprs,
    select_with_pushdown_barrier,
)
from tallydesk.functions.times import LOCAL_ZONE, local_date
from tallydesk.operators.joins import null_safe_join, union_all
from tallydesk.operators.replay import filter_valid_changes, drop_deletes
from tallydesk.operators.versions import ACTION_COUNTS
from tallydesk.plans.star import SourceStarSchema
from tallydesk.schema import DIMENSIONS, INTERACTIONS, TABLES, Table
from tallydesk.sources.deliveries import DataSource

ID_COLUMNS = tuple(dimension.key for dimension in DIMENSIONS)

_NUM_VALUE_BUCKETS = 1024


def unpivot_foreign_keys(interactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each interaction's agent, center and category keys to ``(column_name, id)`` rows."""
    return interactions.unpivot(
        list(extra_columns), list(ID_COLUMNS), "column_name", "id"
    )


def union_dimension_keys(
    load_table: Callable[[Table], DataFrame], *extra_columns: str
) -> DataFrame:
    """Union the keys of all three dimensions, with the same columns as `unpivot_foreign_keys`."""
    return union_all(
        load_table(table).selectExpr(
            f"'{table.key}' AS column_name", f"{table.key} AS id", *extra_columns
        )
        for table in DIMENSIONS
    )


def union_changes(source: DataSource) -> DataFrame:
    """Union all change logs as ``table_name``, ``file_name``, ``id`` and the raw ``action``."""
    change_logs = union_all(
        source.change_log(table).selectExpr(
            f"'{table.name}' AS table_name", "file_name", f"{table.key} AS id", "action"
        )
        for table in TABLES
    )
    return change_logs.withColumn("id", parse_column("id"))


def change_file_catalog(source: DataSource, months: str | Iterable[str]) -> DataFrame:
    """List each change file's month code, apply order within its table and row counts by action.

    ``selected`` indicates whether a run filtered to ``months`` would apply the file.
    """
    month_codes = parse_months(months)
    selected_sql = (
        f"(month_code IN ({to_sql_literals(month_codes)})) IS TRUE"
        if month_codes
        else "true"
    )
    count_exprs = {
        **ACTION_COUNTS,
        "invalid": f"count_if(({IS_VALID_ACTION}) IS NOT TRUE)",
        "distinct_keys": f"count(DISTINCT IF({IS_VALID_ACTION}, id, NULL))",
    }
    return (
        union_changes(source)
        .withColumn("action", normalized_action())
        .groupBy("table_name", "file_name")
        .agg(*aliased_exprs(**count_exprs))
        .withColumn("month_code", month_code())
        .selectExpr(
            "table_name",
            "file_name",
            "month_code",
            "row_number() OVER (PARTITION BY table_name ORDER BY file_name) AS apply_order",
            f"{selected_sql} AS selected",
            *count_exprs,
        )
    )


def same_file_conflicts(source: DataSource) -> DataFrame:
    """Find keys with conflicting actions in one file, and the action that takes precedence."""
    return (
        filter_valid_changes(union_changes(source))
        .groupBy("table_name", "file_name", "id")
        .agg(*aliased_exprs(**ACTION_COUNTS))
        .filter("int(adds > 0) + int(updates > 0) + int(deletes > 0) > 1")
        .withColumn("winner", F.expr("IF(adds > 0, 'add', 'update')"))
    )


def column_profile(source: DataSource, table: Table) -> DataFrame:
    """Count missing, unparseable and distinct values per source file and declared column.

    The snapshot has a null file name. Distinct counts use parsed values, so ``14`` equals ``14.0``.
    Each task processes one column, regardless of table width. Values are shuffled as one set per
    hash bucket, and the set sizes sum to the exact distinct count. Shuffled as individual rows,
    they would compress so well that Spark would make a single task hold many millions of them.
    """
    reusable_source = source.for_several_scans()
    source_df = union_all(
        [reusable_source.snapshot(table), reusable_source.change_log(table)]
    )
    count_exprs = {
        "row_count": "count(*)",
        "missing": "count_if(is_missing)",
        "unreadable": "count_if(NOT is_missing AND value IS NULL)",
        "distinct_values": "size(collect_set(value))",
    }

    def count_by_bucket(name: str) -> DataFrame:
        values_df = source_df.select(
            "file_name", *aliased_exprs(value=identifier(name))
        )
        flagged_df = values_df.withColumn("is_missing", F.isnull(parse_column("value")))
        return (
            parse_columns(flagged_df, {"value": table.columns[name]})
            .groupBy(
                *aliased_exprs(bucket=f"pmod(xxhash64(value), {_NUM_VALUE_BUCKETS})"),
                "file_name",
            )
            .agg(*aliased_exprs(**count_exprs))
            .select(
                "file_name", *aliased_exprs(column_name=literal(name)), *count_exprs
            )
        )

    return (
        union_all(
            count_by_bucket(name) for name in table.columns if name in source_df.columns
        )
        .groupBy("file_name", "column_name")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )


def early_arriving_facts(star: SourceStarSchema) -> DataFrame:
    """Find ids that interaction changes reference in a month code before their dimension row's.

    Ids in a dimension's snapshot are never early. Ids that never arrive are excluded.
    """
    dimension_keys = union_dimension_keys(
        lambda table: drop_deletes(star.history(table)), "file_name"
    )
    first_arrivals = (
        dimension_keys.withColumn("code", month_code())
        .groupBy("column_name", "id")
        .agg(
            *aliased_exprs(
                known_from="min(code)", in_snapshot="bool_or(file_name IS NULL)"
            )
        )
        .filter("id IS NOT NULL AND NOT in_snapshot")
    )
    reference_counts = (
        unpivot_foreign_keys(drop_deletes(star.changes(INTERACTIONS)), "file_name")
        .groupBy("column_name", "id", "file_name")
        .count()
        .withColumn("used_in", month_code())
    )
    return (
        null_safe_join(
            reference_counts,
            first_arrivals,
            ["column_name", "id"],
            where="(used_in < known_from) IS TRUE",
        )
        .groupBy("column_name", "id", "known_from")
        .agg(*aliased_exprs(first_used="min(used_in)", early_rows="sum(count)"))
    )


def arrival_lag(changes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count adds and updates by ``months_late``, the lag from end month to the file's month code.

    ``cumulative_share`` is the fraction of an action's changes with at most that lag, which shows
    how long a month must stay open. Changes without an end time or a month code are excluded.
    """
    daily_counts = (
        drop_deletes(changes)
        .groupBy(
            "action", "file_name", local_date("interaction_end", zone).alias("ended")
        )
        .count()
        .withColumn("code", month_code().cast("int"))
    )
    months_late = "int(12 * (code DIV 100 - year(ended)) + code % 100 - month(ended))"
    action_window = Window.partitionBy("action")
    running_total = F.sum("changes").over(action_window.orderBy("months_late"))
    return (
        select_with_pushdown_barrier(
            daily_counts, "action", "count", *aliased_exprs(months_late=months_late)
        )
        .filter("months_late IS NOT NULL")
        .groupBy("action", "months_late")
        .agg(*aliased_exprs(changes="sum(count)"))
        .withColumn(
            "cumulative_share", running_total / F.sum("changes").over(action_window)
        )
    )


def resent_changes(changes: DataFrame) -> DataFrame:
    """Count the distinct valid changes that each file resends from an earlier ``first_file``.

    ``share`` is their fraction of all distinct changes in the file. Resending an old file reverts
    any corrections applied between the two.
    """
    group_columns = [
        identifier(name) for name in changes.columns if name != "file_name"
    ]
    return (
        changes.groupBy(*group_columns)
        .agg(*aliased_exprs(_files="collect_set(file_name)"))
        .selectExpr("explode(_files) AS file_name", "array_min(_files) AS first_file")
        .groupBy("file_name", "first_file")
        .agg(*aliased_exprs(changes="count(*)"))
        .withColumn(
            "share", F.expr("changes / sum(changes) OVER (PARTITION BY file_name)")
        )
        .filter("first_file < file_name")
    )


def heavy_keys(change_log: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find the agent, center and category ids in at least ``min_share`` of a change log's rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column, with no false
    negatives. A second scan counts only those, so memory and shuffle size don't grow with key
    cardinality.
    """
    foreign_keys = parse_columns(change_log.select(*ID_COLUMNS), {})
    sketch = foreign_keys.freqItems(list(ID_COLUMNS), support=min_share / 2).first()
    candidate_ids = sorted(
        {value for values in sketch for value in values if value is not None}
    )
    return (
        unpivot_foreign_keys(foreign_keys)
        .withColumn(
            "id",
            F.expr(f"IF(id IN ({to_sql_literals(candidate_ids) or 'NULL'}), id, NULL)"),
        )
        .groupBy("column_name", "id")
        .agg(*aliased_exprs(estimated_rows="count(*)"))
        .withColumn(
            "total_rows", F.expr("sum(estimated_rows) OVER (PARTITION BY column_name)")
        )
        .filter(f"id IS NOT NULL AND estimated_rows / total_rows >= {min_share!r}D")
    )
