"""Compact a change log into a single equivalent change file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.changes import APPLY_ORDER_KEY
from tallydesk.functions.expressions import identifier, aliased_exprs
from tallydesk.operators.joins import semi_join, union_all
from tallydesk.operators.replay import with_key_aggregates, drop_deletes
from tallydesk.plans.star import SourceStarSchema
from tallydesk.schema import CHANGE_COLUMNS, Table
from tallydesk.sources.deliveries import change_file_path
from tallydesk.sources.formats import write_table
from tallydesk.sources.workspace import materialize


def compute_net_changes(history: DataFrame, key: str) -> DataFrame:
    """Compute the minimal set of changes from the snapshot in ``history`` to its current state.

    Each key's rows are compared as multisets of typed values. Rows of new keys are emitted as adds,
    rows of modified keys as updates, and each removed key as a single key-only delete. Column
    values are compared only for snapshot keys that have changes.
    """
    data_cols = [
        identifier(name) for name in history.columns if name not in CHANGE_COLUMNS
    ]
    sequenced = history.withColumn("_position", F.expr(APPLY_ORDER_KEY))
    with_key_stats = with_key_aggregates(
        sequenced, key, _last="max(_position)", _in_snapshot="bool_or(action IS NULL)"
    )
    before_and_after = with_key_stats.filter(
        "IF(action IS NULL, _position < _last, _position = _last)"
    )
    row_images = materialize(
        before_and_after.select(*data_cols, "action", "_in_snapshot")
    )
    new_keys = row_images.filter("NOT _in_snapshot")
    existing_keys = row_images.filter("_in_snapshot")

    count_delta = aliased_exprs(_surplus="count(action) - count_if(action IS NULL)")
    diff_df = (
        drop_deletes(existing_keys)
        .groupBy(*data_cols)
        .agg(*count_delta)
        .filter("_surplus != 0")
    )
    changes = {
        "add": drop_deletes(new_keys).select(*data_cols),
        "update": semi_join(
            existing_keys.filter("action != 'delete'"), diff_df, [key]
        ).select(*data_cols),
        "delete": existing_keys.filter("action = 'delete'").select(key).distinct(),
    }
    return union_all(
        df.withColumn("action", F.lit(action)) for action, df in changes.items()
    )


def write_net_change_file(source: SourceStarSchema, table: Table, out_dir: str) -> str:
    """Write a table's `compute_net_changes` result as a CSV-layout change file; return its path."""
    path = change_file_path(out_dir, f"{table.name}_net.csv")
    write_table(compute_net_changes(source.history(table), table.key), path, "UTC")
    return path
