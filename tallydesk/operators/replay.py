"""Change data capture (CDC) replay: applying add, update and delete files to a keyed table.

Files are applied in name order: within each file, deletes first, then updates, then adds. An add
or update is an upsert of a full row image, which replaces all rows for its key or inserts the key.
A key's rows therefore depend only on its latest step, so a log of any length is applied in one plan.

Null keys are treated as a single key, duplicates are preserved, and row order has no effect.

A *history* is the union of a table's snapshot rows and its valid changes. It has the columns
``action`` and ``file_name``, both null on snapshot rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.changes import (
    ACTIONS,
    APPLY_ORDER_KEY,
    IS_VALID_ACTION,
    normalized_action,
)
from tallydesk.functions.expressions import aliased_exprs
from tallydesk.operators.joins import KeySummary, join_key_summary, semi_join, union_all
from tallydesk.sources.workspace import materialize

_IS_SUPERSEDED = f"{APPLY_ORDER_KEY} < _last"


def filter_valid_changes(change_log: DataFrame) -> DataFrame:
    """Normalize the actions in a raw change log and return the rows with a valid action."""
    return change_log.withColumn("action", normalized_action()).filter(IS_VALID_ACTION)


def invalid_changes(change_log: DataFrame) -> DataFrame:
    """Return the rows rejected by `filter_valid_changes`, unchanged.

    The first filter is simple enough to be pushed down, so the scan can skip fully valid parts of
    the log.
    """
    candidates = change_log.filter(f"action IS NULL OR NOT {IS_VALID_ACTION}")
    return candidates.filter(~normalized_action().isin(*ACTIONS).eqNullSafe(True))


def drop_deletes(history: DataFrame) -> DataFrame:
    """Drop delete records from a history, keeping snapshot rows, adds and updates."""
    return history.filter("action IS DISTINCT FROM 'delete'")


def has_upserts(changes: DataFrame) -> bool:
    """Return whether the valid changes contain an add or update. The scan stops at the first match."""
    return changes.select("action").filter("action != 'delete'").first() is not None


def with_key_aggregates(df: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Add per-key SQL ``aggregates`` to each row.

    A window would sort a hot key in one task, so this aggregates map-side before the shuffle and
    joins the result back.
    """
    summary = df.groupBy(key).agg(*aliased_exprs(_rows="count(*)", **aggregates))
    return join_key_summary(df, summary, [key], "left")


def merge_latest_changes(
    snapshot: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return a history containing only the latest step for each key, including deletes.

    The latest steps come from aggregating a few columns of the changes alone. The snapshot is read
    once, and is not shuffled as long as the changed keys are few enough to broadcast. The result
    includes the columns of both inputs.
    """
    latest_steps = _summarize_latest_steps(changes, key)
    return union_all(
        [
            latest_steps.join(snapshot, "left_anti"),
            _drop_superseded(changes, latest_steps),
        ]
    )


def replay_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply valid changes to a snapshot and return the current rows with their file and action."""
    return drop_deletes(merge_latest_changes(snapshot, changes, key))


def compact_history(history: DataFrame, key: str) -> DataFrame:
    """Compact a history to the latest step per key using `merge_latest_changes`.

    Later or earlier files can be merged into the result at any time.
    """
    return merge_latest_changes(
        history.filter("action IS NULL"), history.filter("action IS NOT NULL"), key
    )


def merge_histories(compacted: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Merge ``incoming`` into an already compacted history, like `compact_history` on their union.

    Only the keys in ``incoming`` are resolved, so ``compacted`` passes through without a shuffle.
    """
    latest_steps = _summarize_latest_steps(
        union_all([incoming, semi_join(compacted, incoming, [key])]), key
    )
    retained = latest_steps.join(compacted, "left_anti", _IS_SUPERSEDED)
    return union_all([retained, _drop_superseded(incoming, latest_steps)])


def compute_row_deltas(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Compute the changes to the current rows from merging ``incoming`` into a stored history.

    ``existing`` is the stored history and must cover at least the incoming keys. Rows that become
    current have ``weight`` 1 and rows that are no longer current have -1, so a total over the table
    can be maintained incrementally by adding the weighted total of these rows.
    """
    stored = materialize(existing).withColumn("_stored", F.lit(True))
    combined = union_all([stored, incoming.withColumn("_stored", F.lit(False))])
    with_latest_positions = with_key_aggregates(
        combined.withColumn("_position", F.expr(APPLY_ORDER_KEY)),
        key,
        _before="max(IF(_stored, _position, NULL))",
        _after="max(_position)",
    )
    weight_expr = "int(_position = _after) - int(_stored AND _position <=> _before)"
    return (
        drop_deletes(with_latest_positions)
        .withColumn("weight", F.expr(weight_expr))
        .filter("weight != 0")
        .drop("_stored", "_position", "_before", "_after")
    )


def _summarize_latest_steps(history: DataFrame, key: str) -> KeySummary:
    agg_exprs = aliased_exprs(_rows="count(*)", _last=f"max({APPLY_ORDER_KEY})")
    return KeySummary.of(history.groupBy(key).agg(*agg_exprs), [key])


def _drop_superseded(changes: DataFrame, latest_steps: KeySummary) -> DataFrame:
    """Drop changes superseded by a later step for the same key.

    Only keys with multiple rows can be affected. Their number grows with the log, so a sort-merge
    join is always used.
    """
    multi_row_keys = latest_steps._replace(
        rows=latest_steps.rows.filter("_rows > 1").hint("merge")
    )
    return multi_row_keys.join(changes, "left_anti", _IS_SUPERSEDED)
