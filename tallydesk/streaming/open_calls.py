"""Streaming jobs that track open calls until a later change completes them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.expressions import aliased_exprs, select_with_pushdown_barrier
from tallydesk.functions.measures import is_call
from tallydesk.functions.times import elapsed_seconds
from tallydesk.operators.joins import join_key_summary
from tallydesk.operators.replay import drop_deletes
from tallydesk.schema import INTERACTIONS, TEXT, TIME
from tallydesk.sources.store import LayeredTableSpec, TableStore, upsert_table_spec
from tallydesk.sources.workspace import materialize
from tallydesk.streaming.job import StoreJob
from tallydesk.streaming.logs import parse_valid_changes

_ID = INTERACTIONS.key
_EVENTS_SPEC = LayeredTableSpec(
    {_ID: TEXT, "sent_at": TIME, "opens": "boolean"}, lambda df: df.distinct()
)
_MATCHES_SPEC = upsert_table_spec({_ID: TEXT}, {"opened_at": TIME, "closed_at": TIME})


def _extract_call_events(changes: DataFrame) -> DataFrame:
    """Extract timestamped events that open a call or close (end or delete) an interaction."""
    event_exprs = aliased_exprs(
        sent_at="timestamp", opens="interaction_end IS NULL AND action != 'delete'"
    )
    return (
        select_with_pushdown_barrier(
            changes, _ID, *event_exprs, is_call().alias("is_call")
        )
        .filter(f"{_ID} IS NOT NULL AND sent_at IS NOT NULL AND (is_call OR NOT opens)")
        .drop("is_call")
    )


class CallCompletion(StoreJob):
    """Matches each call's earliest open event with the earliest close event at or after it.

    An open event is a call without an end time; a close event is any add or update with one. Both
    use ``timestamp`` as the event time. All close events are retained, as table rows rather than
    an array per call, because a late, earlier open event could make any of them the match.
    """

    tables = {"events": _EVENTS_SPEC.keyed_by(_ID), "matches": _MATCHES_SPEC}

    def prepare(self, changes: DataFrame) -> DataFrame:
        return _extract_call_events(drop_deletes(parse_valid_changes(changes)))

    def update(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        self._match(store, store.stage("events", batch.distinct()), batch_id)

    def read(self) -> DataFrame:
        matches = self.open_store().read("matches").drop("batch_id")
        return matches.withColumn(
            "wait_seconds", elapsed_seconds("opened_at", "closed_at")
        )

    def _match(self, store: TableStore, new_events: DataFrame, batch_id: int) -> None:
        """Recompute matches for the calls affected by ``new_events`` that have an open event."""
        events = materialize(store.layers("events").matching(new_events))
        summary_exprs = aliased_exprs(
            _rows="count(*)", opened_at="min(sent_at) FILTER (WHERE opens)"
        )
        opened_calls = (
            events.groupBy(_ID).agg(*summary_exprs).filter("opened_at IS NOT NULL")
        )
        closed_at = "min(sent_at) FILTER (WHERE NOT opens AND sent_at >= opened_at)"
        matches = (
            join_key_summary(events, opened_calls, [_ID])
            .groupBy(_ID, "opened_at")
            .agg(*aliased_exprs(closed_at=closed_at, batch_id=f"{batch_id}L"))
        )
        store.stage("matches", matches)


class OverdueCallAlerts(CallCompletion):
    """Raises an alert for a call open longer than ``timeout``, and withdraws it when the call closes.

    A delete counts as a close event here, because a deleted call will never be completed.

    Alerts use event time (``timestamp``), so they do not depend on batching or arrival order:
    ``raised_at`` is the open time plus the timeout, and ``withdrawn_at`` is the close time. For a
    call that is still open, the wait is measured up to the maximum event time seen so far, and its
    alert is ``active``. If a late close event falls within the timeout, the alert is removed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = timedelta(hours=24)
    ) -> None:
        super().__init__(spark, folder)
        self._patience_seconds = int(timeout.total_seconds())

    def prepare(self, changes: DataFrame) -> DataFrame:
        return _extract_call_events(parse_valid_changes(changes))

    def update(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        new_events = store.stage("events", batch.distinct())
        self._match(store, new_events, batch_id)
        (max_event_time,) = new_events.selectExpr("unix_seconds(max(sent_at))").first()
        store.notes["clock"] = max(
            {store.notes.get("clock"), max_event_time} - {None}, default=None
        )

    def read(self) -> DataFrame:
        store = self.open_store()
        wait_end_expr = (
            f"coalesce(unix_seconds(closed_at), {store.notes.get('clock') or 0}L)"
        )
        calls = store.read("matches").selectExpr(
            _ID,
            "IF(closed_at IS NULL, 'active', 'withdrawn') AS status",
            "opened_at",
            f"timestamp_seconds(unix_seconds(opened_at) + {self._patience_seconds}L) AS raised_at",
            "closed_at AS withdrawn_at",
            f"{wait_end_expr} - unix_seconds(opened_at) AS wait_seconds",
        )
        return calls.filter(f"wait_seconds > {self._patience_seconds}L")
