"""Streaming aggregations of new interactions: hourly volume and agent sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs, select_with_pushdown_barrier
from tallydesk.functions.measures import is_call
from tallydesk.functions.times import hour_start
from tallydesk.operators.intervals import with_session_id, with_time_bucket
from tallydesk.operators.joins import union_all
from tallydesk.schema import COUNT, TEXT, TIME
from tallydesk.sources.store import TableStore, upsert_table_spec, additive_table_spec
from tallydesk.sources.workspace import materialize
from tallydesk.streaming.job import StoreJob
from tallydesk.streaming.logs import parse_valid_changes

_HOURLY_VOLUME_SPEC = upsert_table_spec(
    {"contact_center_id": TEXT, "hour_start": TIME},
    {"interactions": COUNT, "calls": COUNT, "sent_open": COUNT},
)
_SESSION_COUNTS = {"interactions": COUNT, "calls": COUNT}
_SESSIONS_SPEC = additive_table_spec(
    {"agent_id": TEXT, "first_start": TIME, "last_start": TIME}, _SESSION_COUNTS
)


def _filter_new_interactions(changes: DataFrame) -> DataFrame:
    """Return the valid adds that have a parseable start time, with an ``is_call`` flag."""
    adds = (
        parse_valid_changes(changes)
        .filter("action = 'add'")
        .withColumn("is_call", is_call())
    )
    columns = (
        "agent_id",
        "contact_center_id",
        "interaction_start",
        "interaction_end",
        "is_call",
    )
    return select_with_pushdown_barrier(adds, *columns).filter(
        "interaction_start IS NOT NULL"
    )


class HourlyVolume(StoreJob):
    """Counts new interactions per center and UTC hour. Each batch upserts only the changed hours."""

    tables = {"hours": _HOURLY_VOLUME_SPEC}

    def prepare(self, changes: DataFrame) -> DataFrame:
        count_exprs = aliased_exprs(
            interactions="count(*)",
            calls="count_if(is_call)",
            sent_open="count_if(interaction_end IS NULL)",
        )
        with_hour = _filter_new_interactions(changes).withColumn(
            "hour_start", hour_start("interaction_start")
        )
        return with_hour.groupBy("contact_center_id", "hour_start").agg(*count_exprs)

    def update(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        store.stage("hours", batch.selectExpr("*", f"{batch_id}L AS batch_id"))

    def read(self) -> DataFrame:
        return self.open_store().read("hours").drop("batch_id")


class AgentSessions(StoreJob):
    """Sessionizes each agent's new interactions, splitting on gaps longer than ``gap_minutes``.

    A late row may extend an existing session or merge two. Sessions are recomputed only for the
    agents in the batch, and only changed sessions are written, by retracting the old rows and
    adding the new ones.
    """

    tables = {"sessions": _SESSIONS_SPEC.keyed_by("agent_id")}

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, folder)
        self._gap_seconds = 60 * gap_minutes

    def prepare(self, changes: DataFrame) -> DataFrame:
        agent_interactions = _filter_new_interactions(changes).filter(
            "agent_id IS NOT NULL"
        )
        return agent_interactions.select("agent_id", "interaction_start", "is_call")

    def update(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        new_intervals = materialize(
            with_time_bucket(batch, "interaction_start", self._gap_seconds)
            .groupBy("agent_id", "slot")
            .agg(
                *aliased_exprs(
                    first_start="min(interaction_start)",
                    last_start="max(interaction_start)",
                    interactions="count(*)",
                    calls="count_if(is_call)",
                )
            )
            .drop("slot")
        )
        existing_sessions = _SESSIONS_SPEC.fold(
            store.layers("sessions").matching(new_intervals)
        )
        intervals = union_all([existing_sessions, new_intervals])
        merged_sessions = (
            with_session_id(
                intervals, ["agent_id"], "first_start", "last_start", self._gap_seconds
            )
            .groupBy("agent_id", "chain")
            .agg(
                *aliased_exprs(
                    first_start="min(first_start)",
                    last_start="max(last_start)",
                    interactions="sum(interactions)",
                    calls="sum(calls)",
                )
            )
        )
        retractions = existing_sessions.withColumns(
            {name: F.negative(name) for name in _SESSION_COUNTS}
        )
        store.stage(
            "sessions", _SESSIONS_SPEC.fold(union_all([merged_sessions, retractions]))
        )

    def read(self) -> DataFrame:
        return self.open_store().read("sessions")
