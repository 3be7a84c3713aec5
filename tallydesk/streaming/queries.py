"""Streaming jobs exposed as queries. Each replays a data directory's change log through a new job.

The log is split into several batches, and the job restarts from its checkpoint between them. Each
query returns the job's final stored output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators.joins import union_all
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import INTERACTIONS, TABLES, Table
from tallydesk.session import parallel_map
from tallydesk.sources.deliveries import open_source
from tallydesk.sources.inbox import read_inbox
from tallydesk.streaming.catalog import JOBS
from tallydesk.streaming.feed import replay_log_in_batches, hash_batch_number
from tallydesk.streaming.logs import ChangeIngest
from tallydesk.streaming.uploads import UploadedInteractions


def stream_current_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current interactions from a stream of out-of-order changes."""
    return _replay_job(spark, data_dir, "current-interactions")


def stream_support_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the report incrementally from a stream of interaction changes."""
    return _replay_job(spark, data_dir, "current-report")


def stream_ingest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four tables' changes into typed logs and quarantines, and return the row counts."""
    source = open_source(spark, data_dir)

    def ingest(table: Table) -> DataFrame:
        create_job = partial(ChangeIngest, spark, table=table)
        change_log = source.change_log(table).select(*table.log_columns)
        return replay_log_in_batches(
            change_log, create_job, hash_batch_number()
        ).row_counts()

    return union_all(parallel_map(spark, ingest, TABLES))


def stream_distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid interaction changes, including those from redelivered files."""
    return _replay_job(spark, data_dir, "distinct-changes")


def stream_labeled_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming interactions with their month and current center name and department."""
    return _replay_job(spark, data_dir, "labeled-changes")


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new interactions per center and hour."""
    return _replay_job(spark, data_dir, "hourly-volume")


def stream_agent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each agent's new interactions into sessions of continuous activity."""
    return _replay_job(spark, data_dir, "agent-sessions")


def stream_open_call_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each open call with the later change that completes it."""
    return _replay_job(spark, data_dir, "call-completion")


def stream_overdue_call_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active and withdrawn alerts for calls left open for more than a day."""
    return _replay_job(spark, data_dir, "overdue-calls")


def stream_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current interactions from a stream of uploaded CSV and JSON files."""

    def create_job(folder: str) -> UploadedInteractions:
        job = UploadedInteractions(spark, folder)
        job.load_snapshot(open_star_schema(spark, data_dir).current(INTERACTIONS))
        return job

    return replay_log_in_batches(
        read_inbox(spark, data_dir), create_job, hash_batch_number()
    ).read()


def _replay_job(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    star = open_star_schema(spark, data_dir)
    change_log = star.deliveries.change_log(INTERACTIONS).select(
        *INTERACTIONS.log_columns
    )
    return replay_log_in_batches(
        change_log, partial(JOBS[job], star), hash_batch_number()
    ).read()
