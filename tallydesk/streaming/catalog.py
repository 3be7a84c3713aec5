"""Registry of factories that create the interaction streaming jobs for a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallydesk.plans.star import SourceStarSchema
from tallydesk.schema import CATEGORIES, CENTERS, INTERACTIONS, Table
from tallydesk.session import parallel_map
from tallydesk.sources.deliveries import CsvSource
from tallydesk.sources.files import join
from tallydesk.sources.workspace import materialize
from tallydesk.streaming.activity import AgentSessions, HourlyVolume
from tallydesk.streaming.job import StreamJob
from tallydesk.streaming.logs import ChangeIngest, DistinctChanges, LabeledChanges
from tallydesk.streaming.open_calls import CallCompletion, OverdueCallAlerts
from tallydesk.streaming.sources import CsvChangeLoader, read_change_stream
from tallydesk.streaming.tables import CurrentReport, CurrentTable


def current_interactions(star: SourceStarSchema, folder: str) -> CurrentTable:
    """Create the job that maintains the current interactions, seeded from the source snapshot."""
    job = CurrentTable(star.spark, folder)
    job.load_snapshot(star.snapshot(INTERACTIONS))
    return job


def current_report(star: SourceStarSchema, folder: str) -> CurrentReport:
    """Create the job that maintains the report, using the final dimension labels as of startup."""
    job = CurrentReport(
        star.spark, folder, *_materialize_lookups(star.spark, star.final)
    )
    job.load_snapshot(star.snapshot(INTERACTIONS))
    return job


def labeled_changes(star: SourceStarSchema, folder: str) -> LabeledChanges:
    """Create the job that enriches changes with the centers and categories as of startup."""
    return LabeledChanges(
        star.spark, folder, *_materialize_lookups(star.spark, star.current)
    )


JOBS: dict[str, Callable[[SourceStarSchema, str], StreamJob]] = {
    "current-interactions": current_interactions,
    "current-report": current_report,
    "labeled-changes": labeled_changes,
    "ingest": lambda star, folder: ChangeIngest(star.spark, folder, INTERACTIONS),
    "distinct-changes": lambda star, folder: DistinctChanges(star.spark, folder),
    "hourly-volume": lambda star, folder: HourlyVolume(star.spark, folder),
    "agent-sessions": lambda star, folder: AgentSessions(star.spark, folder),
    "call-completion": lambda star, folder: CallCompletion(star.spark, folder),
    "overdue-calls": lambda star, folder: OverdueCallAlerts(star.spark, folder),
}


def run_stream_job(
    star: SourceStarSchema, job: StreamJob, trigger_interval: str | None = None
) -> None:
    """Run a job on the interaction changes added to the data directory since its last run.

    If ``trigger_interval`` is set, the job keeps running. A Parquet log must be a directory.
    """

    def run(consumer: StreamJob, stream: DataFrame) -> None:
        if trigger_interval:
            consumer.start(stream, trigger_interval)
        else:
            consumer.catch_up(stream)

    data_dir = star.deliveries.folder
    if isinstance(star.deliveries, CsvSource):
        loader = CsvChangeLoader(star.spark, join(job.folder, "intake"), INTERACTIONS)
        run(loader, loader.arriving_files(data_dir))
        run(job, loader.changes())
    else:
        log_path = join(data_dir, f"{INTERACTIONS.name}_delta.parquet")
        run(job, read_change_stream(star.spark, log_path, INTERACTIONS))


def _materialize_lookups(
    spark: SparkSession, load_table: Callable[[Table], DataFrame]
) -> list[DataFrame]:
    """Materialize the centers and categories to avoid replaying their changes in every batch."""
    return parallel_map(
        spark, lambda table: materialize(load_table(table)), (CENTERS, CATEGORIES)
    )
