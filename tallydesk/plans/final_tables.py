"""Stage one: build and publish the final tables from snapshots and change files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from tallydesk.functions.cells import parse_column
from tallydesk.functions.expressions import identifier, aliased_exprs
from tallydesk.functions.times import LOCAL_ZONE
from tallydesk.operators.replay import invalid_changes, replay_changes
from tallydesk.plans.gate import validate_actions
from tallydesk.plans.star import SourceStarSchema, parse_remaining_columns
from tallydesk.schema import CHANGE_COLUMNS, TABLES, TIME, Table
from tallydesk.session import parallel_map, run_concurrently
from tallydesk.sources.deliveries import open_source
from tallydesk.sources.files import Files, join
from tallydesk.sources.formats import (
    check_format,
    infer_format,
    read_table,
    write_table,
)

log = logging.getLogger(__name__)

_STATUS_COMPLETE = "complete"


class HalfPublishedError(RuntimeError):
    """Raised when a run has started overwriting the final tables but has not finished."""


@dataclass(frozen=True)
class PublishStats:
    """Row count and per-column counts of unparseable timestamps for a published table."""

    rows: int
    unreadable_times: Mapping[str, int]


def final_path(out_dir: str, table: Table, file_format: str) -> str:
    """Return the output path of a final table."""
    return join(out_dir, f"{table.name}_final.{check_format(file_format)}")


def quarantine_path(out_dir: str, table: Table, file_format: str) -> str:
    """Return the quarantine path for a table's invalid changes."""
    return join(out_dir, "quarantine", f"{table.name}.{check_format(file_format)}")


def build_final_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    file_format: str = "csv",
    months: str | Iterable[str] = "",
    *,
    quarantine: bool = False,
    tables: Sequence[Table] = TABLES,
    zone: str = LOCAL_ZONE,
) -> dict[str, PublishStats]:
    """Publish ``<table>_final.<format>`` for each table, replacing earlier output.

    ``months`` lists the month codes of the change files to apply; an empty list applies them all.
    An invalid action fails the run, unless ``quarantine`` is set: then such changes are written,
    unchanged and with their file names, to `quarantine_path`. Every check comes before the first
    write, so a refused run leaves earlier output intact. Unreadable times become null and are
    reported without failing the run.
    """
    check_format(file_format)
    star = SourceStarSchema(open_source(spark, data_dir, months).for_several_scans())
    parallel_map(spark, star.deliveries.check_columns, tables)
    if not quarantine:
        validate_actions(star.deliveries, tables)

    def publish(table: Table) -> PublishStats:
        observation = Observation()
        _write_final(
            _observe_final_rows(star, table, observation),
            final_path(out_dir, table, file_format),
            zone,
        )
        return _build_publish_stats(table, observation)

    def write_quarantine(table: Table) -> None:
        invalid_df = invalid_changes(star.deliveries.change_log(table))
        write_table(invalid_df, quarantine_path(out_dir, table, file_format))

    writers = [publish, write_quarantine] if quarantine else [publish]
    with _track_publish_status(spark, out_dir, tables, file_format):
        results = run_concurrently(
            spark, *(partial(write, table) for write in writers for table in tables)
        )
    return {table.name: stats for table, stats in zip(tables, results)}


def publish_final_tables(
    spark: SparkSession,
    final_rows: Callable[[Table], DataFrame],
    out_dir: str,
    file_format: str,
    zone: str = LOCAL_ZONE,
) -> None:
    """Publish each table using rows supplied by ``final_rows``, for example from stored tables."""

    def publish(table: Table) -> None:
        _write_final(final_rows(table), final_path(out_dir, table, file_format), zone)

    with _track_publish_status(spark, out_dir, TABLES, file_format):
        parallel_map(spark, publish, TABLES)


def update_snapshot(
    snapshot_path: str, changes: DataFrame, table: Table, out_dir: str
) -> str:
    """Apply typed valid changes to a snapshot in any format, and publish it in the same format.

    Columns outside the declared schema are kept as separate columns, and are null for change rows
    that lack them. Blanks are not filled and ids are not repaired. Returns the output path.
    """
    snapshot = read_table(changes.sparkSession, snapshot_path, table.columns)
    path = join(out_dir, f"{table.name}.{infer_format(snapshot_path)}")
    if path == snapshot_path.rstrip("/"):
        raise ValueError(f"{snapshot_path} cannot be replaced while it is being read")
    write_table(
        replay_changes(snapshot, changes, table.key).drop(*CHANGE_COLUMNS),
        path,
        compact=True,
    )
    return path


def read_final_table(
    spark: SparkSession,
    out_dir: str,
    table: Table,
    file_format: str,
    required: Iterable[str] = (),
) -> DataFrame:
    """Read a final table with its declared types, selecting only ``required`` columns if given.

    Raises `HalfPublishedError` if the run that last wrote it has not finished all its tables.
    """
    files = Files(spark, out_dir)
    status_path = _status_path(out_dir, table, file_format)
    path = final_path(out_dir, table, file_format)
    required = list(required)
    if files.exists(status_path) and files.read_text(status_path) != _STATUS_COMPLETE:
        raise HalfPublishedError(f"the run that last wrote {path} has not finished")
    rows = read_table(spark, path, table.columns, required, search=not required)
    return rows.select(*required) if required else rows


def _write_final(rows: DataFrame, path: str, zone: str) -> None:
    null_value, compact = "", True
    write_table(rows, path, zone, null_value, compact)


def _status_path(out_dir: str, table: Table, file_format: str) -> str:
    return join(out_dir, "_status", f"{table.name}.{file_format}")


@contextmanager
def _track_publish_status(
    spark: SparkSession, out_dir: str, tables: Sequence[Table], file_format: str
) -> Iterator[None]:
    """Mark all tables as being written on entry, and as complete only if the block succeeds."""
    files = Files(spark, out_dir)

    def set_status(status: str) -> None:
        for table in tables:
            files.set_text(_status_path(out_dir, table, file_format), status)

    set_status("writing")
    yield
    set_status(_STATUS_COMPLETE)


def _observe_final_rows(
    star: SourceStarSchema, table: Table, observation: Observation
) -> DataFrame:
    """Return a table's final rows, observing row and unparseable timestamp counts on write."""
    star.prepare(table)
    raw_df = star.surviving_as_delivered(table).drop(*CHANGE_COLUMNS)
    flag_cols = {
        name: f"_given_{name}"
        for name in table.columns_of(TIME)
        if name in raw_df.columns
    }
    flagged_df = raw_df.withColumns(
        {flag_cols[name]: parse_column(name).isNotNull() for name in flag_cols}
    )
    parsed_df = parse_remaining_columns(flagged_df, table)
    error_exprs = {
        name: f"count_if({flag_cols[name]} AND {identifier(name)} IS NULL)"
        for name in flag_cols
    }
    metrics = aliased_exprs(rows="count(*)", **error_exprs)
    return (
        star.finalize(table, parsed_df)
        .observe(observation, *metrics)
        .drop(*flag_cols.values())
    )


def _build_publish_stats(table: Table, observation: Observation) -> PublishStats:
    metrics = dict(observation.get)
    row_count = metrics.pop("rows")
    for column, count in metrics.items():
        if count:
            log.warning(
                "%s.%s: %d unreadable times published as null",
                table.name,
                column,
                count,
            )
    return PublishStats(row_count, metrics)
