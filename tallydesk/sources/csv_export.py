"""Export source data to a directory in the CSV layout, preserving raw values."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.schema import TABLES, Table, to_string_ddl
from tallydesk.session import empty_dataframe, run_concurrently
from tallydesk.sources.csv_files import csv_writer, read_named_csvs
from tallydesk.sources.deliveries import (
    DataSource,
    change_file_path,
    contact_log_path,
    is_change_file,
    snapshot_path,
)
from tallydesk.sources.files import Files, join

log = logging.getLogger(__name__)


def export_as_csv(
    source: DataSource, out_dir: str, tables: Sequence[Table] = TABLES
) -> str:
    """Export source data in the CSV layout to the new directory ``out_dir`` and return its path."""
    CsvExport(source.spark, out_dir).copy(source, tables)
    return out_dir


@dataclass(frozen=True)
class CsvExport:
    """Data directory writer. Files are staged, then moved into place; existing ones are skipped."""

    spark: SparkSession
    folder: str

    def claim(self, purpose: str) -> None:
        """Reserve the directory; raise unless it is empty or its marker has the same ``purpose``."""
        fs = Files(self.spark, self.folder)
        marker_path = join(self.folder, "_export")
        if not fs.exists(marker_path) and not fs.entries(self.folder):
            fs.write_text(marker_path, purpose)
        if not fs.exists(marker_path) or fs.read_text(marker_path) != purpose:
            raise FileExistsError(f"{self.folder} holds something other than {purpose}")

    def copy(self, source: DataSource, tables: Sequence[Table]) -> None:
        """Export the snapshots and change files of the given tables."""
        readers_by_writer = {
            self.write_log: source.change_log,
            self.write_snapshot: source.snapshot,
        }
        tasks = (
            partial(write, t, read(t))
            for write, read in readers_by_writer.items()
            for t in tables
        )
        run_concurrently(self.spark, *tasks)

    def write_snapshot(self, table: Table, df: DataFrame) -> None:
        """Write a table's initial snapshot."""
        self._write(df, snapshot_path(self.folder, table))

    def write_contact_log(self, df: DataFrame) -> None:
        """Write the switchboard's contact log."""
        self._write(df, contact_log_path(self.folder))

    def write_log(
        self, table: Table, df: DataFrame, file_names: Iterable[str] = ()
    ) -> None:
        """Split a change log into its files with a single partitioned write and no shuffle.

        Any of ``file_names`` without rows are written header-only. A file whose name does not
        match ``<table>_*.csv`` is still written, under an escaped name that jobs ignore.
        """
        fs = Files(self.spark, self.folder)
        staging_dir = self._draft()
        csv_writer(df).partitionBy("file_name").save(staging_dir)
        for entry in fs.entries(staging_dir):
            name = unquote(entry.name.removeprefix("file_name="))
            if not is_change_file(name, table):
                log.warning(
                    "%r is not named %s_*.csv, so jobs will skip it", name, table.name
                )
            if not fs.exists(target_path := self._change_file(table, name)):
                fs.move(entry.path, target_path)
        for name in file_names:
            self._write(df.drop("file_name").limit(0), self._change_file(table, name))

    def read_log(self, table: Table) -> DataFrame:
        """Read back everything `write_log` wrote, restoring each row's original file name."""
        prefix = _skipped_prefix(table)
        paths = [
            entry.path
            for entry in Files(self.spark, self.folder).entries(
                join(self.folder, "delta")
            )
            if is_change_file(entry.name, table) or entry.name.startswith(prefix)
        ]
        if not paths:
            return empty_dataframe(self.spark, to_string_ddl(table.log_columns))
        stored_name = F.col("file_name")
        decoded_name = F.url_decode(F.substr(stored_name, F.lit(len(prefix) + 1)))
        original_name = F.when(stored_name.startswith(prefix), decoded_name).otherwise(
            stored_name
        )
        return read_named_csvs(self.spark, paths).withColumn("file_name", original_name)

    def _change_file(self, table: Table, name: str) -> str:
        is_valid_name = is_change_file(name, table)
        stored_name = (
            name if is_valid_name else _skipped_prefix(table) + quote(name, safe="")
        )
        return change_file_path(self.folder, stored_name)

    def _write(self, df: DataFrame, path: str) -> None:
        fs = Files(self.spark, self.folder)
        staging_dir = self._draft()
        if not fs.exists(path):
            csv_writer(df).save(staging_dir)
            fs.move(staging_dir, path)

    def _draft(self) -> str:
        return join(self.folder, "_draft", uuid.uuid4().hex)


def _skipped_prefix(table: Table) -> str:
    return f"skipped-{table.name}-"
