"""Raw data sources: a snapshot and a change log per table, with all values as unparsed strings.

Two data folder layouts are supported:

- CSV: ``initial/<table>.csv`` and ``delta/<table>_*.csv``
- Parquet: ``<table>.parquet`` and ``<table>_delta.parquet``, where ``file_name`` identifies the
  source file of each change

Either layout may also include the switchboard's contact log, as ``contact_log.csv`` or ``.parquet``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.changes import has_month_code, month_code_of, parse_months
from tallydesk.functions.expressions import identifier, to_sql_literals, aliased_exprs
from tallydesk.schema import (
    CHANGE_COLUMNS,
    CONTACT_LOG,
    TEXT,
    Table,
    to_ddl,
    require_columns,
    to_string_ddl,
)
from tallydesk.session import empty_dataframe, once, run_concurrently
from tallydesk.sources.csv_files import read_csv, read_named_csvs
from tallydesk.sources.files import Files, join, literal_path
from tallydesk.sources.workspace import materialize


@dataclass(frozen=True)
class DataSource(ABC):
    """A view of a data folder as of first access, optionally filtered by month.

    If ``months`` is set, only change files with one of those month codes are included. Files with
    a code in ``skipped_months`` are always excluded. Each table's files are listed only once, so a
    file arriving mid-run cannot bypass validation.
    """

    spark: SparkSession
    folder: str
    months: frozenset[str] = frozenset()
    skipped_months: frozenset[str] = frozenset()

    # Whether every scan must parse entire records, regardless of the columns selected.
    is_text: ClassVar[bool] = False

    @abstractmethod
    def snapshot(self, table: Table) -> DataFrame:
        """Return the table's initial snapshot."""

    @abstractmethod
    def change_log(self, table: Table) -> DataFrame:
        """Return the rows of all the table's change files, with ``action`` and ``file_name``."""

    @abstractmethod
    def change_files(self, table: Table, file_names: Collection[str]) -> DataFrame:
        """Return the `change_log` rows from the given files."""

    @abstractmethod
    def file_names(self, table: Table) -> list[str]:
        """Return the table's change file names in the order they are applied."""

    @abstractmethod
    def check_columns(self, table: Table) -> None:
        """Raise if the snapshot lacks the key, or a change file lacks the key or ``action``."""

    @abstractmethod
    def signatures(self, table: Table) -> Mapping[str, str]:
        """Return a short fingerprint of each change file, used to detect modifications."""

    @abstractmethod
    def snapshot_signature(self, table: Table) -> str:
        """Return a short fingerprint of the snapshot, used to detect modifications."""

    @abstractmethod
    def contact_log(self) -> DataFrame:
        """Return the switchboard's contact log."""

    def of_all_months(self) -> DataSource:
        """Return this source without month filters."""
        month_filter = self.months or self.skipped_months
        return (
            replace(self, months=frozenset(), skipped_months=frozenset())
            if month_filter
            else self
        )

    def for_several_scans(self) -> DataSource:
        """Return an equivalent source optimized for scanning each table repeatedly."""
        return self

    def selects(self, file_name: str) -> bool:
        """Return whether a change file passes the month filters."""
        month_code = month_code_of(file_name)
        return (
            not self.months or month_code in self.months
        ) and month_code not in self.skipped_months


class CsvSource(DataSource):
    """CSV data source. Files for excluded months are never opened; headers are validated on read."""

    is_text = True

    @once
    def snapshot(self, table: Table) -> DataFrame:
        path = snapshot_path(self.folder, table)
        return _check_reserved_names(read_csv(self.spark, path, [table.key]), path)

    @once
    def change_log(self, table: Table) -> DataFrame:
        return self.change_files(table, self.file_names(table))

    def change_files(self, table: Table, file_names: Collection[str]) -> DataFrame:
        if not file_names:
            columns = [*self.snapshot(table).columns, *CHANGE_COLUMNS]
            return empty_dataframe(self.spark, to_string_ddl(columns))
        paths = [change_file_path(self.folder, name) for name in file_names]
        return read_named_csvs(self.spark, paths, [table.key, "action"])

    @once
    def file_names(self, table: Table) -> list[str]:
        listing = Files(self.spark, self.folder).entries(join(self.folder, "delta"))
        names = (entry.name for entry in listing)
        return [
            name for name in names if is_change_file(name, table) and self.selects(name)
        ]

    def check_columns(self, table: Table) -> None:
        run_concurrently(
            self.spark, lambda: self.snapshot(table), lambda: self.change_log(table)
        )

    @once
    def signatures(self, table: Table) -> Mapping[str, str]:
        files = Files(self.spark, self.folder)
        names = self.file_names(table)
        return {
            name: files.signature(change_file_path(self.folder, name)) for name in names
        }

    @once
    def snapshot_signature(self, table: Table) -> str:
        return Files(self.spark, self.folder).signature(
            snapshot_path(self.folder, table)
        )

    def contact_log(self) -> DataFrame:
        return read_csv(self.spark, contact_log_path(self.folder), CONTACT_LOG.columns)

    def for_several_scans(self) -> DataSource:
        return _CachedCsvSource(
            self.spark, self.folder, self.months, self.skipped_months
        )


class _CachedCsvSource(CsvSource):
    """CSV source that is parsed once and materialized as Parquet to enable column pruning."""

    @once
    def snapshot(self, table: Table) -> DataFrame:
        return materialize(super().snapshot(table))

    @once
    def change_log(self, table: Table) -> DataFrame:
        changes = super().change_log(table)
        return materialize(changes) if self.file_names(table) else changes


class ParquetSource(DataSource):
    """Parquet data source. Missing declared columns are null; undeclared columns are preserved."""

    @once
    def snapshot(self, table: Table) -> DataFrame:
        df = self._scan(table.name, table.columns)
        return _check_reserved_names(df, self._path(table.name))

    @once
    def change_log(self, table: Table) -> DataFrame:
        changes = self._scan(f"{table.name}_delta", table.log_columns)
        if self.months:
            changes = changes.filter(has_month_code(self.months))
        if self.skipped_months:
            changes = changes.filter(~has_month_code(self.skipped_months))
        return changes

    def change_files(self, table: Table, file_names: Collection[str]) -> DataFrame:
        return self.change_log(table).filter(
            f"file_name IN ({to_sql_literals(file_names) or 'NULL'})"
        )

    @once
    def file_names(self, table: Table) -> list[str]:
        names = self.change_log(table).select("file_name").distinct()
        return sorted(row.file_name for row in names.collect())

    def check_columns(self, table: Table) -> None:
        required_by_dataset = {
            table.name: [table.key],
            f"{table.name}_delta": [table.key, *CHANGE_COLUMNS],
        }
        for name, required in required_by_dataset.items():
            require_columns(self._columns(name), required, self._path(name))

    @once
    def signatures(self, table: Table) -> Mapping[str, str]:
        """Return a checksum of each change file's rows, since all files share one Parquet table."""
        changes = self.change_log(table)
        hash_inputs = ", ".join(
            f"{name}, {name} IS NULL" for name in map(identifier, changes.columns)
        )
        checksum = aliased_exprs(
            checksum=f"string(sum(CAST(xxhash64({hash_inputs}) AS decimal(20))))"
        )
        return dict(changes.groupBy("file_name").agg(*checksum).collect())

    @once
    def snapshot_signature(self, table: Table) -> str:
        return Files(self.spark, self.folder).signature(self._path(table.name))

    def contact_log(self) -> DataFrame:
        return self._scan(CONTACT_LOG.name, CONTACT_LOG.columns)

    def _path(self, name: str) -> str:
        return join(self.folder, f"{name}.parquet")

    @once
    def _columns(self, name: str) -> dict[str, str]:
        path = literal_path(self._path(name))
        return dict(self.spark.read.parquet(path, mergeSchema=True).dtypes)

    def _scan(self, name: str, declared_columns: Iterable[str]) -> DataFrame:
        stored_types = {
            column: dtype
            for column, dtype in self._columns(name).items()
            if dtype != "void"
        }
        schema = to_ddl(dict.fromkeys(declared_columns, TEXT) | stored_types)
        return self.spark.read.schema(schema).parquet(literal_path(self._path(name)))


def _check_reserved_names(snapshot: DataFrame, path: str) -> DataFrame:
    if reserved := sorted(CHANGE_COLUMNS.keys() & map(str.lower, snapshot.columns)):
        raise ValueError(f"{path} has a column {reserved[0]}, which is reserved")
    return snapshot


def open_source(
    spark: SparkSession,
    folder: str,
    months: str | Iterable[str] = (),
    skipped_months: str | Iterable[str] = (),
) -> DataSource:
    """Open a data folder, detecting its layout. An empty month list selects all change files."""
    files = Files(spark, folder)
    if not files.exists(str(folder)):
        raise FileNotFoundError(f"there is no data folder {folder}")
    source_class = CsvSource if files.exists(join(folder, "initial")) else ParquetSource
    return source_class(
        spark, str(folder), parse_months(months), parse_months(skipped_months)
    )


def snapshot_path(folder: str, table: Table) -> str:
    """Return the path of a table's snapshot in the CSV layout."""
    return join(folder, "initial", f"{table.name}.csv")


def change_file_path(folder: str, file_name: str) -> str:
    """Return the path of a change file in the CSV layout."""
    return join(folder, "delta", file_name)


def contact_log_path(folder: str) -> str:
    """Return the path of the contact log in the CSV layout."""
    return join(folder, f"{CONTACT_LOG.name}.csv")


def is_change_file(file_name: str, table: Table) -> bool:
    """Return whether a file name matches ``<table>_*.csv``."""
    is_basename = "/" not in file_name
    return (
        is_basename
        and file_name.startswith(f"{table.name}_")
        and file_name.endswith(".csv")
    )
