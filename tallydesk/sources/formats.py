"""Read and write published tables as CSV, JSON or Parquet, based on the path's extension.

Values round-trip identically in every format. Text formats write timestamps in local time with a
UTC offset; Parquet stores them as instants.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.cells import (
    PUBLISHED_TIME,
    get_json_read_types,
    format_plain_decimal,
    parse_columns,
    parse_json_columns,
)
from tallydesk.functions.expressions import identifier
from tallydesk.functions.times import (
    LOCAL_ZONE,
    local_timestamp_write_options,
    to_writable_timestamp,
)
from tallydesk.schema import NUMBER, TEXT, TIME, to_ddl, require_columns
from tallydesk.session import empty_dataframe
from tallydesk.sources.csv_files import csv_writer, read_csv
from tallydesk.sources.files import Files, literal_path

log = logging.getLogger(__name__)

FORMATS = ("csv", "json", "parquet")

# Writer options for large tables. JSON repeats field names in every record, so it compresses well
# with gzip. Gzip files are not splittable, so part files are kept small.
COMPACT_OPTIONS = {
    "csv": {},
    "json": {"compression": "gzip", "maxRecordsPerFile": "250000"},
    "parquet": {"compression": "zstd"},
}


class UnsupportedFormatError(ValueError):
    """Raised when a format or file extension is not in `FORMATS`."""


def check_format(file_format: str) -> str:
    """Return ``file_format`` if it is supported, else raise `UnsupportedFormatError`."""
    if file_format not in FORMATS:
        raise UnsupportedFormatError(
            f"{file_format!r} is not one of {', '.join(FORMATS)}"
        )
    return file_format


def infer_format(path: str) -> str:
    """Infer the file format from a path's extension and check that it is supported."""
    return check_format(path.rstrip("/").rpartition(".")[2])


def write_table(
    frame: DataFrame,
    path: str,
    zone: str = LOCAL_ZONE,
    blank: str = "",
    compact: bool = False,
) -> None:
    """Write ``frame`` as a folder of part files at ``path``, replacing earlier output.

    CSV shows nulls as ``blank``. JSON has one record per line, so that it can be read in parallel,
    and includes null fields. A ``compact`` table is written with `COMPACT_OPTIONS`.
    """
    file_format = infer_format(path)
    timestamp_columns = {
        name: to_writable_timestamp(name, zone)
        for name, dtype in frame.dtypes
        if dtype == TIME
    }
    if file_format == "csv":
        numeric_columns = {
            name: format_plain_decimal(name)
            for name, dtype in frame.dtypes
            if dtype == NUMBER
        }
        writer = csv_writer(frame.withColumns(timestamp_columns | numeric_columns))
        writer.options(nullValue=blank, **local_timestamp_write_options(zone))
    elif file_format == "json":
        writer = frame.withColumns(timestamp_columns).write.format("json")
        writer.options(ignoreNullFields=False, **local_timestamp_write_options(zone))
    else:
        writer = frame.write.format("parquet")
    if compact:
        writer.options(**COMPACT_OPTIONS[file_format])
    writer.mode("overwrite").save(path)


def read_table(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    required: Iterable[str] = (),
    search: bool = True,
) -> DataFrame:
    """Read the file or folder at ``path``, parsing columns according to ``column_types``.

    JSON may be line-delimited or contain one array of records per file. Undeclared columns are
    preserved, with their stored types for Parquet and as strings otherwise. ``search`` enables an
    extra pass to discover those present in only some JSON records or Parquet part files. Raises if
    a required column is missing.
    """
    file_format = infer_format(path)
    column_types = {
        name: PUBLISHED_TIME if dtype == TIME else dtype
        for name, dtype in column_types.items()
    }
    if file_format == "csv":
        return parse_columns(read_csv(spark, path, required), column_types)
    if file_format == "json":
        return _read_json(spark, path, column_types, list(required), search)
    df = spark.read.parquet(literal_path(path), mergeSchema=search)
    require_columns(df.columns, required, path)
    return parse_columns(df, column_types)


def read_parquet_or_empty(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read exactly ``columns`` from Parquet, or return an empty DataFrame if ``path`` is missing."""
    if not Files(spark, path).exists(path):
        return empty_dataframe(spark, to_ddl(columns))
    df = spark.read.schema(to_ddl(columns)).parquet(literal_path(path))
    return df.select(*map(identifier, columns))


def _read_json(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    required: list[str],
    search: bool,
) -> DataFrame:
    options = {"multiLine": _contains_json_arrays(spark, path), "mode": "FAILFAST"}

    def read_with_schema(schema: Mapping[str, str]) -> DataFrame:
        return (
            spark.read.schema(to_ddl(schema))
            .options(**options)
            .json(literal_path(path))
        )

    if required:
        require_columns(
            _find_present_fields(read_with_schema(dict.fromkeys(required, "variant"))),
            required,
            path,
        )
    if search:
        column_types = {
            **column_types,
            **dict.fromkeys(
                _find_undeclared_fields(spark, path, column_types, options), TEXT
            ),
        }
    return parse_json_columns(
        read_with_schema(get_json_read_types(column_types)), column_types
    )


def _find_undeclared_fields(
    spark: SparkSession,
    path: str,
    declared_columns: Iterable[str],
    options: Mapping[str, object],
) -> list[str]:
    """Return the undeclared fields found in any record.

    Names are deduplicated case-insensitively, since a table's columns cannot differ only in case.
    """
    case_sensitive_session = spark.newSession()
    case_sensitive_session.conf.set("spark.sql.caseSensitive", "true")
    fields = (
        case_sensitive_session.read.options(**options)
        .json(literal_path(path), primitivesAsString=True)
        .columns
    )
    canonical_names = {name.lower(): name for name in [*fields, *declared_columns]}
    if ignored_fields := sorted(set(fields) - set(canonical_names.values())):
        log.warning(
            "%s: %s ignored, as other fields differ only in case",
            path,
            ", ".join(ignored_fields),
        )
    return [
        name
        for name in canonical_names.values()
        if name and name not in declared_columns
    ]


def _find_present_fields(records: DataFrame) -> list[str]:
    """Return the variant columns present in at least one record, even as a JSON null.

    Returns all columns if there are no records. The first record usually has every field, so the
    remaining records are scanned only for the fields it is missing.
    """
    presence_exprs = {
        name: f"{identifier(name)} IS NOT NULL" for name in records.columns
    }
    first_row_flags = records.selectExpr(*presence_exprs.values()).first() or [
        True
    ] * len(presence_exprs)
    return [
        name
        for name, in_first_row in zip(presence_exprs, first_row_flags)
        if in_first_row or not records.filter(presence_exprs[name]).isEmpty()
    ]


def _contains_json_arrays(spark: SparkSession, path: str) -> bool:
    files = Files(spark, path)
    for part_file in files.entries(path):
        with closing(files.chunks(part_file.path)) as chunks:
            if leading_bytes := next(filter(None, map(bytes.lstrip, chunks)), None):
                return leading_bytes.startswith(b"[")
    return False
