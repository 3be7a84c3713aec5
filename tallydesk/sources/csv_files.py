"""Read and write CSV tables. A table is a single file or a directory of part files.

Spark maps columns by position across the files of a scan, which would silently swap reordered
columns. Each table's header is therefore read first, and only tables with the same layout share a
scan.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import closing
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.expressions import (
    to_sql_literals,
    aliased_exprs,
    select_with_pushdown_barrier,
)
from tallydesk.operators.joins import union_all
from tallydesk.schema import require_columns
from tallydesk.session import parallel_map
from tallydesk.sources.csv_records import (
    split_cells_sql,
    split_records_sql,
    split_files,
    whole_files,
)
from tallydesk.sources.files import Files

# Files up to this size are read whole by a single task. Larger files are split across tasks, at
# the cost of a second scan. Both strategies produce the same rows.
WHOLE_FILE_BYTES = 64 << 20

# RFC 4180: quotes inside a quoted field are doubled, and surrounding whitespace is preserved. The
# record limit normally keeps part files small enough to be read whole.
_WRITER_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "250000",
}


class _CsvLayout(NamedTuple):
    header: tuple[str, ...]
    is_folder: bool
    has_large_file: bool

    @property
    def columns(self) -> list[str]:
        """Column names from the header, with empty names replaced by ``column_<position>``."""
        return [
            name or f"column_{position}"
            for position, name in enumerate(self.header, start=1)
        ]


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves spaces, quotes, backslashes and line breaks."""
    return df.write.format("csv").options(**_WRITER_OPTIONS)


def read_csv(spark: SparkSession, path: str, required: Iterable[str] = ()) -> DataFrame:
    """Read a table as strings, with empty fields as null. Raise if a required column is missing."""
    return _scan(spark, [path], _inspect_layout(spark, path, required))


def read_named_csvs(
    spark: SparkSession,
    paths: Sequence[str],
    required: Sequence[str] = (),
    named_within: str | None = None,
) -> DataFrame:
    """Read and union tables by column name, adding each row's table name as ``file_name``.

    If some paths are individual part files, ``named_within`` names the tables' parent directory.
    """
    paths_by_layout = defaultdict(list)
    layouts = parallel_map(
        spark, lambda path: _inspect_layout(spark, path, required), paths
    )
    for path, layout in zip(paths, layouts):
        if "file_name" in map(str.lower, layout.header):
            raise ValueError(f"{path} has a column file_name, which is reserved")
        paths_by_layout[layout].append(path)
    return union_all(
        _scan(
            spark,
            layout_paths,
            layout,
            _table_name(layout, named_within).alias("file_name"),
        )
        for layout, layout_paths in paths_by_layout.items()
    )


def _table_name(layout: _CsvLayout, parent_dir: str | None) -> Column:
    substring_args = (
        (f"/{parent_dir}/", -1) if parent_dir else ("/", -2 if layout.is_folder else -1)
    )
    encoded_name = F.substring_index(F.substring_index("file", *substring_args), "/", 1)
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def _scan(
    spark: SparkSession, paths: Sequence[str], layout: _CsvLayout, *of_file: Column
) -> DataFrame:
    """The cells of tables of one layout. A part with another header fails the scan."""
    splits_df = (split_files if layout.has_large_file else whole_files)(spark, paths)
    record_arrays_df = select_with_pushdown_barrier(
        splits_df,
        "file",
        "has_header",
        *aliased_exprs(records=split_records_sql("text")),
        *of_file,
    )
    metadata_columns = record_arrays_df.columns[3:]
    records_sql = f"""
        CASE
            WHEN NOT has_header OR size(records) = 0 THEN records
            WHEN {split_cells_sql("records[0]")} = array({to_sql_literals(layout.header)})
                THEN slice(records, 2, size(records))
            ELSE raise_error(file || ' has another header than the other parts of its table')
        END"""
    records_df = record_arrays_df.selectExpr(
        f"explode({records_sql}) AS record", *metadata_columns
    )
    fields_df = select_with_pushdown_barrier(
        records_df, *aliased_exprs(cells=split_cells_sql("record")), *metadata_columns
    )
    field_exprs = {
        name: f"nullif(get(cells, {i}), '')" for i, name in enumerate(layout.columns)
    }
    return fields_df.select(*aliased_exprs(**field_exprs), *metadata_columns)


def _inspect_layout(
    spark: SparkSession, path: str, required: Iterable[str]
) -> _CsvLayout:
    files = Files(spark, path)
    part_files = files.entries(path)
    if not part_files:
        raise FileNotFoundError(f"there is no CSV file at {path}")
    largest = max(part_files, key=lambda part: part.size)
    is_folder = files.exists(f"{path}/{largest.name}")
    layout = _CsvLayout(
        _read_header(files, largest.path), is_folder, largest.size > WHOLE_FILE_BYTES
    )
    require_columns(layout.columns, required, path)
    if len({name.lower() for name in layout.columns}) < len(layout.columns):
        raise ValueError(f"{path} has several columns of the same name")
    return layout


def _read_header(files: Files, path: str) -> tuple[str, ...]:
    """Return a file's header fields, reading only until the second record begins."""
    buffer, records = b"", []
    with closing(files.chunks(path)) as chunks:
        while len(records) < 2 and (chunk := next(chunks, b"")):
            buffer += chunk
            stream = io.StringIO(buffer.decode("utf-8-sig", "replace"), newline="")
            records = list(islice(filter(None, csv.reader(stream)), 2))
    return tuple(records[0] if records else ())
