"""Parse small uploads of interaction changes: CSV with a header, or one JSON array of records.

An *inbox* is a DataFrame with one row per upload, containing its ``file_name`` and full ``content``.
There can be millions of uploads, each with its own header, so columns are resolved per file within
the task that reads it. Parsing requires no shuffles or Python UDFs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.cells import (
    get_json_read_types,
    parse_columns,
    parse_json_columns,
)
from tallydesk.functions.expressions import (
    literal,
    to_sql_literals,
    aliased_exprs,
    select_with_pushdown_barrier,
)
from tallydesk.operators.joins import union_all
from tallydesk.schema import INTERACTIONS, TEXT, to_string_ddl
from tallydesk.sources.csv_records import split_cells_sql
from tallydesk.sources.files import FileEntry, Files, is_hidden, join, literal_path

INBOX_COLUMNS = ("file_name", "content")
UPLOAD_COLUMNS = {**INTERACTIONS.columns, "action": TEXT}

# SQL expressions over an upload's ``columns``: whether it can be merged, and its undeclared columns.
IS_MERGEABLE = (
    "array_contains(columns, 'interaction_id') AND array_contains(columns, 'action')"
)
UNDECLARED_COLUMNS_EXPR = (
    f"array_except(columns, array({to_sql_literals(UPLOAD_COLUMNS)}))"
)

# Validation status for each missing column; the first missing column takes precedence.
_STATUS_BY_MISSING_COLUMN = {
    "interaction_id": "missing_key",
    "action": "missing_action",
    "interaction_end": "missing_end",
}

_FILE_NAME_EXPR = "substring_index(path, '/', -1)"
_LINE_END_PATTERN = r"\r?\n"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """A data folder's uploads: the files in ``inbox/``, or else ``inbox_files.parquet``.

    Spark's readers pass over empty files and names that start with ``_`` or ``.``. Those are added
    from the folder's listing. All content is read by tasks.
    """
    folder = join(data_dir, "inbox")
    files = Files(spark, folder)
    if not files.exists(folder):
        parquet_path = literal_path(join(data_dir, "inbox_files.parquet"))
        return spark.read.schema(to_string_ddl(INBOX_COLUMNS)).parquet(parquet_path)
    entries = [
        entry for entry in files.entries(folder, hidden=True) if not entry.is_folder
    ]
    empty_file_names = pa.array(
        [entry.name for entry in entries if not entry.size], pa.string()
    )
    visible_files = (
        spark.read.format("binaryFile").load(literal_path(folder)).filter("length > 0")
    )
    uploads = [
        visible_files.selectExpr(f"{_FILE_NAME_EXPR} AS file_name", "content"),
        spark.createDataFrame(pa.table({"file_name": empty_file_names})).withColumn(
            "content", F.lit(b"")
        ),
    ]
    if hidden_entries := [
        entry for entry in entries if entry.size and is_hidden(entry.name)
    ]:
        uploads.append(_read_hidden_uploads(spark, files, hidden_entries))
    return union_all(uploads).withColumn("content", F.col("content").cast(TEXT))


def _read_hidden_uploads(
    spark: SparkSession, files: Files, entries: Sequence[FileEntry]
) -> DataFrame:
    """Read hidden files, which Spark skips, through Hadoop ViewFs links with hex-encoded names.

    The mount table exists only in the reader options, so nothing is copied or written.
    """
    mount_table = f"inbox-{uuid.uuid4().hex}"
    link_targets = {
        entry.name.encode().hex(): files.uri(entry.path) for entry in entries
    }
    mount_options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": uri
        for name, uri in link_targets.items()
    }
    paths = [f"viewfs://{mount_table}/{name}" for name in link_targets]
    hidden_files = spark.read.format("binaryFile").options(**mount_options).load(paths)
    return hidden_files.selectExpr(
        f"string(unhex({_FILE_NAME_EXPR})) AS file_name", "content"
    )


def parse_csv_uploads(inbox: DataFrame) -> DataFrame:
    """Split each CSV upload into header ``columns`` (null without a header) and data ``lines``."""
    lines_expr = f"array_remove(split(content, {literal(_LINE_END_PATTERN)}), '')"
    header_expr = split_cells_sql("get(all_lines, 0)")
    parsed_columns = aliased_exprs(
        columns=header_expr, lines="slice(all_lines, 2, size(all_lines))"
    )
    return (
        inbox.filter("endswith(file_name, '.csv')")
        .selectExpr("file_name", f"{lines_expr} AS all_lines")
        .select("file_name", *parsed_columns)
    )


def _explode_data_lines(uploads: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per data ``line``, with its ``cells`` and the ``width`` of its header."""
    file_columns = ("file_name", "width", *passthrough_columns)
    uploads_with_width = uploads.withColumn("width", F.size("columns"))
    lines = uploads_with_width.selectExpr(*file_columns, "explode(lines) AS line")
    return select_with_pushdown_barrier(
        lines, *file_columns, "line", *aliased_exprs(cells=split_cells_sql("line"))
    )


def extract_csv_rows(uploads: DataFrame, with_extras: bool = False) -> DataFrame:
    """Extract typed rows from `parse_csv_uploads` output, excluding `overlong_lines` matches.

    Cells are mapped to columns by exact header name; missing cells are null. ``with_extras`` adds
    ``_extras``, a map from each undeclared column in the header to its raw value.
    """
    name_arrays = {
        "places": f"array({to_sql_literals(UPLOAD_COLUMNS)})",
        "extra_places": UNDECLARED_COLUMNS_EXPR,
    }
    positions_template = (
        "transform({}, name -> CAST(array_position(columns, name) AS int) - 1)"
    )
    header_exprs = {
        "extra_names": UNDECLARED_COLUMNS_EXPR,
        **{alias: positions_template.format(sql) for alias, sql in name_arrays.items()},
    }
    cell_exprs = {
        name: f"get(cells, places[{index}])"
        for index, name in enumerate(UPLOAD_COLUMNS)
    }
    if with_extras:
        extra_cells_expr = "transform(extra_places, place -> get(cells, place))"
        cell_exprs["_extras"] = f"map_from_arrays(extra_names, {extra_cells_expr})"
    lines = _explode_data_lines(
        uploads.select("*", *aliased_exprs(**header_exprs)), *header_exprs
    )
    raw_rows = select_with_pushdown_barrier(
        lines.filter("size(cells) <= width"), "file_name", *aliased_exprs(**cell_exprs)
    )
    return parse_columns(raw_rows, UPLOAD_COLUMNS)


def overlong_lines(uploads: DataFrame) -> DataFrame:
    """Return each ``line`` in `parse_csv_uploads` output with too many cells to map to its header."""
    return (
        _explode_data_lines(uploads)
        .filter("size(cells) > width")
        .select("file_name", "line")
    )


def parse_json_uploads(inbox: DataFrame) -> DataFrame:
    """Parse each JSON upload into ``records`` and ``columns``.

    Both are null unless the upload is a single array of objects. Each field is parsed as a separate
    variant, so the variant size limit does not apply to the whole file. Spark stops parsing after
    the first JSON value, so the content is wrapped as the first of two array elements to make any
    trailing content fail parsing.
    """
    wrapped_json = """'{"parts": [' || content || ', [{"end": 0}]]}'"""
    schema = "parts array<array<map<string, variant>>>, _corrupt_record string"
    is_well_formed = """
        parsed._corrupt_record IS NULL AND size(parsed.parts) = 2
        AND map_contains_key(get(get(parsed.parts, 1), 0), 'end')
        AND forall(get(parsed.parts, 0), record -> record IS NOT NULL)"""
    uploads = inbox.filter("endswith(file_name, '.json')")
    for column in aliased_exprs(
        parsed=f"from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS})",
        records=f"IF({is_well_formed}, parsed.parts[0], NULL)",
    ):
        uploads = select_with_pushdown_barrier(uploads, "file_name", column)
    field_names_expr = (
        "array_distinct(flatten(transform(records, record -> map_keys(record))))"
    )
    return uploads.withColumn("columns", F.expr(field_names_expr))


def extract_json_rows(uploads: DataFrame) -> DataFrame:
    """Extract typed rows from `parse_json_uploads` output.

    Fields are matched by exact name, and undeclared fields are ignored. For duplicate keys, the
    last value is used.
    """
    last_value_template = "get(fields, CAST(array_position(names, {}) AS int) - 1)"
    field_exprs = {
        name: f"try_cast({last_value_template.format(literal(name))} AS {dtype})"
        for name, dtype in get_json_read_types(UPLOAD_COLUMNS).items()
    }
    records = uploads.selectExpr("file_name", "explode(records) AS record")
    reversed_entries = aliased_exprs(
        names="reverse(map_keys(record))", fields="reverse(map_values(record))"
    )
    raw_rows = select_with_pushdown_barrier(
        records, "file_name", *reversed_entries
    ).select("file_name", *aliased_exprs(**field_exprs))
    return parse_json_columns(raw_rows, UPLOAD_COLUMNS)


def find_malformed_json(uploads: DataFrame) -> DataFrame:
    """Return the file names of uploads that `parse_json_uploads` could not parse."""
    return uploads.filter("records IS NULL").select("file_name")


def validate_uploads(inbox: DataFrame) -> DataFrame:
    """Return each upload's validation status, record count and undeclared columns."""
    unsupported_uploads = inbox.filter(
        "NOT endswith(file_name, '.csv') AND NOT endswith(file_name, '.json')"
    )
    upload_summaries = union_all(
        [
            parse_csv_uploads(inbox).selectExpr(
                "file_name", "columns", "size(lines) AS found"
            ),
            parse_json_uploads(inbox).selectExpr(
                "file_name", "columns", "size(records) AS found"
            ),
            unsupported_uploads.selectExpr("file_name", "true AS unsupported"),
        ]
    )
    missing_column_cases = " ".join(
        f"WHEN NOT array_contains(columns, '{column}') THEN '{status}'"
        for column, status in _STATUS_BY_MISSING_COLUMN.items()
    )
    return upload_summaries.select(
        "file_name",
        *aliased_exprs(
            status=f"""
                CASE
                    WHEN unsupported THEN 'unsupported_format'
                    WHEN columns IS NULL THEN 'unreadable'
                    {missing_column_cases}
                    ELSE 'ok'
                END""",
            records="IF(columns IS NULL, NULL, CAST(found AS bigint))",
            extra_columns=f"array_join(sort_array({UNDECLARED_COLUMNS_EXPR}), ',')",
        ),
    )
