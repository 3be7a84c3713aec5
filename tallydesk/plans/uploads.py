"""Load uploaded files from an inbox and merge them into the interactions table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.cells import NULL_TOKENS
from tallydesk.functions.expressions import identifier, literal, to_sql_literals
from tallydesk.operators.replay import (
    invalid_changes,
    replay_changes,
    filter_valid_changes,
)
from tallydesk.schema import CHANGE_COLUMNS, INTERACTIONS
from tallydesk.session import parallel_map
from tallydesk.sources.files import join
from tallydesk.sources.formats import write_table
from tallydesk.sources.inbox import (
    IS_MERGEABLE,
    UNDECLARED_COLUMNS_EXPR,
    UPLOAD_COLUMNS,
    extract_csv_rows,
    parse_csv_uploads,
    extract_json_rows,
    parse_json_uploads,
    overlong_lines,
    find_malformed_json,
)
from tallydesk.sources.workspace import materialize


def rejects_path(out_dir: str, reject_type: str) -> str:
    """Return the output path for rejected lines, changes or files."""
    return join(out_dir, "set_aside", f"{reject_type}.parquet")


def load_csv_uploads(inbox_df: DataFrame, out_dir: str) -> DataFrame:
    """Load all CSV uploads as typed rows, quarantining lines with too many fields."""
    files_df = parse_csv_uploads(inbox_df)
    write_table(overlong_lines(files_df), rejects_path(out_dir, "overlong_lines"))
    return extract_csv_rows(files_df)


def load_json_uploads(inbox_df: DataFrame, out_dir: str) -> DataFrame:
    """Load all JSON uploads as typed rows, quarantining malformed files."""
    files_df = parse_json_uploads(inbox_df)
    write_table(
        find_malformed_json(files_df), rejects_path(out_dir, "unreadable_files")
    )
    return extract_json_rows(files_df)


def merge_uploads(current_df: DataFrame, inbox_df: DataFrame, out_dir: str) -> str:
    """Merge the CSV uploads into the current interactions, write the result and return its path.

    Undeclared header columns are added to the schema as strings. ``source_file`` records the
    upload each row came from. Files missing the key or ``action`` column, lines with too many
    fields and invalid changes are quarantined.
    """
    files_df = parse_csv_uploads(inbox_df)
    mergeable_df = files_df.filter(IS_MERGEABLE)
    headers = (
        mergeable_df.selectExpr(f"explode({UNDECLARED_COLUMNS_EXPR})")
        .distinct()
        .collect()
    )
    changes_df = materialize(extract_csv_rows(mergeable_df, with_extras=True))
    merged_df = replay_changes(
        current_df, filter_valid_changes(changes_df), INTERACTIONS.key
    )
    evolved_df = _with_extra_columns(
        merged_df, column_names((h for (h,) in headers), current_df.columns)
    )

    path = join(out_dir, f"{INTERACTIONS.name}_merged.parquet")
    unmergeable_df = files_df.filter(f"({IS_MERGEABLE}) IS NOT TRUE").select(
        "file_name", "columns"
    )
    outputs = {
        path: evolved_df.withColumn("source_file", F.col("file_name")).drop(
            *CHANGE_COLUMNS
        ),
        rejects_path(out_dir, "files"): unmergeable_df,
        rejects_path(out_dir, "overlong_lines"): overlong_lines(mergeable_df),
        rejects_path(out_dir, "invalid_changes"): invalid_changes(changes_df),
    }

    def write_output(output_path: str) -> None:
        write_table(outputs[output_path], output_path, compact=True)

    parallel_map(inbox_df.sparkSession, write_output, outputs)
    return path


def column_names(
    headers: Iterable[str], existing_columns: Iterable[str]
) -> dict[str, str]:
    """Map each undeclared header name to its target column name.

    A header normally maps to the column of the same name. Spark treats ``Notes`` and ``notes`` as
    the same column, so a colliding name gets a numeric suffix, as in ``Notes_2``. Names that are
    empty or look like internal columns (leading underscore) get the prefix ``column``.
    """
    reusable = set(existing_columns) - set(CHANGE_COLUMNS)
    used_names = {
        name.lower()
        for name in (*reusable, *UPLOAD_COLUMNS, "file_name", "source_file")
    }
    column_mapping = {}
    for header in sorted(headers, key=lambda name: (name != name.lower(), name)):
        name = base_name = header if header[:1] not in ("", "_") else f"column{header}"
        suffixes = count(2)
        while name.lower() in used_names and header not in reusable:
            name = f"{base_name}_{next(suffixes)}"
        used_names.add(name.lower())
        column_mapping[header] = name
    return column_mapping


def _with_extra_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Expand the ``_extras`` map, which carries undeclared fields through replay, into columns."""
    non_null_extras = f"map_filter(_extras, (name, cell) -> cell NOT IN ({to_sql_literals(NULL_TOKENS)}))"
    select_exprs = {name: identifier(name) for name in df.columns if name != "_extras"}
    for header, name in column_mapping.items():
        expr = f"coalesce(_extras[{literal(header)}], string({select_exprs.get(name, 'NULL')}))"
        select_exprs[name] = f"{expr} AS {identifier(name)}"
    return df.withColumn("_extras", F.expr(non_null_extras)).selectExpr(
        *select_exprs.values()
    )
