"""Parse raw string columns into typed values, and format numbers back into parseable strings.

Spark's casts accept values that are not valid in source files, such as ``1e3``, ``Infinity`` or a
bare year, so each value is first validated against a strict pattern. Malformed values become null
and their rows are retained.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import identifier, literal, to_sql_literals
from tallydesk.schema import CHANGE_COLUMNS, COUNT, DATE, NUMBER, TEXT, TIME

# Strings that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Patterns that typed values must match, ignoring surrounding spaces. Year 0 is invalid.
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"[+-]\d\d:\d\d"

# Timestamp type for published tables. Converting the minimum or maximum date to local time can
# roll over into year 0 or 10000.
PUBLISHED_TIME = "published timestamp"

_TYPE_PATTERNS = {
    COUNT: r"[+-]?\d+",
    NUMBER: r"[+-]?\d+(?:\.\d+)?",
    DATE: _DATE_PATTERN,
    TIME: f"{_DATE_PATTERN}{_TIME_PATTERN}(?:Z|{_OFFSET_PATTERN}|)",
    PUBLISHED_TIME: (
        rf"(?:{_DATE_PATTERN}{_TIME_PATTERN}(?:Z|{_OFFSET_PATTERN}|)|(?:0000-12-3|\+10000-01-0)\d{_TIME_PATTERN}{_OFFSET_PATTERN})"
    ),
}

# One required decimal place, plus enough optional ones for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def parse_column(name: str, dtype: str = TEXT) -> Column:
    """Parse string column ``name`` as ``dtype``, returning null for missing or malformed values."""
    column = identifier(name)
    if dtype == TEXT:
        return F.expr(
            f"IF({column} IN ({to_sql_literals(NULL_TOKENS)}), NULL, {column})"
        )
    pattern = literal(rf"\A *{_TYPE_PATTERNS[dtype]} *\z")
    trimmed_sql = f"trim({column})"
    cast_sql = (
        _parse_timestamp_sql(trimmed_sql)
        if dtype in (TIME, PUBLISHED_TIME)
        else f"try_cast({trimmed_sql} AS {dtype})"
    )
    return F.expr(f"IF({column} RLIKE {pattern}, {cast_sql}, NULL)")


def _parse_timestamp_sql(value_sql: str) -> str:
    """Build SQL to parse a well-formed timestamp string.

    Values without an offset are treated as UTC, regardless of the session time zone. They are
    parsed as ``timestamp_ntz`` to avoid a time zone lookup per value.
    """
    has_offset = f"octet_length({value_sql}) > {len('YYYY-MM-DD HH:MM:SSZ')}"
    ntz_sql = f"try_cast(substr({value_sql}, 1, {len('YYYY-MM-DD HH:MM:SS')}) AS timestamp_ntz)"
    utc_sql = f"timestamp_seconds(to_unix_timestamp({ntz_sql}))"
    return f"IF({has_offset}, try_cast({value_sql} AS timestamp), {utc_sql})"


def parse_columns(
    df: DataFrame, column_types: Mapping[str, str], skip: Iterable[str] = ()
) -> DataFrame:
    """Parse each string column of ``df`` as its declared type, defaulting to text.

    Columns in ``skip`` and non-string columns are left unchanged, as are a change log's ``action``
    and ``file_name`` unless they are declared in ``column_types``.
    """
    skipped_columns = (CHANGE_COLUMNS.keys() - column_types.keys()).union(skip)
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == TEXT and name not in skipped_columns
    ]
    parse_exprs = {
        name: parse_column(name, column_types[name])
        for name in string_columns
        if name in column_types
    }
    if undeclared_columns := [
        identifier(name) for name in string_columns if name not in column_types
    ]:
        df = df.replace(list(NULL_TOKENS), None, undeclared_columns)
    return df.withColumns(parse_exprs)


def parse_json_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Like `parse_columns`, for a DataFrame whose numeric columns hold JSON values as variants.

    JSON numbers are cast directly, in any notation; JSON strings are parsed like other raw strings.
    """
    variant_columns = [name for name, dtype in df.dtypes if dtype == "variant"]
    split_exprs = {}
    for name in variant_columns:
        column = identifier(name)
        is_string = f"schema_of_variant({column}) = 'STRING'"
        split_exprs[f"_json_{name}"] = F.expr(
            f"IF({is_string}, NULL, try_cast({column} AS {column_types[name]}))"
        )
        split_exprs[name] = F.expr(
            f"IF({is_string}, try_cast({column} AS string), NULL)"
        )
    coalesce_exprs = {
        name: F.coalesce(f"_json_{name}", name) for name in variant_columns
    }
    parsed_df = parse_columns(df.withColumns(split_exprs), column_types).withColumns(
        coalesce_exprs
    )
    return parsed_df.select(*map(identifier, df.columns))


def get_json_read_types(column_types: Mapping[str, str]) -> dict[str, str]:
    """Return the types to read JSON fields as before passing them to `parse_json_columns`."""
    return {
        name: "variant" if dtype in (NUMBER, COUNT) else TEXT
        for name, dtype in column_types.items()
    }


def format_plain_decimal(name: str) -> Column:
    """Format a double as its shortest plain decimal string, with at least one decimal place.

    Spark prints very large and very small doubles in scientific notation (``1.0E7``), which
    `parse_column` rejects.
    """
    return F.expr(f"format_number({identifier(name)}, '{_PLAIN_DECIMAL_FORMAT}')")
