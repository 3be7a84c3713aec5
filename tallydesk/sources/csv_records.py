"""Shared CSV parsing rules, and splitting of large files for parallel parsing.

Parsing follows Python's ``csv`` module. A quote opens a quoted cell only at the start of a cell.
Inside quotes, a doubled quote is an escaped quote and line breaks are literal text. Outside quotes,
CR, LF and CRLF all terminate a record, and empty records are skipped.

The parser operates on *chunks*: portions of a ``file``'s ``text`` that contain complete records,
with ``has_header`` marking the one that contains the header. The parsed rows are therefore
independent of how a file is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.expressions import literal, aliased_exprs
from tallydesk.operators.joins import union_all
from tallydesk.sources.files import literal_path
from tallydesk.sources.workspace import materialize

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_RECORD_PATTERN = literal(
    rf'(?:[^"\r\n]++|(?<![^,\r\n])"{_QUOTED_CONTENT_PATTERN}"?+|")++'
)
_CELL_PATTERN = literal(f',(?:"({_QUOTED_CONTENT_PATTERN})"?+)?+([^,]*+)')
_UNCLOSED_QUOTE_PATTERN = literal(
    rf'\A(?:[^"]++|(?<![^,\r])"{_QUOTED_CONTENT_PATTERN}"|(?<=[^,\r])")*+"'
)

# The byte order mark, which Spark strips from a file's first line.
_BOM = literal("\ufeff")


def split_records_sql(text_expr: str) -> str:
    """Return SQL that splits a chunk into an array of records."""
    return f"regexp_extract_all({text_expr}, {_RECORD_PATTERN}, 0)"


def split_cells_sql(record_expr: str) -> str:
    """Return SQL that splits a record into an array of unquoted cells."""
    quoted, unquoted = (
        f"regexp_extract_all(',' || {record_expr}, {_CELL_PATTERN}, {group})"
        for group in (1, 2)
    )
    return f"""IF(
        contains({record_expr}, '"'),
        zip_with({quoted}, {unquoted}, (quoted, rest) -> replace(quoted, '""', '"') || rest),
        split({record_expr}, ','))"""


def whole_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each file as a single chunk, stripping any BOM. Each file must fit in one task."""
    text_without_bom = f"IF(startswith(value, {_BOM}), substr(value, 2), value)"
    files = spark.read.text(list(map(literal_path, paths)), wholetext=True)
    return files.select(
        *aliased_exprs(
            file="_metadata.file_path", text=text_without_bom, has_header="true"
        )
    )


def split_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files of any size in parallel, producing one chunk per line or multiline record.

    A line alone does not show whether it starts inside a quoted cell, so an initial scan computes
    the ending quote state for both cases on each line with quotes. Only lines that belong to
    multiline records are then shuffled.
    """
    lines = spark.read.text(list(map(literal_path, paths)), lineSep="\n").select(
        *aliased_exprs(
            file="_metadata.file_path",
            block="_metadata.file_block_start",
            block_bytes="_metadata.file_block_length",
            file_bytes="_metadata.file_size",
            line="monotonically_increasing_id()",
            text="value",
        )
    )
    blocks = materialize(_summarize_blocks(lines))
    file_stats_df = blocks.groupBy("file").agg(
        *aliased_exprs(
            header="min_by(first_filled, IF(first_filled IS NULL, NULL, block))",
            block_bytes="max(block_bytes)",
            opens="bool_or(exists(marks, mark -> mark.from_outside))",
            ends_in_break=f"max(file_bytes) - sum(line_bytes) IN (0, octet_length({_BOM}))",
        )
    )
    file_stats = file_stats_df.collect()
    split_bytes = max(stats.block_bytes for stats in file_stats)
    is_header = F.col("line").isin(
        [stats.header for stats in file_stats if stats.header is not None]
    )
    # Line IDs are stable across scans only if Spark uses the same file splits.
    has_header = F.when(
        F.expr(f"block_bytes = least({split_bytes}L, file_bytes - block)"), is_header
    ).otherwise(
        F.raise_error("the split size changed; set spark.sql.files.minPartitionNum")
    )
    lines = lines.withColumn("has_header", has_header)
    if not any(stats.opens for stats in file_stats):
        return lines.select("file", "text", "has_header")

    line_to_record = materialize(_find_multiline_records(blocks))
    sorted_lines_expr = "sort_array(collect_list(struct(block, line, text))).text"
    record_aggs = aliased_exprs(
        text=f"array_join({sorted_lines_expr}, chr(10))",
        has_header="bool_or(has_header)",
    )
    multiline_records = (
        lines.join(line_to_record, "line").groupBy("file", "record").agg(*record_aggs)
    )
    # An unterminated quoted cell also includes the file's trailing newline.
    has_trailing_newline = F.col("file").isin(
        [stats.file for stats in file_stats if stats.ends_in_break]
    )
    multiline_records = multiline_records.withColumn(
        "text", F.concat_ws("", "text", F.when(has_trailing_newline, "\n"))
    )
    chunks = union_all(
        [lines.join(line_to_record, "line", "left_anti"), multiline_records]
    )
    return chunks.select("file", "text", "has_header")


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's line range and whether each line with quotes ends in a quoted cell."""
    transition_expr = f"""
        struct(
            line,
            text RLIKE {_UNCLOSED_QUOTE_PATTERN} AS from_outside,
            '"' || text RLIKE {_UNCLOSED_QUOTE_PATTERN} AS from_inside)"""
    return lines.groupBy("file", "block", "block_bytes", "file_bytes").agg(
        *aliased_exprs(
            line_bytes="sum(octet_length(text) + 1L)",
            first_line="min(line)",
            last_line="max(line)",
            first_filled="min(IF(btrim(text, chr(13)) = '', NULL, line))",
            marks=f"""sort_array(collect_list(IF(contains(text, '"'), {transition_expr}, NULL)))""",
        )
    )


def _with_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Add flags for whether the parser is inside quotes ``before`` and ``after`` each transition.

    A transition sets, toggles or preserves the state, so the current state is the last value set
    combined with the parity of the toggles since then.
    """
    set_state_expr = "IF(from_outside = from_inside, int(from_inside) - flips, NULL)"
    last_set_expr = f"last({set_state_expr}) IGNORE NULLS {window}"
    return (
        transitions.withColumn(
            "flips", F.expr(f"count_if(from_outside AND NOT from_inside) {window}")
        )
        .withColumn(
            "after", F.expr(f"pmod(coalesce({last_set_expr}, 0) + flips, 2) = 1")
        )
        .withColumn("before", F.expr(f"lag(after, 1, false) {window}"))
    )


def _find_multiline_records(blocks: DataFrame) -> DataFrame:
    """Map each ``line`` of a multiline record to ``record``, the ID of the record's first line.

    A block that starts inside quotes continues the last record opened in a preceding block.
    """
    end_state_template = (
        "aggregate(marks, {}, (inside, m) -> IF(inside, m.from_inside, m.from_outside))"
    )
    block_transition = aliased_exprs(
        from_outside=end_state_template.format("false"),
        from_inside=end_state_template.format("true"),
    )
    file_window = "OVER (PARTITION BY file ORDER BY block)"
    block_states = _with_quote_state(
        blocks.select("file", "block", "first_line", *block_transition), file_window
    )
    initial_transition = (
        "struct(first_line - 1 AS line, before AS from_outside, before AS from_inside)"
    )
    transitions = blocks.join(
        block_states.select("first_line", "before"), "first_line"
    ).selectExpr(
        "file",
        "block",
        "first_line",
        "last_line",
        f"inline(array_prepend(marks, {initial_transition}))",
    )
    block_window = "OVER (PARTITION BY first_line ORDER BY line)"
    record_start_expr = f"max(IF(after AND NOT before AND line >= first_line, line, NULL)) {block_window}"
    line_ranges = _with_quote_state(transitions, block_window).select(
        "file",
        "block",
        *aliased_exprs(
            inside="before OR after",
            opened=record_start_expr,
            first="greatest(line, first_line)",
            last=f"IF(after, coalesce(lead(line) {block_window} - 1, last_line), line)",
        ),
    )
    continued_records = (
        line_ranges.groupBy("file", "block")
        .agg(F.max("opened").alias("latest"))
        .selectExpr(
            "file", "block", f"lag(latest) IGNORE NULLS {file_window} AS continued"
        )
    )
    multiline_ranges = line_ranges.filter("inside AND first <= last").join(
        continued_records, ["file", "block"]
    )
    return multiline_ranges.selectExpr(
        "explode(sequence(first, last)) AS line",
        "coalesce(opened, continued) AS record",
    )
