"""Tests for reading and writing tables as CSV, JSON and Parquet."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime
from random import Random

import pytest
from pyspark.errors import PySparkException

from tallydesk.schema import DATE, NUMBER, TEXT, TIME, MissingColumnError, to_ddl
from tallydesk.sources.csv_files import read_csv, read_named_csvs
from tallydesk.sources.csv_records import split_files
from tallydesk.sources.formats import (
    FORMATS,
    UnsupportedFormatError,
    read_table,
    write_table,
)
from tests.comparison import assert_same_rows
from tests.folders import make_dataframe

COLUMN_TYPES = {"text": TEXT, "number": NUMBER, "day": DATE, "at": TIME}

EDGE_CASE_STRINGS = (
    " outer spaces ",
    " ",
    "\ttab\t",
    "a,b",
    '"',
    '""',
    '"quoted"',
    ' "spaced" ',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "\nends\n",
    "carriage\rreturn",
    "both\r\nkinds",
    "#comment",
    "\ufeffmarked",
    "e\u0301 é 😀 \u2028",
    "x" * 20_000,
)
EDGE_CASE_ROWS = [
    *((text, None, None, None) for text in EDGE_CASE_STRINGS),
    ("first 01:30", 1e-7, date(2024, 2, 29), datetime(2024, 11, 3, 5, 30)),
    ("second 01:30", -123456789.25, None, datetime(2024, 11, 3, 6, 30)),
    ("before standard time", 14.0, date(1500, 1, 1), datetime(1800, 1, 1)),
    ("placeholder", None, date(1, 1, 1), datetime(1, 1, 1)),
    (None, None, None, None),
]


def read_output_lines(output_dir):
    return "".join(
        part_file.read_text() for part_file in sorted(output_dir.glob("part-*"))
    ).splitlines()


@pytest.mark.parametrize("file_format", FORMATS)
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "empty"])
def test_values_round_trip_in_every_format(spark, tmp_path, file_format, rows):
    path = str(tmp_path / f"table [1].{file_format}")
    write_table(
        make_dataframe(spark, [("earlier output",)], to_ddl(COLUMN_TYPES)), path
    )
    write_table(make_dataframe(spark, rows, to_ddl(COLUMN_TYPES)), path)
    assert_same_rows(read_table(spark, path, COLUMN_TYPES, required=COLUMN_TYPES), rows)


def test_text_formats_write_local_timestamps_and_null_fields(spark, tmp_path):
    df = make_dataframe(
        spark, [(None, 14.0, None, datetime(2025, 7, 4, 13, 30))], to_ddl(COLUMN_TYPES)
    )
    write_table(df, str(tmp_path / "table.csv"))
    write_table(df, str(tmp_path / "table.json"))
    local_ts = "2025-07-04 09:30:00-04:00"
    assert read_output_lines(tmp_path / "table.csv") == [
        "text,number,day,at",
        f",14.0,,{local_ts}",
    ]
    (record,) = map(json.loads, read_output_lines(tmp_path / "table.json"))
    assert record == {"text": None, "number": 14.0, "day": None, "at": local_ts}


def test_reads_top_level_json_array(spark, tmp_path):
    path = tmp_path / "table.json"
    records = [
        {"number": 1e30, "text": "NA", "other": 1},
        {"number": " 2.5", "day": "2025-01-05"},
    ]
    path.write_text("\n" + json.dumps(records, indent=2))
    expected = [
        (None, 1e30, None, None, "1"),
        (None, 2.5, date(2025, 1, 5), None, None),
    ]
    assert_same_rows(
        read_table(spark, str(path), COLUMN_TYPES, required=["day"]), expected
    )


@pytest.mark.parametrize("name", ["table.xlsx", "table.CSV", "table", "csv"])
def test_rejects_unsupported_extensions(spark, tmp_path, name):
    with pytest.raises(UnsupportedFormatError):
        write_table(spark.range(1), str(tmp_path / name))
    with pytest.raises(UnsupportedFormatError):
        read_table(spark, str(tmp_path / name), COLUMN_TYPES)


@pytest.mark.parametrize("file_format", FORMATS)
def test_rejects_table_missing_required_column(spark, tmp_path, file_format):
    path = str(tmp_path / f"table.{file_format}")
    write_table(make_dataframe(spark, [("a",)], "text string"), path)
    with pytest.raises(MissingColumnError, match="no column at"):
        read_table(spark, path, COLUMN_TYPES, required=["text", "at"])


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "plain.csv": "a,b\n1,2\n",
        "with space+100%.csv": "a,b\n3\n",
        "reordered.csv": '\ufeff"b",a\r\n4,5\r\n',
        "wider.csv": "\nc,a\n6,7\n\n",
        "header only.csv": "a,b\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    df = read_named_csvs(
        spark, [str(tmp_path / name) for name in files], required=["a"]
    )
    assert_same_rows(
        df.select("file_name", "a", "b", "c"),
        [
            ("plain.csv", "1", "2", None),
            ("with space+100%.csv", "3", None, None),
            ("reordered.csv", "5", "4", None),
            ("wider.csv", "7", None, "6"),
        ],
    )


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "part-1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "part-2.csv").write_text("b,a\n3,4\n")
    with pytest.raises(PySparkException, match="another header"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_schema_merge_preserves_sparse_columns(spark, tmp_path, file_format):
    path = str(tmp_path / f"table.{file_format}")
    for extra_column in ("`queue.name`", "note"):
        df = make_dataframe(
            spark, [("a", None), ("b", " 07 ")], f"text string, {extra_column} string"
        )
        df.write.save(path, format=file_format, mode="append")
    df = read_table(spark, path, {"text": TEXT}).filter("text = 'b'")
    assert_same_rows(
        df.select("`queue.name`", "note"), [(" 07 ", None), (None, " 07 ")]
    )


def test_rejects_duplicate_header_names(spark, tmp_path):
    (tmp_path / "table.csv").write_text("a,A\n1,2\n")
    with pytest.raises(ValueError, match="same name"):
        read_csv(spark, str(tmp_path / "table.csv"))


@pytest.fixture
def tiny_splits(spark, large_plans):
    """Return a session with 1,000-byte input splits, so small files span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "cell", ['one, "line"', 'two\n"lines"\r\n', "a,b\n\n" * 300], ids=len
)
def test_large_csv_file_is_split_across_partitions(
    tiny_splits, tmp_path, cell, line_end
):
    expected = [
        (f" {n}" if n % 50 else cell, None if n % 20 else cell) for n in range(900)
    ]
    with (tmp_path / "table.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [(), ("a", "b"), *expected, ()]
        )
    df = read_csv(tiny_splits, str(tmp_path / "table.csv"))
    assert df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert_same_rows(df, expected)


def test_records_spanning_split_boundaries_become_separate_chunks(
    tiny_splits, tmp_path
):
    records = [
        f'{n},"' + "line\n" * (3_000 if n % 10 == 5 else 200) + 'end"'
        for n in range(40)
    ]
    (tmp_path / "table.csv").write_text("\n".join(["a,b", *records]))
    chunks_df = split_files(tiny_splits, [str(tmp_path / "table.csv")])
    assert sorted(chunk.text for chunk in chunks_df.collect()) == sorted(
        ["a,b", *records]
    )


@pytest.mark.parametrize("stray", ['5" disk', '5"'])
def test_unescaped_quotes_in_large_csv_do_not_merge_records(
    tiny_splits, tmp_path, stray
):
    (tmp_path / "table.csv").write_text(f'a,b\n1,{stray}\n2,"x\ny"\n3,{stray}\n')
    df = read_csv(tiny_splits, str(tmp_path / "table.csv"))
    assert_same_rows(df, [("1", stray), ("2", "x\ny"), ("3", stray)])


@pytest.mark.parametrize("split_bytes", [None, 90, 700, 100_000])
def test_csv_parsing_matches_python_csv_reader_at_every_split_size(
    request, spark, tmp_path, split_bytes
):
    session = spark.newSession()
    rng = Random(11)
    expected = []
    if split_bytes:
        request.getfixturevalue("large_plans")
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    # Deliberately malformed CSV: quotes, commas and mixed line endings in arbitrary positions.
    cells = ["x", "é", " ", "", '5"', '"a\rb"', '"a\r\nb"', '"a\n\nb"']
    cells += ['"a""b"c"', '","', '"', "\r"]
    for name, line_end in {"lf.csv": "\n", "crlf.csv": "\r\n"}.items():
        lines = [",".join(rng.choices(cells, k=rng.randint(1, 4))) for _ in range(300)]
        text = line_end.join(["", "a,b,c", *lines, '"' + "long\n" * 60 + 'end"', ""])
        (tmp_path / name).write_bytes(text.encode())
        _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (*(cell or None for cell in [*row, "", ""][:3]), name) for row in records
        ]
    assert_same_rows(
        read_named_csvs(session, list(map(str, tmp_path.glob("*.csv")))), expected
    )


@pytest.mark.parametrize("in_splits", [False, True])
def test_parses_multiline_headers_and_unclosed_quotes_with_and_without_splits(
    request, spark, tmp_path, in_splits
):
    session = request.getfixturevalue("tiny_splits") if in_splits else spark
    endings = {"a.csv": "", "b.csv": "\n", "c.csv": "\r\n\n"}
    for name, ending in endings.items():
        (tmp_path / name).write_bytes(
            f'\ufeff"two\nlines",b\r1,2\r3,"cut{ending}'.encode()
        )
    df = read_named_csvs(
        session, [str(tmp_path / name) for name in endings], ["two\nlines"]
    )
    unclosed_quote_rows = [
        ("3", f"cut{ending}", name) for name, ending in endings.items()
    ]
    assert_same_rows(
        df, [*(("1", "2", name) for name in endings), *unclosed_quote_rows]
    )
