"""Test pipeline stages two and three: building the report and querying it for answers."""

from __future__ import annotations

from pathlib import Path

import pytest

from tallydesk.plans import answers
from tallydesk.plans.exports import publish_drill_down, publish_text_export
from tallydesk.plans.final_tables import build_final_tables, final_path
from tallydesk.plans.report import build_report, report_of, report_path
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import (
    CATEGORIES,
    CENTERS,
    INTERACTIONS,
    REPORT_COLUMNS,
    MissingColumnError,
    to_ddl,
)
from tests.comparison import assert_same_rows
from tests.folders import (
    DIMENSION_ROWS,
    make_dataframe,
    make_interaction,
    write_csv,
    write_parquet_layout,
)


def write_final_tables(
    out_dir, interactions, columns=INTERACTIONS.columns, **dimensions
):
    """Write each final table as a single CSV file, as an external tool would."""
    write_csv(Path(final_path(out_dir, INTERACTIONS, "csv")), interactions, columns)
    for table in (CENTERS, CATEGORIES):
        rows = (DIMENSION_ROWS | dimensions)[table.name]
        write_csv(Path(final_path(out_dir, table, "csv")), rows, table.columns)
    return str(out_dir)


def make_report_df(spark, *rows):
    return make_dataframe(spark, rows, to_ddl(REPORT_COLUMNS))


def test_report_output_is_sorted_with_nulls_last(spark, tmp_path):
    rows = [
        make_interaction("open", interaction_end=None, call_duration_minutes=None),
        make_interaction("orphan", contact_center_id="Unknown"),
        make_interaction("no department", category_id="Unknown", channel="PHONE"),
        make_interaction("march in UTC", interaction_end="2025-03-01T04:59:59Z"),
        make_interaction("march", interaction_end="2025-03-01 00:00:00-05:00"),
        make_interaction("padded", channel="phone ", call_duration_minutes="-2.5"),
        make_interaction(None),
    ]
    build_report(spark, write_final_tables(tmp_path, rows), str(tmp_path))
    parts = [
        part.read_text() for part in sorted(Path(report_path(tmp_path)).glob("part-*"))
    ]
    assert {part.splitlines()[0] for part in parts} == {",".join(REPORT_COLUMNS)}
    assert [line for part in parts for line in part.splitlines()[1:]] == [
        "2025-02,North,Billing,2,2,17.5",
        "2025-02,North,,1,1,10.0",
        "2025-02,,Billing,1,1,10.0",
        "2025-03,North,Billing,1,1,10.0",
        ",North,Billing,1,1,0.0",
    ]


def test_report_fans_out_duplicate_dimension_keys_and_groups_by_name(spark, tmp_path):
    centers = [
        {"contact_center_id": key, "contact_center_name": name}
        for key, name in [("C1", "North"), ("C1", "north"), ("C2", "North")]
    ]
    rows = [make_interaction("1"), make_interaction("2", contact_center_id="C2")]
    final_dir = write_final_tables(tmp_path, rows, contact_centers=centers)
    report_df = build_report(spark, final_dir, str(tmp_path))
    assert_same_rows(
        answers.interactions_by_center(report_df), [("North", 2), ("north", 1)]
    )


def test_missing_interaction_end_column_raises(spark, tmp_path):
    columns = [name for name in INTERACTIONS.columns if name != "interaction_end"]
    with pytest.raises(MissingColumnError, match="interaction_end"):
        build_report(spark, write_final_tables(tmp_path, [], columns), str(tmp_path))


def test_report_from_text_export_matches_star_schema_report(spark, messy_dir, tmp_path):
    star = open_star_schema(spark, messy_dir)
    out_dir = str(tmp_path)
    build_final_tables(
        spark, messy_dir, out_dir, quarantine=True, tables=(CENTERS, CATEGORIES)
    )
    publish_text_export(star, out_dir)
    assert_same_rows(build_report(spark, out_dir, out_dir), report_of(star))


def test_report_month_uses_given_time_zone(spark, tmp_path):
    rows = [make_interaction("1", interaction_end="2025-02-28T15:00:00Z")]
    star = open_star_schema(spark, write_parquet_layout(tmp_path, interactions=rows))
    assert_same_rows(report_of(star, "Asia/Tokyo").select("month"), [("2025-03",)])


def test_drill_down_is_partitioned_by_month_including_null(spark, tmp_path):
    rows = [make_interaction("1"), make_interaction("2", interaction_end=None)]
    star = open_star_schema(
        spark, write_parquet_layout(tmp_path / "data", interactions=rows)
    )
    result = publish_drill_down(star, str(tmp_path / "rows"))
    assert_same_rows(
        result.select("interaction_id", "month"), [("1", "2025-02"), ("2", None)]
    )
    assert len(list((tmp_path / "rows").glob("month=*"))) == 2


def test_answers_exclude_null_groups_and_break_ties_by_smallest_key(spark):
    report_df = make_report_df(
        spark,
        ("2025-02", "b", None, 5, 1, 10.0),
        ("2025-01", "Z", "x", 2, 1, 0.0),
        ("2025-01", "Z", "y", 3, 1, 20.0),
        (None, None, "x", 99, 1, 99.0),
        (None, "no calls", "x", 1, 0, 50.0),
    )
    assert_same_rows(
        answers.interactions_by_center(report_df), [("b", 5), ("Z", 5), ("no calls", 1)]
    )
    assert_same_rows(answers.busiest_month(report_df), [("2025-01", 5)])
    assert_same_rows(answers.longest_avg_call(report_df), [("Z", 20.0, 2, 10.0)])


def test_average_duration_is_null_for_center_without_calls(spark):
    report_df = make_report_df(spark, (None, "web only", None, 4, 0, 3.0))
    assert_same_rows(answers.longest_avg_call(report_df), [("web only", 3.0, 0, None)])
    assert_same_rows(answers.busiest_month(report_df), [])
