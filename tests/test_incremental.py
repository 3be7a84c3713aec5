"""Tests for incremental updates to tables and reports persisted between runs."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallydesk.plans.incremental import (
    RedeliveryError,
    StoredStar,
    StoredTable,
    backfill,
)
from tallydesk.plans.report import report_of
from tallydesk.plans.report_refresh import MonthlyReport
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import INTERACTIONS, TABLES
from tallydesk.sources import csv_files
from tallydesk.sources.store import MAX_LAYERS, TableStore, additive_table_spec
from tests.comparison import assert_same_rows
from tests.folders import (
    DIMENSION_ROWS,
    make_change,
    read_folder_contents,
    make_dataframe,
    make_interaction,
    make_text_table,
    write_csv,
    write_csv_layout,
    write_parquet_layout,
)

TOTALS = {"totals": additive_table_spec({"key": "string"}, {"amount": "bigint"})}
JANUARY = {"interaction_end": "2025-01-10T15:10:00Z"}
MARCH = {"interaction_end": "2025-03-10T15:10:00Z"}


def make_amounts_df(spark, **amounts_by_key):
    return make_dataframe(spark, amounts_by_key.items(), "key string, amount bigint")


def test_staged_rows_are_not_visible_until_committed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TOTALS)
    store.stage("totals", make_amounts_df(spark, a=1))
    store.commit()
    store.notes["done"] = True
    store.stage("totals", make_amounts_df(spark, a=10))

    reopened_store = TableStore(spark, str(tmp_path), TOTALS)
    assert_same_rows(reopened_store.read("totals"), [("a", 1)])
    assert reopened_store.notes == {}
    assert len(reopened_store.unused_layers()) == 1


def test_rejects_conflicting_commit_from_concurrent_writer(spark, tmp_path):
    first_writer, second_writer = (
        TableStore(spark, str(tmp_path), TOTALS) for _ in range(2)
    )
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_layer_compaction_preserves_data(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TOTALS)
    for step in range(2 * MAX_LAYERS):
        store.stage(
            "totals",
            make_amounts_df(spark, growing=1, cancelled=(-1) ** step).coalesce(1),
        )
        store.commit()
        assert TableStore(spark, str(tmp_path), TOTALS).version == step + 1
    assert len(store.layers("totals").rows().inputFiles()) <= MAX_LAYERS
    assert_same_rows(store.read("totals"), [("growing", 2 * MAX_LAYERS)])


def test_interrupted_merge_resumes_from_last_committed_version(spark, tmp_path):
    changes = [
        make_change("add", month, f"from {month}")
        for month in ("202502", "202503", "202504")
    ]
    first_file, second_file, third_file = (row["file_name"] for row in changes)
    source = open_star_schema(
        spark, write_csv_layout(tmp_path / "data", interactions_delta=changes)
    )
    target = StoredStar(spark, str(tmp_path / "state"))

    assert target.merge_new_files(
        source, should_stop=lambda name: name == second_file
    ) == {first_file: 0}
    assert_same_rows(
        target.current(INTERACTIONS).select("interaction_id"), [("from 202502",)]
    )

    assert target.merge_new_files(source) == {second_file: 0, third_file: 0}
    assert_same_rows(target.current(INTERACTIONS), source.current(INTERACTIONS))

    state_after_merge = read_folder_contents(tmp_path / "state")
    assert target.merge_new_files(source) == {}
    assert read_folder_contents(tmp_path / "state") == state_after_merge


def test_files_can_be_merged_out_of_order(spark, messy_dir, tmp_path):
    target = StoredStar(spark, str(tmp_path))
    source = open_star_schema(spark, messy_dir)
    target.merge_new_files(open_star_schema(spark, messy_dir, "202503, 202507"))
    target.merge_new_files(source)
    for table in TABLES:
        assert_same_rows(target.final(table), source.final(table))


def test_schema_evolution_adds_new_columns_to_stored_table(spark, tmp_path):
    data_dir = write_csv_layout(tmp_path / "data", interactions=[make_interaction("1")])
    target = StoredTable(spark, str(tmp_path / "state"), INTERACTIONS)
    target.catch_up(open_star_schema(spark, data_dir))
    extended_row = {"interaction_id": "2", "queue": "night", "action": "add"}
    write_csv(
        tmp_path / "data/delta/interactions_202502.csv", [extended_row], extended_row
    )
    target.catch_up(open_star_schema(spark, data_dir))
    reopened_table = StoredTable(spark, str(tmp_path / "state"), INTERACTIONS)
    current_df = reopened_table.current().select("interaction_id", "queue")
    assert_same_rows(current_df, [("1", None), ("2", "night")])


def test_backfill_preserves_newer_updates_and_deletes_and_is_idempotent(
    spark, tmp_path
):
    data_dir = write_parquet_layout(
        tmp_path / "data",
        interactions=[
            make_interaction("removed late"),
            make_interaction("removed late"),
        ],
        interactions_delta=[
            make_change("add", "202504", "newer exists", channel="april"),
            make_change("update", "202505", "newer exists", channel="may"),
            make_change("add", "202504", "deleted since"),
            make_change("delete", "202505", "deleted since"),
            make_change("update", "202504", "only late", channel="april"),
            make_change("delete", "202504", "removed late"),
        ],
    )
    target = StoredTable(spark, str(tmp_path / "state"), INTERACTIONS)
    target.catch_up(open_star_schema(spark, data_dir, "202505"))
    assert_same_rows(
        backfill(target, open_star_schema(spark, data_dir)),
        [
            ("newer exists", "superseded", 1, 1),
            ("deleted since", "superseded", 0, 0),
            ("only late", "upserted", 0, 1),
            ("removed late", "deleted", 2, 0),
        ],
    )
    current_df = target.current().select("interaction_id", "channel")
    assert_same_rows(current_df, [("newer exists", "may"), ("only late", "april")])

    state_after_backfill = read_folder_contents(tmp_path / "state")
    assert_same_rows(backfill(target, open_star_schema(spark, data_dir)), [])
    assert read_folder_contents(tmp_path / "state") == state_after_backfill


def test_refresh_rewrites_only_changed_month_partitions(spark, tmp_path):
    data_dir = write_parquet_layout(
        tmp_path / "data",
        **DIMENSION_ROWS,
        interactions=[
            make_interaction("moves", **JANUARY),
            make_interaction("stays"),
            make_interaction("open", interaction_end=None),
        ],
        interactions_delta=[
            make_change("update", "202504", key, **MARCH) for key in ("moves", "open")
        ],
    )
    report = MonthlyReport(spark, str(tmp_path / "report"))
    source = open_star_schema(spark, data_dir)
    first_refresh = report.refresh(open_star_schema(spark, data_dir, "202502"))
    assert first_refresh.months == {"2025-01", "2025-02", None}
    february_partition = read_folder_contents(Path(report.path, "month=2025-02"))

    assert report.refresh(source).months == {"2025-01", "2025-03", None}
    assert_same_rows(report.read(), report_of(source))
    assert (
        read_folder_contents(Path(report.path, "month=2025-02")) == february_partition
    )

    state_after_refresh = read_folder_contents(tmp_path / "report")
    assert report.refresh(source) == (set(), {})
    assert read_folder_contents(tmp_path / "report") == state_after_refresh


def test_renaming_center_rewrites_historical_partitions(spark, tmp_path):
    rename_change = {
        "contact_center_id": "C1",
        "contact_center_name": "Harbor",
        "action": "update",
    }
    data_dir = write_parquet_layout(
        tmp_path / "data",
        **DIMENSION_ROWS,
        interactions=[
            make_interaction("1", **JANUARY),
            make_interaction("2", contact_center_id="C2"),
        ],
        contact_centers_delta=[
            {**rename_change, "file_name": "contact_centers_202504.csv"}
        ],
    )
    report = MonthlyReport(spark, str(tmp_path / "report"))
    report.refresh(open_star_schema(spark, data_dir, "202502"))
    assert report.refresh(open_star_schema(spark, data_dir)).months == {"2025-01"}
    assert_same_rows(
        report.read().select("contact_center_name"), [("Harbor",), ("South",)]
    )
    with pytest.raises(ValueError, match="America/New_York"):
        MonthlyReport(spark, str(tmp_path / "report"), "UTC").refresh(
            open_star_schema(spark, data_dir)
        )


@pytest.mark.parametrize("layout", ["csv", "parquet"])
def test_redelivered_file_replaces_previously_merged_changes(spark, tmp_path, layout):
    data_dir = tmp_path / "data"
    report = MonthlyReport(spark, str(tmp_path / "report"))
    later_change = make_change("update", "202504", "newer", channel="web")
    original_changes = [
        make_change("delete", "202503", "kept"),
        make_change("add", "202503", "withdrawn", **MARCH),
    ]
    corrected_changes = [
        make_change("update", "202503", "newer"),
        *[make_change("purge", "202503", "kept")] * 2,
    ]
    march_file = original_changes[0]["file_name"]
    april_file = later_change["file_name"]
    write_layout = write_csv_layout if layout == "csv" else write_parquet_layout
    changes = [*original_changes, make_change("void", "202503", "1"), later_change]
    write_layout(
        data_dir,
        **DIMENSION_ROWS,
        interactions=[make_interaction("kept")],
        interactions_delta=changes,
    )
    assert report.refresh(open_star_schema(spark, data_dir)).files == {
        march_file: 1,
        april_file: 0,
    }

    if layout == "csv":
        write_csv(
            data_dir / "delta" / march_file,
            corrected_changes,
            [*INTERACTIONS.columns, "action"],
        )
    else:
        changes = make_text_table(
            [*corrected_changes, later_change], INTERACTIONS.log_columns
        )
        pq.write_table(changes, data_dir / "interactions_delta.parquet")
    source = open_star_schema(spark, data_dir)
    assert report.refresh(source) == ({"2025-02", "2025-03"}, {march_file: 2})
    assert_same_rows(report.current(INTERACTIONS), source.current(INTERACTIONS))
    assert_same_rows(report.read(), [("2025-02", "North", "Billing", 2, 1, 20.0)])
    quarantine_df = report.table(INTERACTIONS).quarantine()
    assert_same_rows(
        quarantine_df.select("action", "file_name"), [("purge", march_file)] * 2
    )

    state_after_redelivery = read_folder_contents(tmp_path / "report")
    assert report.refresh(open_star_schema(spark, data_dir)) == (set(), {})
    assert read_folder_contents(tmp_path / "report") == state_after_redelivery


def test_redelivery_error_names_changed_and_missing_files(spark, tmp_path):
    changes = [make_change("add", month, "1") for month in ("202502", "202503")]
    data_dir = write_csv_layout(tmp_path / "data", interactions_delta=changes)
    target = StoredTable(spark, str(tmp_path / "state"), INTERACTIONS)
    target.catch_up(open_star_schema(spark, data_dir))
    february_path, march_path = (
        tmp_path / "data/delta" / row["file_name"] for row in changes
    )
    february_path.unlink()
    assert target.catch_up(open_star_schema(spark, data_dir)) == {}
    write_csv(march_path, [], [*INTERACTIONS.columns, "action"])
    with pytest.raises(
        RedeliveryError, match=f"{march_path.name} changed.*{february_path.name}"
    ):
        target.catch_up(open_star_schema(spark, data_dir))


def test_merge_and_redelivery_each_parse_change_file_once(spark, tmp_path, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    original_reader = csv_files.whole_files

    def count_parse(file_path):
        parse_count.add(int("/delta/" in file_path))
        return True

    counting_filter = F.udf(count_parse, "boolean").asNondeterministic()("file")
    monkeypatch.setattr(
        csv_files,
        "whole_files",
        lambda *args: original_reader(*args).filter(counting_filter),
    )
    target = StoredTable(spark, str(tmp_path / "state"), INTERACTIONS)
    for run_number, key in enumerate(["wrong", "corrected"], start=1):
        invalid_change = make_change(
            " Purge", "202502", "NA", call_duration_minutes="ten"
        )
        changes = [
            make_change(" ADD", "202502", key),
            invalid_change,
            make_change(None, "202502", "blank"),
        ]
        data_dir = write_csv_layout(tmp_path / "data", interactions_delta=changes)
        assert target.catch_up(open_star_schema(spark, data_dir)) == {
            invalid_change["file_name"]: 2
        }
        assert parse_count.value == run_number
        columns = ["interaction_id", "action", "call_duration_minutes"]
        assert_same_rows(target.current().select(*columns), [(key, "add", 10.0)])
        expected_quarantine = [("NA", " Purge", "ten"), ("blank", None, "10")]
        assert_same_rows(target.quarantine().select(*columns), expected_quarantine)
