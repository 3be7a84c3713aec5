"""Test purging expired interactions from all source data."""

from __future__ import annotations

import pytest

from tallydesk.plans.queries import RETENTION_CUTOFF
from tallydesk.plans.retention import purge_expired
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import INTERACTIONS
from tallydesk.sources.csv_export import CsvExport
from tests.comparison import assert_same_rows
from tests.folders import (
    DIMENSION_ROWS,
    make_change,
    read_folder_contents,
    make_interaction,
    write_parquet_layout,
)

JUST_BEFORE_CUTOFF = {"interaction_end": "2025-01-01T04:59:59Z"}
AT_CUTOFF = {"interaction_end": "2025-01-01T05:00:00Z"}
EXPECTED_COUNTS = [
    ("interactions", None, 5, 4, 1),
    ("interactions_delta", "interactions_delta_202502.csv", 2, 0, 1),
    ("interactions_delta", "interactions_delta_202503.csv", 2, 2, 0),
    ("contact_log", None, 3, 2, 1),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_parquet_layout(
        tmp_path / "data",
        **DIMENSION_ROWS,
        interactions=[
            *(
                make_interaction(key, **JUST_BEFORE_CUTOFF)
                for key in ("old", None, "saved by an invalid row")
            ),
            make_interaction("backdated", **AT_CUTOFF),
            make_interaction("open", interaction_end="soon"),
        ],
        interactions_delta=[
            *[make_change("delete", "202502", "old", interaction_end=None)] * 2,
            make_change("update", "202503", "backdated", **JUST_BEFORE_CUTOFF),
            make_change("void", "202503", "saved by an invalid row"),
        ],
        contact_log=[{"interaction_id": key} for key in ("old", "old ", None)],
    )


def test_purge_removes_only_expired_ids_from_all_tables(spark, data_dir, tmp_path):
    source_contents = read_folder_contents(data_dir)
    out_dir = str(tmp_path / "purged")
    assert_same_rows(
        purge_expired(spark, data_dir, RETENTION_CUTOFF, out_dir).counts(),
        EXPECTED_COUNTS,
    )
    assert read_folder_contents(data_dir) == source_contents
    assert_same_rows(
        *(
            open_star_schema(spark, path).final(INTERACTIONS)
            for path in (out_dir, data_dir)
        )
    )

    second_purge = purge_expired(
        spark, out_dir, RETENTION_CUTOFF, str(tmp_path / "again")
    )
    assert_same_rows(
        second_purge.counts(),
        [(t, f, n, n, 0) for t, f, _, n, _ in EXPECTED_COUNTS if n],
    )


def test_interrupted_purge_completes_on_retry(spark, data_dir, tmp_path, monkeypatch):
    def fail_write(*args):
        raise OSError("made-up outage")

    out_dir = str(tmp_path / "purged")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CsvExport, "write_contact_log", fail_write)
        purge_expired(spark, data_dir, RETENTION_CUTOFF, out_dir)
    assert_same_rows(
        purge_expired(spark, data_dir, RETENTION_CUTOFF, out_dir).counts(),
        EXPECTED_COUNTS,
    )
    for existing_dir in (out_dir, data_dir):
        with pytest.raises(FileExistsError):
            purge_expired(
                spark, data_dir, RETENTION_CUTOFF.replace(year=2026), existing_dir
            )
