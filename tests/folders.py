"""Helpers to build data directories and DataFrames from handwritten test records."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallydesk.functions.cells import parse_columns
from tallydesk.functions.measures import with_measures
from tallydesk.schema import CONTACT_LOG, COUNT, INTERACTIONS, TABLES

Record = Mapping[str, str | None]


def make_interaction(
    interaction_id: str | None, **cells: str | None
) -> dict[str, str | None]:
    """Build a raw record for a ten-minute call in February. ``cells`` overrides or adds fields."""
    return {
        "interaction_id": interaction_id,
        "timestamp": "2025-02-10T15:00:00Z",
        "channel": "phone",
        "category_id": "K1",
        "agent_id": "A1",
        "contact_center_id": "C1",
        "interaction_start": "2025-02-10T15:00:00Z",
        "agent_resolution_timestamp": "2025-02-10T15:10:00Z",
        "interaction_end": "2025-02-10T15:10:00Z",
        "call_duration_minutes": "10",
        "satisfaction_rating": None,
        **cells,
    }


def make_change(
    action: str | None, month_code: str, key: str | None, **cells: str | None
) -> Record:
    """Build a `make_interaction` record as a row of the change file for ``month_code``."""
    file_name = f"interactions_delta_{month_code}.csv"
    return make_interaction(key, **cells, action=action, file_name=file_name)


# Dimension rows for the default foreign keys in `make_interaction`, plus one extra row per table.
DIMENSION_ROWS = {
    "agents": [
        {"agent_id": "A1", "full_name": "Agent One", "contact_center_id": "C1"},
        {"agent_id": "A2", "full_name": "Agent Two", "contact_center_id": "C2"},
    ],
    "contact_centers": [
        {"contact_center_id": "C1", "contact_center_name": "North"},
        {"contact_center_id": "C2", "contact_center_name": "South"},
    ],
    "service_categories": [
        {"category_id": "K1", "department": "Billing"},
        {"category_id": "K2", "department": "Repairs"},
    ],
}


def make_text_table(records: Iterable[Record], columns: Iterable[str]) -> pa.Table:
    """Build an Arrow table of string columns from records. Missing fields become null."""
    return pa.Table.from_pylist(
        list(records), pa.schema(dict.fromkeys(columns, pa.string()))
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples. Naive timestamps are treated as UTC."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_analysis_input(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    """Parse raw interaction records and add the measures that analyses expect."""
    raw_df = spark.createDataFrame(make_text_table(records, INTERACTIONS.columns))
    return with_measures(parse_columns(raw_df, INTERACTIONS.columns))


def write_parquet_layout(folder: Path, **tables: Iterable[Record]) -> str:
    """Write a data directory in the Parquet layout. Omitted tables are written empty."""
    columns_by_table = {"inbox_files": ["file_name", "content"]}
    for table in TABLES:
        columns_by_table |= {
            table.name: table.columns,
            f"{table.name}_delta": table.log_columns,
        }
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in columns_by_table.items():
        pq.write_table(
            make_text_table(tables.get(name, ()), columns), folder / f"{name}.parquet"
        )
    contact_log_types = dict.fromkeys(CONTACT_LOG.columns, pa.string())
    contact_log_types |= dict.fromkeys(CONTACT_LOG.columns_of(COUNT), pa.int64())
    contacts = pa.Table.from_pylist(
        list(tables.get(CONTACT_LOG.name, ())), pa.schema(contact_log_types)
    )
    pq.write_table(contacts, folder / f"{CONTACT_LOG.name}.parquet")
    return str(folder)


def write_csv_layout(folder: Path, **tables: Sequence[Record]) -> str:
    """Write a data directory in the CSV layout, with one change file per ``file_name``."""
    for table in TABLES:
        snapshot, change_log = tables.get(table.name, ()), tables.get(
            f"{table.name}_delta", ()
        )
        write_csv(folder / "initial" / f"{table.name}.csv", snapshot, table.columns)
        for file_name in {row["file_name"] for row in change_log}:
            rows = [row for row in change_log if row["file_name"] == file_name]
            write_csv(folder / "delta" / file_name, rows, [*table.columns, "action"])
    return str(folder)


def write_csv(path: Path, records: Iterable[Record], columns: Iterable[str]) -> None:
    """Write the given columns of ``records`` to a single CSV file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, list(columns), extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(records)


def read_folder_contents(folder: Path | str) -> dict[Path, bytes]:
    """Read every file under ``folder`` so that tests can detect modifications."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
