"""Streaming jobs that validate, deduplicate or enrich changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallydesk.functions.cells import parse_columns
from tallydesk.functions.changes import month_code
from tallydesk.functions.expressions import aliased_exprs
from tallydesk.functions.times import LOCAL_ZONE
from tallydesk.operators.joins import null_safe_join, union_all
from tallydesk.operators.replay import (
    invalid_changes,
    filter_valid_changes,
    drop_deletes,
)
from tallydesk.plans.exports import label_interactions
from tallydesk.schema import INTERACTIONS, NUMBER, TEXT, Table
from tallydesk.sources.files import join
from tallydesk.sources.formats import read_parquet_or_empty
from tallydesk.sources.store import LayeredTableSpec, TableStore
from tallydesk.sources.workspace import materialize
from tallydesk.streaming.job import StoreJob, StreamJob

_DISTINCT_COLUMNS = {**INTERACTIONS.columns, "action": TEXT}
_LABELED_COLUMNS = {
    "file_name": TEXT,
    "interaction_id": TEXT,
    "action": TEXT,
    "month": TEXT,
    "contact_center_name": TEXT,
    "department": TEXT,
    "is_call": "int",
    "call_duration_minutes": NUMBER,
}


def parse_valid_changes(changes: DataFrame, table: Table = INTERACTIONS) -> DataFrame:
    """Filter a raw stream to its valid changes and parse the columns to the table's types."""
    return parse_columns(filter_valid_changes(changes), table.columns)


def read_quarantine(job: StreamJob, table: Table) -> DataFrame:
    """Read the invalid changes that a job has quarantined, in their raw form."""
    columns = dict.fromkeys(table.log_columns, TEXT)
    return read_parquet_or_empty(job.spark, join(job.folder, "quarantine"), columns)


class ChangeIngest(StreamJob):
    """Writes a table's valid changes to a typed log and quarantines the invalid ones."""

    def __init__(self, spark: SparkSession, folder: str, table: Table) -> None:
        super().__init__(spark, folder)
        self.table = table

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        outputs = {
            "accepted": parse_valid_changes(changes, self.table).withColumn(
                "month_code", month_code()
            ),
            "quarantine": invalid_changes(changes),
        }
        return {name: self.append_to(name, df) for name, df in outputs.items()}

    def read(self) -> DataFrame:
        columns = {**self.table.log_columns, "month_code": TEXT}
        return read_parquet_or_empty(self.spark, join(self.folder, "accepted"), columns)

    def row_counts(self) -> DataFrame:
        """Count the ingested rows per file and action, reporting quarantined rows as ``invalid``."""
        invalid_df = read_quarantine(self, self.table).selectExpr(
            "file_name", "'invalid' AS action"
        )
        ingested_df = union_all(
            [self.read(), invalid_df.withColumn("month_code", month_code())]
        )
        return (
            ingested_df.groupBy("file_name", "action", "month_code")
            .agg(*aliased_exprs(row_count="count(*)"))
            .selectExpr(f"'{self.table.name}' AS table_name", "*")
        )


class DistinctChanges(StoreJob):
    """Deduplicates valid interaction changes across files, appending each when it is first seen.

    The output table is the job's only state: each batch is anti-joined against the part of it that
    could contain the same changes. Duplicates within a batch are combined before the shuffle.
    """

    tables = {
        "distinct": LayeredTableSpec(_DISTINCT_COLUMNS).keyed_by(*_DISTINCT_COLUMNS)
    }

    def prepare(self, changes: DataFrame) -> DataFrame:
        return parse_valid_changes(changes).select(*_DISTINCT_COLUMNS)

    def update(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch.distinct())
        existing_df = store.layers("distinct").matching(incoming_df)
        store.stage(
            "distinct",
            null_safe_join(incoming_df, existing_df, incoming_df.columns, "left_anti"),
        )

    def read(self) -> DataFrame:
        return self.open_store().read("distinct")


class LabeledChanges(StreamJob):
    """Appends every valid add and update, enriched with its month, center name and department."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        centers: DataFrame,
        categories: DataFrame,
        zone: str = LOCAL_ZONE,
    ) -> None:
        """``centers`` and ``categories`` are read for every batch, so pass materialized tables."""
        super().__init__(spark, folder)
        self._dimensions = (centers, categories)
        self._zone = zone

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        labeled_df = label_interactions(
            drop_deletes(parse_valid_changes(changes)), *self._dimensions, self._zone
        )
        return {
            "labeled": self.append_to(
                "labeled", labeled_df.selectExpr(*_LABELED_COLUMNS)
            )
        }

    def read(self) -> DataFrame:
        return read_parquet_or_empty(
            self.spark, join(self.folder, "labeled"), _LABELED_COLUMNS
        )
