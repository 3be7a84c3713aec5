"""Streaming jobs that incrementally update the interactions table or its report.

Changes are ordered by file name, not arrival time: stored rows record their source file, and
deletes are retained as tombstones. Rows from one file may span multiple micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallydesk.functions.times import LOCAL_ZONE
from tallydesk.operators.replay import invalid_changes
from tallydesk.plans.incremental import StoredTable
from tallydesk.plans.report_refresh import InteractionsWithTotals
from tallydesk.schema import INTERACTIONS, REPORT_COLUMNS, Table
from tallydesk.sources.files import join
from tallydesk.sources.store import LayeredTableSpec
from tallydesk.streaming.job import StreamJob, commit_once
from tallydesk.streaming.logs import parse_valid_changes


class CurrentTable(StreamJob):
    """Merges a change stream into a stored table snapshot and quarantines invalid changes."""

    def __init__(
        self, spark: SparkSession, base_dir: str, table: Table = INTERACTIONS
    ) -> None:
        super().__init__(spark, base_dir)
        self.table = table

    def load_snapshot(self, snapshot: DataFrame) -> None:
        """Store the typed snapshot. Does nothing if a snapshot is already loaded."""
        stored_table = self._open()
        if not stored_table.store.notes.get("has_snapshot"):
            stored_table.store.notes["has_snapshot"] = True
            self._stage(stored_table, snapshot)
            stored_table.commit()

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "merge": parse_valid_changes(changes, self.table).writeStream.foreachBatch(
                self._merge
            ),
            "quarantine": self.append_to("quarantine", invalid_changes(changes)),
        }

    def read(self) -> DataFrame:
        return (
            self._open()
            .current()
            .selectExpr(*self.table.columns, "file_name AS source_file")
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_table = self._open()
        commit_once(
            stored_table.store,
            batch_df,
            batch_id,
            lambda: self._stage(stored_table, batch_df),
        )

    def _open(self) -> StoredTable:
        return StoredTable(self.spark, join(self.folder, "state"), self.table)

    def _stage(self, stored_table: StoredTable, df: DataFrame) -> None:
        stored_table.stage(df)


class CurrentReport(CurrentTable):
    """Updates the report incrementally. Each batch adds its rows and retracts those it replaces."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        centers: DataFrame,
        categories: DataFrame,
        zone: str = LOCAL_ZONE,
    ) -> None:
        """Pass the final ``centers`` and ``categories`` as stored tables; each batch reads them."""
        super().__init__(spark, base_dir)
        self._dimensions = (centers, categories)
        self._zone = zone

    def read(self) -> DataFrame:
        return self._open().store.read("report")

    def _open(self) -> InteractionsWithTotals:
        state_dir = join(self.folder, "state")
        return InteractionsWithTotals(
            self.spark, state_dir, self._zone, report=LayeredTableSpec(REPORT_COLUMNS)
        )

    def _stage(self, stored_table: InteractionsWithTotals, df: DataFrame) -> None:
        stored_table.stage(df)
        stored_table.store.stage(
            "report", stored_table.report(*self._dimensions), replace=True
        )
