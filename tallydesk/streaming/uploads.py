"""Streaming job that merges whole-file uploads into the interactions table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallydesk.operators.joins import union_all
from tallydesk.operators.replay import invalid_changes, filter_valid_changes
from tallydesk.plans.incremental import StoredTable
from tallydesk.schema import INTERACTIONS, TEXT
from tallydesk.session import run_concurrently
from tallydesk.sources import inbox
from tallydesk.sources.files import join
from tallydesk.sources.store import LayeredTableSpec
from tallydesk.sources.workspace import materialize
from tallydesk.streaming.job import commit_once
from tallydesk.streaming.tables import CurrentTable

_REJECT_TABLE_SPECS = {
    "refused_files": LayeredTableSpec({"file_name": TEXT, "status": TEXT}),
    "overlong_lines": LayeredTableSpec({"file_name": TEXT, "line": TEXT}),
    "invalid_changes": LayeredTableSpec(INTERACTIONS.log_columns),
}


class UploadedInteractions(CurrentTable):
    """Merges CSV and JSON uploads into a loaded table, resolving each file's columns by name.

    The stream has one row per upload, with ``file_name`` and ``content``. Invalid input never fails
    the stream: it is quarantined (see `set_aside`) in the same commit as the rest of its batch.
    """

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        return {"merge": changes.writeStream.foreachBatch(self._merge)}

    def set_aside(self, table_name: str) -> DataFrame:
        """Read ``refused_files`` (with their status), ``overlong_lines`` or ``invalid_changes``."""
        return self._open().store.read(table_name)

    def _open(self) -> StoredTable:
        return StoredTable(
            self.spark, join(self.folder, "state"), INTERACTIONS, **_REJECT_TABLE_SPECS
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_table = self._open()
        commit_once(
            stored_table.store,
            batch_df,
            batch_id,
            lambda: self._stage_uploads(stored_table, batch_df),
        )

    def _stage_uploads(self, stored_table: StoredTable, uploads: DataFrame) -> None:
        csv_files = inbox.parse_csv_uploads(uploads).filter(inbox.IS_MERGEABLE)
        json_files = inbox.parse_json_uploads(uploads).filter(inbox.IS_MERGEABLE)
        changes = materialize(
            union_all(
                [inbox.extract_csv_rows(csv_files), inbox.extract_json_rows(json_files)]
            )
        )
        rejected_files = inbox.validate_uploads(uploads).filter(
            "status NOT IN ('ok', 'missing_end')"
        )
        run_concurrently(
            self.spark,
            lambda: stored_table.stage(filter_valid_changes(changes)),
            lambda: stored_table.store.stage(
                "refused_files", rejected_files.select("file_name", "status")
            ),
            lambda: stored_table.store.stage(
                "overlong_lines", inbox.overlong_lines(csv_files)
            ),
            lambda: stored_table.store.stage(
                "invalid_changes", invalid_changes(changes)
            ),
        )
