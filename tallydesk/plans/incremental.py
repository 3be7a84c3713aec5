"""Incremental loading: persist table state between runs so that only new files are merged.

Stored rows retain their source file and action, deletes are kept as tombstones, and ids are left
unrepaired. A late-arriving file can therefore be applied in file name order without overwriting
newer rows or restoring deleted ones, and a late-arriving dimension row still joins to its facts.

Each applied file is recorded with its signature. If a file is redelivered with different content,
the rows it replaced may no longer be stored, so the table is rebuilt from its source files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.operators.joins import union_all
from tallydesk.operators.replay import (
    compact_history,
    has_upserts,
    merge_histories,
    merge_latest_changes,
    drop_deletes,
)
from tallydesk.operators.versions import summarize_steps
from tallydesk.plans.star import SourceStarSchema, StarSchema
from tallydesk.schema import TABLES, TEXT, Table
from tallydesk.session import parallel_map, run_concurrently
from tallydesk.sources.files import join
from tallydesk.sources.store import LayeredTableSpec, TableStore
from tallydesk.sources.workspace import short_lived_results

# Number of invalid changes per file ingested by a run, in file name order.
IngestCounts = dict[str, int]


class RedeliveryError(ValueError):
    """Raised when a source file has changed and files needed to rebuild the table are missing."""


class StoredTable:
    """Persisted state of one table: its rows, quarantined changes and record of applied files."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        table: Table,
        **derived: LayeredTableSpec,
    ) -> None:
        """Open the store. ``derived`` specifies additional tables to commit together with the rows."""
        rows_spec = LayeredTableSpec(
            table.log_columns, lambda df: compact_history(df, table.key), [table.key]
        )
        quarantine_spec = LayeredTableSpec(dict.fromkeys(table.log_columns, TEXT))
        self.table = table
        self.store = TableStore(
            spark,
            state_dir,
            {"rows": rows_spec, "quarantine": quarantine_spec, **derived},
        )

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet, including the initial snapshot."""
        return self.store.version == 0

    @property
    def applied_files(self) -> dict[str, str]:
        """Signatures of the applied files, keyed by file name."""
        return self.store.notes.get("signatures", {})

    @property
    def had_upserts(self) -> bool:
        """Whether any add or update was ever merged, even if it was later superseded."""
        return self.store.notes.get("had_upserts", False)

    def history(self) -> DataFrame:
        """Return all stored rows, including tombstones and superseded rows awaiting compaction."""
        return self.store.layers("rows").rows()

    def current(self) -> DataFrame:
        """Return the table's current rows, each with its ``action`` and ``file_name``.

        The base layer is always compacted, so only keys in later layers need to be resolved.
        """
        layers = self.store.layers("rows")
        if len(layers) < 2:
            return drop_deletes(layers.rows())
        return drop_deletes(
            merge_histories(layers[:1].rows(), layers[1:].rows(), self.table.key)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw invalid changes from the applied files, with their file names."""
        return self.store.read("quarantine")

    def stage(self, df: DataFrame) -> None:
        """Stage typed snapshot rows or valid changes. They take effect on `commit`."""
        if "action" in df.columns:
            self.store.notes["had_upserts"] = self.had_upserts or has_upserts(df)
            if not self.store.layers("rows"):
                df = compact_history(df, self.table.key)
        self._add_layer(df)

    def commit(self) -> None:
        """Atomically make the staged rows visible and record their files as applied."""
        self.store.commit()

    def new_files(self, source: SourceStarSchema) -> list[str]:
        """Return the sorted names of the source files that have not been applied."""
        return sorted(
            source.deliveries.signatures(self.table).keys() - self.applied_files.keys()
        )

    def catch_up(self, source: SourceStarSchema) -> IngestCounts:
        """Run `correct`, then merge all `new_files` in one batch, with the snapshot on first load."""
        corrected_counts = self.correct(source)
        file_names = self.new_files(source)
        if not file_names and not self.is_new:
            return corrected_counts
        ingest_counts = self._stage_files(source, file_names, from_snapshot=self.is_new)
        self.commit()
        return corrected_counts | ingest_counts

    def merge_in_turn(
        self, source: SourceStarSchema, should_stop: Callable[[str], bool]
    ) -> IngestCounts:
        """Merge like `catch_up`, but with one commit per file, in file name order.

        ``should_stop`` is called after a file is staged and before it is committed. Stopping there,
        or failing at any point, leaves the last committed version intact, and the next run
        reprocesses that file.
        """
        committed_counts = self.correct(source)
        if self.is_new:
            self._stage_files(source, [], from_snapshot=True)
            self.commit()
        for name in self.new_files(source):
            ingest_counts = self._stage_files(source, [name])
            if should_stop(name):
                break
            self.commit()
            committed_counts |= ingest_counts
        return committed_counts

    def correct(self, source: SourceStarSchema) -> IngestCounts:
        """Rebuild the table if its snapshot or any applied files changed; return those files' counts."""
        if self.is_new:
            return {}
        applied = self.applied_files
        available = source.deliveries.signatures(self.table)
        changed = sorted(
            name for name, sig in available.items() if applied.get(name, sig) != sig
        )
        snapshot_signature = source.deliveries.snapshot_signature(self.table)
        if not changed and snapshot_signature == self.store.notes.get("snapshot"):
            return {}
        full_source = SourceStarSchema(source.deliveries.of_all_months())
        if missing := sorted(
            applied.keys() - full_source.deliveries.signatures(self.table).keys()
        ):
            cause = ", ".join(changed) or f"the snapshot of {self.table.name}"
            raise RedeliveryError(
                f"{cause} changed, and undoing it needs {', '.join(missing)}"
            )
        self.store.clear()
        ingest_counts = self._stage_files(
            full_source, sorted(applied), from_snapshot=True
        )
        self.commit()
        return {name: ingest_counts[name] for name in changed}

    def _stage_files(
        self,
        source: SourceStarSchema,
        file_names: Sequence[str],
        from_snapshot: bool = False,
    ) -> IngestCounts:
        metadata = self.store.notes

        def stage_rows(changes: DataFrame) -> None:
            if from_snapshot:
                metadata["snapshot"] = source.deliveries.snapshot_signature(self.table)
                metadata["had_upserts"] = has_upserts(changes)
                self._add_layer(
                    merge_latest_changes(
                        source.snapshot(self.table), changes, self.table.key
                    )
                )
            else:
                self.stage(changes)

        def stage_quarantine(invalid_df: DataFrame) -> Mapping[str, int]:
            if invalid_counts := dict(
                invalid_df.groupBy("file_name").count().collect()
            ):
                self.store.stage("quarantine", invalid_df)
            return invalid_counts

        with short_lived_results():
            valid_df, invalid_df = source.valid_and_invalid(self.table, file_names)
            tasks = partial(stage_rows, valid_df), partial(stage_quarantine, invalid_df)
            _, invalid_counts = run_concurrently(source.spark, *tasks)
        signatures = source.deliveries.signatures(self.table)
        metadata["signatures"] = self.applied_files | {
            name: signatures[name] for name in file_names
        }
        return {name: invalid_counts.get(name, 0) for name in file_names}

    def _add_layer(self, df: DataFrame) -> DataFrame:
        return self.store.stage("rows", df)


class StoredStar(StarSchema):
    """Star schema backed by the four tables stored in ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark)
        self._folder = state_dir

    def table(self, table: Table) -> StoredTable:
        """Open the last committed version of a table."""
        return StoredTable(self.spark, join(self._folder, table.name), table)

    def history(self, table: Table) -> DataFrame:
        return self.table(table).history()

    def surviving(self, table: Table) -> DataFrame:
        return self.table(table).current()

    def fills_blanks(self, table: Table) -> bool:
        return self.table(table).had_upserts

    def merge_new_files(
        self,
        source: SourceStarSchema,
        should_stop: Callable[[str], bool] = lambda file_name: False,
    ) -> IngestCounts:
        """Run `StoredTable.merge_in_turn` on all four tables; return counts for the committed files."""

        def merge(table: Table) -> IngestCounts:
            return self.table(table).merge_in_turn(source, should_stop)

        counts_per_table = parallel_map(self.spark, merge, TABLES)
        return {
            name: count for counts in counts_per_table for name, count in counts.items()
        }


def backfill(stored: StoredTable, source: SourceStarSchema) -> DataFrame:
    """Merge unapplied files into ``stored`` and return the outcome for each affected key.

    ``outcome`` is ``superseded`` if a previously merged file still takes precedence for the key,
    else ``upserted`` or ``deleted``. ``rows_before`` and ``rows_after`` count the key's stored rows.
    """
    if stored.is_new:
        raise ValueError("there is no stored table to merge late files into")
    stored.correct(source)
    key = stored.table.key
    late_files = stored.new_files(source)
    late_changes = source.changes(stored.table, late_files)
    existing_rows = stored.store.layers("rows").matching(late_changes)
    stored.catch_up(source)
    latest_version = "max(struct(file_name, row_count, is_late))"
    outcome_expr = "IF(after.is_late, IF(after.row_count > 0, 'upserted', 'deleted'), 'superseded')"
    return (
        summarize_steps(union_all([existing_rows, late_changes]), key)
        .withColumn("is_late", F.col("file_name").isin(late_files).eqNullSafe(True))
        .groupBy(key)
        .agg(
            *aliased_exprs(
                before=f"{latest_version} FILTER (WHERE NOT is_late)",
                after=latest_version,
            )
        )
        .select(
            key,
            *aliased_exprs(
                outcome=outcome_expr,
                rows_before="coalesce(before.row_count, 0)",
                rows_after="after.row_count",
            ),
        )
    )
