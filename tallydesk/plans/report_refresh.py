"""Incremental refresh of the stored report, without re-aggregating all interactions.

Totals are grouped by month and raw dimension ids (before orphan repair). A change adds its new rows
and retracts the rows it replaces. Dimension labels are joined after aggregation, so renaming a
center or reassigning a category restates every month without reprocessing any interactions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.functions.measures import with_month_and_call_flag
from tallydesk.functions.times import LOCAL_ZONE
from tallydesk.operators.replay import compute_row_deltas, drop_deletes
from tallydesk.plans.incremental import IngestCounts, StoredStar, StoredTable
from tallydesk.plans.report import (
    REPORTED_COLUMNS,
    TOTAL_KEYS,
    repair_and_summarize,
    diff_reports,
)
from tallydesk.plans.star import SourceStarSchema
from tallydesk.schema import (
    CATEGORIES,
    CENTERS,
    CHANGE_COLUMNS,
    COUNT,
    INTERACTIONS,
    NUMBER,
    REPORT_COLUMNS,
    TEXT,
    Table,
)
from tallydesk.session import parallel_map
from tallydesk.sources.files import join
from tallydesk.sources.formats import read_parquet_or_empty
from tallydesk.sources.store import LayeredTableSpec, additive_table_spec
from tallydesk.sources.workspace import materialize

REPORTED_TABLES = (CENTERS, CATEGORIES, INTERACTIONS)

# Sum minutes as decimals so that retracting a row introduces no rounding error.
# ``excess_minutes`` holds whatever a decimal cannot represent, and is 0 for any plausible duration.
_TOTALS_SPEC = additive_table_spec(
    dict.fromkeys(TOTAL_KEYS, TEXT),
    {
        "row_count": COUNT,
        "identified": COUNT,
        "calls": COUNT,
        "minutes": "decimal(38, 10)",
        "excess_minutes": NUMBER,
    },
)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class InteractionsWithTotals(StoredTable):
    """Stored interactions table that updates its report totals in the same commit as its rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone: str = LOCAL_ZONE,
        **derived: LayeredTableSpec,
    ) -> None:
        super().__init__(spark, folder, INTERACTIONS, totals=_TOTALS_SPEC, **derived)
        self._zone = self.store.notes.setdefault("zone", zone)
        if self._zone != zone:
            raise ValueError(
                f"{folder} holds totals by the months of {self._zone}, not {zone}"
            )

    def _add_layer(self, rows: DataFrame) -> DataFrame:
        existing_layers = self.store.layers("rows")
        incoming_df = super()._add_layer(rows)
        if existing_layers:
            dfs = (existing_layers.matching(incoming_df), incoming_df)
            projected_dfs = (
                df.select(*REPORTED_COLUMNS, *CHANGE_COLUMNS) for df in dfs
            )
            deltas_df = compute_row_deltas(*projected_dfs, self.table.key)
        else:
            deltas_df = drop_deletes(incoming_df).withColumn("weight", F.lit(1))
        self.store.stage("totals", _TOTALS_SPEC.fold(self._corrections(deltas_df)))
        return incoming_df

    def _corrections(self, deltas_df: DataFrame) -> DataFrame:
        minutes = "weight * coalesce(call_duration_minutes, 0)"
        decimal_minutes = f"coalesce(try_cast({minutes} AS decimal(18, 10)), 0)"
        delta_exprs = aliased_exprs(
            row_count="weight",
            identified=f"IF({self.table.key} IS NULL, 0, weight)",
            calls="IF(is_call, weight, 0)",
            minutes=decimal_minutes,
            excess_minutes=f"{minutes} - double({decimal_minutes})",
        )
        return with_month_and_call_flag(deltas_df, self._zone).select(
            *TOTAL_KEYS, *delta_exprs
        )

    def report(self, centers_df: DataFrame, categories_df: DataFrame) -> DataFrame:
        """Build the report by joining the stored totals to the given final dimensions."""
        measures = aliased_exprs(
            total_interactions="row_count" if self.had_upserts else "identified",
            total_calls="calls",
            total_call_duration="double(minutes) + excess_minutes",
        )
        totals_df = (
            self.store.read("totals")
            .filter("row_count > 0")
            .select(*TOTAL_KEYS, *measures)
        )
        return repair_and_summarize(totals_df, centers_df, categories_df)


class RefreshResult(NamedTuple):
    """The month partitions overwritten and the files ingested by a refresh."""

    months: set[str | None]
    files: IngestCounts


class MonthlyReport(StoredStar):
    """A report partitioned by month, stored in ``folder`` alongside its state tables."""

    def __init__(
        self, spark: SparkSession, folder: str, zone: str = LOCAL_ZONE
    ) -> None:
        super().__init__(spark, join(folder, "state"))
        self._zone = zone
        self.path = join(folder, "support_report.parquet")

    def table(self, table: Table) -> StoredTable:
        if table is INTERACTIONS:
            return InteractionsWithTotals(
                self.spark, join(self._folder, table.name), self._zone
            )
        return super().table(table)

    def read(self) -> DataFrame:
        """Read the stored report, which is empty before the first `refresh`."""
        return read_parquet_or_empty(self.spark, self.path, REPORT_COLUMNS)

    def refresh(self, source: SourceStarSchema) -> RefreshResult:
        """Ingest new or modified files and overwrite only the affected month partitions.

        Affected months are found by diffing against the stored report, so the refresh is
        idempotent and an interrupted run is completed by the next one.
        """

        def ingest_table(table: Table) -> IngestCounts:
            return self.table(table).catch_up(source)

        ingested = parallel_map(self.spark, ingest_table, REPORTED_TABLES)
        dimension_dfs = parallel_map(self.spark, self.final, (CENTERS, CATEGORIES))
        report_df = materialize(self.table(INTERACTIONS).report(*dimension_dfs))
        changed_months = _collect_months(diff_reports(self.read(), report_df))
        if changed_months:
            self._replace(changed_months, report_df.filter(month_in(changed_months)))
        return RefreshResult(
            changed_months,
            {name: n for counts in ingested for name, n in counts.items()},
        )

    def _replace(self, months: set[str | None], rows: DataFrame) -> None:
        writer = rows.write.partitionBy("month").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")
        for empty_month in months - _collect_months(rows):
            partition_path = join(self.path, f"month={empty_month or _NULL_PARTITION}")
            rows.drop("month").limit(0).write.parquet(partition_path, mode="overwrite")


def month_in(months: set[str | None]) -> Column:
    """Return a null-safe predicate that checks whether ``month`` is in ``months``."""
    return F.expr("coalesce(month, '')").isin([month or "" for month in months])


def _collect_months(rows: DataFrame) -> set[str | None]:
    return {row.month for row in rows.select("month").distinct().collect()}
