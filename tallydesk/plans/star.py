"""Current and final (published) views of the star schema tables.

Requesting a table's rows eagerly runs the aggregation that finds the latest change per key.
The rest of the plan is lazy.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.cells import parse_column, parse_columns
from tallydesk.functions.changes import ACTIONS, IS_VALID_ACTION, normalized_action
from tallydesk.functions.measures import with_measures
from tallydesk.functions.times import LOCAL_ZONE
from tallydesk.operators.joins import union_all
from tallydesk.operators.repair import fill_unknown, find_orphans, replace_orphans
from tallydesk.operators.replay import (
    has_upserts,
    invalid_changes,
    replay_changes,
    filter_valid_changes,
)
from tallydesk.schema import (
    CHANGE_COLUMNS,
    CONTACT_LOG,
    DIMENSIONS,
    INTERACTIONS,
    Table,
    to_string_ddl,
)
from tallydesk.session import empty_dataframe, once, run_concurrently
from tallydesk.sources.deliveries import DataSource, open_source
from tallydesk.sources.workspace import materialize


class StarSchema(ABC):
    """Base class for accessing the four tables, independent of where their history is stored."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def history(self, table: Table) -> DataFrame:
        """Return the table's typed snapshot rows and valid changes."""

    @abstractmethod
    def fills_blanks(self, table: Table) -> bool:
        """Return whether the table ever had an upsert. Blank values are filled only if it did."""

    @abstractmethod
    def surviving(self, table: Table) -> DataFrame:
        """Return the current rows with their originating ``action`` and ``file_name``."""

    def current(self, table: Table) -> DataFrame:
        """Return the snapshot with all changes applied."""
        return self.surviving(table).drop(*CHANGE_COLUMNS)

    def measured_interactions(self, zone: str = LOCAL_ZONE) -> DataFrame:
        """Return the current interactions with derived measures, the input to most analyses."""
        return with_measures(self.current(INTERACTIONS), zone)

    def final(self, table: Table) -> DataFrame:
        """Return the current rows in their published form."""
        return self.finalize(table, self.current(table))

    def finalize(self, table: Table, current_df: DataFrame) -> DataFrame:
        """Apply `fill` to blank values and, for interactions only, `repair` to foreign keys."""
        filled_df = self.fill(table, current_df)
        return self.repair(filled_df) if table is INTERACTIONS else filled_df

    def repair(self, interactions_df: DataFrame) -> DataFrame:
        """Replace orphaned agent, center and category ids with ``Unknown``.

        This runs once, after all changes are applied, because a fact may arrive months before the
        dimension row it references.
        """
        orphans_df = self.orphans()
        for dimension in DIMENSIONS:
            if dimension.key in interactions_df.columns:
                interactions_df = replace_orphans(
                    interactions_df, orphans_df, dimension.key
                )
        return interactions_df

    def orphans(self) -> DataFrame:
        """Return the foreign keys in the interaction history that have no current dimension row."""
        dimension_dfs = {table.key: self.history(table) for table in DIMENSIONS}
        empty_keys_df = empty_dataframe(self.spark, to_string_ddl(dimension_dfs))
        return find_orphans(
            union_all([self.history(INTERACTIONS), empty_keys_df]), dimension_dfs
        )

    def fill(self, table: Table, df: DataFrame) -> DataFrame:
        """Fill blank string values with ``Unknown`` if `fills_blanks` is true for the table."""
        return fill_unknown(df) if self.fills_blanks(table) else df


class SourceStarSchema(StarSchema):
    """Star schema replayed directly from the source data. Invalid changes are skipped."""

    def __init__(self, source: DataSource) -> None:
        super().__init__(source.spark)
        self.deliveries = source

    def snapshot(self, table: Table) -> DataFrame:
        """Return the table's typed snapshot."""
        return parse_columns(self.deliveries.snapshot(table), table.columns)

    def changes(
        self, table: Table, file_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the typed, valid changes from ``file_names`` (default: all the table's files)."""
        if file_names is None:
            log_df = self.deliveries.change_log(table)
        else:
            log_df = self.deliveries.change_files(table, file_names)
        return parse_columns(filter_valid_changes(log_df), table.columns)

    def valid_and_invalid(
        self, table: Table, file_names: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the given files into typed valid `changes` and raw invalid changes.

        CSV input is parsed and cast only once, however often the two results are scanned.
        """
        log_df = self.deliveries.change_files(table, file_names)
        if not (file_names and self.deliveries.is_text):
            return parse_columns(
                filter_valid_changes(log_df), table.columns
            ), invalid_changes(log_df)
        is_valid = normalized_action().isin(*ACTIONS).eqNullSafe(True)
        tagged_df = log_df.withColumn("_as_delivered", F.when(~is_valid, F.struct("*")))
        typed_df = parse_columns(
            tagged_df.withColumn("action", normalized_action()), table.columns
        )
        materialized_df = materialize(typed_df)
        invalid_df = materialized_df.filter("_as_delivered IS NOT NULL").select(
            "_as_delivered.*"
        )
        return materialized_df.filter(IS_VALID_ACTION).drop("_as_delivered"), invalid_df

    def contact_log(self) -> DataFrame:
        """Return the switchboard's typed contact log."""
        return parse_columns(self.deliveries.contact_log(), CONTACT_LOG.columns)

    def history_as_delivered(self, table: Table) -> DataFrame:
        """Return the table's raw history with only the key column parsed."""
        return union_all(self._keyed(table))

    def history(self, table: Table) -> DataFrame:
        return parse_remaining_columns(self.history_as_delivered(table), table)

    @once
    def surviving_as_delivered(self, table: Table) -> DataFrame:
        """Return the `surviving` rows with only the key parsed, to avoid parsing superseded rows.

        Dimensions are materialized because plans join them repeatedly and choose the join strategy
        from their exact size.
        """
        current_df = replay_changes(*self._keyed(table), table.key)
        return materialize(current_df) if table in DIMENSIONS else current_df

    def surviving(self, table: Table) -> DataFrame:
        return parse_remaining_columns(self.surviving_as_delivered(table), table)

    @once
    def fills_blanks(self, table: Table) -> bool:
        return has_upserts(filter_valid_changes(self.deliveries.change_log(table)))

    @once
    def orphans(self) -> DataFrame:
        return super().orphans()

    def final(self, table: Table) -> DataFrame:
        self.prepare(table)
        return super().final(table)

    def prepare(self, table: Table) -> None:
        """Concurrently run the small jobs that the table's `final` rows depend on."""
        jobs = [
            lambda: self.surviving_as_delivered(table),
            lambda: self.fills_blanks(table),
        ]
        run_concurrently(
            self.spark, *jobs, *([self.orphans] if table is INTERACTIONS else [])
        )

    @once
    def _keyed(self, table: Table) -> list[DataFrame]:
        """Return the snapshot and the valid changes with only the key column parsed."""
        dfs = run_concurrently(
            self.spark,
            lambda: self.deliveries.snapshot(table),
            lambda: filter_valid_changes(self.deliveries.change_log(table)),
        )
        return [df.withColumn(table.key, parse_column(table.key)) for df in dfs]


def parse_remaining_columns(df: DataFrame, table: Table) -> DataFrame:
    """Parse the non-key columns of rows from `SourceStarSchema.history_as_delivered`."""
    return parse_columns(df, table.columns, skip=[table.key])


def open_star_schema(
    spark: SparkSession, data_dir: str, months: str | Iterable[str] = ()
) -> SourceStarSchema:
    """Open the star schema in ``data_dir`` with the change files for ``months`` (default: all)."""
    return SourceStarSchema(open_source(spark, data_dir, months))
