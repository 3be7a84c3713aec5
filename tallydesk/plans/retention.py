"""Purge interactions that are past their retention date from all source data.

*All* rows of an expired id are removed, from the snapshot and from every change file, so a replay
cannot restore an older version. The current rows of all other ids are unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.cells import parse_column, parse_columns
from tallydesk.functions.expressions import aliased_exprs
from tallydesk.operators.joins import KeySummary, union_all
from tallydesk.schema import CONTACT_LOG, DIMENSIONS, INTERACTIONS
from tallydesk.session import run_concurrently
from tallydesk.sources.csv_export import CsvExport
from tallydesk.sources.deliveries import open_source

_ID = INTERACTIONS.key
_SNAPSHOT = INTERACTIONS.name
_LOG = f"{INTERACTIONS.name}_delta"


@dataclass(frozen=True)
class Purge:
    """Result of a purge: the original tables, the expired ids and the export of retained rows."""

    before: dict[str, DataFrame]
    expired: KeySummary
    export: CsvExport

    def counts(self) -> DataFrame:
        """Count original rows, rows read back from the export and purged ids per table and file."""
        exported_source = open_source(self.export.spark, self.export.folder)
        after = {
            _SNAPSHOT: exported_source.snapshot(INTERACTIONS),
            _LOG: self.export.read_log(INTERACTIONS),
            CONTACT_LOG.name: exported_source.contact_log(),
        }
        removed = {
            name: _join_expired(df, self.expired, "semi")
            for name, df in self.before.items()
        }
        tables_by_state = {"before": self.before, "after": after, "removed": removed}
        tagged_df = union_all(
            df.select(
                _ID,
                *aliased_exprs(table_name=f"'{name}'", state=f"'{state}'"),
                *_file_columns(name),
            )
            for state, tables in tables_by_state.items()
            for name, df in tables.items()
        )
        return tagged_df.groupBy("table_name", "file_name").agg(
            *aliased_exprs(
                rows_before="count_if(state = 'before')",
                rows_after="count_if(state = 'after')",
                purged_ids=f"count(DISTINCT IF(state = 'removed', {_ID}, NULL))",
            )
        )


def purge_expired(
    spark: SparkSession, data_dir: str, cutoff: datetime, out_dir: str
) -> Purge:
    """Copy a data directory to ``out_dir`` in the CSV layout, excluding expired interactions.

    An id is expired if its latest ``interaction_end`` across all rows, including superseded and
    invalid ones, is before ``cutoff``, which must be timezone-aware. Null ids and ids without a
    parseable end time never expire. The copy supersedes the original directory, which is left for
    its owner to delete. Rerunning after an interruption writes only the missing files, and purging
    the copy removes nothing.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    source = open_source(spark, data_dir)
    export = CsvExport(spark, out_dir)
    export.claim(
        f"{source.folder} without the interactions before {cutoff.isoformat()}"
    )
    before = {
        _SNAPSHOT: source.snapshot(INTERACTIONS),
        _LOG: source.change_log(INTERACTIONS),
        CONTACT_LOG.name: source.contact_log(),
    }
    history_df = parse_columns(
        union_all([before[_SNAPSHOT], before[_LOG]]), INTERACTIONS.columns
    )
    expired_keys = KeySummary.of(
        history_df.groupBy(F.col(_ID).alias("_id"))
        .agg(
            *aliased_exprs(
                _rows="count(*)", _latest="unix_seconds(max(interaction_end))"
            )
        )
        .filter(F.isnotnull("_id") & (F.col("_latest") < cutoff.timestamp())),
        ["_id"],
    )
    retained = {
        name: _join_expired(df, expired_keys, "anti") for name, df in before.items()
    }
    run_concurrently(
        spark,
        lambda: export.write_snapshot(INTERACTIONS, retained[_SNAPSHOT]),
        lambda: export.write_log(
            INTERACTIONS, retained[_LOG], source.file_names(INTERACTIONS)
        ),
        lambda: export.write_contact_log(retained[CONTACT_LOG.name]),
        lambda: export.copy(source, DIMENSIONS),
    )
    return Purge(before, expired_keys, export)


def _join_expired(df: DataFrame, expired_keys: KeySummary, how: str) -> DataFrame:
    return expired_keys.join(df.withColumn("_id", parse_column(_ID)), how).drop("_id")


def _file_columns(table_name: str) -> list[str]:
    return ["file_name"] if table_name == _LOG else []
