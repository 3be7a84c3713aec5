"""Audit entry points. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.audits import deliveries, flaws, history
from tallydesk.functions.changes import month_code_of
from tallydesk.operators.joins import union_all
from tallydesk.plans.gate import count_invalid_actions
from tallydesk.plans.queries import FIRST_QUARTER
from tallydesk.plans.report import diff_reports, report_of
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import AGENTS, INTERACTIONS, TABLES
from tallydesk.session import parallel_map
from tallydesk.sources.deliveries import open_source
from tallydesk.sources.files import join
from tallydesk.sources.formats import read_parquet_or_empty, write_table
from tallydesk.sources.inbox import validate_uploads, read_inbox
from tallydesk.sources.workspace import new_scratch_path


def validate_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for a supported format, required columns and header drift."""
    return validate_uploads(read_inbox(spark, data_dir))


def change_file_catalog(
    spark: SparkSession, data_dir: str, months: str = FIRST_QUARTER
) -> DataFrame:
    """List change files with month code, apply order, action counts and selection by ``months``."""
    return deliveries.change_file_catalog(open_source(spark, data_dir), months)


def invalid_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences per file of each action value that would fail a run."""
    return count_invalid_actions(open_source(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and distinct values per column in each interaction file."""
    return deliveries.column_profile(open_source(spark, data_dir), INTERACTIONS)


def same_file_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting actions in one change file, which are resolved by precedence."""
    return deliveries.same_file_conflicts(open_source(spark, data_dir))


def early_arriving_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that interactions reference in a month before their dimension row arrives."""
    return deliveries.early_arriving_facts(open_star_schema(spark, data_dir))


def change_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of adds and updates in months, to show when a month can be closed."""
    return deliveries.arrival_lag(
        open_star_schema(spark, data_dir).changes(INTERACTIONS)
    )


def resent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that each interaction file resends from earlier files."""
    return deliveries.resent_changes(
        open_star_schema(spark, data_dir).changes(INTERACTIONS)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the agents, centers and categories in at least 2% of all interaction changes."""
    return deliveries.heavy_keys(open_source(spark, data_dir).change_log(INTERACTIONS))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the agent, center and category ids published as ``Unknown``, with the reason."""
    return flaws.orphan_keys(open_star_schema(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with multiple current rows, which inflate the report, across all four tables."""
    star = open_star_schema(spark, data_dir)
    duplicate_dfs = parallel_map(
        spark, lambda table: flaws.duplicate_keys(star, table), TABLES
    )
    return union_all(duplicate_dfs)


def inconsistent_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interactions whose timestamps, duration or rating violate a consistency rule."""
    return flaws.inconsistent_interactions(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's final row count with the report's interaction count."""
    return flaws.report_reconciliation(open_star_schema(spark, data_dir))


def change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys each interaction file inserted, replaced and deleted, and the resulting rows."""
    star = open_star_schema(spark, data_dir)
    change_log = star.deliveries.change_log(INTERACTIONS)
    return history.change_effects(
        star.history(INTERACTIONS), change_log, INTERACTIONS.key
    )


def corrected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrections that populated, nulled or changed each field, per interaction file."""
    return history.corrected_fields(open_star_schema(spark, data_dir), INTERACTIONS)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interactions where file name order caused an older record to overwrite a newer one."""
    return history.stale_overwrites(
        open_star_schema(spark, data_dir).history(INTERACTIONS)
    )


def report_restatement(
    spark: SparkSession, data_dir: str, months: str = FIRST_QUARTER
) -> DataFrame:
    """Diff the report built from the change files for ``months`` against one built from all files."""
    star_schemas = [
        open_star_schema(spark, data_dir, months),
        open_star_schema(spark, data_dir),
    ]
    return diff_reports(*parallel_map(spark, report_of, star_schemas))


def monthly_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time monthly totals as of each monthly load."""
    star = open_star_schema(spark, data_dir)
    month_codes = {
        month_code_of(name) for name in star.deliveries.file_names(INTERACTIONS)
    } - {None}
    return history.monthly_totals_as_of(star.history(INTERACTIONS), sorted(month_codes))


def agent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each agent to a history table, and return it."""
    versions = history.agent_history(open_star_schema(spark, data_dir).history(AGENTS))
    path = join(new_scratch_path(spark, "agent-history"), "agent_history.parquet")
    write_table(versions, path)
    return read_parquet_or_empty(spark, path, dict(versions.dtypes))


def agent_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joiners, leavers and transfers between centers in each agent change file."""
    return history.agent_transfers(open_star_schema(spark, data_dir).history(AGENTS))


def report_with_historic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report using the center names and departments that were valid in each month."""
    return history.report_with_historic_labels(open_star_schema(spark, data_dir))


def open_interaction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each center's open interactions after each change file."""
    star = open_star_schema(spark, data_dir)
    file_names = star.deliveries.file_names(INTERACTIONS)
    return history.open_backlog(star.history(INTERACTIONS), file_names)
