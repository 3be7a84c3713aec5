"""Audits of how the tables changed across files and months.

Each audit processes a table's history once, regardless of the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.changes import action_order
from tallydesk.functions.expressions import identifier, literal, aliased_exprs
from tallydesk.functions.measures import with_month_and_call_flag
from tallydesk.functions.times import LOCAL_ZONE
from tallydesk.operators.joins import join_key_summary, join_dimension, union_all
from tallydesk.operators.versions import (
    explode_intervals,
    file_order_window,
    lifetimes_by_file,
    lifetimes_by_month,
    summarize_steps,
    valid_at,
    build_row_versions,
)
from tallydesk.plans.report import (
    LABEL_COLUMNS,
    SUMMED_MEASURES,
    aggregate_totals_by_id,
)
from tallydesk.plans.star import SourceStarSchema, StarSchema, parse_remaining_columns
from tallydesk.schema import AGENTS, INTERACTIONS, REPORT_KEYS, Table

_INTERACTION_CHANGE_KEY = (INTERACTIONS.key, "file_name", "action")
_FILE_VALIDITY_COLUMNS = ("valid_from_file", "valid_to_file")
_MONTH_VALIDITY_COLUMNS = ("valid_from_month", "valid_to_month")


def change_effects(history: DataFrame, change_log: DataFrame, key: str) -> DataFrame:
    """Count the keys that each file in ``change_log`` actually inserted, replaced and deleted.

    Includes row counts before and after the file. The final running sum is over one row per file.
    """
    previous_row_count = F.expr(
        f"coalesce(lag(row_count) OVER ({file_order_window(key)}), 0)"
    )
    transitions = (
        summarize_steps(history, key)
        .withColumn("held", previous_row_count)
        .select("file_name", "row_count", "held")
    )
    count_exprs = {
        "inserted": "count_if(row_count > 0 AND held = 0)",
        "replaced": "count_if(row_count > 0 AND held > 0)",
        "deleted": "count_if(row_count = 0 AND held > 0)",
        "ignored_deletes": "count_if(row_count = 0 AND held = 0)",
    }
    return (
        union_all([transitions, change_log.select("file_name")])
        .groupBy("file_name")
        .agg(*aliased_exprs(**count_exprs, growth="coalesce(sum(row_count - held), 0)"))
        .withColumn(
            "rows_after", F.expr("sum(growth) OVER (ORDER BY file_name NULLS FIRST)")
        )
        .filter("file_name IS NOT NULL")
        .selectExpr(
            "file_name",
            *count_exprs,
            "rows_after - growth AS rows_before",
            "rows_after",
        )
    )


def corrected_fields(star: SourceStarSchema, table: Table) -> DataFrame:
    """Count the corrections that populated, nulled or changed a value, per file and column.

    A correction is a change to a non-null key that has exactly one row before and after the file.
    """
    key = table.key
    value_columns = [name for name in table.columns if name != key]
    keyed_history = star.history_as_delivered(table).filter(f"{key} IS NOT NULL")
    multi_row_keys = (
        keyed_history.groupBy(key)
        .agg(*aliased_exprs(_rows="count(*)"))
        .filter("_rows > 1")
    )
    candidates = parse_remaining_columns(
        join_key_summary(keyed_history, multi_row_keys, [key]), table
    )
    row_image_sql = f"max(struct({', '.join(map(identifier, value_columns))}))"
    corrections = (
        summarize_steps(candidates, key, image=row_image_sql)
        .withColumn("new", F.expr("IF(row_count = 1, image, NULL)"))
        .withColumn("old", F.expr(f"lag(new) OVER ({file_order_window(key)})"))
        .filter("old IS NOT NULL AND new IS NOT NULL")
    )

    def build_comparison_sql(name: str) -> str:
        old = f"old.{identifier(name)}"
        new = f"new.{identifier(name)}"
        return f"{literal(name)}, {old} IS NOT NULL, {new} IS NOT NULL, {old} != {new}"

    stack_sql = f"stack({len(value_columns)}, {', '.join(map(build_comparison_sql, value_columns))})"
    return (
        corrections.selectExpr(
            "file_name", f"{stack_sql} AS (column_name, had, has, differs)"
        )
        .groupBy("file_name", "column_name")
        .agg(
            *aliased_exprs(
                corrections="count(*)",
                filled="count_if(has AND NOT had)",
                wiped="count_if(had AND NOT has)",
                altered="count_if(differs)",
            )
        )
    )


def stale_overwrites(history: DataFrame) -> DataFrame:
    """Find interactions whose last change has an older ``timestamp`` than a version it replaced.

    Changes are applied in file name order, so a file that sorts later can restore stale data,
    reinsert a deleted row, or delete a newer one. A null file and action denote the snapshot.
    """
    key = INTERACTIONS.key
    effective_change = F.max(F.struct(action_order(), "action", "timestamp")).alias(
        "step"
    )
    changes_by_file = (
        history.filter(f"{key} IS NOT NULL")
        .groupBy(key, "file_name")
        .agg(effective_change)
    )
    by_key = changes_by_file.select(
        key, "file_name", "step.action", "step.timestamp"
    ).groupBy(key)
    comparison_df = by_key.agg(
        *aliased_exprs(
            kept="max(struct(file_name AS file, timestamp, action))",
            newest="max(struct(timestamp, file_name AS file, action))",
        )
    )
    output_exprs = [
        f"{side}.{field} AS {side}_{field}"
        for side in ("kept", "newest")
        for field in ("file", "action", "timestamp")
    ]
    is_stale = "kept.timestamp < newest.timestamp"
    both_deletes = "kept.action <=> 'delete' AND newest.action <=> 'delete'"
    return comparison_df.filter(f"{is_stale} AND NOT ({both_deletes})").selectExpr(
        key, *output_exprs
    )


def agent_history(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of agents, with validity intervals given as file names."""
    attributes = [name for name in AGENTS.columns if name != AGENTS.key]
    return build_row_versions(history, AGENTS.key, lifetimes_by_file).selectExpr(
        AGENTS.key,
        "version",
        *attributes,
        *_FILE_VALIDITY_COLUMNS,
        "valid_to_file IS NULL AS is_current",
    )


def agent_transfers(history: DataFrame) -> DataFrame:
    """Count agent transfers between each pair of centers, per change file.

    Joiners have a null ``from_center`` and leavers a null ``to_center``. An agent with multiple
    rows is assigned to the lowest of their center ids.
    """
    keyed_history = history.filter("agent_id IS NOT NULL")
    return (
        summarize_steps(keyed_history, AGENTS.key, to_center="min(contact_center_id)")
        .withColumn(
            "from_center",
            F.expr(f"lag(to_center) OVER ({file_order_window(AGENTS.key)})"),
        )
        .filter("file_name IS NOT NULL AND from_center IS DISTINCT FROM to_center")
        .groupBy("file_name", "from_center", "to_center")
        .agg(*aliased_exprs(agents="count(*)"))
    )


def open_backlog(history: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Return each center's open interaction count and oldest start time as of each file."""
    change_totals = (
        history.withColumn("is_open", F.isnull("interaction_end"))
        .groupBy(*_INTERACTION_CHANGE_KEY, "contact_center_id", "is_open")
        .agg(
            *aliased_exprs(
                size="count(*)", oldest="min(IF(is_open, interaction_start, NULL))"
            )
        )
    )
    intervals = (
        lifetimes_by_file(change_totals, INTERACTIONS.key)
        .filter("is_open")
        .groupBy("contact_center_id", *_FILE_VALIDITY_COLUMNS)
        .agg(*aliased_exprs(open="sum(size)", oldest="min(oldest)"))
    )
    return (
        explode_intervals(intervals, *_FILE_VALIDITY_COLUMNS, file_names, "file_name")
        .groupBy("file_name", "contact_center_id")
        .agg(*aliased_exprs(open_interactions="sum(open)", oldest_start="min(oldest)"))
    )


def monthly_totals_as_of(
    history: DataFrame, month_codes: Sequence[str], zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute point-in-time monthly totals from the files up to and including each month code."""
    measures = {
        "interactions": "count(*)",
        "calls": "count_if(is_call)",
        "minutes": "coalesce(sum(call_duration_minutes), 0D)",
    }
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    flagged_df = with_month_and_call_flag(history, zone)
    change_totals = flagged_df.groupBy(*_INTERACTION_CHANGE_KEY, "month").agg(
        *aliased_exprs(**measures)
    )
    intervals = (
        lifetimes_by_month(change_totals, INTERACTIONS.key)
        .groupBy("month", *_MONTH_VALIDITY_COLUMNS)
        .agg(*sum_exprs)
    )
    return (
        explode_intervals(intervals, *_MONTH_VALIDITY_COLUMNS, month_codes, "as_of")
        .groupBy("as_of", "month")
        .agg(*sum_exprs)
    )


def report_with_historic_labels(star: StarSchema, zone: str = LOCAL_ZONE) -> DataFrame:
    """Build the report using the center names and departments that were valid in each month.

    Interactions without a month use the snapshot labels. All rows are counted, including those
    with a null id, and missing labels are not filled with ``Unknown``.
    """
    interactions = star.current(INTERACTIONS).fillna("", subset=[INTERACTIONS.key])
    month_code = F.expr("coalesce(replace(month, '-'), '')")
    totals = aggregate_totals_by_id(interactions, zone).withColumn("code", month_code)
    for table, label in LABEL_COLUMNS.items():
        versions = build_row_versions(
            star.history(table), table.key, lifetimes_by_month
        )
        labels = versions.select(table.key, label, *_MONTH_VALIDITY_COLUMNS)
        totals = join_dimension(
            totals, labels, [table.key], valid_at("code", *_MONTH_VALIDITY_COLUMNS)
        ).drop(*_MONTH_VALIDITY_COLUMNS)
    return totals.groupBy(*REPORT_KEYS).agg(*aliased_exprs(**SUMMED_MEASURES))
