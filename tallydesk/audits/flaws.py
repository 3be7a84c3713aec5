"""Data quality checks for issues in the current rows that would distort the report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallydesk.audits.deliveries import union_dimension_keys, unpivot_foreign_keys
from tallydesk.functions.changes import APPLY_ORDER_KEY
from tallydesk.functions.expressions import identifier, aliased_exprs
from tallydesk.functions.times import LOCAL_ZONE, local_month
from tallydesk.operators.joins import join_key_summary, join_dimension
from tallydesk.operators.repair import repair_ids
from tallydesk.operators.replay import drop_deletes
from tallydesk.operators.versions import summarize_steps
from tallydesk.plans.report import LABEL_COLUMNS, TOTAL_KEYS
from tallydesk.plans.star import SourceStarSchema, StarSchema, parse_remaining_columns
from tallydesk.schema import INTERACTIONS, Table

_ELAPSED_SECONDS_SQL = (
    "(unix_seconds(interaction_end) - unix_seconds(interaction_start))"
)

# Predicates that flag an inconsistent interaction. A rule is not violated if an input is null.
CONSISTENCY_RULES = {
    "resolved_before_start": "work_seconds < 0",
    "ended_before_resolved": "delay_seconds < 0",
    "negative_duration": "call_duration_minutes < 0",
    "duration_without_call": "NOT is_call AND call_duration_minutes != 0",
    "duration_mismatch": f"is_call AND abs(60 * call_duration_minutes - {_ELAPSED_SECONDS_SQL}) > 60.5",
    "rating_out_of_range": "satisfaction_rating < 1 OR satisfaction_rating > 5",
}


def orphan_keys(star: StarSchema) -> DataFrame:
    """Find the foreign keys published as ``Unknown``, with a reason and interaction count for each.

    ``reason`` is ``missing`` for null, ``deleted`` if the dimension once had the id, and otherwise
    ``never_defined``.
    """
    reference_counts = (
        unpivot_foreign_keys(star.current(INTERACTIONS))
        .groupBy("column_name", "id")
        .count()
    )
    key_status = (
        union_dimension_keys(
            lambda table: summarize_steps(star.history(table), table.key),
            "file_name",
            "row_count",
        )
        .groupBy("column_name", "id")
        .agg(
            *aliased_exprs(
                ever_defined="max(row_count) > 0",
                is_current="max(struct(file_name, row_count)).row_count > 0",
            )
        )
    )
    reason_sql = (
        "IF(id IS NULL, 'missing', IF(ever_defined, 'deleted', 'never_defined'))"
    )
    return (
        join_dimension(reference_counts, key_status, ["column_name", "id"])
        .filter("is_current IS NOT TRUE")
        .select(
            "column_name", "id", *aliased_exprs(reason=reason_sql, interactions="count")
        )
    )


def duplicate_keys(star: SourceStarSchema, table: Table) -> DataFrame:
    """Find keys with multiple current rows, with their total and distinct counts and source file.

    Duplicate keys are detected from counts alone; only their rows are then compared on all columns.
    """
    history = star.history_as_delivered(table)
    sequenced_df = history.select("*", *aliased_exprs(_position=APPLY_ORDER_KEY))
    key_summary = (
        sequenced_df.groupBy(table.key, "_position")
        .count()
        .groupBy(table.key)
        .agg(
            *aliased_exprs(
                _rows="sum(count)",
                _last="max(_position)",
                _held="max_by(count, _position)",
            )
        )
    )
    duplicates_df = join_key_summary(
        drop_deletes(sequenced_df), key_summary.filter("_held > 1"), [table.key]
    )
    return (
        parse_remaining_columns(duplicates_df.filter("_position = _last"), table)
        .groupBy(*map(identifier, history.columns))
        .agg(*aliased_exprs(_copies="count(*)"))
        .groupBy(table.key, "file_name")
        .agg(*aliased_exprs(row_count="sum(_copies)", distinct_rows="count(*)"))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS id",
            "row_count",
            "distinct_rows",
            "file_name AS source_file",
        )
    )


def inconsistent_interactions(interactions: DataFrame) -> DataFrame:
    """Return one row per `CONSISTENCY_RULES` violation, given interactions with measure columns."""
    checks_sql = ", ".join(
        f"IF({predicate}, '{rule}', NULL)"
        for rule, predicate in CONSISTENCY_RULES.items()
    )
    checked_df = interactions.selectExpr(
        "interaction_id", "contact_center_id", f"explode(array({checks_sql})) AS rule"
    )
    return checked_df.filter("rule IS NOT NULL")


def report_reconciliation(star: StarSchema, zone: str = LOCAL_ZONE) -> DataFrame:
    """Reconcile each month's final row count with the report's interaction count.

    ``reported = final_rows - without_id + multiplied``, where ``multiplied`` is the join fan-out
    from duplicate center and category keys. ``without_center`` counts reported interactions with
    no center name, which are missing from all per-center answers.
    """
    interactions = star.fill(INTERACTIONS, star.current(INTERACTIONS))
    totals = (
        interactions.withColumn("month", local_month("interaction_end", zone))
        .groupBy(*TOTAL_KEYS)
        .agg(*aliased_exprs(size="count(*)", identified=f"count({INTERACTIONS.key})"))
    )
    for table, label in LABEL_COLUMNS.items():
        dimension = star.final(table)
        count_exprs = {
            f"{table.name}_rows": "count(*)",
            f"{table.name}_labels": f"count({label})",
        }
        key_counts = dimension.groupBy(table.key).agg(*aliased_exprs(**count_exprs))
        totals = join_dimension(
            repair_ids(totals, dimension, table.key), key_counts, [table.key]
        )

    category_fanout_sql = "identified * coalesce(service_categories_rows, 1)"
    reported_sql = f"sum({category_fanout_sql} * coalesce(contact_centers_rows, 1))"
    with_center_sql = (
        f"sum({category_fanout_sql} * coalesce(contact_centers_labels, 0))"
    )
    return totals.groupBy("month").agg(
        *aliased_exprs(
            final_rows="sum(size)",
            without_id="sum(size - identified)",
            multiplied=f"{reported_sql} - sum(identified)",
            reported=reported_sql,
            without_center=f"{reported_sql} - {with_center_sql}",
        )
    )
