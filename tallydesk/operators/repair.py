"""Cleanup of current rows for the final tables: filling nulls and repairing orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.changes import APPLY_ORDER_KEY
from tallydesk.functions.expressions import identifier, literal, aliased_exprs
from tallydesk.operators.joins import join_dimension, union_all
from tallydesk.schema import UNKNOWN
from tallydesk.sources.workspace import materialize


def fill_unknown(df: DataFrame) -> DataFrame:
    """Fill nulls in string columns with ``Unknown``. Numbers, dates and timestamps stay null."""
    return df.fillna(UNKNOWN)


def repair_ids(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Set ``key`` to ``Unknown`` where it is null or missing from the dimension. No rows are dropped."""
    known_ids = dimension.selectExpr(identifier(key), "true AS _known").distinct()
    repaired_id = F.expr(f"IF(_known, {identifier(key)}, {literal(UNKNOWN)})")
    return (
        join_dimension(df, known_ids, [key]).withColumn(key, repaired_id).drop("_known")
    )


def find_orphans(df: DataFrame, histories: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(key, id)`` for each foreign key value in ``df`` that is missing or deleted in its history.

    Orphans are few regardless of dimension size. Materializing them gives Spark accurate size
    statistics, so `replace_orphans` can avoid shuffling a large table on its skewed IDs.
    """
    stack_args = ", ".join(f"{literal(key)}, {identifier(key)}" for key in histories)
    referenced_ids = (
        df.selectExpr(f"stack({len(histories)}, {stack_args}) AS (key, id)")
        .dropna()
        .distinct()
    )
    dimension_steps = (
        history.select(
            *aliased_exprs(key=literal(key), id=identifier(key), at=APPLY_ORDER_KEY),
            "action",
        )
        for key, history in histories.items()
    )
    status_exprs = aliased_exprs(
        is_used="bool_or(at IS NULL)", is_gone="max_by(action <=> 'delete', at)"
    )
    id_status = (
        union_all([referenced_ids, *dimension_steps])
        .groupBy("key", "id")
        .agg(*status_exprs)
    )
    return materialize(
        id_status.filter("is_used AND is_gone IS NOT FALSE").select("key", "id")
    )


def replace_orphans(df: DataFrame, orphans: DataFrame, key: str) -> DataFrame:
    """Repair IDs like `repair_ids`, using the `find_orphans` result for ``df`` or a superset of it."""
    orphan_ids = (
        orphans.filter(F.col("key") == key).selectExpr("id", "true").toDF(key, "_lost")
    )
    repaired_id = F.expr(
        f"coalesce(IF(_lost, NULL, {identifier(key)}), {literal(UNKNOWN)})"
    )
    return (
        join_dimension(df, orphan_ids, [key]).withColumn(key, repaired_id).drop("_lost")
    )
