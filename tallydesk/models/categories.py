"""Category prediction for interactions that would be reported as ``Unknown``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.operators.joins import null_safe_join, join_dimension
from tallydesk.sources.workspace import materialize

# Grouping columns in fallback order, from most to least predictive.
_FEATURE_COLUMNS = ("agent_id", "contact_center_id")


def with_known_category(interactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``known_category``: the row's category id if it exists in the dimension, else null."""
    known_ids = categories.selectExpr(
        "category_id", "category_id AS known_category"
    ).distinct()
    return join_dimension(interactions, known_ids, ["category_id"])


def predict_categories(training_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``df``, learned from ``known_category`` in ``training_df``.

    Agents specialize, so the prediction is the agent's most frequent category. Unseen agents fall
    back to the contact center's mode, then to the global mode. Ties are broken by overall
    frequency. Category ids in ``df`` are ignored.
    """
    counts = materialize(
        training_df.groupBy(*_FEATURE_COLUMNS, "known_category").count()
    )
    global_counts = counts.groupBy("known_category").agg(
        *aliased_exprs(overall="sum(count)")
    )
    global_mode_expr = "min(struct(-overall, known_category)).known_category"
    (fallback,) = global_counts.selectExpr(global_mode_expr).first()

    mode_cols = [f"usual_for_{key}" for key in _FEATURE_COLUMNS]
    for key, mode_col in zip(_FEATURE_COLUMNS, mode_cols):
        key_counts = counts.groupBy(key, "known_category").agg(
            *aliased_exprs(seen="sum(count)")
        )
        mode_aggs = aliased_exprs(
            **{mode_col: "min(struct(-seen, -overall, known_category)).known_category"}
        )
        modes = (
            null_safe_join(key_counts, global_counts, ["known_category"], "left")
            .groupBy(key)
            .agg(*mode_aggs)
        )
        df = join_dimension(df, modes, [key])
    prediction = F.coalesce(*mode_cols, F.lit(fallback))
    return df.withColumn("predicted_category", prediction).drop(*mode_cols)
