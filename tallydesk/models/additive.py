"""Additive models: a mean plus one effect for the level of each factor, fitted by backfitting."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.operators.alternation import Ratio, fit_alternating, parameter_of
from tallydesk.operators.joins import join_key_summary, null_safe_join
from tallydesk.schema import NUMBER, TEXT
from tallydesk.sources.files import Files, join
from tallydesk.sources.formats import read_parquet_or_empty
from tallydesk.sources.workspace import materialize


@dataclass(frozen=True)
class AdditiveFit:
    """The overall ``mean`` (null for empty input) and one cell per combination of factor levels.

    A cell has its ``size``, the ``total`` of the target and a `parameter_of` column per factor.
    """

    factors: Sequence[str]
    mean: float | None
    cells: DataFrame

    def effects(self) -> DataFrame:
        """Return the ``size``, ``raw_mean`` and fitted ``effect`` per ``factor`` and ``level``."""
        levels = [
            f"'{name}', string({name}), {parameter_of(name)}" for name in self.factors
        ]
        unpivot_expr = (
            f"stack({len(levels)}, {', '.join(levels)}) AS (factor, level, fitted)"
        )
        return (
            self.cells.selectExpr(unpivot_expr, "size", "total")
            .groupBy("factor", "level")
            .agg(
                *aliased_exprs(
                    size="sum(size)",
                    raw_mean="sum(total) / sum(size)",
                    effect="max(fitted)",
                )
            )
        )


def backfit(
    df: DataFrame,
    target: str,
    factors: Sequence[str],
    passes: int,
    shrinkage: float = 0.0,
    **extra_aggs: str,
) -> AdditiveFit:
    """Fit the SQL expression ``target``, which must not be null, on ``factors``.

    Each pass sets every factor's effects in turn to the mean residual given the other factors.
    ``shrinkage`` is a pseudo-count of zero-effect rows at each level, which shrinks rare levels
    towards the mean. ``extra_aggs`` are additional aggregates to compute per cell.
    """
    measures = aliased_exprs(
        size="count(*)", total=f"sum(double({target}))", **extra_aggs
    )
    cells = materialize(df.groupBy(*factors).agg(*measures))
    (mean,) = cells.selectExpr("sum(total) / sum(size)").first()

    def mean_residual(other_effects: list[str]) -> Ratio:
        return Ratio(
            f"total - size * ({' + '.join(['mean', *other_effects])})",
            "size",
            shrinkage,
        )

    with_mean = cells.withColumn("mean", F.lit(mean).cast(NUMBER))
    return AdditiveFit(
        factors, mean, fit_alternating(with_mean, [*factors] * passes, mean_residual)
    )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model persisted in ``folder``, for scoring in the current or a later run."""

    spark: SparkSession
    folder: str

    def save(self, fit: AdditiveFit) -> None:
        """Save ``fit``. The folder must be new, so that a model in use is never overwritten."""
        fit.effects().write.partitionBy("factor").parquet(join(self.folder, "effects"))
        metadata = json.dumps({"mean": fit.mean, "factors": list(fit.factors)})
        Files(self.spark, self.folder).write_text(
            join(self.folder, "model.json"), metadata
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``. Unseen levels have no effect; a model fitted on no rows scores null.

        Rows are counted per level first so that hot keys, such as an automated agent, are salted.
        """
        files = Files(self.spark, self.folder)
        metadata = json.loads(files.read_text(join(self.folder, "model.json")))
        scored = df.withColumn("score", F.lit(metadata["mean"]).cast(NUMBER))
        levels = [f"'{name}', string({name})" for name in metadata["factors"]]
        unpivoted = df.selectExpr(
            f"stack({len(levels)}, {', '.join(levels)}) AS (factor, level)"
        )
        counts = materialize(
            unpivoted.groupBy("factor", "level").agg(*aliased_exprs(_rows="count(*)"))
        )
        for factor in metadata["factors"]:
            path = join(self.folder, "effects", f"factor={factor}")
            effects = read_parquet_or_empty(
                self.spark, path, {"level": TEXT, "effect": NUMBER}
            )
            level_counts = counts.filter(F.col("factor") == factor).drop("factor")
            effects_with_counts = null_safe_join(
                level_counts, effects, ["level"], "left"
            )
            with_level = scored.withColumn("level", F.expr(f"string({factor})"))
            scored = (
                join_key_summary(with_level, effects_with_counts, ["level"], "left")
                .withColumn("score", F.expr("score + coalesce(effect, 0)"))
                .drop("level", "effect")
            )
        return scored
