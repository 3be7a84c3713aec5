"""Alternating estimation of one parameter per factor level, one factor at a time.

This loop is shared by additive model backfitting and by raking weights to margins. It runs on
*cells*: data aggregated to one row per combination of levels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.operators.joins import null_safe_join
from tallydesk.sources.workspace import materialize


@dataclass(frozen=True)
class Ratio:
    """A level's parameter: ``sum(numerator) / (sum(denominator) + prior)`` over its cells."""

    numerator: str
    denominator: str
    prior: float = 0.0

    def sql(self) -> str:
        """Return the ratio as a SQL aggregate expression."""
        return f"try_divide(sum({self.numerator}), sum({self.denominator}) + {self.prior!r}D)"


# Takes the parameter columns of the other factors fitted so far and returns the next factor's Ratio.
Estimator = Callable[[list[str]], Ratio]


def parameter_of(factor: str) -> str:
    """Return the name of a factor's parameter column."""
    return f"{factor}_parameter"


def fit_alternating(
    cells: DataFrame, factor_order: Sequence[str], estimator: Estimator
) -> DataFrame:
    """Fit the factors in ``factor_order`` (repeats allowed) and add their final parameters to ``cells``.

    Null is treated as a regular level. ``cells`` is read once per step and should be materialized.
    Each step materializes only its factor's parameters, one row per level, so Spark can broadcast
    them based on their exact size. Cells are then aggregated map-side, and only the partial sums
    are shuffled.
    """
    param_tables: dict[str, DataFrame] = {}

    def with_parameters(factors: Sequence[str]) -> DataFrame:
        joined = cells
        for factor in factors:
            joined = null_safe_join(joined, param_tables[factor], [factor], "left")
        return joined

    for factor in factor_order:
        other_factors = sorted(set(param_tables) - {factor})
        ratio = estimator([parameter_of(other) for other in other_factors])
        agg_exprs = aliased_exprs(**{parameter_of(factor): ratio.sql()})
        param_tables[factor] = materialize(
            with_parameters(other_factors).groupBy(factor).agg(*agg_exprs)
        )
    return with_parameters(sorted(param_tables))
