"""Erlang C staffing as a column expression."""

from __future__ import annotations

from numpy.polynomial.legendre import leggauss
from pyspark.sql import Column
from pyspark.sql import functions as F

_QUADRATURE_POINTS = 48


def erlang_staffing(
    load: str, handle_seconds: str, target: float, answer_seconds: float
) -> Column:
    """Return a struct of the minimum ``agents`` to meet ``target`` and their ``service_level``.

    ``target`` is the fraction of calls to answer within ``answer_seconds``. ``load`` and
    ``handle_seconds`` name the columns with the positive offered load in erlangs and the average
    handle time. ``agents`` is null only if it overflows a bigint.

    The agent count is found by binary search, so the cost is logarithmic in the load. For n agents,
    the reciprocal of the Erlang B probability is the integral over positive t of
    ``exp(n * log(1 + t / load) - t)``. The integrand needs no factorials and is negligible beyond
    nine standard deviations from its peak.
    """
    if not 0 < target <= 0.9999:
        raise ValueError("target must be above 0 and at most 0.9999")
    quadrature_points = ", ".join(
        f"struct({(node + 1) / 2!r}D AS place, {weight / 2!r}D AS weight)"
        for node, weight in zip(
            *(values.tolist() for values in leggauss(_QUADRATURE_POINTS))
        )
    )
    t_max = f"(n - {load} + 9 * sqrt(n) + 36)"
    integrand = (
        f"exp(n * log1p(point.place * {t_max} / {load}) - point.place * {t_max})"
    )
    weighted_sum = f"aggregate(array({quadrature_points}), 0D, (area, point) -> area + point.weight * {integrand})"
    wait_probability = f"n / ((n - {load}) * {t_max} * {weighted_sum} + {load})"
    service_level = f"1 - {wait_probability} * exp(({load} - n) * {answer_seconds!r}D / {handle_seconds})"

    lower_bound = f"({load} - {load} % 1)"
    search_width = f"rint(5 * sqrt({load}) + 5)"
    midpoint = "rint((bounds.too_few + bounds.enough) / 2 + 0.25)"
    next_bounds = f"""
        transform(array({service_level}), level -> IF(
            level >= {target!r}D,
            struct(bounds.too_few AS too_few, n AS enough, level AS level),
            struct(n AS too_few, bounds.enough AS enough, bounds.level AS level)))[0]"""
    return F.expr(f"""
        aggregate(
            sequence(1, ceil(log2(least({search_width}, 1e18D)))),
            struct({lower_bound} AS too_few, {lower_bound} + {search_width} AS enough, 1D AS level),
            (bounds, step) -> transform(array({midpoint}), n -> {next_bounds})[0],
            best -> struct(try_cast(best.enough AS bigint) AS agents, best.level AS service_level)
        )""")
