"""Helpers for building column expressions from SQL strings.

A SQL string reaches the JVM in one call, whereas the same expression chained from ``Column``
methods takes a dozen calls per operator.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and keywords in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return a SQL string literal, escaping ``${...}`` to prevent Spark variable substitution."""
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", text) + "'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals."""
    return ", ".join(map(literal, values))


def aliased_exprs(**expressions: str) -> list[Column]:
    """Alias each expression by its keyword: ``df.agg(*aliased_exprs(calls="count_if(is_call)"))``."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a column's expression into each filter, but stops at a generator.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
