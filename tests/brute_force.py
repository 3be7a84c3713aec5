"""Single-machine reference implementations for results that are hard to express in SQL."""

from __future__ import annotations

import math
from itertools import count

import pandas as pd

from tallydesk.duckdb_sql import with_ctes
from tests.comparison import run_sql


def current_interactions(data_dir: str, predicate: str = "true") -> pd.DataFrame:
    """Return the current interactions and their measures, computed in DuckDB."""
    return run_sql(
        data_dir, with_ctes(f"SELECT * FROM measured WHERE {predicate}")
    ).to_pandas()


def group_rows(df: pd.DataFrame, *keys: str) -> dict[tuple, pd.DataFrame]:
    """Group rows by ``keys``, keeping null keys as None."""
    return {
        tuple(None if pd.isna(value) else value for value in key_values): group
        for key_values, group in df.groupby(list(keys), dropna=False)
    }


def min_required_agents(load: float, handle_seconds: float) -> tuple[int, float]:
    """Return the minimum agent count that answers 80% of calls in 20s, and its service level.

    Evaluates the Erlang C formula for each agent count, starting from one.
    """
    blocking_prob = 1.0
    for agents in count(1):
        blocking_prob = load * blocking_prob / (agents + load * blocking_prob)
        if agents > load:
            wait_prob = agents * blocking_prob / (agents - load * (1 - blocking_prob))
            service_level = 1 - wait_prob * math.exp(
                -(agents - load) * 20 / handle_seconds
            )
            if service_level >= 0.8:
                return agents, service_level
