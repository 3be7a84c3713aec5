"""Equi-joins that handle key skew on the left side.

Spark broadcasts a side that is under the broadcast threshold. Otherwise it shuffles both sides and
lets adaptive query execution (AQE) split skewed partitions.

Spark can split a partition only if *both* inputs come directly from a shuffle. A plain join to
``df.groupBy(key)`` or ``df.distinct()`` reuses the aggregate's partitioning, and so silently
leaves a hot key in one task. Null-safe equality hashes on derived expressions instead, which forces
a separate shuffle of the small side and keeps the join eligible for skew handling.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallydesk.functions.expressions import identifier
from tallydesk.sources.workspace import materialize

# Keys with more than HOT_KEY_ROWS rows are hot. Only the largest MAX_SALTED_KEYS are salted; any
# others account for under 0.1% of the rows each and are joined without salting.
HOT_KEY_ROWS = 50_000
MAX_SALTED_KEYS = 1000


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    ``where`` is an additional SQL join condition.
    """
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    key_conditions = [
        f"{identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    ]
    condition = F.expr(" AND ".join([*key_conditions, f"({where})"]))
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class KeySummary(NamedTuple):
    """Materialized per-key aggregates, with each key's source row count in ``_rows``.

    AQE detects skew by compressed size, so it misses large groups of near-duplicate rows. Row
    counts catch these. Hot keys are salted by source partition ID, which spreads even exact
    duplicates and is deterministic across task retries.
    """

    rows: DataFrame
    keys: Sequence[str]
    salts: Column | None

    @classmethod
    def of(cls, summary: DataFrame, keys: Sequence[str]) -> KeySummary:
        """Eagerly materialize ``summary`` and detect its hot keys."""
        observation = Observation()
        materialized = materialize(
            summary.observe(observation, F.max("_rows").alias("size"))
        )
        has_hot_keys = (observation.get["size"] or 0) > HOT_KEY_ROWS
        return cls(
            materialized,
            keys,
            _salt_counts(materialized, keys) if has_hot_keys else None,
        )

    def join(self, df: DataFrame, how: str = "inner", where: str = "true") -> DataFrame:
        """Run `null_safe_join` with the summary on the right, salting any hot keys.

        ``how`` must be a join type that drops unmatched summary rows.
        """
        if self.salts is None:
            return null_safe_join(df, self.rows.drop("_rows"), self.keys, how, where)
        salted = df.withColumn("_salt", F.spark_partition_id() % self.salts)
        replicated = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self.salts - 1))
        )
        return null_safe_join(
            salted, replicated, [*self.keys, "_salt"], how, where
        ).drop("_rows", "_salt")


def join_key_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its per-key aggregates using a `KeySummary`."""
    return KeySummary.of(summary, keys).join(df, how)


def _salt_counts(summary: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression for the number of salt buckets for each row's key."""
    key_hash = f"xxhash64({', '.join(map(identifier, keys))})"
    hot_keys = summary.filter(F.col("_rows") > HOT_KEY_ROWS).orderBy(F.desc("_rows"))
    row_counts = dict(hot_keys.selectExpr(key_hash, "_rows").take(MAX_SALTED_KEYS))
    max_salts = 4 * int(summary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = {
        f"{hash_value}L": min(count // HOT_KEY_ROWS + 1, max_salts)
        for hash_value, count in row_counts.items()
    }
    map_entries = ", ".join(
        f"{hash_literal}, {count}" for hash_literal, count in salt_counts.items()
    )
    return F.expr(
        f"IF({key_hash} IN ({', '.join(salt_counts)}), map({map_entries})[{key_hash}], 1)"
    )


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], where: str = "true"
) -> DataFrame:
    """Left join ``df`` to ``dimension`` on ``keys``, keeping every match.

    Null keys never match.
    """
    keys_not_null = " AND ".join(f"{identifier(key)} IS NOT NULL" for key in keys)
    return null_safe_join(df, dimension.filter(keys_not_null), keys, "left", where)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``."""
    return null_safe_join(
        left, right.select(*map(identifier, keys)).distinct(), keys, "left_semi"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
