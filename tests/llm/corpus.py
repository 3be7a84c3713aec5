"""Synthetic documents and reference implementations shared across tests."""

from __future__ import annotations

import random
import string
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row identity shard key size draw copies epoch target fingerprint root node spans score block "
    "host path rule verdict term entity cell tile turns formatted _rows _salt"
).split()


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame via Arrow so that Spark can read it without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, coalesced to two partitions."""
    return make_dataframe(spark, rows, "doc_id long, text string").coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add passthrough columns that an operator must neither read nor drop."""
    extra_columns = {name: F.lit(name) for name in [*CLASHING_COLUMNS, "dotted.name"]}
    return df.withColumns({**extra_columns, "untyped": F.lit(None)})


def random_text(seed: int, num_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental phrase overlap."""
    rng = random.Random(seed)
    alphabet = string.ascii_lowercase + "éü"
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def reference_components(nodes: Iterable[Hashable], edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("EvalPython", "InPandas", "InArrow"))
