"""Row-level diff between two versions of a table, treated as multisets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import identifier, aliased_exprs

# Duplicate rows are exploded in chunks of this size, to avoid one huge array for a frequent row.
_MAX_COPIES_PER_CHUNK = 1000


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the differing rows, with ``effect`` set to ``removed`` or ``added``.

    Duplicates are preserved and nulls compare equal. This is equivalent to ``exceptAll`` in both
    directions, but reads and shuffles each table only once.
    """
    columns = list(map(identifier, before.columns))
    signed = before.withColumn("_sign", F.lit(-1)).unionByName(
        after.withColumn("_sign", F.lit(1))
    )
    chunk_end_expr = f"least(_first + {_MAX_COPIES_PER_CHUNK - 1}, abs(_surplus))"
    return (
        signed.groupBy(*columns)
        .agg(*aliased_exprs(_surplus="sum(_sign)"))
        .filter("_surplus != 0")
        .withColumn(
            "_first",
            F.expr(f"explode(sequence(1L, abs(_surplus), {_MAX_COPIES_PER_CHUNK}L))"),
        )
        .withColumn("_copy", F.expr(f"explode(sequence(_first, {chunk_end_expr}))"))
        .select(*columns, *aliased_exprs(effect="IF(_surplus > 0, 'added', 'removed')"))
    )
