"""Column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_SUM_CHUNK_SIZE = 256


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_row_key() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate IDs."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so a long array is summed in small chunks, and each chunk is
    then offset by the total of the preceding chunks.
    """

    def cumsum_from_zero(values: Column) -> Column:
        zero = F.array(F.lit(0)).cast("array<bigint>")
        return F.aggregate(
            values, zero, lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)
        )

    def cumsum_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_PREFIX_SUM_CHUNK_SIZE))
        return F.transform(
            starts,
            lambda start: cumsum_from_zero(
                F.slice(values, start, _PREFIX_SUM_CHUNK_SIZE)
            ),
        )

    def merge_chunks(chunks: Column) -> Column:
        offsets = cumsum_from_zero(
            F.transform(chunks, lambda sums: F.element_at(sums, -1))
        )
        shifted_chunks = F.zip_with(
            chunks,
            F.slice(offsets, 1, F.size(chunks)),
            lambda sums, offset: F.transform(
                F.slice(sums, 2, _PREFIX_SUM_CHUNK_SIZE), lambda x: x + offset
            ),
        )
        return F.flatten(shifted_chunks)

    return let(let(numbers, cumsum_chunks), merge_chunks)
