"""Near-duplicate detection with SimHash, using Golay-code LSH to find similar fingerprints.

Fingerprints are deduplicated, bucketed by their `golay` keys, and compared by Hamming distance
within each bucket. There are no false negatives, and tasks emit spanning forests, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.llm.batches import (
    TokenizedWords,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
    rebatch_by_key,
)
from tallydesk.llm.columns import document_row_key, text_or_empty
from tallydesk.llm.golay import MAX_DISTANCE, compute_lsh_keys
from tallydesk.llm.groups import union_edges, explode_tiles
from tallydesk.llm.sharing import limit_batch_sizes
from tallydesk.operators.components import connected_components
from tallydesk.operators.joins import KeySummary, join_key_summary, null_safe_join
from tallydesk.sources.workspace import materialize

HASH_SEED = 42
BLOCK_SIZE = 1024

_BATCH_ROWS = 200_000
_SMALL_BUCKET_SIZE = 32


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text by strict bitwise majority of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    forms a single shingle. Null texts and texts without words get a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.uint64)
        for offset, chunk in iter_text_chunks(texts):
            fingerprints[offset : offset + len(chunk)] = _compute_fingerprints(
                chunk, shingle_words
            )
        return pa.array(fingerprints.view(np.int64))

    return F.arrow_udf(simhash, "long")(text)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. It is null only if all ids in the component are null.
    Duplicate rows are preserved. Null and empty texts form one group. Other columns are ignored.
    """
    fingerprints, groups = _group_by_fingerprint(documents, shingle_words, max_distance)
    return join_key_summary(fingerprints, groups, ["fingerprint"]).select(
        "identity.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the smallest id in each group from `find_near_duplicate_groups`.

    If that row has exact duplicates, one copy is kept. Texts are joined only with the rows to drop.
    """
    fingerprints, groups = _group_by_fingerprint(documents, shingle_words, max_distance)
    row_key_stats = (
        join_key_summary(fingerprints, groups.drop("first"), ["fingerprint"])
        .groupBy("identity")
        .agg(*aliased_exprs(_rows="count(*)", leads="bool_and(identity = keeper)"))
    )
    duplicates = KeySummary.of(
        row_key_stats.filter("_rows > 1 OR NOT leads"), ["identity"]
    )
    rows = documents.select(
        document_row_key().alias("identity"), F.struct("*").alias("row")
    )
    deduped = duplicates.join(rows, "anti")
    keys_to_restore = materialize(duplicates.rows.filter("leads"))
    if not keys_to_restore.isEmpty():
        deduped = deduped.union(
            rows.join(keys_to_restore, "identity", "semi").dropDuplicates(["identity"])
        )
    return deduped.select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build edges between distinct fingerprints with the same connectivity as all matching pairs.

    Buckets larger than ``block_size`` are split using the pigeonhole principle. Sub-buckets that
    are still oversized are split into blocks, and each pair of blocks becomes its own bucket.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    keyed = fingerprints.select("fingerprint").mapInArrow(
        _add_lsh_keys, "key long, fingerprint long"
    )
    return (
        _split_large_buckets(keyed, max_distance, block_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_build_verified_forests, max_distance=max_distance),
            "one long, other long",
        )
    )


def _split_large_buckets(
    keyed: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Split each key into buckets of at most about two blocks, preserving its matching pairs.

    With billions of documents, unrelated fingerprints collide on every key, and tiling alone would
    replicate each one once per block. Striping separates them at a fixed replication cost, so
    tiling is only needed for near-duplicates.
    """

    def find_hot_keys(df: DataFrame) -> KeySummary:
        sizes = df.groupBy("key").agg(F.count("*").alias("_rows"))
        block_counts = sizes.withColumn("blocks", F.ceil(F.col("_rows") / block_size))
        return KeySummary.of(block_counts.filter("blocks > 1"), ["key"])

    subkeys = F.when(F.col("blocks") > 1, _stripe_keys(max_distance)).otherwise(
        F.array("key")
    )
    rekeyed = (
        find_hot_keys(keyed).join(keyed, "left").withColumn("key", F.explode(subkeys))
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        find_hot_keys(rekeyed.filter("blocks > 1"))
        .join(rekeyed.drop("blocks"), "left")
        .withColumn(
            "tile",
            explode_tiles(F.pmod(F.xxhash64("fingerprint"), num_blocks), num_blocks),
        )
        .select(F.xxhash64("key", "tile").alias("bucket"), "fingerprint")
    )


def _stripe_keys(max_distance: int) -> Column:
    """Hash ``key`` with each of ``max_distance + 1`` stripes of interleaved fingerprint bits."""
    num_stripes = max_distance + 1
    mask = sum(1 << bit for bit in range(0, 63, num_stripes))
    stripes = (
        F.shiftrightunsigned("fingerprint", i).bitwiseAND(mask)
        for i in range(num_stripes)
    )
    return F.array(
        *(F.xxhash64("key", F.lit(i), stripe) for i, stripe in enumerate(stripes))
    )


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and each distinct one's group representative (``keeper``)."""
    limit_batch_sizes(documents.sparkSession)
    simhash = fingerprint(text_or_empty(), shingle_words)
    fingerprints = materialize(
        documents.select(
            document_row_key().alias("identity"), simhash.alias("fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("identity.doc_id").alias("unnamed"), "identity")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("_rows")
        )
    )
    roots = connected_components(build_fingerprint_edges(distinct, max_distance))
    components = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = components.groupBy("root").agg(
        F.min("first")["identity"].alias("keeper")
    )
    return fingerprints, null_safe_join(components, representatives, ["root"]).drop(
        "root"
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    words = TokenizedWords(text.lower() for text in texts)
    has_words = words.counts > 0
    widths = np.minimum(words.counts[has_words], shingle_words)
    shingle_counts = words.counts[has_words] - widths + 1
    starts = concat_ranges(words.firsts[:-1][has_words], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(widths, shingle_counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    offsets = lengths_to_offsets(shingle_counts)[:-1]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, offsets)
        fingerprints[has_words] |= (2 * votes > shingle_counts).astype(np.uint64) << bit
    return fingerprints


def _add_lsh_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = compute_lsh_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _build_verified_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "bucket", _BATCH_ROWS):
        fingerprints = table["fingerprint"].to_numpy()
        edges = list(
            _find_close_rows(
                table["bucket"].to_numpy(), fingerprints.view(np.uint64), max_distance
            )
        )
        if not edges:
            continue
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        left, right = (nodes[np.concatenate(side)] for side in zip(*edges))
        roots = distinct[union_edges(np.arange(len(distinct)), left, right)]
        is_non_root = roots != distinct
        yield pa.record_batch(
            {"one": distinct[is_non_root], "other": roots[is_non_root]}
        )


def _find_close_rows(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edges within each bucket, verifying small buckets together and large ones singly."""
    _, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
    is_small = sizes <= _SMALL_BUCKET_SIZE
    rows = concat_ranges(starts[is_small], sizes[is_small])
    ends = np.repeat(starts + sizes, sizes)
    for gap in range(1, sizes[is_small].max(initial=0)):
        rows = rows[rows + gap < ends[rows]]
        matches = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + gap])
            <= max_distance
        ]
        yield matches, matches + gap
    for start, size in zip(starts[~is_small], sizes[~is_small]):
        members = fingerprints[start : start + size]
        roots = np.arange(size)
        for offset in range(0, size, 256):
            distances = np.bitwise_count(
                members[offset : offset + 256, None] ^ members[offset:]
            )
            left, right = np.nonzero(distances <= max_distance)
            roots = union_edges(roots, left + offset, right + offset)
        yield start + np.arange(size), start + roots
