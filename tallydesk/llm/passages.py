"""Remove passages repeated anywhere in a corpus using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. Documents are hash-partitioned into shards of a
few megabytes and processed in three stages:

1. **Generate candidates.** Each window is keyed by its *anchor* (minimizer), the n-gram in it with
   the smallest hash. Identical windows have the same anchor and adjacent windows usually share one,
   so counting anchors filters out unique text at a fraction of the cost of counting windows.
2. **Confirm.** Text segments around anchors that occur at least twice are shuffled by anchor, and
   their windows are compared exactly. Confirmed passages are sent back to their source shards.
3. **Locate.** Each shard compiles its passages into an automaton and streams all its documents
   through it to find every occurrence.

Each document is scanned by only one automaton, so the work is linear in corpus size. Anchors and
segments are pre-aggregated within each shard, so a passage present in every document costs one row
per shard. Duplicate rows would all hash to the same shard, so an oversized duplicate group is
replaced by one representative row to avoid skew.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, compress, groupby, islice, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tallydesk.llm.batches import (
    TokenizedWords,
    encode_texts,
    concat_ranges,
    iter_text_chunks,
)
from tallydesk.llm.columns import WORD_PATTERN, document_row_key, text_or_empty
from tallydesk.operators.joins import KeySummary
from tallydesk.sources.workspace import materialize

SHARD_BYTES = 2 << 20

# Above this anchor frequency, windows are confirmed individually to spread a hot key across tasks.
HOT_ANCHOR_THRESHOLD = 1_000

_ANCHOR_WORDS = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_BYTES = 32
_BATCH_ROWS = 10_000
_WORD_WITH_SPACE = re.compile(rb"\S+\s*")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 35,
    shard_bytes: int = SHARD_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the input.

    Words are delimited by ASCII whitespace and compared exactly. All occurrences are removed,
    including repeats within a document and across duplicate rows. Returns one row per input row
    with ``doc_id``, the remaining ``text`` with its original spacing, ``n_words``, ``n_removed``
    and the ``removed`` word index ranges (end-exclusive). Text that is null, empty or shorter than
    a window is returned unchanged. Other columns are ignored. ``shard_bytes`` and ``hot_anchor``
    only affect performance.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    rows = documents.select("doc_id", F.col("text").cast("string"))
    rows = rows.withColumns({"identity": document_row_key(), "stands_in": F.lit(False)})
    row_bytes = F.octet_length(text_or_empty()) + _ROW_BYTES
    corpus_metrics = Observation()
    group_stats = rows.groupBy("identity").agg(
        F.count("*").alias("_rows"), F.sum(row_bytes).alias("bytes")
    )
    group_stats = group_stats.observe(corpus_metrics, F.sum("bytes").alias("bytes"))
    oversized_groups = group_stats.filter(
        (F.col("_rows") > 1) & (F.col("bytes") > shard_bytes)
    )
    skewed_keys = KeySummary.of(oversized_groups.drop("bytes"), ["identity"])
    num_shards = math.ceil((corpus_metrics.get["bytes"] or 1) / shard_bytes)
    if skewed_keys.rows.isEmpty():
        return _remove_in_shards(rows, num_shards, window_words, hot_anchor)

    skewed_rows = skewed_keys.join(rows, "semi")
    representatives = materialize(skewed_rows.distinct()).withColumn(
        "stands_in", F.lit(True)
    )
    rows_to_shard = skewed_keys.join(rows, "anti").union(representatives)
    deduplicated = _remove_in_shards(
        rows_to_shard, num_shards, window_words, hot_anchor
    )
    return deduplicated.union(_remove_duplicate_texts(skewed_rows, window_words))


def _remove_duplicate_texts(duplicates: DataFrame, window_words: int) -> DataFrame:
    """Build the output for known duplicate rows, in which every window is a repeat."""
    num_words = F.col("n_words")
    has_window = num_words >= window_words
    full_range = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), num_words.alias("end"))
    )
    word_count_expr = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return duplicates.withColumn("n_words", word_count_expr).select(
        "doc_id",
        F.when(has_window, "").otherwise(F.col("text")).alias("text"),
        num_words,
        F.when(has_window, num_words).otherwise(0).alias("n_removed"),
        F.when(has_window, full_range).otherwise(F.array()).alias("removed"),
    )


def _remove_in_shards(
    rows: DataFrame, num_shards: int, window_words: int, hot_anchor: int
) -> DataFrame:
    """Find and remove passages by shard. Rows flagged ``stands_in`` are counted but not returned."""
    shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards))
    by_shard = rows.select(
        "doc_id", "text", "stands_in", shard_id.alias("shard")
    ).groupBy("shard")

    anchors = by_shard.applyInArrow(
        lambda shard: _count_anchors(shard, window_words),
        "shard long, anchor long, n long",
    )
    candidate_anchors = (
        anchors.withColumn("total", F.sum("n").over(Window.partitionBy("anchor")))
        .filter("total > 1")
        .select("shard", "anchor", (F.col("total") > hot_anchor).alias("hot"))
    )
    segments = by_shard.cogroup(candidate_anchors.groupBy("shard")).applyInArrow(
        lambda shard, candidates: _count_segments(shard, candidates, window_words),
        "shard long, key long, stretch binary, n long",
    )
    confirmed = (
        segments.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            lambda batches: _confirm_repeated_passages(batches, window_words),
            "shard long, passage binary",
        )
    )
    return by_shard.cogroup(confirmed.groupBy("shard")).applyInArrow(
        _remove_confirmed_passages,
        f"doc_id {dict(rows.dtypes)['doc_id']}, text string, n_words long, n_removed long, "
        "removed array<struct<start: long, end: long>>",
    )


class PassageAutomaton:
    """Finds all occurrences of many passages in one pass over a text.

    Each word is hashed to one of 32 symbols, which keeps the automaton small and its fan-out low.
    Each match is then verified against the actual words to rule out hash collisions.
    """

    def __init__(self, passages: pa.Array) -> None:
        self._passages: set[bytes] = set()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for _, chunk in iter_text_chunks(passages):
            self._passages.update(chunk)
            for symbols in self._spell(TokenizedWords(chunk)):
                self._automaton.add_word(symbols)
        self._automaton.make_automaton()

    def covered(self, words: TokenizedWords) -> np.ndarray:
        """Return a boolean mask of the words covered by any passage match."""
        matches = array("q")
        if self._passages:
            for text_start, symbols in zip(words.firsts.tolist(), self._spell(words)):
                for last_index, length in self._automaton.iter(symbols):
                    matches.extend(
                        (
                            text_start + last_index + 1 - length,
                            text_start + last_index + 1,
                        )
                    )
        coverage_deltas = np.zeros(len(words.offsets), np.int64)
        spans = np.array(matches, np.int64).reshape(-1, 2)
        for offset in range(0, len(spans), _BATCH_ROWS):
            starts, ends = spans[offset : offset + _BATCH_ROWS].T
            is_match = [
                phrase in self._passages for phrase in words.phrases(starts, ends)
            ]
            np.add.at(coverage_deltas, starts[is_match], 1)
            np.add.at(coverage_deltas, ends[is_match], -1)
        return np.cumsum(coverage_deltas[:-1]) > 0

    @staticmethod
    def _spell(words: TokenizedWords) -> Iterator[str]:
        symbols = (
            ((_hash_words(words) & 31) + ord("A")).astype(np.uint8).tobytes().decode()
        )
        return (symbols[start:end] for start, end in pairwise(words.firsts.tolist()))


def _hash_words(words: TokenizedWords) -> np.ndarray:
    hashes = map(xxhash.xxh3_64_intdigest, words.data.split())
    return np.fromiter(hashes, np.uint64, words.firsts[-1])


def _find_anchor_segments(
    words: TokenizedWords, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash and word range of each run of windows that share an anchor."""
    starts = concat_ranges(
        words.firsts[:-1], np.maximum(words.counts - window_words + 1, 0)
    )
    if not len(starts):
        return starts, starts, starts
    ngram_size = min(_ANCHOR_WORDS, window_words)
    ngram_hashes = word_hashes = _hash_words(words)
    for shift in range(1, ngram_size):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[shift:]
    # Pack the position into the low 32 bits so a sliding minimum locates the leftmost smallest hash.
    minima = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window_words - ngram_size + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    positions = (minima[starts] & 0xFFFFFFFF).view(np.int64)
    first_windows = np.flatnonzero(np.diff(positions, prepend=-1))
    last_windows = np.append(first_windows[1:], len(positions)) - 1
    return (
        ngram_hashes[positions[first_windows]].view(np.int64),
        starts[first_windows],
        starts[last_windows] + window_words,
    )


def _count_anchors(shard: pa.Table, window_words: int) -> pa.Table:
    anchors, _, _ = _find_anchor_segments(
        TokenizedWords(encode_texts(shard["text"])), window_words
    )
    anchors, counts = np.unique(anchors, return_counts=True)
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(anchors)),
            "anchor": anchors,
            "n": counts,
        }
    )


def _count_segments(
    shard: pa.Table, candidates: pa.Table, window_words: int
) -> pa.Table:
    """Count each distinct segment around the shard's candidate anchors and assign its shuffle key."""
    words = TokenizedWords(encode_texts(shard["text"]))
    anchors, starts, ends = _find_anchor_segments(words, window_words)
    is_hot = np.isin(anchors, candidates.filter(candidates["hot"])["anchor"].to_numpy())
    is_cold = np.isin(anchors, candidates["anchor"].to_numpy()) & ~is_hot
    counts = Counter(
        zip(anchors[is_cold].tolist(), words.phrases(starts[is_cold], ends[is_cold]))
    )
    for segment, count in Counter(words.phrases(starts[is_hot], ends[is_hot])).items():
        for start, end in _window_bounds(segment, window_words):
            window_text = segment[start:end]
            counts[xxhash.xxh3_64_intdigest(window_text) >> 1, window_text] += count
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(counts)),
            "key": pa.array(map(itemgetter(0), counts), pa.int64()),
            "stretch": pa.array(map(itemgetter(1), counts), pa.binary()),
            "n": pa.array(counts.values(), pa.int64()),
        }
    )


def _window_bounds(segment: bytes, window_words: int) -> list[tuple[int, int]]:
    offsets = list(accumulate([len(word) + 1 for word in segment.split()], initial=0))
    return [(start, end - 1) for start, end in zip(offsets, offsets[window_words:])]


def _confirm_repeated_passages(
    batches: Iterable[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated passages each shard must search for, given segments sorted by key."""

    def iter_passages() -> Iterator[tuple[int, bytes]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, group in groupby(rows, itemgetter(1)):
            counts, shards_by_segment = defaultdict(int), defaultdict(
                lambda: array("q")
            )
            for shard, _, segment, count in group:
                counts[segment] += count
                shards_by_segment[segment].append(shard)
            for segment, passage in _find_repeated_parts(counts, window_words):
                yield from ((shard, passage) for shard in shards_by_segment[segment])

    stream = iter_passages()
    while chunk := list(islice(stream, _BATCH_ROWS)):
        shards, texts = zip(*chunk)
        yield pa.record_batch(
            {"shard": pa.array(shards), "passage": pa.array(texts, pa.binary())}
        )


def _find_repeated_parts(
    counts: dict[bytes, int], window_words: int
) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(segment, passage)`` for each maximal run of windows that occur at least twice."""
    yield from ((segment, segment) for segment, count in counts.items() if count > 1)
    singletons = [segment for segment, count in counts.items() if count == 1]
    if not singletons:
        return
    bounds = {segment: _window_bounds(segment, window_words) for segment in counts}
    window_counts = Counter(
        segment[start:end] for segment in counts for start, end in bounds[segment]
    )
    for segment in singletons:
        flagged_windows = [
            (window_counts[segment[start:end]] > 1, start, end)
            for start, end in bounds[segment]
        ]
        for is_repeated, run in groupby(flagged_windows, itemgetter(0)):
            if is_repeated:
                windows = list(run)
                yield segment, segment[windows[0][1] : windows[-1][2]]


def _remove_confirmed_passages(shard: pa.Table, confirmed: pa.Table) -> pa.Table:
    texts = shard["text"].cast(pa.binary()).to_pylist()
    words = TokenizedWords(text or b"" for text in texts)
    removal_mask = PassageAutomaton(confirmed["passage"].combine_chunks()).covered(
        words
    )
    removed_counts = np.diff(
        np.searchsorted(np.flatnonzero(removal_mask), words.firsts)
    )
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for row in np.flatnonzero(removed_counts).tolist():
        row_mask = removal_mask[words.firsts[row] : words.firsts[row + 1]]
        boundaries = np.flatnonzero(
            np.diff(row_mask, prepend=False, append=False)
        ).tolist()
        spans[row] = list(zip(boundaries[0::2], boundaries[1::2]))
        texts[row] = b"".join(
            compress(_WORD_WITH_SPACE.findall(texts[row]), (~row_mask).tolist())
        )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": removed_counts,
            "removed": pa.array(spans, _SPANS_TYPE),
        }
    ).filter(pc.invert(shard["stands_in"]))
