"""Detect benchmark contamination within an edit distance, using CGK embeddings and LSH.

A window starts at every term of a document. Each window is embedded by several `cgk` random walks,
and each embedding is sampled into an LSH key. A key collision with a benchmark item makes the
item-sized window at that position a candidate, which is verified by exact edit distance.

The embedding's distortion grows quadratically with the number of edits a walk has passed, so later
positions carry little signal. As in EmbedJoin+ (Zhang and Zhang, 2017), walks are therefore
truncated, and items are also indexed by their suffixes. Walks are added until each length band
reaches the target recall on trial copies with the band's minimum length and the maximum allowed
edits. Bands that miss the target fall back to exact search. Documents are never shuffled.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.batches import (
    SPACE,
    TokenizedTerms,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
    from_code_points,
)
from tallydesk.llm.cgk import SampledWalk, encode_symbol_pairs
from tallydesk.llm.columns import document_row_key, text_or_empty
from tallydesk.llm.sharing import limit_batch_sizes, broadcast_with_code
from tallydesk.operators.joins import union_all
from tallydesk.sources.workspace import materialize

log = logging.getLogger(__name__)

# Approximate size of each indexed and broadcast benchmark block. Each costs one document scan.
BLOCK_BYTES = 4 << 20

_SAMPLED_POSITIONS = 18
# Trial copies used to estimate a band's recall. Long items are truncated, which is conservative.
_TRIAL_COPIES, _TRIAL_CHARS = 1000, 2000
_MAX_WALKS = 64
# Batch windows so that a walk's transition table is loaded into the CPU cache once per batch.
_WINDOW_BATCH_SIZE = 32_768
# Scripts without spaces begin at this code point. In these, a window starts at every character.
_UNSPACED_SCRIPT_START = 0x0E00


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds, and the target recall for matches at the maximum edit distance.

    Texts are normalized to lowercase alphanumeric terms joined by single spaces. A match may have
    up to ``edit_rate`` times the item's length in edits, rounded down. Items shorter than
    ``min_chars`` characters are too short for walks and use exact search. If they also have fewer
    than ``min_terms`` terms (counting each character of a script without spaces as a term), they
    are too short to indicate a leak: they are skipped, and their count is logged as a warning.

    The number of characters a walk reads is a power of two, capped at half the item's length and at
    ``max_reach``. Longer walks give fewer false positives, but the same recall needs many more.
    """

    edit_rate: float = 0.1
    target_recall: float = 0.99
    min_chars: int = 16
    max_reach: int = 32
    seed: int = 0
    min_terms: int = 4

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate < 0.5
            and 0 < self.target_recall <= 1
            and self.min_chars >= 4
        ):
            raise ValueError(
                "need 0 <= edit_rate < 0.5, 0 < target_recall <= 1 and min_chars >= 4"
            )
        if self.max_reach < 2:
            raise ValueError("a walk reads at least two characters")
        if self.min_terms < 1:
            raise ValueError("an item needs at least one term")


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``edits`` and ``similarity`` for each document-item match.

    ``benchmark_df`` must have ``item_id`` and ``text``. There are no false positives, and exact
    copies are always found unless the item is too short under `MatchConfig`. Null and empty texts
    on either side never match. Duplicate documents are each reported, while duplicate items are
    reported once. Other columns are ignored.
    """
    leaks_df = _scan_for_leaks(documents_df, benchmark_df, config, block_bytes)
    return leaks_df.select("identity.doc_id", "item_id", "edits", "similarity")


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    leaks_df = _scan_for_leaks(documents_df, benchmark_df, config, block_bytes)
    keyed_df = documents_df.select(
        document_row_key().alias("identity"), F.struct("*").alias("row")
    )
    leaked_keys_df = materialize(leaks_df.select("identity").distinct())
    return keyed_df.join(leaked_keys_df, "identity", "anti").select("row.*")


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to a ``text`` substring (Myers, 1999)."""
    if pattern in text:
        return 0
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


class _TextBuffer:
    """Normalized texts concatenated into one array, with their window start offsets."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        terms = TokenizedTerms(texts)
        keep_mask = terms.folded != SPACE
        keep_mask[terms.ends] = True
        self.codes = terms.folded[keep_mask]
        term_starts = lengths_to_offsets(terms.ends - terms.starts + 1)
        self.offsets = term_starts[terms.firsts]
        self.starts = term_starts[:-1]
        self.rows = terms.rows
        if self.codes.max(initial=0) >= _UNSPACED_SCRIPT_START:
            is_start = self.codes >= _UNSPACED_SCRIPT_START
            is_start[self.starts] = True
            self.starts = np.flatnonzero(is_start)
            self.rows = np.searchsorted(self.offsets, self.starts, "right") - 1

    def windows(self, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and start offsets of windows with at least ``reach`` characters."""
        in_bounds = self.starts + reach < self.offsets[1:][self.rows]
        return self.rows[in_bounds], self.starts[in_bounds]

    def text(self, row: int) -> str:
        """Return the normalized text of ``row``."""
        return from_code_points(self.codes[self.offsets[row] : self.offsets[row + 1]])[
            :-1
        ]


class _LshTable:
    """LSH table for one walk, holding the sorted keys of item windows and their prefixes.

    When several windows of an item share a key, only the first and last are kept. Their candidate
    positions span all the others, so repetitive items add no extra cost.
    """

    def __init__(self, walk: SampledWalk, pairs: np.ndarray, items: np.ndarray) -> None:
        keys = walk.keys(pairs)
        order = np.argsort(keys, kind="stable").astype(np.int32)
        is_boundary = (np.diff(keys[order]) != 0) | (np.diff(items[order]) != 0)
        self._walk = walk
        self._windows = order[
            np.append(True, is_boundary) | np.append(is_boundary, True)
        ]
        self._keys = keys[self._windows]
        self._beginnings = walk.beginnings(pairs)

    def collisions(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel index arrays of the query windows and item windows that share a key."""
        query_ids, keys = self._walk.keys_among(pairs, self._beginnings)
        bucket_starts = np.searchsorted(self._keys, keys)
        found = self._keys.take(bucket_starts, mode="clip") == keys
        query_ids = query_ids[found]
        bucket_starts = bucket_starts[found]
        if not len(query_ids):
            return query_ids, query_ids
        counts = np.searchsorted(self._keys, keys[found], "right") - bucket_starts
        return (
            np.repeat(query_ids, counts),
            self._windows[concat_ranges(bucket_starts, counts)],
        )


class _LengthBand:
    """Items of similar length, with the trial copies that no walk has retrieved yet.

    Short items are the hardest to find, so each copy is truncated to the band's minimum length.
    """

    def __init__(
        self,
        items: _TextBuffer,
        members: np.ndarray,
        edit_rate: float,
        rng: np.random.Generator,
    ) -> None:
        self.members = members
        length = min(np.diff(items.offsets)[members].min() - 1, _TRIAL_CHARS)
        self._missed = rng.choice(members, _TRIAL_COPIES)
        prefixes = {
            item: items.text(item)[:length] for item in set(self._missed.tolist())
        }
        self.copies = [
            _apply_random_edits(prefixes[item], edit_rate, rng) for item in self._missed
        ]

    @property
    def recall(self) -> float:
        """The fraction of trial copies retrieved so far."""
        return 1 - len(self.copies) / _TRIAL_COPIES

    def strike(self, candidates: Iterator[np.ndarray]) -> None:
        """Remove the trial copies whose source item is among their candidates."""
        is_missed = np.ones(len(self.copies), bool)
        for copy_indices, item_indices, _ in candidates:
            is_missed[copy_indices[self._missed[copy_indices] == item_indices]] = False
        self._missed = self._missed[is_missed]
        self.copies = [self.copies[i] for i in np.flatnonzero(is_missed)]


class _SizeClass:
    """LSH tables for the items that share a walk length (``reach``).

    Within a band, item lengths and window counts differ by less than a factor of two. ``unserved``
    lists the items in bands that miss the target recall; ``recall`` is the minimum over the rest.
    """

    def __init__(
        self, items: _TextBuffer, members: np.ndarray, reach: int, config: MatchConfig
    ) -> None:
        rows, starts = items.windows(reach)
        is_member = np.isin(rows, members)
        self._reach, self._items = reach, rows[is_member]
        self._shifts = starts[is_member] - items.offsets[self._items]
        pairs = encode_symbol_pairs(items.codes, starts[is_member], reach)

        rng = np.random.default_rng([config.seed, reach])
        sizes = [np.diff(items.offsets)[members] - 1, np.bincount(self._items)[members]]
        _, band_ids = np.unique(np.log2(sizes).astype(int), axis=1, return_inverse=True)
        bands = [
            _LengthBand(
                items, members[band_ids.ravel() == band_id], config.edit_rate, rng
            )
            for band_id in np.unique(band_ids)
        ]
        self.tables: list[_LshTable] = []
        self.recall, tables_needed = 1.0, 0
        while bands and len(self.tables) < _MAX_WALKS:
            walk = SampledWalk(reach, _SAMPLED_POSITIONS, rng)
            self.tables.append(_LshTable(walk, pairs, self._items))
            for band in list(bands):
                band.strike(self.proposals(_TextBuffer(band.copies), self.tables[-1:]))
                if band.recall >= config.target_recall:
                    self.recall, tables_needed = min(self.recall, band.recall), len(
                        self.tables
                    )
                    bands.remove(band)
        del self.tables[tables_needed:]
        self.unserved = [item for band in bands for item in band.members.tolist()]

    def proposals(
        self, texts: _TextBuffer, tables: Sequence[_LshTable]
    ) -> Iterator[np.ndarray]:
        """Yield arrays with one column per candidate: text index, item index and start in text."""
        rows, starts = texts.windows(self._reach)
        for lo, hi in pairwise(
            [*range(0, len(starts), _WINDOW_BATCH_SIZE), len(starts)]
        ):
            pairs = encode_symbol_pairs(texts.codes, starts[lo:hi], self._reach)
            for table in tables:
                hits, item_windows = table.collisions(pairs)
                if len(hits):
                    row = rows[lo + hits]
                    position = (
                        starts[lo + hits]
                        - texts.offsets[row]
                        - self._shifts[item_windows]
                    )
                    yield np.stack([row, self._items[item_windows], position])


class _PigeonholeIndex:
    """Index of items split into k + 1 segments, so a copy with up to k edits has one intact.

    When a segment repeats in an item, only the first and last are kept, as in `_LshTable`.
    """

    def __init__(self, items: dict[int, str], edit_rate: float) -> None:
        segment_ends: dict[str, dict[int, list[int]]] = {}
        for item, text in items.items():
            num_segments = int(edit_rate * len(text)) + 1
            for start, end in pairwise(
                len(text) * i // num_segments for i in range(num_segments + 1)
            ):
                segment_ends.setdefault(text[start:end], {}).setdefault(
                    item, []
                ).append(end - 1)
        self._automaton = ahocorasick.Automaton()
        for segment, by_item in segment_ends.items():
            postings = [
                (item, pos)
                for item, ends in by_item.items()
                for pos in {ends[0], ends[-1]}
            ]
            self._automaton.add_word(segment, postings)
        self._automaton.make_automaton()

    def proposals(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield each candidate's item index and start position in the normalized text."""
        for end, postings in self._automaton.iter(text):
            for item, offset in postings:
                yield item, end - offset


class BenchmarkIndex:
    """Search index over benchmark items. ``recall`` is the minimum measured across bands.

    ``skipped`` counts the items that are too short to match anything.
    """

    def __init__(self, texts: Sequence[bytes], config: MatchConfig) -> None:
        items = _TextBuffer(texts)
        self._texts = [items.text(row) for row in range(len(texts))]
        self._edit_rate = config.edit_rate
        lengths = np.array([len(text) for text in self._texts], np.int64)
        lsh_items = np.flatnonzero(lengths >= config.min_chars)
        reaches = 1 << np.log2(
            np.minimum(lengths[lsh_items] // 2, config.max_reach)
        ).astype(int)
        self._classes = [
            _SizeClass(items, lsh_items[reaches == reach], reach, config)
            for reach in np.unique(reaches).tolist()
        ]
        exact_items = {
            item: self._texts[item]
            for size_class in self._classes
            for item in size_class.unserved
        }
        num_terms = np.bincount(items.rows, minlength=len(texts))
        short_items = np.flatnonzero(
            (lengths < config.min_chars) & (num_terms >= config.min_terms)
        )
        exact_items.update((item, self._texts[item]) for item in short_items.tolist())
        self.skipped = len(texts) - len(lsh_items) - len(short_items)
        self._pieces = (
            _PigeonholeIndex(exact_items, config.edit_rate) if exact_items else None
        )
        self.walks = sum(len(size_class.tables) for size_class in self._classes)
        self.recall = min(
            (size_class.recall for size_class in self._classes), default=1.0
        )

    def search(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int, float]]:
        """Yield the text index, item index, edit distance and similarity of each verified match."""
        buffer = _TextBuffer(texts)
        candidate_starts: dict[tuple[int, int], set[int]] = {}
        for size_class in self._classes:
            for candidates in size_class.proposals(buffer, size_class.tables):
                for row, item, position in zip(*candidates.tolist()):
                    candidate_starts.setdefault((row, item), set()).add(position)
        if self._pieces:
            for row in range(len(texts)):
                for item, position in self._pieces.proposals(buffer.text(row)):
                    candidate_starts.setdefault((row, item), set()).add(position)
        normalized = {
            row: buffer.text(row) for row in {row for row, _ in candidate_starts}
        }
        for (row, item), starts in candidate_starts.items():
            item_text = self._texts[item]
            max_edits = int(self._edit_rate * len(item_text))
            edits = min(
                substring_edit_distance(item_text, normalized[row][start:end])
                for start, end in _merge_windows(
                    sorted(starts), len(item_text), max_edits
                )
            )
            if edits <= max_edits:
                yield row, item, edits, 1 - edits / len(item_text)


def _merge_windows(starts: list[int], length: int, margin: int) -> list[list[int]]:
    """Pad item-sized windows by ``margin`` on both sides to allow for edits, and merge overlaps."""
    windows: list[list[int]] = []
    for start in starts:
        if windows and start - margin <= windows[-1][1]:
            windows[-1][1] = start + length + margin
        else:
            windows.append([max(start - margin, 0), start + length + margin])
    return windows


def _apply_random_edits(text: str, edit_rate: float, rng: np.random.Generator) -> bytes:
    """Apply as many random deletions, substitutions and insertions as ``edit_rate`` allows."""
    chars = list(text)
    positions = rng.choice(
        len(text), int(edit_rate * len(text)), replace=False
    ).tolist()
    edit_types, sources = rng.integers(
        [[3], [len(text)]], size=(2, len(positions))
    ).tolist()
    for position, edit_type, source in zip(positions, edit_types, sources):
        chars[position] = ("", text[source], text[source] + text[position])[edit_type]
    return "".join(chars).encode()


def _scan_for_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig,
    block_bytes: int,
) -> DataFrame:
    limit_batch_sizes(documents_df.sparkSession)
    items_df = benchmark_df.select(
        "item_id", text_or_empty().cast("binary").alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 1) / block_bytes
    )
    keyed_df = documents_df.select(
        document_row_key().alias("identity"), text_or_empty().alias("text")
    )
    schema = (
        f"identity {dict(keyed_df.dtypes)['identity']}, item_id {dict(items_df.dtypes)['item_id']}, "
        "edits int, similarity double"
    )

    def scan_block(block_id: int) -> DataFrame:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        table = block_df.toArrow().sort_by("text")
        index = BenchmarkIndex(table["text"].to_pylist(), config)
        if index.skipped:
            log.warning(
                "%d of %d items are too short to be looked for",
                index.skipped,
                len(table),
            )
        shared = broadcast_with_code(
            documents_df.sparkSession, (index, table["item_id"])
        )
        return keyed_df.mapInArrow(partial(_search_batches, shared=shared), schema)

    return union_all(map(scan_block, range(num_blocks)))


def _search_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    index, item_ids = shared.value
    for batch in batches:
        for offset, texts in iter_text_chunks(batch["text"]):
            if matches := list(index.search(texts)):
                rows, items, edits, similarities = map(list, zip(*matches))
                yield pa.record_batch(
                    {
                        "identity": batch["identity"][offset:].take(rows),
                        "item_id": item_ids.take(items).combine_chunks(),
                        "edits": pa.array(edits, pa.int32()),
                        "similarity": similarities,
                    }
                )
