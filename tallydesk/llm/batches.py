"""NumPy and Arrow helpers for processing a partition in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
CHUNK_BYTES = 1 << 20

_tables: dict[str, np.ndarray] = {}


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def encode_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Encode texts as UTF-8, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start index, texts)`` chunks of about `CHUNK_BYTES`, never splitting a text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    chunk_starts = np.flatnonzero(
        np.diff(end_offsets // CHUNK_BYTES, prepend=-1)
    ).tolist()
    for start, end in pairwise([*chunk_starts, len(texts)]):
        yield start, encode_texts(texts[start:end])
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows``, never splitting a key."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start and sum(map(len, buffer)) + last_group_start >= target_rows:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer, batch = [], batch[last_group_start:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def partial_sum_by_key(
    tables: Iterable[pa.Table], key: str, buffer_rows: int = 500_000
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the other columns by ``key``, flushing about every ``buffer_rows`` rows."""
    buffer: list[pa.Table] = []
    for table in chain(tables, [None]):
        if table is not None:
            buffer.append(table)
        if buffer and (table is None or sum(map(len, buffer)) >= buffer_rows):
            rename_map = {
                f"{name}_sum": name for name in buffer[0].column_names if name != key
            }
            groups = pa.concat_tables(buffer).group_by(key, use_threads=False)
            totals = groups.aggregate([(name, "sum") for name in rename_map.values()])
            yield from totals.rename_columns(rename_map).select(
                buffer[0].column_names
            ).to_batches()
            buffer = []


class TokenizedWords:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` holds all words, each followed by one space, and word ``i`` starts at ``offsets[i]``.
    Text ``t`` has ``counts[t]`` words, starting at word index ``firsts[t]``.
    """

    def __init__(self, texts: Iterable[bytes]) -> None:
        counts, normalized_texts = [], []
        for text in texts:
            words = text.split()
            counts.append(len(words))
            words.append(b"")
            normalized_texts.append(b" ".join(words))
        self.data = b"".join(normalized_texts)
        self.counts = np.array(counts, np.int64)
        self.firsts = lengths_to_offsets(self.counts)
        space_positions = np.flatnonzero(np.frombuffer(self.data, np.uint8) == SPACE)
        self.offsets = np.concatenate([[0], space_positions + 1])

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start, end)`` range, joined by single spaces."""
        data = self.data
        bounds = zip(self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist())
        return [data[start:end] for start, end in bounds]


class TokenizedTerms:
    """A batch of texts tokenized into lowercase alphanumeric terms.

    ``raw`` holds the code points of all texts, each followed by a newline, and text ``t`` starts
    at ``offsets[t]``. ``folded`` is a lowercased copy with non-term characters replaced by spaces.
    Term ``i`` spans ``[starts[i], ends[i])`` in both arrays and belongs to text ``rows[i]``.
    A character in ``glue`` is part of a term when it appears between two alphanumeric characters.
    """

    def __init__(self, texts: Iterable[bytes], glue: str = "") -> None:
        decoded = [text.decode(errors="replace") for text in texts]
        self.raw = to_code_points("\n".join([*decoded, ""]))
        self.offsets = lengths_to_offsets([len(text) + 1 for text in decoded])
        self.folded = _get_case_fold_table().take(self.raw)
        in_term = self.folded != SPACE
        if glue:
            gaps = np.flatnonzero(in_term[:-2] & ~in_term[1:-1] & in_term[2:]) + 1
            gaps = gaps[np.isin(self.raw[gaps], to_code_points(glue))]
            in_term[gaps], self.folded[gaps] = True, self.raw[gaps]
        boundaries = np.flatnonzero(np.diff(in_term, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)
        self.rows = np.repeat(np.arange(len(decoded)), self.counts)

    def around(
        self, term_indices: np.ndarray, reach: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``[start, end)`` context windows of ``reach`` terms per side, clipped to each text."""
        rows = self.rows[term_indices]
        starts = term_indices - reach
        ends = term_indices + reach + 1
        return np.maximum(starts, self.firsts[rows]), np.minimum(
            ends, self.firsts[rows + 1]
        )

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the terms, returning the vocabulary and each term's index in it."""
        folded_text = pa.array(
            [from_code_points(self.folded).strip(" ")], pa.large_string()
        )
        terms = (
            pc.ascii_split_whitespace(folded_text)
            .flatten()[: len(self.starts)]
            .dictionary_encode()
        )
        return terms.dictionary.cast(pa.string()), terms.indices.to_numpy()


def count_document_frequencies(
    row_indices: np.ndarray, term_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Count the distinct rows containing each term ID below ``vocab_size``."""
    pairs = np.sort(row_indices * vocab_size + term_ids)
    distinct_pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return np.bincount(distinct_pairs % max(vocab_size, 1), minlength=vocab_size)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    """Convert code points back to a string; the inverse of `to_code_points`."""
    return code_points.tobytes().decode("utf-32-le")


def _get_case_fold_table() -> np.ndarray:
    if "fold" not in _tables:
        code_points = np.arange(0x110000, dtype=np.uint32)
        is_alnum = np.strings.isalnum(code_points.view("U1"))
        table = np.where(is_alnum, code_points, np.uint32(SPACE))
        uppercase = code_points[is_alnum][
            np.strings.isupper(code_points[is_alnum].view("U1"))
        ]
        table[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase.tolist()
        ]
        _tables["fold"] = table
    return _tables["fold"]
