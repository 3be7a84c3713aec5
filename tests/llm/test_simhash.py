"""Test SimHash grouping and Golay LSH keys against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallydesk.llm import golay, simhash
from tests.llm.corpus import (
    documents,
    make_dataframe,
    random_text,
    reference_components,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_within_four_bits_share_lsh_key():
    errors = [
        sum(1 << b for b in bits)
        for n in range(5)
        for bits in combinations(range(64), n)
    ]
    errors = np.array(errors, np.uint64).view(np.int64)
    for value in (0, -0x1234_5678_9ABC_DEF1):
        _, original_keys = golay.compute_lsh_keys(np.array([value]))
        rows, keys = golay.compute_lsh_keys(errors ^ value)
        assert len(np.unique(rows[np.isin(keys, original_keys)])) == len(errors)


def test_segment_decodes_to_one_or_six_codewords():
    codewords = golay.find_nearby_codewords(np.arange(0, 1 << 23, 997))
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    assert codewords.max() < 4096


@pytest.mark.parametrize("block_size", [16, simhash.BLOCK_SIZE])
def test_connected_components_match_brute_force(spark, block_size):
    rng = random.Random(2)
    values = set()
    for cluster_size in (300, 40, 5, 5, 1):
        center = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 6))
            )
            values.add((center ^ flip_mask) - 2**63)
    fingerprints = make_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(fingerprints, 4, block_size).collect()
    close_pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 4
    ]
    assert reference_components(values, edges) == reference_components(
        values, close_pairs
    )


def test_groups_match_brute_force_on_edge_cases(spark):
    base_words = random_text(1, 600).split()
    texts = [" ".join(base_words[:i] + base_words[i + 1 :]) for i in range(0, 600, 40)]
    texts += [random_text(seed, 50) for seed in range(2, 12)]
    texts += [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É",
        "é",
        "a\x0bb  c",
        "a b c",
        random_text(20, 20_000),
    ]
    rows = [*enumerate(texts), (16, texts[16])]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    groups = reference_components(fingerprints, close_pairs)
    assert len({fingerprints[doc_id] for doc_id in groups if groups[doc_id] == 0}) > 1

    corpus = with_clashing_columns(documents(spark, rows))
    actual = simhash.find_near_duplicate_groups(corpus).collect()
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == Counter((doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id, _ in rows)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (random_text(seed, 40) for seed in range(3))
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (9, first),
        (None, second),
        (9, third),
    ]
    corpus = with_clashing_columns(documents(spark, rows))
    deduplicated = simhash.drop_near_duplicates(corpus)
    assert deduplicated.columns == corpus.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [rows[1], *rows[4:]]
    )


def test_empty_corpus_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
