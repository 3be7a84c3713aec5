"""Tests for benchmark decontamination, using a reference edit distance and injected leaks."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm import cgk
from tallydesk.llm.batches import to_code_points
from tallydesk.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_leaks,
    substring_edit_distance,
)
from tests.llm.corpus import (
    documents,
    make_dataframe,
    random_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for item_char in item:
        prev_row, row = row, [row[0] + 1]
        for pos, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (item_char != text_char),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(database=None, deadline=None)
@given(st.text("abé", min_size=1, max_size=70), st.text("abé", max_size=90))
def test_substring_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(item, text) == reference_edit_distance(item, text)


def test_keys_match_iff_sampled_embeddings_match():
    rng = np.random.default_rng(0)
    walk = cgk.SampledWalk(8, 5, rng)
    codes = rng.integers(97, 100, 600).astype(np.uint32)
    starts = np.arange(590)
    keys = walk.keys(cgk.encode_symbol_pairs(codes, starts, 8)).tolist()
    samples = [tuple(walk.embed(codes[start:])[walk.sampled]) for start in starts]
    assert (
        len(set(keys))
        == len(set(samples))
        == len(set(zip(keys, samples)))
        < len(starts)
    )


@pytest.mark.parametrize("reach", [2, 4, 8, 32, 64])
def test_prefix_pruning_preserves_matching_keys(reach):
    rng = np.random.default_rng(reach)
    original = rng.integers(97, 123, 3_000).astype(np.uint32)
    edited = np.delete(original, rng.choice(len(original), 100))
    index_pairs, query_pairs = (
        cgk.encode_symbol_pairs(codes, np.arange(2_800), reach)
        for codes in (original, edited)
    )
    for walk in (cgk.SampledWalk(reach, 18, rng) for _ in range(10)):
        unpruned_keys = walk.keys(query_pairs)
        matching_windows = np.flatnonzero(
            np.isin(unpruned_keys, walk.keys(index_pairs))
        )
        windows, keys = walk.keys_among(query_pairs, walk.beginnings(index_pairs))
        assert len(matching_windows) and np.isin(matching_windows, windows).all()
        assert np.array_equal(keys, unpruned_keys[windows])


def test_most_walks_over_unrelated_text_are_pruned(monkeypatch):
    rng = random.Random(0)
    original_read = cgk.SampledWalk._read
    lookup_counts = []

    def counting_read(walk, states, pairs):
        lookup_counts.append(pairs.size)
        return original_read(walk, states, pairs)

    index = BenchmarkIndex(
        [random_text(seed, 30).encode() for seed in range(50)], MatchConfig()
    )
    words = ["".join(rng.choices("etaoinshrdlu", k=5)) for _ in range(5_000)]
    monkeypatch.setattr(cgk.SampledWalk, "_read", counting_read)
    assert not list(index.search([" ".join(words).encode()]))
    assert (
        0
        < sum(lookup_counts)
        < 0.5 * index.walks * len(words) * MatchConfig().max_reach / 2
    )


def test_embedding_is_robust_to_single_deletion():
    rng = np.random.default_rng(0)
    original = to_code_points(random_text(1, 20))
    shortened = to_code_points(random_text(1, 20)[1:])
    walks = [cgk.SampledWalk(64, 1, rng) for _ in range(41)]
    assert np.mean(original[:64] != shortened[:64]) > 0.9
    assert (
        np.median(
            [np.mean(walk.embed(original) != walk.embed(shortened)) for walk in walks]
        )
        < 0.25
    )


def test_finds_edited_copies_with_target_recall_and_exact_distance():
    rng = random.Random(3)
    items = [random_text(seed, rng.randint(14, 40)) for seed in range(60)]
    texts = []
    for i in range(300):
        chars = list(items[i % 60])
        non_space_positions = [pos for pos, char in enumerate(chars) if char != " "]
        for pos in rng.sample(non_space_positions, len(chars) // 12):
            chars[pos] = rng.choice(["", "q", "q" + chars[pos]])
        edited_item = " ".join("".join(chars).split())
        texts.append(
            f"{random_text(1000 + i, 8)} {edited_item} {random_text(2000 + i, 8)}"
        )
    index = BenchmarkIndex([item.encode() for item in items], MatchConfig())
    matches = list(index.search([text.encode() for text in texts]))
    assert index.recall >= 0.99 and len(matches) >= 0.98 * len(texts)
    assert all(item_idx == text_idx % 60 for text_idx, item_idx, _, _ in matches)
    for text_idx, item_idx, distance, _ in matches[:20]:
        assert distance == reference_edit_distance(items[item_idx], texts[text_idx])


def test_recall_of_reworded_copies_against_brute_force():
    rng = random.Random(7)
    items = [random_text(seed, 35) for seed in range(12)]
    texts = []
    for i in range(120):
        words = items[i % 12].split()
        for pos in rng.sample(range(35), rng.randint(1, 7)):
            words[pos] = rng.choice(["", "other", f"{words[pos]} more"])
        texts.append(" ".join([random_text(500 + i, 4), *" ".join(words).split()]))
    expected = {
        (text_idx, item_idx)
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if substring_edit_distance(item, text) <= len(item) // 10
    }
    index = BenchmarkIndex([item.encode() for item in items], MatchConfig())
    actual = {match[:2] for match in index.search([text.encode() for text in texts])}
    assert actual <= expected and 40 < len(expected) < len(texts)
    assert len(actual) >= 0.98 * len(expected)


def apply_random_edits(text, num_edits, rng):
    # The corruption is synthetic.
    chars = list(text)
    for pos in rng.sample([i for i, char in enumerate(text) if char != " "], num_edits):
        chars[pos] = rng.choice(["", "0", "0" + chars[pos]])
    return "".join(chars)


def test_finds_short_items_among_long_items_with_target_recall():
    rng = random.Random(1)
    short_items = [random_text(seed, 30)[:79] + "x" for seed in range(3)]
    items = short_items + [random_text(seed, 300) for seed in range(3, 400)]
    texts = [apply_random_edits(short_items[i % 3], 8, rng) for i in range(600)]
    index = BenchmarkIndex([item.encode() for item in items], MatchConfig())
    assert len(list(index.search([text.encode() for text in texts]))) >= 0.97 * len(
        texts
    )


def test_falls_back_to_exact_search_when_walk_recall_is_too_low():
    rng = random.Random(2)
    items = [random_text(seed, 40).replace(" ", "")[:100] for seed in range(5)]
    texts = [
        f"{random_text(n, 3)} {apply_random_edits(items[n % 5], 25, rng)} end"
        for n in range(100, 200)
    ]
    index = BenchmarkIndex(
        [item.encode() for item in items], MatchConfig(edit_rate=0.25)
    )
    matches = sorted(
        match[:3] for match in index.search([text.encode() for text in texts])
    )
    assert matches == [
        (n, n % 5, reference_edit_distance(items[n % 5], text))
        for n, text in enumerate(texts)
    ]


def test_finds_very_long_and_repetitive_items():
    items = [random_text(1, 30_000), "la " * 5_000 + "end"]
    index = BenchmarkIndex([item.encode() for item in items], MatchConfig())
    matches = index.search([f"a {items[0]} z".encode(), b"la " * 50_000 + b"end la la"])
    assert sorted(matches) == [(0, 0, 0, 1.0), (1, 1, 0, 1.0)]


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    first_item = random_text(1, 40)
    second_item = random_text(2, 30)
    short_item = "what is two and two"
    cjk_text = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x5E00), k=90)))
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, short_item),
        (4, cjk_text[10:80]),
    ]
    benchmark = make_dataframe(
        spark, [*items, (5, None), (6, ""), (7, "?!"), (8, "yes")], ITEMS_SCHEMA
    )
    contaminated_rows = [
        (1, first_item),
        (1, first_item),
        (2, "Intro: " + first_item.upper().replace(" ", ",\n")),
        (
            3,
            f"{random_text(3, 200_000)} {second_item} {first_item[:100]}#{first_item[101:]}",
        ),
        (None, f"Quiz. {short_item}? Yes."),
        (5, cjk_text),
    ]
    clean_rows = [
        (6, None),
        (7, ""),
        (8, first_item[:120]),
        (8, first_item[:120]),
        (None, "yes"),
        (1, "other"),
    ]
    corpus = with_clashing_columns(documents(spark, contaminated_rows + clean_rows))
    leaks = find_leaks(corpus, benchmark, block_bytes=400).collect()
    assert Counter(row[:3] for row in leaks) == Counter(
        [
            (1, 1, 0),
            (1, 1, 0),
            (2, 1, 0),
            (3, None, 0),
            (3, 1, 1),
            (None, 3, 0),
            (5, 4, 0),
        ]
    )
    decontaminated = drop_contaminated(corpus, benchmark)
    assert decontaminated.columns == corpus.columns
    assert Counter(row[:2] for row in decontaminated.collect()) == Counter(clean_rows)


def test_finds_short_items_with_enough_terms_and_logs_skipped_count(spark, caplog):
    # The questions are synthetic.
    benchmark = make_dataframe(
        spark,
        [(1, "中国的首都是哪里？"), (2, "Is 7 a prime?"), (3, "yes")],
        ITEMS_SCHEMA,
    )
    corpus = documents(
        spark, enumerate(["请问中国的首都是哪里呢", "So: is 7 a PRIME? Yes.", "yes"])
    )
    assert sorted(row[:3] for row in find_leaks(corpus, benchmark).collect()) == [
        (0, 1, 0),
        (1, 2, 0),
    ]
    assert "1 of 3 items are too short" in caplog.text


def test_empty_input_returns_no_leaks(spark):
    assert find_leaks(
        documents(spark, []),
        make_dataframe(spark, [(1, random_text(1, 30))], ITEMS_SCHEMA),
    ).isEmpty()
    assert find_leaks(
        documents(spark, [(1, random_text(1, 30))]),
        make_dataframe(spark, [], ITEMS_SCHEMA),
    ).isEmpty()
