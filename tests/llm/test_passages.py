"""Tests for passage deduplication against brute-force n-gram counting."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallydesk.llm.passages import remove_repeated_passages
from tests.llm.corpus import documents, random_text, with_clashing_columns


def reference_passage_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for _, words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for (doc_id, words), doc_ngrams in zip(tokenized, ngrams):
        removed_positions = {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        yield doc_id, len(words), len(removed_positions), tuple(
            w for i, w in enumerate(words) if i not in removed_positions
        )


def summary(result):
    for row in result.collect():
        assert sum(span.end - span.start for span in row.removed) == row.n_removed
        yield row.doc_id, row.n_words, row.n_removed, tuple(
            (row.text or "").encode().split()
        )


@pytest.mark.parametrize("settings", [{}, {"shard_bytes": 3_000, "hot_anchor": 5}])
def test_edge_case_documents_match_brute_force(spark, settings):
    shared_passage = random_text(1, 80)
    too_short = random_text(2, 34)
    min_length_passage = random_text(3, 35)
    base_words = random_text(4, 300).split()
    texts = [
        f"{random_text(100 + i, i * 3)} {shared_passage}\n{random_text(200 + i, 9)}"
        for i in range(20)
    ]
    texts += [f"{random_text(5, 9)} {too_short}", f"{too_short} {random_text(6, 9)}"]
    texts += [
        min_length_passage,
        min_length_passage.replace(" ", "\t\r\n"),
        min_length_passage.upper(),
        min_length_passage.replace(" ", " "),
    ]
    texts += [
        " ".join(base_words[:i] + ["new"] + base_words[i + 1 :]) for i in (20, 150, 170)
    ]
    texts += [
        f"{random_text(7, 40)} between {random_text(7, 40)}",
        "a " * 35,
        "b " * 36,
        "c d " * 5_000,
    ]
    texts += [None, "", " ", random_text(8, 30_000)]
    rows = [
        *enumerate(texts),
        (None, random_text(9, 50)),
        (99, random_text(10, 50)),
        (99, random_text(10, 50)),
    ]
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), **settings
    )
    assert Counter(summary(result)) == Counter(reference_passage_dedup(rows, 35))


@pytest.mark.parametrize("window", [1, 9, 14])
def test_two_word_vocabulary_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (i, " ".join(rng.choices(["x", "y"], k=rng.randint(0, 120)))) for i in range(60)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), window, 1_000, hot_anchor=40
    )
    assert Counter(summary(result)) == Counter(reference_passage_dedup(rows, window))


def test_heavily_duplicated_rows_match_brute_force(spark):
    duplicated_text = random_text(1, 60)
    rows = (
        [(7, duplicated_text)] * 40
        + [(None, random_text(2, 34))] * 40
        + [(None, None)] * 100
    )
    rows += [
        (7, f"{random_text(3, 20)} {' '.join(duplicated_text.split()[5:45])}"),
        (8, random_text(4, 900)),
    ]
    result = remove_repeated_passages(documents(spark, rows), shard_bytes=2_000)
    assert Counter(summary(result)) == Counter(reference_passage_dedup(rows, 35))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "Title\n\nsame old words  End.\n"), (2, "same old words")]
    rows += [(3, " as\tis "), (4, None)]
    result = (
        remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == ["Title\n\nEnd.\n", "", " as\tis ", None]
    assert [tuple(span) for span in result[0].removed] == [(1, 4)]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
