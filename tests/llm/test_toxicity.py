"""Test toxicity scoring against brute force and held-out labels. Abusive texts are synthetic."""

from __future__ import annotations

from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm import queries, toxicity
from tallydesk.llm.levenshtein import LexiconMatcher
from tests.llm.corpus import (
    documents,
    make_dataframe,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
WORD_STRATEGY = st.text("abc", min_size=1, max_size=7)


@cache
def plain_edits(one, other):
    if not one or not other:
        return len(one + other)
    costs = [plain_edits(one[1:], other) + 1, plain_edits(one, other[1:]) + 1]
    if len(one) > 1 and one[1::-1] == other[:2]:
        costs.append(plain_edits(one[2:], other[2:]) + 1)
    return min(*costs, plain_edits(one[1:], other[1:]) + (one[0] != other[0]))


def score_texts(spark, texts, model):
    scored = toxicity.score_documents(documents(spark, enumerate(texts)), model)
    return [row.score for row in sorted(scored.collect())]


@settings(database=None, deadline=None)
@given(st.sets(WORD_STRATEGY, max_size=8), st.lists(WORD_STRATEGY, max_size=8))
def test_automaton_matches_brute_force_edit_distance(entries, words):
    matcher = LexiconMatcher([*entries, "abc*"], edit_lengths=(3, 5))
    for word in words:
        distances = [(entry, plain_edits(entry, word)) for entry in entries]
        expected = {
            (e, edits)
            for e, edits in distances
            if edits <= (len(e) >= 3) + (len(e) >= 5)
        }
        expected |= {("abc*", 0)} if word.startswith("abc") else set()
        assert set(matcher.matches(word)) == expected


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You are a stupid idiot",
        "you stpuid 1d10t",
        "what a m*ron, so PATHETIK",
    ]
    benign = [
        'The sign read "you are a stupid idiot" until Monday',
        "> you are a stupid idiot\nPlease keep this thread polite.",
        "The word idiot comes from Greek",
        "The scam cost a sum",
    ]
    scores = score_texts(spark, abusive + benign, toxicity.ToxicityModel())
    assert [score >= 0.5 for score in scores] == [True] * 3 + [False] * 4


def test_training_learns_new_insults_but_not_benign_words(spark):
    duplicate_text = random_text(0, 60) + " lighthouse zorblax"
    rows = [
        (n, f"{random_text(n, 40)} zorblax {random_text(-n, 9)} zorblax")
        for n in range(1, 21)
    ]
    rows += [(n, f"{duplicate_text} {n}") for n in range(21, 61)]
    rows += [(n, f"{random_text(n, 50)} zorblex") for n in range(61, 261)]
    labels = [(n, int(n < 61)) for n, _ in rows] + [
        (1, 0),
        (70, None),
        (None, 1),
        (999, 1),
    ]
    model = toxicity.train(
        documents(spark, rows), make_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert "zorblax" in model.lexicon and "lighthouse" not in model.lexicon
    scores = score_texts(
        spark, ["a zorblax zorblax", "a zorbalx z0rblax", "a zorblex zorblex"], model
    )
    assert [score >= 0.5 for score in scores] == [True, True, False]


def test_training_learns_rare_words_in_large_abusive_vocabulary(spark):
    # The insults are randomly generated words.
    insult_groups = [random_text(5_000 + n, 40) for n in range(30)]

    def interleave_filler(insults, seed):
        return " ".join(
            map(" ".join, zip(insults.split(), random_text(seed, 40).split()))
        )

    abusive = [interleave_filler(insult_groups[n % 30], n) for n in range(450)]
    abusive += [interleave_filler("zorblax " * 40, n) for n in range(450, 462)]
    texts = abusive + [random_text(n, 20) for n in range(462, 2_300)]
    labels = make_dataframe(
        spark, [(n, int(n < len(abusive))) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = toxicity.train(documents(spark, enumerate(texts)), labels)
    assert len(model.lexicon) > 2_000 and "zorblax" in model.lexicon
    scores = score_texts(
        spark,
        [interleave_filler("zorblax " * 40, 9_000), random_text(9_001, 20)],
        model,
    )
    assert [score >= 0.5 for score in scores] == [True, False]


@pytest.mark.parametrize(("scale", "least_f1"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_held_out_f1_meets_threshold(spark, samples, scale, least_f1):
    folder = str(samples / scale)
    scored = queries.toxicity_scores(spark, folder).filter("held_out")
    labeled_rows = scored.join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    ).collect()
    confusion = Counter((row.toxic, row.predicted) for row in labeled_rows)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= least_f1
    )


def test_drops_only_toxic_rows_on_edge_cases(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (4, "fine"),
        (4, "fine"),
        (5, "x" * 300_000),
    ]
    long_toxic_text = random_text(1, 50_000) + " you idiot" * 300
    corpus = with_clashing_columns(
        documents(spark, [*clean_rows, (6, long_toxic_text), (4, "you moron")])
    )
    filtered = toxicity.drop_toxic(
        corpus, toxicity.train(corpus, make_dataframe(spark, [], LABELS_SCHEMA))
    )
    assert filtered.columns == corpus.columns
    assert Counter(row[:2] for row in filtered.collect()) == Counter(clean_rows)


def test_empty_corpus_returns_default_model_and_no_scores(spark):
    model = toxicity.train(
        documents(spark, []), make_dataframe(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert model == toxicity.ToxicityModel() and not score_texts(spark, [], model)
