"""Tests for source mixing against hand-computed and pure-Python water-filling allocations."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallydesk.llm import mixing, queries
from tests.llm.corpus import make_dataframe, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, word_budget, max_epochs):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        words_per_weight = (word_budget - sum(targets.values())) / sum(
            weights[name] for name in uncapped_sources
        )
        over_cap = {
            name
            for name in uncapped_sources
            if weights[name] * words_per_weight > max_epochs * sizes[name]
        }
        if not over_cap:
            return targets | {
                name: weights[name] * words_per_weight for name in uncapped_sources
            }
        targets |= {name: max_epochs * sizes[name] for name in over_cap}
        uncapped_sources -= over_cap
    return targets


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    doc_counts = {"a": 1, "b": 4, "c": 20, "unweighted": 3}
    rows = [
        (i, "w " * 10, name) for name, count in doc_counts.items() for i in range(count)
    ]
    corpus_stats = mixing.compute_corpus_stats(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    )
    weights = make_dataframe(
        spark, [("a", 1.0), ("b", 1.0), ("c", 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )

    # A third of 210 exceeds a's cap of 20; half of the remainder then exceeds b's cap of 80.
    plan = mixing.plan_mix(corpus_stats, weights, 210, max_epochs=2)
    sampled_words = Counter()
    for row in mixing.compute_repetitions(corpus_stats, plan).collect():
        sampled_words[row.source, row.target] += row.taken
    assert sampled_words == {
        ("a", 20): 20,
        ("b", 80): 80,
        ("c", 110): 110,
        ("unweighted", 0): 0,
    }

    capped_plan = mixing.plan_mix(corpus_stats, weights, 10_000, max_epochs=2).collect()
    assert {row.source: row.target for row in capped_plan} == dict(
        a=20, b=80, c=400, unweighted=0
    )


def test_mix_of_edge_case_rows_meets_targets_and_is_deterministic(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "a", "é", None]
    rows = [(i, "x y\t" * rng.randint(0, 40), rng.choice(sources)) for i in range(400)]
    rows += [(400, None, "empty"), (401, "", "empty"), (None, "no id", "a"), rows[0]]
    rows += [(402, "long " * 3_000, "hot")]
    corpus = with_clashing_columns(make_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    corpus_stats, plan = queries.plan_training_mix(corpus)
    result = mixing.compute_repetitions(corpus_stats, plan).collect()

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    weights = dict(zip(["B", "a", "empty", "hot", "é", None], [3, 1, 2, 3, 1, 2]))
    targets = reference_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert len(result) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )

    repartitioned = corpus.repartition(3)
    mixed = mixing.build_mix(repartitioned, *queries.plan_training_mix(repartitioned))
    assert mixed.columns == [*corpus.columns, "_epoch"]
    expected_copies = Counter(row.doc_id for row in result for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed.collect()) == expected_copies


def test_empty_corpus_returns_empty_mix(spark):
    assert mixing.compute_repetitions(
        *queries.plan_training_mix(make_dataframe(spark, [], DOCUMENTS_SCHEMA))
    ).isEmpty()
