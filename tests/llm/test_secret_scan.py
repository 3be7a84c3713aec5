"""Test secret scanning against a brute-force regex scan. All credentials are fake."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm import trigrams
from tallydesk.llm.secret_scan import RULES, SecretRule, find_secrets
from tests.llm.corpus import (
    documents,
    random_text,
    uses_python_workers,
    with_clashing_columns,
)

PATTERN_STRATEGY = st.recursive(
    st.sampled_from(["a", "b", "ab", "Bab", "[ab]", "[^a]", ".", r"\b", "(?=a)", "é"]),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
        ),
    ),
    max_leaves=7,
)


def reference_spans(text, rules=RULES):
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (any if query.either else all)(
        matches_query(text, part) for part in query.parts
    )


def spans_by_row(df):
    return Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in df.collect())


@settings(database=None, deadline=None, max_examples=200)
@given(PATTERN_STRATEGY, st.lists(st.text("abB é", max_size=9), min_size=8, max_size=8))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = trigrams.regex_to_query(pattern)
    assert all(matches_query(text, query) for text in texts if re.search(pattern, text))


def test_queries_contain_required_trigrams():
    assert trigrams.regex_to_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    query = trigrams.regex_to_query(r"(key|token)\d+end")
    assert matches_query("token end", query) and matches_query("end key", query)
    assert not matches_query("token", query) and not matches_query("tok end", query)


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "abc|d", "(abc)*", r"\p{L}abc", "[a[b]]cde"]
)
def test_falls_back_to_full_scan_without_required_trigrams(pattern):
    assert trigrams.regex_to_query(pattern) == trigrams.MATCH_ALL


def test_spans_match_brute_force_on_edge_cases(spark):
    fragments = [
        *(
            "password",
            "Token",
            "API_KEY",
            "apikey",
            "secret",
            "ſecret",
            "=",
            " : ",
            '"',
            "'",
            " ",
        ),
        *("\n", "😀", "é", "abc", "hunter22", "AKIA", "A1" * 8, "0f" * 6, "0f" * 12),
        *("ghp_" + "x" * 36, "xoxb-0123456789", "https://me:made-up@host/"),
        *(
            "eyJ" + "a" * 8 + ".eyJ" + "b" * 8 + "." + "c" * 8,
            "-----BEGIN PRIVATE KEY-----",
        ),
        "Authorization: Bearer " + "z" * 16,
    ]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [
        None,
        "",
        "token=token = abcdefg",
        random_text(1, 20_000) + " secret=abcdef" * 1_024,
    ]
    rows = [(i * 7 - 500, text) for i, text in enumerate(texts)]
    rows += [(None, "passwd: abcdef"), rows[0], (rows[1][0], "nothing")]
    result = find_secrets(with_clashing_columns(documents(spark, rows)))
    expected = Counter((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert spans_by_row(result) == expected
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert not uses_python_workers(result)


def test_prebuilt_index_selects_candidates_for_new_rules(spark):
    rules = [SecretRule("badge", r"(?i)badge-\d+"), SecretRule("pin", r"\d{4}")]
    index = trigrams.build_index(
        documents(spark, [(1, "a BADGE-7"), (2, "other words")])
    )
    updated_docs = documents(spark, [(1, "a BADGE-7"), (2, "badge-1234")])
    assert spans_by_row(find_secrets(updated_docs, rules, index)) == Counter(
        [(1, (("badge", 2, 9),)), (2, (("pin", 6, 10),))]
    )
    assert not uses_python_workers(index)


def test_empty_corpus_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
