"""Test PII redaction against reference regexes and manual counts. All personal data is fake."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tallydesk.llm import identifiers, privacy
from tests.llm.corpus import documents, with_clashing_columns

TEST_CARD_NUMBER = "4111 1111 1111 1111"


def digit_count(text):
    return len(re.findall("[0-9]", text))


def passes_luhn(text):
    digits = enumerate(map(int, reversed(re.findall("[0-9]", text))))
    return (
        sum(sum(map(int, str(digit * (1 + index % 2)))) for index, digit in digits) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 14 <= digit_count(t) <= 19 and passes_luhn(t),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= digit_count(text) <= 15),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifiers_match_reference_patterns():
    fragments = [
        *"a@._-+ (😀٣\n",
        "@b.c",
        "1.2",
        "255",
        "256",
        "007",
        TEST_CARD_NUMBER,
        "+1 (555) 010-0199",
    ]
    fragments += ["10.0.0.1", "."]
    rng = random.Random(6)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(5_000)),
    ]
    actual = identifiers.find_identifiers(pa.array(texts), identifiers.BASE_DETECTORS)
    assert [actual.get(row, []) for row in range(len(texts))] == list(
        map(plain_spans, texts)
    )
    assert {span[0] for spans in actual.values() for span in spans} == set(
        REFERENCE_RULES
    )


def test_identifying_terms_are_generalised_or_redacted(spark):
    entity_texts = [
        f"Note {n}: ask Zyxia of Harbourview at zq@example.org today" for n in "abc"
    ]
    unrelated_texts = [f"Note {n}: ask of the harvest at noon today" for n in range(27)]
    duplicates = ["Quintuple is at q@example.org"] * 4
    distant_mention = "Zyxia is at zq@example.org" + " and" * 20 + " so is ZYXIA"
    corpus = documents(
        spark,
        enumerate([*entity_texts, distant_mention, *unrelated_texts, *duplicates]),
    )

    disclosure = {
        row.term: row.disclosure
        for row in privacy.compute_disclosures(corpus).collect()
    }
    assert disclosure["zyxia"] == disclosure["harbourview"] == pytest.approx(1)
    assert disclosure["har*"] == pytest.approx(
        math.log(3 / 30 / (4 / 35)) / math.log(35 / 4)
    )

    result = sorted(privacy.sanitise(corpus).collect())
    assert [row.text for row in result] == [
        *(f"Note {n}: ask [TERM] of Har* at [EMAIL] today" for n in "abc"),
        "[TERM] is at [EMAIL]" + " and" * 20 + " so is [TERM]",
        *unrelated_texts,
        *["Quintuple is at [EMAIL]"] * 4,
    ]
    assert result[0].spans == [
        ("term", 12, 17),
        ("generalised", 21, 32),
        ("email", 36, 50),
    ]


def test_identifying_terms_are_redacted_regardless_of_position(spark):
    # The letters, names and addresses are synthetic.
    filler = " and" * 30

    def make_letters(heading, signer, address):
        adjacent_texts = [f"{heading} {n}{filler} {signer} {address}" for n in range(4)]
        return adjacent_texts + [
            f"{heading} {signer} {n}{filler} {address}" for n in range(4, 10)
        ]

    unrelated_texts = [f"{n}{filler}" for n in range(90)]
    corpus = documents(
        spark,
        enumerate(make_letters("Zyxia", "Qworb", "zq@example.org") + unrelated_texts),
    )
    disclosure = {
        row.term: row.disclosure
        for row in privacy.compute_disclosures(corpus).collect()
    }
    assert disclosure["qworb"] == disclosure["zyxia"] == pytest.approx(1)
    result = sorted(privacy.sanitise(corpus).collect())
    assert [row.text for row in result] == make_letters(
        "[TERM]", "[TERM]", "[EMAIL]"
    ) + unrelated_texts


def test_redacted_terms_match_brute_force_cooccurrence_counts(spark):
    # The addresses are synthetic.
    rng = random.Random(2)
    policy = privacy.PrivacyPolicy(max_disclosure=0.5)
    words = [a + b for a in "bcdfgh" for b in "aeiouy"]
    email_groups = [
        [f"p{n}@example.org", f"q{n // 2}@example.org", f"r{n}@example.org"]
        for n in range(9)
    ]
    texts = [
        rng.sample(words, 4) + rng.choice(email_groups + [[]] * 6) for _ in range(70)
    ]
    texts += texts[:10]

    def discloses(term, entity):
        cooccurrences = [
            tuple(text) for text in texts if term in text and entity in text
        ]
        information = math.log(len(texts) / sum(entity in text for text in texts))
        pmi = information + math.log(
            len(cooccurrences) / sum(term in text for text in texts)
        )
        return (
            len(set(cooccurrences)) >= policy.min_texts
            and pmi / information >= policy.max_disclosure
        )

    expected = [
        [
            "[TERM]" if any(discloses(term, entity) for entity in text[4:]) else term
            for term in text[:4]
        ]
        for text in texts
    ]
    corpus = documents(
        spark, enumerate((" and" * 12 + " ").join(text) for text in texts)
    )
    result = sorted(privacy.sanitise(corpus, policy).collect())
    assert [row.text.split()[::13][:4] for row in result] == expected
    assert any("[TERM]" in text for text in expected)


def test_two_distinct_texts_link_term_to_entity(spark):
    # The name and address are synthetic.
    unrelated_texts = [f"ask or tell {n} at noon" for n in range(30)]
    texts = [
        "ask Zyxia at zq@example.org",
        "tell Zyxia at zq@example.org",
        *unrelated_texts,
    ]
    corpus = documents(spark, enumerate(texts))
    result = [row.text for row in sorted(privacy.sanitise(corpus).collect())]
    assert result == [
        "ask [TERM] at [EMAIL]",
        "tell [TERM] at [EMAIL]",
        *unrelated_texts,
    ]


def test_sanitise_handles_edge_cases_and_preserves_columns(spark):
    long_text = "a" * 200_000 + " " + "1" * 200_000 + " @"
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, f"😀 {TEST_CARD_NUMBER}", "😀 [CARD]"),
        (4, "1.2.3.4@example.org!", "[EMAIL]!"),
        (4, "1.2.3.4@example.org!", "[EMAIL]!"),
        (5, f"10.0.0.1 {TEST_CARD_NUMBER}", "[IP] [ADJOINING_CARD]"),
        (6, "+1 (555) 010-0199 10.20.30.40", "[ADJOINING_PHONE] [IP]"),
        (7, f"{long_text} me@example.org", f"{long_text} [EMAIL]"),
        (8, "has Gout, not gouty", "has [CONDITION], not gouty"),
    ]
    corpus = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    detectors = [
        *identifiers.DETECTORS,
        identifiers.build_phrase_detector("condition", ["gout"]),
    ]
    result = privacy.sanitise(corpus, privacy.PrivacyPolicy(detectors))
    assert result.columns == [*corpus.columns, "_spans"]
    assert Counter(row[:2] for row in result.collect()) == Counter(
        case[::2] for case in cases
    )


def test_empty_corpus_returns_no_rows(spark):
    assert privacy.sanitise(documents(spark, [])).isEmpty()
