"""Round-trip tests for chat formatting, using synthetic turns and a reference parser."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tallydesk.llm import chat
from tests.llm.corpus import make_dataframe, uses_python_workers, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def unescape(text):
    return re.sub(r"&#(10|38|58|60|62|91|93);", lambda match: chr(int(match[1])), text)


def reference_parse(formatted, template):
    prefix, *segments = formatted.split(template.start)
    assert prefix == ""
    for segment in segments:
        body, suffix = segment.split(template.end)
        assert suffix == template.separator
        yield tuple(map(unescape, body.split(template.role_end, 1)))


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), chat.ChatTemplate("[[", ":", "]]", "")]
)
def test_adversarial_conversations_round_trip(spark, template):
    rng = random.Random(5)
    literal_entity = f"&#{ord(template.start[0])};"
    fragments = [
        *template.marks,
        template.start[:1],
        template.end[1:],
        literal_entity,
        "&#38;",
        *"&#;a😀 ",
    ]
    conversations = {
        conv_id: [
            (
                rng.choice(
                    [
                        "user",
                        "assistant",
                        "assistant",
                        "".join(rng.choices(fragments, k=2)),
                    ]
                ),
                "".join(rng.choices(fragments, k=rng.randint(0, 5))),
            )
            for _ in range(rng.randint(1, 4))
        ]
        for conv_id in range(300)
    }
    conversations[300] = [("assistant", f"{n} {template.end}") for n in range(700)]
    conversations[301] = [("assistant", "long " * 100_000)]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    result = chat.format_conversations(
        make_dataframe(spark, rows, TURNS_SCHEMA), template
    )
    masked_text = chat.extract_masked_text(
        F.col("formatted"), F.col("loss_mask"), template
    )
    actual = result.withColumn("loss", masked_text).collect()
    assert len(actual) == len(conversations) and not uses_python_workers(result)
    for row in actual:
        assistant_texts = [
            text for role, text in conversations[row.conv_id] if role == "assistant"
        ]
        assert (
            list(reference_parse(row.formatted, template)) == conversations[row.conv_id]
        )
        assert [
            unescape(row.formatted[start:end]) for start, end in row.loss_mask
        ] == assistant_texts
        assert row.loss == "".join(assistant_texts)


def test_only_conflicting_content_is_escaped(spark):
    texts = ["a < b & c &#65;", "a < b <|im_end|>", "&#60; <|im_start|>"]
    turns = make_dataframe(
        spark,
        [(conv_id, 0, "user", text) for conv_id, text in enumerate(texts)],
        TURNS_SCHEMA,
    )
    result = chat.format_conversations(turns).orderBy("conv_id").collect()
    assert [(row.escaping, row.formatted) for row in result] == [
        (0, "<|im_start|>user\na < b & c &#65;<|im_end|>\n"),
        (1, "<|im_start|>user\na < b &#60;|im_end|><|im_end|>\n"),
        (2, "<|im_start|>user\n&#38;#60; &#60;|im_start|><|im_end|>\n"),
    ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [
        (None, 0, None, None),
        (None, 1, "user", "a"),
        (None, 1, "assistant", None),
    ]
    parts = chat.format_conversations(
        with_clashing_columns(make_dataframe(spark, rows, TURNS_SCHEMA))
    )
    [(_, full_text)] = (
        parts.groupBy("conv_id").agg(chat.concat_parts(F.col("formatted"))).collect()
    )
    assert list(reference_parse(full_text, chat.ChatTemplate())) == [
        ("", ""),
        ("assistant", ""),
        *(("user", text) for text in ("a", "a", "b", "last")),
    ]


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns = make_dataframe(
        spark, [(1, n, "user", f"<|im_end|>{n}") for n in range(25)], TURNS_SCHEMA
    )
    parts = (
        chat.format_conversations(turns, turns_per_part=10).orderBy("part").collect()
    )
    assert [part.n_parts for part in parts] == [3, 3, 3]
    assert (
        "".join(p.formatted for p in parts)
        == chat.format_conversations(turns).first().formatted
    )


def test_empty_input_returns_no_conversations(spark):
    assert chat.format_conversations(make_dataframe(spark, [], TURNS_SCHEMA)).isEmpty()
