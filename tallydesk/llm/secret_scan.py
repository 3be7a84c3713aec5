"""Finding credentials in documents through a trigram index, with built-in functions only.

Each rule's pattern implies a Boolean query on `trigrams`, and the pattern runs only on documents
that meet it. A rule without mandatory trigrams runs on all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm import trigrams
from tallydesk.llm.columns import let, prefix_sums, text_or_empty
from tallydesk.sources.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: the leftmost, non-overlapping matches of a Java regular expression.

    A match counts if its capturing ``group`` has ``min_length`` characters; a shorter one still
    uses up its text. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published shapes of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("bearer", r"Authorization: Bearer [A-Za-z0-9._~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{6,}@"),
)

_RANKED_SPANS_DDL = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Per row: ``doc_id`` and the ``spans`` of its secrets, by start and then in the rules' order.

    A span has ``kind``, ``start`` and the exclusive ``end``, in code points. Spans of different
    kinds may overlap. A null or empty text has none, repeated rows each get a row, and other
    columns are ignored. ``index`` is a stored `trigrams.build_index` of these documents; without
    it, only the trigrams that the rules ask for are indexed.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    implied = {
        f"rule_{rank}": trigrams.regex_to_query(rule.pattern)
        for rank, rule in enumerate(rules)
    }
    selective = {
        name: query for name, query in implied.items() if query != trigrams.MATCH_ALL
    }
    rows = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        trigrams.document_block().alias("block"),
    )
    if selective:
        if index is None:
            vocabulary = set().union(
                *(query.trigrams() for query in selective.values())
            )
            index = trigrams.build_index(documents, vocabulary)
        rows = rows.join(
            materialize(trigrams.find_candidates(index, selective)), "block", "left"
        )

    per_rule = []
    for rank, (name, rule) in enumerate(zip(implied, rules)):
        spans = _verified_spans(F.col("text"), rule, rank)
        if name in selective:
            spans = F.when(F.col(name).bitwiseAND(trigrams.document_bit()) != 0, spans)
        per_rule.append(F.coalesce(spans, F.array().cast(_RANKED_SPANS_DDL)))
    ordered = F.transform(
        F.sort_array(F.concat(*per_rule)),
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return rows.select("doc_id", ordered.alias("spans"))


def _verified_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """A rule's spans, or null. Their ends are running totals of the gaps and the matches."""
    pattern = F.lit(rule.pattern)

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        steps = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        found = F.arrays_zip(
            matches.alias("match"),
            F.regexp_extract_all(text, pattern, rule.group).alias("value"),
            prefix_sums(steps).alias("end"),
        )
        spans = F.transform(
            F.filter(found, lambda each: F.length(each["value"]) >= rule.min_length),
            lambda each: F.struct(
                (each["end"] - F.length(each["match"])).alias("start"),
                F.lit(rank).alias("rank"),
                each["end"].alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )
        return F.when(F.size(matches) > 0, spans)

    return let(F.regexp_extract_all(text, pattern, 0), located)
