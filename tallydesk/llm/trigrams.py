"""A trigram inverted index, with Boolean index queries derived from regular expressions.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three printable
ASCII characters, lowercased. Posting lists are stored as one 64-bit bitmap per block of 64 ids,
which avoids skew from common trigrams and lets lists be intersected with bitwise AND.
"""

from __future__ import annotations

import operator
import re
import warnings
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.columns import text_or_empty

# A subpattern that expands to more strings than this is treated as matching anything.
_MAX_EXPANSIONS = 16
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Java and Python parse nested classes, class intersections and the comments flag differently.
_AMBIGUOUS_SYNTAX_PATTERN = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\(\?[a-z]*x")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of ``parts``, or an OR if ``either`` is set. Parts are subqueries or trigrams."""

    parts: frozenset[TrigramQuery | str] = frozenset()
    either: bool = False

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )


MATCH_ALL = TrigramQuery()


def regex_to_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    if _AMBIGUOUS_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_index(
    documents: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build ``(trigram, block, members)`` postings for ``vocabulary`` (default: all trigrams).

    Rows with the same id, and those with a null id, share postings. This only adds false positives.
    """
    pattern = (
        r"[\x20-\x7E]{3}"
        if vocabulary is None
        else _build_trie_pattern(sorted(vocabulary))
    )
    trigrams = F.regexp_extract_all(text_or_empty(), F.lit(f"(?i)(?=({pattern}))"), 1)
    return (
        documents.select(
            "doc_id", F.explode(F.array_distinct(trigrams)).alias("trigram")
        )
        .groupBy(F.lower("trigram").alias("trigram"), document_block().alias("block"))
        .agg(F.bit_or(document_bit()).alias("members"))
    )


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return a bitmap of candidate documents per named query, for each ``block`` that has any."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    postings = (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "members"))).alias(
                "postings"
            )
        )
    )
    bitmaps = postings.select(
        "block", *(_evaluate(q).alias(name) for name, q in queries.items())
    )
    return bitmaps.filter(reduce(operator.or_, (F.col(name) != 0 for name in queries)))


def document_block() -> Column:
    """Return the id of the block that holds a document's postings."""
    return F.shiftright(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), 6)


def document_bit() -> Column:
    """Return a document's bitmask within its block."""
    return F.expr("shiftleft(1L, CAST(coalesce(doc_id, 0) & 63 AS INT))")


def _evaluate(query: TrigramQuery | str) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
    bitwise_op = "bitwiseOR" if query.either else "bitwiseAND"
    operands = map(_evaluate, sorted(query.parts, key=repr))
    return reduce(lambda left, right: getattr(left, bitwise_op)(right), operands)


def _build_trie_pattern(words: list[str]) -> str:
    """Build a regex for sorted, equal-length words, factoring out common prefixes."""
    branches = [
        rf"\x{ord(char):02X}" + _build_trie_pattern([word[1:] for word in group])
        for char, group in groupby(filter(None, words), operator.itemgetter(0))
    ]
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def _combine_queries(subqueries: Iterable[TrigramQuery], either: bool) -> TrigramQuery:
    distinct = frozenset(subqueries)
    if either and MATCH_ALL in distinct:
        return MATCH_ALL
    distinct -= {MATCH_ALL}
    return (
        next(iter(distinct)) if len(distinct) == 1 else TrigramQuery(distinct, either)
    )


def _any_string_query(strings: set[str]) -> TrigramQuery:
    minimal = [
        text for text in strings if not any(part in text for part in strings - {text})
    ]
    trigram_sets = [
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in minimal
    ]
    return _combine_queries(map(TrigramQuery, trigram_sets), either=True)


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Expand runs of adjacent nodes up to the expansion limit, and AND their queries together."""
    required, run = [], {""}
    for opcode, value in nodes:
        strings = _expand_node(opcode, value)
        if extended_run := _concat_product(run, strings):
            run = extended_run
            continue
        required.append(_any_string_query(run))
        run = strings or {""}
        if strings:
            continue
        if opcode is syntax.BRANCH:
            required.append(
                _combine_queries(map(_sequence_query, value[1]), either=True)
            )
        elif opcode is syntax.SUBPATTERN or (
            opcode in _REPEAT_OPCODES and value[0] > 0
        ):
            required.append(_sequence_query(value[-1]))
    return _combine_queries([*required, _any_string_query(run)], either=False)


def _expand_node(opcode: object, value: object) -> set[str] | None:
    """Return the lowercased strings a node matches, or None if too many or not printable ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if 0x20 <= value <= 0x7E else None
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXPANSIONS:
        return _union(
            _expand_node(syntax.LITERAL, code) for code in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union(_expand_node(*member) for member in value)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _union(map(_expand_sequence, value[1]))
    if opcode in _REPEAT_OPCODES and value[1] <= _MAX_EXPANSIONS:
        min_count, max_count, body = value
        return _union(
            _expand_sequence(list(body) * n) for n in range(min_count, max_count + 1)
        )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_product, (_expand_node(*node) for node in nodes), {""})


def _concat_product(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    expansions = list(alternatives)
    if None in expansions or len(strings := set().union(*expansions)) > _MAX_EXPANSIONS:
        return None
    return strings
