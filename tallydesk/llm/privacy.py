"""Redact personal data (PII) and the terms that could disclose it, based on information content.

Each value detected by `identifiers` is a protected entity. An entity ``c`` has information content
``IC(c) = -log p(c)``, of which a term ``t`` reveals ``PMI(c; t) = log p(c | t) / p(c)``. Both are
estimated from corpus-wide document frequencies. A term's *disclosure* score is PMI divided by IC:
1 if the term only ever co-occurs with the entity, and 0 if they are independent. A term at or
above the threshold is generalised to its prefix, or removed if the prefix also discloses too much
(Sanchez and Batet, "C-sanitized", 2016).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.batches import (
    TokenizedTerms,
    encode_texts,
    iter_text_chunks,
    partial_sum_by_key,
    from_code_points,
    count_document_frequencies,
)
from tallydesk.llm.columns import text_or_empty, get_unique_column_name
from tallydesk.llm.identifiers import DETECTORS, Detector, Span, find_identifiers
from tallydesk.llm.sharing import limit_batch_sizes
from tallydesk.operators.joins import null_safe_join, semi_join
from tallydesk.sources.workspace import materialize

GENERALISED, REMOVED = "generalised", "term"

_GENERALISED_PREFIX_LENGTH = 3
_SPANS_DDL = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_SANITISED_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])


@dataclass(frozen=True)
class PrivacyPolicy:
    """PII detectors and disclosure thresholds used for redaction.

    A term co-occurs with an entity if both appear anywhere in the same text. Pairs seen in fewer
    than ``min_texts`` distinct texts are treated as coincidental; duplicate texts do not count
    towards this minimum.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    min_texts: int = 2


def sanitise(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Redact ``text`` and append a ``spans`` column, preserving all rows and other columns.

    Each identifier is replaced by its kind in brackets, such as ``[EMAIL]``. A term that discloses
    it is truncated to ``abc*`` or replaced by ``[TERM]`` throughout every text that mentions it.
    Spans record the ``kind``, ``start`` and exclusive ``end`` of each redaction, as code point
    offsets into the original text. Texts without identifiers, including null and empty ones, are
    neither modified nor shuffled. Duplicate rows are preserved. The ``spans`` column is prefixed
    with underscores on a name collision.
    """

    def contains_identifiers(texts: pa.Array) -> pa.Array:
        mask = np.zeros(len(texts), bool)
        mask[list(find_identifiers(texts, policy.detectors))] = True
        return pa.array(mask)

    def redact_batch(texts: pa.Array, terms: pa.Array) -> pa.Array:
        spans_by_row = find_identifiers(texts, policy.detectors)
        rows = enumerate(zip(encode_texts(texts), terms.to_pylist()))
        results = [
            _redact_text(text, spans_by_row.get(row, []), set(row_terms or ()))
            for row, (text, row_terms) in rows
        ]
        return pa.array(results, _SANITISED_TYPE)

    rows = documents.select(
        F.struct("*").alias("row"), _document_hash().alias("document")
    )
    text = F.col("row.text").cast("string")
    has_pii = F.arrow_udf(contains_identifiers, "boolean")(text)
    limit_batch_sizes(documents.sparkSession)
    pii_rows = materialize(rows.filter(has_pii))
    unsafe_terms = materialize(
        _find_unsafe_terms(documents, pii_rows.select("row.*"), policy)
    )

    result = F.arrow_udf(redact_batch, f"text string, spans {_SPANS_DDL}")(
        text, "unsafe"
    )
    redacted = pii_rows.join(unsafe_terms, "document", "left").withColumn(
        "result", result
    )
    redacted = redacted.withColumn(
        "row", F.col("row").withField("text", F.col("result.text"))
    )
    spans_column = get_unique_column_name(documents, "spans")
    return redacted.select("row.*", F.col("result.spans").alias(spans_column)).union(
        rows.filter(~has_pii).select("row.*", F.array().cast(_SPANS_DDL))
    )


def compute_disclosures(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Compute ``disclosure`` for each recurring pair of ``entity`` (a hash) and ``term``.

    An entity present in every document has zero information content, so it has no score.
    """
    limit_batch_sizes(documents.sparkSession)
    pairs = _build_entity_term_pairs(
        documents, documents, _find_entity_mentions(documents, policy), policy
    )
    return _aggregate_disclosures(pairs, policy)


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("wording")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(_text_hash(), text_or_empty().alias("text"))


def _find_unsafe_terms(
    documents: DataFrame, pii_documents: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """For each ``document`` in ``pii_documents``, find the terms that disclose any of its entities."""
    # Entities found in exactly the same texts have identical scores, so score each group only once.
    mentions = (
        _find_entity_mentions(pii_documents, policy)
        .withColumn("entity", F.col("text_set"))
        .distinct()
    )
    # Prune a term only if it would be safe even when present in every text that mentions the entity.
    may_disclose = _disclosure_score(F.col("naming")) >= policy.max_disclosure
    pairs = materialize(
        _build_entity_term_pairs(documents, pii_documents, mentions, policy).filter(
            may_disclose
        )
    )
    unsafe_pairs = _aggregate_disclosures(pairs, policy).filter(
        F.col("disclosure") >= policy.max_disclosure
    )
    unsafe_terms = (
        null_safe_join(pairs, unsafe_pairs, ["entity", "term"], "semi")
        .groupBy("wording")
        .agg(F.collect_set("term").alias("unsafe"))
    )
    document_keys = pii_documents.select(
        _document_hash().alias("document"), _text_hash()
    ).distinct()
    return null_safe_join(document_keys, unsafe_terms, ["wording"]).drop("wording")


def _find_entity_mentions(documents: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return one row per entity and distinct text, for entities in at least ``min_texts`` texts.

    ``wording`` is the text hash and ``copies`` is the number of rows with that text. ``naming`` is
    the entity's document frequency, and ``text_set`` is a combined hash of all its texts.
    """
    extract_entities = partial(_extract_entities, policy=policy)
    raw_mentions = _texts(documents).mapInArrow(
        extract_entities, "wording long, entity long"
    )
    mentions = materialize(
        raw_mentions.groupBy("wording", "entity").agg(F.count("*").alias("copies"))
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("naming"),
        F.count("*").alias("texts"),
        F.bit_xor("wording").alias("text_set"),
    )
    frequent_entities = entity_stats.filter(F.col("texts") >= policy.min_texts).drop(
        "texts"
    )
    return null_safe_join(mentions, frequent_entities, ["entity"])


def _build_entity_term_pairs(
    documents: DataFrame,
    pii_documents: DataFrame,
    mentions: DataFrame,
    policy: PrivacyPolicy,
) -> DataFrame:
    """Join each mention to its text's terms, keeping those in at least ``min_texts`` such texts.

    ``using`` is the term's document frequency, and ``content`` is the entity's information content.
    """
    mentions = materialize(mentions.drop("text_set"))
    texts = semi_join(_texts(pii_documents), mentions, ["wording"]).distinct()
    terms = materialize(
        texts.mapInArrow(
            partial(_extract_terms, policy=policy), "wording long, term string"
        )
    )
    frequent_terms = (
        terms.groupBy("term").count().filter(F.col("count") >= policy.min_texts)
    )
    doc_frequencies = (
        documents.select(text_or_empty().alias("text"))
        .mapInArrow(partial(_count_terms, policy=policy), "term string, using long")
        .groupBy("term")
        .agg(F.sum("using").alias("using"))
        .join(frequent_terms.select("term"), "term")
    )
    mentions = mentions.withColumn(
        "content", F.log(documents.count() / F.col("naming"))
    )
    return null_safe_join(
        null_safe_join(terms, doc_frequencies, ["term"]), mentions, ["wording"]
    )


def _aggregate_disclosures(pairs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    return (
        pairs.groupBy("entity", "term", "content", "using")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
        .select(
            "entity", "term", _disclosure_score(F.col("together")).alias("disclosure")
        )
    )


def _disclosure_score(cooccurrences: Column) -> Column:
    return F.try_divide(
        F.col("content") + F.log(cooccurrences / F.col("using")), "content"
    )


def _generalise_term(term: str) -> str:
    return term[:_GENERALISED_PREFIX_LENGTH] + "*"


def _iter_term_forms(
    texts: pa.Array, policy: PrivacyPolicy
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Yield (row indices, vocabulary, term IDs) for the terms and then their generalised forms.

    A term that overlaps an identifier is counted both in full and as the part outside it.
    """
    spans_by_row = find_identifiers(texts, policy.detectors)
    for row_offset, chunk in iter_text_chunks(texts):
        terms = TokenizedTerms(
            (
                text + b" " + _mask_spans(text, spans_by_row[row])
                if row in spans_by_row
                else text
            )
            for row, text in enumerate(chunk, row_offset)
        )
        vocabulary, term_ids = terms.encoded()
        generalised = pc.utf8_replace_slice(
            vocabulary, _GENERALISED_PREFIX_LENGTH, 2**31, "*"
        )
        generalised = generalised.dictionary_encode()
        yield row_offset + terms.rows, vocabulary, term_ids
        yield row_offset + terms.rows, generalised.dictionary, generalised.indices.to_numpy()[
            term_ids
        ]


def _count_terms(
    batches: Iterator[pa.RecordBatch], policy: PrivacyPolicy
) -> Iterator[pa.RecordBatch]:
    """Compute partial document frequencies for each term and generalised form."""

    def iter_partial_counts() -> Iterator[pa.Table]:
        for batch in batches:
            for rows, vocabulary, term_ids in _iter_term_forms(batch["text"], policy):
                yield pa.table(
                    {
                        "term": vocabulary,
                        "using": count_document_frequencies(
                            rows, term_ids, len(vocabulary)
                        ),
                    }
                )

    return partial_sum_by_key(iter_partial_counts(), "term")


def _extract_terms(
    batches: Iterator[pa.RecordBatch], policy: PrivacyPolicy
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct term or generalised form in each text."""
    for batch in batches:
        for rows, vocabulary, term_ids in _iter_term_forms(batch["text"], policy):
            rows, term_ids = np.divmod(
                np.unique(rows * len(vocabulary) + term_ids), max(len(vocabulary), 1)
            )
            yield pa.record_batch(
                {
                    "wording": batch["wording"].take(rows),
                    "term": vocabulary.take(term_ids),
                }
            )


def _extract_entities(
    batches: Iterator[pa.RecordBatch], policy: PrivacyPolicy
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct entity in each text."""
    for batch in batches:
        if spans_by_row := find_identifiers(batch["text"], policy.detectors):
            texts = zip(
                spans_by_row, encode_texts(batch["text"].take(list(spans_by_row)))
            )
            mentions = [
                (row, entity)
                for row, text in texts
                for entity in _hash_entities(text, spans_by_row[row])
            ]
            rows, entities = (pa.array(column, pa.int64()) for column in zip(*mentions))
            yield pa.record_batch(
                {"wording": batch["wording"].take(rows), "entity": entities}
            )


def _hash_entities(text: bytes, spans: list[Span]) -> set[int]:
    decoded = text.decode(errors="replace")
    values = (
        re.sub(r"[\s()-]", "", decoded[start:end].lower()) for _, start, end in spans
    )
    return {xxhash.xxh3_64_intdigest(value) >> 1 for value in values}


def _mask_spans(text: bytes, spans: list[Span]) -> bytes:
    chars = list(text.decode(errors="replace"))
    for _, start, end in spans:
        chars[start:end] = " " * (end - start)
    return "".join(chars).encode()


def _find_terms_outside_spans(
    text: bytes, spans: list[Span]
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the terms outside the identifier spans, with their start and end offsets."""
    terms = TokenizedTerms([_mask_spans(text, spans)])
    return from_code_points(terms.folded).split(), terms.starts, terms.ends


def _redact_text(
    text: bytes, identifiers: list[Span], unsafe_terms: set[str]
) -> tuple[str, list[Span]]:
    """Replace identifiers and unsafe terms, returning the redacted text and the spans of both."""
    spans = list(identifiers)
    if unsafe_terms:
        for term, start, end in zip(*_find_terms_outside_spans(text, identifiers)):
            if term in unsafe_terms or _generalise_term(term) in unsafe_terms:
                can_generalise = (
                    len(term) > _GENERALISED_PREFIX_LENGTH
                    and _generalise_term(term) not in unsafe_terms
                )
                spans.append(
                    (GENERALISED if can_generalise else REMOVED, int(start), int(end))
                )
        spans.sort(key=lambda span: span[1])
    original = text.decode(errors="replace")
    parts = []
    cursor = 0
    for kind, start, end in spans:
        if start >= cursor:
            replacement = (
                _generalise_term(original[start:end])
                if kind == GENERALISED
                else f"[{kind.upper()}]"
            )
            parts += [original[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, original[cursor:]]), spans
