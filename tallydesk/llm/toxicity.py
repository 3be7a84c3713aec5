"""Toxicity scoring based on fuzzy lexicon matches, weighted by their context.

Each word is matched against the lexicon trie with a `levenshtein` automaton. Matches are
down-weighted if misspelled, quoted, reported or negated, and up-weighted if they target the reader.
Logistic regression maps the total, density and peak of these weights to a score. Training on
labelled examples extends the lexicon with toxic words in any language and fits the coefficients.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.batches import (
    TokenizedTerms,
    lengths_to_offsets,
    iter_text_chunks,
    partial_sum_by_key,
    count_document_frequencies,
)
from tallydesk.llm.columns import WORD_PATTERN, let, text_or_empty
from tallydesk.llm.levenshtein import STEM_WILDCARD, LexiconMatcher
from tallydesk.llm.sharing import limit_batch_sizes, broadcast_with_code
from tallydesk.sources.workspace import materialize

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000

# Common English insults that seed every lexicon.
INSULTS = (
    "asshole bastard bitch cretin dumbass halfwit idiot imbecile jackass loser moron pathetic "
    "scum scumbag stupid worthless"
).split()
# Context cues indicating that an insult targets the reader, or is reported or negated.
TARGETING_WORDS = "you your youre yourself".split()
DISTANCING_WORDS = (
    "called calling calls insult never not quote quoted said says slur term word wrote"
).split()

# Match weight multipliers. Cues apply within CONTEXT_WORDS words of a match.
PER_EDIT = 0.7
QUOTED = 0.1
DISTANCED = 0.25
AIMED = 1.5
CONTEXT_WORDS = 4

_PEAK_WINDOW_WORDS = 25
_NUM_MINHASHES = 4
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_PRECISION, _MIN_SURPRISE = 0.6, 6.0
_MASKING_CHARACTERS = "*!$@"
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|^>.*', re.MULTILINE
)
_FEATURES_TYPE = pa.list_(pa.float64())


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon, an allowlist of false positives, and logistic regression coefficients.

    The defaults work for English text without training.
    """

    lexicon: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (-5.0, 1.0, 4.0, 0.5)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` between 0 and 1 for each row, based only on its text.

    Null and empty texts score the same as texts without matches. Duplicate rows are preserved.
    """
    return documents.select(
        "doc_id", _score(documents.sparkSession, model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(_score(documents.sparkSession, model) < threshold)


def train(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model to a seeded sample of at most ``max_rows`` labels (``doc_id``, ``toxic`` 0 or 1).

    Null labels and texts without words are skipped, ids with conflicting labels count as toxic, and
    texts are deduplicated. Returns the default model unless both classes are present.
    """
    limit_batch_sizes(documents.sparkSession)
    examples = _sample_training_examples(documents, labels, max_rows)
    num_examples, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    model = ToxicityModel()
    if not 0 < num_toxic < num_examples:
        return model
    counts = materialize(
        examples.mapInArrow(_count_entries, "entry string, toxic long, texts long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .filter("texts > 1")
    )
    model = replace(
        model,
        lexicon={
            **_learn_lexicon_entries(counts, num_toxic / num_examples),
            **model.lexicon,
        },
    )
    model = replace(model, harmless=_find_false_positive_words(counts, model))
    features = _apply_feature_udf(
        examples.sparkSession, model, "array<double>", _to_list_array
    )
    training_rows = examples.select(features, "toxic").collect()
    inputs, targets = map(np.array, zip(*sorted(training_rows)))
    return replace(
        model, coefficients=_fit_logistic(inputs, targets, model.coefficients)
    )


class FeatureExtractor:
    """Extracts text features for a model's logistic regression."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._matcher = LexiconMatcher(model.lexicon)

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Return an intercept term and the total, density and peak of match weights per text."""
        terms = TokenizedTerms(texts, glue=_MASKING_CHARACTERS)
        vocabulary, token_ids = terms.encoded()
        words = vocabulary.to_numpy(zero_copy_only=False)
        weights = np.fromiter(map(self._weight, words), float, len(words))[token_ids]
        hits = np.flatnonzero(weights)
        window_starts, window_ends = terms.around(hits, CONTEXT_WORDS)

        def has_nearby_cue(cues: list[str]) -> np.ndarray:
            is_cue = pc.is_in(vocabulary, pa.array(cues)).to_numpy(zero_copy_only=False)
            positions = np.flatnonzero(is_cue[token_ids])
            return np.searchsorted(positions, window_ends) > np.searchsorted(
                positions, window_starts
            )

        contexts = [
            _is_quoted(texts, terms, hits),
            has_nearby_cue(DISTANCING_WORDS),
            has_nearby_cue(TARGETING_WORDS),
        ]
        hit_weights = weights[hits] * np.select(
            contexts, [QUOTED, DISTANCED, AIMED], 1.0
        )
        total = np.bincount(terms.rows[hits], hit_weights, len(texts))
        # Fixed-point sums are exact, so a text's peak does not depend on other texts in the batch.
        prefix_sums = lengths_to_offsets(np.rint(hit_weights * 1e6).astype(np.int64))
        starts, ends = np.searchsorted(hits, terms.around(hits, _PEAK_WINDOW_WORDS))
        peak = np.zeros(len(texts))
        np.maximum.at(
            peak, terms.rows[hits], (prefix_sums[ends] - prefix_sums[starts]) / 1e6
        )
        density = np.sqrt(100 * total / (terms.counts + 20))
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(total), density, np.log1p(peak)]
        )

    def _weight(self, word: str) -> float:
        matches = self._matcher.matches(word)
        if not matches or word in self._model.harmless:
            return 0.0
        return max(
            self._model.lexicon[entry] * PER_EDIT**edits for entry, edits in matches
        )


def _is_quoted(
    texts: list[bytes], terms: TokenizedTerms, hits: np.ndarray
) -> np.ndarray:
    """Return whether each match is inside quotation marks or on a line starting with ``>``."""
    bounds = [
        terms.offsets[row] + bound
        for row in np.unique(terms.rows[hits]).tolist()
        for quotation in _QUOTATION_PATTERN.finditer(
            texts[row].decode(errors="replace")
        )
        for bound in quotation.span()
    ]
    return np.searchsorted(bounds, terms.starts[hits], "right") % 2 == 1


def _apply_feature_udf(
    spark: SparkSession,
    model: ToxicityModel,
    return_type: str,
    postprocess: Callable[[np.ndarray], pa.Array],
) -> Column:
    """Apply ``postprocess`` to the ``text`` features. Workers reuse the automaton across tasks."""
    limit_batch_sizes(spark)
    extractor_bc = broadcast_with_code(spark, FeatureExtractor(model))

    def extract_features(texts: pa.Array) -> pa.Array:
        features = [
            extractor_bc.value.features(chunk) for _, chunk in iter_text_chunks(texts)
        ]
        return postprocess(
            np.concatenate(features or [extractor_bc.value.features([])])
        )

    return F.arrow_udf(extract_features, return_type)(text_or_empty())


def _to_list_array(features: np.ndarray) -> pa.Array:
    return pa.array(features.tolist(), _FEATURES_TYPE)


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    coefficients = np.array(model.coefficients)
    return _apply_feature_udf(
        spark,
        model,
        "double",
        lambda features: pa.array(_predict_probabilities(features, coefficients)),
    )


def _predict_probabilities(
    features: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    return (1 + np.tanh((features * coefficients).sum(axis=1) / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Minimize log loss with Newton's method and L2 regularization towards ``prior``."""
    coefficients = np.array(prior)
    for _ in range(100):
        probabilities = _predict_probabilities(features, coefficients)
        gradient = features.T @ (probabilities - labels) + coefficients - prior
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts, dropping those that share a MinHash value with an earlier one.

    Without deduplication, copies of one toxic text would make all its rare words look toxic.
    """
    labels_by_doc = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    sample = (
        labels_by_doc.agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    rank = F.xxhash64("text").alias("rank")
    labelled = texts.join(F.broadcast(sample), "doc_id").select("text", "toxic", rank)
    labelled = materialize(labelled.distinct())

    shingles = let(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lambda words: F.transform(
            words, lambda _, i: F.xxhash64(F.slice(words, i + 1, 5))
        ),
    )
    signature = let(
        shingles,
        lambda hashes: F.transform(
            F.lit(list(range(_NUM_MINHASHES))),
            lambda seed: F.array_min(
                F.transform(hashes, lambda value: F.xxhash64(seed, value))
            ),
        ),
    )
    minhashes = labelled.select("rank", "toxic", F.explode(signature).alias("least"))
    min_ranks = minhashes.groupBy("least", "toxic").agg(F.min("rank").alias("rank"))
    deduped_ranks = (
        min_ranks.groupBy("rank").count().filter(F.col("count") >= _NUM_MINHASHES)
    )
    sampled_ranks = deduped_ranks.select("rank").orderBy("rank").limit(max_rows)
    return materialize(labelled.join(F.broadcast(sampled_ranks), "rank").drop("rank"))


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the overall and toxic document frequencies of each word and stem."""

    def iter_count_tables() -> Iterator[pa.Table]:
        for batch in batches:
            for offset, texts in iter_text_chunks(batch["text"]):
                terms = TokenizedTerms(texts)
                vocabulary, token_ids = terms.encoded()
                is_toxic = (batch["toxic"].to_numpy()[offset:] == 1)[terms.rows]
                lengths = pc.utf8_length(vocabulary).to_numpy()[token_ids]
                for length in (0, *_STEM_LENGTHS):
                    stems = pc.utf8_replace_slice(
                        vocabulary, length, 2**31, STEM_WILDCARD
                    )
                    entries = (stems if length else vocabulary).dictionary_encode()
                    entry_ids, size = entries.indices.to_numpy()[token_ids], len(
                        entries.dictionary
                    )
                    masks = {
                        "toxic": (lengths >= length) & is_toxic,
                        "texts": lengths >= length,
                    }
                    counts = {
                        name: count_document_frequencies(
                            terms.rows[mask], entry_ids[mask], size
                        )
                        for name, mask in masks.items()
                    }
                    yield pa.table({"entry": entries.dictionary, **counts})

    return partial_sum_by_key(iter_count_tables(), "entry")


def _learn_lexicon_entries(counts: DataFrame, base_rate: float) -> dict[str, float]:
    """Return entries strongly associated with toxicity, weighted by confidence and precision.

    Confidence uses the log-likelihood ratio (LLR) against the base rate. Among n entries, some
    reach an LLR of log n by chance, so an entry only gets its full weight well above that.
    """
    num_toxic = F.col("toxic")
    num_texts = F.col("texts")
    class_stats = ((num_toxic, base_rate), (num_texts - num_toxic, 1 - base_rate))
    llr = sum(
        F.coalesce(n * F.log(n / (num_texts * rate)), F.lit(0.0))
        for n, rate in class_stats
    )
    confidence = F.least(llr / (1.5 * math.log(counts.count() + 2)), F.lit(1.0))
    toxic_entries = counts.filter(
        (_precision() >= _MIN_PRECISION) & (llr >= _MIN_SURPRISE)
    )
    return dict(
        sorted(toxic_entries.select("entry", _precision() * confidence**3).collect())
    )


def _precision() -> Column:
    return F.col("toxic") / (F.col("texts") + 1)


def _find_false_positive_words(
    counts: DataFrame, model: ToxicityModel
) -> frozenset[str]:
    """Return words that match the lexicon but occur mostly in non-toxic texts."""
    matcher = LexiconMatcher(model.lexicon)

    def matches_lexicon(words: pa.Array) -> pa.Array:
        return pa.array(
            [bool(matcher.matches(word)) for word in words.to_pylist()], pa.bool_()
        )

    benign_words = counts.filter(~F.col("entry").endswith(STEM_WILDCARD)).filter(
        "2 * toxic < texts"
    )
    false_positives = benign_words.filter(
        F.arrow_udf(matches_lexicon, "boolean")("entry")
    )
    return frozenset(row.entry for row in false_positives.select("entry").collect())
