"""Mix sources according to target weights using capped water-filling.

Each source's target is its weight times a common scale factor, capped at ``max_epochs`` times its
size. Every document in a source is repeated once per whole epoch of that target, and a seeded
sample of the documents covers the remaining fractional epoch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.llm.columns import WORD_PATTERN, text_or_empty, get_unique_column_name
from tallydesk.operators.joins import join_key_summary, null_safe_join
from tallydesk.sources.workspace import materialize

# Sample keys have 63 bits. The sampling cutoff is found by bucketing on the top 16 bits and then
# searching the documents of a single bucket, so no task has to sort an entire source.
_SAMPLE_KEY_BITS = 63
_BAND_SHIFTS = (47, 0)


@dataclass(frozen=True)
class CorpusStats:
    """Word counts per document and per source, with words delimited by ASCII whitespace.

    ``documents`` has ``doc_id``, ``source``, ``size`` and the seeded sample key ``draw``;
    ``sources`` has ``source``, ``source_size`` and the document count ``_rows``.
    """

    documents: DataFrame
    sources: DataFrame
    words: int
    seed: int


def compute_corpus_stats(documents: DataFrame, seed: int = 0) -> CorpusStats:
    """Compute word counts from ``doc_id``, ``text`` and ``source`` in a single scan of the texts.

    Null text counts as zero words, and a null source is treated as a separate source. Duplicate
    rows are counted individually and share the same sample key.
    """
    document_stats = materialize(
        documents.select(
            "doc_id",
            "source",
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            _sample_key(seed).alias("draw"),
        )
    )
    source_stats = materialize(
        document_stats.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("_rows")
        )
    )
    return CorpusStats(
        document_stats,
        source_stats,
        source_stats.agg(F.sum("source_size")).first()[0] or 0,
        seed,
    )


def plan_mix(
    stats: CorpusStats, weights: DataFrame, word_budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``word_budget`` across sources using ``weights`` (``source`` and ``weight``).

    Returns one row per source with ``source_size``, ``target``, ``whole_epochs`` and ``last_draw``,
    the inclusive sampling cutoff for the fractional epoch (null if there is none). The selected
    word count is within half a document of the target. Sources without a positive weight get no
    allocation, and multiple weights for a source are summed. If the budget exceeds the combined
    caps, every weighted source is allocated its cap.
    """
    if word_budget < 0 or max_epochs <= 0:
        raise ValueError("words must not be negative, and max_epochs must be positive")
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        null_safe_join(stats.sources, source_weights, ["source"], "left").fillna(
            0, "weight"
        )
    )
    cap = F.col("source_size") * float(max_epochs)
    target = F.least(
        F.col("weight") * _solve_water_filling(sources, cap, word_budget), cap
    )
    whole_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = sources.withColumn("target", target).withColumn(
        "whole_epochs", whole_epochs
    )
    return null_safe_join(
        targets, _find_sampling_cutoffs(stats, targets), ["source"], "left"
    )


def compute_repetitions(stats: CorpusStats, plan: DataFrame) -> DataFrame:
    """Return each document's ``size``, source totals, ``copies`` and selected words (``taken``)."""
    return join_key_summary(stats.documents, plan, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (_num_copies() * F.col("size")).alias("taken"),
        "source",
        _num_copies().alias("copies"),
    )


def build_mix(documents: DataFrame, stats: CorpusStats, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each document as planned, preserving all columns.

    Appends a zero-based copy index, ``epoch``, prefixed with underscores on a name collision.
    """
    rows = documents.select(
        F.struct("*").alias("row"), "source", _sample_key(stats.seed).alias("draw")
    )
    selected = join_key_summary(rows, plan, ["source"]).filter(_num_copies() > 0)
    epoch = F.explode(F.sequence(F.lit(0), _num_copies() - 1))
    return selected.select(
        "row.*", epoch.alias(get_unique_column_name(documents, "epoch"))
    )


def _sample_key(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_KEY_BITS
    )


def _num_copies() -> Column:
    return F.col("whole_epochs") + F.when(
        F.col("draw") <= F.col("last_draw"), 1
    ).otherwise(0)


def _solve_water_filling(sources: DataFrame, cap: Column, word_budget: float) -> float:
    """Return words per unit weight, redistributing capped sources' excess until convergence."""
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * level >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return level
        level = max(level, (word_budget - (capped_words or 0.0)) / uncapped_weight)
        prev_num_capped = num_capped


def _find_sampling_cutoffs(stats: CorpusStats, targets: DataFrame) -> DataFrame:
    """Find the sample key cutoff that best approximates each source's fractional epoch."""
    cutoffs = targets.selectExpr(
        "source",
        "_rows",
        "target - whole_epochs * source_size AS missing",
        "0L AS edge",
    ).filter("missing > 0")
    bucket_window = Window.partitionBy("source").orderBy("edge")
    for outer_shift, inner_shift in zip(
        (_SAMPLE_KEY_BITS, *_BAND_SHIFTS), _BAND_SHIFTS
    ):
        candidates = join_key_summary(
            stats.documents, cutoffs.withColumn("rows", F.col("_rows")), ["source"]
        )
        cutoffs = (
            candidates.filter(F.shiftright("draw", outer_shift) == F.col("edge"))
            .groupBy(
                "source",
                "rows",
                "missing",
                F.shiftright("draw", inner_shift).alias("edge"),
            )
            .agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(bucket_window) - F.col("words"))
            .filter("before < missing AND missing <= before + words")
            .selectExpr(
                "source",
                "rows AS _rows",
                "missing - before AS missing",
                "edge",
                "words",
            )
        )
    return cutoffs.selectExpr(
        "source", "edge - IF(2 * missing >= words, 0, 1) AS last_draw"
    )
