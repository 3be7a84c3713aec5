"""End-to-end pipeline tests and query tests on the sample data. All texts are synthetic."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from tallydesk.llm import queries, secret_scan
from tallydesk.sources.workspace import materialize
from tests.llm import (
    test_embeddings,
    test_passages,
    test_privacy,
    test_secret_scan,
    test_simhash,
)
from tests.llm.corpus import make_dataframe, random_text, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_folder(spark, folder, texts, items):
    rows = [
        (n, text, None, f"s{n % 2}", text and len(text)) for n, text in texts.items()
    ]
    tables = {
        "documents": with_clashing_columns(
            make_dataframe(spark, rows + rows[:1], DOCUMENTS_SCHEMA)
        ),
        "labels": make_dataframe(spark, [], "doc_id long, quality int, toxic int"),
        "benchmark": make_dataframe(
            spark, enumerate(items), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def sample_dir(samples):
    """Return the path of the smallest sample that has both credentials and personal data."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def sample_texts(spark, sample_dir):
    return (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    benchmark_item = random_text(100, 30)
    texts = {doc_id: random_text(doc_id, 200) for doc_id in range(20)}
    texts[20] = "you stupid worthless idiot"
    texts[21] = texts[3].upper().replace("É", "é").replace("Ü", "ü")
    texts[22] = f"{random_text(22, 50)} {benchmark_item} {random_text(23, 50)}"
    texts[23] = "write to someone@example.org soon"
    texts[24] = None
    folder = write_folder(spark, tmp_path, texts, [benchmark_item])

    docs = input_docs = queries.read_table(spark, folder, "documents")
    expected_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20}, {21}, {22}, set()]
    ):
        docs = materialize(stage(spark, docs, folder))
        expected_ids -= dropped_ids
        assert docs.dtypes == input_docs.dtypes
        assert {row.doc_id for row in docs.collect()} == expected_ids
    texts[23] = "write to [EMAIL] soon"
    assert sorted((row.doc_id, row.text, row.n_chars) for row in docs.collect()) == [
        (doc_id, texts[doc_id], texts[doc_id] and len(texts[doc_id]))
        for doc_id in sorted(expected_ids)
    ]

    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in mixed_rows} <= expected_ids
    assert sum(len((row.text or "").split()) for row in mixed_rows) == pytest.approx(
        6006, abs=100
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, {}, [])).isEmpty()


def test_span_reports_match_brute_force_on_sample(spark, sample_dir, sample_texts):
    references = {
        queries.secret_spans: lambda t: test_secret_scan.reference_spans(
            t, secret_scan.BASE_RULES
        ),
        queries.personal_data_spans: test_privacy.plain_spans,
    }
    for query, reference_spans in references.items():
        actual = {row.doc_id: row for row in query(spark, sample_dir).collect()}
        assert len(actual) == len(sample_texts) and any(
            row.spans for row in actual.values()
        )
        for doc_id, text in sample_texts:
            spans = [":".join(map(str, span)) for span in reference_spans(text)]
            assert actual[doc_id].base_sha256 == sha256_hex(",".join(spans).encode())
            assert sum(actual[doc_id][1:-2]) == len(spans)
            assert set(spans) <= set(actual[doc_id].spans.split(","))


def test_duplicate_reports_match_brute_force_on_sample(spark, sample_dir, sample_texts):
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        (*counts, sha256_hex(b" ".join(remaining_words)))
        for *counts, remaining_words in test_passages.reference_passage_dedup(
            sample_texts, 35
        )
    )
    assert sorted(
        row[:2] for row in queries.simhash_groups(spark, sample_dir).collect()
    ) == sorted(
        (doc_id, f"{test_simhash.reference_fingerprint(text):016x}")
        for doc_id, text in sample_texts
    )
    vectors = queries.read_table(spark, sample_dir, "embeddings").collect()
    clusters = queries.embedding_classes(spark, sample_dir).collect()
    assert sorted(clusters) == test_embeddings.reference_clusters(vectors)
