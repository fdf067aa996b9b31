import zlib

import pytest

from regulars.llm.compression_classifier import (
    fit_compression_classifier,
    score_quality,
)
from regulars.llm.queries import quality_scores
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, label int"


def generate_junk_text(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words, "QXZ#$%!")


def test_held_out_accuracy(spark, medium_dir, sample_docs, sample_quality):
    rows = quality_scores(spark, medium_dir).collect()
    assert len(rows) == len(sample_docs)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label, min_recall in ((1, 0.97), (0, 0.75)):
        class_rows = [
            r for r in rows if r.held_out and sample_quality.get(r.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in class_rows) / len(class_rows)
            >= min_recall
        )


def test_sampled_model_is_deterministic_and_scores_full_text(spark):
    rows = [
        (i, generate_text(i, 80) if i % 2 else generate_junk_text(i, 80))
        for i in range(300)
    ]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], LABELS_SCHEMA)
    model = fit_compression_classifier(
        create_documents_df(spark, rows), labels, sample_rows=100
    )
    assert model == fit_compression_classifier(
        create_documents_df(spark, rows[::-1]), labels, sample_rows=100
    )

    unseen = [
        (1, generate_text(900, 500) + generate_junk_text(901, 9000)),
        (2, generate_junk_text(902, 500) + generate_text(903, 9000)),
    ]
    scores = dict(
        score_quality(create_documents_df(spark, unseen), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] < 0.1 and scores[2] > 0.9


def test_edge_case_rows_and_labels(spark, odd_docs):
    label_rows = [(i, i % 2) for i in range(1, 13)] + [
        (8, 1),
        (9, None),
        (None, 1),
        (10, 7),
        (99, 0),
    ]
    model = fit_compression_classifier(
        odd_docs, spark.createDataFrame(label_rows, LABELS_SCHEMA)
    )
    rows = score_quality(odd_docs, model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [row.score for row in rows if not row.text] == [0, 0]


def test_single_class_model_returns_smoothed_prior(spark, odd_docs):
    model = fit_compression_classifier(
        odd_docs, spark.createDataFrame([(4, 1), (8, 1)], LABELS_SCHEMA)
    )
    assert score_quality(odd_docs, model).filter(
        "doc_id = 9"
    ).first().score == pytest.approx(0.75)


def test_empty_input(spark, no_docs):
    model = fit_compression_classifier(
        no_docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(no_docs, model).collect() == []
