import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from regulars.llm.language import CharNgramHasher, fit_language_model, identify_language
from regulars.llm.queries import document_languages
from tests.llm.corpus import create_documents_df, make_edge_case_rows


def extract_char_ngrams(text: str) -> list[str]:
    padded = f" {text.lower()} "
    return [padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)]


def test_held_out_accuracy(spark, medium_dir, sample_docs):
    expected_langs = {row.doc_id: row.lang for row in sample_docs}
    rows = document_languages(spark, medium_dir).collect()
    assert len(rows) == len(expected_langs) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == expected_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_posterior_equals_naive_bayes_without_hashing(spark):
    training = [(1, "abba cab", "x"), (2, "Abc", "x"), (3, "cab cc", "y")]
    model = fit_language_model(create_documents_df(spark, training), smoothing=1.0)
    result = identify_language(
        create_documents_df(spark, [(4, "cab z")]), model
    ).first()

    vocabulary = {
        ngram for _, text, _ in training for ngram in extract_char_ngrams(text)
    }
    joint_probs = {}
    for lang, prior in (("x", 2 / 3), ("y", 1 / 3)):
        counts = Counter(
            g
            for _, text, doc_lang in training
            if doc_lang == lang
            for g in extract_char_ngrams(text)
        )
        likelihoods = [
            (counts[g] + 1) / (counts.total() + len(vocabulary))
            for g in extract_char_ngrams("cab z")
            if g in vocabulary
        ]
        joint_probs[lang] = prior * math.prod(likelihoods)
    assert result.lang_pred == max(joint_probs, key=joint_probs.get)
    assert result.score == pytest.approx(
        max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-4
    )


def test_every_ngram_of_a_long_text_is_counted_once():
    texts = ["ab" * 100_000, "", "é"]
    actual = Counter()
    for cells in CharNgramHasher().cells(pa.array(texts)):
        actual.update(cells.tolist())
    expected = Counter(
        (text_index, g)
        for text_index, text in enumerate(texts)
        for g in extract_char_ngrams(text)
    )
    assert sorted(actual.values()) == sorted(expected.values())


def test_edge_case_rows(odd_docs):
    rows = identify_language(odd_docs, fit_language_model(odd_docs)).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.key == "extra" for row in rows
    )
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (doc_id, 0) for doc_id in (1, 2, 3, 6)
    }
    assert {row.lang_pred for row in rows} == {"und", "en", "de"}


def test_empty_training_set_predicts_undetermined(odd_docs, no_docs):
    model = fit_language_model(no_docs)
    assert {row.lang_pred for row in identify_language(odd_docs, model).collect()} == {
        "und"
    }
    assert identify_language(no_docs, model).collect() == []
