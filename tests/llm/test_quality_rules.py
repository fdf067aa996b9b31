import math
import random
from collections import Counter

import pytest

from regulars.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from regulars.llm.queries import quality_verdicts
from tests.llm.corpus import create_documents_df, make_edge_case_rows, split_words

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def assert_metrics_match(rows: list, docs: list[tuple]) -> None:
    actual = Counter(
        (row.doc_id, *(row[name] for name in METRIC_COLUMNS)) for row in rows
    )
    assert actual == Counter((doc[0], *brute_force_metrics(doc[1])) for doc in docs)
    assert all(row.kept is False for row in rows if row.base_failed)


def test_sample_corpus_keeps_high_quality_documents_without_python_udfs(
    spark, medium_dir, sample_docs, sample_quality
):
    verdicts_df = quality_verdicts(spark, medium_dir)
    rows = verdicts_df.collect()
    assert_metrics_match(rows, sample_docs)
    for label, min_recall in ((1, 0.98), (0, 0.8)):
        labelled_rows = [
            r
            for r in rows
            if not r.base_failed and sample_quality.get(r.doc_id) == label
        ]
        assert (
            sum(row.kept == label for row in labelled_rows) / len(labelled_rows)
            >= min_recall
        )
    unlabelled_verdicts = [
        r.kept for r in rows if not r.base_failed and r.doc_id not in sample_quality
    ]
    assert sum(unlabelled_verdicts) / len(unlabelled_verdicts) > 0.85
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_repetition_metrics_with_small_vocabulary(spark, no_docs):
    rng = random.Random(0)
    tokens = ["a ", "b ", "ab\n", "*\n"]
    rows = [
        (i, "".join(rng.choices(tokens, [6, 6, 1, 1], k=i % 60))) for i in range(300)
    ]
    verdicts_df = apply_quality_rules(
        create_documents_df(spark, rows), fit_likelihood_ratio(no_docs, no_docs)
    )
    assert_metrics_match(verdicts_df.collect(), rows)


def test_log_likelihood_ratio_matches_manual_calculation(spark):
    raw_df = create_documents_df(spark, [(1, "good"), (2, "bad"), (3, "bad")])
    model = fit_likelihood_ratio(
        raw_df, raw_df.filter("doc_id = 1"), bits=10, prior_per_bucket=2 / 1024
    )
    log_ratios = dict(
        apply_quality_rules(raw_df, model).select("doc_id", "log_ratio").collect()
    )
    good_word_prob = 2 / (6 + 1024)
    assert log_ratios[1] == pytest.approx(
        math.log((1 + 2 * good_word_prob) / 4 / good_word_prob), abs=1e-4
    )
    assert log_ratios[2] == pytest.approx(math.log(2 / 4), abs=1e-4)


def test_edge_case_rows_with_empty_trusted_corpus(odd_docs, no_docs):
    model = fit_likelihood_ratio(odd_docs, no_docs)
    rows = apply_quality_rules(odd_docs, model).collect()
    assert_metrics_match(rows, make_edge_case_rows())
    assert all(row.log_ratio == 0 and row.kept != row.base_failed for row in rows)
    assert apply_quality_rules(no_docs, model).collect() == []
