from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from regulars.llm.cube import run_flight_phase, run_landing_phase
from regulars.llm.mixing import expand_plan_to_rows, mix_sources, plan_mix
from regulars.llm.queries import source_mix
from regulars.llm.rows import replicate_rows_by_key
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped_targets
        )
        targets = {
            s: remaining_budget * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped_targets
        }
        newly_capped = {
            s: 2 * sizes[s] for s, target in targets.items() if target > 2 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_balanced(mixed: list, docs: list[tuple]) -> None:
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, _, source, *_ in docs:
        sizes[source] += len(split_words(text))
    for row in mixed:
        by_source[row.source].append(row)
    assert Counter((row.doc_id, row.size) for row in mixed) == Counter(
        (doc[0], len(split_words(doc[1]))) for doc in docs
    )
    for source, target in compute_redistributed_targets(sizes).items():
        rows = by_source[source]
        assert all(
            r.source_size == sizes[source] and r.target == pytest.approx(target)
            for r in rows
        )
        assert all(0 <= row.copies <= 2 for row in rows)
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows) / 2 + 1e-6
        sampling_rate = target / max(sizes[source], 1)
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 2


def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units():
    rng = np.random.default_rng(0)
    probabilities = rng.random(500)
    sizes = rng.integers(0, 40, 500)
    updated_probs = run_flight_phase(probabilities, sizes, rng)
    assert np.count_nonzero(updated_probs % 1) <= 2
    assert updated_probs.sum() == pytest.approx(probabilities.sum())
    assert updated_probs @ sizes == pytest.approx(probabilities @ sizes)


def test_flight_phase_preserves_inclusion_probabilities_in_expectation():
    probabilities = np.array([0.1, 0.5, 0.9, 0.3, 0.7, 0.5])
    sizes = np.array([90, 7, 7, 7, 3, 0])
    trials = [
        run_flight_phase(probabilities, sizes, np.random.default_rng(seed))
        for seed in range(4000)
    ]
    assert np.mean(trials, axis=0) == pytest.approx(probabilities, abs=0.03)


def test_flight_phase_resolves_oversized_unit():
    sizes = np.array([2000, *range(400, 0, -4)])
    for seed in range(20):
        updated_probs = run_flight_phase(
            np.full(len(sizes), 0.4), sizes, np.random.default_rng(seed)
        )
        assert abs((run_landing_phase(updated_probs, sizes) - 0.4) @ sizes) <= 200


def test_landing_phase_rounding_minimizes_size_error():
    assert run_landing_phase(
        np.array([1, 0.45, 0, 0.4]), np.array([5, 100, 5, 60])
    ).tolist() == [1, 0, 0, 1]


def test_sample_corpus_meets_targets(spark, medium_dir, sample_docs):
    mixed = source_mix(spark, medium_dir).collect()
    assert_balanced(mixed, sample_docs)
    assert all(row.taken == row.copies * row.size for row in mixed)


def test_skewed_source_across_blocks_is_balanced_regardless_of_partitioning(spark):
    rows = [
        (i, generate_text(i, 1 + i % 37), "en", "hot" if i % 5 else f"s{i % 3}")
        for i in range(600)
    ]
    first, second = (
        sorted(
            expand_plan_to_rows(plan_mix(docs, (5, 2, 1), 1.5, block_rows=16)).collect()
        )
        for docs in (
            create_documents_df(spark, rows),
            create_documents_df(spark, rows[::-1]).repartition(5),
        )
    )
    assert first == second
    assert_balanced(first, rows)


def test_edge_case_and_heavily_duplicated_rows(spark, odd_docs):
    duplicates = odd_docs.filter("doc_id = 5").select(
        "*", F.explode(F.lit([0] * 50)).alias("n")
    )
    docs = odd_docs.union(duplicates.drop("n"))
    plan = plan_mix(docs, (5, 2, 1), 1.5)
    plan_rows = expand_plan_to_rows(plan).collect()
    assert_balanced(plan_rows, make_edge_case_rows() + [make_edge_case_rows()[4]] * 50)

    mixed = replicate_rows_by_key(docs, plan)
    assert mixed.columns == docs.columns
    expected = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed.collect()) == expected


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (i, "two words", "en", source)
        for i, source in enumerate(["a", "b", None, "b"] * 10)
    ]
    mixed = mix_sources(
        create_documents_df(spark, rows), {"a": 3, None: 1}, total_share=0.5
    )
    assert Counter(row.source for row in mixed.collect()) == {"a": 15, None: 5}


def test_empty_input(no_docs):
    assert mix_sources(no_docs, (5, 2, 1)).collect() == []
