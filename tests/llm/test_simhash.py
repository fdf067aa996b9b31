import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from regulars.llm.pivots import PIVOTS, link_fingerprints, find_near_pairs
from regulars.llm.queries import simhash_groups
from regulars.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def brute_force_simhash_dedup(docs: list[tuple]) -> Counter:
    doc_fingerprints = [(doc[0], compute_reference_fingerprint(doc[1])) for doc in docs]
    fingerprints = list({fp for _, fp in doc_fingerprints})
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )

    def get_min_doc_id(fp: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other_fp in doc_fingerprints
                if other_fp in components[fp] and doc_id is not None
            ),
            default=None,
        )

    return Counter((doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints)


def generate_clustered_fingerprints() -> list[int]:
    """Generate sparse clusters, a dense cluster, and one differing only by swaps within bit pairs."""
    rng = random.Random(0)
    fingerprints = set()
    for n_variable_bits, cluster_size in [(64, 6)] * 40 + [(14, 150)]:
        centre, bits = rng.getrandbits(64), rng.sample(range(64), n_variable_bits)
        for _ in range(cluster_size):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            )
    midpoint = int(PIVOTS[0]) ^ int("01" * 32, 2)
    fingerprints |= {
        midpoint ^ sum(3 << 2 * i for i in rng.sample(range(9), n % 4))
        for n in range(150)
    }
    return [fp - (fp >> 63 << 64) for fp in fingerprints]


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_pivot_table_finds_all_near_pairs(distance):
    fingerprints = np.array(generate_clustered_fingerprints())
    batches = find_near_pairs(fingerprints, np.zeros(len(fingerprints), int), distance)
    actual = [
        tuple(sorted(pair))
        for pairs in batches
        for pair in fingerprints[pairs].T.tolist()
    ]
    assert sorted(actual) == sorted(
        find_near_duplicate_pairs(fingerprints.tolist(), distance)
    )


@pytest.mark.parametrize("distance, cell_rows", [(1, 8), (2, 40), (3, 2048)])
def test_split_and_tiled_cells_preserve_connected_components(
    spark, distance, cell_rows
):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, cell_rows).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_sample_corpus_matches_brute_force(spark, medium_dir, sample_docs):
    actual = set(map(tuple, simhash_groups(spark, medium_dir).collect()))
    assert actual == {
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in brute_force_simhash_dedup(sample_docs)
    }


def test_large_groups_of_exact_and_near_duplicates(spark, as_if_huge):
    rows = [
        (i, f"{generate_text(0, 600)} {generate_text(i, i % 3)}") for i in range(120)
    ]
    actual = near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert Counter(
        (doc_id, fp % 2**64, min_id) for doc_id, fp, min_id in actual
    ) == brute_force_simhash_dedup(rows)


def test_edge_case_rows(odd_docs):
    expected = brute_force_simhash_dedup(make_edge_case_rows())
    actual = near_duplicate_groups(odd_docs).collect()
    assert (
        Counter((doc_id, fp % 2**64, min_id) for doc_id, fp, min_id in actual)
        == expected
    )

    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    representative_ids = {min_id for *_, min_id in expected}
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        representative_ids
    )


def test_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
