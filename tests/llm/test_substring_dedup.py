import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from regulars.llm.queries import deduplicated_passages
from regulars.llm.rows import document_key
from regulars.llm.substring_dedup import RoutingConfig, remove_repeated_passages
from regulars.llm.super_kmers import extract_super_kmers
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_substring_dedup(docs: list[tuple], window: int = 20) -> Counter:
    first_seen, results = {}, Counter()
    for doc_id, text, *_ in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        words, removed_offsets = split_words(text), set()
        for offset in range(len(words) - window + 1):
            if first_seen.setdefault(
                " ".join(words[offset : offset + window]), (doc_id, offset)
            ) != (doc_id, offset):
                removed_offsets.update(range(offset, offset + window))
        cleaned_text = " ".join(
            word for offset, word in enumerate(words) if offset not in removed_offsets
        )
        results[doc_id, len(words), len(removed_offsets), cleaned_text] += 1
    return results


def outcome(cleaned_df) -> Counter:
    rows = cleaned_df.collect()
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text))) for r in rows
    )


def test_sample_corpus_matches_brute_force(spark, medium_dir, sample_docs):
    actual = {
        tuple(row[:4]) for row in deduplicated_passages(spark, medium_dir).collect()
    }
    assert actual == {
        (*id_and_counts, hashlib.sha256(cleaned_text.encode()).hexdigest())
        for *id_and_counts, cleaned_text in brute_force_substring_dedup(sample_docs)
    }


def test_removes_20_word_duplicate_but_keeps_19_word_duplicate(spark):
    shared_words = [f"w{i}" for i in range(20)]
    rows = [
        (5, " ".join(shared_words)),
        (7, "first\n" + "\t".join(shared_words) + " last"),
        (9, " ".join(shared_words[1:])),
    ]
    cleaned_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(create_documents_df(spark, rows)).collect()
    }
    assert (cleaned_by_id[7].text, cleaned_by_id[7].removed_spans) == (
        "first\nlast",
        [(1, 21)],
    )
    assert (cleaned_by_id[5].text, cleaned_by_id[9].text) == (rows[0][1], rows[2][1])


@pytest.mark.parametrize("window, sample_share", [(2, 0.0), (9, 1.0), (20, 0.5)])
def test_small_vocabulary_with_many_duplicates_and_small_buckets(
    spark, configure, window, sample_share
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    rng = random.Random(window)
    rows = [
        (i, " ".join(rng.choices("ab", [5, 1], k=rng.randint(0, 70))))
        for i in range(150)
    ]
    rows += [
        (i, f"{generate_text(i, i % 4)} {generate_text(0, 50)}")
        for i in range(150, 230)
    ]
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, 2000, sample_share
    )
    assert outcome(cleaned_df) == brute_force_substring_dedup(rows, window)


def test_super_kmers_cover_each_window_once_and_hot_minimiser_is_redistributed():
    text = generate_text(0, 3000)
    keys = pa.array([{"unnamed": False, "id": 1, "digest": 0}])
    super_kmers, routing_keys = extract_super_kmers(
        keys, pa.array([text]), 20, 4, np.zeros(0, np.uint64)
    )
    assert super_kmers.places["windows"].sum() == 2981 and len(routing_keys) < 2981 / 7
    for span, span_bytes in zip(super_kmers.places, super_kmers.strings.to_pylist()):
        end = span["start"] + int(span["windows"]) + 19
        assert span_bytes.decode() == " ".join(text.split()[span["start"] : end])

    longest_index = super_kmers.places["windows"].argmax()
    _, redistributed_keys = extract_super_kmers(
        keys, pa.array([text]), 20, 4, routing_keys[[longest_index]]
    )
    assert (
        len(set(redistributed_keys) - set(routing_keys))
        == super_kmers.places["windows"][longest_index]
    )


def test_retried_task_emits_same_packets_regardless_of_row_order(spark):
    rows = [(i, generate_text(i % 3, 60)) for i in range(12)]
    routing = RoutingConfig(window=20, buckets=101, bucket_bytes=2000)

    def collect_packets(input_rows: list[tuple]) -> list:
        keyed_df = (
            create_documents_df(spark, input_rows)
            .coalesce(1)
            .select(document_key().alias("key"), "text")
        )
        return routing.packets(keyed_df).collect()

    assert collect_packets(rows) == collect_packets(rows[::-1])


def test_edge_case_rows(odd_docs):
    cleaned_df = remove_repeated_passages(odd_docs)
    assert outcome(cleaned_df) == brute_force_substring_dedup(make_edge_case_rows())
    assert cleaned_df.filter("doc_id = 1").first().text is None


def test_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
