import random
from collections import Counter

from regulars.llm.line_dedup import remove_repeated_lines
from regulars.llm.queries import deduplicated_lines
from tests.llm.corpus import create_documents_df, make_edge_case_rows, split_words


def brute_force_line_dedup(docs: list[tuple]) -> Counter:
    first_seen, results = {}, Counter()
    for doc_id, text, *_ in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        lines = [] if text is None else text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        removed = set()
        for a, b, c in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            if first_seen.setdefault((lines[a], lines[b], lines[c]), (doc_id, a)) != (
                doc_id,
                a,
            ):
                removed.update(range(a, c + 1))
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text and deduped_text, len(lines), len(removed)] += 1
    return results


def outcome(cleaned) -> Counter:
    return Counter(
        map(tuple, cleaned.select("doc_id", "text", "n_lines", "n_removed").collect())
    )


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (2, "x\na\nb\n\nc\nd\ny\na\nb\nz\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nC"),
    ]
    cleaned = {
        row.doc_id: row
        for row in remove_repeated_lines(create_documents_df(spark, rows)).collect()
    }
    assert cleaned[1].text == "a\nb\nc\nd" and cleaned[3].text == "a\nb\nC"
    assert cleaned[2].text == "x\ny\na\nb\nz"
    assert cleaned[2].removed_spans == [(1, 6), (10, 13)]


def test_random_lines_and_large_duplicate_group_match_brute_force(spark):
    rng = random.Random(0)
    lines = ["a", "b", "c", "d", "e", "e ", "", " "]
    rows = [
        (i, "\n".join(rng.choices(lines, k=rng.randint(0, 12)))) for i in range(200)
    ]
    rows += [(i, "p\nq\nr\ns") for i in range(200, 300)]
    assert outcome(
        remove_repeated_lines(create_documents_df(spark, rows))
    ) == brute_force_line_dedup(rows)


def test_sample_corpus(spark, medium_dir, sample_docs):
    assert outcome(deduplicated_lines(spark, medium_dir)) == brute_force_line_dedup(
        sample_docs
    )


def test_edge_case_rows(odd_docs):
    cleaned = remove_repeated_lines(odd_docs)
    assert outcome(cleaned) == brute_force_line_dedup(make_edge_case_rows())
    assert cleaned.columns == [*odd_docs.columns, "n_lines", "removed_spans"]


def test_docs_with_same_id_keep_one_copy_of_shared_lines(spark):
    cleaned = remove_repeated_lines(
        create_documents_df(spark, [(1, "a\nb\nc\nx"), (1, "y\na\nb\nc")])
    )
    assert sorted(row.n_removed for row in cleaned.collect()) == [0, 3]


def test_empty_input(no_docs):
    assert remove_repeated_lines(no_docs).collect() == []
