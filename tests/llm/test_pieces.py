import os
import random
import struct
from array import array
from itertools import cycle, islice

import pytest
from pyspark.sql import functions as F

from regulars.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from regulars.llm.queries import document_tokens
from regulars.llm.vocabulary import Vocabulary
from regulars.llm.viterbi import Viterbi
from tests.llm.corpus import create_documents_df, make_edge_case_rows


@pytest.fixture(scope="module")
def bpe(spark) -> Vocabulary:
    return load_vocabulary(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def build_unigram_model(scores: dict[str, float]) -> Vocabulary:
    """Build a vocabulary from a hand-encoded model protobuf with ``<unk>`` and synthetic scores."""

    def encode_field(field_number: int, value: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(value)]) + value

    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in scores.items()
    ]
    return Vocabulary(b"".join(encode_field(1, piece) for piece in pieces))


def encode_streaming(text: str, viterbi: Viterbi, processor) -> list[int]:
    normalized = processor.normalize(text).replace("▁", " ")
    return array("i", b"".join(viterbi.stream_ids(normalized))).tolist()


@pytest.mark.parametrize("seed", range(5))
def test_unigram_encoding_matches_sentencepiece_up_to_ties(seed):
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("ab▁", k=rng.randint(1, 5))) for _ in range(60)}
    vocabulary = build_unigram_model(
        {p: -rng.uniform(1, 12) for p in sorted(pieces | {*"ab▁", "ac"})}
    )
    viterbi = Viterbi(vocabulary)
    processor = vocabulary.processor()
    for length in range(0, 300, 3):
        text = "".join(rng.choices("ab c?", [9, 9, 3, 1, 1], k=length))
        # Ignore order: permutations of the same pieces tie, and float rounding breaks the tie.
        assert sorted(encode_streaming(text, viterbi, processor)) == sorted(
            processor.encode(text)
        )


def test_bpe_encoding_matches_sentencepiece_with_frontier_cache_eviction(
    bpe, monkeypatch
):
    monkeypatch.setattr("regulars.llm.viterbi._REMEMBERED_FRONTIERS", 5000)
    rng = random.Random(0)
    viterbi = Viterbi(bpe)
    processor = bpe.processor()
    fragments = [
        *bpe.ids,
        *[" ", "  ", " " * 21, "\n", "😀", "\U0010fffd", "aaa", "===", "00"] * 800,
    ]
    for _ in range(1500):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 25)))
        assert encode_streaming(text, viterbi, processor) == processor.encode(text)


def test_streams_ids_with_bounded_lookahead(bpe):
    chars_read = 0

    def generate_chars():
        nonlocal chars_read
        for chars_read, char in enumerate(cycle("internationalization"), 1):
            yield char

    ids = array("i", b"".join(islice(Viterbi(bpe).stream_ids(generate_chars()), 2000)))
    assert chars_read - sum(len(bpe.pieces[i]) for i in ids) <= 4 * bpe.longest


def test_sample_corpus(spark, medium_dir, sample_docs, bpe):
    texts = {row.doc_id: row.text for row in sample_docs}
    processor = bpe.processor()
    rows = document_tokens(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == processor.encode(texts[row.doc_id])
        assert row.round_trip and row.n_tokens == len(row.token_ids)


def test_edge_case_rows_round_trip(odd_docs, no_docs, bpe):
    decoded = decode_pieces(F.col("token_ids"), bpe).alias("decoded")
    rows = encode_pieces(odd_docs, bpe).select("*", decoded).collect()
    assert len(rows) == len(make_edge_case_rows())
    processor = bpe.processor()
    for row in rows:
        assert row.decoded == row.text and row.round_trip
        assert row.token_ids == (
            None if row.text is None else processor.encode(row.text)
        )
    assert encode_pieces(no_docs, bpe).select(decoded).collect() == []


def test_whitespace_marker_does_not_round_trip(spark, bpe):
    row = encode_pieces(create_documents_df(spark, [(1, "a▁b")]), bpe).first()
    assert row.token_ids == bpe.processor().encode("a b") and not row.round_trip


def test_decodes_control_and_invalid_ids(spark, bpe):
    word_id = bpe.ids[" the"]
    invalid_byte_id = bpe.byte_ids[0xFF]
    rows = [
        ([1, word_id, 2],),
        ([word_id, invalid_byte_id],),
        ([word_id, None],),
        ([word_id, -1],),
        ([word_id, 10**6],),
    ]
    texts = spark.createDataFrame(rows, "ids array<int>").select(
        decode_pieces(F.col("ids"), bpe)
    )
    assert [row[0] for row in texts.collect()] == ["the", "the�", *["the ⁇ "] * 3]
