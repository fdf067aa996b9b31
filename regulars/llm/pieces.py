"""SentencePiece encoding (by streaming Viterbi search) and decoding.

The ``sentencepiece`` package is used only to load the model's pieces and normalise text. Both
operators work row by row, without a shuffle, so ties and duplicate rows need no special handling.
"""

import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.batches import bounded_ranges, iter_text_batches
from regulars.llm.rows import with_struct_fields
from regulars.llm.vocabulary import SPACE_SIGN, Vocabulary
from regulars.llm.viterbi import Viterbi

DEFAULT_MODEL = "piece_bpe_32k.model"

_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64
_ENCODE_BATCH_BYTES = 1 << 20
_DECODE_BATCH_IDS = 1 << 18


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a model from any Spark-readable path, defaulting to the one in ``TOKENIZER_DIR``."""
    if path:
        return Vocabulary(
            bytes(spark.read.format("binaryFile").load(path).first().content)
        )
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as model_file:
        return Vocabulary(model_file.read())


class _Encoder(dict):
    """Text encoder that doubles as a bounded cache from words to packed token ids.

    Words can be encoded independently: when no piece spans a word boundary, every Viterbi path
    passes through it regardless of the preceding text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.normalize = vocabulary.processor().normalize
        self.words = vocabulary.word_pattern.findall
        self.search = Viterbi(vocabulary)

    def __missing__(self, word: str) -> bytes:
        ids = b"".join(self.search.stream_ids(word))
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array, is_null: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), [0]
        for raw in texts.cast(pa.binary()).to_pylist():
            text = self.normalize(raw.decode(errors="replace")).replace(SPACE_SIGN, " ")
            ids.frombytes(b"".join(map(self.__getitem__, self.words(text))))
            offsets.append(len(ids))
        values = pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)])
        return pa.ListArray.from_arrays(offsets, values, mask=is_null)


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self.surfaces = pa.array(vocabulary.surfaces(), pa.binary())
        self.unknown_id = vocabulary.unknown_id
        self.has_prefix = vocabulary.adds_prefix

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = token_ids.flatten().fill_null(self.unknown_id).to_numpy().copy()
        flat_ids[(flat_ids < 0) | (flat_ids >= len(self.surfaces))] = self.unknown_id
        offsets = [
            0,
            *pc.list_value_length(token_ids).fill_null(0).to_numpy().cumsum().tolist(),
        ]
        pieces = pa.ListArray.from_arrays(
            offsets, self.surfaces.take(flat_ids), mask=token_ids.is_null()
        )
        texts = pc.binary_join(pieces, b"")
        if not self.has_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each full text, adding ``token_ids`` (without BOS or EOS tokens) and ``n_tokens``.

    The ids are decoded in the same pass, and ``round_trip`` records whether the result exactly
    matches the input. Null texts get null ids and 0 tokens; empty texts get an empty array.
    Out-of-vocabulary characters use byte fallback if the model has byte pieces; otherwise each run
    of them becomes a single unknown id.
    """
    decoder = _Decoder(vocabulary)

    @F.arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        for batch in batches:
            for offset, texts in iter_text_batches(batch, _ENCODE_BATCH_BYTES):
                ids = encoder.encode(texts, batch.slice(offset, len(texts)).is_null())
                counts = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
                round_trip = pc.equal(
                    decoder.decode(ids), texts.cast(pa.binary())
                ).fill_null(True)
                names = ["token_ids", "n_tokens", "round_trip"]
                yield pa.StructArray.from_arrays([ids, counts, round_trip], names)

    return with_struct_fields(docs, encode("text"))


def decode_pieces(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to the original text as normalised by the model.

    U+2581 becomes a space with every model. Null input returns null. Null or out-of-range ids are
    treated as the unknown id, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = _Decoder(vocabulary)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for start, stop in bounded_ranges(lengths, _DECODE_BATCH_IDS):
                yield decoder.decode(batch[start:stop])

    return F.make_valid_utf8(decode(token_ids).cast("string"))
