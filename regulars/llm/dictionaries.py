"""Zstandard dictionary helpers that let short strings compress about as well as long ones."""

from collections.abc import Sequence

import zstandard

COMPRESSION_LEVEL = 3
_SEGMENT_BYTES = 200
_MATCH_BYTES = 6


def train_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes, using the raw samples if there are too few."""
    try:
        trained = zstandard.train_dictionary(
            size,
            list(samples),
            k=_SEGMENT_BYTES,
            d=_MATCH_BYTES,
            level=COMPRESSION_LEVEL,
            split_point=1.0,
        )
    except zstandard.ZstdError:
        return (b" " + b"".join(samples))[:size]
    return trained.as_bytes()


def make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dict_data=dict_data, write_dict_id=False
    )


def make_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
