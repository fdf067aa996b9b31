"""Corpus-wide substring deduplication using super-k-mer partitioning.

Documents are split into super-k-mers, which are compressed and shuffled into buckets by minimiser.
Each bucket finds duplicate windows by sorting on their exact words rather than a hash, and their
locations are joined back to the documents. The bucket count scales with the corpus size, and two
measures limit skew:

- Identical super-k-mers are deduplicated per chunk before the shuffle, keeping the earliest, and
  again as they reach a bucket. Large duplicate groups and boilerplate therefore don't accumulate.
- Hot minimisers, which a sample shows to have many distinct super-k-mers, are split by window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import group_indices_by_bucket, iter_text_batches
from regulars.llm.dictionaries import (
    make_compressor,
    make_decompressor,
    train_dictionary,
)
from regulars.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    covered_count,
    let,
    matches,
    merge_spans,
    remove_spans,
    span,
)
from regulars.llm.rows import KEY_TYPE, document_key, hash_sample, join_findings
from regulars.llm.super_kmers import (
    KEY_FIELDS,
    LOCATION_DTYPE,
    Runs,
    deduplicate_runs,
    extract_super_kmers,
    find_duplicate_windows,
)
from regulars.session import shuffle_partitions, staged

MINIMISER_WORDS = 4

# Capped because hot minimisers are sent to every task. Any minimiser beyond the cap accounts for
# less than a millionth of the text.
MAX_HOT_MINIMISERS = 1 << 20

_BUCKETS_PER_TASK = 64
_SPLIT_BATCH_BYTES = 2 << 20
_PACKED_BYTES = 10 << 20
_DICTIONARY_BYTES = 110 << 10
_DICTIONARY_SAMPLES = 20_000
_LONGEST_SAMPLE_BYTES = 1024


@dataclass(frozen=True)
class RoutingConfig:
    """Settings to extract, bucket and compress super-k-mers. Only ``window`` affects the result."""

    window: int
    buckets: int
    bucket_bytes: int
    hot: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    dictionary: bytes = b""

    def _runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[Runs, np.ndarray]]:
        ngram_size = min(MINIMISER_WORDS, self.window)
        for batch in batches:
            for offset, texts in iter_text_batches(batch["text"], _SPLIT_BATCH_BYTES):
                keys = batch["key"].slice(offset, len(texts))
                yield extract_super_kmers(
                    keys, texts, self.window, ngram_size, self.hot
                )

    def _lots(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[Runs, np.ndarray]]:
        """Buffer ``_runs`` into larger chunks to catch more duplicates and build larger packets."""
        parts, hashes = [], []
        for runs, routing_hashes in self._runs(batches):
            parts.append(runs)
            hashes.append(routing_hashes)
            if sum(part.strings.nbytes for part in parts) >= _PACKED_BYTES:
                chunk, parts, hashes = (
                    (Runs.joined(*parts), np.concatenate(hashes)),
                    [],
                    [],
                )
                yield chunk
        if parts:
            yield Runs.joined(*parts), np.concatenate(hashes)

    def spell_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, minimisers in self._runs(batches):
            yield pa.record_batch(
                {"minimiser": minimisers.view(np.int64), "string": runs.strings}
            )

    def packets(self, keyed_docs: DataFrame) -> DataFrame:
        """Convert ``key`` and ``text`` rows to compressed super-k-mer packets with a ``bucket``.

        A run's bucket depends on the other runs in its chunk, so the rows are sorted first. A task
        retried after executor loss then sends the same data to each bucket.
        """
        sorted_docs = keyed_docs.sortWithinPartitions("key")
        return sorted_docs.mapInArrow(
            self._pack, "bucket int, places binary, strings binary"
        )

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a compressed row per chunk and bucket. Known duplicates are sent without strings."""
        compress = make_compressor(self.dictionary).compress
        for runs, routing_hashes in self._lots(batches):
            first_idx, duplicates = deduplicate_runs(runs)
            strings = runs.strings.to_numpy(zero_copy_only=False)
            packets = [
                (
                    bucket,
                    runs.places[first_idx[idx]],
                    compress(b"\n".join(strings[first_idx[idx]])),
                )
                for bucket, idx in group_indices_by_bucket(
                    routing_hashes[first_idx] % self.buckets
                )
            ]
            if len(duplicates):
                packets.append(
                    (hash(duplicates[0].item()) % self.buckets, duplicates, None)
                )
            yield pa.record_batch(
                {
                    "bucket": pa.array([p[0] for p in packets], pa.int32()),
                    "places": pa.array(
                        [compress(p[1].tobytes()) for p in packets], pa.binary()
                    ),
                    "strings": pa.array([p[2] for p in packets], pa.binary()),
                }
            )

    def count(self, packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the word spans covered by duplicate windows in one bucket."""
        decompress = make_decompressor(self.dictionary).decompress
        seen = Runs(np.zeros(0, LOCATION_DTYPE), pa.array([], pa.binary()))
        for batch in packets:
            for offset, strings in iter_text_batches(
                batch["strings"], self.bucket_bytes
            ):
                locations = batch["places"].slice(offset, len(strings))
                is_known_duplicate = pc.equal(pc.binary_length(strings), 0)
                yield self._spans(
                    _unpack_locations(locations.filter(is_known_duplicate), decompress)
                )

                new_locations = _unpack_locations(
                    locations.filter(pc.invert(is_known_duplicate)), decompress
                )
                texts = pa.array(
                    [decompress(s) for s in strings.to_pylist() if s], pa.binary()
                )
                seen = Runs.joined(
                    seen, Runs(new_locations, pc.split_pattern(texts, "\n").flatten())
                )
                first_idx, duplicates = deduplicate_runs(seen)
                seen = seen.take(first_idx)
                yield self._spans(duplicates)
        yield self._spans(find_duplicate_windows(seen, self.window))

    def _spans(self, locations: np.ndarray) -> pa.RecordBatch:
        keys = pa.StructArray.from_arrays(
            [locations[name].copy() for name in KEY_FIELDS], KEY_FIELDS
        )
        starts = locations["start"].copy()
        ends = starts + locations["windows"] + (self.window - 1)
        return pa.record_batch({"key": keys, "start": starts, "end": ends})


def _unpack_locations(
    packed: pa.Array, decompress: Callable[[bytes], bytes]
) -> np.ndarray:
    return np.frombuffer(b"".join(map(decompress, packed.to_pylist())), LOCATION_DTYPE)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    bucket_bytes: int = 2 << 20,
    sample_share: float = 0.002,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Duplicates are detected on the original input. Every row is returned with its remaining
    ``text``, in which each word keeps its trailing whitespace, plus ``n_words``, ``n_removed`` and
    ``removed_spans`` (zero-based word indices, end exclusive). Null texts and texts shorter than a
    window are unchanged. Duplicate rows all get the same result.

    One bucket is created per ``bucket_bytes`` of text. ``sample_share`` is the fraction of
    documents sampled to find hot minimisers and train the compression dictionary. Neither affects
    the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = docs.select(document_key().alias("key"), "text")
    routing = _plan_routing(keyed_docs, window, bucket_bytes, sample_share)

    def find_duplicate_spans(
        packets: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return routing.count(packets)

    # Assign buckets round-robin. Hash partitioning so few would give some tasks twice the work.
    num_tasks = max(
        shuffle_partitions(docs.sparkSession), routing.buckets // _BUCKETS_PER_TASK
    )
    spans = (
        routing.packets(keyed_docs)
        .repartitionById(min(num_tasks, routing.buckets), "bucket")
        .groupBy("bucket")
        .applyInArrow(find_duplicate_spans, f"key {KEY_TYPE}, start int, end int")
        .groupBy("key")
        .agg(F.collect_set(span(F.col("start"), F.col("end"))).alias("spans"))
        .withColumn("found", merge_spans(F.sort_array("spans")))
    )
    return join_findings(docs, spans, _remove_word_spans)


def _plan_routing(
    keyed_docs: DataFrame, window: int, bucket_bytes: int, sample_share: float
) -> RoutingConfig:
    text_bytes = keyed_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    routing = RoutingConfig(window, text_bytes // bucket_bytes + 1, bucket_bytes)
    sampled_runs = keyed_docs.sample(sample_share, seed=0).mapInArrow(
        routing.spell_out, "minimiser long, string binary"
    )
    with staged(sampled_runs.distinct()) as sample:
        hot_minimisers = (
            sample.groupBy("minimiser")
            .agg(F.sum(F.length("string")).alias("bytes"))
            .filter(F.col("bytes") > bucket_bytes * sample_share)
            .orderBy(F.desc("bytes"))
            .limit(MAX_HOT_MINIMISERS)
            .toArrow()
        )
        short_runs = sample.filter(F.length("string") <= _LONGEST_SAMPLE_BYTES)
        examples = hash_sample(short_runs, "string", _DICTIONARY_SAMPLES).toArrow()
    return replace(
        routing,
        hot=hot_minimisers["minimiser"].to_numpy().view(np.uint64),
        dictionary=train_dictionary(examples["string"].to_pylist(), _DICTIONARY_BYTES),
    )


def _remove_word_spans(spans: Column) -> Column:
    def build_result(words_with_whitespace: Column) -> Column:
        remaining_text = F.concat_ws("", remove_spans(words_with_whitespace, spans))
        return F.struct(
            F.when(F.size(spans) > 0, remaining_text)
            .otherwise(F.col("text"))
            .alias("text"),
            F.size(words_with_whitespace).cast("long").alias("n_words"),
            covered_count(spans).alias("n_removed"),
            spans.alias("removed_spans"),
        )

    return let(
        matches(F.col("text"), f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), build_result
    )
