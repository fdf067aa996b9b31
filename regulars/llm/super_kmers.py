"""Word-level super-k-mer extraction and duplicate detection for substring deduplication.

A window's *minimiser* is the minimum hash of its word n-grams. Adjacent windows usually share it,
and such a run, a *super-k-mer*, is stored as one string only slightly longer than a window. Equal
windows have equal minimisers, so they map to the same bucket (Deorowicz et al., "KMC 2", 2015).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from regulars.llm.batches import (
    TokenizedTexts,
    positions_within_groups,
    find_run_starts,
    sliding_reduce,
)

# Location of a run of consecutive windows: document key, index of the first word, and window count.
KEY_FIELDS = ("unnamed", "id", "digest")
LOCATION_DTYPE = np.dtype(
    [
        ("unnamed", "?"),
        ("id", "<i8"),
        ("digest", "<i8"),
        ("start", "<i4"),
        ("windows", "u1"),
    ]
)
_MAX_RUN_LENGTH = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Runs:
    """A batch of super-k-mers, each with its location and space-joined words."""

    places: np.ndarray
    strings: pa.Array

    @classmethod
    def joined(cls, *parts: "Runs") -> "Runs":
        locations = np.concatenate([part.places for part in parts])
        return cls(locations, pa.concat_arrays([part.strings for part in parts]))

    def take(self, indices: np.ndarray) -> "Runs":
        return Runs(self.places[indices], self.strings.take(indices))


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 29) + right


def extract_super_kmers(
    keys: pa.StructArray,
    texts: pa.Array,
    window: int,
    ngram_size: int,
    hot_minimisers: np.ndarray,
) -> tuple[Runs, np.ndarray]:
    """Return all super-k-mers in ``texts`` and their routing hashes.

    The routing hash is the minimiser over ``ngram_size``-word n-grams. For ``hot_minimisers``, the
    hash of the whole window is used instead, which reduces skew and still co-locates equal windows.
    """
    words = TokenizedTexts(texts)
    encoded = words.values.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, unique_words), np.uint64)
    hashes = hashes[encoded.indices.to_numpy()]

    windows_per_text = np.maximum(words.counts - window + 1, 0)
    starts = np.repeat(words.firsts, windows_per_text) + positions_within_groups(
        windows_per_text
    )
    routing_hashes = sliding_reduce(
        sliding_reduce(hashes, ngram_size, _combine_hashes),
        window - ngram_size + 1,
        np.minimum,
    )[starts]
    if len(hot_minimisers):
        is_hot = np.isin(routing_hashes, hot_minimisers)
        routing_hashes[is_hot] = sliding_reduce(hashes, window, _combine_hashes)[
            starts[is_hot]
        ]

    run_lengths = np.diff(
        find_run_starts(routing_hashes, words.text_numbers[starts]), append=len(starts)
    )
    run_starts = np.flatnonzero(
        positions_within_groups(run_lengths) % _MAX_RUN_LENGTH == 0
    )
    word_offsets = starts[run_starts]
    window_counts = np.diff(run_starts, append=len(starts))
    text_idx = words.text_numbers[word_offsets]

    locations = np.empty(len(run_starts), LOCATION_DTYPE)
    for field in KEY_FIELDS:
        locations[field] = keys.field(field).to_numpy(zero_copy_only=False)[text_idx]
    locations["start"], locations["windows"] = (
        word_offsets - words.firsts[text_idx],
        window_counts,
    )
    strings = words.phrases(word_offsets, word_offsets + window_counts + window - 1)
    return (
        Runs(locations, pa.array(strings, pa.binary(), size=len(run_starts))),
        routing_hashes[run_starts],
    )


def deduplicate_runs(runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct run's first occurrence and the locations of later ones."""
    first_idx, duplicate_idx = _split_first_and_duplicates(
        runs.strings.dictionary_encode().indices.to_numpy(), runs.places
    )
    return first_idx, runs.places[duplicate_idx]


def find_duplicate_windows(runs: Runs, window: int) -> np.ndarray:
    """Return the locations of windows that duplicate an earlier window in ``runs``."""
    words = TokenizedTexts(runs.strings.view(pa.string()))
    codes = words.values.dictionary_encode().indices.to_numpy()
    window_counts = runs.places["windows"]
    starts = np.repeat(words.firsts, window_counts) + positions_within_groups(
        window_counts
    )

    # Filter out unique windows by sorting their hashes, then sort the rest by their exact words.
    starts = starts[
        _is_duplicated(
            sliding_reduce(codes.astype(np.uint64), window, _combine_hashes)[starts]
        )
    ]
    if not len(starts):
        return runs.places[:0]
    window_keys = (
        sliding_window_view(codes, window)[starts]
        .view(f"V{codes.itemsize * window}")
        .ravel()
    )
    run_idx = words.text_numbers[starts]
    locations = runs.places[run_idx]
    locations["start"] += starts - words.firsts[run_idx]
    _, duplicate_idx = _split_first_and_duplicates(
        np.unique(window_keys, return_inverse=True)[1], locations
    )

    run_starts = find_run_starts(starts[duplicate_idx] - np.arange(len(duplicate_idx)))
    merged = locations[duplicate_idx[run_starts]]
    merged["windows"] = np.diff(run_starts, append=len(duplicate_idx))
    return merged


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    _, group_ids, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[group_ids] > 1


def _split_first_and_duplicates(
    group_ids: np.ndarray, locations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of each group's first occurrence and of all later occurrences.

    Extra entries at a group's earliest location come from duplicate rows and appear in neither.
    """
    is_first = np.bincount(group_ids)[group_ids] == 1
    candidates = np.flatnonzero(~is_first)
    sort_keys = [
        group_ids[candidates],
        *(locations[field][candidates] for field in (*KEY_FIELDS, "start")),
    ]
    order = np.lexsort(sort_keys[::-1])
    sort_keys, candidates = [key[order] for key in sort_keys], candidates[order]
    group_starts = find_run_starts(sort_keys[0])
    first_in_group = np.repeat(
        group_starts, np.diff(group_starts, append=len(candidates))
    )
    is_duplicate = np.any([key != key[first_in_group] for key in sort_keys], axis=0)
    is_first[candidates[group_starts]] = True
    return np.flatnonzero(is_first), np.sort(candidates[is_duplicate])
