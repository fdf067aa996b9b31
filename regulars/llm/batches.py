"""Arrow and NumPy helpers for processing batches of rows within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges of total size up to ``limit``, or of one oversized item."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, max_end, side="right")))
        yield start, stop
        start = stop


def iter_text_batches(
    texts: pa.Array, batch_bytes: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (offset, slice) batches of about ``batch_bytes`` each. Nulls become empty strings."""
    texts = texts.fill_null("")
    for start, stop in bounded_ranges(pc.binary_length(texts).to_numpy(), batch_bytes):
        yield start, texts[start:stop]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column starts a new run. Columns must have equal length."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def group_indices_by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct bucket with its row indices in ascending order."""
    order = np.argsort(buckets, kind="stable")
    run_starts = find_run_starts(buckets[order])
    return zip(buckets[order[run_starts]].tolist(), np.split(order, run_starts[1:]))


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each group size."""
    sizes = sizes.astype(np.int64)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


class TokenizedTexts:
    """The words of a batch of non-null texts, flattened and indexed consecutively across texts."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        self.values = tokens.filter(is_word).view(pa.binary())
        self.text_numbers = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        self.counts = np.bincount(self.text_numbers, minlength=len(texts))
        self.firsts = np.cumsum(self.counts) - self.counts

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words of each non-empty range, joined by single spaces."""
        all_words = pa.ListArray.from_arrays([0, len(self.values)], self.values)
        joined = pc.binary_join(all_words, b" ")[0].as_py()
        offsets = np.append(0, np.cumsum(pc.binary_length(self.values).to_numpy() + 1))
        return (
            joined[a:b]
            for a, b in zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
        )
