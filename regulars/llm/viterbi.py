"""Streaming Viterbi search for the best segmentation of a text into subword pieces."""

import math
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

from regulars.llm.vocabulary import NO_PIECE, Vocabulary

_REMEMBERED_FRONTIERS = 200_000
_MAX_CACHED_STEPS = 1 << 16

# A *frontier* is the state needed to continue the search from a boundary. It is a tuple of:
# - cached transitions: the next frontier for each character. These recur throughout a corpus.
# - the window: the suffix that may still start a piece, so it is shorter than the longest piece.
# - for each boundary in the window, its best path's score (relative to this one's) and last piece.
# - the backpointer: the length of the last piece, and its packed ids.
_Frontier = tuple[dict, str, tuple[tuple[float, int], ...], int, bytes]
_FOLLOWING, _WINDOW, _LENGTH = 0, 1, 3


def _pack_ids(*ids: int) -> bytes:
    return array("i", ids).tobytes()


class Viterbi:
    """Finds the highest-scoring segmentation, breaking ties in favour of the longer last piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._step_score = lru_cache(_MAX_CACHED_STEPS)(vocabulary.step_score)
        self._path_end = lru_cache(None)(
            lambda piece: (((0.0, piece),), _pack_ids(piece))
        )
        self._start: _Frontier = ({}, "", ((0.0, NO_PIECE),), 0, b"")
        self._frontiers: dict[tuple, _Frontier] = {}

    def stream_ids(self, chars: Iterable[str]) -> Iterator[bytes]:
        """Incrementally yield the best path through normalised text as chunks of packed ids.

        ``lattice`` holds the boundaries since the last commit. After each window-sized chunk, the
        paths ending in the window are backtracked, and everything before their convergence point is
        committed. Checks back off while the paths don't converge, which keeps the runtime linear.
        """
        chars = iter(chars)
        frontier = self._start
        chunk_size = self._vocabulary.longest
        lattice = [frontier]
        while True:
            expected_length = len(lattice) + chunk_size
            for char in islice(chars, chunk_size):
                frontier = frontier[_FOLLOWING].get(char) or self._advance(
                    frontier, char
                )
                lattice.append(frontier)
            if len(lattice) < expected_length:
                yield _backtrack_ids(lattice, len(lattice) - 1)
                return
            convergence_point = _find_convergence_point(lattice)
            yield _backtrack_ids(lattice, convergence_point)
            del lattice[:convergence_point]
            chunk_size = max(self._vocabulary.longest, len(lattice))

    def _advance(self, frontier: _Frontier, char: str) -> _Frontier:
        """Run one Viterbi step, selecting the best path whose last piece ends with ``char``."""
        vocabulary = self._vocabulary
        transitions, window, best_paths, _, _ = frontier
        window += char
        while (candidates := vocabulary.endings.get(window)) is None:
            window = window[1:]

        best_score = -math.inf
        for candidate, size in candidates:
            score, last_piece = best_paths[-size]
            if (total := score + self._step_score(last_piece, candidate)) > best_score:
                best_score, piece, length = total, candidate, size
                if vocabulary.is_bpe:
                    break
        if char not in vocabulary.ids and vocabulary.unknown_score > best_score:
            best_score, piece, length = vocabulary.unknown_score, NO_PIECE, 1
        current_path, ids = self._path_end(piece)
        if piece == NO_PIECE:
            ids = self._unknown_ids(
                char, frontier[_LENGTH] and best_paths[-1][1] == NO_PIECE
            )

        # A window that is a complete piece but not a prefix of a longer one can't be extended.
        while window not in vocabulary.unfinished:
            window = window[1:]
        best_paths = best_paths[len(best_paths) - len(window) :]
        if best_score:
            best_paths = tuple(
                (score - best_score, last_piece) for score, last_piece in best_paths
            )

        if len(self._frontiers) >= _REMEMBERED_FRONTIERS:
            self._forget()
        state = (sys.intern(window), best_paths + current_path, length, ids)
        transitions[char] = self._frontiers.setdefault(state, ({}, *state))
        return transitions[char]

    def _unknown_ids(self, char: str, follows_unknown: bool) -> bytes:
        if self._vocabulary.byte_ids:
            return _pack_ids(
                *(self._vocabulary.byte_ids[byte] for byte in char.encode())
            )
        return b"" if follows_unknown else _pack_ids(self._vocabulary.unknown_id)

    def _forget(self) -> None:
        """Clear the frontier cache, breaking the reference cycles between frontiers."""
        for frontier in (self._start, *self._frontiers.values()):
            frontier[_FOLLOWING].clear()
        self._frontiers.clear()


def _find_convergence_point(lattice: list[_Frontier]) -> int:
    """Return the last boundary shared by the best paths to every boundary in the window."""
    boundary = len(lattice) - 1
    survivors = set(range(boundary - len(lattice[-1][_WINDOW]), boundary + 1))
    while len(survivors) > 1:
        if boundary in survivors:
            survivors.remove(boundary)
            survivors.add(boundary - lattice[boundary][_LENGTH])
        boundary -= 1
    return survivors.pop()


def _backtrack_ids(lattice: list[_Frontier], boundary: int) -> bytes:
    reversed_ids = []
    while boundary:
        _, _, _, length, ids = lattice[boundary]
        reversed_ids.append(ids)
        boundary -= length
    return b"".join(reversed_ids[::-1])
