"""Inverted list scan that prunes most candidates after reading only a few dimensions.

After a random rotation, a vector's leading dimensions are an unbiased sample of all of them. Their
share of a squared distance follows a beta distribution, so a partial distance gives a hypothesis
test of whether the full distance is within a threshold (Gao and Long, "High-Dimensional Approximate
Nearest Neighbor Search: with Reliable and Efficient Distance Comparison Operations", 2023).

Distances are between L2-normalized vectors. The inner product of ``x`` and ``q`` exceeds ``t`` if
and only if their squared distance after normalization is below ``2 - 2 t / (|q| |x|)``.
"""

from dataclasses import dataclass

import numpy as np

_NO_ID = np.iinfo(np.int64).max
_QUANTILE_SAMPLES = 200_000
_ROUNDING_TOLERANCE = 1e-5
_LIST_BATCH_ROWS = 256
_BATCH_CELLS = 1 << 22


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class RotatedVectors:
    """Original vectors and their normalized, rotated forms split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]


@dataclass(frozen=True)
class BlockTests:
    """Per-block rotation columns and pruning thresholds, as fractions of the squared distance."""

    rotations: list[np.ndarray]
    shares: list[float]

    @classmethod
    def draw(
        cls, dimensions: int, block_width: int, significance: float, seed: int
    ) -> "BlockTests":
        """Sample a rotation and thresholds. ``significance`` bounds each test's false negative rate."""
        rng = np.random.default_rng(seed)
        rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        block_ends = range(block_width, dimensions, block_width)
        shares = [
            np.quantile(
                rng.beta(end / 2, (dimensions - end) / 2, _QUANTILE_SAMPLES),
                1 - significance,
            )
            for end in block_ends
        ]
        return cls(np.hsplit(rotation, block_ends), [*map(float, shares), 1.0])

    def infallible(self) -> "BlockTests":
        """Return exact tests that prune only when the partial distance exceeds the full threshold."""
        return BlockTests(self.rotations, [1.0] * len(self.shares))

    def prepare(self, ids: np.ndarray, vectors: np.ndarray) -> RotatedVectors:
        normalized = l2_normalize(vectors)
        blocks = [
            (normalized @ columns).astype(np.float32) for columns in self.rotations
        ]
        return RotatedVectors(ids, vectors, (vectors * normalized).sum(axis=1), blocks)


class TopKCandidates:
    """The running top ``k`` candidates per query, by descending score and then ascending id."""

    def __init__(
        self,
        queries: RotatedVectors,
        candidates: RotatedVectors,
        k: int,
        tests: BlockTests,
    ):
        self.queries = queries
        self.candidates = candidates
        self.tests = tests
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.rows = np.full((len(queries.ids), k), -1)

    def scan(self, query_rows: np.ndarray, candidate_rows: np.ndarray) -> None:
        """Scan one inverted list for the queries that probe it. Both arguments are row indices."""
        dimensions = self.queries.originals.shape[1]
        query_batch_size = max(1, _BATCH_CELLS // (_LIST_BATCH_ROWS * dimensions))
        for candidate_start in range(0, len(candidate_rows), _LIST_BATCH_ROWS):
            for query_start in range(0, len(query_rows), query_batch_size):
                candidate_batch = candidate_rows[
                    candidate_start : candidate_start + _LIST_BATCH_ROWS
                ]
                self._admit(
                    *self.survivors(
                        query_rows[query_start : query_start + query_batch_size],
                        candidate_batch,
                    )
                )

    def survivors(
        self, query_rows: np.ndarray, candidate_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) pairs that pass every test. Pruned pairs skip later blocks."""
        queries = self.queries
        candidates = self.candidates
        shares = self.tests.shares
        score_threshold = self.scores[query_rows, -1] / queries.lengths[query_rows]
        radius = (
            2
            - 2 * score_threshold[:, None] / candidates.lengths[candidate_rows]
            + _ROUNDING_TOLERANCE
        )

        q = queries.blocks[0][query_rows]
        x = candidates.blocks[0][candidate_rows]
        partial_dist = (q * q).sum(axis=1)[:, None] + (x * x).sum(axis=1) - 2 * q @ x.T
        passed = partial_dist <= shares[0] * radius
        query_idx, candidate_idx = np.nonzero(passed)
        query_idx, candidate_idx, partial_dist, radius = (
            query_rows[query_idx],
            candidate_rows[candidate_idx],
            partial_dist[passed],
            radius[passed],
        )
        for q, x, share in zip(queries.blocks[1:], candidates.blocks[1:], shares[1:]):
            difference = q.take(query_idx, axis=0) - x.take(candidate_idx, axis=0)
            partial_dist += np.einsum("ij,ij->i", difference, difference)
            passed = np.flatnonzero(partial_dist <= share * radius)
            query_idx, candidate_idx, partial_dist, radius = (
                arr[passed] for arr in (query_idx, candidate_idx, partial_dist, radius)
            )
        is_not_self = queries.ids[query_idx] != candidates.ids[candidate_idx]
        return query_idx[is_not_self], candidate_idx[is_not_self]

    def _admit(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        """Compute exact scores for the pairs and merge them into each query's top ``k``."""
        exact_scores = (
            self.queries.originals[query_idx] * self.candidates.originals[candidate_idx]
        ).sum(axis=1)
        affected = np.unique(query_idx)
        k = self.scores.shape[1]
        query_rows = np.append(np.repeat(affected, k), query_idx)
        scores = np.append(self.scores[affected], exact_scores)
        rows = np.append(self.rows[affected], candidate_idx)
        order = np.lexsort(
            (np.where(rows < 0, _NO_ID, self.candidates.ids[rows]), -scores, query_rows)
        )
        top_k = order[
            np.searchsorted(query_rows[order], affected)[:, None] + np.arange(k)
        ]
        self.scores[affected], self.rows[affected] = scores[top_k], rows[top_k]
