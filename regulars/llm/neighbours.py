"""Approximate nearest neighbour search by inner product, using an adaptively scanned IVF index.

Input rows have a ``vec_id`` and an ``embedding``. Rows are dropped if the id is null, or the vector
is null, all zeros, or contains a null or non-finite value. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Shorter vectors are zero-padded. Self-matches are excluded.

Small inverted lists are packed together and large ones are sharded. Each task scans one *tile*: a
shard and a block of the queries that probe it. Both are bounded in size regardless of skew in the
vectors or queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.llm.batches import (
    bounded_ranges,
    group_indices_by_bucket,
    find_run_starts,
)
from regulars.llm.dimension_scan import BlockTests, TopKCandidates, l2_normalize
from regulars.llm.expressions import int_array_literal
from regulars.llm.rows import hash_sample
from regulars.session import materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_KMEANS_STEPS = 10
_SAMPLES_PER_LIST = 8
_BATCH_ROWS = 512


@dataclass(frozen=True)
class SearchSettings:
    """Settings that trade off search cost against recall.

    ``sample_rows``: maximum number of vectors used to fit the centroids.
    ``calibration_queries``: maximum number of queries also answered by brute force.
    ``target_recall``: fraction of their true neighbours that the probed lists must contain.
    ``significance``: maximum probability that a single test prunes a true neighbour.
    ``block_columns``: number of dimensions read between pruning tests.
    ``tile_cells``: approximate element count of each of a tile's vector and query matrices.
    """

    sample_rows: int = 32_768
    calibration_queries: int = 256
    target_recall: float = 0.97
    significance: float = 0.005
    block_columns: int = 16
    tile_cells: int = 1 << 20
    seed: int = 0


@dataclass(frozen=True)
class IvfIndex:
    """Inverted file index: vectors with their assigned ``list``, plus list centroids and sizes."""

    rows: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    tests: BlockTests
    settings: SearchSettings


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query.

    The result has ``query_id``, ``rank``, ``vec_id`` and the exact ``score``. If there are fewer
    than ``k`` other vectors, all are returned. Ties are broken by ascending id.
    """
    index = build_index(vectors, settings)
    return (
        search(index, queries, k)
        if index
        else vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    )


def build_index(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> IvfIndex | None:
    """Assign each valid vector to its nearest centroid's list. Return None if none are valid."""
    valid_df = _clean_vectors(vectors)
    num_vectors, dimensions = valid_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not num_vectors:
        return None
    sample = hash_sample(valid_df, "vec_id", settings.sample_rows).toArrow()
    points = l2_normalize(_to_matrix(sample["embedding"], dimensions))
    num_lists = max(1, min(math.isqrt(num_vectors), len(points) // _SAMPLES_PER_LIST))
    centroids = _spherical_kmeans(points, num_lists)

    @F.arrow_udf("long")
    def assign_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centres(
                l2_normalize(_to_matrix(embeddings, dimensions)), centroids
            )
        )

    assigned_df = materialize(valid_df.withColumn("list", assign_list("embedding")))
    sizes = _collect_counts(assigned_df.groupBy("list").count(), len(centroids))
    tests = BlockTests.draw(
        dimensions, settings.block_columns, settings.significance, settings.seed
    )
    return IvfIndex(assigned_df, centroids, sizes, tests, settings)


def search(
    index: IvfIndex, queries: DataFrame, k: int, num_probes: int | None = None
) -> DataFrame:
    """Scan each query's ``num_probes`` nearest lists (by default, enough for the target recall)."""
    if k < 1:
        raise ValueError("ask for at least one neighbour")
    queries = _clean_vectors(queries)
    if not queries.filter(F.size("embedding") > index.centres.shape[1]).isEmpty():
        raise ValueError("a query is longer than every vector of the index")
    num_probes = num_probes or _calibrate_probe_count(index, queries, k)
    return _scan_lists(index, queries, k, num_probes, index.tests).drop("list")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return materialize(
        vectors.filter(
            F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with one row per vector."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix


def _collect_counts(counts_df: DataFrame, length: int) -> np.ndarray:
    """Collect (index, count) rows into a dense array of size ``length``."""
    counts = dict(counts_df.collect())
    return np.array([counts.get(i, 0) for i in range(length)])


def _nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _spherical_kmeans(points: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids. ``points`` must be unit vectors in random order."""
    centroids = np.unique(points[:max_clusters], axis=0)
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centres(points, centroids), points)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = l2_normalize(sums[is_nonzero])
    return centroids


def _probe_order(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-l2_normalize(queries) @ centroids.T, axis=1)


def _calibrate_probe_count(index: IvfIndex, queries: DataFrame, k: int) -> int:
    """Estimate the probe count for the target recall from an exact search on sampled queries."""
    settings = index.settings
    sample_df = materialize(
        hash_sample(queries, "vec_id", settings.calibration_queries)
    )
    ground_truth = _scan_lists(
        index, sample_df, k, len(index.centres), index.tests.infallible()
    ).toArrow()
    if not len(ground_truth):
        return 1
    query_table = sample_df.toArrow().sort_by("vec_id")
    order = _probe_order(
        _to_matrix(query_table["embedding"], index.centres.shape[1]), index.centres
    )
    query_indices = np.searchsorted(
        query_table["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    required_probes = (
        order.argsort(axis=1)[query_indices, ground_truth["list"].to_numpy()] + 1
    )
    return int(np.quantile(required_probes, settings.target_recall, method="higher"))


def _pack_lists(sizes: np.ndarray, tile_rows: int) -> np.ndarray:
    """Return each list's pack id. A pack is a run of lists that fit a tile, or one larger list."""
    lengths = [stop - start for start, stop in bounded_ranges(sizes, tile_rows)]
    return np.repeat(np.arange(len(lengths)), lengths)


def _assign_probes(
    index: IvfIndex, queries: DataFrame, k: int, num_probes: int, pack_ids: np.ndarray
) -> DataFrame:
    """Return one row per query and probed ``pack``, with the ``lists`` to probe in that pack."""
    centroids, sizes = index.centres, index.sizes

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _BATCH_ROWS):
                batch = input_batch.slice(start, _BATCH_ROWS)
                order = _probe_order(
                    _to_matrix(batch["embedding"], centroids.shape[1]), centroids
                )
                # Probe extra lists if needed to cover k vectors other than the query itself.
                min_probes = (sizes[order].cumsum(axis=1) <= k).sum(axis=1) + 1
                is_probed = (
                    np.arange(len(centroids))
                    < np.maximum(num_probes, min_probes)[:, None]
                )
                query_indices, list_ids = np.nonzero(
                    np.take_along_axis(is_probed, order.argsort(axis=1), axis=1)
                )
                run_starts = find_run_starts(query_indices, pack_ids[list_ids])
                probed_lists = pa.ListArray.from_arrays(
                    np.append(run_starts, len(list_ids)), list_ids
                )
                routed = batch.take(query_indices[run_starts]).append_column(
                    "pack", pa.array(pack_ids[list_ids[run_starts]])
                )
                yield routed.append_column("lists", probed_lists)

    vector_type = queries.schema["embedding"].dataType.simpleString()
    return queries.mapInArrow(
        route_queries,
        f"vec_id long, embedding {vector_type}, pack long, lists array<long>",
    )


def _scan_lists(
    index: IvfIndex, queries: DataFrame, k: int, num_probes: int, tests: BlockTests
) -> DataFrame:
    dimensions = index.centres.shape[1]
    tile_rows = max(1, index.settings.tile_cells // dimensions)
    pack_ids = _pack_lists(index.sizes, tile_rows)
    probes_df = _assign_probes(index, queries, k, num_probes, pack_ids)

    def count_splits(rows_by_pack: np.ndarray) -> Column:
        counts = np.maximum(1, np.ceil(rows_by_pack / tile_rows)).astype(int)
        return int_array_literal(counts.tolist())[F.col("pack")]

    def hash_to_split(num_splits: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), num_splits)

    def explode_splits(num_splits: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), num_splits - 1))

    num_shards = count_splits(np.bincount(pack_ids, index.sizes))
    num_query_blocks = count_splits(
        _collect_counts(probes_df.groupBy("pack").count(), pack_ids[-1] + 1)
    )
    tiled_vectors_df = (
        index.rows.withColumn(
            "pack", int_array_literal(pack_ids.tolist())[F.col("list")]
        )
        .withColumn("shard", hash_to_split(num_shards))
        .withColumn("query_block", explode_splits(num_query_blocks))
    )
    tiled_queries_df = probes_df.withColumn(
        "shard", explode_splits(num_shards)
    ).withColumn("query_block", hash_to_split(num_query_blocks))
    tile_keys = ("pack", "shard", "query_block")
    candidates_df = (
        tiled_vectors_df.groupBy(*tile_keys)
        .cogroup(tiled_queries_df.groupBy(*tile_keys))
        .applyInArrow(
            lambda vector_table, query_table: _scan_tile(
                vector_table, query_table, k, dimensions, tests
            ),
            "query_id long, vec_id long, score double, list long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "list"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _scan_tile(
    vector_table: pa.Table,
    query_table: pa.Table,
    k: int,
    dimensions: int,
    tests: BlockTests,
) -> pa.Table:
    # Pruning depends on scan order, so sort both sides to make reruns deterministic.
    vector_table, query_table = vector_table.sort_by("vec_id"), query_table.sort_by(
        "vec_id"
    )
    candidates, queries = (
        tests.prepare(
            table["vec_id"].to_numpy(), _to_matrix(table["embedding"], dimensions)
        )
        for table in (vector_table, query_table)
    )
    list_ids = vector_table["list"].to_numpy()
    probed_lists = query_table["lists"].combine_chunks()
    query_indices = pc.list_parent_indices(probed_lists).to_numpy()
    probes_by_list = dict(group_indices_by_bucket(probed_lists.flatten().to_numpy()))

    top_k = TopKCandidates(queries, candidates, k, tests)
    for list_id, rows in group_indices_by_bucket(list_ids):
        if list_id in probes_by_list:
            top_k.scan(query_indices[probes_by_list[list_id]], rows)

    is_filled = top_k.rows >= 0
    rows = top_k.rows[is_filled]
    return pa.table(
        {
            "query_id": queries.ids[np.nonzero(is_filled)[0]],
            "vec_id": candidates.ids[rows],
            "score": top_k.scores[is_filled],
            "list": list_ids[rows],
        }
    )
