"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations is logarithmic in component size, regardless of the
component's diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from regulars.session import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``edges`` must contain distinct (``low``, ``high``) rows with ``low < high``.
    """
    edges = materialize(
        edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    )
    # Skip hot key detection if the whole graph fits in one task, since no node can be hot.
    hot_keys = None if find_hot_keys(edges, []) else NO_HOT_KEYS
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))


def _with_min_neighbor(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Add ``least``, the minimum of each node and its neighbors."""
    min_neighbors = edges.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("least")
    )
    return salted_join(edges, min_neighbors, ["node"], "inner", "other", hot_keys)


def _large_star(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    neighbors = _with_min_neighbor(_symmetrize_edges(edges), hot_keys).filter(
        F.col("other") > F.col("node")
    )
    return neighbors.select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    neighbors = _with_min_neighbor(edges, hot_keys)
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return neighbors.select(
        source.alias("node"), F.col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(
        F.count("*").alias("degree"),
        F.count_if(F.col("other") < F.col("node")).alias("smaller"),
    )
    return degrees.filter((F.col("smaller") > 0) & (F.col("degree") > 1)).isEmpty()
