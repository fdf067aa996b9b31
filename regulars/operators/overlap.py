"""Customer overlap between businesses. ``sets`` always holds distinct (``buid``, ``piid``) rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.operators.components import component_roots
from regulars.operators.skew import running_sum, salted_join, scan_groups
from regulars.session import materialize, shuffle_partitions

TILE_BUSINESSES = 128


def _with_degrees(sets: DataFrame) -> DataFrame:
    """Add ``degree``, the number of businesses that the row's customer visits."""
    degrees = sets.groupBy("piid").agg(F.count("*").alias("degree"))
    return salted_join(sets, degrees, ["piid"], "inner", "buid")


def _shared_visits(sets: DataFrame) -> DataFrame:
    """Keep customers who visit multiple businesses and add each business's set ``size``."""
    sizes = sets.groupBy("buid").agg(F.count("*").alias("size"))
    shared = materialize(_with_degrees(sets).filter(F.col("degree") > 1))
    return salted_join(shared, sizes, ["buid"], "inner", "piid")


def _shared_counts(visits_a: DataFrame, visits_b: DataFrame) -> DataFrame:
    """Count the customers shared by businesses ``a < b``, each a struct of set size and id.

    Each customer's businesses are hashed into tiles of about ``TILE_BUSINESSES``, and each tile is
    joined to the customer's other businesses in a separate task. This distributes high-degree
    customers across the cluster, and matches are partially aggregated before the shuffle.
    """
    tile_cnt = F.ceil(F.col("degree") / TILE_BUSINESSES).cast("int")
    business = F.struct("size", "buid")
    tile_ids = F.explode(F.sequence(F.lit(0), tile_cnt - 1))
    left = visits_a.select("piid", tile_ids.alias("tile"), business.alias("a"))
    right = visits_b.select(
        "piid", F.pmod(F.hash("buid"), tile_cnt).alias("tile"), business.alias("b")
    )
    # A fixed partition count stops Spark from coalescing small partitions with high join fan-out.
    repartitioned = right.repartition(
        shuffle_partitions(visits_b.sparkSession), "piid", "tile"
    )
    return (
        repartitioned.join(left, ["piid", "tile"])
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared_cnt"))
    )


def _to_similarity_pairs(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.least("a.buid", "b.buid").alias("buid_a"),
        F.greatest("a.buid", "b.buid").alias("buid_b"),
        "shared_cnt",
        (F.col("a.size") + F.col("b.size") - F.col("shared_cnt")).alias("union_cnt"),
    )


def shared_customers(sets: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of every pair of businesses that share a customer.

    The output is quadratic in the highest customer degree, so this suits a small selection of
    businesses. For the full network, use ``strong_links``.
    """
    visits = materialize(_shared_visits(materialize(sets.select("buid", "piid"))))
    pairs = _to_similarity_pairs(_shared_counts(visits, visits))
    return pairs.withColumn("similarity", F.col("shared_cnt") / F.col("union_cnt"))


def _suffix_length(size: Column, one_in: int, is_smaller: bool) -> Column:
    """Return the suffix length: the minimum overlap required for a strong link, minus one."""
    min_overlap = F.ceil(2 * size / (one_in + 1) if is_smaller else size / one_in)
    return F.greatest(min_overlap, F.lit(2)) - 1


def _is_strong_link(shared_cnt: Column, one_in: int) -> Column:
    return (shared_cnt >= 2) & (
        shared_cnt * (one_in + 1) >= F.col("a.size") + F.col("b.size")
    )


def ranked_visits(sets: DataFrame) -> DataFrame:
    """Rank each business's shared customers, with ``rank`` 1 for the highest degree."""
    visits = materialize(
        _shared_visits(sets).withColumn("narrowness", -F.col("degree"))
    )
    scans = {"rank": running_sum(F.lit(1))}
    return materialize(scan_groups(visits, ["buid"], ["narrowness", "piid"], scans))


def link_candidates(visits: DataFrame, one_in: int) -> DataFrame:
    """Apply prefix filtering to find business pairs that share a customer in both prefixes.

    For strongly linked businesses, the lowest-degree shared customer is outranked by too many
    others to be in either suffix. High-degree customers in the suffixes can therefore be skipped.
    """
    prefix_a, prefix_b = (
        visits.filter(F.col("rank") > _suffix_length(F.col("size"), one_in, is_smaller))
        for is_smaller in (True, False)
    )
    return _shared_counts(prefix_a, prefix_b)


def strong_links(sets: DataFrame, one_in: int) -> DataFrame:
    """Find business pairs with two or more shared customers and Jaccard index >= ``1 / one_in``.

    Pairs from ``link_candidates`` that could still reach the threshold are verified by looking up
    their suffix customers, which gives exact overlap counts.
    """
    visits = ranked_visits(sets)
    suffix_lengths = {
        side: _suffix_length(F.col(f"{side}.size"), one_in, side == "a")
        for side in ("a", "b")
    }
    max_overlap = F.least(
        F.col("shared_cnt") + F.greatest(*suffix_lengths.values()), F.col("a.size")
    )
    candidates = materialize(
        link_candidates(visits, one_in).filter(_is_strong_link(max_overlap, one_in))
    )

    def build_probes(side: str, other: str) -> DataFrame:
        side_visits = visits.select(
            F.struct("size", "buid").alias(side), "piid", "rank"
        )
        suffix_visits = salted_join(
            candidates,
            side_visits.filter(F.col("rank") <= suffix_lengths[side]),
            [side],
            "inner",
            other,
        )
        return suffix_visits.select(
            "a", "b", f"{other}.buid", "piid", F.hash("a", "b").alias("pair")
        )

    probes = materialize(build_probes("a", "b").union(build_probes("b", "a")))
    matches = salted_join(
        probes, visits.select("buid", "piid"), ["buid", "piid"], "left_semi", "pair"
    )
    suffix_overlap = (
        matches.select("a", "b", "piid").distinct().select("a", "b", F.lit(1))
    )
    counts = (
        candidates.union(suffix_overlap)
        .groupBy("a", "b")
        .agg(F.sum("shared_cnt").alias("shared_cnt"))
    )
    return _to_similarity_pairs(
        counts.filter(_is_strong_link(F.col("shared_cnt"), one_in))
    )


def business_groups(sets: DataFrame, one_in: int) -> DataFrame:
    """Assign each business to its connected component in the ``strong_links`` graph."""
    sets = materialize(sets.select("buid", "piid"))
    links = strong_links(sets, one_in)
    edges = links.select(F.col("buid_a").alias("low"), F.col("buid_b").alias("high"))
    roots = component_roots(edges).toDF("buid", "group_id")
    assignments = materialize(
        sets.select("buid")
        .distinct()
        .join(roots, "buid", "left")
        .withColumn("group_id", F.coalesce("group_id", "buid"))
    )
    sizes = assignments.groupBy("group_id").agg(F.count("*").alias("group_size"))
    joined = salted_join(assignments, sizes, ["group_id"], "inner", "buid")
    return joined.select("buid", "group_id", "group_size")
