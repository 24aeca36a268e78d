"""Find the core of a near-duplicate cluster: texts guaranteed to be similar without any pairwise comparison.

A cluster's centroid C is the set of shingles found in a majority of its texts. If two texts are missing m and m' of
these and have e and e' extra shingles, their intersection is at least |C| - m - m' and their union at most
|C| + e + e'. They therefore reach Jaccard similarity t if their distances from the centroid, m + t e and m' + t e',
sum to at most (1 - t) |C|. The core consists of the texts within half that bound. Finding it takes time linear in
the cluster size, and no task has to hold an entire cluster or centroid.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.llm.tasks import Store
from blotter.operators.joins import broadcast_if_small, join_lookup


def find_cluster_cores(
    shingle_sets_df: DataFrame,
    clusters_df: DataFrame,
    threshold: Fraction,
    store: Store,
) -> DataFrame:
    """Return ``key`` and ``core`` (the cluster ID) for each text close to its cluster's centroid.

    ``shingle_sets_df`` has ``key``, ``size`` and ``shingles``. ``clusters_df`` must be materialized and maps
    a subset of the keys to one cluster ID (``crowd``) each.
    """
    members_df = shingle_sets_df.join(broadcast_if_small(clusters_df), "key")
    postings_df = members_df.select(
        "key", "size", "crowd", F.explode("shingles").alias("shingle")
    )
    cluster_sizes_df = store(clusters_df.groupBy("crowd").agg(*named(texts="count(*)")))
    shingle_counts_df = join_lookup(
        postings_df.groupBy("crowd", "shingle").count().filter("count > 1"),
        cluster_sizes_df,
        ["crowd"],
    )
    centroids_df = store(
        shingle_counts_df.filter("2 * count > texts").select("crowd", "shingle")
    )

    overlaps_df = (
        join_lookup(postings_df, centroids_df, ["crowd", "shingle"])
        .groupBy("key", "size", "crowd")
        .count()
    )
    overlaps_df = join_lookup(
        overlaps_df,
        store(centroids_df.groupBy("crowd").agg(*named(centre="count(*)"))),
        ["crowd"],
    )
    distance_sql = f"{threshold.denominator} * (centre - count) + {threshold.numerator} * (size - count)"
    core_df = overlaps_df.filter(
        f"2 * ({distance_sql}) <= {threshold.denominator - threshold.numerator} * centre"
    )
    return core_df.selectExpr("key", "crowd AS core")


def build_core_links(members_df: DataFrame, store: Store) -> DataFrame:
    """Compute ``key``, ``root`` and ``links`` from ``key``, ``core`` and ``copies``, matching the tiled comparison."""
    totals_df = store(
        members_df.groupBy("core").agg(*named(root="min(key)", total="sum(copies)"))
    )
    return join_lookup(members_df, totals_df, ["core"]).selectExpr(
        "key", "root", "total - copies AS links"
    )
