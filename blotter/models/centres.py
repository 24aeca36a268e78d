"""Cluster incident locations within each district, running k-means for all districts at once.

Spark ML would need one fit per district. Instead, centres are initialized from a coarse grid of each
district, and each Lloyd iteration processes the positions of all unconverged districts together.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.operators.joins import join_lookup
from blotter.reports.places import address_counts
from blotter.storage import cut_lineage

# A district has converged when another iteration would reduce its sum of squared distances by at most this fraction.
TOLERANCE = 0.005

# Cost reductions below this value, in square degrees, are treated as rounding error.
ROUNDING_EPSILON = 1e-13

MAX_ITERATIONS = 200

# Grid cells per standard deviation near a district's mean position. Cells widen exponentially further out,
# so a district typically has a few hundred cells, and at most on the order of ten thousand.
GRID_RESOLUTION = 6

COORDINATE_COLUMNS = ("latitude", "longitude")


def fit_centres(incidents: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each district's centres, numbered by latitude and longitude, with the count of ``incidents`` nearest to each.

    A district with fewer than ``num_clusters`` distinct positions gets one centre per position.
    """
    positions_df = cut_lineage(address_counts(incidents))
    centres_df = cut_lineage(
        _initial_centres(_aggregate_to_grid(positions_df), num_clusters)
    )
    converged_dfs = []
    for _ in range(MAX_ITERATIONS):
        districts_df = cut_lineage(
            _evaluate_clusters(
                _assign_clusters(positions_df, centres_df, num_clusters), num_clusters
            )
        )
        converged_dfs.append(districts_df.filter("settled"))
        centres_df = districts_df.filter("NOT settled").selectExpr(
            "district", "next_centres AS centres"
        )
        if centres_df.isEmpty():
            return _explode_centres(reduce(DataFrame.union, converged_dfs))
    raise RuntimeError(f"the centres have not settled after {MAX_ITERATIONS} steps")


def _aggregate_to_grid(positions_df: DataFrame) -> DataFrame:
    """Aggregate each district's positions into a bounded number of weighted grid cells."""
    mean_exprs = {f"mean_{axis}": f"avg({axis})" for axis in COORDINATE_COLUMNS}
    stddev_exprs = {
        f"spread_{axis}": f"stddev_pop({axis})" for axis in COORDINATE_COLUMNS
    }
    stats_df = positions_df.groupBy("district").agg(
        *named(**mean_exprs, **stddev_exprs)
    )
    cell_exprs = {
        f"cell_{axis}": f"floor({GRID_RESOLUTION} * asinh(try_divide({axis} - mean_{axis}, spread_{axis})))"
        for axis in COORDINATE_COLUMNS
    }
    grouped = join_lookup(positions_df, cut_lineage(stats_df), ["district"]).groupBy(
        "district", *named(**cell_exprs)
    )
    weighted_mean_exprs = {
        axis: f"sum({axis} * incidents) / sum(incidents)" for axis in COORDINATE_COLUMNS
    }
    return grouped.agg(*named(**weighted_mean_exprs, weight="double(sum(incidents))"))


def _initial_centres(grid_df: DataFrame, num_clusters: int) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def fit_bisecting_kmeans(cells: pa.Table) -> pa.Table:
        """Bisect the highest-cost cluster on its principal axis and rerun Lloyd's algorithm, up to ``num_clusters``."""
        points = cells["latitude"].to_numpy() + 1j * cells["longitude"].to_numpy()
        weights = cells["weight"].to_numpy()
        centres = np.array([np.average(points, weights=weights)])
        labels = np.zeros(len(points), int)
        for _ in range(min(num_clusters, len(points)) - 1):
            offsets = points - centres[labels]
            split_label = np.bincount(labels, weights * np.abs(offsets) ** 2).argmax()
            principal_axis = np.exp(
                0.5j * np.angle((weights * offsets**2)[labels == split_label].sum())
            )
            labels[(labels == split_label) & ((offsets / principal_axis).real > 0)] = (
                len(centres)
            )
            for _ in range(MAX_ITERATIONS):
                member_weights = (labels == np.unique(labels)[:, None]) * weights
                centres = (member_weights * points).sum(axis=1) / member_weights.sum(
                    axis=1
                )
                previous_labels = labels
                labels = np.abs(points - centres[:, None]).argmin(axis=0)
                if (previous_labels == labels).all():
                    break
        centre_records = [
            {"latitude": centre.real, "longitude": centre.imag}
            for centre in np.unique(centres)
        ]
        return pa.table(
            {"district": cells["district"][:1], "centres": [centre_records]}
        )

    schema = (
        "district string, centres array<struct<latitude: double, longitude: double>>"
    )
    return (
        grid_df.select("district", *COORDINATE_COLUMNS, "weight")
        .groupBy("district")
        .applyInArrow(fit_bisecting_kmeans, schema)
    )


def _assign_clusters(
    positions_df: DataFrame, centres_df: DataFrame, num_clusters: int
) -> DataFrame:
    """Assign each position to its nearest centre (the first on a tie) and aggregate statistics per cluster."""

    def squared_distance_sql(centre_index: int) -> str:
        return " + ".join(
            f"pow({axis} - get(centres, {centre_index}).{axis}, 2)"
            for axis in COORDINATE_COLUMNS
        )

    distances = ", ".join(map(squared_distance_sql, range(num_clusters)))
    assigned_df = (
        join_lookup(positions_df, centres_df, ["district"])
        .withColumn("distances", F.expr(f"array({distances})"))
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "centre",
            F.expr("element_at(centres, int(array_position(distances, distance)))"),
        )
    )
    return assigned_df.groupBy(
        "district", *named(y="centre.latitude", x="centre.longitude")
    ).agg(
        *named(
            weight="sum(incidents)",
            positions="count(*)",
            cost="sum(incidents * distance)",
            move_y="sum(incidents * (latitude - centre.latitude)) / sum(incidents)",
            move_x="sum(incidents * (longitude - centre.longitude)) / sum(incidents)",
            farthest_y="max_by(latitude, distance)",
            farthest_x="max_by(longitude, distance)",
        )
    )


def _evaluate_clusters(clusters_df: DataFrame, num_clusters: int) -> DataFrame:
    """Return each district's clusters, convergence flag, and centres for the next iteration.

    A district with too few centres gets a new one at the farthest point of its highest-cost cluster.
    """
    has_all_centres = f"count(*) = least({num_clusters}, sum(positions))"
    cost_reduction = "sum(weight * (move_y * move_y + move_x * move_x))"
    updated_centres = (
        "collect_list(struct(y + move_y AS latitude, x + move_x AS longitude))"
    )
    extra_centre = "max_by(struct(farthest_y AS latitude, farthest_x AS longitude), cost) FILTER (WHERE positions > 1)"
    return clusters_df.groupBy("district").agg(
        *named(
            clusters="sort_array(collect_list(struct(y AS latitude, x AS longitude, weight AS incidents)))",
            district_total="sum(weight)",
            settled=f"{has_all_centres} AND {cost_reduction} <= {TOLERANCE} * sum(cost) + {ROUNDING_EPSILON}",
            next_centres=f"sort_array(if({has_all_centres}, {updated_centres}, array_append({updated_centres}, {extra_centre})))",
        )
    )


def _explode_centres(districts_df: DataFrame) -> DataFrame:
    centres_df = districts_df.selectExpr(
        "district", "district_total", "posexplode(clusters) AS (before, centre)"
    )
    return centres_df.selectExpr(
        "district", "before + 1 AS centre_no", "centre.*", "district_total"
    )
