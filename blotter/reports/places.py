"""Incident hotspots: individual addresses and contiguous high-density regions."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.operators.components import connected_components
from blotter.operators.incidents import HAS_POSITION
from blotter.operators.joins import join_lookup
from blotter.storage import cut_lineage

# Difference between the ids of vertically adjacent cells. Larger than the length of any grid row.
ROW_STRIDE = 2**32


def address_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents per district and exact position, skipping those that lack either."""
    located = incidents.filter(f"district IS NOT NULL AND {HAS_POSITION}")
    return located.groupBy("district", "latitude", "longitude").agg(
        *named(incidents="count(*)")
    )


def frequent_addresses(incidents: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return addresses with at least ``min_percent`` percent of their district's incidents, using exact counts."""
    addresses = cut_lineage(address_counts(incidents))
    district_totals = addresses.groupBy("district").agg(
        *named(district_total="sum(incidents)")
    )
    with_totals = join_lookup(addresses, cut_lineage(district_totals), ["district"])
    return with_totals.filter(
        F.col("incidents") * 100 >= F.col("district_total") * min_percent
    )


def dense_regions(
    incidents: DataFrame, cells_per_degree: int = 500, density_factor: float = 1.5
) -> DataFrame:
    """Find grid cells with at least ``density_factor`` times the mean count of non-empty cells, and their regions.

    Dense cells that share an edge or a corner form a region, identified by the cell with the lowest id.
    """
    cell_cols = named(
        cell_y=f"int(floor(latitude * {cells_per_degree}))",
        cell_x=f"int(floor(longitude * {cells_per_degree}))",
    )
    cells = cut_lineage(
        incidents.filter(HAS_POSITION)
        .groupBy(cell_cols)
        .agg(*named(incidents="count(*)"))
    )
    cell_count, total_incidents = cells.selectExpr("count(*)", "sum(incidents)").first()
    min_incidents = (
        math.ceil(Fraction(density_factor) * total_incidents / cell_count)
        if cell_count
        else 0
    )
    dense_cells = cells.filter(F.col("incidents") >= min_incidents).withColumn(
        "node", F.expr(f"cell_y * {ROW_STRIDE} + cell_x")
    )

    forward_neighbour_ids = ", ".join(
        f"node + {offset}" for offset in (1, ROW_STRIDE - 1, ROW_STRIDE, ROW_STRIDE + 1)
    )
    neighbours = dense_cells.selectExpr(
        "node AS a", f"explode(array({forward_neighbour_ids})) AS b"
    )
    edges = neighbours.join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    labelled = dense_cells.join(connected_components(edges), "node", "left")
    region_cells = cut_lineage(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    regions = region_cells.groupBy("component").agg(
        *named(
            region_y="min_by(cell_y, node)",
            region_x="min_by(cell_x, node)",
            region_cells="count(*)",
            region_incidents="sum(incidents)",
        )
    )
    return join_lookup(region_cells, cut_lineage(regions), ["component"]).drop(
        "component", "node"
    )
