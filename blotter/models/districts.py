"""Predict the district of a position by majority vote over a hierarchical grid.

A position gets the label of the finest labelled cell that contains it, so boundaries are as precise
as the training data allows, and a position far from all records falls back to a coarser cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.operators.joins import join_lookup
from blotter.storage import cut_lineage

# The finest cells are about 140 metres high. A level-n cell spans 2**n of them along each axis.
FINEST_CELLS_PER_DEGREE = 800
GRID_LEVELS = (0, 1, 2, 3, 4, 6, 9)
GLOBAL_LEVEL = 99

# At this level (about 2 kilometres) and above, the most frequent district always wins. In finer cells it must
# lead all others combined by MIN_VOTE_MARGIN standard deviations, so a few mislabelled records cannot decide.
COARSE_LEVEL = 4
MIN_VOTE_MARGIN = 2

FINEST_CELL_KEYS = ["finest_y", "finest_x"]
CELL_KEYS = ["level", "cell_y", "cell_x"]


def train(records: DataFrame) -> DataFrame:
    """Build the district map, one row per labelled cell, from records with a position and a district."""
    finest_counts = (
        _with_finest_cell(records).groupBy(*FINEST_CELL_KEYS, "district").count()
    )
    votes = (
        _explode_grid_levels(finest_counts)
        .groupBy(*CELL_KEYS, "district")
        .agg(*named(votes="sum(count)"))
    )
    cells = votes.groupBy(CELL_KEYS).agg(
        *named(
            verdict="min_by(district, struct(-votes, district))",
            most="max(votes)",
            cast="sum(votes)",
        )
    )
    labelled_cells = cells.filter(
        f"level >= {COARSE_LEVEL} OR most - (cast - most) >= {MIN_VOTE_MARGIN} * sqrt(cast)"
    )
    return labelled_cells.select(*CELL_KEYS, "verdict")


def predict(district_map: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``predicted_district`` to records with a position. Each distinct cell is looked up only once."""
    gridded = _with_finest_cell(records)
    labels = join_lookup(
        _explode_grid_levels(gridded.select(FINEST_CELL_KEYS).distinct()),
        district_map,
        CELL_KEYS,
    )
    predictions = labels.groupBy(FINEST_CELL_KEYS).agg(
        *named(predicted_district="min_by(verdict, level)")
    )
    return join_lookup(
        gridded, cut_lineage(predictions), FINEST_CELL_KEYS, "left"
    ).select(*records.columns, "predicted_district")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``records`` that have a district and the ``accuracy`` on them."""
    return predictions.agg(
        *named(
            records="count(district)",
            accuracy="avg(int(district = predicted_district))",
        )
    )


def _with_finest_cell(records: DataFrame) -> DataFrame:
    cell_indices = (
        F.floor(F.col(axis) * FINEST_CELLS_PER_DEGREE).cast("int")
        for axis in ("latitude", "longitude")
    )
    return records.withColumns(dict(zip(FINEST_CELL_KEYS, cell_indices)))


def _explode_grid_levels(finest_cells: DataFrame) -> DataFrame:
    level_exprs = (
        f"{level}, shiftright(finest_y, {level}), shiftright(finest_x, {level})"
        for level in GRID_LEVELS
    )
    stack_sql = (
        f"stack({len(GRID_LEVELS) + 1}, {', '.join(level_exprs)}, {GLOBAL_LEVEL}, 0, 0)"
    )
    return finest_cells.selectExpr("*", f"{stack_sql} AS ({', '.join(CELL_KEYS)})")
