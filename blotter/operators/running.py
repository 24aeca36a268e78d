"""Ordered running aggregates that avoid shuffling all rows of a key to a single task.

A plain window function sorts all rows of a key in one task. This module instead splits the ordering
column into range blocks. Each block is pre-aggregated to one row per key, these partial aggregates
provide each block's carry-in value, and the window function then runs per key and block.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.storage import cut_lineage

# Use one block per core, unless the rows per block would fall outside these bounds.
MIN_BLOCK_ROWS = 10_000
MAX_BLOCK_ROWS = 2_000_000

# Past this limit, blocks grow instead. It bounds the partial aggregates per key, which are sorted in one task.
MAX_BLOCKS = 50_000

# Positions sampled per block to estimate the boundaries. This balances block sizes to within about 10%.
SAMPLES_PER_BLOCK = 200

AggregateKind = Literal["sum", "max", "last"]


@dataclass(frozen=True)
class RangeBlocks:
    """A numeric ordering column and the boundaries that split it into blocks of roughly equal size."""

    position: str
    cuts: tuple[float, ...] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        position: str = "msg_offset",
        at_least: int = 1,
        count: int | None = None,
    ) -> RangeBlocks:
        """Estimate blocks from the data or a cheaper upstream table. Boundaries affect load balance, never results."""
        count = rows.count() if count is None else count
        parallelism = min(
            rows.sparkSession.sparkContext.defaultParallelism, count // MIN_BLOCK_ROWS
        )
        return cls.even(
            rows,
            count,
            max(parallelism, math.ceil(count / MAX_BLOCK_ROWS), at_least),
            position,
        )

    @classmethod
    def even(
        cls, rows: DataFrame, count: int, blocks: int, position: str = "msg_offset"
    ) -> RangeBlocks:
        """Split ``count`` rows into at most ``blocks`` blocks using approximate quantiles."""
        blocks = min(blocks, MAX_BLOCKS)
        if blocks <= 1:
            return cls(position)
        sampled = rows.select(position).sample(
            min(1.0, SAMPLES_PER_BLOCK * blocks / max(count, 1)), seed=0
        )
        boundaries = sampled.approxQuantile(
            position, [block / blocks for block in range(1, blocks)], 0.02 / blocks
        )
        return cls(position, tuple(sorted(set(boundaries))))

    def prepare(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if ``running`` would otherwise evaluate it twice."""
        return cut_lineage(df) if self.cuts else df

    def assign(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each row's block index as ``output_col``."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol=self.position,
            outputCol=output_col,
        )
        return bucketizer.transform(rows).withColumn(
            output_col, F.col(output_col).cast("int")
        )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, AggregateKind],
    blocks: RangeBlocks,
    start: DataFrame | None = None,
    include_own: bool = True,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running sum, maximum or last value per key.

    The position must be non-null and unique within a key. ``start`` holds the initial state per key,
    carried over from earlier rows. If ``include_own`` is false, only preceding rows are aggregated,
    giving null if there are none. ``rows`` is evaluated twice if there is more than one block.
    """
    position = blocks.position
    carry = None if start is None else start.select(*keys, *aggregates)
    if not blocks.cuts:
        return _running_aggregate(
            _prepend_carry(carry, rows), keys, position, aggregates, include_own
        )

    bucketed = blocks.assign(rows, "_block")
    partials = bucketed.groupBy(*keys, "_block").agg(
        *(_aggregate(name, kind, position) for name, kind in aggregates.items())
    )
    block_carry = _running_aggregate(
        _prepend_carry(carry, partials), keys, "_block", aggregates, include_own=False
    )

    # Assign a key's blocks to consecutive partitions. With hash partitioning, two blocks of a hot key could collide.
    num_partitions = len(blocks.cuts) + 1
    first_partition = F.pmod(F.hash(*keys), num_partitions) if keys else 0
    assigned = _prepend_carry(block_carry, bucketed).withColumn(
        "_task", F.col("_block") + first_partition
    )
    result = _running_aggregate(
        assigned.repartitionById(num_partitions, "_task"),
        ["_task", *keys],
        position,
        aggregates,
        include_own,
    )
    return result.drop("_block", "_task")


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    blocks: RangeBlocks,
    start: DataFrame | None = None,
) -> DataFrame:
    """Replace ``columns`` with their cumulative sums per key, including the current row."""
    return running(rows, keys, dict.fromkeys(columns, "sum"), blocks, start)


def _aggregate(name: str, kind: AggregateKind, position: str) -> Column:
    return F.expr(
        f"max_by({name}, {position})" if kind == "last" else f"{kind}({name})"
    ).alias(name)


def _prepend_carry(carry: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Union the carry-in rows with a null position, so that each sorts first in its group."""
    return rows if carry is None else rows.unionByName(carry, allowMissingColumns=True)


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, AggregateKind],
    include_own: bool,
) -> DataFrame:
    # Spark's sort prefix covers only the first column. Leading with a hash avoids most string comparisons.
    partition_clause = (
        f"PARTITION BY xxhash64({', '.join(keys)}), {', '.join(keys)} " if keys else ""
    )
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if include_own else '1 PRECEDING'}"
    window_spec = f"{partition_clause}ORDER BY {position} NULLS FIRST {frame}"
    aggregated = rows.withColumns(
        {
            name: F.expr(f"{kind}({name}) OVER ({window_spec})")
            for name, kind in aggregates.items()
        }
    )
    return aggregated.filter(f"{position} IS NOT NULL")
