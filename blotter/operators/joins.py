"""Joins and per-key deduplication that are robust to data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# DataFrames up to this measured size are broadcast rather than shuffled for a join.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Threshold multiplier for tables with one row per file or split: broadcasting them avoids shuffling all their lines.
PER_FILE_BROADCAST_FACTOR = 4

# Assumed overhead per field or array element, excluding variable-length and nested data.
FIELD_BYTES = 24

# Approximate row count at which a key is hot. Hot keys are detected by sampling, which affects only the join strategy.
HOT_ROWS = 10_000
SAMPLES_PER_HOT_KEY = 50

# Maximum number of hot keys handled separately. Any other key holds at most about 0.1% of the rows.
MAX_HOT_KEYS = 1000


def is_small(rows: DataFrame, allowance: int = 1) -> bool:
    """Check whether ``rows`` is small enough to broadcast. This scans it, so it should be cached or materialized."""
    return (
        rows.selectExpr(f"coalesce(sum({_row_size_sql(rows.schema)}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES * allowance
    )


def broadcast_if_small(rows: DataFrame, allowance: int = 1) -> DataFrame:
    """Add a broadcast hint if the measured size is within the threshold. Intended for joins without hot keys."""
    return F.broadcast(rows) if is_small(rows, allowance) else rows


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    allowance: int = 1,
    strategy: str = "merge",
) -> DataFrame:
    """Join possibly skewed rows to a cached or materialized lookup table with one row per key.

    A small lookup is broadcast in full. For a large one only the hot keys are broadcast, so their rows
    skip the shuffle. The remaining, evenly distributed keys are joined with ``strategy`` as the join hint.
    """
    keys = list(keys)
    if is_small(lookup, allowance):
        return rows.join(F.broadcast(lookup), keys, how)
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_hashes = _find_hot_keys(rows, key_hash)
    if not hot_hashes:
        return rows.join(lookup.hint(strategy), keys, how)
    is_hot = F.expr(f"{key_hash} IN ({', '.join(map(str, hot_hashes))})")
    hot_joined = rows.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), keys, how)
    return hot_joined.union(rows.filter(~is_hot).join(lookup.hint(strategy), keys, how))


def has_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate for rows with a hot ``key``. This scans ``rows``, so it should be cached or materialized."""
    return F.coalesce(F.col(key).isin(_find_hot_keys(rows, key)), F.lit(False))


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the greatest ``order`` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = ", ".join(column for column in rows.columns if column not in keys)
    latest = rows.groupBy(*keys).agg(
        F.expr(f"max_by(struct({value_cols}), {order}) AS latest")
    )
    return latest.select(*keys, "latest.*")


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Return SQL that estimates the size in bytes of a row, or of the nested struct at ``prefix``."""
    paths = (f"{prefix}`{name.replace('`', '``')}`" for name in schema.names)
    variable_sizes = (
        _variable_size_sql(path, field.dataType) for path, field in zip(paths, schema)
    )
    return " + ".join([f"{FIELD_BYTES * len(schema)}L", *filter(None, variable_sizes)])


def _variable_size_sql(value: str, kind: DataType) -> str | None:
    """Return SQL for a value's size beyond the per-field overhead, or ``None`` for a fixed-width type."""
    match kind:
        case StringType() | BinaryType():
            return f"coalesce(octet_length({value}), 0)"
        case StructType():
            return _row_size_sql(kind, f"{value}.")
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            return _variable_size_sql(f"map_entries({value})", ArrayType(entry_type))
        case ArrayType():
            overhead = f"array_size({value}) * {FIELD_BYTES}L"
            element_size = _variable_size_sql("item", kind.elementType)
            total_size = (
                f"aggregate({value}, {overhead}, (total, item) -> total + {element_size})"
                if element_size
                else overhead
            )
            return f"coalesce({total_size}, 0)"
    return None


def _find_hot_keys(rows: DataFrame, key_sql: str) -> list:
    sampled_keys = rows.selectExpr(f"{key_sql} AS value").sample(
        min(1.0, SAMPLES_PER_HOT_KEY / HOT_ROWS), seed=0
    )
    hot_key_counts = (
        sampled_keys.groupBy("value")
        .count()
        .filter(F.col("count") >= min(SAMPLES_PER_HOT_KEY, HOT_ROWS))
    )
    return [
        row.value for row in hot_key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
