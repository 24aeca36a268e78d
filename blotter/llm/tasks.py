"""Helpers for running this package's array code in Spark tasks and collecting bounded-size aggregates."""

from __future__ import annotations

import ctypes
import io
import math
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import blotter
from blotter.llm.arrays import to_binary
from blotter.llm.words import chunks
from blotter.storage import Location, new_work_folder, scratch_folder

Batches = Iterable[pa.RecordBatch]
Store = Callable[[DataFrame], DataFrame]

# With Spark's default, a batch of long documents can use hundreds of megabytes of off-heap memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024 * 1024

# Limits how small the slices get when an array sum is split across reduce tasks.
MIN_SLICE_VALUES = 16_384

_prepared_contexts = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, and cap the Arrow batch size if it is unset."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(blotter.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, f"{new_work_folder(spark)}.zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri())
    _prepared_contexts.add(spark.sparkContext)


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        allocator := ctypes.CDLL(None), "malloc_trim"
    ):
        allocator.malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run a function from this package with ``mapInArrow``, releasing unused memory before and after each task."""

    def run_task(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)
        release_memory()

    prepare_executors(df.sparkSession)
    return df.mapInArrow(run_task, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run a function from this package with ``applyInArrow``. The caller must ensure that every group is small."""
    prepare_executors(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda table: func(table), schema)


def map_texts(
    func: Callable[..., pa.Array],
    schema: str,
    text_col: Column | str,
    *other_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of a text column and any other columns. Null texts become empty."""

    def apply(texts, *columns):
        results = (
            func(chunk, *(column[row_slice] for column in columns))
            for row_slice, chunk in chunks(texts)
        )
        return pa.concat_arrays(list(results))

    prepare_executors(SparkSession.active())
    return F.arrow_udf(apply, schema)(as_text(text_col), *other_cols)


def as_text(column: Column | str) -> Column:
    """Cast a column to string, including an untyped all-null column. Invalid UTF-8 is replaced with U+FFFD."""
    return F.make_valid_utf8(
        (F.col(column) if isinstance(column, str) else column).cast("string")
    )


def iter_text_chunks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield small slices of each batch along with their ``text`` column, with nulls replaced by empty strings."""
    for batch in batches:
        for row_slice, texts in chunks(batch["text"]):
            yield batch[row_slice], texts


def get_column_type(df: DataFrame, column: str) -> str:
    return df.select(column).dtypes[0][1]


def estimate_num_partitions(
    texts: DataFrame, partition_bytes: int, row_overhead_bytes: int = 64
) -> int:
    """Estimate the partition count that gives about ``partition_bytes`` of the ``text`` column per partition."""
    total_bytes = texts.select(
        F.sum(
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
            + row_overhead_bytes
        )
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / partition_bytes))


def pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row of binary values per bucket, since they are too small to shuffle individually."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    packed = {
        name: to_binary(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids.astype(np.int64), **packed})


def sum_arrays(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the arrays that ``aggregate_partition`` computes for each partition.

    Each reduce task sums one slice, so the driver collects a single array regardless of the partition count.
    """
    size = math.prod(shape)
    num_slices = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        1 + size // MIN_SLICE_VALUES,
    )
    offsets = np.arange(num_slices + 1) * size // num_slices

    def aggregate_and_slice(batches: Batches) -> Batches:
        partial_sum = (
            aggregate_partition(batches).astype(np.float64, copy=False).ravel()
        )
        yield pa.record_batch(
            {
                "slice": np.arange(num_slices, dtype=np.int32),
                "values": to_binary(partial_sum, offsets),
            }
        )

    def sum_slices(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for slice_id, values in zip(batch["slice"].to_pylist(), batch["values"]):
                sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(
                    values.as_buffer()
                )
        for slice_id, values in sums.items():
            yield pa.record_batch(
                {
                    "slice": pa.array([slice_id], pa.int32()),
                    "values": [values.tobytes()],
                }
            )

    schema = "slice int, values binary"
    slices_df = map_batches(df, aggregate_and_slice, schema).repartitionById(
        num_slices, "slice"
    )
    total = np.zeros(size)
    for slice_id, values in map_batches(slices_df, sum_slices, schema).collect():
        total[offsets[slice_id] : offsets[slice_id + 1]] += np.frombuffer(values)
    return total.reshape(shape)


def sample_texts(df: DataFrame, fraction: Column | float) -> DataFrame:
    """Sample a fraction of the rows and deduplicate them. Sampling by ``text`` hash keeps retries deterministic."""
    return df.filter(
        F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52) < fraction
    ).distinct()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame in shared storage. The data lasts until the context exits."""
    with scratch_folder(spark) as folder:

        def materialize(df: DataFrame) -> DataFrame:
            path = (folder / uuid.uuid4().hex).path
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize
