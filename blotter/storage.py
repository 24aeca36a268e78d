"""Utilities for Hadoop file system paths and the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from blotter.session import defaults, is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Let AQE coalesce the partitions of a cached aggregate, so that writing it produces fewer files.
CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# A quarter of Spark's defaults: a task reads the same number of small files, but large files get smaller splits.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}


class Location:
    """A file or directory path, with file system operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("every path must be given")
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def sibling(self, name: str) -> Location:
        """Return the location with the given name in the same parent directory."""
        return Location(self.spark, self.path.removesuffix(self.name) + name)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def existing(self) -> Location:
        """Return this location, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"there is nothing at {self.path}")
        return self

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def set_modified(self, milliseconds: int) -> None:
        """Set the modification time, leaving the access time unchanged."""
        self._file_system.setTimes(self._hadoop_path, milliseconds, -1)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[Location]:
        """Return the paths under this directory that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path)
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def copy_to(self, target: Location) -> None:
        """Copy a small file or directory. The target may be on a different file system."""
        copy_args = (
            self._file_system,
            self._hadoop_path,
            target._file_system,
            target._hadoop_path,
        )
        delete_source = False
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            *copy_args, delete_source, hadoop_conf
        )

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def assemble(self, part_files: Sequence[Location]) -> None:
        """Concatenate part files written by the caller into this file, removing the originals.

        HDFS only relinks the blocks. File systems without native concat fall back to streaming the bytes.
        """
        if len(part_files) == 1:
            part_files[0].move_to(self)
            return
        staging_dir = self.sibling(f"_joining-{uuid.uuid4().hex}")
        staging_dir.make_folder()
        try:
            sources = [staging_dir / str(index) for index in range(len(part_files))]
            for part_file, source in zip(part_files, sources):
                part_file.move_to(source)
            (staging_dir / "whole")._concatenate(
                [source._hadoop_path for source in sources]
            )
            (staging_dir / "whole").move_to(self)
        finally:
            staging_dir.discard()

    def _concatenate(self, paths: list) -> None:
        hadoop = self.spark._jvm.org.apache.hadoop
        fs = self._file_system
        supports_concat = fs.hasPathCapability(
            self._hadoop_path, "fs.capability.paths.concat"
        )
        with closing(fs.create(self._hadoop_path, False)) as output_stream:
            for path in [] if supports_concat else paths:
                with closing(fs.open(path)) as input_stream:
                    input_stream.transferTo(output_stream)
        if supports_concat:
            sources = self.spark.sparkContext._gateway.new_array(
                hadoop.fs.Path, len(paths)
            )
            sources[:] = paths
            fs.concat(self._hadoop_path, sources)

    def discard(self) -> None:
        """Recursively delete this path. Use only on paths the caller created during this run."""
        self._file_system.delete(self._hadoop_path, True)

    @contextmanager
    def appearing_whole(self) -> Iterator[Location]:
        """Yield a hidden staging path for an atomic write, and rename it to this path on success."""
        staging = self.sibling(f"_writing-{uuid.uuid4().hex}")
        try:
            yield staging
            staging.move_to(self)
        except BaseException:
            staging.discard()
            raise

    def write_rows(self, rows: DataFrame, folder_by: str | None = None) -> None:
        """Atomically write a new Parquet directory, optionally partitioned by the ``folder_by`` column."""
        with self.appearing_whole() as staging:
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            writer.parquet(staging.path, partitionBy=folder_by)

    def read_json(self) -> dict:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, content: dict) -> None:
        self.write_bytes(json.dumps(content, indent=2).encode())

    def write_bytes(self, content: bytes) -> None:
        with self.appearing_whole() as staging, closing(
            self._file_system.create(staging._hadoop_path, False)
        ) as out:
            out.write(bytearray(content))


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _folder_until_exit())
    return Location(spark, configured_dir or sc.getCheckpointDir())


def _folder_until_exit() -> str:
    """Create a local temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="blotter-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return (shared_folder(spark) / f"blotter-{uuid.uuid4().hex}").path


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a temporary directory under the shared directory, and delete it when the context exits."""
    scratch_dir = Location(spark, new_work_folder(spark))
    scratch_dir.make_folder()
    try:
        yield scratch_dir
    finally:
        scratch_dir.discard()


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed.

    ``eager`` materializes the cache up front so that concurrent actions do not each compute it.
    """
    with defaults(rows.sparkSession, CACHE_COALESCE_SETTINGS):
        rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")
