"""Load offense codes from a text file or from a Parquet table of its numbered lines."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.codes import parse_code_list, invalid_code_lines
from blotter.operators.incidents import LARGE_LIST_METADATA
from blotter.sources.files import TextFolder
from blotter.storage import Location, cut_lineage

# Code files up to this size are read by a single task and broadcast. Larger files are read in splits.
SMALL_FILE_BYTES = 4 * 1024 * 1024

LINE_BREAK = r"\r\n|\n|\r"


def load_codes(spark: SparkSession, code_file: str, quoted: bool = False) -> DataFrame:
    """Load a code file as a lookup table to join to incidents. ``quoted`` enables quote-aware CSV parsing."""
    file = Location(spark, code_file).existing()
    if file.size() > SMALL_FILE_BYTES:
        return cut_lineage(parse_code_list(_numbered_lines(file), quoted)).withMetadata(
            "offense_code", LARGE_LIST_METADATA
        )
    return F.broadcast(parse_code_list(_numbered_lines(file).coalesce(1), quoted))


def load_invalid_code_lines(
    spark: SparkSession, code_file: str, quoted: bool = False
) -> DataFrame:
    """Return the lines of a code file that produce no entry in ``load_codes``."""
    return invalid_code_lines(
        _numbered_lines(Location(spark, code_file).existing()), quoted
    )


class CodeSnapshots:
    """Versioned snapshots of a code file, which isolate running streams from edits to the original."""

    def __init__(self, folder: Location, code_file: str, quoted: bool = False):
        self.folder = folder
        self.original = Location(folder.spark, code_file)
        self.quoted = quoted

    def install(self) -> str:
        """Snapshot the file unless it is unchanged, and return the snapshot ID."""
        fingerprint = (
            self.original.existing().uri(),
            self.original.size(),
            self.original.modified(),
        )
        snapshot_id = f"{hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:16]}-{'quoted' if self.quoted else 'plain'}"
        if not (self.folder / snapshot_id).exists():
            with (self.folder / snapshot_id).appearing_whole() as staging:
                self.original.copy_to(staging / self.original.name)
        return snapshot_id

    def load(self, snapshot_id: str) -> DataFrame:
        """Load the code list from an existing snapshot."""
        (file_name,) = (self.folder / snapshot_id).names()
        return load_codes(
            self.folder.spark,
            (self.folder / snapshot_id / file_name).path,
            quoted=snapshot_id.endswith("quoted"),
        )


def _numbered_lines(file: Location) -> DataFrame:
    spark = file.spark
    if file.name.endswith(".parquet"):
        return spark.read.schema("line_no bigint, line_text string").parquet(file.path)
    if file.size() > SMALL_FILE_BYTES:
        with TextFolder(file.path, pattern="*", header_lines=0).numbered(
            spark
        ) as contents:
            return cut_lineage(contents.lines.drop("file_name"))
    lines = F.split(F.regexp_replace("value", rf"(?:{LINE_BREAK})\z", ""), LINE_BREAK)
    exploded_lines = spark.read.text(file.path, wholetext=True).select(
        F.posexplode(lines).alias("before", "line_text")
    )
    return exploded_lines.selectExpr("before + 1L AS line_no", "line_text")
