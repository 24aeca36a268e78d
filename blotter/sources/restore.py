"""Restore captured lines to text files so that folder-based jobs can run on a capture."""

from __future__ import annotations

import math
import uuid
from itertools import accumulate, groupby
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.functions.lines import matches_pattern
from blotter.operators.files import EXPORT_PATTERN, file_line_stats, with_rank_in_file
from blotter.operators.joins import PER_FILE_BROADCAST_FACTOR, join_lookup
from blotter.sources.files import CONTINUATION_CHUNKS_PATH, TextFolder, escape_name
from blotter.storage import Location, cut_lineage

# Maximum line count and approximate byte limit per file chunk. Each chunk is written by a single task.
PIECE_LINES = 1_000_000
PIECE_BYTES = 32 * 1024 * 1024

# Bytes are summed per range ("stretch") of this many line numbers, assuming uniform line length within a range.
STRETCH_LINES = 10_000

# Tasks per full chunk of data, so that two large chunks rarely hash to the same partition.
TASKS_PER_CHUNK = 4

BYTE_ORDER_MARK = "\ufeff"


def restore_files(
    folder: Location,
    lines: DataFrame,
    pattern: str = EXPORT_PATTERN,
    joined: bool = True,
) -> TextFolder:
    """Rebuild the files matching ``pattern`` from their lines, committing each to ``folder`` atomically.

    Text files cannot skip line numbers, so gaps are collapsed and a missing first line becomes an empty
    header. Use ``with_captured_line_numbers`` to recover the original numbers after reading the folder.

    On most file systems, concatenating the chunks of a large file streams all of its bytes through the driver.
    With ``joined=False`` the chunks are only renamed, and the returned folder reads them as a single file.
    """
    chunks = _partition_into_chunks(
        lines.filter(matches_pattern("file_name", pattern) & (F.col("line_no") >= 1))
    )
    text = F.col("line_text")
    is_first_chunk = F.col("piece").endswith(",0")
    prefix = F.when(is_first_chunk & (F.col("line_no") > 1), "\n")
    if not joined:
        # The reader strips one BOM from the start of each chunk, so add a second to preserve a BOM in the data.
        prefix = prefix.when(
            ~is_first_chunk & text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
        )
    is_chunk_start = F.expr(
        "row_number() OVER (PARTITION BY piece ORDER BY line_no) = 1"
    )
    prefixed = chunks.withColumn(
        "line_text",
        F.when(is_chunk_start, F.concat(prefix.otherwise(""), text)).otherwise(text),
    )

    staging = folder / f"_writing-{uuid.uuid4().hex}"
    try:
        sorted_lines = prefixed.sortWithinPartitions("piece", "line_no").select(
            "piece", "line_text"
        )
        sorted_lines.write.option("maxRecordsPerFile", 0).partitionBy("piece").text(
            staging.path
        )
        staged_chunks = {
            _parse_chunk_id(chunk): chunk
            for chunk in staging.matching("piece=*/part-*")
        }
        for name in {
            name for name, _ in staged_chunks if (name, 0) not in staged_chunks
        }:
            staged_chunks[name, 0] = staging / uuid.uuid4().hex
            staged_chunks[name, 0].write_bytes(b"\n")
        for name, chunk_ids in groupby(
            sorted(staged_chunks), key=lambda chunk_id: chunk_id[0]
        ):
            file_chunks = [staged_chunks[chunk_id] for chunk_id in chunk_ids]
            _commit_file(
                folder,
                escape_name(name),
                [file_chunks] if joined else [[chunk] for chunk in file_chunks],
            )
    finally:
        staging.discard()
    return TextFolder(folder.path, pattern, escaped=True)


def restore_file(folder: Location, lines: DataFrame, name: str) -> str:
    """Rebuild a single file in ``folder`` from its numbered lines and return its path."""
    restore_files(folder, lines.withColumn("file_name", F.lit(name)), pattern="*")
    file = folder / escape_name(name)
    if not file.exists():
        file.write_bytes(b"")
    return file.path


def with_captured_line_numbers(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Map the ``line_no`` of rows read from restored files back to the captured line numbers, per ``file_name``."""
    data_lines = lines.filter("line_no > 1").select("file_name", "line_no")
    files_with_gaps = file_line_stats(data_lines).filter(
        "last_line_no > line_count + 1"
    )
    if files_with_gaps.isEmpty():
        return rows
    ranked = with_rank_in_file(data_lines, cut_lineage(files_with_gaps))
    line_no_mapping = ranked.selectExpr(
        "file_name", "line_no AS captured_no", "rank + 1 AS line_no"
    )
    renumbered = rows.join(line_no_mapping, ["file_name", "line_no"], "left")
    return renumbered.withColumn(
        "line_no", F.coalesce("captured_no", "line_no")
    ).select(rows.columns)


def _partition_into_chunks(lines: DataFrame) -> DataFrame:
    """Repartition lines by chunk ID (``piece``), keeping partition size bounded as line count and length grow.

    A chunk ID is a file name plus an index. Indexes increase with line number but may not be contiguous.
    """
    lines = lines.withColumn("stretch", F.expr(f"(line_no - 1) DIV {STRETCH_LINES}"))
    size_aggs = named(
        lines="count(*)", bytes="sum(coalesce(octet_length(line_text), 0) + 1)"
    )
    bound_aggs = named(first_no="min(line_no)", last_no="max(line_no)")
    range_stats = cut_lineage(
        lines.groupBy("file_name", "stretch").agg(*size_aggs, *bound_aggs)
    )
    total_lines, total_bytes = range_stats.selectExpr(
        "coalesce(sum(lines), 0)", "coalesce(sum(bytes), 0)"
    ).first()

    index_expr = f"(line_no - 1) DIV {PIECE_LINES}"
    if total_bytes > PIECE_BYTES:
        lines = _with_chunks_before(lines, range_stats)
        index_expr = f"{index_expr} + full_pieces"
    num_partitions = math.ceil(
        TASKS_PER_CHUNK * max(total_lines / PIECE_LINES, total_bytes / PIECE_BYTES)
    )
    chunks = lines.selectExpr(
        f"concat(url_encode(file_name), ',', {index_expr}) AS piece",
        "line_no",
        "line_text",
    )
    return chunks.repartition(
        max(num_partitions, lines.sparkSession.sparkContext.defaultParallelism), "piece"
    )


def _with_chunks_before(lines: DataFrame, range_stats: DataFrame) -> DataFrame:
    """Add ``full_pieces``, each line's estimated byte offset in whole chunks. Only large files need a lookup."""
    running_totals = range_stats.withColumn(
        "so_far", F.expr("sum(bytes) OVER (PARTITION BY file_name ORDER BY stretch)")
    )
    overflow_ranges = cut_lineage(running_totals.filter(f"so_far > {PIECE_BYTES}"))
    lines_with_stats = join_lookup(
        lines,
        overflow_ranges,
        ["file_name", "stretch"],
        "left",
        PER_FILE_BROADCAST_FACTOR,
    )
    offset_expr = (
        "so_far - bytes + bytes * (line_no - first_no) DIV (last_no - first_no + 1)"
    )
    return lines_with_stats.withColumn(
        "full_pieces", F.expr(f"coalesce(({offset_expr}) DIV {PIECE_BYTES}, 0)")
    )


def _commit_file(folder: Location, name: str, parts: list[list[Location]]) -> None:
    """Assemble each part of a file from its chunks, writing the first part last so the file appears atomically."""
    part_sizes = [sum(chunk.size() for chunk in part) for part in parts[:-1]]
    for byte_offset, part in zip(accumulate(part_sizes), parts[1:]):
        (folder / CONTINUATION_CHUNKS_PATH).make_folder()
        (folder / CONTINUATION_CHUNKS_PATH / f"{name}@{byte_offset}").assemble(part)
    (folder / name).assemble(parts[0])


def _parse_chunk_id(chunk: Location) -> tuple[str, int]:
    """Parse the file name and chunk index from a staged chunk's path."""
    name, _, index = (
        unquote(chunk.path.split("/")[-2]).removeprefix("piece=").rpartition(",")
    )
    return unquote_plus(name), int(index)
