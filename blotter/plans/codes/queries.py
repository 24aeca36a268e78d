"""Queries that load the code file and compare its versions and parsing modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.reports import codes
from blotter.sources.capture import Capture
from blotter.sources.codes import load_invalid_code_lines, load_codes
from blotter.sources.restore import with_captured_line_numbers
from blotter.sources.tables import write_table
from blotter.storage import Location, new_work_folder


def code_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the code list from the text file as the jobs do, splitting lines on every comma."""
    capture = Capture(spark, data_dir)
    return _with_captured_line_no(
        load_codes(
            spark, capture.restore_code_file(Location(spark, new_work_folder(spark)))
        ),
        capture,
    )


def code_list_load_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the code list as quoted CSV, flag the additional codes as ``recovered`` and write out invalid lines."""
    capture = Capture(spark, data_dir)
    work_dir = new_work_folder(spark)
    code_file = capture.restore_code_file(Location(spark, work_dir))
    write_table(
        load_invalid_code_lines(spark, code_file, quoted=True), f"{work_dir}/left_out"
    )
    plain_codes = load_codes(spark, code_file).select(
        "offense_code", F.lit(False).alias("recovered")
    )
    quoted_codes = _with_captured_line_no(
        load_codes(spark, code_file, quoted=True), capture
    )
    return quoted_codes.join(plain_codes, "offense_code", "left").fillna(
        {"recovered": True}
    )


def unlisted_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes in the input topic that are missing from the code list, with their most likely match."""
    capture = Capture(spark, data_dir)
    return codes.unlisted_codes(capture.topic_incidents(), capture.codes())


def code_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes changed by the revised code file, with each change's impact on the archive."""
    capture = Capture(spark, data_dir)
    return codes.revision_impact(
        capture.codes(), capture.codes("code_lines_revised"), capture.archive()
    )


def quoted_code_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly statistics that would change if the code file were parsed as quoted CSV."""
    capture = Capture(spark, data_dir)
    return codes.restated_stats(
        capture.topic_incidents(), capture.codes(), capture.codes(quoted=True)
    )


def _with_captured_line_no(code_list: DataFrame, capture: Capture) -> DataFrame:
    entries, lines = (
        df.withColumn("file_name", F.lit("codes"))
        for df in (code_list, capture.table("code_lines"))
    )
    return with_captured_line_numbers(entries, lines).drop("file_name")
