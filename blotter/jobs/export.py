"""Export the typed archive as feed files in event-time order, so history can be replayed without late incidents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import format_timestamp
from blotter.session import run_concurrently
from blotter.sources.files import ROW_IN_PARTITION, TextFolder
from blotter.storage import Location, cached

HEADER = "id,date,code,arrest,domestic,district,area,latitude,longitude"
MISSING_VALUE = '""'

MANIFEST_FILE = "_export.json"

# The reason a record cannot be serialized as a feed line, or null if it can.
REJECTION_REASON_SQL = """CASE
    WHEN event_ts IS NULL THEN 'no_time'
    WHEN event_ts NOT BETWEEN TIMESTAMP_LTZ '0001-01-01T00:00:00Z' AND TIMESTAMP_LTZ '9999-12-31T23:59:59.999999Z'
        THEN 'year_out_of_range'
    WHEN concat_ws('', incident_id, offense_code, district) RLIKE r'[,\\r\\n]' THEN 'separator_in_text'
END"""


def export_archive(archive: DataFrame, output_path: str) -> TextFolder:
    """Write deduplicated records to ``<output_path>/files``, and unserializable ones to ``<output_path>/quarantine``.

    The export is staged and only committed after it is read back and its row count verified. A previous
    export is moved to a backup path; any other folder at the output path raises ``ValueError``.
    """
    spark = archive.sparkSession
    target = Location(spark, output_path)
    if target.exists() and not (target / MANIFEST_FILE).exists():
        raise ValueError(
            f"{output_path} holds something other than an export; write elsewhere"
        )

    with cached(
        archive.distinct().withColumn("reason", F.expr(REJECTION_REASON_SQL))
    ) as records, target.appearing_whole() as staging:
        record_count = records.count()
        rejected_records = records.filter("reason IS NOT NULL")
        run_concurrently(
            spark,
            lambda: _write_files(records.filter("reason IS NULL"), staging / "files"),
            lambda: (staging / "quarantine").write_rows(rejected_records),
        )
        with TextFolder((staging / "files").path).numbered(spark) as written:
            written_count = written.sizes.agg(F.sum("line_count")).first()[0] or 0
            quarantined_count = rejected_records.count()
        if written_count + quarantined_count != record_count:
            raise RuntimeError(
                f"of {record_count} records, {written_count} were written and {quarantined_count} quarantined"
            )
        (staging / MANIFEST_FILE).write_json(
            {
                "records": record_count,
                "sent": written_count,
                "quarantined": quarantined_count,
            }
        )
        if target.exists():
            target.move_to(
                target.sibling(f"{target.name}.replaced-{uuid.uuid4().hex[:12]}")
            )
    return TextFolder((target / "files").path)


def format_feed_line() -> Column:
    """Format an archive record as a comma-separated feed line."""
    flags = (F.initcap(F.col(flag).cast("string")) for flag in ("arrest", "domestic"))
    date = format_timestamp("event_ts")
    area = F.concat("com_area", F.lit(".0"))
    fields = (
        "incident_id",
        date,
        "offense_code",
        *flags,
        "district",
        area,
        "latitude",
        "longitude",
    )
    return F.concat_ws(
        ",",
        *(
            F.coalesce(F.concat(field, F.lit("")), F.lit(MISSING_VALUE))
            for field in fields
        ),
    )


def _write_files(records: DataFrame, folder: Location) -> None:
    """Write one file per event-time range partition, then rename the files so they sort chronologically."""
    sorted_lines = records.select(
        "event_ts", "record_no", format_feed_line().alias("line")
    ).orderBy("event_ts", "record_no")
    lines_with_header = sorted_lines.selectExpr(
        f"if({ROW_IN_PARTITION} = 0, concat('{HEADER}\\n', line), line)"
    )
    lines_with_header.write.option("maxRecordsPerFile", 0).text(folder.path)
    for name in folder.names():
        (folder / name).move_to(
            folder / f"part-{int(name.split('-')[1]):09d}-archive.csv"
        )
