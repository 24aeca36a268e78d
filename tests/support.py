"""Helpers for building small test inputs and comparing results against reference SQL."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from blotter.plans.catalog import load_reference_sql
from blotter.session import defaults

TIMESTAMP = pa.timestamp("us", "UTC")
TEXT, LONG = pa.string(), pa.int64()
LINES_ARROW_SCHEMA = pa.schema({"line_no": LONG, "line_text": TEXT})
TOPIC = pa.schema(
    {"msg_offset": LONG, "msg_key": TEXT, "msg_value": TEXT, "broker_ts": TIMESTAMP}
)
PUBLISHED_ARROW_SCHEMA = TOPIC.append(
    pa.field(
        "msg_headers", pa.list_(pa.struct({"header_key": TEXT, "header_value": TEXT}))
    )
)
SCHEMAS = {
    "incident_files": LINES_ARROW_SCHEMA.insert(0, pa.field("file_name", TEXT)),
    "incident_topic": TOPIC,
    "code_lines": LINES_ARROW_SCHEMA,
    "code_lines_revised": LINES_ARROW_SCHEMA,
    "stats_topic": PUBLISHED_ARROW_SCHEMA,
    "alert_topic": PUBLISHED_ARROW_SCHEMA,
    "incident_archive": pa.schema(
        {
            "record_no": LONG,
            "incident_id": TEXT,
            "event_ts": TIMESTAMP,
            "offense_code": TEXT,
            "arrest": pa.bool_(),
            "domestic": pa.bool_(),
            "district": TEXT,
            "com_area": pa.int32(),
            "latitude": pa.float64(),
            "longitude": pa.float64(),
        }
    ),
}

# Offense codes defined in ``CODE_LINES``: an index crime and a non-index offense.
SERIOUS, MINOR = "0110", "0220"
CODE_LINES = (
    "code,category,description,index",
    "110,ROBBERY,ARMED,I",
    "0220,FRAUD,BY MAIL,N",
)


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def line(day, code=SERIOUS, district="7", incident_id="1", arrest=False):
    """Build a CSV line for an incident at noon UTC on the given day."""
    return f"{incident_id},{day}T12:00:00.000Z,{code},{arrest},False,{district},1,41.8,-87.6"


def write_rows(path, table, records):
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    schema = SCHEMAS[table]
    temp_path = path.with_name("_writing")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in records], schema),
        temp_path,
    )
    temp_path.rename(path)


def write_capture(folder, **tables):
    """Write a capture with one Parquet file per table. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(Path(folder, f"{table}.parquet"), table, tables.get(table, []))
    return str(folder)


def append_messages(topic_dir, *values, at=utc("2024-01-04")):
    """Append messages to a directory-backed topic."""
    part_files = list(Path(topic_dir).glob("*.parquet"))
    start_offset = 1 + sum(
        pq.read_metadata(part_file).num_rows for part_file in part_files
    )
    messages = [
        (offset, None, value, at) for offset, value in enumerate(values, start_offset)
    ]
    write_rows(
        Path(topic_dir, f"{len(part_files)}.parquet"), "incident_topic", messages
    )
    return str(topic_dir)


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    records = zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def create_dataframe(spark, **columns):
    """Create a DataFrame from the given columns without starting Python workers."""
    return spark.createDataFrame(pa.table(columns))


def evaluate_expression(spark, expression, texts):
    """Evaluate an expression over the ``text`` column and return a mapping from each text to its result."""
    return dict(
        rows(
            create_dataframe(spark, text=pa.array(list(texts), TEXT)).select(
                "text", expression
            )
        )
    )


def measure_bytes_read(spark, action):
    """Return the number of bytes an action reads from files, according to Hadoop FileSystem statistics."""

    def get_total_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_total_bytes_read()
    with defaults(
        spark, {"parquet.hadoop.vectored.io.enabled": "false"}
    ):  # Vectored reads are not counted.
        action()
    return get_total_bytes_read() - bytes_before


class StageMetrics(NamedTuple):
    """A stage's task count, input records, shuffle write records and maximum shuffle read records per task."""

    tasks: int
    scanned: int
    shuffled_out: int
    most_shuffled_in: int


def collect_stage_metrics(spark, action):
    """Run an action and return its stage metrics from Spark's status store, in stage order."""
    context = spark.sparkContext._jsc.sc()
    store = context.statusStore()

    def get_completed_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        status = spark._jvm.org.apache.spark.status.api.v1.StageStatus.COMPLETE
        return store.stageList([status], False, False, no_quantiles, []).iterator()

    def get_stage_metrics(stage):
        tasks = store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        ).iterator()
        max_records_read = 0
        while tasks.hasNext():
            max_records_read = max(
                max_records_read,
                tasks.next().taskMetrics().get().shuffleReadMetrics().recordsRead(),
            )
        return StageMetrics(
            stage.numTasks(),
            stage.inputRecords(),
            stage.shuffleWriteRecords(),
            max_records_read,
        )

    stages_desc = get_completed_stages()
    baseline_stage_id = stages_desc.next().stageId() if stages_desc.hasNext() else -1
    action()
    stages_desc, metrics = get_completed_stages(), []
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() > baseline_stage_id
    ):
        metrics.append(get_stage_metrics(stage))
    return metrics[::-1]


def run_sql(capture_dir, sql):
    """Run DuckDB SQL against a capture's tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{capture_dir}/{table}.parquet'")
        return pa.table(conn.sql(sql))


def assert_matches_definition(result_df, query, capture_dir):
    actual = result_df.toArrow()
    expected = run_sql(capture_dir, load_reference_sql(query))
    assert actual.column_names == expected.column_names, actual.column_names
    actual = _to_row_multiset(actual)
    expected = _to_row_multiset(expected)
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def _to_row_multiset(table):
    def normalize_column(column):
        if pa.types.is_timestamp(column.type):
            return column.cast(LONG).to_pylist()
        return [
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in column.to_pylist()
        ]

    return Counter(zip(*map(normalize_column, table.columns)))
