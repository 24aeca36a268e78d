"""SCD Type 2 history of incidents, with the offset range over which each version was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.operators.incidents import FACT_COLUMNS, FACTS_SCHEMA, NO_ID
from blotter.operators.joins import has_hot_key
from blotter.operators.running import RangeBlocks, running, running_sums
from blotter.session import run_concurrently
from blotter.sources.inputs import TopicSource
from blotter.sources.tables import AppendLog
from blotter.storage import Location, cached
from blotter.streaming.incidents import IncidentBatch, IncidentStream

VERSION_SCHEMA = (
    "incident_id string, version_no bigint, from_offset bigint, to_offset bigint, "
    f"facts struct<{FACTS_SCHEMA}>, is_index boolean, messages bigint, downgraded boolean"
)

# When partitioned by ID, each task sorts its reports three times, so it gets only a fraction of a block's rows.
TASKS_PER_BLOCK = 2


class CorrectionHistory(IncidentStream):
    """Create a new version of an incident whenever a message changes one of its fact columns.

    Current versions are stored in a table keyed by ID, and superseded versions move to an append-only log.
    A version is ``downgraded`` if it is not an index crime but the previous version was. Incidents without
    an ID are quarantined with the invalid lines.
    """

    columns = ("incident_id", *FACT_COLUMNS, "is_index")
    problem = f"if(incident_id = '', '{NO_ID}', problem)"

    def __init__(
        self, spark: SparkSession, source: TopicSource, output: str, state_dir: str
    ):
        super().__init__(spark, source, [output], state_dir)
        self.current = self.table(
            Location(spark, output) / "current", VERSION_SCHEMA, ["incident_id"]
        )
        self.replaced = AppendLog(Location(spark, output) / "replaced", VERSION_SCHEMA)

    def history(self) -> DataFrame:
        """Return one row per version with its message count. ``to_offset`` is null for the current version."""
        range_cols = ("incident_id", "version_no", "from_offset", "to_offset")
        return (
            self.replaced.read()
            .union(self.current.read())
            .select(*range_cols, "facts.*", "messages", "downgraded")
        )

    def process(self, batch: IncidentBatch) -> None:
        reports_df = batch.incidents.filter("incident_id <> ''")
        ids_df = reports_df.select("incident_id").distinct()
        with cached(ids_df), cached(
            self.current.lookup(ids_df, batch.number)
        ) as state_df:
            with cached(
                _affected_versions(reports_df, state_df, batch.blocks), eager=True
            ) as versions_df:
                run_concurrently(
                    self.spark,
                    lambda: self.current.upsert(
                        versions_df.filter("to_offset IS NULL"), batch.number
                    ),
                    lambda: self.replaced.append(
                        versions_df.filter("to_offset IS NOT NULL"), batch.name
                    ),
                )


def _affected_versions(
    reports_df: DataFrame, state_df: DataFrame, blocks: RangeBlocks
) -> DataFrame:
    """Return the versions that the reports open, extend or close.

    Only hot keys are processed per range block, to avoid skewing a single task. All other rows are
    repartitioned by ID, so change detection, version numbering and aggregation share one shuffle.
    """
    if not blocks.cuts:
        return _versions(reports_df, state_df, blocks)
    is_hot = has_hot_key(reports_df, "incident_id")
    num_tasks = TASKS_PER_BLOCK * (len(blocks.cuts) + 1)
    hot_versions_df = _versions(
        reports_df.filter(is_hot), state_df.filter(is_hot), blocks
    )
    reports_df, state_df = (
        df.filter(~is_hot).repartition(num_tasks, "incident_id")
        for df in (reports_df, state_df)
    )
    return hot_versions_df.unionByName(
        _versions(reports_df, state_df, RangeBlocks(blocks.position))
    )


def _versions(
    reports_df: DataFrame, state_df: DataFrame, blocks: RangeBlocks
) -> DataFrame:
    """Aggregate new reports and stored state into one row per version."""
    # A message that opens a version also closes the previous one. A union of both roles would run the numbering twice.
    closes = F.explode(
        F.expr("if(opens AND version_no > 1, array(false, true), array(false))")
    )
    versioned_df = _with_version_no(reports_df, state_df, blocks).withColumn(
        "closes", closes
    )
    increments_df = versioned_df.withColumns(
        {"from_offset": F.col("msg_offset"), "messages": F.expr("1L")}
    )
    value_cols = ("from_offset", "messages", "facts", "is_index", "downgraded")
    updates_df = increments_df.selectExpr(
        "incident_id",
        "if(closes, version_no - 1, version_no) AS version_no",
        "if(closes, msg_offset, NULL) AS to_offset",
        *(f"if(closes, NULL, {column}) AS {column}" for column in value_cols),
    )
    max_exprs = {
        column: f"max({column})"
        for column in ("to_offset", "facts", "is_index", "downgraded")
    }
    agg_exprs = named(
        from_offset="min(from_offset)", messages="sum(messages)", **max_exprs
    )
    return (
        updates_df.unionByName(state_df)
        .groupBy("incident_id", "version_no")
        .agg(*agg_exprs)
    )


def _with_version_no(
    reports_df: DataFrame, state_df: DataFrame, blocks: RangeBlocks
) -> DataFrame:
    """Compare each report with the previous one and number versions by a running count of changes."""
    previous = F.struct("facts", "is_index").alias("previous")
    facts_df = reports_df.select(
        "incident_id", "msg_offset", "is_index", F.struct(*FACT_COLUMNS).alias("facts")
    )
    facts_df = facts_df.select("*", previous)
    initial_df = state_df.select("incident_id", previous)
    lagged_df = running(
        facts_df,
        ["incident_id"],
        {"previous": "last"},
        blocks,
        initial_df,
        include_own=False,
    )
    is_new = ~F.col("facts").eqNullSafe(F.col("previous.facts"))
    downgraded = is_new & F.expr("coalesce(previous.is_index, false) AND NOT is_index")
    flagged_df = lagged_df.withColumns(
        {"opens": is_new, "version_no": is_new.cast("bigint"), "downgraded": downgraded}
    )
    return running_sums(
        flagged_df.drop("previous"), ["incident_id"], ["version_no"], blocks, state_df
    )
