"""Streaming statistics in which the latest version of an incident supersedes earlier versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.counters import COUNTERS, sum_columns
from blotter.operators.joins import latest_per_key
from blotter.operators.statistics import STATS_KEYS, STATS_SCHEMA, with_counters
from blotter.session import run_concurrently
from blotter.sources.inputs import TopicSource
from blotter.storage import Location, cached
from blotter.streaming.incidents import IncidentBatch, IncidentStream

VERSIONS_SCHEMA = (
    "incident_id string, month string, category string, district string, "
    "arrest boolean, domestic boolean, is_index boolean"
)


class CorrectedStatsStream(IncidentStream):
    """Count only the latest version of each incident ID. Incidents with an empty ID are all counted.

    The state holds the currently counted version of each ID. A micro-batch adds its latest versions
    and retracts the ones they supersede, so only the affected groups are rewritten.
    """

    columns = ("incident_id", *STATS_KEYS, "arrest", "domestic", "is_index")

    def __init__(
        self, spark: SparkSession, source: TopicSource, table: str, state_dir: str
    ):
        super().__init__(spark, source, [table], state_dir)
        self.versions = self.table(
            self.state / "versions", VERSIONS_SCHEMA, ["incident_id"]
        )
        self.counters = self.table(
            Location(spark, table), STATS_SCHEMA, STATS_KEYS, alive="total > 0"
        )

    def current(self) -> DataFrame:
        """Return one row per group that still has at least one incident."""
        return self.counters.read()

    def process(self, batch: IncidentBatch) -> None:
        with_id_df = batch.incidents.filter("incident_id <> ''")
        no_id_df = batch.incidents.filter("incident_id = ''")
        with cached(
            latest_per_key(with_id_df, ["incident_id"], "msg_offset"), eager=True
        ) as latest_df:
            previous_df = self.versions.lookup(latest_df, before=batch.number)
            increments_df = (
                _increments(no_id_df)
                .union(_increments(latest_df))
                .union(_increments(previous_df, sign=-1))
            )
            deltas_df = increments_df.groupBy(*STATS_KEYS).agg(*sum_columns())
            run_concurrently(
                self.spark,
                lambda: self.versions.upsert(latest_df, batch.number),
                lambda: self.counters.merge(deltas_df, sum_columns(), batch.number),
            )


def _increments(incidents_df: DataFrame, sign: int = 1) -> DataFrame:
    return with_counters(incidents_df).select(
        *STATS_KEYS, *((F.col(name) * sign).alias(name) for name in COUNTERS)
    )
