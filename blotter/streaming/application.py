"""End-to-end application that computes statistics and alerts from a single stream of raw lines."""

from __future__ import annotations

from pyspark.sql import SparkSession

from blotter.session import run_concurrently
from blotter.sources.inputs import TopicSource
from blotter.streaming.alerts import AlertRule, Clock, WindowAlerts
from blotter.streaming.incidents import IncidentBatch, IncidentStream
from blotter.streaming.statistics import StatsUpdatePublisher


class Application(IncidentStream):
    """Publish a statistics message for every incident, and an alert for each incident above the threshold.

    Lines are read and parsed once, and both outputs share the same source offsets. By default,
    windows use the broker timestamp, so incidents without an event time are also counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: TopicSource,
        stats_output: str,
        alert_output: str,
        state_dir: str,
        rule: AlertRule = AlertRule(clock=Clock.BROKER),
    ):
        super().__init__(
            spark,
            source,
            [stats_output, alert_output],
            state_dir,
            **rule.state_settings,
        )
        self.columns = tuple(dict.fromkeys(StatsUpdatePublisher.columns + rule.columns))
        self.stats = StatsUpdatePublisher(self, stats_output)
        self.alerts = WindowAlerts(self, alert_output, rule)

    def process(self, batch: IncidentBatch) -> None:
        run_concurrently(
            self.spark,
            lambda: self.stats.process(batch),
            lambda: self.alerts.process(batch),
        )
