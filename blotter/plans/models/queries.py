"""Queries that train models on the capture up to a cutoff date and evaluate them on later data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.training import train_arrest_model, train_district_model
from blotter.models.centres import fit_centres
from blotter.models.nowcast import nowcast
from blotter.models.volume import forecast_volume
from blotter.sources.capture import Capture
from blotter.storage import new_work_folder

TRAINING_CUTOFF = datetime(2021, 7, 1, tzinfo=UTC)
FIRST_FORECAST_WEEK = datetime(2021, 10, 28, tzinfo=UTC)
NOWCAST_WEEK_END = datetime(2023, 12, 7, tzinfo=UTC)


def incident_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four cluster centres to each district's incident locations, as candidate patrol posts."""
    return fit_centres(Capture(spark, data_dir).archive())


def arrest_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrest probability of each record from July 2021 onward, training on earlier records."""
    capture = Capture(spark, data_dir)
    return train_arrest_model(
        capture.archive(), capture.codes(), TRAINING_CUTOFF, new_work_folder(spark)
    )


def district_from_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a record's district from its coordinates, to impute missing districts and flag suspect ones."""
    return train_district_model(
        Capture(spark, data_dir).archive(), TRAINING_CUTOFF, new_work_folder(spark)
    )


def weekly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast incident volume per district for the eight weeks from 28 October 2021, alongside the actuals."""
    return forecast_volume(
        Capture(spark, data_dir).archive().filter("district IS NOT NULL"),
        FIRST_FORECAST_WEEK,
    )


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each district's final count for the week ending 7 December 2023, as of that date."""
    return nowcast(Capture(spark, data_dir).topic_incidents(), NOWCAST_WEEK_END)
