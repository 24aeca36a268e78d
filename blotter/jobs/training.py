"""Train models on older archive records and evaluate them on newer ones."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.models import arrests, districts
from blotter.operators.incidents import HAS_POSITION, with_category
from blotter.session import run_concurrently
from blotter.sources.tables import read_table, write_table
from blotter.storage import Location

log = logging.getLogger(__name__)


def train_arrest_model(
    archive_df: DataFrame, codes_df: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on records before the cutoff and return the later records with their predicted ``probability``.

    Each run adds a model to ``models`` and overwrites the ``scores`` and ``quality`` tables under ``output_dir``.
    """
    deduplicated_df = archive_df.select(
        "record_no", "event_ts", "offense_code", "arrest", "domestic", "district"
    ).distinct()
    records_df = with_category(deduplicated_df, codes_df)
    model = arrests.train(records_df.filter(F.col("event_ts") < cutoff))
    scores_df = arrests.score(model, records_df.filter(F.col("event_ts") >= cutoff))
    spark = archive_df.sparkSession
    run_concurrently(
        spark,
        lambda: _save_model(model, Location(spark, output_dir) / "models"),
        lambda: write_table(
            scores_df.select("record_no", "arrest", "probability"),
            f"{output_dir}/scores",
        ),
    )
    saved_df = read_table(spark, f"{output_dir}/scores")
    _report_metrics(arrests.log_loss(saved_df), output_dir)
    return saved_df


def load_arrest_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    """Load the latest model saved by ``train_arrest_model``, for use with ``arrests.score``."""
    models_dir = Location(spark, output_dir) / "models"
    if not models_dir.names():
        raise FileNotFoundError(f"there is no model in {models_dir.path}")
    return PipelineModel.load((models_dir / models_dir.names()[-1]).path)


def train_district_model(
    archive_df: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on records before the cutoff that have a district and return predictions for all other records.

    Records without coordinates are excluded. Writes the ``map``, ``predictions`` and ``quality`` tables under ``output_dir``.
    """
    is_training_row = F.coalesce(
        F.col("event_ts") < cutoff, F.lit(False)
    ) & F.isnotnull("district")
    geolocated_df = archive_df.filter(HAS_POSITION)
    train_df, holdout_df = (
        geolocated_df.filter(condition)
        .select("record_no", "district", "latitude", "longitude")
        .distinct()
        for condition in (is_training_row, ~is_training_row)
    )
    district_map_df = write_table(districts.train(train_df), f"{output_dir}/map")
    predictions_df = districts.predict(district_map_df, holdout_df).select(
        "record_no", "district", "predicted_district"
    )
    saved_df = write_table(predictions_df, f"{output_dir}/predictions")
    _report_metrics(districts.accuracy(saved_df), output_dir)
    return saved_df


def _save_model(model: PipelineModel, models_dir: Location) -> None:
    with (
        models_dir / f"{len(models_dir.names()):06d}"
    ).appearing_whole() as staging_dir:
        model.save(staging_dir.path)


def _report_metrics(metrics_df: DataFrame, output_dir: str) -> None:
    log.info(
        "quality of the model in %s: %s",
        output_dir,
        write_table(metrics_df, f"{output_dir}/quality").first().asDict(),
    )
