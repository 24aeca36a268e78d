"""Logistic regression model for the probability that an incident results in an arrest.

All features are categorical, so records with the same features and label are first aggregated into one
weighted example. Training iterates over these examples, and only the aggregation scans every record.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.functions.times import DAY_MS, HOUR_MS
from blotter.storage import cut_lineage

FEATURES = {
    "category": "category",
    "offense_code": "offense_code",
    "domestic": "domestic",
    "district": "district",
    "quarter_of_day": f"pmod(unix_millis(event_ts), {DAY_MS}) DIV {6 * HOUR_MS}",
}

# Feature hashing keeps the model size fixed as the data grows.
NUM_HASH_FEATURES = 2**16

# Prior standard deviation of a feature's effect on the log-odds. Shrinks rare codes and districts towards 0.
PRIOR_STDDEV = 0.5

# The category token is repeated this many times, which scales its prior standard deviation by the same factor.
CATEGORY_WEIGHT = 4

# Training converges when the relative loss improvement drops below TOLERANCE, and fails at the iteration limit.
TOLERANCE = 1e-4
STEP_LIMIT = 2_000

# Probabilities are rounded, as further digits depend on task completion order, and clipped to exclude 0 and 1.
DIGITS = 6
MARGIN = 10**-DIGITS


def train(incidents: DataFrame) -> PipelineModel:
    """Fit the model on categorized incidents with a non-null ``arrest``."""
    grouped = incidents.filter("arrest IS NOT NULL").groupBy(
        named(**FEATURES, label="double(arrest)")
    )
    weighted_df = grouped.agg(*named(weight="double(count(*))")).select(
        _feature_tokens().alias("tokens"), "label", "weight"
    )
    # Add one featureless pseudo-example per class so the fit is well defined with little or no labelled data.
    prior_df = incidents.sparkSession.range(2, numPartitions=1).selectExpr(
        "array()", "double(id)", "1D"
    )
    train_df = cut_lineage(weighted_df.union(prior_df))

    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        probabilityCol="chances",
        regParam=1 / (PRIOR_STDDEV**2 * train_df.selectExpr("sum(weight)").first()[0]),
        standardization=False,
        tol=TOLERANCE,
        maxIter=STEP_LIMIT,
    )
    model = regression.fit(hasher.transform(train_df))
    if model.summary.totalIterations >= STEP_LIMIT:
        raise RuntimeError(f"the arrest model has not settled after {STEP_LIMIT} steps")
    return PipelineModel([hasher, model])


def score(model: PipelineModel, incidents: DataFrame) -> DataFrame:
    """Add the arrest ``probability`` to categorized incidents. Feature values may be null or unseen in training."""
    features_df = incidents.withColumns(
        {name: F.expr(sql) for name, sql in FEATURES.items()}
    )
    rounded_probability = F.round(vector_to_array(F.col("chances"))[1], DIGITS)
    probability = F.greatest(
        F.least(rounded_probability, F.lit(1 - MARGIN)), F.lit(MARGIN)
    )
    scored_df = model.transform(features_df.withColumn("tokens", _feature_tokens()))
    return scored_df.select(*incidents.columns, probability.alias("probability"))


def log_loss(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the number of labelled ``records`` and their mean ``log_loss``."""
    loss = "avg(-ln(if(arrest, probability, 1 - probability)))"
    return scored_df.filter("arrest IS NOT NULL").agg(
        *named(records="count(*)", log_loss=loss)
    )


def _feature_tokens() -> Column:
    feature_names = [*FEATURES, *["category"] * (CATEGORY_WEIGHT - 1)]
    return F.array(
        *(F.expr(f"concat_ws('=', '{name}', string({name}))") for name in feature_names)
    )
