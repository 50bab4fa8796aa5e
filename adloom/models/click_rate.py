"""Click-through rate (CTR) prediction, used as a benchmark for recent delivery.

The model is a logistic regression on an impression's breakdown dimensions. Impressions with identical
features are interchangeable, so the event log is pre-aggregated to one weighted row per feature
combination and label. The optimiser then iterates over those rows instead of the full log.
"""

import logging
import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from adloom.functions.dates import start_of_day
from adloom.operators.copies import deduplicate
from adloom.operators.frames import union_by_name
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Warehouse, Write

log = logging.getLogger(__name__)

SCORES_TABLE = "models.click_scores"
LOSSES_TABLE = "models.click_losses"

FEATURES = (
    "network",
    "device_platform",
    "country",
    "gender_code",
    "age_code",
    "viewable",
)
NUM_HASHED_FEATURES = 1 << 12

# Precision of the Gaussian prior on each coefficient (L2 penalty), which shrinks rare values toward the average.
PRIOR_PRECISION = 8.0
COMBINATIONS_PER_TASK = 1_000_000
MIN_PROBABILITY = 1e-6


def label_impressions(events: DataFrame, condition: str) -> DataFrame:
    """Return deduplicated impressions matching `condition`, with features cast to strings and a `clicked` label."""
    clicks = (
        events.filter("event_type = 'click'")
        .selectExpr("impression_id AS event_id", "true AS clicked")
        .distinct()
    )
    features = [f"string({name}) AS {name}" for name in FEATURES]
    impressions = events.filter(
        f"event_type = 'impression' AND {condition}"
    ).selectExpr("event_id", *features)
    return (
        deduplicate(impressions, "event_id")
        .join(clicks, "event_id", "left")
        .fillna(False, ["clicked"])
    )


def count_feature_combinations(impressions: DataFrame) -> DataFrame:
    """Count impressions per feature combination and label."""
    return impressions.groupBy(*FEATURES, "clicked").agg(
        count("*").alias("impressions")
    )


def fit(feature_counts: DataFrame) -> PipelineModel:
    """Fit the model on the output of `count_feature_combinations`. Training is deterministic."""
    # Add one pseudo-count per label to keep the model finite when the log contains only one class.
    pseudo_counts = feature_counts.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS clicked", "1L AS impressions"
    )
    training = union_by_name([feature_counts, pseudo_counts]).withColumn(
        "label", col("clicked").cast("double")
    )
    n_rows, n_impressions = training.agg(count("*"), F.sum("impressions")).first()
    n_partitions = math.ceil(n_rows / COMBINATIONS_PER_TASK)
    sorted_training = training.repartition(
        n_partitions, *FEATURES
    ).sortWithinPartitions(*FEATURES, "clicked", "impressions")

    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="impressions",
        regParam=PRIOR_PRECISION / n_impressions,
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(sorted_training)


def score(model: PipelineModel, impressions: DataFrame) -> DataFrame:
    """Add `click_probability`. Null or unseen feature values don't contribute to the log-odds."""
    probability = F.round(vector_to_array(col("probability"))[1], 9)
    clipped = least(
        greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    )
    return model.transform(impressions).select(
        *impressions.columns, clipped.alias("click_probability")
    )


def compute_log_losses(scores: DataFrame, feature_counts: DataFrame) -> DataFrame:
    """Compute the mean log loss of the model and of a baseline that predicts each network's smoothed training CTR."""
    baseline_rates = feature_counts.groupBy(
        col("network").alias("trained_network")
    ).agg(
        expr("(sum(if(clicked, impressions, 0)) + 1) / (sum(impressions) + 2) AS rate")
    )
    network_losses = scores.groupBy("network", "clicked").agg(
        count("*").alias("impressions"),
        expr("-sum(ln(if(clicked, click_probability, 1 - click_probability))) AS loss"),
    )
    joined = network_losses.join(
        baseline_rates, expr("network <=> trained_network"), "left"
    ).fillna(0.5, ["rate"])
    return joined.selectExpr(
        "sum(impressions) AS impressions",
        "sum(loss) / sum(impressions) AS model_log_loss",
        "-sum(impressions * ln(if(clicked, rate, 1 - rate))) / sum(impressions) AS baseline_log_loss",
    )


def run(
    events: DataFrame, warehouse: Warehouse, first_scored_day: date, model_path: str
) -> DataFrame:
    """Train on impressions before `first_scored_day`, and score those from that day onward.

    The model is saved to the new directory `model_path` and reloaded for scoring, as it would be in later runs.
    """
    in_scoring_period = f"event_time >= {start_of_day(first_scored_day)}"
    with Scratch(warehouse.spark) as scratch:
        feature_counts = scratch.stage(
            count_feature_combinations(
                label_impressions(events, f"NOT {in_scoring_period}")
            )
        )
        fit(feature_counts).save(model_path)
        scores = score(
            PipelineModel.load(model_path), label_impressions(events, in_scoring_period)
        )
        warehouse.load(
            "click_scores_job", first_scored_day, [Write(SCORES_TABLE, scores)]
        )
        losses = compute_log_losses(warehouse.read(SCORES_TABLE), feature_counts)
        warehouse.load(
            "click_losses_job", first_scored_day, [Write(LOSSES_TABLE, losses)]
        )
    log.info(
        "click model in %s: %s",
        model_path,
        warehouse.read(LOSSES_TABLE).first().asDict(),
    )
    return warehouse.read(SCORES_TABLE)
