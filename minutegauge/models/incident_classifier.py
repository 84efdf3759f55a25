"""Per-minute incident classifier, trained on event features with tickets as labels."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from minutegauge.analytics.incidents import (
    join_minutes_to_tickets,
    filter_valid_tickets,
)
from minutegauge.functions.times import Moment, timestamp_literal
from minutegauge.models.anomalies import (
    fit_profiles,
    aggregate_minute_signals,
    with_z_scores,
)
from minutegauge.models.shrinkage import logistic
from minutegauge.schemas import METRIC_KEY
from minutegauge.sources.workspace import materialize

# Every window ends at the minute being scored.
_FEATURE_WINDOWS = {"now": (0, 0), "last_3": (-2, 0), "last_10": (-9, 0)}
_FEATURES = [
    f"{signal}_{window}"
    for signal in ("errors", "slowness")
    for window in _FEATURE_WINDOWS
]

# Light L2 regularization keeps the coefficients finite when a few tickets make the classes
# perfectly separable.
_L2_PENALTY = 0.01

# Fallback when no model can be trained: this mean feature z-score maps to a probability of 0.5.
_UNTRAINED_THRESHOLD = 2.0


def label_minutes(minutes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add the `in_incident` label: whether any ticket for the service overlaps the minute."""
    incident_minutes = (
        join_minutes_to_tickets(minutes, tickets)
        .select(*METRIC_KEY, lit(True).alias("in_incident"))
        .distinct()
    )
    return minutes.join(incident_minutes, list(METRIC_KEY), "left").fillna(
        False, "in_incident"
    )


def predict_incident_probability(
    events: DataFrame, incidents: DataFrame, cutoff: Moment
) -> DataFrame:
    """Predict the incident probability per minute from `cutoff` onward, for services with tickets.

    Uses logistic regression on recent increases in errors and latency. To avoid leakage, the model
    and service profiles are fitted only on minutes before `cutoff`, and no feature looks ahead.
    """
    tickets = filter_valid_tickets(incidents)
    is_training = col("event_ts") < timestamp_literal(cutoff)
    minutes = materialize(
        aggregate_minute_signals(events).join(tickets, "service", "left_semi")
    )
    clipped_features = {name: greatest(name, lit(0.0)) for name in _FEATURES}
    profiles = fit_profiles(minutes.filter(is_training))
    examples = materialize(
        with_z_scores(label_minutes(minutes, tickets), profiles, _FEATURE_WINDOWS)
        .withColumns(clipped_features)
        .select(*METRIC_KEY, "in_incident", *_FEATURES)
    )
    score = logistic(_fit_log_odds_expr(examples.filter(is_training))).alias("score")
    return examples.filter(~is_training).select(*METRIC_KEY, "in_incident", score)


def _fit_log_odds_expr(train_df: DataFrame) -> Column:
    """Fit the model and return its log-odds as an expression, so scoring is a plain projection."""
    features = [col(name) for name in _FEATURES]
    if train_df.select("in_incident").distinct().count() < 2:
        return sum(features) / len(features) - _UNTRAINED_THRESHOLD
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-2
    )
    model = regression.fit(
        vectors.withColumn("label", col("in_incident").cast("double"))
    )
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms) + model.intercept
