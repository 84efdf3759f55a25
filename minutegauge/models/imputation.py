"""Impute missing values: a request's latency and whether it failed.

Both models are lookup tables, fitted from a single aggregate of the training events and applied
with joins. They can be saved and reused on other events, and handle unseen services and event types.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_if,
    expm1,
    first,
    floor,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    rint,
    to_date,
    when,
    zeroifnull,
)

from minutegauge.functions.measures import is_error, is_timeout
from minutegauge.models.shrinkage import log_odds, logistic, shrunk_mean
from minutegauge.models.table_model import TableBackedModel
from minutegauge.sources.workspace import materialize

# Each estimate is shrunk toward the next coarser one, with prior weights given as event counts.
_LEVEL_PRIOR_WEIGHT = 0.5
_DAY_PRIOR_WEIGHT = 10
_OUTCOME_PRIOR_WEIGHT = 1
_SYMPTOM_PRIOR_WEIGHT = 5
_SERVICE_PRIOR_WEIGHT = 50

# Failed requests are down-weighted because they say little about a service's typical latency.
_FAILURE_WEIGHT = 0.05

# Latencies are binned on a log scale, with this many bins per factor of e.
_BINS_PER_LOG_UNIT = 3


@dataclass(frozen=True)
class LatencyModel(TableBackedModel):
    """A per-outcome linear regression of log(1 + latency) on the service's baseline level.

    Rejected requests are faster than a service's typical response, server errors are slower, and
    timeouts take equally long for every service. The level comes from the request's date, falling
    back to the service's latest level, so a sustained latency change carries forward.
    """

    overall_level: float
    services: DataFrame
    days: DataFrame
    outcomes: DataFrame

    @classmethod
    def fit(cls, events: DataFrame) -> Self:
        """Fit the model on the `events` that have a latency."""
        log_latency = log1p("latency_ms")
        weight = when(is_error(), _FAILURE_WEIGHT).otherwise(1.0)
        group_stats = materialize(
            _with_date_and_outcome(events.filter(log_latency.isNotNull()))
            .groupBy("service", "event_date", "outcome")
            .agg(
                F.count("*").alias("count"),
                avg(log_latency).alias("mean"),
                F.sum(weight).alias("weight"),
                F.sum(weight * log_latency).alias("total"),
            )
        )
        sums = F.sum("total").alias("total"), F.sum("weight").alias("weight")
        (overall_level,) = group_stats.agg(
            zeroifnull(F.sum("total") / F.sum("weight"))
        ).first()
        long_run = shrunk_mean(
            "total", "weight", lit(overall_level), _LEVEL_PRIOR_WEIGHT
        )
        services = (
            group_stats.groupBy("service")
            .agg(*sums)
            .select("service", long_run.alias("long_run"))
        )
        day_level = shrunk_mean("total", "weight", col("long_run"), _DAY_PRIOR_WEIGHT)
        daily_levels = materialize(
            group_stats.groupBy("service", "event_date")
            .agg(*sums)
            .join(services, "service")
            .select("service", "event_date", day_level.alias("level"))
        )
        latest = daily_levels.groupBy("service").agg(
            max_by("level", "event_date").alias("latest_level")
        )
        coefficients = _fit_ridge_by_outcome(
            group_stats.join(daily_levels, ["service", "event_date"])
        )
        return cls(
            overall_level, materialize(latest), daily_levels, materialize(coefficients)
        )

    def estimate(self, events: DataFrame) -> DataFrame:
        """Add `estimated_ms` to `events` without using their observed latency."""
        level = coalesce("level", "latest_level", lit(self.overall_level))
        correction = col("shift") + col("tilt") * (level - col("centre"))
        estimate = expm1(greatest(level + coalesce(correction, lit(0.0)), lit(0.0)))
        return (
            _with_date_and_outcome(events)
            .join(self.days, ["service", "event_date"], "left")
            .join(self.services, "service", "left")
            .join(self.outcomes, "outcome", "left")
            .select(*events.columns, estimate.alias("estimated_ms"))
        )


@dataclass(frozen=True)
class FailureModel(TableBackedModel):
    """A model of failure odds: the service's prior odds times the symptom's likelihood ratio.

    A symptom is a request's event type paired with its latency relative to the service's baseline.
    """

    overall_rate: float
    services: DataFrame
    event_types: DataFrame
    symptoms: DataFrame

    @classmethod
    def fit(cls, events: DataFrame) -> Self:
        """Fit the model on the `events` that have a status."""
        group_stats = materialize(
            events.filter(is_error().isNotNull())
            .groupBy("service", "event_type", _latency_bin().alias("band"))
            .agg(F.count("*").alias("count"), count_if(is_error()).alias("errors"))
        )

        def shrunk_error_rate(prior: Column, prior_weight: float) -> Column:
            return shrunk_mean(F.sum("errors"), F.sum("count"), prior, prior_weight)

        (overall_rate,) = group_stats.agg(shrunk_error_rate(lit(0.5), 1)).first()
        latency_count = when(col("band").isNotNull(), col("count"))
        mean_bin = F.sum(latency_count * col("band")) / F.sum(latency_count)
        services = materialize(
            group_stats.groupBy("service").agg(
                shrunk_error_rate(lit(overall_rate), _SERVICE_PRIOR_WEIGHT).alias(
                    "service_rate"
                ),
                F.round(mean_bin).cast("int").alias("usual_band"),
            )
        )
        type_rate = shrunk_error_rate(lit(overall_rate), _OUTCOME_PRIOR_WEIGHT).alias(
            "type_rate"
        )
        event_types = materialize(group_stats.groupBy("event_type").agg(type_rate))
        symptoms = materialize(
            group_stats.join(services, "service")
            .join(event_types, "event_type")
            .groupBy("event_type", (col("band") - col("usual_band")).alias("slowdown"))
            .agg(
                shrunk_error_rate(first("type_rate"), _SYMPTOM_PRIOR_WEIGHT).alias(
                    "symptom_rate"
                )
            )
        )
        return cls(overall_rate, services, event_types, symptoms)

    def estimate(self, events: DataFrame) -> DataFrame:
        """Add `error_probability` to `events` without using their observed status."""
        overall_rate = lit(self.overall_rate)
        service_log_odds = log_odds(coalesce("service_rate", overall_rate))
        symptom_log_odds = log_odds(coalesce("symptom_rate", "type_rate", overall_rate))
        probability = logistic(
            service_log_odds + symptom_log_odds - log_odds(overall_rate)
        )
        return (
            events.join(self.services, "service", "left")
            .join(self.event_types, "event_type", "left")
            .withColumn("slowdown", _latency_bin() - col("usual_band"))
            .join(self.symptoms, ["event_type", "slowdown"], "left")
            .select(*events.columns, probability.alias("error_probability"))
        )


def _with_date_and_outcome(events: DataFrame) -> DataFrame:
    """Add `event_date` and `outcome`: the status class, or the event type if the status is null."""
    status = col("status_code")
    outcome = (
        when(status.isNull(), concat(lit("type "), "event_type"))
        .when(is_timeout(), "timeout")
        .otherwise(least(floor(status / 100), lit(6)).cast("string"))
    )
    return events.withColumns({"event_date": to_date("event_ts"), "outcome": outcome})


def _fit_ridge_by_outcome(group_stats: DataFrame) -> DataFrame:
    """Fit a ridge regression of the log-latency residual on the baseline level, per outcome."""
    count = col("count")
    level = col("level")
    residual = col("mean") - col("level")
    mean_level = F.sum(count * level) / F.sum(count)
    sum_of_products = F.sum(count * level * residual) - mean_level * F.sum(
        count * residual
    )
    sum_of_squares = F.sum(count * level * level) - mean_level * F.sum(count * level)
    return group_stats.groupBy("outcome").agg(
        mean_level.alias("centre"),
        (F.sum(count * residual) / (F.sum(count) + _OUTCOME_PRIOR_WEIGHT)).alias(
            "shift"
        ),
        (sum_of_products / (sum_of_squares + _OUTCOME_PRIOR_WEIGHT)).alias("tilt"),
    )


def _latency_bin() -> Column:
    return rint(log1p("latency_ms") * _BINS_PER_LOG_UNIT).cast("int")
