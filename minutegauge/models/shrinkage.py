"""Helpers for shrinking small-sample estimates toward a prior from a broader group."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, log, zeroifnull


def shrunk_mean(
    total: Column | str, count: Column | str, prior: Column, prior_weight: float
) -> Column:
    """Return the mean with `prior_weight` pseudo-observations at `prior`, or `prior` if no data."""
    return (zeroifnull(total) + prior * prior_weight) / (
        zeroifnull(count) + prior_weight
    )


def log_odds(probability: Column) -> Column:
    """Convert a probability to log-odds."""
    return log(probability / (1 - probability))


def logistic(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-logit))
