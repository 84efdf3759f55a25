"""Document quality scoring with regularised quadratic discriminant analysis.

See Friedman, "Regularized discriminant analysis", 1989. Each class is a normal distribution over
`text_statistics`. Spark aggregates the class moments over all labelled rows, so only the
aggregates are collected to the driver.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, expr, lit

from minutegauge.llm import words
from minutegauge.llm.runtime import prepare_workers, checkpoint_to_storage
from minutegauge.llm.text_statistics import STATISTICS, text_statistics

_NUM_FEATURES = len(STATISTICS)

# Keeps the covariance matrix invertible when a feature is constant across all labelled texts.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class distribution, with the inverse Cholesky factor of its covariance precomputed."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features_column: str) -> Column:
        """Return the log density of the named array column, up to a constant. Runs in the JVM."""
        means = enumerate(self.mean.tolist())
        centred = [f"(`{features_column}`[{i}] - {mean!r}D)" for i, mean in means]
        whitened = [
            " + ".join(
                f"{weight!r}D * {term}" for weight, term in zip(row[: i + 1], centred)
            )
            for i, row in enumerate(self.whitening.tolist())
        ]
        mahalanobis = reduce(add, (expr(f"pow({value}, 2)") for value in whitened))
        return float(np.log(np.diag(self.whitening)).sum()) - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of label 1, and the distributions of classes 0 and 1 if both were seen."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def score(self, features_column: str) -> Column:
        """Return the probability of label 1, given the name of a `document_statistics` column."""
        log_odds = lit(self.prior_log_odds)
        if self.classes:
            negative, positive = self.classes
            log_odds += positive.log_density(features_column) - negative.log_density(
                features_column
            )
        return 1 / (1 + exp(-log_odds))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> DataFrame:
    """Return `doc_id` and `score`, the probability of quality 1, for each (`doc_id`, `text`) row.

    The model is fitted to all documents that have a row in `labels` (`doc_id`, `quality`). A score
    depends only on the full text, and null is treated as empty. Training ignores labels other than
    0 and 1, null ids and duplicate label rows. Duplicate documents are preserved in the result.
    Other columns are ignored.
    """
    features_df = checkpoint_to_storage(
        documents.select("doc_id", document_statistics("text").alias("statistics"))
    )
    examples = features_df.join(labels.select("doc_id", "quality").distinct(), "doc_id")
    model = fit_quality(examples, pooling=pooling, shrinkage=shrinkage)
    return features_df.select("doc_id", model.score("statistics").alias("score"))


def document_statistics(text: Column | str) -> Column:
    """Compute the `STATISTICS` features of a text as an array column."""
    prepare_workers(SparkSession.active())

    def featurize_chunk(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * _NUM_FEATURES
        return pa.ListArray.from_arrays(offsets, text_statistics(texts).ravel())

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return words.map_in_chunks(featurize_chunk, texts)

    return compute_statistics(text)


def fit_quality(
    examples: DataFrame, *, pooling: float = 0.05, shrinkage: float = 0.05
) -> QualityModel:
    """Fit a model on (`statistics`, `quality`) rows. If a class is missing, fit only the prior.

    Each class covariance is blended with the pooled covariance using weight `pooling`, then shrunk
    towards the diagonal of the pooled covariance using weight `shrinkage`.
    """
    feature_pairs = list(combinations_with_replacement(range(_NUM_FEATURES), 2))
    means_sql = ", ".join(f"avg(statistics[{i}])" for i in range(_NUM_FEATURES))
    products_sql = ", ".join(
        f"avg(statistics[{i}] * statistics[{j}])" for i, j in feature_pairs
    )
    by_label = examples.filter(col("quality").isin(0, 1)).groupBy("quality")
    moments_df = by_label.agg(
        F.count("*"), expr(f"array({means_sql})"), expr(f"array({products_sql})")
    )

    counts = np.zeros(2)
    means = np.zeros((2, _NUM_FEATURES))
    covariances = np.zeros((2, _NUM_FEATURES, _NUM_FEATURES))
    rows, columns = np.transpose(feature_pairs)
    for label, count, mean, product_means in moments_df.collect():
        counts[label], means[label] = count, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = (
            product_means
        )
        covariances[label] -= np.outer(mean, mean)

    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds, None)
    pooled = np.average(covariances, axis=0, weights=counts)
    blended = (1 - pooling) * covariances + pooling * pooled
    ridge = np.diag(shrinkage * np.diag(pooled) + _MIN_VARIANCE)
    whitening_matrices = np.linalg.inv(
        np.linalg.cholesky((1 - shrinkage) * blended + ridge)
    )
    return QualityModel(prior_log_odds, tuple(map(Gaussian, means, whitening_matrices)))
