"""Gradient-boosted trees that classify PII candidates not already accepted by a rule.

The trees are fitted with Spark ML and compiled to a SQL expression, so each candidate is scored
within its document's row and spans do not have to be joined back to their text.
"""

import json
import re
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    expr,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from minutegauge.functions.arrays import bind
from minutegauge.llm.pii_candidates import PII_KINDS, candidates_of_text
from minutegauge.llm.pii_examples import generate_synthetic_examples
from minutegauge.session import built_once
from minutegauge.sources.workspace import materialized

_REJECT_ALL_THRESHOLD = 2.0

# Matches a split or a leaf in a tree's debug string, which lists the nodes in preorder.
_TREE_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<bound>\S+)\)|Predict: (?P<leaf>\S+)"
)


@dataclass(frozen=True)
class SpanModel:
    """`margin` is SQL over `span.features`; `thresholds` are the least scores of the `KINDS`."""

    margin: str
    thresholds: list[float]

    def scored(self, spans_column: str) -> Column:
        """Score each candidate in the named array column, replacing `features` with `score`."""
        fields = "span.kind, span.start, span.end, span.certain"
        score = f"IF(span.certain, 1D, {_probability_sql(self.margin)})"
        return expr(
            f"transform(`{spans_column}`, span -> struct({fields}, {score} AS score))"
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "SpanModel":
        return cls(**json.loads(json_str))


RULES_ONLY = SpanModel("0D", [_REJECT_ALL_THRESHOLD] * len(PII_KINDS))


def fit_span_model(
    annotated_df: DataFrame,
    *,
    precision: float = 0.98,
    trees: int = 10,
    depth: int = 5,
    sample_candidates: int = 100_000,
) -> SpanModel:
    """Fit a model on rows of `text` and `spans`, an exhaustive array of (`kind`, `start`, `end`).

    A candidate is positive if it is contained in an annotated or rule-matched span of the same
    kind. At most `sample_candidates` candidates are sampled by hash. Candidates from a third of
    the texts are held out to calibrate each kind's threshold: the lowest that reaches `precision`.
    A kind with no such threshold, or with no examples, falls back to rule matches only.
    """
    span = col("span")
    examples = _label_candidates(annotated_df).filter(~span["certain"])
    examples = examples.select(
        span,
        "label",
        (pmod(xxhash64("text"), 3) == 0).alias("held_back"),
        xxhash64("text", span).alias("draw"),
    )
    with materialized(examples.orderBy("draw").limit(sample_candidates)) as sample_df:
        train_df = sample_df.filter(~col("held_back"))
        if train_df.isEmpty():
            return RULES_ONLY
        classifier = GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=0.4, checkpointInterval=-1
        )
        features_df = train_df.select(
            "label", array_to_vector(span["features"]).alias("features")
        )
        gbt_model = classifier.setSeed(0).fit(features_df)
        weighted_trees = zip(gbt_model.treeWeights, gbt_model.trees)
        terms = [
            f"{weight!r}D * {tree_as_sql(tree.toDebugString)}"
            for weight, tree in weighted_trees
        ]
        margin = " + ".join(terms)
        holdout_df = sample_df.filter("held_back")
        predictions = holdout_df.select(
            "span.kind", expr(_probability_sql(margin)), "label"
        ).collect()
    scores_by_kind = [
        [row[1:] for row in predictions if row.kind == kind]
        for kind in range(len(PII_KINDS))
    ]
    return SpanModel(
        margin, [calibrate_threshold(scores, precision) for scores in scores_by_kind]
    )


@built_once
def starter_model() -> SpanModel:
    """Return the default model, fitted to synthetic examples on first use in the active session."""
    with materialized(generate_synthetic_examples(SparkSession.active())) as examples:
        return fit_span_model(examples)


def calibrate_threshold(
    scores_and_labels: list[tuple[float, float]], precision: float
) -> float:
    """Return the threshold that maximizes recall at `precision`, given (score, label) pairs.

    The threshold is the midpoint between the lowest accepted score and the next lower score.
    """
    score_groups = [
        (score, [label for _, label in group])
        for score, group in groupby(
            sorted(scores_and_labels, reverse=True), itemgetter(0)
        )
    ]
    threshold = _REJECT_ALL_THRESHOLD
    num_accepted = 0
    true_positives = 0
    for (score, labels), (next_score, _) in zip(
        score_groups, [*score_groups[1:], (0.0, [])]
    ):
        num_accepted = num_accepted + len(labels)
        true_positives = true_positives + sum(labels)
        if any(labels) and true_positives >= precision * num_accepted:
            threshold = (score + next_score) / 2
    return threshold


def _label_candidates(annotated_df: DataFrame) -> DataFrame:
    kind_names = array(*map(lit, PII_KINDS))

    def label_span(span: Column, candidates: Column) -> Column:
        def contains_span(other: Column) -> Column:
            return (other["start"] <= span["start"]) & (other["end"] >= span["end"])

        in_annotation = exists(
            "spans",
            lambda s: (s["kind"] == kind_names[span["kind"]]) & contains_span(s),
        )
        rule_matches = F.filter(candidates, lambda s: s["certain"])
        in_rule_match = exists(
            rule_matches, lambda s: (s["kind"] == span["kind"]) & contains_span(s)
        )
        label = (in_annotation | in_rule_match).eqNullSafe(True).cast("double")
        return struct(span.alias("span"), label.alias("label"))

    def label_spans(candidates: Column) -> Column:
        return transform(candidates, lambda span: label_span(span, candidates))

    return annotated_df.select("text", inline(bind(candidates_of_text(), label_spans)))


def _probability_sql(margin: str) -> str:
    return f"1 / (1 + exp(-2 * ({margin})))"


def tree_as_sql(debug_string: str) -> str:
    """A tree over continuous features, from its `toDebugString`, as SQL over `span.features`."""
    nodes = _TREE_NODE_PATTERN.finditer(debug_string)

    def parse_subtree() -> str:
        node = next(nodes)
        if node["leaf"]:
            return f"{node['leaf']}D"
        condition = f"span.features[{node['feature']}] <= {node['bound']}D"
        return f"IF({condition}, {parse_subtree()}, {parse_subtree()})"

    tree_sql = parse_subtree()
    if next(nodes, None):
        raise ValueError(
            "the tree has a split that is not a bound on a continuous feature"
        )
    return tree_sql
