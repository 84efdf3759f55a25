"""Connected components by local contraction.

See Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, stack, struct, xxhash64

from minutegauge.sources.workspace import leaving_only_its_result, materialize


@leaving_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` in the edges (`a`, `b`) to a representative of its `component`.

    Each iteration merges every node into the node with the lowest hash within two hops. This
    shrinks any graph, even a long chain, by a constant fraction on average, so it takes O(log n)
    iterations until no edges remain. Each iteration is materialized, which truncates the lineage
    and lets Spark split the skewed partition of a high-degree node.
    """
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("a", "b")
    edges = materialize(_drop_self_loops(edges.select(both_directions)))
    contractions = []
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(contractions)))
        edges = materialize(
            _drop_self_loops(_relabel(_relabel(edges, "a", leaders), "b", leaders))
        )
        contractions.append(leaders)

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for leaders in reversed(contractions):
        components = _relabel(leaders, "component", components)
    return components


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("a") != col("b")).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    priorities = [
        struct(
            xxhash64(lit(seed), endpoint).alias("draw"),
            col(endpoint).alias("component"),
        )
        for endpoint in ("a", "b")
    ]
    one_hop_min = materialize(
        edges.groupBy("a").agg(F.min(least(*priorities)).alias("least"))
    )
    return (
        edges.join(one_hop_min, "a")
        .groupBy(col("b").alias("node"))
        .agg(F.min("least")["component"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = df.join(label_lookup, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
