"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the lowest hash. This removes a constant
fraction of the nodes even from a long chain, so the iteration count is logarithmic (Bögeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from theftmart.operators.joins import lookup_join
from theftmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``component``, identified by one of its node ids.

    ``edges`` has two ``BIGINT`` columns, ``a`` and ``b``. Isolated nodes are omitted;
    :func:`relabel` leaves their ids unchanged.
    """
    edges = _normalise_edges(edges)
    contractions = []
    while not contractions or not edges.isEmpty():
        # Use each hash seed for two iterations, enough to contract a star graph of any size.
        mapping = materialize(
            _merge_neighbours(edges, seed=len(contractions) // 2), "merged-nodes"
        )
        contractions.append(mapping)
        edges = _normalise_edges(
            relabel(relabel(edges, "a", mapping, "b"), "b", mapping, "a")
        )

    components = contractions.pop()
    for mapping in reversed(contractions):
        components = materialize(
            relabel(mapping, "component", components, "node"), "components"
        )
    return components.select("node", "component")


def relabel(
    df: DataFrame, column: str, components: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node id in ``column`` with its component id, if it has one."""
    labels = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = lookup_join(df, labels, [column], spread_by=[spread_by])
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter("a < b").distinct(), "edges")


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (xxhash64(endpoint, lit(seed)) for endpoint in "ab")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("offer"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("offer", "rank").alias("component"))
