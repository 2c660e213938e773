"""Connected components by randomised contraction.

Each pass merges every node into the lowest-hash node among itself and its neighbours. That removes
a constant fraction of the nodes whatever the graph's shape, so even a long chain takes few passes
and each pass is smaller than the one before. See Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.operators.groups import with_group_totals
from maltlake.operators.reuse import Workspace, store

# Reusing a ranking across passes collapses the nodes around a hub into one. Re-ranking on every
# pass would only halve the hub's neighbours each time.
_PASSES_PER_RANKING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``(node, component, size)`` from undirected edges ``(a, b)`` of 64-bit ids.

    ``component`` is the minimum id in the node's component. Nodes with only self-loops are
    excluded. Contraction repeats until no edges remain.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges, stats = workspace.measure_and_store(_simplify(edges))
        mappings = []
        while stats["rows"]:
            mapping = workspace.store(
                _choose_representatives(
                    edges, seed=len(mappings) // _PASSES_PER_RANKING
                )
            )
            edges, stats = workspace.measure_and_store(
                _simplify(_contract(edges, mapping))
            )
            mappings.append(mapping)

        leaders = mappings.pop() if mappings else edges.toDF("node", "leader")
        for mapping in reversed(mappings):
            joined = mapping.join(leaders.toDF("leader", "final"), "leader", "left")
            leaders = joined.select(
                "node", F.coalesce("final", "leader").alias("leader")
            )
        leaders = store(leaders)
    components = with_group_totals(
        leaders, "leader", member="node", component=F.min("node"), size=F.count("*")
    )
    return components.drop("leader")


def _simplify(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    filtered = edges.where(F.col("a") != F.col("b"))
    return filtered.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, leader)``, choosing the lowest hash among each node and its neighbours.

    Seed 0 ranks by the raw ids, which contracts a star centred on its minimum id in one pass.
    """
    rank_a, rank_b = (
        F.xxhash64(F.lit(seed), name) if seed else F.col(name) for name in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their leaders. AQE handles join skew from hub nodes."""
    for endpoint in ("a", "b"):
        joined = edges.join(mapping.toDF(endpoint, "leader"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges
