"""Resolve pointer chains by pointer jumping, in O(log n) passes for chains of length n."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.operators.reuse import Workspace, store

_JUMPS_PER_PASS = 3


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` rows, one per node, to ``(node, target, hops, looped)``.

    The resolved target is the chain's terminal node, which has no outgoing pointer. A node in a
    cycle, or on a path into one, is marked ``looped`` and has null ``target`` and ``hops``.

    Each pass makes every unresolved pointer span four times as many hops. Both sides of its joins
    are materialized tables, so AQE can handle skew when many nodes share a target.
    """
    with Workspace(pointers.sparkSession) as workspace:
        return store(_follow(pointers, workspace))


def _follow(pointers: DataFrame, workspace: Workspace) -> DataFrame:
    is_resolved = F.col("ended")
    initial_state = {"hops": F.lit(1).cast("bigint"), "ended": F.lit(False)}
    chains = workspace.store(
        pointers.select("node", "target").withColumns(initial_state)
    )
    span = 1
    while True:
        unresolved = chains.where(~is_resolved)
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _jump(unresolved, chains)
        chains, stats = workspace.measure_and_store(
            chains.where(is_resolved).unionByName(unresolved),
            unfinished=F.count_if(~is_resolved),
            longest=F.max(F.when(is_resolved, F.col("hops"))),
        )
        span *= _JUMPS_PER_PASS + 1
        # All chains shorter than span are now resolved. Any longer acyclic chain has a node exactly
        # span - 1 hops from its terminal node, so if there is no such node, only cycles remain.
        if not stats["unfinished"] or stats["longest"] != span - 1:
            break
    return chains.select(
        "node",
        F.when(is_resolved, F.col("target")).alias("target"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
        (~is_resolved).alias("looped"),
    )


def _jump(unresolved: DataFrame, chains: DataFrame) -> DataFrame:
    """Advance each unresolved pointer along its target's stored chain, if there is one."""
    successors = chains.toDF("target", "next_target", "next_hops", "next_ended")
    return unresolved.join(successors, "target", "left").selectExpr(
        "node",
        "coalesce(next_target, target) AS target",
        "hops + coalesce(next_hops, 0) AS hops",
        "coalesce(next_ended, true) AS ended",
    )
