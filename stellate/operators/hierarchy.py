"""Parent-pointer hierarchies: depth, top ancestor, broken chains and subtree sizes.

Levels use pointer doubling: each round joins every unresolved member to the state
of the member its pointer names and jumps twice as far, so a chain of length L
resolves in about log2(L) rounds of one equi-join each. Members left unresolved when
a round resolves nothing more are broken (orphan codes, self-management, cycles, or
a broken member above them). Subtree sizes roll up one level per round from the
deepest level. Each round's state is written to the shared folder to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.session import materialize


def management_levels(nodes: DataFrame, node: str, parent: str, max_rounds: int = 64) -> DataFrame:
    """(node, level, top, broken) for every row of ``nodes`` (one row per node).

    A node with a NULL parent has level 0 and is its own top.
    """
    base = nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    known = base.select(F.col("node").alias("k_node"), F.lit(True).alias("k_found"))
    init = (base.join(known, F.col("parent") == F.col("k_node"), "left")
            .select(
                "node",
                F.when(F.col("parent").isNull(), F.lit(0)).alias("level"),
                F.when(F.col("parent").isNull(), F.col("node")).alias("top"),
                (F.col("parent").isNotNull() & (F.col("k_found").isNull() | (F.col("parent") == F.col("node"))))
                .alias("broken"),
                F.col("parent").alias("ptr"),
                F.lit(1).alias("dist")))
    state = materialize(init, "hierarchy")
    settled = state.where(F.col("level").isNotNull() | F.col("broken")).count()
    for _ in range(max_rounds):
        other = state.select(*[F.col(c).alias(f"o_{c}") for c in state.columns])
        open_ = F.col("level").isNull() & ~F.col("broken")
        joined = state.join(other, open_ & (F.col("ptr") == F.col("o_node")), "left")
        resolved = open_ & F.col("o_level").isNotNull()
        now_broken = open_ & F.coalesce(F.col("o_broken") | (F.col("o_ptr") == F.col("node")), F.lit(False))
        nxt = joined.select(
            "node",
            F.when(resolved, F.col("dist") + F.col("o_level")).otherwise(F.col("level")).alias("level"),
            F.when(resolved, F.col("o_top")).otherwise(F.col("top")).alias("top"),
            (F.col("broken") | now_broken).alias("broken"),
            F.when(open_ & ~resolved & ~now_broken, F.col("o_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(open_ & ~resolved & ~now_broken, F.col("dist") + F.col("o_dist")).otherwise(F.col("dist"))
            .alias("dist"))
        state = materialize(nxt, "hierarchy")
        now_settled = state.where(F.col("level").isNotNull() | F.col("broken")).count()
        if now_settled == settled:
            break
        settled = now_settled
    return state.select(
        F.col("node"), F.col("level").cast("int").alias("level"), F.col("top"),
        (F.coalesce(F.col("broken"), F.lit(False)) | F.col("level").isNull()).alias("broken"))


def subtree_sizes(levels: DataFrame, parents: DataFrame) -> DataFrame:
    """(node, direct, below): direct children and all descendants among unbroken nodes.

    ``levels`` is the output of ``management_levels``; ``parents`` holds (node, parent).
    """
    ok = (levels.where(~F.col("broken")).join(parents, "node")
          .select("node", "parent", "level"))
    ok = materialize(ok, "hierarchy")
    direct = ok.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("direct"))
    sizes = ok.select("node", "parent", "level", F.lit(0).cast("bigint").alias("below"))
    depth = ok.agg(F.max("level")).first()[0] or 0
    for level in range(depth, 0, -1):
        up = (sizes.where(F.col("level") == level)
              .groupBy(F.col("parent").alias("p")).agg(F.sum(F.col("below") + 1).alias("add")))
        sizes = (sizes.join(up, F.col("node") == F.col("p"), "left")
                 .select("node", "parent", "level", (F.col("below") + F.coalesce(F.col("add"), F.lit(0))).alias("below")))
        sizes = materialize(sizes, "hierarchy")
    return (sizes.join(direct, "node", "left")
            .select("node", F.coalesce(F.col("direct"), F.lit(0)).cast("bigint").alias("direct"),
                    F.col("below").cast("bigint").alias("below")))
