"""Groups of rows that are linked with one another, directly or through other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stellate.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked ``node`` with its ``component``, the smallest node that it is linked to over any number of steps.

    Works by turning the links into stars: in each turn every node passes its larger neighbours to its smallest one,
    then its smaller neighbours likewise. The number of links never grows and a few turns suffice even for long
    chains. Each turn is written to the shared folder, so lost executors cost one turn at most. Links with a NULL end
    are left out; a node linked only with itself is a component of its own.
    """
    ends = links.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    edges = materialize(ends.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
                        .distinct(), "links")
    alone = edges.where("node = root").select("node")
    edges = edges.where("node > root")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        outer = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct())
        least = outer.groupBy("node").agg(F.min("root").alias("least"))
        inner = (outer.join(least, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("least").alias("root"))))
                         .alias("edge")).select("edge.*").where("node > root").distinct())
        edges = materialize(inner, "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("root").alias("node"))
    return (edges.select("node", F.col("root").alias("component"))
            .unionByName(roots.unionByName(alone.join(edges, "node", "left_anti")).distinct()
                         .select("node", F.col("node").alias("component"))))
