"""Connected components of a graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.lookups import look_up
from parcelflow.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """id and component (its smallest id) of every node of the edges ``a``-``b``.

    In each round every node joins its neighbour with the smallest hash, if that is below
    its own, and edges are carried over to the joined nodes. Hashes fall differently in
    each round, so long chains shrink by a constant share and a few rounds suffice.
    """
    rounds = []
    rest = store(edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).where("a <> b").distinct(), "edges")
    while not rest.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(rounds)), c), F.col(c).alias("id"))
        both = rest.union(rest.select("b", "a"))
        joined = both.groupBy("a").agg(F.min(order("b")).alias("least")).select(F.col("a").alias("id"), F.least("least", order("a"))["id"].alias("to"))
        joined = store(joined, "joined")
        rounds.append(joined)
        left = look_up(rest, {"a": joined.toDF("a", "x"), "b": joined.toDF("b", "y")})
        rest = store(left.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if not rounds:
        return rest.select(F.col("a").alias("id"), F.col("b").alias("component"))
    # From the last round back, each node takes over where its neighbour ended.
    found = rounds[-1]
    for joined in reversed(rounds[:-1]):
        found = look_up(joined, {"to": found.toDF("to", "next")}, "left").select("id", F.coalesce("next", "to").alias("to"))
    found = store(found, "ends")
    names = found.groupBy("to").agg(F.min("id").alias("component"))
    return store(look_up(found, {"to": names}).select("id", "component"), "components")
