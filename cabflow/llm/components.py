"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import join_frequent, saved


def components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge with the smallest node of its component.

    ``edges`` has the whole-number columns a and b. Returns node and component, one row for each node.
    Every round points the neighbours of a node at its smallest neighbour, first the larger
    and then the smaller ones, until each component is a star. The edges of a node with very many
    never meet in one task: its smallest neighbour is found by partial aggregation and broadcast to them.
    """
    def least(pairs: DataFrame, total: int) -> DataFrame:
        return join_frequent(pairs, pairs.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), ["a"], total)

    pairs = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(pairs.select(F.col("b"), F.col("b")).distinct())
        before, total = state, 2 * state[0]
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = saved(least(both, total).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct(), "larger")
        smaller = least(larger, total)
        pairs = saved(smaller.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*").where("a != b").distinct(), "edges")
