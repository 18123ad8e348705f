"""Connected components of a graph too large for one machine, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import pinned


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    With ``larger_only`` those above the node move (large star), else those below it and
    the node itself (small star). Either keeps the components as they are.
    """
    both = edges if not larger_only else edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    near = both.join(least, "a")
    if larger_only:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a > b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``: the smallest node that links reach from it.

    ``edges`` has two node columns of one ordered type; direction, repeats and loops do not
    matter, and pairs with a null are left out. Nodes without a link to another are absent.
    The number of passes grows with the logarithm of the nodes, and each pass is
    checkpointed.
    """
    a, b = edges.columns
    edges = pinned(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b")))
        .distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        edges = pinned(_star(_star(edges, larger_only=True), larger_only=False))
