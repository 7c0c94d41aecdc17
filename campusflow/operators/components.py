"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.session import stored

#: A node with more than this share of all link ends is crowded; there can be twice as many.
MOST_CROWDED = 1000


def smallest_known(links: DataFrame, total: int) -> DataFrame:
    """Each link (a, b) with ``least``, the smallest node among ``a`` and all its neighbours here.

    The links of a crowded node would all meet in one task. Such nodes are few by definition,
    so they are broadcast and their links stay where they are.
    """
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count(F.lit(1)).alias("links"))
    crowded = F.col("links") > max(total // MOST_CROWDED, 1)
    few = F.broadcast(least.where(crowded).drop("links"))
    rest = links.join(few.select("a"), "a", "left_anti").join(least.where(~crowded).drop("links"), "a")
    return links.join(few, "a").unionByName(rest)


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the component's smallest node.

    Alternates two star rewrites until the links stop changing: every node hands
    its larger neighbours, then its smaller ones, to the smallest node it knows.
    Links stay as many as nodes, so a huge component costs no more than small
    ones, and the number of passes grows with the logarithm of its diameter.
    Each pass is written to shared storage. Links of a node to itself are ignored.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while True:
        larger = smallest_known(pairs.union(pairs.select("b", "a")), 2 * state[0]).where("b > a")
        pairs = larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = smallest_known(pairs, state[0])
        handed = smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = stored(handed.union(smaller.select("a", F.col("least").alias("b"))).distinct(), "links")
        was, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == was:
            break
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())
