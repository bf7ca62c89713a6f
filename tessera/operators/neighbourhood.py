"""Capped one- and two-hop neighbourhoods of a root account.

Edges point from follower to followed.  Each hop keeps, per frontier node,
the ``n`` neighbours with the smallest ids among the distinct edges.  The
frontier holds at most ``n`` nodes, so it is broadcast; the per-node cap is
a window with a rank limit, which Spark applies partially before the
shuffle, so a heavily followed frontier node ships at most ``n`` rows per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_root

#: So many accounts have their suggestions counted by more than one task.
BUSIEST = 1000


def _first_n(edges: DataFrame, root, n: int, inbound: bool) -> DataFrame:
    key, other = ("dst", "src") if inbound else ("src", "dst")
    pairs = edges.filter(F.col(key) == F.lit(root)).select("src", "dst").distinct()
    return pairs.orderBy(F.col(other).asc()).limit(n)


def followers(edges: DataFrame, root, n: int = 10) -> DataFrame:
    """Up to ``n`` distinct edges ``(follower, root)``, lowest follower first."""
    return _first_n(edges, root, n, inbound=True)


def friends(edges: DataFrame, root, n: int = 10) -> DataFrame:
    """Up to ``n`` distinct edges ``(root, friend)``, lowest friend first."""
    return _first_n(edges, root, n, inbound=False)


def first_n_per_key(df: DataFrame, key: str, order: str, n: int) -> DataFrame:
    """At most ``n`` rows per ``key``, smallest ``order`` first."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(
        F.col("_rn") <= n).drop("_rn")


def _two_hop(edges: DataFrame, root, n: int, inbound: bool) -> DataFrame:
    hop1 = _first_n(edges, root, n, inbound)
    key, other = ("dst", "src") if inbound else ("src", "dst")
    frontier = hop1.select(F.col(other).alias(key))
    candidates = edges.select("src", "dst").join(
        F.broadcast(frontier), key, "left_semi").distinct()
    hop2 = first_n_per_key(candidates, key, other, n)
    return hop1.withColumn("hop", F.lit(1)).unionByName(
        hop2.select("src", "dst").withColumn("hop", F.lit(2)))


def followers_two_hop(edges: DataFrame, root, n: int = 10) -> DataFrame:
    """Hop 1: the root's first ``n`` followers; hop 2: the first ``n``
    followers of each of them.  No de-duplication across hops."""
    return _two_hop(edges, root, n, inbound=True)


def friends_two_hop(edges: DataFrame, root, n: int = 10) -> DataFrame:
    """Hop 1: the first ``n`` accounts the root follows; hop 2: the first
    ``n`` accounts each of them follows."""
    return _two_hop(edges, root, n, inbound=False)


def hops_to(edges: DataFrame, root: int) -> DataFrame:
    """``(account, hops)``: the least number of edges ``src -> dst`` that lead
    from each account to ``root``; accounts without a way are absent.

    Each round joins the accounts found last to their followers and drops
    those known before.  Rounds are checkpointed, and there are as many as
    the longest of the shortest ways.
    """
    spark = edges.sparkSession
    work_root(spark)
    pairs = edges.select("src", "dst").filter("src != dst").distinct().checkpoint()
    found = last = spark.range(1).select(F.lit(root).cast("long").alias("account"),
                                         F.lit(0).alias("hops")).checkpoint()
    while True:
        reached = pairs.join(last, pairs.dst == last.account).select(
            F.col("src").alias("account"), (F.col("hops") + 1).alias("hops")).distinct()
        last = reached.join(found.select("account"), "account", "left_anti").checkpoint()
        if last.isEmpty():
            return found
        found = found.unionByName(last).checkpoint()


def suggestions(edges: DataFrame, n: int = 10) -> DataFrame:
    """``(account, rank, suggestion, shared)``: up to ``n`` accounts that
    most of the accounts one follows follow, and one does not yet.

    Paths of two edges go to the task of the account they start from, which
    counts and ranks their ends.  The ``BUSIEST`` accounts, with the most paths,
    would be too much for one task: theirs are counted by both ends first.
    A much followed account in the middle is a large join key, which adaptive
    execution splits; it can only do so between tables that are not summed on
    their way into the join.
    """
    work_root(edges.sparkSession)
    pairs = edges.select("src", "dst").filter("src != dst").distinct().checkpoint()
    first = pairs.select(F.col("src").alias("account"), F.col("dst").alias("middle"))
    second = pairs.select(F.col("src").alias("middle"), F.col("dst").alias("suggestion"))
    paths = (first.join(second.groupBy("middle").count().checkpoint(), "middle")
             .groupBy("account").agg(F.sum("count").alias("paths")))
    busy = F.broadcast(paths.orderBy(F.desc("paths"), "account").limit(BUSIEST).select("account").checkpoint())
    order = Window.partitionBy("account").orderBy(F.desc("shared"), "suggestion")

    def ranked(follows: DataFrame, *together: str) -> DataFrame:
        known = follows.select("account", F.col("middle").alias("suggestion"), F.lit(True).alias("known"))
        ends = (follows.join(second, "middle").filter("account != suggestion")
                .select("account", "suggestion", F.lit(False).alias("known")))
        new = (ends.unionByName(known).repartition(*together).groupBy("account", "suggestion")
               .agg(F.count(F.lit(1)).alias("shared"), F.max("known").alias("known")).filter("not known"))
        return new.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n).select(
            "account", "rank", "suggestion", "shared")

    return ranked(first.join(busy, "account", "left_anti"), "account").unionByName(
        ranked(first.join(busy, "account", "left_semi"), "account", "suggestion"))
