"""Graph metrics over edge tables.

Edge tables are ``(src, dst[, weight])`` with no key: parallel edges,
repeats and self-loops all count.  Per-node metrics explode each edge into
its endpoint contributions and aggregate once, so a hub that receives a
large share of all edges is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_root


def endpoints(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One ``node`` row per edge end (two per edge, two for a self-loop)."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("node"))


def distinct_nodes(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Set of all ids appearing as source or target, compared exactly."""
    return endpoints(edges, src, dst).distinct()


def node_degree(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, degree)``: inbound plus outbound edge count."""
    return endpoints(edges, src, dst).groupBy("node").agg(
        F.count(F.lit(1)).alias("degree"))


def degree_distribution(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(degree, nodes)``: how many nodes have each degree."""
    return node_degree(edges, src, dst).groupBy("degree").agg(
        F.count(F.lit(1)).alias("nodes"))


def max_inbound_weight(edges: DataFrame, floor: int = 0) -> DataFrame:
    """``(node, max_weight)`` per target: the largest inbound weight, never
    below ``floor``.  Nodes without inbound edges are absent."""
    return edges.groupBy(F.col("dst").alias("node")).agg(
        F.greatest(F.max("weight"), F.lit(floor).cast("int")).alias("max_weight"))


def net_weight(edges: DataFrame, above: int = 1) -> DataFrame:
    """``(node, net)``: inbound minus outbound weight over edges with
    ``weight > above``, as 64-bit sums.  A self-loop cancels; zeros stay.
    One scan feeds both directions through ``inline``."""
    kept = edges.filter(F.col("weight") > above)
    w = F.col("weight").cast("long")
    flows = kept.select(F.inline(F.array(
        F.struct(F.col("dst").alias("node"), w.alias("amount")),
        F.struct(F.col("src").alias("node"), (-w).alias("amount")),
    )))
    return flows.groupBy("node").agg(F.sum("amount").alias("net"))


def token_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(token, count)`` over every whitespace-separated token of text
    lines; empty pieces are dropped."""
    toks = lines.select(F.explode(F.split(F.col(col), r"\s+")).alias("token"))
    return toks.filter(F.col("token") != "").groupBy("token").agg(
        F.count(F.lit(1)).alias("count"))


def classify_threshold(df: DataFrame, col: str, at: float = 1.5,
                       upper: str = "blue", lower: str = "green",
                       name: str = "colour") -> DataFrame:
    """Two classes by a threshold; the boundary value is in the upper one."""
    return df.withColumn(name, F.when(F.col(col) >= at, upper).otherwise(lower))


def scaled_degree(edges: DataFrame, lo: float = 4.0, hi: float = 13.0) -> DataFrame:
    """Node degree with a radius scaled linearly from ``lo`` to ``hi``.

    The per-node degree table is computed once and materialised (a reliable
    checkpoint, far smaller than the edges); its two extremes are read from
    it and applied as constants.  Equal extremes give every node ``lo``."""
    work_root(edges.sparkSession)
    deg = node_degree(edges).checkpoint(eager=True)
    ext = deg.agg(F.min("degree").alias("lo"), F.max("degree").alias("hi")).first()
    if ext.lo is None:
        return deg.withColumn("radius", F.lit(None).cast("double"))
    span = float(ext.hi - ext.lo)
    radius = (F.lit(lo) if span == 0 else
              F.lit(lo) + (F.col("degree") - F.lit(ext.lo)) / F.lit(span) * F.lit(hi - lo))
    return deg.select("node", "degree", radius.cast("double").alias("radius"))


def node_report(edges: DataFrame) -> DataFrame:
    """``(node, degree, max_inbound, net)`` of every node of
    ``edges(src, dst, weight)``, in one aggregation by node.

    ``max_inbound`` is NULL without an inbound edge and never below 0;
    ``net`` is inbound minus outbound weight over edges heavier than 1, NULL
    without one.
    """
    heavy = F.when(F.col("weight") > 1, F.col("weight").cast("long"))
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("dst").alias("node"), F.greatest("weight", F.lit(0)).alias("inbound"),
                 heavy.alias("flow")),
        F.struct(F.col("src").alias("node"), F.lit(None).cast("int").alias("inbound"),
                 (-heavy).alias("flow")))))
    return ends.groupBy("node").agg(
        F.count(F.lit(1)).alias("degree"), F.max("inbound").alias("max_inbound"),
        F.sum("flow").alias("net"))


def clustering(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(account, contacts, triangles, clustering)`` of every node.

    Two different nodes are in contact if an edge joins them in either
    direction.  ``clustering`` is the share of pairs of a node's contacts that
    are in contact themselves, null below two contacts.

    Each contact is kept by the end with fewer contacts, so even the list of a
    node that everyone follows is short (at most the root of twice the number
    of contacts), and a triangle is found once, where two lists meet.  Lists are
    in order of contacts, so only what comes after a contact can be in its list.
    """
    work_root(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    pairs = edges.filter(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    pairs = pairs.checkpoint()
    contacts = node_degree(pairs, "a", "b")
    rank = lambda end: contacts.select(F.col("node").alias(end), F.struct("degree", "node").alias(f"rank_{end}"))
    ranked = pairs.join(rank("a"), "a").join(rank("b"), "b")
    near = (ranked.select(F.least("rank_a", "rank_b")["node"].alias("a"), F.greatest("rank_a", "rank_b").alias("b"))
            .groupBy("a").agg(F.sort_array(F.collect_list("b"))["node"].alias("near")).checkpoint())
    met = (near.select("a", "near", F.posexplode("near").alias("at", "b")).filter(F.col("at") + 1 < F.size("near"))
           .select("a", "b", F.slice("near", F.col("at") + 2, F.size("near")).alias("later"))
           .join(near.select(F.col("a").alias("b"), F.col("near").alias("far")), "b")
           .select("a", "b", F.array_intersect("later", "far").alias("both")).filter(F.size("both") > 0))
    part = lambda node, n: F.struct(node.alias("node"), n.cast("long").alias("n"))
    corners = F.concat(F.array(part(F.col("a"), F.size("both")), part(F.col("b"), F.size("both"))),
                       F.transform("both", lambda c: part(c, F.lit(1))))
    triangles = met.select(F.inline(corners)).groupBy("node").agg(F.sum("n").alias("triangles"))
    n = F.coalesce("degree", F.lit(0))
    found = F.coalesce("triangles", F.lit(0))
    return (distinct_nodes(edges, src, dst).join(contacts, "node", "left").join(triangles, "node", "left")
            .select(F.col("node").alias("account"), n.alias("contacts"), found.alias("triangles"),
                    F.when(n > 1, found / (n * (n - 1) / 2)).alias("clustering")))
