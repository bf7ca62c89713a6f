"""PageRank by power iteration over a dense-id graph.

``N`` is the largest id plus one and every id below it is a node, isolated
ones included.  Each round sets
``score[v] = (1 - d) / N + sum over edges u->v of d * score[u] / outdeg[u]``
with the previous round's scores; repeated edges and self-loops count, and
the mass of nodes without out-edges is dropped, so scores may sum to less
than 1.

Plan:

* Edges become adjacency blocks before the rounds: one row per source with
  its ``damping / outdegree`` and an array of targets, repeated edges counted
  once with their number.  Degrees and scores are joined to blocks, never to
  single edges.
* Blocks are hash-partitioned and sorted by source once and persisted.
  Between rounds only the per-target sums travel: a node's score is
  ``(1 - d) / N`` plus its sum (a missing sum means no inbound mass).  They
  come partitioned by node like the blocks, so a round moves and sorts no
  block.  The vertex range is joined once, at the end.
* Sources with more edges than an average partition holds ("hot" sources)
  would make one task do a large share of all work.  They are cut into many
  blocks by target, which are spread evenly and joined to a broadcast of the
  hot scores; there are at most as many hot sources as partitions, so that
  broadcast is bounded.
* Contributions are summed per target with map-side partial aggregation, so
  a heavily followed account costs one row per partition in the shuffle.
* Lineage is cut with a reliable checkpoint every few rounds.
"""

from __future__ import annotations

import logging
import time

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_root

log = logging.getLogger(__name__)


def out_degree_index(edges: DataFrame, max_node_id: int) -> DataFrame:
    """``(node, degree)`` for every id ``0..max_node_id``, zeros included."""
    spark = edges.sparkSession
    nodes = spark.range(0, max_node_id + 1).withColumnRenamed("id", "node")
    deg = edges.groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("degree"))
    return nodes.join(deg, "node", "left").select(
        "node", F.coalesce("degree", F.lit(0)).alias("degree"))


def max_node_id(edges: DataFrame) -> int:
    """Largest id among sources and targets (a one-row aggregate)."""
    row = edges.agg(F.greatest(F.max("src"), F.max("dst")).alias("m")).first()
    return -1 if row.m is None else int(row.m)


def adjacency_blocks(edges: DataFrame, parts: int, damping: float,
                     degrees: DataFrame | None = None) -> tuple[DataFrame, DataFrame, list[int]]:
    """Blocks ``(src, factor, targets)`` of ordinary and of hot sources, both
    persisted, and the ids of the hot sources.  ``targets`` holds structs of a
    target ``dst`` and the number ``times`` of its edges."""
    distinct = edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst")).groupBy(
        "src", "dst").agg(F.count("*").alias("times")).persist(StorageLevel.MEMORY_AND_DISK)
    if degrees is None:
        degrees = distinct.groupBy("src").agg(F.sum("times").alias("degree"))
    else:
        degrees = degrees.select(F.col("node").cast("long").alias("src"), F.col("degree").cast("long").alias("degree"))
    degrees = degrees.filter("degree > 0").persist(StorageLevel.MEMORY_AND_DISK)
    edge_count = degrees.agg(F.sum("degree")).first()[0] or 0
    limit = max(1, -(-edge_count // parts))
    # Fewer than ``parts`` sources can hold more than an average partition each.
    hot = [r.src for r in degrees.filter(F.col("degree") > limit).select("src").collect()]
    hot_ids = F.broadcast(edges.sparkSession.createDataFrame([(x,) for x in hot], "src long"))
    factor = (F.lit(damping) / F.col("degree")).alias("factor")
    targets = F.collect_list(F.struct("dst", "times")).alias("targets")

    ordinary = (distinct.join(hot_ids, "src", "left_anti").repartition(parts, "src").groupBy("src").agg(targets)
                .join(degrees, "src", "left").select("src", factor, "targets")
                .sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK))
    spread = (distinct.join(hot_ids, "src", "left_semi")
              .groupBy("src", F.pmod(F.xxhash64("dst"), F.lit(8 * parts)).alias("part")).agg(targets)
              .join(F.broadcast(degrees.filter(F.col("degree") > limit)), "src").select("src", factor, "targets")
              .persist(StorageLevel.MEMORY_AND_DISK))
    ordinary.count()
    spread.count()
    distinct.unpersist()
    degrees.unpersist()
    return ordinary, spread, hot


def shares(blocks: DataFrame, score: Column) -> DataFrame:
    """``(dst, c)``: what each block passes on to its targets."""
    return blocks.select((score * F.col("factor")).alias("share"), F.inline("targets")).select(
        "dst", (F.col("share") * F.col("times")).alias("c"))


def pagerank(edges: DataFrame, max_node_id: int, damping: float = 0.85,
             iterations: int = 10, partitions: int | None = None,
             checkpoint_every: int = 3, timings: list | None = None,
             degrees: DataFrame | None = None) -> DataFrame:
    """``(node, score)`` for every id ``0..max_node_id`` after a fixed
    number of rounds.  ``degrees`` (``node``, ``degree``), such as a stored
    out-degree index, replaces counting the edges per source.  ``timings``
    (if given) receives the elapsed seconds at the end of each round."""
    spark: SparkSession = edges.sparkSession
    n = max_node_id + 1
    if n <= 0:
        return spark.createDataFrame([], "node long, score double")
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_root(spark)
    blocks, hot_blocks, hot = adjacency_blocks(edges, parts, damping, degrees)
    hot_ids = spark.createDataFrame([(x,) for x in hot], "node long")
    score = F.lit((1.0 - damping) / n) + F.coalesce("s", F.lit(0.0))

    start = time.time()
    sums = None
    for it in range(iterations):
        if sums is None:
            passed = shares(blocks.unionByName(hot_blocks), F.lit(1.0 / n))
        else:
            passed = shares(blocks.join(sums, blocks.src == sums.node, "left"), score)
            if hot:
                hot_sums = F.broadcast(hot_ids.join(sums, "node", "left"))
                passed = passed.unionByName(shares(hot_blocks.join(hot_sums, hot_blocks.src == hot_sums.node), score))
        new_sums = passed.groupBy(F.col("dst").alias("node")).agg(F.sum("c").alias("s"))
        if (it + 1) % checkpoint_every == 0 or it + 1 == iterations:
            new_sums = new_sums.checkpoint(eager=True)
        else:
            new_sums = new_sums.persist(StorageLevel.MEMORY_AND_DISK)
            new_sums.count()
        if sums is not None and sums.storageLevel.useMemory:
            sums.unpersist()
        sums = new_sums
        elapsed = time.time() - start
        if timings is not None:
            timings.append(elapsed)
        log.info("pagerank round %d/%d done, %.2f s elapsed", it + 1, iterations, elapsed)
    vertices = spark.range(0, n).withColumnRenamed("id", "node")
    if sums is None:
        scores = vertices.select("node", F.lit(1.0 / n).alias("score"))
    else:
        scores = vertices.join(sums, "node", "left").select("node", score.alias("score"))
    scores = scores.checkpoint(eager=True)
    blocks.unpersist()
    hot_blocks.unpersist()
    return scores
