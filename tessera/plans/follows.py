"""Jobs over the ``follows`` graph (``src`` follows ``dst``; dense account
ids from 0): the out-degree index, PageRank, capped neighbourhoods of a
root account, and exports as CSV edge files and fixed-width binary
records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import neighbourhood as NB
from tessera.operators import pagerank as PR
from tessera.operators.graph import clustering
from tessera.session import fresh_dir, read_table
from tessera.sources import binary_records as B
from tessera.sources import delimited as D

log = logging.getLogger(__name__)

ROOT = 0
FAN_OUT = 10


def _follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follows").select("src", "dst")


def out_degree_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every id from 0 to the largest id, zeros included."""
    edges = _follows(spark, data_dir)
    return PR.out_degree_index(edges, PR.max_node_id(edges))


def pagerank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every account: ten rounds, damping 0.85, dangling mass
    dropped.  Elapsed time per round is logged."""
    edges = _follows(spark, data_dir)
    timings: list[float] = []
    scores = PR.pagerank(edges, PR.max_node_id(edges), timings=timings)
    for i, t in enumerate(timings, 1):
        log.warning("pagerank round %d: %.2f s elapsed", i, t)
    return scores


def pagerank_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-ranked accounts with their follower counts.  The
    follower count is computed only for those ten (broadcast semi-join)."""
    edges = _follows(spark, data_dir)
    top = PR.pagerank(edges, PR.max_node_id(edges)).orderBy(
        F.col("score").desc(), F.col("node").asc()).limit(10)
    top = top.checkpoint(eager=True)
    counts = edges.join(F.broadcast(top.select(F.col("node").alias("dst"))),
                        "dst", "left_semi").groupBy(F.col("dst").alias("node")).agg(
        F.count(F.lit(1)).alias("followers"))
    return top.join(F.broadcast(counts), "node", "left").select(
        "node", "score", F.coalesce("followers", F.lit(0)).alias("followers")
    ).orderBy(F.col("score").desc(), F.col("node").asc())


def follower_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The root account's first ten followers, lowest ids first."""
    return NB.followers(_follows(spark, data_dir), ROOT, FAN_OUT)


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten accounts the root follows, lowest ids first."""
    return NB.friends(_follows(spark, data_dir), ROOT, FAN_OUT)


def follower_two_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-hop follower neighbourhood of the root, fan-out ten."""
    return NB.followers_two_hop(_follows(spark, data_dir), ROOT, FAN_OUT)


def friend_two_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-hop friend neighbourhood of the root, fan-out ten."""
    return NB.friends_two_hop(_follows(spark, data_dir), ROOT, FAN_OUT)


def export_neighbourhood(spark: SparkSession, edges: DataFrame, out_dir: str,
                         root=ROOT, n: int = FAN_OUT) -> DataFrame:
    """Write the two-hop followers and friends of ``root`` as headerless
    ``src,dst`` CSV files (replacing earlier output) and return the written
    lines, tagged by file."""
    results = []
    for name, frame in (("followers", NB.followers_two_hop(edges, root, n)),
                        ("friends", NB.friends_two_hop(edges, root, n))):
        path = f"{out_dir}/{name}"
        D.sink_csv(frame.select("src", "dst"), path)
        back = D.read_csv_back(spark, path, "src bigint, dst bigint")
        results.append(back.select(F.lit(name).alias("file"), "src", "dst"))
    return results[0].unionByName(results[1])


def neighbourhood_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole neighbourhood crawl of the root written as two CSV files."""
    return export_neighbourhood(spark, _follows(spark, data_dir),
                                fresh_dir(spark, "neighbourhood"))


EDGE_LAYOUT = "<qq"
INDEX_LAYOUT = "<qq"


def export_follow_records(spark: SparkSession, edges: DataFrame, out_dir: str) -> dict:
    """Write edges as 16-byte ``(src, dst)`` records and the out-degree
    index as 16-byte ``(node, degree)`` records in node order.  Returns the
    folders and byte counts written."""
    edges_path, index_path = f"{out_dir}/edges", f"{out_dir}/index"
    edge_bytes = B.write_records(edges.select("src", "dst"), edges_path, EDGE_LAYOUT)
    index = PR.out_degree_index(edges, PR.max_node_id(edges))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = index.repartitionByRange(parts, "node").sortWithinPartitions("node")
    index_bytes = B.write_records(ordered, index_path, INDEX_LAYOUT)
    report = {"edges": edges_path, "edge_bytes": edge_bytes,
              "index": index_path, "index_bytes": index_bytes}
    log.warning("binary export: %s", report)
    return report


def follows_binary_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export follows and its degree index as binary records and read the
    edges back, split on record boundaries."""
    report = export_follow_records(spark, _follows(spark, data_dir),
                                   fresh_dir(spark, "follow-records"))
    return B.read_records(spark, report["edges"], EDGE_LAYOUT, ["src", "dst"])


def pagerank_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over binary record files: the follow edges and the
    out-degree index are exported as 16-byte records, read back split on
    record boundaries, and the rounds take each source's degree from the
    index file instead of recounting edges."""
    report = export_follow_records(spark, _follows(spark, data_dir),
                                   fresh_dir(spark, "pagerank-records"))
    edges = B.read_records(spark, report["edges"], EDGE_LAYOUT, ["src", "dst"])
    index = B.read_records(spark, report["index"], INDEX_LAYOUT, ["node", "degree"])
    top = index.agg(F.max("node")).first()[0]
    timings: list[float] = []
    scores = PR.pagerank(edges, -1 if top is None else int(top), degrees=index,
                         timings=timings)
    for i, t in enumerate(timings, 1):
        log.warning("pagerank round %d: %.2f s elapsed", i, t)
    return scores


OUT_DEGREE_INDEX_SQL = """
SELECT r.range AS node, coalesce(d.degree, 0) AS degree
FROM range((SELECT greatest(max(src), max(dst)) + 1 FROM follows)) r
LEFT JOIN (SELECT src, count(*) AS degree FROM follows GROUP BY src) d ON d.src = r.range
"""


def _pagerank_sql(rounds: int = 10, damping: float = 0.85) -> str:
    ctes = [
        "n AS (SELECT greatest(max(src), max(dst)) + 1 AS n FROM follows)",
        "nodes AS (SELECT range AS node FROM range((SELECT n FROM n)))",
        "deg AS (SELECT src, count(*) AS d FROM follows GROUP BY src)",
        f"e AS (SELECT f.src, f.dst, CAST({damping} AS DOUBLE) / deg.d AS factor "
        "FROM follows f JOIN deg ON f.src = deg.src)",
        "s0 AS (SELECT node, CAST(1 AS DOUBLE) / (SELECT n FROM n) AS score FROM nodes)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"s{i} AS (SELECT nodes.node, CAST({1 - damping!r} AS DOUBLE) / (SELECT n FROM n)"
            f" + coalesce(c.s, 0) AS score FROM nodes LEFT JOIN ("
            f"SELECT e.dst, sum(p.score * e.factor) AS s FROM e JOIN s{i - 1} p "
            f"ON e.src = p.node GROUP BY e.dst) c ON nodes.node = c.dst)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT node, score FROM s{rounds}"


PAGERANK_SCORES_SQL = _pagerank_sql()

PAGERANK_TOP_ACCOUNTS_SQL = f"""
WITH pr AS ({PAGERANK_SCORES_SQL})
SELECT pr.node, pr.score,
       (SELECT count(*) FROM follows WHERE dst = pr.node) AS followers
FROM pr ORDER BY pr.score DESC, pr.node ASC LIMIT 10
"""

_DISTINCT = "(SELECT DISTINCT src, dst FROM follows)"

FOLLOWER_EDGES_SQL = f"""
SELECT src, dst FROM {_DISTINCT} WHERE dst = 0 ORDER BY src LIMIT 10
"""

FRIEND_EDGES_SQL = f"""
SELECT src, dst FROM {_DISTINCT} WHERE src = 0 ORDER BY dst LIMIT 10
"""

FOLLOWER_TWO_HOP_SQL = f"""
WITH h1 AS ({FOLLOWER_EDGES_SQL}),
h2 AS (SELECT src, dst FROM (
  SELECT e.src, e.dst, row_number() OVER (PARTITION BY e.dst ORDER BY e.src) AS rn
  FROM {_DISTINCT} e WHERE e.dst IN (SELECT src FROM h1)) WHERE rn <= 10)
SELECT src, dst, 1 AS hop FROM h1 UNION ALL SELECT src, dst, 2 AS hop FROM h2
"""

FRIEND_TWO_HOP_SQL = f"""
WITH h1 AS ({FRIEND_EDGES_SQL}),
h2 AS (SELECT src, dst FROM (
  SELECT e.src, e.dst, row_number() OVER (PARTITION BY e.src ORDER BY e.dst) AS rn
  FROM {_DISTINCT} e WHERE e.src IN (SELECT dst FROM h1)) WHERE rn <= 10)
SELECT src, dst, 1 AS hop FROM h1 UNION ALL SELECT src, dst, 2 AS hop FROM h2
"""

NEIGHBOURHOOD_CSV_EXPORT_SQL = f"""
SELECT 'followers' AS file, src, dst FROM ({FOLLOWER_TWO_HOP_SQL})
UNION ALL SELECT 'friends' AS file, src, dst FROM ({FRIEND_TWO_HOP_SQL})
"""

FOLLOWS_BINARY_ROUNDTRIP_SQL = "SELECT src, dst FROM follows"


def follower_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow steps from every account to account 0."""
    return NB.hops_to(read_table(spark, data_dir, "follows"), 0)


FOLLOWER_DISTANCES_SQL = """
WITH RECURSIVE walk(account, hops) AS (
    SELECT CAST(0 AS BIGINT), 0
    UNION
    SELECT f.src, w.hops + 1 FROM walk w JOIN follows f ON f.dst = w.account WHERE w.hops < 40)
SELECT account, min(hops) AS hops FROM walk GROUP BY account
"""


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten accounts for every account to follow."""
    return NB.suggestions(read_table(spark, data_dir, "follows"))


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
c AS (SELECT a.src AS account, b.dst AS suggestion, count(*) AS shared
      FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL)
SELECT account, CAST(row_number() OVER (PARTITION BY account ORDER BY shared DESC, suggestion) AS INTEGER) AS rank,
       suggestion, shared
FROM c ANTI JOIN e ON c.account = e.src AND c.suggestion = e.dst
QUALIFY rank <= 10
"""


def account_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of every account's contacts are in contact with each other."""
    return clustering(_follows(spark, data_dir))


ACCOUNT_CLUSTERING_SQL = """
WITH near AS (SELECT src AS a, dst AS b FROM follows WHERE src != dst
              UNION SELECT dst, src FROM follows WHERE src != dst),
contacts AS (SELECT a, count(*) AS n FROM near GROUP BY a),
triangles AS (SELECT x.a, count(*) AS n FROM near x JOIN near y ON y.a = x.b
              JOIN near z ON z.a = x.a AND z.b = y.b WHERE x.b < y.b GROUP BY x.a)
SELECT account, coalesce(c.n, 0) AS contacts, coalesce(t.n, 0) AS triangles,
       CASE WHEN c.n > 1 THEN coalesce(t.n, 0) / (c.n * (c.n - 1) / 2) END AS clustering
FROM (SELECT src AS account FROM follows UNION SELECT dst FROM follows)
LEFT JOIN contacts c ON c.a = account LEFT JOIN triangles t ON t.a = account
"""
