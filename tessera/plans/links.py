"""Jobs over the weighted ``links`` graph (``src``, ``dst``, ``weight``;
node ids are exact strings).  Jobs whose result is a file write it below the
session's shared work folder and return what was written, read back under
its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import graph as G
from tessera.operators.relational import split_fields
from tessera.session import fresh_dir, read_table
from tessera.sources import delimited as D

LINK_SCHEMA = "src string, dst string, weight int"


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "links")


def node_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound plus outbound edge count of every node."""
    return G.node_degree(_links(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many nodes have each degree, written as tab-separated text."""
    out = fresh_dir(spark, "degree-distribution")
    D.sink_tsv(G.degree_distribution(_links(spark, data_dir)), out)
    return D.scan_edge_list(spark, out, "degree bigint, nodes bigint")


def net_node_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound minus outbound weight over edges heavier than 1, written as
    tab-separated text."""
    out = fresh_dir(spark, "net-weight")
    D.sink_tsv(G.net_weight(_links(spark, data_dir)), out)
    return D.scan_edge_list(spark, out, "node string, net bigint")


def max_inbound_weight_from_tsv(spark: SparkSession, edges_path: str,
                                out_dir: str) -> DataFrame:
    """Read tab-separated edges (failing on a malformed weight), write the
    largest inbound weight per node as tab-separated text, return it."""
    edges = D.scan_edge_list(spark, edges_path, LINK_SCHEMA)
    D.sink_tsv(G.max_inbound_weight(edges), out_dir)
    return D.scan_edge_list(spark, out_dir, "node string, max_weight int")


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated weighted edges under the declared schema."""
    return D.scan_edge_list(spark, path, LINK_SCHEMA)


def token_count_from_text(spark: SparkSession, lines_path: str) -> DataFrame:
    """Count every whitespace-separated token of edge-list text lines."""
    return G.token_count(D.scan_text_lines(spark, lines_path))


def link_distinct_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id that is the source or target of a link."""
    return G.distinct_nodes(_links(spark, data_dir))


def link_chart_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node degree with a radius scaled from 4 to 13."""
    return G.scaled_degree(_links(spark, data_dir))


def link_chart_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge coloured blue at weight 1.5 or more, else green."""
    return G.classify_threshold(_links(spark, data_dir), "weight", 1.5)


def export_links_tsv(spark: SparkSession, links: DataFrame, out_dir: str) -> DataFrame:
    """Write edges as tab-separated part files into a folder that must not
    exist yet, then read the folder back."""
    D.sink_tsv(links.select("src", "dst", "weight"), out_dir)
    return read_edge_list(spark, out_dir)


def links_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the link table as tab-separated text into a new folder."""
    return export_links_tsv(spark, _links(spark, data_dir),
                            fresh_dir(spark, "links-tsv"))


_DEGREE = """
  SELECT node, count(*) AS degree FROM (
    SELECT src AS node FROM links UNION ALL SELECT dst AS node FROM links)
  GROUP BY node
"""

NODE_DEGREE_SQL = _DEGREE

DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*) AS nodes FROM ({_DEGREE}) GROUP BY degree
"""

MAX_INBOUND_WEIGHT_SQL = """
SELECT dst AS node, CAST(greatest(max(weight), 0) AS INTEGER) AS max_weight
FROM links GROUP BY dst
"""

NET_NODE_WEIGHT_SQL = """
SELECT node, CAST(sum(amount) AS BIGINT) AS net FROM (
  SELECT dst AS node, CAST(weight AS BIGINT) AS amount FROM links WHERE weight > 1
  UNION ALL
  SELECT src AS node, -CAST(weight AS BIGINT) AS amount FROM links WHERE weight > 1)
GROUP BY node
"""

EDGE_TOKEN_COUNT_SQL = """
SELECT node AS token, count(*) AS count FROM (
  SELECT src AS node FROM links UNION ALL SELECT dst AS node FROM links)
GROUP BY node
"""

LINK_DISTINCT_NODES_SQL = """
SELECT src AS node FROM links UNION SELECT dst AS node FROM links
"""

LINK_CHART_NODES_SQL = f"""
WITH d AS ({_DEGREE}), e AS (SELECT min(degree) AS lo, max(degree) AS hi FROM d)
SELECT node, degree,
       CASE WHEN e.hi = e.lo THEN 4.0
            ELSE 4.0 + CAST(degree - e.lo AS DOUBLE) / CAST(e.hi - e.lo AS DOUBLE) * 9.0
       END AS radius
FROM d, e
"""

LINK_CHART_EDGES_SQL = """
SELECT src, dst, weight, CASE WHEN weight >= 1.5 THEN 'blue' ELSE 'green' END AS colour
FROM links
"""

LINKS_AS_TABLE_SQL = "SELECT src, dst, weight FROM links"


def edge_lines_node_report(spark: SparkSession, edges_path: str, out_dir: str) -> DataFrame:
    """Degree, largest inbound weight and net weight of every node of raw
    tab-separated edge lines, written as tab-separated text and returned.
    Fields are picked by position; a malformed weight fails the job."""
    edges = split_fields(D.scan_text_lines(spark, edges_path), "value", "\t",
                         ["src", "dst", "weight"], ["string", "string", "int"])
    D.sink_tsv(G.node_report(edges), out_dir)
    return D.scan_edge_list(spark, out_dir, "node string, degree bigint, max_inbound int, net bigint")


EDGE_LINES_NODE_REPORT_SQL = """
SELECT node, count(*) AS degree, max(inbound) AS max_inbound, CAST(sum(flow) AS BIGINT) AS net
FROM (SELECT dst AS node, greatest(weight, 0) AS inbound, CASE WHEN weight > 1 THEN weight END AS flow
      FROM links
      UNION ALL SELECT src, NULL, CASE WHEN weight > 1 THEN -weight END FROM links)
GROUP BY node
"""
