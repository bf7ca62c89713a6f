import os

import pytest

from tessera.operators import graph as G
from tessera.plans import links as P
from tests.oracle import assert_same, duck

CASES = [
    (P.node_degree, P.NODE_DEGREE_SQL),
    (P.degree_distribution, P.DEGREE_DISTRIBUTION_SQL),
    (P.net_node_weight, P.NET_NODE_WEIGHT_SQL),
    (P.link_distinct_nodes, P.LINK_DISTINCT_NODES_SQL),
    (P.link_chart_nodes, P.LINK_CHART_NODES_SQL),
    (P.link_chart_edges, P.LINK_CHART_EDGES_SQL),
    (P.links_tsv_export, P.LINKS_AS_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_link_jobs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


def _edges(spark):
    rows = [("0", "1", 3), ("0", "1", 3), ("0", "2", 1), ("1", "2", 4),
            ("1", "3", -2), ("2", "0", 2), ("2", "2", 5), ("07", "7", 0)]
    return spark.createDataFrame(rows, "src string, dst string, weight int")


def test_small_graph_metrics(spark):
    e = _edges(spark)
    assert dict(map(tuple, G.max_inbound_weight(e).collect())) == {
        "1": 3, "2": 5, "0": 2, "3": 0, "7": 0}
    assert dict(map(tuple, G.net_weight(e).collect())) == {"0": -4, "1": 2, "2": 2}
    deg = dict(map(tuple, G.node_degree(e).collect()))
    assert deg == {"0": 4, "1": 4, "2": 5, "3": 1, "07": 1, "7": 1}
    assert sum(deg.values()) == 2 * e.count()
    assert sorted(map(tuple, G.degree_distribution(e).collect())) == [(1, 3), (4, 2), (5, 1)]


def test_strict_scan_fails_on_bad_weight(spark, scratch):
    path = os.path.join(scratch, "edges.tsv")
    with open(path, "w") as f:
        f.write("1\t2\t5\n07\t 7\t-1\n")
    rows = P.read_edge_list(spark, path).collect()
    assert [tuple(r) for r in rows] == [("1", "2", 5), ("07", " 7", -1)]
    # A deliberately malformed weight, made up for this test.
    with open(path, "a") as f:
        f.write("3\t4\tx1\n")
    with pytest.raises(Exception):
        P.read_edge_list(spark, path).collect()


def test_export_refuses_existing_folder(spark, scratch):
    out = os.path.join(scratch, "out")
    got = P.export_links_tsv(spark, _edges(spark), out)
    assert got.count() == 8
    with pytest.raises(Exception):
        P.export_links_tsv(spark, _edges(spark), out)
    assert P.read_edge_list(spark, out).count() == 8


def test_token_count_splits_on_any_whitespace(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w") as f:
        f.write("1 2\n 07\t7  1\n\n")
    got = dict(map(tuple, P.token_count_from_text(spark, path).collect()))
    assert got == {"1": 2, "2": 1, "07": 1, "7": 1}


def test_radius_constant_degree(spark):
    e = spark.createDataFrame([("a", "b", 1)], "src string, dst string, weight int")
    assert {r.radius for r in G.scaled_degree(e).collect()} == {4.0}


def test_node_report_from_edge_lines(spark, sf001, scratch):
    lines = os.path.join(scratch, "edges")
    links = spark.read.parquet(f"{sf001}/links.parquet")
    links.selectExpr("concat_ws('\t', src, dst, weight) value").write.text(lines)
    report = P.edge_lines_node_report(spark, lines, os.path.join(scratch, "report"))
    assert_same(report, duck(sf001, P.EDGE_LINES_NODE_REPORT_SQL))
    bad = os.path.join(scratch, "bad")
    spark.createDataFrame([("a\tb\tx1",)], "value string").write.text(bad)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        P.edge_lines_node_report(spark, bad, os.path.join(scratch, "none"))
