"""Laws that hold whatever the data: sums, disjointness, and results that do
not depend on how the input is partitioned."""

from pyspark.sql import functions as F
from tessera.operators import graph as G
from tessera.operators import pagerank as PR
from tessera.operators import text as T
from tessera.operators.indexing import dense_index
from tessera.plans import follows, ratings, search


def test_net_weights_sum_to_zero(spark, sf001):
    links = spark.read.parquet(f"{sf001}/links.parquet")
    assert G.net_weight(links).agg(F.sum("net")).first()[0] == 0


def test_degrees_sum_to_twice_the_edges(spark, sf001):
    links = spark.read.parquet(f"{sf001}/links.parquet")
    assert G.node_degree(links).agg(F.sum("degree")).first()[0] == 2 * links.count()
    dist = G.degree_distribution(links).agg(F.sum(F.col("degree") * F.col("nodes"))).first()[0]
    assert dist == 2 * links.count()


def test_near_and_far_are_disjoint(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/overviews.parquet")
    near = {r.id for r in T.match_near(docs).collect()}
    far = {r.id for r in T.match_far(docs).collect()}
    assert near and far and not (near & far)


def test_pagerank_ignores_partitioning(spark, sf001):
    edges = spark.read.parquet(f"{sf001}/follows.parquet").select("src", "dst")
    m = PR.max_node_id(edges)
    a = {r.node: r.score for r in PR.pagerank(edges, m, partitions=3).collect()}
    b = {r.node: r.score for r in PR.pagerank(edges.repartition(11), m, partitions=8).collect()}
    assert a.keys() == b.keys() == set(range(m + 1))
    assert max(abs(a[k] - b[k]) for k in a) < 1e-12


def test_dense_index_ignores_partitioning(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"))
    for parts in (1, 3, 17):
        got = dense_index(df.repartition(parts), ["k"], "i", partitions=5).collect()
        assert sorted((r.k, r.i) for r in got) == [(k, k) for k in range(1000)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_products_or_row_udfs(spark, sf001):
    for df in (ratings.common_interest_pairs(spark, sf001),
               search.overview_far_ids(spark, sf001),
               follows.follower_two_hop(spark, sf001),
               ratings.top_rated_popular_movies(spark, sf001)):
        df.count()
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = ratings.well_rated_movie_count(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    edges = follows.follower_edges(spark, sf001)
    edges.count()
    assert "PushedFilters: [IsNotNull(dst), EqualTo(dst,0)]" in _plan(edges)
