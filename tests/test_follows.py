import os
from collections import Counter

import numpy as np
import pytest

from tessera.operators import neighbourhood as NB
from tessera.operators import pagerank as PR
from tessera.plans import follows as P
from tessera.sources import binary_records as B
from tests.oracle import assert_same, duck

CASES = [
    (P.out_degree_index, P.OUT_DEGREE_INDEX_SQL, False),
    (P.pagerank_scores, P.PAGERANK_SCORES_SQL, False),
    (P.pagerank_top_accounts, P.PAGERANK_TOP_ACCOUNTS_SQL, True),
    (P.pagerank_from_records, P.PAGERANK_SCORES_SQL, False),
    (P.follower_distances, P.FOLLOWER_DISTANCES_SQL, False),
    (P.follow_suggestions, P.FOLLOW_SUGGESTIONS_SQL, False),
    (P.follower_edges, P.FOLLOWER_EDGES_SQL, True),
    (P.friend_edges, P.FRIEND_EDGES_SQL, True),
    (P.follower_two_hop, P.FOLLOWER_TWO_HOP_SQL, False),
    (P.friend_two_hop, P.FRIEND_TWO_HOP_SQL, False),
    (P.neighbourhood_csv_export, P.NEIGHBOURHOOD_CSV_EXPORT_SQL, False),
    (P.follows_binary_roundtrip, P.FOLLOWS_BINARY_ROUNDTRIP_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES)
def test_follow_jobs_match_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), duck(sf001, sql), ordered=ordered)


def _edges(spark):
    rows = [(0, 1), (0, 1), (0, 2), (1, 2), (1, 3), (2, 0), (2, 2)]
    return spark.createDataFrame(rows, "src long, dst long")


def test_pagerank_one_round_small_graph(spark):
    got = {r.node: r.score for r in PR.pagerank(_edges(spark), 3, iterations=1).collect()}
    expected = {0: 0.143750, 1: 0.179167, 2: 0.320833, 3: 0.143750}
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-6
    assert abs(sum(got.values()) - 0.7875) < 1e-9


def _numpy_pagerank(edges, n, rounds=10, d=0.85):
    src, dst = np.array(edges).T
    deg = np.bincount(src, minlength=n)
    s = np.full(n, 1.0 / n)
    for _ in range(rounds):
        s = (1 - d) / n + np.bincount(dst, weights=d * s[src] / deg[src], minlength=n)
    return s


def test_pagerank_hot_source_path_matches_numpy(spark):
    # Node 5 follows everyone, so with two partitions it is a hot source.
    edges = [(5, i) for i in range(12)] + [(1, 2), (2, 3), (3, 1), (7, 7), (9, 5)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.score for r in PR.pagerank(df, 12, partitions=2).collect()}
    want = _numpy_pagerank(edges, 13)
    assert len(got) == 13
    for node in range(13):
        assert abs(got[node] - want[node]) < 1e-12


def test_pagerank_rounds_sort_and_move_no_blocks(spark):
    from pyspark.sql import functions as F
    edges = spark.range(4000).select((F.col("id") % 301).alias("src"), (F.col("id") * 7 % 500).alias("dst"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        blocks, _, hot = PR.adjacency_blocks(edges, 8, 0.85)
        assert not hot and blocks.count() == 301  # one row per source
        sums = spark.range(500).select(F.col("id").alias("node"), F.lit(0.1).alias("s")).groupBy("node").agg(
            F.sum("s").alias("s")).checkpoint()
        joined = PR.shares(blocks.join(sums, blocks.src == sums.node, "left"), F.col("s"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    above_cache = plan.split("InMemoryRelation")[0]
    assert "Sort [src" not in above_cache and "hashpartitioning(src" not in above_cache
    assert len(joined.collect()) == edges.distinct().count()


def test_pagerank_of_one_edge_repeated_by_a_hot_source(spark):
    edges = [(3, 1)] * 400 + [(i, (i * 3) % 20) for i in range(20)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.score for r in PR.pagerank(df, 19, partitions=4).collect()}
    want = _numpy_pagerank(edges, 20)
    assert all(abs(got[i] - want[i]) < 1e-12 for i in range(20))


def test_two_hop_small_graph(spark):
    got = [tuple(r) for r in NB.friends_two_hop(_edges(spark), 0, n=1).collect()]
    assert sorted(got) == [(0, 1, 1), (1, 2, 2)]


def test_binary_round_trip_of_odd_squares(spark, scratch):
    from pyspark.sql import functions as F
    df = spark.range(1, 42, 2).select(F.col("id").cast("int").alias("n"),
                                      (F.col("id") * F.col("id")).alias("square"))
    path = os.path.join(scratch, "warm")
    assert B.write_records(df.repartition(3), path, "<iq") == 252
    back = B.read_records(spark, path, "<iq", ["n", "square"], records_per_partition=5)
    rows = sorted(tuple(r) for r in back.collect())
    assert rows[0] == (1, 1) and rows[-1] == (41, 1681) and len(rows) == 21
    assert B.read_records(spark, path, "<iq", ["n", "square"], limit=4).count() == 4
    # A deliberately truncated record file, made up for this test.
    broken = os.path.join(path, "part-99999.bin")
    with open(broken, "wb") as f:
        f.write(b"\x00" * 5)
    assert B.read_records(spark, path, "<iq", ["n", "square"]).count() == 21  # the manifest does not name it
    with pytest.raises(Exception, match="whole number"):
        B.read_records(spark, broken, "<iq", ["n", "square"]).count()
    os.remove(os.path.join(path, B.MANIFEST))
    with pytest.raises(Exception, match="no manifest"):
        B.read_records(spark, path, "<iq", ["n", "square"]).count()


def test_index_records_in_node_order(spark, scratch):
    report = P.export_follow_records(spark, _edges(spark), os.path.join(scratch, "x"))
    assert report["edge_bytes"] == 7 * 16 and report["index_bytes"] == 4 * 16
    index = B.read_records(spark, report["index"], "<qq", ["node", "degree"])
    assert [tuple(r) for r in index.collect()] == [(0, 3), (1, 2), (2, 2), (3, 0)]


def _brute_two_hop(edges, root, n, inbound):
    pairs = sorted(set(edges))
    if inbound:
        hop1 = sorted(p for p in pairs if p[1] == root)[:n]
        out = [(s, d, 1) for s, d in hop1]
        for f, _ in hop1:
            out += [(s, d, 2) for s, d in sorted(p for p in pairs if p[1] == f)[:n]]
    else:
        hop1 = sorted((p for p in pairs if p[0] == root), key=lambda p: p[1])[:n]
        out = [(s, d, 1) for s, d in hop1]
        for _, f in hop1:
            out += [(s, d, 2) for s, d in sorted((p for p in pairs if p[0] == f),
                                                  key=lambda p: p[1])[:n]]
    return sorted(out)


def test_two_hop_with_a_hot_root_matches_brute_force(spark):
    # A third of the rows follow account 0, with repeats and a self-follow.
    rows = [(i % 40 + 1, 0) for i in range(300)] + [(0, 0)] * 20
    rows += [(i % 23, (i * 7) % 31) for i in range(600)]
    df = spark.createDataFrame(rows, "src long, dst long").repartition(6)
    got_f = sorted(map(tuple, NB.followers_two_hop(df, 0, 10).collect()))
    got_r = sorted(map(tuple, NB.friends_two_hop(df, 0, 10).collect()))
    assert got_f == _brute_two_hop(rows, 0, 10, inbound=True)
    assert got_r == _brute_two_hop(rows, 0, 10, inbound=False)


def test_records_of_failed_attempts_do_not_count(spark, scratch):
    dtype, _ = B.parse_layout("<qq", ["a", "b"])
    out = os.path.join(scratch, "recs")
    os.makedirs(out)
    # Partition 3 was written half-way, then whole by another attempt.
    rows = np.array([(1, 2), (3, 4)], dtype=dtype).tobytes()
    for name, data in (("part-3-x.bin", rows[:16]), ("part-3-y.bin", rows), ("part-1-z.bin", rows[:16])):
        with open(os.path.join(out, name), "wb") as f:
            f.write(data)
    writer = B._Writer({"path": out}, dtype)
    writer.commit([B._Written(3, "part-3-y.bin", 32), None, B._Written(1, "part-1-z.bin", 16)])
    assert [os.path.basename(p) for p, _ in B.list_record_files(out)[1]] == ["part-1-z.bin", "part-3-y.bin"]
    assert B.read_records(spark, out, "<qq", ["a", "b"]).count() == 3
    with pytest.raises(FileExistsError):
        writer.commit([])


def test_record_limit_spans_files_in_name_order(spark, scratch):
    import numpy as np

    dtype, _ = B.parse_layout("<qq", ["a", "b"])
    folder = os.path.join(scratch, "multi")
    os.makedirs(folder)
    for i, start in enumerate((0, 10, 20)):
        recs = np.array([(start + j, -(start + j)) for j in range(10)], dtype=dtype)
        with open(os.path.join(folder, f"part-{i:05d}.bin"), "wb") as f:
            f.write(recs.tobytes())
    B.write_manifest(folder, [(f"part-{i:05d}.bin", 160) for i in range(3)])
    got = [r.a for r in B.read_records(spark, folder, "<qq", ["a", "b"], limit=15,
                                       records_per_partition=4).collect()]
    assert sorted(got) == list(range(15))
    assert B.read_records(spark, folder, "<qq", ["a", "b"]).count() == 30


def test_record_abort_removes_only_its_own_files(scratch):
    dtype, _ = B.parse_layout("<qq", ["a", "b"])
    for name in ("keep.txt", "part-0-a.bin"):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("x" * 16)
    B._Writer({"path": scratch}, dtype).abort([B._Written(0, "part-0-a.bin", 16), None])
    assert os.listdir(scratch) == ["keep.txt"]


@pytest.mark.parametrize("busiest", [2, 1000])
def test_suggestions_around_busy_accounts(spark, monkeypatch, busiest):
    monkeypatch.setattr(NB, "BUSIEST", busiest)
    # Account 0 follows nearly everyone; rows repeat, and some lack an end.
    rows = [(0, i) for i in range(1, 35)] + [(i * 7 % 40, i * i % 37) for i in range(150)]
    rows += rows[:20] + [(None, 3), (3, None), (5, 5)]
    follows = {}
    for a, b in rows:
        if None not in (a, b) and a != b:
            follows.setdefault(a, set()).add(b)
    want = []
    for a, near in follows.items():
        shared = Counter(c for b in near for c in follows.get(b, ()) if c != a and c not in near)
        best = sorted(shared.items(), key=lambda found: (-found[1], found[0]))[:4]
        want += [(a, rank, c, k) for rank, (c, k) in enumerate(best, 1)]
    got = NB.suggestions(spark.createDataFrame(rows, "src long, dst long"), 4)
    assert got._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 2
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert NB.suggestions(spark.createDataFrame([], "src long, dst long")).count() == 0
