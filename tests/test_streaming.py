import datetime as dt
import os

import pytest

from tessera.streaming import summaries as S


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_rating_summary_survives_restart(spark, scratch):
    land, table, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    _write(spark, [(1, 10, 4.0, 200), (2, 10, 2.0, 100), (None, 11, 5.0, 300)],
           S.RATINGS_SCHEMA, f"{land}/a")
    _write(spark, [(3, 11, None, 400)], S.RATINGS_SCHEMA, f"{land}/b")
    S.update_rating_summary(spark, f"{land}/*", table, ckpt)
    # A late row (older timestamp) and a repeated row arrive after a restart.
    _write(spark, [(1, 10, 4.0, 200), (4, 10, 3.0, 50)], S.RATINGS_SCHEMA, f"{land}/c")
    S.update_rating_summary(spark, f"{land}/*", table, ckpt)
    S.update_rating_summary(spark, f"{land}/*", table, ckpt)
    got = {r.movie_id: (r.reviews, r.rating_rows, r.avg_rating)
           for r in S.rating_summary(spark, table).collect()}
    assert got == {10: (4, 4, 13.0 / 4), 11: (1, 1, 5.0)}


def test_glucose_grid_counts_late_rows(spark, scratch):
    land, table, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    t = dt.datetime(2021, 3, 1, 5, 30, tzinfo=dt.timezone.utc)
    _write(spark, [(1, 1, t, 99.9), (2, 1, t, 101.0), (3, 1, None, 80.0)],
           S.READINGS_SCHEMA, f"{land}/a")
    S.update_glucose_grid(spark, f"{land}/*", table, ckpt)
    late = t - dt.timedelta(days=30, hours=2)
    _write(spark, [(4, 2, late, 95.0), (2, 1, t, 101.0)], S.READINGS_SCHEMA, f"{land}/b")
    S.update_glucose_grid(spark, f"{land}/*", table, ckpt)
    got = {(r.bin, r.hour): r.readings for r in S.glucose_grid(spark, table).collect()}
    assert got == {(90.0, 5): 1, (100.0, 5): 2, (90.0, 3): 1}


def test_replayed_batch_counts_once(spark, scratch):
    land, table, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    rows = [(u, u % 3, float(u % 5), u) for u in range(12)]
    for i in range(3):
        _write(spark, rows[4 * i: 4 * i + 4], S.RATINGS_SCHEMA, f"{land}/f{i}")
    S.update_rating_summary(spark, f"{land}/*", table, ckpt)
    want = sorted(map(tuple, S.rating_summary(spark, table).collect()))
    assert want == sorted((m, 4, 4, sum(r for _, k, r, _ in rows if k == m) / 4) for m in range(3))
    # What a crash just after the last write leaves: a summary, but no commit.
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    S.update_rating_summary(spark, f"{land}/*", table, ckpt)
    assert len(os.listdir(table)) == 4
    assert sorted(map(tuple, S.rating_summary(spark, table).collect())) == want


def test_half_written_summary_is_not_read(spark, scratch):
    table = os.path.join(scratch, "table")
    with pytest.raises(FileNotFoundError):
        S.newest(spark, table)
    for batch in range(3):
        spark.range(batch + 1).write.parquet(f"{table}/{batch:012d}-a")
    os.remove(os.path.join(table, f"{2:012d}-a", "_SUCCESS"))
    assert S.newest(spark, table).count() == 2
