"""Every stage of the corpus pipeline on small tables with odd rows.  All
texts are made up for the test."""

import random

import pytest

import corpus_pipeline
from tessera.session import fresh_dir

SCHEMA = ("doc_id long, text string, source string, lang string, n_chars long, length string, ids int, "
          "dropped_lines int, kept string, lines string, site string, h1 int, _marked int, _kept int, _site int")
EXTRA = ("x", 1, 2, "y", "z", "s", 3, 4, 5, 6)


def _story(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioutrsnl", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    """A data folder with stories, copies of one, a repeated menu line, poor
    and toxic texts, and null, empty and very long ones."""
    path = fresh_dir(spark, "documents-test")
    texts = {i: f"Menu of this site\n{_story(i)}\n{_story(1000 + i)}" for i in range(120)}
    texts |= {i: texts[0] + f" {i}" for i in range(200, 205)}
    texts |= {i: _story(i) + " zorkface quimwit you zorkface" for i in range(300, 340)}
    texts |= {400: None, 401: "", 402: " \n ", 403: "same " * 50_000}
    texts |= {i: _story(i, 30_000) for i in range(404, 408)}
    rows = [(i, t, None if i % 7 == 0 else "site", None, len(t or ""), *EXTRA) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 300 or i > 403), int(300 <= i < 340)) for i in texts]
    labels += [(9999, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _ids(rows):
    return {r.doc_id for r in rows.select("doc_id").collect()}


def test_each_stage_decides_on_its_own(spark, folder):
    docs = _docs(spark, folder)
    stages = dict(corpus_pipeline.STAGES)
    everything = _ids(docs)
    toxic = set(range(300, 340))
    assert _ids(stages["toxicity"](spark, docs, folder)) == everything - toxic
    good = _ids(stages["quality rules"](spark, docs, folder))
    assert set(range(120)) | set(range(404, 408)) <= good and not good & {400, 401, 402, 403}
    cut = stages["line dedup"](spark, docs, folder)
    assert _ids(cut) == everything
    # Copies have most lines in common, so they stay whole.
    assert _ids(cut.filter("text like 'Menu of this site%'")) <= {0, *range(200, 205)}
    assert cut.filter("n_chars != length(text)").isEmpty()
    assert _ids(stages["near dedup"](spark, docs, folder)) == everything - set(range(200, 205))
    assert _ids(stages["packing"](spark, docs, folder)) == everything


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_and_take_empty_tables(spark, folder, name, stage):
    docs = _docs(spark, folder)
    none = stage(spark, docs.limit(0), folder)
    assert none.count() == 0
    if name != "packing":
        assert none.columns == docs.columns
        assert [f.dataType for f in none.schema] == [f.dataType for f in docs.schema]
        twice = stage(spark, docs.unionByName(docs), folder)
        assert twice.columns == docs.columns and twice.count() > 0


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert set(range(120)) <= _ids(packed) <= set(range(120)) | set(range(404, 408))
    room = packed.groupBy("sequence_id").agg({"length": "sum"})
    assert room.filter("`sum(length)` > 2048").isEmpty()


def test_repeated_rows_and_copies_leave_one_document(spark, folder):
    text = _story(1)
    rows = [(1, text, *"z", "s"), (1, text, *"z", "s"), (2, text + " x", *"z", "s"), (3, _story(2), *"z", "s"),
            (4, None, *"z", "s"), (4, None, *"z", "s"), (None, "a", *"z", "s"), (None, "b", *"z", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, component_id string")
    left = dict(corpus_pipeline.STAGES)["near dedup"](spark, docs, folder)
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 0, 1, 3, 4]
