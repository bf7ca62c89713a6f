"""Families of texts close to the least similarity, against brute force.  All
texts are made up for the test."""

import random
from itertools import combinations

import pytest

from tessera.llm import near_dedup
from tessera.session import work_root

WORDS = 400


def _family(n, edits, seed, twins=False):
    """Copies of one text, each with its own random edits.  With ``twins``
    every other text is a closer copy of the one before."""
    rng = random.Random(seed)
    texts = []
    for i in range(n):
        twin = twins and i % 2
        text = list(texts[-1]) if twin else [f"w{k}" for k in range(WORDS)]
        for k in range(8 if twin else rng.choice(edits)):
            text[rng.randrange(WORDS)] = f"x{i}y{k}"
        texts.append(text)
    return texts


def _components(texts):
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    top = list(range(len(texts)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
            a, b = sorted((find(i), find(j)))
            top[b] = a
    return [find(i) for i in range(len(texts))]


def _found(spark, texts, **options):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs, **options).orderBy("doc_id").collect()
    return [r.component_id for r in rows]


@pytest.mark.parametrize("texts", [
    _family(300, [10], 5) + [[f"w{k}" for k in range(WORDS)]],  # alike to the last one only
    _family(300, [16], 6, twins=True),                          # families just below, with one link each
    _family(300, [9, 10, 11, 12], 7),                           # some above the limit, some below
    _family(300, [6], 8),                                       # all just above
], ids=["around a source", "twins", "mixed", "above"])
def test_families_match_brute_force(spark, texts):
    work_root(spark)
    want, got = _components(texts), _found(spark, texts)
    pairs = [(i, j) for i, j in combinations(range(len(texts)), 2) if want[i] == want[j]]
    assert sum(got[i] == got[j] for i, j in pairs) >= 0.9 * len(pairs)
    assert all(want[i] == want[got[i]] for i in range(len(texts)))


def test_candidates_grow_with_the_texts(spark, monkeypatch):
    work_root(spark)
    seen = []
    likely = near_dedup.likely

    def counted(pairs, *rest):
        seen[-1] += pairs.count()
        return likely(pairs, *rest)

    monkeypatch.setattr(near_dedup, "likely", counted)
    sizes = (200, 800)
    for n in sizes:
        seen.append(0)
        assert _found(spark, _family(n, [22], n)) == list(range(n))
    assert seen[1] / sizes[1] < 1.6 * seen[0] / sizes[0]


def test_whole_buckets_can_be_compared(spark):
    work_root(spark)
    texts = _family(60, [9, 10, 11, 12], 7)
    assert _found(spark, texts, exhaustive=True) == _components(texts)


def test_every_link_is_found_among_many_near_misses(spark):
    """Pairs just above the limit, each in a crowd of texts just below it."""
    work_root(spark)
    texts = _family(400, [9], 3, twins=True)
    want = _components(texts)
    assert _found(spark, texts) == want != _found(spark, texts, exhaustive=False)
