"""Randomised documents checked against a plain-Python brute force."""

import random
import re

from tessera.operators import text as T

TOKEN = re.compile("[a-z0-9\u0080-\U0010FFFF]+")
PIECES = ["life", "Life", "LIFE", "about", "About", "life's", "about.", "lifelike",
          "death", "x", "y", "ıİ", "déjà", "ＬＩＦＥ", "-", ",", "\t", "\n", " ", "  ", "42"]


def _tokens(text):
    return TOKEN.findall(text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                      "abcdefghijklmnopqrstuvwxyz")))


def _gap(toks):
    a = [i for i, t in enumerate(toks) if t == "life"]
    b = [i for i, t in enumerate(toks) if t == "about"]
    return min((abs(i - j) for i in a for j in b), default=None)


def _docs(seed, n=400):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = [rng.choice(PIECES) for _ in range(rng.randint(0, 30))]
        seps = [rng.choice([" ", "", "\t", "\n", "  "]) for _ in words]
        out.append((i % 150, "".join(w + s for w, s in zip(words, seps))))
    return out


def test_tokens_match_python(spark):
    docs = _docs(1)
    df = spark.createDataFrame(docs, "id long, overview string")
    got = {}
    for r in T.term_positions(df.dropDuplicates(["id"])).collect():
        got.setdefault(r.id, []).append((r.pos, r.term))
    first = {}
    for i, text in docs:
        first.setdefault(i, text)
    for i, text in first.items():
        assert [t for _, t in sorted(got.get(i, []))] == _tokens(text)


def test_near_far_and_any_match_brute_force(spark):
    docs = _docs(2)
    df = spark.createDataFrame(docs, "id long, overview string")
    gaps = [(i, _gap(_tokens(t))) for i, t in docs]
    near = sorted(i for i, g in gaps if g is not None and 1 <= g <= 6)
    near_ids = set(near)
    far = sorted(i for i, g in gaps if g is not None and g <= 1000000 and i not in near_ids)
    anyc = sum(1 for _, t in docs if {"life", "death"} & set(_tokens(t)))
    assert sorted(r.id for r in T.match_near(df).collect()) == near
    assert sorted(r.id for r in T.match_far(df).collect()) == far
    assert T.count_matching_any(df).first().documents == anyc
