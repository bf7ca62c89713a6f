"""Phrase mining against brute force.  All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from tessera.llm.collocations import collocations, common_words, numbered_windows, phrase_counts, windows
from tessera.session import work_root


def brute(docs, least, covered=80, top=2000):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = Counter()
    for (lang, *p), a in often.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                inside[lang, *p[i:i + k]] = max(a, inside[lang, *p[i:i + k]])
    out = []
    for (lang, *p), a in often.items():
        if 100 * inside[lang, *p] >= covered * a:
            continue
        cuts = [(f[lang, *p[:k]], f[lang, *p[k:]]) for k in range(1, len(p))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(p).encode(), l, r, n[lang]))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, l, r, total in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], phrase.decode(), -a, l, r, total, -score))
    return rows


@pytest.mark.parametrize("least,top", [(1, 2000), (3, 2000), (4, 7)])
def test_phrases_match_brute_force(spark, least, top):
    work_root(spark)
    rng = random.Random(least)
    words = ["The", "the", "sea", "é", "É", "中文", "\x1c", "a\xa0b", "x" * 300, "-", "wind", "of"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "!?", " ; "]
    text = lambda: "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(40)))
    docs = [(rng.choice(["en", "fr", "", None, "und"]), text()) for _ in range(120)]
    docs += docs[:5] + [("en", None), (None, ""), ("en", " \n.."), ("de", "the sea of wind " * 4000)]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n int, phrase string")
    got = collocations(table, least, top=top)
    assert sorted(map(tuple, got.collect())) == sorted(brute(docs, least, top=top))
    assert collocations(table.limit(0), least).count() == 0


def test_common_words_travel_as_numbers(spark):
    work_root(spark)
    text = "the Sea of wind " * 50 + "rare éa . " * 4
    docs = spark.createDataFrame([("en", text), ("fr", text), ("fr", None)], "lang string, text string")
    common = common_words(docs)
    assert sorted(common) == ["of", "rare", "sea", "the", "wind", "éa"]
    for words in (common, ["sea", "of"], []):
        rows = numbered_windows(docs, 2, words).collect()
        spelled = {w for r in rows for w in (r.w0, r.w1, r.w2, r.w3) if w}
        assert spelled == set(common) - set(words)
    found = {(r.lang, r.w0, r.w1, r.w2, r.w3): r.n for r in windows(docs, 2).collect()}
    assert found["fr", "the", "sea", "of", "wind"] == 50
    assert found["en", "wind", "the", "sea", "of"] == 49


def test_phrases_are_counted_before_they_are_spelled_out(spark):
    work_root(spark)
    docs = [("en", "the sea of wind. the sea"), ("en", "The sea of wind"), ("en", "the sea of wind"),
            ("en", "of, the rare sea"), ("fr", "sea"), ("fr", None), ("fr", "")]
    counts = phrase_counts(spark.createDataFrame(docs, "lang string, text string"), 3)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("MapInArrow")[0]
    assert sorted(map(tuple, counts.collect())) == [
        ("en", "", 0, 18), ("en", "of", 1, 4), ("en", "of wind", 2, 3), ("en", "sea", 1, 5), ("en", "sea of", 2, 3),
        ("en", "sea of wind", 3, 3), ("en", "the", 1, 5), ("en", "the sea", 2, 4), ("en", "the sea of", 3, 3),
        ("en", "the sea of wind", 4, 3), ("en", "wind", 1, 3), ("fr", "", 0, 1)]
