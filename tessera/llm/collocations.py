"""Phrases whose words keep company more often than their parts would suggest.

Every word starts one window: itself and the words after it, up to the longest
phrase, padded where its piece of text ends.  Only these windows are counted.
The count of a shorter phrase is the sum over the windows that begin with it.

A phrase that occurs often enough consists of shorter ones that do.  So counts
by hash go first: of words, of pairs of frequent words, of runs of three made of
frequent pairs.  A window ends where the run from its first word gets too rare.
Windows and their beginnings travel with numbers in place of common words, which
takes less room; only frequent phrases are spelled out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import LOWER, Texts, byte_classes, map_texts, mix, salted

LONGEST = 4
BREAKS = b".,;:!?\n\x0b\x0c\r"
PHRASE_WORDS = byte_classes(gap=b" \t" + BREAKS)
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
#: Size of a set of frequent hashes, in bits of an address: 8 MB, whatever it
#: holds.  Chance hits let rare items pass, which later counts weed out.
SET_BITS = 26
#: So many words at most have a number, which fits 16 bits: 0 stands for no word
#: and 1 for a word that is spelled out.
NUMBERED = (1 << 16) - 2


class Phrases:
    """The words of a block of texts: where each starts, its hash alone and with
    its language, and whether the next word follows in the same piece."""

    def __init__(self, rows: pa.RecordBatch, texts: Texts):
        self.texts = texts
        self.langs = rows.column("lang").dictionary_encode()
        salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                 for x in self.langs.dictionary.to_pylist()]
        lang = self.langs.indices.to_numpy()
        self.starts, self.rows, self.plain = texts.tokens(PHRASE_WORDS, LOWER)
        self.words = mix(self.plain ^ np.array(salts, np.uint64)[lang[self.rows]]) if len(self.rows) else self.plain
        breaks = np.cumsum(IS_BREAK[texts.data], dtype=np.int32)[self.starts]
        self.goes_on = np.zeros(len(self.rows), bool)
        self.goes_on[:-1] = (self.rows[1:] == self.rows[:-1]) & (breaks[1:] == breaks[:-1])

    def lead(self, values: np.ndarray, by: int) -> np.ndarray:
        """The values of the words ``by`` places further on, 0 at the end."""
        return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])

    def runs(self, known: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of 1, 2, ... words from every word: their hashes, and
        whether they can be frequent, given the sets of frequent runs of the
        first lengths."""
        hashes, may = self.words, np.ones(len(self.words), bool)
        for k in range(LONGEST):
            if k:
                hashes = mix(hashes * np.uint64(3) + self.lead(self.words, k))
                may = may & self.lead(may, 1) & self.goes_on
            if k < len(known):
                may = may & contains(known[k], hashes)
            yield hashes, may

    def strings(self, at: np.ndarray, there: np.ndarray) -> pa.Array:
        """The words at the places ``at``, in lower case, empty where not ``there``."""
        if not len(at):
            return pa.array([], pa.string())
        gaps = np.append(np.flatnonzero(PHRASE_WORDS[self.texts.data] == 0), len(self.texts.data))
        start = self.starts[np.where(there, at, 0)]
        end = np.minimum(gaps[np.searchsorted(gaps, start)], self.texts.first[self.texts.rows(start) + 1])
        size = np.where(there, end - start, 0)
        first = np.concatenate([[0], np.cumsum(size)])
        data = LOWER[self.texts.data[np.arange(first[-1]) + np.repeat(start - first[:-1], size)]]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(first.astype(np.int32)), pa.py_buffer(data))


def contains(members: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - SET_BITS)
    return (members[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_runs(docs: DataFrame, least: int, known: list[np.ndarray]) -> np.ndarray:
    """The set of runs one word longer than the ``known`` ones that occur at
    least ``least`` times.  Half of each hash is enough to count by: runs that
    share it are counted together, which only lets more of them pass."""

    def count(rows, texts):
        *_, (hashes, may) = islice(Phrases(rows, texts).runs(known), len(known) + 1)
        keys, n = np.unique((hashes[may] >> np.uint64(32)).astype(np.uint32), return_counts=True)
        return {"key": keys.astype(np.int64), "n": n}

    at = F.shiftright("key", 32 - SET_BITS)
    slots = (map_texts(docs, "text", "key long, n long", count).groupBy("key").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= least).groupBy(F.shiftright(at, 6).alias("slot"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftright(key, {32 - SET_BITS}) & 63 as int))")).alias("bits"))
             .toPandas())
    members = np.zeros(1 << (SET_BITS - 6), np.uint64)
    members[slots.slot] = slots.bits.to_numpy(np.int64).view(np.uint64)
    return members


def common_words(docs: DataFrame) -> list[str]:
    """Up to ``NUMBERED`` words, the most frequent first.  Those that a block of
    texts holds less than four times do not count there."""

    def count(rows, texts):
        p = Phrases(rows, texts)
        _, at, n = np.unique(p.plain, return_index=True, return_counts=True)
        at, n = at[n > 3], n[n > 3]
        return {"word": p.strings(at, np.ones(len(at), bool)), "n": n}

    words = (map_texts(docs, "text", "word string, n long", count).groupBy("word").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "word").limit(NUMBERED))
    return [r.word for r in words.collect()]


def numbered_windows(docs: DataFrame, least: int, common: list[str]) -> DataFrame:
    """``(lang, numbers, w0.., n)``: how often each longest window occurs.
    ``numbers`` holds 16 bits for each of its words, and only words that are not
    ``common`` are spelled out.  Rare words share one empty window per language."""
    known: list[np.ndarray] = []
    while len(known) < LONGEST - 1:
        known.append(frequent_runs(docs, least, known))
    hashes = Texts(pa.array(common, pa.string())).tokens(PHRASE_WORDS, LOWER)[2]
    order = np.argsort(hashes)
    hashes = hashes[order]

    def number(words):
        if not len(hashes):
            return np.ones(len(words), np.uint64)
        at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
        return np.where(hashes[at] == words, order[at] + 2, 1).astype(np.uint64)

    def count(rows, texts):
        p = Phrases(rows, texts)
        there = [may for _, may in p.runs(known)]
        lang = p.langs.indices.to_numpy()[p.rows] if len(p.rows) else np.empty(0, np.int32)
        key = salted(len(p.langs.dictionary) + 1, 7)[lang]
        for k in range(LONGEST):
            key = mix(key * np.uint64(5) + np.where(there[k], p.lead(p.words, k), np.uint64(0)))
        _, at, n = np.unique(key, return_index=True, return_counts=True)
        numbers, columns, own = np.zeros(len(at), np.uint64), {}, number(p.plain)
        for k in range(LONGEST):
            code = np.where(there[k][at], p.lead(own, k)[at], np.uint64(0))
            numbers |= code << np.uint64(16 * k)
            columns[f"w{k}"] = p.strings(at + k, code == 1)
        return columns | {"lang": p.langs.dictionary.take(pa.array(lang[at])), "numbers": numbers.view(np.int64), "n": n}

    names = [f"w{k}" for k in range(LONGEST)]
    return (map_texts(docs, "text", f"lang string, numbers long, {', '.join(f'{w} string' for w in names)}, n long", count)
            .groupBy("lang", "numbers", *names).agg(F.sum("n").alias("n")))


def beginnings(counts: DataFrame, least: int) -> DataFrame:
    """The windows of ``counts``, summed by each run of words that they begin
    with.  The run of no words counts them all; others stay if they occur at
    least ``least`` times.  A longest run is counted in full already, so a rare
    one goes at once."""
    names = [f"w{k}" for k in range(LONGEST)]
    size = sum((F.shiftrightunsigned("numbers", 16 * k).bitwiseAND(0xFFFF) > 0).cast("int") for k in range(LONGEST))
    masks = F.array(*[F.lit((1 << 16 * k) - 1).cast("long") for k in range(LONGEST)], F.lit(-1).cast("long"))
    runs = (counts.withColumn("size", F.explode(F.sequence(F.lit(0), size)))
            .filter((F.col("size") < LONGEST) | (F.col("n") >= least))
            .select("lang", F.col("numbers").bitwiseAND(F.get(masks, F.col("size"))).alias("numbers"),
                    *[F.when(F.col("size") > k, F.col(w)).otherwise("").alias(w) for k, w in enumerate(names)], "n"))
    return (runs.groupBy("lang", "numbers", *names).agg(F.sum("n").alias("n"))
            .filter((F.col("numbers") == 0) | (F.col("n") >= least)))


def windows(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, w0.., n)``: how many windows begin with each run of words that
    occurs at least ``least`` times, and how many there are.  Only these runs
    are spelled out; words that a run does not have are empty."""
    common = common_words(docs)
    spelled = pa.array(["", "", *common])

    def spell(batches):
        for rows in batches:
            numbers = rows.column("numbers").to_numpy().view(np.uint64)
            columns = {"lang": rows.column("lang")}
            for k in range(LONGEST):
                code = (numbers >> np.uint64(16 * k) & np.uint64(0xFFFF)).astype(np.int64)
                columns[f"w{k}"] = pc.if_else(pa.array(code > 1), spelled.take(pa.array(code)), rows.column(f"w{k}"))
            yield pa.RecordBatch.from_pydict(columns | {"n": rows.column("n")})

    return beginnings(numbered_windows(docs, least, common), least).mapInArrow(
        spell, f"lang string, {', '.join(f'w{k} string' for k in range(LONGEST))}, n long")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, size, f)`` of the phrases of up to ``LONGEST`` words
    with at least ``least`` occurrences, and per language one row of size 0
    that counts all words."""
    words = F.array_remove(F.array(*[f"w{k}" for k in range(LONGEST)]), "")
    return windows(docs, least).select("lang", F.array_join(words, " ").alias("phrase"),
                                       F.size(words).alias("size"), F.col("n").alias("f"))


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each
    language of ``docs(lang, text)``.

    Phrases have 2 to ``LONGEST`` words of one piece of text (pieces end at
    ``.,;:!?`` and line breaks) and occur ``a >= least`` times.  Cut in two, a
    phrase scores ``2000000 * a / (l + r)``, rounded down, where ``l`` and ``r``
    count its parts; its weakest cut counts.  A phrase goes if a longer one that
    contains it has at least ``covered`` percent of its occurrences.  ``n``
    counts all words of the language.

    A null language is ``und``; null and empty texts have no phrases.  Repeated
    rows count each; other columns are ignored; an empty table gives an empty
    result.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = phrase_counts(docs, least).checkpoint()
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    phrases = counts.filter("size > 1")
    known = lambda name, count: counts.filter("size > 0").select(
        "lang", F.col("phrase").alias(name), F.col("f").alias(count))
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as long)")
    scored = (phrases.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size")
              .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                      part(F.col("k") + 1, F.col("size")).alias("right"))
              .join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("size") - m + 1), lambda i: part(i, m))))
    longer = (phrases.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("inside")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("inside").cast("decimal(20, 0)") < covered * F.col("a").cast("decimal(20, 0)"), F.lit(True)))
            .withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
            .join(counts.filter("size = 0").select("lang", F.col("f").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
