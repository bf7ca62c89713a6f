"""Full-text search over plot summaries and n-gram ranking.

Search works on each row's own token array with JVM array functions, so
term and proximity matching needs no shuffle; only exclusion by id (the far
match) and the postings export move data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import ascii_lower, min_gap, tokens
from tessera.session import work_root


def _mentions(text, terms, every: bool):
    """Cheap prefilter: the ASCII-lower-cased text contains the terms as
    substrings.  Every document holding a term as a token passes, so
    filtering on it first changes no result; it only spares the
    tokeniser the documents that cannot match."""
    low = ascii_lower(text)
    conds = [low.contains(t) for t in terms]
    out = conds[0]
    for c in conds[1:]:
        out = (out & c) if every else (out | c)
    return out


def term_positions(docs: DataFrame, id_col: str = "id",
                   text_col: str = "overview") -> DataFrame:
    """Postings ``(id, term, pos)``: one row per token of every document.
    NULL or empty texts give no rows; repeated documents repeat postings."""
    return docs.select(
        F.col(id_col).alias("id"),
        F.posexplode(tokens(F.col(text_col))).alias("pos", "term"),
    ).select("id", "term", F.col("pos").cast("int").alias("pos"))


def count_matching_any(docs: DataFrame, terms=("death", "life"),
                       text_col: str = "overview") -> DataFrame:
    """Number of documents containing any of ``terms`` as a whole token;
    each document counts once."""
    wanted = F.array(*[F.lit(t) for t in terms])
    return docs.filter(_mentions(F.col(text_col), terms, every=False)).filter(
        F.arrays_overlap(tokens(F.col(text_col)), wanted)
    ).agg(F.count(F.lit(1)).alias("documents"))


def with_min_gap(docs: DataFrame, a: str, b: str, text_col: str = "overview"):
    """Documents that may hold both terms, with ``_gap``: the smallest
    token distance between them (NULL when either is missing).  The tokens
    are bound once and used by all parts of the measure."""
    once = F.transform(F.array(tokens(F.col(text_col))), lambda t: min_gap(t, a, b))
    return docs.filter(_mentions(F.col(text_col), [a, b], every=True)).withColumn(
        "_gap", F.get(once, 0))


def match_near(docs: DataFrame, a: str = "life", b: str = "about",
               gap: int = 5, id_col: str = "id",
               text_col: str = "overview") -> DataFrame:
    """Ids of documents where ``a`` and ``b`` occur with at most ``gap``
    tokens between them, in either order (``1 <= |pa - pb| <= gap + 1``).
    One row per matching document row."""
    return docs.filter(_mentions(F.col(text_col), [a, b], every=True)).filter(
        F.exists(F.array(tokens(F.col(text_col))),
                 lambda t: F.coalesce(min_gap(t, a, b) <= gap + 1, F.lit(False)))
    ).select(F.col(id_col).alias("id"))


def match_far(docs: DataFrame, a: str = "life", b: str = "about",
              gap: int = 5, max_gap: int = 999999, id_col: str = "id",
              text_col: str = "overview") -> DataFrame:
    """Ids of documents holding both terms within ``max_gap`` tokens of each
    other but never within ``gap``.

    Exclusion is by id value with ``NOT IN`` semantics: any near row
    excludes every row with its id, and a NULL near id empties the result.
    One aggregation by id (partial on each partition) finds whether an id
    has a near row and how many far rows it has; far ids are then repeated
    that many times.  No join is needed, the texts are tokenised once, and
    the NULL test is an ``EXISTS`` whose ``id IS NULL`` filter reaches the
    scan.  (A null-aware ``NOT IN`` would force a broadcast of every near
    id.)
    """
    scored = with_min_gap(docs, a, b, text_col).select(
        F.col(id_col).alias("id"), "_gap")
    near = F.coalesce(F.col("_gap").between(1, gap + 1), F.lit(False))
    null_near = scored.filter(F.col("id").isNull() & near).exists()
    per_id = scored.groupBy("id").agg(
        F.max(near.cast("int")).alias("_near"),
        F.count(F.when(F.col("_gap").between(1, max_gap + 1), 1)).alias("_far"))
    kept = per_id.filter((F.col("_near") == 0) & (F.col("_far") > 0)
                         & F.col("id").isNotNull() & ~null_near)
    return kept.select(F.explode(F.array_repeat(F.col("id"), F.col("_far").cast("int")))
                       .alias("id"))


def top_bigrams(ngrams: DataFrame, min_count: int = 50, k: int = 10) -> DataFrame:
    """``(bigram, avg_appear)``: sum of counts over sum of books for the
    yearly rows with ``count >= min_count``, highest first, then bigram.

    The threshold applies to each yearly row before grouping, and the
    measure is a ratio of 64-bit sums (NULL when no book is counted).
    """
    per = ngrams.filter(F.col("count") >= min_count).groupBy("bigram").agg(
        F.sum(F.col("count").cast("long")).alias("appearances"),
        F.sum(F.col("books").cast("long")).alias("books"),
    )
    return per.select(
        "bigram",
        F.try_divide(F.col("appearances").cast("double"),
                     F.col("books").cast("double")).alias("avg_appear"),
    ).orderBy(F.col("avg_appear").desc_nulls_last(), F.col("bigram").asc()
              ).limit(k)


def distinct_years(ngrams: DataFrame, min_count: int = 50) -> DataFrame:
    """Per bigram, the sorted distinct years of its rows with
    ``count >= min_count`` and the number of such rows (repeats included).
    A bigram has at most one entry per calendar year, so the set is small."""
    return ngrams.filter(F.col("count") >= min_count).groupBy("bigram").agg(
        F.sort_array(F.collect_set("year")).alias("years"),
        F.count(F.lit(1)).alias("year_rows"),
    )


def yearly_bigrams(docs: DataFrame) -> DataFrame:
    """``(bigram, year, count, books)``: how often two tokens follow each
    other in the documents of a year, and how many of these hold them.

    Rows with equal ``id`` are copies and count once; rows without a year or
    text are left out.  Counts per document need no further shuffle after
    the copies are merged by id.
    """
    pairs = F.transform("t", lambda x, i: F.concat(x, F.lit(" "), F.get("t", i + 1)))
    return (docs.filter("year is not null and overview is not null")
            .select("id", "year", "overview").dropDuplicates(["id"])
            .select("id", "year", tokens(F.col("overview")).alias("t"))
            .select("id", "year", F.explode(pairs).alias("bigram")).filter("bigram is not null")
            .groupBy("id", "year", "bigram").agg(F.count("*").alias("n"))
            .groupBy("bigram", F.col("year").cast("string").alias("year"))
            .agg(F.sum("n").alias("count"), F.count("*").alias("books")))


def rank_matches(docs: DataFrame, terms=("death", "life"), k1: float = 1.2,
                 b: float = 0.75) -> DataFrame:
    """``(id, name, score)`` of the documents with any of ``terms``, best
    first, then by id.

    The score is Okapi BM25: a term counts more the rarer it is, with less
    gain for each repetition and in longer documents.  Rows with equal ``id``
    are copies and count once.  Texts are reduced to their counts before
    anything is shuffled.
    """
    work_root(docs.sparkSession)
    hits = [F.size(F.filter("t", lambda x: x == F.lit(term))).alias(f"f{i}")
            for i, term in enumerate(terms)]
    counts = (docs.select("id", "name", tokens(F.col("overview")).alias("t"))
              .select("id", "name", F.size("t").alias("n"), *hits).filter("n > 0")
              .dropDuplicates(["id"]).checkpoint())
    names = [f"f{i}" for i in range(len(terms))]
    total, mean, *holding = counts.agg(
        F.count("*"), F.avg("n"), *[F.count_if(F.col(f) > 0) for f in names]).first()
    length = F.lit(1 - b) + b * F.col("n") / F.lit(mean or 1.0)
    parts = [F.lit(math.log(1 + (total - d + 0.5) / (d + 0.5))) * F.col(f) * (k1 + 1)
             / (F.col(f) + k1 * length) for f, d in zip(names, holding)]
    return (counts.withColumn("score", sum(parts[1:], parts[0])).filter("score > 0")
            .select("id", "name", "score").orderBy(F.desc("score"), "id"))


def year_shares(ngrams: DataFrame, smoothing: int = 3) -> DataFrame:
    """``(bigram, year, occurrences, share, smoothed)``: each bigram's share of
    a year's text, and its mean over ``smoothing`` years to each side.

    Years without the bigram count as 0 in the mean, years without any row are
    left out.
    """
    number = F.col("year").cast("int")
    uses = ngrams.groupBy("bigram", "year").agg(F.sum("count").alias("occurrences"))
    totals = ngrams.groupBy("year").agg(F.sum("count").alias("total"))
    around = (totals.select(F.explode(F.sequence(number - smoothing, number + smoothing)).alias("number"))
              .groupBy("number").agg(F.count(F.lit(1)).alias("years")))
    years = totals.withColumn("number", number).join(around, "number")
    nearby = Window.partitionBy("bigram").orderBy("number").rangeBetween(-smoothing, smoothing)
    return (uses.join(years, "year").withColumn("share", F.col("occurrences") / F.col("total"))
            .select("bigram", "year", "occurrences", "share",
                    (F.sum("share").over(nearby) / F.col("years")).alias("smoothed")))
