"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct word shingles.  One hash of every
shingle fills all bins of its signature (the smallest value that falls into
each bin); an empty bin takes the value of a filled one chosen by a fixed
random order of its own, which keeps bins independent ("optimal
densification").  Bands of bins name buckets, and longer keys cut a bucket into
parts of documents that are ever more alike.  In each bucket and part, documents
are compared with a few hubs, which settles most copies.  Documents that still
share a bucket with another component are then compared with all others in it, by
bitmaps of their sets.  A candidate becomes a link after comparing the full
shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.components import connected_components
from tessera.llm.texts import (LOWER, WORDS, Texts, broadcast_if_few, map_texts, mix, salted,
                               shingles)
from tessera.session import fresh_dir

BANDS = 51
BAND_BINS = 5
BINS = 256
EMPTY = np.uint64(2**64 - 1)
#: Further bins in the keys of a bucket's parts.  Two documents at a similarity
#: of 0.75 share a part with three more bins in over 99 % of cases.
LONGER = (3, 6, 9)
#: So many hubs, those in most of its parts, is a document compared with.
HUBS = 6
#: 64-bit words of a set's bitmap.
BIT_WORDS = 32
#: About so many documents of a bucket are compared with as many others at a time.
BLOCK = 1000
DONORS = np.argsort(salted(BINS * BINS, 3).reshape(BINS, BINS), axis=1)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of the distinct shingles of each text, sorted."""
    _, rows, words = texts.tokens(WORDS, LOWER)
    _, rows, hashes = shingles(rows, words, size, texts.n, short=True)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def signatures(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Signature matrix (``n`` x bins) of sorted shingle sets.  Rows without
    shingles stay empty."""
    bins = (hashes >> np.uint64(56)).astype(np.int64)
    least = np.ones(len(rows), bool)
    least[1:] = (rows[1:] != rows[:-1]) | (bins[1:] != bins[:-1])
    out = np.full((n, BINS), EMPTY)
    out[rows[least], bins[least]] = hashes[least]
    filled = out != EMPTY
    r, b = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for k in range(BINS):
        if not len(r):
            break
        donor = DONORS[b, k]
        ok = filled[r, donor]
        out[r[ok], b[ok]] = out[r[ok], donor[ok]]
        r, b = r[~ok], b[~ok]
    return out


def bitmaps(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Bitmaps (``n`` x words) of sorted shingle sets, one bit set per shingle."""
    out = np.zeros(n * BIT_WORDS, np.uint64)
    if len(rows):
        word = rows * BIT_WORDS + (hashes >> np.uint64(59)).astype(np.int64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        bit = np.uint64(1) << (hashes >> np.uint64(53) & np.uint64(63))
        out[word[first]] = np.bitwise_or.reduceat(bit, first)
    return out.reshape(n, BIT_WORDS)


def bucket_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket per band for each signature."""
    used = signature[:, : BANDS * BAND_BINS].reshape(-1, BANDS, BAND_BINS)
    key = np.broadcast_to(salted(BANDS, 5), used.shape[:2]).copy()
    for k in range(BAND_BINS):
        key = mix(key ^ used[:, :, k])
    return key


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def sketch(docs: DataFrame, size: int = 5) -> DataFrame:
    """``(id, n_shingles, set_key, buckets, bins, bits)`` of ``docs(id, text)``.
    Equal sets have equal keys; ``bins`` keeps one byte of every bin."""

    def work(rows, texts):
        row, hashes = shingle_sets(texts, size)
        count = np.bincount(row, minlength=texts.n)
        signature = signatures(row, hashes, texts.n)
        full = np.flatnonzero(count)
        first = np.searchsorted(row, full)
        key = np.zeros((texts.n, 2), np.uint64)
        for k, values in enumerate((hashes, mix(hashes + np.uint64(1)))):
            if len(full):
                key[full, k] = np.add.reduceat(values, first)
        return {
            "id": rows.column("id"),
            "n_shingles": count.astype(np.int64),
            "set_key": pa.array([x.tobytes() for x in key], pa.binary()),
            "buckets": _lists(bucket_keys(signature[full]).ravel().view(np.int64),
                              np.where(count, BANDS, 0)),
            "bins": pa.array([x.tobytes() for x in signature.astype(np.uint8)], pa.binary()),
            "bits": pa.array([x.tobytes() for x in bitmaps(row, hashes, texts.n)], pa.binary()),
        }

    return map_texts(docs, "text", "id long, n_shingles long, set_key binary, "
                                   "buckets array<long>, bins binary, bits binary", work)


def _alike(least: float):
    """Whether two documents may reach the similarity ``least``, judged by the
    share of equal bins.  The margin is five standard deviations for the
    smaller set (copied bins count for the bins they repeat), so a true pair
    is lost less than once in a million."""

    @F.pandas_udf("boolean")
    def alike(a, b, n):
        if not len(a):
            return n.astype(bool)
        x = np.frombuffer(b"".join(a), np.uint8).reshape(len(a), BINS)
        y = np.frombuffer(b"".join(b), np.uint8).reshape(len(b), BINS)
        copied = np.exp(-n.to_numpy() / BINS)
        error = np.sqrt(least * (1 - least) * (1 + copied * (1 - copied)) / (BINS * (1 - copied)))
        return type(n)((x == y).mean(axis=1) >= least - 5 * error)

    return alike


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """``(id, company, buckets, bins)`` of the documents that share a bucket:
    those buckets, and how many documents they hold in all."""
    members = sketches.select("id", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    return (members.join(sizes, "bucket").groupBy("id")
            .agg(F.sum("n").alias("company"), F.collect_list("bucket").alias("buckets"))
            .join(sketches.select("id", "bins"), "id").checkpoint())


def parts(crowd: DataFrame, groups: DataFrame, longer: tuple[int, ...]) -> DataFrame:
    """``(part, kind, company, who)`` per document and part of each of its buckets,
    one part for each of ``longer`` (the whole bucket for 0); ``who`` is the document's id and component.  The bucket decides
    which further bins make its longer keys."""
    start = lambda b: F.pmod(b, F.lit(BINS - max(LONGER))) + 1
    key = lambda b: F.array(*[F.struct(F.xxhash64(b, F.substring("bins", start(b), F.lit(k))).alias("part"),
                                       F.lit(i).alias("kind")) for i, k in enumerate(longer)])
    return (crowd.join(groups, "id")
            .select(F.inline(F.flatten(F.transform("buckets", key))), "company",
                    F.struct("id", "component").alias("who")))


def first_stars(rows: DataFrame) -> DataFrame:
    """``(id, hub)``: every document with one hub.  The hub of a part is the
    document that shares its buckets with most others, likely the source of
    many copies, and a document takes the greatest of its parts' hubs."""
    hubs = rows.groupBy("part").agg(F.max(F.struct("company", "who.id")).alias("hub"))
    return (rows.join(hubs, "part").filter("who.id != hub.id")
            .groupBy("who.id").agg(F.max("hub").alias("hub")).select("id", F.col("hub.id").alias("hub")))


def stars(rows: DataFrame) -> DataFrame:
    """``(id, hub)`` of documents of different components: every document with
    up to ``HUBS`` hubs of its parts.  Close copies share many parts, so the hubs
    that a document meets most often are the likeliest links.

    A part has one hub.  With the shortest keys it leads a component picked by
    hash, so that a large component does not fill every place; with longer ones
    it is the document that shares its buckets with most others, or any.
    """
    chance = lambda *c: F.xxhash64("part", *c)
    chosen = (rows.groupBy("part", "kind")
              .agg(F.min("who.component").alias("least"), F.max("who.component").alias("most"),
                   F.max(F.struct("company", "who"))["who"].alias("h0"),
                   F.min(F.struct(chance("who.component"), chance("who.id"), "who"))["who"].alias("h1"),
                   F.min(F.struct(chance("who.id"), "who"))["who"].alias("h2"))
              .filter("least != most")
              .select("part", F.when(F.col("kind") == 0, F.col("h1")).when(F.col("kind") == 1, F.col("h0"))
                      .otherwise(F.col("h2")).alias("hub")))
    met = (rows.join(chosen, "part").filter("who.component != hub.component")
           .groupBy("who.id", F.col("hub.id").alias("hub")).count())
    most = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("count"), "hub"))
    return met.withColumn("place", most).filter(F.col("place") <= HUBS).select("id", "hub")


def regrouped(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups(id, component)`` after ``links(a, b)`` join components."""
    ends = [groups.select(F.col("id").alias(x), F.col("component").alias(f"c{x}")) for x in "ab"]
    joined = connected_components(links.join(ends[0], "a").join(ends[1], "b").select(
        F.col("ca").alias("a"), F.col("cb").alias("b")).distinct().checkpoint())
    top = joined.select(F.col("node").alias("component"), F.col("component").alias("top"))
    return (groups.join(top, "component", "left")
            .select("id", F.coalesce("top", "component").alias("component")).checkpoint())


def likely(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The distinct pairs of ``pairs(id, hub)`` as ``(a, b)``, without those
    whose bins rule out the similarity ``least``."""
    pairs = pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    bins = [sketches.select(F.col("id").alias(x), F.col("bins").alias(f"bins_{x}"),
                            F.col("n_shingles").alias(f"n_{x}")) for x in "ab"]
    return (pairs.join(bins[0], "a").join(bins[1], "b")
            .filter(_alike(least)("bins_a", "bins_b", F.least("n_a", "n_b")))
            .select("a", "b").checkpoint())


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` of their
    union."""
    involved = broadcast_if_few(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    docs = docs.join(involved, "id", "left_semi").dropDuplicates(["id"])
    texts = [docs.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]

    def work(rows, texts_a):
        texts_b = Texts(rows.column("text_b"))
        a, b = shingle_sets(texts_a, size), shingle_sets(texts_b, size)
        row, value = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
        order = np.lexsort((value, row))
        row, value = row[order], value[order]
        twice = (row[1:] == row[:-1]) & (value[1:] == value[:-1])
        both = np.bincount(row[1:][twice], minlength=texts_a.n)
        union = np.bincount(row, minlength=texts_a.n) - both
        return rows.select(["a", "b"]).filter(pa.array(100 * both >= percent * union))

    return map_texts(pairs.join(texts[0], "a").join(texts[1], "b"), "text_a",
                     "a long, b long", work).checkpoint()


def overlapping(crowd: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``(id, hub)``: all pairs of different components that share a bucket and
    may share ``percent`` of their union.

    A bucket's documents are dealt to blocks, and any two blocks meet in one
    task, which compares bitmaps in memory: each bit that differs stands for a
    shingle that only one of the two has, so no link is lost.  The time grows
    with the square of a bucket that stays unsettled, what is held or written does not.
    """
    rows = parts(crowd, groups, (0,)).select("part", "who.*")
    mixed = (rows.groupBy("part").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                      F.ceil(F.count("*") / BLOCK).alias("blocks"))
             .filter("least != most").select("part", "blocks"))
    dealt = (rows.join(mixed, "part").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "id", "component")
             .join(sketches.select("id", "n_shingles", "bits"), "id"))

    def compare(key, own):
        ids, component, block, n = (own.column(c).to_numpy() for c in ("id", "component", "block", "n_shingles"))
        bits = np.frombuffer(b"".join(own.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
        within = key[1] == key[2]
        pairs = [np.empty((0, 2), np.int64)]
        for i in range(len(ids) - 1):
            differ = np.bitwise_count(bits[i + 1:] ^ bits[i]).sum(axis=1, dtype=np.int64)
            differ = np.maximum(differ, np.abs(n[i + 1:] - n[i]))
            near = (100 + percent) * differ <= (100 - percent) * (n[i + 1:] + n[i])
            near &= (component[i + 1:] != component[i]) & (within | (block[i + 1:] != block[i]))
            if near.any():
                pairs.append(np.stack([np.full(near.sum(), ids[i]), ids[i + 1:][near]], axis=1))
        found = np.concatenate(pairs)
        return pa.table({"id": found[:, 0], "hub": found[:, 1]})

    return dealt.groupBy("part", "low", "high").applyInArrow(compare, "id long, hub long")


def linked(sketches: DataFrame, docs: DataFrame, percent: int, size: int,
           exhaustive: bool = True) -> DataFrame:
    """``(id, component)`` of the documents of ``sketches`` that share a bucket.

    First every document is compared with one hub, which settles most copies.
    Then those in parts that still hold several components are compared with
    further hubs.  With ``exhaustive``, all documents that still share a bucket
    with another component are compared with all that they may be linked to.
    """
    crowd = shared_buckets(sketches)
    groups = crowd.select("id", F.col("id").alias("component"))

    def compare(pairs):
        return regrouped(groups, confirmed(likely(pairs, sketches, percent / 100), docs, percent, size))

    groups = compare(first_stars(parts(crowd, groups, (0,))))
    groups = compare(stars(parts(crowd, groups, LONGER)))
    if exhaustive:
        groups = compare(overlapping(crowd, groups, sketches, percent))
    return groups


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75, size: int = 5,
                    exhaustive: bool = True) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked when their sets of ``size``-word shingles (ASCII
    letters lower-cased; a shorter text is one shingle) share at least
    ``percent`` of their union, and ``component_id`` is the smallest id
    reachable over links.  ``kept`` marks one document per component.
    Documents are first compared with a few others that are likely links, then
    with all others of their buckets that may be one.  In a large family of texts
    just below ``percent`` that last step can grow with the square of the family;
    without ``exhaustive`` it is left out, and such a family can miss links.

    Null and blank texts have no shingles and link with nothing; so do rows
    with a null id.  Rows that repeat an id share its component.  Other
    columns of ``docs`` are ignored.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast(LongType()).alias("id"), F.col(text_col).alias("text"))
    path = fresh_dir(spark, "sketches")
    sketch(rows, size).write.parquet(path)
    sketches = spark.read.parquet(path)
    # Equal sets first: one document stands for all its exact copies.
    leaders = (sketches.filter("n_shingles > 0 and id is not null")
               .groupBy("set_key").agg(F.min("id").alias("leader")).checkpoint())
    path = fresh_dir(spark, "leaders")
    (sketches.join(leaders.select(F.col("leader").alias("id")), "id", "left_semi")
     .dropDuplicates(["id"]).write.parquet(path))
    groups = linked(spark.read.parquet(path), rows, percent, size, exhaustive)
    classes = (leaders.join(groups.withColumnRenamed("id", "leader"), "leader", "left")
               .select("set_key", F.coalesce("component", "leader").alias("component")).checkpoint())
    component = F.coalesce("component", "id")
    return (sketches.select("id", "n_shingles",
                            F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(classes, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
