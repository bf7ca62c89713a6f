"""Rule-based quality filter: plain counts of each text, and how much more
likely its word n-grams are in trusted text than in the whole corpus.

N-grams (single words and marks, and pairs of them) are hashed into a fixed
number of buckets.  Two multinomials are counted over them: one from the
trusted documents, one from all documents.  A text's log-likelihood ratio
between the two, divided by its number of n-grams, is compared with a fixed
limit, so the same text always gets the same verdict.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import (CHARACTER, LINES, LOWER, SPACE, WORDS, WORDS_AND_MARKS, Texts,
                               blocks, map_texts, shingles)
from tessera.session import ship_package

BUCKET_BITS = 16
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>")).astype(np.uint8)
IN_WORD = (~np.isin(np.arange(256), list(SPACE))).astype(np.uint8)


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its hash occurs again in its row, and whether
    it occurred before."""
    order = np.lexsort((hashes, rows))
    same = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    any_, later = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
    later[order[1:][same]] = True  # the sort is stable: the first of equals comes first
    any_[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_, later


def measures(texts: Texts, window: int = 5) -> dict[str, np.ndarray]:
    """Counts per text: words, characters in words, symbols, lines equal to
    an earlier line (blank lines aside), and words inside a ``window`` of
    words that the text holds more than once."""
    starts, rows, hashes = texts.tokens(WORDS)
    line_starts, line_rows, lines = texts.tokens(LINES)
    if len(line_starts):
        filled = np.add.reduceat(IN_WORD[texts.data], line_starts, dtype=np.int64) > 0
        line_rows, lines = line_rows[filled], lines[filled]
    at, window_rows, windows = shingles(rows, hashes, window, texts.n)
    again = at[_repeats(window_rows, windows)[0]]
    cover = np.zeros(len(rows) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + window, -1)
    covered = rows[np.cumsum(cover[:-1]) > 0]
    count = lambda r: np.bincount(r, minlength=texts.n).astype(np.int64)
    return {"n_words": count(rows), "word_chars": texts.total(CHARACTER * IN_WORD),
            "n_symbols": texts.total(SYMBOL),
            "n_dup_lines": count(line_rows[_repeats(line_rows, lines)[1]]),
            "n_repeat_words": count(covered)}


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """``(row, bucket)`` of every word or mark run and every pair of them."""
    _, rows, hashes = texts.tokens(WORDS_AND_MARKS, LOWER)
    _, pair_rows, pairs = shingles(rows, hashes, 2, texts.n)
    buckets = np.concatenate([hashes, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return np.concatenate([rows, pair_rows]), buckets.astype(np.int64)


def log_ratios(docs: DataFrame, trusted: DataFrame, prior: float = 2.0) -> np.ndarray:
    """Log of each bucket's share in trusted text over its share in all text.

    ``trusted(doc_id)`` is broadcast, so keep it to a bounded sample.  The
    counts of all rows are summed in each task, then by bucket; what reaches
    the driver has the size of the bucket table.  ``prior`` n-grams spread
    like the corpus are added to each trusted bucket.
    """
    ship_package(docs.sparkSession)
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted")).distinct()),
        "doc_id", "left").select("text", F.coalesce("trusted", F.lit(0)).alias("trusted"))

    def count(batches):
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for part in blocks(batch, "text"):
                row, bucket = ngram_buckets(Texts(part.column("text")))
                kind = part.column("trusted").to_numpy()
                total[0] += np.bincount(bucket, minlength=total.shape[1])
                total[1] += np.bincount(bucket[kind[row] == 1], minlength=total.shape[1])
        at = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0, at]), pa.array(total[1, at])],
                                         names=["bucket", "n", "trusted"])

    counts = (marked.mapInArrow(count, "bucket long, n long, trusted long").groupBy("bucket")
              .agg(F.sum("n").alias("n"), F.sum("trusted").alias("trusted")).toPandas())
    n = np.zeros((2, 1 << BUCKET_BITS))
    n[0, counts.bucket], n[1, counts.bucket] = counts.n, counts.trusted
    corpus = (n[0] + 1) / (n[0] + 1).sum()
    target = n[1] + prior * corpus * len(corpus)
    return np.log(target / target.sum() / corpus)


def verdicts(texts: Texts, weights: np.ndarray, least_ratio: float = -0.1
             ) -> dict[str, np.ndarray]:
    """The measures of each text, ``base_failed``, ``log_ratio`` and ``kept``."""
    out = measures(texts)
    row, bucket = ngram_buckets(texts)
    ratio = (np.bincount(row, weights[bucket], minlength=texts.n)
             / np.maximum(np.bincount(row, minlength=texts.n), 1))
    failed = (out["n_words"] < 10) | (100 * out["n_repeat_words"] > 20 * out["n_words"])
    return out | {"base_failed": failed, "log_ratio": ratio,
                  "kept": ~failed & (ratio >= least_ratio)}


def quality_rules(docs: DataFrame, trusted: DataFrame, least_ratio: float = -0.1) -> DataFrame:
    """``(doc_id, counts..., base_failed, log_ratio, kept)`` per row of
    ``docs(doc_id, text)``.

    A text fails the base rule with fewer than 10 words or with over 20% of
    its words in repeated five-word windows.  Of the others, those whose mean
    log-likelihood ratio per n-gram is at least ``least_ratio`` are kept.
    Null and blank texts have no words and fail.  With no trusted document
    every ratio is 0 and only the base rule counts.  Other columns are
    ignored, repeated rows judged alike.
    """
    weights = log_ratios(docs, trusted)

    def work(rows, texts):
        return verdicts(texts, weights, least_ratio) | {"doc_id": rows.column("doc_id")}

    return map_texts(
        docs.select("doc_id", "text"), "text",
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, log_ratio double, kept boolean", work)
