"""Toxicity severity by ordinal regression over character n-grams.

A cumulative-link model shares one weight per n-gram across all severity
grades and separates the grades by ordered thresholds:
``P(grade > j) = sigmoid(weight sum - threshold j)``.  The expected severity
is the sum of these probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import LOWER, SPACE, Texts, blocks, map_texts
from tessera.session import ship_package

GRAM = 5
_FOLD = LOWER.copy()
_FOLD[list(SPACE)] = 32
_SIFT_BITS = 20


def grams(texts: Texts) -> np.ndarray:
    """Every run of five bytes as one number, letters lower-cased and white
    space made equal.  Runs may cross into the next text."""
    data = _FOLD[texts.data].astype(np.int64)
    out = np.zeros(max(0, len(data) - GRAM + 1), np.int64)
    for k in range(GRAM):
        out = (out << 8) | data[k: k + len(out)]
    return out


def _sift(values: np.ndarray) -> np.ndarray:
    return (values * 0x5851F42D4C957F2D) >> (63 - _SIFT_BITS) & ((1 << _SIFT_BITS) - 1)


class Vocabulary:
    """The n-grams that carry weights, sorted."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.maybe = np.zeros(1 << _SIFT_BITS, bool)
        self.maybe[_sift(self.values)] = True

    def found(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """``(row, index)`` of the distinct known n-grams of each text."""
        every = grams(texts)
        at = np.flatnonzero(self.maybe[_sift(every)])
        index = np.searchsorted(self.values, every[at])
        index[index == len(self.values)] = 0
        row = texts.rows(at)
        ok = (self.values[index] == every[at]) & (at + GRAM <= texts.first[row + 1])
        pairs = np.unique(row[ok] * len(self.values) + index[ok])
        return pairs // len(self.values), pairs % len(self.values)


@dataclass
class SeverityModel:
    vocabulary: Vocabulary | None
    weights: np.ndarray
    thresholds: np.ndarray

    def beyond(self, texts: Texts) -> np.ndarray:
        """``P(grade > j)`` for each text (rows) and each j (columns)."""
        total = np.zeros(texts.n)
        if self.vocabulary is not None:
            row, index = self.vocabulary.found(texts)
            total = np.bincount(row, self.weights[index], minlength=texts.n)
        return _sigmoid(total[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_grams(labelled: DataFrame, n: int) -> np.ndarray:
    """The ``n`` n-grams of ``labelled(text, toxic)`` tied most to the toxic
    label, by their share of toxic texts times the log of its ratio to the
    share of the others."""
    ship_package(labelled.sparkSession)

    def count(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                texts, toxic = Texts(part.column("text")), part.column("toxic").to_numpy()
                every = grams(texts)
                row = texts.rows(np.arange(len(every)))
                order = np.lexsort((row, every))
                every, row = every[order], row[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (every[1:] != every[:-1])
                value, first = np.unique(every[new], return_index=True)
                bad = np.add.reduceat(toxic[row[new]].astype(np.int64), first) if len(first) else first
                both = np.diff(np.append(first, new.sum()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value), pa.array(bad), pa.array(both - bad)],
                    names=["gram", "toxic", "clean"])

    size = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (F.col(c) / F.lit(float(max(k or 0, 1))) for c, k in zip(("toxic", "clean"), size))
    best = (labelled.mapInArrow(count, "gram long, toxic long, clean long").groupBy("gram")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter("toxic >= 3")
            .withColumn("tie", toxic * F.log(toxic / (clean + F.lit(0.5 / max(size[1] or 0, 1)))))
            .filter("tie > 0").orderBy(F.desc("tie"), "gram").limit(n))
    return np.array([r.gram for r in best.select("gram").collect()], np.int64)


def fit_severity(labelled: DataFrame, n_grams: int = 1000, grades: int = 3,
                 steps: int = 400) -> SeverityModel:
    """Fit the model on ``labelled(text, toxic)``, a bounded sample: the
    driver gets the known n-grams of each of its rows.

    A yes-or-no label is turned into grades first: 0 for clean texts, and 1
    to ``grades`` for toxic ones, in equal parts by how many different
    telling n-grams they hold.  With no toxic or no clean example the model
    gives every text severity 0.
    """
    labelled = labelled.select(F.coalesce("text", F.lit("")).alias("text"),
                               F.col("toxic").cast("int").alias("toxic")).filter("toxic is not null")
    labelled = labelled.checkpoint()
    values = telling_grams(labelled, n_grams)
    if not len(values) or labelled.filter("toxic = 0").isEmpty():
        return SeverityModel(None, np.zeros(0), np.full(grades, 40.0))
    vocabulary = Vocabulary(values)

    def found(rows, texts):
        row, index = vocabulary.found(texts)
        ends = np.searchsorted(row, np.arange(texts.n + 1)).astype(np.int32)
        return {"toxic": rows.column("toxic"),
                "known": pa.ListArray.from_arrays(pa.array(ends), pa.array(index.astype(np.int32)))}

    rows = map_texts(labelled, "text", "toxic int, known array<int>", found).toPandas()
    count = rows.known.str.len().to_numpy()
    toxic = rows.toxic.to_numpy() == 1
    grade = np.zeros(len(rows), int)
    rank = np.argsort(np.argsort(count[toxic], kind="stable"), kind="stable")
    grade[toxic] = 1 + rank * grades // max(toxic.sum(), 1)
    at = np.repeat(np.arange(len(rows)), count)
    index = np.concatenate([*rows.known, np.empty(0, int)]).astype(int)
    return SeverityModel(vocabulary, *_cumulative_link(at, index, grade, len(values), grades, steps))


def _cumulative_link(at, index, grade, n_weights, grades, steps, ridge=1e-4):
    """Weights and ordered thresholds by gradient steps of adaptive size."""
    above = (grade[:, None] > np.arange(grades)).astype(float)
    share = above.mean(axis=0).clip(1e-3, 1 - 1e-3)
    start = np.log((1 - share) / share)
    # Thresholds are a first value and positive gaps, so they stay in order.
    x = np.concatenate([np.zeros(n_weights), start[:1], np.log(np.diff(start).clip(0.1))])
    m, v = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        gaps = np.exp(x[n_weights + 1:])
        theta = x[n_weights] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(at, x[:n_weights][index], minlength=len(grade))
        error = (_sigmoid(score[:, None] - theta) - above) / len(grade)
        slope = np.bincount(index, error.sum(axis=1)[at], minlength=n_weights)
        down = -error.sum(axis=0)
        later = np.cumsum(down[::-1])[::-1][1:]
        g = np.concatenate([slope + ridge * x[:n_weights], [down.sum()], later * gaps])
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x -= 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    theta = x[n_weights] + np.concatenate([[0], np.cumsum(np.exp(x[n_weights + 1:]))])
    return x[:n_weights], theta


def toxicity(docs: DataFrame, model: SeverityModel, least: float = 0.5) -> DataFrame:
    """``(doc_id, severity, toxic)`` per row of ``docs(doc_id, text)``:
    expected severity from 0 to the number of grades, and whether any grade
    above 0 has a probability of at least ``least``.

    Null and empty texts hold no n-gram and are judged by the thresholds
    alone, as clean.  Long texts are read whole; other columns are ignored.
    """

    def work(rows, texts):
        beyond = model.beyond(texts)
        return {"doc_id": rows.column("doc_id"), "severity": beyond.sum(axis=1),
                "toxic": beyond[:, 0] >= least}

    return map_texts(docs.select("doc_id", "text"), "text",
                     "doc_id long, severity double, toxic boolean", work)
