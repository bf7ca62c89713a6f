"""Packing of documents into token sequences of fixed length.

Only the histogram of piece lengths is needed to plan.  Patterns of up to
three lengths that fill a sequence exactly are enumerated, their repeat
counts are fitted to the histogram by non-negative least squares and rounded,
and what is left over is packed by best fit.  The plan depends on the
sequence length, not on the number of documents; the pieces take their places
in it by their number among the pieces of equal length.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tessera.llm.bpe import parse_ranks
from tessera.llm.texts import blocks, broadcast_if_few
from tessera.session import fresh_dir, ship_package

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Share of the pieces that patterns are fitted to; the rest fills the gaps that rounding leaves.
FITTED = 0.95


@cache
def _encoding(ranks: bytes):
    return tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=parse_ranks(ranks),
                             special_tokens={})


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = 2048, end: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids)`` of ``docs(doc_id, text)``.

    A document is its token ids by the byte-level BPE vocabulary ``ranks``
    (the content of a rank file; no string counts as special), then the id
    ``end``.  A document longer than ``capacity`` is cut into full pieces,
    the first taking the odd rest.  ``ids`` are little-endian unsigned 32-bit
    numbers.  A null or empty text is the end id alone.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    ship_package(docs.sparkSession)

    def run(batches):
        encoding = _encoding(ranks.value)
        for batch in batches:
            for part in blocks(batch, "text"):
                rows = []
                for doc, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text"))):
                    ids = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()), end)
                    data = ids.astype("<u4").tobytes()
                    a, b = 0, len(ids) % capacity or min(capacity, len(ids))
                    piece = 0
                    while a < len(ids):
                        rows.append((doc, piece, a, b - a, data[4 * a: 4 * b]))
                        a, b, piece = b, b + capacity, piece + 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                names = ("doc_id", "piece", "start", "length", "ids")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def fitted_patterns(counts: np.ndarray, steps: int = 100) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, repeats)`` of full sequences made of up to three pieces.

    ``counts[n]`` is the number of pieces of length n, the last entry being
    the capacity.  Repeats solve the least-squares fit to the counts, are
    rounded with the remainder carried to the next pattern, and never use
    more pieces than there are.
    """
    capacity = len(counts) - 1
    have = counts > 0
    lengths = np.flatnonzero(have[:capacity])
    pairs = [np.empty((0, 3), np.int64)]
    for a in lengths:
        b = lengths[(lengths <= a) & (a + lengths <= capacity)]
        c = capacity - a - b
        ok = (c <= b) & ((c == 0) | have[c])
        pairs.append(np.column_stack([np.full(ok.sum(), a), b[ok], c[ok]]))
    patterns = np.vstack(pairs)
    if not len(patterns):
        return []
    real = patterns > 0
    target = counts.astype(float)
    target[0] = 0
    uses = np.maximum(np.bincount(patterns[real], minlength=capacity + 1), 1)
    x = np.zeros(len(patterns))
    ahead, speed = x, 1.0
    for _ in range(steps):
        used = sum(np.bincount(patterns[:, k], ahead, capacity + 1) for k in range(3))
        gap = (target - used) / uses
        gap[0] = 0
        new = np.maximum(0, ahead + gap[patterns].sum(axis=1) / real.sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        x, ahead, speed = new, new + (speed - 1) / faster * (new - x), faster
    whole = np.diff(np.floor(np.cumsum(x) + 1e-9), prepend=0).astype(np.int64)
    left = counts.copy()
    out = []
    for p in np.flatnonzero(whole):
        pattern = tuple(n for n in patterns[p].tolist() if n)
        repeats = min([int(whole[p])] + [int(left[n]) // pattern.count(n) for n in pattern])
        if repeats:
            out.append((pattern, repeats))
            for n in pattern:
                left[n] -= repeats
    return out


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack pieces from long to short, each into the fullest sequence that
    has room.  Sequences with equal content are handled together."""
    capacity = len(counts) - 1
    room: list[list] = [[] for _ in range(capacity + 1)]
    for n in range(capacity, 0, -1):
        todo = int(counts[n])
        for free in range(n, capacity + 1):
            kept = []
            while todo and room[free]:
                pattern, repeats = room[free].pop()
                fits = free // n
                taken = min(repeats, -(-todo // fits))
                if taken < repeats:
                    kept.append((pattern, repeats - taken))
                full = min(taken, todo // fits)
                if full:
                    room[free - fits * n].append((pattern + (n,) * fits, full))
                if taken > full:
                    rest = todo - full * fits
                    room[free - rest * n].append((pattern + (n,) * rest, 1))
                todo = max(0, todo - taken * fits)
            room[free] += kept
            if not todo:
                break
        fits = capacity // n
        if todo >= fits:
            room[capacity - fits * n].append(((n,) * fits, todo // fits))
        if todo % fits:
            room[capacity - todo % fits * n].append(((n,) * (todo % fits), 1))
    return [group for groups in room for group in groups]


class Plan:
    """Where the k-th piece of each length goes."""

    def __init__(self, counts: np.ndarray):
        groups = fitted_patterns((counts * FITTED).astype(np.int64))
        left = counts.copy()
        for pattern, repeats in groups:
            for n in pattern:
                left[n] -= repeats
        groups += best_fit(left)
        repeats = np.array([r for _, r in groups], np.int64)
        first = np.cumsum(repeats) - repeats
        slots = np.array([(n, g, sum(pattern[:k])) for g, (pattern, _) in enumerate(groups)
                          for k, n in enumerate(pattern)], np.int64).reshape(-1, 3)
        slots = slots[np.argsort(slots[:, 0], kind="stable")]
        self.length, group, self.offset = slots.T
        total = np.cumsum(repeats[group]) - repeats[group]
        self.number = total - total[np.searchsorted(self.length, self.length)] if len(slots) else total
        self.sequence = first[group]
        self.sequences = int(repeats.sum())

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(sequence, offset)`` of the pieces given by length and number."""
        key = lambda n, k: (n << 48) | k
        at = np.searchsorted(key(self.length, self.number), key(length, number), "right") - 1
        return self.sequence[at] + number - self.number[at], self.offset[at]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added.

    ``pieces`` has a ``length`` from 1 to ``capacity`` per row (a length of
    null, 0 or beyond the capacity is an error) and any other columns, written
    once to the shared folder; those named like the two new ones are replaced.
    The driver gets one count per length.  Sequences have no gaps before their
    end.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    ship_package(spark)

    def count_up(batches):
        from pyspark import TaskContext
        chunk = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            if len(length) and not (1 <= length.min() and length.max() <= capacity):
                raise ValueError(f"piece lengths must be from 1 to {capacity}")
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(rank), chunk, np.int32)), pa.array(rank)],
                names=[*batch.schema.names, "chunk", "rank"])

    length = F.coalesce(F.col("length").cast(LongType()), F.lit(0))
    pieces = pieces.withColumn("length", length)
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("piece"), "length")
    schema = StructType([*pieces.schema.fields, StructField("chunk", IntegerType()),
                         StructField("rank", LongType())])
    path = fresh_dir(spark, "pieces")
    pieces.mapInArrow(count_up, schema).write.parquet(path)
    numbered = spark.read.parquet(path)
    counts = numbered.groupBy("length", "chunk").count().checkpoint()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row.length] = row.n
    plan = spark.sparkContext.broadcast(Plan(histogram))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "chunk",
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    out = numbered.join(broadcast_if_few(bases, 500_000), ["length", "chunk"])

    def place(batches):
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece"), *map(pa.array, plan.value.places(length, number))],
                names=["piece", "sequence_id", "offset"])

    found = StructType([pieces.schema["piece"], StructField("sequence_id", LongType()),
                        StructField("offset", LongType())])
    return (out.select("piece", "length", (F.col("base") + F.col("rank")).alias("number"))
            .mapInArrow(place, found).select("piece.*", "sequence_id", "offset"))
