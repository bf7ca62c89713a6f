"""Words, lines and hashes of whole Arrow batches of text, computed with
NumPy over the UTF-8 bytes instead of text by text.

A token's 64-bit hash depends only on its bytes, so it is the same in every
task and every run.  Memory follows the bytes of one block: about 1 MB of
text, or one text if that is longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import ship_package

BLOCK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_CHUNK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def salted(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_STEP) + np.uint64(salt))


def byte_classes(**classes: bytes) -> np.ndarray:
    """Class number of every byte value: 0 for ``gap`` bytes, 2 for ``mark``
    bytes, 1 for the rest."""
    table = np.ones(256, np.uint8)
    table[list(classes.get("gap", b""))] = 0
    table[list(classes.get("mark", b""))] = 2
    return table


SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
ASCII_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
WORDS = byte_classes(gap=SPACE)
LINES = byte_classes(gap=b"\n")
WORDS_AND_MARKS = byte_classes(gap=SPACE, mark=ASCII_MARKS)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = salted(256, 11)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        n = max(n, _CHUNK + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def span_hashes(starts: np.ndarray, end: int,
                codes: Callable[[int, int], np.ndarray]) -> np.ndarray:
    """Hash of every span from one start to the next, the last up to ``end``.
    ``codes(a, b)`` gives the 64-bit codes of positions a to b; positions
    with code 0 do not count.  Worked through in parts, since codes take
    eight times the room of the text."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        k = max(i + 1, int(np.searchsorted(starts, a + _CHUNK, "right")) - 1)
        b = int(starts[k]) if k < len(starts) else end
        power, inverse = _power_tables(b - a)
        at = starts[i:k] - a
        out[i:k] = np.add.reduceat(codes(a, b) * power[: b - a], at) * inverse[at]
        i = k
    return mix(out)


class Texts:
    """A block of texts as one byte array; ``first[i]`` is where text ``i``
    starts, with the total length at the end.  Null texts are empty."""

    def __init__(self, column: pa.Array):
        column = column.fill_null("") if column.null_count else column
        wide = pa.types.is_large_string(column.type)
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
        ends = ends[column.offset: column.offset + len(column) + 1].astype(np.int64)
        self.data = (np.frombuffer(data, np.uint8)[ends[0]: ends[-1]]
                     if data is not None and data.size else np.empty(0, np.uint8))
        self.first = ends - ends[0]
        self.n = len(column)

    def tokens(self, kind: np.ndarray, fold: np.ndarray | None = None
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(starts, rows, hashes)`` of the runs of one byte class, class 0
        left out.  ``fold`` maps bytes before hashing (``LOWER``)."""
        if not len(self.data):
            none = np.empty(0, np.int64)
            return none, none, np.empty(0, np.uint64)
        cls = kind[self.data]
        new = np.empty(len(cls), bool)
        new[0] = True
        np.not_equal(cls[1:], cls[:-1], out=new[1:])
        new[self.first[:-1][self.first[:-1] < len(cls)]] = True
        new &= cls != 0
        starts = np.flatnonzero(new)
        table = np.where(kind == 0, np.uint64(0), _BYTE_CODES)
        if fold is not None:
            table = table[fold]
        hashes = span_hashes(starts, len(cls), lambda a, b: table[self.data[a:b]])
        return starts, self.rows(starts), hashes

    def rows(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, "right") - 1

    def total(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum over each text of a small number looked up by byte value."""
        out = np.zeros(self.n, np.int64)
        full = np.flatnonzero(np.diff(self.first))
        if len(full):
            out[full] = np.add.reduceat(per_byte[self.data], self.first[full], dtype=np.int64)
        return out

    def characters(self) -> np.ndarray:
        return self.total(CHARACTER)


CHARACTER = np.ones(256, np.uint8)
CHARACTER[0x80:0xC0] = 0  # the second and later bytes of a character


def shingles(rows: np.ndarray, hashes: np.ndarray, size: int, n_rows: int,
             short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first token, row, hash)`` of every run of ``size`` tokens in a row.
    With ``short``, a row with fewer tokens gives its whole sequence once."""
    at = np.arange(max(0, len(rows) - size + 1))
    at = at[rows[at] == rows[at + size - 1]] if len(at) else at
    value = np.full(len(at), size, np.uint64)
    for k in range(size):
        value = value * np.uint64(_BASE) + hashes[at + k]
    if short and len(rows):
        first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        count = np.diff(np.append(first, len(rows)))
        for c in range(1, size):
            more = first[count == c]
            part = np.full(len(more), c, np.uint64)
            for k in range(c):
                part = part * np.uint64(_BASE) + hashes[more + k]
            at, value = np.concatenate([at, more]), np.concatenate([value, part])
    return at, rows[at] if len(at) else at, mix(value)


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have at most ``limit`` bytes
    (a longer text stands alone)."""
    texts = Texts(batch.column(column))
    lo = 0
    while lo < texts.n:
        hi = int(np.searchsorted(texts.first, texts.first[lo] + limit, "right")) - 1
        hi = min(max(hi, lo + 1), texts.n)
        yield batch.slice(lo, hi - lo)
        lo = hi


def map_texts(docs: DataFrame, column: str, schema: str,
              work: Callable[[pa.RecordBatch, Texts], dict | pa.RecordBatch],
              ) -> DataFrame:
    """Apply ``work(rows, texts)`` to blocks of rows of ``docs`` and return
    the columns it names in ``schema``.  Each row is handled on its own
    executor, whatever the input's partitions."""
    ship_package(docs.sparkSession)
    names = StructType.fromDDL(schema).names

    def run(batches):
        for batch in batches:
            for rows in blocks(batch, column):
                out = work(rows, Texts(rows.column(column)))
                if isinstance(out, dict):
                    out = pa.RecordBatch.from_arrays(
                        [x if isinstance(x, pa.Array) else pa.array(x)
                         for x in (out[n] for n in names)], names=names)
                yield out

    return docs.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, column: str,
                 keep: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text passes ``keep(texts) -> mask``, with
    all their columns and without a join."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for rows in blocks(batch, column):
                yield rows.filter(pa.array(keep(Texts(rows.column(column)))))

    return docs.mapInArrow(run, docs.schema)


def broadcast_if_few(rows: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """``rows``, written out and marked for broadcast if there are at most
    ``limit`` of them; meant for narrow rows such as ids."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= limit else rows


def bounded_sample(rows: DataFrame, key: str, n: int, seed: int = 0) -> DataFrame:
    """At most ``n`` rows, the same in every run: those whose key hashes
    lowest.  Small enough to broadcast for a modest ``n``."""
    return rows.orderBy(F.xxhash64(F.lit(seed), F.col(key)), key).limit(n)
