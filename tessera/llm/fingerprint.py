"""Document fingerprints that add up over paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors modulo powers of two.  The order of
paragraphs does not matter, and adding or removing one changes the
fingerprint by just its vector, without the rest of the text.  Empty
paragraphs do not count.

The first 8 lanes (modulo 2^64) are a cryptographic hash of the paragraph and
tell texts apart.  The other 128 lanes (modulo 2^32) count its word pairs with
hashed signs, so the cosine of two fingerprints estimates how much text they
share.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.llm.texts import LINES, WORDS, Texts, blocks, shingles
from tessera.session import ship_package

EXACT, LANES = 8, 128


def vectors(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The exact and the counting lanes of each text, one row per text."""
    data = texts.data.tobytes()
    exact = np.zeros((texts.n, EXACT), np.uint64)
    for i, (a, b) in enumerate(zip(texts.first[:-1].tolist(), texts.first[1:].tolist())):
        digests = b"".join(blake2b(p).digest() for p in data[a:b].split(b"\n") if p)
        exact[i] = np.frombuffer(digests, "<u8").reshape(-1, EXACT).sum(axis=0, dtype=np.uint64)
    starts, rows, hashes = texts.tokens(WORDS)
    lines = texts.tokens(LINES)[0]
    paragraph = np.searchsorted(lines, starts, "right") - 1
    at, _, pairs = shingles(paragraph, hashes, 2, len(lines), short=True)
    lane = rows[at] * LANES + (pairs & np.uint64(LANES - 1)).astype(np.int64)
    sign = (pairs >> np.uint64(62) & np.uint64(2)).astype(np.float64) - 1
    counts = np.bincount(lane, sign, texts.n * LANES).astype(np.int64).astype(np.uint32)
    return exact, counts.reshape(texts.n, LANES)


def to_hex(exact: np.ndarray, counts: np.ndarray) -> list[str]:
    return [a.astype("<u8").tobytes().hex() + b.astype("<u4").tobytes().hex()
            for a, b in zip(exact, counts)]


def from_hex(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = bytes.fromhex(fingerprint)
    return np.frombuffer(data, "<u8", EXACT), np.frombuffer(data, "<u4", LANES, 8 * EXACT)


def combine(a: str, b: str, remove: bool = False) -> str:
    """The fingerprint after adding (or taking out) the paragraphs of ``b``."""
    x, y = from_hex(a), from_hex(b)
    parts = [p - q if remove else p + q for p, q in zip(x, y)]
    return to_hex(parts[0][None], parts[1][None])[0]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """From 0 to 1 for each pair of rows of two vector blocks; 1 if equal."""
    x, y = (v[1].astype(np.uint32).view(np.int32).astype(float) for v in (a, b))
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = (x * y).sum(axis=1) / np.maximum(size, 1e-9)
    same = (a[0] == b[0]).all(axis=1) & (a[1] == b[1]).all(axis=1)
    return np.where(same, 1.0, np.clip(cosine, 0, 1))


def fingerprints(docs: DataFrame, columns: dict[str, str],
                 compare: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with text columns replaced by fingerprints: ``columns`` maps
    each text column to the new name.  ``compare`` adds numbers: a name, and
    the two text columns whose fingerprints it compares.

    A null text has the fingerprint of an empty one.  Other columns are kept
    as they are, except that a new column replaces one of its name.
    """
    ship_package(docs.sparkSession)
    compare = compare or {}
    replaced = {*columns, *columns.values(), *compare}
    kept = [f for f in docs.schema.fields if f.name not in replaced]
    schema = StructType([*kept, *[StructField(n, StringType()) for n in columns.values()]])
    for name in compare:
        schema = StructType([*schema.fields, StructField(name, DoubleType())])
    first = next(iter(columns))

    def run(batches):
        for batch in batches:
            for part in blocks(batch, first):
                found = {c: vectors(Texts(part.column(c))) for c in columns}
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept),
                     *(pa.array(to_hex(*found[c]), pa.string()) for c in columns),
                     *(pa.array(likeness(found[a], found[b])) for a, b in compare.values())],
                    names=schema.names)

    return docs.mapInArrow(run, schema)
