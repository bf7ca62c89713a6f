"""Byte-level BPE encoding by dynamic programming over prefixes.

For every prefix of a byte string, its encoding ends in exactly one token,
and dropping that token leaves the encoding of a shorter prefix.  So one
token per prefix stores the encodings of all prefixes at once.  Appending
bytes only adds entries, and after an edit only the entries from the edit on
are recomputed.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.pieces import PieceEncoder
from tessera.llm.texts import map_texts

_NEVER = 1 << 40
KNOWN_PAIRS = 300_000


class BytePairCodec:
    """Encodes and decodes bytes by merge ranks, the rank being the token id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.parts = {i: self._parts(t) for t, i in ranks.items() if len(t) > 1}
        self.reached = {t: i for t, i in ranks.items() if self.parts.get(i, True)}
        self._joins: dict[tuple[int, int], bool] = {}

    def _parts(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None if no merge does."""
        pieces = [token[k: k + 1] for k in range(len(token))]
        while len(pieces) > 2:
            rank, k = min((self.ranks.get(a + b, _NEVER), k)
                          for k, (a, b) in enumerate(zip(pieces, pieces[1:])))
            if rank >= self.ranks[token]:
                return None
            pieces[k: k + 2] = [pieces[k] + pieces[k + 1]]
        return self.ranks[pieces[0]], self.ranks[pieces[1]]

    def joins(self, left: int, right: int) -> bool:
        """Whether ``left right`` is the encoding of the bytes of both.

        Goes back in merge order over the tokens that met at the border while
        the two were built, and looks for a merge across it that would have
        come first.
        """
        left_used = right_used = _NEVER  # rank of the merge that takes each token away
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right], _NEVER)
            # Of equal ranks the leftmost merge comes first.
            if across < left_used and across <= right_used and across < _NEVER:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a and (left > right or not b):
                left_used, left = left, a[1]
            elif b:
                right_used, right = right, b[0]
            else:
                return True

    def last_tokens(self, data: bytes, last: list[int] | None = None, start: int = 0) -> list[int]:
        """The last token of every prefix of ``data``.  ``last`` may hold the
        entries of an earlier string whose first ``start`` bytes are equal;
        those are kept."""
        last = last[:start] if last else []
        known, longest, reached = self._joins, self.longest, self.reached
        for end in range(len(last) + 1, len(data) + 1):
            for begin in range(end - longest if end > longest else 0, end):
                token = reached.get(data[begin:end])
                if token is None:
                    continue
                if begin:
                    pair = last[begin - 1], token
                    fits = known.get(pair)
                    if fits is None:
                        fits = known[pair] = self.joins(*pair)
                    if not fits:
                        continue
                last.append(token)
                break
        return last

    def read(self, last: list[int]) -> list[int]:
        """The encoding that ``last_tokens`` stores for the whole string."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        return self.read(self.last_tokens(data))

    def encode_all(self, pieces: list[bytes]) -> list[list[int]]:
        """Encode many strings; each keeps the entries of the prefix that it
        shares with the one before it in sorted order."""
        if len(self._joins) > KNOWN_PAIRS:
            self._joins.clear()
        out: list = [None] * len(pieces)
        before, last = b"", []
        for i in sorted(range(len(pieces)), key=pieces.__getitem__):
            data = pieces[i]
            shared = 0
            for a, b in zip(before, data):
                if a != b:
                    break
                shared += 1
            last = self.last_tokens(data, last, shared)
            out[i], before = self.read(last), data
        return out

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: lines of a token in base64 and its
    rank."""
    lines = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def codec(ranks: bytes) -> BytePairCodec:
    return BytePairCodec(parse_ranks(ranks))


@cache
def _encoder(ranks: bytes) -> PieceEncoder:
    return PieceEncoder(lambda pieces: codec(ranks).encode_all([p.encode() for p in pieces]))


def read_ranks(path: str | None = None) -> bytes:
    """A rank file, by default the multilingual one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, ids)`` per row of ``docs(doc_id, text)``; ``ids`` holds the
    token ids as little-endian unsigned 32-bit numbers.

    No string in a text counts as a special token.  Null and empty texts have
    no ids; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(rows, texts):
        ids, first = _encoder(ranks.value).ids(texts)
        data = ids.astype("<u4").tobytes()
        return {"doc_id": rows.column("doc_id"),
                "ids": pa.array([data[4 * a: 4 * b] for a, b in zip(first, first[1:])], pa.binary())}

    return map_texts(docs.select("doc_id", "text"), "text", "doc_id long, ids binary", work)


def decode_texts(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, ids, data)``: the bytes that the ids of each row stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        tokens = {i: token for token, i in parse_ranks(ranks.value).items()}
        table = np.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], object)
        for batch in batches:
            data = [b"".join(table[np.frombuffer(x, "<u4")]) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(data, pa.binary())],
                names=["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, data binary")
