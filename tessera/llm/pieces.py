"""Token ids of whole Arrow batches for byte-level BPE vocabularies.

Such a tokenizer first cuts a text into pieces (a word with the space before
it, a number, a run of marks, white space) and then encodes each piece by
itself.  Here NumPy cuts a whole block at once, each different piece is
encoded once, and the ids are put back in order.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np

from tessera.llm.texts import Texts, mix, span_hashes

GAP, LETTER, NUMBER, MARK = range(4)
#: Characters that are white space: control characters, spaces and separators.
WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
         0x205F, 0x3000]
#: English endings that follow an apostrophe as pieces of their own.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
KNOWN_PIECES = 300_000


@cache
def character_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    table = np.full(sys.maxunicode + 1, MARK, np.uint8)
    for c in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            table[c] = LETTER if kind == "L" else NUMBER
    table[WHITE] = GAP
    return table


def cut(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start of every piece in the code points ``codes``; ``first`` has the
    start of every text and the end.

    A run of letters, numbers or marks is a piece and takes one plain space
    before it along.  Other white space is one piece, but its last character
    stands alone where text follows.  An apostrophe with one of ``ENDINGS``
    is a piece where the apostrophe is no part of other marks.
    """
    n = len(codes)
    if not n:
        return np.empty(0, np.int64)
    cls = character_classes()[codes]
    edge = np.zeros(n + 1, bool)
    edge[first] = True
    run = edge[:-1].copy()
    run[1:] |= cls[1:] != cls[:-1]
    gap = cls == GAP
    last = np.append(run[1:], True) & gap & ~edge[1:]  # white space with text right after it
    starts = run | last
    led = np.zeros(n, bool)  # text that a plain space leads
    led[1:] = last[:-1] & (codes[:-1] == 32)
    starts &= ~led
    at = np.flatnonzero((codes == 39) & run & ~led & np.append(run[1:], True) & ~edge[1:])
    at = at[cls[at + 1] == LETTER]
    pad = np.concatenate([codes[: n], np.zeros(2, codes.dtype)])
    for word in ENDINGS:
        hit = np.ones(len(at), bool)
        for k, letter in enumerate(word, 1):
            hit &= pad[np.minimum(at + k, n)] == ord(letter)
            if k > 1:
                hit &= ~edge[np.minimum(at + k, n)]
        starts[at[hit] + 1] = False
        after = at[hit] + 1 + len(word)
        starts[after[after < n]] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """Encodes blocks of texts with ``encode(pieces) -> list of id lists``.
    Remembers up to about ``KNOWN_PIECES`` pieces, then starts anew."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.flat = np.empty(0, np.uint32)  # ids of all known pieces
        self.ends = np.zeros(1, np.int64)

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids start (with the end)."""
        text = texts.data.tobytes().decode("utf-8", "replace")
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        first = np.concatenate([[0], np.cumsum(texts.characters())])
        starts = cut(codes, first)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(texts.n + 1, np.int64)
        spread = lambda a, b: mix(codes[a:b].astype(np.uint64) + np.uint64(1))
        keys, at, which = np.unique(span_hashes(starts, len(codes), spread),
                                    return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        known = self.known
        keys = keys.tolist()
        new = [i for i, k in enumerate(keys) if k not in known]
        if new:
            ends = np.append(starts[1:], len(codes))
            lists = self.encode([text[a:b] for a, b in zip(starts[at[new]].tolist(),
                                                           ends[at[new]].tolist())])
            known.update(zip([keys[i] for i in new], range(len(known), len(known) + len(new))))
            size = np.fromiter(map(len, lists), np.int64, len(lists))
            self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(lists), np.uint32))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(size))
        place = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))[which]
        count = np.diff(self.ends)[place]
        end = np.cumsum(count)
        index = np.arange(end[-1]) + np.repeat(self.ends[place] - (end - count), count)
        before = np.append(end - count, end[-1])
        return self.flat[index], before[np.searchsorted(starts, first)]
