"""Tokeniser expressions for term and proximity search.

A token is a maximal run of ASCII letters, digits or code points U+0080 and
above.  Only ASCII letters are lower-cased (no Unicode case folding, no
normalisation, no stemming), so ``life's`` gives ``life`` and ``s`` and a
full-width or dotless-i spelling stays its own term.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token pattern: ASCII lower-case letters, digits, or any code point from
# U+0080 up.
TOKEN_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only; every other character is left as it is."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def tokens(col: Column) -> Column:
    """``array<string>`` of the tokens of a text column (NULL for NULL)."""
    return F.regexp_extract_all(ascii_lower(col), F.lit(TOKEN_PATTERN), 0)


def positions_of(token_array: Column, term: str) -> Column:
    """0-based positions at which ``term`` occurs in a token array."""
    tagged = F.transform(token_array, lambda t, i: F.when(t == F.lit(term), i))
    return F.filter(tagged, lambda p: p.isNotNull())


def min_gap(token_array: Column, a: str, b: str) -> Column:
    """Smallest ``|pos_a - pos_b|`` over occurrences of terms ``a`` and ``b``.

    Positions of both terms are coded as ``2 * pos + tag`` and sorted; the
    closest pair of different terms is always adjacent in that order, so
    the scan is ``O(k log k)`` in the number of occurrences ``k`` rather
    than quadratic.  NULL when either term is missing.
    """
    codes = F.array_sort(F.concat(
        F.transform(positions_of(token_array, a), lambda p: p.cast("long") * 2),
        F.transform(positions_of(token_array, b), lambda p: p.cast("long") * 2 + 1),
    ))
    n = F.size(codes)
    gaps = F.zip_with(
        F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1),
        lambda x, y: F.when(F.pmod(x, F.lit(2)) != F.pmod(y, F.lit(2)),
                            F.floor(y / 2) - F.floor(x / 2)),
    )
    return F.when(n >= 2, F.array_min(gaps))
