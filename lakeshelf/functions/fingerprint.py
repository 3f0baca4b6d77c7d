"""Row fingerprints for change detection.

A plain ``xxhash64(a, b, ...)`` skips null inputs, so ('x', null) and
(null, 'x') hash alike.  Each value is therefore paired with a null flag,
which keeps a value's position and tells null from every text, including ''.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def fingerprint(*cols: str | Column) -> Column:
    """A stable 64-bit fingerprint of the given columns, null-aware."""
    parts: list[Column] = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(col.isNull())
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    return F.xxhash64(*parts)


def content_sum(hashed: Column) -> Column:
    """The exact sum of 64-bit hashes, an order-free summary of a group's rows.

    Both halves are added up as whole numbers, which is much faster than adding decimals.
    """
    high, low = F.sum(F.shiftright(hashed, 32)), F.sum(hashed.bitwiseAND(F.lit(0xFFFFFFFF)))
    return (high.cast("decimal(19,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low).cast("decimal(30,0)")
