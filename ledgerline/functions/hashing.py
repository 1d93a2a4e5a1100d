"""Hash-based keys, masking and error fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing for a null part of a surrogate key.
NULL_SENTINEL = "__null__"


def surrogate_key(cols: Sequence[str], sep: str = "-") -> Column:
    """Lower-case hex MD5 of the columns as text joined by ``sep``.

    A null part is written as ``__null__`` so that (null, 'a') and ('', 'a')
    get different keys; the column order is part of the key.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def salted_sha256(c: str | Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of ``salt`` followed by the value; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), F.sha2(F.concat(F.lit(salt), col.cast("string")), 256))


def error_lines(c: str | Column) -> Column:
    """The non-blank lines of a text, each stripped of surrounding white space."""
    col = F.col(c) if isinstance(c, str) else c
    lines = F.split(F.coalesce(col, F.lit("")), "\n")
    stripped = F.transform(lines, lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.filter(stripped, lambda s: s != "")


def error_fingerprint(c: str | Column, width: int = 12, tail: int = 3) -> Column:
    """First ``width`` hex digits of the MD5 of the last ``tail`` meaningful lines.

    Lines are split at line feeds, stripped (carriage returns included), blank
    lines dropped, and the last ``tail`` joined by single spaces. A blank text
    hashes the empty string.
    """
    lines = error_lines(c)
    n = F.size(lines)
    last = F.when(n > tail, F.slice(lines, n - (tail - 1), tail)).otherwise(lines)
    return F.substring(F.md5(F.array_join(last, " ")), 1, width)


def last_line(c: str | Column) -> Column:
    """The final non-blank stripped line of a text; empty if none."""
    lines = error_lines(c)
    return F.coalesce(F.try_element_at(lines, F.lit(-1)), F.lit(""))
