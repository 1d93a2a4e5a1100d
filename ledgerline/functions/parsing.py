"""Column expressions that turn raw landing text into typed values.

All parsing is done with Spark built-ins so it stays inside generated code;
unparsable text becomes null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MONEY

# A plain decimal number: optional minus sign, digits, optional fraction. Unlike $, \z
# doesn't match before a line break at the end.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# An ISO calendar date written yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: str | Column) -> Column:
    """Trimmed text as ``decimal(18,2)``; null unless a plain decimal number."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(MONEY))


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null when malformed or impossible."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE), text.try_cast(T.DateType()))


def repaired_amount(c: str | Column) -> Column:
    """Amount text without one leading currency sign and without commas between thousands."""
    text = F.regexp_replace(F.trim(_col(c)), "^[₹$€]", "")
    grouped = text.rlike(r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z")
    return F.when(grouped, F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


def repaired_date(c: str | Column) -> Column:
    """Dates written yyyy/MM/dd or dd-MM-yyyy as yyyy-MM-dd; other text is kept."""
    slashes = F.regexp_replace(_col(c), r"^([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3")
    return F.regexp_replace(slashes, r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\z", "$3-$2-$1")


def is_blank_id(c: str | Column) -> Column:
    """True when an identifier is null or the empty string."""
    col = _col(c)
    return col.isNull() | (col == "")


def empty_to_null(c: str | Column) -> Column:
    """Empty strings read from text files become null; other text is kept."""
    col = _col(c)
    return F.when(col != "", col)
