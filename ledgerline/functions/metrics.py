"""The business measures, defined once.

Revenue is the sum of ``amount`` over rows whose status is exactly COMPLETED,
0 when there are none. A failure rate is 100 x FAILED rows / all rows of the
group (PENDING and unknown statuses included), rounded half up to two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import COMPLETED, FAILED, MONEY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    return _col(c).cast(MONEY)


def revenue(amount: str | Column = "amount", status: str | Column = "status",
            completed: str = COMPLETED) -> Column:
    """Sum of amounts whose status is exactly ``completed``; 0 if none."""
    total = F.sum(F.when(_col(status) == completed, _col(amount)))
    return F.coalesce(total, F.lit(0)).cast(MONEY)


def total_amount(amount: str | Column = "amount") -> Column:
    """Sum of all amounts as money; 0 when the group has none."""
    return F.coalesce(F.sum(_col(amount)), F.lit(0)).cast(MONEY)


def count_status(value: str, status: str | Column = "status") -> Column:
    """Rows whose status equals ``value`` exactly."""
    return F.count_if(_col(status) == value)


def failed_count(status: str | Column = "status") -> Column:
    return count_status(FAILED, status)


def pct_half_up(numerator: str | Column, denominator: str | Column,
                places: int = 2) -> Column:
    """100 x num / den rounded half up, exactly, as a double; null if den is 0.

    Integer arithmetic avoids the binary rounding of doubles, so 1 failure in
    32 rows is 3.13 exactly as a decimal calculation would give.
    """
    scale = 10 ** places
    num = _col(numerator).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    # floor((num * 100 * scale + den / 2) / den), kept integral throughout.
    top = num * (200 * scale) + den
    bottom = den * 2
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    return F.when(den != 0, quotient.cast("double") / scale)


def pct_raw(numerator: str | Column, denominator: str | Column) -> Column:
    """100 x num / den as an unrounded double; null if den is 0."""
    return F.try_divide(_col(numerator).cast("double") * 100, _col(denominator).cast("double"))


def round_money(c: str | Column) -> Column:
    """Round a decimal or double half up to cents, as money."""
    return F.round(_col(c).cast("decimal(38,10)"), 2).cast(MONEY)
