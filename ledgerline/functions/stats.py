"""Closed-form statistics used on small aggregated results."""

from __future__ import annotations

import math


def chi2_upper_tail(statistic: float | None, dof: int | None) -> float | None:
    """P(X >= statistic) for a chi-square variable with a whole number of degrees of freedom.

    With y = statistic / 2, this is the sum of exp(-y) y**k / gamma(k + 1) over
    k = 0, 1, ... below dof / 2 for an even number, and over k = 1/2, 3/2, ...
    plus erfc(sqrt(y)) for an odd one.
    """
    if statistic is None or dof is None or dof <= 0 or math.isnan(statistic):
        return None
    if statistic <= 0:
        return 1.0
    y = statistic / 2
    first = dof % 2 / 2
    terms = (math.exp(k * math.log(y) - y - math.lgamma(k + 1))
             for k in (first + step for step in range(dof // 2)))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(y)) if dof % 2 else 0.0))


def ks_critical(n: int, m: int, coefficient: float = 1.358) -> float | None:
    """Two-sample Kolmogorov-Smirnov critical distance at the 5% level."""
    if not n or not m:
        return None
    return coefficient * math.sqrt((n + m) / (n * m))
