"""Ratios, shares, labels and correlation that never fail on zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def share(part: Column | str, total: Column | str) -> Column:
    """Percentage ``100 * part / total``; NULL when the total is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * _c(part).cast("double"), _c(total).cast("double"))


def pct_label(pct: Column | str) -> Column:
    """A whole-number percentage label such as ``'50%'`` (half-to-even rounding)."""
    return F.concat(F.bround(_c(pct), 0).cast("long").cast("string"), F.lit("%"))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation aggregate over rows where both values are present.

    NULL instead of an error when there are fewer than two rows or either
    series is constant.
    """
    xc, yc = _c(x).cast("double"), _c(y).cast("double")
    return F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
