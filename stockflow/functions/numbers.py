"""Exact rounding, lenient number parsing and Danish number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_even(num, den, scale: int = 100, digits: int = 1) -> Column:
    """``scale * num / den`` rounded to ``digits`` decimals, exact halves to even.

    For whole-number inputs the rounding is done in integer arithmetic, so
    results never depend on binary floating point.  NULL when ``den`` is 0
    or either side is NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    factor = scale * 10 ** digits
    a = F.abs(n) * F.lit(factor)
    b = F.abs(d)
    q = F.floor(a / b)
    r = a - q * b
    up = (r * 2 > b) | ((r * 2 == b) & (q % 2 == 1))
    mag = F.when(up, q + 1).otherwise(q)
    neg = (n < 0) != (d < 0)
    signed = F.when(neg, -mag).otherwise(mag)
    return F.when(d != 0, (signed.cast("double") / F.lit(10 ** digits)))


def share_pct(part, whole, digits: int | None = 1) -> Column:
    """100 x part / whole; rounded half-even when ``digits`` is given; NULL for a zero whole."""
    if digits is None:
        return F.when(_col(whole) != 0, _col(part) * F.lit(100.0) / _col(whole))
    return ratio_half_even(part, whole, 100, digits)


def round_half_even(c, digits: int = 0) -> Column:
    """Half-even rounding of a number, done on its decimal text so ties are exact."""
    return F.bround(_col(c).cast("string").cast("decimal(38,12)"), digits)


def parse_int_text(c, strip_dots: bool = True) -> Column:
    """Text to BIGINT: trimmed, '.' thousands removed; anything else, or beyond BIGINT, gives NULL."""
    t = F.trim(_col(c))
    if strip_dots:
        t = F.regexp_replace(t, r"\.", "")
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))


def parse_decimal_text(c) -> Column:
    """Text with a point or comma decimal to DECIMAL(38,12); malformed text gives NULL."""
    t = F.regexp_replace(F.trim(_col(c)), ",", ".")
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), t.try_cast("decimal(38,12)"))


def format_da(c, digits: int = 0) -> Column:
    """Danish number text: '.' groups thousands and ',' marks decimals, e.g. ``-1.204`` or ``56,3``."""
    exact = F.bround(_col(c).cast("string").cast("decimal(38,12)"), digits)
    return F.translate(F.format_number(exact, digits), ",.", ".,")
