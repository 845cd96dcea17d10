"""Calendar helpers: month codes, file-name dates, quarters and Danish labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Danish month names in calendar order (January first), lower case.
DANISH_MONTHS = [
    "januar", "februar", "marts", "april", "maj", "juni",
    "juli", "august", "september", "oktober", "november", "december",
]
# Three-letter Danish month abbreviations in calendar order.
DANISH_MONTH_ABBR = [
    "jan", "feb", "mar", "apr", "maj", "jun",
    "jul", "aug", "sep", "okt", "nov", "dec",
]

# A month code is four digits, 'M' and a two-digit month 01 to 12.
MONTH_CODE_PATTERN = r"^[0-9]{4}M(0[1-9]|1[0-2])$"
# Dates in file names: dd-mm-yyyy or dd.mm.yyyy.
NAME_DATE_PATTERN = r"[0-9]{2}[-.][0-9]{2}[-.][0-9]{4}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_month_code(c) -> Column:
    """True when the text is a well-formed month code such as ``2024M05``."""
    return F.coalesce(_col(c).rlike(MONTH_CODE_PATTERN), F.lit(False))


def month_code_to_date(c) -> Column:
    """``2024M05`` to 2024-05-01; malformed codes give NULL."""
    c = _col(c)
    return F.when(
        is_month_code(c),
        F.make_date(F.substring(c, 1, 4).cast("int"), F.substring(c, 6, 2).cast("int"), F.lit(1)),
    )


def month_code(d) -> Column:
    """A date to its month code, e.g. 2024-05-17 to ``2024M05``."""
    return F.date_format(_col(d), "yyyy'M'MM")


def month_index(d) -> Column:
    """Months since year 0, so calendar lags are plain differences."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def decimal_year(d, digits: int | None = None) -> Column:
    """year + (month - 1) / 12, optionally rounded half-even."""
    d = _col(d)
    t = F.year(d) + (F.month(d) - 1) / F.lit(12.0)
    if digits is None:
        return t
    exact = F.year(d).cast("decimal(20,10)") + (F.month(d) - 1).cast("decimal(20,10)") / F.lit(12)
    return F.bround(exact, digits).cast("double")


def month_name(d) -> Column:
    """Danish month name in lower case."""
    return F.element_at(F.array(*[F.lit(m) for m in DANISH_MONTHS]), F.month(_col(d)))


def month_abbr(d) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in DANISH_MONTH_ABBR]), F.month(_col(d)))


def month_number_from_name(c) -> Column:
    """Danish month name to 1..12; unknown names give NULL."""
    pos = F.array_position(F.array(*[F.lit(m) for m in DANISH_MONTHS]), F.lower(_col(c)))
    return F.when(pos > 0, pos.cast("int"))


def month_number_from_abbr(c) -> Column:
    pos = F.array_position(F.array(*[F.lit(m) for m in DANISH_MONTH_ABBR]), F.lower(_col(c)))
    return F.when(pos > 0, pos.cast("int"))


def month_label(d) -> Column:
    """``juni 2025``: Danish month name, a space and the year."""
    d = _col(d)
    return F.concat_ws(" ", month_name(d), F.year(d).cast("string"))


def period_end_label(d) -> Column:
    """The year for a December period, else the month label."""
    d = _col(d)
    return F.when(F.month(d) == 12, F.year(d).cast("string")).otherwise(month_label(d))


def quarter_label(d) -> Column:
    """``2. kvt 2025`` for a date in the second quarter of 2025."""
    d = _col(d)
    return F.format_string("%d. kvt %d", F.quarter(d), F.year(d))


def dates_in_name(c) -> Column:
    """All dd-mm-yyyy / dd.mm.yyyy dates in a text, as an array of DATE (invalid ones NULL)."""
    found = F.regexp_extract_all(_col(c), F.lit(NAME_DATE_PATTERN), 0)
    return F.transform(found, lambda s: F.try_to_date(F.translate(s, ".", "-"), "dd-MM-yyyy"))


def first_name_date(c) -> Column:
    return F.try_element_at(dates_in_name(c), F.lit(1))


def second_name_date(c) -> Column:
    return F.try_element_at(dates_in_name(c), F.lit(2))


def parse_quarter_header(c) -> Column:
    """``KVT 2 2025`` to 2025-04-01; other text gives NULL."""
    c = _col(c)
    q = F.regexp_extract(c, r"^KVT\s+([1-4])\s+([0-9]{4})$", 1)
    y = F.regexp_extract(c, r"^KVT\s+([1-4])\s+([0-9]{4})$", 2)
    return F.when(q != "", F.make_date(y.cast("int"), q.cast("int") * 3 - 2, F.lit(1)))


def last_complete_quarter(d) -> Column:
    """Start of the last quarter fully covered up to and including ``d``."""
    return F.add_months(F.trunc(F.date_add(_col(d), 1), "quarter"), -3)
