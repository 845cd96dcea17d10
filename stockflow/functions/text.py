"""Text helpers: header names, display labels, first matches and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match_or_keep(c, pattern: str) -> Column:
    """First regex match in the text, else the text itself."""
    c = _col(c)
    return F.coalesce(F.regexp_substr(c, F.lit(pattern)), c)


def header_name(c) -> Column:
    """Header cell to a column name: upper case, punctuation to '_', Å/Æ/Ø spelled out.

    Space , . - / ( ) each become '_'; Å, Æ, Ø become AA, AE, OE; finally one
    pass turns '__' into '_'.
    """
    t = F.upper(_col(c))
    t = F.translate(t, " ,.-/()", "_______")
    t = F.replace(t, F.lit("Å"), F.lit("AA"))
    t = F.replace(t, F.lit("Æ"), F.lit("AE"))
    t = F.replace(t, F.lit("Ø"), F.lit("OE"))
    return F.replace(t, F.lit("__"), F.lit("_"))


def display_label(c) -> Column:
    """Undo :func:`header_name` for display: ``KOELEANLAEG`` to ``Køleanlæg``."""
    t = _col(c)
    t = F.replace(t, F.lit("AE"), F.lit("æ"))
    t = F.replace(t, F.lit("OE"), F.lit("ø"))
    t = F.replace(t, F.lit("AA"), F.lit("å"))
    t = F.replace(t, F.lit("_"), F.lit(" "))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


# Danish words for the whole numbers 0 to 12.
NUMBER_WORDS = ["nul", "en", "to", "tre", "fire", "fem", "seks", "syv", "otte", "ni", "ti", "elleve", "tolv"]


def number_word(c) -> Column:
    """0..12 in Danish words; other values give their digits."""
    c = _col(c)
    words = F.array(*[F.lit(w) for w in NUMBER_WORDS])
    return F.when((c >= 0) & (c <= 12), F.element_at(words, (c + 1).cast("int"))).otherwise(c.cast("string"))


def trend_word(c) -> Column:
    """'steg' for a rise, 'faldt' for a fall, 'uændret' for no change, NULL when unknown."""
    c = _col(c)
    return F.when(c > 0, "steg").when(c < 0, "faldt").when(c == 0, "uændret")


def path_segment(c, n: int) -> Column:
    """The n-th '/'-separated segment of a path (1-based), NULL when absent."""
    return F.try_element_at(F.split(_col(c), "/"), F.lit(n))


def file_name(c) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def squish(c) -> Column:
    """Collapse runs of white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))
