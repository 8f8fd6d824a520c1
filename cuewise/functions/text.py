"""Text expressions: phrase matching, tokenising and output cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits; everything else separates words.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_phrase(text: Column | str, phrase: str) -> Column:
    """True when the lower-cased text contains the phrase as a plain substring.

    Case is ignored; spaces and punctuation inside the phrase are not, so a doubled space
    or a phrase split over two lines does not match. Null text never matches.
    """
    return F.coalesce(F.lower(_col(text)).contains(phrase.lower()), F.lit(False))


def tokens(text: Column | str) -> Column:
    """Array of lower-cased words of the text; null text has no words."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def comma_to_space(text: Column | str) -> Column:
    """Replace every comma with one space, as the training-set text fields require."""
    return F.translate(_col(text), ",", " ")
