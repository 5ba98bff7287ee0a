"""Unicode-aware text cleansing as built-in Spark column expressions.

Every filter is a single ``regexp_replace`` with a negated character class, so it runs inside
whole-stage code generation and the pattern is compiled once per task. Null maps to null, and a
value with nothing kept becomes the empty string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLASS_SPECIALS = set("\\[]^-&")


def keep_pattern(*categories: str, literals: str = "") -> str:
    """A regex matching every character *outside* the given Unicode general categories and literals.

    Literals are escaped one by one, so no accidental range such as ``&-'`` can appear.
    """
    parts = [f"\\p{{{c}}}" for c in categories]
    parts += [("\\" + ch) if (ch in _CLASS_SPECIALS or not ch.isalnum()) else ch for ch in literals]
    return "[^" + "".join(parts) + "]"


# Category sets kept by each cleansing preset (Unicode general categories):
# N numbers; L letters; Z space separators; Pd dashes; Pi opening quotes.
PHONE_PATTERN = keep_pattern("N")
COUNTRY_PATTERN = keep_pattern("L", "Z")
PLACE_PATTERN = keep_pattern("L", "Z", "Pd", "Pi")
# Addresses also keep the literals ampersand, apostrophe (U+0027) and comma.
ADDRESS_PATTERN = keep_pattern("L", "Z", "Pd", "Pi", "N", literals="&',")
SEPARATOR_RUN = r"\p{Z}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_chars(c, pattern: str) -> Column:
    """Delete every character matched by ``pattern`` (a negated class from :func:`keep_pattern`)."""
    return F.regexp_replace(_col(c), pattern, "")


def lower_full(c) -> Column:
    """Full Unicode lower-case mapping (İ gives i + U+0307; a word-final Σ gives ς)."""
    return F.lower(_col(c))


def clean_phone(c) -> Column:
    """Keep only numeric characters (category N), so '+1 555 x2' gives '15552'."""
    return keep_chars(c, PHONE_PATTERN)


def clean_country(c) -> Column:
    """Keep only letters and space separators."""
    return keep_chars(c, COUNTRY_PATTERN)


def clean_place(c) -> Column:
    """Keep only place-name characters: letters, separators, dashes and opening quotes."""
    return keep_chars(c, PLACE_PATTERN)


def clean_address(c) -> Column:
    """Keep place-name characters plus numbers, '&', the ASCII apostrophe and ','."""
    return keep_chars(c, ADDRESS_PATTERN)


def collapse_spaces(c) -> Column:
    """Replace every run of space separators (category Z) with one U+0020; tabs are not Z."""
    return F.regexp_replace(_col(c), SEPARATOR_RUN, " ")


def trim_spaces(c) -> Column:
    """Remove U+0020 from both ends; no-break spaces, tabs and newlines stay."""
    return F.trim(_col(c))
