"""String helpers: stripping, splitting and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the key parsers strip from both ends: space, tab, CR, LF.
KEY_STRIP = " \t\r\n"

# Whitespace that separates tokens: space, tab, CR, LF, vertical tab, form feed.
WHITESPACE_CLASS = "[ \\t\\r\\n\\x0B\\f]"
TOKEN_PATTERN = "[^ \\t\\r\\n\\x0B\\f]+"

# A decimal number, optionally signed, with optional exponent; or unsigned NaN in any case.
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
NAN_PATTERN = "^[nN][aA][nN]$"


def strip_key(c: Column) -> Column:
    return F.btrim(c, F.lit(KEY_STRIP))


def segments(c: Column, sep: str = "/") -> Column:
    """Split on a literal separator, keeping empty and trailing pieces."""
    return F.split(c, "[" + sep + "]", -1)


def is_decimal(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN) | c.rlike(NAN_PATTERN)


def parse_decimal(c: Column) -> Column:
    """A decimal token as a double; NULL for anything else ('inf', '1d', '-')."""
    return F.when(is_decimal(c), c.try_cast("double"))


def tokens(c: Column) -> Column:
    """Runs of non-whitespace, in order."""
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)
