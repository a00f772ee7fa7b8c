"""Parsing of numbers that arrive as text.

Probes and visit files carry numbers as strings, quoted or bare, sometimes
with stray spaces and sometimes as junk ("NaN", "xxxxxx", a letter O for a
zero). A value counts as a whole number when, after surrounding white space,
it is ASCII digits with an optional leading minus and fits the target type.
Everything else becomes null, so bad rows can be filtered or quarantined
instead of failing the job under ANSI casts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, an optional minus, ASCII digits, optional white space.
WHOLE_NUMBER_PATTERN = r"^\s*-?[0-9]+\s*\z"


def _col(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _parsed(col, type_name: str) -> Column:
    # The pattern fixes the accepted form; Spark's cast then skips the
    # surrounding white space itself and returns null on overflow. A match
    # test plus a cast costs less than extracting the digits as a group.
    c = _col(col)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast(type_name))


def whole_number(col) -> Column:
    """The text as a 64-bit integer, or null when it is not a whole number."""
    return _parsed(col, "bigint")


def int32(col) -> Column:
    """The text as a 32-bit integer, or null when it does not parse or fit."""
    return _parsed(col, "int")


def is_whole_number(col) -> Column:
    """True when ``whole_number(col)`` is not null; never null itself."""
    return whole_number(col).isNotNull()
