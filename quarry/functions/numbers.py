"""Strict text-to-integer parsing.

Java's ``Integer.parseInt`` accepts an optional sign followed by ASCII digits
and nothing else.  Spark's cast is looser: it trims white space, so
``" 12 "`` and ``"12\\n"`` would become 12.  The pattern below is checked
first; ``\\z`` (not ``$``) anchors at the true end of the text, because ``$``
also matches before a trailing line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def is_integer_text(s) -> Column:
    """True when ``s`` is an optional sign followed by ASCII digits only."""
    return as_col(s).rlike(INTEGER_TEXT)


def _parse(s, type_name: str) -> Column:
    c = as_col(s)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def parse_int(s) -> Column:
    """32-bit integer of ``s``, or null when it is not strict integer text or overflows."""
    return _parse(s, "int")


def parse_long(s) -> Column:
    """64-bit integer of ``s``, or null when it is not strict integer text or overflows."""
    return _parse(s, "bigint")
