"""Text expressions: Java-compatible splitting, field access, prefixes,
UTF-16 measures and record formatting.

Java's ``String.split`` keeps leading and interior empty tokens but drops
trailing ones; an empty input gives one empty token and an input made only
of delimiters gives none.  Spark's ``split`` keeps trailing empty tokens, so
both helpers below trim them first.  Word counts, field-count thresholds and
fields indexed from the end all depend on this.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col

# Phone-number prefix to output bucket; every other prefix goes to bucket 0.
PHONE_PREFIX_BUCKETS: dict[str, int] = {"136": 1, "137": 2, "138": 3, "139": 4}

_REGEX_META = set("\\^$.|?*+()[]{}")


def _quote_char(ch: str) -> str:
    return "\\" + ch if ch in _REGEX_META else ch


def split_fields(s, delimiter: str = " ") -> Column:
    """Split on a one-character literal delimiter with Java's semantics.

    ``"a b  "`` gives ``[a, b]``; ``" a  b"`` gives ``["", a, "", b]``;
    ``""`` gives ``[""]`` and ``"  "`` gives ``[]``.
    """
    if len(delimiter) != 1:
        raise ValueError("split_fields takes a one-character delimiter; use split_regex otherwise")
    c = as_col(s)
    trimmed = F.rtrim(c, F.lit(delimiter))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _quote_char(delimiter), -1))
    )


def split_regex(s, pattern) -> Column:
    """Split on a regular expression with Java's semantics.

    ``pattern`` is a string or a Column, so the delimiter may vary per row.
    Trailing empty tokens are dropped by slicing up to the last non-empty one.
    """
    c = as_col(s)
    parts = F.split(c, pattern if isinstance(pattern, Column) else F.lit(pattern), -1)
    # 1-based position, counted from the end, of the last non-empty token; 0 if none.
    from_end = F.array_position(F.transform(F.reverse(parts), lambda t: t != ""), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(parts) - from_end + 1)
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.slice(parts, F.lit(1), keep))


def field_at(fields, i: int) -> Column:
    """Zero-based field ``i``; negative ``i`` counts from the end (-1 is the last).

    Out-of-range positions give null instead of failing the task.
    """
    f = as_col(fields)
    if i >= 0:
        return F.get(f, i)
    return F.try_element_at(f, F.lit(i))


def prefix(s, n: int) -> Column:
    """The first ``n`` characters of ``s``."""
    return F.substring(as_col(s), 1, n)


def prefix_bucket(
    s, mapping: Mapping[str, int] | None = None, default: int = 0, width: int = 3
) -> Column:
    """Bucket of a text by its first ``width`` characters.

    Texts shorter than ``width`` and unknown prefixes go to ``default``.
    """
    mapping = PHONE_PREFIX_BUCKETS if mapping is None else mapping
    c = as_col(s)
    head = F.substring(c, 1, width)
    expr = None
    for key, bucket in mapping.items():
        cond = (F.length(c) >= width) & (head == key)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def matches_text(s, needle: str, mode: str = "contains") -> Column:
    """Literal, case-sensitive ``contains`` or ``startswith`` test."""
    c = as_col(s)
    if mode == "contains":
        return c.contains(needle)
    if mode == "startswith":
        return c.startswith(needle)
    raise ValueError(f"unknown mode {mode!r}")


def utf16_length(s) -> Column:
    """Length in UTF-16 code units (a character beyond U+FFFF counts 2); null gives 0."""
    return F.coalesce(
        (F.octet_length(F.encode(as_col(s), "UTF-16BE")) / 2).cast("int"), F.lit(0)
    )


def utf16_sort_key(s) -> Column:
    """A binary key whose byte order is the UTF-16 code unit order of ``s``.

    Spark compares strings by UTF-8 bytes, i.e. by code point, which puts
    characters beyond U+FFFF after U+E000..U+FFFF; UTF-16 puts them before.
    """
    return F.encode(as_col(s), "UTF-16BE")


def format_record(cols: Sequence, sep: str = "\t", null_text: str = "null") -> Column:
    """Join columns as text with ``sep``, writing ``null_text`` for nulls.

    Bare ``concat_ws`` skips nulls, which would shift the fields.
    """
    return F.concat_ws(
        sep, *[F.coalesce(as_col(c).cast("string"), F.lit(null_text)) for c in cols]
    )
