"""Parsers for the raw line tables.

Each parser keeps every input row and adds typed columns plus ``reason``:
null for a row that parses, else a short text saying why it does not.
``valid`` and ``rejected`` split the two; a job writes the rejected rows to
a quarantine table instead of failing on them.  All parsing is built-in
column expressions, evaluated in one narrow stage next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_int, parse_long
from quarry.functions.text import field_at, split_fields
from quarry.functions.timefmt import log_instant


def valid(parsed: DataFrame) -> DataFrame:
    """Rows that parsed, without the ``reason`` column."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame, table: str, key: str = "line_id", raw: str = "line") -> DataFrame:
    """Rows that did not parse: ``table, line_id, reason, line``."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table"), F.col(key).alias("line_id"), "reason", F.col(raw).alias("line")
    )


def _reasons(*pairs: tuple[Column, str]) -> Column:
    expr = None
    for cond, text in pairs:
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


_PARSERS = {
    "string": (lambda raw: raw, None),
    "int": (parse_int, "is not a 32-bit integer"),
    "long": (parse_long, "is not a 64-bit integer"),
}

Field = tuple[str, int, str]  # (name, position, type); negative positions count from the end


def parse_records(lines: DataFrame, fields: Sequence[Field], sep: str, min_fields: int,
                  on_error: str = "quarantine", line: str = "line") -> DataFrame:
    """Positional records from delimited lines.

    Each line is split on the one-character ``sep`` with Java's rules; a
    line is valid with at least ``min_fields`` fields and every typed field
    parsing strictly (``int``: 32-bit, ``long``: 64-bit, optional sign and
    ASCII digits only).  ``on_error`` decides what happens to other lines:

    * ``"quarantine"``: keep every row and add ``reason`` (null when valid);
    * ``"drop"``: keep valid rows only;
    * ``"null"``: keep every row, with nulls where a field does not parse;
    * ``"fail"``: raise on the first invalid row.
    """
    split = lines.withColumn("_f", split_fields(line, sep))
    values, checks = [], [(F.size("_f") < min_fields, f"fewer than {min_fields} fields")]
    for name, pos, kind in fields:
        parse, problem = _PARSERS[kind]
        value = parse(field_at("_f", pos))
        values.append(value.alias(name))
        if problem:
            checks.append((value.isNull(), f"{name} {problem}"))
    reason = _reasons(*checks)
    parsed = split.select(*lines.columns, *values, reason.alias("reason"))
    if on_error == "quarantine":
        return parsed
    if on_error == "drop":
        return valid(parsed)
    if on_error == "null":
        return parsed.drop("reason")
    if on_error == "fail":
        # A filter condition is always evaluated; a projected column could be pruned.
        ok = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unparsable line: "), F.col("reason")))
        )
        return parsed.where(ok).drop("reason")
    raise ValueError(f"unknown on_error {on_error!r}")


def parse_orders(lines: DataFrame) -> DataFrame:
    """Order lines ``order_id<TAB>pid<TAB>amount``.

    Valid with three or more fields (trailing empty fields dropped) and an
    amount that is a strict 32-bit integer.  Ids stay text: ``000123`` and
    ``123`` are different products.  Adds ``id, pid, amount_text, amount,
    reason``.
    """
    fields = [("id", 0, "string"), ("pid", 1, "string"), ("amount_text", 2, "string"), ("amount", 2, "int")]
    return parse_records(lines, fields, "\t", 3)


def valid_orders(lines: DataFrame) -> DataFrame:
    """``line_id, id, pid, amount, amount_text`` of the order lines that parse."""
    return valid(parse_orders(lines)).select("line_id", "id", "pid", "amount", "amount_text")


def parse_products(lines: DataFrame) -> DataFrame:
    """Product catalog lines ``pid<TAB>pname``; valid with two or more fields."""
    return parse_records(lines, [("pid", 0, "string"), ("pname", 1, "string")], "\t", 2)


def valid_products(lines: DataFrame) -> DataFrame:
    """``line_id, pid, pname`` of every catalog line that parses, repeats kept."""
    return valid(parse_products(lines)).select("line_id", "pid", "pname")


def parse_flow(lines: DataFrame) -> DataFrame:
    """Subscriber traffic lines, tab-separated and of variable width.

    The phone is field 1 as written; upload and download are the third-last
    and second-last fields, counted after trailing empty fields are dropped.
    Valid with six or more fields and both volumes strict 64-bit integers.
    Adds ``phone, up, down, total, reason``.
    """
    fields = [("phone", 1, "string"), ("up", -3, "long"), ("down", -2, "long")]
    parsed = parse_records(lines, fields, "\t", 6)
    return parsed.withColumn("total", F.try_add("up", "down")).select(
        *lines.columns, "phone", "up", "down", "total", "reason"
    )


def valid_flow(lines: DataFrame) -> DataFrame:
    """``line_id, phone, up, down, total`` of the traffic lines that parse."""
    return valid(parse_flow(lines)).select("line_id", "phone", "up", "down", "total")


def parse_hits(lines: DataFrame) -> DataFrame:
    """Site-hit lines ``count url``; valid with two or more fields and a strict 64-bit count."""
    return parse_records(lines, [("hits", 0, "long"), ("site", 1, "string")], " ", 2)


def valid_hits(lines: DataFrame) -> DataFrame:
    """``line_id, hits, site`` of the site-hit lines that parse."""
    return valid(parse_hits(lines)).select("line_id", "hits", "site")


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Web server log lines with typed fields.

    Valid with twelve or more fields, a real time with its zone and a status of
    three digits.  Adds ``requested_at`` (the instant), ``client``, ``method``,
    ``url``, ``status``, ``bytes``, ``referrer``, ``agent`` and ``reason``.  A size that is no
    64-bit number and the referrer ``-`` become null.
    """
    split = lines.withColumn("_f", split_fields("line", " "))
    time, zone, status, size = (field_at("_f", i) for i in (3, 4, 8, 9))
    ahead = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 4, 2).try_cast("int")
    ahead = F.when(zone.startswith("-"), -ahead).otherwise(ahead)
    requested_at = F.timestamp_micros(F.unix_micros(log_instant(time)) - ahead.cast("long") * 60_000_000)
    reason = _reasons(
        (F.size("_f") < 12, "fewer than 12 fields"),
        (log_instant(time).isNull(), "no such time"),
        (~zone.rlike(r"^[+-]([01][0-9]|2[0-3])[0-5][0-9]\z"), "no such zone"),
        (~status.rlike(r"^[0-9]{3}\z"), "status is not three digits"),
    )
    return split.select(
        *lines.columns, requested_at.alias("requested_at"), field_at("_f", 0).alias("client"), field_at("_f", 5).alias("method"),
        field_at("_f", 6).alias("url"), status.try_cast("int").alias("status"),
        F.when(size.rlike(r"^[0-9]+\z"), size.try_cast("bigint")).alias("bytes"),
        F.nullif(field_at("_f", 10), F.lit("-")).alias("referrer"),
        F.array_join(F.slice("_f", 12, F.greatest(F.size("_f"), F.lit(1))), " ").alias("agent"), reason.alias("reason"))


_INTEGER_VARIANTS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _json_member_type(v: Column, member: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{member}", "variant"))


def json_object(body) -> Column:
    """The body parsed as a variant when it is exactly one JSON object, else null.

    The parser stops at the end of the first value.  Only a single value is
    valid both as the element of a list and as the member of an object.
    """
    b = body if isinstance(body, Column) else F.col(body)
    v = F.try_parse_json(b)
    stripped = F.trim(b, F.lit(" \t\r\n"))  # the four white-space characters JSON allows
    is_object = (
        stripped.startswith("{")
        & stripped.endswith("}")
        & F.schema_of_variant(v).startswith("OBJECT")
        & F.try_parse_json(F.concat(F.lit("["), b, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"r":'), b, F.lit("}"))).isNotNull()
    )
    return F.when(is_object, v)


def json_string_member(v: Column, member: str) -> Column:
    """A member's text when it is a JSON string, else null."""
    return F.when(
        _json_member_type(v, member) == "STRING", F.variant_get(v, f"$.{member}", "string")
    )


def json_int_member(v: Column, member: str) -> Column:
    """A member as a 32-bit integer.

    Accepts a JSON number with an integral value (``31`` or ``31.0``) or a
    string of an optional sign and ASCII digits; anything else, fractions and
    out-of-range values give null.
    """
    kind = _json_member_type(v, member)
    as_double = F.try_variant_get(v, f"$.{member}", "double")
    integral = (as_double == F.floor(as_double)) & as_double.between(-2147483648, 2147483647)
    return (
        F.when(kind.isin(_INTEGER_VARIANTS), F.try_variant_get(v, f"$.{member}", "int"))
        .when(
            kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"),
            F.when(integral, as_double.cast("int")),
        )
        .when(kind == "STRING", parse_int(F.variant_get(v, f"$.{member}", "string")))
    )


def json_long_member(v: Column, member: str) -> Column:
    """A member written as an integer within 64 bits, else null."""
    return F.when(_json_member_type(v, member).isin(_INTEGER_VARIANTS), F.try_variant_get(v, f"$.{member}", "bigint"))


def parse_people(lines: DataFrame, body: str = "body") -> DataFrame:
    """JSON lines of people bound to ``name string, age int``.

    A body is a record when it is exactly one JSON object; ``name`` must be
    a JSON string and ``age`` an integral number or digit string, else they
    are null.  Adds ``doc`` (the parsed variant), ``name``, ``age``, ``reason``.
    """
    parsed = lines.withColumn("doc", json_object(body))
    return parsed.select(
        *lines.columns,
        "doc",
        json_string_member(F.col("doc"), "name").alias("name"),
        json_int_member(F.col("doc"), "age").alias("age"),
        F.when(F.col("doc").isNull(), F.lit("not one JSON object")).alias("reason"),
    )
