"""SQL registrations of the text functions.

All are SQL functions (no Python), so queries that call them stay inside
the JVM and are optimised like any other expression:

* ``utf16_length(s)`` returns the UTF-16 code-unit length; null gives 0.
* ``text_width(v)`` returns the same for a value of any plain type, such as a number.  It
  refuses nested values: a struct or map when the query is analysed, an array when one is met.
* ``string_split(s, pattern)`` is a table function giving ``(pos, word)``,
  one row per token of ``s`` split on the regular expression ``pattern``
  with Java's semantics (leading empty token kept, trailing ones dropped,
  an empty text gives one empty token, a null text gives no rows).  Use it
  with ``LATERAL``: ``SELECT t.* FROM lines, LATERAL string_split(line, ',') t``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

UTF16_LENGTH_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION utf16_length(s STRING)
RETURNS INT
RETURN coalesce(CAST(octet_length(encode(s, 'UTF-16BE')) / 2 AS INT), 0)
"""

TEXT_WIDTH_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION text_width(v VARIANT)
RETURNS INT
RETURN CASE
  WHEN startswith(schema_of_variant(v), 'ARRAY') OR startswith(schema_of_variant(v), 'OBJECT')
    THEN raise_error('text_width takes no nested values')
  ELSE coalesce(CAST(octet_length(encode(CAST(v AS STRING), 'UTF-16BE')) / 2 AS INT), 0)
END
"""

STRING_SPLIT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION string_split(s STRING, pattern STRING)
RETURNS TABLE (pos INT, word STRING)
RETURN
  SELECT pos, col AS word
  FROM posexplode(
    CASE
      WHEN s = '' THEN array('')
      ELSE slice(
        split(s, pattern, -1), 1,
        CASE
          WHEN array_position(transform(reverse(split(s, pattern, -1)), t -> t != ''), true) = 0
            THEN 0
          ELSE size(split(s, pattern, -1))
               - array_position(transform(reverse(split(s, pattern, -1)), t -> t != ''), true) + 1
        END)
    END)
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``utf16_length``, ``text_width`` and ``string_split`` for this session."""
    spark.sql(UTF16_LENGTH_SQL)
    spark.sql(TEXT_WIDTH_SQL)
    spark.sql(STRING_SPLIT_SQL)
