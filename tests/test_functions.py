"""Column functions against plain-Python statements of their rules."""

import itertools

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.functions import (
    field_at,
    format_record,
    is_log_time,
    lenient_log_hour,
    log_day,
    log_hour,
    parse_int,
    parse_log_time,
    parse_long,
    prefix_bucket,
    split_fields,
    split_regex,
    utf16_length,
)
from quarry.functions.sql import register_sql_functions
from tests import brute


def one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_split_fields_examples(spark):
    df = one_column(spark, ["a b  ", " a  b", "", "  ", None])
    got = [r[0] for r in df.select(split_fields("s", " ")).collect()]
    assert got == [["a", "b"], ["", "a", "", "b"], [""], [], None]


def test_split_fields_matches_java_on_every_short_string(spark):
    alphabet = ["a", " ", "\n"]
    values = ["".join(p) for n in range(6) for p in itertools.product(alphabet, repeat=n)]
    df = one_column(spark, values)
    got = [r[0] for r in df.select(split_fields("s", " ")).collect()]
    assert got == [brute.java_split(v, " ") for v in values]


def test_split_on_tab_and_regex_meta(spark):
    df = one_column(spark, ["1\t2\t\t", "a|b|", "x.y"])
    assert [r[0] for r in df.select(split_fields("s", "\t")).collect()][0] == ["1", "2"]
    assert [r[0] for r in df.select(split_fields("s", "|")).collect()][1] == ["a", "b"]
    assert [r[0] for r in df.select(split_fields("s", ".")).collect()][2] == ["x", "y"]


@pytest.mark.parametrize("pattern", ["[ \t]+", ",", "\\.", "a*", " "])
def test_split_regex_matches_java(spark, pattern):
    values = ["a,,b,", "a.b", " a\t b \t", "", "   ", "abc", ",a", "x  y"]
    df = one_column(spark, values)
    got = [r[0] for r in df.select(split_regex("s", pattern)).collect()]
    assert got == [brute.java_split_regex(v, pattern) for v in values]


def test_field_access_front_and_back(spark):
    df = spark.createDataFrame([(["a", "b", "c"],)], "f array<string>")
    row = df.select(field_at("f", 0), field_at("f", 5), field_at("f", -1), field_at("f", -3), field_at("f", -4)).first()
    assert tuple(row) == ("a", None, "c", "a", None)


def test_strict_integers(spark):
    values = ["12", "+5", "-7", "007", " 12", "12 ", "12\n", "1.0", "", "x", "2147483647", "2147483648",
              "9223372036854775807", "9223372036854775808", "١٢", None]
    df = one_column(spark, values)
    got = df.select(parse_int("s"), parse_long("s")).collect()
    assert [r[0] for r in got] == [brute.strict_int(v) for v in values]
    assert [r[1] for r in got] == [brute.strict_int(v, brute.INT64) for v in values]


def test_utf16_length(spark):
    values = ["", "abc", "a😀", "é", "\r\t", None]
    got = [r[0] for r in one_column(spark, values).select(utf16_length("s")).collect()]
    assert got == [0, 3, 3, 2, 2, 0]


def test_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT utf16_length('a😀') AS a, utf16_length(NULL) AS b, utf16_length(123) AS c").first()
    assert tuple(row) == (3, 0, 3)
    spark.createDataFrame([(1, "a,,b,"), (2, "a.b"), (3, None), (4, "")], "id int, s string").createOrReplaceTempView("split_input")
    rows = spark.sql("SELECT i.id, t.pos, t.word FROM split_input i, LATERAL string_split(i.s, ',') t").collect()
    assert sorted(map(tuple, rows)) == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, "a.b"), (4, 0, "")]
    dots = spark.sql("SELECT t.* FROM split_input i, LATERAL string_split(i.s, '.') t WHERE i.id = 2").collect()
    assert dots == []


def test_log_times(spark):
    values = ["17/05/2015:10:05:03", "32/03/2025:00:00:00", "1/03/2025:00:00:00", "29/02/2024:23:59:59",
              "29/02/2025:23:59:59", "01/03/2025:24:00:00", "2025-03-01T00:00:00", "-", "01/03/2025:00:00:00x", None]
    got = one_column(spark, values).select(log_hour("s"), log_day("s"), parse_log_time("s"), is_log_time("s")).collect()
    for v, r in zip(values, got):
        t = brute.valid_time(v)
        assert r[0] == (v[11:13] if t else None)
        assert r[1] == (t.date() if t else None)
        assert r[2] == t
        assert bool(r[3]) == (t is not None)


def test_lenient_hours_roll_over(spark):
    values = ["17/05/2015:10:05:03", "1/3/2025:9:5:3", "31/03/2025:25:00:00", "32/03/2025:23:59:60",
              "01/03/2025:00:00:00 trailing", "-", "2025-03-01T00:00:00",
              "01/130000/2025:07:00:00", "01/01/12025:08:00:00", "01/01/0:09:00:00", "1/1/2025:3600000000013:00:00"]
    got = [r[0] for r in one_column(spark, values).select(lenient_log_hour("s")).collect()]
    assert got == ["10", "09", "01", "00", "00", None, None, "07", "08", "09", "13"]


def test_lenient_hours_follow_clock_changes(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = one_column(spark, ["30/03/2025:02:30:00", "30/03/2025:01:30:00"]).select(lenient_log_hour("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in got] == ["03", "01"]


def test_prefix_buckets(spark):
    values = ["13600000001", "13712345678", "138", "139x", "135", "13", "", " 136"]
    got = [r[0] for r in one_column(spark, values).select(prefix_bucket("s")).collect()]
    assert got == [1, 2, 3, 4, 0, 0, 0, 0]


def test_format_record_writes_null(spark):
    df = spark.createDataFrame([("1", None, 2)], "a string, b string, c int")
    assert df.select(format_record(["a", "b", "c"])).first()[0] == "1\tnull\t2"
    assert df.select(F.concat_ws("\t", "a", "b", "c")).first()[0] == "1\t2"


def _jdk_split(spark, s, pattern):
    # Pattern.split is String.split's regex path; a Java String would come back as a Python str.
    return list(spark._jvm.java.util.regex.Pattern.compile(pattern).split(s))


@pytest.mark.parametrize("pattern,literal", [(" ", " "), ("\t", "\t"), ("\\|", "|"), ("[ \t]+", None), ("a*", None), (",", ",")])
def test_splits_match_the_jdk(spark, pattern, literal):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = st.lists(st.text(alphabet="ab ,|\t\r😀", max_size=8), min_size=20, max_size=40)

    @settings(max_examples=3, deadline=None)
    @given(texts)
    def check(values):
        df = one_column(spark, values)
        column = split_fields("s", literal) if literal else split_regex("s", pattern)
        got = [r[0] for r in df.select(column).collect()]
        assert got == [_jdk_split(spark, v, pattern) for v in values]

    check()


def test_text_width_refuses_nested_values(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT text_width('a\U0001F600'), text_width(-12), text_width(NULL), text_width('')").first()
    assert tuple(row) == (3, 3, 0, 0)
    for arguments in ("array(1, 2)", "map('a', 1)", "named_struct('a', 1)", "1, 2", ""):
        with pytest.raises(PySparkException):
            spark.sql(f"SELECT text_width({arguments})").collect()
