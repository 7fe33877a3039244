"""Keyed and set operators against the RDD operators they stand for, on
generated inputs with repeats and null keys."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import keyed, sets

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "é", "😀"]))
pairs = st.lists(st.tuples(keys, st.integers(-5, 5)), max_size=12)
values = st.lists(st.one_of(st.none(), st.integers(0, 4)), max_size=10)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, ddl):
    return spark.createDataFrame(rows, ddl)


@SETTINGS
@given(pairs)
def test_reduce_and_group_match_rdd(spark, rows):
    df = frame(spark, rows, "k string, v int")
    rdd = spark.sparkContext.parallelize(rows, 3)
    sums = {r.k: r.s for r in keyed.reduce_by_key(df, ["k"], s=F.sum("v")).collect()}
    assert sums == dict(rdd.reduceByKey(lambda a, b: a + b).collect())
    groups = {r.k: Counter(r.values) for r in keyed.group_by_key(df, ["k"], "v").collect()}
    assert groups == {k: Counter(v) for k, v in rdd.groupByKey().mapValues(list).collect()}


@SETTINGS
@given(pairs, pairs)
def test_cogroup_and_joins_match_rdd(spark, left, right):
    lf = frame(spark, left, "k string, lv int")
    rf = frame(spark, right, "k string, rv int")
    lr, rr = spark.sparkContext.parallelize(left, 2), spark.sparkContext.parallelize(right, 2)
    got = {r.k: (Counter(r.lefts), Counter(r.rights)) for r in keyed.cogroup(lf, rf, "k", "lv", "rv").collect()}
    want = {k: (Counter(a), Counter(b)) for k, (a, b) in lr.cogroup(rr).collect()}
    assert got == want
    from quarry.operators import joins

    inner = Counter(tuple(r) for r in joins.inner_join(lf, rf, ["k"]).collect())
    assert inner == Counter((k, a, b) for k, (a, b) in lr.join(rr).collect())
    left_rows = Counter(tuple(r) for r in joins.left_join(lf, rf, ["k"]).collect())
    assert left_rows == Counter((k, a, b) for k, (a, b) in lr.leftOuterJoin(rr).collect())


@SETTINGS
@given(values, values)
def test_set_operations_match_rdd(spark, left, right):
    lf = frame(spark, [(v,) for v in left], "v int")
    rf = frame(spark, [(v,) for v in right], "v int")
    lr, rr = spark.sparkContext.parallelize(left, 2), spark.sparkContext.parallelize(right, 2)
    assert Counter(r.v for r in sets.subtract(lf, rf).collect()) == Counter(lr.subtract(rr).collect())
    assert Counter(r.v for r in sets.intersection(lf, rf).collect()) == Counter(lr.intersection(rr).collect())
    assert Counter(r.v for r in sets.union_all(lf, rf).collect()) == Counter(lr.union(rr).collect())
    assert Counter(r.v for r in keyed.distinct_rows(lf).collect()) == Counter(lr.distinct().collect())
