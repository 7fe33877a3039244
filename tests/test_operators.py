"""Keyed, set, shard, ordering and layout operators on small hand-made inputs,
including the classic keyed-collection examples and their edge cases."""

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.operators import joins, keyed, layout, ordering, sets, shards


def ints(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def pairs(spark, items, shard=None):
    if shard is None:
        return spark.createDataFrame(items, "k string, v int")
    return spark.createDataFrame(items, "k string, v int, shard int")


def test_map_and_filter(spark):
    df = ints(spark, [7, 10, 13, 18])
    assert [r.d for r in keyed.project(df, d=F.col("v") * 2).collect()] == [14, 20, 26, 36]
    assert [r.v for r in keyed.filter_rows(df, F.col("v") % 2 != 0).collect()] == [7, 13]


def test_flatten_mixed(spark):
    df = spark.createDataFrame([(1, "[8,5]"), (2, "6"), (3, "[6,2]"), (4, "null"), (5, "[]")], "id int, j string")
    df = df.select("id", F.parse_json("j").alias("x"))
    out = keyed.flatten_mixed(df, "x", out="item").select(F.variant_get("item", "$", "int").alias("i"))
    assert sorted(r.i for r in out.collect()) == [2, 5, 6, 6, 8]


def test_conform_schema_casts(spark):
    df = spark.createDataFrame([("Ilse", 47)], "name string, age bigint")
    schema = StructType([StructField("name", StringType()), StructField("age", IntegerType())])
    assert keyed.conform_schema(df, schema).schema == schema


def test_group_by_expr(spark):
    df = ints(spark, [5, 8, 9, 12])
    got = {r.key: r.items for r in keyed.group_by_expr(df, F.col("v") % 2, F.col("v")).collect()}
    assert got == {0: [8, 12], 1: [5, 9]}
    words = spark.createDataFrame([("plum",), ("quince",), ("pear",), ("quark",)], "w string")
    got = {r.key: r.items for r in keyed.group_by_expr(words, F.substring("w", 1, 1), F.col("w")).collect()}
    assert got == {"p": ["pear", "plum"], "q": ["quark", "quince"]}


def test_group_reduce_combine(spark):
    df = pairs(spark, [("x", 2), ("x", 9), ("x", 4), ("y", 7), ("z", None)])
    groups = {r.k: sorted(r.values, key=lambda x: (x is None, x)) for r in keyed.group_by_key(df, ["k"], "v").collect()}
    assert groups == {"x": [2, 4, 9], "y": [7], "z": [None]}
    sums = {r.k: r.s for r in keyed.reduce_by_key(df, ["k"], s=F.sum("v")).collect()}
    assert sums == {"x": 15, "y": 7, "z": None}
    comb = {r.k: (r.total, r.n) for r in keyed.combine_by_key(df.where("v is not null"), ["k"], "v").collect()}
    assert comb == {"x": (15, 3), "y": (7, 1)}


def test_distinct(spark):
    assert sorted(r.v for r in keyed.distinct_rows(ints(spark, [4, 9, 9, 2, 4, 7])).collect()) == [2, 4, 7, 9]


def test_shard_aware_aggregation(spark):
    df = pairs(spark, [("x", 5, 0), ("x", 1, 0), ("y", 3, 0), ("x", 2, 1), ("x", 8, 1), ("y", 4, 1), ("y", 6, 1)], shard=True)
    shard = F.col("shard")
    agg = {r.k: r.value for r in shards.aggregate_by_key(df, ["k"], "v", shard, 0, "max", "sum").collect()}
    assert agg == {"x": 13, "y": 9}
    fold = {r.k: r.value for r in shards.fold_by_key(df, ["k"], "v", shard, 0).collect()}
    assert fold == {"x": 16, "y": 13}
    fold10 = {r.k: r.value for r in shards.fold_by_key(df, ["k"], "v", shard, 10).collect()}
    assert fold10 == {"x": 36, "y": 33}


def test_shard_reductions(spark):
    df = spark.createDataFrame([(9, 0), (3, 0), (5, 1), (6, 1), (1, 1)], "v int, shard int")
    shard = F.col("shard")
    assert {r.shard: r.m for r in shards.shard_reduce(df, "v", shard, "max", "m").collect()} == {0: 9, 1: 6}
    assert {r.shard: sorted(r.items) for r in shards.glom(df, "v", shard).collect()} == {0: [3, 9], 1: [1, 5, 6]}
    assert shards.sum_shard_maxima(df, "v", shard).first().total == 15
    assert sorted(r.v for r in shards.select_shard(df, 1, shard).collect()) == [1, 5, 6]


def test_physical_shards(spark):
    df = ints(spark, [3, 11, 5, 8]).repartition(2)
    total = shards.sum_shard_maxima(df, "v").first().total
    maxima = [r.max_v for r in shards.shard_reduce(df, "v").collect()]
    assert total == sum(maxima) and 11 in maxima


def test_joins_and_cogroup(spark):
    left = pairs(spark, [("k", 7), ("m", 1), ("p", 4)]).withColumnRenamed("v", "lv")
    right = pairs(spark, [("k", 3), ("k", 8), ("m", 6), ("t", 2)]).withColumnRenamed("v", "rv")
    inner = sorted(map(tuple, joins.inner_join(left, right, ["k"]).collect()))
    assert inner == [("k", 7, 3), ("k", 7, 8), ("m", 1, 6)]
    lj = sorted(map(tuple, joins.left_join(left, right, ["k"]).collect()), key=repr)
    assert ("p", 4, None) in lj and len(lj) == 4
    rj = sorted(map(tuple, joins.right_join(left, right, ["k"]).collect()), key=repr)
    assert ("t", None, 2) in rj and len(rj) == 4
    cg = {r.k: (sorted(r.lefts), sorted(r.rights)) for r in keyed.cogroup(left, right, "k", "lv", "rv").collect()}
    assert cg == {"k": ([7], [3, 8]), "m": ([1], [6]), "p": ([4], []), "t": ([], [2])}


def test_null_keys_match_in_keyed_joins(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, lv int")
    right = spark.createDataFrame([(None, 3)], "k string, rv int")
    assert [tuple(r) for r in joins.inner_join(left, right, ["k"]).collect()] == [(None, 1, 3)]


def test_enrichment_keeps_every_fact(spark):
    facts = spark.createDataFrame([("1", "01", 2), ("2", "02", 3), ("3", "09", 1)], "id string, pid string, amount int")
    lines = spark.createDataFrame([(1, "01", "pen"), (2, "02", "ink"), (3, "02", "pad"), (4, "03", "cap")],
                                  "line_id int, pid string, pname string")
    lookup = joins.unique_lookup(lines, "pid", "pname", "line_id")
    expected = [("1", "pen", 2), ("2", "pad", 3), ("3", None, 1)]
    for enriched in (joins.enrich_broadcast(facts, lookup, "pid"), joins.enrich_shuffle(facts, lookup, "pid"),
                     joins.enrich_broadcast(facts, lookup, "pid", max_bytes=1)):
        assert sorted(tuple(r) for r in enriched.select("id", "pname", "amount").collect()) == expected


def test_broadcast_only_under_the_measured_size(spark):
    df = spark.createDataFrame([("x" * 100,)] * 10, "s string")
    rows, size = joins.measured_bytes(df)
    assert rows == 10 and size >= 1000
    assert joins.broadcast_if_small(df, size)[1] and not joins.broadcast_if_small(df, size - 1)[1]


def test_set_operations(spark):
    left, right = ints(spark, [3, 8, 14, 15, 21]), ints(spark, [8, 9, 15, 30])
    assert sorted(r.v for r in sets.intersection(left, right).collect()) == [8, 15]
    assert sets.union_all(left, right).count() == 9
    assert sorted(r.v for r in sets.subtract(left, right).collect()) == [3, 14, 21]
    dups = ints(spark, [1, 1, 6, 6, None])
    assert sorted(r.v for r in sets.subtract(dups, ints(spark, [1, None])).collect()) == [6, 6]


def test_zip_pairs_by_position(spark):
    left, right = ints(spark, [3, 8, 14, 15]), ints(spark, [2, 9, 11, 30])
    zipped = sets.zip_rows(left, right, ["v"], ["v"]).orderBy("pos").collect()
    assert [(r.left_v, r.right_v) for r in zipped][-2:] == [(14, 11), (15, 30)]
    try:
        sets.zip_rows(left, ints(spark, [1]), ["v"], ["v"])
        raise AssertionError("unequal lengths must raise")
    except ValueError:
        pass


def test_positions_are_dense_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x"))
    ranked = ordering.with_positions(df, [F.col("x")], partitions=7).collect()
    assert sorted(r.pos for r in ranked) == list(range(1, 1001))
    assert all(r.pos == r.x + 1 for r in ranked)


def test_text_sort_and_top_n(spark):
    keys = spark.createDataFrame([("3",), ("25",), ("4",)], "k string")
    assert [r.k for r in ordering.sort_by(keys, "k").collect()] == ["25", "3", "4"]
    top = ordering.top_n(ints(spark, [5, 1, 9, 7, 3]), 3, [F.col("v").desc()]).collect()
    assert [(r.rank, r.v) for r in top] == [(1, 9), (2, 7), (3, 5)]


def test_sampling(spark):
    df = spark.range(1, 10001).withColumnRenamed("id", "k")
    kept = ordering.keyed_sample(df, "k", 0.4, 1)
    assert kept.count() == ordering.keyed_sample(df, "k", 0.4, 1).count()
    assert 3700 < kept.count() < 4300
    sample = ordering.sample_rows(ints(spark, list(range(1, 11))), 0.4, 1)
    assert {r.v for r in sample.collect()} <= set(range(1, 11))


def test_preview_takes_first_rows(spark):
    df = ints(spark, list(range(30, 0, -1)))
    assert [r.v for r in ordering.preview(df, 5, [F.col("v")]).collect()] == [1, 2, 3, 4, 5]


def test_layout(spark):
    df = ints(spark, [2, 5, 6, 9])
    placed = layout.hash_partition(df, 2, ["v"])
    assert placed.rdd.getNumPartitions() == 2
    six = spark.createDataFrame([(i,) for i in range(1, 7)], "v int").repartition(3)
    assert layout.compact(six, 2).rdd.getNumPartitions() == 2
    assert layout.compact(six, 7).rdd.getNumPartitions() == 3
    assert layout.rebalance(six, 7).rdd.getNumPartitions() == 7
    buckets = layout.place_by_id(df.withColumn("b", F.col("v") % 2), 2, "b")
    per_part = buckets.select("v", F.spark_partition_id().alias("p")).collect()
    assert all(r.p == r.v % 2 for r in per_part)


def test_persist_and_checkpoint(spark):
    base = keyed.project(ints(spark, [2, 6, 7, 10]), v=F.col("v") + 1)
    shared = layout.persist_shared(base)
    try:
        assert sorted(r.v for r in shared.collect()) == [3, 7, 8, 11]
        assert sorted(r.v + 1 for r in shared.collect()) == [4, 8, 9, 12]
    finally:
        shared.unpersist()
    saved = layout.checkpoint_table(base)
    assert sorted(r.v + 2 for r in saved.collect()) == [5, 9, 10, 13]


def test_exists_and_last_value_lookups(spark):
    from quarry.operators import joins as j

    table = spark.createDataFrame([(1, 5, 1), (1, 7, 2)], "key int, value int, seq int")
    keys = spark.createDataFrame([(1,), (2,)], "key int")
    flags = {r.key: r.found for r in j.flag_exists(keys, table, ["key"]).collect()}
    assert flags == {1: True, 2: False}
    values = {r.key: r.value for r in j.lookup_last(keys, table, ["key"], "value", "seq").collect()}
    assert values == {1: 7, 2: 0}


def test_rows_from_a_local_collection(spark):
    from quarry.sources.tables import from_rows

    df = from_rows(spark, [(1, "a"), (2, "b")], ["id", "name"], slices=2)
    assert df.columns == ["id", "name"] and df.rdd.getNumPartitions() == 2


def test_read_json_lines_and_documents(spark, scratch_dir):
    from quarry.sources.json_files import read_json

    # People invented for this test.
    with open(f"{scratch_dir}/people.json", "w", encoding="utf-8") as fh:
        fh.write('{"name":"Ilse","age":47}\n{"name":"Okoro","age":61}\n{"name":"Wen","age":35}\n{"name":\n')
    people = read_json(spark, f"{scratch_dir}/people.json", "name string, age int, _corrupt_record string")
    rows = people.collect()
    assert sorted((r.name, r.age) for r in rows if r._corrupt_record is None) == [
        ("Ilse", 47), ("Okoro", 61), ("Wen", 35)]
    assert sum(r._corrupt_record is not None for r in rows) == 1
    with open(f"{scratch_dir}/doc.json", "w", encoding="utf-8") as fh:
        fh.write('{\n  "name": "李四",\n  "age": 30\n}\n')
    doc = read_json(spark, f"{scratch_dir}/doc.json", "name string, age int", multi_line=True).collect()
    assert [(r.name, r.age) for r in doc] == [("李四", 30)]


def test_change_statements():
    from quarry.sources import jdbc

    merge = jdbc.merge_statement("products", "stage", ["pid"], ["pname", "price_cents"])
    assert merge.startswith("MERGE INTO products t USING stage s ON t.pid = s.pid")
    assert "WHEN MATCHED AND s.op = 'delete' THEN DELETE" in merge
    assert "WHEN NOT MATCHED AND s.op <> 'delete' THEN INSERT (pid, pname, price_cents)" in merge
    mysql = jdbc.mysql_change_statements("products", "stage", ["pid"], ["pname"])
    assert mysql[0] == "DELETE t FROM products t JOIN stage s ON t.pid = s.pid WHERE s.op = 'delete'"
    assert mysql[1] == "UPDATE products t JOIN stage s ON t.pid = s.pid SET t.pname = s.pname WHERE s.op <> 'delete'"
    assert mysql[2] == ("INSERT INTO products (pid, pname) SELECT s.pid, s.pname FROM stage s LEFT JOIN products t ON t.pid = s.pid "
                        "WHERE s.op <> 'delete' AND t.pid IS NULL")


def test_a_finished_table_is_renamed_as_its_database_asks():
    from quarry.sources import jdbc

    assert jdbc.rename_statement("jdbc:postgresql://db/x", "a", "b") == "ALTER TABLE a RENAME TO b"
    assert jdbc.rename_statement("jdbc:mysql://db/x", "a", "b") == "RENAME TABLE a TO b"
    assert jdbc.rename_statement("jdbc:sqlserver://db", "a", "b") == "EXEC sp_rename 'a', 'b'"


def test_latest_changes_per_key(spark):
    from quarry.sources import jdbc

    changes = spark.createDataFrame(
        [(1, "insert", "a", "x", 5), (2, "update", "a", "y", None), (3, "delete", "b", None, None),
         (4, "insert", "b", "z", 7)],
        "change_seq long, op string, pid string, pname string, price_cents long",
    )
    last = {r.pid: (r.op, r.pname, r.price_cents)
            for r in jdbc.latest_changes(changes, ["pid"], "change_seq", ["pname", "price_cents"]).collect()}
    assert last == {"a": ("update", "y", None), "b": ("insert", "z", 7)}


def test_parse_records_error_policies(spark):
    import pytest as _pytest

    from quarry.operators.parse import parse_records

    lines = spark.createDataFrame([(1, "a\t5\t"), (2, "b\tx"), (3, "c")], "line_id int, line string")
    fields = [("name", 0, "string"), ("n", 1, "int")]
    kept = parse_records(lines, fields, "\t", 2)
    assert {r.line_id: r.reason for r in kept.collect()} == {
        1: None, 2: "n is not a 32-bit integer", 3: "fewer than 2 fields"}
    assert [(r.name, r.n) for r in parse_records(lines, fields, "\t", 2, "drop").collect()] == [("a", 5)]
    nulls = parse_records(lines, fields, "\t", 2, "null").orderBy("line_id").collect()
    assert [(r.name, r.n) for r in nulls] == [("a", 5), ("b", None), ("c", None)]
    with _pytest.raises(Exception, match="unparsable line"):
        parse_records(lines, fields, "\t", 2, "fail").collect()
    assert parse_records(lines.where("line_id = 1"), fields, "\t", 2, "fail").count() == 1


def test_chunked_groups_cover_the_whole_group(spark):
    hot = [("hot", i) for i in range(1000)] + [("cold", 1), ("cold", 1)]
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(hot)], "k string, v int, id int")
    rows = keyed.group_by_key_chunked(df, ["k"], "v", chunks=8, salt_by=["id"]).collect()
    hot_rows = [r for r in rows if r.k == "hot"]
    assert len(hot_rows) == 8 and max(len(r["values"]) for r in hot_rows) < 250
    assert sorted(v for r in hot_rows for v in r["values"]) == list(range(1000))
    assert sorted(v for r in rows if r.k == "cold" for v in r["values"]) == [1, 1]


def test_json_records_and_members(spark):
    from quarry.operators.parse import parse_people

    bodies = [  # made-up people for the test
        '{"name":" Ann ","age":31}', '\t{"name":"Bo","age":31.0}\n', '{"name":"Cy","age":"42"}',
        '{"name":"Di","age":31.5}', '{"name":5,"age":true}', '{"name":"Ed"', "[1,2]", "", "null",
        '{"name":"Fa","age":99999999999}', '{"name":"Gu","age":" 7"}',
    ]
    df = spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string")
    got = {r.line_id: (r.name, r.age, r.reason is None) for r in parse_people(df).collect()}
    assert got == {
        0: (" Ann ", 31, True), 1: ("Bo", 31, True), 2: ("Cy", 42, True), 3: ("Di", None, True),
        4: (None, None, True), 5: (None, None, False), 6: (None, None, False), 7: (None, None, False),
        8: (None, None, False), 9: ("Fa", None, True), 10: ("Gu", None, True),
    }
