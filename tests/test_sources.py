"""Text folders: lines round-trip exactly, file names tag lines, and the
jobs' parsers give the same answers on files as on the line tables."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from quarry.operators.parse import valid_orders
from quarry.plans import access_log, words
from quarry.plans.words import count_words
from quarry.sources.tables import read_table
from quarry.sources.text_files import read_lines, read_tagged, write_delimited, write_lines
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import tables

ODD = tables("odd")


def write_files(folder, table):
    """Write a line table back out as the text files its file names name."""
    by_file = defaultdict(list)
    for r in sorted(brute.rows(ODD, table), key=lambda r: r["line_id"]):
        by_file[r["file_name"]].append(r["line"])
    os.makedirs(folder, exist_ok=True)
    for name, lines in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    return by_file


def test_lines_round_trip_with_file_names_and_order(spark, scratch_dir):
    by_file = write_files(scratch_dir, "word_lines")
    rows = read_lines(spark, scratch_dir, with_order=True).orderBy("seq").collect()
    got = defaultdict(list)
    for r in rows:
        got[r.file_name].append(r.line)
    assert dict(got) == dict(by_file)


def test_word_count_on_a_text_folder(spark, scratch_dir):
    write_files(scratch_dir, "word_lines")
    counts = count_words(read_lines(spark, scratch_dir))
    assert_same_rows(counts.collect(), list(brute.word_counts(ODD).items()))


def test_tagged_folder_of_orders_and_products(spark, scratch_dir):
    write_files(scratch_dir, "order_file_lines")
    write_files(scratch_dir, "product_file_lines")
    tagged = read_tagged(spark, scratch_dir, ["order", "product"])
    kinds = {r.tag for r in tagged.select("tag").distinct().collect()}
    assert kinds == {"order", "product"}
    got = valid_orders(tagged.where("tag = 'order'").withColumn("line_id", F.lit(0)))
    assert_same_rows(got.select("id", "pid", "amount").collect(),
                     [(o["id"], o["pid"], o["amount"]) for o in brute.orders(ODD)])


def test_writers_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("a\r", 1, None), ("b", 2, "x")], "s string, n int, t string")
    write_lines(df, "s", f"{scratch_dir}/lines")
    back = [r.line for r in read_lines(spark, f"{scratch_dir}/lines").collect()]
    assert sorted(back) == ["a\r", "b"]
    write_delimited(df, ["s", "n", "t"], f"{scratch_dir}/records")
    back = sorted(r.line for r in read_lines(spark, f"{scratch_dir}/records").collect())
    assert back == ["a\r\t1\tnull", "b\t2\tx"]


def test_jobs_read_text_folders_like_tables(spark, scratch_dir):
    d = tables("odd")
    for name, job in (("word_lines", words.word_count), ("access_log_lines", access_log.hourly_hits)):
        write_files(f"{scratch_dir}/{name}", name)
        assert_same_rows(job(spark, scratch_dir).collect(), job(spark, d).collect())
    assert_same_rows(words.text_search_index(spark, scratch_dir).collect(), brute.text_search_index(d))
    lines = read_table(spark, scratch_dir, "word_lines")
    assert lines.select("line_id").distinct().count() == len(brute.rows(d, "word_lines"))
