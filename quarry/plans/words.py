"""Text-file jobs: word counts, top words, words by initial, a search index, the SQL
length and split functions, and file compaction and rebalancing.

A word is a token of a line split on single spaces with Java's rules: the
empty token counts, case and every other character are kept as they are.
Counting is ``explode`` plus ``groupBy``: the tokens of a task are combined
before the shuffle, so a very frequent word moves one row per task.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from quarry.functions.sql import register_sql_functions
from quarry.functions.text import split_fields, utf16_sort_key
from quarry.operators import layout, ordering
from quarry.plans._common import quoted, temp_view
from quarry.plans._sql import java_split
from quarry.session import run_folder
from quarry.sources.tables import WORDS, read_table
from quarry.sources.text_files import write_delimited

SPLIT_PATTERN = "[ \t]+"  # default delimiter of the SQL split: runs of spaces and tabs


def tokens(lines: DataFrame) -> DataFrame:
    """One row per space-separated token: ``word``."""
    return lines.select(F.explode(split_fields("line", " ")).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """``word, n`` over the lines."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Occurrences of every word, written as ``word<TAB>n`` text."""
    folder = run_folder(spark, "word_count", out)
    counts = layout.save_table(count_words(read_table(spark, tables_dir, WORDS).select("line")), f"{folder}/rows")
    write_delimited(counts, ["word", "n"], f"{folder}/counts", sep="\t")
    return counts


def top_words(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most frequent words, ties by word in UTF-16 order."""
    counts = count_words(read_table(spark, tables_dir, WORDS).select("line"))
    best = ordering.top_n(counts, n, [F.col("n").desc(), utf16_sort_key("word")])
    return best.select(F.col("rank").cast("int").alias("rank"), "word", "n")


def group_words_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty words grouped by their first character (a whole
    code point), each group sorted by code point.

    ``collect_set`` de-duplicates inside every task before the shuffle, so
    a frequent word is sent once per task, not once per occurrence.
    """
    words = tokens(read_table(spark, tables_dir, WORDS).select("line")).where(F.col("word") != "")
    return words.groupBy(F.substring("word", 1, 1).alias("initial")).agg(
        F.array_sort(F.collect_set("word")).alias("words")
    )


def text_search_index(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """For every word of every file: ``n``, how often it stands there, ``files``, how many
    files have it, and ``weight``, which is high for a word that is frequent here and rare elsewhere.

    Words are exact text between blanks.  Occurrences are counted inside each task
    first.  The files of a word are counted in a table of their own and joined back, so
    that a word of every file is not gathered in one task: such a join is split when it is skewed.
    """
    lines = read_table(spark, tables_dir, WORDS).select("file_name", "line")
    words = lines.select("file_name", F.explode(F.split("line", "[ \n]")).alias("word")).where("word <> ''")
    folder = run_folder(spark, "text_search_index", out)
    counts = layout.save_table(words.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n")), f"{folder}/counts")
    all_files = lines.select("file_name").distinct().count()
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("n") * F.ln(F.lit(all_files) / F.col("files"))
    return counts.join(files, "word").select("word", "file_name", "n", "files", weight.alias("weight"))


def column_text_widths(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = ("documents", "embeddings")) -> DataFrame:
    """How wide each column of ``tables`` must be when stored as text, in UTF-16 code units.

    Columns of nested types have no width and are marked as not accepted.  One pass over
    each table, through the SQL function ``text_width``.
    """
    register_sql_functions(spark)
    widths = []
    for table in tables:
        df = read_table(spark, tables_dir, table)
        nested = [f.name for f in df.schema if isinstance(f.dataType, (ArrayType, MapType, StructType))]
        view = temp_view(df, f"{table}_{uuid.uuid4().hex[:8]}")
        measured = [f"struct('{c}' AS column_name, {str(c not in nested).lower()} AS accepted, "
                    + ("CAST(NULL AS INT)" if c in nested else f"coalesce(max(text_width({quoted(c)})), 0)") + " AS width)" for c in df.columns]
        widths.append(spark.sql(f"SELECT '{table}' AS table_name, inline(array({', '.join(measured)})) FROM {view}"))
        spark.catalog.dropTempView(view)  # the query is already analysed; the name is no longer needed
    return reduce(DataFrame.unionByName, widths)


def utf16_string_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's length in UTF-16 code units, through the SQL function ``utf16_length``."""
    register_sql_functions(spark)
    view = temp_view(read_table(spark, tables_dir, WORDS), f"word_lines_{uuid.uuid4().hex[:8]}")
    result = spark.sql(f"SELECT line_id, utf16_length(line) AS n FROM {view}")
    spark.catalog.dropTempView(view)  # the query is already analysed; the name is no longer needed
    return result


def regex_split_rows(spark: SparkSession, tables_dir: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per token of each line split on a regular expression, through
    the SQL table function ``string_split`` used with ``LATERAL``."""
    register_sql_functions(spark)
    view = temp_view(read_table(spark, tables_dir, WORDS), f"word_lines_{uuid.uuid4().hex[:8]}")
    result = spark.sql(
        f"SELECT w.line_id, t.pos, t.word FROM {view} w, LATERAL string_split(w.line, :pattern) t",
        args={"pattern": pattern},
    )
    spark.catalog.dropTempView(view)  # the query is already analysed; the name is no longer needed
    return result


def compact_files(spark: SparkSession, tables_dir: str, out: str | None = None, n: int = 4) -> DataFrame:
    """Rewrite the word lines into at most ``n`` files, rows unchanged.

    Neighbouring partitions are merged without a shuffle.
    """
    folder = run_folder(spark, "compact_files", out)
    lines = read_table(spark, tables_dir, WORDS).select("line_id", "file_name", "line")
    return layout.save_table(layout.compact(lines, n), f"{folder}/lines")


def rebalance_files(spark: SparkSession, tables_dir: str, out: str | None = None, n: int = 16) -> DataFrame:
    """Rewrite the word lines into exactly ``n`` files of near-equal row counts."""
    folder = run_folder(spark, "rebalance_files", out)
    lines = read_table(spark, tables_dir, WORDS).select("line_id", "file_name", "line")
    return layout.save_table(layout.rebalance(lines, n), f"{folder}/lines")


# --- DuckDB statements of the results (used as test oracles) -----------------

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({java_split('line', "' '")}) AS word FROM word_lines) GROUP BY word
"""

TEXT_SEARCH_INDEX_SQL = """
SELECT word, file_name, n, files, n * ln((SELECT count(DISTINCT file_name) FROM word_lines) / files) AS weight
FROM (SELECT word, file_name, count(*) AS n, count(*) OVER (PARTITION BY word) AS files
      FROM (SELECT file_name, unnest(string_split(replace(line, chr(10), ' '), ' ')) AS word FROM word_lines)
      WHERE word <> '' GROUP BY word, file_name)
"""

COLUMN_TEXT_WIDTHS_SQL = r"""
SELECT 'documents' AS table_name, column_name, TRUE AS accepted, CAST(coalesce(max(width), 0) AS INTEGER) AS width
FROM (UNPIVOT (SELECT coalesce(strlen(CAST(doc_id AS VARCHAR)), 0) AS doc_id, coalesce(strlen(CAST(n_chars AS VARCHAR)), 0) AS n_chars,
                      coalesce(length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0) AS text,
                      coalesce(length(lang), 0) AS lang, coalesce(length(source), 0) AS source FROM documents)
      ON COLUMNS(*) INTO NAME column_name VALUE width) GROUP BY column_name
UNION ALL SELECT 'embeddings', 'vec_id', TRUE, coalesce(max(strlen(CAST(vec_id AS VARCHAR))), 0) FROM embeddings
UNION ALL SELECT 'embeddings', 'label', TRUE, coalesce(max(strlen(CAST(label AS VARCHAR))), 0) FROM embeddings
UNION ALL SELECT 'embeddings', 'embedding', FALSE, NULL
"""
