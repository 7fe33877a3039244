"""External SQL tables over JDBC.

* ``write_atomic`` writes a DataFrame in parallel into a staging table, then
  moves it into the target in one transaction, so readers see all rows or
  none (Spark's own JDBC writer commits each partition separately).
* ``apply_changes`` loads the last change per key into a staging table and
  applies it with one ``MERGE`` in one transaction, returning the number of
  affected rows.
* ``read_table`` reads a table, split into parallel range queries on a
  numeric column when one is given.

Statements that must run once (create, merge, drop) go through a single
driver-side connection; all row traffic is partition-parallel.  Failures
raise; nothing is swallowed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

URL_CONF = "quarry.jdbc.url"


def jdbc_url(spark: SparkSession) -> str | None:
    """The database URL configured for this session, if any."""
    return spark.conf.get(URL_CONF, None)


def _properties(spark: SparkSession, props: dict[str, str] | None):
    jprops = spark._jvm.java.util.Properties()
    for k, v in (props or {}).items():
        jprops.setProperty(k, v)
    return jprops


def execute(spark: SparkSession, url: str, statements: Sequence[str],
            props: dict[str, str] | None = None) -> list[int]:
    """Run statements in one transaction on one connection; roll back and raise on error."""
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, _properties(spark, props))
    try:
        conn.setAutoCommit(False)
        counts = []
        stmt = conn.createStatement()
        try:
            for sql in statements:
                counts.append(int(stmt.executeUpdate(sql)))
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
        return counts
    finally:
        conn.close()


def table_exists(spark: SparkSession, url: str, table: str, props: dict[str, str] | None = None) -> bool:
    """Whether ``table`` exists, looked up as written and in upper and lower
    case (databases fold unquoted names differently)."""
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, _properties(spark, props))
    try:
        meta = conn.getMetaData()
        for name in dict.fromkeys([table, table.upper(), table.lower()]):
            found = meta.getTables(None, None, name, None)
            try:
                if found.next():
                    return True
            finally:
                found.close()
        return False
    finally:
        conn.close()


def read_table(spark: SparkSession, url: str, table: str, props: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int = 8) -> DataFrame:
    """A JDBC table as a DataFrame; split into ``partitions`` range queries
    on a numeric ``partition_column`` when one is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (props or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def rename_statement(url: str, old: str, new: str) -> str:
    """Renames a table, in the words of the database that ``url`` names."""
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:", "jdbc:derby:")):
        return f"RENAME TABLE {old} TO {new}"
    if url.startswith("jdbc:sqlserver:"):
        return f"EXEC sp_rename '{old}', '{new}'"
    return f"ALTER TABLE {old} RENAME TO {new}"


def write_atomic(df: DataFrame, url: str, table: str, props: dict[str, str] | None = None,
                 batch_size: int = 10_000) -> int:
    """Replace ``table``'s rows with ``df``'s, visible all at once; returns the
    row count (of the replacing statement, or of ``df`` for a new table).

    Rows go to a staging table in parallel first.  An existing table then
    has its rows replaced in one transaction; a missing one is created by
    renaming the finished staging table, a single statement.
    """
    spark = df.sparkSession
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    written = Observation("staged_rows")
    staged = df.observe(written, F.count(F.lit(1)).alias("rows"))
    writer = staged.write.format("jdbc").option("url", url).option("dbtable", staging).option(
        "batchsize", str(batch_size)
    )
    for k, v in (props or {}).items():
        writer = writer.option(k, v)
    writer.mode("errorifexists").save()
    if not table_exists(spark, url, table, props):
        execute(spark, url, [rename_statement(url, staging, table)], props)
        return int(written.get["rows"])
    try:
        cols = ", ".join(df.columns)
        counts = execute(
            spark, url,
            [f"DELETE FROM {table}", f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}"],
            props,
        )
        return counts[1]
    finally:
        execute(spark, url, [f"DROP TABLE {staging}"], props)


def latest_changes(changes: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                   op: str = "op") -> DataFrame:
    """The last change per key (greatest ``order``): ``keys, op, values``."""
    last = changes.groupBy(*keys).agg(
        F.max_by(F.struct(F.col(op).alias(op), *values), order).alias("_c")
    )
    return last.select(*keys, f"_c.{op}", *[f"_c.{v}" for v in values])


def merge_statement(table: str, staging: str, keys: Sequence[str], values: Sequence[str],
                    op: str = "op") -> str:
    """A standard ``MERGE`` applying delete, update and insert changes."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{v} = s.{v}" for v in values)
    cols = ", ".join([*keys, *values])
    vals = ", ".join(f"s.{c}" for c in [*keys, *values])
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED AND s.{op} = 'delete' THEN DELETE "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED AND s.{op} <> 'delete' THEN INSERT ({cols}) VALUES ({vals})"
    )


def mysql_change_statements(table: str, staging: str, keys: Sequence[str], values: Sequence[str],
                            op: str = "op") -> list[str]:
    """The same changes for MySQL, which has no ``MERGE``: a delete and an update
    joined to the staged changes, then an insert of the keys still absent.

    None of them needs a unique key on the table.
    """
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    cols, staged = (", ".join(p + c for c in [*keys, *values]) for p in ("", "s."))
    sets = ", ".join(f"t.{v} = s.{v}" for v in values)
    return [
        f"DELETE t FROM {table} t JOIN {staging} s ON {on} WHERE s.{op} = 'delete'",
        f"UPDATE {table} t JOIN {staging} s ON {on} SET {sets} WHERE s.{op} <> 'delete'",
        f"INSERT INTO {table} ({cols}) SELECT {staged} FROM {staging} s LEFT JOIN {table} t ON {on} "
        f"WHERE s.{op} <> 'delete' AND t.{keys[0]} IS NULL",
    ]


def apply_changes(changes: DataFrame, url: str, table: str, keys: Sequence[str], order: str,
                  values: Sequence[str], props: dict[str, str] | None = None, op: str = "op") -> int:
    """Apply the last change per key to ``table`` in one transaction; returns
    the number of affected rows.  MySQL URLs use a delete, an update and an insert,
    other databases one standard ``MERGE``."""
    spark = changes.sparkSession
    staging = f"{table}_changes_{uuid.uuid4().hex[:8]}"
    last = latest_changes(changes, keys, order, values, op)
    writer = last.write.format("jdbc").option("url", url).option("dbtable", staging)
    for k, v in (props or {}).items():
        writer = writer.option(k, v)
    writer.mode("errorifexists").save()
    if url.startswith("jdbc:mysql:"):
        statements = mysql_change_statements(table, staging, keys, values, op)
    else:
        statements = [merge_statement(table, staging, keys, values, op)]
    try:
        return sum(execute(spark, url, statements, props))
    finally:
        execute(spark, url, [f"DROP TABLE {staging}"], props)
