"""Stream sources and sinks used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quarry.sources.tables import table_path

BATCH_COLUMN = "batch_id"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
FILES_PER_TRIGGER = 1000  # bounds a micro-batch when a large backlog of files is waiting


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` read as a stream of new Parquet files.

    A table stored as a folder streams every file added to that folder; a
    table stored as a single file streams just that file.  The schema is
    taken from the table once, as file streams need it up front.  Each
    micro-batch takes at most ``max_files_per_trigger`` new files (default
    ``FILES_PER_TRIGGER``).
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    files = max_files_per_trigger or FILES_PER_TRIGGER
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def run(writer: DataStreamWriter, trigger: dict | None = None, keep_running: bool = False) -> StreamingQuery:
    """Start ``writer`` and wait until it has consumed everything available.

    The default trigger processes all available input in as many
    micro-batches as the source's rate limits ask, then stops.  With a
    periodic trigger (such as ``{"processingTime": "3 seconds"}``) the query
    is stopped once it is idle, unless ``keep_running`` asks to leave it
    running (the caller then owns the returned query).
    """
    trigger = trigger or {"availableNow": True}
    query = writer.trigger(**trigger).start()
    if "availableNow" in trigger or "once" in trigger:
        query.awaitTermination()
        return query
    query.processAllAvailable()
    if not keep_running:
        query.stop()
    return query


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB instead of executor memory."""
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def append_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 trigger: dict | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append every row once to a file sink (exactly once across restarts)."""
    writer = (
        stream.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run(writer, trigger)


def write_changes(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run an aggregating stream in update mode, writing each micro-batch's
    changed rows to ``<path>/batch_id=<id>`` (overwritten on replay)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
    )
    return run(writer, trigger)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def _numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers N of the ``<prefix>=N`` folders directly under ``path``."""
    if not path_exists(spark, path):
        return []
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    numbers = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "=") and name[len(prefix) + 1:].isdigit():
            numbers.append(int(name[len(prefix) + 1:]))
    return sorted(numbers)


def _snapshots(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def latest_view(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                schema: StructType) -> DataFrame:
    """The current result of a change folder: per key, the values written by
    the highest batch id.  ``schema`` describes the rows when nothing was written.

    When snapshots exist (see ``snapshot_changes``), the newest one stands in
    for every batch up to its number, and only later batch folders are read:
    the filter on the batch id prunes the older folders before any file is opened.
    """
    snapshots = _numbered_folders(spark, _snapshots(path), "upto")
    parts = []
    if snapshots:
        upto = snapshots[-1]
        snap = spark.read.parquet(f"{_snapshots(path)}/upto={upto}")
        parts.append(snap.select(*keys, *values, F.lit(upto).alias(BATCH_COLUMN)))
    if path_exists(spark, path):
        changes = spark.read.parquet(path)
        if snapshots:
            changes = changes.where(F.col(BATCH_COLUMN) > snapshots[-1])
        parts.append(changes.select(*keys, *values, F.col(BATCH_COLUMN).cast("int").alias(BATCH_COLUMN)))
    if not parts:
        return spark.createDataFrame([], schema)
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    latest = union.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def snapshot_changes(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                     schema: StructType, every: int = 100) -> int | None:
    """Fold the change folder into a snapshot once ``every`` batches have
    accumulated since the last one; returns the snapshot's batch number.

    Call it only while no query writes to ``path`` (for example after a
    bounded run has stopped): then every batch folder is committed and can
    no longer be replayed.  Nothing is deleted; older folders are simply no
    longer read.
    """
    batches = _numbered_folders(spark, path, BATCH_COLUMN)
    snapshots = _numbered_folders(spark, _snapshots(path), "upto")
    last = snapshots[-1] if snapshots else -1
    newer = [b for b in batches if b > last]
    if len(newer) < every:
        return None
    upto = newer[-1]
    view = latest_view(spark, path, keys, values, schema)
    view.write.parquet(f"{_snapshots(path)}/upto={upto}")
    return upto
