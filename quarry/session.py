"""Session construction and the shared folders jobs write to.

Jobs never invent machine-local paths.  Outputs go below
``quarry.output.dir`` when the session sets it, else below the cluster's
shared ``spark.checkpoint.dir``.  Every run of a job gets a fresh folder so
reruns never overwrite each other's results.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "quarry.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "quarry",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    * UTC session time zone, so text times parse the same on every executor.
    * Adaptive query execution with partition coalescing and skew-join
      splitting, so hot keys are split at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # A JSON object that repeats a member name is read with its last value.
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The Spark context is pointed at it when it was configured but not yet
    applied.  Raises when no shared folder is configured at all, rather than
    falling back to a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``quarry.output.dir`` or ``<checkpoint dir>/quarry-output``."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return shared.rstrip("/") + "/quarry-output"


def run_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """A fresh folder for one run of ``job``, unless the caller passed ``out``."""
    if out:
        return out.rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
