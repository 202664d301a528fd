"""Helpers for SparkSession setup, shared scratch storage, checkpointing and partition sizing."""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NARROW_PARTITIONS_PER_FILE = 32
_SETTING_LOCK = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. Omit ``master`` when using ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # Running just a few jobs overflows the default codegen cache of 100 classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("barspark").config(
        map={**defaults, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it gets a new temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if (
        configured_dir
        and f"{posixpath.normpath(urlparse(configured_dir).path)}/"
        not in (current_dir or "")
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None and sc.master.partition("[")[0] == "local":
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barspark-"))
    elif current_dir is None:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss.

    With ``free_shuffles``, Spark deletes the upstream shuffle files immediately instead of waiting for
    garbage collection. This lowers the peak disk usage of a job with several large steps.
    """
    spark = rows.sparkSession
    get_shared_dir(spark)
    if free_shuffles:
        # A DataFrame captures this setting when it is created.
        with _override_conf(spark, _SHUFFLE_CLEANUP, "true"):
            rows = rows.select("*")
    return rows.checkpoint()


def checkpoint_narrow(rows: DataFrame) -> DataFrame:
    """Coalesce and checkpoint narrow rows (keys, counts, links) to avoid one small file per shuffle partition."""
    return checkpoint(_coalesce_partitions(rows))


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Coalesce narrow rows, write them to Parquet and read them back, for state carried between iterations.

    A checkpoint inherits Spark's size estimate, which every join multiplies. After a dozen iterations it
    has millions of digits, and planning takes minutes. Reading files resets the estimate to their actual size.
    """
    path = new_scratch_path(rows.sparkSession, "pass")
    _coalesce_partitions(rows).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_unique_id(
    rows: DataFrame, name: str, free_shuffles: bool = False
) -> DataFrame:
    """Add a unique integer ID column, checkpointed so that IDs are stable across reads and retries."""
    return checkpoint(
        rows.selectExpr("*", f"monotonically_increasing_id() AS {name}"), free_shuffles
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _coalesce_partitions(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    num_files = get_shuffle_partitions(spark) // _NARROW_PARTITIONS_PER_FILE
    return rows.coalesce(max(spark.sparkContext.defaultParallelism, num_files))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _SETTING_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)
