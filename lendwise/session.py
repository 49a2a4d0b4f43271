"""Session helpers: a sensible local builder and the shared work folders.

Jobs that write intermediate tables (checkpoints, upsert snapshots, stream
state) keep them under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a real cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "lendwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Streaming state (seen lines, running counts) lives in RocksDB, off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        # Commit each micro-batch's state changes as a changelog; snapshots are taken in the background.
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """The session's setting ``key`` is ``value`` inside, and as before afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(value).lower() if isinstance(value, bool) else str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def copying_whole_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """For writes that copy all columns of a wide table.

    Whole-stage code generation reads all columns of a row in one long method.  The
    JVM takes so long to compile it that the first millions of rows are copied
    several times slower; without it each step has short methods.
    """
    return setting(spark, "spark.sql.codegen.wholeStage", False)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    Where a session names none (a local run), its warehouse folder serves as
    one; every process of the session sees it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/lendwise/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and reread, for steps that read it many times."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
