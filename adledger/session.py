"""Session-level helpers: the shared work folder and measured joins."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Inputs with fewer splits than this are spread over more cores.
FEW_SPLITS = 8
# HotSpot never compiles a longer method.  The rules for landed lines would make one if Spark
# fused them; under this limit it generates a short method per expression instead.
COMPILED_METHOD_BYTES = 8000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local session without one gets
    a fresh private folder, since local mode has no shared file system to name.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adledger-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread rows of an input with only a few splits over the cluster's cores.

    ``df`` must be a plain scan, so counting its partitions starts no job.  A few
    splits hold a gigabyte at most, so the extra shuffle stays small on any cluster,
    and the CPU-heavy steps after it use every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS):
        return df.repartition(cores)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The rows are written to the shared checkpoint folder, so later plans that
    read them several times do not recompute the upstream shuffle, and a lost
    executor does not force that recomputation either.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/adledger-runs/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Give a Spark SQL setting another value for the plans that run inside the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def cached(df: DataFrame) -> DataFrame:
    """``df`` marked for caching; the first step that reads it fills the cache.

    Values are kept as they are.  Packing them takes longer than parsing a landed line does,
    and ids and other long texts hardly get smaller.
    """
    spark = df.sparkSession
    # A cached plan keeps the settings of the moment when it is marked for caching.
    with (
        setting(spark, "spark.sql.codegen.hugeMethodLimit", COMPILED_METHOD_BYTES),
        setting(spark, "spark.sql.inMemoryColumnarStorage.compressed", "false"),
    ):
        return df.persist(StorageLevel.MEMORY_AND_DISK)


def measured(df: DataFrame) -> DataFrame:
    """``df`` cached and filled, so Spark plans its joins by its measured bytes.

    For results that later steps read again, such as one row per landed file: when the
    measured size is small Spark broadcasts it, and otherwise it shuffles both sides.
    """
    df = cached(df)
    df.count()
    return df


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the checkpoint root, and read back.

    Values that depend on how rows were dealt to tasks, such as row numbers, are fixed so.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
