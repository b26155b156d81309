"""Session setup and the shared storage location for stored tables and models.

Jobs that must persist results (cleaned logs, fitted models, predictions) write
under one shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir``, which every executor can reach. A session without that
setting gets a fresh private folder, but only in local mode.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STORE_SUBDIR = "tessera-store"


def build_session(
    app_name: str = "tessera",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for these jobs: adaptive execution, UTC, Arrow, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streams remember months of rows: on disk, not on the executors' heap.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster's ``spark.checkpoint.dir`` is used when present. Only a local-mode
    session without one gets a newly made private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local_dir = tempfile.mkdtemp(prefix="tessera-checkpoint-")
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir() or local_dir


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and models: ``spark.tessera.store`` or, by
    default, a subfolder next to the checkpoint folder."""
    explicit = spark.conf.get("spark.tessera.store", None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/" + _STORE_SUBDIR


def store_path(spark: SparkSession, *parts: str, data_dir: str | None = None) -> str:
    """A path in the shared store. What is made from ``data_dir`` lies in a folder of
    its own, so results and models of different inputs never mix."""
    own = []
    if data_dir:
        folder = data_dir.rstrip("/")
        own = [f"{os.path.basename(folder)}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"]
    return "/".join([storage_root(spark), *own, *parts])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table of a data folder, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet table and return it read back.

    Overwriting makes a rerun after a failure give the same rows, and the read-back
    cuts the lineage so later steps start from stored data.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_once(spark: SparkSession, name: str, data_dir: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """A table made from the ``inputs`` of ``data_dir`` alone, read from the shared store;
    it is built and written only if it isn't there yet.

    Once a file of an input is added, changed or gone, the table is made anew in another
    folder. Every writer has a folder of its own, and only finished ones are read, so jobs
    that start at the same time don't disturb each other.
    """
    # Without its content column this source only lists files.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(data_dir, i) for i in inputs])
    file = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    state = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(file).alias("x")).first()
    folder = store_path(spark, "tables", f"{name}-{state['n']}-{(state['x'] or 0) % (1 << 64):016x}", data_dir=data_dir)
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    if found:
        return spark.read.parquet(min(status.getPath().getParent().toString() for status in found))
    return write_table(build(), f"{folder}/{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def remove_stored(spark: SparkSession, path: str) -> None:
    """Delete a table that the calling job stored itself and no longer needs."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def run_together(spark: SparkSession, run: Callable, items: Sequence, at_once: int = 4) -> list:
    """``run`` of each item, in their order. The Spark jobs of up to ``at_once`` items run at
    the same time, so small jobs of one fill the cores that another leaves idle."""
    with ThreadPool(at_once) as pool:
        return pool.map(inheritable_thread_target(spark)(run), items, chunksize=1)
