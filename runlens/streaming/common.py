"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens import schemas
from runlens.session import path_exists


def run_to_end(writer, checkpoint: str) -> StreamingQuery:
    """Start a query that processes all available input and stops (``availableNow``),
    and wait for it. A failing micro-batch raises here."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let new streams keep their state in RocksDB, on the executors' disks: a stream that never
    forgets a message outgrows the default store, which holds all state in memory. A stream that
    was started with another store goes on with that one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file as a
    one-file glob (the source lists folders and globs, not plain files)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table as a stream of Parquet files with its fixed schema."""
    reader = spark.readStream.schema(schemas.LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def messages_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The broker messages as a stream of Parquet files with their fixed schema."""
    reader = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def earlier_snapshot(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest per-batch snapshot under ``root`` written by a batch before ``batch_id``.

    Snapshots are folders ``batch_id=<n>``; reading only earlier ones makes a replayed
    batch see exactly the state its first run saw.
    """
    if not path_exists(spark, root):
        return None
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    names = [f.getPath().getName() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    done = [int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")]
    earlier = [n for n in done if n < batch_id]
    return spark.read.parquet(f"{root}/batch_id={max(earlier)}") if earlier else None
