"""Continuous ingest: broker messages -> landing table, one batch folder per micro-batch.

Each message is kept once across the whole stream (streaming deduplication on the
message key; its state lives in the checkpoint). Inside a micro-batch the rows are
numbered in message order after the ids of all earlier batches, which a small manifest
(one row per batch) records. A micro-batch that runs again reads only the manifest of
earlier batches, so it reproduces the same ids and overwrites its own folder.
No watermark applies: late messages are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens.operators import quality
from runlens.plans.ingest import landing_rows
from runlens.session import path_exists
from runlens.sources import tables
from runlens.streaming.common import keep_state_on_disk


def manifest_path(landing_root: str) -> str:
    return f"{landing_root.rstrip('/')}/_batches"


def next_id(spark: SparkSession, landing_root: str, batch_id: int) -> int:
    """First id for ``batch_id``: one past the ids of all earlier batches."""
    path = manifest_path(landing_root)
    if not path_exists(spark, path):
        return 1
    done = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    value = done.agg(F.max(F.col("first_id") + F.col("n_rows"))).first()[0]
    return int(value) if value is not None else 1


def land_batch(spark: SparkSession, messages: DataFrame, landing_root: str, batch_id: int) -> int:
    """Number, check and land one micro-batch; record it in the manifest."""
    first = next_id(spark, landing_root, batch_id)
    rows = landing_rows(messages, first)
    quality.enforce_output(rows)
    tables.append_raw(rows, landing_root, batch_id)
    n = rows.count()
    spark.createDataFrame(
        [(int(batch_id), first, n)], "batch_id int, first_id bigint, n_rows bigint"
    ).write.mode("overwrite").parquet(f"{manifest_path(landing_root)}/batch_id={int(batch_id)}")
    return n


def unique_messages(messages: DataFrame) -> DataFrame:
    """Each message of the stream once, however late a copy arrives."""
    return messages.dropDuplicates(["partition_id", "seq_no"])


def start_ingest(
    spark: SparkSession,
    messages: DataFrame,
    landing_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest of a message stream into ``landing_root``.

    With ``available_now`` the query processes what is there and stops; otherwise it
    runs on until stopped. A landing-rule violation fails the batch before it writes,
    which stops the query.
    """
    keep_state_on_disk(spark)
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(spark, batch.drop("batch_id") if "batch_id" in batch.columns else batch,
                   landing_root, batch_id)

    writer = unique_messages(messages).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stream_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    from runlens import schemas

    return tables.read_landing(spark, landing_root).select(schemas.LANDING_COLUMNS)
