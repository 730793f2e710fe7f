"""The out-of-order adjustment over the message stream.

The running maximum of each broker partition is the only state. It is kept as a small
snapshot per micro-batch (one row per partition) next to the output; a batch reads the
snapshot of the batch before it, adjusts its own rows with the bucketed batch operator,
and writes its output folder and its own snapshot. A replayed batch sees the same
snapshot and overwrites the same folders, and a restart resumes from the last one.
Nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runlens.operators import ingest as ops
from runlens.operators import ordering
from runlens.streaming.common import earlier_snapshot, keep_state_on_disk

ORDER = ops.MESSAGE_ORDER


def adjust_batch(spark: SparkSession, messages: DataFrame, out_root: str, batch_id: int) -> None:
    state_root = f"{out_root.rstrip('/')}/_state"
    carried = earlier_snapshot(spark, state_root, batch_id)
    projected = ops.project_raw(ops.records_from_messages(messages)).select(*ORDER, "event_time_utc")
    projected = projected.checkpoint(eager=True)
    adjusted = ordering.adjust_out_of_order(projected, carried=carried)
    adjusted.select(*ORDER, "event_time_utc", "adjusted_time").write.mode("overwrite").parquet(
        f"{out_root.rstrip('/')}/batch_id={int(batch_id)}"
    )
    ordering.partition_maxima(projected, carried=carried).write.mode("overwrite").parquet(
        f"{state_root}/batch_id={int(batch_id)}"
    )


def start_adjust(spark: SparkSession, messages: DataFrame, out_root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the adjustment of a message stream; output lands under ``out_root``."""
    keep_state_on_disk(spark)
    deduped = messages.dropDuplicates(["partition_id", "seq_no"])
    writer = deduped.writeStream.foreachBatch(
        lambda batch, batch_id: adjust_batch(spark, batch, out_root, batch_id)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
