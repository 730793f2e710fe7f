"""The out-of-order policy: a time more than the tolerance behind the latest time seen
in its partition is raised to that latest time minus the tolerance. No row is dropped.

A broker has few partitions, so a running maximum per partition in one window would
put a whole partition into one task. Rows are bucketed by position instead: the
maximum of each bucket is aggregated, a prefix maximum over the (small) bucket table
gives what precedes each bucket, and the running maximum inside a bucket finishes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.operators.joins import broadcast_if_small

TOLERANCE_SECONDS = 10
# Positions (sequence numbers) per bucket of the running maximum.
BUCKET_WIDTH = 4096


def adjust_out_of_order(
    df: DataFrame,
    partition: str = "partition_id",
    order: Sequence[str] = ("seq_no", "line_no", "pos"),
    ts: str = "event_time_utc",
    tolerance_seconds: int = TOLERANCE_SECONDS,
    out: str = "adjusted_time",
    carried: DataFrame | None = None,
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out`` = greatest(ts, M - tolerance), M being the largest non-NULL time of
    the partition at or before the row in arrival ``order``. NULL times stay NULL and
    do not move M.

    ``carried`` (partition, max_time) holds the maxima of earlier input, as a stream
    keeps them between micro-batches.
    """
    order = list(order)
    bucket = F.floor(F.col(order[0]) / F.lit(bucket_width)).cast("bigint")
    rows = df.withColumn("_oo_bucket", bucket)
    per_bucket = rows.groupBy(partition, "_oo_bucket").agg(F.max(ts).alias("_oo_bmax"))
    before = Window.partitionBy(partition).orderBy("_oo_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = per_bucket.select(
        partition, "_oo_bucket", F.max("_oo_bmax").over(before).alias("_oo_prev")
    )
    if carried is not None:
        prefix = prefix.join(
            broadcast_if_small(carried.select(partition, F.col("max_time").alias("_oo_carry"))),
            partition, "left",
        ).select(
            partition, "_oo_bucket",
            F.greatest(F.col("_oo_prev"), F.col("_oo_carry")).alias("_oo_prev"),
        )
    within = Window.partitionBy(partition, "_oo_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = F.greatest(F.max(ts).over(within), F.col("_oo_prev"))
    tolerance = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(tolerance_seconds))
    return (
        rows.join(prefix, [partition, "_oo_bucket"], "left")
        .withColumn(out, F.when(F.col(ts).isNotNull(), F.greatest(F.col(ts), running - tolerance)))
        .drop("_oo_bucket", "_oo_prev")
    )


def partition_maxima(df: DataFrame, partition: str = "partition_id", ts: str = "event_time_utc",
                     carried: DataFrame | None = None) -> DataFrame:
    """Largest time per partition, merged with ``carried`` maxima: the stream's state."""
    current = df.groupBy(partition).agg(F.max(ts).alias("max_time"))
    if carried is None:
        return current
    return current.unionByName(carried.select(partition, "max_time")).groupBy(partition).agg(
        F.max("max_time").alias("max_time")
    )
