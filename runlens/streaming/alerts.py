"""Alerts kept while logs stream in: pipeline runs that started and did not end in time.

Every micro-batch stores what it says about each run in a folder of its own: the earliest event,
the earliest end, and the latest landing time of any row. These combine by minimum and maximum, so
rows may arrive in any order and a batch that runs again changes nothing. The alerts are then
written anew from all batches; one that later rows disprove is gone from the next version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens import schemas
from runlens.functions.text import fold
from runlens.operators import normalize
from runlens.streaming.common import earlier_snapshot

FINAL_STATUSES = ("succeeded", "failed", "error", "cancelled")
TIME_TO_END = dt.timedelta(hours=6)


def run_states(raw: DataFrame) -> DataFrame:
    """Per pipeline run its earliest landed event (``first``) and end (``ended``), and one row
    without a run that holds the latest landing time of all rows (``seen``).

    Run ids are folded. An event without a landing time is never the earliest one if another has
    one, and ends no run.
    """
    events = normalize.events_normalized(raw).where(
        (F.col("EntityType") == "pipeline_run") & F.col("PipelineRunId").isNotNull())
    landed = F.col("IngestUtc")
    first = F.struct(landed.isNull().alias("undated"), landed, "RawId", "EntityName", "ResourceId")
    runs = events.groupBy(fold("PipelineRunId").alias("PipelineRunId")).agg(
        F.min(first).alias("first"), F.min(F.when(fold("Status").isin(*FINAL_STATUSES), landed)).alias("ended"))
    return runs.unionByName(raw.agg(F.max("ingest_utc").alias("seen")), allowMissingColumns=True)


def stuck_runs(states: DataFrame, time_to_end: dt.timedelta = TIME_TO_END) -> DataFrame:
    """Runs of one or more ``run_states`` together that had not ended ``time_to_end`` after their
    first event landed, once rows landed later than that. A run that ended late stays."""
    now = states.agg(F.max("seen")).first()[0]
    runs = states.where(F.col("PipelineRunId").isNotNull()).groupBy("PipelineRunId").agg(
        F.min("first").alias("first"), F.min("ended").alias("ended"))
    deadline = F.col("first.IngestUtc") + F.lit(time_to_end)
    late = (deadline < F.lit(now).cast("timestamp_ntz")) & (F.col("ended").isNull() | (F.col("ended") > deadline))
    return runs.where(late).select(
        "PipelineRunId", F.col("first.EntityName").alias("PipelineName"), F.col("first.ResourceId").alias("ResourceId"),
        F.col("first.IngestUtc").alias("first_landed"), "ended")


def update_alerts(spark: SparkSession, raw: DataFrame, root: str, batch_id: int,
                  time_to_end: dt.timedelta = TIME_TO_END) -> None:
    """Add the landing rows of one micro-batch and write the next version of the alerts."""
    states = run_states(raw)
    states.write.mode("overwrite").parquet(f"{root}/states/batch_id={batch_id}")
    known = spark.read.schema(states.schema).parquet(f"{root}/states")
    stuck_runs(known, time_to_end).write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the alerts under ``root``; empty before the first one."""
    newest = earlier_snapshot(spark, f"{root}/alerts", 2**63)
    if newest is None:
        return stuck_runs(run_states(spark.createDataFrame([], schemas.LANDING)))
    return newest


def start_stuck_runs(spark: SparkSession, raw: DataFrame, root: str, checkpoint: str,
                     time_to_end: dt.timedelta = TIME_TO_END, available_now: bool = True) -> StreamingQuery:
    """Keep the alerts under ``root`` up to date as landing rows stream in. Start it again with the
    same folders to go on where it stopped."""
    writer = raw.writeStream.foreachBatch(
        lambda batch, batch_id: update_alerts(spark, batch, root, batch_id, time_to_end)
    ).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
