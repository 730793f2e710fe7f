"""Tables maintained from the landing stream: events, latest run state, daily measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens.functions.text import fold, is_failure_status
from runlens.operators import normalize
from runlens.session import path_exists
from runlens.streaming.common import keep_state_on_disk

STREAM_EVENT_COLUMNS = [
    "RawId", "EntityType", "EntityName", "RunId", "PipelineRunId", "Status", "EventTimeUtc",
    "IngestionLatencySec", "DurationSecDerived",
]
LATEST_STREAM_COLUMNS = [
    "PipelineRunId", "PipelineName", "Status", "EventTimeUtc", "IngestUtc", "DurationSecDerived",
]
# Hash buckets of the latest-run table; an upsert rewrites only the buckets it touches.
LATEST_BUCKETS = 64


def start_normalized_events(raw: DataFrame, out: str, checkpoint: str,
                            columns: list[str] | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Normalize landing rows as they arrive and append them to a Parquet event table.
    The file sink commits each micro-batch exactly once."""
    events = normalize.events_normalized(raw).select(columns or STREAM_EVENT_COLUMNS)
    writer = (
        events.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_state(raw: DataFrame) -> DataFrame:
    """Streaming aggregation: per folded pipeline run id, the winning event so far.

    ``max`` over a struct led by (event time, ingest time, landing id) picks the latest
    event; a NULL event time sorts below any time, so it loses. The state store keeps
    one row per run.
    """
    events = normalize.events_normalized(raw).where(
        (F.col("EntityType") == "pipeline_run") & F.col("PipelineRunId").isNotNull()
    )
    best = F.max(F.struct(
        "EventTimeUtc", "IngestUtc", "RawId", "PipelineRunId",
        F.col("EntityName").alias("PipelineName"), "Status", "DurationSecDerived",
    )).alias("w")
    return events.groupBy(fold("PipelineRunId").alias("run_key")).agg(best).select(
        "run_key", "w.*"
    )


def upsert_latest(spark: SparkSession, updates: DataFrame, table: str,
                  buckets: int = LATEST_BUCKETS) -> None:
    """Replace the rows of updated runs in a bucketed Parquet table.

    Only the hash buckets that hold an updated run are read, merged and rewritten
    (dynamic partition overwrite); the merged rows are checkpointed first so the write
    does not read the folders it replaces.
    """
    rows = updates.withColumn("bucket", F.pmod(F.xxhash64("run_key"), F.lit(buckets)).cast("int"))
    touched = [r[0] for r in rows.select("bucket").distinct().collect()]
    if not touched:
        return
    if path_exists(spark, table):
        current = spark.read.parquet(table).where(F.col("bucket").isin(touched))
        kept = current.join(rows.select("run_key"), "run_key", "left_anti")
        merged = kept.unionByName(rows.select(current.columns))
    else:
        merged = rows
    merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket"
    ).parquet(table)


def start_latest_runs(spark: SparkSession, raw: DataFrame, table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the latest state of every pipeline run in ``table`` as landing rows stream in."""
    keep_state_on_disk(spark)
    state = latest_state(raw)
    writer = state.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: upsert_latest(spark, batch, table)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_measures(raw: DataFrame) -> DataFrame:
    """Streaming aggregation per event day: events, failures (by the event's own status)
    and the two averages. Late rows update their day; nothing is dropped."""
    events = normalize.events_normalized(raw)
    return events.groupBy(F.to_date("EventTimeUtc").alias("Date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_failure_status("Status")).cast("bigint").alias("failures"),
        F.avg("DurationSecDerived").alias("avg_duration_s"),
        F.avg("IngestionLatencySec").alias("avg_ingestion_latency_s"),
    )


def start_daily_measures(spark: SparkSession, raw: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Maintain the daily measures table; each micro-batch rewrites the (one row per
    day) table from the aggregation state."""
    writer = daily_measures(raw).writeStream.outputMode("complete").foreachBatch(
        lambda batch, _: batch.write.mode("overwrite").parquet(table)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
