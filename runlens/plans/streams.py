"""Streaming jobs over a data folder, run until the available input is processed.

Each job reads its table as a stream, keeps its read position and state in a fresh
checkpoint folder, and returns the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens import schemas
from runlens.operators import latest
from runlens.operators.normalize import events_normalized
from runlens.plans import common
from runlens.session import work_dir
from runlens.sources import star_tables, tables
from runlens.streaming import common as sc
from runlens.streaming import alerts, events, ingest, ordering, star


def ingest_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous ingest of the broker messages into a landing table."""
    common.start(spark)
    root = work_dir(spark, "stream_ingest")
    source = sc.messages_stream(spark, tables.table_path(data_dir, "diag_messages"))
    ingest.start_ingest(spark, source, f"{root}/landing", f"{root}/_checkpoint").awaitTermination()
    return ingest.read_stream_landing(spark, f"{root}/landing")


def adjust_out_of_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The out-of-order adjustment over the message stream."""
    common.start(spark)
    root = work_dir(spark, "stream_adjust")
    source = sc.messages_stream(spark, tables.table_path(data_dir, "diag_messages"))
    ordering.start_adjust(spark, source, f"{root}/out", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/out").drop("batch_id")


def stream_normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table maintained from the landing stream."""
    common.start(spark)
    root = work_dir(spark, "stream_events")
    source = sc.raw_stream(spark, tables.table_path(data_dir, "raw_diagnostics"))
    events.start_normalized_events(source, f"{root}/events", f"{root}/_checkpoint").awaitTermination()
    return spark.read.schema(_event_schema(spark, data_dir)).parquet(f"{root}/events")


def _event_schema(spark: SparkSession, data_dir: str):
    empty = spark.createDataFrame([], schemas.LANDING)
    return events_normalized(empty).select(events.STREAM_EVENT_COLUMNS).schema


def stream_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-run table maintained from the landing stream."""
    common.start(spark)
    root = work_dir(spark, "stream_latest")
    source = sc.raw_stream(spark, tables.table_path(data_dir, "raw_diagnostics"))
    events.start_latest_runs(spark, source, f"{root}/latest", f"{root}/_checkpoint").awaitTermination()
    schema = latest.latest_pipeline_runs(events_normalized(spark.createDataFrame([], schemas.LANDING))).schema
    return tables.read_fixed(spark, f"{root}/latest", schema).select(events.LATEST_STREAM_COLUMNS)


def stream_measures_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily measures table maintained from the landing stream."""
    common.start(spark)
    root = work_dir(spark, "stream_daily")
    source = sc.raw_stream(spark, tables.table_path(data_dir, "raw_diagnostics"))
    events.start_daily_measures(spark, source, f"{root}/daily", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/daily")


def stream_stuck_runs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pipeline runs without a final status six hours after their first event landed, kept under
    ``out`` while the landing table streams in."""
    common.start(spark)
    root = out or work_dir(spark, "stream_stuck")
    source = sc.raw_stream(spark, tables.table_path(data_dir, "raw_diagnostics"))
    alerts.start_stuck_runs(spark, source, root, f"{root}/_checkpoint").awaitTermination()
    return alerts.read_alerts(spark, root)


def stream_star_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The broker messages loaded continuously into landing, dimension and fact tables under
    ``out``; returns the fact with the texts of its members."""
    common.start(spark)
    root = out or work_dir(spark, "stream_star")
    source = sc.messages_stream(spark, tables.table_path(data_dir, "diag_messages"))
    star.start_star_load(spark, source, root, f"{root}/_checkpoint", common.dims(spark, data_dir)).awaitTermination()
    fact = star_tables.with_member_texts(star_tables.read_fact(spark, root), star_tables.read_dimensions(spark, root))
    return fact.select(
        "DateKey", "Source", "EntityType", "EntityName", "Status", "Severity", "Category", "ResourceId",
        "OperationName", "RunId", "PipelineRunId", "EventTimeUtc", "DurationSecDerived",
    )
