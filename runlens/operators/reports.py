"""Operational reports over the normalized events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.text import fold, is_failure_status
from runlens.operators.star import success_rate

# Ingestion latency above this many seconds counts as late.
LATE_AFTER_SECONDS = 3600
# Relative accuracy of the approximate distinct count of runs.
DISTINCT_RSD = 0.01
# Accuracy parameter of approximate percentiles (relative rank error 1 / accuracy).
PERCENTILE_ACCURACY = 1_000


def pl_health_report(pipeline_runs: DataFrame) -> DataFrame:
    """Per pipeline (names compared folded, shown in their smallest spelling, NULL names
    in one group): events, failures, success rate and the two averages."""
    seconds = {"duration": "DurationSecDerived", "latency": "IngestionLatencySec"}
    # By exact name first, so that events are hashed: a smallest text would have them sorted.
    spellings = pipeline_runs.groupBy("PipelineName").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_failure_status("Status")).alias("failures"),
        *(F.sum(F.col(c).cast("bigint")).alias(name) for name, c in seconds.items()),
        *(F.count(c).alias(f"n_{name}") for name, c in seconds.items()),
    )
    totals = spellings.groupBy(fold("PipelineName").alias("_k")).agg(
        F.min("PipelineName").alias("PipelineName"),
        F.sum("events").alias("events"),
        F.sum("failures").alias("failures"),
        *(F.try_divide(F.sum(name), F.sum(f"n_{name}")).alias(f"avg_{name}") for name in seconds),
    )
    return totals.select(
        "PipelineName", "events", "failures",
        success_rate(F.col("events"), F.col("failures")).alias("success_rate"),
        F.col("avg_duration").alias("avg_duration_s"),
        F.col("avg_latency").alias("avg_ingestion_latency_s"),
    )


def failed_activity_errors(events: DataFrame) -> DataFrame:
    """Every failed activity event with its run ids, activity, time and error text."""
    return events.where(
        (F.col("EntityType") == "activity_run") & is_failure_status("Status")
    ).select(
        "RawId", "PipelineRunId", "ActivityRunId", "EntityName", "ActivityType",
        "EventTimeUtc", "ResourceId", "ErrorMessage",
    )


def copy_volume_by_day(events: DataFrame) -> DataFrame:
    """Per event day and activity type: copy events, rows copied, copy and queue seconds."""
    rows = events.where((F.col("EntityType") == "activity_run") & F.col("RowsCopied").isNotNull())
    return rows.groupBy(
        F.to_date("EventTimeUtc").alias("Date"), F.col("ActivityType")
    ).agg(
        F.count(F.lit(1)).alias("copy_events"),
        F.sum("RowsCopied").cast("bigint").alias("rows_copied"),
        F.coalesce(F.sum(F.col("CopyDurationSec").cast("bigint")), F.lit(0)).cast("bigint").alias("copy_seconds"),
        F.coalesce(F.sum(F.col("QueuingDurationSec").cast("bigint")), F.lit(0)).cast("bigint").alias("queue_seconds"),
    )


def latency_by_hour(events: DataFrame) -> DataFrame:
    """Per landing hour: events, dated events, mean and maximum latency, late events."""
    lat = F.col("IngestionLatencySec")
    return events.groupBy(
        F.date_trunc("hour", F.col("IngestUtc")).cast("timestamp_ntz").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(lat).alias("dated"),
        F.avg(lat).alias("avg_latency_s"),
        F.max(lat).alias("max_latency_s"),
        F.count_if(lat > LATE_AFTER_SECONDS).cast("bigint").alias("late_events"),
    )


def approx_latency_quantiles(events: DataFrame) -> DataFrame:
    """Per source: exact count and approximate median, 90th and 99th percentile of the
    ingestion latency (each a value of the group, rank error at most n / 1,000)."""
    rows = events.where(F.col("IngestionLatencySec").isNotNull())
    q = F.percentile_approx("IngestionLatencySec", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy("Source").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "Source", "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_distinct_runs_by_day(events: DataFrame) -> DataFrame:
    """Per event day: events with a pipeline run id, and the approximate number of
    distinct runs (folded ids; a sketch, so a hot day costs no more memory)."""
    rows = events.where(F.col("PipelineRunId").isNotNull())
    return rows.groupBy(F.to_date("EventTimeUtc").alias("Date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct(fold("PipelineRunId"), DISTINCT_RSD).cast("bigint").alias("runs"),
    )


def late_arrivals_by_source(events: DataFrame) -> DataFrame:
    """Per source and event day: dated events, events that landed more than an hour
    after they happened, and the largest lag. Rows without an event time have no day
    and no lag, so they are left out."""
    lat = F.col("IngestionLatencySec")
    rows = events.where(lat.isNotNull())
    return rows.groupBy(
        F.col("Source"), F.to_date("EventTimeUtc").alias("Date")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lat > LATE_AFTER_SECONDS).cast("bigint").alias("late_events"),
        F.max(lat).alias("max_latency_s"),
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Per pipeline run, the distinct statuses it went through in the order it first
    entered them, and the seconds until it entered the next one (NULL for the last).

    Runs and statuses compare ignoring case and trailing spaces and show their smallest
    spelling. Events are first reduced to one row per (run, status) by a grouped
    aggregation, which combines map-side, so a run with very many events costs no more
    than one with few; only that small per-run status list is then ordered by a window.
    Two statuses first entered at the same instant are ordered by name. Seconds count
    the second boundaries crossed, as run durations do.
    """
    rows = events.where(
        (F.col("EntityType") == "pipeline_run")
        & F.col("PipelineRunId").isNotNull()
        & F.col("Status").isNotNull()
        & F.col("EventTimeUtc").isNotNull()
    )
    entered = rows.groupBy(
        fold("PipelineRunId").alias("_run"), fold("Status").alias("_status")
    ).agg(
        F.min("PipelineRunId").alias("PipelineRunId"),
        F.min("EntityName").alias("PipelineName"),
        F.min("Status").alias("Status"),
        F.min("EventTimeUtc").alias("entered_utc"),
        F.count(F.lit(1)).alias("events"),
    )
    w = Window.partitionBy("_run").orderBy("entered_utc", "_status")
    nxt = F.lead("entered_utc").over(w)
    return entered.select(
        F.min("PipelineRunId").over(Window.partitionBy("_run")).alias("PipelineRunId"),
        F.min("PipelineName").over(Window.partitionBy("_run")).alias("PipelineName"),
        F.row_number().over(w).cast("int").alias("step"),
        "Status",
        "entered_utc",
        F.timestamp_diff(
            "SECOND", F.date_trunc("second", "entered_utc"), F.date_trunc("second", nxt)
        ).alias("seconds_in_status"),
        "events",
    )


def run_duration_percentiles(latest_runs: DataFrame) -> DataFrame:
    """Per pipeline (folded name, smallest spelling shown, NULL names in one group):
    runs with a known duration and the approximate median, 90th and 99th percentile of
    their duration in seconds. Each percentile is a duration of the group with rank
    error at most n / 1,000; the sketches merge map-side, so a pipeline with a third of
    all runs is summarized without collecting its runs in one place."""
    rows = latest_runs.where(F.col("DurationSecDerived").isNotNull())
    q = F.percentile_approx("DurationSecDerived", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy(fold("PipelineName").alias("_k")).agg(
        F.min("PipelineName").alias("PipelineName"),
        F.count(F.lit(1)).alias("runs"),
        q.alias("_q"),
    ).select(
        "PipelineName", "runs",
        F.col("_q")[0].cast("bigint").alias("p50_s"),
        F.col("_q")[1].cast("bigint").alias("p90_s"),
        F.col("_q")[2].cast("bigint").alias("p99_s"),
    )
