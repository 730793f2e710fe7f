"""Summaries that outlive the landing table: one small row per landing day, month and factory.

A day is summed up once. Exact counts add up over days; distinct runs and durations are kept as
sketches, which merge without their rows. So a monthly report reads the summaries alone, and a
day's landing rows may be deleted once it is merged in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.text import fold, is_failure_status
from runlens.session import path_exists

SUMMARIES = (
    "month date, ResourceId string, events bigint, failures bigint, runs binary, durations binary, load_date date"
)
# Precision of the sketches: distinct counts within about 1 % (one standard error), ranks within 0.5 %.
RUNS_LG_K = 14
DURATIONS_K = 800


def daily_summaries(events: DataFrame) -> DataFrame:
    """Events summed up by landing day, month of the event (NULL without a time) and factory."""
    return events.groupBy(
        F.trunc("EventTimeUtc", "month").alias("month"), fold("ResourceId").alias("ResourceId"),
        F.to_date("IngestUtc").alias("load_date"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_failure_status("Status")).alias("failures"),
        F.hll_sketch_agg(fold("PipelineRunId"), RUNS_LG_K).alias("runs"),
        F.kll_sketch_agg_bigint(F.col("DurationSecDerived").cast("bigint"), DURATIONS_K).alias("durations"),
    )


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SUMMARIES)


def unmerged(raw: DataFrame, path: str) -> DataFrame:
    """Landing rows of the days that the summaries at ``path`` lack."""
    merged = read_summaries(raw.sparkSession, path).select("load_date").distinct().collect()  # one row per day
    return raw.where(~F.to_date("ingest_utc").isin([r.load_date for r in merged])) if merged else raw


def merge_days(events: DataFrame, path: str) -> None:
    """Put the landing days of ``events`` into the summaries at ``path``. Each day has a folder of
    its own, which a repeated merge of the same day replaces."""
    daily_summaries(events).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "load_date").parquet(path)


def monthly_report(summaries: DataFrame) -> DataFrame:
    """Per month and factory: events and failures (exact), distinct pipeline runs and the 95th
    percentile of durations (from the sketches; NULL without a duration)."""
    merged = summaries.groupBy("month", "ResourceId").agg(
        F.sum("events").alias("events"), F.sum("failures").alias("failures"),
        F.hll_sketch_estimate(F.hll_union_agg("runs")).alias("pl_runs"),
        F.kll_merge_agg_bigint("durations", DURATIONS_K).alias("d"),
    )
    p95 = F.when(F.kll_sketch_get_n_bigint("d") > 0, F.kll_sketch_get_quantile_bigint("d", F.lit(0.95)))
    return merged.select("month", "ResourceId", "events", "failures", "pl_runs", p95.cast("int").alias("p95_duration_s"))
