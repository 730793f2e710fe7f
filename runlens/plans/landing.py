"""Jobs over the landing table: scans, layout, retention and normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import schemas
from runlens.operators import inventory
from runlens.operators import normalize as ops
from runlens.plans import common
from runlens.session import work_dir
from runlens.sources import tables
from runlens.plans.reference_sql import EVENT_FIELDS, EVENT_ROWS, first_scalar

# Reference SQL (DuckDB, over the tables by name) of what some jobs return.
LANDING_ROWS_SQL = """
SELECT id, ingest_utc, source, category, event_time_utc, resource_id, operation_name, level,
       status, duration_ms, payload_json
FROM raw_diagnostics
"""

RETAINED_ROWS_SQL = """
SELECT id, ingest_utc, event_time_utc, category, payload_json
FROM raw_diagnostics
WHERE event_time_utc IS NULL OR event_time_utc >= TIMESTAMP '2026-03-24 00:00:00'
"""

ACTIVITY_LANDING_ROWS_SQL = """
SELECT id, category, payload_json FROM raw_diagnostics
WHERE lower(rtrim(category)) = 'activityruns'
"""

EVENT_SOURCE_SQL = """
SELECT id AS RawId, coalesce(source, 'adf') AS Source FROM raw_diagnostics
WHERE lower(rtrim(category)) IN ('activityruns', 'pipelineruns')
"""

EVENT_STATUS_SQL = f"""
WITH {EVENT_ROWS}
SELECT RawId, coalesce({first_scalar('status', 'Status')}, status) AS Status FROM events_j
"""

PIPELINE_RUN_IDS_SQL = f"""
WITH {EVENT_ROWS}
SELECT RawId,
       {first_scalar('runId', 'RunId', 'pipelineRunId', 'PipelineRunId', 'correlationId',
                     'CorrelationId')} AS RunId,
       {first_scalar('pipelineName', 'PipelineName')} AS PipelineName
FROM events_j WHERE NOT is_act
"""

EVENT_TIME_SQL = f"WITH {EVENT_FIELDS} SELECT RawId, EventTimeUtc FROM events_f"

RUN_BOUNDS_SQL = f"WITH {EVENT_FIELDS} SELECT RawId, StartUtc, EndUtc FROM events_f"

INGESTION_LATENCY_SQL = f"WITH {EVENT_FIELDS} SELECT RawId, IngestionLatencySec FROM events_f"

RUN_DURATION_SQL = f"WITH {EVENT_FIELDS} SELECT RawId, DurationSecDerived FROM events_f"

COPY_METRICS_SQL = f"""
WITH {EVENT_FIELDS}
SELECT RawId, RowsCopied, CopyDurationSec, QueuingDurationSec FROM events_f WHERE is_act
"""

ERROR_MESSAGE_SQL = f"WITH {EVENT_FIELDS} SELECT RawId, ErrorMessage FROM events_f WHERE is_act"

DATE_KEY_SQL = f"""
WITH {EVENT_FIELDS}
SELECT RawId, EventTimeUtc,
       CAST(year(EventTimeUtc) * 10000 + month(EventTimeUtc) * 100 + day(EventTimeUtc) AS INTEGER) AS DateKey
FROM events_f
"""

ACTIVITY_IDS_SQL = f"""
WITH {EVENT_ROWS}
SELECT RawId,
       {first_scalar('activityName', 'ActivityName')} AS ActivityName,
       {first_scalar('activityType', 'ActivityType')} AS ActivityType,
       {first_scalar('activityRunId', 'ActivityRunId')} AS ActivityRunId,
       {first_scalar('pipelineName', 'PipelineName')} AS PipelineName,
       {first_scalar('pipelineRunId', 'PipelineRunId', 'correlationId', 'CorrelationId')} AS PipelineRunId
FROM events_j WHERE is_act
"""


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table with its fixed schema (empty if absent)."""
    common.start(spark)
    return tables.read_table(spark, tables.table_path(data_dir, "raw_diagnostics"))


def apply_retention(spark: SparkSession, data_dir: str, days: int = 7,
                    as_of: str = "2026-03-31 00:00:00") -> DataFrame:
    """Landing rows of the last ``days`` days by event time (undated rows kept)."""
    common.start(spark)
    kept = tables.apply_retention(common.raw(spark, data_dir), "event_time_utc", days, as_of)
    return kept.select("id", "ingest_utc", "event_time_utc", "category", "payload_json")


def cluster_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing table partitioned by folded category, time-sorted within files,
    and read it back."""
    common.start(spark)
    path = work_dir(spark, "clustered")
    tables.cluster_raw(common.raw(spark, data_dir), path)
    return tables.read_clustered(spark, path).select("id", "category", "category_key", "event_time_utc")


def unwrap_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows renamed, with wrapped payloads decoded."""
    common.start(spark)
    return ops.unwrap_payload(common.raw(spark, data_dir))


def filter_category(spark: SparkSession, data_dir: str, name: str = ops.ACTIVITY) -> DataFrame:
    """Landing rows of one category."""
    common.start(spark)
    return ops.filter_category(common.raw(spark, data_dir), name).select("id", "category", "payload_json")


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    common.start(spark)
    return ops.event_fields(common.raw(spark, data_dir))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of each activity or pipeline event."""
    return _fields(spark, data_dir).select("RawId", "EventTimeUtc")


def run_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end of each activity or pipeline event."""
    return _fields(spark, data_dir).select("RawId", "StartUtc", "EndUtc")


def activity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and run ids of each activity event."""
    f = _fields(spark, data_dir).where(F.col("IsActivity"))
    return f.select("RawId", "ActivityName", "ActivityType", "ActivityRunId", "PipelineName",
                    F.col("ActivityPipelineRunId").alias("PipelineRunId"))


def pl_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run id and pipeline name of each pipeline event."""
    return _fields(spark, data_dir).where(~F.col("IsActivity")).select("RawId", "RunId", "PipelineName")


def event_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each activity or pipeline event."""
    return _fields(spark, data_dir).select("RawId", "Status")


def default_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source of each activity or pipeline event, 'adf' when missing."""
    common.start(spark)
    return ops.default_source(common.raw(spark, data_dir))


def io_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input, output and error fragments of each activity event."""
    f = _fields(spark, data_dir).where(F.col("IsActivity"))
    return f.select(
        "RawId", "InputJson", "OutputJson", "ErrorJson",
        F.col("InputJson").isNotNull().alias("has_input"),
        F.col("OutputJson").isNotNull().alias("has_output"),
        F.col("ErrorJson").isNotNull().alias("has_error"),
    )


def tags_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags of each activity or pipeline event as JSON text."""
    f = _fields(spark, data_dir)
    return f.select("RawId", "TagsJson", F.col("TagsJson").isNotNull().alias("has_tags"))


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from event time to landing."""
    return _fields(spark, data_dir).select("RawId", "IngestionLatencySec")


def run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from start to end, ignoring placeholder ends."""
    return _fields(spark, data_dir).select("RawId", "DurationSecDerived")


def copy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows copied, copy duration and queue time of each activity event."""
    f = _fields(spark, data_dir).where(F.col("IsActivity"))
    return f.select("RawId", "RowsCopied", "CopyDurationSec", "QueuingDurationSec")


def error_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error message of each activity event."""
    f = _fields(spark, data_dir).where(F.col("IsActivity"))
    return f.select("RawId", "ErrorMessage")


def activity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized activity events."""
    common.start(spark)
    return ops.activity_runs(common.raw(spark, data_dir))


def pl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized pipeline events."""
    common.start(spark)
    return ops.pl_runs(common.raw(spark, data_dir))


def events_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one event table of pipeline and activity events."""
    common.start(spark)
    return ops.events_normalized(common.raw(spark, data_dir))


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar key of each event's day."""
    common.start(spark)
    events = ops.events_normalized(common.raw(spark, data_dir))
    return ops.with_date_key(events).select("RawId", "EventTimeUtc", "DateKey")


def write_events(raw: DataFrame, path: str) -> None:
    """Normalize ``raw`` and write the event table to ``path``, replacing what was there."""
    ops.events_normalized(raw).write.mode("overwrite").parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(schemas.EVENT_COLUMNS)


def normalize_landing(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Batch job: normalize the landing table, write the event table to ``out``, replacing it
    there, and return it."""
    common.start(spark)
    path = out or work_dir(spark, "events")
    write_events(common.raw(spark, data_dir), path)
    return read_events(spark, path)


EVENTS_LOOKUP_SQL = f"""
WITH {EVENT_FIELDS}
SELECT f.RawId, EntityType, EntityName, ActivityRunId AS RunId, PipelineRunId, f.Status, EventTimeUtc, IngestUtc,
       DurationSecDerived, ErrorMessage
FROM events_f f JOIN raw_diagnostics r ON r.id = f.RawId
WHERE is_act AND r.event_time_utc >= TIMESTAMP '2026-03-24' AND r.event_time_utc < TIMESTAMP '2026-03-31'
"""

LOOKUP_COLUMNS = [
    "RawId", "EntityType", "EntityName", "RunId", "PipelineRunId", "Status", "EventTimeUtc", "IngestUtc",
    "DurationSecDerived", "ErrorMessage",
]


def events_lookup(spark: SparkSession, data_dir: str, category: str = ops.ACTIVITY, start: str = "2026-03-24 00:00:00",
                  end: str = "2026-03-31 00:00:00") -> DataFrame:
    """Events of one category and time window, looked up in the clustered landing table."""
    common.start(spark)
    path = work_dir(spark, "clustered")
    tables.cluster_raw(common.raw(spark, data_dir), path)
    return ops.events_normalized(tables.lookup_clustered(spark, path, category, start, end)).select(LOOKUP_COLUMNS)


def payload_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that the landing payloads hold, per category, with its type and counts."""
    common.start(spark)
    return inventory.payload_inventory(common.raw(spark, data_dir))
