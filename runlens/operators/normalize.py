"""Landing rows -> normalized activity and pipeline events.

Only rows whose category is ActivityRuns or PipelineRuns (ignoring case and trailing
spaces) become events. The payload, unwrapped once if it was stored as a JSON string,
is parsed once to VARIANT and every field is read from it. One projection serves both
kinds, so the event table needs a single scan of the landing table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens import schemas
from runlens.functions.json import (
    container_text,
    first_scalar,
    json_fragment,
    json_scalar,
    parse_json,
    parsed_column,
    strict_integer,
    string_value,
)
from runlens.functions.cache import per_context
from runlens.functions.text import fold
from runlens.functions.time import (
    PLACEHOLDER_END_BEFORE,
    date_key,
    read_wall_time,
    whole_seconds_between,
)

ACTIVITY = "ActivityRuns"
PIPELINE = "PipelineRuns"
DEFAULT_SOURCE = "adf"

# Time keys in precedence order for each kind of event.
ACTIVITY_TIME_KEYS = ("time", "env_time", "TimeGenerated")
PIPELINE_TIME_KEYS = ("time", "TimeGenerated", "env_time")

ACTIVITY_RUN_COLUMNS = [
    "RawId", "IngestUtc", "EventTimeUtc", "StartUtc", "EndUtc", "Source", "ActivityName",
    "ActivityType", "ActivityRunId", "PipelineName", "PipelineRunId", "Status", "Level",
    "Category", "ResourceId", "OperationName", "IngestionLatencySec", "DurationSecDerived",
    "RowsCopied", "CopyDurationSec", "QueuingDurationSec", "ErrorMessage", "InputJson",
    "OutputJson", "ErrorJson", "TagsJson", "PayloadJson",
]
PIPELINE_RUN_COLUMNS = [
    "RawId", "IngestUtc", "EventTimeUtc", "StartUtc", "EndUtc", "Source", "RunId",
    "PipelineName", "Status", "Level", "Category", "ResourceId", "OperationName",
    "IngestionLatencySec", "DurationSecDerived", "TagsJson", "PayloadJson",
]


def category_is(col: Column | str, name: str) -> Column:
    """Category equality ignoring case and trailing spaces; NULL never matches."""
    return F.coalesce(fold(col) == fold(F.lit(name)), F.lit(False))


def filter_category(raw: DataFrame, name: str = ACTIVITY, col: str = "category") -> DataFrame:
    """Landing rows of one category, unchanged."""
    return raw.where(category_is(col, name))


def unwrapped_payload(payload: Column) -> Column:
    """The payload object text: a payload stored as a JSON string (after leading spaces)
    is decoded once, NULL if that string literal is malformed; others pass unchanged."""
    return F.when(F.ltrim(payload).startswith('"'), string_value(payload)).otherwise(payload)


def unwrap_payload(raw: DataFrame) -> DataFrame:
    """Landing columns renamed for the views, plus the decoded ``PayloadObjJson``."""
    return raw.select(
        F.col("id").cast("bigint").alias("RawId"),
        F.col("ingest_utc").alias("IngestUtc"),
        F.col("source").alias("Source"),
        F.col("category").alias("Category"),
        F.col("resource_id").alias("ResourceId"),
        F.col("operation_name").alias("OperationName"),
        F.col("level").alias("Level"),
        F.col("status").alias("Status"),
        F.col("duration_ms").alias("DurationMs"),
        F.col("payload_json").alias("PayloadJson"),
        unwrapped_payload(F.col("payload_json")).alias("PayloadObjJson"),
    )


def _first_time(v: Column, keys: tuple[str, ...]) -> Column:
    return F.coalesce(*[read_wall_time(json_scalar(v, f"$.{k}")) for k in keys])


def _string_fragment(v: Column, key: str) -> tuple[Column, Column]:
    """A top-level string holding a JSON object or array: (its text, its VARIANT)."""
    text = json_scalar(v, f"$.{key}")
    parsed = parse_json(text)
    valid = text.rlike(r"^\s*[\[{]") & parsed.isNotNull()
    return F.when(valid, text), F.when(valid, parsed)


def _io(v: Column, key: str) -> tuple[Column, Column]:
    """``properties.<key>`` as an object or array, else a top-level string of JSON."""
    nested = json_fragment(v, f"$.properties.{key}")
    text, parsed = _string_fragment(v, key)
    node = F.when(nested.isNotNull(), F.try_variant_get(v, f"$.properties.{key}", "variant"))
    return F.coalesce(nested, text), F.coalesce(node, parsed)


def _tags(v: Column) -> Column:
    choices = []
    for key in ("tags", "Tags"):
        choices.append(json_fragment(v, f"$.{key}"))
        choices.append(container_text(json_scalar(v, f"$.{key}")))
    return F.coalesce(*choices)


@per_context
def _payload_fields() -> tuple:
    """Columns read from the parsed payload ``_v`` (built once per Spark context)."""
    v = F.col("_v")
    act = F.col("IsActivity")
    input_text, _ = _io(v, "Input")
    output_text, output_node = _io(v, "Output")
    error_text, error_node = _io(v, "Error")
    return (
        F.when(act, _first_time(v, ACTIVITY_TIME_KEYS))
        .otherwise(_first_time(v, PIPELINE_TIME_KEYS)).alias("EventTimeUtc"),
        _first_time(v, ("start", "Start")).alias("StartUtc"),
        _first_time(v, ("end", "End")).alias("EndUtc"),
        F.coalesce(first_scalar(v, ["$.status", "$.Status"]), F.col("RawStatus")).alias("Status"),
        F.when(act, first_scalar(v, ["$.activityName", "$.ActivityName"])).alias("ActivityName"),
        F.when(act, first_scalar(v, ["$.activityType", "$.ActivityType"])).alias("ActivityType"),
        F.when(act, first_scalar(v, ["$.activityRunId", "$.ActivityRunId"])).alias("ActivityRunId"),
        first_scalar(v, ["$.pipelineName", "$.PipelineName"]).alias("PipelineName"),
        F.when(act, first_scalar(
            v, ["$.pipelineRunId", "$.PipelineRunId", "$.correlationId", "$.CorrelationId"]
        )).alias("ActivityPipelineRunId"),
        F.when(~act, first_scalar(
            v, ["$.runId", "$.RunId", "$.pipelineRunId", "$.PipelineRunId",
                "$.correlationId", "$.CorrelationId"]
        )).alias("RunId"),
        F.when(act, input_text).alias("InputJson"),
        F.when(act, output_text).alias("OutputJson"),
        F.when(act, error_text).alias("ErrorJson"),
        F.when(act, output_node).alias("_out"),
        F.when(act, error_node).alias("_err"),
        _tags(v).alias("TagsJson"),
    )


@per_context
def _derived_fields() -> tuple:
    """Columns derived from the payload fields (built once per Spark context)."""
    out, err = F.col("_out"), F.col("_err")
    end = F.col("EndUtc")
    return (
        F.when(F.col("EventTimeUtc").isNotNull(),
               whole_seconds_between(F.col("EventTimeUtc"), F.col("IngestUtc"))
               ).alias("IngestionLatencySec"),
        F.when(F.col("StartUtc").isNotNull() & end.isNotNull()
               & (end > F.lit(PLACEHOLDER_END_BEFORE).cast("timestamp_ntz")),
               whole_seconds_between(F.col("StartUtc"), end)).alias("DurationSecDerived"),
        strict_integer(json_scalar(out, "$.rowsCopied"), "bigint").alias("RowsCopied"),
        strict_integer(json_scalar(out, "$.copyDuration"), "int").alias("CopyDurationSec"),
        strict_integer(json_scalar(out, "$.executionDetails[0].profile.queue.duration"),
                       "int").alias("QueuingDurationSec"),
        first_scalar(err, ["$.message", "$.Message", "$.details"]).alias("ErrorMessage"),
    )


@per_context
def _landing_fields() -> tuple:
    """Landing columns renamed, and the kind of each row (built once per Spark context)."""
    return (
        F.col("id").cast("bigint").alias("RawId"),
        F.col("ingest_utc").alias("IngestUtc"),
        F.coalesce(F.col("source"), F.lit(DEFAULT_SOURCE)).alias("Source"),
        F.col("category").alias("Category"),
        F.col("resource_id").alias("ResourceId"),
        F.col("operation_name").alias("OperationName"),
        F.col("level").alias("Level"),
        F.col("status").alias("RawStatus"),
        category_is("category", ACTIVITY).alias("IsActivity"),
        unwrapped_payload(F.col("payload_json")).alias("PayloadJson"),
    )


@per_context
def _event_rows_filter():
    return category_is("category", ACTIVITY) | category_is("category", PIPELINE)


def event_rows(raw: DataFrame) -> DataFrame:
    """The landing rows that become events, unchanged. Use it for what needs no payload field."""
    return raw.where(_event_rows_filter())


def default_source(raw: DataFrame) -> DataFrame:
    """``RawId`` and ``Source`` of every event; a missing source reads ``adf``. No payload is read."""
    return event_rows(raw).select(
        F.col("id").alias("RawId"), F.coalesce(F.col("source"), F.lit(DEFAULT_SOURCE)).alias("Source"))


def event_fields(raw: DataFrame) -> DataFrame:
    """Every normalized field of the activity and pipeline rows of ``raw``.

    ``IsActivity`` tells the kind. Activity-only fields are NULL on pipeline rows and
    the other way round; ``PipelineRunId`` is the activity's pipeline run and ``RunId``
    the pipeline's own run id.
    """
    base = event_rows(raw).select(*_landing_fields())
    base = parsed_column(base, F.col("PayloadJson"), "_v")
    fields = base.select(
        "RawId", "IngestUtc", "Source", "Category", "ResourceId", "OperationName", "Level",
        "IsActivity", "PayloadJson", *_payload_fields(),
    )
    return fields.select("*", *_derived_fields()).drop("_out", "_err")


def activity_runs(raw: DataFrame) -> DataFrame:
    """Normalized activity events: one row per ActivityRuns landing row, 27 columns."""
    fields = event_fields(raw).where(F.col("IsActivity"))
    return fields.withColumn("PipelineRunId", F.col("ActivityPipelineRunId")).select(
        ACTIVITY_RUN_COLUMNS
    )


def pl_runs(raw: DataFrame) -> DataFrame:
    """Normalized pipeline events: one row per PipelineRuns landing row, 17 columns."""
    return event_fields(raw).where(~F.col("IsActivity")).select(PIPELINE_RUN_COLUMNS)


def events_from_fields(fields: DataFrame) -> DataFrame:
    """The 28-column event table from ``event_fields``: both kinds in one projection."""
    act = F.col("IsActivity")
    return fields.select(
        "RawId", "IngestUtc", "EventTimeUtc", "StartUtc", "EndUtc", "Source",
        F.when(act, F.lit("activity_run")).otherwise(F.lit("pipeline_run")).alias("EntityType"),
        F.when(act, F.col("ActivityName")).otherwise(F.col("PipelineName")).alias("EntityName"),
        F.when(act, F.col("ActivityRunId")).otherwise(F.col("RunId")).alias("RunId"),
        F.when(act, F.col("ActivityPipelineRunId")).otherwise(F.col("RunId")).alias("PipelineRunId"),
        "ActivityRunId", "ActivityType", "Status", "Level", "Category", "ResourceId",
        "OperationName", "IngestionLatencySec", "DurationSecDerived", "RowsCopied",
        "CopyDurationSec", "QueuingDurationSec", "ErrorMessage", "InputJson", "OutputJson",
        "ErrorJson", "TagsJson", "PayloadJson",
    )


def events_normalized(raw: DataFrame) -> DataFrame:
    """Pipeline and activity events together in the 28 event columns, nothing deduplicated."""
    return events_from_fields(event_fields(raw)).select(schemas.EVENT_COLUMNS)


def with_date_key(events: DataFrame, ts: str = "EventTimeUtc") -> DataFrame:
    """Add ``DateKey`` (yyyyMMdd of the event's day); NULL without an event time."""
    return events.withColumn("DateKey", date_key(F.col(ts)))
