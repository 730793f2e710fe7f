"""Fixed schemas of the tables the jobs read and write. Nothing is ever inferred."""

from pyspark.sql.types import (
    ByteType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MESSAGES = StructType([
    StructField("partition_id", IntegerType()),
    StructField("seq_no", LongType()),
    StructField("enqueued_utc", TimestampType()),
    StructField("body", StringType()),
])

WORKSPACE_LOGS = StructType([
    StructField("item_id", StringType()),
    StructField("table_name", StringType()),
    StructField("time_generated", TimestampType()),
    StructField("record_json", StringType()),
])

# The landing table: one row per ingested record.
LANDING = StructType([
    StructField("id", LongType()),
    StructField("ingest_utc", TimestampNTZType()),
    StructField("source", StringType()),
    StructField("category", StringType()),
    StructField("event_time_utc", TimestampNTZType()),
    StructField("resource_id", StringType()),
    StructField("operation_name", StringType()),
    StructField("level", StringType()),
    StructField("status", StringType()),
    StructField("duration_ms", LongType()),
    StructField("payload_json", StringType()),
])

LANDING_COLUMNS = [f.name for f in LANDING.fields]

# Landing width limits (characters, trailing spaces not counted) and required columns.
LANDING_WIDTHS = {
    "source": 32,
    "category": 128,
    "resource_id": 512,
    "operation_name": 256,
    "level": 32,
    "status": 64,
}
LANDING_NOT_NULL = ["id", "ingest_utc", "source", "payload_json"]

DIMENSIONS = {
    "category": StructType([
        StructField("CategoryKey", IntegerType()),
        StructField("Category", StringType()),
    ]),
    "status": StructType([
        StructField("StatusKey", IntegerType()),
        StructField("Status", StringType()),
    ]),
    "severity": StructType([
        StructField("SeverityKey", IntegerType()),
        StructField("Severity", StringType()),
    ]),
    "source": StructType([
        StructField("SourceKey", IntegerType()),
        StructField("Source", StringType()),
    ]),
    "entity": StructType([
        StructField("EntityKey", IntegerType()),
        StructField("EntityType", StringType()),
        StructField("EntityName", StringType()),
    ]),
    "operation": StructType([
        StructField("OperationKey", IntegerType()),
        StructField("OperationName", StringType()),
    ]),
    "resource": StructType([
        StructField("ResourceKey", IntegerType()),
        StructField("ResourceId", StringType()),
        StructField("SubscriptionId", StringType()),
        StructField("ResourceGroupName", StringType()),
        StructField("ProviderNamespace", StringType()),
        StructField("ResourceType", StringType()),
        StructField("ResourceName", StringType()),
    ]),
    "date": StructType([
        StructField("DateKey", IntegerType()),
        StructField("Date", DateType()),
        StructField("Year", ShortType()),
        StructField("Quarter", ByteType()),
        StructField("MonthNumber", ByteType()),
        StructField("MonthName", StringType()),
        StructField("WeekOfYear", ByteType()),
        StructField("DayOfMonth", ByteType()),
        StructField("DayOfWeek", ByteType()),
        StructField("DayName", StringType()),
    ]),
}

# Dimension rules: columns that may be NULL, and widths in characters (trailing spaces not counted).
DIMENSION_NULLABLE = [
    "SubscriptionId", "ResourceGroupName", "ProviderNamespace", "ResourceType", "ResourceName",
]
DIMENSION_WIDTHS = {
    "Source": 32,
    "Status": 64, "Severity": 64, "EntityType": 64, "SubscriptionId": 64,
    "Category": 128, "ResourceGroupName": 128, "ProviderNamespace": 128,
    "OperationName": 256, "ResourceType": 256, "ResourceName": 256,
    "EntityName": 512, "ResourceId": 512,
    "MonthName": 20, "DayName": 20,
}
# Columns, or pairs of columns, whose values no two members of a dimension share.
DIMENSION_UNIQUE = {
    "date": [["DateKey"]],
    "source": [["SourceKey"], ["Source"]],
    "status": [["StatusKey"], ["Status"]],
    "severity": [["SeverityKey"], ["Severity"]],
    "category": [["CategoryKey"], ["Category"]],
    "entity": [["EntityKey"], ["EntityType", "EntityName"]],
    "resource": [["ResourceKey"], ["ResourceId"]],
    "operation": [["OperationKey"], ["OperationName"]],
}

EVENT_COLUMNS = [
    "RawId", "IngestUtc", "EventTimeUtc", "StartUtc", "EndUtc", "Source", "EntityType",
    "EntityName", "RunId", "PipelineRunId", "ActivityRunId", "ActivityType", "Status",
    "Level", "Category", "ResourceId", "OperationName", "IngestionLatencySec",
    "DurationSecDerived", "RowsCopied", "CopyDurationSec", "QueuingDurationSec",
    "ErrorMessage", "InputJson", "OutputJson", "ErrorJson", "TagsJson", "PayloadJson",
]

FACT = StructType(
    [StructField("RawId", LongType())]
    + [StructField(name, IntegerType()) for name in (
        "DateKey", "SourceKey", "EntityKey", "StatusKey", "SeverityKey", "CategoryKey", "ResourceKey",
        "OperationKey")]
    + [StructField(name, TimestampNTZType()) for name in ("EventTimeUtc", "IngestUtc", "StartUtc", "EndUtc")]
    + [
        StructField("IngestionLatencySec", IntegerType()),
        StructField("DurationSecDerived", IntegerType()),
        StructField("RowsCopied", LongType()),
        StructField("CopyDurationSec", IntegerType()),
        StructField("QueuingDurationSec", IntegerType()),
    ]
    + [StructField(name, StringType()) for name in (
        "RunId", "PipelineRunId", "ActivityRunId", "ActivityType", "ErrorMessage", "InputJson", "OutputJson",
        "ErrorJson", "TagsJson", "PayloadJson")]
)

FACT_COLUMNS = [f.name for f in FACT.fields]

LATEST_COLUMNS = [
    "Source", "PipelineName", "PipelineRunId", "Status", "EventTimeUtc", "IngestUtc",
    "DurationSecDerived", "IngestionLatencySec", "ResourceId", "OperationName",
    "PayloadJson", "rn",
]
