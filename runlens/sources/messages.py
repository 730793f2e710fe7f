"""The broker's message stream, read as text lines.

A message is identified by (partition_id, seq_no); a redelivered copy is the same
message and is kept once. Its body holds one JSON document per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import schemas

# White space stripped around each line; it includes the carriage return of CRLF bodies.
LINE_WHITESPACE = " \t\r\n\x0b\x0c"


def load_messages(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Scan the message table (Parquet) with its fixed schema, as a batch or a stream."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schemas.MESSAGES).parquet(path)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Keep each (partition_id, seq_no) once.

    The dedup aggregates partially before its shuffle, so redelivered copies collapse
    inside each input task: a message redelivered so often that its copies are a third
    of the input still sends one row per task, not all copies to one reducer. Ordering
    for numbering is left to the consumer that needs it.
    """
    return messages.dropDuplicates(["partition_id", "seq_no"])


def split_lines(messages: DataFrame, keep: list[str | Column] | None = None) -> DataFrame:
    """One row per non-blank line: ``line_no`` counts from 0 over all lines of the body,
    blank ones included; ``value`` is the line without surrounding white space."""
    extra = keep if keep is not None else ["enqueued_utc"]
    exploded = messages.select(
        "partition_id", "seq_no", *extra,
        F.posexplode(F.split(F.col("body"), "\n")).alias("line_no", "raw_line"),
    )
    return (
        exploded.withColumn("value", F.trim(F.col("raw_line"), F.lit(LINE_WHITESPACE)))
        .where(F.col("value") != "")
        .withColumn("line_no", F.col("line_no").cast("int"))
        .drop("raw_line")
    )


def read_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages as lines: partition_id, seq_no, enqueued_utc, line_no, value."""
    lines = split_lines(distinct_messages(messages))
    return lines.select("partition_id", "seq_no", "enqueued_utc", "line_no", "value")
