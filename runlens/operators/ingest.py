"""From message lines to landing rows: decode envelopes, flatten records, derive the
producer label, project typed columns and stamp landing ids.

Records stay VARIANT from the envelope parse onwards, so each line is parsed once.
Fields are looked up by their camelCase key, then the PascalCase spelling that the
table-export producer uses; a non-scalar value counts as absent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.cache import per_context
from runlens.functions.json import json_scalar, json_text, parse_json, parse_records, strict_integer
from runlens.functions.time import read_utc_millis
from runlens.operators.keys import with_dense_ids

MESSAGE_ORDER = ["partition_id", "seq_no", "line_no", "pos"]


def _pascal(key: str) -> str:
    return key[:1].upper() + key[1:]


def record_field(rec: Column, key: str) -> Column:
    """Scalar text of ``key`` in a record, else of its PascalCase spelling."""
    return F.coalesce(json_scalar(rec, f"$.{key}"), json_scalar(rec, f"$.{_pascal(key)}"))


def record_integer(rec: Column, key: str) -> Column:
    """``record_field`` as a whole number; NULL for one sent with a fraction, even .0."""
    return strict_integer(record_field(rec, key), "bigint")


def decode_envelopes(lines: DataFrame, as_text: bool = True) -> DataFrame:
    """Lines holding a JSON object whose ``records`` is an array (empty included).

    Anything else (not JSON, cut off, another JSON value, no ``records``, a non-array or
    null ``records``) gives no row and no error. ``records`` is the array of elements,
    as JSON text (``as_text``) or as VARIANT for further work; ``n_records`` its length.
    """
    arr = parse_records(F.col("value"))
    out = lines.withColumn("_records", arr).where(F.col("_records").isNotNull())
    out = out.withColumn("n_records", F.size("_records").cast("int"))
    records = F.transform("_records", json_text) if as_text else F.col("_records")
    return out.withColumn("records", records).drop("_records", "value")


def flatten_records(envelopes: DataFrame) -> DataFrame:
    """One row per element of ``records`` with its 0-based ``pos``; empty or missing
    arrays give none.

    The outer form plus a filter on the position keeps the optimizer from inferring a
    non-empty-array filter below the line parse, which would parse every line twice.
    """
    cols = [c for c in envelopes.columns if c not in ("records", "n_records")]
    return (
        envelopes.select(*cols, F.posexplode_outer("records").alias("pos", "record"))
        .where(F.col("pos").isNotNull())
        .withColumn("pos", F.col("pos").cast("int"))
    )


def provider_segment(resource_id: Column) -> Column:
    """Text after the first ``/providers/`` (any case) up to the next ``/`` or the end."""
    return F.when(
        resource_id.rlike("(?i)/providers/"),
        F.regexp_extract(resource_id, "(?i)/providers/([^/]*)", 1),
    )


def derive_source(rec: Column) -> Column:
    """Producer label: ``resourceProvider``; ``operationName`` up to its first ``/`` (all
    of it without one); the provider segment of ``resourceId``; else ``unknown``."""
    return F.coalesce(
        record_field(rec, "resourceProvider"),
        F.substring_index(record_field(rec, "operationName"), "/", 1),
        provider_segment(record_field(rec, "resourceId")),
        F.lit("unknown"),
    )


def project_record(rec: Column) -> list[Column]:
    """The landing columns of one VARIANT record (ids and ingest time excluded)."""
    return [
        derive_source(rec).alias("source"),
        record_field(rec, "category").alias("category"),
        read_utc_millis(record_field(rec, "time")).alias("event_time_utc"),
        record_field(rec, "resourceId").alias("resource_id"),
        record_field(rec, "operationName").alias("operation_name"),
        record_field(rec, "level").alias("level"),
        record_field(rec, "status").alias("status"),
        record_integer(rec, "durationMs").alias("duration_ms"),
        json_text(rec).alias("payload_json"),
    ]


@per_context
def _record_columns() -> tuple:
    return tuple(project_record(F.col("record")))


def project_raw(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed landing columns of each flattened VARIANT ``record``, keeping ``keep``."""
    keep = keep if keep is not None else MESSAGE_ORDER
    return records.select(*keep, *_record_columns())


def stamp_raw(
    projected: DataFrame,
    first_id: int | Column = 1,
    ingest_time: dt.datetime | str | Column | None = None,
    order: list[str] | None = None,
) -> DataFrame:
    """Add ``id`` (dense from ``first_id`` in message order) and ``ingest_utc``.

    ``ingest_time`` defaults to the current time; it is truncated to whole milliseconds.
    """
    if ingest_time is None:
        ts = F.current_timestamp()
    elif isinstance(ingest_time, Column):
        ts = ingest_time
    elif isinstance(ingest_time, dt.datetime):
        ts = F.lit(ingest_time.isoformat(sep=" ")).cast("timestamp_ntz")
    else:
        ts = F.lit(str(ingest_time)).cast("timestamp_ntz")
    numbered = with_dense_ids(projected, order or MESSAGE_ORDER, "id", first_id)
    return numbered.withColumn(
        "ingest_utc", F.date_trunc("millisecond", ts.cast("timestamp_ntz")).cast("timestamp_ntz")
    )


def records_from_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct messages -> lines -> envelopes -> one VARIANT ``record`` per element.

    Lines without a ``records`` array need no filter here: they explode to nothing.
    """
    from runlens.sources.messages import distinct_messages, split_lines

    lines = split_lines(distinct_messages(messages), keep=keep if keep is not None else [])
    arr = parse_records(F.col("value"))
    envelopes = lines.withColumn("records", arr).drop("value")
    return flatten_records(envelopes)


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Message lines that hold no envelope, with the ``reason``: ``invalid_json`` unless the line is
    exactly one JSON document, else ``no_records``. An empty ``records`` array is no fault."""
    found = lines.where(parse_records(F.col("value")).isNull())
    reason = F.when(parse_json("value").isNull(), F.lit("invalid_json")).otherwise(F.lit("no_records"))
    return found.withColumn("reason", reason)
