"""Recovery after an outage: exported log records that never reached the landing table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.json import canonical_json, parse_json
from runlens.operators.ingest import project_raw
from runlens.operators.normalize import unwrapped_payload


def _content(parsed: Column) -> Column:
    """Digest of a JSON object, the same for all texts equal as JSON; NULL for anything else."""
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), F.sha2(canonical_json(parsed), 256))


def missing_records(exported: DataFrame, landed: DataFrame) -> DataFrame:
    """Landing columns, without id and ingest time, of the ``exported`` records that no payload of
    ``landed`` equals as JSON, with their ``item_id``.

    Records equal to each other count once, as the one of the lowest ``item_id``. Whatever is no
    JSON object is left out on both sides. Only digests are shuffled and compared, and copies
    combine before the shuffle, so a record that repeats often costs one row per task.
    """
    candidates = exported.select("item_id", _content(parse_json("record_json")).alias("content"))
    first = candidates.where(F.col("content").isNotNull()).groupBy("content").agg(F.min("item_id").alias("item_id"))
    known = landed.select(_content(parse_json(unwrapped_payload(F.col("payload_json")))).alias("content")).distinct()
    missing = first.join(known, "content", "left_anti").select("item_id")
    records = exported.join(missing, "item_id", "left_semi").select(
        "item_id", "record_json", parse_json("record_json").alias("record"))
    return project_raw(records, keep=["item_id", "record_json"]).withColumn(
        "payload_json", F.col("record_json")).drop("record_json")
