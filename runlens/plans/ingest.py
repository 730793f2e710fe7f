"""Ingest jobs: broker messages -> landing rows, and the sinks around them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import schemas
from runlens.functions.json import json_text
from runlens.operators import ingest as ops
from runlens.operators import ordering, quality, recovery
from runlens.operators.keys import with_dense_ids
from runlens.plans import common
from runlens.plans.reference_sql import scalar
from runlens.session import work_dir
from runlens.sources import export, tables
from runlens.sources import messages as msg

ORDER = ops.MESSAGE_ORDER

# Reference SQL (DuckDB, over the tables by name) of what some jobs return.
_WS = "' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)"
_LINES = f"""
msg AS (SELECT DISTINCT partition_id, seq_no, enqueued_utc, body FROM diag_messages),
split AS (
    SELECT partition_id, seq_no, enqueued_utc,
           unnest(string_split(body, chr(10))) AS raw_line,
           unnest(range(len(string_split(body, chr(10))))) AS line_no
    FROM msg
),
lines AS (
    SELECT partition_id, seq_no, enqueued_utc, CAST(line_no AS INTEGER) AS line_no,
           trim(raw_line, {_WS}) AS value
    FROM split WHERE trim(raw_line, {_WS}) <> ''
),
recs AS (
    SELECT partition_id, seq_no, line_no,
           unnest(json_extract(value, '$.records[*]')) AS rec,
           unnest(range(CAST(json_array_length(value, '$.records') AS BIGINT))) AS pos
    FROM lines WHERE json_valid(value) AND json_type(value, '$.records') = 'ARRAY'
)"""


def _field(key: str) -> str:
    pascal = key[:1].upper() + key[1:]
    return f"coalesce({scalar(key, 'rec')}, {scalar(pascal, 'rec')})"


_SOURCE = (
    f"coalesce({_field('resourceProvider')}, split_part({_field('operationName')}, '/', 1), "
    f"CASE WHEN regexp_matches({_field('resourceId')}, '(?i)/providers/') "
    f"THEN regexp_extract({_field('resourceId')}, '(?i)/providers/([^/]*)', 1) END, 'unknown')"
)

MESSAGE_LINES_SQL = f"""
WITH {_LINES}
SELECT partition_id, seq_no, enqueued_utc, line_no, value FROM lines
"""

RECORD_SOURCES_SQL = f"""
WITH {_LINES}
SELECT partition_id, seq_no, line_no, CAST(pos AS INTEGER) AS pos, {_SOURCE} AS source FROM recs
"""

LANDING_RULES_SQL = f"""
WITH {_LINES},
proj AS (
    SELECT {_SOURCE} AS source, {_field('category')} AS category, {_field('resourceId')} AS resource_id,
           {_field('operationName')} AS operation_name, {_field('level')} AS level,
           {_field('status')} AS status
    FROM recs
),
c AS (
    SELECT count(*) FILTER (WHERE source IS NULL) AS ns,
           count(*) FILTER (WHERE length(rtrim(source)) > 32) AS ws,
           count(*) FILTER (WHERE length(rtrim(category)) > 128) AS wc,
           count(*) FILTER (WHERE length(rtrim(resource_id)) > 512) AS wr,
           count(*) FILTER (WHERE length(rtrim(operation_name)) > 256) AS wo,
           count(*) FILTER (WHERE length(rtrim(level)) > 32) AS wl,
           count(*) FILTER (WHERE length(rtrim(status)) > 64) AS wt
    FROM proj
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 'not_null_id' AS rule, 0 AS violations
    UNION ALL SELECT 'not_null_ingest_utc', 0
    UNION ALL SELECT 'not_null_source', ns FROM c
    UNION ALL SELECT 'not_null_payload_json', 0
    UNION ALL SELECT 'width_source', ws FROM c
    UNION ALL SELECT 'width_category', wc FROM c
    UNION ALL SELECT 'width_resource_id', wr FROM c
    UNION ALL SELECT 'width_operation_name', wo FROM c
    UNION ALL SELECT 'width_level', wl FROM c
    UNION ALL SELECT 'width_status', wt FROM c
    UNION ALL SELECT 'unique_id', 0
)
"""

FAN_OUT_COUNTS_SQL = f"""
WITH {_LINES},
cats AS (SELECT {_field('category')} AS category FROM recs)
SELECT s.sink, category, count(*) AS records
FROM cats, (VALUES ('archive'), ('hot')) s(sink)
GROUP BY s.sink, category
"""


def landing_rows(
    messages: DataFrame,
    first_id: int = 1,
    ingest_time: dt.datetime | str | None = None,
) -> DataFrame:
    """Landing rows of ``messages``: each message once, malformed lines skipped, one row
    per record, ids dense from ``first_id`` in message order.

    The dedup collapses redelivered copies map-side before its shuffle; the numbering
    then range-partitions the records on the full message order (partition, sequence,
    line, position), so even one very large message is split across ranges.
    """
    records = ops.records_from_messages(messages)
    projected = ops.project_raw(records)
    numbered = with_dense_ids(projected, ORDER, "id", first_id)
    if ingest_time is None:
        ts = F.current_timestamp()
    elif isinstance(ingest_time, dt.datetime):
        ts = F.lit(ingest_time.isoformat(sep=" ")).cast("timestamp_ntz")
    else:
        ts = F.lit(str(ingest_time)).cast("timestamp_ntz")
    stamped = numbered.withColumn(
        "ingest_utc", F.date_trunc("millisecond", ts.cast("timestamp_ntz")).cast("timestamp_ntz")
    )
    return stamped


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered message once, as its non-blank lines."""
    common.start(spark)
    return msg.read_messages(common.messages(spark, data_dir))


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that hold a ``records`` array, with the elements as JSON text."""
    common.start(spark)
    lines = msg.read_messages(common.messages(spark, data_dir))
    return ops.decode_envelopes(lines).select(
        "partition_id", "seq_no", "line_no", "n_records", "records"
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every envelope, with its position."""
    common.start(spark)
    recs = ops.records_from_messages(common.messages(spark, data_dir))
    return recs.select(*ORDER, json_text(F.col("record")).alias("record"))


def derive_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer label of every record."""
    common.start(spark)
    recs = ops.records_from_messages(common.messages(spark, data_dir))
    return recs.select(*ORDER, ops.derive_source(F.col("record")).alias("source"))


def project_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landing columns of every record."""
    common.start(spark)
    return ops.project_raw(ops.records_from_messages(common.messages(spark, data_dir)))


def stamp_raw(spark: SparkSession, data_dir: str, first_id: int = 1,
              ingest_time: str = "2026-04-01 00:00:00") -> DataFrame:
    """Landing ids and ingest time of every record."""
    common.start(spark)
    rows = landing_rows(common.messages(spark, data_dir), first_id, ingest_time)
    return rows.select(*ORDER, "id", "ingest_utc")


def check_landing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per landing rule over the rows an ingest would land."""
    common.start(spark)
    return quality.check_landing_rules(landing_rows(common.messages(spark, data_dir)))


def enforce_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows an ingest would land, or an error naming the broken landing rules."""
    common.start(spark)
    rows = quality.enforce_output(landing_rows(common.messages(spark, data_dir)))
    return rows.select([c for c in schemas.LANDING_COLUMNS if c != "ingest_utc"])


def ingest_batch(messages: DataFrame, landing_root: str, batch_id: int = 0,
                 first_id: int = 1, ingest_time: dt.datetime | str | None = None) -> int:
    """Land one batch of messages: number, check the landing rules (stop on any
    violation, before writing), then write the batch folder. Returns the row count."""
    rows = landing_rows(messages, first_id, ingest_time)
    quality.enforce_output(rows)
    tables.append_raw(rows, landing_root, batch_id)
    return rows.count()


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingest of the broker messages into a landing table; returns the table."""
    common.start(spark)
    root = work_dir(spark, "landing")
    ingest_batch(common.messages(spark, data_dir), root)
    return tables.read_landing(spark, root).select(schemas.LANDING_COLUMNS)


def ingest_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Land every sound record and set faulty lines and records aside; returns what was set aside.

    Under ``out``, ``landing`` gets the records and ``quarantine`` the rest: where it stood, why it
    was refused and its content, so that it can be mended and sent again.
    """
    common.start(spark)
    root = out or work_dir(spark, "quarantine")
    messages = common.messages(spark, data_dir)
    place = ["partition_id", "seq_no", "line_no", "pos", "enqueued_utc"]
    records = ops.project_raw(ops.records_from_messages(messages, keep=["enqueued_utc"]), keep=place)
    # Numbered before they are told apart: the stored rows serve both tables.
    rows = quality.broken_widths(with_dense_ids(records, ORDER, "id"))
    sound = rows.where(F.col("reason").isNull()).withColumn(
        "ingest_utc", F.date_trunc("millisecond", F.current_timestamp()).cast("timestamp_ntz"))
    tables.append_raw(sound, f"{root}/landing", 0)
    lines = ops.faulty_lines(msg.read_messages(messages)).withColumn("pos", F.lit(None).cast("int"))
    refused = lines.select(*place, "reason", F.col("value").alias("content")).unionByName(
        rows.where(F.col("reason").isNotNull()).select(*place, "reason", F.col("payload_json").alias("content")))
    refused.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.schema(refused.schema).parquet(f"{root}/quarantine").select(
        "partition_id", "seq_no", "line_no", "pos", "enqueued_utc", "reason", "content")


def append_raw(spark: SparkSession, data_dir: str, epoch: str = "2026-02-01") -> DataFrame:
    """Land messages in daily batches (batch id = days from ``epoch`` to the enqueue day),
    ids numbered across batches in batch then message order, then replay the first
    batch. Returns the final table with its batch ids.

    Every batch is its own ``batch_id=<n>`` folder, written with dynamic partition
    overwrite: a replay replaces only the folders of the batches it holds.
    """
    common.start(spark)
    root = work_dir(spark, "landing")
    batch = F.datediff(F.to_date(F.col("enqueued_utc")), F.lit(epoch).cast("date")).cast("int")
    records = ops.records_from_messages(
        common.messages(spark, data_dir), keep=[batch.alias("batch_id")]
    )
    projected = ops.project_raw(records, keep=["batch_id", *ORDER])
    rows = with_dense_ids(projected, ["batch_id", *ORDER], "id", 1).withColumn(
        "ingest_utc", F.date_trunc("millisecond", F.current_timestamp()).cast("timestamp_ntz")
    )
    quality.enforce_output(rows)
    tables.append_batches(rows, root)
    first = rows.agg(F.min("batch_id")).first()[0]
    if first is not None:
        tables.append_batches(rows.where(F.col("batch_id") == first), root)
    landed = tables.read_landing(spark, root)
    return landed.select("batch_id", *[c for c in schemas.LANDING_COLUMNS if c != "ingest_utc"])


def export_workspace_logs(spark: SparkSession, data_dir: str,
                          tables_allowed=export.DEFAULT_EXPORT_TABLES) -> DataFrame:
    """Forward allow-listed workspace log rows as envelope lines to a message sink;
    returns the forwarded rows."""
    common.start(spark)
    forwarded = export.export_tables(common.workspace_logs(spark, data_dir), tables_allowed)
    export.write_envelopes(forwarded, work_dir(spark, "export"))
    return forwarded.select("item_id", "table_name", "record_json")


def restore_landing(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Land the exported log records that the landing table lacks, after an outage of the stream;
    returns them.

    They are appended under new ids as a batch in ``out``, which holds what was restored before
    and counts as part of the landing table: another run over it finds nothing more to land.
    """
    common.start(spark)
    root = out or work_dir(spark, "restored")
    restored = tables.read_landing(spark, root)
    landed = common.raw(spark, data_dir).unionByName(restored.select(schemas.LANDING_COLUMNS))
    last_id, last_batch = landed.agg(F.max("id")).first()[0], restored.agg(F.max("batch_id")).first()[0]
    missing = recovery.missing_records(export.export_tables(common.workspace_logs(spark, data_dir)), landed)
    rows = with_dense_ids(missing, ["item_id"], "id", (last_id or 0) + 1).withColumn(
        "ingest_utc", F.date_trunc("millisecond", F.current_timestamp()).cast("timestamp_ntz"))
    tables.append_raw(rows, root, 0 if last_batch is None else last_batch + 1)
    return rows.select("item_id", *[c for c in schemas.LANDING_COLUMNS if c not in ("id", "ingest_utc")])


def archive_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every decoded record to the archive and to the hot-path landing, then
    count what each sink holds per category as sent. The records are decoded once, for both."""
    common.start(spark)
    root = work_dir(spark, "fan_out")
    rows = landing_rows(common.messages(spark, data_dir))
    quality.enforce_output(rows)
    rows.select("category", "payload_json").write.mode("overwrite").parquet(f"{root}/archive")
    tables.append_raw(rows, f"{root}/hot", 0)
    sinks = {"archive": tables.read_fixed(spark, f"{root}/archive", rows.select("category", "payload_json").schema),
             "hot": tables.read_landing(spark, f"{root}/hot")}
    archive, hot = (
        held.groupBy("category").agg(F.count(F.lit(1)).alias("records")).select(F.lit(sink).alias("sink"), "category", "records")
        for sink, held in sinks.items()
    )
    return archive.unionByName(hot)


# In-process Derby database: no server or port; it lives as long as this JVM.
DERBY_URL = "jdbc:derby:memory:runlens;create=true"
DERBY_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def load_landing_jdbc(spark: SparkSession, data_dir: str, url: str | None = None,
                      table: str | None = None) -> DataFrame:
    """Append the landed rows to a SQL table and read them back.

    ``url`` names the database. Only a local session may leave it out: it then writes to a
    database in its own process, which no other process sees.
    """
    common.start(spark)
    if url is None and not spark.sparkContext.master.startswith("local["):
        raise ValueError("name the database to load by its JDBC url")
    url = url or DERBY_URL
    rows = landing_rows(common.messages(spark, data_dir)).select(schemas.LANDING_COLUMNS)
    quality.enforce_output(rows)
    name = table or f"RAW_DIAGNOSTICS_{abs(hash(work_dir(spark, 'jdbc'))) % 10**8}"
    export.write_jdbc(rows, url, name, DERBY_DRIVER)
    back = export.read_jdbc(spark, url, name, DERBY_DRIVER)
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c)
                         for c in schemas.LANDING_COLUMNS])


def adjust_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-order adjustment of the record times per broker partition."""
    common.start(spark)
    projected = ops.project_raw(ops.records_from_messages(common.messages(spark, data_dir)))
    adjusted = ordering.adjust_out_of_order(projected.select(*ORDER, "event_time_utc"))
    return adjusted.select(*ORDER, "event_time_utc", "adjusted_time")
