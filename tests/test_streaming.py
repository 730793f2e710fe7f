"""Streaming jobs equal their batch counterparts, survive restarts and replays."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from runlens import schemas
from runlens.operators import ingest as ops
from runlens.operators.ordering import adjust_out_of_order
from runlens.plans.ingest import landing_rows
from runlens.sources import tables
from runlens.streaming import common as sc
from runlens.streaming import events, ingest, ordering
from tests.helpers import same_rows

PAYLOAD_FREE = ["source", "category", "event_time_utc", "resource_id", "operation_name", "level",
                "status", "duration_ms"]


def _split(df, folder, key, parts):
    """Write ``df`` as ``parts`` files in ascending ``key`` ranges (arrival order)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*key)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/f{i:02d}")
    return [f"{folder}/f{i:02d}" for i in range(1, parts + 1)]


def _stage(spark, files, target):
    """Move written parts into one source folder as files named in order."""
    os.makedirs(target, exist_ok=True)
    for i, part in enumerate(files):
        for name in sorted(os.listdir(part)):
            if name.endswith(".parquet"):
                os.rename(os.path.join(part, name), os.path.join(target, f"part-{i:03d}.parquet"))


def _messages(spark, data_root):
    return spark.read.schema(schemas.MESSAGES).parquet(tables.table_path(f"{data_root}/sf0.001", "diag_messages"))


def test_stream_ingest_equals_batch_with_restart_and_replay(spark, data_root, scratch):
    msgs = _messages(spark, data_root)
    files = _split(msgs, f"{scratch}/parts", ["partition_id", "seq_no"], 4)
    src, landing, ckpt = f"{scratch}/src", f"{scratch}/landing", f"{scratch}/ckpt"
    _stage(spark, files[:2], src)
    stream = sc.messages_stream(spark, src, max_files_per_trigger=1)
    ingest.start_ingest(spark, stream, landing, ckpt).awaitTermination()
    first = ingest.read_stream_landing(spark, landing).count()
    # Restart with more input: the new files are read, the old ones are not.
    for i, part in enumerate(files[2:], start=2):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(os.path.join(part, name), os.path.join(src, f"part-{i:03d}.parquet"))
    stream = sc.messages_stream(spark, src, max_files_per_trigger=1)
    ingest.start_ingest(spark, stream, landing, ckpt).awaitTermination()
    got = ingest.read_stream_landing(spark, landing)
    want = landing_rows(msgs)
    assert got.count() == want.count() > first > 0
    assert got.select("id").distinct().count() == got.count()
    assert same_rows(got.select(PAYLOAD_FREE), want.select(PAYLOAD_FREE))
    # Running a batch again overwrites its own folder and adds nothing.
    before = got.count()
    ingest.land_batch(spark, spark.read.schema(schemas.MESSAGES).parquet(f"{src}/part-003.parquet"), landing, 3)
    assert ingest.read_stream_landing(spark, landing).count() == before


def test_stream_adjust_equals_batch(spark, data_root, scratch):
    msgs = _messages(spark, data_root)
    files = _split(msgs, f"{scratch}/parts", ["partition_id", "seq_no"], 3)
    src = f"{scratch}/src"
    _stage(spark, files, src)
    stream = sc.messages_stream(spark, src, max_files_per_trigger=1)
    ordering.start_adjust(spark, stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").drop("batch_id")
    projected = ops.project_raw(ops.records_from_messages(msgs))
    want = adjust_out_of_order(projected.select(*ops.MESSAGE_ORDER, "event_time_utc"))
    cols = [*ops.MESSAGE_ORDER, "event_time_utc", "adjusted_time"]
    assert same_rows(got.select(cols), want.select(cols))


def _raw_parts(spark, data_root, scratch, parts=3):
    raw = tables.read_table(spark, tables.table_path(f"{data_root}/sf0.001", "raw_diagnostics"))
    # Split in a shuffled order so that late rows arrive after later ones.
    files = _split(raw.withColumn("_k", F.xxhash64("id")), f"{scratch}/rparts", ["_k"], parts)
    src = f"{scratch}/rsrc"
    os.makedirs(src, exist_ok=True)
    for i, part in enumerate(files):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(os.path.join(part, name), os.path.join(src, f"part-{i:03d}.parquet"))
    return raw, src
