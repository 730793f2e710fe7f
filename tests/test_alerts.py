"""Stuck runs from a stream, in any order of arrival, against a count over all events."""

import datetime as dt

from pyspark.sql import functions as F

from runlens import schemas
from runlens.operators import normalize
from runlens.plans import common
from runlens.streaming import alerts

T0 = dt.datetime(2026, 3, 1)


def _stuck(raw):
    """The alerts by plain counting over collected events."""
    runs, now = {}, max((r.ingest_utc for r in raw.collect() if r.ingest_utc), default=None)
    for e in normalize.events_normalized(raw).where("EntityType = 'pipeline_run' AND PipelineRunId IS NOT NULL").collect():
        runs.setdefault(e.PipelineRunId.rstrip(" ").lower(), []).append(e)
    found = set()
    for run, events in runs.items():
        dated = [e for e in events if e.IngestUtc]
        if not dated:
            continue
        first = min(dated, key=lambda e: (e.IngestUtc, e.RawId))
        ended = min((e.IngestUtc for e in dated if (e.Status or "").rstrip(" ").lower() in alerts.FINAL_STATUSES), default=None)
        deadline = first.IngestUtc + dt.timedelta(hours=6)
        if deadline < now and (ended is None or ended > deadline):
            found.add((run, first.EntityName, first.ResourceId, first.IngestUtc, ended))
    return found


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_an_alert_comes_and_goes_with_what_is_known(spark, scratch):
    def landed(*rows):
        # (id, hours after T0, run, status); made up for the test.
        return spark.createDataFrame([
            (i, T0 + dt.timedelta(hours=h), "adf", "PipelineRuns" if run else "Other", None, None, None, None, None, None,
             f'{{"runId":"{run}","status":"{status}","pipelineName":"p{i}"}}') for i, h, run, status in rows], schemas.LANDING)

    def alerts_after(batch_id, *rows):
        alerts.update_alerts(spark, landed(*rows), scratch, batch_id)
        return {r.PipelineRunId: (r.PipelineName, r.ended) for r in alerts.read_alerts(spark, scratch).collect()}

    assert alerts_after(0, (1, 1, "A ", "InProgress"), (2, 7, "b", "Queued")) == {}  # at its deadline, not after it
    assert alerts_after(1, (3, 8, "", "")) == {"a": ("p1", None)}  # any row moves the clock
    assert alerts_after(2, (4, 7, "a", "Succeeded "), (5, 20, "B", "FAILED")) == {"b": ("p2", T0 + dt.timedelta(hours=20))}
    assert alerts_after(2, (4, 7, "a", "Succeeded "), (5, 20, "B", "FAILED")).keys() == {"b"}  # the batch runs again
    assert alerts_after(3, (6, 0, "a", "Queued")).keys() == {"a", "b"}  # an earlier start brings its deadline forward


def test_streamed_alerts_equal_a_count_over_all_events(spark, data_root, scratch):
    raw = common.raw(common.start(spark), f"{data_root}/sf0.001")
    source = f"{scratch}/landing"

    def arrive(part):
        raw.where(F.pmod(F.xxhash64("id"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(source)

    def run():
        stream = spark.readStream.schema(schemas.LANDING).option("maxFilesPerTrigger", 1).parquet(source)
        alerts.start_stuck_runs(spark, stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        return alerts.read_alerts(spark, f"{scratch}/out")

    assert alerts.read_alerts(spark, f"{scratch}/out").count() == 0
    arrive(2)
    arrive(0)
    assert _rows(run()) == _stuck(spark.read.parquet(source))
    arrive(3)
    arrive(1)
    got = run()
    assert _rows(got) == _stuck(raw) and got.count() == len(_stuck(raw)) > 0
