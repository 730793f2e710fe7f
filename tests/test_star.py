"""The keyed fact and the measures, including the status-slice rule."""

import datetime as dt

from pyspark.sql import functions as F

from runlens import schemas
from runlens.operators import normalize
from runlens.operators import refresh as R
from runlens.operators import star as S
from tests.helpers import landing
from tests.test_normalize import CASE_ROWS


def _star(spark):
    events = normalize.events_normalized(landing(spark, CASE_ROWS))
    empty = {n: spark.createDataFrame([], schemas.DIMENSIONS[n]) for n in R.REFRESH_ORDER[1:]}
    dims, _ = R.refresh_dimensions(spark, events, empty, "2024-03-31")
    return S.fact_events(events, dims), dims, events


def test_fact_keeps_every_event(spark):
    fact, _, events = _star(spark)
    assert fact.count() == events.count() == 6
    row6 = fact.where(F.col("RawId") == 6).first()
    assert row6.DateKey is None and row6.StatusKey is None and row6.EntityKey is None
    assert fact.where(F.col("StatusKey").isNull()).count() == 1


def test_headline_measures(spark):
    fact, dims, _ = _star(spark)
    m = S.measures(fact, dims).first()
    assert (m.events, m.failures) == (6, 2)
    assert abs(m.success_rate - 4 / 6) < 1e-12
    assert m.avg_duration_s == 19.0 and m.avg_ingestion_latency_s == 43.0


def test_status_slice_replaces_failures(spark):
    fact, dims, _ = _star(spark)
    by = {r.Status: r for r in S.measures(fact, dims, by=["Status"]).collect()}
    assert (by["InProgress"].events, by["InProgress"].failures, by["InProgress"].success_rate) == (1, 2, -1.0)
    kept = {r.Status: r for r in S.measures(fact, dims, by=["Status"], keep_filters=True).collect()}
    assert (kept["InProgress"].events, kept["InProgress"].failures, kept["InProgress"].success_rate) == (1, 0, 1.0)
    assert kept["error"].failures == 1 and kept[None].failures == 0


def test_unloaded_status_is_not_a_failure(spark):
    events = normalize.events_normalized(landing(spark, CASE_ROWS))
    dims = {n: spark.createDataFrame([], schemas.DIMENSIONS[n]) for n in R.REFRESH_ORDER[1:]}
    m = S.measures(S.fact_events(events, dims), dims).first()
    assert (m.events, m.failures, m.success_rate) == (6, 0, 1.0)


def test_filters_through_dimensions(spark):
    fact, dims, _ = _star(spark)
    pipeline_only = {"entity": F.lower(F.rtrim("EntityType")) == "pipeline_run"}
    m = S.measures(fact, dims, filters=pipeline_only).first()
    assert (m.events, m.failures) == (3, 1)
    failed = S.failed_events(fact, dims["status"]).select("RawId", "Status").collect()
    assert sorted(failed) == [(4, "Failed"), (5, "error")]


def test_stale_members_by_hand(spark):
    # Made-up pipeline events: status "old" last seen 40 days before the latest event day,
    # "undated" only on an event without a time, "Recent" on the latest day; the status
    # dimension also holds a member no event names.
    rows = [
        (1, "PipelineRuns", {"time": "2024-03-01T10:00:00Z", "runId": "a", "pipelineName": "p",
                             "status": "Recent"}),
        (2, "PipelineRuns", {"time": "2024-01-21T10:00:00Z", "runId": "b", "pipelineName": "p",
                             "status": "old"}),
        (3, "PipelineRuns", {"runId": "c", "pipelineName": "p", "status": "undated"}),
        (4, "PipelineRuns", {"time": "2024-02-01T10:00:00Z", "runId": "d", "pipelineName": "p",
                             "status": "recent "}),
    ]
    events = normalize.events_normalized(landing(spark, rows))
    empty = {n: spark.createDataFrame([], schemas.DIMENSIONS[n]) for n in R.REFRESH_ORDER[1:]}
    empty["status"] = spark.createDataFrame([(1, "Unused")], schemas.DIMENSIONS["status"])
    dims, _ = R.refresh_dimensions(spark, events, empty, "2024-03-31")
    stale = S.stale_members(S.fact_events(events, dims), dims, days=30)
    got = {(r.dimension, r.member): r.last_seen for r in stale.collect()}
    assert got == {
        ("status", "Unused"): None,
        ("status", "old"): dt.date(2024, 1, 21),
        ("status", "undated"): None,
    }


def test_a_status_filter_leaves_the_failures_alone(spark):
    fact, dims, _ = _star(spark)
    running = {"status": F.col("Status") == "InProgress"}
    m = S.measures(fact, dims, filters=running).first()
    assert (m.events, m.failures, m.success_rate) == (1, 2, -1.0)
    kept = S.measures(fact, dims, filters=running, keep_filters=True).first()
    assert (kept.events, kept.failures, kept.success_rate) == (1, 0, 1.0)
