"""Reports: sketch-based percentiles and distinct counts against exact brute force, and
the status timeline of a run on hand-built rows."""

import datetime as dt
from collections import defaultdict

from runlens.operators import normalize, reports
from runlens.plans import common
from tests.helpers import landing


def _fold(v):
    return None if v is None else v.rstrip(" ").lower()


def _rank_ok(values, got, p):
    """``got`` is a value of the group whose rank range meets p * n within the sketch's
    error bound (n / accuracy, plus one for rounding)."""
    if got not in values:
        return False
    n = len(values)
    below = sum(1 for v in values if v < got)
    upto = sum(1 for v in values if v <= got)
    slack = n / reports.PERCENTILE_ACCURACY + 1
    return below - slack <= p * n <= upto + slack


def _events(spark, data_root):
    common.start(spark)
    return normalize.events_normalized(common.raw(spark, f"{data_root}/sf0.01"))


def test_latency_quantiles_within_rank_bound(spark, data_root):
    ev = _events(spark, data_root)
    exact = defaultdict(list)
    for r in ev.select("Source", "IngestionLatencySec").collect():
        if r.IngestionLatencySec is not None:
            exact[r.Source].append(r.IngestionLatencySec)
    got = reports.approx_latency_quantiles(ev).collect()
    assert {r.Source for r in got} == set(exact)
    for r in got:
        vals = exact[r.Source]
        assert r.n == len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, p), (r.Source, p, v)


def test_distinct_runs_by_day_near_exact(spark, data_root):
    ev = _events(spark, data_root)
    runs, events = defaultdict(set), defaultdict(int)
    for r in ev.select("EventTimeUtc", "PipelineRunId").collect():
        if r.PipelineRunId is not None:
            day = r.EventTimeUtc.date() if r.EventTimeUtc is not None else None
            runs[day].add(_fold(r.PipelineRunId))
            events[day] += 1
    got = {r.Date: r for r in reports.approx_distinct_runs_by_day(ev).collect()}
    assert set(got) == set(runs)
    for day, ids in runs.items():
        assert got[day].events == events[day]
        assert abs(got[day].runs - len(ids)) <= max(2, 0.05 * len(ids)), day


def test_status_transitions_by_hand(spark):
    # Made-up pipeline events: run R goes Queued -> InProgress -> Succeeded with repeats,
    # case and trailing-space variants, an undated event and a NULL status; run S has
    # two statuses entered at the same second.
    T = "2024-01-01T10:00"
    rows = [
        (1, "PipelineRuns", {"time": f"{T}:00Z", "runId": "R", "pipelineName": "p", "status": "Queued"}),
        (2, "PipelineRuns", {"time": f"{T}:05.5Z", "runId": "r ", "pipelineName": "p", "status": "queued"}),
        (3, "PipelineRuns", {"time": f"{T}:10Z", "runId": "R", "pipelineName": "p", "status": "InProgress"}),
        (4, "PipelineRuns", {"time": f"{T}:10Z", "runId": "R", "pipelineName": "p", "status": "InProgress"}),
        (5, "PipelineRuns", {"runId": "R", "pipelineName": "p", "status": "Cancelled"}),
        (6, "PipelineRuns", {"time": f"{T}:40Z", "runId": "R", "pipelineName": "p"}),
        (7, "PipelineRuns", {"time": "2024-01-01T10:01:30.2Z", "runId": "R", "pipelineName": "p",
                             "status": "Succeeded"}),
        (8, "PipelineRuns", {"time": f"{T}:00Z", "runId": "S", "pipelineName": "q", "status": "b"}),
        (9, "PipelineRuns", {"time": f"{T}:00Z", "runId": "S", "pipelineName": "q", "status": "a"}),
        (10, "ActivityRuns", {"time": f"{T}:00Z", "pipelineRunId": "R", "activityRunId": "x",
                              "activityName": "copy", "status": "Failed"}),
    ]
    ev = normalize.events_normalized(landing(spark, rows))
    got = sorted(
        (r.PipelineRunId, r.PipelineName, r.step, r.Status, r.entered_utc, r.seconds_in_status, r.events)
        for r in reports.status_transitions(ev).collect()
    )

    def t(h, m, s):
        return dt.datetime(2024, 1, 1, h, m, s)

    assert got == [
        ("R", "p", 1, "Queued", t(10, 0, 0), 10, 2),
        ("R", "p", 2, "InProgress", t(10, 0, 10), 80, 2),
        ("R", "p", 3, "Succeeded", dt.datetime(2024, 1, 1, 10, 1, 30, 200000), None, 1),
        ("S", "q", 1, "a", t(10, 0, 0), 0, 1),
        ("S", "q", 2, "b", t(10, 0, 0), None, 1),
    ]


def test_late_arrivals_by_hand(spark):
    # Made-up events landed at 2024-01-01 10:01: one two hours old, one a minute old,
    # one undated.
    rows = [
        (1, "PipelineRuns", {"time": "2024-01-01T08:00:00Z", "runId": "a", "status": "x"}),
        (2, "PipelineRuns", {"time": "2024-01-01T10:00:00Z", "runId": "b", "status": "x"}),
        (3, "PipelineRuns", {"runId": "c", "status": "x"}),
    ]
    ev = normalize.events_normalized(landing(spark, rows))
    got = [tuple(r) for r in reports.late_arrivals_by_source(ev).collect()]
    assert got == [("adf", dt.date(2024, 1, 1), 2, 1, 7260)]


def test_pipeline_health_by_hand(spark):
    # Names that differ in case or trailing spaces are one pipeline; made-up events for the test.
    rows = [("load", "Succeeded", 10, 1), ("Load ", "FAILED ", 20, None), ("LOAD", "error", None, 4), (None, None, None, None)]
    runs = spark.createDataFrame(rows, "PipelineName string, Status string, DurationSecDerived int, IngestionLatencySec int")
    got = {tuple(r) for r in reports.pl_health_report(runs).collect()}
    assert got == {("LOAD", 3, 2, 1 / 3, 15.0, 2.5), (None, 1, 0, 1.0, None, None)}
    assert reports.pl_health_report(runs.limit(0)).count() == 0
