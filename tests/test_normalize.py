"""Normalization: the hand-traced end-to-end case and JSON, time and id rules."""

import datetime as dt

from pyspark.sql import functions as F

from runlens.operators import normalize
from tests.helpers import by_key, landing

T = "2024-01-01T10:00"

# Seven made-up landing rows, all ingested at 2024-01-01 10:01:00.
CASE_ROWS = [
    (1, "PipelineRuns", {"time": f"{T}:00.9Z", "runId": "r1", "pipelineName": "p1", "status": "InProgress",
                         "start": f"{T}:00.9Z", "end": "1601-01-01T00:00:00Z"}),
    (2, "PipelineRuns", {"TimeGenerated": f"{T}:30Z", "RunId": "r1", "PipelineName": "p1", "Status": "Succeeded",
                         "Start": f"{T}:00.9Z", "End": f"{T}:30.1Z"}),
    (3, "ActivityRuns", {"time": f"{T}:10Z", "pipelineRunId": "r1", "activityRunId": "a1", "activityName": "copy",
                         "status": "Succeeded", "start": f"{T}:02Z", "end": f"{T}:10Z",
                         "properties": {"Output": {"rowsCopied": 5, "copyDuration": 7,
                                                   "executionDetails": [{"profile": {"queue": {"duration": 2}}}]}}},
     None),
    (4, "ActivityRuns", {"time": "bad", "env_time": f"{T}:20Z", "TimeGenerated": f"{T}:25Z", "correlationId": "r1",
                         "ActivityRunId": "a2", "ActivityName": "check", "Error": '{"Message":"boom"}'}, "Failed"),
    (5, "PipelineRuns", '"{\\"env_time\\":\\"' + T + ':20Z\\",\\"TimeGenerated\\":\\"' + T
     + ':25Z\\",\\"runId\\":\\"r2\\",\\"pipelineName\\":\\"p2\\",\\"status\\":\\"error\\"}"'),
    (6, "PipelineRuns", {}),
    (7, "TriggerRuns", {"time": f"{T}:00Z", "status": "Failed"}),
]


def _events(spark):
    return normalize.events_normalized(landing(spark, CASE_ROWS))


def test_end_to_end_rows(spark):
    ev = by_key(_events(spark), "RawId")
    assert sorted(ev) == [1, 2, 3, 4, 5, 6]

    def t(s):
        return dt.datetime.fromisoformat(f"2024-01-01 10:00:{s}")

    assert ev[1]["EventTimeUtc"] == t("00.900000") and ev[1]["IngestionLatencySec"] == 60
    assert ev[1]["DurationSecDerived"] is None
    assert ev[2]["Status"] == "Succeeded" and ev[2]["DurationSecDerived"] == 30
    assert ev[2]["IngestionLatencySec"] == 30
    assert (ev[3]["RowsCopied"], ev[3]["CopyDurationSec"], ev[3]["QueuingDurationSec"]) == (5, 7, 2)
    assert ev[3]["DurationSecDerived"] == 8 and ev[3]["IngestionLatencySec"] == 50
    assert ev[4]["EventTimeUtc"] == t("20") and ev[4]["Status"] == "Failed"
    assert ev[4]["ErrorMessage"] == "boom" and ev[4]["IngestionLatencySec"] == 40
    assert ev[4]["EntityName"] == "check" and ev[4]["PipelineRunId"] == "r1" and ev[4]["RunId"] == "a2"
    assert ev[5]["EventTimeUtc"] == t("25") and ev[5]["Status"] == "error"
    assert ev[5]["IngestionLatencySec"] == 35 and ev[5]["EntityName"] == "p2"
    assert ev[6]["EventTimeUtc"] is None and ev[6]["Status"] is None
    assert ev[6]["IngestionLatencySec"] is None
    assert ev[2]["PipelineRunId"] == "r1" and ev[2]["EntityType"] == "pipeline_run"


def test_json_and_time_rules(spark):
    # Made-up activity records covering the fragment and number rules.
    rows = [
        (1, "ActivityRuns", {"Output": {"rowsCopied": 1}}),
        (2, "ActivityRuns", {"properties": {"Output": '{"rowsCopied": 1}'}}),
        (3, "ActivityRuns", {"tags": "12", "Tags": {"a": 1}}),
        (4, "ActivityRuns", {"properties": {"Error": {"message": {"x": 1}, "details": "d"}}}),
        (5, "ActivityRuns", {"properties": {"Error": {"message": "", "details": "d"}}}),
        (6, "ActivityRuns", {"properties": {"Output": {"rowsCopied": "12", "copyDuration": 3000000000}}}),
        (7, "ActivityRuns", {"properties": {"Output": {"rowsCopied": 12.5}}}),
        (8, "ActivityRuns", {"start": "2024-01-01T10:00:00.1", "end": "2024-01-01T10:00:00.9"}),
        (9, "ActivityRuns", {"start": "2024-01-01T10:00:05", "end": "2024-01-01T10:00:00"}),
        (10, "ActivityRuns", {"start": "1899-01-01T00:00:00", "end": "1900-01-01T00:00:00"}),
        (11, "ActivityRuns", {"start": "1601-01-01T00:00:00Z", "end": "2024-01-01T00:00:00Z"}),
        (12, " activityruns", {"status": "x"}),
        (13, "ACTIVITYRUNS  ", {"Input": '  {"n": 1}', "tags": ["a"]}),
    ]
    ev = by_key(normalize.events_normalized(landing(spark, rows)), "RawId")
    assert 12 not in ev and 13 in ev
    assert ev[1]["OutputJson"] is None and ev[2]["OutputJson"] is None
    assert ev[3]["TagsJson"] == '{"a":1}'
    assert ev[4]["ErrorMessage"] == "d" and ev[5]["ErrorMessage"] == ""
    assert (ev[6]["RowsCopied"], ev[6]["CopyDurationSec"]) == (12, None)
    assert ev[7]["RowsCopied"] is None
    assert ev[8]["DurationSecDerived"] == 0 and ev[9]["DurationSecDerived"] == -5
    assert ev[10]["DurationSecDerived"] is None and ev[11]["DurationSecDerived"] is None
    assert ev[13]["InputJson"] == '  {"n": 1}' and ev[13]["TagsJson"] == '["a"]'


def test_unwrap_payload(spark):
    rows = [(1, "PipelineRuns", '  "{\\"a\\":1}"'), (2, "PipelineRuns", '"broken'), (3, "PipelineRuns", '{"a":2}')]
    got = by_key(normalize.unwrap_payload(landing(spark, rows)), "RawId")
    assert got[1]["PayloadObjJson"] == '{"a":1}' and got[2]["PayloadObjJson"] is None
    assert got[3]["PayloadObjJson"] == '{"a":2}' and got[1]["PayloadJson"] == '  "{\\"a\\":1}"'
    assert "event_time_utc" not in normalize.unwrap_payload(landing(spark, rows)).columns


def test_filter_category_rules(spark):
    rows = [(1, "ActivityRuns", {}), (2, "activityruns  ", {}), (3, " ActivityRuns", {}), (4, None, {})]
    df = landing(spark, rows)
    assert sorted(r.id for r in normalize.filter_category(df, "ACTIVITYRUNS").collect()) == [1, 2]
    assert normalize.events_normalized(df).where(F.col("RawId") == 4).count() == 0
