"""Dimension loads, resource paths, keys and the calendar."""

import datetime as dt

from pyspark.sql import functions as F

from runlens import schemas
from runlens.operators import dimensions as D
from runlens.operators import refresh as R


def test_resource_attributes_cases(spark):
    cases = [
        ("/subscriptions/s1/resourceGroups/rg1/providers/Acme.Flow/factories/f1",
         ("s1", "rg1", "Acme.Flow", "factories", "f1")),
        ("/SUBSCRIPTIONS/S2/RESOURCEGROUPS/RG2/PROVIDERS/ACME.FLOW/FACTORIES/F2",
         ("S2", "RG2", "ACME.FLOW", "FACTORIES", "F2")),
        ("/subscriptions/s1/resourceGroups/rg1/providers/Acme.Flow/factories/f1/pipelines/p1",
         ("s1", "rg1", "Acme.Flow", "factories/f1/pipelines", "p1")),
        ("/subscriptions/s1", (None, None, None, None, "s1")),
        ("/subscriptions/s1/resourceGroups/rg1", ("s1", None, None, None, "rg1")),
        ("/providers/Acme.Flow/f1", (None, None, "Acme.Flow", None, "f1")),
        ("/providers/Acme.Flow/factories/f1/", (None, None, "Acme.Flow", "factories/f1", "")),
        ("plain", (None, None, None, None, None)),
        ("/subscriptions/s1/resourceGroups/Acme.Flow/providers/Acme.Flow/factories/f1",
         ("s1", "Acme.Flow", "Acme.Flow", "providers/Acme.Flow/factories", "f1")),
    ]
    df = spark.createDataFrame([(p,) for p, _ in cases], "ResourceId string")
    got = {r.ResourceId: (r.SubscriptionId, r.ResourceGroupName, r.ProviderNamespace, r.ResourceType,
                          r.ResourceName) for r in D.resource_attributes(df).collect()}
    assert got == dict(cases)


def _status_dim(spark, rows):
    return spark.createDataFrame(rows, schemas.DIMENSIONS["status"])


def test_status_loads_are_insert_only(spark):
    empty = _status_dim(spark, [])
    first = spark.createDataFrame([("Succeeded",), ("Failed",), (None,)], "Status string")
    dim1, _ = D.merge_dimension(empty, first, ["Status"], "StatusKey")
    assert sorted(dim1.collect()) == sorted([(1, "Failed"), (2, "Succeeded")])
    second = spark.createDataFrame([("FAILED",), ("Cancelled",), ("failed  ",)], "Status string")
    dim2, added = D.merge_dimension(dim1, second, ["Status"], "StatusKey")
    assert added.collect() == [(3, "Cancelled")]
    dim3, added3 = D.merge_dimension(dim2, second, ["Status"], "StatusKey")
    assert added3.count() == 0 and dim3.count() == 3


def test_existing_spelling_and_smallest_new_spelling(spark):
    existing = _status_dim(spark, [(5, "queued")])
    src = spark.createDataFrame([("Queued",), ("running",), ("Running",), ("RUNNING ",)], "Status string")
    dim, added = D.merge_dimension(existing, src, ["Status"], "StatusKey")
    assert sorted(dim.collect()) == [(5, "queued"), (6, "RUNNING ")]


def test_calendar_rows(spark):
    days = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 2, 29),), (dt.date(2024, 12, 29),),
                                  (dt.date(2024, 12, 30),)], "Date date")
    got = {r.DateKey: (r.Year, r.Quarter, r.MonthName, r.WeekOfYear, r.DayOfWeek, r.DayName)
           for r in D.calendar(days).collect()}
    assert got == {
        20210101: (2021, 1, "January", 53, 6, "Friday"),
        20240229: (2024, 1, "February", 9, 5, "Thursday"),
        20241229: (2024, 4, "December", 52, 1, "Sunday"),
        20241230: (2024, 4, "December", 1, 2, "Monday"),
    }


def test_date_fallback_and_series(spark):
    undated = spark.createDataFrame([(None,)], "EventTimeUtc timestamp_ntz")
    bounds = D.date_bounds(undated, "2024-03-31").first()
    assert (bounds.min_date, bounds.max_date) == (dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    series = D.day_series(spark, D.date_bounds(undated, "2024-03-31"))
    assert series.count() == 31 and series.distinct().count() == 31


def test_refresh_twice_adds_nothing(spark):
    events = spark.createDataFrame(
        [("Acme", "Succeeded", "Info", "ActivityRuns", "activity_run", "a", "/subscriptions/s/x", "op",
          dt.datetime(2024, 1, 2, 3, 4, 5)),
         ("acme ", "FAILED", "Error", "PipelineRuns", "pipeline_run", "P", None, None, None)],
        "Source string, Status string, Level string, Category string, EntityType string, "
        "EntityName string, ResourceId string, OperationName string, EventTimeUtc timestamp_ntz")
    dims = {n: spark.createDataFrame([], schemas.DIMENSIONS[n]) for n in R.REFRESH_ORDER[1:]}
    dims["status"] = _status_dim(spark, [(1, "Failed")])
    once, summary = R.refresh_dimensions(spark, events, dims, "2024-03-31")
    assert dict((s[0], s[2]) for s in summary) == {
        "date": 1, "source": 1, "status": 1, "severity": 2, "category": 2, "entity": 2,
        "resource": 1, "operation": 1}
    twice, summary2 = R.refresh_dimensions(spark, events, {k: v for k, v in once.items()}, "2024-03-31")
    assert all(s[2] == 0 for s in summary2[1:])
    assert sorted(once["status"].collect()) == [(1, "Failed"), (2, "Succeeded")]
    assert once["source"].collect()[0].Source == "Acme"
