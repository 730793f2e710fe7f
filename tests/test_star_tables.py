"""Star tables that last: repeated, continued and interrupted loads, batch and stream."""

import pytest
from pyspark.sql import functions as F
from runlens.operators import normalize
from runlens.plans import common
from runlens.sources import star_tables, tables
from tests.helpers import same_rows

KEYS = ["RawId", "load", "DateKey", "SourceKey", "EntityKey", "StatusKey", "SeverityKey", "CategoryKey",
        "ResourceKey", "OperationKey"]


def landing_day():
    return F.to_date("IngestUtc")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def events(spark, folder):
    return normalize.events_normalized(common.raw(common.start(spark), folder)).checkpoint()


def _state(spark, root):
    """All rows of all tables, for comparison; of the calendar, its span."""
    tables_now = star_tables.read_dimensions(spark, root)
    days = tables_now.pop("date").agg(F.count("Date"), F.min("Date"), F.max("Date")).first()
    dims = {name: sorted(map(tuple, d.collect()), key=repr) for name, d in tables_now.items()}
    return dims | {"date": tuple(days)} | {"fact": sorted(map(tuple, star_tables.read_fact(spark, root).select(KEYS).collect()))}


def test_days_loaded_one_by_one_or_at_once_or_twice_give_the_same_tables(spark, folder, events, scratch):
    # A few landing days keep the test short; the last one takes all later events.
    days = [r.d for r in events.select(landing_day().alias("d")).distinct().orderBy("d").collect()]
    few = events.withColumn("IngestUtc", F.least("IngestUtc", F.lit(days[3]).cast("timestamp_ntz")))
    given = common.dims(spark, folder)
    once, daily = f"{scratch}/once", f"{scratch}/daily"
    star_tables.start_tables(spark, once, given)
    star_tables.load_events(spark, few, once, landing_day())
    for day in days[:4]:
        star_tables.start_tables(spark, daily, given)
        star_tables.load_events(spark, few.where(landing_day() == F.lit(day)), daily, landing_day())
    want = _state(spark, once)
    assert _state(spark, daily) == want
    star_tables.load_events(spark, few.where(landing_day() == F.lit(days[1])), daily, landing_day())
    assert _state(spark, daily) == want
    assert len(want["fact"]) == events.count()
    fact = star_tables.read_fact(spark, once)
    for value, key in (("Status", "StatusKey"), ("ResourceId", "ResourceKey"), ("OperationName", "OperationKey")):
        missing = fact.join(few.select("RawId", value), "RawId").where(F.col(key).isNull() & F.col(value).isNotNull())
        assert missing.count() == 0


class Stopped(Exception):
    pass


@pytest.fixture()
def stop_after(monkeypatch):
    """Let a function do its work once and then fail, as if the machine went down."""

    def plan(module, name):
        original, calls = getattr(module, name), []

        def wrapped(*args, **kwargs):
            result = original(*args, **kwargs)
            calls.append(name)
            if len(calls) == 1:
                raise Stopped(name)
            return result

        monkeypatch.setattr(module, name, wrapped)

    return plan


def test_lookups_read_only_the_folder_of_their_category(spark, folder, scratch):
    raw = common.raw(spark, folder)
    tables.cluster_raw(raw, f"{scratch}/clustered")
    window = ("2026-03-10 00:00:00", "2026-03-20 00:00:00")
    found = tables.lookup_clustered(spark, f"{scratch}/clustered", "PIPELINERUNS ", *window)
    files = {r.f for r in found.select(F.input_file_name().alias("f")).distinct().collect()}
    assert files and all("category_key=pipelineruns/" in f for f in files)
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters: ["):plan.index("PushedFilters: [")]
    assert "category_key" in filters and "GreaterThanOrEqual(event_time_utc" in plan
    time = F.col("event_time_utc")
    want = raw.where((normalize.fold("category") == "pipelineruns") & (time >= window[0]) & (time < window[1]))
    assert same_rows(want, found)
    assert tables.lookup_clustered(spark, f"{scratch}/clustered", " ", *window).count() == 0
