"""Star tables that last: dimensions, calendar and fact under a folder that the caller names.

    <root>/dim_<name>/load=<load>   the members that each load added; the given ones have no load
    <root>/fact/load=<load>         the events of each load
    <root>/dim_date                 the calendar over all events loaded so far

A load may stop anywhere and be run again. Members that it already added are found and keep
their keys, since only unseen ones are ever appended; its part of the fact is written anew, and
no other part is touched. So a repeated load changes nothing. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from runlens import schemas
from runlens.functions.text import fold
from runlens.operators import dimensions as D
from runlens.operators import refresh as R
from runlens.operators import star as S
from runlens.operators.joins import broadcast_if_small
from runlens.session import path_exists
from runlens.sources import tables

KEYED = R.REFRESH_ORDER[1:]


def _write_load(rows: DataFrame, path: str) -> None:
    """Write the loads present in ``rows``, replacing those and no others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path)


def start_tables(spark: SparkSession, root: str, given: Mapping[str, DataFrame]) -> None:
    """Put the given members into the dimension tables, once in the life of ``root``."""
    if path_exists(spark, f"{root}/_started"):
        return
    for name in KEYED:
        _write_load(given[name].withColumn("load", F.lit(None).cast("string")), f"{root}/dim_{name}")
    spark.range(1).write.mode("overwrite").parquet(f"{root}/_started")


def read_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven keyed dimensions and, once an event is loaded, the calendar."""
    return {name: tables.read_dimension(spark, f"{root}/dim_{name}", name) for name in R.REFRESH_ORDER}


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact columns of every load, with ``load``."""
    return tables.read_fixed(spark, f"{root}/fact", StructType([*schemas.FACT.fields, StructField("load", StringType())]))


def add_members(spark: SparkSession, events: DataFrame, root: str, load: Column) -> None:
    """Append the members that the dimensions lack, in load order, keyed after the largest key.
    Members of an earlier load come first, each in its smallest spelling of that load."""
    candidates = R.member_candidates(events, load).where("dim != 'date'").checkpoint(eager=True)
    keyed, _ = R.new_keyed_members(candidates, read_dimensions(spark, root))
    changed = {r.dim for r in keyed.select("dim").distinct().collect()}  # seven at most
    for name in KEYED:
        if name in changed:
            R.added_members(keyed, name).write.mode("append").partitionBy("load").parquet(f"{root}/dim_{name}")


def rebuild_calendar(spark: SparkSession, events: DataFrame, root: str, today: dt.date | str | None = None) -> None:
    """Replace the calendar by one over the days of the loaded events and of ``events``."""
    times = read_fact(spark, root).select("EventTimeUtc").unionByName(events.select("EventTimeUtc"))
    D.load_dim_date(spark, times, today).write.mode("overwrite").parquet(f"{root}/dim_date")


def add_facts(spark: SparkSession, events: DataFrame, root: str, load: Column) -> None:
    """Write the fact rows of the loads in ``events``, keyed by the dimensions as they are now."""
    fact = S.fact_events(events, read_dimensions(spark, root))
    _write_load(fact.withColumn("load", load.cast("string")), f"{root}/fact")


def load_events(
    spark: SparkSession, events: DataFrame, root: str, load: Column, today: dt.date | str | None = None
) -> None:
    """Load normalized events into the star tables under ``root``: members, calendar, fact.

    ``load`` names the load of an event, as text that sorts in load order. Several loads at once
    give the tables that one load after the other would: existing members never change, so an
    event finds the same key in the final dimensions as in those of its own load.

    ``events`` is read three times; store it first if it is costly to compute.
    """
    add_members(spark, events, root, load)
    rebuild_calendar(spark, events, root, today)
    add_facts(spark, events, root, load)


def with_member_texts(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """``fact`` with the folded texts of the members that its keys point to."""
    for name, key, text in S.MEMBER_TEXT:
        members = dims[name].select(key, *[fold(c).alias(c) for c in text])
        fact = fact.join(broadcast_if_small(members), key, "left")
    return fact
