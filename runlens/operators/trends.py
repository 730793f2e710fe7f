"""Trends over the whole calendar, days without events included."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.joins import broadcast_if_small
from runlens.operators.star import success_rate, with_failure_flag


def trailing_report(fact: DataFrame, dims: Mapping[str, DataFrame], days: int = 7) -> DataFrame:
    """Per calendar day: its events and failures, their sums over the trailing ``days`` and the
    change against the same number of days before.

    The frame is a distance in days, not in rows. Each day with events adds its counts to the
    days whose frame it lies in, and the calendar picks up the sums. So no task walks the whole
    calendar, which may span centuries. Events without a time belong to no day; the change is
    NULL where the calendar holds no earlier frame.
    """
    dated = with_failure_flag(fact, dims["status"]).where(F.col("EventTimeUtc").isNotNull())
    daily = dated.groupBy(F.to_date("EventTimeUtc").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_failed").alias("f"))
    spread = daily.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("ago"))
    ago = F.col("ago")

    def total(count: str, within: Column) -> Column:
        return F.sum(F.when(within, F.col(count)).otherwise(0))

    sums = spread.groupBy(F.date_add("day", ago).alias("Date")).agg(
        total("n", ago == 0).alias("events"), total("f", ago == 0).alias("failures"),
        total("n", ago < days).alias("trailing"), total("f", ago < days).alias("trailing_failures"),
        total("n", ago >= days).alias("before"),
    )
    calendar = dims["date"].select("DateKey", "Date")
    first_day = calendar.select(F.min("Date")).scalar()
    filled = calendar.join(broadcast_if_small(sums), "Date", "left").na.fill(0)
    change = F.when(F.col("Date") >= F.date_add(first_day, days), F.col("trailing") - F.col("before"))
    return filled.select(
        "DateKey", "Date", "events", "failures",
        F.col("trailing").alias(f"events_{days}d"), F.col("trailing_failures").alias(f"failures_{days}d"),
        success_rate(F.col("trailing"), F.col("trailing_failures")).alias(f"success_rate_{days}d"),
        change.alias("events_change"),
    )
