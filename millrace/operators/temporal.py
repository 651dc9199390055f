"""Temporal joins expressed as bounded equi-joins.

Spark has no range join; an inequality join between facts and a date spine
plans as a nested loop. Both band joins used here have a bounded width (a
trailing window of ``n`` days, a validity interval clipped to the report
range), so each fact row is expanded to the days it covers with
``explode(sequence(...))`` and the rest is an equi-join or aggregation on the
day, which partitions and scales like any other key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import as_col


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def snapshot_as_of(df: DataFrame, day, begin: str = "etl_begin",
                   end: str = "etl_end") -> DataFrame:
    """Rows of a versioned table valid on ``day``: ``begin <= day < end``."""
    d = F.lit(to_date(day))
    return df.filter((F.col(begin) <= d) & (d < F.col(end)))


def report_days(run_date, lookback: int) -> tuple[dt.date, dt.date]:
    """Half-open range ``[run_date - lookback, run_date)`` as two dates."""
    r = to_date(run_date)
    return r - dt.timedelta(days=lookback), r


def date_spine(spark: SparkSession, run_date, lookback: int = 460,
               name: str = "day_date") -> DataFrame:
    """One row per day in ``[run_date - lookback, run_date)``."""
    lo, hi = report_days(run_date, lookback)
    return spark.range((hi - lo).days).select(
        F.date_add(F.lit(lo), F.col("id").cast("int")).alias(name))


def trailing_days(df: DataFrame, event_day: str, n: int, lo, hi,
                  name: str = "day_date") -> DataFrame:
    """Attach every report day ``D`` whose trailing window holds the event.

    A fact dated ``e`` belongs to ``D`` when ``D - n <= e < D``, that is
    ``D`` in ``[e + 1, e + n]``; only days in ``[lo, hi)`` are produced.
    """
    lo, hi = to_date(lo), to_date(hi)
    e = F.col(event_day)
    first = F.greatest(F.date_add(e, 1), F.lit(lo))
    last = F.least(F.date_add(e, n), F.lit(hi - dt.timedelta(days=1)))
    return (df.filter(first <= last)
              .withColumn(name, F.explode(F.sequence(first, last))))


def expand_intervals(df: DataFrame, begin: str, end: str, lo, hi,
                     name: str = "day_date") -> DataFrame:
    """One row per day ``D`` in ``[lo, hi)`` with ``begin <= D < end``.

    Intervals are clipped first (open ends lie in year 9999) and empty ones
    dropped, since ``sequence`` counts down when its start passes its end.
    """
    lo, hi = to_date(lo), to_date(hi)
    first = F.greatest(F.col(begin), F.lit(lo))
    stop = F.least(F.col(end), F.lit(hi))
    return (df.filter(first < stop)
              .withColumn(name, F.explode(
                  F.sequence(first, F.date_sub(stop, 1)))))


def interval_contains(day: Column | str, begin: str, end: str) -> Column:
    d = as_col(day)
    return (F.col(begin) <= d) & (d < F.col(end))
