"""Calendar jobs: derive date parameters for every distinct date of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar as C
from ..sources.tables import scan_table


def _sale_dates(spark, root):
    return scan_table(spark, root, "pos_sales", ["sale_date"]).distinct()


def date_key(spark: SparkSession, root: str) -> DataFrame:
    """yyyyMMdd confirm-date numbers to dates and back."""
    keys = scan_table(spark, root, "fund_trades", ["sk_confirmdate"]).distinct()
    d = C.date_from_key("sk_confirmdate")
    return keys.select("sk_confirmdate", d.alias("confirm_date"),
                       C.key_from_date(d).alias("back"))


def period_anchor(spark: SparkSession, root: str, week_start_day: int = 1,
                  month_start_day: int = 1, start_month: int = 1) -> DataFrame:
    """Week, month and year anchors of each sale date."""
    return _sale_dates(spark, root).select(
        "sale_date",
        C.week_anchor("sale_date", week_start_day).alias("week_anchor"),
        C.month_anchor("sale_date", month_start_day).alias("month_anchor"),
        C.year_anchor("sale_date", month_start_day, start_month).alias("year_anchor"))


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Day, ISO weekday, ISO week, month and year of each sale date."""
    return _sale_dates(spark, root).select(
        "sale_date", *[C.calendar_part("sale_date", p).alias(p)
                       for p in ("day", "weekday", "week", "month", "year")])


def relative_dates(spark: SparkSession, root: str) -> DataFrame:
    """Run-date parameters derived from each sale date."""
    parts = C.relative_dates("sale_date")
    return _sale_dates(spark, root).select(
        "sale_date", *[v.alias(k) for k, v in parts.items()])


def decision_cycle(spark: SparkSession, root: str, unit: str = "week",
                   start_day: int = 1, start_month: int = 1) -> DataFrame:
    """Current and previous cycle anchors and the cycle length."""
    parts = C.decision_cycle("sale_date", unit, start_day, start_month)
    return _sale_dates(spark, root).select(
        "sale_date", *[v.alias(k) for k, v in parts.items()])
