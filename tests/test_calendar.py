import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.functions import calendar as C
from millrace.plans import calendar as jobs
from millrace.plans.sql import read_sql

from .oracle import assert_same_rows


@pytest.mark.parametrize("name", ["date_key", "calendar_parts", "period_anchor",
                                  "relative_dates", "decision_cycle"])
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, read_sql(name))


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_week_anchor_examples(spark):
    d = F.lit(dt.date(2018, 9, 12))
    assert _one(spark, C.week_anchor(d, 1)) == dt.date(2018, 9, 10)
    assert _one(spark, C.week_anchor(d, -6)) == dt.date(2018, 9, 3)
    assert _one(spark, C.week_anchor(d, 5)) == dt.date(2018, 9, 14)
    jan1 = F.lit(dt.date(2017, 1, 1))
    assert _one(spark, C.week_anchor(jan1, 1)) == dt.date(2016, 12, 26)
    assert _one(spark, C.calendar_part(jan1, "week")) == 52
    sep9 = F.lit(dt.date(2018, 9, 9))
    assert _one(spark, C.calendar_part(sep9, "week")) == 36
    assert _one(spark, C.calendar_part(sep9, "weekday")) == 7


def test_relative_dates_example(spark):
    parts = C.relative_dates(F.lit(dt.date(2019, 11, 12)))
    row = spark.range(1).select(*[v.alias(k) for k, v in parts.items()]).first()
    assert row.back60 == dt.date(2019, 9, 13)
    assert row.back60_month_start == dt.date(2019, 9, 1)
    assert (row.back25_year, row.back25_month) == (2017, 10)


def test_impossible_month_anchor_raises(spark):
    with pytest.raises(Exception):
        _one(spark, C.month_anchor(F.lit(dt.date(2019, 2, 10)), 30))


def test_date_key_invalid_is_null(spark):
    df = spark.createDataFrame([(20190230,), (20191231,)], "n int")
    rows = dict(df.select("n", C.date_from_key("n").alias("d")).collect())
    assert rows[20190230] is None and rows[20191231] == dt.date(2019, 12, 31)
