"""Retail size-availability jobs over a folder of tables.

Each function takes a session and the folder holding the tables, plus the
business parameters with their usual defaults, and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import retail as R
from ..operators.temporal import report_days, to_date
from ..session import scratch_path
from ..sources.sinks import overwrite_partitions
from ..sources.tables import scan_table

RUN_DATE = "2020-01-01"


def _dim(spark, root, run_date):
    return R.dimension_as_of(scan_table(spark, root, "sku_versions"), run_date)


def _trailing(spark, root, run_date, lookback):
    dim = _dim(spark, root, run_date)
    return R.trailing_spans(scan_table(spark, root, "pos_sales"), dim,
                            run_date, lookback), dim


def dimension_as_of(spark: SparkSession, root: str,
                    run_date=RUN_DATE) -> DataFrame:
    """SKU dimension as of the run date."""
    return _dim(spark, root, run_date)


def active_stores(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Normal stores (not warehouses) on the run date."""
    return R.active_stores(scan_table(spark, root, "store_orgs"), run_date)


def brand_name_lookup(spark: SparkSession, root: str,
                      run_date=RUN_DATE) -> DataFrame:
    """Brand code and name pairs valid on the run date."""
    return R.valid_lookup(scan_table(spark, root, "brand_names"), run_date,
                          ["brand_code", "brand_name"])


def trailing_sku_sales(spark: SparkSession, root: str, run_date=RUN_DATE,
                       lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """Net quantity per SKU, store and day over the prior seven days."""
    return R.trailing_sku_sales(scan_table(spark, root, "pos_sales"),
                                _dim(spark, root, run_date), run_date, lookback)


def store_sales_7d(spark: SparkSession, root: str, run_date=RUN_DATE,
                   lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """Units and selling SKUs per store, brand, class, season and day."""
    trailing, dim = _trailing(spark, root, run_date, lookback)
    return R.store_sales_7d(trailing, dim)


def daily_stock_levels(spark: SparkSession, root: str, run_date=RUN_DATE,
                       lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """Opening stock per SKU, store and day."""
    return R.daily_stock_levels(scan_table(spark, root, "stock_intervals"),
                                run_date, lookback)


def _segments(spark, root, run_date, lookback):
    return R.size_segments(scan_table(spark, root, "stock_intervals"),
                           _dim(spark, root, run_date),
                           R.active_stores(scan_table(spark, root, "store_orgs"),
                                           run_date),
                           run_date, lookback)


def sizes_on_hand(spark: SparkSession, root: str, run_date=RUN_DATE,
                  lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """Stock and sorted sizes per active store, SKC and day."""
    days = R.each_day(_segments(spark, root, run_date, lookback))
    return days.select(*[c for c in days.columns if c not in ("day_date", "stock", "sizes")],
                       "day_date", "stock", "sizes")


def _complete_segments(spark, root, run_date, lookback):
    return R.size_completeness(_segments(spark, root, run_date, lookback),
                               scan_table(spark, root, "size_rules"))


def _complete(spark, root, run_date, lookback):
    return R.each_day(_complete_segments(spark, root, run_date, lookback))


def size_completeness(spark: SparkSession, root: str, run_date=RUN_DATE,
                      lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """Full-size flag per in-stock SKC, store and day."""
    return _complete(spark, root, run_date, lookback).select(
        "stockorg_sk", "brand_code", "big_class", "product_year",
        "product_quarter", "product_code", "color_code", "day_date",
        "is_fullsize")


def size_gap_detail(spark: SparkSession, root: str, run_date=RUN_DATE,
                    lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """Missing core sizes of each broken SKC, store and day."""
    return R.missing_sizes(_complete(spark, root, run_date, lookback))


def size_break_trend(spark: SparkSession, root: str, run_date=RUN_DATE,
                     lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """How long style-colours stayed without core sizes, per store, brand and month."""
    return R.size_break_trend(R.broken_runs(_complete_segments(spark, root, run_date, lookback)))


def size_break_sales_effect(spark: SparkSession, root: str, run_date=RUN_DATE,
                            lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """What broken sizes cost: sales with all core sizes in stock against without."""
    return R.size_break_sales_effect(
        _complete(spark, root, run_date, lookback), scan_table(spark, root, "pos_sales"),
        R.dimension_as_of(scan_table(spark, root, "sku_versions"), run_date))


def core_size_review(spark: SparkSession, root: str, run_date=RUN_DATE,
                     lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """Which sizes sell best where each core-size rule applies."""
    return R.core_size_review(
        scan_table(spark, root, "pos_sales"),
        R.dimension_as_of(scan_table(spark, root, "sku_versions"), run_date),
        R.active_stores(scan_table(spark, root, "store_orgs"), run_date),
        scan_table(spark, root, "size_rules"), run_date, lookback)


def size_refill_sources(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Warehouse stock that could refill the core sizes missing the day before."""
    warehouses = R.active_stores(scan_table(spark, root, "store_orgs"), run_date,
                                 org_flag=R.WAREHOUSE_FLAG)
    return R.size_refill_sources(size_gap_detail(spark, root, run_date, lookback=1),
                                 scan_table(spark, root, "stock_intervals"),
                                 _dim(spark, root, run_date), warehouses, run_date)


def full_size_counts(spark: SparkSession, root: str, run_date=RUN_DATE,
                     lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """SKCs in stock and full-size SKCs at the report grain."""
    return R.full_size_counts(_complete_segments(spark, root, run_date, lookback))


def selling_out_of_stock(spark: SparkSession, root: str, run_date=RUN_DATE,
                         lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """Selling SKUs with a stock row at or below zero that day."""
    return R.selling_out_of_stock(trailing_sku_sales(spark, root, run_date, lookback),
                                  scan_table(spark, root, "stock_intervals"),
                                  run_date, lookback)


def stockout_counts(spark: SparkSession, root: str, run_date=RUN_DATE,
                    lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """Selling SKUs out of stock at the report grain."""
    trailing, dim = _trailing(spark, root, run_date, lookback)
    out = R.out_of_stock_spans(trailing, scan_table(spark, root, "stock_intervals"),
                               run_date, lookback)
    return R.stockout_counts(out, dim)


def build_report(spark: SparkSession, root: str, run_date=RUN_DATE,
                 run_ts=None, lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """The report rows for one run date, not yet written."""
    run_ts = run_ts or f"{to_date(run_date)} 00:00:00"
    t = {n: scan_table(spark, root, n) for n in (
        "sku_versions", "store_orgs", "brand_names", "store_managers",
        "size_rules", "pos_sales", "stock_intervals")}
    return R.broken_size_report(t["sku_versions"], t["store_orgs"],
                                t["brand_names"], t["store_managers"],
                                t["size_rules"], t["pos_sales"],
                                t["stock_intervals"], run_date, run_ts,
                                lookback)


def write_report(spark: SparkSession, report: DataFrame, target: str) -> None:
    """Write report rows by day, replacing only the days present."""
    overwrite_partitions(report, target, "day_date")


def read_report_days(spark: SparkSession, target: str, run_date,
                     lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """The partitions of ``target`` covering one run's days."""
    lo, hi = report_days(run_date, lookback)
    return (spark.read.parquet(target)
            .filter((F.col("day_date") >= F.lit(lo)) & (F.col("day_date") < F.lit(hi))))


def broken_size_report(spark: SparkSession, root: str, run_date=RUN_DATE,
                       run_ts=None, target: str | None = None,
                       lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """Compute the report, write it by day and return the written days.

    ``target`` defaults to a fresh folder under the session's checkpoint
    folder.
    """
    target = target or scratch_path(spark, "broken_size_report")
    write_report(spark, build_report(spark, root, run_date, run_ts, lookback),
                 target)
    return read_report_days(spark, target, run_date, lookback)


def rerun_report(spark: SparkSession, root: str, target: str,
                 run_date=RUN_DATE, run_ts=None,
                 lookback: int = R.DEFAULT_LOOKBACK) -> DataFrame:
    """Rerun the report into an existing ``target`` and return the whole table.

    Dynamic partition overwrite replaces exactly the day partitions of this
    run (including any half-written ones) and leaves older days alone, so the
    rerun is idempotent.
    """
    write_report(spark, build_report(spark, root, run_date, run_ts, lookback),
                 target)
    return spark.read.parquet(target)


def approx_selling_skus(spark: SparkSession, root: str,
                        log_entries: int = 14) -> DataFrame:
    """Approximate distinct SKUs sold per store and month.

    A theta sketch is exact up to ``2 ** log_entries`` SKUs and within about
    one percent beyond.
    """
    sales = scan_table(spark, root, "pos_sales",
                       ["sku_sk", "store_sk", "sale_date"])
    return (sales.groupBy("store_sk", F.trunc("sale_date", "MM").alias("month"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("sku_sk", log_entries)).alias("skus"),
                 F.count(F.lit(1)).alias("lines")))
