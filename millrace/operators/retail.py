"""Store size-availability report.

Per store, brand, class, season and day over a long history (460 days by
default) the report gives trailing 7-day sales, how many style-colours (SKCs)
are in stock and how many of those hold every core size of their size rule,
and how many selling SKUs are out of stock.

Plan shape: dimensions are snapshotted at the run date, and sales and stock are
kept as spans of days ``[first_day, end_day)`` in which nothing changes. Counts by
day are summed from the changes at both ends of the spans
(:func:`totals_by_day`), so rows per day are made last, at the report grain.
The SKU dimension grows with the catalogue and its file is many times smaller
than its rows, so it is joined by a shuffle and never broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .temporal import expand_intervals, report_days, snapshot_as_of, to_date

GRAIN = ["store_sk", "brand_code", "big_class", "product_year",
         "product_quarter", "day_date"]
SKU_ATTRS = ["brand_code", "category_code", "big_class", "product_year",
             "product_quarter", "gender", "product_code", "color_code",
             "size_code"]
# Literal store status meaning "normal" and the flag marking a store (as
# opposed to a warehouse) in the store dimension.
ACTIVE_STATUS = "正常"
STORE_FLAG = "1"
WAREHOUSE_FLAG = "2"

DEFAULT_LOOKBACK = 460
TRAILING_DAYS = 7


def dimension_as_of(skus: DataFrame, run_date) -> DataFrame:
    """SKU attributes valid on the run date, used to restate all history."""
    return snapshot_as_of(skus, run_date).select("sku_sk", *SKU_ATTRS)


def active_stores(stores: DataFrame, run_date, status: str = ACTIVE_STATUS,
                  org_flag: str = STORE_FLAG) -> DataFrame:
    """Stores that are normal and flagged as stores on the run date."""
    return (snapshot_as_of(stores, run_date)
            .filter((F.col("status") == status) & (F.col("org_flag") == org_flag))
            .select("stockorg_sk", "main_size_org_code"))


def valid_lookup(df: DataFrame, run_date, columns: list[str]) -> DataFrame:
    """Distinct values of ``columns`` among rows valid on the run date."""
    return snapshot_as_of(df, run_date).select(*columns).distinct()


def each_day(spans: DataFrame) -> DataFrame:
    """One row per ``day_date`` of each span."""
    days = F.sequence("first_day", F.date_sub("end_day", 1))
    return spans.withColumn("day_date", F.explode(days)).drop("first_day", "end_day")


def _running(changes: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Spans between the days of ``changes`` with the running totals of ``sums``."""
    in_order = Window.partitionBy(*keys).orderBy("first_day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (changes.groupBy(*keys, "first_day").agg(*[F.sum(c).alias(c) for c in sums])
            .select(*keys, "first_day", F.lead("first_day").over(in_order).alias("end_day"),
                    *[F.sum(c).over(so_far).alias(c) for c in sums]))


def _changes(spans: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """What each span adds on its first day and takes away on its end day."""
    at = [F.struct(F.col(day).alias("first_day"), *[(v * sign).alias(c) for c, v in sums.items()])
          for day, sign in (("first_day", 1), ("end_day", -1))]
    return spans.select(*keys, F.inline(F.array(*at)))


def totals_by_day(spans: DataFrame, keys: list[str], count: str,
                  **sums: Column) -> DataFrame:
    """Per ``keys`` and day, the number of spans that cover the day, as ``count``, and
    their ``sums``. Days without a span have no row."""
    sums = {count: F.lit(1).cast("long")} | sums
    return each_day(_running(_changes(spans, keys, sums), keys, list(sums))
                    .filter(F.col(count) > 0))


def trailing_spans(sales: DataFrame, dim: DataFrame, run_date,
                   lookback: int = DEFAULT_LOOKBACK,
                   n: int = TRAILING_DAYS) -> DataFrame:
    """Net quantity per SKU and store over the ``n`` days before, for each span of
    days in which it stays the same.

    Only SKUs of the run-date dimension count. A sale on ``e`` contributes to
    days ``e+1 .. e+n``; the scan is bounded to the sale dates that can reach
    the report range so the Parquet filter prunes the rest.
    """
    lo, hi = report_days(run_date, lookback)
    keys = ["sku_sk", "store_sk"]
    lines = (sales.filter((F.col("sale_date") >= F.lit(lo - dt.timedelta(days=n)))
                          & (F.col("sale_date") < F.lit(hi - dt.timedelta(days=1))))
             .join(dim.select("sku_sk").hint("merge"), "sku_sk", "left_semi")
             .select(*keys, F.greatest(F.date_add("sale_date", 1), F.lit(lo)).alias("first_day"),
                     F.least(F.date_add("sale_date", n + 1), F.lit(hi)).alias("end_day"), "sale_qty")
             .filter(F.col("first_day") < F.col("end_day"))
             # All later steps work on the rows of one SKU and store where they are.
             .repartition(*keys))
    sums = {"lines": F.lit(1), "known": F.col("sale_qty").isNotNull().cast("int"),
            "qty": F.coalesce("sale_qty", F.lit(0).cast("long"))}
    return (_running(_changes(lines, keys, sums), keys, list(sums)).filter(F.col("lines") > 0)
            .select(*keys, "first_day", "end_day", F.when(F.col("known") > 0, F.col("qty")).alias("qty")))


def trailing_sku_sales(sales: DataFrame, dim: DataFrame, run_date,
                       lookback: int = DEFAULT_LOOKBACK,
                       n: int = TRAILING_DAYS) -> DataFrame:
    """Net quantity per SKU, store and day over the ``n`` days before it."""
    return each_day(trailing_spans(sales, dim, run_date, lookback, n)).select(
        "sku_sk", "store_sk", "day_date", "qty")


def daily_stock_levels(stock: DataFrame, run_date,
                       lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Opening stock per SKU, store and day from the validity intervals."""
    lo, hi = report_days(run_date, lookback)
    return (expand_intervals(stock, "stock_date_begin", "stock_date_end", lo, hi)
            .select("sku_sk", "stockorg_sk", "day_date", "stock_qty"))


def store_sales_7d(trailing: DataFrame, dim: DataFrame) -> DataFrame:
    """Units sold and selling-SKU count at the report grain, from :func:`trailing_spans`."""
    selling = trailing.filter(F.col("qty") > 0).join(_classes(dim), "sku_sk")
    return (totals_by_day(selling, GRAIN[:-1], "sku_count", last_7days_sales_qty=F.col("qty"))
            .select(*GRAIN, "last_7days_sales_qty", "sku_count"))


def _classes(dim: DataFrame) -> DataFrame:
    """What the report grain takes from the SKU dimension."""
    return dim.select("sku_sk", "brand_code", "big_class", "product_year",
                      "product_quarter").hint("merge")


_SPAN = "first: date, end: date, stock_qty: bigint, size_code: string"
_SEGMENT = "first_day: date, end_day: date, stock: bigint, sizes: array<string>"


def _sweep(spans) -> Column:
    """Segments of days in which the same ``spans`` of stock are live.

    Goes through the days on which a span begins or ends, with the spans live at
    that point at hand, so the work grows with the changes of stock.
    """
    begins = F.transform(spans, lambda s: F.struct(s["first"].alias("day"), s.alias("span")))
    ends = F.transform(spans, lambda s: F.struct(
        s["end"].alias("day"), F.lit(None).cast(f"struct<{_SPAN}>").alias("span")))

    def step(at, event):
        day, live = event["day"], at["live"]
        segment = F.struct(
            at["day"].alias("first_day"), day.alias("end_day"),
            F.aggregate(live, F.lit(0).cast("long"), lambda n, s: n + s["stock_qty"]).alias("stock"),
            F.sort_array(live["size_code"]).alias("sizes"))
        later = day > at["day"]
        kept = F.when(later, F.filter(live, lambda s: s["end"] > day)).otherwise(live)
        return F.struct(
            day.alias("day"),
            F.when(event["span"].isNull(), kept).otherwise(
                F.array_append(kept, event["span"])).alias("live"),
            F.when(later & (F.size(live) > 0), F.array_append(at["segments"], segment))
            .otherwise(at["segments"]).alias("segments"))

    start = F.expr(f"cast((null, array(), array()) as struct<day: date, "
                   f"live: array<struct<{_SPAN}>>, segments: array<struct<{_SEGMENT}>>>)")
    return F.aggregate(F.sort_array(F.concat(begins, ends)), start, step, lambda at: at["segments"])


def size_segments(stock: DataFrame, dim: DataFrame, stores: DataFrame,
                  run_date, lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Per active store and SKC: total stock and sorted sizes in stock over each
    span of days ``[first_day, end_day)`` in which neither changes.

    Stock only changes where an interval begins or ends, so what depends on it
    is worked out once per span and :func:`each_day` comes last.
    """
    lo, hi = report_days(run_date, lookback)
    keys = ["stockorg_sk", "main_size_org_code", "brand_code",
            "category_code", "big_class", "product_year", "product_quarter",
            "gender", "product_code", "color_code"]
    first = F.greatest(F.col("stock_date_begin"), F.lit(lo)).alias("first")
    end = F.least(F.col("stock_date_end"), F.lit(hi)).alias("end")
    return (stock.filter((F.col("stock_qty") > 0) & (first < end))
            .join(stores, "stockorg_sk").join(dim.hint("merge"), "sku_sk")
            .groupBy(*keys)
            .agg(F.collect_list(F.struct(first, end, "stock_qty", "size_code")).alias("_spans"))
            .select(*keys, F.inline(_sweep("_spans"))))


def size_completeness(on_hand: DataFrame, rules: DataFrame) -> DataFrame:
    """Flag each in-stock SKC and day or segment against its core-size rule.

    SKCs without a rule drop out (inner join); a rule listed twice gives two
    rows. True when every required size is on hand, true for an empty rule,
    null for a null rule.
    """
    rule_keys = ["brand_code", "category_code", "gender", "main_size_org_code"]
    r = rules.select(*rule_keys,
                     F.col("size_code").alias("core_sizes"))
    return (on_hand.join(r, rule_keys)
            .withColumn("is_fullsize",
                        F.cardinality(F.array_except("core_sizes", "sizes")) == 0))


def missing_sizes(complete: DataFrame) -> DataFrame:
    """For SKCs lacking core sizes, the sorted distinct missing sizes."""
    return (complete.filter(F.col("is_fullsize") == F.lit(False))
            .select("stockorg_sk", "brand_code", "product_code", "color_code",
                    "day_date",
                    F.sort_array(F.array_distinct(
                        F.array_except("core_sizes", "sizes"))).alias("missing")))


SKC = ["brand_code", "product_code", "color_code"]


def broken_runs(complete: DataFrame) -> DataFrame:
    """Longest spans ``[from_day, to_day)`` in which an SKC lacked core sizes at a
    store without a break, from segments that may touch or overlap."""
    in_order = Window.partitionBy("stockorg_sk", *SKC).orderBy("first_day", "end_day")
    reached = F.max("end_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_day") > F.col("reached"), F.lit(True))
    return (complete.filter(F.col("is_fullsize") == F.lit(False))
            .select("stockorg_sk", *SKC, "first_day", "end_day", reached.alias("reached"))
            .withColumn("run", F.count_if(starts).over(in_order))
            .groupBy(F.col("stockorg_sk").alias("store_sk"), *SKC, "run")
            .agg(F.min("first_day").alias("from_day"), F.max("end_day").alias("to_day"))
            .drop("run"))


def size_break_trend(runs: DataFrame) -> DataFrame:
    """Broken SKCs per store, brand and month, the days they stayed broken, and
    the longest run reached in the month, counted from where the run began."""
    months = F.sequence(F.trunc("from_day", "MM"), F.trunc(F.date_sub("to_day", 1), "MM"),
                        F.expr("interval 1 month"))
    until = F.least("to_day", F.add_months("month", 1))
    by_month = ["store_sk", "brand_code", "month"]
    return (runs.withColumn("month", F.explode(months))
            .withColumn("days", F.datediff(until, F.greatest("from_day", "month")))
            .withColumn("reached", F.datediff(until, "from_day"))
            .groupBy(*by_month, "product_code", "color_code")
            .agg(F.sum("days").alias("days"), F.max("reached").alias("reached"))
            .groupBy(*by_month)
            .agg(F.count(F.lit(1)).alias("broken_skcs"), F.sum("days").alias("broken_days"),
                 F.avg("days").alias("mean_days"),
                 F.max("reached").cast("long").alias("longest_run")))


def size_refill_sources(missing: DataFrame, stock: DataFrame, dim: DataFrame,
                        warehouses: DataFrame, run_date) -> DataFrame:
    """For each core size missing at a store, the warehouse units of that size on
    the day before ``run_date`` and the warehouse holding most of them.

    Several stores may be pointed to the same units.
    """
    item = [*SKC, "size_code"]
    needs = (missing.select(F.col("stockorg_sk").alias("store_sk"), *SKC,
                            F.explode("missing").alias("size_code"))
             .filter(F.col("size_code").isNotNull()).distinct())
    best = F.max(F.struct("units", (-F.col("stockorg_sk")).alias("rank"))).alias("best")
    supply = (daily_stock_levels(stock.filter(F.col("stock_qty") > 0), run_date, lookback=1)
              .join(warehouses.select("stockorg_sk"), "stockorg_sk", "left_semi")
              .join(dim.select("sku_sk", *item), "sku_sk")
              .groupBy(*item, "stockorg_sk").agg(F.sum("stock_qty").alias("units"))
              .groupBy(*item).agg(F.sum("units").alias("available"),
                                  F.count(F.lit(1)).alias("warehouses"), best))
    none = F.lit(0).cast("long")
    return (needs.join(supply, item, "left")
            .select("store_sk", *item, F.coalesce("available", none).alias("available"),
                    F.coalesce("warehouses", none).alias("warehouses"),
                    (-F.col("best.rank")).alias("best_source")))


def size_break_sales_effect(complete: DataFrame, sales: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily sales of SKCs with all core sizes against those lacking some, by brand
    and month, from each day's :func:`size_completeness`.

    An SKC listed several times on a day lacks sizes if one of its rows does.
    """
    item = ["store_sk", *SKC, "day_date"]
    sold = (sales.join(dim.select("sku_sk", *SKC), "sku_sk")
            .groupBy("store_sk", *SKC, F.col("sale_date").alias("day_date"))
            .agg(F.sum("sale_qty").alias("units")))
    days = (complete.filter(F.col("is_fullsize").isNotNull())
            .withColumnRenamed("stockorg_sk", "store_sk")
            .groupBy(*item).agg(F.min("is_fullsize").alias("full"))
            .join(sold, item, "left").withColumn("units", F.coalesce("units", F.lit(0))))
    full, units = F.col("full"), F.col("units")
    sums = days.groupBy("brand_code", F.trunc("day_date", "MM").alias("month")).agg(
        F.count_if(full).alias("full_days"), F.count_if(~full).alias("broken_days"),
        F.sum(F.when(full, units).otherwise(0)).alias("full_units"),
        F.sum(F.when(~full, units).otherwise(0)).alias("broken_units"))
    return sums.withColumn("full_rate", F.try_divide("full_units", "full_days")).withColumn(
        "broken_rate", F.try_divide("broken_units", "broken_days"))


def core_size_review(sales: DataFrame, dim: DataFrame, stores: DataFrame, rules: DataFrame,
                     run_date, lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """The sizes that sell best where each core-size rule applies, and how much of
    the sales its core sizes cover. Sales without a rule are listed too."""
    lo, hi = report_days(run_date, lookback)
    rule = ["brand_code", "category_code", "gender", "main_size_org_code"]
    size = (sales.filter((F.col("sale_date") >= F.lit(lo)) & (F.col("sale_date") < F.lit(hi)))
            .groupBy("sku_sk", F.col("store_sk").alias("stockorg_sk")).agg(F.sum("sale_qty").alias("units"))
            .join(stores, "stockorg_sk").join(dim.select("sku_sk", *rule[:3], "size_code"), "sku_sk")
            .groupBy(*rule, "size_code").agg(F.sum("units").alias("units")))
    core = (rules.select(*rule, F.explode("size_code").alias("size")).filter("size is not null")
            .groupBy(*rule).agg(F.sort_array(F.collect_set("size")).alias("core_sizes")))
    total = lambda sizes: F.aggregate(sizes, F.lit(0).cast("long"), lambda n, s: n - s["less"])
    return (size.groupBy(*rule).agg(F.sort_array(F.collect_list(
                F.struct((-F.col("units")).alias("less"), "size_code"))).alias("sold"))
            .join(core, rule, "left")
            .withColumn("core_sizes", F.coalesce("core_sizes", F.array().cast("array<string>")))
            .select(*rule, "core_sizes", F.col("sold.size_code").alias("sizes_by_sales"),
                    total("sold").alias("units"),
                    total(F.filter("sold", lambda s: F.array_contains("core_sizes", s["size_code"])))
                    .alias("core_units"))
            .withColumn("core_share", F.try_divide("core_units", "units")))


def full_size_counts(complete: DataFrame) -> DataFrame:
    """SKCs in stock and full-size SKCs at the report grain, from segments flagged by
    :func:`size_completeness`."""
    full = F.coalesce("is_fullsize", F.lit(False)).cast("long")
    return (totals_by_day(complete.withColumnRenamed("stockorg_sk", "store_sk"), GRAIN[:-1],
                          "skc_count", skc_fullsize_count=full)
            .select(*GRAIN, "skc_count", "skc_fullsize_count"))


def out_of_stock_spans(trailing: DataFrame, stock: DataFrame, run_date,
                       lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Spans of days in which a selling SKU's stock row is at or below zero.

    Spans of :func:`trailing_spans` meet the SKU's validity intervals as they are.
    A missing stock row does not count; overlapping rows give repeats.
    """
    lo, hi = report_days(run_date, lookback)
    empty = (stock.filter((F.col("stock_qty") <= 0) & (F.col("stock_date_begin") < F.lit(hi))
                          & (F.col("stock_date_end") > F.lit(lo)))
             .withColumnRenamed("stockorg_sk", "store_sk"))
    first = F.greatest("first_day", "stock_date_begin")
    end = F.least("end_day", "stock_date_end")
    return (trailing.filter(F.col("qty") > 0)
            .join(empty.hint("merge"), ["sku_sk", "store_sk"]).filter(first < end)
            .select("sku_sk", "store_sk", first.alias("first_day"), end.alias("end_day"),
                    "qty", "stock_qty"))


def selling_out_of_stock(trailing: DataFrame, stock: DataFrame, run_date,
                         lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Selling SKUs of each day of :func:`trailing_sku_sales` whose stock row that day is
    at or below zero."""
    days = trailing.select("sku_sk", "store_sk", F.col("day_date").alias("first_day"),
                           F.date_add("day_date", 1).alias("end_day"), "qty")
    return out_of_stock_spans(days, stock, run_date, lookback).select(
        "sku_sk", "store_sk", F.col("first_day").alias("day_date"), "qty", "stock_qty")


def stockout_counts(out_of_stock: DataFrame, dim: DataFrame) -> DataFrame:
    """Selling SKUs out of stock at the report grain, from :func:`out_of_stock_spans`."""
    return totals_by_day(out_of_stock.join(_classes(dim), "sku_sk"), GRAIN[:-1],
                         "sku_emptystock_count").select(*GRAIN, "sku_emptystock_count")


def _report_totals(selling: DataFrame, complete: DataFrame,
                   out_of_stock: DataFrame) -> DataFrame:
    """Spans of days at the report grain with all counts of the report.

    The changes of sales, sizes and stock-outs are summed together, so the counts
    meet without a join by day. Rows with a null in the grain never match: sales and
    sizes then stay apart, and stock-outs are left out.
    """
    grain, one = GRAIN[:-1], F.lit(1).cast("long")
    full = F.coalesce("is_fullsize", F.lit(False)).cast("long")
    parts = [(selling, {"sku_count": one, "last_7days_sales_qty": F.col("qty")}),
             (complete, {"skc_count": one, "skc_fullsize_count": full}),
             (out_of_stock, {"sku_emptystock_count": one})]
    unmatched = F.greatest(*[F.col(c).isNull() for c in grain])
    changes = [_changes(spans.withColumn("part", F.when(unmatched, n).otherwise(0)),
                        [*grain, "part"], sums) for n, (spans, sums) in enumerate(parts, 1)]
    together = changes[0].unionByName(changes[1], True).unionByName(changes[2], True)
    totals = _running(together, [*grain, "part"], [c for _, sums in parts for c in sums])
    counts = [F.when(F.col(next(iter(sums))) > 0, F.col(c)).alias(c) for _, sums in parts for c in sums]
    return (totals.select(*grain, "first_day", "end_day", *counts)
            .filter("sku_count is not null or skc_count is not null"))


REPORT_COLUMNS = ["brand_code", "brand_name", "store_sk", "product_year",
                  "product_quarter", "big_class", "manager_org_code",
                  "last_7days_sales_qty", "skc_fullsize_count", "skc_count",
                  "sku_emptystock_count", "sku_count", "etl_time",
                  "reserved1", "reserved2", "reserved3", "reserved4",
                  "reserved5", "day_date"]


def broken_size_report(skus: DataFrame, stores: DataFrame, brands: DataFrame,
                       managers: DataFrame, rules: DataFrame,
                       sales: DataFrame, stock: DataFrame, run_date, run_ts,
                       lookback: int = DEFAULT_LOOKBACK,
                       n: int = TRAILING_DAYS) -> DataFrame:
    """The whole report for one run date.

    Sales, size and stock-out counts meet on the grain (null grain values never
    match) and stay null when absent; brand name and managing unit come from
    their run-date snapshots by inner joins, so two valid names give two rows
    and a missing one drops the row.
    """
    run_date = to_date(run_date)
    dim = dimension_as_of(skus, run_date)
    trailing = trailing_spans(sales, dim, run_date, lookback, n)
    segments = size_segments(stock, dim, active_stores(stores, run_date),
                             run_date, lookback)
    totals = _report_totals(
        trailing.filter(F.col("qty") > 0).join(_classes(dim), "sku_sk"),
        size_completeness(segments, rules).withColumnRenamed("stockorg_sk", "store_sk"),
        out_of_stock_spans(trailing, stock, run_date, lookback).join(_classes(dim), "sku_sk"))
    names = valid_lookup(brands, run_date,
                         ["brand_code", "brand_name"])
    mgrs = valid_lookup(managers, run_date,
                        ["store_sk", "manager_org_code"])
    merged = each_day(totals.join(names, "brand_code").join(mgrs, "store_sk"))
    out = merged.withColumn("etl_time",
                            F.lit(run_ts).cast("timestamp"))
    for i in range(1, 6):
        out = out.withColumn(f"reserved{i}", F.lit(None).cast("string"))
    return out.select(*REPORT_COLUMNS)
