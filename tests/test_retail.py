import datetime as dt

import pytest
from pyspark.sql import Row

from millrace.operators import retail as R
from millrace.plans import retail as jobs
from millrace.plans.sql import read_sql

from .oracle import assert_same_rows, duckdb_rows

CASES = ["dimension_as_of", "active_stores", "brand_name_lookup",
         "trailing_sku_sales", "daily_stock_levels", "store_sales_7d",
         "sizes_on_hand", "size_completeness", "size_gap_detail",
         "full_size_counts", "selling_out_of_stock", "stockout_counts",
         "size_break_trend", "size_refill_sources", "size_break_sales_effect",
         "core_size_review"]


def test_report_matches_reference_sql(spark, sf001, tmp_dir):
    df = jobs.broken_size_report(spark, sf001, target=tmp_dir + "/report")
    n = assert_same_rows(df, sf001, read_sql("broken_size_report"))
    assert n > 0


def test_report_rerun_replaces_only_its_days(spark, sf001, tmp_dir):
    target = tmp_dir + "/report"
    early = jobs.build_report(spark, sf001, "2019-12-02")
    jobs.write_report(spark, early, target)
    first = jobs.rerun_report(spark, sf001, target).count()
    second = jobs.rerun_report(spark, sf001, target)
    assert first == second.count()
    lo = dt.date(2018, 9, 28)
    old = second.filter(second.day_date < lo)
    assert old.count() == early.filter(early.day_date < lo).count()
    new = second.filter(second.day_date >= lo).drop("etl_time")
    fresh = jobs.build_report(spark, sf001).drop("etl_time")
    assert new.exceptAll(fresh).count() == 0 and fresh.exceptAll(new).count() == 0


def _d(s):
    return dt.date.fromisoformat(s)


def test_worked_example_one_store(spark):
    # One store and class on 2019-09-08 with core sizes M and L.
    skus = spark.createDataFrame([
        Row(sku_sk=1, brand_code="b", category_code="c", big_class="k",
            product_year="2019", product_quarter="Q3", gender="M",
            product_code="p", color_code=color, size_code=size,
            etl_begin=_d("2000-01-01"), etl_end=_d("9999-12-31"))
        for color, size in [("red", "M")]] + [
        Row(sku_sk=i, brand_code="b", category_code="c", big_class="k",
            product_year="2019", product_quarter="Q3", gender="M",
            product_code="p", color_code=color, size_code=size,
            etl_begin=_d("2000-01-01"), etl_end=_d("9999-12-31"))
        for i, (color, size) in enumerate(
            [("red", "L"), ("blue", "M"), ("blue", "L"), ("blue", "S")], start=2)])
    stock = spark.createDataFrame([
        Row(sku_sk=s, stockorg_sk=7, stock_qty=q, stock_date_begin=_d("2019-09-01"),
            stock_date_end=_d("9999-12-31"))
        for s, q in [(1, 3), (2, 1), (3, 2), (4, 0)]])
    sales = spark.createDataFrame([
        Row(line_id=i, sku_sk=s, store_sk=7, sale_date=_d(d), sale_qty=q)
        for i, (s, d, q) in enumerate([
            (1, "2019-09-01", 2), (2, "2019-09-08", 4), (3, "2019-09-03", 1),
            (3, "2019-09-04", -1), (4, "2019-09-07", 1), (5, "2019-09-05", 5)])])
    stores = spark.createDataFrame([Row(
        stockorg_sk=7, store_code="s7", main_size_org_code="z", status="正常",
        org_flag="1", etl_begin=_d("2000-01-01"), etl_end=_d("9999-12-31"))])
    brands = spark.createDataFrame([Row(brand_code="b", brand_name="B",
                                        etl_begin=_d("2000-01-01"),
                                        etl_end=_d("9999-12-31"))])
    managers = spark.createDataFrame([Row(store_sk=7, manager_org_code="m",
                                          etl_begin=_d("2000-01-01"),
                                          etl_end=_d("9999-12-31"))])
    rules = spark.createDataFrame([Row(brand_code="b", category_code="c",
                                       gender="M", main_size_org_code="z",
                                       size_code=["M", "L"])])
    out = R.broken_size_report(skus, stores, brands, managers, rules, sales,
                               stock, "2019-09-09", "2019-09-09 00:00:00",
                               lookback=1)
    rows = out.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.day_date == _d("2019-09-08")
    assert (r.last_7days_sales_qty, r.sku_count, r.skc_count,
            r.skc_fullsize_count, r.sku_emptystock_count) == (8, 3, 2, 1, 1)


def test_band_joins_equal_inequality_joins(spark, sf001):
    from millrace.sources.tables import scan_table
    from pyspark.sql import functions as F
    stock = scan_table(spark, sf001, "stock_intervals")
    lo, hi = _d("2019-06-01"), _d("2019-07-01")
    fast = R.daily_stock_levels(stock, hi, lookback=30)
    days = spark.range(30).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("day_date"))
    slow = (stock.join(days, (stock.stock_date_begin <= days.day_date)
                       & (days.day_date < stock.stock_date_end))
            .select("sku_sk", "stockorg_sk", "day_date", "stock_qty"))
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_approximate_skus_within_bounds(spark, sf001):
    cols, rows = duckdb_rows(sf001, read_sql("exact_selling_skus"))
    key = ("store_sk", "month")
    exact = {tuple(r[cols.index(k)] for k in key): r[cols.index("skus")] for r in rows}
    got = {tuple(r[k] for k in key): r.skus for r in jobs.approx_selling_skus(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_broken_runs_join_touching_and_overlapping_segments(spark):
    d = dt.date
    segments = [(d(2019, 1, 30), d(2019, 2, 1)), (d(2019, 2, 1), d(2019, 2, 3)),
                (d(2019, 1, 31), d(2019, 2, 2)), (d(2019, 2, 10), d(2019, 2, 11))]
    rows = [Row(stockorg_sk=1, brand_code="B", product_code="P", color_code="C",
                first_day=a, end_day=b, is_fullsize=False) for a, b in segments]
    got = R.size_break_trend(R.broken_runs(spark.createDataFrame(rows))).orderBy("month").collect()
    assert [(r.month.month, r.broken_skcs, r.broken_days, r.mean_days, r.longest_run)
            for r in got] == [(1, 1, 2, 2.0, 2), (2, 1, 3, 3.0, 4)]


def test_daily_changing_stock_equals_daily_expansion(spark):
    """Sizes restocked and sold out day by day, some spans overlapping."""
    first = dt.date(2019, 1, 1)
    day = lambda n: first + dt.timedelta(days=n)
    rows = [(s, 7, day(n), day(n + 1 + (n * s) % 3), (n * 5 + s) % 4) for s in range(1, 9)
            for n in range(0, 120)]
    stock = spark.createDataFrame(rows, "sku_sk long, stockorg_sk long, stock_date_begin date, "
                                        "stock_date_end date, stock_qty long")
    attrs = {c: "x" for c in R.SKU_ATTRS}
    dim = spark.createDataFrame([Row(sku_sk=s, **{**attrs, "size_code": f"S{s}"}) for s in range(1, 9)])
    stores = spark.createDataFrame([Row(stockorg_sk=7, main_size_org_code="z")])
    got = R.each_day(R.size_segments(stock, dim, stores, day(110), lookback=100)).collect()
    want = {}
    for s, _, begin, end, qty in rows:
        for n in range((end - begin).days):
            if qty > 0 and day(10) <= (d := begin + dt.timedelta(days=n)) < day(110):
                want.setdefault(d, []).append((f"S{s}", qty))
    assert {r.day_date: (r.stock, r.sizes) for r in got} == {
        d: (sum(q for _, q in v), sorted(s for s, _ in v)) for d, v in want.items()}
    assert len(got) == len(want)


def test_selling_days_are_looked_up_in_whole_stock_intervals(spark):
    """Long intervals without stock stay one row each; overlapping ones repeat."""
    day = lambda n: dt.date(2019, 6, 1) + dt.timedelta(days=n)
    trailing = spark.createDataFrame([(1, 7, day(n), n % 3) for n in range(10)],
                                     "sku_sk long, store_sk long, day_date date, qty long")
    stock = spark.createDataFrame(
        [(1, 7, 0, day(-900), day(5)), (1, 7, -2, day(4), _d("9999-12-31")), (1, 7, 3, day(0), day(9))],
        "sku_sk long, stockorg_sk long, stock_qty long, stock_date_begin date, stock_date_end date")
    out = R.selling_out_of_stock(trailing, stock, day(10))
    assert sorted((r.day_date, r.stock_qty) for r in out.collect()) == [
        (day(1), 0), (day(2), 0), (day(4), -2), (day(4), 0), (day(5), -2), (day(7), -2), (day(8), -2)]
    assert "Generate" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_report_counts_need_no_broadcast_catalogue_and_no_row_per_item_and_day(spark):
    """Days are made at the report grain: one row for many items on the same day."""
    skus = spark.createDataFrame([
        Row(sku_sk=s, brand_code="b", category_code="c", big_class=None, product_year="2019",
            product_quarter="Q3", gender="M", product_code=f"p{s}", color_code="red", size_code="M",
            etl_begin=_d("2000-01-01"), etl_end=_d("9999-12-31")) for s in range(1, 41)],
        "sku_sk long, brand_code string, category_code string, big_class string, product_year string, "
        "product_quarter string, gender string, product_code string, color_code string, "
        "size_code string, etl_begin date, etl_end date")
    dim = R.dimension_as_of(skus, "2019-09-09")
    sales = spark.createDataFrame(
        [(s, 7, _d("2019-09-01"), 2) for s in range(1, 41)] + [(1, 7, _d("2019-09-03"), -2)],
        "sku_sk long, store_sk long, sale_date date, sale_qty long")
    stock = spark.createDataFrame([(s, 7, 0, _d("2019-09-04"), _d("2019-09-06")) for s in range(1, 41)],
                                  "sku_sk long, stockorg_sk long, stock_qty long, "
                                  "stock_date_begin date, stock_date_end date")
    trailing = R.trailing_spans(sales, dim, "2019-09-09", lookback=30)
    sold = R.store_sales_7d(trailing, dim)
    out = R.stockout_counts(R.out_of_stock_spans(trailing, stock, "2019-09-09", lookback=30), dim)
    assert [(r.day_date.day, r.last_7days_sales_qty, r.sku_count) for r in sold.orderBy("day_date").collect()] == [
        (2, 80, 40), (3, 80, 40), *((d, 78, 39) for d in range(4, 9))]
    assert [(r.day_date.day, r.sku_emptystock_count) for r in out.orderBy("day_date").collect()] == [(4, 39), (5, 39)]
    for df in (sold, out):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Broadcast" not in plan
        assert plan.index("sequence(") < plan.index("Join")  # the plan is printed from its end
