import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.operators import ledger as L
from millrace.plans import ledger as jobs
from millrace.plans.sql import read_sql

from . import ledger_reference as ref
from .ledger_cases import frame, trade, worked_example
from .oracle import duckdb_rows

TS = "2021-01-01 00:00:00"


def build(spark, rows):
    return L.build_ledger(L.classify_trades(L.dedupe_deliveries(frame(spark, rows))), TS)


def test_worked_example(spark):
    res = build(spark, worked_example())
    got = {(r.cserialno, r.oricserialno): (r.taken, r.left, r.income, r.costofincome,
                                           r.incmofnocost)
           for r in res.slices.select("red.cserialno", "lot.oricserialno", "taken",
                                      "left", "income", "costofincome",
                                      "incmofnocost").collect()}
    D = Decimal
    assert got == {
        ("000005", "000001"): (D("40.00"), D("60.00"), D("520.00"), D("400.00"), D("0.00")),
        ("000006", "000001"): (D("60.00"), D("0.00"), D("840.00"), D("600.00"), D("0.00")),
        ("000006", "000002"): (D("50.00"), D("0.00"), D("700.00"), D("600.00"), D("0.00")),
        ("000006", "000003"): (D("5.00"), D("5.00"), D("70.00"), D("0.00"), D("70.00")),
        ("000007", "000003"): (D("5.00"), D("0.00"), D("75.00"), D("0.00"), D("75.00")),
    }
    assert res.ledger.count() == 9
    unfilled = res.unfilled().collect()
    assert [(u.cserialno, u.unfilled) for u in unfilled] == [("000007", D("3.00"))]
    t1 = (res.ledger.filter("oricserialno = '000001'")
          .orderBy("effective_from").select("effective_from", "effective_to").collect())
    assert [(r.effective_from.day, r.effective_to.day) for r in t1] == [(2, 7), (7, 8), (8, 31)]
    assert L.consistency_violations(res.ledger).count() == 0


def test_rollback_of_worked_example(spark):
    res = build(spark, worked_example())
    rolled = L.rollback(res.ledger, "01", "2019-01-08", "RB", TS)
    assert rolled.count() == 5
    t1 = rolled.filter("oricserialno = '000001' AND effective_to = DATE'9999-12-31'").collect()
    assert len(t1) == 1 and t1[0].shares == Decimal("60.00")


def test_rounding_remainder(spark):
    rows = [trade(i, "2019-01-02", 1, 1, 10, 10, rule=-1) for i in (1, 2, 3)]
    rows.append(trade(4, "2019-01-03", -1, 3, 100, 33, rule=1))
    res = build(spark, rows)
    incomes = sorted(r.income for r in res.slices.select("income").collect())
    assert incomes == [Decimal("33.33"), Decimal("33.33"), Decimal("33.34")]


def test_cost_free_shares_leave_last(spark):
    # A lot of 100 shares, 20 of them cost-free, is made of one purchase of 80
    # and one reinvestment of 20 in one lot here: redeeming 90 takes 10 free.
    rows = [trade(1, "2019-01-02", 1, 80, 800, 10, rule=-1),
            trade(2, "2019-01-02", 1, 20, 0, 10, ttype="143", bonus="0"),
            trade(3, "2019-01-03", -1, 90, 900, 10, rule=2)]
    res = build(spark, rows)
    free = {r.oricserialno: r.free for r in
            res.slices.select("lot.oricserialno", "free").collect()}
    assert free == {"000001": Decimal("0.00"), "000002": Decimal("10.00")}


def test_oversell_then_purchase_is_not_filled_later(spark):
    rows = [trade(1, "2019-01-02", -1, 10, 100, 10, rule=1),
            trade(2, "2019-01-03", 1, 50, 500, 10, rule=-1),
            trade(3, "2019-01-04", -1, 5, 50, 10, rule=1)]
    res = build(spark, rows)
    got = {r.cserialno: r.taken for r in
           res.slices.select("red.cserialno", "taken").collect()}
    assert got == {"000003": Decimal("5.00")}


def test_null_key_parts_match_each_other(spark):
    rows = [trade(1, "2019-01-02", 1, 10, 100, 10, rule=-1, sharetype=None),
            trade(2, "2019-01-03", -1, 4, 40, 10, rule=1, sharetype=None)]
    res = build(spark, rows)
    assert res.slices.count() == 1


def test_crowded_positions_are_spread_and_match_the_same(spark):
    rows = [trade(i, f"2019-01-{2 + i // 4:02d}", -1 if i % 3 == 2 else 1, 5 + i % 7, 60, 10,
                  rule=1 if i % 2 else 2, sharetype="A" if i % 4 else None) for i in range(60)]
    trades = L.classify_trades(L.dedupe_deliveries(frame(spark, rows)))
    one, many = L.build_ledger(trades, TS), L.build_ledger(trades, TS, bucket_shares=20, crowd=20)
    assert _same(one.ledger, many.ledger, L.LEDGER_COLUMNS)
    assert _same(one.fills, many.fills, one.fills.columns) and one.slices.count() > 20


def test_positions_are_shuffled_once_for_matching(spark):
    """Wide rows that pass through many shuffles fill the disks."""
    plan = build(spark, worked_example()).ledger._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("Exchange hashpartitioning(pos") <= 1


def _trade_dicts(spark, root):
    return [r.asDict() for r in jobs.trades(spark, root).collect()]


@pytest.fixture(scope="module")
def brute(spark, sf001):
    return ref.slices(_trade_dicts(spark, sf001))


def test_fifo_matches_sequential_oracle(spark, sf001, brute):
    expected, fills = brute
    got = {}
    for r in jobs.full_ledger(spark, sf001).slices.select(
            "red.tano", "red.cserialno", "lot.oricserialno", "taken", "left", "free",
            "nocost_after", "income", "costofincome", "incmofnocost").collect():
        got[(r.tano, r.cserialno, r.oricserialno)] = r
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = got[key]
        assert (g.taken, g.left, g.free, g.nocost_after) == \
            (e["taken"], e["left"], e["free"], e["nocost_after"]), key
        assert (g.income, g.costofincome, g.incmofnocost) == \
            (e["income"], e["costofincome"], e["incmofnocost"]), key


def test_unfilled_matches_sequential_oracle(spark, sf001, brute):
    _, fills = brute
    expected = {k: q - f for k, (q, f) in fills.items() if f < q}
    got = {(r.tano, r.cserialno): r.unfilled
           for r in jobs.unfilled_redemptions(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("name,sql,key,col", [
    ("approx_distinct_customers", "exact_distinct_customers", ("bk_fundcode", "month"), "customers"),
])
def test_approximations_within_bounds(spark, sf001, name, sql, key, col):
    cols, rows = duckdb_rows(sf001, read_sql(sql))
    exact = {tuple(r[cols.index(k)] for k in key): r[cols.index(col)] for r in rows}
    got = {tuple(getattr(r, k) for k in key): getattr(r, col)
           for r in getattr(jobs, name)(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        if e < 100:
            assert got[k] == e, k
        else:
            assert abs(got[k] - e) <= 0.05 * e, k


def test_ledger_is_consistent(spark, sf001):
    assert jobs.ledger_consistency_check(spark, sf001).count() == 0


def test_lot_shares_sum_to_balance(spark, sf001):
    ledger = jobs.full_ledger(spark, sf001).ledger
    w = ledger.groupBy("tano", "oricserialno").agg(
        F.sum("shrchg").alias("s"), F.sum("shrchgofnocost").alias("nc"),
        F.max_by("shares", "effective_from").alias("last"))
    assert w.filter("s != last").count() == 0


def _same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


VIEW_NO_AUDIT = L.LEDGER_VIEW


def test_daily_loads_equal_one_pass(spark, sf001, tmp_dir):
    days = ["2020-01-14", "2020-01-15", "2020-01-16"]
    ledger = jobs.ledger_before(spark, sf001, days[0])
    for i, d in enumerate(days):
        n = int(d.replace("-", ""))
        today = jobs.trades(spark, sf001).filter(F.col("sk_confirmdate") == n)
        ledger = jobs.daily_load(spark, ledger, today, f"{tmp_dir}/l{i}", TS)
    expected = jobs.ledger_before(spark, sf001, "2020-01-17")
    assert _same(ledger, expected, L.LEDGER_COLUMNS)


def test_rollback_equals_ledger_before(spark, sf001):
    full = jobs.full_ledger(spark, sf001).ledger
    rolled = L.rollback(full, "01", "2020-01-16", "RB", TS)
    before = jobs.ledger_before(spark, sf001, "2020-01-16")
    others = full.filter("tano != '01'")
    expected = before.filter("tano = '01'").unionByName(others)
    assert _same(rolled, expected, VIEW_NO_AUDIT)


def test_backfill_equals_one_pass_after_any_stop(spark, sf001, tmp_dir):
    job = jobs.Backfill(spark, sf001, f"{tmp_dir}/ledger", "01",
                        "2019-01-01", "2019-03-31", TS)
    assert _same(job.resume(), one := L.build_ledger(L.classify_trades(
        L.dedupe_deliveries(job.eligible())), TS).ledger, L.LEDGER_COLUMNS)
    short = job.unfilled().count()
    # A second run on the same target that stops, and one that stops while it
    # writes: neither hides what the first run had done, nor repeats its report.
    job.run(stop_before=dt.date(2019, 2, 10))
    job.load(*job.todo()[0]).ledger.limit(5).write.parquet(f"{tmp_dir}/ledger/ledger-9-half")
    again = jobs.Backfill(spark, sf001, f"{tmp_dir}/ledger", "01", "2019-01-01", "2019-03-31", TS)
    assert _same(again.resume(), one, L.LEDGER_COLUMNS)
    assert again.todo() == [] and again.unfilled().count() == short
    assert again.unfilled().dropDuplicates(["tano", "cserialno"]).count() == short


def test_lots_stay_with_their_registrar(spark):
    rows = [trade(1, "2019-01-02", 1, 10, 100, 10, rule=-1),
            trade(2, "2019-01-03", 1, 10, 100, 10, rule=-1, tano="02"),
            trade(3, "2019-01-04", -1, 15, 150, 10, rule=1, tano="02")]
    res = build(spark, rows)
    got = res.slices.select("red.tano", "lot.oricserialno", "taken").collect()
    assert [tuple(r) for r in got] == [("02", "000002", Decimal("10.00"))]
    assert L.consistency_violations(res.ledger).count() == 0


def test_odd_tables_give_a_consistent_ledger(spark, data_dir):
    if not os.path.isdir(f"{data_dir}/odd"):
        pytest.skip("no tables with nulls and repeated keys")
    ledger = jobs.full_ledger(spark, f"{data_dir}/odd").ledger
    assert L.consistency_violations(ledger).count() == 0
    assert ledger.groupBy("tano", "oricserialno", "cserialno").count().where("count > 1").count() == 0


def test_requeue_takes_a_used_lot_last(spark):
    D, day = Decimal, dt.date(2019, 1, 2)
    lots = spark.createDataFrame(
        [("01", str(i), day, D(10), k) for k in (None, "null") for i in (1, 2, 3)],
        "tano string, oricserialno string, regdate date, avail decimal(18,2), k string")
    reds = spark.createDataFrame(
        [("01", "7", D(4), None), ("01", "8", D(15), None), ("01", "9", D(99), "null")],
        "tano string, cserialno string, q decimal(18,2), k string")
    key = lambda df: df.withColumn("pos", F.struct("k"))
    got = [(r.cserialno, r.oricserialno, int(r.taken), int(r.left)) for r in
           L.requeue_matches(key(lots), key(reds)).orderBy("cserialno", "oricserialno").collect()]
    assert got == [("7", "1", 4, 6), ("8", "2", 10, 0), ("8", "3", 5, 5),
                   ("9", "1", 10, 0), ("9", "2", 10, 0), ("9", "3", 10, 0)]


def test_single_redemptions_match_without_a_queue(spark):
    D, day = Decimal, dt.date(2019, 1, 2)
    lots = spark.createDataFrame([("01", str(i), day + dt.timedelta(days=i % 3), D(10), k)
                                  for k in range(4) for i in range(9)],
                                 "tano string, oricserialno string, regdate date, avail decimal(18,2), k int")
    reds = spark.createDataFrame([("01", "50", D(25), 0), ("01", "51", D(500), 1), ("01", "52", D(20), 2)],
                                 "tano string, cserialno string, q decimal(18,2), k int")
    key = lambda df: df.withColumn("pos", F.struct("k"))
    got = {}
    for r in L.requeue_matches(key(lots), key(reds)).collect():
        got.setdefault(r.cserialno, []).append((r.oricserialno, int(r.taken), int(r.left)))
    assert {k: sorted(v) for k, v in got.items()} == {
        "50": [("0", 10, 0), ("3", 10, 0), ("6", 5, 5)], "52": [("0", 10, 0), ("3", 10, 0)],
        "51": [(str(i), 10, 0) for i in range(9)]}


def test_requeue_of_one_batch(spark, sf001):
    got = jobs.match_lots_requeue(spark, sf001)
    assert got.count() > 0
    assert got.where("taken <= 0 or left < 0").count() == 0


def test_trades_delivered_once_are_not_shuffled(spark):
    rows = [trade(i, "2019-01-02", 1, 1, 10) for i in range(1, 6)]
    rows += [trade(2, "2019-01-02", 1, 7, 10, batchno="B3"), trade(2, "2019-01-02", 1, 6, 10, batchno="B2"),
             trade(3, "2019-01-02", 1, 9, 10, tano="02")]
    got, whole = (L.dedupe_stored_deliveries(frame(spark, rows), most) for most in (10, 0))
    want = sorted([("01", "000001", 1), ("01", "000002", 7), ("01", "000003", 1), ("02", "000003", 9),
                   ("01", "000004", 1), ("01", "000005", 1)])
    for df in (got, whole):
        assert sorted((r.tano, r.cserialno, r.shares) for r in df.collect()) == want
    once, again = got._jdf.queryExecution().optimizedPlan().children().mkString("|||").split("|||")
    assert "Aggregate" not in once and "Aggregate" in again
