"""Fund ledger jobs over a folder of tables.

The ledger is built from ``fund_trades`` (and ``fund_products`` for the
monthly registrar load). Jobs that only *read* the ledger build it in one
pass over all trades: loading day by day, in 31-day chunks or all at once
gives the same versions, so the one-pass build is the cheap way to get it.
The load jobs themselves (daily load, rollback, chunked backfill and its
resume) run the incremental operators and publish each result in one step.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import ledger as L
from ..session import materialize, scratch_path
from ..sources.published import PublishedTables
from ..sources.published_ledger import TABLE, PublishedLedger
from ..sources.tables import MONEY, scan_table

RUN_TS = "2021-01-01 00:00:00"
SPLIT_DAY = "2020-01-16"
HOLDING_DAY = "2020-06-30"
CHUNK_DAYS = 31


def _d(value) -> dt.date:
    return L._date(value)


def trades(spark: SparkSession, root: str) -> DataFrame:
    """All deliveries, read with the explicit trade schema."""
    return scan_table(spark, root, "fund_trades")


def classified_trades(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries counted once per (tano, cserialno), with kind and date."""
    return L.classify_trades(L.dedupe_stored_deliveries(trades(spark, root)))


def full_ledger(spark: SparkSession, root: str, run_ts=RUN_TS) -> L.LoadResult:
    """Ledger over all trades of all registrars and funds."""
    return L.build_ledger(classified_trades(spark, root), run_ts)


def ledger_before(spark: SparkSession, root: str, day,
                  run_ts=RUN_TS) -> DataFrame:
    """Ledger over trades confirmed before ``day``."""
    t = trades(spark, root).filter(
        F.col("sk_confirmdate") < int(_d(day).strftime("%Y%m%d")))
    return L.build_ledger(L.classify_trades(L.dedupe_stored_deliveries(t)),
                          run_ts).ledger


# ------------------------------------------------------- trade queries ---

def classify_trades(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery with its class."""
    return (L.classify_trades(trades(spark, root))
            .select("tano", "cserialno", "batchno", "kind"))


def eligible_trades(spark: SparkSession, root: str, tano: str = "01",
                    start="2019-01-01", end="2019-12-31") -> DataFrame:
    """One registrar's trades in a confirm-date window, eligible funds only."""
    t = L.trades_in_window(trades(spark, root), start, end, tano)
    return L.eligible_trades(t, scan_table(spark, root, "fund_products"))


def _openings(spark, root, kind):
    c = classified_trades(spark, root).filter(F.col("kind") == kind)
    return L.opening_versions(c, RUN_TS)


def open_purchase_lots(spark: SparkSession, root: str) -> DataFrame:
    """Opening lot of each purchase with its cost basis."""
    return _openings(spark, root, L.PURCHASE).select(
        "tano", "oricserialno", "regdate", "shares", "orishares",
        "sharesofnocost", "orinetvalue", "oricost")


def book_cash_dividends(spark: SparkSession, root: str) -> DataFrame:
    """Zero-share, cost-free income row of each cash dividend."""
    return _openings(spark, root, L.CASH_DIVIDEND).select(
        "tano", "oricserialno", "regdate", "shares", "orishares", "income",
        "incmofnocost", "oricost", "orinetvalue")


def open_reinvested_lots(spark: SparkSession, root: str) -> DataFrame:
    """Cost-free lot of each reinvested dividend."""
    return _openings(spark, root, L.REINVESTED).select(
        "tano", "oricserialno", "regdate", "shares", "orishares",
        "sharesofnocost", "shrchgofnocost", "oricost", "orinetvalue")


def group_trades_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Each (tano, position)'s trades as one ordered list."""
    g = L.group_by_position(classified_trades(spark, root))
    return g.select("tano", *L.K, "n_trades", "trades")


def reconcile_trade_counts(spark: SparkSession, root: str,
                           start="2019-01-01", end="2020-12-31") -> DataFrame:
    """Deliveries against distinct and processed trades per registrar."""
    t = L.classify_trades(L.trades_in_window(trades(spark, root), start, end))
    return (t.groupBy("tano")
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.count_distinct("cserialno").alias("distinct_trades"),
                 F.count_distinct(F.when(F.col("kind") != L.IGNORED,
                                         F.col("cserialno"))).alias("processed"))
            .withColumn("repeated", F.col("delivered") - F.col("distinct_trades")))


def dividend_income_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Cash dividend income and reinvested shares per fund, class and month."""
    c = classified_trades(spark, root).filter(
        F.col("kind").isin(L.CASH_DIVIDEND, L.REINVESTED))
    cash = F.col("kind") == L.CASH_DIVIDEND
    return (c.groupBy("tano", "bk_fundcode", "sharetype",
                      F.trunc("confirm_date", "MM").alias("month"))
            .agg(F.coalesce(F.sum(F.when(cash, F.col("amount"))), L.zero())
                 .cast(L.MONEY).alias("cash_income"),
                 F.coalesce(F.sum(F.when(~cash, F.col("shares"))), L.zero())
                 .cast(L.MONEY).alias("reinvested_shares"),
                 F.count(F.lit(1)).alias("dividends")))


def approx_distinct_customers(spark: SparkSession, root: str,
                              log_entries: int = 14) -> DataFrame:
    """Approximate distinct customers per fund and month.

    A theta sketch is exact up to ``2 ** log_entries`` customers and within
    about one percent beyond.
    """
    t = scan_table(spark, root, "fund_trades",
                   ["bk_fundcode", "customerid", "sk_confirmdate"])
    month = F.trunc(L.date_from_key("sk_confirmdate"), "MM")
    return (t.groupBy("bk_fundcode", month.alias("month"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("customerid", log_entries))
                 .alias("customers"),
                 F.count(F.lit(1)).alias("trades")))


def orphan_redemptions(spark: SparkSession, root: str) -> DataFrame:
    """Redemptions of positions holding no lot on or before their day."""
    return L.orphan_redemptions(classified_trades(spark, root)).select(
        "tano", "cserialno", *L.K, "confirm_date", "shares")


# ---------------------------------------------------- matching queries ---

def _realised(spark, root):
    return full_ledger(spark, root).slices


def _slice_keys():
    return [F.col("red.tano").alias("tano"),
            F.col("red.cserialno").alias("cserialno"),
            F.col("lot.oricserialno").alias("oricserialno")]


def match_lots_fifo(spark: SparkSession, root: str) -> DataFrame:
    """FIFO slices: one row per redemption and lot it takes from."""
    return _realised(spark, root).select(*_slice_keys(), "taken", "left")


def split_cost_free_shares(spark: SparkSession, root: str) -> DataFrame:
    """Cost-free shares taken by each slice."""
    return _realised(spark, root).select(
        *_slice_keys(), "taken", F.col("free").alias("taken_free"),
        F.col("nocost_after").alias("costfree_after"))


def _money_of(spark, root, rule_one: bool):
    s = _realised(spark, root)
    r1 = F.col("red.rule") == 1
    s = s.filter(r1) if rule_one else s.filter(~F.coalesce(r1, F.lit(False)))
    return s.select(*_slice_keys(), "income", "costofincome", "incmofnocost")


def realise_by_amount(spark: SparkSession, root: str) -> DataFrame:
    """Money of rule-1 slices (pro rata to amount and lot cost)."""
    return _money_of(spark, root, True)


def realise_by_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Money of slices under unit-price and no-money rules."""
    return _money_of(spark, root, False)


def unfilled_redemptions(spark: SparkSession, root: str) -> DataFrame:
    """Redemptions the holding could not fully fill."""
    return full_ledger(spark, root).unfilled()


def match_lots_requeue(spark: SparkSession, root: str, start="2019-01-02",
                       end="2019-01-31") -> DataFrame:
    """Legacy in-batch order for one batch of trades."""
    carried = ledger_before(spark, root, start).filter(
        F.col("effective_to") == F.lit(L.OPEN_END))
    batch = L.classify_trades(L.dedupe_deliveries(
        L.trades_in_window(trades(spark, root), start, end)))
    lots = carried.unionByName(L.opening_versions(batch, RUN_TS))
    return L.requeue_matches(L._lots_for_matching(lots), L._redemptions(batch))


# ------------------------------------------------------ ledger queries ---

def lot_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Balance before and after and running totals of every lot version."""
    return full_ledger(spark, root).ledger.select(
        "tano", "oricserialno", "cserialno", "lastshares", "shares",
        "totalcost", "totalincome", "totalcostofincome", "totalincmofnocost")


def holdings_as_of(spark: SparkSession, root: str, day=HOLDING_DAY) -> DataFrame:
    """Open lots and their balances on a day."""
    return L.holdings_as_of(full_ledger(spark, root).ledger, day).select(
        "tano", "oricserialno", *L.K, "regdate", "shares", "sharesofnocost")


def fund_holdings_summary(spark: SparkSession, root: str,
                          day=HOLDING_DAY) -> DataFrame:
    """Open shares, cost-free shares and holding positions per fund and class."""
    h = L.holdings_as_of(full_ledger(spark, root).ledger, day)
    return (h.groupBy("tano", "bk_fundcode", "sharetype")
            .agg(F.sum("shares").cast(L.MONEY).alias("total_shares"),
                 F.sum("sharesofnocost").cast(L.MONEY).alias("nocost_shares"),
                 F.count_distinct(F.struct(*L.K)).alias("positions")))


def approx_lot_size_quantiles(spark: SparkSession, root: str, day=HOLDING_DAY,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of open lot balances per fund."""
    h = L.holdings_as_of(full_ledger(spark, root).ledger, day)
    q = F.percentile_approx("shares", [0.5, 0.9], accuracy)
    return (h.groupBy("bk_fundcode")
            .agg(F.count(F.lit(1)).alias("lots"), q.alias("_q"))
            .select("bk_fundcode", "lots",
                    F.col("_q")[0].cast(L.MONEY).alias("p50"),
                    F.col("_q")[1].cast(L.MONEY).alias("p90")))


def realised_gains_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Redemption proceeds, their cost and profit per position and month."""
    v = full_ledger(spark, root).ledger.filter(
        F.col("cserialno") != F.col("oricserialno"))
    return (v.groupBy("tano", *L.K, F.trunc("effective_from", "MM").alias("month"))
            .agg(*[F.sum(c).cast(L.MONEY).alias(c)
                   for c in ("income", "costofincome", "incmofnocost")])
            .withColumn("profit", (F.col("income") - F.col("costofincome"))
                        .cast(L.MONEY)))


class LedgerInconsistent(RuntimeError):
    """Raised when a ledger breaks one of its invariants."""


def ledger_consistency_check(spark: SparkSession, root: str,
                             fail: bool = True) -> DataFrame:
    """Lots breaking an invariant; raises when any exist and ``fail`` is set."""
    bad = materialize(L.consistency_violations(full_ledger(spark, root).ledger))
    if fail:
        sample = bad.limit(5).collect()
        if sample:
            raise LedgerInconsistent(f"ledger invariants broken, e.g. {sample}")
    return bad


def needs_reload(spark: SparkSession, root: str, tano: str = "01",
                 start=SPLIT_DAY) -> DataFrame:
    """Whether a registrar already has versions from a date on.

    A lot opened since then answers it; redemptions are only matched without one.
    """
    mine = classified_trades(spark, root).filter(F.col("tano") == tano)
    found = L.needs_reload(L.opening_versions(mine, RUN_TS), tano, start)
    if found.first().needs_reload:
        return found
    return L.needs_reload(L.build_ledger(mine, RUN_TS).ledger, tano, start)


def _window_trades(spark, root, split):
    return trades(spark, root).filter(
        F.col("sk_confirmdate") >= int(_d(split).strftime("%Y%m%d")))


def touched_positions(spark: SparkSession, root: str, split=SPLIT_DAY) -> DataFrame:
    """Ledger rows of positions trading from the split day on."""
    rows = L.touched_rows(ledger_before(spark, root, split),
                          _window_trades(spark, root, split))
    return rows.select("tano", "oricserialno", "cserialno", "shares", "effective_to")


def untouched_positions(spark: SparkSession, root: str,
                        split=SPLIT_DAY) -> DataFrame:
    """Ledger rows of positions with no trade from the split day on."""
    rows = L.untouched_rows(ledger_before(spark, root, split),
                            _window_trades(spark, root, split))
    return rows.select("tano", "oricserialno", "cserialno", "shares", "effective_to")


def new_position_trades(spark: SparkSession, root: str,
                        split=SPLIT_DAY) -> DataFrame:
    """Trades from the split day on whose position has no ledger row yet."""
    t = L.new_position_trades(_window_trades(spark, root, split),
                              ledger_before(spark, root, split))
    return t.select("tano", "cserialno", "batchno", *L.K)


# ------------------------------------------------------------- loads ---

def daily_load(spark: SparkSession, ledger: DataFrame, day_trades: DataFrame,
               target: str, run_ts=RUN_TS) -> DataFrame:
    """Publish ``ledger`` to ``target`` and apply one batch of trades to it."""
    published = PublishedLedger.at(spark, target)
    published.replace(ledger)
    published.load(L.classify_trades(L.dedupe_deliveries(day_trades)), run_ts)
    return published.read()


def ledger_daily_load(spark: SparkSession, root: str, day=SPLIT_DAY,
                      run_ts=RUN_TS, target: str | None = None) -> DataFrame:
    """The ledger after loading one day's trades of all funds onto history."""
    d = int(_d(day).strftime("%Y%m%d"))
    existing = ledger_before(spark, root, day)
    today = trades(spark, root).filter(F.col("sk_confirmdate") == d)
    return L.ledger_view(daily_load(spark, existing, today,
                                    target or scratch_path(spark, "ledger"), run_ts))


def ledger_rollback(spark: SparkSession, root: str, tano: str = "01",
                    start=SPLIT_DAY, batchno: str = "ROLLBACK",
                    run_ts=RUN_TS, target: str | None = None) -> DataFrame:
    """The full ledger with one registrar rolled back from a date."""
    published = PublishedLedger.at(spark, target or scratch_path(spark, "ledger"))
    published.replace(L.rollback(full_ledger(spark, root).ledger, tano, start, batchno, run_ts))
    return L.ledger_view(published.read())


def chunks(start, end, days: int = CHUNK_DAYS) -> list[tuple[dt.date, dt.date]]:
    """Inclusive ``days``-long date ranges covering ``[start, end]`` in order."""
    out, lo, end = [], _d(start), _d(end)
    while lo <= end:
        hi = min(lo + dt.timedelta(days=days - 1), end)
        out.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


UNFILLED_SCHEMA = T.StructType([
    T.StructField("tano", T.StringType()), T.StructField("cserialno", T.StringType()),
    T.StructField("sk_fundaccount", T.LongType()), T.StructField("bk_fundcode", T.StringType()),
    T.StructField("requested", MONEY), T.StructField("filled", MONEY),
    T.StructField("unfilled", MONEY), T.StructField("chunk_start", T.DateType())])


class Backfill:
    """Chunked rebuild of one registrar's ledger from its eligible trades.

    Each chunk publishes the ledger, the redemption shares the holding could
    not fill, and the name of the run and chunk in one step, so what is
    recorded as done is what the tables hold.
    """

    def __init__(self, spark: SparkSession, root: str, target: str,
                 tano: str = "01", start="2019-01-01", end="2020-12-31",
                 run_ts=RUN_TS, chunk_days: int = CHUNK_DAYS):
        self.spark, self.root = spark, root
        self.tables = PublishedTables(spark, target)
        self.ledger = PublishedLedger(self.tables)
        self.tano, self.start, self.end = tano, _d(start), _d(end)
        self.run_ts, self.chunk_days = run_ts, chunk_days

    def eligible(self) -> DataFrame:
        t = L.trades_in_window(trades(self.spark, self.root), self.start,
                               self.end, self.tano)
        return L.eligible_trades(t, scan_table(self.spark, self.root,
                                               "fund_products"))

    def current(self) -> DataFrame:
        """The published ledger, without rows before the first publish."""
        return self.ledger.read()

    def unfilled(self) -> DataFrame:
        """Redemption shares the holding could not fill, by chunk."""
        return self.tables.read("unfilled", UNFILLED_SCHEMA)

    def roll_back_from(self, day, run: str) -> None:
        """Remove the registrar's versions and unfilled shares from ``day`` on."""
        rolled = self.ledger.rolled_back(self.tano, day, f"R{_d(day):%Y%m%d}", self.run_ts)
        later = (F.col("tano") == self.tano) & (F.col("chunk_start") >= F.lit(_d(day)))
        self.tables.publish({TABLE: rolled, "unfilled": self.unfilled().filter(~later)},
                            tano=self.tano, run=run)

    def batch(self, lo: dt.date, hi: dt.date) -> DataFrame:
        """The trades confirmed in ``[lo, hi]``, each once and with its kind."""
        return L.classify_trades(L.dedupe_stored_deliveries(
            L.trades_in_window(self.eligible(), lo, hi)))

    def load(self, lo: dt.date, hi: dt.date) -> L.LoadResult:
        """The registrar's open lots with the trades in ``[lo, hi]`` applied."""
        return L.apply_trades(self.ledger.open_lots(self.tano), self.batch(lo, hi), self.run_ts)

    def as_after(self, ledger: DataFrame, hi: dt.date) -> DataFrame:
        """``ledger`` as it stood after ``hi``: the registrar's later versions
        are left out, and versions they closed are open again."""
        mine = F.col("tano") == self.tano
        reopen = mine & (F.col("effective_to") > F.lit(hi))
        return (ledger.filter(~(mine & (F.col("effective_from") > F.lit(hi))))
                .withColumn("effective_to", F.when(reopen, F.lit(L.OPEN_END))
                            .otherwise(F.col("effective_to"))))

    def replay(self, todo: list[tuple[dt.date, dt.date]], run: str) -> DataFrame:
        """Load the chunks in ``todo`` and publish them one after the other.

        Matching all their trades at once gives the same versions as chunk by
        chunk and takes the fixed cost of a load only once. A publish adds the
        versions that ended in its chunk and rewrites the lots then open.
        """
        if not todo:
            return self.current()
        result = self.load(todo[0][0], todo[-1][1])
        ledger, before = materialize(result.ledger), materialize(self.unfilled())
        start, days = F.lit(self.start), self.chunk_days
        chunk = F.date_add(start, (F.floor(F.datediff("day", start) / days) * days).cast("int"))
        short = materialize(result.unfilled("day").withColumn("chunk_start", chunk).drop("day"))
        for lo, hi in todo:
            day = lambda c, lo=lo, hi=hi: F.col(c).between(F.lit(lo), F.lit(hi))
            changed = self.as_after(ledger, hi).filter(
                L.is_open() | day("effective_from") | day("effective_to"))
            self.tables.publish(
                {TABLE: self.ledger.change(changed, self.ledger.open_parts(self.tano)),
                 "unfilled": before.unionByName(short.filter(F.col("chunk_start") <= F.lit(lo)))},
                tano=self.tano, run=run, chunk=str(lo))
        return self.current()

    def progress(self) -> tuple[str | None, set[dt.date]]:
        """The registrar's latest run and the chunks it has published."""
        notes = [r.note for r in self.tables.log() if r.note.get("tano") == self.tano]
        run = notes[-1]["run"] if notes else None
        return run, {_d(n["chunk"]) for n in notes if n["run"] == run and "chunk" in n}

    def todo(self) -> list[tuple[dt.date, dt.date]]:
        """Chunks the latest run has not published yet."""
        done = self.progress()[1]
        return [c for c in chunks(self.start, self.end, self.chunk_days) if c[0] not in done]

    def run(self, stop_before=None) -> DataFrame:
        """Roll back from ``start`` and load every chunk in date order.

        ``stop_before`` (a date) ends the run after the chunks ending before
        it, as an interrupted run would.
        """
        run = uuid.uuid4().hex
        self.roll_back_from(self.start, run)
        return self.replay([c for c in self.todo()
                            if stop_before is None or c[1] < _d(stop_before)], run)

    def resume(self) -> DataFrame:
        """Finish an interrupted run so the result equals an uninterrupted one.

        Work restarts at the first chunk the latest run has not published. If
        the ledger holds versions of the registrar from that day on, they are
        rolled back first.
        """
        run, _ = self.progress()
        if run is None:
            return self.run()
        todo = self.todo()
        if todo and self.ledger.needs_reload(self.tano, todo[0][0]):
            self.roll_back_from(todo[0][0], run)
        return self.replay(todo, run)


def ledger_backfill(spark: SparkSession, root: str, tano: str = "01",
                    start="2019-01-01", end="2020-12-31", run_ts=RUN_TS,
                    target: str | None = None) -> DataFrame:
    """Rebuild one registrar's ledger in 31-day chunks and publish it."""
    job = Backfill(spark, root, target or scratch_path(spark, "ledger"),
                   tano, start, end, run_ts)
    return L.ledger_view(job.run())
