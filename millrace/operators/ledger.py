"""Versioned per-lot fund holdings ledger.

Each purchase or reinvested dividend opens a *lot*; redemptions consume open
lots of their position first-in first-out, and every change to a lot is a new
*version* valid over ``[effective_from, effective_to)`` (``9999-12-31`` while
open). Versions carry share deltas, the cost-free part of the shares, cost
basis, proceeds and the cost of those proceeds, plus running totals per lot.

Everything is expressed with DataFrame operations, with no per-position
Python loop:

* Lots of a position tile a cumulative-shares axis: lot ``i`` covers
  ``[C(i-1), C(i))``. Redemption ``j`` is filled over ``[F(j-1), F(j))``
  where ``F(j) = min(F(j-1) + Q(j), S(j))`` and ``S(j)`` is the supply dated
  on or before its day. Unrolled, ``F(j) = D(j) + min(0, min_{i<=j}(S(i) -
  D(i)))`` with ``D`` the cumulative demand: a running sum and a running
  minimum. A shortfall is therefore never filled by later lots.
* A slice (one redemption taking from one lot) is the overlap of a lot
  interval and a fill interval. Both sets of start points are merged into one
  ordered list per position and each point forward-fills the lot and the
  redemption active there; no pairwise join is needed.
* Only serials, days and shares are matched; what else lots and redemptions have
  is attached to the slices. A position is matched in one task, unless it holds
  very many trades: then two-level scans (:mod:`.scan`) spread it over many.
* Within a lot, paid shares leave before cost-free shares, and the cost of
  proceeds under the pro-rata rule is settled with two running sums (the
  "cost remains" test can only turn from true to false).

Position ``K`` is (sk_fundaccount, agencyno, sk_tradeaccount, bk_fundcode,
sharetype); its parts may be null and nulls compare equal, so the position is
carried as one struct column, with its registrar where lots are matched. A lot is identified by (tano, oricserialno).
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import date_from_key
from ..functions.money import MONEY, prorate, times_rounded
from ..session import materialize, store
from .relational import latest_per_key
from .scan import forward_fill, prefix_min, prefix_sum

K = ["sk_fundaccount", "agencyno", "sk_tradeaccount", "bk_fundcode",
     "sharetype"]
POS = "pos"
LOT = ["tano", "oricserialno"]
OPEN_END = dt.date(9999, 12, 31)
# Trade type code of a dividend and bonus type code of a cash dividend.
DIVIDEND_TYPE = "143"
CASH_BONUS = "1"

PURCHASE = "purchase"
CASH_DIVIDEND = "cash_dividend"
REINVESTED = "reinvested_dividend"
REDEMPTION = "redemption"
IGNORED = "ignored"

# Width, in shares, of one bucket of the cumulative-shares axis used when
# matching. Small positions fall in one bucket; a position holding billions
# of shares is split into many, each scanned by its own task.
BUCKET_SHARES = 10_000_000

# Lots and redemptions up to which a position is matched in one task.
CROWD = 100_000

# Trades delivered more than once whose keys are still broadcast.
MANY_REPEATS = 1_000_000

LEDGER_COLUMNS = [
    "tano", "cserialno", "customerid", "custtype", "sk_fundaccount",
    "sk_tradeaccount", "agencyno", "netno", "bk_fundcode", "sharetype",
    "sk_agency", "bourseflag", "srcsys", "batchno", "bk_tradetype",
    "oricserialno", "ori_bk_tradetype", "regdate", "effective_from",
    "effective_to", "orinetvalue", "orishares", "oricost", "lastshares",
    "shares", "sharesofnocost", "shrchg", "shrchgofnocost", "cost", "income",
    "costofincome", "incmofnocost", "totalcost", "totalincome",
    "totalcostofincome", "totalincmofnocost", "sk_audit", "inserttime",
    "updatetime"]

LEDGER_VIEW = [
    "tano", "cserialno", "oricserialno", "sk_fundaccount", "agencyno",
    "sk_tradeaccount", "bk_fundcode", "sharetype", "regdate",
    "effective_from", "effective_to", "shrchg", "shares", "sharesofnocost",
    "cost", "income", "costofincome", "incmofnocost"]

_MONEY_COLS = ["orishares", "oricost", "lastshares", "shares",
               "sharesofnocost", "shrchg", "shrchgofnocost", "cost", "income",
               "costofincome", "incmofnocost", "totalcost", "totalincome",
               "totalcostofincome", "totalincmofnocost"]

# Lot attributes copied onto every version of the lot.
_LOT_ATTRS = ["customerid", "custtype", "sk_fundaccount", "sk_tradeaccount",
              "agencyno", "netno", "bk_fundcode", "sharetype", "sk_agency",
              "bourseflag", "ori_bk_tradetype", "regdate", "orinetvalue",
              "orishares", "oricost"]


def money(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def position(df: DataFrame) -> DataFrame:
    """Attach the null-safe position key."""
    return df.withColumn(POS, F.struct(*K))


def holding(df: DataFrame) -> DataFrame:
    """Attach the key lots and redemptions are matched on: the position within
    its registrar, since a registrar's redemptions only take its own lots."""
    return df.withColumn(POS, F.struct("tano", *K))


def ledger_schema() -> T.StructType:
    from ..sources.tables import SCHEMAS
    trade = {f.name: f.dataType for f in SCHEMAS["fund_trades"].fields}
    types = {}
    for c in LEDGER_COLUMNS:
        if c in trade:
            types[c] = trade[c]
        elif c in ("regdate", "effective_from", "effective_to"):
            types[c] = T.DateType()
        elif c == "orinetvalue":
            types[c] = T.DecimalType(18, 4)
        elif c in _MONEY_COLS:
            types[c] = T.DecimalType(18, 2)
        elif c == "sk_audit":
            types[c] = T.LongType()
        elif c in ("inserttime", "updatetime"):
            types[c] = T.TimestampType()
        else:
            types[c] = T.StringType()
    return T.StructType([T.StructField(c, types[c], True)
                         for c in LEDGER_COLUMNS])


def empty_ledger(spark) -> DataFrame:
    return spark.createDataFrame([], ledger_schema())


def ledger_view(ledger: DataFrame) -> DataFrame:
    """The ledger's business columns (keys, validity, shares and money)."""
    return ledger.select(*LEDGER_VIEW)


def is_open() -> Column:
    """Whether a version is the current one of a lot that still holds shares."""
    return (F.col("effective_to") == F.lit(OPEN_END)) & (F.col("shares") > 0)


# ---------------------------------------------------------------- trades ---

def dedupe_deliveries(trades: DataFrame) -> DataFrame:
    """One row per (tano, cserialno): the delivery with the greatest batchno."""
    return latest_per_key(trades, ["tano", "cserialno"], [F.col("batchno")])


def dedupe_stored_deliveries(trades: DataFrame, most: int = MANY_REPEATS) -> DataFrame:
    """:func:`dedupe_deliveries` for trades that are cheap to read again.

    Few trades are delivered again, so only those are shuffled and compared. With
    more than ``most`` of them, too many to broadcast their keys, all trades are.
    """
    key = F.xxhash64("tano", "cserialno")
    again = materialize(trades.groupBy(key.alias("_key")).count()
                        .filter(F.col("count") > 1).select("_key"))
    if again.count() > most:
        return dedupe_deliveries(trades)

    def part(how: str) -> DataFrame:
        return (trades.withColumn("_key", key).join(F.broadcast(again), "_key", how)
                .select(*trades.columns))

    return part("left_anti").unionByName(dedupe_deliveries(part("left_semi")))


def trade_kind() -> Column:
    """Class of a trade from its flag, trade type and bonus type."""
    inc, ttype, bonus = F.col("incflag"), F.col("bk_tradetype"), F.col("bonustype")
    return (F.when((inc == 1) & (ttype == DIVIDEND_TYPE),
                   F.when(bonus == CASH_BONUS, F.lit(CASH_DIVIDEND))
                   .otherwise(F.lit(REINVESTED)))
            .when(inc == 1, F.lit(PURCHASE))
            .when(inc == -1, F.lit(REDEMPTION))
            .otherwise(F.lit(IGNORED)))


def classify_trades(trades: DataFrame) -> DataFrame:
    """Add ``kind`` and ``confirm_date`` to each trade."""
    return (trades.withColumn("kind", trade_kind())
            .withColumn("confirm_date", date_from_key("sk_confirmdate")))


def trades_in_window(trades: DataFrame, start, end,
                     tano: str | None = None) -> DataFrame:
    """Trades confirmed in ``[start, end]`` (both inclusive), one registrar."""
    lo = int(_date(start).strftime("%Y%m%d"))
    hi = int(_date(end).strftime("%Y%m%d"))
    out = trades.filter(F.col("sk_confirmdate").between(lo, hi))
    if tano is not None:
        out = out.filter(F.col("tano") == tano)
    return out


def eligible_trades(trades: DataFrame, products: DataFrame,
                    prop: str = "2") -> DataFrame:
    """Trades of funds with the given property; a fund listed twice counts once."""
    codes = products.filter(F.col("property") == prop).select("bk_fundcode")
    return trades.join(codes, "bk_fundcode", "left_semi").select(*trades.columns)


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


# -------------------------------------------------------------- openings ---

def _shares0() -> Column:
    return F.coalesce(F.col("shares"), zero())


def purchase_cost() -> Column:
    """Cost basis by income rule: -1 amount, -2 shares x price (null as 1)."""
    rule = F.col("incomerule")
    return (F.when(rule == -1, F.coalesce(money("amount"), zero()))
            .when(rule == -2, times_rounded(_shares0(),
                                            F.coalesce(F.col("netvalue"),
                                                       F.lit(1).cast("decimal(18,4)"))))
            .otherwise(zero()))


def opening_versions(classified: DataFrame, run_ts) -> DataFrame:
    """Opening version of every lot made by a purchase or a dividend.

    Purchases: shares and cost by rule. Reinvested dividends: cost-free
    shares. Cash dividends: a zero-share row whose income, all cost-free, is
    the amount.
    """
    kind = F.col("kind")
    opening = classified.filter(kind.isin(PURCHASE, REINVESTED, CASH_DIVIDEND))
    is_cash = kind == CASH_DIVIDEND
    is_reinv = kind == REINVESTED
    shares = F.when(is_cash, zero()).otherwise(_shares0())
    nocost = F.when(is_reinv, _shares0()).otherwise(zero())
    oricost = F.when(kind == PURCHASE, purchase_cost()).otherwise(zero())
    income = F.when(is_cash, F.coalesce(money("amount"), zero())).otherwise(zero())
    ts = F.lit(run_ts).cast("timestamp")
    cols = {
        "tano": F.col("tano"), "cserialno": F.col("cserialno"),
        "customerid": F.col("customerid"), "custtype": F.col("custtype"),
        "sk_fundaccount": F.col("sk_fundaccount"),
        "sk_tradeaccount": F.col("sk_tradeaccount"),
        "agencyno": F.col("agencyno"), "netno": F.col("netno"),
        "bk_fundcode": F.col("bk_fundcode"), "sharetype": F.col("sharetype"),
        "sk_agency": F.col("sk_agency"), "bourseflag": F.col("bourseflag"),
        "srcsys": F.col("srcsys"), "batchno": F.col("batchno"),
        "bk_tradetype": F.col("bk_tradetype"),
        "oricserialno": F.col("cserialno"),
        "ori_bk_tradetype": F.col("bk_tradetype"),
        "regdate": F.col("confirm_date"),
        "effective_from": F.col("confirm_date"),
        "effective_to": F.lit(OPEN_END),
        "orinetvalue": F.col("netvalue"),
        "orishares": _shares0(), "oricost": oricost,
        "lastshares": zero(), "shares": shares, "sharesofnocost": nocost,
        "shrchg": shares, "shrchgofnocost": nocost, "cost": oricost,
        "income": income, "costofincome": zero(), "incmofnocost": income,
        "totalcost": oricost, "totalincome": income,
        "totalcostofincome": zero(), "totalincmofnocost": income,
        "sk_audit": F.lit(0).cast("long"), "inserttime": ts, "updatetime": ts,
    }
    return opening.select(*[v.alias(k) for k, v in cols.items()])


# -------------------------------------------------------------- matching ---

def _lots_for_matching(open_versions: DataFrame) -> DataFrame:
    """Open versions (shares > 0) as matching input with their running state."""
    return (holding(open_versions)
            .filter(F.col("shares") > 0)
            .select(POS, *LOT, "regdate",
                    F.col("shares").alias("avail"),
                    F.col("sharesofnocost").alias("nc0"),
                    F.col("totalcostofincome").alias("spent0"),
                    F.col("totalincome").alias("inc0"),
                    F.col("totalincmofnocost").alias("inm0"),
                    *[c for c in _LOT_ATTRS if c != "regdate"]))


def _redemptions(classified: DataFrame) -> DataFrame:
    return (holding(classified.filter(F.col("kind") == REDEMPTION))
            .select(POS, "tano", "cserialno",
                    F.col("confirm_date").alias("day"),
                    _shares0().alias("q"),
                    F.coalesce(money("amount"), zero()).alias("amount0"),
                    F.col("netvalue").alias("price"),
                    F.col("incomerule").alias("rule"),
                    "srcsys", "batchno", "bk_tradetype"))


def fill_redemptions(lots: DataFrame, reds: DataFrame) -> DataFrame:
    """Cumulative fill interval ``[f_prev, f_end)`` of every redemption.

    ``lots`` has (pos, regdate, avail); ``reds`` has (pos, day, q, tano,
    cserialno). Adds f_prev, f_end and filled = f_end - f_prev.
    """
    order = [F.col("day"), F.col("cserialno"), F.col("tano")]
    reds = prefix_sum(reds, [POS], "day", order, "q", "d_end")
    # Supply dated on or before each redemption day, at day grain.
    supply = (lots.groupBy(POS, F.col("regdate").alias("day"))
              .agg(F.sum("avail").alias("amt"))
              .unionByName(reds.select(POS, "day", F.lit(0).cast("decimal(28,2)")
                                       .alias("amt")).distinct())
              .groupBy(POS, "day").agg(F.sum("amt").alias("amt"))
              .withColumn("_month", F.trunc("day", "MM")))
    supply = (prefix_sum(supply, [POS], "_month", [F.col("day")], "amt", "s_cum")
              .select(POS, "day", "s_cum"))
    reds = (reds.join(supply, [POS, "day"])
            .withColumn("gap", F.col("s_cum") - F.col("d_end")))
    reds = prefix_min(reds, [POS], "day", order, "gap", "m_incl", "m_excl")
    z = F.lit(0)
    return (reds
            .withColumn("f_end", F.col("d_end") + F.least(z, F.col("m_incl")))
            .withColumn("f_prev", F.col("d_end") - F.col("q")
                        + F.least(z, F.coalesce(F.col("m_excl"), z)))
            .withColumn("filled", (F.col("f_end") - F.col("f_prev")).cast(MONEY))
            .drop("gap", "m_incl", "m_excl", "s_cum"))


def _overlaps(points: DataFrame) -> DataFrame:
    """Slices from points of the cumulative-shares axis, each with the ``lot`` and
    the redemption ``red`` (serial, p, p_end) that are active there."""
    start, end = F.greatest("lot.p", "red.p"), F.least("lot.p_end", "red.p_end")
    return (points.filter(F.col("lot").isNotNull() & F.col("red").isNotNull())
            .select(F.col(f"{POS}.tano").alias("tano"), F.col("lot.serial").alias("oricserialno"),
                    F.col("red.serial").alias("cserialno"), F.col("lot.p").alias("lot_start"),
                    (F.col("red.p_end") - F.col("red.p")).cast(MONEY).alias("filled"),
                    (end - start).cast(MONEY).alias("taken"),
                    (F.col("lot.p_end") - end).cast(MONEY).alias("left"))
            .filter("taken > 0"))


_FILL = [POS, "tano", "cserialno", "day", "q", "filled"]


def _match_positions(lots: DataFrame, reds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`match_fifo` with all lots and redemptions of a position in one task,
    so that they are shuffled once."""
    moves = (lots.select(POS, F.col("regdate").alias("day"), F.lit(0).alias("tie"),
                         F.col("oricserialno").alias("serial"), F.col("avail").alias("n"))
             .unionByName(reds.select(POS, "day", F.lit(1).alias("tie"),
                                      F.col("cserialno").alias("serial"), F.col("q").alias("n"))))
    first, here, is_red = Window.unboundedPreceding, Window.currentRow, F.col("tie") == 1
    in_time = Window.partitionBy(POS).orderBy("day", "tie", "serial")
    upto, before = in_time.rowsBetween(first, here), in_time.rowsBetween(first, -1)
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))).over(upto), F.lit(0))
    short = lambda rows: F.least(F.lit(0), F.min("gap").over(rows))
    spans = (moves.withColumn("supply", total(~is_red)).withColumn("demand", total(is_red))
             .withColumn("gap", F.when(is_red, F.col("supply") - F.col("demand")))
             .withColumn("p_end", F.when(is_red, F.col("demand") + short(upto))
                         .otherwise(F.col("supply")))
             .withColumn("p", F.when(is_red, F.col("demand") - F.col("n") + short(before))
                         .otherwise(F.col("supply") - F.col("n"))))
    along = Window.partitionBy(POS).orderBy("p", "tie").rowsBetween(first, here)
    active = lambda which: F.last(F.when(which, F.struct("serial", "p", "p_end")), True).over(along)
    points = spans.filter("p_end > p").select(POS, active(~is_red).alias("lot"),
                                              active(is_red).alias("red"))
    fills = spans.filter(is_red).select(
        POS, F.col(f"{POS}.tano").alias("tano"), F.col("serial").alias("cserialno"), "day",
        F.col("n").alias("q"), (F.col("p_end") - F.col("p")).cast(MONEY).alias("filled"))
    return _overlaps(points), fills


def _match_spread(lots: DataFrame, reds: DataFrame,
                  bucket_shares: int) -> tuple[DataFrame, DataFrame]:
    """:func:`match_fifo` with every position spread over many tasks."""
    lots = prefix_sum(lots, [POS], "regdate", ["regdate", "oricserialno"], "avail", "p_end")
    lots = materialize(lots.withColumn("p", F.col("p_end") - F.col("avail")))
    reds = materialize(fill_redemptions(lots, reds))
    lot_points = lots.select(POS, "p", F.lit(0).alias("tie"), F.struct(
        F.col("oricserialno").alias("serial"), "p", "p_end").alias("lot_evt"))
    red_points = reds.filter("filled > 0").select(
        POS, F.col("f_prev").alias("p"), F.lit(1).alias("tie"), F.struct(
            F.col("cserialno").alias("serial"), F.col("f_prev").alias("p"),
            F.col("f_end").alias("p_end")).alias("red_evt"))
    points = (lot_points.unionByName(red_points, allowMissingColumns=True)
              .withColumn("_b", F.floor(F.col("p") / F.lit(bucket_shares))))
    points = forward_fill(points, [POS], "_b", [F.col("p"), F.col("tie")],
                          {"lot": "lot_evt", "red": "red_evt"})
    return _overlaps(points), reds.select(*_FILL)


def match_fifo(lots: DataFrame, reds: DataFrame, bucket_shares: int = BUCKET_SHARES,
               crowd: int = CROWD) -> tuple[DataFrame, DataFrame]:
    """Slices of FIFO matching, and every redemption with its fill.

    A redemption takes from the earliest lots (by regdate, then serial) that
    still hold shares and are dated on or before its day, in order of (day,
    serial). Returns ``(slices, fills)``. A slice names its redemption and lot by
    serial and has the shares ``taken`` and ``left`` in the lot. Positions with
    more than ``crowd`` lots and redemptions are spread over tasks.
    """
    lots = lots.select(POS, "oricserialno", "regdate", "avail")
    reds = reds.select(POS, "tano", "cserialno", "day", "q")
    key = F.xxhash64(POS).alias("_key")
    crowded = materialize(lots.select(key).union(reds.select(key)).groupBy("_key").count()
                          .filter(F.col("count") > crowd).select("_key"))
    if crowded.isEmpty():
        return _match_positions(lots, reds)

    def part(df: DataFrame, how: str) -> DataFrame:
        return df.withColumn("_key", key).join(F.broadcast(crowded), "_key", how).drop("_key")

    few = _match_positions(part(lots, "left_anti"), part(reds, "left_anti"))
    many = _match_spread(part(lots, "left_semi"), part(reds, "left_semi"), bucket_shares)
    return few[0].unionByName(many[0]), few[1].unionByName(many[1])


def pay_redemptions(slices: DataFrame, reds: DataFrame) -> DataFrame:
    """Attach to every slice its redemption ``red`` and the ``proceeds``.

    Rule 1 is pro rata to the trade amount; the slice completing a fully filled
    redemption takes the remainder. Rule 2 uses the unit price.
    """
    red = reds.select("tano", "cserialno", F.struct(
        "tano", "cserialno", "day", "q", "amount0", "price", "rule", "srcsys", "batchno",
        "bk_tradetype").alias("red"))
    price = F.coalesce(F.col("red.price"), F.lit(0).cast("decimal(18,4)"))
    q, amount, r1 = F.col("red.q"), F.col("red.amount0"), F.col("red.rule") == 1
    per_red = Window.partitionBy("tano", "cserialno")
    last = F.col("lot_start") == F.max("lot_start").over(per_red)
    rest = F.sum("raw").over(per_red) - F.col("raw")
    return (slices.join(red.hint("merge"), ["tano", "cserialno"])
            .withColumn("raw", F.when(r1, prorate("taken", q, amount))
                        .when(F.col("red.rule") == 2, times_rounded("taken", price))
                        .otherwise(zero()))
            .withColumn("proceeds", F.when(r1 & (F.col("filled") == q) & last, amount - rest)
                        .otherwise(F.col("raw")).cast(MONEY))
            .select("tano", "oricserialno", "red", "taken", "left", "proceeds"))


def _in_lot():
    """The slices of a lot in order; the lot's own row comes first."""
    return Window.partitionBy(*LOT).orderBy("red.day", "red.cserialno")


def with_lots(slices: DataFrame, lots: DataFrame) -> DataFrame:
    """The versions ``lots`` and the slices taken from them, all with their ``lot``.

    Both are brought together by lot once, for all that follows.
    """
    of_lot = {"nc0": "sharesofnocost", "spent0": "totalcostofincome", "inc0": "totalincome",
              "inm0": "totalincmofnocost", **{c: c for c in _LOT_ATTRS}}
    return (lots.unionByName(slices, allowMissingColumns=True)
            .withColumn("lot", F.struct(*LOT, *[F.first(c, True).over(Window.partitionBy(*LOT)).alias(name)
                                                for name, c in of_lot.items()])))


def split_cost_free(slices: DataFrame) -> DataFrame:
    """Cost-free shares taken by each slice; paid shares leave a lot first.

    With ``before = min(nocost at start, shares before the slice)``:
    ``free = max(0, before - left)`` and afterwards ``min(before, left)``.
    """
    before = F.least(F.col("lot.nc0"), F.col("left") + F.col("taken"))
    return (slices.withColumn("nocost_before", before.cast(MONEY))
            .withColumn("free", F.greatest(zero(), F.col("nocost_before")
                                           - F.col("left")).cast(MONEY))
            .withColumn("nocost_after", F.least(F.col("nocost_before"),
                                                F.col("left")).cast(MONEY)))


def realise(slices: DataFrame) -> DataFrame:
    """Cost of proceeds and cost-free proceeds of every slice.

    Rule 1 is pro rata to the lot's cost, rule 2 uses unit prices. Any other rule
    moves shares but no money.
    """
    q, amount = F.col("red.q"), F.col("red.amount0")
    price = F.coalesce(F.col("red.price"), F.lit(0).cast("decimal(18,4)"))
    onv = F.coalesce(F.col("lot.orinetvalue"), F.lit(0).cast("decimal(18,4)"))
    taken, free = F.col("taken"), F.col("free")
    r1, r2 = F.col("red.rule") == 1, F.col("red.rule") == 2
    before_w = _in_lot().rowsBetween(Window.unboundedPreceding, -1)
    spent0 = F.coalesce(F.col("lot.spent0"), zero())
    oricost = F.coalesce(F.col("lot.oricost"), zero())
    s = (slices
         .withColumn("free_proceeds",
                     F.when(r1, prorate(free, q, amount))
                     .when(r2, times_rounded(free, price)).otherwise(zero()))
         .withColumn("coi_prov", F.when(F.col("red").isNotNull(), F.when(
             r1, prorate(taken, F.col("lot.orishares"), F.col("lot.oricost")))
             .when(r2, times_rounded(taken - free, onv)).otherwise(zero())))
         .withColumn("_ord", F.row_number().over(_in_lot()))
         .withColumn("_p_excl", spent0 + F.coalesce(
             F.sum("coi_prov").over(before_w), zero()))
         .withColumn("_pre", F.when(r1 & (oricost - F.col("_p_excl") <= 0), zero())
                     .otherwise(F.col("coi_prov")))
         .withColumn("_a_excl", spent0 + F.coalesce(
             F.sum("_pre").over(before_w), zero()))
         .withColumn("_first_rest", F.min(F.when(
             r1 & (F.col("left") <= F.col("nocost_before")), F.col("_ord")))
             .over(Window.partitionBy(*LOT)))
         .withColumn("proceeds_cost", F.when(
             F.col("_first_rest").isNull() | (F.col("_ord") < F.col("_first_rest")),
             F.col("_pre"))
             .when(F.col("_ord") == F.col("_first_rest"),
                   oricost - F.col("_a_excl"))
             .otherwise(zero()).cast(MONEY)))
    return s.drop("coi_prov", "_ord", "_p_excl", "_pre", "_a_excl", "_first_rest")


def lot_versions(realised: DataFrame, run_ts) -> DataFrame:
    """All versions of the lots: the rows given as lots, and one for each slice with
    running totals. Each ends where the lot's next one begins; the last stays open."""
    upto = _in_lot().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_slice, ts = F.col("red").isNotNull(), F.lit(run_ts).cast("timestamp")

    def total(base, c):
        return (F.coalesce(F.col(base), zero()) + F.sum(
            F.when(is_slice, F.col(c))).over(upto)).cast(MONEY)

    cols = {
        **{c: F.col(f"lot.{c}") for c in _LOT_ATTRS},
        **{c: F.col(f"red.{c}") for c in ("cserialno", "srcsys", "batchno", "bk_tradetype")},
        "effective_from": F.col("red.day"),
        "lastshares": (F.col("left") + F.col("taken")).cast(MONEY),
        "shares": F.col("left"), "sharesofnocost": F.col("nocost_after"),
        "shrchg": (-F.col("taken")).cast(MONEY),
        "shrchgofnocost": (-F.col("free")).cast(MONEY), "cost": zero(),
        "income": F.col("proceeds"), "costofincome": F.col("proceeds_cost"),
        "incmofnocost": F.col("free_proceeds"), "totalcost": F.col("lot.oricost"),
        "totalincome": total("lot.inc0", "proceeds"),
        "totalcostofincome": total("lot.spent0", "proceeds_cost"),
        "totalincmofnocost": total("lot.inm0", "free_proceeds"),
        "sk_audit": F.lit(0).cast("long"), "inserttime": ts, "updatetime": ts,
    }
    until = F.lead("red.day").over(_in_lot())
    cols = {c: F.when(is_slice, v).otherwise(F.col(c)) for c, v in cols.items()}
    cols["effective_to"] = F.coalesce(until, F.lit(OPEN_END))
    cols["updatetime"] = F.when(is_slice | until.isNotNull(), ts).otherwise(F.col("updatetime"))
    return realised.select(*[cols.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


# ------------------------------------------------------------ the loads ---

class LoadResult:
    """Output of one load: the new ledger and the redemption fills."""

    def __init__(self, ledger: DataFrame, fills: DataFrame, slices: DataFrame):
        self.ledger = ledger
        self.fills = fills
        self.slices = slices

    def unfilled(self, *more: str) -> DataFrame:
        """Redemptions not fully filled, with the unfilled shares."""
        f = self.fills
        return (f.filter(F.col("filled") < F.col("q"))
                .select("tano", "cserialno",
                        F.col("pos.sk_fundaccount").alias("sk_fundaccount"),
                        F.col("pos.bk_fundcode").alias("bk_fundcode"),
                        F.col("q").alias("requested"),
                        F.col("filled"),
                        (F.col("q") - F.col("filled")).cast(MONEY).alias("unfilled"),
                        *more))


def compute_changes(classified: DataFrame, carried_open: DataFrame | None,
                    run_ts, bucket_shares: int = BUCKET_SHARES, crowd: int = CROWD) -> LoadResult:
    """All versions from classified trades and the open lots they may touch.

    ``carried_open`` holds the currently open versions of the touched
    positions (or None when building from nothing); they are among the versions
    returned, and end where a trade changes their lot.
    """
    classified = store(classified, "trades")
    lots = opening_versions(classified, run_ts)
    if carried_open is not None:
        lots = carried_open.select(*LEDGER_COLUMNS).unionByName(lots)
    reds = _redemptions(classified)
    slices, fills = match_fifo(_lots_for_matching(lots), reds, bucket_shares, crowd)
    realised = realise(split_cost_free(with_lots(pay_redemptions(slices, reds), lots)))
    taken = realised.filter(F.col("red").isNotNull()).select(
        "lot", "red", "taken", "left", "free", "nocost_after", F.col("proceeds").alias("income"),
        F.col("proceeds_cost").alias("costofincome"), F.col("free_proceeds").alias("incmofnocost"))
    return LoadResult(lot_versions(realised, run_ts), fills, taken)


def build_ledger(classified: DataFrame, run_ts, bucket_shares: int = BUCKET_SHARES,
                 crowd: int = CROWD) -> LoadResult:
    """The whole ledger from classified trades, with no prior state."""
    return compute_changes(classified, None, run_ts, bucket_shares, crowd)


def apply_trades(ledger: DataFrame, classified: DataFrame, run_ts,
                 bucket_shares: int = BUCKET_SHARES) -> LoadResult:
    """One incremental load of ``classified`` trades onto ``ledger``.

    Only open lots of positions that trade in the batch are read into the
    matching; all other versions pass through once and unchanged. Touched lots
    get new versions and their open version is closed on the day of the first
    new one.
    """
    traded = holding(classified).select(POS).distinct()
    lots = holding(ledger.filter(is_open()))
    result = compute_changes(classified, lots.join(traded, POS, "left_semi").drop(POS),
                             run_ts, bucket_shares)
    ended = ledger.filter(~F.coalesce(is_open(), F.lit(False)))
    result.ledger = (ended.select(*LEDGER_COLUMNS)
                     .unionByName(lots.join(traded, POS, "left_anti").select(*LEDGER_COLUMNS))
                     .unionByName(result.ledger))
    return result


def rollback(ledger: DataFrame, tano: str, start, batchno: str,
             run_ts) -> DataFrame:
    """Remove a registrar's versions from ``start`` on; reopen what they closed.

    Rows of other registrars pass through unchanged. Reopened rows get the
    given ``batchno`` and ``updatetime``; each row is written once, so a lot
    changed twice on one day is reopened once.
    """
    start = _date(start)
    mine = F.col("tano") == tano
    keep = ~(mine & (F.col("effective_from") >= F.lit(start)))
    reopen = (mine & (F.col("effective_to") >= F.lit(start))
              & (F.col("effective_to") != F.lit(OPEN_END)))
    ts = F.lit(run_ts).cast("timestamp")
    return (ledger.filter(keep)
            .withColumn("batchno", F.when(reopen, F.lit(batchno))
                        .otherwise(F.col("batchno")))
            .withColumn("updatetime", F.when(reopen, ts)
                        .otherwise(F.col("updatetime")))
            .withColumn("effective_to", F.when(reopen, F.lit(OPEN_END))
                        .otherwise(F.col("effective_to")))
            .select(*ledger.columns))


def needs_reload(ledger: DataFrame, tano: str, start) -> DataFrame:
    """One row: whether ``tano`` has versions from ``start`` on (a LIMIT 1 probe)."""
    hit = ledger.filter((F.col("tano") == tano)
                        & (F.col("effective_from") >= F.lit(_date(start))))
    return hit.limit(1).agg((F.count(F.lit(1)) > 0).alias("needs_reload"))


def holdings_as_of(ledger: DataFrame, day) -> DataFrame:
    """Versions valid on ``day`` with shares > 0, one per open lot."""
    d = F.lit(_date(day))
    return ledger.filter((F.col("effective_from") <= d) & (d < F.col("effective_to"))
                         & (F.col("shares") > 0))


def consistency_violations(ledger: DataFrame) -> DataFrame:
    """Lots breaking a ledger invariant, with the sorted rule names broken.

    balance: shrchg does not sum to the last version's shares; open: not
    exactly one open version; tiling: a version does not end where the next
    begins; negative: some shares below 0; nocost: cost-free shares above
    shares.
    """
    order = [F.col("effective_from"),
             F.when(F.col("cserialno") == F.col("oricserialno"), 0).otherwise(1),
             F.col("cserialno")]
    w = Window.partitionBy(*LOT).orderBy(*order)
    v = (ledger.withColumn("_next", F.lead("effective_from").over(w))
         .withColumn("_rank", F.row_number().over(w)))
    per_lot = v.groupBy(*LOT).agg(
        F.sum("shrchg").alias("_sum"),
        F.max_by("shares", "_rank").alias("_last"),
        F.count_if(F.col("effective_to") == F.lit(OPEN_END)).alias("_open"),
        F.count_if(F.col("_next").isNotNull()
                   & (F.col("effective_to") != F.col("_next"))).alias("_gaps"),
        F.count_if(F.col("shares") < 0).alias("_neg"),
        F.count_if(F.col("sharesofnocost") > F.col("shares")).alias("_nc"))
    rules = F.array_compact(F.array(
        F.when(F.col("_sum") != F.col("_last"), F.lit("balance")),
        F.when(F.col("_open") != 1, F.lit("open")),
        F.when(F.col("_gaps") > 0, F.lit("tiling")),
        F.when(F.col("_neg") > 0, F.lit("negative")),
        F.when(F.col("_nc") > 0, F.lit("nocost"))))
    return (per_lot.select(*LOT, F.sort_array(rules).alias("broken"))
            .filter(F.size("broken") > 0))


def positions_with_trades(trades: DataFrame) -> DataFrame:
    return position(trades).select(POS).distinct()


def touched_rows(ledger: DataFrame, trades: DataFrame) -> DataFrame:
    """Ledger rows whose position trades in the window, each row once."""
    return (position(ledger).join(positions_with_trades(trades), POS, "left_semi")
            .drop(POS))


def untouched_rows(ledger: DataFrame, trades: DataFrame) -> DataFrame:
    """Ledger rows whose position has no trade in the window."""
    return (position(ledger).join(positions_with_trades(trades), POS, "left_anti")
            .drop(POS))


def new_position_trades(trades: DataFrame, ledger: DataFrame) -> DataFrame:
    """Trades whose position has no ledger row yet (repeats kept)."""
    held = position(ledger).select(POS).distinct()
    return position(trades).join(held, POS, "left_anti").drop(POS)


def orphan_redemptions(classified: DataFrame) -> DataFrame:
    """Redemptions whose position has no lot opened on or before their day."""
    first_lot = (position(classified.filter(F.col("kind").isin(PURCHASE, REINVESTED)))
                 .groupBy(POS).agg(F.min("confirm_date").alias("_first")))
    reds = position(classified.filter(F.col("kind") == REDEMPTION))
    return (reds.join(first_lot, POS, "left")
            .filter(F.col("_first").isNull()
                    | (F.col("_first") > F.col("confirm_date")))
            .drop(POS, "_first"))


def group_by_position(trades: DataFrame) -> DataFrame:
    """Each (tano, position)'s trades as one list ordered by date and serial."""
    item = F.struct(F.col("confirm_date"), F.col("cserialno"),
                    F.col("incflag"), F.col("shares"))
    return (trades.groupBy("tano", *K)
            .agg(F.sort_array(F.collect_list(item)).alias("trades"))
            .withColumn("n_trades", F.size("trades").cast("long")))


def single_redemption_matches(lots: DataFrame, reds: DataFrame) -> DataFrame:
    """Slices of redemptions that are the only one of their position.

    It takes lots from the first on, so each slice follows from the running sum of
    the lots before, which :func:`prefix_sum` spreads over tasks.
    """
    queue = prefix_sum(lots.join(reds.select(POS, "cserialno", "q"), POS), [POS], "regdate",
                       ["regdate", "oricserialno"], "avail", "end")
    taken = F.least("q", "end") - (F.col("end") - F.col("avail"))
    return (queue.withColumn("taken", taken.cast(MONEY)).filter("taken > 0")
            .select("tano", "cserialno", "oricserialno", "taken",
                    (F.col("avail") - F.col("taken")).cast(MONEY).alias("left")))


def requeue_matches(lots: DataFrame, reds: DataFrame) -> DataFrame:
    """Legacy in-batch matching: a partly used lot goes to the back of the queue.

    ``lots`` (pos, tano, oricserialno, regdate, avail) start in the order of
    (regdate, serial); ``reds`` (pos, tano, cserialno, q) are taken in serial
    order, each from the queue head. With several redemptions every step depends
    on the one before it, so such a position is handled by one ``applyInPandas``
    call; the others go through :func:`single_redemption_matches`.
    """
    counts = reds.groupBy(POS).agg(F.count(F.lit(1)).alias("n"))
    alone = single_redemption_matches(
        lots, reds.join(counts.filter("n = 1").select(POS), POS, "left_semi"))
    several = counts.filter("n > 1").select(POS)
    lots, reds = (df.join(several, POS, "left_semi") for df in (lots, reds))
    key = F.to_json(POS, {"ignoreNullFields": "false"}).alias("key")
    lots = lots.select(key, "tano", "oricserialno", "regdate", "avail")
    reds = reds.select(key, "tano", "cserialno", "q")
    names = ["tano", "cserialno", "oricserialno", "taken", "left"]

    def run(lot_pdf: pd.DataFrame, red_pdf: pd.DataFrame) -> pd.DataFrame:
        queue = deque([r.oricserialno, r.avail] for r in
                      lot_pdf.sort_values(["regdate", "oricserialno"]).itertuples())
        rows = []
        for red in red_pdf.sort_values("cserialno").itertuples():
            need = red.q
            while need > 0 and queue:
                lot = queue.popleft()
                take = min(need, lot[1])
                lot[1] -= take
                need -= take
                rows.append((red.tano, red.cserialno, lot[0], take, lot[1]))
                if lot[1] > 0:
                    queue.append(lot)
        return pd.DataFrame(rows, columns=names)

    return alone.union(
        lots.groupBy("key").cogroup(reds.groupBy("key"))
        .applyInPandas(run, "tano string, cserialno string, oricserialno string, "
                            "taken decimal(18,2), left decimal(18,2)"))


__all__: Sequence[str] = [n for n in dir() if not n.startswith("_")]
