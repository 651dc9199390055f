"""Queries on the ledger against plain Python over its rows."""

from collections import defaultdict
from decimal import Decimal

import pytest

from millrace.operators import ledger as L
from millrace.plans import ledger as jobs

DAY = jobs._d(jobs.HOLDING_DAY)
SPLIT = jobs._d(jobs.SPLIT_DAY)


def position(r):
    return tuple(r[k] for k in L.K)


@pytest.fixture(scope="module")
def ledger(spark, sf0001):
    return jobs.full_ledger(spark, sf0001).ledger.collect()


@pytest.fixture(scope="module")
def deliveries(spark, sf0001):
    return jobs.trades(spark, sf0001).collect()


def test_fund_holdings_summary(spark, sf0001, ledger):
    expected = defaultdict(lambda: [Decimal(0), Decimal(0), set()])
    for r in ledger:
        if r.effective_from <= DAY < r.effective_to and r.shares > 0:
            entry = expected[(r.tano, r.bk_fundcode, r.sharetype)]
            entry[0] += r.shares
            entry[1] += r.sharesofnocost
            entry[2].add(position(r))
    got = {(r.tano, r.bk_fundcode, r.sharetype): (r.total_shares, r.nocost_shares, r.positions)
           for r in jobs.fund_holdings_summary(spark, sf0001).collect()}
    assert got == {k: (s, free, len(p)) for k, (s, free, p) in expected.items()}


def test_realised_gains_by_month(spark, sf0001, ledger):
    expected = defaultdict(lambda: [Decimal(0)] * 3)
    for r in ledger:
        if r.cserialno != r.oricserialno:
            key = (r.tano, *position(r), r.effective_from.replace(day=1))
            expected[key] = [a + b for a, b in zip(expected[key], (
                r.income, r.costofincome, r.incmofnocost))]
    got = {(r.tano, *position(r), r.month): [r.income, r.costofincome, r.incmofnocost, r.profit]
           for r in jobs.realised_gains_by_month(spark, sf0001).collect()}
    assert got == {k: [*v, v[0] - v[1]] for k, v in expected.items()}


def test_lot_running_totals(spark, sf0001, ledger):
    lots = defaultdict(list)
    for r in ledger:
        lots[(r.tano, r.oricserialno)].append(r)
    expected = {}
    for lot, versions in lots.items():
        versions.sort(key=lambda r: (r.effective_from, r.cserialno != r.oricserialno, r.cserialno))
        held, totals = Decimal(0), [Decimal(0)] * 4
        for v in versions:
            totals = [a + b for a, b in zip(totals, (
                v.cost, v.income, v.costofincome, v.incmofnocost))]
            expected[(*lot, v.cserialno)] = (held, held + v.shrchg, *totals)
            held += v.shrchg
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.lot_running_totals(spark, sf0001).collect()}
    assert got == expected


def test_needs_reload(spark, sf0001, ledger):
    last = max(r.effective_from for r in ledger if r.tano == "01")
    probe = lambda tano, day: jobs.needs_reload(spark, sf0001, tano, day).collect()[0][0]
    assert probe("01", last) is True
    assert probe("01", "2021-01-01") is False
    assert probe("no such registrar", "2019-01-01") is False


def test_positions_split_by_a_load(spark, sf0001, deliveries):
    before = jobs.ledger_before(spark, sf0001, SPLIT).collect()
    window = [t for t in deliveries if t.sk_confirmdate >= int(SPLIT.strftime("%Y%m%d"))]
    traded, held = {position(t) for t in window}, {position(r) for r in before}
    version = lambda r: (r.tano, r.oricserialno, r.cserialno)
    rows = lambda job: sorted(map(version, job(spark, sf0001).collect()))
    assert rows(jobs.touched_positions) == sorted(version(r) for r in before if position(r) in traded)
    assert rows(jobs.untouched_positions) == sorted(
        version(r) for r in before if position(r) not in traded)
    new = sorted((t.tano, t.cserialno, t.batchno) for t in window if position(t) not in held)
    assert new and sorted(tuple(r[:3]) for r in jobs.new_position_trades(
        spark, sf0001).collect()) == new
