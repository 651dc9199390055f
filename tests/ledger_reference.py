"""A sequential, loop-based ledger used only as a test oracle.

It walks each position's trades in date order with Python ``Decimal``
arithmetic, exactly as the rules are worded, so the set-based Spark plan can
be checked against it.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

K = ("sk_fundaccount", "agencyno", "sk_tradeaccount", "bk_fundcode", "sharetype")
ZERO = Decimal("0.00")
CENT = Decimal("0.01")


def rhu(x: Decimal) -> Decimal:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def kind(t) -> str:
    if t["incflag"] == 1 and t["bk_tradetype"] == "143":
        return "cash_dividend" if t["bonustype"] == "1" else "reinvested_dividend"
    if t["incflag"] == 1:
        return "purchase"
    if t["incflag"] == -1:
        return "redemption"
    return "ignored"


def day(t) -> dt.date:
    n = t["sk_confirmdate"]
    return dt.date(n // 10000, n // 100 % 100, n % 100)


def dedupe(rows):
    best = {}
    for t in rows:
        key = (t["tano"], t["cserialno"])
        if key not in best or t["batchno"] > best[key]["batchno"]:
            best[key] = t
    return list(best.values())


def slices(rows):
    """FIFO slices: dict keyed by (red tano, cserialno, lot oricserialno)."""
    by_pos = defaultdict(list)
    for t in dedupe(rows):
        by_pos[tuple(t[k] for k in K)].append(t)
    out, fills = {}, {}
    for trades in by_pos.values():
        lots = []
        for t in trades:
            kd = kind(t)
            if kd in ("purchase", "reinvested_dividend"):
                sh = t["shares"] or ZERO
                if kd == "purchase":
                    rule = t["incomerule"]
                    if rule == -1:
                        cost = t["amount"]
                    elif rule == -2:
                        cost = rhu(sh * (t["netvalue"] if t["netvalue"] is not None
                                         else Decimal(1)))
                    else:
                        cost = ZERO
                    nocost = ZERO
                else:
                    cost, nocost = ZERO, sh
                lots.append(dict(tano=t["tano"], serial=t["cserialno"], reg=day(t),
                                 shares=sh, left=sh, nocost=nocost, cost=cost,
                                 onv=t["netvalue"] or ZERO, spent=ZERO))
        lots.sort(key=lambda x: (x["reg"], x["serial"], x["tano"]))
        reds = sorted((t for t in trades if kind(t) == "redemption"),
                      key=lambda t: (day(t), t["cserialno"], t["tano"]))
        for r in reds:
            q = r["shares"] or ZERO
            amount = r["amount"] or ZERO
            price = r["netvalue"] or ZERO
            need = q
            mine = []
            for lot in lots:
                if need <= 0:
                    break
                if lot["reg"] > day(r) or lot["left"] <= 0:
                    continue
                take = min(need, lot["left"])
                before = lot["nocost"]
                left = lot["left"] - take
                free = max(ZERO, before - left)
                lot["nocost"] = min(before, left)
                lot["left"] = left
                need -= take
                rule = r["incomerule"]
                if rule == 1:
                    income = rhu(take * amount / q) if q else ZERO
                    inm = rhu(free * amount / q) if q else ZERO
                    if left <= before:
                        coi = lot["cost"] - lot["spent"]
                    elif lot["cost"] - lot["spent"] > 0:
                        coi = rhu(take * lot["cost"] / lot["shares"]) if lot["shares"] else ZERO
                    else:
                        coi = ZERO
                elif rule == 2:
                    income = rhu(take * price)
                    coi = rhu((take - free) * lot["onv"])
                    inm = rhu(free * price)
                else:
                    income = coi = inm = ZERO
                lot["spent"] += coi
                rec = dict(taken=take, left=left, free=free, nocost_after=lot["nocost"],
                           income=income, costofincome=coi, incmofnocost=inm, rule=rule)
                key = (r["tano"], r["cserialno"], lot["serial"])
                out[key] = rec
                mine.append(rec)
            filled = q - need
            fills[(r["tano"], r["cserialno"])] = (q, filled)
            if r["incomerule"] == 1 and need == 0 and mine:
                mine[-1]["income"] = amount - sum(m["income"] for m in mine[:-1])
    return out, fills
