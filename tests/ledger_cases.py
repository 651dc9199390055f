"""Hand-made trades for ledger tests (all values invented for the tests)."""

import datetime as dt
from decimal import Decimal

from millrace.sources.tables import SCHEMAS

BASE = dict(tano="01", customerid="C1", custtype="1", sk_fundaccount=1,
            sk_tradeaccount=2, sk_agency=3, agencyno="A", netno="N",
            bk_fundcode="F1", sharetype="A", bonustype=None, amount=Decimal("0"),
            netvalue=None, bk_tradetype="122", incomerule=0, bourseflag="0",
            srcsys="S", batchno="B1")


def trade(serial, day, incflag, shares, amount, price=None, rule=0,
          ttype="122", bonus=None, **over):
    row = dict(BASE)
    row.update(cserialno=f"{serial:06d}", sk_confirmdate=int(day.replace("-", "")),
               incflag=incflag, shares=None if shares is None else Decimal(str(shares)),
               amount=Decimal(str(amount)),
               netvalue=None if price is None else Decimal(str(price)),
               incomerule=rule, bk_tradetype=ttype, bonustype=bonus)
    row.update(over)
    return tuple(row[f.name] for f in SCHEMAS["fund_trades"].fields)


def worked_example():
    """One position in January 2019: purchases, dividends, three redemptions."""
    return [
        trade(1, "2019-01-02", 1, 100, 1000, 10, rule=-1),
        trade(2, "2019-01-03", 1, 50, 610, 12, rule=-2),
        trade(3, "2019-01-04", 1, 10, 120, 12, rule=0, ttype="143", bonus="0"),
        trade(4, "2019-01-04", 1, 0, 25, 12, rule=0, ttype="143", bonus="1"),
        trade(5, "2019-01-07", -1, 40, 520, 13, rule=1),
        trade(6, "2019-01-08", -1, 115, 1610, 14, rule=1),
        trade(7, "2019-01-09", -1, 8, 120, 15, rule=2),
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["fund_trades"])
