"""Business-calendar arithmetic as native column expressions.

Dates in the warehouse arrive either as ``DateType`` or as ``yyyyMMdd``
integers; these helpers convert between the two and derive the period anchors
and run-date parameters the reporting jobs use. Everything here is a plain
Catalyst expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_key(c) -> Column:
    """``yyyyMMdd`` integer to a date; null when it encodes no valid date."""
    c = as_col(c)
    return F.when(c.between(10000101, 99991231),
                  F.try_to_date(c.cast("string"), "yyyyMMdd"))


def key_from_date(c) -> Column:
    """Date to its ``yyyyMMdd`` integer."""
    return F.date_format(as_col(c), "yyyyMMdd").cast("int")


def iso_weekday(c) -> Column:
    """ISO weekday: Monday is 1 and Sunday is 7."""
    return F.weekday(as_col(c)) + 1


def week_anchor(c, start_day: int = 1) -> Column:
    """First day of the business week holding ``c``.

    ``d - (isoweekday(d) - start_day)``; with a start day outside 1..7 the
    anchor can fall after ``d``, exactly as the rule says.
    """
    c = as_col(c)
    return F.date_add(c, (F.lit(start_day) - iso_weekday(c)).cast("int"))


def month_anchor(c, start_day: int = 1) -> Column:
    """``(year, month, start_day)``; an impossible date raises."""
    c = as_col(c)
    return F.make_date(F.year(c), F.month(c), F.lit(start_day))


def year_anchor(c, start_day: int = 1, start_month: int = 1) -> Column:
    """``(year, start_month, start_day)``; an impossible date raises."""
    c = as_col(c)
    return F.make_date(F.year(c), F.lit(start_month), F.lit(start_day))


def period_anchor(c, unit: str, start_day: int = 1,
                  start_month: int = 1) -> Column:
    """Anchor of the week, month or year containing ``c``."""
    if unit == "week":
        return week_anchor(c, start_day)
    if unit == "month":
        return month_anchor(c, start_day)
    if unit == "year":
        return year_anchor(c, start_day, start_month)
    raise ValueError(f"unknown period unit: {unit!r}")


def calendar_part(c, part: str) -> Column:
    """Day of month, ISO weekday, ISO week, month or calendar year."""
    c = as_col(c)
    parts = {
        "day": F.dayofmonth(c),
        "weekday": iso_weekday(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
    }
    if part not in parts:
        raise ValueError(f"unknown calendar part: {part!r}")
    return parts[part]


def relative_dates(c) -> dict[str, Column]:
    """Run-date parameters derived from ``c``."""
    c = as_col(c)
    this_monday = F.date_sub(c, F.weekday(c))
    back60 = F.date_sub(c, 60)
    back25 = F.add_months(c, -25)
    return {
        "prev_day": F.date_sub(c, 1),
        "this_monday": this_monday,
        "last_monday": F.date_sub(this_monday, 7),
        "back60": back60,
        "back60_month_start": F.trunc(back60, "MM"),
        "back25_year": F.year(back25),
        "back25_month": F.month(back25),
    }


def decision_cycle(c, unit: str = "week", start_day: int = 1,
                   start_month: int = 1) -> dict[str, Column]:
    """Current anchor, previous anchor and cycle length in days.

    Units other than week, month and year mean a daily cycle.
    """
    c = as_col(c)
    if unit == "week":
        anchor = week_anchor(c, start_day)
        prev = F.date_sub(anchor, 7)
    elif unit == "month":
        anchor = month_anchor(c, start_day)
        prev = F.add_months(anchor, -1)
    elif unit == "year":
        anchor = year_anchor(c, start_day, start_month)
        prev = F.add_months(anchor, -12)
    else:
        anchor = c
        prev = F.date_sub(c, 1)
    return {"anchor": anchor, "prev_anchor": prev,
            "cycle_days": F.datediff(anchor, prev).cast("int")}


def in_previous_period(ts, now, unit: str) -> Column:
    """True when ``ts`` lies in the hour or day before the one holding ``now``."""
    if unit not in ("hour", "day"):
        raise ValueError(f"unit must be 'hour' or 'day', got {unit!r}")
    current = F.date_trunc(unit, as_col(now))
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    return (as_col(ts) >= current - step) & (as_col(ts) < current)
