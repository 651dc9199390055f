"""Joining rows with facts about their groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is large from this part of all rows on, so there are no more than this many.
LARGE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each ``key``
    and the ``size`` of the group in ``rows``.

    The facts about large groups go to all tasks, so their rows stay where they
    are; the others meet by ``key``. Both tables are read twice and should be
    stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = groups.where(F.col(size) * LARGE >= total)
    others = groups.where(F.col(size) * LARGE < total)
    return rows.join(F.broadcast(large), key).unionByName(
        rows.join(F.broadcast(large.select(key)), key, "left_anti").join(others, key))
