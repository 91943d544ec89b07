"""Joins of many rows with few groups, some of which hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each ``key``.

    ``size`` names the column of ``groups`` that counts the rows of a group.
    Groups with over a thousandth of all rows, of which there can't be more
    than ``HOT_GROUPS``, are broadcast, so their rows stay where they are. The
    rest is joined by a shuffle in which no key weighs much. Both inputs are
    read twice and should be stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * HOT_GROUPS > total
    large = F.broadcast(groups.where(hot))
    small = rows.join(F.broadcast(groups.where(hot).select(key)), key, "left_anti")
    return rows.join(large, key).unionByName(small.join(groups.where(~hot), key))
