"""A join that stays even when a few keys hold much of the data.

The caller's lookup table says how many rows hold each key.  Keys above a set share of
all rows are few by arithmetic, so their lookup rows are broadcast and the many rows that
hold them never move.  Only rows with rarer keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str, most: int) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row for each ``key``.

    ``count`` is the table's column with the number of ``rows`` that hold the key.  Keys
    that more than one row in ``most`` holds are broadcast: ``most`` of them at the most.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * most > total
    common = F.broadcast(table.where(frequent))
    rare = rows.join(common.select(key), key, "left_anti").join(table.where(~frequent), key)
    return rows.join(common, key).unionByName(rare)
