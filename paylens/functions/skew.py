"""Join rows to a table of their keys when a few keys hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.workspace import cut_lineage

HEAVY_KEYS = 1000


def join_by_weight(rows: DataFrame, table: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """Every row of ``rows`` with the columns that ``table`` has for its ``keys``.

    ``table`` has one row per key and says in ``weight`` how many rows hold it.
    Keys with a thousandth of all rows or more, a thousand at most, are
    broadcast, so their rows stay where they are. No other key is large enough
    to fill a task. Rows whose key is not in the table, or null, are left out.
    """
    table = cut_lineage(table)
    total = table.agg(F.sum(weight)).first()[0] or 0
    is_heavy = F.col(weight) * HEAVY_KEYS >= total
    heavy = F.broadcast(table.where(is_heavy))
    others = rows.join(heavy.select(*keys), list(keys), "left_anti")
    return rows.join(heavy, list(keys)).unionByName(others.join(table.where(~is_heavy), list(keys)))
