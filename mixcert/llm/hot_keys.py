"""Joins on keys that a large part of all rows may share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000  # a key of more than one in so many rows is looked up instead of shuffled


def join_counted(rows: DataFrame, table: DataFrame, key: str, spread: Column) -> DataFrame:
    """Left join of ``rows`` with a table of one row per ``key``, whose column ``n`` says how many rows have it.

    Frequent keys are looked up in a broadcast table, which has fewer than ``HOT_SHARE`` rows. All others
    are shuffled, with ``spread`` in place of keys that were found already, so that no task gets all rows
    of one key. ``spread`` has the key's type and varies from row to row. ``table`` should be stored, as it
    is read several times; ``n`` is left out of the result.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") * HOT_SHARE > total
    values = [c for c in table.columns if c not in (key, "n")]
    frequent = table.where(hot).select(F.col(key).alias("_hot"), F.struct(*values).alias("_frequent"))
    others = table.where(~hot).select(F.col(key).alias("_other"), F.struct(*values).alias("_found"))
    both = rows.join(F.broadcast(frequent), F.col(key) == F.col("_hot"), "left")
    both = both.withColumn("_asked", F.when(F.col("_hot").isNull(), F.col(key)).otherwise(spread))
    both = both.join(others, (F.col("_asked") == F.col("_other")) & F.col("_hot").isNull(), "left")
    found = F.coalesce("_frequent", "_found")
    return both.select(*rows.columns, *[found[c].alias(c) for c in values])
