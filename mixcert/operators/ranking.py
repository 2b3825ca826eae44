"""Distributed global row numbers.

``row_number()`` over a window with no partition (or one partition per model)
pulls every row into one task.  ``global_row_number`` instead range-partitions
the rows on the sort key, numbers them inside each partition and adds the
number of rows of the same group held by earlier partitions; a hot group is
spread over many partitions.  Only a table of (group, partition) counts is
shared, and its size is bounded by groups × partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcert.session import fanout_partitions, freeze

_LOCAL_BITS = 33


def global_row_number(
    df: DataFrame,
    order_cols: list[str],
    group_cols: list[str] | None = None,
    out_col: str = "idx",
    n_partitions: int | None = None,
) -> DataFrame:
    """Append ``out_col`` = 0-based position of each row within its group when
    sorted by ``order_cols`` (ascending, nulls first).  ``order_cols`` must make
    the order total (end with a key) for the numbering to be repeatable."""
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    n = n_partitions or fanout_partitions(spark, 2)
    keys = group_cols + order_cols
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mid")
    )
    # Row ids depend on the physical layout, so pin it before counting.
    ranged = freeze(ranged)
    counts = ranged.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_part") if group_cols else Window.orderBy("_part")
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(*group_cols, "_part", "_offset", "_first")
    # offsets has one row per (group, partition): bounded by groups × n.
    return (
        ranged.join(F.broadcast(offsets), group_cols + ["_part"])
        .withColumn(out_col, F.col("_offset") + F.col("_local") - F.col("_first"))
        .drop("_part", "_local", "_offset", "_first")
    )
