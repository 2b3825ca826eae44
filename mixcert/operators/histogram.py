"""Equal-width histograms per group.

Each group gets ``n_bins`` bins from its minimum to its maximum (a constant
series spans ±0.5).  Bin ``b`` holds ``lo + b·w ≤ x < lo + (b+1)·w`` and the
maximum falls in the last bin.  Counting is a partial (map-side) aggregate on
(group, bin), so a hot group costs no more than a cold one; every bin of every
group is listed, empty ones with count 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_index(x: Column, lo: Column, width: Column, n_bins: int) -> Column:
    """Bin of ``x`` with exact edge semantics, clamped to [0, n_bins − 1]."""
    b0 = F.floor((x - lo) / width)
    b1 = (
        F.when(x < lo + b0 * width, b0 - 1)
        .when(x >= lo + (b0 + 1) * width, b0 + 1)
        .otherwise(b0)
    )
    return F.least(F.greatest(b1, F.lit(0)), F.lit(n_bins - 1)).cast("int")


def histogram(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    n_bins: int = 30,
    density: bool = False,
) -> DataFrame:
    """Rows (group..., bin, lower, upper, count[, density]) over non-null values."""
    x = df.select(*group_cols, F.col(value_col).cast("double").alias("_x")).where(
        F.col("_x").isNotNull()
    )
    stats = (
        x.groupBy(*group_cols)
        .agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"), F.count("_x").alias("_n"))
        .withColumn("_lo", F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")))
        .withColumn("_hi", F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")))
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins)))
        .select(*group_cols, "_lo", "_w", "_n")
    )
    # One row per group, sent to every task: the values themselves are never moved, so a group of any size
    # is counted where its rows are.
    counts = (
        x.join(F.broadcast(stats), group_cols)
        .withColumn("bin", bin_index(F.col("_x"), F.col("_lo"), F.col("_w"), n_bins))
        .groupBy(*group_cols, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
    out = (
        grid.join(counts, group_cols + ["bin"], "left")
        .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
        .withColumn("lower", F.col("_lo") + F.col("bin") * F.col("_w"))
        .withColumn("upper", F.col("_lo") + (F.col("bin") + 1) * F.col("_w"))
    )
    cols = [*group_cols, F.col("bin").cast("int").alias("bin"), "lower", "upper", "count"]
    if density:
        cols.append((F.col("count") / (F.col("_n") * F.col("_w"))).alias("density"))
    return out.select(*cols)
