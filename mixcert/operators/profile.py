"""Column profiling: missing values, descriptive statistics, correlations,
outlier fences and the target's shape.

Statistics are computed by one aggregate over the input (partial aggregation
on each executor, a single small merge), then reshaped into one row per
column.  Correlations use pairwise-complete rows and are null, not an
error, for constant columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcert.operators.histogram import histogram
from mixcert.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]
APPROX_ACCURACY = 10000


def _explode_structs(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    return row_df.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def missing_counts(df: DataFrame) -> DataFrame:
    """Per top-level column: type name, row count and missing values (null, or
    NaN in a floating column; a struct is missing only when itself null)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"_n{i}"))
    row = df.agg(*aggs)
    total = None
    for i, _ in enumerate(df.schema.fields):
        total = F.col(f"_n{i}") if total is None else total + F.col(f"_n{i}")
    row = row.withColumn("_total", total)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").cast("bigint").alias("row_count"),
            F.col(f"_n{i}").cast("bigint").alias("null_count"),
            F.col("_total").cast("bigint").alias("null_total"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _explode_structs(row, structs)


def describe(df: DataFrame, columns: list[str], approx: bool = False) -> DataFrame:
    """count, mean, sample sd, min, quartiles and max per column.  Quartiles
    are exact (linear interpolation, found by bounded-memory narrowing) or,
    with ``approx``, from a sketch with rank error 1/10000 of the count."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"_c{i}"),
            F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}"),
        ]
        if approx:
            aggs.append(F.percentile_approx(x, QUARTILES, APPROX_ACCURACY).alias(f"_q{i}"))
    row = df.agg(*aggs)
    if not approx:
        exact = exact_quantiles(df, columns, QUARTILES)
        row = row.select(
            "*",
            *[
                F.array(*[F.lit(v).cast("double") for v in exact[c]]).alias(f"_q{i}")
                for i, c in enumerate(columns)
            ],
        )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_c{i}").cast("bigint").alias("count"),
            F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("std"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_q{i}")[0].alias("q25"),
            F.col(f"_q{i}")[1].alias("q50"),
            F.col(f"_q{i}")[2].alias("q75"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return _explode_structs(row, structs)


def describe_by_group(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """n, mean, sample sd, min and max of ``value_col`` per group; a hot group
    is pre-aggregated on every executor before the shuffle."""
    x = F.col(value_col)
    return df.groupBy(group_col).agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )


def long_values(df: DataFrame, columns: list[str], name_col: str = "column_name") -> DataFrame:
    """(name_col, value) rows for the listed columns, nulls dropped."""
    structs = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("value")) for c in columns]
    return (
        df.select(F.explode(F.array(*structs)).alias("_s"))
        .select("_s.*")
        .where(F.col("value").isNotNull())
    )


def column_histograms(df: DataFrame, columns: list[str], n_bins: int = 30) -> DataFrame:
    """Equal-width histograms per column with the column's mean and median. The median is exact and
    found by a few histogram passes, so no buffer holds a column's distinct values."""
    medians = exact_quantiles(df, columns, [0.5])
    long = long_values(df, columns)
    hist = histogram(long, ["column_name"], "value", n_bins)
    of = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(medians[c][0]).cast("double"))])
    centre = long.groupBy("column_name").agg(F.avg("value").alias("mean"))
    centre = centre.withColumn("median", F.element_at(of, F.col("column_name")))
    return hist.join(centre, "column_name").select(
        "column_name", "bin", "lower", "upper", "count", "mean", "median"
    )


def _pearson(a: Column, b: Column) -> tuple[Column, Column, Column, Column]:
    """(r, n, sd_a, sd_b) over rows where both are present; r is null for
    fewer than two rows or a constant side."""
    both = a.isNotNull() & b.isNotNull()
    am = F.when(both, a)
    bm = F.when(both, b)
    sa = F.stddev_samp(am)
    sb = F.stddev_samp(bm)
    r = F.try_divide(F.covar_samp(am, bm), sa * sb)
    return r, F.count_if(both), sa, sb


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included).  Each row is
    expanded to one (pair, a, b) record per unordered pair, then a narrow
    grouped aggregate (pre-aggregated map-side) gives every pair its own
    pairwise-complete statistics."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    records = []
    for k, (i, j) in enumerate(pairs):
        a = F.col(columns[i]).cast("double")
        b = F.col(columns[j]).cast("double")
        both = a.isNotNull() & b.isNotNull()
        records.append(
            F.struct(F.lit(k).alias("pair"), F.when(both, a).alias("a"), F.when(both, b).alias("b"))
        )
    long = df.select(F.explode(F.array(*records)).alias("_r")).select("_r.*")
    stats = long.groupBy("pair").agg(
        F.covar_samp("a", "b").alias("_cov"),
        F.stddev_samp("a").alias("_sa"),
        F.stddev_samp("b").alias("_sb"),
        F.count("a").alias("n"),
    )
    spark = df.sparkSession
    index = spark.createDataFrame(
        [(k, columns[i], columns[j]) for k, (i, j) in enumerate(pairs)], "pair int, col_a string, col_b string"
    )
    r = F.when(
        F.col("col_a") == F.col("col_b"), F.when((F.col("n") >= 2) & (F.col("_sa") > 0), F.lit(1.0))
    ).otherwise(F.try_divide(F.col("_cov"), F.col("_sa") * F.col("_sb")))
    upper = stats.join(F.broadcast(index), "pair").select("col_a", "col_b", r.alias("r"), F.col("n").cast("bigint"))
    forward = F.struct(F.col("col_a"), F.col("col_b"), F.col("r"), F.col("n"))
    mirrored = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), F.col("r"), F.col("n"))
    both = F.when(F.col("col_a") == F.col("col_b"), F.array(forward)).otherwise(F.array(forward, mirrored))
    return upper.select(F.explode(both).alias("_p")).select("_p.*")


def target_correlations(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """r of each feature with the target; rank 1 = largest signed r, ties by
    name, null r last.  The ranking runs over one row per feature."""
    y = F.col(target).cast("double")
    row = df.agg(*[_pearson(F.col(f).cast("double"), y)[0].alias(f"_r{i}") for i, f in enumerate(features)])
    long = _explode_structs(
        row, [F.struct(F.lit(f).alias("feature"), F.col(f"_r{i}").alias("r")) for i, f in enumerate(features)]
    )
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def transform_gain(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Correlation with the target before and after ln(x + 1)."""
    y = F.col(target).cast("double")
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [_pearson(x, y)[0].alias(f"_a{i}"), _pearson(F.log1p(x), y)[0].alias(f"_b{i}")]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_a{i}").alias("r_raw"),
            F.col(f"_b{i}").alias("r_log"),
            (F.col(f"_b{i}") - F.col(f"_a{i}")).alias("gain"),
            F.coalesce(F.col(f"_b{i}") > F.col(f"_a{i}"), F.lit(False)).alias("recommend_log"),
        )
        for i, c in enumerate(columns)
    ]
    return _explode_structs(row, structs)


def iqr_outliers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Quartile fences (1.5 × IQR), values strictly outside and whisker ends.
    The quartiles are exact and found with bounded memory (a few histogram
    passes); the fences then enter one aggregation pass as constants."""
    exact = exact_quantiles(df, columns, [0.25, 0.75])
    fences = []
    for c in columns:
        q1, q3 = exact[c]
        if q1 is None:
            fences.append((None, None, None, None))
        else:
            fences.append((q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)))
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        q1, q3, lf, uf = (F.lit(v).cast("double") for v in fences[i])
        aggs += [
            F.count(x).alias(f"_c{i}"),
            F.count_if((x < lf) | (x > uf)).alias(f"_o{i}"),
            F.min(F.when(x >= lf, x)).alias(f"_wl{i}"),
            F.max(F.when(x <= uf, x)).alias(f"_wh{i}"),
            F.struct(q1.alias("q1"), q3.alias("q3"), lf.alias("lf"), uf.alias("uf")).alias(f"_f{i}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_c{i}").cast("bigint").alias("count"),
            F.col(f"_f{i}.q1").alias("q1"),
            F.col(f"_f{i}.q3").alias("q3"),
            (F.col(f"_f{i}.q3") - F.col(f"_f{i}.q1")).alias("iqr"),
            F.col(f"_f{i}.lf").alias("lower_fence"),
            F.col(f"_f{i}.uf").alias("upper_fence"),
            F.col(f"_o{i}").cast("bigint").alias("n_outliers"),
            F.try_divide(F.lit(100.0) * F.col(f"_o{i}"), F.col(f"_c{i}")).alias("pct_outliers"),
            F.col(f"_wl{i}").alias("whisker_low"),
            F.col(f"_wh{i}").alias("whisker_high"),
        )
        for i, c in enumerate(columns)
    ]
    return _explode_structs(row, structs)


def target_profile(df: DataFrame, target: str) -> DataFrame:
    """n, range, mean, sample sd and bias-adjusted skewness
    G1 = g1·√(n(n−1))/(n−2) of the non-null target values."""
    y = F.col(target).cast("double")
    row = df.where(y.isNotNull()).agg(
        F.count(y).alias("n"),
        F.min(y).alias("min"),
        F.max(y).alias("max"),
        F.avg(y).alias("mean"),
        F.stddev_samp(y).alias("std"),
        F.stddev_pop(y).alias("_sp"),
        F.skewness(y).alias("_g1"),
    )
    n = F.col("n").cast("double")
    g1 = F.when((F.col("n") >= 3) & (F.col("_sp") > 0), F.col("_g1"))
    return row.select(
        F.col("n").cast("bigint").alias("n"),
        "min",
        "max",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        (g1 * F.sqrt(n * (n - 1)) / (n - 2)).alias("skewness"),
    )
