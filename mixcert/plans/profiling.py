"""Ingestion and profiling jobs over the laboratory feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcert.functions.features import AMOUNTS, FEATURES, OBSERVATION_COLUMNS, TARGET, all_present, feature_columns
from mixcert.operators import profile
from mixcert.operators.histogram import histogram
from mixcert.plans import inputs
from mixcert.session import freeze, output_dir, table_path, temporary_tables
from mixcert.sources import lab_feed

CORRELATION_COLUMNS = FEATURES + [TARGET]
SCALING_FEATURES = FEATURES[:6]


def ingest(raw: DataFrame, current_path: str, quarantine_path: str) -> DataFrame:
    """Write the current table (replacing earlier output) and the rows that
    fail the schema rules, each with its reason; returns the current table as
    written."""
    spark = raw.sparkSession
    checked = raw.withColumn("reason", lab_feed.schema_violation(raw))
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    lab_feed.current_tests(valid).write.mode("overwrite").parquet(current_path)
    return spark.read.parquet(current_path)


def ingest_strength_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed into the current table of specimen results: one row
    per test_id whose latest receipt is not void."""
    root = output_dir(spark, "ingest_strength_tests")
    return ingest(inputs.raw_tests(spark, data_dir), root + "/current", root + "/quarantine")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row in the nine-column layout (features, then target); a file that lacks one of
    the columns is an error."""
    stored = spark.read.parquet(table_path(data_dir, "strength_tests")).columns
    missing = [c for c in OBSERVATION_COLUMNS if c not in stored]
    if missing:
        raise ValueError(f"source lacks observation columns: {missing}")
    return lab_feed.observations(inputs.raw_tests(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = inputs.current(spark, data_dir, ["test_id", *AMOUNTS, "age"])
    feats = feature_columns()
    return cur.select("test_id", *[feats[f].alias(f) for f in ("log_age", "water_cement_ratio", "scm_fraction")])


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_counts(inputs.raw_tests(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(inputs.current(spark, data_dir, ["test_id", *OBSERVATION_COLUMNS]), OBSERVATION_COLUMNS)


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_columns, with quartiles from a bounded-memory sketch."""
    cur = inputs.current(spark, data_dir, ["test_id", *OBSERVATION_COLUMNS])
    return profile.describe(cur, OBSERVATION_COLUMNS, approx=True)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five current rows with the smallest test_id (a distributed top-k)."""
    cur = inputs.current(spark, data_dir, ["test_id", *OBSERVATION_COLUMNS])
    return cur.orderBy("test_id").limit(5)


def describe_by_mix_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised mix design: 28-day strength count, mean, sd, min, max."""
    cur = inputs.current(spark, data_dir, ["test_id", "mix_code", "age", TARGET])
    rows = cur.where((F.col("age") == 28) & F.col(TARGET).isNotNull() & F.col("mix_code").isNotNull())
    return profile.describe_by_group(rows, "mix_code", TARGET)


def _observed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.current(spark, data_dir, ["test_id", *OBSERVATION_COLUMNS])


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_histograms(_observed(spark, data_dir), OBSERVATION_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _correlations(_observed(spark, data_dir))


def _correlations(cur: DataFrame) -> DataFrame:
    return profile.correlation_matrix(cur.withColumns(feature_columns()), CORRELATION_COLUMNS)


def _labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.labelled(spark, data_dir).withColumns(feature_columns())


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.target_correlations(_labelled_features(spark, data_dir), FEATURES, TARGET)


def transform_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.transform_gain(_labelled_features(spark, data_dir), AMOUNTS + ["age"], TARGET)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = inputs.current(spark, data_dir, ["test_id", *OBSERVATION_COLUMNS])
    return profile.iqr_outliers(cur, OBSERVATION_COLUMNS)


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.target_profile(inputs.current(spark, data_dir, ["test_id", TARGET]), TARGET)


def scaling_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the first six features, raw and standardised.  Scaling is
    a monotone affine map, so a value's scaled bin is its raw bin: the scaled
    rows reuse the raw counts with edges mapped through (x − mean)/sd, which
    keeps the counts identical between stages even for values on an edge."""
    lab = _labelled_features(spark, data_dir)
    long = lab.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in SCALING_FEATURES])
        ).alias("_s")
    ).select("_s.*")
    raw = histogram(long, ["feature"], "value", 30)
    stats = long.groupBy("feature").agg(
        F.avg("value").alias("_m"),
        F.stddev_pop("value").alias("_sd"),
        F.min("value").alias("_mn"),
        F.max("value").alias("_mx"),
    )
    sd = F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    lo_s = (F.col("_mn") - F.col("_m")) / sd
    hi_s = (F.col("_mx") - F.col("_m")) / sd
    stats = stats.select(
        "feature",
        F.when(lo_s == hi_s, lo_s - 0.5).otherwise(lo_s).alias("_lo"),
        F.when(lo_s == hi_s, hi_s + 0.5).otherwise(hi_s).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(30.0))
    scaled = raw.join(stats, "feature").select(
        F.lit("scaled").alias("stage"),
        "feature",
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        "count",
    )
    return raw.select(F.lit("raw").alias("stage"), "feature", "bin", "lower", "upper", "count").unionByName(scaled)


def profile_report_frame(cur: DataFrame, iqr: DataFrame) -> DataFrame:
    """The (section, item, value) report over cleaned observations and their outlier table."""
    labelled = cur.where(all_present(OBSERVATION_COLUMNS)).withColumns(feature_columns())
    nulls = cur.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in OBSERVATION_COLUMNS])
    total = None
    for c in OBSERVATION_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    missing = nulls.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in OBSERVATION_COLUMNS],
                F.struct(F.lit("total").alias("item"), total.cast("double").alias("value")),
            )
        ).alias("_s")
    ).select(F.lit("missing").alias("section"), "_s.item", "_s.value")
    corr = profile.target_correlations(labelled, FEATURES, TARGET).select(
        F.lit("target_correlation").alias("section"), F.col("feature").alias("item"), F.col("r").alias("value")
    )
    gain = profile.transform_gain(labelled, AMOUNTS + ["age"], TARGET).select(
        F.lit("transform_gain").alias("section"), F.col("column_name").alias("item"), F.col("gain").alias("value")
    )
    outliers = (
        iqr.where(F.col("n_outliers") > 0)
        .select(F.lit("outliers").alias("section"), F.col("column_name").alias("item"), F.col("pct_outliers").alias("value"))
    )
    tp = profile.target_profile(cur, TARGET)
    target = tp.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
                    for c in ("n", "min", "max", "mean", "std", "skewness")
                ]
            )
        ).alias("_s")
    ).select(F.lit("target").alias("section"), "_s.item", "_s.value")
    return missing.unionByName(corr).unionByName(gain).unionByName(outliers).unionByName(target)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and the tables behind its figures; return the report. The feed is cleaned once."""
    root = output_dir(spark, "profile_report")
    with temporary_tables(spark):
        cur = freeze(_observed(spark, data_dir))
        profile.iqr_outliers(cur, OBSERVATION_COLUMNS).write.mode("overwrite").parquet(root + "/iqr_outliers")
        report = profile_report_frame(cur, spark.read.parquet(root + "/iqr_outliers"))
        report.write.mode("overwrite").parquet(root + "/report")
        profile.column_histograms(cur, OBSERVATION_COLUMNS).write.mode("overwrite").parquet(root + "/histogram")
        _correlations(cur).write.mode("overwrite").parquet(root + "/correlation_matrix")
    return spark.read.parquet(root + "/report")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the profiling queries return.

_OBS = OBSERVATION_COLUMNS
_NUM = {c: (f"{c}::DOUBLE" if c == "age" else c) for c in _OBS}


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _hist_sql(source: str, group_cols: list[str], n_bins: int) -> str:
    """Equal-width histogram of (group..., value) rows in ``source``."""
    g = ", ".join(group_cols)
    return f"""
st AS (
  SELECT {g}, min(value) AS mn, max(value) AS mx, count(value) AS n FROM {source} GROUP BY {g}
),
st2 AS (
  SELECT *, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
            CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM st
),
st3 AS (SELECT *, (hi - lo) / {float(n_bins)} AS w FROM st2),
b AS (
  SELECT s.*, v.value, floor((v.value - s.lo) / s.w) AS b0
  FROM {source} v JOIN st3 s USING ({g})
),
b2 AS (
  SELECT {g}, least(greatest(CASE WHEN value < lo + b0 * w THEN b0 - 1
                                  WHEN value >= lo + (b0 + 1) * w THEN b0 + 1
                                  ELSE b0 END, 0), {n_bins - 1}) AS bin
  FROM b
),
cnt AS (SELECT {g}, bin, count(*) AS c FROM b2 GROUP BY ALL),
grid AS (SELECT s.*, r.range AS bin FROM st3 s CROSS JOIN range({n_bins}) r),
hist AS (
  SELECT grid.*, grid.lo + grid.bin * grid.w AS lower, grid.lo + (grid.bin + 1) * grid.w AS upper,
         coalesce(cnt.c, 0)::BIGINT AS count
  FROM grid LEFT JOIN cnt USING ({g}, bin)
)"""


READ_OBSERVATIONS_SQL = "SELECT test_id AS row_id, " + ", ".join(
    c if c == "age" else f"{inputs.nan_as_null_sql(c)} AS {c}" for c in _OBS
) + " FROM strength_tests"

ENGINEER_FEATURES_SQL = inputs.CURRENT_TESTS_CTE + """
SELECT test_id, ln(age + 1.0) AS log_age, water / (cement + 1e-10) AS water_cement_ratio,
       (blast_furnace_slag + fly_ash) / (cement + blast_furnace_slag + fly_ash + 1e-10) AS scm_fraction
FROM cur"""

DESCRIBE_COLUMNS_SQL = inputs.CURRENT_TESTS_CTE + _union(
    [
        f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({_NUM[c]}) AS mean, "
        f"stddev_samp({_NUM[c]}) AS std, min({_NUM[c]}) AS min, quantile_cont({_NUM[c]}, 0.25) AS q25, "
        f"quantile_cont({_NUM[c]}, 0.5) AS q50, quantile_cont({_NUM[c]}, 0.75) AS q75, "
        f"max({_NUM[c]}) AS max FROM cur"
        for c in _OBS
    ]
)

PREVIEW_SQL = inputs.CURRENT_TESTS_CTE + f"SELECT test_id, {', '.join(_OBS)} FROM cur ORDER BY test_id LIMIT 5"

DESCRIBE_BY_MIX_CODE_SQL = inputs.CURRENT_TESTS_CTE + """
SELECT mix_code, count(compressive_strength)::BIGINT AS n, avg(compressive_strength) AS mean,
       stddev_samp(compressive_strength) AS std, min(compressive_strength) AS min,
       max(compressive_strength) AS max
FROM cur WHERE age = 28 AND compressive_strength IS NOT NULL AND mix_code IS NOT NULL
GROUP BY mix_code"""

HISTOGRAM_SQL = (
    inputs.CURRENT_TESTS_CTE
    + ", longv AS ("
    + _union([f"SELECT '{c}' AS column_name, {_NUM[c]} AS value FROM cur WHERE {c} IS NOT NULL" for c in _OBS])
    + "),"
    + _hist_sql("longv", ["column_name"], 30)
    + """,
centre AS (SELECT column_name, avg(value) AS mean, quantile_cont(value, 0.5) AS median FROM longv GROUP BY ALL)
SELECT column_name, bin::INTEGER AS bin, lower, upper, count, mean, median FROM hist JOIN centre USING (column_name)"""
)


def _r(a: str, b: str, source: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    am = f"CASE WHEN {both} THEN {a} END"
    bm = f"CASE WHEN {both} THEN {b} END"
    return (
        f"covar_samp({am}, {bm}) / NULLIF(stddev_samp({am}) * stddev_samp({bm}), 0)"
    )


_FEATS = FEATURES
_CURF = """, curf AS (
  SELECT *, age::DOUBLE AS age_d, ln(age + 1.0) AS log_age, water / (cement + 1e-10) AS water_cement_ratio,
         (blast_furnace_slag + fly_ash) / (cement + blast_furnace_slag + fly_ash + 1e-10) AS scm_fraction
  FROM cur)
"""


def _col(c: str) -> str:
    return "age_d" if c == "age" else c


CORRELATION_MATRIX_SQL = inputs.CURRENT_TESTS_CTE + _CURF + _union(
    [
        (
            f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
            + (
                f"CASE WHEN count({_col(a)}) >= 2 AND stddev_samp({_col(a)}) > 0 THEN 1.0 END"
                if a == b
                else _r(_col(a), _col(b), "curf")
            )
            + f" AS r, count_if({_col(a)} IS NOT NULL AND {_col(b)} IS NOT NULL)::BIGINT AS n FROM curf"
        )
        for a in CORRELATION_COLUMNS
        for b in CORRELATION_COLUMNS
    ]
)

TARGET_CORRELATIONS_SQL = (
    inputs.CURRENT_TESTS_CTE
    + ", rr AS ("
    + _union([f"SELECT '{f}' AS feature, {_r(f, TARGET, 'labf')} AS r FROM labf" for f in _FEATS])
    + ")\nSELECT feature, r, (row_number() OVER (ORDER BY r DESC NULLS LAST, feature))::INTEGER AS rank FROM rr"
)

TRANSFORM_GAIN_SQL = (
    inputs.CURRENT_TESTS_CTE
    + ", rr AS ("
    + _union(
        [
            f"SELECT '{c}' AS column_name, {_r(c, TARGET, 'labf')} AS r_raw, "
            f"{_r(f'ln({c} + 1.0)', TARGET, 'labf')} AS r_log FROM labf"
            for c in AMOUNTS + ["age"]
        ]
    )
    + ")\nSELECT column_name, r_raw, r_log, r_log - r_raw AS gain, coalesce(r_log > r_raw, false) AS recommend_log FROM rr"
)

IQR_OUTLIERS_SQL = inputs.CURRENT_TESTS_CTE + _union(
    [
        f"""SELECT '{c}' AS column_name, count(x)::BIGINT AS count, any_value(q1) AS q1, any_value(q3) AS q3,
       any_value(q3 - q1) AS iqr, any_value(lf) AS lower_fence, any_value(uf) AS upper_fence,
       count_if(x < lf OR x > uf)::BIGINT AS n_outliers,
       100.0 * count_if(x < lf OR x > uf) / count(x) AS pct_outliers,
       min(x) FILTER (WHERE x >= lf) AS whisker_low, max(x) FILTER (WHERE x <= uf) AS whisker_high
FROM (SELECT {_NUM[c]} AS x FROM cur) t,
     (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf
      FROM (SELECT quantile_cont({_NUM[c]}, 0.25) AS q1, quantile_cont({_NUM[c]}, 0.75) AS q3 FROM cur)) f"""
        for c in _OBS
    ]
)

TARGET_PROFILE_SQL = inputs.CURRENT_TESTS_CTE + """
SELECT count(compressive_strength)::BIGINT AS n, min(compressive_strength) AS min,
       max(compressive_strength) AS max, avg(compressive_strength) AS mean,
       stddev_samp(compressive_strength) AS std,
       CASE WHEN count(compressive_strength) >= 3 AND stddev_pop(compressive_strength) > 0
            THEN skewness(compressive_strength) END AS skewness
FROM cur WHERE compressive_strength IS NOT NULL"""

_MISSING_TYPES = [
    ("test_id", "bigint"), ("batch_id", "bigint"), ("mix_code", "string"), ("plant_code", "string"),
    ("lab_code", "string"), *[(a, "double") for a in AMOUNTS], ("age", "int"),
    ("compressive_strength", "double"), ("specimen", "struct<shape:string,size_mm:double>"),
    ("status", "string"), ("cast_at", "timestamp"), ("tested_at", "timestamp"),
    ("received_at", "timestamp"), ("notes", "string"),
]

MISSING_COUNTS_SQL = "WITH m AS (" + _union(
    [
        f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*)::BIGINT AS row_count, "
        + (
            f"count_if({inputs.nan_as_null_sql(c)} IS NULL)::BIGINT"
            if t == "double"
            else f"count_if({c} IS NULL)::BIGINT"
        )
        + f" AS null_count FROM strength_tests"
        for c, t in _MISSING_TYPES
    ]
) + ")\nSELECT *, (sum(null_count) OVER ())::BIGINT AS null_total FROM m"

SCALING_HISTOGRAMS_SQL = (
    inputs.CURRENT_TESTS_CTE
    + ", longv AS ("
    + _union([f"SELECT '{f}' AS feature, {f} AS value FROM labf" for f in SCALING_FEATURES])
    + "),"
    + _hist_sql("longv", ["feature"], 30)
    + """,
sst AS (
  SELECT feature, avg(value) AS m, CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS sd,
         min(value) AS mn, max(value) AS mx FROM longv GROUP BY feature
),
sst2 AS (SELECT feature, (mn - m) / sd AS a, (mx - m) / sd AS b FROM sst),
sst3 AS (
  SELECT feature, CASE WHEN a = b THEN a - 0.5 ELSE a END AS slo, CASE WHEN a = b THEN b + 0.5 ELSE b END AS shi
  FROM sst2
)
SELECT 'raw' AS stage, feature, bin::INTEGER AS bin, lower, upper, count FROM hist
UNION ALL
SELECT 'scaled' AS stage, feature, bin::INTEGER AS bin, slo + bin * ((shi - slo) / 30.0) AS lower,
       slo + (bin + 1) * ((shi - slo) / 30.0) AS upper, count
FROM hist JOIN sst3 USING (feature)"""
)

PROFILE_REPORT_SQL = (
    "SELECT 'missing' AS section, item, value FROM ("
    + inputs.CURRENT_TESTS_CTE
    + ", nulls AS ("
    + _union([f"SELECT '{c}' AS item, count_if({c} IS NULL)::DOUBLE AS value FROM cur" for c in _OBS])
    + ") SELECT item, value FROM nulls UNION ALL SELECT 'total', sum(value) FROM nulls)"
    + "\nUNION ALL\nSELECT 'target_correlation', feature, r FROM (" + TARGET_CORRELATIONS_SQL + ")"
    + "\nUNION ALL\nSELECT 'transform_gain', column_name, gain FROM (" + TRANSFORM_GAIN_SQL + ")"
    + "\nUNION ALL\nSELECT 'outliers', column_name, pct_outliers FROM (" + IQR_OUTLIERS_SQL + ") WHERE n_outliers > 0"
    + "\nUNION ALL\nSELECT 'target', item, value FROM (SELECT * FROM ("
    + TARGET_PROFILE_SQL
    + ") UNPIVOT INCLUDE NULLS (value FOR item IN (n, min, max, mean, std, skewness)))"
)
