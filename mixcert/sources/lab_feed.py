"""The laboratory feed of specimen results and its cleaning.

The feed repeats rows (resends), sends corrections as a later receipt of the
same ``test_id`` and voids results.  The *current* table keeps, per
``test_id``, the version with the latest ``received_at`` and drops the id when
that version is void.  For columns of fixed width this is a hash aggregate keyed
on ``test_id``; only text columns make Spark sort, and then once, after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcert.functions.features import AMOUNTS, OBSERVATION_COLUMNS, nan_to_null

SPECIMEN_TYPE = T.StructType(
    [T.StructField("shape", T.StringType()), T.StructField("size_mm", T.DoubleType())]
)

STRENGTH_TESTS_SCHEMA = T.StructType(
    [
        T.StructField("test_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("mix_code", T.StringType()),
        T.StructField("plant_code", T.StringType()),
        T.StructField("lab_code", T.StringType()),
        *[T.StructField(a, T.DoubleType()) for a in AMOUNTS],
        T.StructField("age", T.IntegerType()),
        T.StructField("compressive_strength", T.DoubleType()),
        T.StructField("specimen", SPECIMEN_TYPE),
        T.StructField("status", T.StringType()),
        T.StructField("cast_at", T.TimestampType()),
        T.StructField("tested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)

# Columns of the current table, in output order.
CURRENT_COLUMNS = [
    "test_id",
    "batch_id",
    "mix_code",
    "plant_code",
    "lab_code",
    *AMOUNTS,
    "age",
    "compressive_strength",
    "status",
    "tested_at",
    "received_at",
]
DOUBLE_COLUMNS = AMOUNTS + ["compressive_strength"]
STATUSES = ("final", "corrected", "void")
# Fields a feed row must carry to be usable at all.
REQUIRED_FIELDS = ["test_id", "batch_id", "plant_code", "lab_code", "status", "received_at", "tested_at"]


def read_strength_tests(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw feed with its declared schema (never inferred)."""
    return spark.read.schema(STRENGTH_TESTS_SCHEMA).parquet(path)


def normalise_mix_code(c: Column) -> Column:
    """Trim white space and upper-case; null stays null."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def schema_violation(df: DataFrame) -> Column:
    """Reason a feed row cannot be used, or null when it is valid."""
    reason = F.lit(None).cast("string")
    for name in reversed(REQUIRED_FIELDS):
        reason = F.when(F.col(name).isNull(), F.lit(f"missing {name}")).otherwise(reason)
    return F.when(
        F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES),
        F.concat(F.lit("unknown status "), F.col("status")),
    ).otherwise(reason)


def _latest(raw: DataFrame, cols: list[str]) -> DataFrame:
    """The given columns of each test_id's latest receipt."""
    if any(isinstance(raw.schema[c].dataType, (T.StringType, T.StructType)) for c in cols):
        latest = F.max_by(F.struct(*cols), "received_at").alias("_v")
        return raw.repartition("test_id").groupBy("test_id").agg(latest).select("test_id", "_v.*")
    return raw.groupBy("test_id").agg(*[F.max_by(c, "received_at").alias(c) for c in cols])


def latest_versions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per test_id the version with the latest received_at (void included).

    Exact resends share (test_id, received_at) and are identical, so which copy
    wins does not matter.  ``columns`` limits the carried columns, so wide
    text columns never enter the aggregation buffer.  Few rows repeat, so
    combining text rows before the shuffle would sort them twice for nothing.
    """
    cols = [c for c in (columns or CURRENT_COLUMNS) if c != "test_id"]
    if "received_at" not in cols:
        cols.append("received_at")
    if "status" not in cols:
        cols.append("status")
    return _latest(raw, cols)


def current_tests(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current specimen results: latest version per test_id, void dropped,
    NaN read as null, mix_code normalised."""
    wanted = list(columns or CURRENT_COLUMNS)
    if "status" in wanted:
        cur = latest_versions(raw, wanted).where(F.col("status") != "void")
    else:
        raw = raw.withColumn("_void", F.col("status") == "void")
        cur = _latest(raw, [*(c for c in wanted if c != "test_id"), "_void"]).where(~F.col("_void"))
    cur = nan_to_null(cur, [c for c in DOUBLE_COLUMNS if c in cur.columns])
    if "mix_code" in cur.columns:
        cur = cur.withColumn("mix_code", normalise_mix_code(F.col("mix_code")))
    return cur.select(*wanted)


def labelled_tests(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Current tests whose seven amounts, age and strength are all present."""
    cols = list(dict.fromkeys(["test_id", *(extra or []), *OBSERVATION_COLUMNS]))
    cur = current_tests(raw, cols)
    cond = F.lit(True)
    for c in OBSERVATION_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cur.where(cond)


def observations(raw: DataFrame) -> DataFrame:
    """Every stored row in the nine-column layout, keyed by row_id = test_id."""
    missing = [c for c in OBSERVATION_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"source lacks observation columns: {missing}")
    out = raw.select(F.col("test_id").alias("row_id"), *OBSERVATION_COLUMNS)
    return nan_to_null(out, DOUBLE_COLUMNS)
