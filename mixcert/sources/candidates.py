"""Candidate mixes waiting for certification, and the plant and price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcert.functions.features import AMOUNTS, nan_to_null

MIX_CANDIDATES_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", T.LongType()),
        T.StructField("plant_code", T.StringType()),
        T.StructField("mix_code", T.StringType()),
        *[T.StructField(a, T.DoubleType()) for a in AMOUNTS],
        T.StructField("age", T.IntegerType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("proposed_at", T.TimestampType()),
        T.StructField("submitted_by", T.StringType()),
    ]
)

PLANTS_SCHEMA = T.StructType(
    [
        T.StructField("plant_code", T.StringType()),
        T.StructField("plant_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("commissioned_on", T.DateType()),
        T.StructField("capacity_m3_per_hour", T.DoubleType()),
    ]
)

PRICES_SCHEMA = T.StructType(
    [
        T.StructField("price_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("ingredient", T.StringType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("valid_from", T.DateType()),
    ]
)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MIX_CANDIDATES_SCHEMA).parquet(path)


def distinct_candidates(raw: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """One row per candidate_id (rows sharing an id are copies), NaN amounts as
    null.  With ``n_partitions`` the result is hash-partitioned on candidate_id
    into exactly that many partitions, which later per-candidate aggregates
    reuse without another shuffle."""
    df = raw
    if n_partitions:
        df = df.repartition(n_partitions, "candidate_id")
    df = df.dropDuplicates(["candidate_id"])
    return nan_to_null(df, AMOUNTS)


def read_plants(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PLANTS_SCHEMA).parquet(path)


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRICES_SCHEMA).parquet(path)


def candidate_features_complete() -> "F.Column":
    cond = F.col("age").isNotNull()
    for a in AMOUNTS:
        cond = cond & F.col(a).isNotNull()
    return cond
