"""Observation files in the nine-column positional layout (seven amounts, age,
strength), as CSV or Parquet.  Columns are named by position; a file with any
other number of columns is rejected before a row is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcert.functions.features import AMOUNTS, OBSERVATION_COLUMNS, nan_to_null
from mixcert.operators.ranking import global_row_number

OBSERVATION_SCHEMA = T.StructType(
    [*[T.StructField(a, T.DoubleType()) for a in AMOUNTS],
     T.StructField("age", T.IntegerType()),
     T.StructField("compressive_strength", T.DoubleType())]
)


def read_positional(spark: SparkSession, path: str, fmt: str = "csv", header: bool = True) -> DataFrame:
    """Nine columns renamed by position and typed by the declared schema, with
    a unique row_id."""
    if fmt == "csv":
        probe = spark.read.option("header", header).csv(path)
        if len(probe.columns) != len(OBSERVATION_COLUMNS):
            raise ValueError(f"expected {len(OBSERVATION_COLUMNS)} columns, found {len(probe.columns)}")
        df = (
            spark.read.schema(OBSERVATION_SCHEMA)
            .option("header", header)
            .option("mode", "FAILFAST")
            .option("enforceSchema", True)
            .csv(path)
        )
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
        if len(raw.columns) != len(OBSERVATION_COLUMNS):
            raise ValueError(f"expected {len(OBSERVATION_COLUMNS)} columns, found {len(raw.columns)}")
        df = raw.toDF(*OBSERVATION_COLUMNS).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields]
        )
    else:
        raise ValueError(f"unsupported format {fmt}")
    df = nan_to_null(df, AMOUNTS + ["compressive_strength"])
    # Rows carry no key and may repeat: number them in content-hash order.
    # Identical rows are interchangeable, so the result is the same as a set
    # on every run, and the numbering is a distributed range sort.
    hashed = df.withColumn("_h", F.xxhash64(*OBSERVATION_COLUMNS))
    ranked = global_row_number(hashed, ["_h"], out_col="row_id")
    return ranked.select("row_id", *OBSERVATION_COLUMNS)
