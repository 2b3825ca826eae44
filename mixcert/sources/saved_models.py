"""Saved Bayesian linear models: joint posterior draws and the feature scaler.

A saved model is two tables: ``posterior_draws`` (model, chain, draw, alpha,
beta array, sigma, tau) and ``model_scalers`` (model, position, feature,
center, scale).  A draw's mean strength for a row is
``alpha + Σ beta[j]·(x_j − center_j)/scale_j`` over the scaler's features in
position order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTERIOR_DRAWS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("chain", T.IntegerType()),
        T.StructField("draw", T.IntegerType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("beta", T.ArrayType(T.DoubleType())),
        T.StructField("sigma", T.DoubleType()),
        T.StructField("tau", T.DoubleType()),
    ]
)

MODEL_SCALERS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)

CHAIN_TRACES_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("chain", T.IntegerType()),
        T.StructField("draw", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def read_posterior_draws(spark: SparkSession, path: str) -> DataFrame:
    """Posterior draws; a saved model holds each (model, chain, draw) once."""
    return spark.read.schema(POSTERIOR_DRAWS_SCHEMA).parquet(path)


def read_model_scalers(spark: SparkSession, path: str) -> DataFrame:
    """Scaler rows; a saved model holds each (model, position) once."""
    return spark.read.schema(MODEL_SCALERS_SCHEMA).parquet(path)


def read_chain_traces(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHAIN_TRACES_SCHEMA).parquet(path)


def write_model_tables(draws: DataFrame, scalers: DataFrame, root: str) -> tuple[str, str]:
    """Save a model as two Parquet tables under ``root``, replacing earlier ones."""
    draws_path = root.rstrip("/") + "/posterior_draws"
    scalers_path = root.rstrip("/") + "/model_scalers"
    draws.select(*POSTERIOR_DRAWS_SCHEMA.fieldNames()).write.mode("overwrite").partitionBy(
        "model"
    ).parquet(draws_path)
    scalers.select(*MODEL_SCALERS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(scalers_path)
    return draws_path, scalers_path


def read_model_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Reload a model saved by :func:`write_model_tables`."""
    draws = spark.read.parquet(root.rstrip("/") + "/posterior_draws").select(
        *POSTERIOR_DRAWS_SCHEMA.fieldNames()
    )
    scalers = spark.read.schema(MODEL_SCALERS_SCHEMA).parquet(root.rstrip("/") + "/model_scalers")
    return draws, scalers
