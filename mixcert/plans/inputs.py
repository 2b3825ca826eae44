"""Loading the project tables from a data folder, with the cleaning every job
shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mixcert.session import fanout_partitions, table_path
from mixcert.sources import candidates as cand_src
from mixcert.sources import lab_feed, saved_models


def raw_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_feed.read_strength_tests(spark, table_path(data_dir, "strength_tests"))


def current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return lab_feed.current_tests(raw_tests(spark, data_dir), columns)


def labelled(
    spark: SparkSession, data_dir: str, extra: list[str] | None = None, spread: bool = False
) -> DataFrame:
    """Labelled current tests; ``spread`` hash-partitions the feed on test_id
    over all cores before cleaning, so the cleaning aggregate and the per-row
    scoring after it share one shuffle.  With text columns the cleaning deals
    the rows out itself."""
    raw = raw_tests(spark, data_dir)
    if spread and not any(raw.schema[c].dataType == T.StringType() for c in extra or []):
        raw = raw.repartition(fanout_partitions(spark), "test_id")
    return lab_feed.labelled_tests(raw, extra)


def candidates(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    raw = cand_src.read_candidates(spark, table_path(data_dir, "mix_candidates"))
    return cand_src.distinct_candidates(raw, fanout_partitions(spark) if spread else None)


def saved_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    draws = saved_models.read_posterior_draws(spark, table_path(data_dir, "posterior_draws"))
    scalers = saved_models.read_model_scalers(spark, table_path(data_dir, "model_scalers"))
    return draws, scalers


def plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return cand_src.read_plants(spark, table_path(data_dir, "plants"))


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cand_src.read_prices(spark, table_path(data_dir, "ingredient_prices"))


def chain_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_models.read_chain_traces(spark, table_path(data_dir, "chain_traces"))


def nan_as_null_sql(c: str) -> str:
    """NaN → NULL in DuckDB.  The test is on the text form because DuckDB folds
    ``isnan`` using Parquet column statistics, which leave NaN out."""
    return f"CASE WHEN {c}::VARCHAR ILIKE '%nan%' THEN NULL ELSE {c} END"


def _clean(c: str) -> str:
    return f"{nan_as_null_sql(c)} AS {c}"


# Reference SQL (DuckDB, tables as views under their names): the current
# tests and the labelled rows that most jobs start from, plus the eleven
# features.  Query-level reference SQL appends its own SELECT to this prefix.
CURRENT_TESTS_CTE = f"""
WITH latest AS (
  SELECT * FROM strength_tests
  QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY received_at DESC) = 1
),
cur AS (
  SELECT test_id, batch_id,
         upper(regexp_replace(mix_code, '^\\s+|\\s+$', '', 'g')) AS mix_code,
         plant_code, lab_code,
         {_clean('cement')}, {_clean('blast_furnace_slag')}, {_clean('fly_ash')}, {_clean('water')},
         {_clean('superplasticizer')}, {_clean('coarse_aggregate')}, {_clean('fine_aggregate')},
         age, {_clean('compressive_strength')}, status, tested_at, received_at
  FROM latest WHERE status <> 'void'
),
lab AS (
  SELECT * FROM cur
  WHERE cement IS NOT NULL AND blast_furnace_slag IS NOT NULL AND fly_ash IS NOT NULL
    AND water IS NOT NULL AND superplasticizer IS NOT NULL AND coarse_aggregate IS NOT NULL
    AND fine_aggregate IS NOT NULL AND age IS NOT NULL AND compressive_strength IS NOT NULL
),
labf AS (
  SELECT *, ln(age + 1.0) AS log_age,
         water / (cement + 1e-10) AS water_cement_ratio,
         (blast_furnace_slag + fly_ash) / (cement + blast_furnace_slag + fly_ash + 1e-10) AS scm_fraction
  FROM lab
)
"""
