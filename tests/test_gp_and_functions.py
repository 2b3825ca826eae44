"""Sparse GP against the exact GP, and the Column building blocks."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mixcert.functions.features import engineered_columns
from mixcert.functions.normal import normal_cdf, normal_ppf, np_normal_cdf, np_normal_ppf
from mixcert.functions.randomness import keyed_normal, keyed_uniform
from mixcert.operators.histogram import histogram


def test_normal_functions():
    xs = np.linspace(-6, 6, 121)
    exact = np.array([0.5 * math.erfc(-x / math.sqrt(2)) for x in xs])
    assert np.max(np.abs(np_normal_cdf(xs) - exact)) < 1e-7
    ps = np.array([1e-6, 0.01, 0.025, 0.3, 0.5, 0.9, 0.975, 0.999999])
    back = np.array([0.5 * math.erfc(-z / math.sqrt(2)) for z in np_normal_ppf(ps)])
    np.testing.assert_allclose(back, ps, rtol=1e-9)


def test_normal_columns(spark):
    pdf = pd.DataFrame({"x": [-3.0, -0.5, 0.0, 1.6448536, 4.0], "p": [0.001, 0.2, 0.5, 0.95, 0.99]})
    got = spark.createDataFrame(pdf).select(normal_cdf(F.col("x")).alias("c"), normal_ppf(F.col("p")).alias("q")).toPandas()
    np.testing.assert_allclose(got.c, [0.5 * math.erfc(-x / math.sqrt(2)) for x in pdf.x], atol=1e-7)
    np.testing.assert_allclose(got.q, np_normal_ppf(pdf.p.to_numpy()), rtol=1e-8)
    assert got.c[3] == pytest.approx(0.95, abs=1e-7)


def test_keyed_random_numbers_ignore_partitioning(spark):
    df = spark.range(0, 5000)
    a = df.select("id", keyed_uniform(42, "u", F.col("id")).alias("u"), keyed_normal(42, "z", F.col("id")).alias("z"))
    b = df.repartition(7).select("id", keyed_uniform(42, "u", F.col("id")).alias("u"), keyed_normal(42, "z", F.col("id")).alias("z"))
    pa, pb = a.toPandas().sort_values("id"), b.toPandas().sort_values("id")
    np.testing.assert_array_equal(pa.u.to_numpy(), pb.u.to_numpy())
    assert pa.u.between(0, 1, inclusive="neither").all()
    assert abs(pa.z.mean()) < 0.05 and abs(pa.z.std() - 1) < 0.05


def test_engineered_features_example(spark):
    row = spark.createDataFrame(
        [(266.0, 114.0, 0.0, 228.0, 365)], "cement double, blast_furnace_slag double, fly_ash double, water double, age int"
    )
    got = row.select(*[v.alias(k) for k, v in engineered_columns().items()]).first()
    assert got.log_age == pytest.approx(5.902633, abs=1e-6)
    assert got.water_cement_ratio == pytest.approx(0.857143, abs=1e-6)
    assert got.scm_fraction == pytest.approx(0.300000, abs=1e-6)
    zero = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 180.0, 28)], "cement double, blast_furnace_slag double, fly_ash double, water double, age int"
    ).select(*[v.alias(k) for k, v in engineered_columns().items()]).first()
    assert zero.water_cement_ratio == pytest.approx(180.0 * 1e10) and zero.scm_fraction == 0.0


def test_histogram_does_not_move_its_values(spark):
    """Values are counted where they are; with joins by shuffle, one task would receive a whole group."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counted = histogram(spark.range(100).selectExpr("id % 2 AS g", "id AS v"), ["g"], "v", 3)
        plan = counted._jdf.queryExecution().executedPlan().toString()
        assert counted.groupBy().sum("count").first()[0] == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("BroadcastExchange") == 1


def test_histogram_edges(spark):
    # Made-up values: one column with its maximum on the last edge, one constant.
    pdf = pd.DataFrame({"g": ["a"] * 4 + ["k"] * 3, "v": [0.0, 1.0, 2.0, 3.0, 5.0, 5.0, 5.0]})
    got = histogram(spark.createDataFrame(pdf), ["g"], "v", 3).toPandas().sort_values(["g", "bin"])
    a = got[got.g == "a"]
    assert a["count"].tolist() == [1, 1, 2] and a.lower.iloc[0] == 0.0 and a.upper.iloc[-1] == 3.0
    k = got[got.g == "k"]
    assert k.lower.iloc[0] == 4.5 and k.upper.iloc[-1] == pytest.approx(5.5) and k["count"].sum() == 3
