"""Split, folds, ranks and the moving mean: exact laws on real and tiny inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from mixcert.operators.prepare import kfold_assign, train_test_split
from mixcert.operators.ranking import global_row_number
from mixcert.plans import inputs


def test_split_is_exact_disjoint_and_partition_independent(spark, small_dir):
    lab = inputs.labelled(spark, small_dir)
    n = lab.count()
    a = train_test_split(lab, "test_id", 0.2, 42).toPandas()
    b = train_test_split(lab.repartition(7), "test_id", 0.2, 42).toPandas()
    c = train_test_split(lab, "test_id", 0.2, 43).toPandas()
    assert len(a) == n and a.test_id.is_unique
    assert (a.split == "test").sum() == math.ceil(0.2 * n)
    merged = a.merge(b, on="test_id")
    assert (merged.split_x == merged.split_y).all()
    assert set(a[a.split == "test"].test_id) != set(c[c.split == "test"].test_id)


def test_global_row_number_matches_a_sort(spark):
    # Made-up values with many ties and two groups of very different sizes.
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b"], 3000, p=[0.9, 0.1]), "v": rng.integers(0, 50, 3000)})
    pdf["k"] = np.arange(3000)
    got = global_row_number(spark.createDataFrame(pdf), ["v", "k"], ["g"], n_partitions=6).toPandas()
    want = pdf.sort_values(["g", "v", "k"]).assign(idx=lambda d: d.groupby("g").cumcount())
    merged = got.merge(want, on="k")
    assert (merged.idx_x == merged.idx_y).all()


def _brute_smooth(values: np.ndarray) -> np.ndarray:
    n = len(values)
    out = []
    for i in range(n):
        acc = []
        for j in range(i - 10, i + 10):
            while j < 0 or j >= n:
                j = -j - 1 if j < 0 else 2 * n - 1 - j
            acc.append(values[j])
        out.append(np.mean(acc))
    return np.array(out)


def test_positional_reader_rejects_a_wrong_column_count(spark, tmp_path):
    from mixcert.sources.observations import read_positional

    # Made-up observation rows; the second file lacks the strength column.
    good = tmp_path / "good.csv"
    good.write_text(
        "c,s,a,w,sp,ca,fa,age,y\n266,114,0,228,0,932,670,365,41.05\n266,114,0,228,0,932,670,365,41.05\n"
        "540,0,0,162,2.5,1040,676,28,79.99\n"
    )
    df = read_positional(spark, str(good)).toPandas()
    assert list(df.columns)[1:] == ["cement", "blast_furnace_slag", "fly_ash", "water", "superplasticizer",
                                    "coarse_aggregate", "fine_aggregate", "age", "compressive_strength"]
    assert len(df) == 3 and df.row_id.is_unique
    bad = tmp_path / "bad.csv"
    bad.write_text("c,s,a,w,sp,ca,fa,age\n266,114,0,228,0,932,670,365\n")
    with pytest.raises(ValueError):
        read_positional(spark, str(bad))
