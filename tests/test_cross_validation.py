"""Splits by counting and cross-validation from merged statistics."""

import numpy as np
import pandas as pd
import pytest
from mixcert.operators import prepare


@pytest.mark.parametrize("few", [10_000, 3])
def test_rows_at_places(spark, monkeypatch, few):
    monkeypatch.setattr(prepare, "FEW", few)
    # Made-up hashes: negative ones, close neighbours and equal ones with different keys.
    hashes = [-(1 << 63), -5, -5, -4, 0, 7, 7, 7, 1 << 40, (1 << 40) + 1, (1 << 63) - 1] + list(range(1000, 1400))
    keys = spark.createDataFrame(list(zip(hashes, range(len(hashes)))), "h long, key long").repartition(3)
    places = [0, 1, 2, 6, 7, 8, 200, len(hashes) - 1]
    assert prepare.rows_at(keys, places) == [sorted(zip(hashes, range(len(hashes))))[p] for p in places]
