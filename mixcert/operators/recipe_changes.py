"""The cheapest certified version of a mix when each amount may change a little."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mixcert.functions.features import AMOUNTS, DEFAULT_UNIT_COSTS, RATIO_EPS
from mixcert.operators.decision import DEFAULT_S_MIN, Z_95
from mixcert.operators.linear_moments import LinearMoments
from mixcert.session import ship_package

_AT_ONCE = 16  # mixes whose versions are held in memory together


def lower_bounds(amounts: np.ndarray, age: np.ndarray, model: LinearMoments, z: float = Z_95) -> np.ndarray:
    """Mean minus ``z`` standard deviations of the predicted strength, per row of amounts."""
    cement, slag, ash, water = amounts[:, :4].T
    binder = slag + ash
    features = [*amounts.T, age, np.log1p(age), water / (cement + RATIO_EPS), binder / (cement + binder + RATIO_EPS)]
    a = np.ones((len(amounts), len(features) + 1))
    for k, f in enumerate(features):
        a[:, k + 1] = (f - model.center[k]) / model.scale[k]
    spread = np.maximum((a @ model.cov * a).sum(axis=1), 0)
    return a @ model.mean - z * np.sqrt(spread + model.noise)


def cheapest_changes(
    rows: DataFrame, key: str, model: LinearMoments, factors: tuple[float, ...] = (0.95, 1.0, 1.05),
    s_min: float = DEFAULT_S_MIN, unit_costs: dict[str, float] | None = None,
) -> DataFrame:
    """Per mix, the cheapest recipe whose lower bound of strength reaches ``s_min``, among all combinations of its
    amounts times ``factors`` (1 among them).

    ``rows`` has ``key``, the seven amounts and ``age`` without nulls. Returns whether the mix itself is approved, its
    cost, and cost, lower bound and amounts of the best recipe (null if none is certified). Of equal costs, to six
    decimals, the higher lower bound wins."""
    ship_package(rows.sparkSession)
    prices = unit_costs or DEFAULT_UNIT_COSTS
    price = np.array([prices.get(a, 0.0) for a in AMOUNTS])
    grid = np.array(list(product(factors, repeat=len(AMOUNTS))))
    same = int(np.flatnonzero((grid == 1).all(axis=1))[0])
    results = ["base_cost", "best_cost", "best_lower_bound", *AMOUNTS]
    schema = T.StructType(
        [rows.schema[key], T.StructField("base_approved", T.BooleanType()), *[T.StructField(c, T.DoubleType()) for c in results]]
    )

    def search(batches):
        for pdf in batches:
            for at in range(0, len(pdf), _AT_ONCE):
                part = pdf.iloc[at : at + _AT_ONCE]
                recipes = part[AMOUNTS].to_numpy(float)[:, None] * grid
                age = np.repeat(part["age"].to_numpy(float), len(grid))
                lower = lower_bounds(recipes.reshape(-1, len(AMOUNTS)), age, model).reshape(len(part), -1)
                cost = recipes @ price
                allowed = np.where(lower >= s_min, np.round(cost, 6), np.inf)
                least = allowed.min(axis=1)
                best = np.where(allowed == least[:, None], lower, -np.inf).argmax(axis=1)
                each, none = np.arange(len(part)), np.isinf(least)
                found = np.column_stack([cost[each, best], lower[each, best], recipes[each, best]])
                found[none] = np.nan  # null in Spark
                base = {key: part[key].to_numpy(), "base_approved": lower[:, same] >= s_min, "base_cost": cost[:, same]}
                yield pd.DataFrame(base).join(pd.DataFrame(found, columns=results[1:]))

    return rows.select(key, *AMOUNTS, "age").mapInPandas(search, schema)
