"""Feature definitions shared by every job.

The model works on eleven features: the seven mix amounts (kg per m³), the
specimen age in days and three engineered features.  All formulas are plain
Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seven mix amounts, in the order the models use them.
AMOUNTS = [
    "cement",
    "blast_furnace_slag",
    "fly_ash",
    "water",
    "superplasticizer",
    "coarse_aggregate",
    "fine_aggregate",
]
TARGET = "compressive_strength"
# The nine observation columns: features first, then the target.
OBSERVATION_COLUMNS = AMOUNTS + ["age", TARGET]
ENGINEERED = ["log_age", "water_cement_ratio", "scm_fraction"]
# The eleven model features in position order.
FEATURES = AMOUNTS + ["age"] + ENGINEERED
# Guard added to denominators of the ratio features.
RATIO_EPS = 1e-10

# Fixed unit costs per kg used by the certification report.
DEFAULT_UNIT_COSTS = {
    "cement": 1.0,
    "blast_furnace_slag": 0.5,
    "fly_ash": 0.3,
    "water": 0.01,
    "superplasticizer": 5.0,
    "coarse_aggregate": 0.05,
    "fine_aggregate": 0.05,
}


def log_age(age: Column) -> Column:
    """ln(age + 1)."""
    return F.log1p(age.cast("double"))


def water_cement_ratio(water: Column, cement: Column) -> Column:
    """water / (cement + 1e-10); no other guard, so cement 0 gives water × 1e10."""
    return F.try_divide(water, cement + F.lit(RATIO_EPS))


def scm_fraction(slag: Column, ash: Column, cement: Column) -> Column:
    """Share of supplementary binder: (slag + ash) / (cement + slag + ash + 1e-10)."""
    return F.try_divide(slag + ash, cement + slag + ash + F.lit(RATIO_EPS))


def engineered_columns(prefix: str = "") -> dict[str, Column]:
    """The three engineered features computed from (optionally prefixed) raw columns."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return {
        "log_age": log_age(c("age")),
        "water_cement_ratio": water_cement_ratio(c("water"), c("cement")),
        "scm_fraction": scm_fraction(c("blast_furnace_slag"), c("fly_ash"), c("cement")),
    }


def with_features(df: DataFrame) -> DataFrame:
    """Append log_age, water_cement_ratio and scm_fraction."""
    return df.withColumns(engineered_columns())


def feature_columns(prefix: str = "") -> dict[str, Column]:
    """All eleven features as Columns, keyed by name, in position order."""
    cols = {name: F.col(prefix + name).cast("double") for name in AMOUNTS}
    cols["age"] = F.col(prefix + "age").cast("double")
    cols.update(engineered_columns(prefix))
    return cols


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by null, so NaN never compares as a value (Spark orders NaN above
    every number, which would let a broken row pass a threshold)."""
    return df.withColumns(
        {c: F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)) for c in columns}
    )


def linear_cost(unit_costs: dict[str, float] | None = None, prefix: str = "") -> Column:
    """Σ unit cost × amount over the priced amounts; null when any used amount is null."""
    costs = unit_costs or DEFAULT_UNIT_COSTS
    total = None
    for name in AMOUNTS:
        if name in costs:
            term = F.col(prefix + name) * F.lit(float(costs[name]))
            total = term if total is None else total + term
    return total


def all_present(columns: list[str]) -> Column:
    """True when every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
