"""Reliability-based certification and its sensitivity analyses.

A row is certified when P(strength ≥ s_min) ≥ p_target under the predictive
distribution.  Reliability is the average over the posterior draws of
Φ((mu_d − s_min)/sigma_d); every threshold of a sweep is evaluated in the same
fan-out pass, and perturbation scenarios share the same draws, so differences
between scenarios carry no sampling noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcert.functions.features import AMOUNTS, linear_cost
from mixcert.functions.normal import Z_95, normal_cdf
from mixcert.operators import scoring
from mixcert.operators.histogram import histogram
from mixcert.operators.scorers import Change, Scorer

DEFAULT_S_MIN = 35.0
DEFAULT_P_TARGET = 0.95
SWEEP_S_MIN = [30.0, 35.0, 40.0]
SWEEP_P_TARGET = [0.90, 0.95, 0.99]
PERTURBATION = 0.05


def complete_features() -> Column:
    cond = F.col("age").isNotNull()
    for a in AMOUNTS:
        cond = cond & F.col(a).isNotNull()
    return cond


def reliability_scores(
    rows: DataFrame,
    key: str,
    draws: DataFrame,
    scalers: DataFrame,
    thresholds: list[float],
    carry: list[str] | None = None,
    n_keep: int | None = None,
    seed: int = 42,
    tables: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Per (key, model): pred_mean, pred_std and rel_<i> = P(strength ≥
    thresholds[i]) for each threshold.  ``rows`` should be hash-partitioned on
    ``key`` so the per-row aggregate after the fan-out reuses that layout.
    ``tables`` are the models' scoring tables, if they exist already."""
    carry = list(carry or [])
    summary, thinned = tables or scoring.scoring_tables(draws, scalers, n_keep, seed)
    rz = scoring.with_predictive_moments(
        scoring.standardise_for_models(rows, summary, keep=[key, *carry])
    )
    return scoring.mixture_stats(
        rz,
        thinned,
        keep=[key, "model", "pred_mean", "pred_std", *carry],
        exceed={f"rel_{i}": float(t) for i, t in enumerate(thresholds)},
    )


def certify(
    candidates: DataFrame,
    draws: DataFrame,
    scalers: DataFrame,
    key: str = "candidate_id",
    s_min: float = DEFAULT_S_MIN,
    p_target: float = DEFAULT_P_TARGET,
    unit_cost: Column | None = None,
    carry: list[str] | None = None,
    n_keep: int | None = None,
    seed: int = 42,
    tables: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Decision table: reliability_prob, cost, approved, expected_strength and
    strength_std per (model, key).  Incomplete rows get null numbers and are
    never approved."""
    carry = list(carry or [])
    cost = unit_cost if unit_cost is not None else linear_cost()
    rows = candidates.withColumn("_complete", complete_features()).withColumn(
        "cost", F.when(F.col("_complete"), cost)
    )
    scored = reliability_scores(
        rows, key, draws, scalers, [s_min], carry=["cost", "_complete", *carry], n_keep=n_keep, seed=seed, tables=tables
    )
    ok = F.col("_complete")
    return scored.select(
        "model",
        key,
        F.when(ok, F.col("rel_0")).alias("reliability_prob"),
        F.col("cost"),
        F.coalesce(ok & (F.col("rel_0") >= F.lit(p_target)), F.lit(False)).alias("approved"),
        F.when(ok, F.col("pred_mean")).alias("expected_strength"),
        F.when(ok, F.col("pred_std")).alias("strength_std"),
        *carry,
    )


def certify_normal(
    candidates: DataFrame,
    draws: DataFrame,
    scalers: DataFrame,
    key: str = "candidate_id",
    s_min: float = DEFAULT_S_MIN,
    z: float = Z_95,
    carry: list[str] | None = None,
) -> DataFrame:
    """Normal-approximation rule without any fan-out: approve when
    mean − z·std ≥ s_min, using the exact mixture mean and sd."""
    carry = list(carry or [])
    summary, _ = scoring.scoring_tables(draws, scalers, 0)
    rows = candidates.withColumn("_complete", complete_features())
    rz = scoring.with_predictive_moments(
        scoring.standardise_for_models(rows, summary, keep=[key, "_complete", *carry])
    )
    ok = F.col("_complete")
    mean = F.when(ok, F.col("pred_mean"))
    std = F.when(ok, F.col("pred_std"))
    lower = mean - F.lit(z) * std
    return rz.select(
        "model",
        key,
        mean.alias("mean"),
        std.alias("std"),
        lower.alias("lower_bound"),
        F.coalesce(lower >= F.lit(s_min), F.lit(False)).alias("approved"),
        *carry,
    )


def approval_summary(decisions: DataFrame) -> DataFrame:
    """Per model: certified count, total, rate and mean and median reliability.
    The median is a bounded-memory approximate quantile (rank error 1e-4)."""
    rel = F.col("reliability_prob")
    return (
        decisions.where(rel.isNotNull())
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("n_total"),
            F.count_if(F.col("approved")).alias("n_approved"),
            F.avg(rel).alias("mean_reliability"),
            F.percentile_approx(rel, 0.5, 10000).alias("median_reliability"),
        )
        .select(
            "model",
            "n_total",
            "n_approved",
            (F.col("n_approved") / F.col("n_total")).alias("approval_rate"),
            "mean_reliability",
            "median_reliability",
        )
    )


def reliability_histogram(decisions: DataFrame, n_bins: int = 30) -> DataFrame:
    return histogram(decisions, ["model"], "reliability_prob", n_bins)


def decision_partition(decisions: DataFrame) -> DataFrame:
    """Approved and rejected rows per model with the size of their group.  The
    group sizes are a grouped count joined back (at most two rows per model)."""
    d = decisions.where(F.col("reliability_prob").isNotNull())
    counts = d.groupBy("model", "approved").agg(F.count(F.lit(1)).alias("group_count"))
    return d.join(F.broadcast(counts), ["model", "approved"]).select(
        "model",
        "candidate_id",
        "approved",
        "group_count",
        "expected_strength",
        "strength_std",
        "reliability_prob",
    )


def threshold_sweep(
    candidates: DataFrame,
    draws: DataFrame,
    scalers: DataFrame,
    models: tuple[str, str] = ("blr_hier", "blr_flat"),
    s_mins: list[float] | None = None,
    p_targets: list[float] | None = None,
    key: str = "candidate_id",
    n_keep: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Approval rates of two models and their agreement on an s_min × p_target
    grid; every s_min is scored in one fan-out pass."""
    s_mins = s_mins or SWEEP_S_MIN
    p_targets = p_targets or SWEEP_P_TARGET
    rows = candidates.where(complete_features())
    scored = reliability_scores(rows, key, draws, scalers, s_mins, n_keep=n_keep, seed=seed)
    first, second = models
    per_row = scored.groupBy(key).agg(
        *[
            F.max(F.when(F.col("model") == m, F.col(f"rel_{i}"))).alias(f"{tag}_{i}")
            for i in range(len(s_mins))
            for m, tag in ((first, "a"), (second, "b"))
        ]
    )
    aggs = []
    for i, _ in enumerate(s_mins):
        for j, p in enumerate(p_targets):
            a = F.col(f"a_{i}") >= F.lit(p)
            b = F.col(f"b_{i}") >= F.lit(p)
            aggs += [
                F.avg(a.cast("double")).alias(f"ha_{i}_{j}"),
                F.avg(b.cast("double")).alias(f"fa_{i}_{j}"),
                F.avg((a == b).cast("double")).alias(f"ag_{i}_{j}"),
            ]
    totals = per_row.agg(*aggs)
    cells = [
        F.struct(
            F.lit(float(s)).alias("s_min"),
            F.lit(float(p)).alias("p_target"),
            F.col(f"ha_{i}_{j}").alias("hier_approval_rate"),
            F.col(f"fa_{i}_{j}").alias("flat_approval_rate"),
            F.col(f"ag_{i}_{j}").alias("decision_agreement"),
        )
        for i, s in enumerate(s_mins)
        for j, p in enumerate(p_targets)
    ]
    return totals.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def approval_rates(
    scored: DataFrame, s_mins: list[float] | None = None, p_targets: list[float] | None = None
) -> DataFrame:
    """Approval rate of every model at each threshold and target probability, from
    rows with ``model`` and rel_<i> = P(strength ≥ s_mins[i]); one aggregate."""
    s_mins, p_targets = s_mins or SWEEP_S_MIN, p_targets or SWEEP_P_TARGET
    grid = [(i, s, p) for i, s in enumerate(s_mins) for p in p_targets]
    rates = [F.avg((F.col(f"rel_{i}") >= p).cast("double")).alias(f"_r{n}") for n, (i, _, p) in enumerate(grid)]
    cells = [
        F.struct(F.lit(s).alias("s_min"), F.lit(p).alias("p_target"), F.col(f"_r{n}").alias("approval_rate"))
        for n, (_, s, p) in enumerate(grid)
    ]
    return scored.groupBy("model").agg(*rates).select("model", F.inline(F.array(*cells)))


def threshold_matrix(
    sweep: DataFrame,
    models: tuple[str, str] = ("blr_hier", "blr_flat"),
    s_mins: list[float] | None = None,
    p_targets: list[float] | None = None,
) -> DataFrame:
    """The sweep as one p_target × s_min matrix of approval rates per model;
    a missing cell is 0."""
    s_mins = s_mins or SWEEP_S_MIN
    p_targets = p_targets or SWEEP_P_TARGET
    long = sweep.select(
        "s_min",
        "p_target",
        F.explode(
            F.array(
                F.struct(F.lit(models[0]).alias("model"), F.col("hier_approval_rate").alias("rate")),
                F.struct(F.lit(models[1]).alias("model"), F.col("flat_approval_rate").alias("rate")),
            )
        ).alias("c"),
    ).select("c.model", "p_target", "s_min", "c.rate")
    spark = sweep.sparkSession
    grid = spark.createDataFrame(
        [(m, float(p)) for m in models for p in p_targets], "model string, p_target double"
    )
    wide = long.groupBy("model", "p_target").agg(
        *[
            F.max(F.when(F.col("s_min") == F.lit(float(s)), F.col("rate"))).alias(f"s{int(s)}")
            for s in s_mins
        ]
    )
    names = [f"s{int(s)}" for s in s_mins]
    return (
        grid.join(wide, ["model", "p_target"], "left")
        .select("model", "p_target", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names])
    )



def input_sensitivity(
    candidates: DataFrame,
    scorer: Scorer,
    perturbation: float = PERTURBATION,
    s_min: float = DEFAULT_S_MIN,
    key: str = "candidate_id",
) -> DataFrame:
    """Change in reliability when one amount is scaled by 1 ± ``perturbation``, per model of the scorer.

    The scorer returns all versions of a recipe in one row, so candidates are never multiplied or joined."""
    changes = [Change(a, 1.0 + sign * perturbation) for a in AMOUNTS for sign in (1, -1)]
    rows = candidates.where(complete_features()).select(key, *AMOUNTS, "age")
    scored = scorer.reliabilities(rows, key, s_min, changes)
    change = {j: F.col(f"changed_{j}") - F.col("base") for j in range(len(changes))}
    stats = scored.groupBy("model").agg(
        *[
            agg(change[j]).alias(f"{name}_{j}")
            for j in range(len(changes))
            for name, agg in (("mean", F.avg), ("std", F.stddev_pop), ("max", F.max), ("min", F.min))
        ]
    )
    cells = [
        F.struct(
            F.lit(c.amount).alias("ingredient"),
            F.lit("increase" if c.factor > 1 else "decrease").alias("direction"),
            F.lit(100.0 * perturbation * (1 if c.factor > 1 else -1)).alias("perturbation_pct"),
            *[F.col(f"{name}_{j}").alias(f"{name}_change") for name in ("mean", "std", "max", "min")],
        )
        for j, c in enumerate(changes)
    ]
    return stats.select("model", F.explode(F.array(*cells)).alias("_c")).select("model", "_c.*")


def sensitivity_matrix(sens: DataFrame, ingredients: list[str] | None = None) -> DataFrame:
    """Mean change as an ingredient × direction matrix per model, 0 where missing."""
    ingredients = ingredients or AMOUNTS
    spark = sens.sparkSession
    models = sens.select("model").distinct()
    ing = spark.createDataFrame([(i,) for i in ingredients], "ingredient string")
    wide = sens.groupBy("model", "ingredient").agg(
        F.max(F.when(F.col("direction") == "increase", F.col("mean_change"))).alias("increase"),
        F.max(F.when(F.col("direction") == "decrease", F.col("mean_change"))).alias("decrease"),
    )
    return (
        models.crossJoin(F.broadcast(ing))
        .join(wide, ["model", "ingredient"], "left")
        .select(
            "model",
            "ingredient",
            F.coalesce("increase", F.lit(0.0)).alias("increase"),
            F.coalesce("decrease", F.lit(0.0)).alias("decrease"),
        )
    )


def _unbeaten(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Rows of each group that no other one beats on both ``cost`` and ``lower_bound``.
    In order of cost, a row stays if its bound exceeds all before it or equals the best in both values."""
    before = Window.partitionBy(*groups).orderBy("cost", F.desc("lower_bound")).rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct("lower_bound", (-F.col("cost")).alias("saving"))).over(before)
    bound, cost = F.col("_best.lower_bound"), -F.col("_best.saving")
    stays = F.col("_best").isNull() | (F.col("lower_bound") > bound) | (
        (F.col("lower_bound") == bound) & (F.col("cost") == cost)
    )
    return rows.withColumn("_best", best).where(stays).drop("_best")


def cost_frontier(rows: DataFrame, group: str, key: str, shares: int) -> DataFrame:
    """Unbeaten rows of every group.  A busy group is first dealt out over ``shares``
    tasks; what one of its shares beats cannot be unbeaten in the whole."""
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(key), F.lit(shares)))
    return _unbeaten(_unbeaten(dealt, [group, "_share"]).drop("_share"), [group])


def cheapest_approved(normal_decisions: DataFrame, model: str = "blr_hier") -> DataFrame:
    """Per plant the approved candidate with the least cost (ties: smallest id).
    A grouped min over a struct, so a busy plant is pre-aggregated map-side."""
    d = normal_decisions.where((F.col("model") == model) & F.col("approved"))
    best = F.min(F.struct(F.col("cost"), F.col("candidate_id"), F.col("mean"), F.col("std"))).alias("b")
    return d.groupBy("plant_code").agg(best).select(
        "plant_code", "b.candidate_id", "b.cost", "b.mean", "b.std"
    )
