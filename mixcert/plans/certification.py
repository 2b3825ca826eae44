"""Certification jobs over the saved models: score candidate mixes, decide,
sweep the rule and measure how inputs move the decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcert.functions.features import TARGET, linear_cost
from mixcert.operators import decision
from mixcert.operators.outcomes import later_results
from mixcert.operators.scorers import LinearModels
from mixcert.plans import inputs
from mixcert.session import fanout_partitions, freeze, output_dir
from mixcert.sources.lab_feed import normalise_mix_code


def certify_candidates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every distinct candidate mix with each saved model and certify it
    when P(strength ≥ 35 MPa) ≥ 0.95; the decision table is written
    partitioned by model and returned as read back."""
    draws, scalers = inputs.saved_model(spark, data_dir)
    decisions = decision.certify(inputs.candidates(spark, data_dir), draws, scalers)
    target = out_dir or output_dir(spark, "certify_candidates")
    decisions.write.mode("overwrite").partitionBy("model").parquet(target)
    back = spark.read.parquet(target)
    return back.select(
        "model", "candidate_id", "reliability_prob", "cost", "approved", "expected_strength", "strength_std"
    )


def decisions_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision table of :func:`certify_candidates`, not written."""
    draws, scalers = inputs.saved_model(spark, data_dir)
    return decision.certify(inputs.candidates(spark, data_dir), draws, scalers)


def certify_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast rule: approve when mean − 1.6448536·sd ≥ 35 MPa; no per-draw work."""
    draws, scalers = inputs.saved_model(spark, data_dir)
    return decision.certify_normal(inputs.candidates(spark, data_dir), draws, scalers)


def certification_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether candidate mixes, approved or not, reached 35 MPa in specimens cast later from the same design,
    at the same plant and age."""
    draws, scalers = inputs.saved_model(spark, data_dir)
    mixes = inputs.candidates(spark, data_dir).withColumn("mix_code", normalise_mix_code(F.col("mix_code")))
    same = ["plant_code", "mix_code", "age"]
    hier = F.col("model") == "blr_hier"
    decided = decision.certify_normal(mixes, draws.where(hier), scalers.where(hier), carry=[*same, "proposed_at"])
    decided = decided.select("candidate_id", "approved", *same, F.col("proposed_at").alias("at"))
    results = inputs.current(spark, data_dir, ["test_id", *same, "cast_at", TARGET]).withColumnRenamed("cast_at", "at")
    found = later_results(decided, results, same, TARGET, decision.DEFAULT_S_MIN)
    share = lambda c: F.when(F.col("n") > 0, F.col(c) / F.col("n"))
    return found.select(
        "candidate_id", "approved", F.col("n").cast("long").alias("n_tests"), F.col("reached").cast("long").alias("n_reached"),
        share("reached").alias("share_reached"), share("total").alias("mean_strength"),
    )


def approval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return decision.approval_summary(decisions_frame(spark, data_dir))


def reliability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = decisions_frame(spark, data_dir).select("model", "reliability_prob")
    return decision.reliability_histogram(freeze(scored))


def decision_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return decision.decision_partition(freeze(decisions_frame(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    draws, scalers = inputs.saved_model(spark, data_dir)
    return decision.threshold_sweep(inputs.candidates(spark, data_dir), draws, scalers)


def threshold_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return decision.threshold_matrix(threshold_sweep(spark, data_dir))


def input_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    draws, scalers = inputs.saved_model(spark, data_dir)
    return decision.input_sensitivity(inputs.candidates(spark, data_dir), LinearModels(draws, scalers))


def sensitivity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return decision.sensitivity_matrix(input_sensitivity(spark, data_dir))


def cheapest_approved_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, the cheapest candidate the default model certifies by the
    normal rule, at the fixed unit prices."""
    from pyspark.sql import functions as F

    draws, scalers = inputs.saved_model(spark, data_dir)
    cands = inputs.candidates(spark, data_dir).withColumn("cost", linear_cost())
    normal = decision.certify_normal(cands, draws, scalers, carry=["plant_code", "cost"])
    return decision.cheapest_approved(normal.where(F.col("model") == "blr_hier"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the normal rule evaluated draw by draw.

def cost_strength_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, the candidate mixes that no other one beats on both cost and the
    lower bound of strength by the normal rule."""
    draws, scalers = inputs.saved_model(spark, data_dir)
    model = F.col("model") == "blr_hier"
    cands = inputs.candidates(spark, data_dir).where(decision.complete_features()).withColumn("cost", linear_cost())
    scored = decision.certify_normal(cands, draws.where(model), scalers.where(model), carry=["plant_code", "cost"])
    rows = scored.select(
        "plant_code", "candidate_id", F.round("cost", 6).alias("cost"), F.round("lower_bound", 6).alias("lower_bound"),
        "approved",
    )
    return decision.cost_frontier(rows, "plant_code", "candidate_id", fanout_partitions(spark))


def _normal_rule_sql() -> str:
    from mixcert.plans.preparation import CANDIDATES_CTE
    from mixcert.plans.validation import MODEL_SCALER_CTE, _model_terms

    return (
        "WITH x AS (SELECT 1)"
        + CANDIDATES_CTE
        + MODEL_SCALER_CTE
        + f""",
cf AS (
  SELECT *, cement * 1.0 + blast_furnace_slag * 0.5 + fly_ash * 0.3 + water * 0.01
            + superplasticizer * 5.0 + coarse_aggregate * 0.05 + fine_aggregate * 0.05 AS cost
  FROM cand
),
mu AS (
  SELECT c.candidate_id, c.plant_code, c.cost, d.model, {_model_terms('c')} AS mu, d.sigma
  FROM cf c CROSS JOIN posterior_draws d JOIN ws ON ws.model = d.model
),
nr AS (
  SELECT model, candidate_id, any_value(plant_code) AS plant_code, any_value(cost) AS cost,
         avg(mu) AS mean, sqrt(var_pop(mu) + avg(sigma * sigma)) AS std
  FROM mu GROUP BY model, candidate_id
),
nr2 AS (SELECT *, mean - 1.6448536 * std AS lower_bound FROM nr)
"""
    )


CERTIFY_NORMAL_SQL = _normal_rule_sql() + """
SELECT model, candidate_id, mean, std, lower_bound, coalesce(lower_bound >= 35, false) AS approved FROM nr2"""

CHEAPEST_APPROVED_MIX_SQL = _normal_rule_sql() + """
SELECT plant_code, candidate_id, cost, mean, std FROM nr2
WHERE model = 'blr_hier' AND lower_bound >= 35
QUALIFY row_number() OVER (PARTITION BY plant_code ORDER BY cost, candidate_id) = 1"""


COST_STRENGTH_FRONTIER_SQL = _normal_rule_sql() + """,
f AS (
  SELECT plant_code, candidate_id, round(cost, 6) AS cost, round(lower_bound, 6) AS lower_bound,
         lower_bound >= 35 AS approved
  FROM nr2 WHERE model = 'blr_hier' AND lower_bound IS NOT NULL
)
SELECT * FROM f WHERE NOT EXISTS (
  SELECT 1 FROM f AS o WHERE o.plant_code = f.plant_code AND o.cost <= f.cost AND o.lower_bound >= f.lower_bound
    AND (o.cost < f.cost OR o.lower_bound > f.lower_bound)
)"""

CERTIFICATION_OUTCOMES_SQL = f"""{inputs.CURRENT_TESTS_CTE}
, decided AS (
  SELECT candidate_id, bool_or(approved) AS approved FROM ({CERTIFY_NORMAL_SQL}) WHERE model = 'blr_hier' GROUP BY 1
), mixes AS (
  SELECT DISTINCT candidate_id, plant_code, age, proposed_at,
         upper(regexp_replace(mix_code, '^\\s+|\\s+$', '', 'g')) AS mix_code
  FROM mix_candidates
), results AS (
  SELECT cur.test_id, cur.plant_code, cur.mix_code, cur.age, latest.cast_at, cur.compressive_strength AS strength
  FROM cur JOIN (SELECT DISTINCT test_id, cast_at FROM latest) latest USING (test_id)
  WHERE cur.compressive_strength IS NOT NULL
)
SELECT candidate_id, approved, count(test_id) AS n_tests, count(test_id) FILTER (strength >= 35) AS n_reached,
       CASE WHEN count(test_id) > 0 THEN count(test_id) FILTER (strength >= 35) / count(test_id) END AS share_reached,
       avg(strength) AS mean_strength
FROM decided JOIN mixes USING (candidate_id)
LEFT JOIN results r ON r.plant_code = mixes.plant_code AND r.mix_code = mixes.mix_code AND r.age = mixes.age
  AND r.cast_at >= mixes.proposed_at
GROUP BY candidate_id, approved"""
