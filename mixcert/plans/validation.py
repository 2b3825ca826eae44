"""Scoring labelled results with the saved models and validating them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixcert.functions.features import TARGET
from mixcert.functions.randomness import keyed_normal
from mixcert.operators import decision, scoring, validation
from mixcert.operators.histogram import histogram
from mixcert.operators.ranking import global_row_number
from mixcert.plans import inputs
from mixcert.session import freeze, output_dir
from mixcert.sources.saved_models import read_model_tables, write_model_tables

QUANTILE_LEVELS = [0.025, 0.25, 0.5, 0.75, 0.975]
N_KEEP = 1000
N_REPLICATES = 50
SEED = 42


def scored_labelled(
    spark: SparkSession,
    data_dir: str,
    extra: list[str] | None = None,
    models: tuple[DataFrame, DataFrame] | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """(model, test_id, y_true, pred_mean, pred_std, z_*, …) for every labelled
    current test, from the exact draw moments (no per-draw work)."""
    extra = list(extra or [])
    if summary is None:
        draws, scalers = models or inputs.saved_model(spark, data_dir)
        summary, _ = scoring.scoring_tables(draws, scalers, 0)
    lab = inputs.labelled(spark, data_dir, extra=extra, spread=True)
    keep = list(dict.fromkeys(["test_id", TARGET, *extra]))
    rz = scoring.standardise_for_models(lab, summary, keep=keep)
    return scoring.with_predictive_moments(rz).withColumnRenamed(TARGET, "y_true")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model tables, reload them and score every labelled result with
    its exact predictive mean and sd."""
    root = output_dir(spark, "score_with_saved_model")
    draws, scalers = inputs.saved_model(spark, data_dir)
    write_model_tables(draws, scalers, root)
    reloaded = read_model_tables(spark, root)
    return scored_labelled(spark, data_dir, models=reloaded).select(
        "model", "test_id", "pred_mean", "pred_std", "y_true"
    )


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth beside both models' mean and sd with ±2 sd bars, one row per test."""
    s = scored_labelled(spark, data_dir)
    cols = []
    for m, tag in (("blr_hier", "hier"), ("blr_flat", "flat")):
        mean = F.max(F.when(F.col("model") == m, F.col("pred_mean")))
        std = F.max(F.when(F.col("model") == m, F.col("pred_std")))
        cols += [mean.alias(f"{tag}_mean"), std.alias(f"{tag}_std")]
    wide = s.groupBy("test_id").agg(F.any_value("y_true").alias("y_true"), *cols)
    out = wide
    for tag in ("hier", "flat"):
        out = out.withColumn(f"{tag}_lower", F.col(f"{tag}_mean") - 2 * F.col(f"{tag}_std")).withColumn(
            f"{tag}_upper", F.col(f"{tag}_mean") + 2 * F.col(f"{tag}_std")
        )
    return out.select(
        "test_id", "y_true",
        "hier_mean", "hier_std", "hier_lower", "hier_upper",
        "flat_mean", "flat_std", "flat_lower", "flat_upper",
    )


def metrics_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.regression_metrics(scored_labelled(spark, data_dir), ["model"])


def pit_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """u = F(y) under each model's predictive mixture over all draws."""
    draws, scalers = inputs.saved_model(spark, data_dir)
    summary, thinned = scoring.scoring_tables(draws, scalers)
    s = scored_labelled(spark, data_dir, summary=summary)
    return scoring.mixture_stats(s, thinned, keep=["test_id", "model"], below={"pit": "y_true"})


def interval_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.calibration_from_pit(pit_frame(spark, data_dir))


def backtest_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each saved model over all labelled results; the metrics and
    calibration tables are written keyed by model."""
    root = output_dir(spark, "backtest_saved_model")
    metrics = metrics_frame(spark, data_dir)
    metrics.write.mode("overwrite").partitionBy("model").parquet(root + "/metrics")
    interval_calibration(spark, data_dir).write.mode("overwrite").partitionBy("model").parquet(
        root + "/calibration"
    )
    return spark.read.parquet(root + "/metrics").select(
        "model", "n", "rmse", "mae", "r2", "mape", "mape_skipped"
    )


def regression_metrics_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_labelled(spark, data_dir, extra=["plant_code"])
    return validation.regression_metrics(s, ["model", "plant_code"]).select(
        "model", "plant_code", "n", "rmse", "mae", "r2", "mape"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner per metric (lowest RMSE and MAE, highest R²; first name wins a tie)."""
    m = metrics_frame(spark, data_dir)
    long = m.select(
        "model",
        F.explode(
            F.array(
                F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value"), (-F.col("rmse")).alias("score")),
                F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value"), (-F.col("mae")).alias("score")),
                F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("value"), F.col("r2").alias("score")),
            )
        ).alias("_m"),
    ).select("model", "_m.*")
    # One row per (metric, model): a handful of rows.
    w = Window.partitionBy("metric").orderBy(F.col("score").desc(), F.col("model"))
    ranked = long.withColumn("_order", F.row_number().over(w))
    winner = ranked.where(F.col("_order") == 1).select("metric", F.col("model").alias("winner"), F.col("value").alias("best_value"))
    runner = ranked.where(F.col("_order") == 2).select("metric", F.col("value").alias("runner_up_value"))
    return winner.join(runner, "metric", "left").select("metric", "winner", "best_value", "runner_up_value")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_labelled(spark, data_dir, extra=["cement", "water", "age"])
    return s.withColumn("residual", F.col("y_true") - F.col("pred_mean"))


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    r = freeze(residuals(spark, data_dir).select("model", "residual"))
    hist = histogram(r, ["model"], "residual", 30, density=True)
    stats = r.groupBy("model").agg(
        F.avg("residual").alias("resid_mean"), F.stddev_pop("residual").alias("resid_sd")
    )
    return hist.join(stats, "model").select(
        "model", "bin", "lower", "upper", "density", "resid_mean", "resid_sd"
    )


def residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    r = residuals(spark, data_dir).select("model", "test_id", F.col("pred_mean").alias("fitted"), "residual")
    out = validation.mirrored_moving_mean(r, "model", ["fitted", "test_id"], "residual")
    return out.select("model", "test_id", "idx", "fitted", "residual", "smooth")


def residual_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    r = residuals(spark, data_dir).withColumn(
        "water_cement_ratio", F.try_divide(F.col("water"), F.col("cement") + F.lit(1e-10))
    )
    covs = ["cement", "water", "age", "water_cement_ratio"]
    structs = [
        F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("x")) for c in covs
    ]
    long = r.select("model", "residual", F.explode(F.array(*structs)).alias("_c")).select(
        "model", "residual", "_c.covariate", "_c.x"
    )
    both = F.col("x").isNotNull() & F.col("residual").isNotNull()
    xm, rm = F.when(both, F.col("x")), F.when(both, F.col("residual"))
    return long.groupBy("model", "covariate").agg(
        F.try_divide(F.covar_samp(xm, rm), F.stddev_samp(xm) * F.stddev_samp(rm)).alias("r"),
        F.count_if(both).cast("bigint").alias("n"),
    )


def decisions_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The certification rule back-tested on labelled results."""
    draws, scalers = inputs.saved_model(spark, data_dir)
    lab = inputs.labelled(spark, data_dir, spread=True)
    d = decision.certify(lab, draws, scalers, key="test_id", carry=[TARGET])
    return d.select(
        "model", "test_id", "reliability_prob", "cost", "approved", "expected_strength", "strength_std",
        F.col(TARGET).alias("true_strength"),
    )


def thin_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    draws, _ = inputs.saved_model(spark, data_dir)
    return scoring.thin_draws(draws, N_KEEP, SEED).select("model", "chain", "draw", "alpha", "beta", "sigma")


def _candidate_scores(spark: SparkSession, data_dir: str, n_keep: int | None = None):
    """Complete distinct candidates × models with exact moments, and the kept draws."""
    draws, scalers = inputs.saved_model(spark, data_dir)
    cands = inputs.candidates(spark, data_dir).where(decision.complete_features())
    summary, thinned = scoring.scoring_tables(draws, scalers, n_keep, SEED)
    rz = scoring.with_predictive_moments(scoring.standardise_for_models(cands, summary, keep=["candidate_id"]))
    return rz, thinned


def blr_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictive draws: every complete candidate under each kept draw."""
    rz, thinned = _candidate_scores(spark, data_dir, N_KEEP)
    fanned = scoring.fan_out(rz, thinned)
    return fanned.select(
        "model", "candidate_id", "draw_index", scoring.predictive_draw_values(fanned, "candidate_id", SEED).alias("value")
    )


def quantile_table(
    rows_z: DataFrame, thinned: DataFrame, key: str, levels: list[float], names: list[str], carry: list[str]
) -> DataFrame:
    """Mixture quantiles: one Newton step from the normal approximation, with
    the mixture CDF and density evaluated over all draws."""
    starts = {p: f"_q0_{i}" for i, p in enumerate(levels)}
    for i, p in enumerate(levels):
        rows_z = rows_z.withColumn(starts[p], scoring.quantile_start(p))
    agg = scoring.mixture_stats(
        rows_z,
        thinned,
        keep=[key, "model", *carry, *starts.values()],
        below={f"_cdf{i}": starts[p] for i, p in enumerate(levels)},
        density={f"_pdf{i}": starts[p] for i, p in enumerate(levels)},
    )
    return scoring.newton_quantiles(agg, levels, starts, names)


def predictive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixture mean and sd (exact) and five quantiles (one Newton step from the
    normal approximation on the mixture CDF over all draws)."""
    names = ["q025", "q25", "q50", "q75", "q975"]
    rz, thinned = _candidate_scores(spark, data_dir)
    out = quantile_table(rz, thinned, "candidate_id", QUANTILE_LEVELS, names, ["pred_mean", "pred_std"])
    return out.select(
        "model", "candidate_id", F.col("pred_mean").alias("mean"), F.col("pred_std").alias("std"), *names
    )


def predictive_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled results numbered by ascending truth, with mean and 50%/95% bands."""
    levels = [0.025, 0.25, 0.75, 0.975]
    names = ["lo95", "lo50", "hi50", "hi95"]
    draws, scalers = inputs.saved_model(spark, data_dir)
    summary, thinned = scoring.scoring_tables(draws, scalers)
    s = scored_labelled(spark, data_dir, summary=summary)
    q = quantile_table(s, thinned, "test_id", levels, names, ["pred_mean", "y_true"])
    # Numbering reads its rows twice, so they are scored and stored first.
    q = freeze(q.select("model", "test_id", "y_true", "pred_mean", "lo50", "hi50", "lo95", "hi95"))
    ranked = global_row_number(q, ["y_true", "test_id"], ["model"], out_col="idx")
    return ranked.select("model", "test_id", "idx", "y_true", "pred_mean", "lo50", "hi50", "lo95", "hi95")


def ppc_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin densities per model of the truths, of the first 50 predictive
    replicates (all rows) and of each row's mean predictive draw."""
    draws, scalers = inputs.saved_model(spark, data_dir)
    summary, thinned = scoring.scoring_tables(draws, scalers, N_REPLICATES, SEED)
    s = scored_labelled(spark, data_dir, summary=summary)
    s = freeze(s.select("model", "model_idx", "test_id", "y_true", "pred_mean", "m_s2", "n_draws", *scoring.Z))
    replicate = scoring.fan_out(s, thinned)
    replicates = replicate.select(
        "model", F.lit("replicates").alias("series"),
        scoring.predictive_draw_values(replicate, "test_id", SEED).alias("value"),
    )
    # The mean of n independent noise terms is one normal with sd sqrt(sum of sigma²) / n.
    noise = F.sqrt(F.col("m_s2") / F.col("n_draws")) * keyed_normal(SEED, "mean_draw", F.col("model"), F.col("test_id"))
    mean_draw = s.select("model", F.lit("mean_draw").alias("series"), (F.col("pred_mean") + noise).alias("value"))
    observed = s.select("model", F.lit("observed").alias("series"), F.col("y_true").alias("value"))
    series = observed.unionByName(replicates).unionByName(mean_draw)
    return histogram(series, ["model", "series"], "value", 30, density=True)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the saved models scored draw by draw.

def _model_terms(row: str) -> str:
    """mu_d = alpha + Σ beta[pos + 1]·(x − center)/scale over the scaler's features."""
    feats = {
        "cement": f"{row}.cement",
        "blast_furnace_slag": f"{row}.blast_furnace_slag",
        "fly_ash": f"{row}.fly_ash",
        "water": f"{row}.water",
        "superplasticizer": f"{row}.superplasticizer",
        "coarse_aggregate": f"{row}.coarse_aggregate",
        "fine_aggregate": f"{row}.fine_aggregate",
        "age": f"{row}.age::DOUBLE",
        "log_age": f"ln({row}.age + 1.0)",
        "water_cement_ratio": f"{row}.water / ({row}.cement + 1e-10)",
        "scm_fraction": f"({row}.blast_furnace_slag + {row}.fly_ash) / "
        f"({row}.cement + {row}.blast_furnace_slag + {row}.fly_ash + 1e-10)",
    }
    return "d.alpha + " + " + ".join(
        f"d.beta[ws.p_{f} + 1] * ({e} - ws.c_{f}) / ws.s_{f}" for f, e in feats.items()
    )


MODEL_SCALER_CTE = ", ws AS (SELECT model, " + ", ".join(
    f"max(position) FILTER (WHERE feature = '{f}') AS p_{f}, max(center) FILTER (WHERE feature = '{f}') AS c_{f}, "
    f"max(scale) FILTER (WHERE feature = '{f}') AS s_{f}"
    for f in [
        "cement", "blast_furnace_slag", "fly_ash", "water", "superplasticizer", "coarse_aggregate",
        "fine_aggregate", "age", "log_age", "water_cement_ratio", "scm_fraction",
    ]
) + " FROM model_scalers GROUP BY model)"

LABELLED_SCORES_CTE = (
    inputs.CURRENT_TESTS_CTE
    + MODEL_SCALER_CTE
    + f""",
mu AS (
  SELECT l.test_id, l.plant_code, l.cement, l.water, l.age, l.compressive_strength AS y, d.model,
         {_model_terms('l')} AS mu, d.sigma
  FROM labf l CROSS JOIN posterior_draws d JOIN ws ON ws.model = d.model
),
sc AS (
  SELECT model, test_id, any_value(plant_code) AS plant_code, any_value(cement) AS cement,
         any_value(water) AS water, any_value(age) AS age, any_value(y) AS y_true,
         avg(mu) AS pred_mean, sqrt(var_pop(mu) + avg(sigma * sigma)) AS pred_std
  FROM mu GROUP BY model, test_id
)
"""
)

SCORE_WITH_SAVED_MODEL_SQL = LABELLED_SCORES_CTE + "SELECT model, test_id, pred_mean, pred_std, y_true FROM sc"

PREDICTION_TABLE_SQL = LABELLED_SCORES_CTE + """,
w AS (
  SELECT test_id, any_value(y_true) AS y_true,
         max(pred_mean) FILTER (WHERE model = 'blr_hier') AS hier_mean,
         max(pred_std) FILTER (WHERE model = 'blr_hier') AS hier_std,
         max(pred_mean) FILTER (WHERE model = 'blr_flat') AS flat_mean,
         max(pred_std) FILTER (WHERE model = 'blr_flat') AS flat_std
  FROM sc GROUP BY test_id
)
SELECT test_id, y_true, hier_mean, hier_std, hier_mean - 2 * hier_std AS hier_lower, hier_mean + 2 * hier_std AS hier_upper,
       flat_mean, flat_std, flat_mean - 2 * flat_std AS flat_lower, flat_mean + 2 * flat_std AS flat_upper
FROM w"""


def _metrics_sql(group: str) -> str:
    return f"""
SELECT {group}, count(*)::BIGINT AS n, sqrt(avg((y_true - pred_mean) ^ 2)) AS rmse,
       avg(abs(y_true - pred_mean)) AS mae,
       CASE WHEN sum((y_true - ym) ^ 2) > 0 THEN 1 - sum((y_true - pred_mean) ^ 2) / sum((y_true - ym) ^ 2) END AS r2,
       100.0 * avg(abs(y_true - pred_mean) / abs(y_true)) FILTER (WHERE y_true <> 0) AS mape,
       count_if(y_true = 0)::BIGINT AS mape_skipped
FROM (SELECT *, avg(y_true) OVER (PARTITION BY {group}) AS ym FROM sc) GROUP BY {group}"""


BACKTEST_SAVED_MODEL_SQL = LABELLED_SCORES_CTE + _metrics_sql("model")

REGRESSION_METRICS_BY_PLANT_SQL = (
    LABELLED_SCORES_CTE
    + "SELECT model, plant_code, n, rmse, mae, r2, mape FROM ("
    + _metrics_sql("model, plant_code")
    + ")"
)

MODEL_COMPARISON_SQL = LABELLED_SCORES_CTE + ", mt AS (" + _metrics_sql("model") + """),
lng AS (
  SELECT model, 'rmse' AS metric, rmse AS value, -rmse AS score FROM mt
  UNION ALL SELECT model, 'mae', mae, -mae FROM mt
  UNION ALL SELECT model, 'r2', r2, r2 FROM mt
),
rk AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY score DESC, model) AS o FROM lng)
SELECT a.metric, a.model AS winner, a.value AS best_value, b.value AS runner_up_value
FROM rk a LEFT JOIN rk b ON a.metric = b.metric AND b.o = 2 WHERE a.o = 1"""

RESIDUAL_CORRELATIONS_SQL = LABELLED_SCORES_CTE + """,
rs AS (SELECT model, y_true - pred_mean AS residual, cement, water, age::DOUBLE AS age,
              water / (cement + 1e-10) AS water_cement_ratio FROM sc)
""" + "\nUNION ALL\n".join(
    f"SELECT model, '{c}' AS covariate, covar_samp(residual, {c}) / NULLIF(stddev_samp(residual) * stddev_samp({c}), 0) AS r, "
    f"count_if(residual IS NOT NULL AND {c} IS NOT NULL)::BIGINT AS n FROM rs GROUP BY model"
    for c in ["cement", "water", "age", "water_cement_ratio"]
)


def _residual_hist_sql() -> str:
    from mixcert.plans.profiling import _hist_sql

    return (
        LABELLED_SCORES_CTE
        + ", rv AS (SELECT model, y_true - pred_mean AS value FROM sc),"
        + _hist_sql("rv", ["model"], 30)
        + """,
rs AS (SELECT model, avg(value) AS resid_mean, stddev_pop(value) AS resid_sd FROM rv GROUP BY model)
SELECT model, bin::INTEGER AS bin, lower, upper, count / (n * w) AS density, resid_mean, resid_sd
FROM hist JOIN rs USING (model)"""
    )


RESIDUAL_PROFILE_SQL = _residual_hist_sql()
