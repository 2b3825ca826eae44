"""Scoring rows with a saved Bayesian linear model.

Three paths, chosen by what each statistic needs:

* **Moments (no per-draw work).**  The predictive distribution of a row is the
  equal mixture over draws d of N(mu_d, sigma_d²) with mu_d = alpha_d +
  beta_dᵀz.  Its mean and variance are exact functions of the mean and
  population covariance of (alpha, beta) over all draws and of the mean
  sigma²: a one-row-per-model summary, then a quadratic form per row as a
  Column.
* **Mixture statistics.**  Reliability P(strength ≥ s), the PIT value F(y)
  and the CDF and density at quantile starting points need every draw:
  a batch kernel multiplies each batch of rows by the model's draw matrix and
  averages the normal CDF over draws (Rao–Blackwellised, no sampling noise),
  one output row per input row, no shuffle.
* **Explicit draws.**  Jobs whose output is one row per (row, draw) join the
  rows with the broadcast kept draws.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcert.functions.features import FEATURES, feature_columns
from mixcert.functions.normal import np_normal_ppf
from mixcert.functions.randomness import keyed_hash, keyed_normal
from mixcert.session import broadcast_if_small, freeze

N_FEATURES = len(FEATURES)
B = [f"b_{k}" for k in range(N_FEATURES)]
Z = [f"z_{k}" for k in range(N_FEATURES)]
# Largest draws table the scorer ships to every task.
MAX_BROADCAST_DRAWS = 2_000_000
# Largest number of saved models whose summaries are shipped to every task.
MAX_BROADCAST_MODELS = 100_000


MOMENT_NAMES = ["alpha"] + B
MOMENT_PAIRS = [(a, b) for i, a in enumerate(MOMENT_NAMES) for b in MOMENT_NAMES[i:]]


def standardise_for_models(rows: DataFrame, summary: DataFrame, keep: list[str]) -> DataFrame:
    """rows × models with each model's standardised features z_0..z_10.

    ``rows`` must carry the seven amounts and age; the summary has one row per
    model, so the broadcast is bounded by the number of saved models."""
    feats = feature_columns()
    sel = [*keep, "model", "model_idx", *[c for c in summary.columns if c.startswith(("m_", "cv_")) or c == "n_draws"]]
    joined = rows.crossJoin(broadcast_if_small(summary, MAX_BROADCAST_MODELS))
    zcols = {
        f"z_{k}": (feats[f] - F.col(f"c_{k}")) / F.col(f"s_{k}") for k, f in enumerate(FEATURES)
    }
    return joined.select(*sel, *[v.alias(k) for k, v in zcols.items()])


def predictive_mean(prefix_m: str = "m_") -> Column:
    total = F.col(prefix_m + "alpha")
    for k in range(N_FEATURES):
        total = total + F.col(f"{prefix_m}b_{k}") * F.col(f"z_{k}")
    return total


def predictive_variance_of_mean() -> Column:
    """Population variance over draws of mu_d at the row's z."""
    total = F.col("cv_alpha_alpha")
    for k in range(N_FEATURES):
        total = total + F.lit(2.0) * F.col(f"cv_alpha_b_{k}") * F.col(f"z_{k}")
    for j in range(N_FEATURES):
        for k in range(j, N_FEATURES):
            factor = 1.0 if j == k else 2.0
            total = total + F.lit(factor) * F.col(f"cv_b_{j}_b_{k}") * F.col(f"z_{j}") * F.col(f"z_{k}")
    # Null-preserving clamp of rounding below zero (greatest() skips nulls).
    return F.when(total < 0, F.lit(0.0)).otherwise(total)


def with_predictive_moments(rows_z: DataFrame) -> DataFrame:
    """Add pred_mean, mean_var (variance of mu over draws) and pred_std."""
    out = rows_z.withColumn("pred_mean", predictive_mean()).withColumn(
        "mean_var", predictive_variance_of_mean()
    )
    return out.withColumn("pred_std", F.sqrt(F.col("mean_var") + F.col("m_s2")))


def per_row(
    fanned: DataFrame,
    key: str | list[str],
    aggs: list[Column],
    carry: list[str] | None = None,
    names: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the fan-out per (key, model) on integer keys; constant per-row
    columns are carried with ``any_value`` and the model name is joined back
    from ``names`` (one row per model) after the aggregation."""
    keys = [key] if isinstance(key, str) else list(key)
    carried = [F.any_value(c).alias(c) for c in (carry or [])]
    out = fanned.groupBy(*keys, "model_idx").agg(*aggs, *carried)
    if names is not None:
        out = out.join(F.broadcast(names.select("model_idx", "model")), "model_idx")
    return out


def _summary_schema():
    from pyspark.sql import types as T

    fields = [T.StructField("model", T.StringType()), T.StructField("kind", T.StringType())]
    fields += [T.StructField("draw_index", T.IntegerType()), T.StructField("chain", T.IntegerType())]
    fields += [T.StructField("draw", T.IntegerType()), T.StructField("alpha", T.DoubleType())]
    fields += [T.StructField("sigma", T.DoubleType())]
    fields += [T.StructField(b, T.DoubleType()) for b in B]
    fields += [T.StructField("n_draws", T.LongType()), T.StructField("m_s2", T.DoubleType())]
    fields += [T.StructField(f"m_{n}", T.DoubleType()) for n in MOMENT_NAMES]
    fields += [T.StructField(f"cv_{a}_{b}", T.DoubleType()) for a, b in MOMENT_PAIRS]
    for k in range(N_FEATURES):
        fields += [
            T.StructField(f"pos_{k}", T.IntegerType()),
            T.StructField(f"c_{k}", T.DoubleType()),
            T.StructField(f"s_{k}", T.DoubleType()),
        ]
    return T.StructType(fields)


def _summarise_model(n_keep: int | None):
    import numpy as np
    import pandas as pd

    schema = _summary_schema()
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        model = pdf["model"].iloc[0]
        scal = pdf["_scalers"].iloc[0]
        pos = {r["feature"]: (int(r["position"]), float(r["center"]), float(r["scale"])) for r in scal}
        beta = np.stack(pdf["beta"].to_numpy())
        Bm = np.zeros((len(pdf), N_FEATURES))
        row = {n: None for n in names}
        for k, f in enumerate(FEATURES):
            p, c, sc = pos.get(f, (None, 0.0, 1.0))
            if p is not None:
                Bm[:, k] = beta[:, p]
            row[f"pos_{k}"], row[f"c_{k}"], row[f"s_{k}"] = p, c, sc
        alpha = pdf["alpha"].to_numpy(dtype=float)
        sigma = pdf["sigma"].to_numpy(dtype=float)
        X = np.column_stack([alpha, Bm])
        mean = X.mean(axis=0)
        cov = (X - mean).T @ (X - mean) / len(X)
        row.update(model=model, kind="summary", n_draws=len(X), m_s2=float(np.mean(sigma * sigma)))
        for i, n in enumerate(MOMENT_NAMES):
            row[f"m_{n}"] = float(mean[i])
        idx = {n: i for i, n in enumerate(MOMENT_NAMES)}
        for a, b in MOMENT_PAIRS:
            row[f"cv_{a}_{b}"] = float(cov[idx[a], idx[b]])
        out = [row]
        if n_keep != 0:
            order = np.lexsort((pdf["draw"].to_numpy(), pdf["chain"].to_numpy(), pdf["_h"].to_numpy()))[:n_keep]
            for rank, i in enumerate(order):
                d = {n: None for n in names}
                d.update(model=model, kind="draw", draw_index=rank, chain=int(pdf["chain"].iloc[i]),
                         draw=int(pdf["draw"].iloc[i]), alpha=float(alpha[i]), sigma=float(sigma[i]))
                for k in range(N_FEATURES):
                    d[f"b_{k}"] = float(Bm[i, k])
                out.append(d)
        return pd.DataFrame(out, columns=names)

    return run, schema


def scoring_tables(
    draws: DataFrame, scalers: DataFrame, n_keep: int | None = None, seed: int = 42
) -> tuple[DataFrame, DataFrame | None]:
    """(summary, kept draws) of every saved model, computed in one pass and
    written once to the checkpoint folder.

    * summary: one row per model with the scaler (pos_k, c_k, s_k), the mean
      and population covariance of (alpha, b_k) over all draws and the mean
      sigma²;
    * kept draws: every joint draw, or with ``n_keep`` at most that many per
      model (0: none), chosen without replacement by the smallest keyed hash
      of (model, chain, draw) and numbered draw_index 0.. in that order.

    A saved posterior is bounded by its sampler run, so one model's draws are
    summarised in one task; the table grows with models, not with data."""
    from mixcert.session import ship_package

    spark = draws.sparkSession
    ship_package(spark)
    packed = scalers.groupBy("model").agg(
        F.collect_list(F.struct("position", "feature", "center", "scale")).alias("_scalers")
    )
    hashed = draws.withColumn("_h", keyed_hash(seed, "thin", F.col("model"), F.col("chain"), F.col("draw")))
    work = hashed.join(F.broadcast(packed), "model").select(
        "model", "chain", "draw", "alpha", "beta", "sigma", "_h", "_scalers"
    )
    run, schema = _summarise_model(n_keep)
    frozen = freeze(work.groupBy("model").applyInPandas(run, schema))
    names = frozen.where(F.col("kind") == "summary").select("model").withColumn(
        "model_idx", F.dense_rank().over(Window.orderBy("model")).cast("int")
    )
    names = freeze(names)
    summary = frozen.where(F.col("kind") == "summary").join(F.broadcast(names), "model")
    summary = summary.drop("kind", "draw_index", "chain", "draw", "alpha", "sigma", *B)
    thinned = None
    if n_keep != 0:
        thinned = frozen.where(F.col("kind") == "draw").join(F.broadcast(names), "model").select(
            "model", "model_idx", "draw_index", "chain", "draw", "alpha", "sigma", *B
        )
    return summary, thinned


def thin_draws(draws: DataFrame, n_keep: int = 1000, seed: int = 42) -> DataFrame:
    """Per model keep ``n_keep`` joint draws chosen without replacement by a
    keyed hash of (model, chain, draw), or all when there are no more; they are
    numbered draw_index 0.. in hash order.  A saved posterior is bounded by its
    sampler run, so one model's draws fit one task."""
    w = Window.partitionBy("model").orderBy(
        keyed_hash(seed, "thin", F.col("model"), F.col("chain"), F.col("draw")), "chain", "draw"
    )
    return (
        draws.withColumn("draw_index", (F.row_number().over(w) - 1).cast("int"))
        .where(F.col("draw_index") < n_keep)
    )


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_DRAWS) -> DataFrame:
    """Broadcast hint only after counting the rows; beyond the bound the join
    is left to the planner (a shuffle join)."""
    return broadcast_if_small(df, max_rows)


def fan_out(rows_z: DataFrame, thinned_cdraws: DataFrame) -> DataFrame:
    """rows × kept draws of their model, with mu and sigma per pair."""
    d = thinned_cdraws.select(
        "model_idx", "draw_index", F.col("alpha").alias("_a"), F.col("sigma").alias("_sigma"),
        *[F.col(b).alias("_" + b) for b in B],
    )
    joined = rows_z.join(checked_broadcast(d), "model_idx")
    mu = F.col("_a")
    for k in range(N_FEATURES):
        mu = mu + F.col(f"_b_{k}") * F.col(f"z_{k}")
    return joined.withColumn("_mu", mu)


def quantile_start(p: float) -> Column:
    """Normal approximation of the mixture quantile at p."""
    z = float(np_normal_ppf([p])[0])
    return F.col("pred_mean") + F.lit(z) * F.col("pred_std")


def newton_quantiles(df: DataFrame, levels: list[float], start_cols: dict[float, str], names: list[str]) -> DataFrame:
    """Apply the Newton step and force the quantiles to be non-decreasing."""
    out = df
    for i, p in enumerate(levels):
        q0 = F.col(start_cols[p])
        step = F.when(F.col(f"_pdf{i}") > 0, (F.col(f"_cdf{i}") - F.lit(p)) / F.col(f"_pdf{i}")).otherwise(0.0)
        out = out.withColumn(names[i], q0 - step)
    for i in range(1, len(levels)):
        out = out.withColumn(names[i], F.greatest(F.col(names[i]), F.col(names[i - 1])))
    return out.drop(*[f"_cdf{i}" for i in range(len(levels))], *[f"_pdf{i}" for i in range(len(levels))])


def predictive_draw_values(fanned: DataFrame, key: str, seed: int = 42) -> Column:
    """mu_d + sigma_d · e with e a keyed standard normal per (model, row, draw)."""
    e = keyed_normal(seed, "predictive", F.col("model"), F.col(key), F.col("draw_index"))
    return F.col("_mu") + F.col("_sigma") * e


# ---------------------------------------------------------------------------
# Vectorised mixture statistics.
#
# Per (row, model) the predictive distribution is the mixture over kept draws
# of N(mu_d, sigma_d²).  Joining rows with draws and aggregating builds and
# hashes one Spark row per (row, draw) pair; here each task instead multiplies
# a batch of standardised rows by the model's draw matrix (BLAS) and reduces
# over draws in NumPy.  Rows stay where Spark partitioned them: no shuffle, and
# one output row per input row.  Models are taken in
# groups whose draws together stay below MAX_BROADCAST_DRAWS.

def _model_groups(thinned: DataFrame) -> list[list[int]]:
    """Model indices in groups of at most MAX_BROADCAST_DRAWS draws, or of one larger model."""
    groups, room = [[]], MAX_BROADCAST_DRAWS
    for r in thinned.groupBy("model_idx").count().orderBy("model_idx").collect():
        if groups[-1] and r["count"] > room:
            groups.append([])
            room = MAX_BROADCAST_DRAWS
        groups[-1].append(r["model_idx"])
        room -= r["count"]
    return groups


def _draw_matrix(thinned: DataFrame) -> dict[int, tuple]:
    """Kept draws per model index as NumPy arrays (alpha, B, sigma)."""
    import numpy as np

    rows = thinned.select("model_idx", "draw_index", "alpha", "sigma", *B).orderBy("model_idx", "draw_index").collect()
    out: dict[int, list] = {}
    for r in rows:
        out.setdefault(int(r["model_idx"]), []).append(r)
    mats = {}
    for m, rs in out.items():
        alpha = np.array([r["alpha"] for r in rs], dtype=float)
        sigma = np.array([r["sigma"] for r in rs], dtype=float)
        Bm = np.array([[r[b] for b in B] for r in rs], dtype=float)
        mats[m] = (alpha, Bm, sigma)
    return mats


def mixture_stats(
    rows_z: DataFrame,
    thinned: DataFrame,
    keep: list[str],
    exceed: dict[str, float] | None = None,
    below: dict[str, str] | None = None,
    density: dict[str, str] | None = None,
    shifted_exceed: dict[str, tuple[float, list[tuple[int, str]]]] | None = None,
) -> DataFrame:
    """One row per input (row, model) with ``keep`` columns and, averaged over
    the model's kept draws:

    * ``exceed[name] = t``: P(strength ≥ t);
    * ``below[name] = col``: P(strength ≤ row[col]);
    * ``density[name] = col``: predictive density at row[col];
    * ``shifted_exceed[name] = (t, [(k, col)])``: P(strength ≥ t) when each
      draw's mean moves by Σ b_k·row[col], to within 1e-5; t is common to all.

    Rows with a null feature get null statistics."""
    import numpy as np
    import pandas as pd

    from mixcert.operators.draw_averages import DrawAverages
    from mixcert.operators.shifts import ShiftSeries
    from pyspark.sql import types as T
    from mixcert.session import ship_package

    exceed = exceed or {}
    below = below or {}
    density = density or {}
    shifted_exceed = shifted_exceed or {}
    spark = rows_z.sparkSession
    ship_package(spark)
    value_cols = sorted(set(below.values()) | set(density.values()))
    shift_cols = sorted({c for _, terms in shifted_exceed.values() for _, c in terms})
    inputs = list(dict.fromkeys([*keep, "model_idx", *Z, *value_cols, *shift_cols]))
    stats = list(exceed) + list(below) + list(density) + list(shifted_exceed)
    schema = T.StructType(
        [rows_z.schema[c] for c in dict.fromkeys([*keep, "model_idx"])]
        + [T.StructField(s, T.DoubleType()) for s in stats]
    )

    thresholds = {t for t, _ in shifted_exceed.values()}
    if len(thresholds) > 1:
        raise ValueError("shifted probabilities need one common threshold")
    changed = {name: [k for k, _ in terms] for name, (_, terms) in shifted_exceed.items()}

    def kernel(batches, shared):
        models, series = {}, {}
        for pdf in batches:
            out = {s: np.full(len(pdf), np.nan) for s in stats}
            midx, features = pdf["model_idx"].to_numpy(), pdf[Z].to_numpy(dtype=float)
            complete = ~np.isnan(features).any(axis=1)
            for m in np.unique(midx[complete]):
                if m not in models:
                    models[m] = DrawAverages(*shared.value[int(m)])
                draws, rows = models[m], np.flatnonzero((midx == m) & complete)
                z = features[rows]
                for name, t in exceed.items():
                    out[name][rows] = 1 - draws.below(z, np.full(len(z), t), by_nodes=True)[0]
                for col in value_cols:
                    share, density_there = draws.below(z, pdf[col].to_numpy(dtype=float)[rows], by_nodes=True)
                    for name in (n for n, c in below.items() if c == col):
                        out[name][rows] = share
                    for name in (n for n, c in density.items() if c == col):
                        out[name][rows] = density_there
                for t in thresholds:
                    if m not in series:
                        series[m] = ShiftSeries(draws.slopes, changed)
                    change = {name: pdf[[c for _, c in terms]].to_numpy(dtype=float)[rows] for name, (_, terms) in shifted_exceed.items()}
                    for name, found in draws.shifted(z, t, series[m], change).items():
                        out[name][rows] = found
            res = pdf[list(dict.fromkeys([*keep, "model_idx"]))].copy()
            for s in stats:
                res[s] = pd.Series(out[s], dtype="Float64")
            yield res

    groups = _model_groups(thinned)
    scored = []
    for group in groups:
        one = len(groups) == 1
        shared = spark.sparkContext.broadcast(_draw_matrix(thinned if one else thinned.where(F.col("model_idx").isin(group))))
        rows = rows_z if one else rows_z.where(F.col("model_idx").isin(group))
        scored.append(rows.select(*inputs).mapInPandas(functools.partial(kernel, shared=shared), schema))
    return functools.reduce(DataFrame.unionAll, scored)
