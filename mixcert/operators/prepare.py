"""Model-ready data: seeded split, cross-validation folds and the scaler.

The split and the folds are functions of a keyed hash of the row key. The hashes
where one part ends and the next begins are found by counting, so the test share is
exactly ceil(fraction · n) on any partitioning, and no row is sorted or moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcert.functions.features import FEATURES, feature_columns
from mixcert.functions.randomness import keyed_hash
from mixcert.session import freeze

FEW = 10_000  # rows that a search for a place collects


def rows_at(keys: DataFrame, places: list[int]) -> list[tuple]:
    """The (hash, key) pairs at the given places (from 0) in their order, found by counting.

    ``keys`` is a stored table of a 64-bit hash and a key. Counts of hash ranges show in which range each
    place lies; ranges are cut finer until the few that matter hold ``FEW`` rows or reach single hashes,
    and only those rows are collected. Nothing is sorted or shuffled but counts."""
    h, key = keys.columns
    found: dict[int, tuple[int, int]] = {p: (0, p) for p in places}  # range and place within it
    shift = 64
    while True:
        shift -= 16
        inside = keys if shift == 48 else keys.where(F.shiftright(h, shift + 16).isin([r for r, _ in found.values()]))
        counts = {r[0]: r[1] for r in inside.groupBy(F.shiftright(h, shift)).count().collect()}
        for place, (parent, rest) in found.items():
            for bucket in sorted(b for b in counts if shift == 48 or b >> 16 == parent):
                if rest < counts[bucket]:
                    found[place] = (bucket, rest)
                    break
                rest -= counts[bucket]
        wanted = {r for r, _ in found.values()}
        if shift == 0 or sum(counts[r] for r in wanted) <= FEW:
            break
    rows = keys.where(F.shiftright(h, shift).isin(list(wanted))).collect()
    ordered = {r: sorted(tuple(x) for x in rows if x[0] >> shift == r) for r in wanted}
    return [ordered[found[p][0]][found[p][1]] for p in places]


def _position(df: DataFrame, key: str, purpose: str, seed: int, cuts) -> Column:
    """How many of the cuts a row lies behind, in the order of a keyed hash. ``cuts`` takes the number of
    rows and gives the ascending places where a new part begins."""
    h = keyed_hash(seed, purpose, F.col(key))
    keys = freeze(df.select(h.alias("h"), F.col(key).alias("key")))
    n = keys.count()
    begins = [p for p in cuts(n) if 0 < p < n]
    passed = F.lit(sum(p <= 0 for p in cuts(n)))
    for cut, first in rows_at(keys, begins) if begins else []:
        behind = (h > cut) | ((h == cut) & (F.col(key) >= first))
        passed = passed + behind.cast("int")
    return passed


def train_test_split(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` = 'test' for the ceil(test_fraction · n) rows with the
    smallest keyed hash, 'train' for the rest."""
    part = _position(df, key, "split", seed, lambda n: [math.ceil(test_fraction * n)])
    return df.withColumn("split", F.when(part == 0, F.lit("test")).otherwise(F.lit("train")))


def kfold_assign(train: DataFrame, key: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """fold = which of ``n_folds`` equal parts of an independently salted hash order
    holds the row, so fold sizes differ by at most one."""
    part = _position(train, key, "fold", seed, lambda n: [n * i // n_folds for i in range(1, n_folds)])
    return train.withColumn("fold", part.cast("int"))


def with_all_features(df: DataFrame) -> DataFrame:
    """Add the eleven model features as double columns (raw amounts cast)."""
    return df.withColumns(feature_columns())


def scaler_fit(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One row per feature: position, mean, population sd (0 → 1) and n."""
    features = features or FEATURES
    feats = feature_columns()
    row = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(feats[f]).alias(f"_m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(feats[f]).alias(f"_s{i}") for i, f in enumerate(features)],
    )
    structs = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i).cast("int").alias("position"),
            F.col(f"_m{i}").alias("mean"),
            F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}")).alias("scale"),
            F.col("_n").cast("bigint").alias("n"),
        )
        for i, f in enumerate(features)
    ]
    return row.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def scaler_row(scaler: DataFrame, features: list[str] | None = None) -> DataFrame:
    """The scaler table pivoted to one row (mean_<f>, scale_<f>)."""
    features = features or FEATURES
    aggs = []
    for f in features:
        hit = F.col("feature") == f
        aggs += [
            F.max(F.when(hit, F.col("mean"))).alias(f"mean_{f}"),
            F.max(F.when(hit, F.col("scale"))).alias(f"scale_{f}"),
        ]
    return scaler.agg(*aggs)


def standardize(df: DataFrame, scaler: DataFrame, keep: list[str], features: list[str] | None = None) -> DataFrame:
    """z_<feature> = (x − mean) / scale for every row; the one-row scaler is
    broadcast."""
    features = features or FEATURES
    feats = feature_columns()
    joined = df.crossJoin(F.broadcast(scaler_row(scaler, features)))
    return joined.select(
        *keep,
        *[((feats[f] - F.col(f"mean_{f}")) / F.col(f"scale_{f}")).alias(f"z_{f}") for f in features],
    )
