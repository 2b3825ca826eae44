"""Material cost at regional prices in force on a given day.

Prices form a history per (region, ingredient): a price holds from its
``valid_from`` until the next one.  The history is turned into validity
intervals (one small window over the price table), so each (row, ingredient)
matches at most one interval in an equi-join on (region, ingredient) with a
range condition: an as-of join without a sort of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcert.functions.features import AMOUNTS
from mixcert.session import broadcast_if_small, freeze

MICROS_PER_DAY = 86_400_000_000
MAX_PRICE_INTERVALS = 1_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def region_key(c: Column) -> Column:
    return F.lower(F.trim(c))


def price_intervals(prices: DataFrame) -> DataFrame:
    """(region_key, ingredient, valid_from, valid_to, unit_cost); on a shared
    valid_from the larger price_id wins."""
    p = prices.withColumn("region_key", region_key(F.col("region")))
    latest = p.groupBy("region_key", "ingredient", "valid_from").agg(
        F.max_by("unit_cost", "price_id").alias("unit_cost")
    )
    w = Window.partitionBy("region_key", "ingredient").orderBy("valid_from")
    return latest.withColumn("valid_to", F.lead("valid_from").over(w))


def regional_cost(
    rows: DataFrame,
    plants: DataFrame,
    prices: DataFrame,
    key: str = "candidate_id",
    date_col: str = "proposed_at",
    amounts: list[str] | None = None,
) -> DataFrame:
    """cost = Σ unit_cost × amount at the prices of the row's plant region on
    its day; n_unpriced counts positive amounts without a price in force."""
    amounts = amounts or AMOUNTS
    base = rows.select(key, "plant_code", date_col, *amounts).join(
        plants.select("plant_code", "region"), "plant_code", "left"
    )
    base = base.withColumn("_day", utc_date(F.col(date_col))).withColumn(
        "region_key", region_key(F.col("region"))
    )
    long = base.select(
        key,
        "region",
        "region_key",
        "_day",
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("ingredient"), F.col(a).alias("amount")) for a in amounts])
        ).alias("_a"),
    ).select(key, "region", "region_key", "_day", "_a.ingredient", "_a.amount")
    # A price list is small; it is materialised once and broadcast only after
    # its size is checked.
    iv = freeze(price_intervals(prices))
    cond = (
        (long["region_key"] == iv["region_key"])
        & (long["ingredient"] == iv["ingredient"])
        & (iv["valid_from"] <= long["_day"])
        & (iv["valid_to"].isNull() | (long["_day"] < iv["valid_to"]))
    )
    priced = long.join(broadcast_if_small(iv, MAX_PRICE_INTERVALS), cond, "left").select(
        long[key], long["region"], long["ingredient"], long["amount"], iv["unit_cost"]
    )
    per_row = priced.groupBy(key).agg(
        F.first("region", ignorenulls=True).alias("region"),
        *[F.max(F.when(F.col("ingredient") == a, F.col("amount"))).alias(f"_a{i}") for i, a in enumerate(amounts)],
        *[F.max(F.when(F.col("ingredient") == a, F.col("unit_cost"))).alias(f"_p{i}") for i, a in enumerate(amounts)],
    )
    # Terms are added in a fixed ingredient order, so the sum is reproducible.
    cost = None
    unpriced = None
    missing = None
    for i, _ in enumerate(amounts):
        a, p = F.col(f"_a{i}"), F.col(f"_p{i}")
        term = F.when(a > 0, p * a).otherwise(F.lit(0.0))
        cost = term if cost is None else cost + term
        flag = F.when((a > 0) & p.isNull(), 1).otherwise(0)
        unpriced = flag if unpriced is None else unpriced + flag
        miss = F.when(a.isNull(), 1).otherwise(0)
        missing = miss if missing is None else missing + miss
    return per_row.select(
        key,
        "region",
        F.when((missing == 0) & (unpriced == 0), cost).alias("cost"),
        unpriced.cast("int").alias("n_unpriced"),
    )
