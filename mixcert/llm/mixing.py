"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate, its target share of the output over
its share of the input. A document appears as often as a Poisson draw with that
mean, found by inverting the distribution at a hash of the document's id. The
copies are then dealt out and ordered by a hash, which shuffles them globally.
Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcert.session import freeze, table_path

# A larger mean is drawn as a sum of draws with equal smaller means, so that its table of
# probabilities stays short; past this many steps the tail is below the resolution of the hash.
LARGEST_MEAN = 32
STEPS = 160


def source_rates(docs: DataFrame, weights: DataFrame | None, flatten: float = 0.5) -> DataFrame:
    """Mean repetitions per source: ``source``, ``size`` (bytes of text) and ``rate``.

    ``weights`` has columns ``source`` and ``weight``; sources that it lacks get weight 0. Without
    it a source weighs its size to the power ``flatten``, which lifts small sources. The expected
    size of the output is that of the input. A null source is a source of its own.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    sizes = freeze(docs.groupBy("source").agg(size.alias("size")))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        known = weights.groupBy(F.col("source").alias("_name")).agg(F.sum("weight").alias("weight"))
        weighted = sizes.join(known, F.col("source").eqNullSafe(F.col("_name")), "left").drop("_name")
        weighted = weighted.fillna(0.0, "weight")
    total = weighted.agg(F.sum("size").alias("_bytes"), F.sum("weight").alias("_weights"))
    share = F.col("weight") / F.nullif("_weights", F.lit(0))
    rate = F.coalesce(share * F.col("_bytes") / F.col("size"), F.lit(0.0))
    return weighted.join(F.broadcast(total)).select("source", "size", rate.alias("rate"))


def _with_probabilities(rates: DataFrame) -> DataFrame:
    """Add the number of draws and the distribution function of one draw at 0, 1, 2, …"""
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    rates = rates.withColumn("draws", draws).withColumn("mean", F.col("rate") / F.col("draws"))
    start = F.struct(F.exp(-F.col("mean")).alias("term"), F.array(F.exp(-F.col("mean"))).alias("table"))
    grown = F.aggregate(
        F.sequence(F.lit(1), F.lit(STEPS)),
        start,
        lambda seen, k: F.struct(
            (seen["term"] * F.col("mean") / k).alias("term"),
            F.concat(
                seen["table"], F.array(F.element_at(seen["table"], -1) + seen["term"] * F.col("mean") / k)
            ).alias("table"),
        ),
        lambda seen: seen["table"],
    )
    # From where the sum no longer grows, no hash value can lie above it.
    below = F.filter(grown, lambda p: p < 1 - 2.0**-50)
    return rates.select(F.col("source").alias("_source"), "rate", "draws", below.alias("table"))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, flatten: float = 0.5, seed: int = 0
) -> DataFrame:
    """Repeat and drop documents so that sources reach their target weights, in random order.

    Returns the input's columns and ``copy`` (from 1), which replaces a column of that name. The
    draw depends on ``doc_id`` and ``seed`` alone, so equal ids are repeated equally often within a
    source and reruns agree. Null texts count as empty; an empty table gives an empty table.
    """
    docs = docs.drop("copy")
    table = _with_probabilities(source_rates(docs, weights, flatten))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("_from"), F.col("doc_id").alias("_id"))
    unit = lambda k: F.shiftrightunsigned(F.xxhash64("_id", F.lit(seed), k), 11) * F.lit(2.0**-53)
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda total, k: total + F.size(F.filter("table", lambda p: p <= unit(k))),
    )
    copies = (
        rows.join(table, F.col("_from").eqNullSafe(F.col("_source")))
        .withColumn("_count", count)
        .where("_count > 0")
        .select("row", "_id", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("copy"))
    )
    place = lambda salt: F.xxhash64("_id", "copy", F.lit(seed), F.lit(salt))
    return (
        copies.withColumn("_deal", place("partition"))
        .repartition("_deal")
        .sortWithinPartitions(place("order"))
        .select("row.*", "copy")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with sources weighed by the square root of their size."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
