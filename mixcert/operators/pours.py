"""Specimens of one pour share a recipe, so they can correct each other's records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcert.functions.features import AMOUNTS, TARGET

_DAY = 86_400_000_000


def restore_recipes(tests: DataFrame) -> DataFrame:
    """Give every specimen the amounts that most specimens of its pour have.

    ``tests`` has ``test_id``, ``batch_id``, the seven amounts, ``age``, ``cast_at``, ``tested_at`` and the strength.
    Of equally frequent amounts the largest counts, and a missing age becomes the whole days from casting to test.
    ``n_restored`` says how many of the eight values changed."""
    # Few recipes differ within a pour, so counting whole recipes first keeps what is shuffled small.
    recipes = tests.groupBy("batch_id", *AMOUNTS).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("amount"), F.col(a).alias("value")) for i, a in enumerate(AMOUNTS)]))
    votes = recipes.select("batch_id", "n", each.alias("v")).where(F.col("v.value").isNotNull())
    votes = votes.groupBy("batch_id", "v.amount", "v.value").agg(F.sum("n").alias("n"))
    most = lambda i: F.max(F.when(F.col("amount") == i, F.struct("n", "value")))["value"]
    agreed = votes.groupBy("batch_id").agg(*[most(i).alias(f"_{a}") for i, a in enumerate(AMOUNTS)])

    days = F.floor((F.unix_micros("tested_at") - F.unix_micros("cast_at")) / _DAY).cast("int")
    new = {a: F.col(f"_{a}") for a in AMOUNTS} | {"age": F.coalesce("age", days)}
    changed = sum((~F.col(c).eqNullSafe(v)).cast("int") for c, v in new.items())
    return tests.join(agreed, "batch_id", "left").select(
        "test_id", "batch_id", *[v.alias(c) for c, v in new.items()], TARGET, changed.alias("n_restored")
    )
