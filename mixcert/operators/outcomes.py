"""What happened after a decision: later results of the same kind, summed per decision.

A busy kind has many decisions and many results, so pairing them is out of the
question. Results are added up twice instead: within each day in order of time, and
over days. No task gets more than one day of a kind, or one row per day of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcert.functions.features import all_present

DAY = 86_400_000_000


def later_results(decisions: DataFrame, results: DataFrame, same: list[str], value: str, least: float) -> DataFrame:
    """Add to each decision the results at or after its time.

    Both tables have a timestamp ``at`` and the columns ``same``, which must be equal and not null; ``results`` has
    ``value``. Added are ``n`` (results), ``reached`` (those of at least ``least``) and ``total`` (sum of values)."""
    sums = {"n": F.lit(1), "reached": (F.col(value) >= least).cast("long"), "total": F.col(value)}
    carried = [c for c in decisions.columns if c not in (*same, "at")]
    known = decisions.where(all_present([*same, "at"])).select(*same, "at", F.struct(*carried).alias("_row"))
    counted = results.where(all_present([*same, "at", value])).select(*same, "at", *[c.alias(f"_{name}") for name, c in sums.items()])
    events = known.unionByName(counted, allowMissingColumns=True).withColumn("_day", F.floor(F.unix_micros("at") / DAY))

    # Of one moment, results come before decisions, so that they count for them.
    order = Window.partitionBy(*same, "_day").orderBy(F.desc("at"), F.col("_row").isNotNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.withColumns({f"_{name}": F.sum(f"_{name}").over(so_far) for name in sums}).where("_row is not null")
    days = events.groupBy(*same, "_day").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in sums])
    after = Window.partitionBy(*same).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*same, "_day", *[F.sum(f"_{name}").over(after).alias(f"_later_{name}") for name in sums])
    both = {name: F.coalesce(f"_{name}", F.lit(0)) + F.coalesce(f"_later_{name}", F.lit(0)) for name in sums}
    found = within.join(days, [*same, "_day"]).select(*same, "at", "_row.*", *[c.alias(name) for name, c in both.items()])
    others = decisions.where(~all_present([*same, "at"])).withColumns({name: F.lit(0) for name in sums})
    return found.unionByName(others)
