"""Later results per decision against a plain loop over all pairs."""

import datetime as dt
import random

import pytest

from mixcert.operators.outcomes import later_results


def test_sums_match_all_pairs(spark):
    # Made-up decisions and results of one busy kind and a few others, many at equal times or around midnight.
    rng, start = random.Random(9), dt.datetime(2024, 2, 27, 23, 59, 58)
    when = lambda: start + dt.timedelta(days=rng.randrange(4), seconds=rng.randrange(5))
    kind = lambda: rng.choice(["busy"] * 8 + ["b", "c", None])
    decisions = [(i, kind(), when() if i % 11 else None) for i in range(150)]
    results = [(kind(), when(), float(rng.randrange(20, 50)) if rng.random() < 0.9 else None) for _ in range(400)]
    found = later_results(
        spark.createDataFrame(decisions, "id long, kind string, at timestamp").repartition(3),
        spark.createDataFrame(results, "kind string, at timestamp, strength double"), ["kind"], "strength", 35.0,
    ).collect()
    assert len(found) == len(decisions)
    for i, own, at in decisions:
        values = [v for k, t, v in results if k == own and None not in (own, at, v) and t >= at]
        r = next(r for r in found if r["id"] == i)
        assert (r["n"], r["reached"]) == (len(values), sum(v >= 35 for v in values)) and r["total"] == pytest.approx(sum(values))
