"""Exact quantiles with bounded memory.

``percentile`` keeps every distinct value of a group in one buffer.  Here the
order statistics behind each quantile (ranks floor and ceil of p·(n − 1)) are
found by narrowing: every pass is one distributed histogram with ``n_bins``
equal-width bins over the current value range of each (group, rank) target;
only the bin counts reach the driver, which keeps, per target, the bin that
holds its rank.  A target is settled when its range holds one distinct value,
or few enough rows to be ranked directly (at most ``direct_rows`` values,
collected for that target only).  Memory is bounded by n_bins × targets,
whatever the number of rows or distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcert.operators.histogram import bin_index
from mixcert.session import freeze


def _rank_directly(df: DataFrame, columns: list[str], direct: list, settled: dict) -> None:
    """Settle small targets in one job: fetch the few values of each target's
    range together and pick the wanted rank."""
    if not direct:
        return
    structs = []
    for t, (key, _, mn, mx) in enumerate(direct):
        x = F.col(columns[key[0]]).cast("double")
        structs.append(F.when((x >= F.lit(mn)) & (x <= F.lit(mx)), F.struct(F.lit(t).alias("t"), x.alias("v"))))
    rows = (
        df.select(F.explode(F.array(*structs)).alias("_h"))
        .where(F.col("_h").isNotNull())
        .select("_h.t", "_h.v")
        .collect()
    )
    values: dict[int, list[float]] = {}
    for r in rows:
        values.setdefault(r["t"], []).append(r["v"])
    for t, (key, acc, _, _) in enumerate(direct):
        settled[key] = sorted(values[t])[key[1] - acc]


def exact_quantiles(
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    n_bins: int = 4096,
    direct_rows: int = 1_000,
) -> dict[str, list[float | None]]:
    """column -> quantiles (linear interpolation between order statistics).
    The needed columns are materialised once, so the passes re-read a compact
    table instead of recomputing ``df``."""
    df = freeze(df.select(*columns))
    stats = df.agg(
        *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(columns)],
        *[F.min(F.col(c).cast("double")).alias(f"_lo{i}") for i, c in enumerate(columns)],
        *[F.max(F.col(c).cast("double")).alias(f"_hi{i}") for i, c in enumerate(columns)],
    ).first()
    # target: (column index, rank) -> [lo, hi, rows below lo]
    targets: dict[tuple[int, int], list] = {}
    settled: dict[tuple[int, int], float] = {}
    for i, _ in enumerate(columns):
        n = stats[f"_n{i}"]
        if not n:
            continue
        for p in probs:
            for rank in {math.floor(p * (n - 1)), math.ceil(p * (n - 1))}:
                targets[(i, rank)] = [stats[f"_lo{i}"], stats[f"_hi{i}"], 0]
    while True:  # every pass narrows each open range to one of its bins
        open_targets = {k: v for k, v in targets.items() if k not in settled}
        for key, (lo, hi, _) in list(open_targets.items()):
            if lo == hi:
                settled[key] = lo
                del open_targets[key]
        if not open_targets:
            break
        # One histogram per distinct open range, all in one pass over the rows.
        ranges = sorted({(k[0], v[0], v[1]) for k, v in open_targets.items()})
        structs = []
        for r, (i, lo, hi) in enumerate(ranges):
            x = F.col(columns[i]).cast("double")
            width = (hi - lo) / n_bins
            inside = (x >= F.lit(lo)) & (x <= F.lit(hi))
            structs.append(
                F.when(
                    inside,
                    F.struct(
                        F.lit(r).alias("r"),
                        bin_index(x, F.lit(lo), F.lit(width), n_bins).alias("b"),
                        x.alias("x"),
                    ),
                )
            )
        hits = (
            df.select(F.explode(F.array(*structs)).alias("_h"))
            .where(F.col("_h").isNotNull())
            .select("_h.r", "_h.b", "_h.x")
        )
        counts = (
            hits.groupBy("r", "b")
            .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("mn"), F.max("x").alias("mx"))
            .collect()
        )
        by_range: dict[int, dict[int, tuple]] = {}
        for row in counts:
            by_range.setdefault(row["r"], {})[row["b"]] = (row["c"], row["mn"], row["mx"])
        direct: list[tuple[tuple[int, int], int, float, float]] = []
        for key, (lo, hi, below) in open_targets.items():
            r = ranges.index((key[0], lo, hi))
            bins = by_range.get(r, {})
            acc = below
            for b in sorted(bins):
                c, mn, mx = bins[b]
                if key[1] < acc + c:
                    if mn == mx:
                        settled[key] = mn
                    elif c <= direct_rows:
                        direct.append((key, acc, mn, mx))
                    else:
                        targets[key] = [mn, mx, acc]
                    break
                acc += c
        _rank_directly(df, columns, direct, settled)
    out: dict[str, list[float | None]] = {}
    for i, c in enumerate(columns):
        n = stats[f"_n{i}"]
        if not n:
            out[c] = [None] * len(probs)
            continue
        qs = []
        for p in probs:
            pos = p * (n - 1)
            a, b = settled[(i, math.floor(pos))], settled[(i, math.ceil(pos))]
            qs.append(a + (pos - math.floor(pos)) * (b - a))
        out[c] = qs
    return out
