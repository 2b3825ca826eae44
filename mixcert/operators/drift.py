"""Alarms for series that keep running above or below their forecast.

Two sums per series add up how far its values lie above and below what was expected;
an alarm sets both back. A series is cut into blocks that are read side by side. What a
block does depends on the sums it starts with, but only through the place of its first
alarm, as all after it starts from zero. So each block first lists how high a sum must
start for an alarm at each place; one short pass over blocks then finds their true starts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcert.session import fanout_partitions, freeze, ship_package

SLACK = 0.5  # deviation, in standard deviations, that adds nothing
LIMIT = 5.0
BLOCK_ROWS = 500_000
_REPLY = "n long, high double, low double, up double, down double, firsts array<struct<side:int,need:double,at:long,high:double,low:double,since:long>>"


def next_alarm(z: np.ndarray, at: int, high: float = 0.0, low: float = 0.0) -> tuple[int, float, float]:
    """The first alarm from row ``at`` on (``len(z)``: none) and both sums there or at the end."""
    size = 256
    while at < len(z):
        part = z[at : at + size]
        up, down = np.cumsum(part - SLACK), np.cumsum(-part - SLACK)
        highs = up - np.minimum(np.minimum.accumulate(up), -high)
        lows = down - np.minimum(np.minimum.accumulate(down), -low)
        over = np.flatnonzero(np.maximum(highs, lows) > LIMIT)
        if len(over):
            return at + int(over[0]), float(highs[over[0]]), float(lows[over[0]])
        high, low = float(highs[-1]), float(lows[-1])
        at, size = at + len(part), 2 * size
    return len(z), high, low


def block_reply(z: np.ndarray) -> dict:
    """How a block ends for any sums at its start: without an alarm, and after a first alarm at each possible place."""
    quiet, high, low = next_alarm(z, 0)
    ends: dict[int, tuple[float, float, int]] = {}

    def end_after(place: int) -> tuple[float, float, int]:
        chain = []
        while place not in ends:
            chain.append(place)
            following, h, l = next_alarm(z, place + 1)
            if following == len(z):
                ends[place] = (h, l, len(z) - place - 1)
            else:
                place = following
        for p in chain:
            ends[p] = ends[place]
        return ends[place]

    firsts = []
    up, down = np.cumsum(z - SLACK), np.cumsum(-z - SLACK)
    for side, total in enumerate((up, down)):
        # A start of more than ``need`` raises the alarm; only new peaks ask for less than before.
        peak = np.maximum.accumulate(total[:quiet])
        new = np.flatnonzero(np.diff(peak, prepend=0.0) > 0) if quiet else []
        firsts += [(side, LIMIT - float(peak[p]), int(p), *end_after(int(p))) for p in new if peak[p] > 0]
    if quiet < len(z):
        firsts.append((0, -1.0, quiet, *end_after(quiet)))
    return {"n": len(z), "high": high, "low": low, "up": float(up[-1]), "down": float(down[-1]), "firsts": firsts}


def _starts(pdf: pd.DataFrame) -> pd.DataFrame:
    """The sums at the start of each block of one series, and the rows since its last alarm."""
    high, low, since, out = 0.0, 0.0, 0, []
    pdf = pdf.sort_values("block")
    for r in pdf.itertuples():
        out.append((high, low, since))
        hit = [f for f in r.firsts if (high, low)[f["side"]] > f["need"]]
        if hit:
            first = min(hit, key=lambda f: f["at"])
            high, low, since = first["high"], first["low"], first["since"]
        else:
            high, low, since = max(r.high, high + r.up), max(r.low, low + r.down), since + r.n
    return pdf[["series", "block"]].assign(**dict(zip(("high", "low", "since"), zip(*out))))


def _alarms(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["at", "id"])
    z = pdf["z"].to_numpy(float)
    high, low, since = pdf[["high", "low", "since"]].iloc[0]
    begin, found = 0, []
    while True:
        place, high, low = next_alarm(z, begin, high, low)
        if place == len(z):
            break
        found.append((place, "high" if high > LIMIT else "low", max(high, low), int(since) + place - begin + 1))
        begin, high, low, since = place + 1, 0.0, 0.0, 0
    if not found:
        return pd.DataFrame()
    rows = pdf[["series", "id", "at"]].iloc[[f[0] for f in found]].reset_index(drop=True)
    return rows.assign(direction=[f[1] for f in found], statistic=[f[2] for f in found], n_results=[f[3] for f in found])


def drift_alarms(rows: DataFrame, series: str, at: str, key: str, z: Column) -> DataFrame:
    """Alarms of every series, whose rows follow each other by ``at``, then by the unique ``key``.

    ``z`` is a row's deviation from its forecast in standard deviations; rows without it or without ``at`` are left out.
    Returns ``series``, ``key`` and ``at`` of the row that raised the alarm, ``direction`` ('high' or 'low'), ``statistic``
    (the sum that passed the limit) and ``n_results`` (rows since the last alarm, this one included)."""
    ship_package(rows.sparkSession)
    rows = rows.select(F.col(series).alias("series"), F.col(at).alias("at"), F.col(key).alias("id"), z.alias("z"))
    rows = freeze(rows.where(F.col("z").isNotNull() & F.col("at").isNotNull()))
    parts = max(fanout_partitions(rows.sparkSession, 1), rows.count() // BLOCK_ROWS + 1)
    # Borders between blocks depend on the layout, so they are written down once.
    blocks = freeze(rows.repartitionByRange(parts, "series", "at", "id").withColumn("block", F.spark_partition_id()))

    def reply(pdf: pd.DataFrame) -> pd.DataFrame:
        found = block_reply(pdf.sort_values(["at", "id"])["z"].to_numpy(float))
        names = ("side", "need", "at", "high", "low", "since")
        found["firsts"] = [dict(zip(names, f)) for f in found["firsts"]]
        return pd.DataFrame([{"series": pdf["series"].iloc[0], "block": pdf["block"].iloc[0], **found}])

    kind = blocks.schema["series"].dataType.simpleString()
    replies = blocks.groupBy("series", "block").applyInPandas(reply, f"series {kind}, block int, {_REPLY}")
    starts = replies.groupBy("series").applyInPandas(_starts, f"series {kind}, block int, high double, low double, since long")
    started = blocks.join(starts, blocks["series"].eqNullSafe(starts["series"]) & (blocks["block"] == starts["block"]))
    started = started.select(blocks["*"], "high", "low", "since")
    fields = [T.StructField(c, blocks.schema[c].dataType) for c in ("series", "id", "at")]
    fields += [T.StructField("direction", T.StringType()), T.StructField("statistic", T.DoubleType()), T.StructField("n_results", T.LongType())]
    found = started.groupBy("series", "block").applyInPandas(_alarms, T.StructType(fields))
    return found.withColumnsRenamed({"series": series, "id": key, "at": at})
