"""Resharding a corpus with as little data moved as possible.

Old shards hold more or fewer rows than the new ones may. Which rows go where is
a minimum-cost flow: a block of rows that stays costs nothing, and one that moves
costs its bytes. The small network is solved on the driver from sizes alone; the
data is then rewritten in one pass.
"""

from __future__ import annotations

import heapq
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mixcert.llm.batches import with_fields
from mixcert.operators.ranking import global_row_number
from mixcert.session import checkpoint_dir, freeze, table_path

ROW_BYTES = 16  # stored with each row beside its text


def min_cost_flow(
    supply: dict, demand: dict, arcs: dict[tuple, float]
) -> dict[tuple, int]:
    """Cheapest flow of whole units from ``supply`` to ``demand`` over arcs with a cost per unit.

    Both are node → units, and their totals are equal. Arcs have no limit. Each step sends as much as
    possible along the cheapest path that is left, where flow already sent may be taken back.
    """
    supply, demand, flow = dict(supply), dict(demand), {}
    after, potential = {}, {}
    for a, b in arcs:
        after.setdefault(a, set()).add(b)
        after.setdefault(b, set()).add(a)
        potential[a] = potential[b] = 0.0
    while any(supply.values()):
        cost = {n: 0.0 for n, units in supply.items() if units}
        came, done, queue = {}, set(), [(0.0, i, n) for i, n in enumerate(cost)]
        ties = len(queue)
        while queue:
            c, _, n = heapq.heappop(queue)
            if n in done:
                continue
            done.add(n)
            for m in after.get(n, ()):
                price = arcs.get((n, m))
                if flow.get((m, n)):
                    price = -arcs[m, n] if price is None else min(price, -arcs[m, n])
                if price is None:
                    continue
                reached = c + max(0.0, price + potential[n] - potential[m])
                if reached < cost.get(m, float("inf")):
                    cost[m], came[m], ties = reached, n, ties + 1
                    heapq.heappush(queue, (reached, ties, m))
        ends = [n for n, units in demand.items() if units and n in done]
        if not ends:
            raise ValueError("supply cannot reach demand")
        end = min(ends, key=lambda n: cost[n] + potential[n])
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        back = [(b, a) for a, b in steps if flow.get((b, a)) and -arcs[b, a] <= arcs.get((a, b), float("inf"))]
        units = min([supply[path[0]], demand[end], *(flow[s] for s in back)])
        for a, b in steps:
            if (b, a) in back:
                flow[b, a] -= units
            else:
                flow[a, b] = flow.get((a, b), 0) + units
        supply[path[0]] -= units
        demand[end] -= units
        furthest = max(cost.values())
        for n in potential:
            potential[n] += cost.get(n, furthest)
    return {arc: units for arc, units in flow.items() if units}


def plan_transfers(blocks: list[tuple[int, int, int, int]], shards: int) -> dict[int, list[tuple[int, int]]]:
    """Where each old shard's rows go, as runs of (new shard, rows) in the order of its blocks.

    ``blocks`` lists old shard, block, rows and bytes, largest rows first within a shard. New shards
    take equally many rows, give or take one. Old shards 0 to ``shards`` - 1 continue as new ones.
    """
    held: dict[int, int] = {}
    for old, _, rows, _ in blocks:
        held[old] = held.get(old, 0) + rows
    total = sum(held.values())
    fullest = sorted(range(shards), key=lambda s: (-held.get(s, 0), s))
    room = {("new", s): total // shards + (place < total % shards) for place, s in enumerate(fullest)}
    supply = {}
    arcs = {("moved", n): 0.0 for n in room}
    for old, block, rows, size in blocks:
        supply["old", old, block] = rows
        arcs[("old", old, block), "moved"] = size / rows
        if old < shards:
            arcs[("old", old, block), ("new", old)] = 0.0
    flow = min_cost_flow(supply, room, arcs)
    arriving = [[n[1], units] for (a, n), units in sorted(flow.items(), key=str) if a == "moved"]
    runs: dict[int, list[tuple[int, int]]] = {}
    for old, block, rows, _ in blocks:
        stays = flow.get((("old", old, block), ("new", old)), 0)
        run = [(old, stays)] if stays else []
        leaves = rows - stays
        while leaves:
            units = min(leaves, arriving[-1][1])
            run.append((arriving[-1][0], units))
            leaves -= units
            arriving[-1][1] -= units
            if not arriving[-1][1]:
                arriving.pop()
        runs.setdefault(old, []).extend(run)
    return runs


_KEY = ["size", "id", "version"]


def _copy_numbers(ranked: DataFrame, cuts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The keys of rows that have copies and at whose first or a later copy a cut falls, and the cuts with
    the number of copies (``copy``) that stay before each."""
    same = ["old", *_KEY]
    firsts = ranked.join(F.broadcast(cuts.select(*same).distinct()), same).groupBy(*same)
    firsts = freeze(firsts.agg(F.min("place").alias("first"), F.count("*").alias("copies")))
    return firsts.where("copies > 1").select(*same), cuts.join(F.broadcast(firsts), same).withColumn("copy", F.col("place") - F.col("first"))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Replace ``old_shard`` by ``shard``, so that rows per new shard differ by one at most and the
    fewest bytes change their shard.

    ``docs`` has ``doc_id``, ``text`` and ``old_shard`` (from 0; null: no shard yet, as for new rows). Its
    other columns stay, except one named ``shard``. Equal rows may be dealt to several shards.
    """
    spark = docs.sparkSession
    old = F.coalesce(F.col("old_shard").cast("int"), F.lit(shards + (1 << 20)))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    key = F.struct((-size).alias("size"), F.coalesce("doc_id", F.lit(-(1 << 62))).alias("id"), F.xxhash64("text").alias("version"))
    ranked = freeze(global_row_number(docs.select(old.alias("old"), key.alias("key")).select("old", "key.*"), _KEY, ["old"], out_col="place"))
    block = F.floor(F.log2(-F.col("size"))).cast("int")
    blocks = ranked.groupBy("old", block.alias("block")).agg(F.count("*").alias("rows"), -F.sum("size"))
    runs = plan_transfers([tuple(r) for r in blocks.orderBy("old", F.desc("block")).collect()], shards)

    # The first row of each run tells where to cut: a few rows for each old shard and block.
    cuts = []
    for shard, run in runs.items():
        place = 0
        for step, (new, rows) in enumerate(run):
            cuts.append((shard, place, step, new))
            place += rows
    cuts = spark.createDataFrame(cuts, "old int, place long, step int, new int")
    cuts = freeze(ranked.join(F.broadcast(cuts), ["old", "place"]))
    copied, cuts = _copy_numbers(ranked, cuts)
    found = cuts.groupBy("old").agg(F.array_sort(F.collect_list(F.struct("step", *_KEY, "copy", "new"))).alias("runs"))
    found = spark.createDataFrame(found.collect(), found.schema)

    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("shard", "old_shard")]).alias("row"), old.alias("old"), key.alias("key"))
    rows = rows.select("row", "old", *[F.col("key")[c].alias(c) for c in _KEY], F.lit(0).cast("long").alias("copy"))
    same = ["old", *_KEY]
    if not copied.isEmpty():
        # Equal rows on both sides of a cut get numbers, in any order that is written down.
        numbered = rows.join(F.broadcast(copied), same).drop("copy").withColumn("any", F.monotonically_increasing_id())
        numbered = global_row_number(numbered, ["any"], same, out_col="copy").drop("any")
        rows = rows.join(F.broadcast(copied), same, "left_anti").unionByName(numbered)
    own = F.struct(*_KEY, "copy")
    passed = F.filter("runs", lambda r: F.struct(*[r[c] for c in [*_KEY, "copy"]]) <= own)
    return rows.join(F.broadcast(found), "old").select("row.*", F.element_at(passed, -1)["new"].alias("shard"))


def write_shards(docs: DataFrame, folder: str) -> DataFrame:
    """Write rows by their ``shard`` and read them back with ``slot``, their place in the shard from 0
    without gaps. Adaptive execution gives each shard as many tasks and files as its size needs. A
    column named ``slot`` is replaced."""
    docs = docs.drop("slot")
    docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    columns = [c for c in docs.columns if c != "shard"]
    rows = docs.sparkSession.read.schema(with_fields(docs.select(*columns).schema, "shard int")).parquet(folder)
    rows = rows.select(
        F.struct(*columns).alias("row"), "shard", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at")
    )
    counts = rows.groupBy("shard", "file").count()
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return rows.join(starts, ["shard", "file"]).select("row.*", "shard", (F.col("start") + F.col("at")).alias("slot"))


def resharded_documents(spark: SparkSession, data_dir: str, old_shards: int = 32, shards: int = 40) -> DataFrame:
    """Move the documents from hashed shards to more shards with equally many rows."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    docs = docs.withColumn("old_shard", F.pmod(F.xxhash64("doc_id"), F.lit(old_shards)).cast("int"))
    folder = f"{checkpoint_dir(spark).rstrip('/')}/shards-{uuid.uuid4().hex}"
    text = F.coalesce("text", F.lit(""))
    return write_shards(assign_shards(docs, shards), folder).select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
