"""Exact top-k search by tiles of matrix products.

Vectors are packed into blocks. Each block of queries meets each block of
candidates in one matrix product, from which only the best few per query are
kept; the short lists are then merged in groups until one is left per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcert.session import ship_package, table_path

QUERY_ROWS = 2048
BLOCK_ROWS = 4096
FAN_IN = 16
_BLOCK = "side int, first long, ids binary, width int, vectors binary"
_LISTS = "side int, shard int, row binary, query binary, vec binary, score binary"


def _pack(rows_per_block: int):
    def pack(batches):
        first = 0
        for batch in batches:
            for at in range(0, batch.num_rows, rows_per_block):
                part = batch.slice(at, rows_per_block)
                vectors = part.column("vector")
                widths = np.diff(vectors.offsets.to_numpy())
                width = int(widths.max(initial=0))
                matrix = np.zeros((part.num_rows, width), np.int64)
                matrix[np.arange(width) < widths[:, None]] = vectors.flatten().to_numpy()
                ids = part.column("id").to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"side": [batch.column("side")[0].as_py()], "first": [first], "ids": [ids.tobytes()], "width": [width],
                     "vectors": [matrix.tobytes()]},
                    schema=pa.schema([("side", pa.int32()), ("first", pa.int64()), ("ids", pa.binary()),
                                      ("width", pa.int32()), ("vectors", pa.binary())]),
                )
                first += part.num_rows

    return pack


def best_of(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best, ordered by query, score downwards and id upwards."""
    order = np.lexsort((vec, -score, query))
    query = query[order]
    first = np.searchsorted(query, query)
    return order[np.arange(len(order)) - first < k]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where all sums are small enough to be exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _lists(side: int, shard: int, row, query, vec, score) -> pa.RecordBatch:
    rows = {"side": [side], "shard": [shard], "row": [row.tobytes()], "query": [query.tobytes()], "vec": [vec.tobytes()],
            "score": [score.tobytes()]}
    kinds = [("side", pa.int32()), ("shard", pa.int32()), ("row", pa.binary()), ("query", pa.binary()),
             ("vec", pa.binary()), ("score", pa.binary())]
    return pa.RecordBatch.from_pydict(rows, schema=pa.schema(kinds))


def _search(k: int):
    def tile(batches):
        for batch in batches:
            for row in batch.to_pylist():
                matrix = lambda ids, width, data: np.frombuffer(data, np.int64).reshape(len(ids), width)
                queries = np.frombuffer(row["q_ids"], np.int64)
                ids = np.frombuffer(row["ids"], np.int64)
                a = matrix(queries, row["q_width"], row["q_vectors"])
                b = matrix(ids, row["width"], row["vectors"])
                found = []
                for at in range(0, len(queries), 256):
                    scores = _products(a[at : at + 256], b)
                    scores[queries[at : at + 256, None] == ids] = np.iinfo(np.int64).min
                    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else scores.min(axis=1)
                    q, c = np.nonzero((scores >= least[:, None]) & (scores > np.iinfo(np.int64).min))
                    best = best_of(q, ids[c], scores[q, c], k)
                    found.append((row["q_first"] + at + q[best], queries[at + q[best]], ids[c[best]], scores[q[best], c[best]]))
                yield _lists(row["q_side"], row["shard"], *map(np.concatenate, zip(*found)))

    return tile


def _merge(k: int):
    def merge(table: pa.Table) -> pa.Table:
        arrays = [np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("row", "query", "vec", "score")]
        best = best_of(arrays[0], *arrays[2:], k)
        side, shard = table.column("side")[0].as_py(), table.column("shard")[0].as_py()
        return pa.Table.from_batches([_lists(side, shard, *(a[best] for a in arrays))])

    return merge


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` candidates with the highest inner product, without the query itself.

    Both inputs have ``id`` (long) and ``vector`` (array of long); rows with a null in either take no
    part, and vectors of unequal length are compared over the components that both have. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id. Queries equal in
    id and vector count as one; where vectors differ under one id, each has a list of its own. Every row
    of ``candidates`` is a candidate, also where ids repeat.
    """
    spark = queries.sparkSession
    ship_package(spark)

    def blocks(rows: DataFrame, size: int) -> DataFrame:
        rows = rows.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
        return rows.select(F.spark_partition_id().alias("side"), "id", "vector").mapInArrow(_pack(size), _BLOCK)

    tiles = queries.where("id is not null").count() // QUERY_ROWS + 1
    # Sorted, so that a task that runs again gives rows the same numbers.
    asked = queries.select("id", "vector").distinct().repartition(tiles, "id").sortWithinPartitions("id", "vector")
    asked = blocks(asked, QUERY_ROWS).select(
        F.col("side").alias("q_side"), F.col("first").alias("q_first"), F.col("ids").alias("q_ids"), F.col("width").alias("q_width"),
        F.col("vectors").alias("q_vectors"),
    )
    shards = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored = blocks(candidates, BLOCK_ROWS).withColumn(
        "shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int")
    )
    # Every block of queries is sent once to each shard of candidates.
    sent = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    # Few queries look small before they are repeated for every shard, so Spark would gather all copies on the driver.
    lists = stored.join(sent.hint("merge"), "shard").mapInArrow(_search(k), _LISTS)
    while shards > 1:
        shards = -(-shards // FAN_IN)
        lists = lists.withColumn("shard", F.pmod("shard", F.lit(shards)))
        lists = lists.groupBy("side", "shard").applyInArrow(_merge(k), _LISTS)

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                number, query, vec, score = (np.frombuffer(row[c], np.int64) for c in ("row", "query", "vec", "score"))
                rank = np.arange(len(query)) - np.searchsorted(number, number) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), pa.array(rank.astype(np.int32)), pa.array(vec), pa.array(score)],
                    names=["query_id", "rank", "vec_id", "score"],
                )

    return lists.mapInArrow(unpack, "query_id long, rank int, vec_id long, score long")


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """Top matches among all embeddings for each vector whose id is divisible by ``every``.

    Components are scaled to whole numbers; vectors with null or non-finite components are left out.
    """
    rows = spark.read.parquet(table_path(data_dir, "embeddings")).where(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    rows = rows.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_k(rows.where(F.col("id") % every == 0), rows, k)
