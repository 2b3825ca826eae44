"""Keep the current table of specimen results up to date from the laboratory
feed read as a stream.

Each micro-batch is merged into the state by ``test_id``: the version with the
latest ``received_at`` wins, whatever the arrival order, so a late correction
replaces an older receipt, a late void removes the result and a resend changes
nothing.  Void winners stay in the state as tombstones, so an older receipt
arriving after the void cannot bring the result back.  No watermark drops late
rows.

The state is split into buckets by a hash of ``test_id``.  Batch N reads and
rewrites only the buckets its rows touch (``state/v=N/bucket=b``) and writes a
small manifest ``manifest/v=N`` naming, for every bucket, the version that
holds its current rows; untouched buckets are not copied.

Exactly-once across restarts: batch N reads only manifest N − 1 and the
folders it names, and writes its own folders with overwrite.  A replay of
batch N after a crash reads the same inputs and rewrites the same folders; a
half-written folder is never named by a manifest, because the manifest is
written last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcert.sources import lab_feed

STATE_COLUMNS = lab_feed.CURRENT_COLUMNS
STATE_SCHEMA = T.StructType([lab_feed.STRENGTH_TESTS_SCHEMA[c] for c in STATE_COLUMNS])
N_BUCKETS = 256


def bucket_of(test_id):
    return F.pmod(F.xxhash64(test_id), F.lit(N_BUCKETS)).cast("int")


def stream_source_path(path: str) -> str:
    """A single local file becomes a one-file glob; file streams need a
    folder or a pattern."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _versions(raw: DataFrame) -> DataFrame:
    """Latest version per test_id inside one batch, all state columns."""
    return lab_feed.latest_versions(raw, STATE_COLUMNS).select(*STATE_COLUMNS)


def _manifest(spark: SparkSession, root: str, version: int) -> dict[int, int]:
    """bucket -> version holding its rows, as of batch ``version``."""
    if version < 0:
        return {}
    rows = spark.read.parquet(f"{root}/manifest/v={version}").collect()
    return {int(r["bucket"]): int(r["version"]) for r in rows}


def _read_buckets(spark: SparkSession, root: str, placement: dict[int, int], buckets) -> DataFrame | None:
    paths = [f"{root}/state/v={placement[b]}/bucket={b}" for b in sorted(buckets) if b in placement]
    if not paths:
        return None
    return spark.read.schema(STATE_SCHEMA).parquet(*paths).select(*STATE_COLUMNS)


def merge_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    incoming = _versions(batch)
    # At most N_BUCKETS small integers reach the driver.
    touched = [r["bucket"] for r in incoming.select(bucket_of(F.col("test_id")).alias("bucket")).distinct().collect()]
    placement = _manifest(spark, root, batch_id - 1)
    previous = _read_buckets(spark, root, placement, touched)
    candidates = incoming.withColumn("_src", F.lit(1))
    if previous is not None:
        candidates = previous.withColumn("_src", F.lit(0)).unionByName(candidates)
    winners = candidates.groupBy("test_id").agg(
        F.max_by(F.struct(*[c for c in STATE_COLUMNS if c != "test_id"], "_src"), F.struct("received_at", "_src")).alias("_w")
    )
    state = winners.select("test_id", "_w.*").drop("_src").withColumn("bucket", bucket_of(F.col("test_id")))
    state.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/state/v={batch_id}")
    written = spark.read.parquet(f"{root}/state/v={batch_id}")
    won = written.select("test_id", F.col("received_at").alias("_won_at"))
    # A version is identified by (test_id, received_at); copies are identical. Versions that lose
    # within the batch itself count too.
    versions = batch.select(*STATE_COLUMNS)
    if previous is not None:
        versions = versions.unionByName(previous)
    losers = (
        versions
        .join(won, "test_id")
        .where(F.col("received_at") < F.col("_won_at"))
        .drop("_won_at")
        .dropDuplicates(["test_id", "received_at"])
    )
    voids = (
        incoming.where(F.col("status") == "void")
        .join(won, "test_id")
        .where(F.col("received_at") == F.col("_won_at"))
        .drop("_won_at")
    )
    history = losers.withColumn("reason", F.lit("superseded")).unionByName(
        voids.withColumn("reason", F.lit("void"))
    )
    history.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{root}/history/v={batch_id}")
    placement.update({int(b): batch_id for b in touched})
    spark.createDataFrame(sorted(placement.items()), "bucket int, version int").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{root}/manifest/v={batch_id}")


def run_ingest_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process everything available in ``source`` (``availableNow`` trigger)
    and return the current table: the latest state without tombstones."""
    reader = spark.readStream.schema(lab_feed.STRENGTH_TESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(source))
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, root)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """Current results: every bucket at the version the newest manifest names,
    tombstones removed."""
    last = spark.read.parquet(f"{root}/manifest").agg(F.max("v")).first()[0]
    placement = _manifest(spark, root, int(last))
    state = _read_buckets(spark, root, placement, placement.keys())
    if state is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    cur = state.where(F.col("status") != "void")
    cur = cur.withColumns(
        {c: F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)) for c in lab_feed.DOUBLE_COLUMNS}
    ).withColumn("mix_code", lab_feed.normalise_mix_code(F.col("mix_code")))
    return cur.select(*STATE_COLUMNS)
