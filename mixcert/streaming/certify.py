"""Certify candidate mixes as they are proposed.

The candidate stream is de-duplicated on ``candidate_id`` with streaming state
(kept in the checkpoint, so a repeated row is dropped even across restarts, and on
disk, as any candidate may be repeated at any time and so none is ever forgotten);
every micro-batch is scored against the static saved models and written to
``decisions/batch=N`` with overwrite, so a replayed batch rewrites the same
rows instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixcert.functions.features import AMOUNTS, nan_to_null
from mixcert.operators import decision, scoring
from mixcert.session import fanout_partitions
from mixcert.sources.candidates import MIX_CANDIDATES_SCHEMA
from mixcert.streaming.ingest import stream_source_path

DECISION_COLUMNS = [
    "model", "candidate_id", "reliability_prob", "cost", "approved", "expected_strength", "strength_std"
]
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_certify_stream(
    spark: SparkSession,
    source: str,
    draws: DataFrame,
    scalers: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(MIX_CANDIDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(source)).dropDuplicates(["candidate_id"])
    parts = fanout_partitions(spark)
    tables = scoring.scoring_tables(draws, scalers)  # the models stay the same for all batches

    def decide(batch: DataFrame, batch_id: int) -> None:
        rows = nan_to_null(batch.repartition(parts, "candidate_id"), AMOUNTS)
        decisions = decision.certify(rows, draws, scalers, tables=tables)
        decisions.select(*DECISION_COLUMNS).write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}")

    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        query = (
            stream.writeStream.foreachBatch(decide)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(_STATE_STORE, before)
    return spark.read.parquet(out_root).select(*DECISION_COLUMNS)
