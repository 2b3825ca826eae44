"""Streaming jobs: feeding the tables in pieces, with a stop and restart in
between, ends with exactly the rows of the batch jobs."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import assert_frames_match
from mixcert.operators import decision
from mixcert.plans import inputs, profiling
from mixcert.sources import lab_feed
from mixcert.streaming.certify import run_certify_stream
from mixcert.streaming.ingest import run_ingest_stream


def _pieces(path: str, n: int, order_col: str, shuffle: bool = False) -> list[pa.Table]:
    """The table cut into n consecutive pieces in ``order_col`` order, schema kept."""
    table = pq.read_table(path).sort_by(order_col)
    bounds = np.linspace(0, table.num_rows, n + 1).astype(int)
    pieces = [table.slice(a, b - a) for a, b in zip(bounds[:-1], bounds[1:])]
    if shuffle:
        pieces = pieces[::-1]
    return pieces


def _write(table: pa.Table, folder: str, name: str):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def _batch_current(spark, path):
    raw = lab_feed.read_strength_tests(spark, path)
    return lab_feed.current_tests(raw).toPandas()


def test_ingest_stream_with_restart_equals_batch(spark, odd_dir):
    src_file = os.path.join(odd_dir, "strength_tests.parquet")
    work = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(work, "feed")
    pieces = _pieces(src_file, 4, "received_at")
    _write(pieces[0], src, "part-0.parquet")
    _write(pieces[1], src, "part-1.parquet")
    run_ingest_stream(spark, src, work + "/out", work + "/ckpt", max_files_per_trigger=1)
    _write(pieces[2], src, "part-2.parquet")
    _write(pieces[3], src, "part-3.parquet")
    got = run_ingest_stream(spark, src, work + "/out", work + "/ckpt", max_files_per_trigger=1).toPandas()
    want = _batch_current(spark, src_file)
    assert got.test_id.is_unique
    assert_frames_match(got[want.columns], want)
    history = spark.read.parquet(work + "/out/history").toPandas()
    assert set(history.reason) <= {"superseded", "void"}


def test_ingest_stream_is_independent_of_arrival_order(spark, odd_dir):
    src_file = os.path.join(odd_dir, "strength_tests.parquet")
    work = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(work, "feed")
    for i, piece in enumerate(_pieces(src_file, 3, "received_at", shuffle=True)):
        _write(piece, src, f"part-{i}.parquet")
    got = run_ingest_stream(spark, src, work + "/out", work + "/ckpt", max_files_per_trigger=1).toPandas()
    want = _batch_current(spark, src_file)
    assert_frames_match(got[want.columns], want)


def test_certify_stream_with_restart_equals_batch(spark, odd_dir):
    src_file = os.path.join(odd_dir, "mix_candidates.parquet")
    work = tempfile.mkdtemp(prefix="certify-")
    src = os.path.join(work, "feed")
    pieces = _pieces(src_file, 3, "proposed_at")
    # A repeated candidate row arriving in a later file must not be decided twice.
    repeat = pa.concat_tables([pieces[2], pieces[0].slice(0, 3)])
    draws, scalers = inputs.saved_model(spark, odd_dir)
    _write(pieces[0], src, "part-0.parquet")
    run_certify_stream(spark, src, draws, scalers, work + "/out", work + "/ckpt", max_files_per_trigger=1)
    _write(pieces[1], src, "part-1.parquet")
    _write(repeat, src, "part-2.parquet")
    got = run_certify_stream(spark, src, draws, scalers, work + "/out", work + "/ckpt", max_files_per_trigger=1)
    got = got.toPandas()
    want = decision.certify(inputs.candidates(spark, odd_dir), draws, scalers).select(*got.columns).toPandas()
    assert not got.duplicated(["model", "candidate_id"]).any()
    assert_frames_match(got, want)


def test_history_holds_versions_that_lose_within_one_batch(spark, odd_dir):
    src_file = os.path.join(odd_dir, "strength_tests.parquet")
    work = tempfile.mkdtemp(prefix="history-")
    _write(pq.read_table(src_file), work + "/feed", "part-0.parquet")
    run_ingest_stream(spark, work + "/feed", work + "/out", work + "/ckpt")
    history = spark.read.parquet(work + "/out/history").where("reason = 'superseded'").toPandas()
    versions = pq.read_table(src_file, columns=["test_id", "received_at"]).to_pandas().drop_duplicates()
    assert len(history) == len(versions) - versions.test_id.nunique() > 0


def test_observations_need_all_columns(spark, small_dir, tmp_path):
    table = pq.read_table(os.path.join(small_dir, "strength_tests.parquet")).drop_columns(["fly_ash"])
    _write(table, str(tmp_path), "strength_tests.parquet")
    with pytest.raises(ValueError, match="fly_ash"):
        profiling.read_observations(spark, str(tmp_path))
