"""Session-level helpers: where durable intermediate tables go and how wide to
fan out work."""

from __future__ import annotations

import contextlib
import os
import tempfile
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "mixcert.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    When a local session names none, a private folder is made and registered,
    so lineage can still be cut with ``checkpoint()``. On a cluster that is an
    error, as executors could not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="mixcert-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, job: str) -> str:
    """Folder for the tables a job writes: ``mixcert.output.dir`` when set,
    otherwise a folder beside the checkpoints."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "-tables"
    return root.rstrip("/") + "/" + job


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def fanout_partitions(spark: SparkSession, factor: int = 4) -> int:
    """Partition count for a row fan-out (rows × draws): the input size
    understates the work, so spread it over all cores even when small."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism * factor, shuffle)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint only after counting the rows (run this on small,
    already materialised tables); beyond the bound the join strategy is left
    to the planner."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df


_made: list[list[str]] = []  # tables frozen within each open ``temporary_tables``


def _delete(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@contextlib.contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``freeze`` writes within this block when it ends. What the block
    returns must not read them: write it first, or use ``settle``."""
    _made.append([])
    try:
        yield
    finally:
        _delete(spark, _made.pop())


def settle(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """Freeze what ``make`` returns and delete the tables that were frozen on the way."""
    _made.append([])
    try:
        result = freeze(make())
    except BaseException:
        _delete(spark, _made.pop())
        raise
    *others, last = _made.pop()
    _delete(spark, others)
    if _made:
        _made[-1].append(last)
    return result


def discard(df: DataFrame) -> None:
    """Delete the table behind a DataFrame that ``freeze`` or ``settle`` returned; others are left alone."""
    path = getattr(df, "_frozen_at", None)
    if path:
        _delete(df.sparkSession, [path])


def freeze(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialise ``df`` as a table in the shared checkpoint folder and read
    it back: one job computes it, later actions (and re-run tasks) see exactly
    the same rows, and the lineage is cut."""
    import uuid

    spark = df.sparkSession
    path = checkpoint_dir(spark).rstrip("/") + "/frozen/" + uuid.uuid4().hex
    if _made:
        _made[-1].append(path)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    frozen = spark.read.parquet(path)
    frozen._frozen_at = path
    return frozen


_SHIPPED_CONF = "mixcert.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for Arrow batch
    functions) by adding a zip of it to the session, once per session."""
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import mixcert
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(mixcert.__file__))
    staging = tempfile.mkdtemp(prefix="mixcert-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "mixcert"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="mixcert"
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
