"""Removal of lines that an earlier document has too.

The hashes of all lines are range-partitioned and sorted by document and position, so
that the first holder of each line streams past before the others. What comes back is
not text but, per document, a compressed bitmap of the lines to keep; ``keep_lines``
applies it. Everything runs in Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mixcert.session import freeze, table_path

SPACES = " \t\n\x0b\x0c\r"
HOT_SHARE = 1000  # a line that makes up more than one in so many rows is looked up, not sorted


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _line_hashes(docs: DataFrame, least: int) -> DataFrame:
    """One row per line of at least ``least`` characters: two hashes of its key, and where it stands."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split(_lower(F.col("text")), "\n")).alias("line", "key"))
    lines = lines.withColumn("key", F.btrim("key", F.lit(SPACES))).where(F.char_length("key") >= least)
    return lines.select("doc_id", "version", "line", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))


def _hot_lines(lines: DataFrame) -> DataFrame:
    """Lines that make up more than one in ``HOT_SHARE`` rows, with the smallest document of each.

    Counts of hash ranges show where such lines can be, so only those few ranges are counted by line.
    """
    bucket = F.shiftright("a", 48)
    counts = lines.groupBy(bucket.alias("bucket")).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    full = [r["bucket"] for r in counts.where(F.col("count") * HOT_SHARE > total).collect()]
    first = F.when(F.max(F.col("doc_id").isNull()), None).otherwise(F.min("doc_id"))
    hot = lines.where(bucket.isin(full)).groupBy("a", "b").agg(F.count("*").alias("n"), first.alias("first"))
    return hot.where(F.col("n") * HOT_SHARE > total).drop("n")


def repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """Bitmaps of the lines to keep in documents that repeat lines of earlier ones.

    Lines are equal if they are so without white space at both ends and in lower case (A-Z only). Of a
    line of at least ``least`` characters, all occurrences in the document with the smallest
    ``doc_id`` stay and all others go. Returns ``doc_id``, ``version`` (a hash of the text), ``n_dropped``
    and ``borders``: the bitmap by its run lengths, as the line numbers (from 0) where keeping stops,
    starts again, and so on. Documents that keep every line have no row.

    A null ``doc_id`` is smaller than all others. Rows with one id count as one document, so none loses
    lines to another; equal rows share a bitmap, and different texts under one id have their own.
    """
    lines = freeze(_line_hashes(docs, least))
    hot = freeze(_hot_lines(lines))  # at most HOT_SHARE rows
    rest = lines.join(F.broadcast(hot), ["a", "b"], "left_anti").repartitionByRange("a", "b")
    order = Window.partitionBy("a", "b").orderBy(F.col("doc_id").asc_nulls_first(), "line")
    rest = rest.withColumn("first", F.first("doc_id").over(order))
    found = rest.unionByName(lines.join(F.broadcast(hot), ["a", "b"]))
    gone = found.where(~F.col("doc_id").eqNullSafe(F.col("first"))).groupBy("doc_id", "version")
    gone = gone.agg(F.array_sort(F.collect_set("line")).alias("gone"))
    gone = gone.withColumn("next", F.transform("gone", lambda line: line + 1))
    stops, starts = F.array_except("gone", "next"), F.array_except("next", "gone")
    return gone.select(
        "doc_id", "version", F.size("gone").alias("n_dropped"),
        F.flatten(F.zip_with(stops, starts, lambda a, b: F.array(a, b))).alias("borders"),
    )


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the bitmaps: ``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``kept``, the text left.

    A null text is an empty one, which has one empty line.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("version"))
    bitmaps = bitmaps.withColumnRenamed("doc_id", "holder").withColumnRenamed("version", "of")
    both = docs.join(bitmaps, F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("version") == F.col("of")), "left")
    n_lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"))) + 1
    widths = F.zip_with(
        F.concat("borders", F.array("n_lines")), F.concat(F.array(F.lit(0)), "borders"), lambda end, start: end - start
    )
    flags = F.flatten(F.transform(widths, lambda width, run: F.array_repeat(run % 2 == 0, width)))
    left = F.array_join(F.zip_with(F.split("text", "\n"), flags, lambda line, keep: F.when(keep, line)), "\n")
    return both.withColumn("n_lines", n_lines).select(
        "doc_id", F.col("n_lines").cast("long"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("borders").isNull(), F.col("text")).otherwise(left).alias("kept"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its lines, how many of them earlier documents have, and a digest of the text left."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    kept = keep_lines(docs, freeze(repeated_lines(docs)))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
