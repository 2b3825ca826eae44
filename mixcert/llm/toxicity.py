"""Toxic passages by maximum-scoring segment search.

Each word scores its log-odds of standing in toxic rather than clean text, with
a Dirichlet prior that holds rare words back. A linear scan finds every passage
of a text whose scores add up to a maximum. How likely chance makes such a
passage follows from the extreme-value distribution of segment scores, and a
logistic curve turns that into the probability of the label.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcert.llm.batches import LOWER, hash_runs, mix, slices, text_bytes, with_fields
from mixcert.llm.quality import fit_probability, labelled_sample
from mixcert.session import ship_package, table_path

MIN_Z = 3.0
MIN_ODDS = 1.0
DRIFT = 0.05  # taken from every word's score, so that passages end where toxic words thin out
HEADS = (4, 6)
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"'()[]"))


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each lower-cased word's forms (whole, and its first bytes, which catch inflected words),
    the words' places, and where each text's words and bytes begin."""
    data, offsets = text_bytes(part.column("text"))
    gap = np.zeros(256, bool)
    gap[[9, 10, 11, 12, 13, 32]] = True
    data = LOWER[data]
    hashes, starts, ends, firsts = hash_runs(data, offsets, gap | PUNCTUATION)
    forms, code = [hashes], np.zeros(len(starts), np.uint64)
    for k in range(max(HEADS)):
        at = np.minimum(starts + k, len(data) - 1)
        code = code << np.uint64(8) | np.where(starts + k < ends, data[at], 0).astype(np.uint64)
        if k + 1 in HEADS:
            forms.append(mix(code ^ np.uint64((k + 1) << 56)))
    return np.stack(forms).view(np.int64), starts, ends, firsts, offsets


def _count_words(batches):
    for part in slices(batches, "text", 4 << 20):
        hashes, _, _, firsts, _ = _words(part)
        toxic = np.repeat(part.column("label").to_numpy().astype(np.int64), np.diff(firsts))
        words, at = np.unique(hashes.ravel(), return_inverse=True)
        toxic = np.tile(toxic, len(hashes))
        n = np.bincount(at, minlength=len(words))
        bad = np.bincount(at[toxic == 1], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(bad), pa.array(n - bad)], names=["word", "bad", "good"])


def word_odds(labelled: DataFrame, prior: float = 0.1) -> DataFrame:
    """Words that stand in toxic texts clearly more often than in clean ones, with their log-odds.

    ``labelled`` has ``text`` and ``label`` (1: toxic). The prior is the words' distribution over both
    classes, weighing ``prior`` times as much as the texts themselves.
    """
    counts = labelled.mapInArrow(_count_words, "word long, bad long, good long")
    counts = counts.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    total = counts.agg(F.sum("bad"), F.sum("good")).first()
    bad, good = float(total[0] or 0), float(total[1] or 0)
    a, mass = prior * (F.col("bad") + F.col("good")), prior * (bad + good)
    odds = lambda n, all_: F.log((n + a) / (all_ + mass - n - a))
    spread = F.sqrt(1 / (F.col("bad") + a) + 1 / (F.col("good") + a))
    scored = counts.withColumn("odds", odds(F.col("bad"), bad) - odds(F.col("good"), good))
    scored = scored.withColumn("z", F.col("odds") / spread).where((F.col("z") > MIN_Z) & (F.col("odds") > MIN_ODDS))
    return scored.select("word", "odds", "bad", "good")


def maximal_segments(scores: np.ndarray, places: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments: first place, last place and score of each.

    ``scores`` are the positive ones and ``places`` their positions; every position in between
    scores ``-DRIFT``. Takes linear time. Candidates are kept with the running sum at both ends; one
    that can be joined to an earlier one at a gain swallows all that lies between.
    """
    # First, last, sum before, sum after, and the nearest earlier candidate with a smaller sum before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, previous = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= DRIFT * (place - previous - 1)
        first, before, after = place, total, total + score
        lower = len(found) - 1
        while lower >= 0:
            if found[lower][2] >= before:
                lower = found[lower][4]
            elif found[lower][3] >= after:
                break
            else:
                first, _, before, _, further = found[lower]
                del found[lower:]
                lower = further
        found.append((first, place, before, after, lower))
        total, previous = after, place
    return [(first, last, after - before) for first, last, before, after, _ in found]


def _decay(odds: np.ndarray, share: np.ndarray) -> float:
    """The rate at which high segment scores get rarer in clean text: the positive root of
    E[exp(rate * score)] = 1."""
    excess = lambda x: share @ np.exp(np.minimum(x * odds, 700)) + (1 - share.sum()) * math.exp(-x * DRIFT) - 1
    low, high = 1e-6, 1.0
    while excess(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> dict | None:
    """Fit on documents and their labels (1: toxic); None if no document has one.

    At most about ``max_rows`` labelled rows take part, which also bounds the number of scored words. Three quarters give the word scores, the rest
    the curve from evidence to probability.
    """
    ship_package(docs.sparkSession)
    rows = labelled_sample(docs, labels, max_rows)
    train, rest = rows.where("turn < 0.75"), rows.where("turn >= 0.75")
    size, share, n = train.agg(F.sum(F.octet_length("text")), F.avg(F.col("label")), F.count("*")).first()
    if not size:
        return None
    words = word_odds(train).toPandas().sort_values("word")
    odds = words["odds"].to_numpy(float) - DRIFT
    common = (words["good"].to_numpy(float) + 0.5) / max(size / 6, len(words))
    model = {"words": words["word"].to_numpy(np.int64), "odds": odds, "decay": _decay(odds, common)}
    seen = toxic_passages(rest, model).select("label", "evidence").toPandas()
    return model | fit_probability(np.log1p(seen["evidence"].to_numpy(float)), seen["label"].to_numpy(float), (n * share + 1) / (n + 2))


def toxic_passages(docs: DataFrame, model: dict | None) -> DataFrame:
    """Add ``passages`` (start and end byte and score of each toxic passage), ``evidence`` and ``score``.

    ``evidence`` is minus the log of the chance that a clean text of this length holds as much;
    ``score`` is the probability of the toxic label. Null texts count as empty; an empty text has no
    passages. Without a model every score is 0. Input columns with these names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("passages", "evidence", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = "passages array<struct<start: long, end: long, score: double>>, evidence double, score double"
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scan(batches):
        m = shared.value or {"words": np.zeros(0, np.int64)}
        for part in slices(batches, "text"):
            hashes, starts, ends, firsts, offsets = _words(part)
            hit = np.zeros(0, np.int64)
            if len(m["words"]):
                at = np.minimum(np.searchsorted(m["words"], hashes), len(m["words"]) - 1)
                odds = np.where(m["words"][at] == hashes, m["odds"][at], 0).max(axis=0)
                hit = np.flatnonzero(odds > 0)
            text = np.searchsorted(firsts, hit, "right") - 1
            passages, evidence = [[] for _ in range(part.num_rows)], np.zeros(part.num_rows)
            with_hits, begin = np.unique(text, return_index=True)
            for t, a, b in zip(with_hits, begin, np.append(begin[1:], len(text))):
                segments = maximal_segments(odds[hit[a:b]], hit[a:b] - firsts[t])
                length = math.log(firsts[t + 1] - firsts[t])
                for first, last, score in segments:
                    sure = m["decay"] * score - length
                    if sure > 0:
                        evidence[t] += sure
                        start, end = starts[firsts[t] + first] - offsets[t], ends[firsts[t] + last] - offsets[t]
                        passages[t].append({"start": int(start), "end": int(end), "score": score})
            score = np.zeros(part.num_rows)
            if "slope" in m:
                z = m["slope"] * np.log1p(evidence) + m["shift"]
                score = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            columns = [*part.columns, pa.array(passages, spans), pa.array(evidence), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "passages", "evidence", "score"])

    return docs.mapInArrow(scan, with_fields(docs.schema, added))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; about one in four is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).withColumnRenamed("toxic", "label")
    model = fit_toxicity_model(docs, labels.where(~held_out))
    return toxic_passages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
