"""Quality rules: fixed text statistics and a hashed n-gram classifier.

The classifier is a logistic regression over hashed word unigrams, word bigrams
and four-byte character grams. It is trained on labelled rows, calibrated on
labelled rows that it has not seen, and applied to Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcert.llm.batches import (
    NEWLINE,
    WHITE,
    hash_runs,
    repeated,
    segment_sum,
    slices,
    text_bytes,
    windows,
    with_fields,
)
from mixcert.session import ship_package, table_path

BITS = 17
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_GOOD_PROBABILITY = 0.3
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _grams(data: np.ndarray, offsets: np.ndarray, runs) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind of n-gram the hash bucket of each and where each text's begin."""
    hashes, _, _, firsts = runs
    shift = np.uint64(64 - BITS + 2)
    pairs, at = windows(hashes, firsts, 2)
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    code = np.lib.stride_tricks.sliding_window_view(padded, 4).copy().view("<u4")[:-1, 0]
    ends, starts = offsets[1:], offsets[:-1]
    for left in (1, 2, 3):  # the last n-grams of a text end with it, whatever follows
        code[ends[ends - left >= starts] - left] &= (1 << 8 * left) - 1
    chars = (code.astype(np.uint64) * _SPREAD >> shift).astype(np.int32)
    room = 1 << (BITS - 2)
    return [
        ((hashes >> shift).astype(np.int32), firsts),
        ((pairs >> shift).astype(np.int32) + room, np.searchsorted(at, firsts)),
        (chars + 2 * room, offsets),
    ]


def _margin(data: np.ndarray, offsets: np.ndarray, runs, weights: np.ndarray) -> np.ndarray:
    """Linear score: for each kind the mean weight of the text's n-grams, added up."""
    score = np.zeros(len(offsets) - 1)
    for bucket, firsts in _grams(data, offsets, runs):
        score += segment_sum(weights[bucket], firsts) / np.maximum(np.diff(firsts), 1)
    return score


def _fit_part(l2: float, steps: int):
    """Train on the rows of one part by Adam over all of its rows."""

    def fit(part_rows: pa.Table) -> pa.Table:
        rows, cols, vals, labels = [], [], [], []
        for part in slices(part_rows.to_batches(), "text"):
            data, offsets = text_bytes(part.column("text"))
            runs = hash_runs(data, offsets)
            size = 1 << BITS
            for bucket, firsts in _grams(data, offsets, runs):
                counts = np.diff(firsts)
                owner = np.repeat(np.arange(len(counts)), counts)
                pair, n = np.unique(owner * size + bucket[: firsts[-1]], return_counts=True)
                rows.append(pair // size + len(labels))
                cols.append((pair % size).astype(np.int32))
                vals.append((n / counts[pair // size]).astype(np.float32))
            labels += part.column("label").to_pylist()
        y, row, col, val = np.array(labels, float), *map(np.concatenate, (rows, cols, vals))
        w, bias = np.zeros(1 << BITS), 0.0
        m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
        for t in range(1, steps + 1):
            z = np.bincount(row, w[col] * val, len(y)) + bias
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
            grad = np.append(np.bincount(col, error[row] * val, len(w)) + l2 / len(y) * w, error.sum())
            m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
            step = 0.3 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-9)
            w -= step[:-1]
            bias -= step[-1]
        return pa.table({"rows": [len(y)], "bias": [bias], "weights": [w.astype("<f4").tobytes()]})

    return fit


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Texts of about ``max_rows`` labelled documents, or of all if there are fewer, chosen by a hash of
    their id: ``doc_id``, ``text``, ``label`` and ``turn``, a number from 0 to 1 to split them by.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Rows with a null text or label are left out.
    """
    labels = labels.where("doc_id is not null and label is not null")
    share = min(1.0, max_rows / max(1, labels.count()))
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / (1e6 * share)
    chosen = labels.select("doc_id", F.col("label").cast("double").alias("label"), turn.alias("turn")).where("turn < 1")
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 6000, part_rows: int = 1500, l2: float = 0.03, steps: int = 120
) -> dict | None:
    """Fit the classifier on documents and their labels (1: good); None if no document has one.

    At most about ``max_rows`` labelled rows take part; four fifths train, in parts of about
    ``part_rows`` rows whose weights are averaged, and one fifth calibrates the probability. The driver
    receives one vector of weights for each part, however many partitions the session uses. ``l2`` is the
    strength of the prior on the weights, which counts for less the more rows a part has.
    """
    ship_package(docs.sparkSession)
    rows = labelled_sample(docs, labels, max_rows)
    train, rest = rows.where("turn >= 0.2"), rows.where("turn < 0.2")
    parts = max(1, round(min(max_rows, labels.count()) / part_rows))
    found = (
        train.select("text", "label", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts)).alias("part"))
        .groupBy("part")
        .applyInArrow(_fit_part(l2, steps), "rows long, bias double, weights binary")
        .collect()
    )
    if not found:
        return None
    total = sum(r["rows"] for r in found)
    mean = lambda f: sum(f(r) * (r["rows"] / total) for r in found)
    model = {
        "weights": mean(lambda r: np.frombuffer(r["weights"], "<f4")).astype(np.float32),
        "bias": mean(lambda r: r["bias"]),
        "slope": 1.0,
        "shift": 0.0,
    }
    seen = quality_scores(rest, model).select("label", "margin").collect()
    return model | fit_probability(np.array([r["margin"] for r in seen]), np.array([r["label"] for r in seen]))


def fit_probability(margin: np.ndarray, label: np.ndarray, share: float = 0.5) -> dict:
    """Slope and shift that turn margins into probabilities, by Newton steps with smoothed targets.

    Where all labels agree, the margin is only shifted, so that a margin of 0 has the label's smoothed
    share; ``share`` is what counts as its share before any label is seen.
    """
    good, bad = (label == 1).sum(), (label != 1).sum()
    if not good or not bad:
        return {"slope": 1.0, "shift": float(np.log((good + 2 * share) / (bad + 2 * (1 - share))))}
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x, theta, prior = np.stack([margin, np.ones(len(margin))], 1), np.array([1.0, 0.0]), np.array([1.0, 0.0])

    def loss(t: np.ndarray) -> float:
        z = x @ t
        return (np.logaddexp(0, z) - target * z).sum() + 5e-4 * ((t - prior) ** 2).sum()

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (theta - prior))
        while loss(theta - step) > loss(theta) and np.abs(step).max() > 1e-9:
            step = step / 2
        theta = theta - step
        if np.abs(step).max() < 1e-9:
            break
    return {"slope": float(max(theta[0], 1e-3)), "shift": float(theta[1])}


def _statistics(data: np.ndarray, offsets: np.ndarray, runs) -> dict[str, np.ndarray]:
    hashes, _, _, firsts = runs
    white = WHITE[data]
    line, start, end, lines = hash_runs(data, offsets, NEWLINE)
    ink = np.concatenate([[0], np.cumsum(~white)])
    full = ink[end] > ink[start]
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(lines))[full]
    key = line[full] ^ (owner.astype(np.uint64) + np.uint64(1)) * _SPREAD
    first = np.unique(key, return_index=True)[1]
    eight, at = windows(hashes, firsts, 8)
    text = np.repeat(np.arange(n), np.diff(firsts)).astype(np.uint64)
    again = at[repeated(eight ^ (text[at] + np.uint64(1)) * _SPREAD)]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + 8, -1)
    return {
        "n_words": np.diff(firsts),
        "word_chars": segment_sum(~white & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": segment_sum(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n),
        "n_repeat_words": segment_sum(np.cumsum(cover[:-1]) > 0, firsts),
    }


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def quality_scores(docs: DataFrame, model: dict | None) -> DataFrame:
    """Add text statistics, ``margin`` and ``good_probability`` (null without a model).

    Columns of the input with the names of added ones are replaced. Null texts count as empty.
    """
    ship_package(docs.sparkSession)
    added = [*STATISTICS, "margin", "good_probability"]
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        m = shared.value
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            runs = hash_runs(data, offsets)
            columns = [pa.array(x.astype(np.int64)) for x in _statistics(data, offsets, runs).values()]
            if m is None:
                columns += [pa.nulls(part.num_rows, pa.float64())] * 2
            else:
                margin = _margin(data, offsets, runs, m["weights"]) + m["bias"]
                z = np.clip(m["slope"] * margin + m["shift"], -30, 30)
                columns += [pa.array(margin), pa.array(1 / (1 + np.exp(-z)))]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added])

    more = [f"{name} long" for name in STATISTICS] + ["margin double", "good_probability double"]
    return docs.mapInArrow(score, with_fields(docs.schema, ", ".join(more)))


def apply_quality_rules(
    docs: DataFrame, model: dict | None, min_probability: float = MIN_GOOD_PROBABILITY
) -> DataFrame:
    """Scores plus ``base_failed`` (too short, or mostly repeated passages) and ``kept``.

    A document is kept if it passes the fixed rules and the classifier finds it good with at least
    ``min_probability``; without a model the fixed rules decide alone.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    good = F.coalesce(F.col("good_probability") >= min_probability, F.lit(True))
    return quality_scores(docs, model).withColumns({"base_failed": failed, "kept": ~failed & good})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict for every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).withColumnRenamed("quality", "label")
    model = fit_quality_model(docs, labels)
    columns = ["doc_id", *STATISTICS, "good_probability", "base_failed", "kept"]
    return apply_quality_rules(docs, model).select(*columns)
