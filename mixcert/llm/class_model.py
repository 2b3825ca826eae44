"""Class-based n-gram language model in the manner of Brown et al.

Words are put into classes by the exchange algorithm. A text's probability is
the product of the transitions between the classes of neighbouring words and of
each word's share of its class.

The most frequent words are exchanged one by one on the driver. Every other word
then goes to the class that gains most from the word's own neighbours in the whole
corpus. Counts and classes of single words are never sent to every task: each batch
of texts asks for those of its own distinct words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcert.llm.batches import LOWER, hash_runs, slices, text_bytes
from mixcert.session import freeze, ship_package, table_path

BATCH_BYTES = 8 << 20
BUCKET_WORDS = 1_000_000  # that batches ask for in one bucket
END = 0  # stands for the end of a text
_ENCODED = (
    "batch long, doc_ids array<long>, held array<boolean>, sizes array<int>, tokens binary, "
    "words binary, counts binary"
)
_LINES = "doc_ids array<long>, held array<boolean>, sizes array<int>, known array<long>, own array<double>, tokens binary"


def _encode(batches):
    """Texts as positions in the sorted list of the batch's distinct words."""
    made = TaskContext.get().partitionId() << 32
    for part in slices(batches, "text", BATCH_BYTES):
        data, offsets = text_bytes(part.column("text"))
        hashes, _, _, firsts = hash_runs(LOWER[data], offsets)
        words, tokens = np.unique(np.insert(hashes.view(np.int64), firsts[1:], END), return_inverse=True)
        sizes = np.diff(firsts) + 1
        held = part.column("held_out").fill_null(False).to_numpy(zero_copy_only=False)
        counts = np.bincount(tokens[np.repeat(~held, sizes)], minlength=len(words))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([made], pa.int64()),
                pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([held.tolist()], pa.list_(pa.bool_())),
                pa.array([sizes.tolist()], pa.list_(pa.int32())),
                pa.array([_packed(tokens, "<u4")], pa.binary()),
                pa.array([words.tobytes()], pa.binary()),
                pa.array([counts.astype("<u4").tobytes()], pa.binary()),
            ],
            names=["batch", "doc_ids", "held", "sizes", "tokens", "words", "counts"],
        )
        made += 1


def _packed(values: np.ndarray, kind: str) -> bytes:
    return pa.compress(values.astype(kind).tobytes(), "zstd", asbytes=True)


def _tokens(row: dict, kind: str = "<u4") -> np.ndarray:
    return np.frombuffer(pa.decompress(row["tokens"], np.dtype(kind).itemsize * sum(row["sizes"]), "zstd"), kind)


def _word_rows(batches):
    """One row per batch and distinct word of its training texts."""
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
            words = np.frombuffer(row["words"], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words[counts > 0]), pa.array(counts[counts > 0])], names=["word", "n"])


def _look_up(words: np.ndarray, frequent: np.ndarray, values: np.ndarray, others) -> np.ndarray:
    """The values of frequent words, and ``others`` for all other words."""
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[at] == words, values[at], others)


def _follows(texts: DataFrame, line_of: Callable[[dict], np.ndarray], units: int, end: int) -> np.ndarray:
    """How often one unit follows another in training texts; ``line_of`` gives the unit of each token."""

    def count(batches):
        total = np.zeros(units * units, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                line = line_of(row).astype(np.int64)
                before = np.concatenate([[end], line[:-1]])
                train = np.repeat(~np.array(row["held"], bool), row["sizes"])
                pairs, n = np.unique((before * units + line)[train], return_counts=True)
                total[pairs] += n
        pairs = np.flatnonzero(total)
        for at in range(0, len(pairs), 100_000):
            some = pairs[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["pair", "n"])

    pairs = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    follows = np.zeros(units * units)
    follows[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    return follows.reshape(units, units)


def _gain(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(follows: np.ndarray, classes: int) -> np.ndarray:
    """Assign units to classes, moving one unit at a time to where the class bigrams gain most.

    ``follows[a, b]`` counts how often ``b`` follows ``a``. The last unit stands for all words that have
    no class yet and stays alone in class ``classes``. The most frequent others start with a class each
    and the rest share the last one. Stops when a sweep moves nothing.
    """
    order = np.argsort(-follows.sum(0)[:-1], kind="stable")
    of = np.full(len(follows), classes)
    of[order] = np.minimum(np.arange(len(order)), classes - 1)
    member = np.eye(classes + 1)
    between = member[of].T @ follows @ member[of]
    least, moved = 1e-6 + 1e-9 * follows.sum(), 1  # a gain that is more than rounding
    while moved:  # every move gains, so this ends
        moved = 0
        for u in order:
            own = follows[u, u]
            right = np.bincount(of, follows[u], classes + 1)
            left = np.bincount(of, follows[:, u], classes + 1)
            home = of[u]
            right[home] -= own
            left[home] -= own
            between[home] -= right
            between[:, home] -= left
            between[home, home] -= own
            rows, cols = between.sum(1), between.sum(0)
            value = (_gain(between + right) - _gain(between)).sum(1) + (_gain(between.T + left) - _gain(between.T)).sum(1)
            middle = np.diag(between)
            value += _gain(middle + right + left + own) - _gain(middle + right) - _gain(middle + left) + _gain(middle)
            rows, cols = rows + left, cols + right  # these follow and precede the unit whatever its class
            value -= _gain(rows + right.sum() + own) - _gain(rows) + _gain(cols + left.sum() + own) - _gain(cols)
            best = int(np.argmax(value[:-1]))
            if value[best] <= value[home] + least:
                best = home
            of[u], moved = best, moved + (best != home)
            between[best] += right
            between[:, best] += left
            between[best, best] += own
    return of


def best_classes(between: np.ndarray, word: np.ndarray, side: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For words without a class, the one whose class bigrams gain most from the word's neighbours.

    ``between`` counts class bigrams, where the last class holds the words that have none yet. Entry
    ``i`` says that ``word[i]`` (from 0, ascending, none left out) has ``n[i]`` neighbours of one class:
    of class ``side[i]`` before it, or of class ``side[i] - len(between)`` after it.
    """
    around = np.concatenate([between, between.T])[:, :-1]  # by neighbour's side and class, then the word's class
    rows, cols = between.sum(1)[:-1], between.sum(0)[:-1]
    firsts = np.flatnonzero(np.diff(word, prepend=-1))
    ends = np.append(firsts[1:], len(word))
    best = np.empty(len(firsts), np.int64)
    at = 0
    while at < len(firsts):
        stop = max(at + 1, int(np.searchsorted(ends, firsts[at] + 50_000, "right")))
        some = slice(firsts[at], ends[stop - 1])
        kinds, of = np.unique(side[some] << 40 | n[some], return_inverse=True)
        old, new = around[kinds >> 40], (kinds & (1 << 40) - 1)[:, None]
        begin = firsts[at:stop] - firsts[at]
        value = np.add.reduceat((_gain(old + new) - _gain(old))[of], begin)
        before = np.add.reduceat(np.where(side[some] < len(between), n[some], 0), begin)[:, None]
        after = np.add.reduceat(n[some], begin)[:, None] - before
        value -= _gain(rows + after) - _gain(rows) + _gain(cols + before) - _gain(cols)
        best[at:stop] = value.argmax(1)
        at = stop
    return best


def _ask(frequent: np.ndarray, frequent_class: np.ndarray, classes: int, buckets: int):
    """Each batch's distinct words by bucket, with their counts and the classes of their neighbours."""
    end = int(frequent_class[np.searchsorted(frequent, END)])

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], np.int64)
                bucket = (words.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                tokens = _tokens(row)
                line = _look_up(words, frequent, frequent_class, classes)[tokens]
                train = np.repeat(~np.array(row["held"], bool), row["sizes"])
                rare = np.flatnonzero(train & (line == classes))
                width = 2 * (classes + 1)
                key = place[tokens[rare]] * width
                before = np.where(rare > 0, line[rare - 1], end)
                key, n = np.unique(np.concatenate([key + before, key + classes + 1 + line[rare + 1]]), return_counts=True)
                sizes = np.bincount(key // width, minlength=len(words))
                counts = np.frombuffer(row["counts"], "<u4")[order]
                borders = np.concatenate([[0], np.cumsum(sizes)])
                found, begin = np.unique(bucket[order], return_index=True)
                out = []
                for a, b in zip(begin, np.append(begin[1:], len(order))):
                    near = slice(borders[a], borders[b])
                    parts = (words[order[a:b]], "<i8"), (counts[a:b], "<u4"), (sizes[a:b], "<u2"), (key[near] % width, "<u2"), (n[near], "<u4")
                    raw = b"".join(x.astype(kind).tobytes() for x, kind in parts)
                    out.append((b - a, len(raw), pa.compress(raw, "zstd", asbytes=True)))
                sizes, lengths, asked = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int32()), pa.array([row["batch"]] * len(out), pa.int64()), pa.array(sizes, pa.int32()),
                     pa.array(lengths, pa.int64()), pa.array(asked, pa.binary())],
                    names=["bucket", "batch", "words", "bytes", "asked"],
                )

    return ask


def _answer(between: np.ndarray):
    """Total count and class of each word that was asked for; the first row also has the number of
    words in each class and of those among them that occur once."""
    classes = len(between) - 1

    def answer(table: pa.Table) -> pa.Table:
        parts = []
        for size, length, asked in zip(*(table.column(c).to_pylist() for c in ("words", "bytes", "asked"))):
            raw = pa.decompress(asked, length, "zstd", asbytes=True)
            near = (length - 14 * size) // 6
            parts.append([
                np.frombuffer(raw, "<i8", size), np.frombuffer(raw, "<u4", size, 8 * size), np.frombuffer(raw, "<u2", size, 12 * size),
                np.frombuffer(raw, "<u2", near, 14 * size), np.frombuffer(raw, "<u4", near, 14 * size + 2 * near),
            ])
        words, counts, sizes, side, n = map(np.concatenate, zip(*parts))
        distinct, of = np.unique(words, return_inverse=True)
        total = np.bincount(of, counts, len(distinct)).astype(np.int64)
        width = 2 * (classes + 1)
        key, at = np.unique(np.repeat(of, sizes) * width + side, return_inverse=True)
        n = np.bincount(at, n, len(key)).astype(np.int64)
        rare, word = np.unique(key // width, return_inverse=True)
        kind = np.full(len(distinct), classes)
        kind[rare] = best_classes(between, word, key % width, n)
        members = [np.bincount(kind[some], minlength=classes + 1)[:-1].tolist() for some in (slice(None), total == 1)]
        ends = np.cumsum(table.column("words").to_numpy())[:-1]
        return pa.table(
            {
                "bucket": table.column("bucket"),
                "batch": table.column("batch"),
                "counts": pa.array([_packed(x, "<i8") for x in np.split(total[of], ends)], pa.binary()),
                "classes": pa.array([_packed(x, "<u2") for x in np.split(kind[of], ends)], pa.binary()),
                "members": pa.array([members[0]] + [None] * (len(table) - 1), pa.list_(pa.int64())),
                "once": pa.array([members[1]] + [None] * (len(table) - 1), pa.list_(pa.int64())),
            }
        )

    return answer


def _classify(frequent: np.ndarray, frequent_class: np.ndarray, classes: int, unknown: int, buckets: int):
    """Texts as the classes of their tokens, with what the words' own counts add to the score."""

    def classify(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        words = np.frombuffer(row["words"], np.int64)
        bucket = (words.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.unique(bucket, return_counts=True)[1].tolist()
        counts, kind = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        answers = answers.sort_by("bucket")
        for out, column, dtype in ((counts, "counts", "<i8"), (kind, "classes", "<u2")):
            found = zip(answers.column(column).to_pylist(), sizes)
            out[order] = np.concatenate([np.frombuffer(pa.decompress(x, n * np.dtype(dtype).itemsize, "zstd"), dtype) for x, n in found])
        kind = _look_up(words, frequent, frequent_class, np.where(kind == classes, unknown, kind))
        tokens = _tokens(row)
        firsts = np.concatenate([[0], np.cumsum(row["sizes"])[:-1]]).astype(np.int64)
        known, own = (np.add.reduceat(x[tokens], firsts).tolist() for x in ((counts > 0).astype(np.int64), np.log10(counts + 1)))
        row |= {"known": known, "own": own, "tokens": _packed(kind[tokens], "<u2")}
        kinds = {"doc_ids": pa.int64(), "held": pa.bool_(), "sizes": pa.int32(), "known": pa.int64(), "own": pa.float64()}
        return pa.table({c: pa.array([row[c]], pa.list_(t)) for c, t in kinds.items()} | {"tokens": pa.array([row["tokens"]], pa.binary())})

    return classify


def _score(end: int, step: np.ndarray, share: np.ndarray, flat: float, known_total: int):
    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                kind = _tokens(row, "<u2")
                before = np.concatenate([[end], kind[:-1]]).astype(np.int64)
                firsts = np.concatenate([[0], np.cumsum(row["sizes"])[:-1]]).astype(np.int64)
                size, own = np.array(row["sizes"], np.int64), np.array(row["own"])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "held_out": pa.array(row["held"], pa.bool_()),
                        "n_tokens": size,
                        "n_known": pa.array(row["known"], pa.int64()),
                        "train_tokens": np.full(len(size), known_total),
                        "base_score": own - size * flat,
                        "score": own + np.add.reduceat(step[before, kind] - share[kind], firsts),
                    }
                )

    return score


def score_texts(docs: DataFrame, classes: int = 48, frequent: int = 1024) -> DataFrame:
    """Score texts under a class bigram model learned from those that are not held out.

    ``docs`` has ``doc_id``, ``text`` and boolean ``held_out`` (null: false). Words are separated by
    ASCII white space and lower-cased in A–Z; each text ends with an end token, which is all that an
    empty or null text has. Returns per text the log10 probability ``score`` and that of single words
    with one added to each count (``base_score``), with token counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "held_out")
    texts = freeze(docs.mapInArrow(_encode, _ENCODED), compression="zstd")
    known = texts.select("words", "counts").mapInArrow(_word_rows, "word long, n long")
    known = freeze(known.groupBy("word").agg(F.sum("n").alias("n")))
    total = known.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
    tokens, distinct = int(total["tokens"] or 0), int(total["words"])

    first = known.orderBy(F.col("word") != END, F.desc("n"), "word").limit(frequent).select("word").toPandas()
    top = np.unique(np.append(first["word"].to_numpy(np.int64), END))
    places = np.arange(len(top))
    unit_of = lambda row: _look_up(np.frombuffer(row["words"], np.int64), top, places, len(top))[_tokens(row)]
    end = int(np.searchsorted(top, END))
    follows = _follows(texts.select("held", "sizes", "tokens", "words"), unit_of, len(top) + 1, end)
    unit_class = exchange_classes(follows, classes)
    member = np.eye(classes + 1)[unit_class]
    top_class, end = unit_class[:-1], int(unit_class[end])

    asked = texts.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), asked // 8 // BUCKET_WORDS + 1)
    answers = freeze(
        texts.drop("doc_ids")
        .mapInArrow(_ask(top, top_class, classes, buckets), "bucket int, batch long, words int, bytes long, asked binary")
        .groupBy("bucket")
        .applyInArrow(
            _answer(member.T @ follows @ member),
            "bucket int, batch long, counts binary, classes binary, members array<long>, once array<long>",
        )
    )
    sums = answers.select(F.posexplode(F.arrays_zip("members", "once")).alias("class", "n")).groupBy("class")
    sums = sums.agg(F.sum("n.members").alias("members"), F.sum("n.once").alias("once")).toPandas()
    members, once = np.bincount(top_class, minlength=classes), np.zeros(classes)
    members[sums["class"]] += sums["members"].to_numpy(np.int64)
    once[sums["class"]] = sums["once"]
    # One unknown word stands for all that training texts lack, in the class with the most words seen once.
    unknown = int(once.argmax())
    members[unknown] += 1

    lines = freeze(
        texts.drop("counts")
        .groupBy("batch")
        .cogroup(answers.select("batch", "bucket", "counts", "classes").groupBy("batch"))
        .applyInArrow(_classify(top, top_class, classes, unknown, buckets), _LINES)
    )
    between = _follows(lines.select("held", "sizes", "tokens"), lambda row: _tokens(row, "<u2"), classes, end)
    arrived = between.sum(0)
    step = np.log10((between + (arrived + 1) / (arrived.sum() + classes)) / (between.sum(1, keepdims=True) + 1))
    # A class is shared by its words, each with one added to its count.
    share = np.log10(np.maximum(arrived + members, 1))
    return lines.mapInArrow(
        _score(end, step, share, np.log10(tokens + distinct + 1), tokens),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; about one in seven is held out of training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score_texts(docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held_out")))
