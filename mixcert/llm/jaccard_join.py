"""Similarity join of documents on word n-grams, by chosen paths.

Each run sends a document down one path of a tree: at every level a token that the
run samples from the document's n-grams decides the branch, so similar documents
tend to stay together. No two runs or levels share a min-hash, so that their chances are independent. Buckets that are small enough are compared pair by pair,
larger ones are split further. Runs repeat until similar pairs have met with the
target recall. No pair is ever a row: a pair counts in the first run that brings
it together, and only counts and group members leave a bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcert.llm.batches import hash_runs, mix, slices, text_bytes, whole_groups, windows
from mixcert.session import broadcast_if_small, freeze, ship_package, table_path

COORDINATES = 64
DEPTH = 3
BUCKET_ROWS = 2000
MOST_BROADCAST = 2_000_000  # ids; more are joined by a shuffle
MARGIN = 0.25  # by which the estimate from hashes may fall short of the threshold


def runs_needed(threshold: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with the target recall, even at full depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def shingle_sets(part: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text and where each text's begin. A text with fewer words
    has one n-gram, of all its words; one without words has none."""
    data, offsets = text_bytes(part.column("text"))
    words, _, _, firsts = hash_runs(data, offsets)
    grams, at = windows(words, firsts, width)
    begin = np.searchsorted(at, firsts)
    short = np.flatnonzero((np.diff(firsts) > 0) & (np.diff(firsts) < width))
    whole = [mix(np.bitwise_xor.reduce(mix(words[firsts[t] : firsts[t + 1]] + np.arange(firsts[t + 1] - firsts[t], dtype=np.uint64)), keepdims=True))[0] for t in short]
    grams = np.insert(grams, begin[short], np.array(whole, np.uint64))
    return grams, begin + np.searchsorted(short, np.arange(len(begin)))


def _profile(width: int, runs: int):
    """Per text: number of n-grams, one byte of each min-hash, and the path of each run."""
    coordinates = max(COORDINATES, runs * DEPTH)
    factors = mix(np.arange(1, coordinates + 1, dtype=np.uint64)) | np.uint64(1)

    def profile(batches):
        for part in slices(batches, "text"):
            others = [c for c in part.schema.names if c != "text"]
            grams, begin = shingle_sets(part, width)
            full = np.flatnonzero(np.diff(begin))
            least = np.zeros((part.num_rows, coordinates), np.uint64)
            if len(full):
                for c, factor in enumerate(factors):
                    least[full, c] = np.minimum.reduceat(grams * factor, begin[full])
            least = mix(least)
            paths = np.zeros((part.num_rows, runs, DEPTH), np.uint64)
            for run in range(runs):
                node = np.full(part.num_rows, run + 1, np.uint64)
                for level in range(DEPTH):
                    node = mix(node * np.uint64(31) + least[:, run * DEPTH + level])
                    paths[:, run, level] = node
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c) for c in others),
                    pa.array(np.diff(begin)),
                    pa.array([bytes(x) for x in least.astype(np.uint8)], pa.binary()),
                    pa.array(paths.view(np.int64).reshape(part.num_rows, -1).tolist(), pa.list_(pa.int64())),
                ],
                names=[*others, "grams", "sketch", "paths"],
            )

    return profile


def _leaves(texts: DataFrame, runs: int) -> DataFrame:
    """One row per text and run with the bucket it ends in, for buckets with company: ``run``,
    ``leaf``, and ``tile``, ``part`` and ``within``, which cut up buckets that no level makes small."""
    rows = texts.where("grams > 0").select(
        "text_id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * DEPTH + 1, DEPTH))).alias("run", "path")
    )
    leaf = F.element_at("path", DEPTH)
    for level in range(1, DEPTH):
        node = F.element_at("path", level)
        large = rows.groupBy(node.alias(f"node{level}")).count().where(F.col("count") > BUCKET_ROWS)
        rows = rows.join(large.drop("count").withColumn(f"large{level}", F.lit(True)), node == F.col(f"node{level}"), "left")
    for level in range(DEPTH - 1, 0, -1):
        leaf = F.when(F.col(f"large{level}").isNull(), F.element_at("path", level)).otherwise(leaf)
    rows = rows.select("text_id", "run", leaf.alias("leaf"))
    sizes = rows.groupBy("leaf").count().where("count > 1")
    rows = rows.join(sizes, "leaf").withColumn("parts", F.ceil(F.col("count") / BUCKET_ROWS).cast("int"))
    part = F.pmod(F.xxhash64("text_id"), F.col("parts")).cast("int")
    rows = rows.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile = F.when(F.col("parts") == 1, F.col("leaf")).otherwise(
        F.xxhash64("leaf", F.least("part", "other"), F.greatest("part", "other"))
    )
    return rows.select("text_id", "run", "leaf", tile.alias("tile"), "part", (F.col("part") == F.col("other")).alias("within"))


def _matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _met_before(leaves: np.ndarray, run: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two texts share the bucket of an earlier run."""
    same = (leaves[a] == leaves[b]) & (leaves[a] != 0)
    return same.argmax(axis=1) < run


def _candidates(threshold: float):
    """Bucket members that, judged by their min-hashes, have a partner first met there."""

    def sift(batches):
        for table in whole_groups(batches, "tile"):
            tile, run = table.column("tile").to_numpy(), table.column("run").to_numpy()
            part, within = table.column("part").to_numpy(), table.column("within").to_numpy()
            sketch, leaves = _matrix(table.column("sketch"), "u1"), np.array(table.column("leaves").to_pylist())
            found = np.zeros(len(tile), bool)
            at = np.arange(len(tile))
            for lag in range(1, len(tile)):
                at = at[at + lag < len(tile)]
                at = at[tile[at] == tile[at + lag]]
                if not len(at):
                    break
                for some in np.array_split(at, len(at) // 50_000 + 1):
                    near = (sketch[some] == sketch[some + lag]).mean(axis=1) >= threshold - MARGIN
                    near &= within[some] | (part[some] != part[some + lag])
                    some = some[near]
                    some = some[~_met_before(leaves, run[some], some, some + lag)]
                    found[some] = found[some + lag] = True
            if found.any():
                kept = table.filter(pa.array(found)).drop_columns(["sketch"]).combine_chunks()
                yield from kept.to_batches()

    return sift


def _sets(width: int):
    def sets(batches):
        for part in slices(batches, "text"):
            grams, begin = shingle_sets(part, width)
            packed = [np.unique(grams[a:b]).tobytes() for a, b in zip(begin, begin[1:])]
            columns = [part.column(n) for n in part.schema.names if n != "text"]
            names = [n for n in part.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary())], names=[*names, "grams"])

    return sets


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    owner, column = owner[shared], (np.cumsum(n > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        has = np.zeros((len(sets), min(2048, int(column[b - 1]) - low + 1)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common


def _links(threshold: float):
    """Exact similarities in each bucket: per member the links first met there, and its group's smallest id."""

    def count(batches):
        for table in whole_groups(batches, "tile", 1):
            tile = table.column("tile").to_numpy()
            run, part = table.column("run").to_numpy(), table.column("part").to_numpy()
            ids, copies = table.column("text_id").to_numpy(), table.column("copies").to_numpy()
            leaves = np.array(table.column("leaves").to_pylist())
            sets = [np.frombuffer(s, np.uint64) for s in table.column("grams").to_pylist()]
            cuts = np.flatnonzero(np.diff(tile, prepend=tile[0] - 1, append=tile[-1] - 1))
            out = []
            for a, b in zip(cuts, cuts[1:]):
                if b - a < 2:
                    continue
                size = np.array([len(s) for s in sets[a:b]])
                common = common_counts(sets[a:b])
                # Whole numbers in thousandths keep the comparison with the threshold exact.
                linked = 1000 * common.astype(np.int64) >= round(1000 * threshold) * (size[:, None] + size - common.astype(np.int64))
                linked &= ids[a:b, None] != ids[a:b]
                if not table.column("within")[int(a)].as_py():
                    linked &= part[a:b, None] != part[a:b]
                for earlier in range(run[a]):
                    met = leaves[a:b, earlier]
                    linked &= (met[:, None] != met) | (met == 0)
                if not linked.any():
                    continue
                group = ids[a:b].copy()
                while True:
                    least = np.minimum(group, np.where(linked, group, np.iinfo(np.int64).max).min(axis=1))
                    if (least == group).all():
                        break
                    group = least
                some = linked.any(axis=1)
                out.append((ids[a:b][some], group[some], (linked @ copies[a:b])[some], linked.sum(axis=1)[some]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], names=["text_id", "other", "links", "texts"]
                )

    return count


def connected(links: DataFrame) -> DataFrame:
    """Smallest id (``group``) of the connected component of each ``text_id``, given rows that link it
    to ``other``. Each round takes over the smallest group of the neighbours and then that group's own."""
    edges = links.select("text_id", "other").where("text_id != other").distinct()
    edges = freeze(edges.union(edges.select("other", "text_id")).distinct())
    groups = freeze(edges.groupBy("text_id").agg(F.least("text_id", F.min("other")).alias("group")))
    while True:
        near = edges.join(groups.select(F.col("text_id").alias("other"), F.col("group").alias("seen")), "other")
        near = near.groupBy("text_id").agg(F.min("seen").alias("seen"))
        step = groups.join(near, "text_id").select("text_id", "group", F.least("group", "seen").alias("next"))
        top = groups.select(F.col("text_id").alias("next"), F.col("group").alias("above"))
        step = freeze(step.join(top, "next").select("text_id", "group", F.least("next", "above").alias("next")))
        if step.where("next < group").isEmpty():
            return groups
        groups = step.select("text_id", F.col("next").alias("group"))


def _text_hashes() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")]


def group_texts(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.999) -> tuple[DataFrame, DataFrame]:
    """The documents with two hashes ``a`` and ``b`` of their text, and the groups of the distinct texts.

    The latter has per text ``a``, ``b``, ``first`` (its smallest ``doc_id``), ``copies``, ``group``, ``links`` and
    ``texts`` (see ``similar_documents``). Texts have numbers of their own, so ids may repeat or be null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    runs = runs_needed(threshold, recall)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = freeze(docs.select("doc_id", "text", *_text_hashes()).mapInArrow(
        _profile(width, runs), "doc_id long, a long, b long, grams long, sketch binary, paths array<long>"
    ))
    texts = profiles.groupBy("a", "b").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.any_value("grams").alias("grams"),
        F.any_value("sketch").alias("sketch"), F.any_value("paths").alias("paths"),
    )
    texts = freeze(texts.withColumn("text_id", F.monotonically_increasing_id()))
    leaves = freeze(_leaves(texts, runs))
    by_run = F.map_from_entries(F.collect_set(F.struct("run", "leaf")))
    places = leaves.groupBy("text_id").agg(by_run.alias("met")).select(
        "text_id",
        F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.try_element_at("met", r), F.lit(0).cast("long"))).alias("leaves"),
    )
    members = leaves.join(places.join(texts.select("text_id", "copies", "sketch"), "text_id"), "text_id")
    fields = "text_id long, run int, leaf long, tile long, part int, within boolean, leaves array<long>, copies long"
    members = members.repartition("tile").sortWithinPartitions("tile").select(
        "text_id", "run", "leaf", "tile", "part", "within", "leaves", "copies", "sketch"
    )
    close = freeze(members.mapInArrow(_candidates(threshold), fields))
    wanted = freeze(texts.join(close.select("text_id").distinct(), "text_id", "left_semi").select("text_id", "a", F.col("b").alias("other_hash")))
    sets = docs.select("text", *_text_hashes()).join(broadcast_if_small(wanted, MOST_BROADCAST), "a").where("b = other_hash")
    sets = sets.select("text_id", "text").dropDuplicates(["text_id"]).mapInArrow(_sets(width), "text_id long, grams binary")
    links = freeze(
        close.join(sets, "text_id").repartition("tile").sortWithinPartitions("tile")
        .mapInArrow(_links(threshold), "text_id long, other long, links long, texts long")
    )
    counts = links.groupBy("text_id").agg(F.sum("links").alias("links"), F.sum("texts").alias("texts"))
    classes = texts.select("a", "b", "text_id", "copies", "first").join(counts, "text_id", "left").join(connected(links), "text_id", "left")
    classes = classes.select("a", "b", "first", "copies", F.coalesce("group", "text_id").alias("group"), "links", "texts")
    return profiles.select("doc_id", "a", "b"), freeze(classes)


def similar_documents(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.999
) -> DataFrame:
    """Group documents whose word n-grams have a Jaccard similarity of at least ``threshold``.

    Returns per row of ``docs`` (columns ``doc_id`` and ``text``): ``doc_id``, ``class_id`` (smallest id
    among all documents that links lead to), ``n_links`` (other documents that are similar, copies
    included) and ``n_linked_texts`` (different texts among them). Equal texts are compared once, as
    one. Texts without words are only alike among themselves; a null text counts as empty.

    Every row is a document of its own, also where ids repeat or are null; ``class_id`` is null only if
    no document of the group has an id.
    """
    rows, texts = group_texts(docs, threshold, width, recall)
    linked = texts.where("links is not null")
    names = linked.groupBy("group").agg(F.min("first").alias("class_id"))
    classes = linked.join(names, "group").select("a", "b", "class_id").unionByName(
        texts.where("links is null").select("a", "b", F.col("first").alias("class_id"))
    )
    return rows.join(texts.join(classes, ["a", "b"]), ["a", "b"]).select(
        "doc_id",
        "class_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_linked_texts"),
    )


def one_of_each_group(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.999) -> DataFrame:
    """The rows of ``docs``, one for each group of near duplicates: that with the smallest id (nulls last).

    Of different texts under this id one is chosen by a hash, and of equal rows one stays.
    """
    rows, texts = group_texts(docs, threshold, width, recall)
    rank = F.struct(F.col("first").isNull().alias("unnamed"), "first", "a", "b")
    best = texts.where("links is not null").groupBy("group").agg(F.min(rank).alias("best")).select("best.a", "best.b")
    beaten = texts.where("links is not null").join(best, ["a", "b"], "left_anti")
    # Texts that need a decision: those that go, and those of which only one copy stays.
    known = beaten.withColumn("keep", F.lit(False)).unionByName(
        texts.where("copies > 1").join(beaten, ["a", "b"], "left_anti").withColumn("keep", F.lit(True))
    )
    known = freeze(known.select(F.col("a").alias("_a"), F.col("b").alias("_b"), "first", "keep"))
    known = broadcast_if_small(known.select("_a", F.struct("_b", "first", "keep").alias("_known")), MOST_BROADCAST)
    text = _text_hashes()
    marked = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), *text).join(
        known, (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_known._b")), "left"
    )
    single = marked.where("_known is null").select("row.*")
    copied = marked.where("_known.keep and id <=> _known.first").dropDuplicates(["a", "b"]).select("row.*")
    return single.unionByName(copied)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word n-grams, similarity 0.8 or more."""
    return similar_documents(spark.read.parquet(table_path(data_dir, "documents")))
