"""Removing repeated passages with a distributed suffix array.

Every 50-byte string is sorted next to its equals, as in a suffix array, and all
but its first document lose the bytes. Strings that are equal contain the same
least-hashed 24-gram (their anchor), so suffixes can be dealt out by anchor and
each task sorts its own share by the difference-cover method: sort the triples at
two of three positions, recurse on their names, merge in the other suffixes, and
compare neighbours. Strings whose anchor occurs in one document only are left out
beforehand, as they cannot repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcert.llm.batches import mix, repeated, slices, span_hashes, text_bytes, with_fields
from mixcert.session import freeze, ship_package, table_path

LENGTH = 50
GRAM = 24
SORT_BYTES = 1 << 19
LAST = np.iinfo(np.int64).max  # stands for a null id, which comes after all others
_POSITION = 24  # bits of a hash that give way to the position in a block


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, for whole numbers of at least 1."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text, np.zeros(3, np.int64)]).astype(np.int64)
    base = int(s.max()) + 1
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    triple = (s[sample] * base + s[sample + 1]) * base + s[sample + 2]
    _, names = np.unique(triple, return_inverse=True)
    if int(names.max()) + 1 < len(names):
        order = suffix_order(names.astype(np.int64) + 1)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    order = sample[order]
    order = order[order < n]

    rest, wide = np.arange(0, n, 3), len(sample) + 1
    one = lambda i: s[i] * wide + rank[i + 1]
    two = lambda i: (s[i] * base + s[i + 1]) * wide + rank[i + 2]
    rest = rest[np.argsort(one(rest), kind="stable")]
    first, second = order[order % 3 == 1], order[order % 3 == 2]
    place = np.arange(len(rest)) + np.searchsorted(one(first), one(rest)) + np.searchsorted(two(second), two(rest))
    merged = np.empty(n, np.int64)
    others = np.ones(n, bool)
    others[place] = False
    merged[place], merged[others] = rest, order
    return merged


def first_documents(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 50-byte string within the given spans, in their order, the smallest document that has it.

    Also returns where each span's strings begin in the result.
    """
    sizes = ends - starts
    shift = np.concatenate([[0], np.cumsum(sizes + 1)])
    span = np.repeat(np.arange(len(starts)), sizes)
    inside = np.arange(len(span)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    joined = np.ones(int(shift[-1]) + 8, np.int64)  # 1 ends a span and is below all bytes
    joined[shift[span] + inside] = text[starts[span] + inside].astype(np.int64) + 2
    count = sizes - LENGTH + 1
    firsts = np.concatenate([[0], np.cumsum(count)])
    place = np.full(len(joined), -1, np.int64)
    owner = np.repeat(np.arange(len(starts)), count)
    place[shift[owner] + np.arange(firsts[-1]) - firsts[owner]] = np.arange(firsts[-1])
    order = suffix_order(joined[: shift[-1]])
    order = order[place[order] >= 0]

    eights = np.zeros(len(joined), np.uint64)
    for k in range(8):
        eights[: len(joined) - k] |= (joined[k:] - 2).astype(np.uint8).astype(np.uint64) << np.uint64(8 * k)
    same = np.arange(len(order) - 1)
    for k in [*range(0, LENGTH - 7, 8), LENGTH - 8]:
        same = same[eights[order[same] + k] == eights[order[same + 1] + k]]
    new = np.ones(len(order), bool)
    new[same + 1] = False
    groups = np.flatnonzero(new)
    least = np.minimum.reduceat(doc[owner[place[order]]], groups)
    found = np.empty(len(order), np.int64)
    found[place[order]] = np.repeat(least, np.diff(np.append(groups, len(order))))
    return found, firsts


def bounded_first_documents(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for spans of any total length. Many different spans around one frequent anchor are
    taken apart into their strings, of which the repeated ones are sorted in shares by hash."""
    size = ends - starts
    if size.sum() <= 2 * SORT_BYTES:
        return first_documents(text, starts, ends, doc)
    text = text[np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())]
    ends = np.cumsum(size)
    starts = ends - size
    count = ends - starts - LENGTH + 1
    firsts = np.concatenate([[0], np.cumsum(count)])
    owner = np.repeat(np.arange(len(starts)), count)
    at = starts[owner] + np.arange(firsts[-1]) - firsts[owner]
    content, found = span_hashes(text, at, at + LENGTH), doc[owner]
    again = np.flatnonzero(repeated(content))
    share = content[again] % np.uint64(len(again) * LENGTH // SORT_BYTES + 1)
    for _, a, b in _by_bucket(np.sort(share)):
        some = again[np.argsort(share, kind="stable")[a:b]]
        found[some] = first_documents(text, at[some], at[some] + LENGTH, found[some])[0]
    return found, firsts


def anchor_places(grams: np.ndarray) -> np.ndarray:
    """For each 50-byte string of a text, where its least-hashed gram begins.

    Long texts are searched in blocks that overlap by a string, as a position must fit beside its hash.
    """
    width, bits = LENGTH - GRAM + 1, np.uint64(_POSITION)
    places = np.empty(len(grams) - width + 1, np.int64)
    for at in range(0, len(places), (1 << _POSITION) - width + 1):
        block = grams[at : at + (1 << _POSITION)]
        least, reach = (block >> bits << bits) | np.arange(len(block), dtype=np.uint64), 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[: len(least) - step], least[step:])
            reach += step
        places[at : at + len(least)] = (least & np.uint64((1 << _POSITION) - 1)).astype(np.int64) + at
    return places


class _Spans:
    """The 50-byte strings of a batch of texts, as spans of neighbours that share an anchor."""

    def __init__(self, row: dict):
        self.text = np.frombuffer(pa.decompress(row["text"], row["bytes"], "zstd"), np.uint8) if row["bytes"] else np.zeros(0, np.uint8)
        self.offsets = np.frombuffer(row["offsets"], np.int64)
        self.ids = np.frombuffer(row["ids"], np.int64)
        n = len(self.text) - GRAM + 1
        strings = len(self.text) - LENGTH + 1
        self.start = self.stop = self.doc = np.zeros(0, np.int64)
        self.anchor = np.zeros(0, np.uint64)
        if strings <= 0:
            return
        at = np.arange(n)
        grams = span_hashes(self.text, at, at + GRAM)
        place = anchor_places(grams)
        doc = np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))[:strings]
        whole = np.arange(strings) + LENGTH <= self.offsets[doc + 1]
        begins = whole.copy()
        begins[1:] &= (place[1:] != place[:-1]) | ~whole[:-1] | (doc[1:] != doc[:-1])
        ends = whole.copy()
        ends[:-1] &= begins[1:] | ~whole[1:]
        self.start, self.stop = np.flatnonzero(begins), np.flatnonzero(ends) + LENGTH
        self.doc = doc[self.start]
        self.anchor = grams[place[self.start]]

    def anchors(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each document's distinct anchors sorted by bucket, their buckets, and the one of each span."""
        key = mix(self.anchor + mix(self.doc.astype(np.uint64)))
        _, first, of = np.unique(key, return_index=True, return_inverse=True)
        bucket = (self.anchor[first] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return self.anchor[first][order], bucket[order], back[of]

    def shared(self, flags: dict[int, bytes], buckets: int) -> dict[str, np.ndarray]:
        """Distinct spans whose anchor is shared, sorted by bucket, and which span is which."""
        anchors, bucket, of = self.anchors(buckets)
        found = [np.unpackbits(np.frombuffer(flags[b], np.uint8)) [:n] for b, n in zip(*np.unique(bucket, return_counts=True))]
        span = np.flatnonzero(np.concatenate(found)[of]) if found else np.zeros(0, np.int64)
        ids = self.ids[self.doc[span]]
        content = span_hashes(self.text, self.start[span], self.stop[span])
        order = np.lexsort((ids, content))
        span, ids, content = span[order], ids[order], content[order]
        new = np.ones(len(span), bool)
        new[1:] = content[1:] != content[:-1]
        first, of = span[new], np.cumsum(new) - 1
        bucket = (self.anchor[first] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return {"span": span, "of": back[of], "first": first[order], "bucket": bucket[order], "id": ids[new][order]}


def _pack(batches):
    made = TaskContext.get().partitionId() << 32
    for part in slices(batches, "text"):
        data, offsets = text_bytes(part.column("text"))
        ids = part.column("doc_id").cast(pa.int64()).fill_null(LAST).to_numpy()
        rest = part.drop_columns(["text"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rest.schema) as writer:
            writer.write_batch(rest)
        text = pa.compress(data.tobytes(), "zstd", asbytes=True) if len(data) else b""
        yield pa.RecordBatch.from_pydict(
            {"batch": [made], "bytes": [len(data)], "text": [text], "offsets": [offsets.tobytes()],
             "ids": [ids.tobytes()], "rest": [sink.getvalue().to_pybytes()]},
            schema=pa.schema([("batch", pa.int64()), ("bytes", pa.int64()), ("text", pa.binary()),
                              ("offsets", pa.binary()), ("ids", pa.binary()), ("rest", pa.binary())]),
        )
        made += 1


def _rows(**columns) -> pa.Table:
    kinds = {"bucket": pa.int32(), "batch": pa.int64()}
    return pa.table({n: pa.array(v, kinds.get(n, pa.binary())) for n, v in columns.items()})


def _by_bucket(bucket: np.ndarray):
    found, begin = np.unique(bucket, return_index=True)
    return list(zip(found.tolist(), begin, np.append(begin[1:], len(bucket))))


def _send_anchors(buckets: int):
    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                anchors, bucket, _ = _Spans(row).anchors(buckets)
                parts = _by_bucket(bucket)
                if parts:
                    keys = [(anchors[a:b] >> np.uint64(32)).astype("<u4").tobytes() for _, a, b in parts]
                    yield from _rows(bucket=[p[0] for p in parts], batch=[row["batch"]] * len(parts), keys=keys).to_batches()

    return send


def _flag_shared(table: pa.Table) -> pa.Table:
    """A bit for each anchor that was sent more than once, that is, by more than one document."""
    keys = table.column("keys").to_pylist()
    values, of, n = np.unique(np.frombuffer(b"".join(keys), "<u4"), return_inverse=True, return_counts=True)
    ends = np.cumsum([len(k) // 4 for k in keys])
    bits = [np.packbits(f).tobytes() for f in np.split(n[of] > 1, ends[:-1])]
    return _rows(bucket=table.column("bucket").to_pylist(), batch=table.column("batch").to_pylist(), flags=bits)


def _answers(table: pa.Table, column: str) -> dict[int, bytes]:
    return dict(zip(table.column("bucket").to_pylist(), table.column(column).to_pylist()))


def _send_spans(buckets: int):
    def send(texts: pa.Table, flags: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        spans = _Spans(row)
        found = spans.shared(_answers(flags, "flags"), buckets)
        out = {"bucket": [], "batch": [], "spans": []}
        for bucket, a, b in _by_bucket(found["bucket"]):
            first = found["first"][a:b]
            start, size = spans.start[first], spans.stop[first] - spans.start[first]
            at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            head = np.array([b - a], np.int64).tobytes() + found["id"][a:b].tobytes()
            head += (spans.anchor[first] >> np.uint64(32)).astype("<u4").tobytes() + size.astype("u1").tobytes()
            out["bucket"].append(bucket)
            out["batch"].append(row["batch"])
            out["spans"].append(pa.compress(head + spans.text[at].tobytes(), "zstd", asbytes=True))
            out.setdefault("bytes", []).append(len(head) + int(size.sum()))
        table = _rows(bucket=out["bucket"], batch=out["batch"], spans=out["spans"])
        return table.append_column("bytes", pa.array(out.get("bytes", []), pa.int64()))

    return send


def _sort_spans(table: pa.Table) -> pa.Table:
    """For each span a bit mask of its strings that a smaller document has too."""
    ids, anchors, sizes, texts, counts = [], [], [], [], []
    for packed, size in zip(table.column("spans").to_pylist(), table.column("bytes").to_pylist()):
        raw = pa.decompress(packed, size, "zstd", asbytes=True)
        n = int(np.frombuffer(raw, np.int64, 1)[0])
        ids.append(np.frombuffer(raw, np.int64, n, 8))
        anchors.append(np.frombuffer(raw, "<u4", n, 8 + 8 * n))
        sizes.append(np.frombuffer(raw, "u1", n, 8 + 12 * n))
        texts.append(np.frombuffer(raw, "u1", -1, 8 + 13 * n))
        counts.append(n)
    doc, anchor, size, text = map(np.concatenate, (ids, anchors, sizes, texts))
    ends = np.cumsum(size.astype(np.int64))
    starts = ends - size
    content = span_hashes(text, starts, ends)
    order = np.lexsort((doc, content, anchor))
    new = np.ones(len(order), bool)
    new[1:] = content[order[1:]] != content[order[:-1]]
    first, of = order[new], np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    # Where all spans with an anchor are equal, their first document has every string first.
    masks = np.where(doc[first][of] < doc, np.uint64(LAST), np.uint64(0))
    group = anchor[first].astype(np.int64)
    mixed = np.flatnonzero((np.diff(group, prepend=-1) == 0) | (np.diff(group, append=-1) == 0))
    place = np.full(len(first), -1)
    place[mixed] = np.arange(len(mixed))
    of, first, group = place[of], first[mixed], group[mixed]
    members = np.argsort(of, kind="stable")
    bounds = np.searchsorted(of[members], np.arange(len(first) + 1))
    # The others are sorted in runs of whole anchors that are small enough to sort at once.
    borders = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(first))
    total = np.append(0, np.cumsum(size[first], dtype=np.int64))
    at = 0
    while at < len(first):
        end = int(borders[max(np.searchsorted(borders, at, "right"), np.searchsorted(total[borders], total[at] + SORT_BYTES, "right") - 1)])
        some, who = first[at:end], members[bounds[at] : bounds[end]]
        least, begin = bounded_first_documents(text, starts[some], ends[some], doc[some])
        masks[who] = 0
        for bit in range(LENGTH - GRAM + 1):
            has = np.flatnonzero(np.diff(begin) > bit)
            value = np.full(end - at, LAST)
            value[has] = least[begin[has] + bit]
            masks[who] |= (value[of[who] - at] < doc[who]).astype(np.uint64) << np.uint64(bit)
        at = end
    parts = np.split(masks, np.cumsum(counts)[:-1])
    return _rows(bucket=table.column("bucket").to_pylist(), batch=table.column("batch").to_pylist(), masks=[m.tobytes() for m in parts])


def _cut(buckets: int, whole_characters: bool):
    def cut(texts: pa.Table, flags: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        spans = _Spans(row)
        text, offsets = spans.text, spans.offsets
        found = spans.shared(_answers(flags, "flags"), buckets)
        masks = _answers(flags.filter(flags.column("masks").is_valid()), "masks")
        mask = np.frombuffer(b"".join(masks[b] for b, _, _ in _by_bucket(found["bucket"])), np.uint64)
        gone = np.zeros(len(text) + 1, np.int64)
        if len(mask):
            span, of = found["span"], found["of"]
            # Where the same span stands in a smaller document of this batch, all of its strings repeat.
            mask = np.where(spans.ids[spans.doc[span]] > found["id"][of], np.uint64(LAST), mask[of])
            strings = spans.stop[span] - spans.start[span] - LENGTH + 1
            for bit in range(LENGTH - GRAM + 1):
                hit = spans.start[span[(mask >> np.uint64(bit) & np.uint64(1) == 1) & (strings > bit)]] + bit
                gone[hit] += 1
                gone[hit + LENGTH] -= 1
        gone = np.cumsum(gone[:-1]) > 0
        if whole_characters and gone.any():
            begins = text & 0xC0 != 0x80
            begins[offsets[:-1][offsets[:-1] < len(text)]] = True
            begins = np.flatnonzero(begins)
            gone = np.repeat(np.logical_or.reduceat(gone, begins), np.diff(np.append(begins, len(text))))
        before = np.concatenate([[0], np.cumsum(gone)])
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        inner = offsets[:-1][offsets[:-1] < len(gone)]
        first[inner] = gone[inner]
        runs = np.concatenate([[0], np.cumsum(first)])
        kept = [text[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
        rest = pa.ipc.open_stream(row["rest"]).read_all()
        for name, values in (
            ("n_bytes", np.diff(offsets)), ("n_removed", np.diff(before[offsets])), ("n_spans", np.diff(runs[offsets])),
            ("kept", pa.array(kept, pa.binary())),
        ):
            rest = rest.append_column(name, pa.array(values))
        return rest

    return cut


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Texts are taken as UTF-8 bytes (null: none) and strings never cross documents; what counts is the
    input, not what is left of it. ``text`` gives way to ``n_bytes``, ``n_removed``, ``n_spans``
    (unbroken removed runs) and ``kept`` (the remaining bytes); other columns stay, but for ones with
    these names. A null ``doc_id`` comes after all others, and rows with one id never remove each other.
    With ``whole_characters``, a character that loses a byte is removed as a whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    buckets = max(2, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = freeze(
        docs.mapInArrow(_pack, "batch long, bytes long, text binary, offsets binary, ids binary, rest binary"),
        compression="none",
    )
    short = texts.drop("rest")
    anchors = short.mapInArrow(_send_anchors(buckets), "bucket int, batch long, keys binary")
    flags = freeze(anchors.groupBy("bucket").applyInArrow(_flag_shared, "bucket int, batch long, flags binary"))
    spans = (
        short.groupBy("batch").cogroup(flags.groupBy("batch"))
        .applyInArrow(_send_spans(buckets), "bucket int, batch long, spans binary, bytes long")
    )
    masks = spans.groupBy("bucket").applyInArrow(_sort_spans, "bucket int, batch long, masks binary")
    flags = flags.join(masks, ["bucket", "batch"], "left")
    kept = with_fields(docs.drop("text").schema, "n_bytes long, n_removed long, n_spans long, kept binary")
    return texts.groupBy("batch").cogroup(flags.groupBy("batch")).applyInArrow(_cut(buckets, whole_characters), kept)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
