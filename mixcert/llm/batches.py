"""Text columns of Arrow batches as NumPy arrays.

The helpers here turn a batch of texts into hashes of words or lines without
making a Python object for each of them. Work arrays stay small for texts of
any length, as long texts are hashed in blocks that end at a separator.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T

BLOCK = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[10] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if _powers.get("n", 0) < n:
        n = max(n, BLOCK)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base & _MASK, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
        _powers["n"] = n
    return _powers["up"], _powers["down"]


def with_fields(schema: T.StructType, added: str) -> T.StructType:
    """The schema followed by further fields, given as in ``"n long, score double"``."""
    return T.StructType([*schema.fields, *T.StructType.fromDDL(added).fields])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string or binary column, and where each text begins (one more entry than
    texts). Nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, starts, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    bytes_ = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return bytes_[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, or of one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each two neighbouring offsets."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.zeros(len(values) + 1, kind)
    np.cumsum(values, out=total[1:], dtype=kind)
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which elements have a value that occurs at least twice."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def hash_runs(
    data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts at separator bytes; per run between separators its 64-bit hash, start and end,
    and per text where its runs begin (one more entry than texts)."""
    hashes, starts, ends, at, total = [], [], [], 0, int(offsets[-1])
    while at < total:
        stop, room = min(at + BLOCK, total), BLOCK
        while stop < total:
            border = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            gaps = np.flatnonzero(separator[data[at:stop]])
            cut = max(border, at + int(gaps[-1]) + 1 if len(gaps) else 0)
            if cut > at:
                stop = cut
                break
            room *= 2
            stop = min(at + room, total)
        block = data[at:stop]
        inside = ~separator[block]
        borders = offsets[(offsets > at) & (offsets < stop)] - at
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        first[borders] = inside[borders]
        last[:-1] &= ~inside[1:]
        last[borders - 1] = inside[borders - 1]
        a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _power_tables(len(block))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[: len(block)], out=sums[1:])
        hashes.append(mix((sums[b] - sums[a]) * down[a]))
        starts.append(a + at)
        ends.append(b + at)
        at = stop
    if not hashes:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64)
    begin = np.concatenate(starts)
    return np.concatenate(hashes), begin, np.concatenate(ends), np.searchsorted(begin, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of bytes, which may overlap and are best sorted by their start."""
    found, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        stop = at + max(1, int(np.searchsorted(starts[at:], starts[at] + BLOCK)))
        a, b = starts[at:stop], ends[at:stop]
        low, high = int(a.min()), int(b.max())
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        found[at:stop] = mix((sums[b - low] - sums[a - low]) * down[a - low])
        at = stop
    return found


def windows(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` neighbouring runs of one text and the index of their first run."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(n, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(_BASE) + hashes[k : k + n]
    ends = np.repeat(firsts[1:], np.diff(firsts))[:n]
    at = np.flatnonzero(np.arange(n) + width <= ends)
    return mix(joined[at]), at


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least: int = 20_000) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in tables that never split a key, of about ``least`` rows or more."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < least:
            continue
        last = batch.column(key)[-1]
        table = pa.Table.from_batches(held)
        keys = table.column(key)
        if keys[0] == last:
            continue
        keep = pc.index(pc.equal(keys, last), True).as_py()
        yield table.slice(0, keep)
        held = table.slice(keep).to_batches()
        rows = sum(b.num_rows for b in held)
    if held:
        yield pa.Table.from_batches(held)
