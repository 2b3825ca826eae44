"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can end its encoding: the
one that the merges would leave there. The table of these last tokens is built
from left to right, so text can be appended by extending the table, and an edit
only needs the table rebuilt until it agrees with the old one again.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcert.llm.batches import slices, with_fields
from mixcert.session import ship_package, table_path

# Split pattern of the vocabulary: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_KEPT = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes bytes with a BPE vocabulary given as token → rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves = {rank: self._halves(token, rank) for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        usable = {token: rank for token, rank in ranks.items() if self.halves[rank] is not None}
        # Every end of a token: the token that it is itself, or -1.
        self.ends = {token[i:]: -1 for token in usable for i in range(len(token))} | usable
        self._fits: dict[int, bool] = {}

    def _halves(self, token: bytes, rank: int) -> tuple | None:
        """The two tokens whose merge makes this one; () for a single byte, None if merges never do."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [self.ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            least = min(found)
            if least >= rank:
                return None
            at = found.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(self.ranks[p] for p in parts) if len(parts) == 2 else ()

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """Tokens that once stood at one end of this token, with the rank of the merge that took each."""
        edge, taken = [], float("inf")
        while True:
            edge.append((self.tokens[token], taken))
            if not self.halves[token]:
                return edge
            taken, token = token, self.halves[token][side]

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges keep these two neighbours apart, so that both can stand side by side."""
        if len(self._fits) > MOST_KEPT:
            self._fits.clear()
        apart = self._fits[left << 32 | right] = not any(
            (rank := self.ranks.get(a + b)) is not None and rank < a_taken and rank <= b_taken
            for a, a_taken in self._edge(left, 1)
            for b, b_taken in self._edge(right, 0)
        )
        return apart

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, which holds the last token of each prefix of ``piece`` that is known."""
        ends, known = self.ends, self._fits
        for end in range(len(last) + 1, len(piece) + 1):
            start = end - 1
            while (token := ends.get(piece[start:end])) is not None:
                if token >= 0:
                    if not start:
                        break
                    before = last[start - 1]
                    apart = known.get(before << 32 | token)
                    if self.fits(before, token) if apart is None else apart:
                        break
                start -= 1
            else:
                raise ValueError("the vocabulary lacks a single byte")
            last.append(token)
        return last

    def splice(self, piece: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace the bytes from ``start`` to ``stop`` and mend the table; entries after the edit are
        taken over once as many as the longest token has bytes agree with the old ones."""
        changed = piece[:start] + new + piece[stop:]
        table, shift, agreed = last[:start], len(new) - (stop - start), 0
        while len(table) < len(changed):
            self.extend(changed[: len(table) + 1], table)
            old = len(table) - shift
            agreed = agreed + 1 if old > stop and table[-1] == last[old - 1] else 0
            if agreed >= self.longest:
                return changed, table + last[old:]
        return changed, table

    def read(self, last: list[int]) -> list[int]:
        """The encoding that a complete table stands for."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern; a piece that is a token stands for itself."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.read(self.extend(piece, []))


class _Packed(dict):
    """Packed ids of pieces, made when first asked for; the pieces used last are kept."""

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder
        self.before: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.before.pop(piece, None)
        if packed is None:
            ids = self.encoder.encode_piece(piece.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= MOST_KEPT:
            self.before = dict(self)
            self.clear()
        if len(piece) < 100:
            self[piece] = packed
        return packed


@lru_cache(maxsize=2)
def _encoder(ranks: tuple) -> _Packed:
    return _Packed(PrefixEncoder(dict(ranks)))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """Add ``token_ids`` (32-bit little-endian ids, one after the other) and ``n_tokens``.

    Each match of the split pattern is encoded by itself and no special tokens are used. Null texts
    are empty and bytes that are not UTF-8 become replacement characters. Input columns with these
    two names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("token_ids", "n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def encode(batches):
        packed, split = _encoder(shared.value), regex.compile(pattern).findall
        for part in slices(batches, "text"):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            ids = [b"".join(map(packed.__getitem__, split((t or b"").decode("utf-8", "replace")))) for t in texts]
            sizes = pa.array([len(i) // 4 for i in ids], pa.int64())
            names = [*part.schema.names, "token_ids", "n_tokens"]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary()), sizes], names=names)

    return docs.mapInArrow(encode, with_fields(docs.schema, "token_ids binary, n_tokens long"))


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``token_ids`` by ``decoded``, the bytes that the ids stand for (null ids: no bytes)."""
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches):
        tokens = {rank: token for token, rank in shared.value.items()}
        for part in slices(batches, "token_ids"):
            ids = part.column("token_ids").to_pylist()
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(i or b"", "<u4").tolist())) for i in ids]
            at = part.schema.get_field_index("token_ids")
            columns, names = part.columns, part.schema.names
            del columns[at], names[at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], names=[*names, "decoded"])

    return encoded.mapInArrow(decode, with_fields(encoded.drop("token_ids").schema, "decoded binary"))


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the bytes decoded from them."""
    encoded = encode_texts(docs.select("doc_id", "text"), ranks)
    encoded = encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return decode_tokens(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return token_digests(docs, read_ranks(vocabulary_path()))
