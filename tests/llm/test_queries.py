"""The queries over a whole data folder, recomputed row by row in plain Python."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from mixcert.llm import bpe, class_model, jaccard_join, lines, mixing, quality, repeats, sharding, topk, toxicity, warc

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
sha256 = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: (r["text"] or "").encode() for r in rows}


def by_id(df, key="doc_id"):
    found = {r[key]: r for r in df.collect()}
    return found


def test_quality_query(spark, small_dir, texts):
    found = by_id(quality.document_quality(spark, small_dir))
    assert set(found) == set(texts)
    for i, text in texts.items():
        words, r = WORD.findall(text), found[i]
        at = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        twice = {k + j for k in range(len(words) - 7) if at[tuple(words[k : k + 8])] > 1 for j in range(8)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(len(w.decode()) for w in words), len(twice))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_token_query(spark, small_dir, texts):
    import tiktoken

    theirs = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(bpe.vocabulary_path()), special_tokens={})
    found = by_id(bpe.document_tokens(spark, small_dir))
    for i, text in texts.items():
        ids = np.array(theirs.encode_ordinary(text.decode()), "<u4")
        r = found[i]
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (len(ids), sha256(ids.tobytes()), sha256(text))


def test_archive_query(spark, small_dir):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    found = by_id(warc.page_archives(spark, small_dir), "page_id")
    assert set(found) == set(pages)
    for i, html in pages.items():
        own = first[html] == i
        digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
        want = (len(html), digest, "response" if own else "revisit", None if own else first[html])
        assert tuple(found[i][c] for c in ("payload_bytes", "payload_digest", "record_type", "refers_to")) == want


def test_shard_query(spark, small_dir, texts):
    found = by_id(sharding.resharded_documents(spark, small_dir))
    shards = {}
    for i, text in texts.items():
        r = found[i]
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 16, zlib.crc32(text), "rows", None)
        shards.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(shards.get(s, [])) for s in range(40)]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_repeated_passage_query(spark, small_dir, texts):
    seen, found = set(), by_id(repeats.document_repeats(spark, small_dir))
    for i in sorted(texts):
        text = texts[i]
        strings = [text[k : k + 50] for k in range(len(text) - 49)]
        gone = np.zeros(len(text) + 1, bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = True
        seen.update(strings)
        spans = int((gone[1:] < gone[:-1]).sum())
        kept = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
        r = found[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == (len(text), int(gone.sum()), spans, sha256(kept))


def test_nearest_vector_query(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    name = next(c for c in rows[0].asDict() if c != "vec_id" and isinstance(rows[0][c], list))
    whole = {r["vec_id"]: r[name] for r in rows if r[name] is not None and all(x is not None and math.isfinite(x) for x in r[name])}
    ids = np.array(sorted(whole))
    vectors = np.floor(256 * np.array([whole[i] for i in ids], float)).astype(np.int64)
    found = {}
    for r in topk.nearest_vectors(spark, small_dir).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for q, i in enumerate(ids):
        if i % 50:
            assert i not in found
            continue
        scores = vectors @ vectors[q]
        best = [k for k in np.lexsort((ids, -scores)) if k != q][:5]
        assert sorted(found[i]) == [(n + 1, ids[k], scores[k]) for n, k in enumerate(best)]


def test_language_model_query(spark, small_dir, texts):
    lower = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
    tokens = {i: [*WORD.findall(t.translate(lower)), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, line in tokens.items() if not held[i] for w in line)
    n, found = sum(counts.values()), by_id(class_model.document_scores(spark, small_dir))
    for i, line in tokens.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(line), sum(w in counts for w in line), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in line))
        assert r["score"] < 0


def test_toxicity_query(spark, small_dir, texts):
    found = by_id(toxicity.document_toxicity(spark, small_dir))
    assert set(found) == set(texts)
    for i, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)


def test_group_query(spark, small_dir, texts):
    found = by_id(jaccard_join.document_groups(spark, small_dir))
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()) for i, w in ((i, WORD.findall(t)) for i, t in texts.items())}
    ids, links = sorted(texts), Counter()
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if texts[a] == texts[b] or 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0:
                links.update([a, b])
                assert found[a]["class_id"] == found[b]["class_id"]
    assert {i: r["n_links"] for i, r in found.items()} == {i: links[i] for i in ids}


def test_line_query(spark, small_dir, texts):
    found, first = by_id(lines.document_lines(spark, small_dir)), {}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(lines.SPACES).translate(lower)
    split = {i: texts[i].decode().split("\n") for i in sorted(texts)}
    for i, every in split.items():
        for line in every:
            first.setdefault(key(line), i)
    for i, every in split.items():
        kept = [x for x in every if len(key(x)) < 10 or first[key(x)] == i]
        r = found[i]
        assert (r["n_lines"], r["n_dropped"], r["kept_sha256"]) == (len(every), len(every) - len(kept), sha256("\n".join(kept).encode()))


def test_mixing_query_copies_whole_documents(spark, small_dir, texts):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet")
    source = {r["doc_id"]: r["source"] for r in rows.collect()}
    mixed = mixing.mixed_documents(spark, small_dir).collect()
    copies = Counter(r["doc_id"] for r in mixed)
    assert all(source[r["doc_id"]] == r["source"] for r in mixed)
    # Each source weighs the square root of its size, so its documents share one mean number of copies.
    sizes = Counter(source.values())
    total = sum(math.sqrt(n) for n in sizes.values())
    for s, n in sizes.items():
        want = len(texts) * math.sqrt(n) / total
        assert abs(sum(copies[i] for i in texts if source[i] == s) - want) < 5 * math.sqrt(want) + 1
