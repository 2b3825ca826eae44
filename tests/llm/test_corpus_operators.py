"""Corpus operators against brute-force versions, on small rows made up here."""

import gzip
import io
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mixcert.llm import (
    bpe,
    class_model,
    jaccard_join,
    mixing,
    quality,
    repeats,
    sharding,
    topk,
    toxicity,
    warc,
)
from mixcert.session import checkpoint_dir, freeze

WORDS = "the a of sun moon river stone walks sings quiet green under over small bright cold".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy int, score double, bucket int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ly", "ing", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, shared passages, odd and null values."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 80)) for _ in range(60)]
    texts += texts[:5]
    for t in texts[10:16]:
        words = sentence(rng, 60).split()
        texts += [" ".join(words), " ".join(words[:-2] + ["new", "end"])]
    passage = sentence(rng, 15)
    texts += [sentence(rng, 10) + " " + passage + " " + sentence(rng, 10) for _ in range(5)]
    texts += ["", None, " \n ", "é漢🙂 " * 40, "x" * 5000, "a b", "a b", "line one\nline one\n\nother", "### $$ %%"]
    return [(i, t, "en", [None, "s0", "s1"][i % 3], len(t or ""), 7, 0.5, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.vocabulary_path())


def test_quality_statistics(docs, rows, empty, spark):
    found = {r["doc_id"]: r for r in quality.quality_scores(docs, None).collect()}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k : k + 8]), []).append(k)
        covered = {j for at in places.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered)]
        assert [found[i][c] for c in quality.STATISTICS] == want
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert quality.fit_quality_model(docs, labels) is None
    assert quality.apply_quality_rules(empty, None).count() == 0


def made_up_labels(spark, good, bad, n=400):
    """Texts of two made-up kinds with their labels."""
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choice(WORDS + (bad if i % 4 == 0 else good)) for _ in range(60))) for i in range(n)]
    return spark.createDataFrame(texts, "doc_id long, text string"), lambda one: spark.createDataFrame(
        [(i, int((i % 4 == 0) == one)) for i in range(n)], "doc_id long, label int"
    )


def test_quality_classifier_on_rows_it_has_not_seen(spark):
    docs, labels = made_up_labels(spark, ["fine"], ["junk%%", "spam$$"])
    model = quality.fit_quality_model(docs, labels(False).where("doc_id < 300"))
    kept = quality.apply_quality_rules(docs.where("doc_id >= 300"), model)
    assert kept.where((F.col("doc_id") % 4 == 0) == F.col("kept")).count() <= 2  # of 100


def test_quality_score_does_not_depend_on_the_next_text():
    rng = np.random.default_rng(0)
    weights, texts = rng.normal(size=1 << quality.BITS), ["one two three", "ab", "", "fóur five", "x", "six seven"]

    def scores(some):
        data, offsets = quality.text_bytes(pa.array(some))
        return quality._margin(data, offsets, quality.hash_runs(data, offsets), weights)

    assert np.allclose(scores(texts), [scores([t])[0] for t in texts], atol=1e-12)
    assert np.allclose(scores(texts[::-1])[::-1], scores(texts), atol=1e-12)


def test_only_clean_labels_make_nothing_toxic(spark, docs):
    texts, _ = made_up_labels(spark, ["fine"], ["odd"], 60)
    model = toxicity.fit_toxicity_model(texts, texts.select("doc_id", F.lit(0).alias("label")))
    assert toxicity.toxic_passages(docs.union(docs), model).where("score >= 0.3").count() == 0


def test_segment_search_takes_linear_time():
    import time

    def seconds(n):
        began = time.perf_counter()
        toxicity.maximal_segments(np.full(n, 0.3), np.arange(n) * 40)
        return time.perf_counter() - began

    assert min(seconds(80_000) for _ in range(3)) < 8 * min(seconds(20_000) for _ in range(3))


def test_toxicity_on_rows_it_has_not_seen(spark, docs, empty):
    texts, labels = made_up_labels(spark, ["fine"], ["vileword", "vilewording"])
    model = toxicity.fit_toxicity_model(texts, labels(True).where("doc_id < 300"))
    found = toxicity.toxic_passages(texts.where("doc_id >= 300"), model).collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 4 == 0) for r in found)
    assert all(r["text"][p["start"] :].startswith("vile") for r in found for p in r["passages"])
    assert toxicity.toxic_passages(docs, model).count() == docs.count()
    assert toxicity.toxic_passages(empty, None).count() == 0


def test_maximal_segments_match_their_definition():
    """Split at the best segment, again and again, as the definition says."""
    rng = random.Random(3)
    for _ in range(200):
        places = sorted(rng.sample(range(120), rng.randint(1, 12)))
        scores = [rng.choice([0.3, 0.9, 2.1]) + rng.random() / 9 for _ in places]
        line = dict(zip(places, scores))

        def split(low, high):
            best = max(
                ((sum(line.get(k, -toxicity.DRIFT) for k in range(a, b + 1)), a, b)
                 for a, b in itertools.combinations_with_replacement([p for p in places if low <= p < high], 2)),
                default=None,
            )
            return [] if best is None else split(low, best[1]) + [best] + split(best[2] + 1, high)

        found = toxicity.maximal_segments(np.array(scores), np.array(places))
        assert [(a, b) for a, b, _ in found] == [(a, b) for _, a, b in split(0, 120)]


def test_mixing_reaches_the_weights(spark, docs, empty):
    many = spark.range(30000).selectExpr("id doc_id", "'text' text", "if(id % 3 = 0, null, 'b') source", "1 copy")
    weights = spark.createDataFrame([(None, 3.0), ("b", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(many, weights)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts[None] - 22500) < 600 and abs(counts["b"] - 7500) < 350
    per_doc = mixed.where("source is null").groupBy("doc_id").count().groupBy("count").count().collect()
    shares = {r[0]: r[1] / 10000 for r in per_doc}
    assert abs(shares[2] - 2.25**2 / 2 * np.exp(-2.25)) < 0.02
    assert mixing.mix_sources(docs).columns == [c for c in docs.columns if c != "copy"] + ["copy"]
    assert mixing.mix_sources(empty).count() == 0


def test_tokens_equal_the_library(docs, rows, empty, ranks):
    import tiktoken

    theirs = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_texts(docs, ranks)
    for r in encoded.collect():
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == theirs.encode_ordinary(r["text"] or "")
    for r in bpe.decode_tokens(encoded, ranks).collect():
        assert bytes(r["decoded"]).decode() == (r["text"] or "")
    assert bpe.token_digests(empty, ranks).count() == 0


def test_appending_and_editing_mend_the_prefix_table(ranks):
    encoder, rng = bpe.PrefixEncoder(ranks), random.Random(2)
    for _ in range(100):
        piece = "".join(rng.choice("abehinrt") for _ in range(rng.randint(1, 400))).encode()
        table = encoder.extend(piece, encoder.extend(piece[: len(piece) // 2], []))
        assert table == encoder.extend(piece, [])
        start = rng.randint(0, len(piece))
        stop = rng.randint(start, min(len(piece), start + 5))
        changed, mended = encoder.splice(piece, table, start, stop, b"then"[: rng.randint(0, 4)])
        assert mended == encoder.extend(changed, [])


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "u", ""), (5, "v", "z" * 99999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/a")).collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), warc.sha1_base32(data))
        assert found[i]["record_type"] == "revisit" or bytes(found[i]["payload"]) == data
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"file://{tmp_path}/b")).count() == 0


def test_repeated_pages_and_missing_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "<p>same</p>")] * 2 + [(2, "v", "<p>same</p>")], "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"file://{tmp_path}/a")
    assert sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in warc.read_archives(archives).collect()) == [
        (1, "response", None), (1, "response", None), (2, "revisit", 1)
    ]
    with pytest.raises(Exception, match="fewer records"):
        warc.read_archives(archives.withColumn("records", F.col("records") + 1)).collect()


def test_damaged_archives_are_refused():
    record = warc.make_record(1, "u", b"payload", None, "2000-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(record * 3)))) == 3
    for cut in range(1, len(record), 7):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(record + record[:cut])))
    for bad in (record[:-20], gzip.compress(gzip.decompress(record).replace(b"payload\r\n", b"pay1oad\r\n"))):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(record + bad)))


def test_similar_documents_match_all_pairs(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    links = Counter()
    pairs = []
    for a, b in itertools.combinations(sets, 2):
        same = (rows[a][1] or "") == (rows[b][1] or "")
        if same or 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0:
            links.update([a, b])
            pairs.append((a, b))
    found = {r["doc_id"]: r for r in jaccard_join.similar_documents(docs).collect()}
    assert {i: r["n_links"] for i, r in found.items()} == {i: links[i] for i in sets}
    assert all(found[a]["class_id"] == found[b]["class_id"] for a, b in pairs)
    assert jaccard_join.similar_documents(empty).count() == 0


def grouped(spark, texts):
    """Groups of row numbers by brute force: equal texts, or four fifths of the five-word sequences shared."""
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a, b in itertools.combinations(group[:], 2):
        if (texts[a] or "") == (texts[b] or "") or 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0:
            group = [group[a] if g == group[b] else g for g in group]
    return group


@pytest.fixture(scope="module")
def repeated_ids():
    """Made-up rows with repeated and null ids: equal rows, other texts under one id, and near copies."""
    rng = random.Random(12)
    long = [sentence(rng, 60) for _ in range(4)]
    near = [t + " and more" for t in long]
    return [(1, long[0]), (1, long[0]), (1, near[0]), (1, long[1]), (2, near[1]), (2, "a b"), (None, long[2]), (5, near[2]),
            (None, long[3]), (None, near[3]), (9, None), (None, ""), (8, "a b"), (3, long[0]), (None, "alone")]


def test_similar_documents_with_repeated_and_null_ids(spark, repeated_ids):
    docs = spark.createDataFrame(repeated_ids, "doc_id long, text string").withColumns({"a": F.lit(1), "group": F.lit(2)}).repartition(3)
    group = grouped(spark, [t for _, t in repeated_ids])
    members = {g: [i for (i, _), h in zip(repeated_ids, group) if h == g] for g in group}
    least = lambda ids: min((i for i in ids if i is not None), default=None)
    want = Counter((i, least(members[g]), len(members[g]) - 1) for (i, _), g in zip(repeated_ids, group))
    found = jaccard_join.similar_documents(docs).collect()
    assert Counter((r["doc_id"], r["class_id"], r["n_links"]) for r in found) == want
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    kept = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert sorted(group[repeated_ids.index(r)] for r in kept) == sorted(set(group))
    assert all(i == least(members[group[repeated_ids.index((i, t))]]) for i, t in kept)


def test_large_buckets_are_cut_up(monkeypatch, docs):
    whole = sorted(map(str, jaccard_join.similar_documents(docs).collect()))
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", 3)
    assert sorted(map(str, jaccard_join.similar_documents(docs).collect())) == whole


def test_runs_of_the_join_meet_independently():
    rng, runs = np.random.default_rng(8), jaccard_join.runs_needed(0.8, 0.999)
    texts = []
    for _ in range(4000):  # made-up pairs of texts that share 16 of 20 words
        words = [f"w{x}" for x in rng.integers(0, 1 << 40, 20)]
        texts += [" ".join(words[:18]), " ".join(words[:16] + words[18:])]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    paths = np.concatenate([np.array(b.column("paths").to_pylist()) for b in jaccard_join._profile(1, runs)([batch])])
    first = (paths[::2] == paths[1::2])[:, :: jaccard_join.DEPTH].astype(float)
    assert np.abs(np.corrcoef(first.T) - np.eye(runs)).max() < 0.1


def test_resharding_moves_the_fewest_bytes(spark, docs, empty):
    old = docs.withColumn("old_shard", (F.col("doc_id") % 3).cast("int"))
    placed = sharding.assign_shards(old, 5)
    counts = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert len(counts) == 5 and max(counts) - min(counts) <= 1
    moved = placed.where("doc_id % 3 != shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))).first()[0]
    least = 0
    for s in range(3):
        sizes = sorted(r[0] for r in old.where(F.col("old_shard") == s).select(F.coalesce(F.octet_length("text"), F.lit(0))).collect())
        stays = placed.where((F.col("shard") == s) & (F.col("doc_id") % 3 == s)).count()
        least += sum(sizes[: len(sizes) - stays])
    assert moved == least
    assert sharding.assign_shards(empty.withColumn("old_shard", F.lit(0)), 5).count() == 0


def test_resharding_deals_equal_rows_out(spark, docs, tmp_path):
    # Made-up rows of which many are equal, with further columns named like the operator's own.
    rows = [(7, "the same text", "s", 1)] * 40 + [(i, "x" * (i % 9), "s", 1) for i in range(103)]
    old = spark.createDataFrame(rows, "doc_id long, text string, shard string, file int").withColumn("old_shard", F.lit(0))
    written = sharding.write_shards(sharding.assign_shards(old.repartition(4), 5), f"file://{tmp_path}/shards")
    assert written.columns == ["doc_id", "text", "file", "shard", "slot"]
    found = written.collect()
    assert Counter(r[:2] for r in found) == Counter(r[:2] for r in rows)
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(5)}
    assert sorted(map(len, slots.values())) == [28, 28, 29, 29, 29] and all(s == list(range(len(s))) for s in slots.values())


def test_repeats_match_all_strings(docs, rows, empty):
    seen, want = {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone, own = set(), []
        for k in range(len(data) - 49):
            part = data[k : k + 50]
            if seen.get(part, i) < i:
                gone.update(range(k, k + 50))
            own.append(part)
        for part in own:
            seen.setdefault(part, i)
        want[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(c for k, c in enumerate(data) if k not in gone))
    found = repeats.remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == want
    assert repeats.remove_repeats(empty).count() == 0


def test_anchors_of_texts_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(repeats, "_POSITION", 10)
    rng = np.random.default_rng(3)
    text, passage = rng.integers(97, 123, 5000, np.uint8), slice(3000, 3200)
    spans = lambda t: repeats._Spans(
        {"bytes": len(t), "text": pa.compress(t.tobytes(), "zstd", asbytes=True), "offsets": np.array([0, len(t)]).tobytes(), "ids": np.zeros(1, np.int64).tobytes()}
    )
    whole, part = spans(text), spans(text[passage])
    strings = lambda s, shift: {(a + k + shift, x) for a, b, x in zip(s.start, s.stop, s.anchor) for k in range(b - a - repeats.LENGTH + 1)}
    assert len(strings(whole, 0)) == 5000 - repeats.LENGTH + 1
    assert strings(part, passage.start) <= strings(whole, 0)


def test_suffix_order_is_sorted():
    rng = np.random.default_rng(0)
    for n in range(60):
        text = rng.integers(1, 4, n)
        assert repeats.suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(300)] + [(300, None), (301, [1, None])]
    table = spark.createDataFrame(vectors, "id long, vector array<long>").repartition(4)
    found = topk.top_k(table.where("id % 20 = 0"), table, 5).collect()
    matrix = np.array([v for _, v in vectors[:300]])
    for q in range(0, 300, 20):
        scores = matrix @ matrix[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q) == [
            (n + 1, i, scores[i]) for n, i in enumerate(best)
        ]
    assert topk.top_k(table.limit(0), table, 5).count() == 0


def test_top_k_queries_are_not_gathered_on_the_driver(spark):
    rows = spark.range(40).selectExpr("id", "array(id % 7, id % 5) AS vector")
    found = topk.top_k(rows.where("id % 20 = 0"), rows, 2)
    assert len(found.collect()) == 4
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_top_k_of_repeated_query_ids(spark):
    stored = spark.createDataFrame([(i, [i, 10 - i]) for i in range(10)], "id long, vector array<long>")
    asked = spark.createDataFrame([(99, [1, 0]), (99, [1, 0]), (99, [0, 1])], "id long, vector array<long>")
    found = sorted((r["rank"], r["vec_id"]) for r in topk.top_k(asked, stored, 3).collect())
    assert found == [(1, 0), (1, 9), (2, 1), (2, 8), (3, 2), (3, 7)]


def test_class_model_counts_and_held_out_gain(spark, docs, rows, empty):
    held = docs.select("doc_id", "text", (F.col("doc_id") % 7 == 2).alias("held_out"))
    lower = lambda t: re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()).split() + [None]
    tokens = {i: lower(t) for i, t, *_ in rows}
    counts = Counter(w for i, line in tokens.items() if i % 7 != 2 for w in line)
    n, flat = sum(counts.values()), np.log10(sum(counts.values()) + len(counts) + 1)
    for r in class_model.score_texts(held).collect():
        line = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(line), sum(counts[w] > 0 for w in line), n)
        assert abs(r["base_score"] - sum(np.log10(counts[w] + 1) - flat for w in line)) < 1e-6
    # Made-up texts in which words of two kinds take turns: classes predict them better than counts.
    rng = random.Random(4)
    turns = [(i, " ".join(rng.choice(WORDS[k % 2 :: 2]) for k in range(40)), i % 5 == 0) for i in range(300)]
    scored = class_model.score_texts(spark.createDataFrame(turns, "doc_id long, text string, held_out boolean"), classes=4)
    total = scored.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > 0.85 * total[1]
    assert class_model.score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_rare_words_are_classed_by_their_neighbours(spark):
    # Made-up texts in which rare words of two kinds have equal endings and differ only in the word before.
    rng = random.Random(6)
    line = lambda: " ".join(f"to v{rng.randrange(300)}xx the n{rng.randrange(300)}xx" for _ in range(20))
    texts = spark.createDataFrame([(i, line(), i % 5 == 0) for i in range(400)], "doc_id long, text string, held_out boolean")
    total = class_model.score_texts(texts, classes=5, frequent=40).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > 0.75 * total[1]


def test_cut_passages_leave_other_characters(spark):
    import corpus_pipeline

    # Made-up texts: é and è share their first byte, and the second text holds a replacement character of its own.
    passage = "a passage that stands in both of these texts, word for word"
    texts = [(1, passage + "é one"), (2, "odd � sign " + passage + "è two")]
    copied = spark.createDataFrame([*texts, (3, passage)], "doc_id long, text string")  # of the third nothing is left
    left = corpus_pipeline.cut_repeated_passages(spark, copied, "")
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: texts[0][1], 2: "odd � sign  two"}


def test_pipeline_leaves_one_table(spark, small_dir):
    import glob

    import corpus_pipeline

    folder = checkpoint_dir(spark).removeprefix("file:") + "/frozen/"
    before = set(glob.glob(folder + "*"))
    tokens = corpus_pipeline.run(spark, small_dir)
    assert tokens.count() and len(set(glob.glob(folder + "*")) - before) == 1


def test_pipeline_stages_return_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = freeze(stage(spark, docs, small_dir))
        assert docs.columns == columns and docs.count()
    assert "token_ids" in corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).columns


def test_no_single_move_improves_the_classes():
    rng = np.random.default_rng(9)
    follows = rng.poisson(3 * rng.random((13, 13)) ** 3 * 10).astype(float)
    classes = class_model.exchange_classes(follows, 4)
    x = lambda n: (n * np.log(np.maximum(n, 1))).sum()

    def value(of):
        between = np.eye(5)[of].T @ follows @ np.eye(5)[of]
        return x(between) - x(between.sum(0)) - x(between.sum(1))

    best = value(classes)
    for unit, new in itertools.product(range(12), range(4)):
        assert value(np.where(np.arange(13) == unit, new, classes)) <= best + 1e-4
