"""Spelling variants against all pairs of words, on small texts made up here."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from mixcert.llm import spelling


def apart(a, b):
    """Whether one inserted, deleted or replaced character leads from one word to the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in counts if apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 2 * counts[w] else None for w, v in near.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_all_pairs(spark):
    rng = random.Random(7)
    words = ["harbour", "lantern", "école", "straße", "aaaaa", "aaaaaa", "signals"]
    for word in words * 12:
        at = rng.randrange(len(word) + 1)
        words.append(word[:at] + rng.choice(["", "a", "é", "ß", "s"]) + word[at + rng.randrange(2) :])
    texts = [" ".join(rng.choice(words[: rng.choice([7, 20, 99])]) for _ in range(60)) for _ in range(40)]
    # Chains of ever more frequent forms, ties, capitals, and texts without words.
    texts += ["cables " * 3 + "tables " * 6 + "tablet " * 12 + "tabled " * 12 + "TABLETS " * 30, "1234 --- ×÷ × ", "", None, None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string").withColumn("n", F.lit(1))
    found = spelling.spelling_variants(docs.repartition(3))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = expected(texts)
    assert set(map(tuple, found.collect())) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_few_symbols_find_the_same(spark):
    words = spark.createDataFrame([(w, 1) for w in ["abcde", "abcdf", "abcd", "bcde", "zzzzz", "abxde", "aabcde"]], "word string, n long")
    pairs = [{tuple(sorted((r["word"], r["near"]))) for r in spelling.near_words(words, symbols).collect()} for symbols in (1, 2, 10)]
    listed = [r["word"] for r in words.collect()]
    assert pairs[0] == pairs[1] == pairs[2] == {(a, b) for a in listed for b in listed if a < b and apart(a, b)}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
