"""Grouping of spelling variants: words one edit apart, and the form that most texts use.

Letters are hashed to a few symbols, which turns words into reduced words. Two words that
are one edit apart have reduced words that are equal or one edit apart, so the
one-edit neighbourhood of each reduced word, joined with the reduced vocabulary, brings
together all pairs; the original strings then decide. Only counts of distinct words take
part in the joins, so frequent words weigh no more than rare ones.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcert.session import fanout_partitions, freeze

WORD = "[A-Za-zÀ-ÿ]+"
SYMBOLS = 8


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``: words of all texts, in lower case (A-Z only), that are long and frequent enough."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def reduce_letters(word: Column, symbols: int = SYMBOLS) -> Column:
    """The word with each letter replaced by one of a few digits."""
    letters = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
    return F.translate(word, letters, "".join(str(ord(letter) % symbols) for letter in letters))


def neighbourhood(reduced: Column, symbols: int = SYMBOLS) -> Column:
    """Reduced words at most one edit away, each once, such that every two neighbours meet in one of them.

    These are the word itself, those with one symbol less and those with a symbol replaced by a higher
    one. The other half of the neighbourhood is found from the other word: what is an insertion or a
    lower symbol here is a deletion or a higher symbol there.
    """
    places = F.sequence(F.lit(1), F.char_length(reduced))
    before = lambda i: F.substring(reduced, F.lit(1), i - 1)
    after = lambda i: F.substring(reduced, i + 1, F.char_length(reduced))
    shorter = F.array_distinct(F.transform(places, lambda i: F.concat(before(i), after(i))))
    every = F.array(*[F.lit(str(s)) for s in range(symbols)])
    higher = lambda i: F.filter(every, lambda s: s > F.substring(reduced, i, F.lit(1)))
    replaced = F.transform(places, lambda i: F.transform(higher(i), lambda s: F.concat(before(i), s, after(i))))
    return F.concat(F.array(reduced), shorter, F.flatten(replaced))


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced character, once each:
    ``word``, ``n``, ``near``, ``near_n``."""
    reduced = words.select("word", "n", reduce_letters(F.col("word"), symbols).alias("reduced"))
    # Each word becomes dozens of rows, so the small table of words is spread out first.
    asking = reduced.repartition(fanout_partitions(words.sparkSession), "word").select("word", "n", "reduced", F.explode(neighbourhood(F.col("reduced"), symbols)).alias("key"))
    asked = reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("reduced").alias("key"))
    # Words with one reduced word meet from both sides; all others meet once.
    once = (F.col("reduced") != F.col("key")) | (F.col("word") < F.col("near"))
    return asking.join(asked, "key").where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, to which the forms lead from each word that has one. Each round doubles
    the steps taken; a form is at least twice as frequent, so the chains are short."""
    roots = freeze(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = freeze(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if step.where("moved").isEmpty():
            return roots
        roots = step.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, symbols: int = SYMBOLS) -> DataFrame:
    """The words of all texts with the usual spelling of each.

    A word is a run of Latin letters, in lower case (A-Z only), with ``least_length`` characters and
    ``least_count`` occurrences or more. Its ``form`` is the most frequent word one edit away (of equally
    frequent ones the first in code-point order), if that is at least twice as frequent, and ``root``
    is where forms lead in the end. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (words one edit
    away) and ``form_n``. Null and empty texts have no words; repeated rows count as often as they stand
    there; other columns of ``docs`` are not read.
    """
    words = freeze(count_words(docs, least_length, least_count))
    pairs = freeze(near_words(words, symbols))
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    best = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= 2 * F.col("n")
    best = freeze(best.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")))
    roots = last_forms(best.where("form is not null"))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
