"""Removal of repeated lines against a plain loop, on small rows made up here."""

from pyspark.sql import functions as F

from mixcert.llm import lines

ODD = ["", None, "\n", "\n\n", " Menu | Home | About \r\nown words of this page", "menu | home | about\nmenu | home | about\nend"]


def expected(rows, least=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(lines.SPACES).translate(lower)
    rank = lambda doc_id: (doc_id is not None, doc_id)
    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), rank(doc_id)), rank(doc_id))
    found = []
    for doc_id, text in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < least or first[key(x)] == rank(doc_id)]
        found.append((doc_id, len(every), len(every) - len(kept), "\n".join(kept)))
    return sorted(found, key=str)


def removed(spark, rows):
    # The further columns have names that the operator uses for its own.
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"version": F.lit("x"), "line": F.lit(0), "n_lines": F.lit(9)})
    return sorted(map(tuple, lines.keep_lines(docs, lines.repeated_lines(docs)).collect()), key=str)


def test_first_holder_keeps_its_lines(spark):
    rows = list(enumerate(ODD * 2 + ["ÉCOLE des Ponts\nécole des Ponts\nÉcole des ponts", "école des ponts\n" * 3, "short\nshort"]))
    rows += [(3, "another text under one id\nmenu | home | about"), rows[4], (None, "own words of this page"), (None, "x" * 99999)]
    assert removed(spark, rows) == expected(rows)


def test_lines_that_many_documents_share(spark):
    many = lines.HOT_SHARE * 2
    rows = [(i, f"the same banner on every page\nthe text of page {i // 2}\na line of three pages {i // 3}") for i in range(many)]
    assert removed(spark, rows) == expected(rows)
    hot = lines._hot_lines(lines._line_hashes(spark.createDataFrame(rows, "doc_id long, text string"), 10)).collect()
    assert [r["first"] for r in hot] == [0]


def test_bitmaps_are_run_borders(spark):
    rows = [(0, "first long line\nsecond long line"), (1, "own opening line\nfirst long line\nsecond long line\nown middle line\nfirst long line")]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["n_dropped"], r["borders"]) for r in found] == [(1, 3, [1, 3, 4, 5])]


def test_no_documents(spark):
    assert removed(spark, []) == []
