"""Benchmark leaks against a plain word-by-word search."""

import re

from demographix.llm.decontamination import find_leaks, remove_leaks

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(1, PASSAGE), (2, "Short item!"), (3, None), (None, "nameless entry here"), (2, "short ITEM"), (4, "")]
DOCS = [
    (0, None, "x"), (1, "", "x"),
    (2, f"before, {PASSAGE.upper()} after", "x"),
    (3, "one two three four five six seven eight nine", "x"),
    (4, "a short item, a short item; nameless entry here é", "x"),
    (5, "short " * 3000 + PASSAGE, "x"), (5, "clean text", "x"),
    (6, "one two three four five six seven eight nine ten ELEVEN two", "x"),
]


def brute_force(text):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, items = words(text), set(), set()
    for item, passage in ITEMS:
        w = words(passage)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == w[i:i + n]:
                    hit |= set(range(j, j + n))
                    items |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(items)


def test_leaks_equal_plain_search_in_one_block_and_in_many(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, leaks string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = sorted((d, *brute_force(t)) for d, t, _ in DOCS)
    for limit in (1000, 1):
        rows = find_leaks(docs, items, max_windows=limit).collect()
        got = sorted((r.doc_id, r.leaks.n_words, r.leaks.n_hit, list(r.leaks["items"])) for r in rows)
        assert got == expected


def test_removal_of_documents_and_of_spans(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, _leaks string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = remove_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, t, _ in DOCS if not brute_force(t)[1])
    cut = {(r.doc_id, r.text) for r in remove_leaks(docs, items, remove="spans").collect()}
    assert {(2, "before,  after"), (4, "a , a  é"), (0, None), (5, "clean text")} <= cut


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert remove_leaks(docs, items).count() == len(DOCS)
    assert remove_leaks(docs.limit(0), items).count() == 0
