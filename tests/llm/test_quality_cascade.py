"""Quality measures against plain Python, and what the rules decide."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from demographix.llm.quality_cascade import BASE_RULES, RULES, document_quality, keep_good_documents, order_rules, passes

CLEAN = "It was a plain report about the weather in the north and how people there spent the long winter days."
# Invented texts that look like junk, and odd ones.
TEXTS = [
    None, "", " \t\n", CLEAN, "a b c d e " * 40, "é à ü " * 4, CLEAN + "\n" + CLEAN + "\n\n \n" + CLEAN,
    " ".join(w + "###" for w in CLEAN.split()), " one  two\x0bthree\x0cfour\r\nfive six seven eight nine ten \x1f ",
    "x y z w v q x y z w v r s t", "word " * 20000, "BUY!! NOW!! " + "THIS!! IS!! " * 6 + CLEAN[:10],
]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(runs)
    covered = {j for i, r in enumerate(runs) if count[r] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


@pytest.fixture()
def folder(spark, scratch_dir):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir


def test_measures_and_base_rule(spark, folder):
    for row in document_quality(spark, folder).collect():
        expected = measures(TEXTS[row.doc_id])
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row.base_failed and row.kept)


def test_verdict_does_not_depend_on_the_order(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("words", F.lit("another column"))
    kept = {r.doc_id for r in keep_good_documents(docs).collect()}
    assert 3 in kept and not kept & {0, 1, 2, 4, 7, 10}
    for rules in (BASE_RULES + RULES, (BASE_RULES + RULES)[::-1]):
        assert {r.doc_id for r in docs.where(passes(list(rules))).collect()} == kept
    assert kept == {r.doc_id for r in document_quality(spark, folder).where("kept").collect()}


def test_rules_are_ordered_by_rejections(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ordered = order_rules(docs.where("doc_id = 7"), RULES)
    assert ordered[0].name == "symbols" and set(ordered) == set(RULES)
    assert order_rules(docs.limit(0), RULES) == list(RULES)
    assert keep_good_documents(docs.limit(0)).count() == 0
