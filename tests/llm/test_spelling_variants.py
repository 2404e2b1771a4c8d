"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from demographix.llm import spelling_variants as sv


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_all_pairs(texts):
    counts = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    found = {}
    for word in n:
        others = sorted((w for w in n if near(word, w)), key=lambda w: (-n[w], w))
        form = others[0] if others and n[others[0]] >= 5 * n[word] else None
        found[word] = [form, n[word], len(others), n[form] if form else None]
    for word, row in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        row.insert(1, root)
    return {word: tuple(row) for word, row in found.items()}


def made_up_texts(rng, stems, n):
    """Texts of invented words, most of them spelt with up to three edits."""
    texts = []
    for _ in range(n):
        words = []
        for _ in range(60):
            word = stems[min(int(rng.expovariate(0.4)), len(stems) - 1)]
            for _ in range(rng.choice((0, 0, 0, 1, 1, 2, 3))):
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(("", "e", "a" + word[at], "é", "÷")) + word[at + 1:]
            words.append(word.upper() if rng.random() < 0.1 else word)
        texts.append(rng.choice((" ", ", ", "-", "漢")).join(words))
    return texts


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(sv, "CELL_WORDS", 40)
    monkeypatch.setattr(sv, "LEAF_WORDS", 4)
    monkeypatch.setattr(sv, "SAMPLE_WORDS", 60)
    rng = random.Random(11)
    stems = ["lantern", "lanterns", "àqueduct", "marigold", "threshold", "banana", "bananas", "x" * 300]
    texts = made_up_texts(rng, stems, 400) + [None, "", "lantern", "1 2 3"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").withColumn("n", F.lit(1))
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in sv.spelling_variants(docs).collect()}
    expected = by_all_pairs(texts)
    assert len(expected) > 150 and any(v[1] != v[0] and v[0] for v in expected.values())
    assert found == expected
    assert sv.spelling_variants(docs.limit(0)).count() == 0


def test_forms_are_followed_to_the_end(spark):
    chain = ["plinths", "plinthss", "plinthsss", "plinthssss", "plinthsssss"]
    texts = [" ".join([word] * 5 ** (i + 1)) for i, word in enumerate(chain)]
    found = sv.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.word: r.root for r in found} == dict.fromkeys(chain, chain[-1])


def test_cells_reach_every_near_word(monkeypatch):
    monkeypatch.setattr(sv, "CELL_WORDS", 20)
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abcdeéü", k=7)).encode("latin-1") for _ in range(600)})
    codes = sv.unary_counts(words)
    cells = sv.cut_cells(codes[::3], len(words))
    home, reached = cells.reached(codes, 0, 0), cells.reached(codes, 1, 1)
    assert len(cells.present) > 10 and (home.sum(axis=1) == 1).all()
    for i, word in enumerate(words):
        for j in np.flatnonzero([near(word, other) for other in words]):
            assert (home[j] <= reached[i]).all()


def test_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in sv.spelling_variants(docs).collect()}
    assert found == by_all_pairs([r.text for r in docs.collect()])
