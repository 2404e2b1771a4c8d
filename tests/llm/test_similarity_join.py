"""Linked documents against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from demographix.llm.similarity_join import fewest_shared, keep_one_of_each, shingle_sets, signatures, similar_documents


def made_up_documents():
    """Invented texts: copies, edited copies in chains, short and odd ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "One", "a b c", "a b c d e", "A b c d E", "w1 " * 3000]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([6, 12, 40, 130, 600]))
        for _ in range(6):
            texts.append(" ".join(words))
            if rng.random() < 0.8:
                words = list(words)
                for _ in range(max(1, len(words) // 60)):
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
                words += rng.choices(vocabulary, k=rng.choice([0, 0, len(words) // 30]))
    rng.shuffle(texts)
    return list(enumerate(texts))


def all_pairs(rows, percent=80):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        runs = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
        sets.append(runs or ({tuple(words)} if words else set()))
    component = list(range(len(rows)))
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] & sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in rows:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, component))], links


def test_components_equal_comparison_of_all_pairs(spark):
    rows = made_up_documents()
    expected, links = all_pairs(rows)
    assert len(links) > 30
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("x", "component")
    assert sorted(map(tuple, similar_documents(docs).collect())) == expected


def test_one_document_of_each_group_stays(spark):
    rows = [(i, t, "s") for i, t in made_up_documents()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    expected, _ = all_pairs([r[:2] for r in rows])
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in expected})
    assert keep_one_of_each(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 4, 5, 9, 40, 127, 500, 3000])
def test_similar_sets_always_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(40):
        pool = np.unique(rng.integers(0, 1 << 63, 2 * size + 4, dtype=np.uint64))
        rng.shuffle(pool)
        union = size
        removed = rng.integers(0, union // 5 + 1)
        split = rng.integers(0, removed + 1)
        a, b = np.sort(pool[:union - split]), np.sort(np.concatenate((pool[:union - removed], pool[union - split:union])))
        shared = np.isin(signatures(a), signatures(b)).sum()
        assert shared >= max(fewest_shared(a), fewest_shared(b)) >= 1


def test_a_short_text_is_one_shingle():
    sets = list(shingle_sets(pa.array(["a b", "A  B", "a b c d e f", None, " "])))
    assert [len(s) for s in sets] == [1, 1, 2, 0, 0] and sets[0] == sets[1]
