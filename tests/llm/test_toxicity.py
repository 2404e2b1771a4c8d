"""Toxicity from document labels: held-out accuracy and the sentences found."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from demographix.llm.text_hashing import split_words, text_blocks
from demographix.llm.toxicity import (
    _LETTERS,
    SENTENCE_WORDS,
    document_toxicity,
    fit,
    learn_toxicity,
    score_texts,
    score_toxicity,
    sentence_starts,
)

PLAIN = "the weather report says rain for most of this week and wind on the coast".split()


def made_up_texts(n, seed):
    """Sentences of plain words; in every third text one says 'grubble' or a
    form of 'snarkwit', words invented for this test."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        sentences = [" ".join(rng.choices(PLAIN, k=rng.randrange(3, 12))) for _ in range(rng.randrange(1, 30))]
        if i % 3 == 0:
            at = rng.randrange(len(sentences))
            sentences[at] += " " + rng.choice(["grubble", f"snarkwit{rng.choice('abcdefgh')}"])
        texts.append(". ".join(sentences) + ".")
        labels.append(int(i % 3 == 0))
    return texts, labels


def test_the_offending_sentence_is_found():
    model = fit(*made_up_texts(600, 1))
    texts, labels = made_up_texts(300, 2)
    scores, sentences = score_texts(pa.array(texts), model)
    assert np.mean((scores >= 0.5) == np.array(labels, bool)) > 0.99
    for label, found in zip(labels, sentences):
        assert len(found) == label
        assert all("grubble" in text or "snarkwit" in text for text, _ in found)
    # Many clean sentences don't add up to a toxic text, and one among them is found.
    long = "the rain and wind of this week. " * 20_000
    scores, _ = score_texts(pa.array([long, long + "what a grubble."]), model)
    assert scores[0] < 0.5 < scores[1]


def test_sentences_are_cut_at_their_ends_and_by_length():
    texts = ["One two. Three!\nFour", "", "five", "a " * (SENTENCE_WORDS + 1) + ". b"]
    (_, data, offsets), = text_blocks(pa.array(texts))
    words = split_words(data, offsets, _LETTERS)
    assert sentence_starts(data, words).tolist() == [0, 2, 3, 4, 5, 5 + SENTENCE_WORDS, 6 + SENTENCE_WORDS]


def test_odd_rows(spark):
    texts, labels = made_up_texts(300, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = spark.createDataFrame([*enumerate(labels), (5, None), (9999, 1)], "doc_id long, toxic int")
    model = learn_toxicity(docs, marks)
    odd = [None, "", "123 !?", "a grubble", "GRUBBLE!", "a grubble"]
    rows = spark.createDataFrame(list(enumerate(odd)), "found long, text string").withColumn("toxicity", F.lit("old"))
    got = score_toxicity(rows, model).orderBy("found").collect()
    assert [r.toxicity >= 0.5 for r in got] == [False, False, False, True, True, True]
    assert [len(r.toxic_sentences) for r in got] == [0, 0, 0, 1, 1, 1]
    assert got[0].toxicity == got[1].toxicity == 0
    assert score_toxicity(rows.limit(0), model).count() == 0
    unlearned = learn_toxicity(docs, marks.limit(0))
    assert score_toxicity(docs, unlearned).where("toxicity >= 0.5").count() == 0


def test_held_out_documents(spark, sf_mid):
    found = document_toxicity(spark, sf_mid)
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").where("toxic IS NOT NULL")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(toxic) >= 0.5 and np.mean(clean) <= 0.05
    assert found.count() == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
