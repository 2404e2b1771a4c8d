"""Word-level language labels: exact passes and held-out accuracy."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from demographix.llm import language_labels
from demographix.llm.language_labels import document_languages, fit, label_languages, language_shares, marginals


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    scores, change = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    first = np.array([0, 4, 4, 5, 7])
    found = marginals(scores.astype(np.float32), first, change.astype(np.float32))
    for a, b in zip(first, first[1:]):
        total = np.zeros((b - a, 3))
        for labels in product(range(3), repeat=int(b - a)):
            weight = np.exp(sum(scores[a + i, k] for i, k in enumerate(labels))
                            + sum(change[j, k] for j, k in zip(labels, labels[1:])))
            for i, k in enumerate(labels):
                total[i, k] += weight
        if b > a:
            assert np.allclose(found[a:b], total / total.sum(axis=1, keepdims=True), atol=1e-5)


def test_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf_mid)
    rows = found.where("held_out").join(docs.where("lang IS NOT NULL"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert found.count() == docs.count() and found.where("score < 0 OR score > 1").count() == 0


def test_switching_text_and_odd_rows(spark):
    english = "the house and the garden were with them this morning there which they thought through"
    german = "das haus und der garten waren nicht mehr schön aber auch ein wenig größer als zwischen"
    model = fit([english] * 5 + [german] * 5, ["en"] * 5 + ["de"] * 5)
    shares = language_shares(pa.array([f"{english} {german}"]), model)
    assert 0.35 < shares[0, 0] < 0.65
    texts = [None, "", "123 !?", "— …", english.upper(), german * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("x"))
    got = [r.lang_pred for r in label_languages(docs, model).orderBy("doc_id").collect()]
    assert got == ["und"] * 4 + ["en", "de"]
    signs = pa.array(["1234 5678 " * 10 + "€", "-" * 64 + "—", "-" * 64 + " größer"])
    assert np.isnan(language_shares(signs, model)[:, 0]).tolist() == [True, True, False]
    assert label_languages(docs, fit([], [])).where("lang_pred = 'und'").count() == len(texts)
    assert label_languages(docs.limit(0), model).count() == 0


def test_every_label_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_labels, "fit", lambda texts, labels: sorted(labels))
    docs = spark.range(390).selectExpr("id AS doc_id", "concat('text ', id) AS text", "concat('l', id % 130) AS lang")
    learned = language_labels.learn_languages(docs, per_language=2)
    assert learned == sorted(f"l{i}" for i in range(130) for _ in range(2))
