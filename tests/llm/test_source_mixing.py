"""Raking and sampling against the targets they must meet."""

import numpy as np
from pyspark.sql import functions as F

from demographix.llm.source_mixing import fit_topics, mixed, rake, sample_to_targets, sampling_rates


def test_raked_sums_meet_every_target():
    present = np.random.default_rng(1).random((4, 3, 5))
    targets = [np.array([0.4, 0.3, 0.2, 0.1]), np.array([0.5, 0.25, 0.25]), np.full(5, 0.2)]
    fitted = rake(present, targets)
    for axis, target in enumerate(targets):
        assert np.allclose(fitted.sum(axis=tuple({0, 1, 2} - {axis})) / present.sum(), target)
    bounded = rake(present, targets, keep=0.4)
    assert (bounded <= present).all() and np.isclose(bounded.sum(), 0.4 * present.sum(), rtol=0.02)


def test_sample_meets_the_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some words of"), F.expr("id % 97"), F.expr("id % 13")).alias("text"),
        F.when(F.expr("id % 3 > 0"), "hot").otherwise("small").alias("source"),
        F.when(F.expr("id % 5 > 0"), "en").otherwise("de").alias("lang"), F.lit("x").alias("topic"))
    targets = {"source": {"hot": 0.5, "small": 0.5}, "lang": {"en": 0.6, "de": 0.4}}
    kept = sample_to_targets(docs, targets=targets, keep=0.25)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert abs(np.mean([r.source == "hot" for r in rows]) - 0.5) < 0.05
    assert abs(np.mean([r.lang == "de" for r in rows]) - 0.4) < 0.05
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in sample_to_targets(docs, targets=targets, keep=0.25).collect())


def test_odd_rows(spark):
    rows = [(1, None, "a", "en"), (2, "", None, None), (3, " two words ", None, "en"), (3, " two words ", None, "en"),
            (4, "w " * 50_000, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("rate", F.lit(1))
    found = mixed(docs).collect()
    assert len(found) == 5 and all(0 <= r._rate <= 1 for r in found)
    assert not any(r._kept for r in found if r.doc_id < 3)
    assert mixed(docs.limit(0)).count() == 0


def test_topics_that_occur_only_late_get_clusters(spark):
    # Made-up texts: each theme has words of its own, and all but the first start after 2500 documents.
    docs = spark.range(0, 4000, 1, 1).select(
        F.col("id").alias("doc_id"), F.expr("if(id < 2500, 0, 1 + id % 5)").alias("theme"), F.lit("a").alias("source"),
        F.lit("en").alias("lang")).withColumn(
        "text", F.expr("concat_ws(' ', transform(sequence(1, 30), i -> concat('w', theme, '_', (i + doc_id) % 32)))"))
    found = mixed(docs).groupBy("theme").agg(F.collect_set("_topic").alias("topics")).collect()
    topics = [t for r in found for t in r.topics]
    assert len(found) == 6 and len(topics) == len(set(topics))
    shuffled = docs.repartition(7, "text")
    assert (fit_topics(docs) == fit_topics(shuffled)).all()


def test_every_small_source_keeps_its_own_target(spark):
    # One source holds 60% of the tokens, 800 others 0.05% each.
    sums = spark.range(801).select(
        F.concat(F.lit("s"), "id").alias("source"), F.when(F.expr("id % 3 = 0"), "en").otherwise("de").alias("lang"),
        F.expr("if(id = 0, 1200000, 1000)").alias("n"))
    columns = {"source": "source", "lang": "lang"}
    rates = {r.source: r.rate for r in sampling_rates(sums, "n", {"source": "source"}, keep=0.4).collect()}
    small, large = 0.0005 ** 0.7, 0.6 ** 0.7
    assert len(rates) == 801
    assert np.isclose(rates["s0"], 0.4 / 0.6 * large / (large + 800 * small), rtol=0.02)
    assert np.isclose(rates["s7"], 0.4 / 0.0005 * small / (large + 800 * small), rtol=0.02)
    few = sums.where("id < 9")
    given = {"lang": {"en": 0.5}}
    found = [sorted(map(tuple, sampling_rates(few, "n", columns, given, keep=k, in_memory=m).collect()))
             for k in (0.6, 1.0) for m in (1000, 0)]
    for a, b in (found[:2], found[2:]):
        assert [r[:2] for r in a] == [r[:2] for r in b] and np.allclose([r[2] for r in a], [r[2] for r in b])


def test_columns_named_like_the_added_ones_pass_through(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('some words ', id) AS text", "'a' AS source", "'en' AS lang",
                                      "id AS _tokens", "id + 1 AS _cell_lang", "id + 2 AS input_tokens")
    kept = sample_to_targets(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} <= {tuple(r) for r in docs.collect()} and kept.count() > 0
