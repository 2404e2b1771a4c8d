"""Invariants of the fold models and the vote; labels are learned, so exact
values are not fixed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demographix import jobs
from demographix.operators.rows import user_labels
from demographix.plans.features import feature_plan
from demographix.sources.tables import read_table


@pytest.fixture(scope="module")
def root(sf_mid):
    return sf_mid


def test_one_label_per_test_user_from_training_groups(spark, root):
    labels = jobs.predict_age_groups(spark, root)
    test_users = read_table(spark, root, "age_test").select("uid").distinct().count()
    assert labels.count() == labels.select("id").distinct().count() == test_users
    seen = {r[0] for r in user_labels(read_table(spark, root, "age_train"), False).select("age_group").distinct().collect()}
    assert {r[0] for r in labels.select("label").distinct().collect()} <= seen


def test_scores_are_probabilities_that_pick_the_fold_prediction(spark, root):
    scores = jobs.test_class_scores(spark, root)
    sums = scores.groupBy("uid", "fold").agg(F.sum("probability").alias("s"), F.count(F.lit(1)).alias("n"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-6).count() == 0
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    best = (scores.groupBy("uid", "fold")
            .agg(F.min(F.struct((-F.col("probability")).alias("p"), F.col("age_group").alias("g"))).alias("b"))
            .select("uid", "fold", F.col("b.g").alias("prediction")))
    preds = jobs.fold_predictions(spark, root)
    assert preds.count() == 4 * read_table(spark, root, "age_test").select("uid").distinct().count()
    assert best.exceptAll(preds).count() == 0


def test_vote_follows_fold_predictions(spark, root):
    preds = jobs.fold_predictions(spark, root)
    counts = preds.groupBy("uid", "prediction").count()
    mode = (counts.groupBy("uid").agg(F.min(F.struct((-F.col("count")).alias("n"), F.col("prediction").alias("p"))).alias("b"))
            .select(F.col("uid").alias("id"), F.col("b.p").alias("label")))
    assert mode.exceptAll(jobs.predict_age_groups(spark, root)).count() == 0


def test_fold_metrics_beat_the_most_common_group(spark, root):
    metrics = jobs.cv_fold_metrics(spark, root).toPandas()
    train = read_table(spark, root, "age_train")
    assert sorted(metrics.fold) == [0, 1, 2, 3]
    assert metrics.valid_rows.sum() == train.select("uid").distinct().count()
    assert ((metrics.best_round >= 1) & (metrics.best_round <= 1000)).all()
    assert metrics.weighted_f1.between(0, 1).all() and metrics.multiclass_error.between(0, 1).all()
    labels = user_labels(train, False).groupBy("age_group").count().toPandas()
    share = labels["count"].max() / labels["count"].sum()
    majority_f1 = share * (2 * share / (share + 1))
    assert metrics.weighted_f1.mean() > majority_f1 + 0.05


def test_confusion_matrix_counts_every_labelled_user_once(spark, root):
    pairs = jobs.age_confusion_matrix(spark, root).toPandas()
    labels = user_labels(read_table(spark, root, "age_train"), False).groupBy("age_group").count().toPandas()
    sizes = dict(zip(labels["age_group"], labels["count"]))
    assert len(pairs) == len(sizes) ** 2
    assert pairs.groupby("age_group").users.sum().to_dict() == sizes
    assert (pairs.group_users == pairs.age_group.map(sizes)).all()
    right = pairs[pairs.age_group == pairs.predicted].users.sum()
    assert right / sum(sizes.values()) > max(sizes.values()) / sum(sizes.values())


def test_tuning_chooses_the_best_share_of_features(spark, root):
    found = jobs.tune_age_model(spark, root).toPandas()
    assert sorted(found.feature_fraction) == [0.1, 0.5, 1.0]
    best = found.sort_values(["weighted_f1", "feature_fraction"], ascending=[False, True]).iloc[0]
    assert found.chosen.sum() == 1 and best.chosen
    metrics = jobs.cv_fold_metrics(spark, root).toPandas()
    assert abs(found[found.feature_fraction == 1].weighted_f1.iloc[0] - metrics.weighted_f1.mean()) < 1e-9


def test_scrambled_features(spark, root):
    found = jobs.model_feature_importance(spark, root).toPandas().set_index("feature")
    assert sorted(found.position) == list(range(1, 34)) and found.weighted_f1.nunique() == 1
    assert abs(found.weighted_f1 - found.shuffled_f1 - found.f1_drop).max() < 1e-12
    assert found.f1_drop.max() > 0.01
