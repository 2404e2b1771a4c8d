"""Hand-worked cases of the single-feature checks, app rules and running totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from demographix.operators.associations import app_association_rules
from demographix.operators.ranking import running_totals
from demographix.plans.feature_checks import feature_relevance_scores, train_test_feature_drift
from demographix.plans.features import FEATURE_COLUMNS


def _table(spark, values):
    """Users with ``values`` as gender and the number 1 in every other feature."""
    rows = spark.createDataFrame(list(enumerate(values)), "uid LONG, gender DOUBLE")
    return rows.select("uid", "gender", *[F.lit(1.0).alias(c) for c in FEATURE_COLUMNS if c != "gender"])


def test_relevance_of_a_separating_and_a_constant_feature(spark):
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 2), (3, 2)], "uid LONG, age_group INT")
    rows = {r.feature: r for r in feature_relevance_scores(_table(spark, [1.0, 3.0, 5.0, 7.0]), labels).collect()}
    assert len(rows) == 33
    # Between groups 16 over 1, within groups 4 over 2.
    assert (rows["gender"].position, rows["gender"].variance, rows["gender"].f_value) == (1, 5.0, 8.0)
    assert (rows["city"].variance, rows["city"].f_value) == (0.0, None)


def test_relevance_is_undefined_for_one_group(spark):
    labels = spark.createDataFrame([(0, 1), (1, 1)], "uid LONG, age_group INT")
    assert all(r.f_value is None for r in feature_relevance_scores(_table(spark, [1.0, 2.0]), labels).collect())


def test_drift_counts_not_a_number_and_negative_zero_as_zero(spark):
    train, test = _table(spark, [0.0, 0.0, 1.0, 2.0]), _table(spark, [float("nan"), -0.0])
    rows = {r.feature: r for r in train_test_feature_drift(train, test).collect()}
    assert len(rows) == 33
    assert (rows["gender"].train_mean, rows["gender"].test_mean, rows["gender"].ks) == (0.75, 0.0, 0.5)
    assert rows["city"].ks == 0.0


def test_rules_ignore_repeats_and_users_without_apps(spark):
    lists = [(1, "a#b#b"), (1, "a"), (2, "a#"), (3, None), (4, "##"), (5, "b#a")]
    rows = app_association_rules(spark.createDataFrame(lists, "uid LONG, appId STRING")).collect()
    assert {(r.if_app, r.then_app): (r.users, round(r.support, 4), round(r.confidence, 4), r.lift) for r in rows} == {
        ("a", "b"): (2, 0.6667, 0.6667, 1.0), ("b", "a"): (2, 0.6667, 1.0, 1.0)}


def test_running_totals_over_many_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 2).alias("g"), "id")
    got = running_totals(rows, ["g"], ["id"], {"total": "id"}, num_partitions=7)
    sums = {r.id: r.total for r in got.collect()}
    assert sums == {i: sum(range(i % 2, i + 1, 2)) for i in range(1000)}
