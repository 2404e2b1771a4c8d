"""Hand-worked cases: ties, nulls, missing users and multi-category apps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demographix import schemas
from demographix.functions.columns import token_count
from demographix.operators.catalog import (catalog_pairs, installed_universe, prune_app_catalog,
                                           usage_with_category)
from demographix.operators.cleaning import fill_missing_city_ct, impute_ram_rom_mean
from demographix.operators.profiling import non_null_counts
from demographix.operators.tokens import installed_category_multi_hot
from demographix.plans.features import FeaturePlan
from demographix.plans.usage_profile import usage_profile


class FixtureTables:
    """The seven tables of a hand-sized example, built in Spark."""

    def __init__(self, spark):
        self.spark = spark
        self.age_train = spark.createDataFrame([(1, 2), (2, 5), (3, 2), (4, 6)], schemas.AGE_TRAIN)
        self.age_test = spark.createDataFrame([(5,), (6,)], schemas.AGE_TEST)
        self.user_basic_info = spark.createDataFrame([
            (1, 0, "c2", "p1", 4.0, 0.5, 64.0, 0.25, "black", 1.0, "wifi", "k1", 8.0),
            (2, 1, "", "p2", None, 0.25, 128.0, None, "白色", None, "4g", "k2", 9.0),
            (3, 0, "c10", "p1", 8.0, None, None, 0.75, "black", 1.15, None, "k1", None),
            (5, 1, "c2", "p3", 3.0, 0.75, 32.0, 0.5, "blue", 1.0, "wifi", "k2", 8.1),
            (6, 0, "c9", "p1", 2.0, 0.5, 32.0, 0.5, "black", 1.0, "4g", "k1", 9.0),
        ], schemas.USER_BASIC_INFO)
        self.user_behavior_info = spark.createDataFrame([
            (1, 10, 0.1, 0.0, 0.0, 0.0, 0.0, 0.5, 100.0),
            (2, 0, 0.0, 0.2, 0.0, 0.0, 0.0, 0.0, 0.0),
            (5, 3, 0.0, 0.0, 0.0, 0.4, 0.0, 0.0, 7.0),
        ], schemas.USER_BEHAVIOR_INFO)
        self.user_app_actived = spark.createDataFrame(
            [(1, "a1#a2"), (2, "a2#a2#a9"), (3, "a3"), (5, "a1"), (6, "a4")], schemas.USER_APP_ACTIVED)
        self.user_app_usage = spark.createDataFrame([
            (1, "a1", 10.0, 1, "2024-01-01"), (1, "a2", 40.0, 4, "2024-01-01"),
            (1, "a3", 40.0, 7, "2024-01-02"), (2, "a9", 50.0, 2, "2024-01-01"),
            (3, "a3", 10.0, 1, "2024-01-01"), (3, "a1", 20.0, 1, "2024-01-02"),
            (3, "a9", 30.0, 1, "2024-01-03"), (5, "a1", 5.0, 3, "2024-01-01"),
        ], schemas.USER_APP_USAGE)
        self.app_info = spark.createDataFrame(
            [("a1", "game"), ("a2", "social"), ("a2", "tool"), ("a3", "tool"), ("a4", "video"), ("a5", "news")],
            schemas.APP_INFO)

    def get(self, name):
        return getattr(self, name)


@pytest.fixture(scope="module")
def tables(spark):
    return FixtureTables(spark)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_usage_profile(tables):
    got = rows(usage_profile(tables.user_app_usage, tables.app_info), "uid")
    assert [r[0] for r in got] == [1, 2, 3, 5]
    u1, u2, u3, u5 = got
    assert u1[1:6] == (3, 3, 2, 30.0, 40.0)
    assert u1[6] == pytest.approx(17.320508, abs=1e-6)
    assert u1[7:] == (4.0, 7, 3.0, 3, 3, 4, 2)
    assert u2[1:] == (1, 1, 1, 50.0, 50.0, None, 2.0, 2, None, 0, None, 2, None)
    assert u3[1:] == (3, 3, 3, 20.0, 30.0, 10.0, 1.0, 1, 0.0, 2, 0, 1, None)
    assert u5[1:] == (1, 1, 1, 5.0, 5.0, None, 3.0, 3, None, 1, 0, 3, 0)


def test_impute_and_fill(tables):
    imputed = rows(impute_ram_rom_mean(tables.user_basic_info), "uid")
    assert imputed[1] == (2, 4.25, 0.25, 128.0, 0.5)
    assert imputed[2] == (3, 8.0, 0.5, 64.0, 0.75)
    filled = dict((r[0], r[1:]) for r in rows(fill_missing_city_ct(tables.user_basic_info), "uid"))
    assert filled[2] == ("other", "4g")
    assert filled[3] == ("c10", "other")


def test_dictionaries_fit_on_training_users(tables):
    plan = FeaturePlan(tables)
    city = rows(plan.dictionary().where("column_name = 'city'").select("value", "code"), "code")
    assert city == [("c10", 1), ("c2", 2), ("nan", 3), ("other", 4)]
    test = dict((r["uid"], r["city"]) for r in plan.test_table().collect())
    assert test == {5: 2, 6: 0}


def test_feature_table_fills_absent_users_with_zero(tables):
    train = {r["uid"]: r for r in FeaturePlan(tables).train_table().collect()}
    assert train[4]["app_cnt"] == 0 and train[4]["ramCapacity"] == 0.0 and train[4]["usage_cnt"] == 0
    assert [train[u]["app_cnt"] for u in (1, 2, 3)] == [2, 3, 1]
    assert train[2]["ramCapacity"] == pytest.approx(4.25)


def test_catalog_lookup_repeats_multi_category_apps(tables):
    out = usage_with_category(tables.user_app_usage, tables.app_info)
    assert out.count() == 9
    assert out.where(F.col("category").isNull()).count() == 2


def test_tokens(spark, tables):
    counts = rows(tables.user_app_actived.select("uid", token_count("appId")), "uid")
    assert [c for _, c in counts] == [2, 3, 1, 1, 1]
    odd = spark.createDataFrame([("a1##a2",), ("a1#",), ("",), (None,)], "appId string")
    assert [r[0] for r in odd.select(token_count("appId")).collect()] == [3, 2, 1, 0]
    assert [r[0] for r in installed_universe(tables.user_app_actived).orderBy("appId").collect()] == \
        ["a1", "a2", "a3", "a4", "a9"]


def test_prune_and_multi_hot(tables):
    pruned = rows(prune_app_catalog(tables.user_app_actived, tables.app_info), "appId", "category")
    assert pruned == [("a1", "game"), ("a2", "social"), ("a2", "tool"), ("a3", "tool"),
                      ("a4", "video"), ("a9", " ")]
    hot = dict((r[0], list(r[1])) for r in installed_category_multi_hot(
        tables.user_app_actived, tables.app_info).collect())
    assert hot == {1: [2, 3, 4], 2: [1, 3, 4], 3: [4], 5: [2], 6: [5]}


def test_non_null_gap(tables):
    report = {r["column_name"]: r["gap"] for r in non_null_counts(tables.user_basic_info, "b").collect()}
    minus_one = {"city", "ramCapacity", "ramLeftRation", "romCapacity", "romLeftRation", "fontSize", "ct", "os"}
    assert {c for c, g in report.items() if g == -1} == minus_one
    assert all(g == 0 for c, g in report.items() if c not in minus_one)


def test_catalog_pairs_keep_trailing_spaces_and_drop_blanks(spark):
    # Made-up catalog rows with blank, null and space-variant categories.
    app_info = spark.createDataFrame(
        [("a1", "tool"), ("a1", "tool "), ("a2", ""), ("a3", None), ("a1", "tool")], schemas.APP_INFO)
    assert rows(catalog_pairs(app_info), "appId", "category") == [("a1", "tool"), ("a1", "tool ")]


def test_top_k_with_one_dominant_group(spark):
    import random
    from demographix.operators.ranking import top_k_per_group
    rng = random.Random(3)
    # One group holds most rows; ties on the score are broken by id.
    data = [("big" if i % 4 else f"g{i % 7}", rng.randint(0, 30), i) for i in range(4000)]
    df = spark.createDataFrame(data, "g string, score int, id int").repartition(9)
    got = {(r["g"], r["rank"]): r["id"] for r in
           top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 5).collect()}
    want = {}
    for g in {d[0] for d in data}:
        ordered = sorted((d for d in data if d[0] == g), key=lambda d: (-d[1], d[2]))[:5]
        want.update({(g, i + 1): d[2] for i, d in enumerate(ordered)})
    assert got == want


def test_command_line_writes_a_new_folder(spark, sf_small, scratch_dir):
    from demographix.__main__ import main
    out = scratch_dir + "/reach"
    assert main(["app_reach", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf_small}/user_app_usage.parquet") \
        .where("appId IS NOT NULL").select("appId").distinct().count()
    with pytest.raises(Exception):
        main(["app_reach", sf_small, "--output", out])
