"""Laws the jobs must keep: ranking, folds, sketches, ingest, storage."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from demographix import jobs
from demographix.operators.ranking import group_row_number
from demographix.sources.ingest import usage_status, valid_usage, quarantined_usage
from demographix.sources.storage import latest_version, materialize_table, write_version
from demographix.sources.tables import read_table
from oracle import duck_query


def test_group_row_number_matches_a_plain_window(spark):
    rng = random.Random(7)
    data = [(rng.choice([None, "a", "b", "c"]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, x int, id int")
    got = group_row_number(df, ["g"], ["x", "id"], out_col="r", base=1, num_partitions=7)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("x", "id")))
    assert got.select("id", "r").exceptAll(want.select("id", "r")).count() == 0
    assert got.count() == 3000


def test_approximate_reach_is_close(spark, sf_odd):
    est = jobs.approx_app_reach(spark, sf_odd).toPandas().set_index("appId")
    exact = duck_query(sf_odd, "SELECT appId, count(*) AS records, count(DISTINCT uid) AS users "
                               "FROM user_app_usage WHERE appId IS NOT NULL GROUP BY appId").set_index("appId")
    joined = est.join(exact, lsuffix="_est")
    assert len(joined) == len(exact) == len(est)
    assert (joined["records_est"] == joined["records"]).all()
    err = (joined["users_est"] - joined["users"]).abs() / joined["users"]
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15
    assert (joined["users_est"] > 0).all()


def test_approximate_profile_counts_are_close(spark, sf_odd):
    est = jobs.approx_usage_profile_counts(spark, sf_odd).toPandas().set_index("uid")
    exact = duck_query(sf_odd, "SELECT uid, count(appId) AS usage_cnt, count(DISTINCT appId) AS apps, "
                               "count(DISTINCT nullif(use_date, '')) AS dates FROM user_app_usage GROUP BY uid"
                       ).set_index("uid")
    joined = est.join(exact, lsuffix="_x")
    assert (joined["usage_cnt_x"] == joined["usage_cnt"]).all()
    for e, x in (("apps_est", "apps"), ("dates_est", "dates")):
        diff = (joined[e] - joined[x]).abs()
        assert ((joined[e] == 0) == (joined[x] == 0)).all()
        assert (diff <= (0.05 * joined[x]).clip(lower=1)).mean() >= 0.95
        assert (diff <= (0.15 * joined[x]).clip(lower=1)).all()


def test_duration_quantiles_respect_rank_bounds(spark, sf_odd):
    got = jobs.approx_duration_quantiles(spark, sf_odd).toPandas()
    values = duck_query(sf_odd, """
        SELECT p.category, u.duration FROM user_app_usage u
        JOIN (SELECT DISTINCT appId, category FROM app_info
              WHERE category IS NOT NULL AND category <> '') p ON u.appId = p.appId
        WHERE u.duration IS NOT NULL""")
    import math
    for row in got.itertuples():
        vals = sorted(values[values.category == row.category].duration)
        assert len(vals) == row.n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * row.n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * row.n + 1e-9


def test_heavy_hitters_bounds(spark, sf_odd):
    got = {r["appId"]: r["records_est"] for r in jobs.app_heavy_hitters(spark, sf_odd).collect()}
    exact = duck_query(sf_odd, "SELECT appId, count(*) AS n FROM user_app_usage WHERE appId IS NOT NULL GROUP BY appId")
    total = exact.n.sum()
    for row in exact.itertuples():
        if row.n >= 0.01 * total:
            assert row.appId in got and row.n - 0.005 * total <= got[row.appId] <= row.n
        if row.n < 0.005 * total:
            assert row.appId not in got


def test_ingest_sets_aside_invalid_rows(spark):
    # Made-up usage rows with broken dates and missing app ids.
    raw = spark.createDataFrame([
        (1, "a1", 1.0, 1, "2024-03-04"), (1, "a1", float("nan"), 1, "2024/03/05"),
        (2, "", 1.0, 1, "2024-03-04"), (2, None, 1.0, 1, "bad"), (3, "a2", 1.0, 1, "2024-02-30"),
        (3, "a2", 1.0, 1, "20240304"), (3, "a2", 1.0, 1, None), (3, "a2", None, None, "2024-03-04 "),
        (4, "a3", 0.0, 5, "2024/13/01"), (4, "a3", 1e9, 5, "2024-03-04"),
    ], "uid long, appId string, duration double, times long, use_date string")
    classified = usage_status(raw)
    valid = valid_usage(classified).collect()
    bad = dict(((r["uid"], r["use_date"], r["appId"]), r["reason"]) for r in quarantined_usage(classified).collect())
    assert len(valid) + len(bad) == raw.count() == 10
    assert {(r["uid"], str(r["use_date"])) for r in valid} == {(1, "2024-03-04"), (1, "2024-03-05"), (4, "2024-03-04")}
    assert [r["duration"] for r in valid if str(r["use_date"]) == "2024-03-05"] == [None]
    assert bad[(2, "2024-03-04", "")] == "missing_app"
    assert bad[(2, "bad", None)] == "missing_app"
    assert set(bad.values()) == {"missing_app", "bad_date"}


def test_materialize_reuses_only_complete_versions(spark, scratch_dir):
    base = scratch_dir + "/table"
    built = []

    def build():
        built.append(1)
        return spark.range(5)

    assert materialize_table(spark, base, build).count() == 5
    assert materialize_table(spark, base, build).count() == 5
    assert len(built) == 1
    # A folder without a commit record (a crashed write) is never read.
    spark.range(3).write.parquet(base + "/data/v=partial")
    assert latest_version(spark, base)[0] != base + "/data/v=partial"
    newer = write_version(spark.range(7), base)
    assert latest_version(spark, base)[0] == newer


def test_jobs_do_not_depend_on_partitioning(spark, sf_odd, scratch_dir):
    from demographix.plans.usage_profile import usage_profile
    usage = read_table(spark, sf_odd, "user_app_usage")
    app_info = read_table(spark, sf_odd, "app_info")
    def rounded(df):
        # Sums of doubles may differ in the last bits with the order of addition.
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    a = rounded(usage_profile(usage, app_info))
    b = rounded(usage_profile(usage.repartition(13).sortWithinPartitions(F.rand(3)), app_info.repartition(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["dedup_usage_log", "export_pruned_catalog_csv", "prune_app_catalog"])
def test_rerun_gives_the_same_rows(spark, sf_small, name):
    first = getattr(jobs, name)(spark, sf_small)
    second = getattr(jobs, name)(spark, sf_small)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_dedup_is_idempotent(spark, sf_odd):
    from demographix.operators.profiling import dedup_records
    once = dedup_records(read_table(spark, sf_odd, "user_app_usage"))
    twice = dedup_records(once)
    assert once.count() == twice.count()


def test_work_root_without_a_checkpoint_setting(spark, monkeypatch):
    from demographix import session as session_module
    real_get = spark.conf.get

    def without_checkpoint(key, *default):
        if key == session_module.CHECKPOINT_KEY:
            return None
        return real_get(key, *default)

    monkeypatch.setattr(spark.conf, "get", without_checkpoint)
    first = session_module.work_root(spark)
    assert first == session_module.work_root(spark)
    assert "demographix-" in first


def test_profile_with_one_dominant_user(spark, sf_small, scratch_dir):
    from demographix import sql_statements
    from demographix.plans.usage_profile import usage_profile
    from demographix.schemas import SCHEMAS
    from oracle import assert_same_rows
    usage = read_table(spark, sf_small, "user_app_usage")
    # Made-up skew for the test: a third of all records move to one user.
    hot = F.pmod(F.xxhash64(*usage.columns), F.lit(3)) == 0
    skewed = usage.withColumn("uid", F.when(hot, F.lit(1)).otherwise(F.col("uid")))
    for name in SCHEMAS:
        table = skewed if name == "user_app_usage" else read_table(spark, sf_small, name)
        table.repartition(4).write.parquet(f"{scratch_dir}/{name}")
    got = usage_profile(spark.read.parquet(f"{scratch_dir}/user_app_usage"),
                        spark.read.parquet(f"{scratch_dir}/app_info"))
    want = duck_query(scratch_dir, sql_statements.load("usage_profile"), "{root}/{name}/*.parquet")
    assert_same_rows(got, want)
    assert got.where("uid = 1").first()["usage_cnt"] > usage.count() / 4
