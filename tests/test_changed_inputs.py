"""Jobs follow their input tables: changed files, folder tables, large groups."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from demographix import jobs
from demographix.operators.ranking import group_row_number


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_of_a_large_group_with_payload(spark, reuse):
    rows = spark.range(150_000).select(
        F.xxhash64("id").alias("x"), F.when(F.expr("id % 10 > 0"), "hot").alias("g"), F.repeat(F.lit("p"), 20).alias("payload"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = group_row_number(rows, ["g"], ["x"])
        plain = rows.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("x")))
        same = ranked.join(plain.select("x", "r"), "x").where("rank = r")
        assert same.count() == 150_000 and dict(ranked.dtypes)["rank"] == "bigint"
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def copy_tables(source: str, target: str) -> None:
    for table in ("age_train", "age_test", "user_basic_info", "user_behavior_info", "user_app_actived", "user_app_usage",
                  "app_info"):
        shutil.copyfile(f"{source}/{table}.parquet", f"{target}/{table}.parquet")


def test_jobs_see_replaced_tables(spark, sf_small, sf_mid, scratch_dir):
    copy_tables(sf_small, scratch_dir)
    few = jobs.usage_profile(spark, scratch_dir).count()
    assert jobs.usage_with_category(spark, scratch_dir).where("category IS NOT NULL").count() > 0
    shutil.copyfile(f"{sf_mid}/user_app_usage.parquet", f"{scratch_dir}/user_app_usage.parquet")
    assert jobs.usage_profile(spark, scratch_dir).count() > few
    other = spark.createDataFrame([("no such app", "games")], "appId string, category string")
    other.toPandas().to_parquet(f"{scratch_dir}/app_info.parquet")
    assert jobs.usage_with_category(spark, scratch_dir).where("category IS NOT NULL").count() == 0


def test_streams_read_a_folder_table(spark, sf_small, scratch_dir):
    copy_tables(sf_small, scratch_dir)
    usage = spark.read.parquet(f"{sf_small}/user_app_usage.parquet")
    folder = f"{scratch_dir}/folder"
    usage.repartition(3).write.parquet(f"{folder}/user_app_usage.parquet")
    shutil.copyfile(f"{sf_small}/app_info.parquet", f"{folder}/app_info.parquet")
    for tables in (scratch_dir, folder):
        stream = {tuple(r) for r in jobs.daily_usage_stream(spark, tables).collect()}
        batch = {tuple(r) for r in jobs.daily_usage_summary(spark, tables).collect()}
        assert len(stream) == len(batch) and {r[:3] for r in stream} == {r[:3] for r in batch}
        assert jobs.usage_category_stream(spark, tables).count() == jobs.usage_with_category(spark, tables).count()
