"""Rolling active users against exact counts, with late files and a restart."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from demographix.schemas import USER_APP_USAGE
from demographix.streaming import usage_streams as streams


def test_estimates_follow_late_records(spark, scratch_dir):
    first = date(2024, 1, 1)
    # Day d has users d * 300 up to d * 300 + 1000, so neighbouring days share most of theirs.
    rows = (spark.range(40 * 1000).selectExpr("id DIV 1000 AS d", "id % 1000 + (id DIV 1000) * 300 AS uid").where("d <> 5")
            .withColumn("day", F.date_add(F.lit(first), F.col("d").cast("int")))
            .selectExpr("uid", "'a' AS appId", "1.0D AS duration", "1L AS times",
                        "date_format(day, if(uid % 2 = 0, 'yyyy-MM-dd', 'yyyy/MM/dd')) AS use_date", "d"))
    odd = spark.createDataFrame([(1, "a", 1.0, 1, text) for text in (None, "", "2024-02-30", "2024-01-01 ")], USER_APP_USAGE)
    log, base = f"{scratch_dir}/log", f"{scratch_dir}/state"
    rows.where("d >= 20").drop("d").unionByName(odd).coalesce(2).write.parquet(log)
    streams.rolling_active_users(streams.usage_source(spark, log), base)
    rows.where("d < 25").drop("d").coalesce(2).write.mode("append").parquet(log)  # late days, and repeats of five
    found = {r.day: r for r in streams.rolling_active_users(streams.usage_source(spark, log), base).collect()}
    assert set(found) == {first + timedelta(days=d) for d in range(40) if d != 5}
    for day, row in found.items():
        d = (day - first).days
        assert row.users == 1000
        for length, estimate in ((7, row.users_7d_est), (28, row.users_28d_est)):
            exact = len({u for x in range(max(0, d - length + 1), d + 1) if x != 5 for u in range(x * 300, x * 300 + 1000)})
            assert abs(estimate - exact) <= 0.05 * exact


def test_state_has_few_partitions_per_core(spark, scratch_dir):
    log, key = f"{scratch_dir}/log", "spark.sql.shuffle.partitions"
    spark.createDataFrame([(1, "a", 1.0, 1, "2024-01-01")], USER_APP_USAGE).write.parquet(log)
    own = spark.conf.get(key)
    spark.conf.set(key, "60")
    try:
        assert streams.rolling_active_users(streams.usage_source(spark, log), f"{scratch_dir}/state").count() == 1
        assert spark.conf.get(key) == "60"
    finally:
        spark.conf.set(key, own)
    partitions = [p.name for p in Path(f"{scratch_dir}/state/checkpoints/days/state/0").iterdir() if p.name.isdigit()]
    assert len(partitions) == 2 * spark.sparkContext.defaultParallelism
