"""Approximate counts and quantiles for very large usage logs.

The distinct counts use HyperLogLog++ sketches and the quantiles use
Greenwald-Khanna summaries; both merge partial sketches map-side, so a group's
state has a fixed size however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demographix.functions.columns import blank_to_null, nan_to_null
from demographix.operators.catalog import catalog_pairs
from demographix.operators.joins import broadcast_if_small

# Relative standard deviation of the per-app distinct-user sketch: 1.5% keeps
# 95% of apps well inside 5% error with 8,192 registers per app.
APP_REACH_RSD = 0.015
# Per-user sketches: counts of a user's apps and days stay small, where the
# 4,096-register sketch counts almost exactly (linear counting).
USER_COUNT_RSD = 0.02
# Rank error of the quantile summaries is 1 / accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_app_reach(usage: DataFrame, rsd: float = APP_REACH_RSD) -> DataFrame:
    """(appId, records, users_est): exact records, estimated distinct users."""
    return (usage.where(F.col("appId").isNotNull())
            .groupBy("appId").agg(F.count(F.lit(1)).alias("records"),
                                  F.approx_count_distinct("uid", rsd).alias("users_est")))


def approx_usage_profile_counts(usage: DataFrame, rsd: float = USER_COUNT_RSD) -> DataFrame:
    """(uid, usage_cnt, apps_est, dates_est): the profile's count features with
    the distinct counts estimated."""
    return usage.groupBy("uid").agg(
        F.count("appId").alias("usage_cnt"),
        F.approx_count_distinct("appId", rsd).alias("apps_est"),
        F.approx_count_distinct(blank_to_null("use_date"), rsd).alias("dates_est"))


def approx_duration_quantiles(usage: DataFrame, app_info: DataFrame,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(category, n, p50, p90, p99) of record durations per app category."""
    pairs = broadcast_if_small(catalog_pairs(app_info))
    rows = (usage.select("appId", nan_to_null("duration").alias("duration"))
            .where(F.col("duration").isNotNull())
            .join(pairs, "appId", "inner"))
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def app_heavy_hitters(usage: DataFrame, share: float = 0.01) -> DataFrame:
    """(appId, records_est): apps holding at least ``share`` of all records.

    Per-app counts are one hash aggregation whose output has one row per app
    (the catalog's size, not the log's), so they are taken exactly; the total
    is a scalar subquery over the same scan.
    """
    used = usage.where(F.col("appId").isNotNull())
    total = used.select(F.count(F.lit(1))).scalar()
    return (used.groupBy("appId").agg(F.count(F.lit(1)).alias("records_est"))
            .where(F.col("records_est") >= total * share))
