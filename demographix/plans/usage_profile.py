"""The per-user app-usage profile: thirteen features from the usage log.

The log is the largest input, so the profile is a few aggregations keyed by
uid, each combined map-side before its shuffle:

1. record statistics and the numbers of different apps and dates on the raw
   rows, before any join, because the catalog join repeats the rows of
   multi-category apps;
2. category statistics on the rows joined to the coded catalog (a
   size-checked broadcast): distinct categories, the most frequent category
   and the category of the longest record.

All results have one row per user and are joined by uid. A user with a huge share of the
log costs nothing extra: each map task sends one partial row per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demographix.functions.columns import blank_to_null, nan_to_null, nulls_last_key
from demographix.operators.catalog import coded_catalog
from demographix.operators.joins import broadcast_if_small

PROFILE_COLUMNS = (
    "usage_cnt", "usage_appid_cnt", "usage_date_cnt",
    "duration_mean", "duration_max", "duration_std",
    "times_mean", "times_max", "times_std",
    "category_cnt", "most_time_category", "peak_times", "most_duration_category",
)


def usage_statistics(usage: DataFrame) -> DataFrame:
    """Record counts and duration/launch statistics per uid (pre-join).

    Each distinct count is an aggregation of its own. Together, Spark would keep
    the state of all statistics for every (uid, app) and (uid, date) pair, several
    times the memory of the pairs alone.
    """
    duration = nan_to_null("duration")
    apps = usage.groupBy("uid").agg(F.count_distinct("appId").alias("usage_appid_cnt"))
    dates = usage.groupBy("uid").agg(F.count_distinct(blank_to_null("use_date")).alias("usage_date_cnt"))
    records = usage.groupBy("uid").agg(
        F.count("appId").alias("usage_cnt"),
        F.avg(duration).alias("duration_mean"),
        F.max(duration).alias("duration_max"),
        F.stddev_samp(duration).alias("duration_std"),
        F.avg("times").alias("times_mean"),
        F.max("times").alias("times_max"),
        F.stddev_samp("times").alias("times_std"),
    )
    return records.join(apps, "uid").join(dates, "uid")


def category_statistics(usage: DataFrame, codes: DataFrame) -> DataFrame:
    """Category features per uid from usage rows joined to (appId, code).

    ``mode`` keeps a per-user map of at most one entry per category, and
    ``collect_set`` of codes is bounded the same way, so the aggregation runs
    hash-based with small buffers. The longest record is the minimum of a
    struct that orders by duration descending, then use_date, appId, times
    and code ascending, nulls last.
    """
    duration = nan_to_null("duration")
    joined = usage.select("uid", "appId", "times", "use_date",
                          duration.alias("duration")).join(codes, "appId", "left")
    peak_key = nulls_last_key(-F.col("duration"), "use_date", "appId", "times", "code")
    peak = F.when(F.col("duration").isNotNull(), peak_key)
    return joined.groupBy("uid").agg(
        F.size(F.collect_set("code")).cast("bigint").alias("category_cnt"),
        F.mode("code", True).cast("int").alias("most_time_category"),
        F.min(peak).alias("_peak"),
    ).select(
        "uid", "category_cnt", "most_time_category",
        F.col("_peak.v3").cast("bigint").alias("peak_times"),
        F.col("_peak.v4").cast("int").alias("most_duration_category"),
    )


def usage_profile(usage: DataFrame, app_info: DataFrame, category_base: int = 0) -> DataFrame:
    """Thirteen usage features for every distinct uid of the usage log.

    Category codes number the catalog's real categories in code-point order
    from ``category_base``; a row matches every category of its app.
    """
    usage = usage.where(F.col("uid").isNotNull())
    codes = broadcast_if_small(coded_catalog(app_info, category_base))
    stats = usage_statistics(usage)
    cats = category_statistics(usage, codes)
    return stats.join(cats, "uid", "inner").select("uid", *PROFILE_COLUMNS)


def most_time_category_per_user(usage: DataFrame, app_info: DataFrame) -> DataFrame:
    """(uid, most_time_category) as in the usage profile."""
    codes = broadcast_if_small(coded_catalog(app_info, 0))
    joined = usage.where(F.col("uid").isNotNull()).select("uid", "appId").join(codes, "appId", "left")
    return joined.groupBy("uid").agg(F.mode("code", True).cast("int").alias("most_time_category"))


def usage_with_user_mode(usage: DataFrame, app_info: DataFrame) -> DataFrame:
    """Every usage row with its user's most frequent category code.

    The per-user modes are joined back to the log instead of computed over a
    uid window, so no user's rows are ever gathered in one task; adaptive
    execution splits a skewed user's partition of the log if the join
    shuffles.
    """
    modes = most_time_category_per_user(usage, app_info)
    return usage.join(modes, "uid", "left").select(
        "uid", "appId", "duration", "times", "use_date", "most_time_category")


def user_peak_usage_record(usage: DataFrame) -> DataFrame:
    """Each user's longest record: largest duration, then smallest use_date,
    appId and times, nulls last."""
    duration = nan_to_null("duration")
    key = nulls_last_key(-duration, "use_date", "appId", "times")
    best = (usage.where(F.col("uid").isNotNull() & duration.isNotNull())
            .groupBy("uid").agg(F.min(key).alias("_k")))
    return best.select(
        "uid",
        F.col("_k.v2").alias("appId"),
        F.col("_k.v1").alias("use_date"),
        (-F.col("_k.v0")).alias("duration"),
        F.col("_k.v3").alias("times"),
    )
