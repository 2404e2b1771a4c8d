"""The app catalog: category pairs, category codes and catalog lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demographix.functions.columns import BLANK_CATEGORY, has_text, is_missing_text, list_pieces
from demographix.operators.joins import broadcast_if_small
from demographix.operators.ranking import group_row_number


def catalog_pairs(app_info: DataFrame) -> DataFrame:
    """Distinct (appId, category) pairs with a real category.

    A null or empty category is dropped; any other text, trailing spaces
    included, is a category of its own.
    """
    return (app_info.select("appId", "category")
            .where(F.col("appId").isNotNull() & has_text("category"))
            .distinct())


def category_dictionary(pairs: DataFrame, base: int = 0) -> DataFrame:
    """(category, code): categories numbered in code-point order from ``base``."""
    cats = pairs.select("category").distinct()
    return group_row_number(cats, [], ["category"], out_col="code", base=base).withColumn("code", F.col("code").cast("int"))


def coded_catalog(app_info: DataFrame, base: int = 0) -> DataFrame:
    """(appId, code) for every catalog pair, with codes from ``base``."""
    pairs = catalog_pairs(app_info)
    codes = category_dictionary(pairs, base)
    # One code per distinct category of the catalog: a few rows.
    return pairs.join(F.broadcast(codes), "category").select("appId", "code")


def fit_app_category_dictionary(app_info: DataFrame) -> DataFrame:
    """(category, code, apps): codes from 0 and the distinct apps of each."""
    pairs = catalog_pairs(app_info)
    apps = pairs.groupBy("category").agg(F.count("appId").alias("apps"))
    codes = category_dictionary(pairs, 0)
    return codes.join(apps, "category").select("category", "code", "apps")


def usage_with_category(usage: DataFrame, app_info: DataFrame) -> DataFrame:
    """Every usage row once per catalog category of its app, or once with null.

    The catalog is small next to the log and its size is checked before it is
    broadcast, so the log is never shuffled for this join; the one very common
    app cannot skew a broadcast join either.
    """
    pairs = broadcast_if_small(catalog_pairs(app_info))
    return usage.join(pairs, "appId", "left").select(
        "uid", "appId", "duration", "times", "use_date", "category")


def installed_pieces(actived: DataFrame) -> DataFrame:
    """(uid, appId) for every non-empty piece of every non-null list."""
    return (actived.where(F.col("appId").isNotNull())
            .select("uid", F.explode(list_pieces("appId")).alias("appId"))
            .where(F.col("appId") != ""))


def installed_universe(actived: DataFrame) -> DataFrame:
    """(appId, users): every installed app and its distinct installing users."""
    return installed_pieces(actived).groupBy("appId").agg(
        F.count_distinct("uid").alias("users"))


def prune_app_catalog(actived: DataFrame, app_info: DataFrame) -> DataFrame:
    """Catalog rows of installed apps only, with ' ' for a missing category.

    Every installed app appears: an app the catalog lacks gets one row with
    category ' '. Catalog apps that nobody installed are dropped.
    """
    universe = installed_pieces(actived).select("appId").distinct()
    catalog = (app_info.where(F.col("appId").isNotNull())
               .select("appId",
                       F.when(is_missing_text("category"), F.lit(BLANK_CATEGORY))
                       .otherwise(F.col("category")).alias("category"))
               .distinct())
    return (universe.join(catalog, "appId", "left")
            .select("appId", F.coalesce("category", F.lit(BLANK_CATEGORY)).alias("category"))
            .distinct())


def catalog_conflicts(app_info: DataFrame) -> DataFrame:
    """Apps listed under two or more distinct real categories."""
    real = F.when(~is_missing_text("category"), F.col("category"))
    return (app_info.where(F.col("appId").isNotNull())
            .groupBy("appId")
            .agg(F.array_sort(F.collect_set(real)).alias("categories"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("categories") >= 2))
