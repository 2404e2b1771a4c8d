"""Installed-app lists: app sets per user and category indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demographix.functions.columns import list_pieces
from demographix.operators.catalog import prune_app_catalog
from demographix.operators.joins import broadcast_if_small
from demographix.operators.ranking import group_row_number


def _all_pieces(actived: DataFrame) -> DataFrame:
    """(uid, piece) for every piece of every list, with one null piece for a
    null list so that every uid stays present."""
    pieces = F.when(F.col("appId").isNotNull(), list_pieces("appId"))
    return actived.select("uid", F.explode_outer(pieces).alias("piece"))


def installed_app_sets(actived: DataFrame) -> DataFrame:
    """(uid, apps): each user's distinct non-empty pieces in code-point order.

    The set is collected per user with map-side combining; it is bounded by
    the number of distinct apps, not by the user's rows.
    """
    real = F.when(F.col("piece") != "", F.col("piece"))
    return (_all_pieces(actived).groupBy("uid")
            .agg(F.array_sort(F.collect_set(real)).alias("apps")))


def pruned_category_codes(pruned: DataFrame) -> DataFrame:
    """(category, code) over a pruned catalog, numbered from 1 (' ' sorts first)."""
    cats = pruned.select("category").distinct()
    return group_row_number(cats, [], ["category"], out_col="code", base=1).withColumn("code", F.col("code").cast("int"))


def installed_category_multi_hot(actived: DataFrame, app_info: DataFrame) -> DataFrame:
    """(uid, categories): sorted distinct category codes of a user's installed
    apps, over the pruned catalog; an empty array when the user has no app."""
    pruned = prune_app_catalog(actived, app_info)
    codes = pruned_category_codes(pruned)
    # One code per category of the catalog (plus the blank one): a few rows.
    app_codes = broadcast_if_small(pruned.join(F.broadcast(codes), "category").select(
        F.col("appId").alias("piece"), "code"))
    joined = _all_pieces(actived).join(app_codes, "piece", "left")
    return joined.groupBy("uid").agg(F.array_sort(F.collect_set("code")).alias("categories"))
