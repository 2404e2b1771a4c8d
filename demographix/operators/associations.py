"""Apps that users tend to install together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demographix.operators.joins import broadcast_if_small
from demographix.operators.tokens import installed_app_sets


def app_association_rules(actived: DataFrame, min_percent: int = 1) -> DataFrame:
    """(if_app, then_app, users, support, confidence, lift) for every ordered
    pair of apps that at least ``min_percent`` percent of users hold together.

    Both apps of such a pair are at least as common themselves, so rarer apps
    leave the sets before pairs are formed. At most 100 / ``min_percent`` times
    the mean set size remain, and equal sets form their pairs once.
    """
    held = installed_app_sets(actived).where(F.size("apps") > 0)
    total = held.select(F.count(F.lit(1))).scalar()
    pieces = held.select("uid", F.explode("apps").alias("app"))
    common = (pieces.groupBy("app").agg(F.count(F.lit(1)).alias("app_users"))
              .where(100 * F.col("app_users") >= min_percent * total))
    common = broadcast_if_small(common)
    sets = (pieces.join(common, "app").groupBy("uid").agg(F.array_sort(F.collect_set("app")).alias("apps"))
            .groupBy("apps").agg(F.count(F.lit(1)).alias("n")))
    pairs = (sets.select("apps", "n", F.posexplode("apps").alias("at", "a"))
             .select("a", "n", F.explode(F.expr("slice(apps, at + 2, size(apps))")).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("users"))
             .where(100 * F.col("users") >= min_percent * total))
    rules = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("if_app"), F.col("b").alias("then_app"), "users"),
        F.struct(F.col("b").alias("if_app"), F.col("a").alias("then_app"), "users"))))
    confidence = F.col("users") / F.col("if_users")
    return (rules.join(common.toDF("if_app", "if_users"), "if_app").join(common.toDF("then_app", "then_users"), "then_app")
            .select("if_app", "then_app", "users", (F.col("users") / total).alias("support"),
                    confidence.alias("confidence"), (confidence / (F.col("then_users") / total)).alias("lift")))
