"""Checks of single features: how well each separates the age groups, and
whether training and test users have the same distribution of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demographix.operators.ranking import running_totals
from demographix.plans.features import FEATURE_COLUMNS


def _numbers() -> list[Column]:
    """The feature columns as plain numbers, NaN as 0."""
    return [F.nanvl(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS]


def feature_relevance_scores(train_table: DataFrame, labels: DataFrame) -> DataFrame:
    """(feature, position, variance, f_value) over the users of ``labels``.

    ``f_value`` is the one-way analysis-of-variance F of the feature between
    age groups; null when it is undefined. One aggregation gives size, mean and
    variance per group; everything else follows from these few rows.
    """
    rows = train_table.select("uid", *_numbers()).join(labels, "uid")
    groups = rows.groupBy("age_group").agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"), F.avg(c).alias("mean"),
                 F.var_pop(c).alias("var")) for i, c in enumerate(FEATURE_COLUMNS, 1)]).alias("f"))
    groups = groups.select("age_group", "n", F.inline("f"))
    overall = groups.groupBy("position").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("center"))
    sums = groups.join(F.broadcast(overall), "position").groupBy("feature", "position").agg(
        F.count(F.lit(1)).alias("g"), F.sum("n").alias("n"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("center"), 2)).alias("between"),
        F.sum(F.col("n") * F.col("var")).alias("within"))
    f_value = F.when((F.col("g") >= 2) & (F.col("n") > F.col("g")) & (F.col("within") > 0),
                     (F.col("between") / (F.col("g") - 1)) / (F.col("within") / (F.col("n") - F.col("g"))))
    return sums.select("feature", "position", ((F.col("between") + F.col("within")) / F.col("n")).alias("variance"),
                       f_value.alias("f_value"))


def train_test_feature_drift(train_table: DataFrame, test_table: DataFrame) -> DataFrame:
    """(feature, position, train_mean, test_mean, ks) per feature.

    ``ks`` is the largest difference between the two cumulative distributions,
    with values rounded to six decimals. Users are counted per distinct value
    first, and the counts are added up over range partitions, so no feature has
    to fit one task.
    """
    both = (train_table.select(F.lit(1).alias("train"), F.array(*_numbers()).alias("values"))
            .union(test_table.select(F.lit(0), F.array(*_numbers()))))
    # Adding 0.0 turns a negative zero into zero, so both count as one value.
    counted = (both.select("train", F.posexplode("values").alias("at", "exact"))
               .groupBy("at", (F.round("exact", 6) + F.lit(0.0)).alias("value"))
               .agg(F.sum("train").alias("train"), F.sum(1 - F.col("train")).alias("test"),
                    F.sum(F.col("exact") * F.col("train")).alias("train_sum"),
                    F.sum(F.col("exact") * (1 - F.col("train"))).alias("test_sum")))
    running = running_totals(counted, ["at"], ["value"], {"train_below": "train", "test_below": "test"})
    totals = running.groupBy("at").agg(
        F.sum("train").alias("train_users"), F.sum("test").alias("test_users"),
        F.try_divide(F.sum("train_sum"), F.sum("train")).alias("train_mean"),
        F.try_divide(F.sum("test_sum"), F.sum("test")).alias("test_mean"))
    gap = F.abs(F.try_divide("train_below", "train_users") - F.try_divide("test_below", "test_users"))
    # One row per feature.
    return (running.join(F.broadcast(totals), "at").groupBy("at", "train_mean", "test_mean").agg(F.max(gap).alias("ks"))
            .select(F.element_at(F.array(*[F.lit(c) for c in FEATURE_COLUMNS]), F.col("at") + 1).alias("feature"), (F.col("at") + 1).alias("position"),
                    "train_mean", "test_mean", "ks"))
