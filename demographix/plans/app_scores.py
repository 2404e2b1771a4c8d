"""Age-group scores from installed apps alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demographix.operators.rows import user_labels
from demographix.operators.tokens import installed_app_sets

#: Training users are scored by what the users of the other parts show.
PARTS = 4
#: The learning set of everybody else: all training users.
EVERYONE = -1


def age_scores_from_apps(age_train: DataFrame, age_test: DataFrame, actived: DataFrame) -> DataFrame:
    """(uid, age_group, score): how likely each age group is, given a user's apps.

    Every app counts as independent evidence, by its share among the apps of each
    group's users. A training user's own part of the users never adds to their
    score. An empty learning set gives null scores.
    """
    labels = user_labels(age_train, keep_unlabelled=False)
    groups = [r[0] for r in labels.select("age_group").distinct().orderBy("age_group").collect()]
    others = age_test.where("uid IS NOT NULL").select("uid").distinct().join(labels, "uid", "left_anti")
    users = labels.withColumn("part", F.pmod("uid", F.lit(PARTS)).cast("int")).unionByName(
        others.withColumn("part", F.lit(EVERYONE)), allowMissingColumns=True)
    apps = installed_app_sets(actived).select("uid", F.explode("apps").alias("appId"))

    def per_learning_set(rows: DataFrame, *keys: str) -> DataFrame:
        """Training users of each group in every learning set, by ``keys``."""
        counts = rows.groupBy("part", *keys).agg(*[F.count(F.when(F.col("age_group") == g, 1)).alias(f"n{g}") for g in groups])
        sets = F.explode(F.array(*[F.lit(s) for s in (*range(PARTS), EVERYONE)])).alias("learning_set")
        return (counts.select("*", sets).where("learning_set <> part").groupBy("learning_set", *keys)
                .agg(*[F.sum(f"n{g}").alias(f"n{g}") for g in groups]))

    learners = users.where("age_group IS NOT NULL")
    held = per_learning_set(apps.join(learners, "uid"), "appId")
    # One row per learning set.
    totals = held.groupBy("learning_set").agg(F.count("*").alias("apps"), *[F.sum(f"n{g}").alias(f"all{g}") for g in groups])
    shares = per_learning_set(learners).withColumn("learners", sum((F.col(f"n{g}") for g in groups), F.lit(0)))
    evidence = held.join(F.broadcast(totals), "learning_set").select(
        F.col("learning_set").alias("part"), "appId",
        *[F.log((F.col(f"n{g}") + 1) / (F.col(f"all{g}") + F.col("apps"))).alias(f"w{g}") for g in groups])
    summed = apps.join(users, "uid").join(evidence, ["part", "appId"]).groupBy("uid").agg(
        *[F.sum(f"w{g}").alias(f"w{g}") for g in groups])
    scored = users.join(summed, "uid", "left").join(F.broadcast(shares.withColumnRenamed("learning_set", "part")), "part", "left")
    logs = {g: F.when(F.col("learners").isNotNull(), F.coalesce(f"w{g}", F.lit(0.0)) + F.when(
        F.col(f"n{g}") > 0, F.log(F.col(f"n{g}") / F.col("learners"))).otherwise(float("-inf"))) for g in groups}
    odds = scored.select("uid", F.array(*logs.values()).alias("logs")).select(
        "uid", F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))).alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    return odds.select("uid", F.posexplode(F.transform("odds", lambda x: x / total)).alias("i", "score")).select(
        "uid", F.element_at(F.array(*[F.lit(g) for g in groups]), F.col("i") + 1).alias("age_group"), "score")
