"""Reports over users, apps, categories and days.

Every report is one or two aggregations keyed by its output key. Where the
usage log has to meet a per-user table, it is first pre-aggregated to one row
per (uid, appId), so the shuffle carries partial sums instead of raw records.
The catalog joins are size-checked broadcasts, so the log is never shuffled
for them and the very common app cannot skew them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demographix.functions.columns import (FILLED_TEXT, MISSING_TEXT, blank_to_null, calendar_date,
                                           fill_text, has_text, nan_to_null)
from demographix.operators.catalog import catalog_pairs, installed_pieces
from demographix.operators.joins import broadcast_if_small
from demographix.operators.metrics import classification_metrics
from demographix.operators.ranking import top_k_per_group
from demographix.operators.rows import smallest_row_per_key, user_labels
from demographix.schemas import BEHAVIOR_COLUMNS


def _usage_by_user_app(usage: DataFrame) -> DataFrame:
    """(uid, appId, records, duration_sum, times_sum), null appId kept."""
    return usage.groupBy("uid", "appId").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("duration").alias("duration_sum"),
        F.sum("times").alias("times_sum"),
    )


def app_category_usage_by_age(age_train: DataFrame, usage: DataFrame, app_info: DataFrame) -> DataFrame:
    """Records, users, seconds and launches per age group and app category.

    A record matches every category of its app, or a null category when it
    has none.
    """
    labels = user_labels(age_train)
    per_app = _usage_by_user_app(usage).join(labels, "uid", "inner")
    pairs = broadcast_if_small(catalog_pairs(app_info))
    matched = per_app.join(pairs, "appId", "left")
    return matched.groupBy("age_group", "category").agg(
        F.sum("records").alias("records"),
        F.count_distinct("uid").alias("users"),
        F.sum("duration_sum").alias("duration_sum"),
        F.sum("times_sum").alias("times_sum"),
    )


def daily_usage_summary(usage: DataFrame) -> DataFrame:
    """Per use_date text: users, records, distinct apps, seconds and launches."""
    return (usage.where(has_text("use_date"))
            .groupBy("use_date").agg(
                F.count_distinct("uid").alias("users"),
                F.count(F.lit(1)).alias("records"),
                F.count_distinct("appId").alias("apps"),
                F.sum("duration").alias("duration_sum"),
                F.sum("times").alias("times_sum")))


def user_day_usage_rollup(usage: DataFrame) -> DataFrame:
    """Per (uid, use_date text): records, distinct apps, seconds and launches."""
    return (usage.where(has_text("use_date"))
            .groupBy("uid", "use_date").agg(
                F.count(F.lit(1)).alias("records"),
                F.count_distinct("appId").alias("apps"),
                F.sum("duration").alias("duration_sum"),
                F.sum("times").alias("times_sum")))


def app_reach(usage: DataFrame) -> DataFrame:
    """Per used app: distinct users, records, active days, seconds, launches.

    The distinct counts are planned as a partial aggregation on (app, user)
    and (app, day), so the very common app is spread over many tasks.
    """
    return (usage.where(F.col("appId").isNotNull())
            .groupBy("appId").agg(
                F.count_distinct("uid").alias("users"),
                F.count(F.lit(1)).alias("records"),
                F.count_distinct(blank_to_null("use_date")).alias("days"),
                F.sum("duration").alias("duration_sum"),
                F.sum("times").alias("times_sum")))


def active_users(usage: DataFrame) -> DataFrame:
    """Per uid: first and last real calendar day of use, and all its records."""
    day = calendar_date("use_date")
    return usage.groupBy("uid").agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count(F.lit(1)).alias("records"))


def top_apps_per_category(usage: DataFrame, app_info: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` apps with most distinct users in each catalog category."""
    reach = (usage.where(F.col("appId").isNotNull())
             .groupBy("appId").agg(F.count_distinct("uid").alias("users")))
    pairs = broadcast_if_small(catalog_pairs(app_info))
    ranked = top_k_per_group(reach.join(pairs, "appId", "inner"), ["category"],
                             [F.col("users").desc(), F.col("appId").asc()], k)
    return ranked.select("category", "rank", "appId", "users")


def top_apps_per_age_group(age_train: DataFrame, usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` apps used by most training users of each age group."""
    labels = user_labels(age_train)
    used = (usage.where(F.col("appId").isNotNull()).select("uid", "appId").distinct()
            .join(labels, "uid", "inner"))
    counts = used.groupBy("age_group", "appId").agg(F.count(F.lit(1)).alias("users"))
    sizes = labels.groupBy("age_group").agg(F.count(F.lit(1)).alias("_size"))
    ranked = top_k_per_group(counts, ["age_group"], [F.col("users").desc(), F.col("appId").asc()], k)
    sizes = broadcast_if_small(sizes)
    return (ranked.join(sizes, ranked["age_group"].eqNullSafe(sizes["age_group"]))
            .select(ranked["age_group"], "rank", "appId", "users",
                    (F.col("users") / F.col("_size")).alias("share")))


def user_category_duration_share(usage: DataFrame, app_info: DataFrame) -> DataFrame:
    """Per (uid, category): records, seconds and share of the user's
    categorised seconds."""
    pairs = broadcast_if_small(catalog_pairs(app_info))
    per_cat = (usage.join(pairs, "appId", "inner")
               .groupBy("uid", "category").agg(
                   F.count(F.lit(1)).alias("records"),
                   F.sum("duration").alias("duration_sum")))
    # A user has at most one row per category here, so this window is small.
    total = F.sum("duration_sum").over(Window.partitionBy("uid"))
    share = F.when(total.isNull() | (total == 0), F.lit(None)).otherwise(F.col("duration_sum") / total)
    return per_cat.select("uid", "category", "records", "duration_sum", share.alias("share"))


def installed_vs_used(actived: DataFrame, usage: DataFrame) -> DataFrame:
    """Per uid: installed and used app counts, their overlap and differences.

    Installed and used apps become one tagged stream of (uid, appId) rows,
    plus one placeholder row per user so that users with empty sets remain;
    two aggregations then count the sets and their intersection.
    """
    installed = installed_pieces(actived).select("uid", "appId", F.lit(1).alias("i"), F.lit(0).alias("u"))
    used = (usage.where(F.col("appId").isNotNull())
            .select("uid", "appId", F.lit(0).alias("i"), F.lit(1).alias("u")))
    users = (actived.select("uid").unionByName(usage.select("uid"))
             .select("uid", F.lit(None).cast("string").alias("appId"),
                     F.lit(0).alias("i"), F.lit(0).alias("u")))
    per_app = (installed.unionByName(used).unionByName(users)
               .groupBy("uid", "appId").agg(F.max("i").alias("i"), F.max("u").alias("u")))
    per_user = per_app.groupBy("uid").agg(
        F.sum("i").cast("bigint").alias("installed"),
        F.sum("u").cast("bigint").alias("used"),
        F.sum(F.col("i") * F.col("u")).cast("bigint").alias("both"))
    return per_user.select(
        "uid", "installed", "used", "both",
        (F.col("used") - F.col("both")).alias("used_not_installed"),
        (F.col("installed") - F.col("both")).alias("installed_not_used"))


def uncatalogued_app_usage(usage: DataFrame, actived: DataFrame, app_info: DataFrame) -> DataFrame:
    """Used apps missing from the catalog: records, users, installing users."""
    known = broadcast_if_small(app_info.where(F.col("appId").isNotNull()).select("appId").distinct())
    unknown = (usage.where(F.col("appId").isNotNull())
               .join(known, "appId", "left_anti")
               .groupBy("appId").agg(F.count(F.lit(1)).alias("records"),
                                     F.count_distinct("uid").alias("users")))
    installs = (installed_pieces(actived).join(unknown.select("appId"), "appId", "left_semi")
                .groupBy("appId").agg(F.count_distinct("uid").alias("installed_users")))
    return (unknown.join(installs, "appId", "left")
            .select("appId", "records", "users",
                    F.coalesce("installed_users", F.lit(0)).cast("bigint").alias("installed_users")))


def _installed_categories(actived: DataFrame, app_info: DataFrame) -> DataFrame:
    """(uid, appId, category) for installed pieces with catalog categories."""
    pairs = broadcast_if_small(catalog_pairs(app_info))
    return installed_pieces(actived).join(pairs, "appId", "inner")


def category_cooccurrence(actived: DataFrame, app_info: DataFrame) -> DataFrame:
    """Users holding installed apps of both categories, per category pair.

    Users are first grouped by their sorted set of categories, so the pair
    expansion runs once per distinct set (bounded by the number of catalog
    categories squared), never once per user or per installed app.
    """
    sets = (_installed_categories(actived, app_info).select("uid", "category").distinct()
            .groupBy("uid").agg(F.array_sort(F.collect_set("category")).alias("cats"))
            .groupBy("cats").agg(F.count(F.lit(1)).alias("n"))
            .where(F.size("cats") >= 2))
    pairs = F.expr(
        "flatten(transform(sequence(0, size(cats) - 2), i -> "
        "transform(slice(cats, i + 2, size(cats) - i - 1), "
        "b -> named_struct('a', cats[i], 'b', b))))")
    return (sets.select("n", F.explode(pairs).alias("p"))
            .groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
            .agg(F.sum("n").alias("users")))


def category_install_reach(actived: DataFrame, app_info: DataFrame) -> DataFrame:
    """Per category: installing users, installed apps and share of all users
    with at least one installed app."""
    listed = installed_pieces(actived).select(F.count_distinct("uid")).scalar()
    return (_installed_categories(actived, app_info)
            .groupBy("category").agg(
                F.count_distinct("uid").alias("users"),
                F.count_distinct("appId").alias("apps"))
            .withColumn("share", F.col("users") / listed))


def device_model_summary(basic: DataFrame, age_train: DataFrame) -> DataFrame:
    """Per phone model: users, mean memory and storage, labelled owners and
    their mean age group. Null and empty model names form one group."""
    rows = smallest_row_per_key(basic, "uid")
    labels = user_labels(age_train).withColumn("_labelled", F.lit(1))
    joined = rows.join(labels, "uid", "left")
    return joined.groupBy(blank_to_null("prodName").alias("prodName")).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(nan_to_null("ramCapacity")).alias("ram_mean"),
        F.avg(nan_to_null("romCapacity")).alias("rom_mean"),
        F.count("_labelled").alias("labelled"),
        F.avg("age_group").alias("age_mean"))


def user_cities(basic: DataFrame) -> DataFrame:
    """(uid, city) from each user's chosen device row, 'other' when missing."""
    return smallest_row_per_key(basic, "uid").select("uid", fill_text("city", FILLED_TEXT).alias("city"))


def labelled_cities(age_train: DataFrame, basic: DataFrame, keep_unlabelled: bool = True) -> DataFrame:
    """(uid, age_group, city) of training users; 'nan' without a device row."""
    labels = user_labels(age_train, keep_unlabelled)
    return (labels.join(user_cities(basic), "uid", "left")
            .select("uid", "age_group", F.coalesce("city", F.lit(MISSING_TEXT)).alias("city")))


def top_users_per_city(basic: DataFrame, usage: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` users with most seconds of use in each city."""
    totals = (usage.groupBy("uid").agg(F.sum("duration").alias("duration_sum"))
              .where(F.col("duration_sum").isNotNull()))
    joined = totals.join(user_cities(basic), "uid", "inner")
    ranked = top_k_per_group(joined, ["city"], [F.col("duration_sum").desc(), F.col("uid").asc()], k)
    return ranked.select("city", "rank", "uid", "duration_sum")


def label_distribution(age_train: DataFrame) -> DataFrame:
    """Users and share per age group; users without any label are left out."""
    labels = user_labels(age_train, keep_unlabelled=False)
    total = labels.select(F.count(F.lit(1))).scalar()
    return (labels.groupBy("age_group").agg(F.count(F.lit(1)).alias("users"))
            .withColumn("share", F.col("users") / total))


def behavior_summary_by_age(age_train: DataFrame, behavior: DataFrame) -> DataFrame:
    """Per age group: users, users with a behaviour row and mean counters."""
    rows = smallest_row_per_key(behavior, "uid").withColumn("_present", F.lit(1))
    joined = user_labels(age_train).join(rows, "uid", "left")
    names = ["boot_mean", "a_mean", "b_mean", "c_mean", "d_mean", "e_mean", "f_mean", "fsum_mean"]
    means = [F.avg(nan_to_null(F.col(c).cast("double"))).alias(n) for c, n in zip(BEHAVIOR_COLUMNS, names)]
    return joined.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("_present").alias("with_behavior"),
        *means)


def city_age_distribution(age_train: DataFrame, basic: DataFrame) -> DataFrame:
    """Users per (city, age group) and their share of the city's users."""
    counts = (labelled_cities(age_train, basic)
              .groupBy("city", "age_group").agg(F.count(F.lit(1)).alias("users")))
    # At most one row per age group within a city: a small window.
    city_total = F.sum("users").over(Window.partitionBy("city"))
    return counts.withColumn("share", F.col("users") / city_total)


def weighted_f1_city_baseline(age_train: DataFrame, basic: DataFrame) -> DataFrame:
    """Error and weighted F1 of predicting each user's city's most common group.

    Users without a label have no truth to score and are left out.
    """
    users = labelled_cities(age_train, basic, keep_unlabelled=False)
    modes = users.groupBy("city").agg(F.mode("age_group", True).alias("prediction"))
    scored = users.join(broadcast_if_small(modes), "city", "inner")
    return classification_metrics(scored, "age_group", "prediction")


def category_daily_trend(usage: DataFrame, app_info: DataFrame) -> DataFrame:
    """Per app category and calendar day: users, records and seconds.

    Both date spellings of a day fall on the same DATE; records without a
    real date or without a catalog category are left out.
    """
    pairs = broadcast_if_small(catalog_pairs(app_info))
    dated = usage.select("uid", "appId", "duration", calendar_date("use_date").alias("day")) \
        .where(F.col("day").isNotNull())
    return (dated.join(pairs, "appId", "inner")
            .groupBy("category", "day").agg(
                F.count_distinct("uid").alias("users"),
                F.count(F.lit(1)).alias("records"),
                F.sum("duration").alias("duration_sum")))


def memory_size_age_distribution(age_train: DataFrame, basic: DataFrame) -> DataFrame:
    """Training users per age group and device memory sizes (RAM, storage),
    with their share of the age group; missing sizes form their own rows."""
    rows = smallest_row_per_key(basic, "uid").select(
        "uid", nan_to_null("ramCapacity").alias("ramCapacity"), nan_to_null("romCapacity").alias("romCapacity"))
    joined = user_labels(age_train).join(rows, "uid", "left")
    counts = joined.groupBy("age_group", "ramCapacity", "romCapacity").agg(F.count(F.lit(1)).alias("users"))
    # One row per memory combination of an age group: a small window.
    group_total = F.sum("users").over(Window.partitionBy("age_group"))
    return counts.withColumn("share", F.col("users") / group_total)


def app_category_age_lift(age_train: DataFrame, usage: DataFrame, app_info: DataFrame) -> DataFrame:
    """Per app category and age group: users of the group who use the
    category, their share of the group, and the lift of that share over the
    category's share among all labelled users."""
    labels = user_labels(age_train, keep_unlabelled=False)
    pairs = broadcast_if_small(catalog_pairs(app_info))
    used = (usage.where(F.col("appId").isNotNull()).select("uid", "appId").distinct()
            .join(pairs, "appId", "inner").select("uid", "category").distinct()
            .join(labels, "uid", "inner"))
    counts = used.groupBy("category", "age_group").agg(F.count(F.lit(1)).alias("users"))
    sizes = broadcast_if_small(labels.groupBy("age_group").agg(F.count(F.lit(1)).alias("_size")))
    total = labels.select(F.count(F.lit(1))).scalar()
    # At most one row per age group within a category: a small window.
    category_users = F.sum("users").over(Window.partitionBy("category"))
    share = F.col("users") / F.col("_size")
    return (counts.join(sizes, "age_group", "inner")
            .select("category", "age_group", "users", share.alias("share"),
                    (share / (category_users / total)).alias("lift")))


def user_weekday_usage(usage: DataFrame) -> DataFrame:
    """Per user: records and seconds on weekdays and on weekends (Saturday and
    Sunday), over records with a real calendar date."""
    day = calendar_date("use_date")
    weekend = F.dayofweek(day).isin(1, 7)
    dated = usage.select("uid", "duration", day.alias("day"), weekend.alias("weekend")) \
        .where(F.col("day").isNotNull())
    return dated.groupBy("uid").agg(
        F.count(F.when(~F.col("weekend"), 1)).alias("weekday_records"),
        F.sum(F.when(~F.col("weekend"), F.col("duration"))).alias("weekday_seconds"),
        F.count(F.when(F.col("weekend"), 1)).alias("weekend_records"),
        F.sum(F.when(F.col("weekend"), F.col("duration"))).alias("weekend_seconds"))


def usage_cube(age_train: DataFrame, usage: DataFrame, app_info: DataFrame) -> DataFrame:
    """Users, records and seconds of labelled users for every subset of age group,
    category and day; ``by_age``, ``by_category`` and ``by_day`` name the subset.

    A record of an app with two categories counts in both, but once where
    categories are not told apart. Usage is summed up per user first, at each
    level of detail, so that users are counted by plain row counts.
    """
    measures = F.sum("records").alias("records"), F.sum("duration_sum").alias("duration_sum")
    daily = usage.groupBy("uid", "appId", calendar_date("use_date").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(nan_to_null("duration")).alias("duration_sum"))
    labelled = daily.join(user_labels(age_train, keep_unlabelled=False), "uid")
    detailed = labelled.join(broadcast_if_small(catalog_pairs(app_info)), "appId", "left")
    levels = []
    for by_category, rows in ((True, detailed), (False, labelled.withColumn("category", F.lit(None).cast("string")))):
        for by_day in (True, False):
            day = F.col("day") if by_day else F.lit(None).cast("date")
            levels.append(rows.groupBy("uid", "age_group", "category", day.alias("day")).agg(*measures)
                          .withColumns({"by_category": F.lit(by_category), "by_day": F.lit(by_day)}))
    per_user = reduce(DataFrame.unionByName, levels).withColumn("by_age", F.explode(F.array(F.lit(True), F.lit(False))))
    return (per_user.groupBy("by_age", "by_category", "by_day", F.when(F.col("by_age"), F.col("age_group")).alias("age_group"),
                             "category", "day")
            .agg(F.count(F.lit(1)).alias("users"), *measures))
