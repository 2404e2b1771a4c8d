"""Reports over single app launches with their time of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demographix.functions.columns import calendar_date, nan_to_null
from demographix.operators.timelines import carried, in_time_order

#: Launches this many seconds apart belong to different sessions.
SESSION_GAP = 30 * 60
HOUR = 3600


def user_hourly_usage(launches: DataFrame) -> DataFrame:
    """Per uid and hour of day: launches that start in it and their seconds.

    Launches without a start time form a row with a null hour.
    """
    return (launches.groupBy("uid", F.hour("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum(nan_to_null("duration")).alias("duration_sum")))


def _seconds(time: str) -> Column:
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {time})").cast("double")


def launches_in_sessions(launches: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Launches with a start time, and the number of their session within the uid.

    A launch belongs to the session before it if it starts less than ``gap``
    seconds after the latest end so far; a missing or negative duration counts
    as 0.
    """
    began = _seconds("start_time")
    timed = launches.where("start_time IS NOT NULL").select(
        "uid", "appId", "start_time", began.alias("_start"),
        (began + F.greatest(F.coalesce(nan_to_null("duration"), F.lit(0.0)), F.lit(0.0))).alias("_end"))
    rows = carried(in_time_order(timed, "uid", "_start"), "uid", ["_start", "_end"], "max", "_end", "_latest")
    opens = F.coalesce(F.col("_start") - F.col("_latest") >= gap, F.lit(True)).cast("long")
    # Of launches that are equal in time, the one that opens the session comes first.
    rows = rows.withColumn("_opens", opens).withColumn("_joins", 1 - F.col("_opens"))
    return carried(rows, "uid", ["_start", "_end", "_joins"], "sum", "_opens", "_session")


def phone_sessions(launches: DataFrame) -> DataFrame:
    """Launches of each uid joined into sessions of continuous use.

    Launches without a start time are left out.
    """
    return (launches_in_sessions(launches).groupBy("uid", "_session").agg(
                F.min("start_time").alias("session_start"), (F.max("_end") - F.min("_start")).alias("length_sec"),
                F.count(F.lit(1)).alias("launches"), F.count_distinct("appId").alias("apps"))
            .drop("_session"))


def app_switches(launches: DataFrame) -> DataFrame:
    """How often one app is opened right after another within a session, by how
    many users, and the share among all switches away from the first app.

    Launches without an app are passed over, repeated ones count once.
    """
    opened = (launches_in_sessions(launches).where("appId IS NOT NULL")
              .dropDuplicates(["uid", "start_time", "appId"]).withColumn("_now", F.struct("_session", "appId")))
    pairs = carried(opened, "uid", ["_start", "appId"], "last", "_now", "_before").where(
        "_before._session = _session AND _before.appId <> appId")
    by_user = pairs.groupBy(F.col("_before.appId").alias("from_app"), F.col("appId").alias("to_app"), "uid").agg(
        F.count(F.lit(1)).alias("n"))
    switches = by_user.groupBy("from_app", "to_app").agg(F.sum("n").alias("switches"), F.count(F.lit(1)).alias("users"))
    away = switches.groupBy("from_app").agg(F.sum("switches").alias("_away"))
    return switches.join(away, "from_app").select("from_app", "to_app", "switches", "users",
                                                  (F.col("switches") / F.col("_away")).alias("share"))


def apps_used_together(launches: DataFrame) -> DataFrame:
    """Pairs of apps that run at the same time on one phone: users and seconds.

    Use is cut at full hours, so only apps of one user and hour are compared. A
    moment that several launches of an app cover counts once.
    """
    timed = launches.where("start_time IS NOT NULL AND appId IS NOT NULL AND duration > 0 AND NOT isnan(duration)").select(
        "uid", "appId", _seconds("start_time").alias("start"), (_seconds("start_time") + F.col("duration")).alias("end"))
    hour = F.col("hour") * HOUR
    hourly = (timed.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor(F.col("end") / HOUR))))
              .select("uid", "appId", "hour", F.greatest("start", hour).alias("start"), F.least("end", hour + HOUR).alias("end")))
    earlier = Window.partitionBy("uid", "appId", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # What earlier launches of the app already cover is cut off.
    use = hourly.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("end > start")
    a, b = use.alias("a"), use.alias("b")
    both = F.least("a.end", "b.end") - F.greatest("a.start", "b.start")
    overlaps = a.join(b, (F.col("a.uid") == F.col("b.uid")) & (F.col("a.hour") == F.col("b.hour"))
                      & (F.col("a.appId") < F.col("b.appId")) & (both > 0))
    by_user = overlaps.groupBy(F.col("a.appId").alias("app_a"), F.col("b.appId").alias("app_b"), F.col("a.uid").alias("uid")).agg(
        F.sum(both).alias("seconds"))
    return by_user.groupBy("app_a", "app_b").agg(F.count(F.lit(1)).alias("users"), F.sum("seconds").alias("seconds"))


def launches_with_last_usage(launches: DataFrame, usage: DataFrame) -> DataFrame:
    """Every launch with its user's latest usage record from an earlier day.

    Of several records on that day the longest is taken, then the first app in
    code-point order, then the fewest times, missing values last. A launch
    without a start time or an earlier record gets nulls.
    """
    seconds = nan_to_null("duration")
    # The least of these is the record wanted; flags put missing values last.
    place = F.struct(seconds.isNull().alias("a"), (-seconds).alias("b"), F.col("appId").isNull().alias("c"), "appId",
                     F.col("times").isNull().alias("d"), "times")
    best = (usage.select("uid", calendar_date("use_date").alias("day"), place.alias("place")).where("day IS NOT NULL")
            .groupBy("uid", "day").agg(F.min("place").alias("place"))
            .select("uid", "day", F.struct("day", "place.appId", (-F.col("place.b")).alias("duration"), "place.times").alias("record")))
    asked = launches.select("uid", F.to_date("start_time").alias("day")).where("day IS NOT NULL").distinct()
    # A user has one row per day here, so that no window grows with the log.
    before = Window.partitionBy("uid").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    known = (asked.withColumn("asks", F.lit(True)).unionByName(best, allowMissingColumns=True)
             .withColumn("last", F.last("record", ignorenulls=True).over(before)).where("asks")
             .select(F.col("uid").alias("_uid"), F.col("day").alias("_day"), "last"))
    return launches.join(known, (F.col("uid") == F.col("_uid")) & (F.to_date("start_time") == F.col("_day")), "left").select(
        "uid", "appId", "start_time", "duration", F.col("last.day").alias("last_day"), F.col("last.appId").alias("last_appId"),
        F.col("last.duration").alias("last_duration"), F.col("last.times").alias("last_times"))
