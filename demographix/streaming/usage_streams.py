"""Structured Streaming jobs over the usage log.

* ``usage_category_stream``: a stream-static left join with the catalog,
  appended to a Parquet file sink; the sink's commit log makes every record
  appear exactly once across restarts.
* ``daily_usage_stream``: per-day totals kept by Spark's stateful
  aggregation, and distinct users and apps per day by stateful
  de-duplication of (day, user) and (day, app) pairs. There is no watermark,
  so rows for an old day that arrive late still count.
* ``usage_profile_stream``: four stateful queries keep per-user state that
  merges exactly (statistics, distinct pairs, per-category counts, the
  longest record), so a batch costs in proportion to its own rows and a late
  record still changes a maximum, mode or longest record.
* ``rolling_active_users``: a count and a mergeable sketch of each day's users,
  from which users over the last 7 and 28 days follow.

Keyed outputs are upsert logs: every micro-batch appends its changed
rows with the batch id, and the current table is the newest row per key. A
replayed batch after a restart appends identical rows, so nothing counts
twice, and nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demographix.functions.columns import calendar_date, has_text, nan_to_null, nulls_last_key
from demographix.operators.catalog import catalog_pairs, coded_catalog
from demographix.operators.joins import broadcast_if_small
from demographix.schemas import USER_APP_USAGE


#: Bytes of the files that one batch reads. Every batch has a fixed cost, so their
#: number must follow the size of the log and not how many files it has.
BATCH_SIZE = 1 << 30


def usage_source(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 files_per_batch: int | None = None, recursive: bool = False) -> DataFrame:
    """The usage log as a stream of Parquet files under ``folder``, in batches of
    ``files_per_batch`` files, or else of ``BATCH_SIZE`` bytes."""
    reader = spark.readStream.schema(USER_APP_USAGE).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_SIZE)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(folder)


#: State is kept on the executors' disks with a bounded share in memory, since it
#: grows with the different users, apps and days of the whole log.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
#: Most partitions of the state per core: each is opened and saved in every batch.
#: A stream keeps the number that it first started with.
STATE_PARTITIONS = 2


def _start(query_writer):
    """Start a query with ``STATE_STORE`` and ``STATE_PARTITIONS``; it keeps the
    settings it started with, and the session gets its own back."""
    spark = SparkSession.active()
    conf, partitions = spark.conf, "spark.sql.shuffle.partitions"
    most = STATE_PARTITIONS * spark.sparkContext.defaultParallelism
    settings = STATE_STORE | {partitions: str(min(int(conf.get(partitions)), most))}
    own = {key: conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return query_writer.start()
    finally:
        for key, value in own.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def _run(query_writer, checkpoint: str, trigger: dict | None = None):
    """Start a query. With the default trigger it processes everything
    available and stops; with another trigger (``{"processingTime": "1
    minute"}``) it keeps running after its first pass, and the tables read
    from its output grow as batches arrive."""
    return _run_all({checkpoint: query_writer}, trigger)[0]


def _run_all(writers: dict, trigger: dict | None = None) -> list:
    """``_run`` for several queries at the same time, by their checkpoints. One
    that waits for its state or its last tasks leaves the cores to the others."""
    trigger = trigger or {"availableNow": True}
    queries = []
    try:
        for checkpoint, writer in writers.items():
            queries.append(_start(writer.option("checkpointLocation", checkpoint).trigger(**trigger)))
        for query in queries:
            if trigger.get("availableNow") or trigger.get("once"):
                query.awaitTermination()
            else:
                query.processAllAvailable()
            if query.exception() is not None:
                raise query.exception()
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def upsert_log_writer(path: str):
    """A foreachBatch function appending the batch's rows with its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
         .withColumn("_written", F.current_timestamp())
         .write.mode("append").parquet(path))
    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest row per key of an upsert log."""
    log = spark.read.parquet(path)
    newest = F.max(F.struct("_batch", "_written", *[F.col(c) for c in columns])).alias("_r")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns])


# Category enrichment ---------------------------------------------------------

def usage_category_stream(stream: DataFrame, app_info: DataFrame, output: str, checkpoint: str,
                          trigger: dict | None = None) -> DataFrame:
    """Append every arriving record once per catalog category of its app (or
    once with a null category) to ``output``; returns the output so far."""
    pairs = broadcast_if_small(catalog_pairs(app_info))
    enriched = stream.join(pairs, "appId", "left").select(
        "uid", "appId", "duration", "times", "use_date", "category")
    _run(enriched.writeStream.format("parquet").outputMode("append").option("path", output), checkpoint,
         trigger)
    return stream.sparkSession.read.parquet(output)


# Daily totals ---------------------------------------------------------------

DAILY_COLUMNS = ("users", "records", "apps", "duration_sum", "times_sum")


def daily_usage_stream(stream: DataFrame, base: str, trigger: dict | None = None) -> DataFrame:
    """Keep per-day users, records, apps, seconds and launches up to date."""
    spark = stream.sparkSession
    dated = stream.where(has_text("use_date"))
    totals = dated.groupBy("use_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("duration").alias("duration_sum"),
        F.sum("times").alias("times_sum"))
    pairs = (dated.select("use_date", F.lit("u").alias("kind"), F.col("uid").cast("string").alias("value"))
             .unionByName(dated.where(F.col("appId").isNotNull())
                          .select("use_date", F.lit("a").alias("kind"), F.col("appId").alias("value"))))
    distincts = (pairs.dropDuplicates(["use_date", "kind", "value"])
                 .groupBy("use_date").agg(
                     F.count(F.when(F.col("kind") == "u", 1)).alias("users"),
                     F.count(F.when(F.col("kind") == "a", 1)).alias("apps")))
    _run(totals.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{base}/totals")),
         f"{base}/checkpoints/totals", trigger)
    _run(distincts.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{base}/distincts")),
         f"{base}/checkpoints/distincts", trigger)
    return daily_usage_table(spark, base)


def daily_usage_table(spark: SparkSession, base: str) -> DataFrame:
    """The current per-day table of ``daily_usage_stream``."""
    totals = latest_rows(spark, f"{base}/totals", ["use_date"], ["records", "duration_sum", "times_sum"])
    distincts = latest_rows(spark, f"{base}/distincts", ["use_date"], ["users", "apps"])
    return totals.join(distincts, "use_date", "inner").select("use_date", *DAILY_COLUMNS)


# Active users over rolling windows ------------------------------------------

#: Sketches of 2^13 counters are off by about 1%.
SKETCH_SIZE = 13
WINDOWS = {"users_7d_est": 7, "users_28d_est": 28}


def rolling_active_users(stream: DataFrame, base: str, trigger: dict | None = None) -> DataFrame:
    """Keep the users of every day up to date, and return the rolling counts.

    Only new records are read: they update a count and a sketch of the users of
    their days. Late ones do too, and so count in every window over their day.
    """
    users = (stream.select(calendar_date("use_date").alias("day"), "uid").where("day IS NOT NULL")
             .dropDuplicates(["day", "uid"]).groupBy("day")
             .agg(F.count(F.lit(1)).alias("users"), F.hll_sketch_agg("uid", F.lit(SKETCH_SIZE)).alias("sketch")))
    _run(users.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{base}/days")),
         f"{base}/checkpoints/days", trigger)
    return rolling_users_table(stream.sparkSession, base)


def rolling_users_table(spark: SparkSession, base: str) -> DataFrame:
    """(day, users, users_7d_est, users_28d_est): the exact users of each day of
    ``rolling_active_users``, and estimates over it and the days before it."""
    days = latest_rows(spark, f"{base}/days", ["day"], ["users", "sketch"])
    # Every day's sketch is merged into the windows of the following days.
    ahead = days.select(F.explode(F.sequence(F.lit(0), F.lit(max(WINDOWS.values()) - 1))).alias("ahead"), "day", "sketch")
    windows = ahead.groupBy(F.date_add("day", F.col("ahead")).alias("day")).agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < length, F.col("sketch")))).alias(name)
        for name, length in WINDOWS.items()])
    return days.join(windows, "day").select("day", "users", *WINDOWS)


# Usage profile --------------------------------------------------------------

PROFILE_STATE = ("stats", "distincts", "code_counts", "peaks")


def usage_profile_stream(stream: DataFrame, app_info: DataFrame, base: str,
                         trigger: dict | None = None) -> DataFrame:
    """Keep the usage profile of every user up to date as records arrive.

    Four stateful queries share the stream, each holding per-user state that
    merges exactly: record statistics (counts, means, maxima and deviations),
    distinct (user, app), (user, day) and (user, category) pairs, counts per
    (user, category), and the longest record as the minimum of an ordering
    struct. A batch costs in proportion to its own rows, however long a
    user's history is, and a late record still moves a maximum, a mode or the
    longest record. The profile is assembled from the four tables on read.
    """
    spark = stream.sparkSession
    codes = broadcast_if_small(coded_catalog(app_info, 0))
    usage = stream.where(F.col("uid").isNotNull()).select(
        "uid", "appId", nan_to_null("duration").alias("duration"), "times", "use_date")
    stats = usage.groupBy("uid").agg(
        F.count("appId").alias("usage_cnt"),
        F.avg("duration").alias("duration_mean"),
        F.max("duration").alias("duration_max"),
        F.stddev_samp("duration").alias("duration_std"),
        F.avg("times").alias("times_mean"),
        F.max("times").alias("times_max"),
        F.stddev_samp("times").alias("times_std"))
    joined = usage.join(codes, "appId", "left")
    pairs = (usage.where(F.col("appId").isNotNull())
             .select("uid", F.lit("a").alias("kind"), F.col("appId").alias("value"))
             .unionByName(usage.where(has_text("use_date"))
                          .select("uid", F.lit("d").alias("kind"), F.col("use_date").alias("value")))
             .unionByName(joined.where(F.col("code").isNotNull())
                          .select("uid", F.lit("c").alias("kind"), F.col("code").cast("string").alias("value"))))
    distincts = (pairs.dropDuplicates(["uid", "kind", "value"]).groupBy("uid").agg(
        F.count(F.when(F.col("kind") == "a", 1)).alias("usage_appid_cnt"),
        F.count(F.when(F.col("kind") == "d", 1)).alias("usage_date_cnt"),
        F.count(F.when(F.col("kind") == "c", 1)).alias("category_cnt")))
    code_counts = (joined.where(F.col("code").isNotNull())
                   .groupBy("uid", "code").agg(F.count(F.lit(1)).alias("n")))
    peak = F.when(F.col("duration").isNotNull(),
                  nulls_last_key(-F.col("duration"), "use_date", "appId", "times", "code"))
    peaks = joined.groupBy("uid").agg(F.min(peak).alias("_peak")).select(
        "uid", F.col("_peak.v3").alias("peak_times"), F.col("_peak.v4").alias("most_duration_category"))
    _run_all({f"{base}/checkpoints/{name}": frame.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{base}/{name}"))
              for name, frame in zip(PROFILE_STATE, (stats, distincts, code_counts, peaks))}, trigger)
    return usage_profile_table(spark, base)


def usage_profile_table(spark: SparkSession, base: str) -> DataFrame:
    """The current profile table of ``usage_profile_stream``."""
    stats = latest_rows(spark, f"{base}/stats", ["uid"],
                        ["usage_cnt", "duration_mean", "duration_max", "duration_std",
                         "times_mean", "times_max", "times_std"])
    distincts = latest_rows(spark, f"{base}/distincts", ["uid"],
                            ["usage_appid_cnt", "usage_date_cnt", "category_cnt"])
    counts = latest_rows(spark, f"{base}/code_counts", ["uid", "code"], ["n"])
    modes = counts.groupBy("uid").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("code").alias("code"))).alias("_m")
    ).select("uid", F.col("_m.code").cast("int").alias("most_time_category"))
    peaks = latest_rows(spark, f"{base}/peaks", ["uid"], ["peak_times", "most_duration_category"])
    profile = (stats.join(distincts, "uid", "left").join(modes, "uid", "left").join(peaks, "uid", "left")
               .fillna(0, ["usage_appid_cnt", "usage_date_cnt", "category_cnt"]))
    return profile.select(
        "uid", "usage_cnt", "usage_appid_cnt", "usage_date_cnt", "duration_mean", "duration_max",
        "duration_std", "times_mean", "times_max", "times_std", "category_cnt", "most_time_category",
        F.col("peak_times").cast("bigint"), F.col("most_duration_category").cast("int"))
