"""Streams fed in several batches, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demographix import jobs
from demographix.operators.catalog import usage_with_category
from demographix.plans.reports import daily_usage_summary
from demographix.plans.usage_profile import usage_profile
from demographix.sources.storage import stream_base
from demographix.sources.tables import read_table
from demographix.streaming import usage_streams as streams

CHUNKS = 4


def _write_chunks(usage, folder, chunks):
    """Writes the chosen chunks of the log, each as its own folder of files.

    Rows are dealt to chunks by a hash of the whole row, so every user's rows
    arrive spread over several batches, late rows included.
    """
    dealt = usage.withColumn("_c", F.pmod(F.xxhash64(*usage.columns), F.lit(CHUNKS)))
    for c in chunks:
        dealt.where(F.col("_c") == c).drop("_c").write.parquet(f"{folder}/chunk={c}")


def _rounded(df):
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def _same(a, b):
    a, b = _rounded(a), _rounded(b)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("kind", ["profile", "daily", "category"])
def test_stream_restart_equals_batch(spark, sf_odd, scratch_dir, kind):
    usage = read_table(spark, sf_odd, "user_app_usage")
    app_info = read_table(spark, sf_odd, "app_info")
    src, base = f"{scratch_dir}/source", f"{scratch_dir}/out"

    def run():
        source = streams.usage_source(spark, src, "*.parquet", files_per_batch=2, recursive=True)
        if kind == "profile":
            return streams.usage_profile_stream(source, app_info, base)
        if kind == "daily":
            return streams.daily_usage_stream(source, base)
        return streams.usage_category_stream(source, app_info, f"{base}/rows", f"{base}/checkpoint")

    _write_chunks(usage, src, [0, 1])
    run()
    _write_chunks(usage, src, [2, 3])
    final = run()
    if kind == "profile":
        _same(final, usage_profile(usage, app_info))
    elif kind == "daily":
        _same(final, daily_usage_summary(usage))
    else:
        _same(final, usage_with_category(usage, app_info))
    # A rerun with nothing new changes nothing.
    _same(run(), final)


def test_running_stream_follows_new_files(spark, sf_small, scratch_dir):
    usage = read_table(spark, sf_small, "user_app_usage")
    src, base = f"{scratch_dir}/source", f"{scratch_dir}/out"
    _write_chunks(usage, src, [0, 1])
    source = streams.usage_source(spark, src, "*.parquet", files_per_batch=2, recursive=True)
    table = streams.daily_usage_stream(source, base, trigger={"processingTime": "1 second"})
    running = [q for q in spark.streams.active]
    assert len(running) == 2
    try:
        _write_chunks(usage, src, [2, 3])
        for q in running:
            q.processAllAvailable()
        _same(streams.daily_usage_table(spark, base), daily_usage_summary(usage))
        assert table.count() >= 1
    finally:
        for q in running:
            q.stop()


@pytest.mark.parametrize("job", [jobs.daily_usage_stream, jobs.rolling_active_users, jobs.usage_profile_stream, jobs.usage_category_stream])
def test_many_small_files_are_one_batch(spark, sf_small, scratch_dir, job):
    read_table(spark, sf_small, "user_app_usage").repartition(6).write.parquet(f"{scratch_dir}/user_app_usage.parquet")
    read_table(spark, sf_small, "app_info").write.parquet(f"{scratch_dir}/app_info.parquet")
    assert job(spark, scratch_dir).count() > 0
    base = stream_base(spark, job.__name__, scratch_dir)
    commits = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{base}/checkpoint*")
    batches = commits.where(F.col("path").rlike(r"/commits/\d+$")).select(F.regexp_extract("path", r"/commits/(\d+)$", 1)).distinct()
    assert [r[0] for r in batches.collect()] == ["0"]


def test_queries_of_one_stream_run_at_the_same_time(spark):
    events = []

    class Query:
        """Notes what is done with it, in place of a running query."""

        def option(self, *_):
            return self

        def trigger(self, **_):
            return self

        def start(self):
            events.append("start")
            return self

        def awaitTermination(self):
            events.append("wait")

        def exception(self):
            return None

    streams._run_all({"a": Query(), "b": Query()})
    assert events == ["start", "start", "wait", "wait"]
