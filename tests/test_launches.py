"""Hand-worked sessions, switches, overlaps and last known usage."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from demographix.plans import launches as plans
from demographix.schemas import USER_APP_LAUNCH, USER_APP_USAGE

NOON = datetime(2024, 3, 28, 12)


def table(spark, rows):
    """Launches given as (uid, app, minutes after noon, seconds of use)."""
    return spark.createDataFrame(
        [(uid, app, None if at is None else NOON + timedelta(minutes=at), length) for uid, app, at, length in rows], USER_APP_LAUNCH)


def test_sessions_part_at_exactly_half_an_hour(spark):
    found = plans.phone_sessions(table(spark, [
        (1, "a", 0, 60.0), (1, "b", 30, 60.0), (1, "a", 61, None),  # 29 minutes part the first two, 30 the last
        (2, "a", 0, 7200.0), (2, "b", 10, 1.0), (2, None, 140, -5.0), (2, "c", None, 9.0), (2, "c", 170, float("nan"))]))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, NOON, 1860.0, 2, 2), (1, NOON + timedelta(minutes=61), 0.0, 1, 1),
        (2, NOON, 8400.0, 3, 2), (2, NOON + timedelta(minutes=170), 0.0, 1, 1)]


def test_switches_within_a_session(spark):
    found = plans.app_switches(table(spark, [
        (1, "a", 0, 1.0), (1, "a", 1, 1.0), (1, None, 2, 1.0), (1, "b", 3, 1.0), (1, "b", 3, 5.0), (1, "a", 3, 1.0),
        (1, "c", 60, 1.0), (2, "a", 0, 1.0), (2, "b", 5, 1.0)]))
    # At minute 3 user 1 opens a before b, so a stays and b follows.
    assert sorted(tuple(r) for r in found.collect()) == [("a", "b", 2, 2, 1.0)]


def test_one_user_over_many_ranges(spark):
    """A single user's launches equal those of a plain loop, with ranges of a few rows."""
    rows = [(7, f"app{i * i % 11}", i * 37 % 4001, float(i % 5) * 300) for i in range(1500)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = sorted((r.session_start, r.launches) for r in plans.phone_sessions(table(spark, rows)).collect())
        switches = {(r.from_app, r.to_app): r.switches for r in plans.app_switches(table(spark, rows)).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    sessions, expected, latest, last = [], {}, None, None
    for at, app, length in sorted({(at, app, length) for _, app, at, length in rows}):
        if latest is None or at * 60 - latest >= 1800:
            sessions.append([NOON + timedelta(minutes=at), 0])
            last = None
        sessions[-1][1] += 1
        latest = max(latest or 0, at * 60 + length)
        if last and last != app:
            expected[last, app] = expected.get((last, app), 0) + 1
        last = app
    assert found == [tuple(s) for s in sessions]
    assert switches == expected


def test_overlaps_count_each_moment_once(spark):
    found = plans.apps_used_together(table(spark, [
        (1, "game", 0, 7200.0), (1, "music", 30, 3600.0), (1, "music", 60, 3600.0), (1, "chat", 120, 60.0),
        (2, "game", 0, 60.0), (2, "music", 0, 30.0), (3, "music", 0, 30.0), (3, "game", 1, 0.0), (1, None, 0, 60.0)]))
    assert sorted(tuple(r) for r in found.collect()) == [("game", "music", 2, 5430.0)]


@pytest.mark.parametrize("day, expected", [
    (28, (date(2024, 3, 26), "a", 9.0, 1)), (26, (date(2024, 3, 20), "b", None, None)), (20, (None, None, None, None))])
def test_last_usage_comes_from_an_earlier_day(spark, day, expected):
    usage = spark.createDataFrame([
        (1, "b", 9.0, 1, "2024-03-26"), (1, "a", 9.0, 2, "2024/03/26"), (1, "a", 9.0, 1, "2024-03-26"),
        (1, "c", float("nan"), 1, "2024-03-26"), (1, "b", None, None, "2024-03-20"), (1, None, None, 4, "2024-03-20"),
        (1, "z", 99.0, 1, "2024-03-28"), (1, "z", 99.0, 1, "2024-02-30"), (2, "z", 99.0, 1, "2024-03-01")], USER_APP_USAGE)
    launches = table(spark, [(1, "x", (day - 28) * 1440, 5.0)] * 2 + [(1, "x", None, 5.0)])
    found = plans.launches_with_last_usage(launches, usage).orderBy(F.col("start_time").isNull()).collect()
    assert [tuple(r)[4:] for r in found] == [expected, expected, (None,) * 4]
