"""Physical plans keep the work in the JVM, broadcast the catalog, and read
only the columns and rows a job needs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from demographix import jobs

BATCH_JOBS = [
    "usage_profile", "train_feature_table", "test_feature_table", "usage_with_category",
    "usage_with_user_mode", "user_peak_usage_record", "installed_category_multi_hot",
    "app_category_usage_by_age", "daily_usage_summary", "app_reach", "top_apps_per_category",
    "user_category_duration_share", "installed_vs_used", "uncatalogued_app_usage",
    "category_cooccurrence", "top_users_per_city", "missing_value_report", "split_coverage",
    "approx_app_reach", "approx_duration_quantiles", "category_daily_trend", "app_category_age_lift",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_the_plan(spark, sf_small, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_catalog_joins_are_broadcast(spark, sf_small):
    plan = plan_of(jobs.usage_with_category(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_of(jobs.top_users_per_city(spark, sf_small))
    usage_reads = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "duration" in s]
    assert usage_reads and all(s == "struct<uid:bigint,duration:double>" for s in usage_reads)


def test_text_filters_reach_the_scan(spark, sf_small):
    plan = plan_of(jobs.daily_usage_summary(spark, sf_small))
    assert "PushedFilters: [IsNotNull(use_date), Not(EqualTo(use_date,))]" in plan


def test_orphans_are_counted_without_sorting_or_joining_users(spark, sf_small):
    plan = plan_of(jobs.orphan_user_rows(spark, sf_small))
    assert "HashAggregate" in plan and "Join" not in plan and "Sort" not in plan


def test_usage_profile_does_not_repeat_records_to_count_distinct_values(spark, sf_small):
    assert "Expand" not in plan_of(jobs.usage_profile(spark, sf_small))
