"""Runnable jobs: each takes a session and the folder of input tables.

Every function reads the seven Parquet tables under ``root`` with their
declared schemas and returns a DataFrame. Jobs that save tables (cleaned
inputs, the usage profile, exports) write versioned folders under the
session's shared ``spark.checkpoint.dir`` and reuse complete saved versions
on later runs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from demographix.operators import associations, catalog, cleaning, profiling, sketches, tokens
from demographix.operators.rows import user_labels
from demographix.plans import app_scores, feature_checks
from demographix.plans import features as feat
from demographix.plans import launches, model, reports, usage_profile as up
from demographix.schemas import APP_INFO, TABLES
from demographix.session import work_root
from demographix.sources import csv_io, ingest, raw_exports
from demographix.sources.storage import materialize_table, new_version_folder, saved_table_base, stream_base, write_version
from demographix.sources.tables import Tables
from demographix.streaming import usage_streams as streams

_log = logging.getLogger("demographix")

PROFILED_TABLES = ("user_basic_info", "user_behavior_info", "user_app_actived", "app_info")
PER_USER_TABLES = ("age_train", "age_test", "user_basic_info", "user_behavior_info", "user_app_actived")


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Usage profile and features -------------------------------------------------

def usage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen usage features per user; saved once and reused."""
    return feat.feature_plan(spark, root).usage_profile()


def clean_basic_info(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned device table, one row per user; saved once and reused."""
    return feat.feature_plan(spark, root).basic_clean()


def train_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The 33 features and the label of every training user."""
    return feat.feature_plan(spark, root).train_table()


def test_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The 33 features of every test user, coded with training dictionaries."""
    return feat.feature_plan(spark, root).test_table()


def fit_profile_dictionaries(spark: SparkSession, root: str) -> DataFrame:
    """Code dictionaries of the five profile texts, fitted on training users."""
    return feat.feature_plan(spark, root).dictionary()


def decode_profile_codes(spark: SparkSession, root: str) -> DataFrame:
    """The test users' coded profile columns mapped back to texts."""
    plan = feat.feature_plan(spark, root)
    return feat.decode_profile_codes(plan.test_table(), plan.dictionary())


def unseen_test_categories(spark: SparkSession, root: str) -> DataFrame:
    """Profile texts of test users that no training user has."""
    return feat.unseen_test_categories(feat.feature_plan(spark, root))


def assemble_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each training user's 33 features as one array next to the label."""
    return feat.assemble_feature_vectors(feat.feature_plan(spark, root).train_table())


def feature_relevance_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well each single feature separates the age groups."""
    plan = feat.feature_plan(spark, root)
    labels = user_labels(plan.t.age_train, keep_unlabelled=False)
    return feature_checks.feature_relevance_scores(plan.train_table(), labels)


def train_test_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How differently each feature is distributed among test users."""
    plan = feat.feature_plan(spark, root)
    return feature_checks.train_test_feature_drift(plan.train_table(), plan.test_table())


def fill_missing_city_ct(spark: SparkSession, root: str) -> DataFrame:
    """City and connection type of every device row, 'other' when missing."""
    return cleaning.fill_missing_city_ct(_t(spark, root).user_basic_info)


def impute_ram_rom_mean(spark: SparkSession, root: str) -> DataFrame:
    """Memory columns of every device row, gaps filled with column means."""
    return cleaning.impute_ram_rom_mean(_t(spark, root).user_basic_info)


# Catalog and installed apps -------------------------------------------------

def fit_app_category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Category codes from 0 and the number of apps in each category."""
    return catalog.fit_app_category_dictionary(_t(spark, root).app_info)


def usage_with_category(spark: SparkSession, root: str) -> DataFrame:
    """Every usage record with each catalog category of its app."""
    t = _t(spark, root)
    return catalog.usage_with_category(t.user_app_usage, t.app_info)


def usage_with_user_mode(spark: SparkSession, root: str) -> DataFrame:
    """Every usage record with its user's most frequent category code."""
    t = _t(spark, root)
    return up.usage_with_user_mode(t.user_app_usage, t.app_info)


def user_peak_usage_record(spark: SparkSession, root: str) -> DataFrame:
    """Each user's longest single usage record."""
    return up.user_peak_usage_record(_t(spark, root).user_app_usage)


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Apps the catalog lists under two or more categories."""
    return catalog.catalog_conflicts(_t(spark, root).app_info)


def installed_app_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of pieces of every installed-app list, as written."""
    return feat.installed_app_counts(_t(spark, root).user_app_actived)


def installed_app_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each user's set of distinct installed apps."""
    return tokens.installed_app_sets(_t(spark, root).user_app_actived)


def app_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of apps installed together by at least one percent of users."""
    return associations.app_association_rules(_t(spark, root).user_app_actived)


def installed_app_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every installed app with its number of installing users."""
    return catalog.installed_universe(_t(spark, root).user_app_actived)


def prune_app_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog cut to installed apps, saved as a table and read back."""
    t = _t(spark, root)
    base = saved_table_base(spark, "pruned_app_catalog", root)
    return materialize_table(spark, base, lambda: catalog.prune_app_catalog(t.user_app_actived, t.app_info),
                             reuse=False)


def export_pruned_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """The pruned catalog written as a headerless CSV folder and read back."""
    t = _t(spark, root)
    pruned = catalog.prune_app_catalog(t.user_app_actived, t.app_info)
    folder = csv_io.csv_sink(pruned, saved_table_base(spark, "pruned_app_catalog_csv", root))
    return csv_io.csv_scan_positional(spark, folder, APP_INFO)


def installed_category_multi_hot(spark: SparkSession, root: str) -> DataFrame:
    """Each user's sorted category codes of installed apps."""
    t = _t(spark, root)
    return tokens.installed_category_multi_hot(t.user_app_actived, t.app_info)


# Reports --------------------------------------------------------------------

def app_category_usage_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Usage volume per age group and app category."""
    t = _t(spark, root)
    return reports.app_category_usage_by_age(t.age_train, t.user_app_usage, t.app_info)


def daily_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day of use: users, records, apps, seconds and launches."""
    return reports.daily_usage_summary(_t(spark, root).user_app_usage)


def user_day_usage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day: records, apps, seconds and launches."""
    return reports.user_day_usage_rollup(_t(spark, root).user_app_usage)


def app_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per used app: users, records, days, seconds and launches."""
    return reports.app_reach(_t(spark, root).user_app_usage)


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Users of the usage log with their first and last day of use."""
    return reports.active_users(_t(spark, root).user_app_usage)


def top_apps_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The ten apps with most users in each category."""
    t = _t(spark, root)
    return reports.top_apps_per_category(t.user_app_usage, t.app_info, 10)


def top_apps_per_age_group(spark: SparkSession, root: str) -> DataFrame:
    """The ten apps used by most training users of each age group."""
    t = _t(spark, root)
    return reports.top_apps_per_age_group(t.age_train, t.user_app_usage, 10)


def user_category_duration_share(spark: SparkSession, root: str) -> DataFrame:
    """Each user's share of categorised usage time per category."""
    t = _t(spark, root)
    return reports.user_category_duration_share(t.user_app_usage, t.app_info)


def installed_vs_used(spark: SparkSession, root: str) -> DataFrame:
    """Installed apps against used apps, per user."""
    t = _t(spark, root)
    return reports.installed_vs_used(t.user_app_actived, t.user_app_usage)


def uncatalogued_app_usage(spark: SparkSession, root: str) -> DataFrame:
    """Used apps missing from the catalog, with their reach."""
    t = _t(spark, root)
    return reports.uncatalogued_app_usage(t.user_app_usage, t.user_app_actived, t.app_info)


def category_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Users holding installed apps of both categories, per pair."""
    t = _t(spark, root)
    return reports.category_cooccurrence(t.user_app_actived, t.app_info)


def category_install_reach(spark: SparkSession, root: str) -> DataFrame:
    """Installing users and apps per category."""
    t = _t(spark, root)
    return reports.category_install_reach(t.user_app_actived, t.app_info)


def device_model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Users, memory, storage and mean age group per phone model."""
    t = _t(spark, root)
    return reports.device_model_summary(t.user_basic_info, t.age_train)


def top_users_per_city(spark: SparkSession, root: str) -> DataFrame:
    """The three heaviest app users of each city."""
    t = _t(spark, root)
    return reports.top_users_per_city(t.user_basic_info, t.user_app_usage, 3)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Training users and share per age group."""
    return reports.label_distribution(_t(spark, root).age_train)


def behavior_summary_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean behaviour counters per age group."""
    t = _t(spark, root)
    return reports.behavior_summary_by_age(t.age_train, t.user_behavior_info)


def city_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How each city's training users spread over the age groups."""
    t = _t(spark, root)
    return reports.city_age_distribution(t.age_train, t.user_basic_info)


def weighted_f1_city_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Error and weighted F1 of the city-majority baseline."""
    t = _t(spark, root)
    return reports.weighted_f1_city_baseline(t.age_train, t.user_basic_info)


def category_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Users, records and seconds per app category and calendar day."""
    t = _t(spark, root)
    return reports.category_daily_trend(t.user_app_usage, t.app_info)


def memory_size_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Training users per age group and device memory sizes."""
    t = _t(spark, root)
    return reports.memory_size_age_distribution(t.age_train, t.user_basic_info)


def app_category_age_lift(spark: SparkSession, root: str) -> DataFrame:
    """How much more (or less) each age group uses each app category."""
    t = _t(spark, root)
    return reports.app_category_age_lift(t.age_train, t.user_app_usage, t.app_info)


def user_weekday_usage(spark: SparkSession, root: str) -> DataFrame:
    """Records and seconds per user on weekdays and on weekends."""
    return reports.user_weekday_usage(_t(spark, root).user_app_usage)


def user_hourly_usage(spark: SparkSession, root: str) -> DataFrame:
    """App launches and seconds of use per user and hour of day."""
    return launches.user_hourly_usage(_t(spark, root).user_app_launch)


def phone_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's app launches joined into sessions of continuous phone use."""
    return launches.phone_sessions(_t(spark, root).user_app_launch)


def app_switches(spark: SparkSession, root: str) -> DataFrame:
    """Which app people open right after which, within one phone session."""
    return launches.app_switches(_t(spark, root).user_app_launch)


def apps_used_together(spark: SparkSession, root: str) -> DataFrame:
    """Apps that run at the same time on one phone."""
    return launches.apps_used_together(_t(spark, root).user_app_launch)


def launches_with_last_usage(spark: SparkSession, root: str) -> DataFrame:
    """Each app launch with what the usage log last knew of its user before that day."""
    t = _t(spark, root)
    return launches.launches_with_last_usage(t.user_app_launch, t.user_app_usage)


def usage_cube(spark: SparkSession, root: str) -> DataFrame:
    """Usage by age group, category and day, with all subtotals."""
    t = _t(spark, root)
    return reports.usage_cube(t.age_train, t.user_app_usage, t.app_info)


# Data quality and ingestion -------------------------------------------------

def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the seven input tables."""
    t = _t(spark, root)
    return profiling.table_shapes({n: t.get(n) for n in TABLES})


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Non-missing counts and gaps per column of four raw tables."""
    t = _t(spark, root)
    return profiling.missing_value_report({n: t.get(n) for n in PROFILED_TABLES})


def first_rows_by_uid(spark: SparkSession, root: str) -> DataFrame:
    """The first five device rows in user-id order."""
    return profiling.first_rows_by_key(_t(spark, root).user_basic_info, 5)


def usage_date_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct use_date text with its form, day, records and users."""
    return profiling.usage_date_quality(_t(spark, root).user_app_usage)


def split_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many training and test users each side table covers."""
    t = _t(spark, root)
    return profiling.split_coverage({n: t.get(n) for n in TABLES})


def orphan_user_rows(spark: SparkSession, root: str) -> DataFrame:
    """Side-table users in neither split, with their rows."""
    t = _t(spark, root)
    return profiling.orphan_user_rows({n: t.get(n) for n in TABLES})


def duplicate_user_keys(spark: SparkSession, root: str) -> DataFrame:
    """Users with several rows in a per-user table."""
    t = _t(spark, root)
    return profiling.duplicate_user_keys({n: t.get(n) for n in PER_USER_TABLES})


def usage_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated usage records with their number of copies."""
    return profiling.usage_duplicate_report(_t(spark, root).user_app_usage)


def dedup_usage_log(spark: SparkSession, root: str) -> DataFrame:
    """The usage log without exact repeats, written as a table and read back;
    the rows read and removed are logged."""
    result = ingest.dedup_usage_log(_t(spark, root).user_app_usage,
                                    saved_table_base(spark, "dedup_usage_log", root))
    _log.info("dedup_usage_log path=%s read=%d removed=%d", result.path, result.read, result.removed)
    return result.table


def ingest_usage_log(spark: SparkSession, root: str) -> DataFrame:
    """Valid usage records typed by the declared schema; the rest is
    quarantined with a reason, and the counts are logged."""
    result = ingest.ingest_usage_log(_t(spark, root).user_app_usage,
                                     saved_table_base(spark, "ingested_usage_log", root))
    _log.info("ingest_usage_log path=%s read=%d kept=%d quarantined=%d",
              result.path, result.read, result.kept, result.quarantined)
    return result.valid


def ingest_basic_info(spark: SparkSession, root: str) -> DataFrame:
    """The device table typed by its declared schema, written and read back."""
    return ingest.ingest_basic_info(_t(spark, root).user_basic_info,
                                    saved_table_base(spark, "ingested_basic_info", root))


def load_raw_csv_tables(spark: SparkSession, exports: str) -> DataFrame:
    """The seven raw CSV exports in the folder ``exports`` loaded into typed
    tables, summarised per column. The folder of the loaded tables, which all
    other jobs can read, and the records set aside are logged."""
    loaded = raw_exports.load_exports(spark, exports, f"{work_root(spark)}/demographix/raw_exports")
    _log.info("load_raw_csv_tables folder=%s rejected=%s", loaded.folder, loaded.rejected)
    return raw_exports.column_summary(spark, loaded)


# Sketches -------------------------------------------------------------------

def approx_app_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per used app."""
    return sketches.approx_app_reach(_t(spark, root).user_app_usage)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration quantiles per app category."""
    t = _t(spark, root)
    return sketches.approx_duration_quantiles(t.user_app_usage, t.app_info)


def approx_usage_profile_counts(spark: SparkSession, root: str) -> DataFrame:
    """The profile's count features with estimated distinct counts."""
    return sketches.approx_usage_profile_counts(_t(spark, root).user_app_usage)


def app_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Apps holding at least one percent of all usage records."""
    return sketches.app_heavy_hitters(_t(spark, root).user_app_usage, 0.01)




# Models ---------------------------------------------------------------------

def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Training users dealt to four folds keeping each age group's share."""
    params = model.BoostingParams()
    return model.stratified_folds(user_labels(_t(spark, root).age_train), params.folds, params.seed)


def cv_fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows, kept round, weighted F1 and error of each fold model."""
    _, cv = model.cross_validated(spark, root)
    return model.fold_metrics(cv)


def age_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Which age groups the fold models mistake for which, on held-out users."""
    _, cv = model.cross_validated(spark, root)
    return model.confusion_matrix(cv)


def fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every fold model's age group for every test user."""
    plan, cv = model.cross_validated(spark, root)
    return model.fold_predictions(cv, plan)


def test_class_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per test user and fold model, a probability for each age group."""
    plan, cv = model.cross_validated(spark, root)
    return model.test_class_scores(cv, plan)


def fold_training_curve(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error and loss after each round of every fold."""
    _, cv = model.cross_validated(spark, root)
    return model.training_curve(cv)


def train_age_model(spark: SparkSession, root: str) -> DataFrame:
    """A model trained on all labelled users and saved: its rounds, its path and
    what each feature adds to it."""
    _, cv = model.cross_validated(spark, root, others=[model.ALL_USERS])
    return model.full_model_summary(cv, saved_table_base(spark, "age_model", root))


def tune_age_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out scores for each share of features that a tree may use; the model
    of all labelled users with the best share is saved."""
    _, cv = model.cross_validated(spark, root, others=model.tuning_fits())
    return model.tune_features(cv, saved_table_base(spark, "tuned_age_model", root))


def model_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """How far the held-out score falls when one feature is scrambled."""
    _, cv = model.cross_validated(spark, root)
    return model.feature_importance(cv)


def age_scores_from_apps(spark: SparkSession, root: str) -> DataFrame:
    """A score per user and age group from installed apps alone, out of sample
    for training users."""
    t = _t(spark, root)
    return app_scores.age_scores_from_apps(t.age_train, t.age_test, t.user_app_actived)


def predict_age_groups(spark: SparkSession, root: str) -> DataFrame:
    """From the seven tables to one voted age group per test user.

    The fold metrics are saved as a table and logged, the labels are written
    as a CSV folder with an ``id,label`` header, and the labels are returned
    as read back from it.
    """
    plan, cv = model.cross_validated(spark, root)
    base = saved_table_base(spark, "predictions", root)
    metrics_path = write_version(model.fold_metrics(cv), f"{base}/fold_metrics")
    _log.info("fold metrics saved to %s", metrics_path)
    folder = csv_io.csv_sink(model.voted_labels(cv, plan), f"{base}/labels", header=True)
    return (spark.read.options(**csv_io.EXACT_TEXT).option("header", "true")
            .schema("id BIGINT, label INT").csv(folder))


# Streams --------------------------------------------------------------------

# A pattern that finds the table both as one file and as a folder of part files.
USAGE_TABLE = "user_app_usage.parque[t]"


def usage_category_stream(spark: SparkSession, root: str) -> DataFrame:
    """The usage log read as a stream and enriched with catalog categories."""
    base = stream_base(spark, "usage_category_stream", root)
    source = streams.usage_source(spark, f"{root}/{USAGE_TABLE}")
    return streams.usage_category_stream(source, _t(spark, root).app_info, f"{base}/output",
                                         f"{base}/checkpoint")


def daily_usage_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-day usage totals maintained while the log streams in."""
    base = stream_base(spark, "daily_usage_stream", root)
    return streams.daily_usage_stream(streams.usage_source(spark, f"{root}/{USAGE_TABLE}"), base)


def usage_profile_stream(spark: SparkSession, root: str) -> DataFrame:
    """The usage profile kept up to date while the log streams in."""
    base = stream_base(spark, "usage_profile_stream", root)
    source = streams.usage_source(spark, f"{root}/{USAGE_TABLE}")
    return streams.usage_profile_stream(source, _t(spark, root).app_info, base)


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Active users of each day and over the last 7 and 28 days; a rerun reads
    only new files of the log."""
    source = streams.usage_source(spark, f"{root}/{USAGE_TABLE}")
    return streams.rolling_active_users(source, stream_base(spark, "rolling_active_users", root))
