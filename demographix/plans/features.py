"""The 33-feature tables for training and test users.

Per user: the cleaned device profile (11 columns), the eight behaviour
counters, the thirteen usage features and the installed-app count. The five
text columns are coded with dictionaries fitted on the training users only and
applied unchanged to the test users. A user missing from a side table gets 0
there after the final fill, not a mean or 'other'.

Every side table is reduced to one row per uid before it is joined, so the
left joins never multiply users; all joins are keyed by uid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demographix.functions.columns import stringify_category, token_count
from demographix.operators.cleaning import clean_basic_info, fill_zero
from demographix.operators.encoding import dictionary_decode, dictionary_encode, dictionary_fit, long_values
from demographix.operators.joins import left_join_features
from demographix.operators.rows import smallest_row_per_key, user_labels
from demographix.plans.usage_profile import PROFILE_COLUMNS, usage_profile
from demographix.schemas import BEHAVIOR_COLUMNS, CODED_COLUMNS
from demographix.sources.csv_io import csv_scan_header
from demographix.sources.storage import materialize_table, saved_table_base
from demographix.sources.tables import Tables

BASIC_COLUMNS = ("gender", "city", "prodName", "ramCapacity", "ramLeftRation",
                 "romCapacity", "romLeftRation", "color", "ct", "carrier", "os")

FEATURE_COLUMNS = BASIC_COLUMNS + BEHAVIOR_COLUMNS + PROFILE_COLUMNS + ("app_cnt",)

_TYPES = {
    "uid": "bigint", "age_group": "int", "gender": "int",
    "city": "int", "prodName": "int", "color": "int", "ct": "int", "carrier": "int",
    "ramCapacity": "double", "ramLeftRation": "double", "romCapacity": "double",
    "romLeftRation": "double", "os": "double", "bootTimes": "bigint",
    "AFuncTimes": "double", "BFuncTimes": "double", "CFuncTimes": "double",
    "DFuncTimes": "double", "EFuncTimes": "double", "FFuncTimes": "double",
    "FFuncSum": "double", "usage_cnt": "bigint", "usage_appid_cnt": "bigint",
    "usage_date_cnt": "bigint", "duration_mean": "double", "duration_max": "double",
    "duration_std": "double", "times_mean": "double", "times_max": "bigint",
    "times_std": "double", "category_cnt": "bigint", "most_time_category": "int",
    "peak_times": "bigint", "most_duration_category": "int", "app_cnt": "bigint",
}


def installed_app_counts(actived: DataFrame) -> DataFrame:
    """(uid, app_cnt) for every row: pieces of the list as written, 0 if null."""
    return actived.select("uid", token_count("appId").alias("app_cnt"))


def profile_texts(users: DataFrame, basic_clean: DataFrame) -> DataFrame:
    """(uid, city, prodName, color, carrier, ct) as texts, 'nan' when missing.

    A user without a device row gets 'nan' in every column.
    """
    joined = users.select("uid").join(basic_clean, "uid", "left")
    return joined.select("uid", *[stringify_category(c).alias(c) for c in CODED_COLUMNS])


def read_usage_profile_csv(spark: SparkSession, folder: str) -> DataFrame:
    """A usage profile saved as CSV with a header line in every file.

    Names and types come from the files, so the columns may be in any order; an
    empty field is null. Whole numbers take the profile's own types.
    """
    found = csv_scan_header(spark, folder)
    return found.select(*[F.col(c).cast(_TYPES[c]).alias(c) for c in ("uid", *PROFILE_COLUMNS)])


class FeaturePlan:
    """Builds and shares the intermediate tables of the feature tables.

    With ``save_base`` set, the cleaned device table, the usage profile, the
    per-user behaviour and installed-app counts and the fitted dictionaries are
    saved there once and reused by later runs.
    """

    def __init__(self, tables: Tables, save_base: str | None = None):
        self.t = tables
        self.save_base = save_base
        self._cache: dict[str, DataFrame] = {}

    def _saved(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            if self.save_base:
                self._cache[name] = materialize_table(
                    self.t.spark, f"{self.save_base}/{name}", build)
            else:
                self._cache[name] = build()
        return self._cache[name]

    def basic_clean(self) -> DataFrame:
        return self._saved("clean_basic_info", lambda: clean_basic_info(self.t.user_basic_info))

    def usage_profile(self) -> DataFrame:
        return self._saved("usage_profile",
                           lambda: usage_profile(self.t.user_app_usage, self.t.app_info))

    def behavior(self) -> DataFrame:
        return self._saved("behavior", lambda: smallest_row_per_key(self.t.user_behavior_info, "uid"))

    def app_counts(self) -> DataFrame:
        return self._saved("app_counts", lambda: installed_app_counts(
            smallest_row_per_key(self.t.user_app_actived, "uid")))

    def train_users(self) -> DataFrame:
        return user_labels(self.t.age_train)

    def test_users(self) -> DataFrame:
        return self.t.age_test.where(F.col("uid").isNotNull()).select("uid").distinct()

    def dictionary(self) -> DataFrame:
        """Code dictionaries of the five text columns, fitted on training users."""
        return self._saved("profile_dictionaries", lambda: dictionary_fit(
            profile_texts(self.train_users(), self.basic_clean()), CODED_COLUMNS, base=1))

    def _features(self, users: DataFrame, with_label: bool) -> DataFrame:
        joined = left_join_features(
            users, [self.basic_clean(), self.behavior(), self.usage_profile(), self.app_counts()])
        texts = joined.withColumns({c: stringify_category(c) for c in CODED_COLUMNS})
        coded = dictionary_encode(texts, self.dictionary(), CODED_COLUMNS, unseen=0)
        head = ["uid", "age_group"] if with_label else ["uid"]
        ordered = coded.select(*[F.col(c).cast(_TYPES[c]).alias(c) for c in head + list(FEATURE_COLUMNS)])
        return fill_zero(ordered)

    def train_table(self) -> DataFrame:
        return self._features(self.train_users(), with_label=True)

    def test_table(self) -> DataFrame:
        return self._features(self.test_users(), with_label=False)


def feature_plan(spark: SparkSession, root: str, save: bool = True) -> FeaturePlan:
    base = saved_table_base(spark, "features", root) if save else None
    return FeaturePlan(Tables(spark, root), base)


def decode_profile_codes(test_table: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(uid, five texts) of coded rows; the unseen code 0 gives null."""
    coded = test_table.select("uid", *CODED_COLUMNS)
    return dictionary_decode(coded, dictionary, CODED_COLUMNS)


def unseen_test_categories(plan: FeaturePlan) -> DataFrame:
    """(column_name, value, users): texts of test users that no training user has."""
    test = long_values(profile_texts(plan.test_users(), plan.basic_clean()), CODED_COLUMNS)
    train = long_values(profile_texts(plan.train_users(), plan.basic_clean()), CODED_COLUMNS)
    seen = train.select("column_name", "value").distinct()
    unseen = test.join(seen, ["column_name", "value"], "left_anti")
    return unseen.groupBy("column_name", "value").agg(F.count_distinct("uid").alias("users"))


def assemble_feature_vectors(train_table: DataFrame) -> DataFrame:
    """(uid, age_group, features): the 33 features as one array of doubles."""
    return train_table.select(
        "uid", "age_group",
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"))
