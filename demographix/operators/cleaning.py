"""Cleaning: constant fills, mean imputation and the final zero fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demographix.functions.columns import FILLED_TEXT, fill_text, nan_to_null
from demographix.operators.rows import smallest_row_per_key
from demographix.schemas import MEMORY_COLUMNS


def fill_constant(df: DataFrame, columns: Sequence[str], value: str = FILLED_TEXT) -> DataFrame:
    """Missing text (null or empty) in ``columns`` becomes ``value``; each
    column is filled from itself."""
    return df.withColumns({c: fill_text(c, value) for c in columns})


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Lazy scalar subqueries: the mean of each column's non-null, non-NaN values."""
    return {c: df.select(F.avg(nan_to_null(c))).scalar() for c in columns}


def impute_mean(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """A null or NaN becomes the column's mean over ``fit_on`` (default: ``df``).

    The means are scalar subqueries, planned as one small aggregation each,
    so no statistics travel through the driver and nothing is cross joined.
    A column without any value stays null.
    """
    means = column_means(fit_on if fit_on is not None else df, columns)
    return df.withColumns({c: F.coalesce(nan_to_null(c), means[c]) for c in columns})


def fill_zero(df: DataFrame) -> DataFrame:
    """Every remaining null (and NaN) number becomes 0."""
    return df.fillna(0)


def clean_basic_info(basic: DataFrame) -> DataFrame:
    """The device profile, one row per uid, ready for features.

    Exact repeats count once and a uid with conflicting rows keeps the
    smallest. fontSize is dropped, a missing city or connection type becomes
    'other', and the four memory columns take their mean over the cleaned rows.
    """
    rows = smallest_row_per_key(basic, "uid").drop("fontSize")
    rows = fill_constant(rows, ["city", "ct"])
    return impute_mean(rows, list(MEMORY_COLUMNS))


def fill_missing_city_ct(basic: DataFrame) -> DataFrame:
    """(uid, city, ct) for every row, a missing value as 'other'."""
    return basic.select("uid", fill_text("city", FILLED_TEXT).alias("city"),
                        fill_text("ct", FILLED_TEXT).alias("ct"))


def impute_ram_rom_mean(basic: DataFrame) -> DataFrame:
    """(uid, memory columns) for every row, gaps filled with whole-table means."""
    return impute_mean(basic, list(MEMORY_COLUMNS)).select("uid", *MEMORY_COLUMNS)
