"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The delimiter of installed-app lists. Spark's split takes a regular
# expression; '#' has no special meaning there, so it splits literally.
LIST_DELIMITER = "#"

# Texts that stand for a missing or unseen profile value in coded columns.
MISSING_TEXT = "nan"
FILLED_TEXT = "other"
BLANK_CATEGORY = " "

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SLASH_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes null; every other text, ' ' included, is kept."""
    c = _col(c)
    return F.when(c != "", c)


def has_text(c: str | Column) -> Column:
    """Neither null nor empty, written so that Parquet scans can push it down."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def is_missing_text(c: str | Column) -> Column:
    c = _col(c)
    return c.isNull() | (c == "")


def nan_to_null(c: str | Column) -> Column:
    """A NaN double becomes null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_present_number(c: str | Column) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def fill_text(c: str | Column, value: str) -> Column:
    """Missing text (null or empty) becomes ``value``."""
    c = _col(c)
    return F.when(is_missing_text(c), F.lit(value)).otherwise(c)


def date_form(c: str | Column) -> Column:
    """'missing', 'iso' (YYYY-MM-DD), 'slash' (YYYY/MM/DD) or 'other'.

    A text only has the iso or slash form when it is a real calendar date.
    """
    c = _col(c)
    day = calendar_date(c)
    return (F.when(is_missing_text(c), F.lit("missing"))
            .when(day.isNotNull() & c.rlike(_ISO_DATE), F.lit("iso"))
            .when(day.isNotNull() & c.rlike(_SLASH_DATE), F.lit("slash"))
            .otherwise(F.lit("other")))


def calendar_date(c: str | Column) -> Column:
    """The DATE written as YYYY-MM-DD or YYYY/MM/DD, else null.

    The text must be exactly ten characters in one of the two forms and name a
    real calendar day (2024-02-30 gives null).
    """
    c = _col(c)
    shaped = (F.length(c) == 10) & (c.rlike(_ISO_DATE) | c.rlike(_SLASH_DATE))
    return F.when(shaped, F.try_to_date(F.regexp_replace(c, "/", "-"), "yyyy-MM-dd"))


def list_pieces(c: str | Column) -> Column:
    """All pieces of a '#'-joined list, empty pieces and repeats included."""
    return F.split(_col(c), LIST_DELIMITER, -1)


def token_count(c: str | Column) -> Column:
    """Number of pieces of a '#'-joined list as written; 0 for a null list.

    'a1##a2' has 3 pieces, 'a1#' has 2 and '' has 1.
    """
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(list_pieces(c))).cast("bigint")


def stringify_category(c: str | Column) -> Column:
    """Text of a profile value, with a missing value as the category 'nan'."""
    c = _col(c)
    return fill_text(c.cast("string"), MISSING_TEXT)


def array_argmax(c: str | Column) -> Column:
    """Zero-based position of the largest element; the first wins a tie."""
    c = _col(c)
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")


def nulls_last_key(*cols: str | Column) -> Column:
    """A struct that orders rows by ``cols`` ascending with nulls last.

    Spark orders a null struct field first, so every column is preceded by its
    null flag (false sorts before true).
    """
    fields = []
    for i, c in enumerate(cols):
        c = _col(c)
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)
