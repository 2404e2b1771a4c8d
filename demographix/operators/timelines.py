"""Running values along each key's rows in time order, however many it has.

A window over one key puts all of its rows into one task, which fails for a key
that holds a large share of the table. Here the rows are dealt out by ranges of
(key, time), each range is worked through on its own, and what came before it is
carried in from the earlier ranges. Only a range's first and last key can go on
in another one, so at most two rows per range are carried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demographix.session import work_root
from demographix.sources.storage import new_version_folder

RANGE = "_range"


def in_time_order(df: DataFrame, key: str, time: str) -> DataFrame:
    """``df`` dealt out by ranges of ``key`` and ``time``, saved and read back,
    with the number of each row's range. Rows equal in both share a range."""
    path = new_version_folder(f"{work_root(df.sparkSession)}/demographix/timelines")
    ranged = df.repartitionByRange(key, time).withColumn(RANGE, F.spark_partition_id())
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def carried(rows: DataFrame, key: str, order: Sequence[str], how: str, value: str, out: str) -> DataFrame:
    """Add ``out``: a running value over the rows of ``key`` in the order of
    ``order``, which starts with the time that ``rows`` is ranged by.

    ``how`` is ``max`` or ``last`` for the largest or latest non-null ``value``
    of all rows before this one, or ``sum`` for the sum up to and with this row.
    """
    ordered = F.struct(*order)
    running, total = {
        "max": (F.max, F.max(value)), "sum": (F.sum, F.sum(value)),
        "last": (lambda c: F.last(c, ignorenulls=True), F.max_by(value, F.when(F.col(value).isNotNull(), ordered)))}[how]
    inside = Window.partitionBy(RANGE, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if how == "sum" else -1)
    # One row per range, then at most two per range.
    borders = rows.groupBy(RANGE).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    open_keys = rows.join(F.broadcast(borders), RANGE).where(F.col(key).isin(F.col("_first"), F.col("_last")))
    earlier = Window.partitionBy(key).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    brought = (open_keys.groupBy(RANGE, key).agg(total.alias("_total"))
               .select(RANGE, key, running("_total").over(earlier).alias("_brought")).where("_brought IS NOT NULL"))
    together = {"max": F.greatest(out, "_brought"), "last": F.coalesce(out, "_brought"),
                "sum": F.col(out) + F.coalesce("_brought", F.lit(0))}[how]
    return (rows.withColumn(out, running(value).over(inside)).join(F.broadcast(brought), [RANGE, key], "left")
            .withColumn(out, together).drop("_brought"))
