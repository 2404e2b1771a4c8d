"""Ranking without funnelling a whole group through one task.

``Window.partitionBy(g).orderBy(x)`` sends every row of a group to a single
task, which breaks down when one group (an age group, a column of a
dictionary) holds a large share of the rows. ``running_totals`` instead
range-partitions the rows by (group, order) into a table written once, sums up
inside each range partition, and adds the totals of the earlier range
partitions of the same group, taken from a small (partition, group) table. Row
numbers are running totals of ones. Rows and totals come from the same written copy, as a second shuffle
could draw other range bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demographix.session import work_root
from demographix.sources.storage import new_version_folder

_PART = "_rank_part"


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    totals: dict[str, str | Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add, per entry of ``totals``, the sum of its column over the rows of the
    group up to and including each row, in ``order_cols`` order.

    ``order_cols`` must order the rows of a group totally (add a unique
    column as the last key), otherwise the order of ties is arbitrary.
    ``group_cols`` should have few distinct values: the offset table has one
    row per range partition and group.
    """
    spark = df.sparkSession
    groups = list(group_cols)
    order = _as_cols(order_cols)
    ranges = [*_as_cols(groups), *order]
    parts = df.repartitionByRange(num_partitions, *ranges) if num_partitions else df.repartitionByRange(*ranges)
    path = new_version_folder(f"{work_root(spark)}/demographix/ranked")
    parts = parts.withColumn(_PART, F.spark_partition_id())
    parts.write.parquet(path)
    ranged = spark.read.schema(parts.schema).parquet(path)
    columns = dict(zip(totals, _as_cols(list(totals.values()))))
    up_to_here = (Window.partitionBy(_PART, *groups).orderBy(*order)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = ranged.withColumns({out: F.sum(c).over(up_to_here) for out, c in columns.items()})
    earlier = (Window.partitionBy(*groups).orderBy(_PART)
               .rowsBetween(Window.unboundedPreceding, -1))
    sums = ranged.groupBy(_PART, *groups).agg(*[F.sum(c).alias(f"_o_{out}") for out, c in columns.items()])
    offsets = sums.select(F.col(_PART).alias("_o_part"), *[F.col(g).alias(f"_g_{g}") for g in groups],
                          *[F.coalesce(F.sum(f"_o_{out}").over(earlier), F.lit(0)).alias(f"_o_{out}") for out in columns])
    # The offset table has one row per (range partition, group): bounded by
    # the partition count times the (few) groups, so it is broadcast.
    # Group keys may be null, so they are matched null-safely.
    cond = [inside[_PART] == offsets["_o_part"]] + [
        inside[g].eqNullSafe(offsets[f"_g_{g}"]) for g in groups]
    return (inside.join(F.broadcast(offsets), cond, "inner")
            .withColumns({out: F.col(out) + F.col(f"_o_{out}") for out in columns})
            .drop(_PART, *offsets.columns))


def group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out_col: str = "rank",
    base: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of each group from ``base`` in ``order_cols`` order,
    which must be total (see ``running_totals``)."""
    counted = running_totals(df, group_cols, order_cols, {out_col: F.lit(1)}, num_partitions)
    return counted.withColumn(out_col, (F.col(out_col) + (base - 1)).cast("long"))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    Spark plans ``row_number() <= k`` as a partial per-partition limit before
    the shuffle and a final one after it, so a large group ships at most ``k``
    rows per map task.
    """
    window = Window.partitionBy(*group_cols).orderBy(*_as_cols(order_cols))
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= k))
