"""Order statistics without a global window.

A window ordered over a whole table runs in one task.  These helpers
range-partition on the order key instead (Spark samples the key to balance
the ranges, and the row key breaks ties, so a hot value is split too), work
within each partition, and add per-partition offsets from a table with one
row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blackspot.session import checkpoint_dir


def _numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, with the partition in
    ``_p`` and the row's index within it in ``_i``; checkpointed so every
    later use sees the same numbering."""
    checkpoint_dir(df.sparkSession)
    mid = F.monotonically_increasing_id()
    numbered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_mid", mid))
    numbered = numbered.checkpoint(eager=True)
    return (numbered.withColumn("_p", F.shiftright(F.col("_mid"), 33))
            .withColumn("_i", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_mid"))


def _offsets(numbered: DataFrame, weight: str | None) -> DataFrame:
    """Exclusive running total per partition (one row per partition)."""
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    per = numbered.groupBy("_p").agg(amount.alias("_n"))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    return per.select("_p", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))


def ordered_position(df: DataFrame, order: list[str] | tuple[str, ...],
                     name: str = "position") -> DataFrame:
    """Each row's 0-based position in ``order`` (a unique key)."""
    order = list(order)
    numbered = _numbered(df, order)
    off = _offsets(numbered, None)
    return (numbered.join(F.broadcast(off), "_p")
            .withColumn(name, (F.col("_off") + F.col("_i")).cast("long"))
            .drop("_p", "_i", "_off"))


def count_below(df: DataFrame, value: str, name: str = "below") -> DataFrame:
    """For each row, the number of rows with a strictly smaller ``value``.

    Rows are first counted per distinct value; the running count over the
    distinct values is computed partition-wise (``_numbered``), with a
    window per range partition for the within-partition part.
    """
    per = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    numbered = _numbered(per, [value])
    off = _offsets(numbered, "_c")
    w = Window.partitionBy("_p").orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
    below = (numbered.withColumn("_in", F.coalesce(F.sum("_c").over(w), F.lit(0)))
             .join(F.broadcast(off), "_p")
             .select(value, (F.col("_off") + F.col("_in")).cast("long").alias(name)))
    return df.join(below, value)


def rank_fraction(df: DataFrame, value: str, name: str = "pct_rank") -> DataFrame:
    """Fraction of rows with a strictly smaller ``value`` (0 for the least)."""
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return (count_below(df, value, "_below").crossJoin(F.broadcast(total))
            .withColumn(name, F.col("_below") / F.col("_total"))
            .drop("_below", "_total"))
