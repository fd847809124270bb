"""Repeatable exact-size samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def sample_exact(df: DataFrame, n: int, seed: int = 42,
                 key: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Exactly min(n, rows) distinct rows, without replacement.

    Rows are ranked by a seeded hash of their key and the n smallest kept:
    the same input, n and seed give the same rows under any partitioning,
    and a row's chance does not depend on its other values.  Sort + limit
    plans as TakeOrderedAndProject (per-partition top-n, one merge of at most
    n rows per partition), so nothing but the sample reaches one task.
    """
    h = F.xxhash64(*[F.col(k) for k in key], F.lit(seed))
    return (df.withColumn("_h", h).orderBy("_h", *key).limit(n).drop("_h"))


def sample_fraction(df: DataFrame, fraction: float, seed: int = 42,
                    key: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """A Bernoulli sample by seeded hash of the key (repeatable)."""
    u = (F.xxhash64(*[F.col(k) for k in key], F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / float(1 << 53))
    return df.filter(u < F.lit(fraction))
