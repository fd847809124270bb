"""Exact duplicates, found through an extendible-hash index on shared files.

Texts are equal when they are identical after every run of white space
(``\\x20``, ``\\x09-\\x0D``) becomes one space.  The index holds one entry for
each 64-bit key, spread over buckets by the key's leading bits.  While a
bucket has more entries than its capacity, the directory looks at one more
bit and the bucket splits.  Each bucket is one key range and one file, whose
owner task reads it again.  Rows that share a key are then compared byte by
byte with the first text of the key; other texts under the same key are
chained behind it.  Everything runs on built-in functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blackspot.session import checkpoint_dir

BUCKET_ENTRIES = 1 << 16
#: Leading bits counted in one pass; a bucket that needs more gets another.
BITS_A_PASS = 12


def normalised(text: str = "text"):
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _leading(bits: int):
    return F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")


def directory(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> list[tuple[int, int]]:
    """Buckets as (depth, leading bits) that cover all keys, in key order.

    Starts with one bucket and splits each that holds more than ``capacity``
    entries.  Its length follows the number of entries over the capacity.
    """
    done, open_ = [], [(0, 0)]
    while open_:
        depth = open_[0][0] + BITS_A_PASS
        inside = F.col("part").isin([b for _, b in open_])
        counts = {r["fine"]: r["count"] for r in
                  entries.select(_leading(open_[0][0]).alias("part"), _leading(depth).alias("fine"))
                  .filter(inside).groupBy("fine").count().collect()}
        deeper = []
        while open_:
            d, bits = open_.pop()
            low, high = bits << (depth - d), (bits + 1) << (depth - d)
            held = sum(counts.get(i, 0) for i in range(low, high))
            if held <= capacity:
                done.append((d, bits))
            elif d == depth:
                deeper.append((d, bits))
            else:
                open_ += [(d + 1, 2 * bits), (d + 1, 2 * bits + 1)]
        open_ = deeper
    return sorted(done, key=lambda b: b[1] << (64 - b[0]))


def write_index(rows: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Index of ``rows`` (doc_id, key): key, first_id, rows; one file a bucket."""
    spark = rows.sparkSession
    entries = (rows.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
               .checkpoint())
    buckets = directory(entries, capacity)
    depth = max(d for d, _ in buckets)
    slots = spark.createDataFrame(
        [(d, b, i) for i, (d, b) in enumerate(buckets)], "depth int, bits long, bucket int")
    if depth:
        held = None
        for d in sorted({d for d, _ in buckets}):
            own = (entries.withColumn("bits", _leading(d))
                   .join(slots.filter(F.col("depth") == d).select("bits", "bucket"), "bits"))
            held = own if held is None else held.union(own)
    else:
        held = entries.withColumn("bucket", F.lit(0))
    path = f"{checkpoint_dir(spark)}/text-index-{uuid.uuid4().hex}"
    (held.select("bucket", "key", "first_id", "rows").repartition("bucket").sortWithinPartitions("bucket", "key")
     .write.partitionBy("bucket").parquet(path))
    return spark.read.schema("key long, first_id long, rows long, bucket int").parquet(path)


def exact_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """For every document the copy that stays.

    ``docs`` needs doc_id and text; a null text counts as empty.  Of equal
    texts the smallest doc_id stays (null ids come last; rows that repeat id
    and text are the same document).  Returns doc_id, keep_id, group_size,
    kept and text_sha256 (of the normalised text), one row for each input row.
    """
    checkpoint_dir(docs.sparkSession)
    texts = (docs.select("doc_id", normalised().alias("body"))
             .withColumn("key", F.xxhash64("body")))
    rows = texts.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256")).checkpoint()
    index = write_index(rows.select("doc_id", "key"), capacity)

    # Compare the bytes of rows under one key with the key's first text.
    shared = index.filter("rows > 1").select("key", "first_id")
    alike = texts.join(shared, "key").checkpoint()
    heads = (alike.filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
             .groupBy("key").agg(F.min("body").alias("head")))
    others = alike.join(heads, "key").filter("body <> head").select("doc_id", "key", "body")
    # Texts chained behind the first one, each with its own copies.
    chained = (others.groupBy("key", "body")
               .agg(F.min("doc_id").alias("chain_id"), F.count("*").alias("chain_rows"))
               .select("key", F.sha2("body", 256).alias("text_sha256"), "chain_id", "chain_rows")
               .checkpoint())
    moved = chained.groupBy("key").agg(F.sum("chain_rows").alias("moved"))
    return (rows.join(index.select("key", "first_id", "rows").join(moved, "key", "left"), "key")
            .join(chained, ["key", "text_sha256"], "left")
            .select("doc_id", F.when(F.col("chain_rows").isNull(), F.col("first_id"))
                    .otherwise(F.col("chain_id")).alias("keep_id"),
                    F.coalesce("chain_rows", F.col("rows") - F.coalesce("moved", F.lit(0)))
                    .alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept."""
    def row(sha: str):
        return F.concat_ws(" ", sha, F.col("doc_id").cast("string")).alias("_row")

    kept = exact_copies(docs).filter("kept").select(row("text_sha256")).distinct()
    own = docs.withColumn("_sha", F.sha2(normalised(), 256)).select(*docs.columns, row("_sha"))
    # The join has dealt the rows by ``_row``, so the texts aren't shuffled again.
    one = Window.partitionBy("_row").orderBy("_row")
    return (own.join(kept, "_row").withColumn("_n", F.row_number().over(one)).filter("_n = 1")
            .select(*docs.columns))
