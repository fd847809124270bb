"""Mix sources to target weights by balanced sampling with the cube method.

A source's target over its size is how often the mix takes each of its
documents: a whole number of times, plus once more with the fraction as
inclusion probability.  The flight phase moves these probabilities along
directions that change neither the expected number of documents nor the
expected number of words, until each is 0 or 1.  It runs on bounded blocks of
a source at once.  Each block leaves at most two fractions; those meet in
new, far fewer blocks, until a source has one block.  Landing then gives up
the document count first and the word count last.

One document stays to be rounded by a draw, often one of the longest.  So the
documents longer than twice their source's median are settled first.  The
others' probabilities make up for the words those are off, and the draw is then
about a document of at most twice the median.  Only where the others hold too few
words to make up for a long one does a source stay further off.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blackspot.session import checkpoint_dir

BLOCK_ROWS = 5_000
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words in the mix over words in all sources, and the most often a source is used.
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0

_NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Target words of every source: source, rows, source_size, target.

    Targets are in proportion to the weights, but none is above ``most`` times
    its source's size; the excess goes to the others by weight.  Sources
    fill up in the order of their limit over their weight, so running sums
    over that order (one row a source) give the level at which the total fits.
    """
    per = (sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size")))
    place = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(place) - 1) % len(weights) + 1).cast("int"))
    per = (per.withColumn("weight", weight.cast("double"))
           .withColumn("cap", F.col("source_size") * F.lit(float(most)))
           .withColumn("fills_at", F.col("cap") / F.col("weight")))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_ = Window.partitionBy()
    level = ((F.sum("source_size").over(all_) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    per = per.withColumn("level", level)
    # The first source that the level doesn't fill sets the level of all after it.
    final = F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "source", "level"))).over(all_)
    return per.withColumn("at", final["level"]).select(
        "source", "rows", "source_size",
        F.when(F.col("at").isNull() | (F.col("fills_at") <= F.col("at")), F.col("cap"))
        .otherwise(F.col("weight") * F.col("at")).alias("target"))


def _flight(size: list[float], p: list[float], draw: np.ndarray, words_only: bool = False) -> None:
    """Round the probabilities ``p`` in place; at most two (one) stay between 0 and 1."""
    hold: list[int] = []
    step, least = 0, 1 if words_only else 2
    for i in range(len(p)):
        if not _NEAR < p[i] < 1 - _NEAR:
            continue
        hold.append(i)
        if len(hold) <= least:
            continue
        s = [size[k] for k in hold]
        if words_only:
            u = [s[1], -s[0]] if s[0] or s[1] else [1.0, 0.0]
        else:
            u = [s[1] - s[2], s[2] - s[0], s[0] - s[1]]
            if not any(u):
                u = [1.0, -1.0, 0.0]
        up = min((1 - p[k]) / x if x > 0 else -p[k] / x for k, x in zip(hold, u) if x)
        down = min(p[k] / x if x > 0 else (p[k] - 1) / x for k, x in zip(hold, u) if x)
        move = up if draw[step % len(draw)] * (up + down) < down else -down
        step += 1
        for k, x in zip(hold, u):
            p[k] += move * x
            if p[k] < _NEAR or p[k] > 1 - _NEAR:
                p[k] = float(round(p[k]))
        hold = [k for k in hold if 0 < p[k] < 1]


def _round_block(seed: int, last: bool):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "lot", "doc_id"], ascending=[False, True, True], kind="stable")
        rng = np.random.default_rng([seed, len(block), int(block["size"].sum())])
        draw, size, p = rng.random(len(block) + 1), block["size"].astype(float).tolist(), block["p"].tolist()
        _flight(size, p, draw)
        if last:
            _flight(size, p, rng.random(4), words_only=True)
            p = [float(rng.random() < x) if 0 < x < 1 else x for x in p]
        return block.assign(p=p)
    return run


def _long_sizes(sized: DataFrame) -> DataFrame:
    """For each source (as ``own``) twice its median size, and the words in documents above that."""
    sizes = sized.groupBy(F.col("source").alias("own"), "size").agg(F.count("*").alias("n"))
    per = sizes.groupBy("own").agg(
        (2 * F.percentile("size", F.lit(0.5), F.col("n"))).alias("long_size"),
        F.collect_list(F.struct("size", "n")).alias("sizes"))
    words = F.aggregate(F.filter("sizes", lambda x: x["size"] > F.col("long_size")), F.lit(0).cast("long"),
                        lambda total, x: total + x["size"] * x["n"])
    return per.select("own", "long_size", words.alias("long_words"))


def _rounded(rows: DataFrame, seed: int, block_rows: int) -> DataFrame:
    """``rows`` with each probability ``p`` rounded to 0 or 1, balanced within each source."""
    settled, level = None, 0
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", block long"
    while True:
        per = rows.groupBy(F.col("source").alias("own")).agg(F.ceil(F.count("*") / block_rows).alias("blocks")).checkpoint()
        last = (per.agg(F.max("blocks")).first()[0] or 0) <= 1
        moved = (rows.join(per, F.col("source").eqNullSafe(F.col("own"))).drop("own")
                 .withColumn("block", F.pmod(F.xxhash64("lot", F.lit(level)), F.col("blocks"))).drop("blocks")
                 .groupBy("source", "block").applyInPandas(_round_block(seed + level, last), schema).checkpoint())
        whole = moved if last else moved.filter("p = 0 or p = 1")
        settled = whole if settled is None else settled.union(whole)
        if last:
            return settled
        rows = moved.filter("p > 0 and p < 1").drop("block")
        level += 1


def balanced_mix(docs: DataFrame, seed: int = 7, block_rows: int = BLOCK_ROWS,
                 weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                 most: float = MOST_REPEATS) -> DataFrame:
    """How often the mix takes every document.

    ``docs`` needs doc_id, text and source.  A document's size is its number
    of words; a null text has none.  A null source is a source of its own,
    last in order.  Returns doc_id, size, source_size, target, taken (words,
    repeats counted) and copies, one row for each input row.  The same rows
    and seed give the same mix.
    """
    checkpoint_dir(docs.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", words.alias("size")).checkpoint()
    own = F.col("source").eqNullSafe(F.col("own"))
    per = source_targets(sized, weights, share, most).join(_long_sizes(sized), own).drop("own").checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    per = (per.withColumn("whole", F.floor(rate + _NEAR).cast("int"))
           .withColumn("p", F.greatest(rate - F.col("whole"), F.lit(0.0))))
    rows = (sized.join(per.drop("rows").withColumnRenamed("source", "own"), own).drop("own")
            .withColumn("lot", F.xxhash64("doc_id", "size", F.lit(seed))))
    long = _rounded(rows.filter("size > long_size"), seed, block_rows)

    # The other documents make up for the words that the long ones are off.
    taken = long.groupBy(F.col("source").alias("own")).agg(F.sum(F.col("size") * F.col("p").cast("long")).alias("done"))
    rest = (per.join(taken, own, "left").select(
        F.col("source").alias("own"),
        ((F.col("p") * F.col("source_size") - F.coalesce("done", F.lit(0)))
         / F.nullif(F.col("source_size") - F.col("long_words"), F.lit(0))).alias("left")))
    short = (rows.filter("size <= long_size").join(rest, own)
             .withColumn("p", F.when(F.col("p") > 0, F.least(F.greatest(F.coalesce("left", "p"), F.lit(0.0)), F.lit(1.0)))
                         .otherwise(0.0)).drop("own", "left"))
    copies = F.col("whole") + F.col("p").cast("int")
    return long.union(_rounded(short, seed + 100, block_rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def mixed_rows(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` as the mix has them: each row as often as it is taken.

    Rows that share a doc_id are taken equally often.
    """
    copies = (balanced_mix(docs, seed).filter("copies > 0").groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max("copies").alias("_copies")))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))
