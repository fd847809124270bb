"""Draws documents that resemble a target text collection: importance
resampling over hashed word features.

A feature is a run of words joined by one space, its bucket the CRC-32 of its
UTF-8 bytes modulo the number of buckets.  The distinct words of a batch of
texts, each between two delimiters, make the dictionary of an Aho-Corasick
automaton and carry their CRC and length.  One scan of a text then emits these
payloads in order, and the CRC of a longer run is composed from the payloads of
adjacent words, so no run is ever spelled out.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackspot.operators.ordering import ordered_position
from blackspot.session import checkpoint_dir

#: Texts whose words share one automaton.
ROWS_AT_ONCE = 1_000

# Lower-cases A-Z and turns every ASCII byte but letters and digits into a space.
_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or re.match(rb"[0-9a-z]", bytes([b])) else 32
                for b in range(256))


def _appended(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    """CRCs after the zero bytes that ``table`` stands for."""
    return (table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24])


def _zero_tables(count: int = 40) -> list[np.ndarray]:
    """Tables (byte of the CRC, its value) that append 1, 2, 4, 8, ... zero bytes."""
    byte = np.arange(256, dtype=np.uint32)
    single = byte.copy()
    for _ in range(8):
        single = np.where(single & 1, (single >> 1) ^ np.uint32(0xEDB88320), single >> 1)
    tables = [np.stack([single, byte, byte << 8, byte << 16])]
    while len(tables) < count:
        tables.append(_appended(tables[-1], tables[-1]))
    return tables


_ZEROS = _zero_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two joined byte strings, from the CRC of each and the length of the right one."""
    crc = left.astype(np.uint32)
    for k in range(int(length.max(initial=0)).bit_length()):
        odd = (length >> k) & 1 == 1
        crc[odd] = _appended(crc[odd], _ZEROS[k])
    return crc ^ right


def feature_hashes(texts: list[str | None], longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(CRC-32 of every feature, row of every feature, words of every row).

    Features are all runs of 1 to ``longest`` words; a null text has none.
    """
    import ahocorasick

    spaced = [f" {(t or '').encode().translate(_SPACED).decode()} " for t in texts]
    words = list(set().union(*(t.split(" ") for t in spaced)) - {""})
    found: list[list[int]] = [[]] * len(texts)
    if words:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, word in enumerate(words):
            automaton.add_word(f" {word} ", number)
        automaton.make_automaton()
        found = [[number for _, number in automaton.iter(t)] for t in spaced]
    spelled = [w.encode() for w in words]
    own = np.array([zlib.crc32(w) for w in spelled], np.uint32)
    counts = np.array([len(row) for row in found], np.int64)
    at = np.fromiter((number for row in found for number in row), np.int64, counts.sum())
    row = np.repeat(np.arange(len(texts)), counts)
    crc = own[at]
    hashes, rows = [crc], [row]
    if longest > 1:
        following = np.array([zlib.crc32(b" " + w) for w in spelled], np.uint32)
        length = np.array([len(w) + 1 for w in spelled], np.int64)
        for size in range(2, longest + 1):
            whole = row[:max(len(row) - size + 1, 0)] == row[size - 1:]
            ends = at[size - 1:]
            crc = joined_crc(crc[:len(ends)], following[ends], length[ends])
            hashes.append(crc[whole])
            rows.append(row[size - 1:][whole])
    return np.concatenate(hashes), np.concatenate(rows), counts


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE))


def bucket_counts(texts: DataFrame, buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """Features of all texts in each bucket.  A task adds up its texts; only one row
    for each bucket reaches the driver."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in _parts(batches):
            total += np.bincount(feature_hashes(batch.column("text").to_pylist(), longest)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = (texts.select("text").mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(buckets, np.int64)
    for bucket, n in sums:
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's share of the target to its share
    of the corpus, with one more feature in each bucket; rounded down."""
    n = float(len(corpus))
    ratio = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000.0 * np.log(ratio)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of the features
    rounded down (0 without features), of every document."""
    def run(batches):
        for batch in _parts(batches):
            crc, row, words = feature_hashes(batch.column("text").to_pylist(), longest)
            features = np.bincount(row, minlength=len(words))
            # Sums of small integers are exact in doubles.
            total = np.bincount(row, gains[crc % len(gains)], minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, share: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Every document with its rank in a draw of ``share`` percent of those with at
    least ``least_words`` words; undrawn ones have a null rank.

    ``docs`` needs doc_id and text, ``target`` text.  The score is the weight plus
    a noise that the seed and doc_id decide, so that the highest scores are a
    draw without replacement by weight, and a rerun draws the same.  Ties go to the
    smaller doc_id.  Null and empty texts weigh 0; repeated rows are drawn each on
    their own; a null doc_id has the noise of an empty one.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    checkpoint_dir(docs.sparkSession)
    # Ordering reads its input twice, so the weights are kept first.
    scored = weigh_documents(docs, gains, longest).checkpoint().withColumn("score", F.col("weight") + noise)
    short = F.col("n_words") < least_words
    placed = ordered_position(scored.withColumn("short", short).withColumn("less", -F.col("score")),
                              ["short", "less", "doc_id"])
    drawn = placed.filter("not short").count() * share // 100
    rank = F.when(~F.col("short") & (F.col("position") < drawn), F.col("position") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
