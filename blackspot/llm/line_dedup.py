"""Drop lines that repeat an earlier line, up to a slip in one word.

Lines match when they are equal, or when one letter of one longer word was
replaced, inserted or deleted.  Another word, number or first letter can say
something else, so such lines stay.

Matching lines meet through their deletion neighbourhood.  A line emits the
hash of itself without each word that may hold a slip.  Where two lines share
such a hash, the word left out emits itself without each of its letters, and
equal variants join.  A variant that names the letter's place holds only words
that match each other; one without it links a word to those one letter longer.
Either way the earliest member decides, and no pairs are written out.  The edit
distance of what was found is then verified on the texts.

Most lines have no match.  Two matching lines agree in their first or in
their second half, so only lines that share a half emit anything.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blackspot.llm import hashing
from blackspot.session import checkpoint_dir

#: Words of the shortest line, and letters of the shortest word in it, that may differ by a slip.
#: In a short title or list entry one letter can make another name.
LEAST_WORDS = 8
LEAST_LETTERS = 5

_U = np.uint64


def _hash(value: np.ndarray, length, place=0) -> np.ndarray:
    return hashing.mix(hashing.mix(value + np.asarray(length).astype(_U)) + np.asarray(place, _U)).view(np.int64)


@dataclass
class _Lines:
    """Lines with words, all from one batch: line k has ``length[k]`` words from ``words[begin[k]]`` on."""

    row: np.ndarray
    number: np.ndarray
    begin: np.ndarray
    length: np.ndarray
    words: np.ndarray
    #: Running sums over each line's words; those of a line start at 0.
    total: np.ndarray

    def sums(self, which, upto: np.ndarray) -> np.ndarray:
        """For the lines ``which``, the running sum after ``upto`` words."""
        begin = self.begin[which]
        return self.total[begin + upto] - self.total[begin]

    def hashes(self) -> np.ndarray:
        return _hash(self.sums(slice(None), self.length), self.length)


def _lines(texts: pa.Array):
    """The lines with words of a text column, some whole lines at a time."""
    data, texts_at = hashing.text_buffers(texts)
    breaks = np.flatnonzero(data == ord("\n"))
    bounds = np.unique(np.concatenate([texts_at, breaks + 1]))
    # A line keeps its line break here, which is no part of a word.
    lines = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    for first, words, offsets in hashing.word_hashes(lines):
        length = np.diff(offsets)
        full = np.flatnonzero(length)
        start = bounds[first + full]
        row = np.searchsorted(texts_at, start, "right") - 1
        number = np.searchsorted(breaks, start) - np.searchsorted(breaks, texts_at[row])
        up, _ = hashing.power_tables(int(length.max(initial=0)) + 1)
        place = np.arange(len(words)) - np.repeat(offsets[:-1], length)
        total = np.concatenate([np.zeros(1, _U), np.cumsum(words * up[place])])
        yield _Lines(row, number, offsets[full], length[full], words, total)


def _half_keys(lines: _Lines) -> pa.Array:
    """Hashes of both halves of each line."""
    long = np.flatnonzero(lines.length >= LEAST_WORDS)
    n = lines.length[long]
    first = lines.sums(long, n // 2)
    keys = np.stack([_hash(first, n, 1), _hash(lines.sums(long, n) - first, n, 2)], axis=1)
    offsets = np.concatenate([[0], np.cumsum(np.where(lines.length >= LEAST_WORDS, 2, 0))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.ravel()))


def _line_rows(batches):
    for batch in batches:
        for lines in _lines(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(lines.row)), pa.array(lines.number, pa.int32()),
                 pa.array(lines.hashes()), _half_keys(lines)], ["doc_id", "line_no", "line", "halves"])


def _line_texts(batches):
    """Texts of the lines asked for, lower-cased (A-Z), with one space between words."""
    for batch in batches:
        wanted = np.unique(batch.column("wanted").flatten().to_numpy(zero_copy_only=False))
        for lines in _lines(batch.column("text")):
            line = lines.hashes()
            picks, texts, row, own = np.flatnonzero(np.isin(line, wanted)), [], None, []
            for k in picks.tolist():
                if lines.row[k] != row:
                    row = lines.row[k]
                    own = batch.column("text")[int(row)].as_py().encode().split(b"\n")
                texts.append(b" ".join(own[lines.number[k]].lower().split()).decode())
            yield pa.RecordBatch.from_arrays([pa.array(line[picks]), pa.array(texts, pa.string())], ["line", "words"])


def _may_slip(words: pa.Array) -> np.ndarray:
    fit = pc.and_(pc.greater_equal(pc.utf8_length(words), LEAST_LETTERS),
                  pc.invert(pc.match_substring_regex(words, r"\pN")))
    return fit.to_numpy(zero_copy_only=False)


def _gaps(batches):
    """Hashes of each line without one word, for all words that may hold a slip."""
    for batch in batches:
        for lines in _lines(batch.column("words")):
            n = np.repeat(lines.length, lines.length)
            begin = np.repeat(lines.begin, lines.length)
            at = np.arange(len(lines.words))
            rest = lines.total[at] - lines.total[begin] + lines.total[begin + n] - lines.total[at + 1]
            row = pa.array(lines.row)
            fit = np.flatnonzero(_may_slip(pc.split_pattern(batch.column("words").take(row), " ").flatten()))
            line = np.repeat(batch.column("line").take(row).to_numpy(), lines.length)
            place = at - begin
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hash(rest, n, place + 1)[fit]), pa.array(line[fit]), pa.array(place[fit], pa.int32())],
                ["gap", "line", "place"])


def _slips(batches):
    """Deletion neighbourhood of each word left out; its first letter stays.

    ``whole`` is null where all words of a variant match, else it tells the
    word itself from those that are one letter longer.
    """
    for batch in batches:
        picks, gaps, variants, whole = [], [], [], []
        for k, (text, left_out) in enumerate(zip(batch.column("words").to_pylist(), batch.column("gaps").to_pylist())):
            words = text.split(" ")
            for gap in left_out:
                word = words[gap["place"]]
                less = [word[:i] + word[i + 1:] for i in range(1, len(word))]
                own = [f"{i} {w}" for i, w in enumerate(less)] + sorted(set(less)) + [word]
                variants += own
                whole += [None] * len(less) + [False] * (len(own) - len(less) - 1) + [True]
                gaps += [gap["gap"]] * len(own)
                picks += [k] * len(own)
        at = pa.array(picks, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(gaps, pa.int64()), pa.array(variants, pa.string()), pa.array(whole, pa.bool_()),
             *(batch.column(c).take(at) for c in ("doc_id", "line_no", "line"))],
            ["gap", "variant", "whole", "doc_id", "line_no", "line"])


def one_slip_apart(x: str, y: str) -> bool:
    """Whether two lines differ by one letter, not the first, of one word."""
    differ = [(a, b) for a, b in zip(x.split(" "), y.split(" ")) if a != b]
    if x.count(" ") != y.count(" ") or len(differ) != 1:
        return False
    short, long = sorted(differ[0], key=len)
    same = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return same > 0 and short[same + (len(short) == len(long)):] == long[same + 1:]


def _verified(batches):
    for batch in batches:
        keep = pa.array([one_slip_apart(x, y) for x, y in zip(batch.column("words").to_pylist(),
                                                              batch.column("kept_words").to_pylist())], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("line").filter(keep)], ["line"])


def _rewritten(batches):
    for batch in batches:
        texts, lines, drops = [], [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
            own, gone = (text or "").split("\n"), set(gone or ())
            texts.append(text if not gone else "\n".join(x for k, x in enumerate(own) if k not in gone))
            lines.append(len(own) if text else 0)
            drops.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(lines, pa.int32()),
             pa.array(drops, pa.int32())], ["doc_id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that an earlier line matches.

    ``docs`` needs doc_id and text.  Lines end at ``\\n``; words are compared
    without case (A-Z) and white space.  The order is that of doc_id and line
    number.  Every later copy of a line goes, and with at least eight words
    also a line that differs from an earlier one by a slip, whether or not
    that one stays: one letter, not the first, of one word with at least five
    letters and no digit.  Lines without words stay.  Rows with a null doc_id are
    left as they are; rows that repeat an id count as one document.

    Returns doc_id, text (null stays null), n_lines and n_dropped.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    known = docs.filter("doc_id is not null")
    lines = known.mapInArrow(_line_rows, "doc_id long, line_no int, line long, halves array<long>").checkpoint()
    first = (lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("at")).checkpoint())

    # Lines that share a half with another line, with their words.
    half = Window.partitionBy("half")
    near = (lines.select("line", F.explode("halves").alias("half")).distinct()
            .withColumn("least", F.min("line").over(half)).withColumn("most", F.max("line").over(half))
            .filter("least <> most").select("line").distinct().join(first, "line").checkpoint())
    asked = near.groupBy("at.doc_id").agg(F.collect_list("line").alias("wanted"))
    words = (known.join(asked, "doc_id").mapInArrow(_line_texts, "line long, words string")
             .dropDuplicates(["line"]).join(near, "line").select("line", "words", "at.*").checkpoint())

    gap = Window.partitionBy("gap")
    shared = (words.mapInArrow(_gaps, "gap long, line long, place int")
              .withColumn("least", F.min("line").over(gap)).withColumn("most", F.max("line").over(gap))
              .filter("least <> most").groupBy("line").agg(F.collect_list(F.struct("gap", "place")).alias("gaps")))
    variant = Window.partitionBy("gap", "variant")
    place = F.struct("doc_id", "line_no", "line")
    earliest = (shared.join(words, "line")
                .mapInArrow(_slips, "gap long, variant string, whole boolean, doc_id long, line_no int, line long")
                .withColumn("any", F.min(F.when(F.col("whole").isNull(), place)).over(variant))
                .withColumn("short", F.min(F.when(F.col("whole"), place)).over(variant))
                .withColumn("long", F.min(F.when(~F.col("whole"), place)).over(variant))
                .withColumn("kept", F.when(F.col("whole").isNull(), F.col("any"))
                            .when(F.col("whole"), F.col("long")).otherwise(F.col("short")))
                .filter(F.col("kept") < place)
                .groupBy("line").agg(F.min("kept").alias("kept")).select("line", F.col("kept.line").alias("kept")))
    changed = (earliest.join(words.select("line", "words"), "line")
               .join(words.select(F.col("line").alias("kept"), F.col("words").alias("kept_words")), "kept")
               .mapInArrow(_verified, "line long").withColumn("near", F.lit(True)))

    gone = (lines.select("doc_id", "line_no", "line").join(first.join(changed, "line", "left"), "line")
            .filter(F.col("near") | (F.struct("doc_id", "line_no") != F.col("at")))
            .groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")))
    return (docs.join(gone, "doc_id", "left")
            .mapInArrow(_rewritten, "doc_id long, text string, n_lines int, n_dropped int"))
