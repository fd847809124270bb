"""Groups words with their misspellings: words that are one edit apart, the
frequent one being the form of the rare one.

The near words come from a composition of finite-state machines: an acceptor
of the vocabulary, a transducer that makes one edit, and the acceptor again.
Before the edit both acceptors are in the same state, so the composition is
examined once for each state of the minimal acceptor, however many words lead
there; after it, both have to accept the same ending.

The vocabulary is never in one place.  One edit leaves either the first or the
second half of a word as it is.  So words are dealt out by each half, which is
the initial state that they have in common, and every such group is composed on
its own.  A group holds only words that differ in their other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackspot.session import checkpoint_dir

#: Runs of Latin letters, accented ones included.
WORD = "[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Acceptor:
    """The minimal acyclic automaton of sorted distinct words.

    States with the same endings are one state.  An arc leads to a state with a
    smaller number.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._meets: dict[tuple[int, int], bool] = {}
        # The states that the last word passes can still get arcs.
        path: list[tuple[list[bool], dict[str, int]]] = [([False], {})]
        last = ""
        for word in words:
            self._settle(path, last, len(commonprefix((last, word))))
            path += [([False], {}) for _ in range(len(word) - len(path) + 1)]
            path[-1][0][0] = True
            last = word
        self._settle(path, last, 0)
        self.start = self._state(path[0])

    def _state(self, node: tuple[list[bool], dict[str, int]]) -> int:
        (final,), arcs = node
        number = self._known.setdefault((final, *arcs.items()), len(self.arcs))
        if number == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return number

    def _settle(self, path: list, last: str, keep: int) -> None:
        while len(path) > keep + 1:
            state = self._state(path.pop())
            path[-1][1][last[len(path) - 1]] = state

    def _next(self, p: int, q: int) -> list[tuple[str, int, int]]:
        """Letters that lead on from both states, with the states reached."""
        there = self.arcs[q]
        return [(letter, state, there[letter]) for letter, state in self.arcs[p].items() if letter in there]

    def meet(self, p: int, q: int) -> bool:
        """Whether some ending is accepted from both states."""
        known, stack = self._meets, [(p, q)]
        while stack:
            pair = stack[-1]
            if pair not in known:
                a, b = pair
                ahead = [] if a == b else [(x, y) for _, x, y in self._next(a, b)]
                if a == b or self.final[a] and self.final[b] or any(map(known.get, ahead)):
                    known[pair] = True
                else:
                    later = [x for x in ahead if x not in known]
                    if later:
                        stack.append(later[0])
                        continue
                    known[pair] = False
            stack.pop()
        return known[p, q]

    def common(self, p: int, q: int) -> Iterator[str]:
        """Every ending that is accepted from both states."""
        stack = [(p, q, "")] if self.meet(p, q) else []
        while stack:
            a, b, ending = stack.pop()
            if self.final[a] and self.final[b]:
                yield ending
            stack += [(x, y, ending + letter) for letter, x, y in self._next(a, b) if self.meet(x, y)]

    def _edits(self, state: int) -> Iterator[tuple[str, str]]:
        """Pairs of endings from a state that differ by an edit right there."""
        arcs = self.arcs[state]
        for (a, x), (b, y) in combinations(arcs.items(), 2):
            for ending in self.common(x, y):
                yield a + ending, b + ending
        for a, x in arcs.items():
            for ending in self.common(x, state):
                # Of a run of equal letters the last is taken away, so that a pair comes once.
                if not ending.startswith(a):
                    yield a + ending, ending

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words one edit apart, once."""
        edits, leads = [], []
        for state, arcs in enumerate(self.arcs):
            edits.append(list(self._edits(state)))
            leads.append(bool(edits[-1]) or any(leads[x] for x in arcs.values()))
        stack = [(self.start, "")] if leads[self.start] else []
        while stack:
            state, begin = stack.pop()
            for a, b in edits[state]:
                yield begin + a, begin + b
            stack += [(x, begin + letter) for letter, x in self.arcs[state].items() if leads[x]]


def word_counts(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n) of the words of at least ``shortest`` letters that occur at
    least ``least`` times in the texts; only A-Z are lower-cased."""
    lower = F.translate("text", UPPER, UPPER.lower())
    return (docs.select(F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))
            .filter(F.length("word") >= shortest)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least))


def _halves(words: DataFrame) -> DataFrame:
    """Every word under its first and its second half.

    A group (side, size, half) has the words of ``size`` and ``size + 1``
    letters with that half; words of the second side are spelled backwards.
    """
    size = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    first = F.floor(F.col("size") / 2).cast("int")
    back = F.reverse("word")
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("spelled"), first.alias("cut")),
                    F.struct(F.lit(1).alias("side"), back.alias("spelled"), (F.col("size") - first).alias("cut")))
    return (words.select("word", "n", size).select("n", "size", F.explode(sides).alias("s"))
            .select(F.col("s.side").alias("side"), "size", F.substring("s.spelled", F.lit(1), F.col("s.cut")).alias("half"),
                    F.substring("s.spelled", F.col("s.cut") + 1, F.length("s.spelled")).alias("rest"), "n"))


def _near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n) for both words of every near pair; rows come sorted."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found: list[tuple[str, str, int]] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        kinds = (pa.string(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "near", "near_n"])

    for (side, size, half), group in groupby(rows, key=lambda row: row[:3]):
        counts = {row[3]: row[4] for row in group}
        if len(counts) < 2:
            continue
        for a, b in Acceptor(sorted(counts)).near_pairs():
            x, y = half + a, half + b
            if min(len(x), len(y)) > size:
                continue  # the group of the next size has both
            if side:
                x, y = x[::-1], y[::-1]
                if x[:size // 2] == y[:size // 2]:
                    continue  # they share their first half too
            found += [(x, y, counts[b]), (y, x, counts[a])]
        if len(found) > 50_000:
            yield batch()
            found.clear()
    yield batch()


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two of the ``words`` (word, n) that differ by
    exactly one inserted, deleted or replaced letter, in both directions."""
    group = ["side", "size", "half"]
    return (_halves(words).repartition(*group).sortWithinPartitions(*group)
            .select(*group, "rest", "n").mapInArrow(_near_in_groups, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each by following ``form``.

    Every round doubles the steps taken.  A form is several times as frequent as
    its word, so chains are short and a handful of rounds is enough.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.join(ahead, "root", "left").checkpoint()
        links = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.filter("further is not null").isEmpty():
            return links


def variant_groups(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word of the texts with the form that it is a variant of.

    ``form`` is the most frequent near word (ties: the smallest) if it occurs at
    least ``ratio`` times as often, else null; ``root`` is the last word of the
    chain of forms, the word itself if it has none.  Also returns n, n_near and
    form_n.  Only the column ``text`` is read.  A null or empty text has no words,
    repeated rows count each, and a table without frequent words gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, shortest, least).checkpoint()
    best = (near_words(words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("b")))
    common = -F.col("b.less") >= ratio * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", F.when(common, F.col("b.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("b.less")).alias("form_n")).checkpoint()
    roots = _roots(formed.filter("form is not null"))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
