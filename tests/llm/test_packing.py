"""Packing against best fit of single pieces, and its tokens against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from blackspot.llm import bpe, packing


def single_best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that best fit, longest first, needs when it places one piece at a time."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@pytest.mark.parametrize("seed, capacity, n", [(1, 10, 60), (2, 64, 400), (3, 64, 1), (4, 100, 900), (5, 7, 0)])
def test_plan_equals_best_fit_of_single_pieces(seed, capacity, n):
    rng = random.Random(seed)
    lengths = [min(capacity, 1 + int(rng.expovariate(4 / capacity))) for _ in range(n)]
    counts = Counter(lengths)
    used: dict[int, list[tuple[int, int]]] = {}
    ranks = Counter()
    for p in packing.plan_sequences(counts, capacity):
        assert p.first == ranks[p.length]
        ranks[p.length] = p.until
        for k in range(p.until - p.first):
            used.setdefault(p.sequence + k // p.copies, []).append((p.offset + k % p.copies * p.length, p.length))
    assert ranks == counts
    for pieces in used.values():
        ends = np.cumsum([0, *(length for _, length in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= capacity
    assert len(used) == single_best_fit(lengths, capacity)


def test_plan_grows_with_the_capacity_only():
    counts = {length: 10 ** 12 + length for length in range(1, 2049)}
    plan = packing.plan_sequences(counts, 2048)
    assert len(plan) < 3 * 2048 * 11
    assert sum((p.until - p.first) * p.length for p in plan) == sum(k * n for k, n in counts.items())


TEXTS = [None, "", "Hello, World!  It's 3 o'clock", "naïve Ünï \x1c x\x1dy", "one <|endoftext|> two", "́a é ΣΑΣ",
         "word " * 700, "zqxj" * 900, "same text", "same text", "\x85 \xa0 tail\n"]


def test_packed_sequences_hold_the_library_tokens(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    want = {k: [*library.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(TEXTS)}
    docs = spark.createDataFrame([(k, t, 3, "x") for k, t in enumerate(TEXTS)],
                                 "doc_id long, text string, length int, position string")
    packed = packing.pack_documents(docs, capacity=100).cache()
    rows = packed.collect()
    got: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == 100 * r.piece == len(got.setdefault(r.doc_id, [])) and r.length == len(r.ids) <= 100
        got[r.doc_id] += r.ids
    assert got == want
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(len(ids) <= 100 for ids in whole.values())
    for r in rows:
        assert whole[r.sequence_id][r.offset:r.offset + r.length] == r.ids
    assert sum(map(len, whole.values())) == sum(map(len, want.values()))
    assert len(whole) == single_best_fit([r.length for r in rows], 100)
    crcs = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.pack_documents(docs, capacity=100, digests=True).collect()}
    assert crcs == {(r.doc_id, r.piece): zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    rows = packing.pack_documents(docs, capacity=8).collect()
    assert len(rows) == 3 and {r.sequence_id for r in rows} == {0}
    assert sorted(r.offset for r in rows) == [0, 3, 6]
    assert packing.pack_documents(docs.filter("doc_id = 2")).isEmpty()
