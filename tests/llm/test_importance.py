"""Importance resampling against plain Python, and CRCs of joined words against zlib."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from blackspot.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features_of(text: str | None, longest: int) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


TEXTS = ["The cat, the CAT  and\tthe 3 dogs.", None, "", "...", "é È  x\x7fy ünï-cöde", "a", "word " * 500,
         "x" * 3000 + " " + "y" * 70000, "a\x00b a_b a`b a{b}c"]


@pytest.mark.parametrize("longest", [1, 3])
def test_hashes_are_the_crcs_of_the_features(longest):
    crc, row, words = importance.feature_hashes(TEXTS, longest)
    for k, text in enumerate(TEXTS):
        want = features_of(text, longest)
        assert sorted(crc[row == k].tolist()) == sorted(zlib.crc32(f.encode()) for f in want)
        assert words[k] == len(features_of(text, 1))
    assert len(importance.feature_hashes([], longest)[0]) == 0


def test_crc_of_joined_strings():
    rng = random.Random(1)
    parts = [(rng.randbytes(rng.randint(0, 40)), rng.randbytes(n)) for n in [0, 1, 2, 3, 255, 256, 70001]]
    left, right = (np.array([zlib.crc32(p[side]) for p in parts], np.uint32) for side in (0, 1))
    got = importance.joined_crc(left, right, np.array([len(b) for _, b in parts]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in parts]


def drawn(docs: list[tuple], target: list[str | None], longest: int, buckets: int) -> dict:
    """The draw of half of the documents with at least three words, in plain Python."""
    def counts(texts):
        n = [0] * buckets
        for text in texts:
            for f in features_of(text, longest):
                n[zlib.crc32(f.encode()) % buckets] += 1
        return n

    corpus, wanted = counts(t for _, t in docs), counts(target)
    gain = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + buckets) / ((s + 1) * (sum(wanted) + buckets))))
            for s, t in zip(corpus, wanted)]
    rows = {}
    for key, text in docs:
        own = features_of(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-rows[key][2], key) for key, text in docs if len(features_of(text, 1)) >= 3)
    rank = {key: k + 1 for k, (_, key) in enumerate(able[:len(able) * 50 // 100])}
    return {key: (*row, rank.get(key)) for key, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_plain_python(spark, longest):
    rng = random.Random(3)
    words = ["river", "bank", "Ünit", "4", "stone", "road"]
    docs = [(k, " ".join(rng.choices(words, k=rng.randint(0, 12)))) for k in range(300)]
    docs += [(900 + k, text) for k, text in enumerate(TEXTS)]
    target = ["river bank", "stone river", None]
    frame = spark.createDataFrame([(k, t, 5, "s") for k, t in docs], "doc_id long, text string, score int, short string")
    got = importance.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"),
                              50, 3, longest, 97, 7).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == drawn(docs, target, longest, 97)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, None)], "doc_id long, text string")
    none = docs.filter("doc_id = 3")
    got = importance.resample(docs, none, 100, 3).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert importance.resample(none, docs).isEmpty()


def test_documents_like_the_target_are_drawn_more_often(spark):
    texts = ["the river runs past the old stone bridge", "profit margins rose in the third quarter"]
    docs = spark.createDataFrame([(k, texts[k % 2]) for k in range(600)], "doc_id long, text string")
    target = spark.createDataFrame([("a stone bridge over the river",)] * 50, "text string")
    got = importance.resample(docs, target, 20, 3).filter("rank is not null").collect()
    assert len(got) == 120
    assert sum(r.doc_id % 2 == 0 for r in got) > 90
