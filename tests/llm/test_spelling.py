"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from blackspot.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def made_up_words(seed: int, size: int, letters: str, longest: int) -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(0, longest))) for _ in range(size)})


@pytest.mark.parametrize("seed, letters, longest", [(1, "ab", 9), (2, "abc", 7), (3, "aéz", 5)])
def test_acceptor_finds_every_near_pair_once(seed, letters, longest):
    words = made_up_words(seed, 250, letters, longest)
    acceptor = spelling.Acceptor(words)
    assert sorted(acceptor.common(acceptor.start, acceptor.start)) == words
    got = [tuple(sorted(pair)) for pair in acceptor.near_pairs()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


def test_very_long_words_are_compared_whole():
    # Each of the three is one edit away from both others.
    words = sorted(["a" * 5000, "a" * 5001, "a" * 4000 + "b" + "a" * 1000])
    assert len(list(spelling.Acceptor(words).near_pairs())) == 3


def groups_of(texts: list[str | None], shortest: int, least: int, ratio: int) -> dict:
    """The same groups by comparing every two words."""
    found = Counter(w for t in texts for w in re.findall(spelling.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in found.items() if len(w) >= shortest and c >= least}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= ratio * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_groups_match_the_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = made_up_words(6, 300, "abÉ", 8)
    # A chain of forms: each word is five times as frequent as the next.
    words += ["harbour"] * 4000 + ["harbor"] * 800 + ["harbr"] * 100 + ["hArbros"] * 30
    texts = [" ".join(rng.choices(words, k=200)) + rng.choice([".", "!", " 12 "]) for _ in range(60)]
    texts += [None, "", "12 !?", texts[0], texts[0]]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling.variant_groups(docs, 4, 3, 3).collect()}
    want = groups_of(texts, 4, 3, 3)
    assert got == want
    assert any(form and root != form for form, root, *_ in want.values())


def test_no_words_give_no_rows(spark):
    assert spelling.variant_groups(spark.createDataFrame([(None,), ("short",)], "text string")).isEmpty()
    with pytest.raises(ValueError):
        spelling.variant_groups(spark.createDataFrame([], "text string"), ratio=1)
