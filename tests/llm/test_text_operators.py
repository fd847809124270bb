"""Operators over documents, compared with plain Python on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from blackspot.llm import bpe, exact_dedup, hashing, language, line_dedup, mixing, shingle_join, toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, lang string, source string, token string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: edited copies, repeated texts, nulls, blanks, one long text."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    out: list = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randrange(3, 80))
        for _ in range(rng.randrange(1, 7)):
            own = list(base)
            for _ in range(rng.randrange(3)):
                own[rng.randrange(len(own))] = rng.choice(words).upper()
            out.append(rng.choice([" ", "\t", " \n "]).join(own))
    out += [None, None, "", "  ", "one", "One", "a b c", "x " * 30_000, "é ü ñ"]
    return [(i, t, rng.choice(["en", None]), rng.choice(["s1", "s2", "s3", None]), "clash")
            for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_similar_groups_match_all_pairs(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(lower(text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = shingle_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())
    assert shingle_join.similar_groups(empty).count() == 0


def test_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(1)
    for n in (1, 40, 700):
        pool = rng.integers(-2 ** 63, 2 ** 63 - 1, 2 * n)
        for _ in range(20):
            x, y = (np.unique(rng.choice(pool, rng.integers(1, n + 1))) for _ in range(2))
            assert shingle_join.least_apart(shingle_join.sketch(x), shingle_join.sketch(y)) <= len(np.setxor1d(x, y))


@pytest.mark.parametrize("capacity", [3, 1 << 16])
def test_exact_copies(docs, rows, empty, capacity):
    text = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t, *_ in rows}
    groups = collections.defaultdict(list)
    for i, t in text.items():
        groups[t].append(i)
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_copies(docs, capacity).collect()}
    assert got == {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, hashlib.sha256(t.encode()).hexdigest())
                   for i, t in text.items()}
    assert exact_dedup.drop_copies(docs.union(docs)).count() == len(groups)
    assert exact_dedup.exact_copies(empty).count() == 0


def test_repeated_lines(spark, empty):
    line = "the river rose by some metres during night"
    docs = spark.createDataFrame(
        [(1, f"{line}\nshort one\n\n"), (2, "The river  rose by some metres during night\nshort two\nnew"),
         (3, f"{line} time\nthe river rose by some metrs during night"), (4, f"{line} time\nshort one\n"), (5, None),
         (6, "the river fell by some metres during night"), (None, line), (7, "short two\nown"), (7, "short two\nown")],
        "doc_id long, text string")
    got = {(r.doc_id, r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {(1, f"{line}\nshort one\n\n", 0), (2, "short two\nnew", 1), (3, f"{line} time", 1), (4, "", 2),
                   (5, None, 0), (6, "the river fell by some metres during night", 0), (None, line, 0),
                   (7, "own", 1)}
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_lines_that_say_something_else_stay(spark):
    lines = ["The river rose by 12345 metres during the night", "The river rose by 12346 metres during the night",
             "The medicine is safe for children under five years", "The medicine is unsafe for children under five years",
             "The medicine is not safe for children under five years", "It cost the town one million in a year",
             "It cost the town one billion in a year", "You can now open the door of the room",
             "You can not open the door of the room"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [r.text for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == lines


def edits(x: str, y: str) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_repeated_lines_match_all_pairs(spark):
    # Made-up lines of few words over a small alphabet, so that many are a letter or a word apart.
    rng = random.Random(12)
    words = ["".join(rng.choices("abé1", (8, 8, 4, 1), k=rng.randrange(3, 8))) for _ in range(12)]
    bases = [[rng.choice(words) for _ in range(rng.randrange(6, 11))] for _ in range(12)]
    docs = []
    for i in range(200):
        own = []
        for _ in range(rng.randrange(1, 5)):
            line = list(rng.choice(bases))
            for _ in range(rng.randrange(3)):
                k, w = rng.randrange(len(line)), rng.choice("ab")
                at = rng.randrange(len(line[k]))
                line[k] = line[k][:at] + rng.choice(["", w, w + line[k][at]]) + line[k][at + 1:]
            own.append(rng.choice([" ", "  ", "\t"]).join(line))
        docs.append((i, "\n".join(own)))
    seen, want, slips = [], {}, 0
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            own = WORD.findall(line)
            near = False
            for other in seen:
                apart = [(a, b) for a, b in zip(own, other) if a != b] if len(own) == len(other) else [()] * 2
                near |= (len(own) >= 8 and len(apart) == 1 and min(map(len, apart[0])) >= 5 and "1" not in "".join(apart[0])
                         and apart[0][0][0] == apart[0][1][0] and edits(apart[0][0][1:], apart[0][1][1:]) == 1)
            slips += near and own not in seen
            if not near and own not in seen:
                kept.append(line)
            seen.append(own)
        want[i] = "\n".join(kept)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table).collect()} == want
    assert slips > 20


def test_mix_reaches_targets(docs, rows, empty):
    got = mixing.balanced_mix(docs, block_rows=10).toPandas().sort_values("doc_id")
    again = mixing.balanced_mix(docs.repartition(3), block_rows=10).toPandas().sort_values("doc_id")
    assert got["taken"].tolist() == again["taken"].tolist()
    assert got["size"].tolist() == [len(WORD.findall(t or "")) for _, t, *_ in rows]
    assert (got["taken"] <= 2 * got["size"]).all()
    assert mixing.balanced_mix(empty).count() == 0


def test_mix_is_near_its_targets_with_long_documents(spark):
    # Made-up documents: most have 20 to 60 words, every 40th has hundreds; one row repeats an id and text.
    rng = random.Random(8)
    rows = [(i, "w " * (rng.randrange(300, 900) if i % 40 == 0 else rng.randrange(20, 60)), "abcd"[i % 7 % 4])
            for i in range(1600)]
    docs = spark.createDataFrame(rows + rows[41:42], "doc_id long, text string, source string")
    source = {i: s for i, _, s in rows}
    for seed in range(3):
        got = mixing.balanced_mix(docs, seed, block_rows=150).toPandas()
        assert len(got) == len(rows) + 1
        for _, own in got.groupby(got["doc_id"].map(source)):
            assert abs(own["taken"].sum() - own["target"].iat[0]) <= 2 * own["size"].median()
            assert (own["taken"] % own["size"] == 0).all()


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 3150 words: a (weight 5) and the null source (5) stop at twice their size; b and c share the rest 2 to 1, b stops at 2000.
    assert got == pytest.approx({"a": 20, None: 180, "b": 1966.6666667, "c": 983.3333333})


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(2)
    size = sorted(rng.integers(1, 500, 400).astype(float), reverse=True)
    p = [0.37] * 400
    mixing._flight(size, p, rng.random(401))
    assert sum(0 < x < 1 for x in p) <= 2
    assert sum(p) == pytest.approx(0.37 * 400)
    assert np.dot(size, p) == pytest.approx(0.37 * sum(size))


def test_tokens_match_the_tokenizers_library(docs, rows, empty):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    texts = [t or "" for _, t, *_ in rows] + [
        "Hello WORLD's it'll <|endoftext|>x<|ENDOFTEXT|> ΣΑΣ İstanbul ﬁ 12٣ \x1c a\x1db 日本語 é 👍🏽 don't", "\x85　x ß"]
    own = bpe.encoder(bpe.read_vocabulary()).encode(texts)
    for (ids, decoded), text in zip(own, texts):
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == whole.decode(want, skip_special_tokens=False)
    got = {r.doc_id: r for r in bpe.encode_documents(docs).collect()}
    assert all(len(got[i].ids) == got[i].n_tokens == len(own[i][0]) // 4 for i in got)
    assert bpe.encode_documents(empty).count() == 0
    back = bpe.decode_documents(bpe.encode_documents(docs).select("doc_id", "ids"))
    assert {r.doc_id: r.decoded for r in back.collect()} == {i: r.decoded for i, r in got.items()}
    assert bpe.encoder(bpe.read_vocabulary()).decode([np.array([5, 300], "<u4").tobytes()]) \
        == [whole.decode([5, 300], skip_special_tokens=False)]


def test_language_on_held_out_documents(spark, small_dir, empty):
    table = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    tagger = language.train_tagger(table.filter("doc_id % 4 <> 2"))
    own = language.identify(table.filter("doc_id % 4 = 2"), tagger).join(table.select("doc_id", "lang"), "doc_id").toPandas()
    assert (own["lang"] == own["lang_pred"]).mean() > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(odd, tagger).collect()} == {"und"}
    assert language.train_tagger(empty) is None
    assert language.identify(odd, None).count() == 3


def test_rare_language_is_learned(spark):
    # Made-up texts: 5 of 20,000 are in a second alphabet.
    docs = spark.range(20_000).selectExpr(
        "id as doc_id", "if(id % 4000 = 7, 'жук дом лес сад', 'some plain words') as text", "if(id % 4000 = 7, 'ru', 'en') as lang")
    tagger = language.train_tagger(docs)
    assert tagger.labels == ["en", "ru"]
    got = language.identify(docs.filter("doc_id < 10"), tagger).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: "ru" if i == 7 else "en" for i in range(10)}


def test_toxicity_lexicon_and_context():
    # Made-up training texts: one harmful word, in many contexts.
    rng = random.Random(3)
    plain = [" ".join("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(20)) for _ in range(240)]
    toxic = [t.replace(" ", " grumbold ", 2) for t in plain[:80]]
    assert toxicity.learn_terms(toxic, plain[80:]) == {"grumbold": False}
    scorer = toxicity.Scorer({"grumbold": False, "zork": True})
    assert [scorer.lexicon.edits(w) for w in ("grumbold", "grumbld", "gruumbold", "grunbold", "grmbld", "zorking", "zark")] \
        == [0, 1, 1, 1, None, 0, None]
    abuse, quoted, clean = scorer.scores(["you grumbold", 'he said "grumbold" again', "fine words"])
    assert abuse > 0.7 > quoted > clean
    assert toxicity.learn_terms([], plain) == {}


def test_toxicity_of_short_words_and_swapped_letters():
    # Made-up training texts with a harmful word of three letters.
    rng = random.Random(5)
    plain = [" ".join("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(20)) for _ in range(240)]
    assert toxicity.learn_terms([t.replace(" ", " zug ", 2) for t in plain[:80]], plain[80:]) == {"zug": False}
    lexicon = toxicity.Lexicon({"grumbold": False, "snorkel": True, "zug": False})
    assert [lexicon.edits(w) for w in ("zug", "zgu", "zugs", "rgumbold", "grubmold", "grumbodl", "grubmodl", "snokrels")] \
        == [0, None, None, 1, 1, 1, None, 1]


def test_hashing_many_texts_holds_little_memory():
    texts = pa.array([f"made up text {i} " * 100 for i in range(2_000)])  # about 4 MB
    tracemalloc.start()
    try:
        assert sum(len(own) > 0 for own in hashing.shingle_sets(texts, 5)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 16_000_000
    finally:
        tracemalloc.stop()
