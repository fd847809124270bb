"""Toxicity scores from a learned lexicon that tolerates misspelling.

The lexicon comes from labelled documents: whole words and word stems that
toxic documents have and others lack.  They form a trie.  A Levenshtein
automaton runs over the trie, so that one pass over a word finds every term
within its edit bound; the joint states are made as words need them.  Each
hit is then read in its context window: between quotation marks it is likely
reported speech and weighs less than abuse.  The weights are learned too.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents of each label that the lexicon is learned from, at most.
TRAINING_DOCUMENTS = 4_000
#: Letters of the shortest stem, and of the shortest terms that may be misspelled.
SHORTEST_STEM = 4
SHORTEST_FUZZY_WORD = 5
SHORTEST_FUZZY_STEM = 6
#: Evidence that a term needs beyond that for the number of terms, and its share of toxic documents.
EVIDENCE = 6.0
PURITY = 0.95
#: Characters on either side of a hit in which quotation marks count.
WINDOW = 80
TOXIC_FROM = 0.7
#: Blocks of text that a task remembers as harmless.
REMEMBERED_BLOCKS = 500_000

_WORD = re.compile(r"[^\W_]+")
_OPENING, _CLOSING = "\"“„«‹‘", "\"”“»›’"


def _document_counts(texts: list[str]) -> Counter:
    """Number of texts that have each word or word beginning."""
    counts: Counter = Counter()
    for text in texts:
        words = set(_WORD.findall(text.lower()))
        counts.update({w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), 24) + 1)}
                      | {w + "$" for w in words})
    return counts


def learn_terms(toxic: list[str], clean: list[str]) -> dict[str, bool]:
    """Terms of the lexicon; True marks a stem, which any ending may follow.
    Words shorter than a stem are terms as a whole.

    A term needs evidence: twice its log likelihood ratio must outweigh the
    number of terms looked at.  For that its uses in toxic documents count
    once for each preceding word, so a passage that copies repeat is one use.
    """
    if not toxic or not clean:
        return {}
    bad, good = _document_counts(toxic), _document_counts(clean)
    share, needed = len(toxic) / (len(toxic) + len(clean)), 2 * np.log(len(bad)) + EVIDENCE

    def telling(term: str, uses: int) -> bool:
        a, b = uses, good[term]
        if not a or a / len(toxic) < PURITY * (a / len(toxic) + b / len(clean)):
            return False
        gain = a * np.log(a / ((a + b) * share)) + (b * np.log(b / ((a + b) * (1 - share))) if b else 0)
        return 2 * gain >= needed

    likely = {t for t in bad if (t[-1] != "$" or len(t) <= SHORTEST_STEM) and telling(t, bad[t])}
    before: dict[str, set[str]] = {t: set() for t in likely}
    for text in toxic:
        words = ["", *_WORD.findall(text.lower())]
        for last, word in zip(words, words[1:]):
            for term in [word[:n] for n in range(SHORTEST_STEM, len(word) + 1)] or [word + "$"]:
                if term in before:
                    before[term].add(last)
    strong = {t for t in likely if telling(t, min(bad[t], len(before[t])))}

    found = {t[:-1]: False for t in strong if t[-1] == "$"}
    strong = {t for t in strong if t[-1] != "$"}
    letters = {t[-1] for t in strong}
    for term in sorted(strong, key=lambda t: (len(t), t)):
        if term[:-1] in strong:
            continue
        # Go on while nearly all words with this beginning share the next letter.
        while bad[term + "$"] < 0.9 * bad[term]:
            longer = [term + c for c in letters if bad.get(term + c, 0) >= 0.9 * bad[term]]
            if not longer:
                break
            term = longer[0]
        found[term] = bad[term + "$"] < 0.9 * bad[term]
    return found


class Lexicon:
    """Finds terms in words, exactly or within one edit; a swap of neighbouring letters is one."""

    def __init__(self, terms: dict[str, bool]):
        self.next: list[dict[str, int]] = [{}]
        self.ends: list[tuple[bool, int] | None] = [None]
        self.most = [0]
        for term, stem in sorted(terms.items()):
            edits = int(len(term) >= (SHORTEST_FUZZY_STEM if stem else SHORTEST_FUZZY_WORD))
            node = 0
            self.most[0] = max(self.most[0], edits)
            for letter in term:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.ends.append(None)
                    self.most.append(0)
                node = self.next[node][letter]
                self.most[node] = max(self.most[node], edits)
            self.ends[node] = (stem, edits)
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[tuple[int, int]] = []
        self.start = self._state({(0, 0, "")})

    def _state(self, members: set[tuple[int, int, str]]) -> int:
        """Number of the joint state; members are (trie node, edits made, letter
        that must come next to end a swap)."""
        todo = list(members)
        while todo:  # a letter of the term may be missing in the word
            node, edits, due = todo.pop()
            for child in self.next[node].values() if not due else ():
                if edits < self.most[child] and (child, edits + 1, "") not in members:
                    members.add((child, edits + 1, ""))
                    todo.append((child, edits + 1, ""))
        key = frozenset(members)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            ends = [(self.ends[n][0], e) for n, e, due in key if not due and self.ends[n] and e <= self.ends[n][1]]
            none = 9
            self.accepts.append((min([e for _, e in ends], default=none),
                                 min([e for stem, e in ends if stem], default=none)))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, edits, due in self.members[state]:
            if due:
                if letter == due:
                    after.add((node, edits, ""))
                continue
            if letter in self.next[node]:
                after.add((self.next[node][letter], edits, ""))
            if edits < self.most[node]:
                after.add((node, edits + 1, ""))
                for other, child in self.next[node].items():
                    if edits < self.most[child]:
                        after.add((child, edits + 1, ""))
                    swapped = self.next[child].get(letter)
                    if swapped is not None and edits < self.most[swapped]:
                        after.add((swapped, edits + 1, other))
        self.moves[state][letter] = self._state(after) if after else -1
        return self.moves[state][letter]

    def edits(self, word: str) -> int | None:
        """Fewest edits by which the word is, or starts with, a term; else None."""
        state, stem = self.start, 9
        for letter in word:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state < 0:
                return stem if stem < 9 else None
            stem = min(stem, self.accepts[state][1])
        best = min(stem, self.accepts[state][0])
        return best if best < 9 else None


def _quoted(text: str, begin: int, end: int) -> bool:
    """Whether a quotation opens before and closes after a hit, within the window."""
    before, after = text[max(0, begin - WINDOW):begin], text[end:end + WINDOW]
    opened = max(before.rfind(c) for c in _OPENING)
    if opened < 0 or not any(c in after for c in _CLOSING):
        return False
    mark = before[opened]
    return mark != '"' or before.count(mark) % 2 == 1


class Scorer:
    """Scores texts with a lexicon and the weights of its kinds of hits."""

    #: Start of the fit: no hit, any exact hit, and more exact, misspelled and quoted hits.
    PRIOR = np.array([-3.0, 5.0, 1.0, 1.0, 1.0])

    def __init__(self, terms: dict[str, bool]):
        self.lexicon, self.weights = Lexicon(terms), self.PRIOR.copy()
        self.harmless: set[str] = set()
        self.harmful: set[str] = set()

    def hits(self, text: str) -> tuple[int, int, int]:
        """Exact, misspelled and quoted hits in a text that has some."""
        exact = fuzzy = quoted = 0
        for word in _WORD.finditer(text):
            edits = self.lexicon.edits(word[0])
            if edits is not None:
                if _quoted(text, word.start(), word.end()):
                    quoted += 1
                elif edits:
                    fuzzy += 1
                else:
                    exact += 1
        return exact, fuzzy, quoted

    def features(self, texts: list[str]) -> np.ndarray:
        """A row for each text: 1, whether it has an exact hit, and hits by kind, at most 3 of each."""
        lowered = [t.lower() for t in texts]
        blocks = [set(t.split()) for t in lowered]
        if len(self.harmless) > REMEMBERED_BLOCKS:
            self.harmless.clear()
        for block in set().union(*blocks) - self.harmless - self.harmful:
            bad = any(self.lexicon.edits(w) is not None for w in _WORD.findall(block))
            (self.harmful if bad else self.harmless).add(block)
        out = np.zeros((len(texts), len(self.PRIOR)))
        out[:, 0] = 1
        for i, own in enumerate(blocks):
            if not own.isdisjoint(self.harmful):
                out[i, 2:] = np.minimum(self.hits(lowered[i]), 3)
                out[i, 1] = out[i, 2] > 0
        return out

    def fit(self, texts: list[str], toxic: np.ndarray, steps: int = 400) -> None:
        """Logistic regression, held near the start weights; no hit lowers a score."""
        x, w = self.features(texts), self.PRIOR.copy()
        for _ in range(steps):
            slope = x.T @ (1 / (1 + np.exp(-x @ w)) - toxic) + (w - self.PRIOR)
            w -= slope / (1 + 0.25 * (x ** 2).sum())
            w[1:] = np.maximum(w[1:], 0)
        self.weights = w

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(texts) @ self.weights))


def train_scorer(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Scorer:
    """Scorer learned from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    Takes ``documents`` rows of each label at most, those with the smallest
    hash of their id.  Half of them give the lexicon, the other half the weights.
    Without labelled rows the lexicon is empty and every score low.
    """
    ids = None
    for toxic in (0, 1):
        own = (labels.filter(F.col("toxic") == toxic).select("doc_id", "toxic")
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
        ids = own if ids is None else ids.union(own)
    # At most 2 * ``documents`` ids, so they can go to every task.
    rows = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").filter("text is not null")
            .toPandas().sort_values(["doc_id", "toxic", "text"]))
    learn = (rows["doc_id"].to_numpy() // 7) % 4 != 0
    texts, toxic = rows["text"].to_numpy(object), rows["toxic"].to_numpy(float)
    scorer = Scorer(learn_terms(texts[learn & (toxic == 1)].tolist(), texts[learn & (toxic == 0)].tolist()))
    if (~learn).any():
        scorer.fit(texts[~learn].tolist(), toxic[~learn])
    return scorer


def score_documents(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.7 up) for every row.

    A null or empty text has no hits and gets the lowest score.
    """
    terms, weights = scorer.lexicon, scorer.weights

    def run(batches):
        own = Scorer({})
        own.lexicon, own.weights = terms, weights
        for batch in batches:
            scores = own.scores([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
