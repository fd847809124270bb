"""Language identification with a bidirectional gated recurrent network.

The network reads bytes.  One gated unit runs forwards and one backwards over
every text; their states label each position with a language, and a
document's probabilities are the mean over all its positions.  Training is
back-propagation through time with Adam in NumPy, on a bounded sample of
each language's texts.  Long texts are read in segments, all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackspot.llm.hashing import in_slices, text_buffers

#: Labelled documents of each language that the network learns from, about; all of a rarer language.
TRAINING_DOCUMENTS = 1_000
#: Bytes that a state runs over before it starts anew.
SEGMENT = 64
#: Segments labelled at once.
ROWS_AT_ONCE = 2_048
#: Label of a text without letters.
UNDETERMINED = "und"


class ByteTagger:
    """Labels every byte of a text; ``labels`` are its languages."""

    def __init__(self, labels: list[str], hidden: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        n, k = hidden, len(labels)

        def draw(*shape, scale):
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        # For each direction: byte values and recurrent weights of gate and state, and the label
        # weights.  Segments lie along the last axis, so each operation runs over adjacent values.
        self.weights = [draw(2 * n, 256, scale=0.3), draw(2 * n, n, scale=0.3), draw(k, n, scale=0.3),
                        draw(2 * n, 256, scale=0.3), draw(2 * n, n, scale=0.3), draw(k, n, scale=0.3),
                        np.zeros((k, 1), np.float32)]

    def _run(self, steps: np.ndarray, table: np.ndarray, recurrent: np.ndarray,
             gates: np.ndarray | None = None) -> np.ndarray:
        """States after each step; ``gates`` keeps what training needs."""
        n, rows = self.hidden, steps.shape[1]
        states = np.zeros((len(steps) + 1, n, rows), np.float32)
        both, seen = np.empty((2, 2 * n, rows), np.float32)
        for t, column in enumerate(steps):
            np.matmul(recurrent, states[t], out=both)
            np.take(table, column, axis=1, out=seen, mode="clip")
            both += seen
            np.tanh(both, out=both)
            gate, new = both[:n], both[n:]
            gate *= 0.5
            gate += 0.5
            np.subtract(new, states[t], out=states[t + 1])
            states[t + 1] *= gate
            states[t + 1] += states[t]
            if gates is not None:
                gates[t] = both
        return states

    def _labelled(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Label probabilities (position, label, segment) from the states of both runs."""
        scores = np.matmul(self.weights[2], ahead[1:])
        scores += np.matmul(self.weights[5], back[:0:-1])
        scores += self.weights[6]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def probabilities(self, steps: np.ndarray) -> np.ndarray:
        """Label probabilities for every byte; ``steps`` is (position, segment)."""
        fx, fh, _, bx, bh, _, _ = self.weights
        return self._labelled(self._run(steps, fx, fh), self._run(steps[::-1], bx, bh))

    def _gradients(self, steps: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        fx, fh, fy, bx, bh, by, _ = self.weights
        length, rows, n = len(steps), steps.shape[1], self.hidden
        runs = []
        for x, h, order in ((fx, fh, steps), (bx, bh, steps[::-1])):
            gates = np.empty((length, 2 * n, rows), np.float32)
            runs.append((self._run(order, x, h, gates), gates, order, h))
        error = self._labelled(runs[0][0], runs[1][0])
        error[:, target, np.arange(rows)] -= 1
        error /= length * rows
        out = []
        for (states, gates, order, h), y, wrong in zip(runs, (fy, by), (error, error[::-1])):
            inner = np.empty((length, 2 * n, rows), np.float32)
            carry = np.zeros((n, rows), np.float32)
            for t in range(length - 1, -1, -1):
                gate, new, old = gates[t, :n], gates[t, n:], states[t]
                carry += y.T @ wrong[t]
                inner[t, :n] = carry * (new - old) * 2 * gate * (1 - gate)
                inner[t, n:] = carry * gate * (1 - new * new)
                carry = carry * (1 - gate) + h.T @ inner[t]
            flat = order.ravel()
            dx = np.stack([np.bincount(flat, row, 256) for row in inner.transpose(1, 0, 2).reshape(2 * n, -1)])
            dh = np.matmul(inner, states[:-1].transpose(0, 2, 1)).sum(axis=0)
            dy = np.matmul(wrong, states[1:].transpose(0, 2, 1)).sum(axis=0)
            out += [dx.astype(np.float32), dh, dy]
        return [*out, error.sum(axis=(0, 2))[:, None]]

    def train(self, segments: np.ndarray, target: np.ndarray, rounds: int = 250,
              batch: int = 96, rate: float = 0.02, seed: int = 2) -> None:
        """Fit to ``segments`` (segment, position); labels are drawn equally often."""
        rng = np.random.default_rng(seed)
        by_label = [np.flatnonzero(target == k) for k in range(len(self.labels))]
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        for step in range(1, rounds + 1):
            chosen = np.concatenate([rng.choice(own, -(-batch // len(by_label))) for own in by_label])
            slope = self._gradients(np.ascontiguousarray(segments[chosen].T), target[chosen])
            speed = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
            for w, g, m, v in zip(self.weights, slope, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= speed * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities over all bytes of each text (rows without bytes: 0)."""
        length = np.diff(offsets)
        pieces = -(-length // SEGMENT)
        owner = np.repeat(np.arange(len(length)), pieces)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = offsets[owner] + place * SEGMENT
        size = np.minimum(SEGMENT, offsets[owner + 1] - begin)
        total = np.zeros((len(length), len(self.labels)))
        step = np.arange(SEGMENT)
        # Segments of like size go together, so short ones aren't padded much.
        order = np.argsort(-size, kind="stable")
        for k in range(0, len(order), ROWS_AT_ONCE):
            own = order[k:k + ROWS_AT_ONCE]
            here = step[:size[own[0]], None]
            inside = here < size[own]
            at = np.minimum(begin[own] + here, len(data) - 1)
            found = self.probabilities(np.where(inside, data[at], 0).astype(np.intp))
            np.add.at(total, owner[own], np.einsum("tkr,tr->rk", found, inside.astype(np.float32)))
        return total / np.maximum(length, 1)[:, None]


def _segments(batches, seed: int):
    """One to eight segments of each text, drawn by its id, with their language."""
    for batch in batches:
        langs, segments = [], []
        for number, text, lang in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "lang"))):
            data = text.encode()
            padded = data.ljust(SEGMENT)
            rng = np.random.default_rng([seed, number % 2 ** 64])
            for at in rng.integers(0, len(padded) - SEGMENT + 1, 1 + min(7, len(data) // SEGMENT)):
                segments.append(padded[at:at + SEGMENT])
                langs.append(lang)
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(segments, pa.binary())],
                                         ["lang", "segment"])


def train_tagger(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, seed: int = 3) -> ByteTagger | None:
    """Tagger for all labels of ``labelled`` (doc_id, text, lang).

    Learns from about ``documents`` rows of each language, those with the
    smallest hash of their id, and from all rows of a language that has fewer.
    None if no row has text and label.
    """
    known = labelled.filter("doc_id is not null and lang is not null and text <> ''").select("doc_id", "text", "lang")
    # A row for each language, so it can go to every task.
    sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("size")))
    share = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    rows = (known.join(sizes, "lang").filter(share * F.col("size") < documents).select("doc_id", "text", "lang")
            .mapInArrow(lambda batches: _segments(batches, seed), "lang string, segment binary")
            .toPandas().sort_values(["lang", "segment"]))
    if rows.empty:
        return None
    labels, target = np.unique(rows["lang"].to_numpy(str), return_inverse=True)
    tagger = ByteTagger(labels.tolist())
    if len(labels) > 1:
        tagger.train(np.frombuffer(b"".join(rows["segment"]), np.uint8).reshape(-1, SEGMENT), target)
    return tagger


def _predicted(batch: pa.RecordBatch, tagger: ByteTagger | None) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of every text of a batch (columns text and _spoken)."""
    data, offsets = text_buffers(batch.column("text"))
    spoken = batch.column("_spoken").to_numpy(zero_copy_only=False)
    names, scores = np.full(len(spoken), UNDETERMINED, object), np.zeros(len(spoken))
    if tagger is not None and len(data):
        found = tagger.pooled(data, offsets)
        best = found.argmax(axis=1)
        names[spoken] = np.array(tagger.labels, object)[best[spoken]]
        scores[spoken] = np.minimum(found.max(axis=1), 1.0)[spoken]
    return names, scores


def _spoken():
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_spoken")


def identify(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs`` (doc_id, text).

    A text that is null or has no letter gets ``und`` and score 0, as does
    every text if there is no tagger.
    """
    def run(batches):
        for batch in batches:
            names, scores = _predicted(batch, tagger)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"])

    return (docs.select("doc_id", "text", _spoken())
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def keep_identified(docs: DataFrame, tagger: ByteTagger | None, least_score: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose language is found with at least ``least_score``.

    Texts without a letter go; without a tagger all others stay.
    """
    if tagger is None:
        return docs.filter(_spoken())

    def run(batches):
        for batch in in_slices(batches):
            names, scores = _predicted(batch, tagger)
            keep = pa.array((names != UNDETERMINED) & (scores >= least_score), pa.bool_())
            kept = batch.filter(keep)
            yield pa.RecordBatch.from_arrays(kept.columns[:-1], kept.schema.names[:-1])

    return docs.select("*", _spoken()).mapInArrow(run, docs.schema)
