"""BPE encoding and decoding of whole texts with a word-level vocabulary.

The encoding of a word ends in one token only, and that token must stay apart
from the last token of what precedes it: merging the two texts anew gives
the same two tokens.  So the last token of every prefix describes the
encoding of the prefix.  The distinct words of a batch are inserted into a
trie, which is walked depth first; each prefix that words share is thus
encoded once, and a word's tokens are read back from the last tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import unicodedata
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

VOCABULARY = "word_bpe_49k.json"
#: Encoded words that a task remembers between batches.
REMEMBERED_WORDS = 250_000
#: Texts encoded at once, which bounds what a task holds of their tokens.
ROWS_AT_ONCE = 1_000

SEPARATORS = re.compile("[\x1c-\x1f]")


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default from the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts with one vocabulary; remembers the words it has seen."""

    def __init__(self, vocabulary: str):
        import regex

        spec = json.loads(vocabulary)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(a, b): i for i, (a, b) in enumerate(pairs)}
        # Tokens by spelling: those within a word, and those at its end.  A token
        # that its own merges don't rebuild never occurs.
        whole = [t for t in self.ids if self._merge(self._symbols(t)) == [t]]
        self.final = {t.removesuffix(self.end): t for t in whole if t.endswith(self.end)}
        self.inner = {t: t for t in whole if not t.endswith(self.end)}
        self.longest = max(map(len, [*self.final, *self.inner]))
        self.letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.parts = {a + b: (a, b) for a, b in self.rank}
        self.left: dict[str, list[tuple[str, int]]] = {}
        self.right: dict[str, list[tuple[str, int]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        token = {number: token for token, number in [*self.ids.items(), *self.special.items()]}
        self.token = pa.array([token.get(k) for k in range(max(token) + 1)], pa.large_string())
        # Ids (little-endian, 32 bits) of the words and blocks seen.
        self.packed: dict[str, bytes] = {}

    def _merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges in order of rank, leftmost first."""
        while len(symbols) > 1:
            ranks = [self.rank.get(p, len(self.rank)) for p in zip(symbols, symbols[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == len(self.rank):
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self.end) and len(token) > len(self.end):
            own = token.removesuffix(self.end)
            return [*own[:-1], own[-1] + self.end]
        return list(token)

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at a token's left (0) or right (1) edge while it is
        merged, smallest first, each with the rank of the merge that ends it."""
        edge, until = [], len(self.rank)
        while token:
            edge.append((token, until))
            parts = self.parts.get(token)
            if parts is None:
                break
            until, token = self.rank[parts], parts[side]
        return edge[::-1]

    def _follows(self, before: str, token: str) -> bool:
        """Whether ``token`` may stand right after ``before`` in an encoding.

        It may unless, at some time while both are merged, the two symbols at
        the border merge with each other first; of equal ranks the left one
        goes first.
        """
        key = (before, token)
        apart = self.apart.get(key)
        if apart is None:
            if before not in self.right:
                self.right[before] = self._edge(before, 1)
            if token not in self.left:
                self.left[token] = self._edge(token, 0)
            left, right, i, j, apart = self.right[before], self.left[token], 0, 0, True
            while i < len(left) and j < len(right):
                (x, x_ends), (y, y_ends) = left[i], right[j]
                border = self.rank.get((x, y))
                if border is not None and border < x_ends and border <= y_ends:
                    apart = False
                    break
                if x_ends <= y_ends:
                    i += 1
                else:
                    j += 1
            self.apart[key] = apart
        return apart

    def _last_token(self, text: str, last: list[str], tokens: dict[str, str]) -> str:
        """Last token of ``text``, whose shorter prefixes end in ``last``.

        ``tokens`` has the vocabulary by spelling, either the tokens within a
        word or those at its end.
        """
        if text in tokens:
            return tokens[text]
        for k in range(max(1, len(text) - self.longest), len(text)):
            token = tokens.get(text[k:])
            if token is not None:
                before = last[k]
                apart = self.apart.get((before, token))
                if self._follows(before, token) if apart is None else apart:
                    return token
        raise ValueError(f"the vocabulary can't encode {text!r}")

    def learn(self, words: set[str]) -> None:
        """Encode distinct words by one depth-first walk over their trie.

        Sorted words are the trie's leaves in that order; ``last`` is the path
        from the root, of which the next word keeps the shared prefix.
        """
        spelled = sorted([(w if w.isascii() and w.isprintable() else "".join([self.letters[b] for b in w.encode()]), w)
                          for w in words])
        path, last, ids, size = "", [""], self.ids, len(self.end)
        for text, word in spelled:
            if text in self.final:
                self.packed[word] = struct.pack("<I", ids[self.final[text]])
                continue
            same = len(commonprefix((path, text)))
            del last[same + 1:]
            # The last letter is read together with the word's end.
            for n in range(len(last), len(text)):
                last.append(self._last_token(text[:n], last, self.inner))
            path = text[:-1]
            tokens = [self._last_token(text, last, self.final)]
            at = len(text) - len(tokens[0]) + size
            while at:
                tokens.append(last[at])
                at -= len(last[at])
            tokens.reverse()
            self.packed[word] = struct.pack(f"<{len(tokens)}I", *[ids[t] for t in tokens])

    def _blocks(self, text: str) -> list[str]:
        """Parts of a text that are encoded on their own: special tokens, and
        lower-case runs without white space."""
        out: list[str] = []
        for part in self.split_special.split(text) if "<|" in text else [text]:
            if part in self.special:
                out.append(part)
            elif part:
                # Letters are lowered one by one, so a final sigma isn't special.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                # Python counts four control characters as white space, the pattern doesn't.
                out += self.pieces.findall(part) if SEPARATORS.search(part) else part.split()
        return out

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """(ids as little-endian 32-bit integers, text that they decode to) of each text."""
        packed = self.packed
        if len(packed) > REMEMBERED_WORDS:
            packed.clear()
            self.apart.clear()
        for token, number in self.special.items():
            packed[token] = struct.pack("<I", number)
        blocks = [self._blocks(text) for text in texts]
        new = {b: self.pieces.findall(b) for b in set().union(*blocks).difference(packed)}
        self.learn(set(chain.from_iterable(new.values())).difference(packed))
        for block, words in new.items():
            if words != [block]:
                packed[block] = b"".join([packed[w] for w in words])
        joined = [b"".join(map(packed.__getitem__, own)) for own in blocks]
        return list(zip(joined, self.decode(joined)))

    def decode(self, packed: list[bytes]) -> list[str]:
        """Texts of token ids (little-endian 32-bit integers), with a blank between tokens."""
        bounds = np.cumsum([0, *map(len, packed)]) // 4
        tokens = self.token.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
        if tokens.null_count:
            raise ValueError("the vocabulary lacks some of the token ids")
        own = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), tokens)
        return pc.binary_join(own, pa.scalar(" ", pa.large_string())).to_pylist()


_encoders: dict[str, WordEncoder] = {}


def encoder(vocabulary: str) -> WordEncoder:
    """The process's encoder for a vocabulary, built once."""
    key = hashlib.sha1(vocabulary.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]


def encode_documents(docs: DataFrame, vocabulary: str | None = None, digests: bool = False) -> DataFrame:
    """Token ids and decoded text of every document.

    ``docs`` needs doc_id and text; a null text is empty and has no tokens.
    Returns doc_id, n_tokens, ids (array of int) and decoded; with ``digests``
    the last two are ids_sha256 and decoded_sha256, hashed in the tasks so
    that the token lists needn't leave them.
    """
    file = read_vocabulary(vocabulary)

    def run(batches):
        own = encoder(file)
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            both = own.encode([t or "" for t in batch.column("text").to_pylist()])
            counts = pa.array([len(ids) // 4 for ids, _ in both], pa.int64())
            if digests:
                rest = [pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in both], pa.string()),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for _, t in both], pa.string())]
                names = ["ids_sha256", "decoded_sha256"]
            else:
                values = np.frombuffer(b"".join([ids for ids, _ in both]), "<i4")
                bounds = np.concatenate([[0], np.cumsum(counts.to_numpy())]).astype(np.int32)
                rest = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(values, pa.int32())),
                        pa.array([t for _, t in both], pa.string())]
                names = ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, *rest],
                                             ["doc_id", "n_tokens", *names])

    kinds = ("ids_sha256 string, decoded_sha256 string" if digests
             else "ids array<int>, decoded string")
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_tokens long, {kinds}")


def decode_documents(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id and decoded text of every row of ``tokens`` (doc_id, ids); null ids give an empty text."""
    file = read_vocabulary(vocabulary)

    def run(batches):
        own = encoder(file)
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            texts = own.decode([np.array(ids or (), "<u4").tobytes() for ids in batch.column("ids").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, decoded string")
