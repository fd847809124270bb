"""Packs documents' tokens into sequences of a fixed capacity.

The plan is made from the histogram of piece lengths, not from documents: best
fit, longest first, where all pieces of one length and all sequences with the
same room are handled at once.  The histogram has at most one row for each
length up to the capacity.  Pieces then take the planned places by their rank
within their length.
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackspot.llm import bpe
from blackspot.operators.ordering import ordered_position
from blackspot.session import checkpoint_dir

#: Encoded words that a task remembers between batches.
REMEMBERED_WORDS = 600_000


class IdEncoder(bpe.WordEncoder):
    """Token ids only; the tokenizers library encodes the words that are new."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__(vocabulary)
        self.model = Tokenizer.from_str(vocabulary).model

    def _encoded(self, word: str) -> bytes:
        spelled = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        ids = [token.id for token in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_ids(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        packed = self.packed
        if len(packed) > REMEMBERED_WORDS:
            packed.clear()
        packed |= {token: struct.pack("<I", number) for token, number in self.special.items()}
        blocks = [self._blocks(text or "") for text in texts]
        for block in set().union(*blocks).difference(packed):
            # Letters alone are one word.
            words = [block] if block.isalpha() else self.pieces.findall(block)
            packed[block] = b"".join([packed.get(w) or self._encoded(w) for w in words])
        return [b"".join([packed[block] for block in own]) for own in blocks]


_encoders: dict[int, IdEncoder] = {}


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, end: int = 0,
                 digests: bool = False) -> DataFrame:
    """The token ids of every document and the id ``end``, cut at ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids; with ``digests`` their
    CRC-32 (of little-endian 32-bit integers) takes the place of the ids.
    """
    file = bpe.read_vocabulary(vocabulary)
    last = struct.pack("<I", end)

    def run(batches):
        key = zlib.crc32(file.encode())
        if key not in _encoders:
            _encoders[key] = IdEncoder(file)
        own = _encoders[key]
        for batch in (b.slice(at, bpe.ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, bpe.ROWS_AT_ONCE)):
            rows = [(doc, k, (ids + last)[k * capacity * 4:(k + 1) * capacity * 4])
                    for doc, ids in zip(batch.column("doc_id").to_pylist(), own.encode_ids(batch.column("text").to_pylist()))
                    for k in range(len(ids) // 4 // capacity + 1)]
            docs_, pieces, parts = zip(*rows) if rows else ((), (), ())
            lengths = np.array([len(part) // 4 for part in parts], np.int64)
            if digests:
                ids = pa.array([zlib.crc32(part) for part in parts], pa.int64())
            else:
                bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(parts), "<i4")))
            number = pa.array(pieces, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs_, pa.int64()), number, pa.array(np.array(pieces, np.int64) * capacity), pa.array(lengths), ids],
                ["doc_id", "piece", "start", "length", "ids_crc32" if digests else "ids"])

    kind = "ids_crc32 long" if digests else "ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, piece int, start long, length long, {kind}")


class Places(NamedTuple):
    """Places for the pieces of one length with ranks from ``first`` to before
    ``until``: ``copies`` of them in a row, from ``offset`` on, in every sequence
    from ``sequence`` on."""
    length: int
    first: int
    until: int
    copies: int
    sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Places]:
    """Best fit, longest first, of ``counts`` pieces by length.

    Work and result depend on the capacity, not on the counts.  A length opens or
    splits at most three groups of alike sequences, and a group's room more than
    halves whenever pieces are put in, so there are at most
    ``3 * capacity * log2(capacity)`` rows.
    """
    rooms: dict[int, list[tuple[int, int]]] = {}  # room left: (sequences, the first one's number)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, until = 0, counts[length]
        while rank < until:
            room = min((r for r in rooms if r >= length), default=capacity)
            if room not in rooms:
                new = -(-(until - rank) // (capacity // length))
                rooms[room] = [(new, opened)]
                opened += new
            sequences, number = rooms[room].pop()
            # As many copies as fit: the sequence that just took one has the least room.
            copies = min(room // length, until - rank)
            filled = min(sequences, (until - rank) // copies)
            plan.append(Places(length, rank, rank + filled * copies, copies, number, capacity - room))
            rank += filled * copies
            rooms.setdefault(room - copies * length, []).append((filled, number))
            if filled < sequences:
                rooms[room].append((sequences - filled, number + filled))
            if not rooms[room]:
                del rooms[room]
    return plan


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, end: int = 0,
                   digests: bool = False) -> DataFrame:
    """Every piece of :func:`token_pieces` with its ``sequence_id`` and ``offset`` there.

    ``docs`` needs doc_id and text.  A null or empty text has only the end id.
    Repeated rows and null ids are packed like any other row; an empty table gives
    no rows.  Each sequence is filled from 0 on without gaps.
    """
    checkpoint_dir(docs.sparkSession)
    # Ordering reads its input twice, so the tokens are kept first.
    pieces = ordered_position(token_pieces(docs, vocabulary, capacity, end, digests).checkpoint(),
                              ["length", "doc_id", "piece"])
    counts = {length: n for length, n in pieces.groupBy("length").count().collect()}
    before, total = {}, 0
    for length in sorted(counts):
        before[length] = total
        total += counts[length]
    plan = [(p.length, before[p.length] + p.first, before[p.length] + p.until, *p[3:])
            for p in plan_sequences(counts, capacity)]
    places = docs.sparkSession.createDataFrame(
        plan, "length long, first long, until long, copies long, sequence long, offset0 long")
    within = F.col("position") - F.col("first")
    there = (F.col("position") >= F.col("first")) & (F.col("position") < F.col("until"))
    # The plan's size has a bound that depends on the capacity alone.
    return (pieces.join(F.broadcast(places.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) & there)
            .select("doc_id", "piece", "start", "length", "ids_crc32" if digests else "ids",
                    (F.col("sequence") + F.floor(within / F.col("copies"))).alias("sequence_id"),
                    (F.col("offset0") + within % F.col("copies") * F.col("length")).alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of every packed sequence, from the pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
