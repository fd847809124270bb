"""Near-duplicate groups: an exact n-gram Jaccard self-join.

Prefix filtering puts the tokens (shingle hashes) of every document into one
global order, rare tokens first.  Two sets that are similar enough share a
token within their prefixes, whatever the order; so a candidate pair must
pass the filter under several orders before its sets are compared.  Small
parity sketches rule out most pairs before sets are moved at all.

Only classes of documents with equal sets take part.  A candidate bucket
holds the classes with one prefix token.  Pairs inside a bucket aren't
written out: first each member is compared with the bucket's best connected
member, which joins the copies of one text at once.  Then only members that
are still in different components are paired, so no link between components
is lost while a group of n copies costs about n comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blackspot.llm import hashing
from blackspot.llm.components import connected_components
from blackspot.session import checkpoint_dir

#: Frequent tokens that the order knows by count; the rest count as rare.
#: The bound limits what is broadcast.  It changes the order, not the result.
FREQUENT_TOKENS = 1 << 18
#: A batch reports the tokens that it has in at least so many documents.
FREQUENT_IN_BATCH = 2
#: Marks for the ids of documents whose sets are compared.
ID_SLOTS = 1 << 20
#: Salts of the further token orders that a candidate pair must pass.
FURTHER_ORDERS = (0x51ED270B, 0x2545F491)


def _frequent_counts(size: int):
    def run(batches):
        for batch in batches:
            found = np.concatenate([np.empty(0, np.int64), *hashing.shingle_sets(batch.column("text"), size)])
            found.sort()
            # A token found n times equals the one ``more`` places on n - more times,
            # so only frequent tokens are copied and counted.
            more = FREQUENT_IN_BATCH - 1
            tokens, counts = np.unique(found[more:][found[more:] == found[:len(found) - more]]
                                       if len(found) > more else found[:0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens), pa.array(counts.astype(np.int64) + more)], ["token", "n"])
    return run


class TokenOrder:
    """Global token order: rare tokens first, frequent ones by their count."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], counts[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(self.tokens)] = True

    @staticmethod
    def _slot(tokens: np.ndarray) -> np.ndarray:
        return tokens & ((1 << 20) - 1)

    def count(self, tokens: np.ndarray) -> np.ndarray:
        """Corpus count of each token, 0 for a rare one."""
        found = np.zeros(len(tokens), np.int64)
        seen = np.flatnonzero(self.maybe[self._slot(tokens)])
        if len(seen):
            at = np.minimum(np.searchsorted(self.tokens, tokens[seen]), len(self.tokens) - 1)
            found[seen] = np.where(self.tokens[at] == tokens[seen], self.counts[at], 0)
        return found

    def prefix(self, tokens: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
        """The first ``length`` of a set's sorted tokens in this order; another
        ``salt`` orders tokens of equal count in another way."""
        count = self.count(tokens)
        if not salt and not count.any():
            return tokens[:length]
        tie = hashing.mix(tokens.view(np.uint64) ^ np.uint64(salt)) if salt else tokens
        return tokens[np.lexsort((tie, count))[:length]]


def prefix_length(n: int, percent: int) -> int:
    """Tokens of an n-token set, one of which any similar set must share."""
    return n + 1 - -(-percent * n // 100)


def sketch(tokens: np.ndarray) -> bytes:
    """Parity bitmap of a set, of one to two bits a token and 64 at least.

    Each token flips one bit.  Tokens in both of two sets leave no trace in
    the difference of their bitmaps, so it has no more bits than the sets
    have tokens apart.
    """
    size = 64 << max(0, int(len(tokens) - 1).bit_length() - 5)
    flips = np.bincount(tokens & (size - 1), minlength=size) & 1
    return np.packbits(flips.astype(bool), bitorder="little").tobytes()


def least_apart(x: bytes, y: bytes) -> int:
    """Tokens by which two sets differ at least, from their sketches."""
    a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    while len(a) != len(b):  # the halves of a bitmap add up to the next smaller one
        if len(a) < len(b):
            a, b = b, a
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _near_enough(percent: int):
    """Pairs whose sketches don't rule out that they are similar enough."""
    def run(batches):
        for batch in hashing.in_slices(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "sketch_a", "sketch_b")))
            keep = pa.array([(100 + percent) * least_apart(x, y) <= (100 - percent) * (n + m)
                             for n, m, x, y in rows], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])
    return run


def _profiles(size: int):
    """Class (hash of the set), size and sketch of every document's shingle set."""
    def run(batches):
        for batch in hashing.in_slices(batches):
            sets = list(hashing.shingle_sets(batch.column("text"), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([hashing.set_hash(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([sketch(s) if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "class", "n", "sketch"])
    return run


def _prefix_rows(size: int, percent: int, order: TokenOrder):
    """Prefix tokens of each class, once a task.

    ``most`` is the size up to which another set can be similar if this token
    is the first that both share: the tokens before it are then lost.
    """
    def run(batches):
        seen: set[int] = set()
        for batch in hashing.in_slices(batches):
            tokens, classes, sizes, most = [], [], [], []
            for own in hashing.shingle_sets(batch.column("text"), size):
                key = hashing.set_hash(own) if len(own) else None
                if key is None or key in seen:
                    continue
                seen.add(key)
                n = len(own)
                head = order.prefix(own, prefix_length(n, percent))
                tokens.append(head)
                classes.append(np.full(len(head), key))
                sizes.append(np.full(len(head), n, np.int32))
                left = n - np.arange(len(head))
                most.append(((100 + percent) * left // percent - n).astype(np.int32))
            kinds = (np.int64, np.int64, np.int32, np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*x, np.empty(0, k)]).astype(k))
                 for x, k in zip((tokens, classes, sizes, most), kinds)],
                ["token", "class", "n", "most"])
    return run


def _set_rows(size: int, slots: np.ndarray):
    """Sets of the documents whose id falls into one of the marked slots."""
    def run(batches):
        for batch in hashing.in_slices(batches):
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            picked = pa.array(slots[np.mod(ids, len(slots))])
            sets = list(hashing.shingle_sets(batch.column("text").filter(picked), size))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids).filter(picked), pa.array([hashing.set_hash(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "class", "tokens"])
    return run


def _similar(percent: int, order: TokenOrder):
    """Pairs that pass the filter of every further order and then the exact test."""
    def links(x: np.ndarray, y: np.ndarray) -> bool:
        heads = (prefix_length(len(x), percent), prefix_length(len(y), percent))
        for salt in FURTHER_ORDERS:
            if not len(np.intersect1d(order.prefix(x, heads[0], salt),
                                      order.prefix(y, heads[1], salt), assume_unique=True)):
                return False
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * shared >= percent * (len(x) + len(y) - shared)

    def run(batches):
        for batch in hashing.in_slices(batches):
            sets = [[np.frombuffer(v, np.int64) for v in batch.column(c).to_pylist()]
                    for c in ("tokens_a", "tokens_b")]
            keep = pa.array([links(x, y) for x, y in zip(*sets)], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])
    return run


def _pair(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group every document with those reachable by near-duplicate links.

    ``docs`` needs doc_id and text.  Two documents link when their sets of
    distinct shingles have a Jaccard similarity of at least ``percent`` / 100.
    A text with fewer words than a shingle counts as one shingle; a null text
    or one without words has an empty set and links with nothing.  Rows with
    a null doc_id keep a null component_id but still carry links.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group, one row for each input row.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")
    texts = docs.select("text")
    often = (texts.mapInArrow(_frequent_counts(shingle_words), "token long, n long")
             .groupBy("token").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "token").limit(FREQUENT_TOKENS).toPandas())
    order = TokenOrder(often["token"].to_numpy(np.int64), often["n"].to_numpy(np.int64))

    profiles = docs.mapInArrow(_profiles(shingle_words),
                               "doc_id long, class long, n long, sketch binary").checkpoint()
    same_token = Window.partitionBy("token")
    buckets = (texts.mapInArrow(_prefix_rows(shingle_words, percent, order),
                                "token long, class long, n int, most int")
               .withColumn("first", F.min("class").over(same_token))
               .withColumn("last", F.max("class").over(same_token))
               .withColumn("members", F.sum(F.shiftrightunsigned(F.xxhash64("class"), 32)).over(same_token))
               .filter("first <> last")
               # Copies share many tokens; buckets with the same members become one.
               .groupBy(F.xxhash64("first", "last", "members").alias("token"), "class")
               .agg(F.max("n").alias("n"), F.max("most").alias("most"), F.count("*").alias("tokens"))
               .checkpoint())

    sketches = (buckets.select("class").distinct().join(profiles, "class")
                .groupBy("class").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch")).checkpoint())

    def linked(pairs: DataFrame) -> DataFrame:
        """Pairs of classes that are similar enough: first by their sketches, then
        by the sets of their first documents."""
        known = [sketches.select(F.col("class").alias(c), F.col("n").alias(f"n_{c}"),
                                 F.col("sketch").alias(f"sketch_{c}")) for c in "ab"]
        pairs = (pairs.join(known[0], "a").join(known[1], "b")
                 .mapInArrow(_near_enough(percent), "a long, b long").checkpoint())
        wanted = (pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
                  .join(profiles, "class").groupBy("class")
                  .agg(F.min(F.coalesce("doc_id", F.lit(0))).alias("doc_id")).checkpoint())
        # At most ID_SLOTS numbers; they leave out most other documents before the join.
        slots = np.zeros(ID_SLOTS, bool)
        slots[wanted.select(F.pmod("doc_id", F.lit(ID_SLOTS)).alias("slot")).distinct()
              .toPandas()["slot"].to_numpy(np.int64)] = True
        sets = (docs.mapInArrow(_set_rows(shingle_words, slots), "doc_id long, class long, tokens binary")
                .join(wanted, ["doc_id", "class"]).dropDuplicates(["class"]).checkpoint())
        left = sets.select(F.col("class").alias("a"), F.col("tokens").alias("tokens_a"))
        right = sets.select(F.col("class").alias("b"), F.col("tokens").alias("tokens_b"))
        return (pairs.join(left, "a").join(right, "b")
                .mapInArrow(_similar(percent, order), "a long, b long").checkpoint())

    # 1. Compare with the member of the bucket that shares most with others.
    degree = (buckets.join(buckets.groupBy("token").agg(F.sum("tokens").alias("shared")), "token")
              .groupBy("class").agg(F.sum("shared").alias("degree")))
    hubs = (buckets.join(degree, "class").groupBy("token")
            .agg(F.max(F.struct("degree", "class", "n", "most")).alias("hub")))
    near = (buckets.join(hubs, "token")
            .filter("class <> hub.class and n <= hub.most and hub.n <= most")
            .select(*_pair("class", "hub.class")).distinct().checkpoint())
    links = linked(near)

    # 2. Compare members that are still apart; one side leaves out the largest part.
    part = connected_components(links).select(F.col("node").alias("class"), "component")
    parted = (buckets.join(part, "class", "left")
              .select("token", "class", "n", "most", F.coalesce("component", "class").alias("part")))
    largest = (parted.groupBy("token", "part").agg(F.count("*").alias("members"))
               .groupBy("token").agg(F.max(F.struct("members", "part")).alias("top"),
                                     F.count("*").alias("parts")).filter("parts > 1"))
    apart = (parted.join(largest, "token").filter("part <> top.part")
             .select("token", F.col("class").alias("other"), F.col("n").alias("other_n"),
                     F.col("most").alias("other_most"), F.col("part").alias("other_part")))
    rest = (apart.join(parted, "token")
            .filter("part <> other_part and n <= other_most and other_n <= most")
            .select(*_pair("class", "other")).distinct().join(near, ["a", "b"], "left_anti"))
    more = linked(rest)

    groups = connected_components(links.union(more)).select(F.col("node").alias("class"), "component")
    grouped = (profiles.drop("sketch").join(groups, "class", "left")
               .withColumn("group", F.coalesce("component", "class")))
    first = grouped.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return (grouped.join(first, "group", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
                    .alias("component_id")))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the smallest doc_id.

    All columns are kept, as are rows with a null doc_id.
    """
    gone = (similar_groups(docs, shingle_words, percent).filter("component_id <> doc_id")
            .select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
