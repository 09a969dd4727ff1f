"""Link documents whose word shingles overlap, by signature trees over groups of candidates."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probelens.llm.components import connected_components
from probelens.llm.storage import cut, send_package
from probelens.llm.text import lower_ascii, shingle_hashes

#: Shingles and percentage of common shingles that make near duplicates.
SHINGLE_WORDS = 5
PERCENT = 80
#: Sketch keys of a text, see ``sketch_keys``.
BANDS = 80
#: Documents compared in one task. Larger groups are split into pairs of blocks.
BLOCK = 2048
#: Documents in a leaf of the signature tree, and children of a node above.
LEAF = 16
#: Up to so many candidate ids are sent to all tasks; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def size_classes(percent: int, largest: int) -> list[int]:
    """First sizes of classes such that linked sets are in the same or the next class."""
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 100 // percent + 1)
    return [*first, first[-1] * 100 // percent + 1]


def signatures(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which every linked pair of different sets has one in common.

    A linked pair differs in at most d shingles, where d follows from the size
    class of the smaller set. If the shingles are dealt by hash into d + 2
    parts, at least two parts are the same in both sets, so the combined hash of each
    part is a key. Sets with other content rarely agree in a whole part, however
    many single shingles they share. A set signs for its own size class and for the one
    below. Empty parts count only for sets with two or more of them.

    Returns the keys and the row that each belongs to.
    """
    first = np.array(size_classes(percent, int(sizes.max(initial=1))))
    classes = np.searchsorted(first, sizes, side="right") - 1
    hashes = hashes.view(np.uint64)
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    keys, owners = [], []
    for level in (classes, classes - 1):
        apart = np.where((level >= 0) & (sizes > 0),
                         (first[np.maximum(level, 0) + 1] - 1) * (100 - percent) // percent, 0)
        parts = np.where(apart > 0, apart + 2, 0)  # equal sets have been put together before
        used = np.repeat(parts > 0, sizes)
        start = np.cumsum(parts) - parts
        row = np.repeat(np.arange(len(sizes)), sizes)[used]
        place = start[row] + ((hashes[used] >> np.uint64(17)) % parts[row].astype(np.uint64)).astype(np.int64)
        total = int(parts.sum())
        combined = np.zeros(total, np.uint64)
        np.add.at(combined, place, mixed[used])
        filled = np.bincount(place, minlength=total) > 0
        owner = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(total) - start[owner]
        gaps = np.bincount(owner[~filled], minlength=len(sizes))
        keep = filled | (gaps[owner] >= 2)
        salt = (level[owner].astype(np.uint64) << np.uint64(32)) + number.astype(np.uint64)
        combined = (combined ^ (salt * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0x94D049BB133111EB)
        keys.append(combined[keep].view(np.int64))
        owners.append(owner[keep])
    return np.concatenate(keys), np.concatenate(owners)


def sketch_keys(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``BANDS`` keys a set, of which linked sets have one in common but for one pair in 10 billion.

    Each key combines so many minimum hashes that sets at the limit agree in a
    quarter of their keys, and sets that share a passage only in hardly any. A minimum
    is taken over the shingles dealt to its slot, or over all of them if it got none.

    Returns the keys and the row that each belongs to.
    """
    rows = int(math.log(0.25) / math.log(min(percent, 99) / 100))
    slots, unset = BANDS * rows, np.uint64(2**64 - 1)
    factors = np.random.default_rng(1).integers(0, 2**63, (2, slots)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    hashes = hashes.view(np.uint64)
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    slot = ((hashes >> np.uint64(17)) % np.uint64(slots)).astype(np.int64)
    least = np.full(len(sizes) * slots, unset)
    np.minimum.at(least, np.repeat(np.arange(len(sizes)) * slots, sizes) + slot, mixed)
    least = least.reshape(len(sizes), slots)
    ends = np.cumsum(sizes)
    used = np.flatnonzero(sizes)
    for i in used:
        gaps = np.flatnonzero(least[i] == unset)
        if len(gaps):
            own = mixed[ends[i] - sizes[i]:ends[i], None]
            least[i, gaps] = ((own ^ factors[0, gaps]) * factors[1, gaps]).min(0)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(used), 1))
    for part in np.moveaxis(least[used].reshape(len(used), BANDS, rows), 2, 0):
        keys = (keys ^ part) * np.uint64(0x94D049BB133111EB)
        keys ^= keys >> np.uint64(31)
    return keys.ravel().view(np.int64), np.repeat(used, BANDS)


def _with_signatures(sets: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Replace ``shingles`` by ``keys``."""
    keys_of = signatures if exact else sketch_keys

    @F.arrow_udf("array<bigint>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for start in range(0, len(batch), 1000):
                part = batch[start:start + 1000]
                sizes = np.diff(part.offsets.to_numpy())
                keys, owners = keys_of(part.flatten().to_numpy(), sizes, percent)
                order = np.argsort(owners, kind="stable")
                ends = np.cumsum(np.bincount(owners, minlength=len(sizes)))
                out.append(pa.ListArray.from_arrays(
                    np.append(0, ends).astype(np.int32), pa.array(keys[order])))
            yield pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    return sets.withColumn("keys", sign("shingles")).drop("shingles")


def combined_keys(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer keys and nodes that connect the same nodes through common keys.

    A key that several nodes have stays with the smallest of them alone. Each
    other node shares a new key with that one, however many keys they had in common.
    """
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.diff(keys, prepend=0) != 0
    first[:1] = True
    least = nodes[first][np.cumsum(first) - 1]
    other, least = nodes[nodes != least], least[nodes != least]
    mixed = (other.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ least.view(np.uint64)
    new, at = np.unique((mixed * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64), return_index=True)
    return np.concatenate([keys[first], new, new]), np.concatenate([nodes[first], other[at], least[at]])


def _combined_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the keys of each batch, so that a frequent key is shuffled once a batch."""
    for batch in batches:
        lists = batch.column("keys")
        nodes = np.repeat(batch.column("node").to_numpy(), np.diff(lists.offsets.to_numpy()))
        keys, nodes = combined_keys(lists.flatten().to_numpy(), nodes)
        yield pa.record_batch({"key": keys, "node": nodes})


class SignatureTree:
    """Sets of shingles under nodes with OR-combined bitmaps and size ranges.

    A bit stands for a shingle that at least two of the sets have, so the bits two
    nodes share bound the overlap of any sets below them.
    """

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        _, token, count = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = count[token] > 1
        number = np.cumsum(count > 1) - 1
        width = int(number[-1]) // 64 + 1 if len(number) else 1
        bits = np.zeros((len(sizes), max(width, 1)), np.uint64)
        at = number[token[shared]]
        np.bitwise_or.at(bits, (owner[shared], at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
        self.order = np.lexsort((*bits[:, :4].T, sizes))
        self.sizes, self.bits = sizes[self.order], bits[self.order]
        self.levels = [(self.bits, self.sizes, self.sizes)]
        step = LEAF
        while len(self.levels[-1][0]) > 1:
            below, least, most = self.levels[-1]
            cuts = np.arange(0, len(below), step)
            self.levels.append((np.bitwise_or.reduceat(below, cuts), np.minimum.reduceat(least, cuts),
                                np.maximum.reduceat(most, cuts)))

    def links(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Linked pairs of rows in blocks, by a traversal of node pairs from the root.

        A pair of nodes is left out if its sizes or its common bits rule out a
        link. Below the leaves the same test with single sets is exact. Pairs that
        the caller has connected meanwhile are left out too.
        """
        top = len(self.levels) - 1
        open_ = [(top, 0, 0)]
        while open_:
            level, a, b = open_.pop()
            if level == 0:
                continue
            bits, least, most = self.levels[level - 1]
            left = np.arange(a * LEAF, min((a + 1) * LEAF, len(bits)))
            right = np.arange(b * LEAF, min((b + 1) * LEAF, len(bits)))
            if level == 1 and self.joined(left, right):
                continue
            common = np.bitwise_count(bits[left, None] & bits[None, right]).sum(2, dtype=np.int64)
            common = np.minimum(common, np.minimum(most[left, None], most[None, right]))
            union = least[left, None] + least[None, right] - common
            union = np.maximum(union, np.maximum(least[left, None], least[None, right]))
            i, j = np.nonzero(100 * common >= percent * union)
            keep = left[i] < right[j] if level == 1 else left[i] <= right[j]
            i, j = left[i[keep]], right[j[keep]]
            if level == 1:
                if len(i):
                    yield i, j
            else:
                open_ += [(level - 1, x, y) for x, y in zip(i.tolist(), j.tolist(), strict=True)]

    def components(self, percent: int) -> np.ndarray:
        """For each set, in the order given, the row of a set it is connected with."""
        parent = np.arange(len(self.sizes))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        def joined(left: np.ndarray, right: np.ndarray) -> bool:
            first = root(int(left[0])) if len(left) else 0
            return all(root(x) == first for x in (*left.tolist(), *right.tolist()))

        self.joined = joined
        for i, j in self.links(percent):
            for x, y in zip(i.tolist(), j.tolist(), strict=True):
                x, y = root(x), root(y)
                if x != y:
                    parent[max(x, y)] = min(x, y)
        found = np.empty_like(parent)
        found[self.order] = self.order[[root(x) for x in range(len(parent))]]
        return found


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """``a`` and ``b`` for every set and one that it is connected with in its group."""
    table = table.select(["node", "cluster", "shingles"]).combine_chunks()
    order = pa.compute.sort_indices(table, [("cluster", "ascending"), ("node", "ascending")])
    nodes, cluster = table["node"].to_numpy()[order], table["cluster"].to_numpy()[order]
    first = np.flatnonzero(np.diff(nodes, prepend=nodes[0] - 1))  # repeated rows count once
    nodes, cluster = nodes[first], cluster[first]
    sets = table["shingles"].combine_chunks().take(order.take(pa.array(first)))
    sets = sets.combine_chunks() if isinstance(sets, pa.ChunkedArray) else sets
    offsets, hashes = sets.offsets.to_numpy(), sets.values.to_numpy()
    edges = np.flatnonzero(np.diff(cluster, prepend=cluster[0] - 1, append=cluster[-1] - 1))
    found = []
    for start, end in zip(edges, edges[1:], strict=False):
        sizes = np.diff(offsets[start:end + 1]).astype(np.int64)
        tree = SignatureTree(hashes[offsets[start]:offsets[end]], sizes)
        found.append(nodes[start:end][tree.components(percent)])
    found = np.concatenate(found)
    return pa.table({"a": nodes[found != nodes], "b": found[found != nodes]})


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          percent: int = PERCENT, exact: bool = True) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``: the smallest ``doc_id`` linked, itself included.

    Two texts are linked if 100 * common shingles >= ``percent`` * all
    shingles of both; links reach on from text to text. Letters A-Z count as lower case. A text with
    fewer than ``shingle_words`` words has one shingle, one without words none
    and no links. Returns ``doc_id`` and the two new columns, a row for each
    row of ``docs``; a row with a null id has the component of its text.

    1. Equal sets are put together, so copies cost nothing further on.
    2. Keys that every linked pair shares (see ``signatures``), or unless ``exact``
       almost surely shares (see ``sketch_keys``), give groups of
       candidates; each is shuffled once, with one edge per key and document.
    3. The sets of a group meet in a task, where a signature tree finds the
       links. A group above ``BLOCK`` documents is spread over pairs of blocks.
    """
    send_package(docs.sparkSession)
    texts = docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    shingles = F.col("shingles")
    signed = cut(_with_signatures(
        texts.withColumn("shingles", shingle_hashes(F.col("text"), shingle_words)).drop("text")
        .withColumn("node", F.when(F.size(shingles) > 0, F.xxhash64(F.array_sort(shingles))))
        .withColumn("n_shingles", F.size(shingles).cast("long")), percent, exact))
    classes = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("id"))
    same_key = Window.partitionBy("key")
    candidates = (signed.where("node is not null").select("node", "keys")
                  .mapInArrow(_combined_keys, "key long, node long")
                  .select(F.col("node").alias("a"), F.min("node").over(same_key).alias("b"))
                  .where("a != b"))
    links = _links_in_groups(texts, connected_components(candidates), classes, shingle_words, percent)
    linked = _with_roots(connected_components(links), "component")
    smallest = linked.join(classes, "node").groupBy("component").agg(F.min("id").alias("first"))
    named = (classes.join(linked.join(smallest, "component").drop("component"), "node", "left")
             .select("node", F.coalesce("first", "id").alias("component_id")))
    return (signed.drop("keys").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _with_roots(components: DataFrame, name: str) -> DataFrame:
    """Add the smallest node of each component, which belongs to it too."""
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    return components.union(roots).toDF("node", name)


def _links_in_groups(texts: DataFrame, groups: DataFrame, classes: DataFrame, shingle_words: int,
                     percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect what is linked within the groups of candidates.

    Small groups share tasks; a group above ``BLOCK`` sets is dealt into
    blocks, and each pair of blocks is a task.
    """
    members = _with_roots(groups, "cluster")
    counts = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    members = cut(members.join(counts, "cluster").join(classes, "node")
                  .withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
                  .select("node", "cluster", "blocks", "id"))
    total = members.count()
    if total <= BROADCAST_IDS:
        members = F.broadcast(members)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    together = F.pmod(F.xxhash64("cluster"), F.lit(total // BLOCK + 1))
    # The condition, always true, keeps Spark from hashing all texts before the join.
    text = F.when(F.col("blocks") > 0, F.col("text"))
    ready = (texts.join(members, F.col("doc_id").eqNullSafe(F.col("id")))
             .withColumn("shingles", shingle_hashes(text, shingle_words))
             .where(F.col("node") == F.xxhash64(F.array_sort("shingles")))  # an id may repeat
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "cluster", "shingles",
                     F.when(F.col("blocks") == 1, together).otherwise(F.col("cluster")).alias("task"),
                     F.least("other", own).alias("i"), F.greatest("other", own).alias("j")))
    return ready.groupBy("task", "i", "j").applyInArrow(
        lambda table: _linked(table, percent), "a long, b long")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Candidates come from sketches: exact keys are many at this similarity, and
    bring together most documents that have a passage in common.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), exact=False).where(
        F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti")


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs, shingle_words=3, percent=90)
