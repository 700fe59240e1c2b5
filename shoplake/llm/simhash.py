"""SimHash near-duplicate groups found with BK-trees.

A document's fingerprint holds, for each of 64 bits, whether most of its shingles' hashes have that
bit set. Fingerprints that differ in few bits are linked. To find the links without comparing all
pairs, the 64 bits are cut into blocks: two fingerprints within the radius agree on all but
``radius`` blocks, so they share a shard for at least one choice of the other blocks. Each shard's
fingerprints form a BK-tree, whose children are keyed by their Hamming distance to the parent, and
a search follows only the edges that can lead to a fingerprint within the radius. A shard larger
than a task should hold is cut into chunks, and every pair of chunks meets in a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components, local_labels, stored

BITS = 64
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
LOWER_CASE = bytes.maketrans(UPPER + b"\t\n\x0b\x0c\r", LOWER + b"     ")
# Hashes whose bits are counted at once; very long texts are counted in several blocks.
HASH_BLOCK = 1 << 16
# Tree positions that one search step looks at, at most, unless a single query needs more.
STEP = 1 << 20


def fingerprint(text: str, words: int = 4, seed: int = 42) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    tokens = [w for w in text.encode("utf-8", "replace").translate(LOWER_CASE).split(b" ") if w]
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(tokens) - words + 1)
    spans = zip(starts[:last].tolist(), ends[min(words, len(tokens)) - 1:].tolist())
    hashes = np.fromiter((xxh64_intdigest(line[a:b], seed) for a, b in spans), np.uint64, last)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, last, HASH_BLOCK):
        block = hashes[at:at + HASH_BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed long) of every row; a NULL text counts as empty."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = docs.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py() or "", words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names=schema.names)

    return docs.mapInArrow(hashed, schema)


class BKForest:
    """One BK-tree per shard over a sorted array of shard numbers, built and searched level by level."""

    def __init__(self, prints: np.ndarray, shard: np.ndarray):
        self.prints = prints
        first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        self.root = np.repeat(first, np.diff(np.r_[first, len(shard)]))
        parents, distances, children = [], [], []
        waiting = np.setdiff1d(np.arange(len(prints)), first, assume_unique=True)
        parent = self.root[waiting]
        while len(waiting):
            far = np.bitwise_count(prints[waiting] ^ prints[parent]).astype(np.int64)
            edge = parent * (BITS + 1) + far
            order = np.argsort(edge, kind="stable")
            waiting, edge = waiting[order], edge[order]
            taken = np.r_[True, edge[1:] != edge[:-1]]
            child = np.repeat(waiting[taken], np.diff(np.r_[np.flatnonzero(taken), len(edge)]))
            parents.append(edge[taken])
            children.append(waiting[taken])
            waiting, parent = waiting[~taken], child[~taken]
        self.edges = np.concatenate(parents) if parents else np.zeros(0, np.int64)
        self.children = np.concatenate(children) if children else np.zeros(0, np.int64)
        order = np.argsort(self.edges)
        self.edges, self.children = self.edges[order], self.children[order]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of position pairs within the radius; each query searches its own shard's tree."""
        pending = [(np.arange(len(self.prints)), self.root)]
        while pending:
            query, node = pending.pop()
            if len(query) > STEP:
                half = len(query) // 2
                pending += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            far = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = far <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.edges, node * (BITS + 1) + np.maximum(far - radius, 0))
            high = np.searchsorted(self.edges, node * (BITS + 1) + np.minimum(far + radius, BITS), "right")
            width = high - low
            if width.any():
                into = np.repeat(low - np.r_[0, np.cumsum(width)[:-1]], width) + np.arange(width.sum())
                pending.append((np.repeat(query, width), self.children[into]))


def block_keys(print_col: str, blocks: int, radius: int) -> Column:
    """One shard key per choice of ``blocks - radius`` bit blocks: the choice and the bits in it."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("choice"), F.col(print_col).bitwiseAND(F.lit(m).cast("long"))
                              .alias("bits")) for i, m in enumerate(signed)])


def near_links(prints: DataFrame, radius: int = 4, blocks: int = 6, chunk: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits of each other.

    Each shard gives its fingerprints' local groups as links to the group's first member, so a
    group of any size gives no more links than members.
    """
    sharded = prints.select("fingerprint", F.explode(block_keys("fingerprint", blocks, radius)).alias("shard"))
    sizes = sharded.groupBy("shard").count().where("count > 1")
    chunks = F.ceil(F.col("count") / chunk).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    keyed = (sharded.join(sizes, "shard").withColumn("chunks", chunks).withColumn("own", own)
             .withColumn("other", other)
             .select("fingerprint", F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("tree")))
    schema = prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).schema

    def search(trees: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        forest = BKForest(values.view(np.uint64), trees)
        labels = np.arange(len(values))
        for a, b in forest.links(radius):
            labels = local_labels(len(values), a, b, labels)
        linked = np.flatnonzero(labels != np.arange(len(values)))
        return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[labels[linked]])],
                                          names=["a", "b"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            trees = np.concatenate([rest[0], batch.column(0).to_numpy()])
            values = np.concatenate([rest[1], batch.column(1).to_numpy()])
            whole = np.searchsorted(trees, trees[-1]) if len(trees) else 0  # the last tree may go on
            if whole:
                yield search(trees[:whole], values[:whole])
            rest = trees[whole:], values[whole:]
        if len(rest[0]):
            yield search(*rest)

    return (keyed.repartition("tree").sortWithinPartitions("tree").select("tree", "fingerprint")
            .mapInArrow(linked, schema))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                          radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Shingles of ``words`` words are taken from the whole text, lower-cased in A-Z. Documents whose
    fingerprints differ in at most ``radius`` bits are linked, and ``component_id`` is the smallest
    doc_id that can be reached by links, the own one included. ``fingerprint`` is a signed long.

    A NULL, empty or white-space text has fingerprint 0 and is linked like any other. Repeated
    rows give a row each; a NULL id stays NULL and is never a component's id unless the component
    holds no other. Other columns are ignored, and an empty table gives no rows.
    """
    found = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    least = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(near_links(least.select("fingerprint"), radius))
    classes = (least.join(groups.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
