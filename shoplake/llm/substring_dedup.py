"""Remove passages that earlier documents already hold, by super-k-mer partitioning.

A window is a run of ``width`` words. Its minimiser is the pair of neighbouring words in it with the
lowest hash. Neighbouring windows mostly share their minimiser, so they travel together, as one
packed string, to the bucket of that minimiser. Equal windows have equal minimisers and meet in one
bucket, where sorting brings them together and comparing their words makes the counts exact. Each
packed string with shared windows is then told which documents come first, and every document looks
its own strings up.

Pairs found in many documents rank last, so a common phrase is a minimiser only inside passages that
repeat as a whole, and those are merged before they travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import stored

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
HASHED_LETTERS = 64
# Text bytes handled at once; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
# Documents, at most, on which common word pairs are looked for, and the share that makes a pair common.
SAMPLE = 10_000
COMMON = 1 / 1000
# Packed strings with shared windows are marked in a bit table of this many bits (8 MB).
MARK_BITS = 26
LAST = (1 << 63) - 1


def mixed(h: np.ndarray) -> np.ndarray:
    """Well spread values for 64-bit numbers."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def word_hashes(letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word, from its length and first letters.

    Equal words have equal hashes. Where different ones do too, comparing the words tells them apart.
    """
    size = end - start
    found = size.astype(U64)
    left = np.arange(len(start))
    for at in range(HASHED_LETTERS):
        left = left[size[left] > at]
        if not len(left):
            break
        found[left] = found[left] * BASE + letters[start[left] + at]
    return mixed(found)


class Words(NamedTuple):
    """Words of several texts in one buffer: where each begins and ends, its text, its hash."""

    buffer: bytes
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    @classmethod
    def of(cls, lines: list[bytes]) -> Words:
        """``lines`` hold words parted by single spaces."""
        buffer = b"\n".join([*lines, b""])
        letters = np.frombuffer(buffer, np.uint8)
        gap = (letters == 32) | (letters == 10)
        end = np.flatnonzero(gap)
        start = np.concatenate([[0], end[:-1] + 1])[:len(end)]
        text = np.cumsum(letters[end] == 10) - (letters[end] == 10)
        full = end > start
        start, end, text = start[full], end[full], text[full]
        return cls(buffer, start, end, text, word_hashes(letters, start, end))

    def windows(self, width: int) -> np.ndarray:
        """Which words begin a window that lies in one text."""
        fits = np.zeros(len(self.start), bool)
        if len(fits) >= width:
            fits[:len(fits) - width + 1] = self.text[:len(fits) - width + 1] == self.text[width - 1:]
        return fits

    def pairs(self) -> np.ndarray:
        """A hash for each word with the next."""
        return mixed(self.hash * U64(3) + np.append(self.hash[1:], U64(0)))


class Runs(NamedTuple):
    """Super-k-mers: first window (a word's position), bytes, text and minimiser of each."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    minimiser: np.ndarray


def super_kmers(words: Words, width: int, common: np.ndarray) -> Runs:
    """Runs of windows of one text that share their minimiser."""
    fits = words.windows(width)
    pairs = words.pairs()
    rank = pairs >> U64(1)
    if len(common) and len(pairs):
        at = np.minimum(np.searchsorted(common, pairs), len(common) - 1)
        rank |= (common[at] == pairs).astype(U64) << U64(63)
    size = 1
    while size * 2 <= width - 1:  # least rank of `size` pairs, then of the whole window
        rank = np.minimum(rank, np.append(rank[size:], np.full(min(size, len(rank)), ~U64(0))))
        size *= 2
    rest = width - 1 - size
    rank = np.minimum(rank, np.append(rank[rest:], np.full(min(rest, len(rank)), ~U64(0))))
    window = np.flatnonzero(fits)
    rank, text = rank[window], words.text[window]
    new = np.ones(len(window), bool)
    new[1:] = (rank[1:] != rank[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(window))[:len(first)] - 1
    return Runs(window[first], words.start[window[first]], words.end[window[last] + width - 1], text[first],
                rank[first])


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """The batch's texts (last column) as lines of words, in blocks, with each block's first row."""
    first, lines, held = 0, [], 0
    for row, value in enumerate(batch.column(batch.num_columns - 1), 1):
        lines.append(b" ".join(value.as_py().encode("utf-8").split()))
        held += len(lines[-1])
        if held >= BLOCK_BYTES or row == len(batch):
            yield first, lines
            first, lines, held = row, [], 0


def common_pairs(docs: DataFrame) -> np.ndarray:
    """Hashes of word pairs found in many documents of a bounded sample.

    They only steer how evenly buckets fill, never which windows are found.
    """
    sample = docs.select("text").sample(min(1.0, SAMPLE / max(docs.count(), 1)), seed=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, lines in blocks(batch):
                words = Words.of(lines)
                by_text = np.unique(np.stack([words.text.astype(U64), words.pairs()]), axis=1)[1]
                pair, docs_with = np.unique(by_text, return_counts=True)
                often = docs_with >= max(2, COMMON * len(lines) / 2)
                yield pa.RecordBatch.from_arrays([pa.array(pair[often].view(np.int64)), pa.array(docs_with[often])],
                                                 names=["pair", "docs"])

    found = (sample.mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
             .where(F.col("docs") >= max(2, COMMON * SAMPLE)).select("pair").toArrow())
    return np.sort(found["pair"].to_numpy().astype(np.int64).view(U64))


def bucketed(docs: DataFrame, width: int, common: np.ndarray, buckets: int) -> DataFrame:
    """Packed strings by bucket, each with the first and last document that holds it.

    A row carries all different strings that one block of texts has for a bucket, compressed.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdCompressor

        compress = ZstdCompressor(level=1).compress
        for batch in batches:
            rank = batch.column(0).to_numpy()
            for top, lines in blocks(batch):
                words = Words.of(lines)
                runs = super_kmers(words, width, common)
                seen: dict[bytes, int] = {}
                number = np.array([seen.setdefault(words.buffer[a:b], len(seen))
                                   for a, b in zip(runs.start.tolist(), runs.end.tolist())], np.int64)
                if not len(seen):
                    continue
                strings, docs_of = list(seen), rank[top + runs.text]
                bucket, first, last = np.zeros(len(seen), np.int64), np.full(len(seen), LAST), np.full(len(seen), -LAST)
                bucket[number] = (mixed(runs.minimiser) % U64(buckets)).astype(np.int64)
                np.minimum.at(first, number, docs_of)
                np.maximum.at(last, number, docs_of)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                parts = np.split(order, cuts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[order[np.append(0, cuts)]]),
                     pa.array([compress(b"\n".join([strings[i] for i in part.tolist()])) for part in parts]),
                     pa.array([compress(np.stack([first[part], last[part]]).tobytes()) for part in parts])],
                    names=["bucket", "strings", "docs"])

    return docs.select("rank", "text").mapInArrow(pack, "bucket long, strings binary, docs binary")


def shared_windows(lines: list[bytes], first: np.ndarray, last: np.ndarray, width: int) -> pa.RecordBatch:
    """For each packed string with a window of several documents: its key, and each window's first one.

    Windows that only one document holds have the largest number instead.
    """
    words = Words.of(lines)
    window = np.flatnonzero(words.windows(width))
    digest = np.zeros(len(window), U64)
    for i in range(width):
        digest = mixed(digest + words.hash[window + i])
    order = np.argsort(digest, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = digest[order[1:]] != digest[order[:-1]]
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))

    # Compare the words of windows that share a digest; differing ones get groups of their own.
    again = np.flatnonzero(~new)
    start, end = words.start[window[order]], words.end[window[order] + width - 1]

    def spelled(at: np.ndarray) -> list[bytes]:
        return [words.buffer[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())]

    texts = spelled(again)
    differ = again[~np.fromiter(map(eq, texts, spelled(head[again])), bool, len(again))]
    others: dict[bytes, int] = {}
    for at, text in zip(differ.tolist(), spelled(differ)):
        head[at] = others.setdefault(text, at)

    string = words.text[window[order]]
    least, greatest = np.full(len(order), LAST), np.full(len(order), -LAST)
    np.minimum.at(least, head, first[string])
    np.maximum.at(greatest, head, last[string])
    earliest = np.empty(len(order), np.int64)
    earliest[order] = np.where(least < greatest, least, LAST)[head]

    string = words.text[window]
    cuts = np.flatnonzero(np.diff(string)) + 1
    shared = [(i, part) for i, part in zip(string[np.append(0, cuts)], np.split(earliest, cuts))
              if part.min() < LAST] if len(window) else []
    return pa.RecordBatch.from_arrays(
        [*keys([lines[i] for i, _ in shared]), pa.array([part for _, part in shared], pa.list_(pa.int64()))],
        names=["key_a", "key_b", "earliest"])


def keys(strings: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """A 128-bit hash of each string as two signed numbers."""
    from xxhash import xxh3_128_digest

    halves = np.frombuffer(b"".join(map(xxh3_128_digest, strings)), np.int64).reshape(-1, 2)
    return pa.array(halves[:, 0]), pa.array(halves[:, 1])


def counted(packed: DataFrame, width: int) -> DataFrame:
    """Packed strings with shared windows, found bucket by bucket; input sorted by bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdDecompressor

        expand = ZstdDecompressor().decompress
        now, held = None, {}

        def found() -> pa.RecordBatch:
            spans = np.array(list(held.values()), np.int64)
            return shared_windows(list(held), spans[:, 0], spans[:, 1], width)

        for batch in batches:
            for bucket, strings, docs in zip(*(column.to_pylist() for column in batch.columns)):
                if bucket != now and held:
                    yield found()
                    held = {}
                now = bucket
                first, last = np.frombuffer(expand(docs), np.int64).reshape(2, -1).tolist()
                for string, a, b in zip(expand(strings).split(b"\n"), first, last):
                    known = held.get(string)
                    held[string] = (a, b) if known is None else (min(a, known[0]), max(b, known[1]))
        if held:
            yield found()

    return packed.mapInArrow(count, "key_a long, key_b long, earliest array<long>")


def marks(shared: DataFrame) -> np.ndarray:
    """A bit table of fixed size in which every key of ``shared`` is marked."""
    slot = F.col("key_a").bitwiseAND(F.lit((1 << MARK_BITS) - 1))
    bits = (shared.groupBy(F.shiftright(slot, 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(key_a & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << (MARK_BITS - 6), np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return table.view(U64)


def looked_up(docs: DataFrame, width: int, common: np.ndarray, marked: np.ndarray) -> DataFrame:
    """Each document's packed strings that may have shared windows, with their first word's position."""
    table = docs.sparkSession.sparkContext.broadcast(marked)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, lines in blocks(batch):
                words = Words.of(lines)
                runs = super_kmers(words, width, common)
                a, b = keys([words.buffer[i:j] for i, j in zip(runs.start.tolist(), runs.end.tolist())])
                slot = a.to_numpy().view(U64) & U64((1 << MARK_BITS) - 1)
                hit = np.flatnonzero(table.value[slot >> U64(6)] >> (slot & U64(63)) & U64(1))
                row = pa.array(top + runs.text[hit])
                word = runs.first[hit] - np.searchsorted(words.text, runs.text[hit])
                yield pa.RecordBatch.from_arrays(
                    [a.take(pa.array(hit)), b.take(pa.array(hit)), batch.column(0).take(row),
                     batch.column(1).take(row), pa.array(word)], names=["key_a", "key_b", "rank", "version", "word"])

    return docs.select("rank", "version", "text").mapInArrow(
        look, "key_a long, key_b long, rank long, version long, word long")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = 13) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of every row, joined by spaces.

    Words are runs of characters other than ASCII white space. A word goes if it lies in a window of
    ``width`` words that also begins in a document with a smaller id; windows are taken from the
    input, not from what is left. Ids are whole numbers.

    A NULL or empty text has no words. Rows that share an id do not remove each other's words, and
    neither do rows without one, which come after all others. Other columns are ignored; an empty
    table gives no rows.
    """
    if width < 3:
        raise ValueError(f"width must be at least 3, not {width}")
    docs = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("rank"),
        F.xxhash64(text_col).alias("version"), F.coalesce(text_col, F.lit("")).alias("text"))
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = common_pairs(docs)
    packed = bucketed(docs, width, common, buckets).repartition("bucket").sortWithinPartitions("bucket")
    shared = stored(counted(packed, width), "shared-windows")

    early = F.filter(F.transform("earliest", lambda doc, i: F.when(doc < F.col("rank"), F.col("word") + i)),
                     lambda at: at.isNotNull())
    windows = (looked_up(docs, width, common, marks(shared)).join(shared, ["key_a", "key_b"])
               .select("rank", "version", early.alias("windows")).where(F.size("windows") > 0)
               .groupBy("rank", "version").agg(F.flatten(F.collect_set("windows")).alias("windows")))

    schema = docs.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
                         F.lit("").alias("kept")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, windows in zip(batch.column(1), batch.column(2)):
                words = text.as_py().encode("utf-8").split()
                total.append(len(words))
                if windows.is_valid:
                    begun = np.zeros(len(words) + width, np.int64)
                    at = windows.values.to_numpy()
                    begun[at] += 1
                    begun[at + width] -= 1
                    stay = np.cumsum(begun)[:len(words)] == 0
                    words = [word for word, stays in zip(words, stay.tolist()) if stays]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=schema.names)

    return docs.join(windows, ["rank", "version"], "left").select("doc_id", "text", "windows").mapInArrow(cut, schema)
