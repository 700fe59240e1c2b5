"""Exact duplicates of whole texts through an extendible-hash index.

Texts are equal when they are identical after deleting ASCII white space. Only bytes decide that;
hashes just bring texts together that may be equal. First every text's hash is counted. The counts
give a bitmap of the hashes that repeat, and the directory: buckets start as one, and a bucket with
too many bytes splits in two as the directory doubles, until it fits or its prefix is used up.

Texts whose hash may repeat are sorted by it within their task, and those with the same bytes become
one entry. One text per entry travels to the owner of its bucket. The owner walks its key range in
order of the hash and chains the different texts with one hash. An entry's place in that chain tells
which group its rows belong to. However many copies a text has, no task gets more of them than it read
itself and one for each other task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Bits of the hash that the directory can tell apart: it has 2**20 entries at most.
DIRECTORY_BITS = 20
# Bits of the hash that the bitmap of repeated hashes can tell apart: it takes 8 MB. The more hashes repeat, the
# more texts travel without need; none is missed.
BITMAP_BITS = 26
WORD_BITS = 6  # 64 bits in a word of the bitmap
HASH_BITS = 64
# Text bytes gathered before a batch goes back to Spark.
BATCH_BYTES = 4 << 20


def bare(text: str | None) -> bytes:
    """The text in UTF-8 without white space; a missing text is empty."""
    return (text or "").encode("utf-8").translate(None, WHITE_SPACE)


def text_key(content: bytes, bits: int = HASH_BITS) -> int:
    """A signed 64-bit hash that places a text in the index; only its first ``bits`` bits tell texts apart."""
    from xxhash import xxh3_64_intdigest

    number = xxh3_64_intdigest(content) >> (HASH_BITS - bits) << (HASH_BITS - bits)
    return int.from_bytes(number.to_bytes(8, "little"), "little", signed=True)


def buckets(load: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each directory entry, given the entries' bytes (a power of two of them).

    Each doubling of the directory splits the buckets that hold more than ``capacity``. A bucket
    is numbered by its prefix with a leading 1, so prefixes of different lengths never clash.
    """
    bits = len(load).bit_length() - 1
    entry = np.arange(len(load))
    bucket = np.ones(len(load), np.int64)
    for depth in range(bits):
        overfull = load.reshape(1 << depth, -1).sum(axis=1) > capacity
        split = overfull[entry >> (bits - depth)] & (bucket >> depth == 1)
        if not split.any():
            break
        bucket[split] = (1 << (depth + 1)) + (entry[split] >> (bits - depth - 1))
    return bucket


def repeated_keys(docs: DataFrame, bits: int) -> DataFrame:
    """The hashes that several rows have, with the bytes of a text."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text_key(content, bits), len(content)) for content in (bare(v.as_py()) for v in batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([part[i] for part in texts], pa.int64()) for i in (0, 1)],
                                             names=["key", "size"])

    return (docs.select("text").mapInArrow(keyed, "key long, size long").groupBy("key")
            .agg(F.count("*").alias("rows"), F.max("size").alias("size")).where("rows > 1").select("key", "size"))


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for each possible end of a hash, set for those of ``keys``."""
    place = F.col("key").bitwiseAND((1 << BITMAP_BITS) - 1)
    words = (keys.groupBy(F.shiftright(place, WORD_BITS).alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, cast(key & {(1 << WORD_BITS) - 1} as int)))").alias("bits"))
             .toPandas())  # at most 2**20 words
    full = np.zeros(1 << (BITMAP_BITS - WORD_BITS), np.int64)
    full[words["word"]] = words["bits"]
    return full


def directory(keys: DataFrame, bucket_bytes: int) -> np.ndarray:
    """The bucket of each directory entry."""
    entry = F.shiftrightunsigned("key", HASH_BITS - DIRECTORY_BITS).alias("entry")
    filled = keys.groupBy(entry).agg(F.sum("size").alias("size")).toPandas()  # at most one row per entry
    load = np.zeros(1 << DIRECTORY_BITS, np.int64)
    load[filled["entry"]] = filled["size"]
    return buckets(load, bucket_bytes)


def keyed_texts(docs: DataFrame, repeated: np.ndarray, bits: int) -> DataFrame:
    """Each row's hash, digest and length in code points, with its bare bytes if the hash may repeat."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated)
    schema = docs.select("doc_id", F.lit(0).cast("long").alias("key"), F.lit(b"").alias("digest"),
                         F.lit(0).cast("long").alias("chars"), F.lit(None).cast("binary").alias("content")).schema

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            rows, first, held = [], 0, 0
            for at, value in enumerate(batch.column(1), 1):
                text = value.as_py() or ""
                content = bare(text)
                key = text_key(content, bits)
                place = key & (1 << BITMAP_BITS) - 1
                sent = int(words[place >> WORD_BITS]) >> (place & (1 << WORD_BITS) - 1) & 1
                rows.append((key, hashlib.sha256(content).digest(), len(text), content if sent else None))
                held += len(content) if sent else 0
                if held >= BATCH_BYTES or at == len(batch):
                    key, digest, chars, content = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first:at], pa.array(key, pa.int64()), pa.array(digest, pa.binary()),
                         pa.array(chars, pa.int64()), pa.array(content, pa.binary())], names=schema.names)
                    rows, first, held = [], at, 0

    return docs.mapInArrow(keyed, schema)


def chained(texts: DataFrame) -> DataFrame:
    """``texts`` with ``place``, which of the different texts with its hash it is; only the first of each keeps its bytes.

    The last two columns must be ``key`` and ``content``, and all rows of a partition with one hash must
    follow each other. Rows without bytes have no place.
    """
    schema = texts.withColumn("place", F.lit(None).cast("int")).schema

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, chain = None, []
        for batch in batches:
            places, contents = [], []
            for number, value in zip(batch.column("key").to_pylist(), batch.column("content")):
                content = value.as_py()
                if number != now:
                    now, chain = number, []
                new = content is not None and content not in chain
                if new:
                    chain.append(content)
                places.append(None if content is None else chain.index(content))
                contents.append(content if new else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(contents, pa.binary()), pa.array(places, pa.int32())],
                                             names=schema.names)

    return texts.mapInArrow(compared, schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = 1 << 16,
                     key_bits: int = HASH_BITS) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (SHA-256) of every row.

    Of equal texts the row with the most code points in its original text stays, then the one with
    the smallest doc_id. A NULL text counts as empty, and empty texts equal each other. Rows that
    repeat a doc_id with equal texts each count in ``group_size`` and share one decision. A NULL id
    stays only if its group holds no other. Other columns are ignored; an empty table gives no rows.
    With fewer ``key_bits`` more texts share a hash, which takes longer and changes no result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    repeated = stored(repeated_keys(docs, key_bits), "repeated-keys")
    bucket_of = docs.sparkSession.sparkContext.broadcast(directory(repeated, bucket_bytes))

    # One entry for each different text of a task: its hash, the task and the text's place there.
    texts = stored(keyed_texts(docs, bitmap(repeated), key_bits), "keyed-texts").withColumn("task", F.spark_partition_id())
    local = chained(texts.select("doc_id", "digest", "chars", "task", "key", "content").sortWithinPartitions("key"))
    rows = stored(local.withColumnRenamed("place", "entry"), "text-entries")
    entry = ["key", "task", "entry"]

    def in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("key").to_numpy().view(np.uint64) >> np.uint64(HASH_BITS - DIRECTORY_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(bucket_of.value[prefix.astype(np.int64)]), *batch.columns],
                                             names=["bucket", "task", "entry", "key", "content"])

    sent = (rows.where("content is not null").select("task", "entry", "key", "content")
            .mapInArrow(in_buckets, "bucket long, task int, entry int, key long, content binary"))
    owned = chained(sent.repartition("bucket").sortWithinPartitions("key").select("task", "entry", "key", "content"))
    index = stored(owned.select(*entry, "place"), "text-index")

    best = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    entries = (rows.where("entry is not null").groupBy(*entry).agg(F.count("*").alias("n"), F.min(best).alias("best"))
               .join(index, entry))
    groups = entries.groupBy("key", "place").agg(F.sum("n").alias("group_size"), F.min("best").alias("keep"))
    decided = entries.select(*entry, "place").join(groups, ["key", "place"]).drop("place")
    found = rows.drop("content").join(decided, entry, "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id"))
    return found.withColumn("keep_id", keep_id).select(
        "doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
