"""Pack documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as many of the full
sequence length as fit, then the binary digits of the rest, longest first. Each piece is a
sequence of its own, so no sequence crosses documents and none needs padding. Each task puts its
sequences of one length together, and training takes each batch from one bucket of equal lengths
(:func:`write_buckets`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.word_tokens import packed_ids, word_encoder

ID_BYTES = 4
# Token bytes gathered before a batch goes back to Spark, so long documents do not pile up.
BATCH_BYTES = 16 << 20


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Power-of-two lengths, none above ``longest``, that add up to ``tokens``."""
    lengths = [longest] * (tokens // longest)
    rest = tokens % longest
    return lengths + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   longest: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids, sequence_id, offset.

    ``start`` counts the document's tokens before the piece, ``doc_tokens`` all its tokens with
    the end mark ``end_id``, and ``ids`` holds the tokens as little-endian unsigned 32-bit
    integers. ``sequence_id`` is unique within the result and ``offset`` is 0, as a sequence is
    one piece. Each partition's sequences are in buckets of equal length, shortest first, and numbered
    in that order. No shuffle, whatever the document sizes.

    A NULL or empty text gives one piece with the end mark alone. Repeated rows are packed once
    per row, a NULL id stays NULL, other columns are ignored, and an empty table gives no rows.
    ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = packed_ids([end_id])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(shared.value).encode
        for batch in batches:
            doc_rows, start, length, total, ids, held = [], [], [], [], [], 0

            def packed() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc_rows, pa.int64())), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    names=schema.names)

            for row, text in enumerate(batch.column(1)):
                tokens = encode(text.as_py() or "") + end
                n, at = len(tokens) // ID_BYTES, 0
                for size in piece_lengths(n, longest):
                    doc_rows.append(row)
                    start.append(at)
                    length.append(size)
                    total.append(n)
                    ids.append(tokens[at * ID_BYTES:(at + size) * ID_BYTES])
                    at += size
                held += len(tokens)
                if held >= BATCH_BYTES:
                    yield packed()
                    doc_rows, start, length, total, ids, held = [], [], [], [], [], 0
            if doc_rows:
                yield packed()

    return (docs.mapInArrow(pack, schema).sortWithinPartitions("length")
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences to a new folder, one sub-folder ``length=N`` per sequence length."""
    packed.write.partitionBy("length").parquet(path)
