"""The corpus operators applied to whole tables of a warehouse folder.

Each function takes ``(spark, root)``, reads ``<root>/<table>.parquet`` and returns one row per
unit of the operator's result, with digests in place of long texts and token lists. Tokenizer
files come from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    byte_bpe,
    chat_format,
    embedding_dedup,
    exact_dedup,
    lm_score,
    merkle,
    packing,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    token_alignment,
)
from shoplake.sources.tables import table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(folder: str | None = None) -> bytes:
    """The sentencepiece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def packed_digest(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Packed pieces with a checksum in place of their tokens."""
    return packing.pack_documents(docs, tokenizer_json).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as power-of-two training sequences of at most 4096 tokens."""
    return packed_digest(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their SimHash fingerprint in hexadecimal and their near-duplicate group."""
    return simhash.near_duplicate_groups(table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the copy that stays, the size of their group and their text's digest."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their quality by text and site; a source's languages are its paths."""
    return quality.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"),
                                  host_col="source", path_col="lang")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the credentials in them; sources own their languages' repositories."""
    found = secret_scan.scan_secrets(table(spark, root, "documents"), owner_col="source",
                                     repository_col=F.struct("source", "lang"))
    base = F.filter("secrets", lambda s: s["kind"] < len(secret_scan.BASE))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(i).__eq__)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(secret_scan.BASE)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents' byte-level BPE token counts, with digests of the ids and of the text they spell."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    encoded = byte_bpe.encode_documents(table(spark, root, "documents"), tokenizer)
    digests = F.struct("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"))
    decoded = byte_bpe.decode_documents(encoded.select(digests.alias("doc_id"), "ids"), tokenizer)
    return decoded.select("doc_id.*", F.sha2("text", 256).alias("decoded_sha256"))


def formatted_digest(conversations: DataFrame) -> DataFrame:
    """Formatted conversations as counts and digests of what can be read back from them."""
    formatted = chat_format.format_conversations(conversations)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = formatted.withColumn("learned", chat_format.learned_text(F.col("formatted"), F.col("loss_spans")))
    return learned.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings with their links at a cosine of 0.95 and the group that the links form."""
    return embedding_dedup.near_duplicate_vectors(table(spark, root, "embeddings"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """All documents' word counts before and after removing passages that earlier documents hold."""
    return substring_dedup.remove_repeated_passages(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """All documents' log10 probability under a model learned from four fifths of them, by a hash of the id."""
    fifth = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    scored = lm_score.score_documents(table(spark, root, "documents"), piece_model(), learn=fifth != 1)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def verified_manifest(docs: DataFrame, block_levels: int = 10) -> DataFrame:
    """Documents' hashes and proofs, with every seventh (by a hash of the id) tampered with before it is verified."""
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    seventh = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 0
    changed = merkle.leaf_hash(*fields[:3], F.col("n_chars") + 1, fields[4])
    leaves = docs.select("doc_id", "lang", merkle.leaf_hash(*fields).alias("leaf"),
                         F.when(seventh, changed).alias("changed"))
    proof = F.col("proof")
    return (merkle.manifest(leaves, group_col="lang", order_col="doc_id", hash_col="leaf", block_levels=block_levels)
            .select("row.doc_id", "row.leaf", "subroot", "root", merkle.proof_hash(proof).alias("proof_sha256"),
                    merkle.proven_root(F.coalesce("row.changed", "row.leaf"), proof).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle tree over all documents, one subtree for each language, with a check of every proof."""
    return verified_manifest(table(spark, root, "documents"))


def alignment_digest(docs: DataFrame, byte_tokenizer: str, piece_vocabulary: bytes) -> DataFrame:
    """Documents' links between the tokens of two tokenizers as counts, with a digest of the groups."""
    tokens = token_alignment.align_tokens(docs, byte_tokenizer, piece_vocabulary)
    groups = token_alignment.spell_groups(tokens, byte_tokenizer, piece_vocabulary).select(
        "row", "doc_id", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    return token_alignment.score_links(tokens).join(groups, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_groups(spark: SparkSession, root: str) -> DataFrame:
    """All documents' byte-level BPE tokens aligned with their sentencepiece tokens."""
    return alignment_digest(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), piece_model())
