"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, sf_dir)`` that takes the documents its predecessor kept
and returns a DataFrame; all but the last return the columns of ``documents``. ``sf_dir`` holds the
tables, of which the first stage also reads ``labels``.

Every row is judged for itself: rows that share an id, or have none, are kept, dropped, masked and
packed one by one, and of rows that are equal throughout one stays. A missing text counts as empty,
columns beside those of ``documents`` stay as they are until packing, and an empty table passes
through every stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.components import stored
from shoplake.llm.exact_dedup import exact_duplicates
from shoplake.llm.packing import pack_documents
from shoplake.llm.quality import quality_scores
from shoplake.llm.queries import tokenizer_file
from shoplake.llm.secret_scan import redact_live_secrets
from shoplake.llm.simhash import near_duplicate_groups
from shoplake.sources.tables import table

ROW = "_row_of_file"


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW``, which tells every row from all others: its place in its file and the file.

    Unlike an id that Spark makes up while it reads, it is the same in every pass, also after executors
    are lost. Documents that do not come from files are stored first.
    """
    row = F.concat_ws(":", "_metadata.row_index", F.xxhash64("_metadata.file_path")).alias(ROW)
    try:
        return docs.select("*", row)
    except AnalysisException:
        return stored(docs, "documents").select("*", row)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``ROW`` is a ``doc_id`` of ``dropped``, and without ``ROW``."""
    return docs.join(dropped.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").drop(ROW)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like prose, given their text and the record of their source."""
    docs = with_row(docs)
    labels = table(spark, sf_dir, "labels").join(docs.select("doc_id", ROW), "doc_id").select(
        F.col(ROW).alias("doc_id"), "quality")
    scores = quality_scores(docs, labels, id_col=ROW, host_col="source", path_col="lang")
    return without(docs, scores.where("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text but for white space."""
    docs = with_row(docs)
    return without(docs, exact_duplicates(docs, id_col=ROW).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    docs = with_row(docs)
    return without(docs, near_duplicate_groups(docs, id_col=ROW, words=4, radius=4).where("doc_id <> component_id"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials that look live masked in their texts."""
    masked = redact_live_secrets(with_row(docs), id_col=ROW, owner_col="source", repository_col=F.struct("source", "lang"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).drop(ROW)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences whose lengths are powers of two, with their token ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", mask_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
