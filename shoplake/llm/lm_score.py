"""Language-model scores of whole documents from the words and subwords of a corpus.

A text is its words, lower-cased from A to Z, and one end. A word's chance adds up all its
spellings in a lattice (:mod:`shoplake.llm.subword_lattice`): the one edge that spans a word seen
in the training documents, weighed by its count, and every path of vocabulary pieces. The pieces'
chances start from the vocabulary's own scores and are fitted once to the distinct training words.
They carry what is taken off the counts, so unseen words have a chance too and all chances add up
to at most one.

Words are counted once over all documents. Those that make up 1/131072 of all tokens or more
(at most 131072 words) are sent to every task; the others are looked up by a join, in which no
word is frequent enough to fill a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import stored
from shoplake.llm.subword_lattice import lattice, word_blocks

# The end of a text among the words, none of which is empty.
END = b""
# Taken off every seen word's count in favour of its spellings by pieces.
DISCOUNT = 0.75
# How many distinct words the vocabulary's own scores weigh in the fit.
PRIOR_WORDS = 100
# A word with this share of all tokens is sent to every task, if it is not longer than so many bytes.
FREQUENT_SHARE = 1 / (1 << 17)
FREQUENT_BYTES = 64
# Different words counted in a task before the counts go back to Spark.
COUNTED = 200_000
# Rare words of documents gathered before a batch goes back to Spark.
GATHERED = 100_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, parted by ASCII white space, with A to Z in lower case."""
    return (text or "").encode("utf-8").lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``uses`` (in all documents) and ``count`` (in those to learn from), ends included."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, learned = Counter(), Counter()

        def counts() -> pa.RecordBatch:
            words = list(seen)
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(seen.values(), pa.int64()),
                 pa.array([learned[word] for word in words], pa.int64())], names=["word", "uses", "count"])

        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1).to_pylist()):
                words = [*words_of(text.as_py()), END]
                seen.update(words)
                if learn:
                    learned.update(words)
                if len(seen) >= COUNTED:
                    yield counts()
                    seen.clear()
                    learned.clear()
        if seen:
            yield counts()

    parts = docs.select("text", "learned").mapInArrow(counted, "word binary, uses long, count long")
    return parts.groupBy("word").agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))


def fitted_scores(words: DataFrame, model_file: bytes) -> np.ndarray:
    """The log chance of every piece, fitted to the distinct words that documents to learn from hold."""
    shared = words.sparkSession.sparkContext.broadcast(model_file)

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(shared.value)
        uses = np.zeros(len(pieces.scores))
        for batch in batches:
            held = batch.column(0).to_pylist()
            for block in word_blocks(held):
                uses += pieces.piece_uses(held[block], pieces.scores)
        piece = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(uses[piece])], names=["piece", "uses"])

    known = words.where((F.col("count") > 0) & (F.octet_length("word") > 0)).select("word")
    fitted = (known.mapInArrow(used, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
              .toPandas())  # at most one row per piece of the vocabulary
    chance = np.exp(lattice(model_file).scores) * PRIOR_WORDS
    chance[fitted["piece"]] += fitted["uses"]
    return np.log(chance / chance.sum())


def score_words(words: DataFrame, model_file: bytes, totals: dict[str, int]) -> DataFrame:
    """``words`` with the log10 chance of each by the model (``score``) and by its count (``base``)."""
    context = words.sparkSession.sparkContext
    shared = context.broadcast((model_file, fitted_scores(words, model_file)))
    tokens, types, ends = totals["tokens"], totals["types"], totals["ends"]
    spread = math.log(DISCOUNT * (types - (ends > 0)) + 1)  # the weight of all spellings by pieces
    end = (ends + 0.5) / (tokens + 1)
    rest = math.log1p(-end) - math.log(tokens - ends + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, scores = shared.value
        for batch in batches:
            held, score = batch.column(0).to_pylist(), np.empty(len(batch))
            for block in word_blocks(held):
                score[block] = lattice(model).log_chances(held[block], scores)
            count = batch.column(2).to_numpy()
            with np.errstate(divide="ignore"):
                whole = np.log((count - DISCOUNT).clip(0))
            score = np.logaddexp(whole, spread + score) + rest
            score[[word == END for word in held]] = math.log(end)
            base = np.log10((count + 0.5) / (tokens + 0.5 * (types + 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score / math.log(10)), pa.array(base)],
                                             names=["word", "uses", "count", "score", "base"])

    return words.mapInArrow(scored, "word binary, uses long, count long, score double, base double")


def score_documents(docs: DataFrame, model_file: bytes, learn: Column | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``learned``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` of every row.

    ``learn`` tells which documents the model learns from, by default all; NULL counts as true.
    ``score`` is the log10 probability of the whole text; ``base_score`` is that of a plain count of
    words with 0.5 added. ``model_file`` holds a sentencepiece vocabulary, which stays as it is.

    A NULL or empty text is one end. Repeated rows are learned from and scored once per row, a NULL
    id stays NULL, other columns are ignored, and an empty table gives no rows. Without a document
    to learn from, the vocabulary's own scores decide.
    """
    learned = F.lit(True) if learn is None else F.coalesce(learn, F.lit(True))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), learned.alias("learned"))
    words = stored(count_words(docs), "words")
    is_end = F.octet_length("word") == 0
    sums = words.agg(F.sum("count").alias("tokens"), F.count_if(F.col("count") > 0).alias("types"),
                     F.sum(F.when(is_end, F.col("count"))).alias("ends"), F.sum("uses").alias("uses")).first()
    totals = {name: value or 0 for name, value in sums.asDict().items()}
    scored = stored(score_words(words, model_file, totals), "scored-words")
    frequent = scored.where((F.col("uses") >= totals["uses"] * FREQUENT_SHARE)
                            & (F.octet_length("word") <= FREQUENT_BYTES)).toPandas()  # at most 131072 rows
    values = zip(frequent["base"].tolist(), frequent["score"].tolist(), (frequent["count"] > 0).tolist())
    parts = stored(document_parts(docs, dict(zip(map(bytes, frequent["word"]), values)))
                   .withColumn("row", F.monotonically_increasing_id()), "scored-parts")

    rare = parts.select("row", F.explode("rare").alias("use")).select("row", "use.*")
    uses = F.col("n")
    sums = (rare.join(scored.select("word", "count", "score", "base"), "word").groupBy("row")
            .agg(F.sum(F.when(F.col("count") > 0, uses).otherwise(0)).alias("rare_known"),
                 F.sum(uses * F.col("base")).alias("rare_base"), F.sum(uses * F.col("score")).alias("rare_score")))

    def total(part: str, others: str) -> Column:
        return F.col(part) + F.coalesce(others, F.lit(0))

    return parts.join(sums, "row", "left").select(
        "doc_id", "learned", "n_tokens", total("n_known", "rare_known").alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        total("base_score", "rare_base").alias("base_score"), total("score", "rare_score").alias("score"))


def document_parts(docs: DataFrame, frequent: dict[bytes, tuple[float, float, bool]]) -> DataFrame:
    """Each row's sums over its frequent words, and its rare words with their number."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    schema = docs.select(
        "doc_id", "learned", F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
        F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"),
        F.expr("cast(array() as array<struct<word: binary, n: long>>)").alias("rare")).schema

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        for batch in batches:
            sums, words, uses, ends, first = [], [], [], [0], 0
            for at, text in enumerate(batch.column(1), 1):
                counts = Counter(words_of(text.as_py()))
                counts[END] = 1
                base = score = 0.0
                n_known = 0
                for word, n in counts.items():
                    value = known(word)
                    if value is None:
                        words.append(word)
                        uses.append(n)
                    else:
                        base += n * value[0]
                        score += n * value[1]
                        n_known += n * value[2]
                sums.append((counts.total(), n_known, base, score))
                ends.append(len(words))
                if len(words) >= GATHERED or at == len(batch):
                    tokens, knowns, bases, scores = zip(*sums)
                    rare = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(uses, pa.int64())],
                                                      names=["word", "n"])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first:at], batch.column(2)[first:at], pa.array(tokens, pa.int64()),
                         pa.array(knowns, pa.int64()), pa.array(bases, pa.float64()), pa.array(scores, pa.float64()),
                         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)], names=schema.names)
                    sums, words, uses, ends, first = [], [], [], [0], at

    return docs.mapInArrow(summed, schema)
