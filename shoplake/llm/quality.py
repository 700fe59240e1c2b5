"""Document quality from a text classifier and the record of the site a document comes from.

A logistic regression on a few measures of the text gives each document its own evidence. Sites
then add theirs by hierarchical empirical Bayes: a path's share of good documents is shrunk toward
its host's, and a host's toward the share over all documents, the more the fewer documents there
are. How strongly to shrink is estimated from how much the sites really differ. A document never
counts as evidence for itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import stored

SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
# Estimated strengths stay in this range of documents, so that one odd site cannot set them.
STRENGTHS = (1.0, 10_000.0)
# The same for probabilities, before they become log-odds.
EDGE = 1e-4


def text_measures(text: str | None) -> list[float]:
    """Measures of a text that tell prose from junk, all between 0 and about 5; zeros without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * 6
    n, content = len(words), text.encode("utf-8", "replace")
    symbols = len(content) - len(content.translate(None, SYMBOLS))
    return [
        math.log1p(symbols / n),
        sum(map(str.isupper, words)) / n,
        sum(map(eq, words, words[1:])) / n,
        (1 - len(set(words)) / n) / math.log1p(n),
        math.log1p(len(content) / n) / 2,
        math.log1p(n) / 5,
    ]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``host``, ``path`` and the text's ``measures`` of every row."""
    schema = docs.select("doc_id", "host", "path", F.array(F.lit(0.0)).alias("measures")).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_measures(text.as_py()) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(values, pa.list_(pa.float64()))],
                                             names=schema.names)

    return docs.select("doc_id", "host", "path", "text").mapInArrow(measure, schema)


def log_odds(share: Column) -> Column:
    """The log-odds of a probability, finite at 0 and 1."""
    share = F.least(F.greatest(share, F.lit(EDGE)), F.lit(1 - EDGE))
    return F.log(share / (1 - share))


def classifier(rows: DataFrame, labels: DataFrame, sample: int) -> Column:
    """The log-odds of good quality by the text alone, fitted on at most ``sample`` labelled rows.

    The sample is taken by a hash of the ids. Without labels of both classes the log-odds are 0.
    """
    chosen = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    known = (rows.join(chosen, "doc_id")
             .select(array_to_vector("measures").alias("features"), F.col("quality").cast("double").alias("label")))
    if known.select("label").distinct().count() < 2:
        return F.lit(0.0)
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(known)
    terms = [F.col("measures")[i] * float(c) for i, c in enumerate(model.coefficients)]
    return sum(terms, F.lit(float(model.intercept)))


def strength(groups: DataFrame, good: str, parent: str) -> float:
    """Documents' worth of weight that a parent's share deserves, by the method of moments.

    ``groups`` has a row per group with its number of ``rows``, its mean probability ``good`` and
    its ``parent``'s. Groups that differ no more than chance would have it get the largest weight.
    """
    chance = F.col(parent) * (1 - F.col(parent))
    sums = groups.select(
        F.sum(F.col("rows") * (F.col(good) - F.col(parent)) ** 2).alias("spread"),
        F.sum(chance).alias("noise"), F.sum(chance * F.col("rows")).alias("scale"),
        F.sum("rows").alias("rows"), F.count("*").alias("groups")).first()
    if not sums["groups"]:
        return STRENGTHS[1]
    between = (sums["spread"] - sums["noise"]) / sums["rows"]
    within = sums["scale"] / sums["rows"]
    return min(max(within / between, STRENGTHS[0]), STRENGTHS[1]) if between > 0 else STRENGTHS[1]


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   host_col: str | Column = "host", path_col: str | Column = "path", threshold: float = 0.5,
                   sample: int = 20_000) -> DataFrame:
    """``doc_id``, ``host``, ``path``, ``text_quality``, ``site_quality``, ``quality``, ``kept`` per row.

    The three qualities are probabilities: by the text alone, by the rest of the document's path
    and host, and by both. ``kept`` is whether ``quality`` reaches ``threshold``. ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad); other values are ignored, and an id labelled both
    ways is bad. The text classifier is fitted on at most ``sample`` labelled documents; the sites'
    records cover all documents.

    A NULL text counts as empty. A NULL host or path is a site of its own. Repeated rows count and
    are scored each. Other columns are ignored, and an empty table gives no rows.
    """
    def named(column: str | Column, name: str) -> Column:
        return (F.col(column) if isinstance(column, str) else column).alias(name)

    docs = docs.select(named(id_col, "doc_id"), named(host_col, "host"), named(path_col, "path"),
                       named(text_col, "text"))
    rows = stored(measured(docs), "text-measures")
    rows = (rows.withColumn("odds", classifier(rows, labels, sample))
            .withColumn("own", 1 / (1 + F.exp(-F.col("odds")))).drop("measures"))

    paths = stored(rows.groupBy("host", "path").agg(F.count("*").alias("rows"), F.sum("own").alias("sum")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("rows").alias("rows"), F.sum("sum").alias("sum"))
    every = hosts.select(F.sum("rows"), F.sum("sum")).first()
    base = every[1] / every[0] if every[0] else 0.5
    hosts = hosts.withColumn("good", F.col("sum") / F.col("rows")).withColumn("base", F.lit(base))
    host_weight = strength(hosts, "good", "base")
    hosts = hosts.select(F.col("host").alias("of_host"), F.col("rows").alias("host_rows"),
                         F.col("sum").alias("host_sum"),
                         ((F.col("sum") + host_weight * base) / (F.col("rows") + host_weight)).alias("host_good"))
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).withColumn("good", F.col("sum") / F.col("rows"))
    path_weight = strength(sites, "good", "host_good")
    sites = sites.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "rows", "sum", "host_rows",
                         "host_sum")

    others_host = ((F.col("host_sum") - F.col("own") + host_weight * base) / (F.col("host_rows") - 1 + host_weight))
    others = (F.col("sum") - F.col("own") + path_weight * others_host) / (F.col("rows") - 1 + path_weight)
    both = F.col("odds") + log_odds(F.col("site_quality")) - log_odds(F.lit(base))
    same_site = F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))
    return (rows.join(sites, same_site).withColumn("site_quality", others)
            .withColumn("quality", 1 / (1 + F.exp(-both)))
            .select("doc_id", "host", "path", F.col("own").alias("text_quality"), "site_quality", "quality",
                    (F.col("quality") >= threshold).alias("kept")))
