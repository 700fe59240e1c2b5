"""Find credentials in whole texts and tell live ones from widely copied examples.

Patterns give the candidates. Their values are then counted over the whole corpus by the distinct
owners and repositories that hold them: a value that many owners share is an example copied around,
while one that stays with a few owners is probably a live credential, unless it is filler. All steps
are DataFrame expressions; texts are scanned once and only short findings are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.components import stored

# Kind, pattern, group of the secret value (which ends the match), least length of the value.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}+", 0, 16),
)
BASE = tuple(kind for kind, *_ in PATTERNS)
KINDS = (*BASE, "live", "example")
# Values whose characters have a lower entropy, in bits, are filler such as xxxx-xxxx-xxxx. Passwords of
# letters only, or of digits only, are well above it.
FILLER_ENTROPY = 1.5
# A value with at least so many owners is a copied example. Fewer may be forks that leak one credential.
WIDELY_COPIED = 5
MASK = "<redacted>"
MATCHES = "array<struct<kind:int,order:int,gap:int,size:int,value_size:int,value_hash:string,secret:boolean>>"


def whole_text(text_col: str | Column) -> Column:
    """The text, empty if missing."""
    return F.coalesce(F.col(text_col) if isinstance(text_col, str) else text_col, F.lit(""))


def entropy(value: Column) -> Column:
    """Bits per character of a value, by how often it uses each character."""
    size = F.length(value)

    def bits(character: Column) -> Column:
        share = (size - F.length(F.replace(value, character, F.lit("")))) / size
        return -share * F.log2(share)

    return F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), lambda total, c: total + bits(c))


def could_be_secret(kind: str, value: Column) -> Column:
    """Whether a value can be a credential: any access key, and of the others all but filler.

    Digits that nothing is assigned to are numbers, so a bare hexadecimal value needs a letter.
    """
    if kind == "access":
        return F.lit(True)
    varied = entropy(value) >= FILLER_ENTROPY
    return varied & value.rlike("[a-f]") if kind == "hex" else varied


def matches(text: Column, number: int) -> Column:
    """All matches of one pattern in order: kind, order, code points before and in it, its value."""
    kind, pattern, group, _ = PATTERNS[number]
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    found = F.transform(parts, lambda p, i: F.struct(
        F.lit(number).alias("kind"), i.alias("order"), p["gap"].alias("gap"), F.length(p["whole"]).alias("size"),
        F.length(p["value"]).alias("value_size"), F.sha2(p["value"], 256).alias("value_hash"),
        could_be_secret(kind, p["value"]).alias("secret")))
    found = F.filter(found, lambda m: m["size"].isNotNull())  # the text after the last match has none
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(MATCHES))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str | Column = "owner", repository_col: str | Column = "repository",
                 example_owners: int = WIDELY_COPIED) -> DataFrame:
    """``doc_id`` and its ``secrets`` for every row: start, kind, end, value_hash, owners, repositories.

    Secrets come in text order. ``start`` and ``end`` count code points, the end exclusive. Kinds
    number :data:`KINDS`. ``owners`` and ``repositories`` count who holds the value in the corpus. A
    value held by ``example_owners`` owners or more also gives an ``example`` span. One with fewer
    owners gives a ``live`` span, in however many of their repositories it is, if it could be a
    credential in any place that holds it (:func:`could_be_secret`).

    A NULL text counts as empty and gives no secrets. A NULL owner or repository counts as one
    owner or repository. Repeated rows give a row each. Other columns are ignored, and an empty
    table gives no rows.
    """
    def named(column: str | Column, name: str) -> Column:
        return (F.col(column) if isinstance(column, str) else column).alias(name)

    texts = docs.select(named(id_col, "doc_id"), named(owner_col, "owner"), named(repository_col, "repository"),
                        whole_text(text_col).alias("text"))
    scanned = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "repository",
        F.concat(*[matches(F.col("text"), i) for i in range(len(PATTERNS))]).alias("match")), "secret-matches")

    before = Window.partitionBy("row", "match.kind").orderBy("match.order")
    least = F.element_at(F.array(*[F.lit(p[3]) for p in PATTERNS]), F.col("match.kind") + 1)
    found = (scanned.select("row", "owner", "repository", F.explode("match").alias("match"))
             .withColumn("end", F.sum(F.col("match.gap") + F.col("match.size")).over(before))
             .where(F.col("match.value_size") >= least)
             .select("row", "owner", "repository", "match.kind", (F.col("end") - F.col("match.size")).alias("start"),
                     "end", "match.value_size", "match.value_hash", "match.secret"))
    found = stored(found, "secrets")

    secret = F.max("secret").alias("secret")
    holders = (found.groupBy("value_hash", "owner", "repository").agg(secret)
               .groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"), secret)
               .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"),
                                          secret))
    judged = (F.when(F.col("owners") >= example_owners, KINDS.index("example"))
              .when(F.col("secret"), KINDS.index("live")))

    def span(start: Column, kind: Column) -> Column:
        return F.struct(start.alias("start"), kind.alias("kind"), "end", "value_hash", "owners", "repositories")

    spans = F.array(span(F.col("start"), F.col("kind")),
                    F.when(judged.isNotNull(), span(F.col("end") - F.col("value_size"), judged)))
    by_row = (found.drop("secret").join(holders, "value_hash").select("row", F.explode(F.array_compact(spans)).alias("span"))
              .groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("secrets")))  # no more than the text has
    return (scanned.join(by_row, "row", "left")
            .select("doc_id", F.coalesce("secrets", F.array().cast(by_row.schema["secrets"].dataType))
                    .alias("secrets")))


def span_list(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def masked(text: Column, live: Column) -> Column:
    """The text with every value whose hash is in ``live`` replaced by a mask."""
    for _, pattern, group, _ in PATTERNS:
        parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                             F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                             F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

        def kept(part: Column) -> Column:
            name = F.substring(part["whole"], F.lit(1), F.length(part["whole"]) - F.length(part["value"]))
            return F.when(F.array_contains(live, F.sha2(part["value"], 256)), F.concat(name, F.lit(MASK))) \
                .otherwise(part["whole"])

        text = F.array_join(F.transform(parts, lambda p: F.concat(p["gap"], F.coalesce(kept(p), F.lit("")))), "")
    return text


def redact_live_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        owner_col: str | Column = "owner", repository_col: str | Column = "repository",
                        example_owners: int = WIDELY_COPIED) -> DataFrame:
    """``docs`` with live credentials masked; all rows and columns stay, examples as they are.

    Texts without a candidate are passed through where they are; only the others meet the findings.
    Rows that share a doc_id also share their findings. The cases of :func:`scan_secrets` apply.
    """
    secrets = scan_secrets(docs, id_col, text_col, owner_col, repository_col, example_owners)
    live = (secrets.select("doc_id", F.explode("secrets").alias("secret"))
            .where(F.col("secret.kind") == KINDS.index("live"))
            .groupBy(F.col("doc_id").alias("_secret_doc")).agg(F.collect_set("secret.value_hash").alias("_live")))
    text = whole_text(text_col)
    suspect = text.rlike(PATTERNS[0][1])
    for _, pattern, _, _ in PATTERNS[1:]:
        suspect = suspect | text.rlike(pattern)
    found = docs.where(suspect).join(live, F.col(id_col).eqNullSafe(F.col("_secret_doc")), "left")
    clean = F.when(F.col("_live").isNull(), F.col(text_col)).otherwise(masked(F.col(text_col), F.col("_live")))
    return docs.where(~suspect).unionByName(found.withColumn(text_col, clean).drop("_secret_doc", "_live"))
