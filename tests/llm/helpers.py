"""Small made-up documents with odd rows: NULLs, empty and long texts, repeated rows, clashing columns."""

from __future__ import annotations

import hashlib
import os

WORDS = [f"w{i}" for i in range(60)]
PASSAGE = " ".join(WORDS)
DOCS = [
    (1, PASSAGE), (2, "Intro " + PASSAGE + " end"), (3, PASSAGE.replace(" ", "\n")), (4, None), (5, ""), (6, " \t\n"),
    (7, "Été 中文 \U0001f600 <|endoftext|> It's 12,5%  x\x1cy\x85z"), (8, "a " * 30_000), (9, "short text"),
    (10, "short  text"), (10, "short  text"), (None, "short text"), (11, "A" * 5000),
]


def documents(spark, rows=None):
    """The documents with extra columns named like results of the operators."""
    table = spark.createDataFrame(DOCS if rows is None else rows, "doc_id long, text string")
    return table.selectExpr("doc_id", "text", "1 as kept", "'x' as component_id", "2 as length", "3 as rank")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def tokenizer_json(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
