"""Render conversations as training texts that a fixed grammar reads back exactly.

A turn is written as ``### role: text</turn>`` and a line break. The parser is as simple: it cuts at
every ``</turn>`` and every ``### ``. Each rendered turn is parsed again and compared with its
source; a turn that does not come back is written as ``### role:! text</turn>`` with the characters
of control strings escaped, and the whole conversation is then parsed and compared once more. So
ordinary turns stay as they are, and no text can pose as a turn of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>"
# What stands for each character of a control string. The backslash comes first and is restored last.
ESCAPES = (("\\", r"\b"), ("<", r"\l"), ("#", r"\h"), (":", r"\c"))
HEADER = r"(?s)^([^:]*):(!?) (.*)$"


def escaped(text: Column) -> Column:
    """The text without control characters, in a form that :func:`restored` undoes."""
    for character, code in ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def restored(text: Column) -> Column:
    """The text that was escaped."""
    for character, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(character))
    return text


def rendered(turn: Column) -> Column:
    """One turn as text, escaped only if it would not be read back as it is."""
    plain = F.concat(F.lit(START), turn["role"], F.lit(": "), turn["text"], F.lit(END + "\n"))
    safe = F.concat(F.lit(START), escaped(turn["role"]), F.lit(":! "), escaped(turn["text"]), F.lit(END + "\n"))
    return F.when(source_of(parsed(plain)) == F.array(turn), plain).otherwise(safe)


def parsed(text: Column) -> Column:
    """The turns in a rendered text: role, text, and where the text lies in it (code points)."""
    closed = F.split(text, END, -1)
    sections = F.slice(closed, F.lit(1), F.size(closed) - 1)  # nothing but a line break follows the last end

    def read(section: Column) -> Column:
        content = F.coalesce(F.try_element_at(F.split(section, START, -1), F.lit(2)), F.lit(""))
        mark = F.regexp_extract(content, HEADER, 2) == "!"
        role, body = F.regexp_extract(content, HEADER, 1), F.regexp_extract(content, HEADER, 3)
        return F.struct(F.when(mark, restored(role)).otherwise(role).alias("role"),
                        F.when(mark, restored(body)).otherwise(body).alias("text"),
                        F.length(section).alias("to"), F.length(body).alias("size"))

    return F.transform(sections, read)


def source_of(turns: Column) -> Column:
    """Parsed turns as the source has them."""
    return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def format_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", learned_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted``, ``turns`` and ``loss_spans`` per conversation.

    ``turns`` (role, text) is what the parser reads back from ``formatted``; a difference from the
    source is an error. ``loss_spans`` (start, end in code points, the end exclusive) is the loss
    mask: the texts of ``learned_role`` as they stand in ``formatted``.

    Turns are ordered by number, then role and text; a NULL number comes first. A NULL role or text
    counts as empty. Repeated rows are repeated turns, rows without a conversation id form one
    conversation, other columns are ignored, and an empty table gives no rows. A conversation is one
    training text, so its turns must fit one string.
    """
    row = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                   F.coalesce(text_col, F.lit("")).alias("text"))
    source = (turns.groupBy(F.col(conversation_col).alias("conv_id"))
              .agg(F.sort_array(F.collect_list(row)).alias("source"))
              .withColumn("source", source_of(F.col("source"))))
    text = source.withColumn("formatted", F.array_join(F.transform("source", rendered), ""))
    read = text.withColumn("read", parsed(F.col("formatted")))
    same = source_of(F.col("read")) == F.col("source")
    read = read.withColumn("turns", F.when(same, source_of(F.col("read"))).otherwise(
        F.raise_error(F.lit("a rendered conversation was not read back as its source"))))

    def span(at: Column, turn: Column) -> Column:
        return F.struct((at + turn["to"] - turn["size"]).cast("int").alias("start"),
                        (at + turn["to"]).cast("int").alias("end"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    walk = F.aggregate("read", F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda done, turn: F.struct(
        (done["at"] + turn["to"] + len(END)).cast("int").alias("at"),
        F.when(turn["role"] == learned_role, F.concat(done["spans"], F.array(span(done["at"], turn))))
        .otherwise(done["spans"]).alias("spans")))
    return read.select("conv_id", "formatted", "turns", walk["spans"].alias("loss_spans"))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under a loss mask, unescaped, in order and with nothing between."""
    def content(span: Column) -> Column:
        body = F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        escaped_mark = F.substring(formatted, span["start"] - 1, F.lit(2)) == "! "
        return F.when(escaped_mark, restored(body)).otherwise(body)

    return F.array_join(F.transform(spans, content), "")
