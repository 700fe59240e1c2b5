"""Byte-level BPE encoding by backtracking over longest matches, and decoding by an offset table.

Merging pairs by rank again and again is quadratic in the worst case. Instead, one Aho-Corasick
automaton finds the longest token at a position. The encoder takes it, or the longest token it
starts with that may follow the token before, and steps back when none may. Two tokens may stand
side by side if merging their joined bytes gives just the two back; a table remembers the answer
for each pair. A prefix has one valid encoding, so every position is tried once and the result
equals the merges'.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies cut a text before any merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
ID_BYTES = 4
# Entries of each table that a worker remembers. They bound its memory, not what it can encode.
REMEMBERED = 300_000
# Tokens decoded at once, and bytes gathered before a batch goes back to Spark.
DECODED = 1 << 18
BATCH_BYTES = 16 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBPE:
    """A byte-level BPE vocabulary from a tokenizer file. Inside, bytes are Latin-1 strings."""

    def __init__(self, tokenizer_json: str):
        from ahocorasick import Automaton

        spec = json.loads(tokenizer_json)
        letters = str.maketrans({letter: chr(b) for letter, b in byte_letters().items()})
        vocabulary = {token.translate(letters): i for token, i in spec["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._ranks = {(a.translate(letters), b.translate(letters)): i for i, (a, b) in enumerate(merges)}
        self._ids = vocabulary
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = regex.compile("|".join(map(regex.escape, self._special)) or r"(?!)")

        self._longest = Automaton()
        for token in vocabulary:
            self._longest.add_word(token, token)
        self._longest.make_automaton()
        self._reach = max(map(len, vocabulary))
        self._prefixes: dict[str, str] = {}

        table = {i: token.encode("latin-1") for token, i in vocabulary.items()}
        table |= {i: text.encode("utf-8") for text, i in self._special.items()}
        spelled = [table.get(i, b"") for i in range(max(table) + 1)]
        self._bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum(list(map(len, spelled)))])

        self._pairs: dict[tuple[str, str], bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The tokens of a short byte string by applying the merges in order of rank."""
        parts, ranks = list(text), self._ranks
        while len(parts) > 1:
            best = min(pairwise(parts), key=lambda pair: ranks.get(pair, len(ranks)))
            if best not in ranks:
                break
            at, joined = 0, []
            while at < len(parts):
                pair = at + 1 < len(parts) and (parts[at], parts[at + 1]) == best
                joined.append(best[0] + best[1] if pair else parts[at])
                at += 1 + pair
            parts = joined
        return parts

    def may_follow(self, before: str, token: str) -> bool:
        """Whether ``token`` may stand after ``before`` (empty at the start of a piece)."""
        fits = self._pairs.get((before, token))
        if fits is None:
            fits = self.merged(before + token) == ([before, token] if before else [token])
            if len(self._pairs) < REMEMBERED:
                self._pairs[before, token] = fits
        return fits

    def shorter(self, token: str) -> str:
        """The longest token that ``token`` starts with, itself excluded; empty for a single byte."""
        found = self._prefixes.get(token)
        if found is None:
            found = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self._ids), "")
            self._prefixes[token] = found
        return found

    def tokens(self, piece: str) -> list[str]:
        """The tokens of one piece, given as a byte string."""
        longest, reach, may_follow = self._longest.iter_long, self._reach, self.may_follow
        path, before, at, size = [], "", 0, len(piece)
        retry: str | None = None  # the next choice after a step back
        blocked = bytearray(size + 1)
        while at < size:
            token = next(longest(piece[at:at + reach]))[1] if retry is None else retry
            while token and (blocked[at + len(token)] or not may_follow(before, token)):
                token = self.shorter(token)
            if token:
                path.append(token)
                before, at, retry = token, at + len(token), None
            else:
                blocked[at] = 1
                last = path.pop()
                before, at, retry = path[-1] if path else "", at - len(last), self.shorter(last)
        return path

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            tokens = self.tokens(piece.encode("utf-8").decode("latin-1"))
            ids = array("I", map(self._ids.__getitem__, tokens)).tobytes()
            if len(self._pieces) < REMEMBERED:
                self._pieces[piece] = ids
        return ids

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a text that no piece reaches out of."""
        ids = self._chunks.get(chunk)
        if ids is None:
            ids = b"".join(map(self._piece, PIECES.findall(chunk)))
            if len(self._chunks) < REMEMBERED:
                self._chunks[chunk] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        A piece takes at most one space before it, so where words are parted by single spaces and
        lines by single breaks, every word with its space can be looked up on its own.
        """
        known, encode, ids = self._chunks.get, self._chunk, []
        for number, line in enumerate(text.split("\n")):
            words = line.split()
            if not words or " ".join(words) != line:
                return b"".join(map(self._piece, PIECES.findall(text)))
            if number:
                ids.append(encode("\n"))
            ids.append(encode(words[0]))
            ids += [found if (found := known(w := " " + word)) is not None else encode(w) for word in words[1:]]
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """The whole text's ids as little-endian unsigned 32-bit integers."""
        ids, at = [], 0
        for special in self._cut.finditer(text):
            ids += [self._plain(text[at:special.start()]), array("I", [self._special[special[0]]]).tobytes()]
            at = special.end()
        return b"".join([*ids, self._plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The text that packed ids spell; bytes that are not UTF-8 become replacement characters."""
        numbers, text = np.frombuffer(ids, "<u4"), []
        for block in (numbers[at:at + DECODED] for at in range(0, len(numbers), DECODED)):
            start, size = self._offsets[block], self._offsets[block + 1] - self._offsets[block]
            skipped = start - np.concatenate([[0], np.cumsum(size)[:-1]])
            text.append(self._bytes[np.repeat(skipped, size) + np.arange(size.sum())].tobytes())
        return b"".join(text).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_bpe(tokenizer_json: str) -> ByteBPE:
    """One vocabulary per worker process and tokenizer."""
    return ByteBPE(tokenizer_json)


def _converted(df: DataFrame, result: str, type_name: str, tokenizer_json: str, method: str) -> DataFrame:
    """``df`` (an id and a value) with each value turned into ``result`` by a method of the vocabulary."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = df.select("doc_id", F.lit(None).cast(type_name).alias(result)).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = getattr(byte_bpe(shared.value), method)
        for batch in batches:
            values, first, held = [], 0, 0
            for row, value in enumerate(batch.column(1), 1):
                values.append(turn(value.as_py()))
                held += len(values[-1])
                if held >= BATCH_BYTES or row == len(batch):
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first:row], pa.array(values)],
                                                     names=schema.names)
                    values, first, held = [], row, 0

    return df.mapInArrow(convert, schema)


def encode_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every row's whole text.

    Special tokens spelled out in a text get their own id. A NULL or empty text has no ids. Repeated
    rows give a row each, a NULL id stays NULL, other columns are ignored, and an empty table gives
    no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return _converted(docs, "ids", "binary", tokenizer_json, "encode")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``text`` for every row of ``doc_id`` and ``ids``, special tokens spelled out.

    Missing ids give an empty text; otherwise as :func:`encode_documents`.
    """
    encoded = encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return _converted(encoded, "text", "string", tokenizer_json, "decode")
