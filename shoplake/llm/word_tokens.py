"""Token ids of whole texts under a lower-casing, white-space-dropping BPE tokenizer file.

White space always separates tokens of such a vocabulary, so a text's ids are the ids of its
white-space-separated chunks in order. Chunks repeat, so each Python worker remembers the ids of
the first ones it meets; the tokenizers library computes all others.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

# A lower-cased word of Latin letters with punctuation after it: both parts are tokens of their own.
PLAIN_CHUNK = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

# Chunks and words that one worker remembers. This bounds its memory, not which texts it can encode.
REMEMBERED_CHUNKS = 400_000
REMEMBERED_WORDS = 800_000


def packed_ids(ids) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class WordEncoder:
    """Encodes texts with a tokenizer file whose vocabulary ignores case and white space."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0x21, 0x100) if chr(c).isprintable() and not chr(c).isspace()]
        self._byte_letters = str.maketrans({c: level.pre_tokenize_str(c)[0][0] for c in letters})
        self._chunks: dict[str, bytes] = {"": b""}
        self._words: dict[str, bytes] = {"": b""}

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            ids = packed_ids(t.id for t in self._model.tokenize(word.translate(self._byte_letters)))
            if len(self._words) < REMEMBERED_WORDS:
                self._words[word] = ids
        return ids

    def _chunk(self, chunk: str) -> bytes:
        plain = PLAIN_CHUNK.fullmatch(chunk.lower())
        if plain:
            ids = self._word(plain[1]) + self._word(plain[2])
        else:
            ids = packed_ids(self._tokenizer.encode(chunk, add_special_tokens=False).ids)
        if len(self._chunks) < REMEMBERED_CHUNKS:
            self._chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The whole text's token ids, packed."""
        known, encode = self._chunks.get, self._chunk
        chunks = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join([ids if (ids := known(c)) is not None else encode(c) for c in chunks])


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process and tokenizer."""
    return WordEncoder(tokenizer_json)
