"""Packing and byte-level BPE against the tokenizers library."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm.byte_bpe import byte_bpe, decode_documents, encode_documents
from shoplake.llm.packing import pack_documents, piece_lengths, write_buckets
from tests.llm.helpers import DOCS, documents, tokenizer_json


def test_pieces_are_powers_of_two():
    assert piece_lengths(2 * 8 + 7, 8) == [8, 8, 4, 2, 1]
    assert piece_lengths(0, 8) == []


def test_packed_pieces_hold_every_token_once(spark, tmp_dir):
    spec = tokenizer_json("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    packed = pack_documents(documents(spark), spec, longest=1024)
    rows = packed.collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 and r.offset == 0 for r in rows)
    in_order = [r.length for r in sorted(pack_documents(documents(spark).coalesce(1), spec, longest=1024).collect(),
                                         key=lambda r: r.sequence_id)]
    assert in_order == sorted(in_order)
    found, wanted = Counter(), Counter()
    for r in rows:
        found.update((r.doc_id, r.start + i, int(t)) for i, t in enumerate(np.frombuffer(r.ids, "<u4")))
    for doc_id, text in DOCS:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        wanted.update((doc_id, i, t) for i, t in enumerate(ids))
    assert found == wanted
    write_buckets(packed, os.path.join(tmp_dir, "packed"))
    assert spark.read.parquet(os.path.join(tmp_dir, "packed", "length=1024")).count() == sum(r.length == 1024 for r in rows)
    assert pack_documents(documents(spark, []), spec).count() == 0
    with pytest.raises(ValueError):
        pack_documents(documents(spark), spec, longest=1000)


def test_encoder_equals_the_library_on_random_texts():
    spec = tokenizer_json("byte_bpe_50k.json")
    library, own = Tokenizer.from_str(spec), byte_bpe(spec)
    parts = [*" \n\t\r abcdehinorstTHE019.,'!-_=\x1c\x85éß中\U0001f600²̀", "<|endoftext|>", " the", "'ll", "----", "    "]
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 25)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, repr(text)
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)
    half = own.encode("\U0001f600")[:4]  # the first bytes of a character
    assert own.decode(half) == library.decode(np.frombuffer(half, "<u4").tolist())


def test_unbroken_texts_take_linear_time():
    spec = tokenizer_json("byte_bpe_50k.json")
    library, own, draw = Tokenizer.from_str(spec), byte_bpe(spec), random.Random(2)
    seconds = []
    for size in (50_000, 400_000):
        text = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=size))
        start = time.process_time()
        ids = own.encode(text)
        seconds.append(time.process_time() - start)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert seconds[1] < 24 * seconds[0]  # eight times the text; quadratic time would be 64 times


def test_documents_round_trip(spark):
    spec = tokenizer_json("byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(documents(spark), spec), spec).collect()
    assert Counter((r.doc_id, r.text) for r in decoded) == Counter((i, t or "") for i, t in DOCS)
    assert encode_documents(documents(spark, []), spec).count() == 0
