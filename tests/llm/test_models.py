"""Language-model scores, the Merkle manifest and token alignment against brute force."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplake.llm import lm_score, token_alignment
from shoplake.llm.queries import alignment_digest, piece_model, verified_manifest
from shoplake.llm.subword_lattice import lattice
from tests.llm.helpers import DOCS, documents, sha, tokenizer_json


def test_lattice_adds_up_all_spellings():
    model = SentencePieceProcessor(model_proto=piece_model())
    pieces = {model.id_to_piece(i).replace("▁", " ").encode(): i for i in range(len(model))
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    for byte in range(256):
        pieces.setdefault(bytes([byte]), model.piece_to_id(f"<0x{byte:02X}>"))
    own = lattice(piece_model())

    def spellings(rest: bytes) -> list[list[int]]:
        return [[pieces[rest[:n]], *more] for n in range(1, len(rest) + 1) if rest[:n] in pieces
                for more in spellings(rest[n:])] if rest else [[]]

    words = [b"the", b"xqz", "é中".encode(), b"a", b"walking,", b"\xff"]
    uses = np.zeros(len(own.scores))
    for word, found in zip(words, own.log_chances(words, own.scores)):
        ways = spellings(b" " + word)
        chances = [math.exp(sum(own.scores[i] for i in way)) for way in ways]
        assert math.isclose(found, math.log(sum(chances)), rel_tol=1e-9)
        for way, chance in zip(ways, chances):
            np.add.at(uses, way, chance / sum(chances))
    assert np.allclose(own.piece_uses(words, own.scores), uses)


def base_scores(rows: list[tuple]) -> Counter:
    """Expected counts and base scores of (id, text, learned)."""
    words = {row: [*(row[1] or "").encode().lower().split(), None] for row in rows}
    learned = Counter(word for row in rows if row[2] for word in words[row])
    tokens, types = sum(learned.values()), len(learned)
    return Counter(
        (row[0], row[2], len(words[row]), sum(word in learned for word in words[row]), tokens,
         round(sum(math.log10((learned[word] + 0.5) / (tokens + 0.5 * (types + 1))) for word in words[row]), 6))
        for row in rows)


@pytest.mark.parametrize("share", [0, 0.01, 1])
def test_scores_count_every_word(spark, monkeypatch, share):
    """The same whether words are sent to every task, looked up by the join, or some of each."""
    monkeypatch.setattr(lm_score, "FREQUENT_SHARE", share)
    learn = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(True))
    found = lm_score.score_documents(documents(spark), piece_model(), learn=learn).collect()
    wanted = base_scores([(i, text, i is None or i % 2 == 0) for i, text in DOCS])
    assert Counter((r.doc_id, r.learned, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                   for r in found) == wanted
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    monkeypatch.undo()
    usual = lm_score.score_documents(documents(spark), piece_model(), learn=learn).collect()
    assert Counter((r.doc_id, round(r.score, 6)) for r in found) == Counter((r.doc_id, round(r.score, 6)) for r in usual)


def test_model_prefers_the_corpus_it_learned(spark):
    """Unseen texts made of learned words, or spelled like them, are likelier than others as long."""
    rows = [(i, "the walking talking garden is growing " * 3) for i in range(2, 40, 2)]
    held = [(1, "growing garden"), (3, "talkings garden"), (5, "qzxwvkj garden"), (7, "growing")]
    scores = {r.doc_id: r.score for r in lm_score.score_documents(
        documents(spark, rows + held), piece_model(), learn=F.col("doc_id") % 2 == 0).collect()}
    assert scores[1] > scores[3] > scores[5]
    assert scores[7] > scores[1]  # a longer text is less likely
    assert lm_score.score_documents(documents(spark, []), piece_model()).count() == 0
    nothing_learned = lm_score.score_documents(documents(spark, held), piece_model(), learn=F.lit(False)).collect()
    assert all(math.isfinite(r.score) and r.train_tokens == 0 for r in nothing_learned)


def hash_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes`` and each one's siblings from below."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = range(0, len(nodes), 2)
        for i in pairs:
            if i + 1 < len(nodes):
                for leaf in below[i]:
                    siblings[leaf].append(nodes[i + 1])
                for leaf in below[i + 1]:
                    siblings[leaf].append(nodes[i])
        below = [sum(below[i:i + 2], []) for i in pairs]
        nodes = [sha("".join(nodes[i:i + 2])) for i in pairs]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_manifest_equals_a_plain_tree(spark, levels):
    rows = [(i, "web" if i % 3 else None, [None, "de", "én", "zz"][min(i % 11, 3)], i if i % 5 else None, f"text {i}")
            for i in range(45)]
    rows += [rows[7], (None, "web", "de", 1, None), (50, None, "alone", 2, "")]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    found = verified_manifest(table.withColumn("hash", F.lit("x")).withColumn("root", F.lit("y")), levels).collect()

    def leaf(row: tuple) -> str:
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
              for lang in sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))}
    trees = {lang: hash_tree([leaf(r) for r in group]) for lang, group in groups.items()}
    root, above = hash_tree([subroot for subroot, _ in trees.values()])
    wanted = Counter()
    for (lang, group), higher in zip(groups.items(), above):
        subroot, siblings = trees[lang]
        for row, own in zip(group, siblings):
            wanted[row[0], leaf(row), subroot, root, sha("".join(own + higher))] += 1
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == wanted
    numbers = {(r[0], leaf(r)): r[3] for r in rows}
    tampered = spark.range(60).where("pmod(crc32(cast(id as string)), 7) = 0").toPandas()["id"].tolist()
    assert any(not r.verified for r in found)
    for r in found:
        assert r.verified == (r.folded_root == root) == (r.doc_id not in tampered or numbers[r.doc_id, r.leaf] is None)


def test_manifest_of_few_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    assert verified_manifest(spark.createDataFrame([], schema)).count() == 0
    one = verified_manifest(spark.createDataFrame([(1, "a", "en", 1, "x")], schema)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == hashlib.sha256().hexdigest()


def brute_alignment(rows: list[tuple]) -> Counter:
    """Expected counts and groups, by walking along both token lists."""
    first = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=piece_model())
    documents, result = Counter(), []
    for doc_id, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelled = "".join(second.id_to_piece(i).replace("▁", " ") if not second.is_byte(i) else "?" for i in b)
        if not text or "?" not in spelled and spelled != " " + text:
            result.append((doc_id, [], [], [], Counter()))
            continue
        sizes = [[len(t) for t in map(first.id_to_token, a)],
                 [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]]
        groups, at, ends = [], [0, 0], [0, 0]
        while at[0] < len(a):
            group = ([], [])
            while not group[0] or ends[0] != ends[1]:
                side = int(ends[1] < ends[0])
                group[side].append((a, b)[side][at[side]])
                ends[side] += sizes[side][at[side]]
                at[side] += 1
            groups.append(group)
        links = Counter((x, y) for group in groups for x in group[0] for y in group[1])
        documents.update(links.keys())
        result.append((doc_id, a, b, groups, links))
    highest = {x: max(n for (other, _), n in documents.items() if other == x) for x, _ in documents}
    return Counter(
        (doc_id, len(a), len(b), len(groups), sum(links.values()),
         sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]]),
         sum(n * documents[pair] for pair, n in links.items()),
         sha(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)) if groups else "")
        for doc_id, a, b, groups, links in result)


@pytest.mark.parametrize("share", [0, 0.005, 1])
def test_alignment_equals_a_walk_along_both_lists(spark, monkeypatch, share):
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", share)
    rows = [*DOCS, (20, " leading space"), (21, "double  space, <|endoftext|> and <s>"), (22, "ﬁ ligature"), (23, "½"),
            (24, "a\x1c b\u3000c \u00a0d  e \n f\n g\t h"), (25, " "), (26, "x\u2581y \u2581 z")]
    found = alignment_digest(documents(spark, rows), tokenizer_json("byte_bpe_50k.json"), piece_model()).collect()
    assert Counter(map(tuple, found)) == brute_alignment(rows)


def test_alignment_of_no_rows(spark):
    empty = documents(spark, [])
    assert alignment_digest(empty, tokenizer_json("byte_bpe_50k.json"), piece_model()).count() == 0


def test_links_in_slices(monkeypatch):
    """Parts and slices of any size give the same groups and links, a group larger than a slice included."""
    pair = token_alignment.token_pair(tokenizer_json("byte_bpe_50k.json"), piece_model())
    packed = pair.groups("½ qzxw " * 50)
    groups = token_alignment.groups_of(*packed)
    links, text = token_alignment.distinct_links(*groups), pair.spell(*groups)
    monkeypatch.setattr(token_alignment, "SLICE_LINKS", 3)
    monkeypatch.setattr(token_alignment, "SLICE_GROUPS", 7)
    monkeypatch.setattr(token_alignment, "PART_CHARS", 20)
    assert pair.groups("½ qzxw " * 50) == packed and pair.spell(*groups) == text
    assert all(np.array_equal(a, b) for a, b in zip(token_alignment.distinct_links(*groups), links))


def test_each_word_is_aligned_once(monkeypatch):
    """Words met before are not tokenized again, and forgetting them changes no result."""
    files = tokenizer_json("byte_bpe_50k.json"), piece_model()
    texts = [" the ½ cat", "the cat  sat\n", "cat sat the the\u3000end", "über the cat", "a\x1c b the", "the cat sat\n"]
    pair, learned = token_alignment.TokenPair(*files), []
    learn = pair._learn
    monkeypatch.setattr(pair, "_learn", lambda words: learned.extend(words) or learn(words))
    found = [pair.groups(text) for text in ["the cat sat", "sat the cat the"]]
    assert sorted(learned) == ["cat", "sat", "the"] and all(map(all, found))
    found = [pair.groups(text) for text in texts]
    assert found == [token_alignment.TokenPair(*files).groups(text) for text in texts]
    monkeypatch.setattr(token_alignment, "REMEMBERED_CHARS", 4)
    assert found == [pair.groups(text) for text in texts]
