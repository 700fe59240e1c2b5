"""Exact copies, near copies, repeated passages and close vectors against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shoplake.llm.components import connected_components
from shoplake.llm.embedding_dedup import dealt, near_duplicate_vectors, tiles, unit_rows
from shoplake.llm.exact_dedup import buckets, exact_duplicates
from shoplake.llm.simhash import fingerprint, near_duplicate_groups
from shoplake.llm.substring_dedup import remove_repeated_passages
from tests.llm.helpers import DOCS, documents, sha


def reachable(links: np.ndarray, ids: list) -> list:
    """The smallest id that links reach from each row."""
    labels = np.array(ids)
    while True:
        lower = np.array([labels[row].min() for row in links])
        if (lower == labels).all():
            return labels.tolist()
        labels = lower


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 540)] + [(7, 7), (3, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == (
        {i: 0 for i in range(101)} | {i: 500 for i in range(500, 540)})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_overfull_buckets_split():
    load = np.array([5, 5, 0, 0, 1, 1, 1, 1])
    assert buckets(load, 5).tolist() == [8, 9, 5, 5, 3, 3, 3, 3]
    assert buckets(load, 100).tolist() == [1] * 8


@pytest.mark.parametrize("key_bits", [64, 1, 0])
def test_exact_duplicates(spark, key_bits):
    """Also where different texts share a hash, up to all of them."""
    groups: dict = {}
    for doc_id, text in DOCS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    wanted = Counter()
    for text, rows in groups.items():
        keep = min(rows, key=lambda r: (r[0], r[1], r[2] or 0))[2]
        wanted.update((i, keep, len(rows), i == keep, sha(text)) for _, _, i in rows)
    found = exact_duplicates(documents(spark).repartition(3), key_bits=key_bits).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in found) == wanted
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_fingerprint_takes_the_majority_of_shingle_hashes():
    hashes = [xxh64_intdigest(s.encode(), 42) for s in ("a b c É", "b c É e")]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 2)
    assert fingerprint("A  b\nC É e") & (1 << 64) - 1 == bits
    assert fingerprint(" \n") == 0
    assert fingerprint("one two") & (1 << 64) - 1 == xxh64_intdigest(b"one two", 42)


def test_simhash_groups(spark):
    base = [f"t{i}" for i in range(400)]
    near = [(100 + n, " ".join(base[:n * 3] + [f"new{n}"] + base[n * 3 + 1:])) for n in range(12)]
    rows = [r for r in DOCS if r[0] is not None] + near
    prints = np.array([fingerprint(t or "") for _, t in rows]).view(np.uint64)
    wanted = reachable(np.bitwise_count(prints[:, None] ^ prints) <= 4, [i for i, _ in rows])
    found = near_duplicate_groups(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter(zip([i for i, _ in rows], wanted))
    assert len(set(wanted)) < len(rows) - 5
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_repeated_passages(spark):
    last = 1 << 63
    words = [(last if i is None else i, (t or "").encode().split()) for i, t in DOCS]
    first: dict = {}
    for i, w in words:
        for at in range(len(w) - 12):
            first[tuple(w[at:at + 13])] = min(i, first.get(tuple(w[at:at + 13]), last))
    wanted = Counter()
    for (doc_id, _), (i, w) in zip(DOCS, words):
        gone = {at + k for at in range(len(w) - 12) if first[tuple(w[at:at + 13])] < i for k in range(13)}
        wanted[doc_id, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    found = remove_repeated_passages(documents(spark)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == wanted
    assert (2, 62, 60, "Intro end") in wanted
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_near_duplicate_vectors(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(5, 16))
    rows = [(i, (centres[i % 5] + draw.normal(size=16) * 0.12).tolist()) for i in range(150)]
    rows += [(150, rows[0][1]), (151, [2 * x for x in rows[0][1]])]
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = units @ units.T >= 0.95
    np.fill_diagonal(links, True)
    odd = [(200, None), (201, []), (202, [0.0] * 16), (203, [float("nan")] * 16), (204, [None] + [1.0] * 15), (205, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as kept")
    wanted = dict(zip(range(152), zip((links.sum(1) - 1).tolist(), reachable(links, list(range(152))))))
    wanted |= {i: (0, i) for i, _ in odd}
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, block=20).collect()}
    assert found == wanted
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_near_many_pivots_are_kept_once(spark):
    draw = np.random.default_rng(2)
    rows = [(i, 1, draw.normal(size=32).tolist()) for i in range(300)]
    classes = spark.createDataFrame(rows, "id long, copies long, vector array<double>")
    pivots = {32: unit_rows(draw.normal(size=(12, 32)))}
    cells = dealt(classes, pivots).repartition(3, "cell").sortWithinPartitions("size", "cell")
    found = tiles(cells, pivots, block=20).collect()
    assert sorted(i for tile in found for i in tile.ids) == list(range(300))
    assert all(len(tile.vectors) == 32 * len(tile.ids) <= 32 * 20 for tile in found)
