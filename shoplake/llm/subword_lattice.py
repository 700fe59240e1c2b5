"""All ways to spell words with the pieces of a subword vocabulary, weighed at once.

A word is a path through a lattice: its nodes are the places between bytes, its edges the pieces
that fit between two of them. The chance of the word is the sum over all paths of the product of
their pieces' chances. The forward recursion adds these up node by node in log space; with the
backward one it tells how often each piece is used. Both run over a block of words at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np

# Bytes of words spelled at once.
BLOCK_BYTES = 1 << 17
# Added to a merge's rank before it is turned into a first guess of the piece's frequency.
RANK_OFFSET = 10
LENGTH_BIT = 32


def vocabulary_scores(model) -> np.ndarray:
    """The log chance of every piece of a sentencepiece vocabulary by the vocabulary's own scores.

    A vocabulary of merges scores them by falling rank, so a piece of rank r counts 1 / (r + 10);
    single bytes, which have no rank, share the weight of the last piece.
    """
    ranks = np.array([-model.get_score(i) for i in range(len(model))])
    used = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(len(model))])
    used &= ranks < 2 * len(model)
    chance = np.where(used, 1 / (ranks.clip(0) + RANK_OFFSET), 1 / (len(model) + RANK_OFFSET))
    return np.log(chance / chance.sum())


def log_sums(source: np.ndarray, target: np.ndarray, step: np.ndarray, weight: np.ndarray, nodes: int) -> np.ndarray:
    """For each node, the log of the summed weights of all paths that lead to it.

    Edge i goes from ``source[i]`` to ``target[i]``, which lies ``step[i]`` places after its word's
    first node; paths start at nodes without an incoming edge.
    """
    total = np.zeros(nodes)
    order = np.lexsort((target, step))
    source, target, weight = source[order], target[order], weight[order]
    groups = np.flatnonzero(np.diff(target, prepend=-1))
    first = np.flatnonzero(np.diff(step[order][groups], prepend=0))
    groups = np.append(groups, len(target))
    for low, high in pairwise([*first.tolist(), len(groups) - 1]):
        begin, end = groups[low], groups[high]
        paths = total[source[begin:end]] + weight[begin:end]
        cuts = groups[low:high] - begin
        top = np.maximum.reduceat(paths, cuts)
        scaled = np.exp(paths - np.repeat(top, np.diff(groups[low:high + 1])))
        total[target[groups[low:high]]] = top + np.log(np.add.reduceat(scaled, cuts))
    return total


class Lattice:
    """The lattice of words (UTF-8 bytes without white space) over a sentencepiece vocabulary."""

    def __init__(self, model_file: bytes):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=model_file)
        self.scores = vocabulary_scores(model)
        self._pieces = Automaton()
        for i in range(len(model)):
            piece = model.id_to_piece(i).replace("▁", " ").encode("utf-8").decode("latin-1")
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or " " in piece[1:]):
                self._pieces.add_word(piece, len(piece) << LENGTH_BIT | i)
        for byte in range(256):  # a byte stands for itself where no piece does
            if chr(byte) not in self._pieces:
                self._pieces.add_word(chr(byte), 1 << LENGTH_BIT | model.piece_to_id(f"<0x{byte:02X}>"))
        self._pieces.make_automaton()

    def _edges(self, words: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        """Source, target and piece of every edge, and the first and last node of every word."""
        text = b"".join([b" " + word for word in words]).decode("latin-1")
        found = np.fromiter(chain.from_iterable(self._pieces.iter(text)), np.int64).reshape(-1, 2)
        size = np.array([len(word) + 1 for word in words])
        word = np.repeat(np.arange(len(words)), size)[found[:, 0]]
        target = found[:, 0] + 1 + word  # words do not share nodes
        last = np.cumsum(size) + np.arange(len(words))
        return (target - (found[:, 1] >> LENGTH_BIT), target, found[:, 1] & (1 << LENGTH_BIT) - 1, word,
                last - size, last)

    def log_chances(self, words: Sequence[bytes], scores: np.ndarray) -> np.ndarray:
        """The natural log of each word's chance, over all its spellings."""
        source, target, piece, word, first, last = self._edges(words)
        return log_sums(source, target, target - first[word], scores[piece], last[-1] + 1)[last]

    def piece_uses(self, words: Sequence[bytes], scores: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the spellings of the words, each word counting once."""
        source, target, piece, word, first, last = self._edges(words)
        before = log_sums(source, target, target - first[word], scores[piece], last[-1] + 1)
        after = log_sums(target, source, last[word] - source, scores[piece], last[-1] + 1)
        share = np.exp(before[source] + scores[piece] + after[target] - before[last][word])
        return np.bincount(piece, share, len(scores))


def word_blocks(words: list[bytes]) -> Iterator[slice]:
    """Slices of ``words`` with about a block's bytes each."""
    begin, held = 0, 0
    for at, word in enumerate(words, 1):
        held += len(word) + 1
        if held >= BLOCK_BYTES or at == len(words):
            yield slice(begin, at)
            begin, held = at, 0


@lru_cache(maxsize=2)
def lattice(model_file: bytes) -> Lattice:
    """One lattice per worker process and vocabulary."""
    return Lattice(model_file)
