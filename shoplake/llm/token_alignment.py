"""Which tokens of one tokenizer spell the same text as which tokens of another.

Both tokenizers cut a text into tokens that spell its bytes. A dictionary from each token's last
byte to its place is built for either side; the ends that both hold, sorted, cut the two lists into
groups that spell the same bytes. All tokens of a group are linked with each other. Over the corpus
it is counted in how many documents each pair of ids is linked, which tells the usual partners of
an id from chance ones.

Documents are encoded once and their groups stored. Of the counted pairs those with 1/262144 of
all (document, pair) links or more, at most 262144, are sent to every task; the others are looked
up by a join, in which no pair is frequent enough to fill a task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.byte_bpe import PIECES, byte_letters
from shoplake.llm.components import stored
from shoplake.session import scratch_path

# A pair with this share of all (document, pair) links is sent to every task.
FREQUENT_SHARE = 1 / (1 << 18)
# A pair of ids as one number: the first tokenizer's id in the high bits.
PAIR_BITS = 32
# Links looked at at once, and those gathered before their pairs are counted.
SLICE_LINKS = 1 << 18
# Groups of a document looked at at once.
SLICE_GROUPS = 1 << 15
# Result bytes gathered before a batch goes back to Spark.
BATCH_BYTES = 4 << 20
# Where both tokenizers always cut.
SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")
# Characters of a long text aligned at once, up to the next such place.
PART_CHARS = 1 << 14
# Characters of aligned words that a worker remembers before it forgets those not met lately.
REMEMBERED_CHARS = 1 << 20
# Bits of a remembered token above its id: it ends its group; it is of the second list.
ENDS, SECOND = 1 << 31, 1 << 30
# Packed lists of a text: both tokenizers' ids, and a bit for each id that tells whether it ends its group.
GROUPS = ["first_ids", "second_ids", "first_ends", "second_ends"]


class TokenPair:
    """A byte-level BPE tokenizer (a tokenizer file) beside a sentencepiece vocabulary with byte pieces."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        spec, letters = json.loads(byte_tokenizer), byte_letters()
        vocabulary, special = spec["model"]["vocab"], {token["content"] for token in spec["added_tokens"]}
        merged = [vocabulary["".join(merge.split(" ") if isinstance(merge, str) else merge)]
                  for merge in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level tokenizer must number its tokens in the order of its merges")
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        # Special tokens are left out, so their strings in a text are plain text.
        self._bytes = Encoding("bytes", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        spelled = {i: token for token, i in ranks.items()}
        self._byte_tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]

        self._pieces = SentencePieceProcessor(model_proto=piece_model)
        self._piece_tokens = [
            bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode("utf-8")
            for i, piece in enumerate(map(self._pieces.id_to_piece, range(len(self._pieces))))]
        self._byte_lengths = np.array([*map(len, self._byte_tokens)])
        self._piece_lengths = np.array([*map(len, self._piece_tokens)])
        self._written: list[str] | None = None
        # The tokens of each word met lately, those of both lists in one, and of the words met before.
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._remembered = 0

    def _learn(self, words: list[str]) -> bool:
        """Align different words, parted by single spaces, at once; False if the pieces do not give them back."""
        text = " ".join(words)
        spaced = " " + text
        spelled = spaced.encode("utf-8")
        first, second = self._bytes.encode_ordinary(spaced), self._pieces.encode(text, num_threads=1)
        if b"".join(map(self._piece_tokens.__getitem__, second)) != spelled:
            return False  # byte-level tokens always spell the text
        lists = np.array(first, "<u4"), np.array(second, "<u4")
        ends = [np.cumsum(lengths[ids]) for ids, lengths in zip(lists, (self._byte_lengths, self._piece_lengths))]
        tokens = []
        for ids, own, other, side in zip(lists, ends, ends[::-1], (0, SECOND)):
            shared = np.zeros(len(spelled) + 1, bool)
            shared[other] = True
            tokens.append(ids | np.where(shared[own], np.uint32(ENDS | side), np.uint32(side)))
        stops = np.cumsum([*map(len, words if len(spelled) == len(spaced) else map(str.encode, words))])
        word = np.searchsorted(stops + np.arange(1, len(words) + 1), np.concatenate(ends))
        packed = np.concatenate(tokens)[np.argsort(word, kind="stable")].tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(word))).tolist()]
        self._words.update(zip(words, map(packed.__getitem__, map(slice, cuts, cuts[1:]))))
        self._remembered += len(text)
        return True

    def _part(self, part: str) -> bytes | None:
        """The tokens of a part, put together from those of its words; None if the pieces do not give it back."""
        if self._remembered > REMEMBERED_CHARS:
            self._older, self._words, self._remembered = self._words, {}, 0
        words = SINGLE_SPACE.split(part)
        new = set(words).difference(self._words)
        for word in [word for word in new if word in self._older]:
            self._words[word] = self._older[word]
            self._remembered += len(word) + 1
            new.remove(word)
        # White space around the first or the last word must not meet another word.
        alone = [word for word in {words[0], words[-1]} & new if word != word.strip()]
        together = [*new.difference(alone)]
        if not all(map(self._learn, [*([together] if together else []), *[[word] for word in alone]])):
            return None
        return b"".join(map(self._words.__getitem__, words))

    def groups(self, text: str) -> list[bytes]:
        """Both id lists of a text with a space before it, and a bit for each id: whether it ends its group.

        All are packed, and empty if the text is or if the pieces do not give its bytes back. Both
        tokenizers cut before a single space between words, so each different word is aligned once
        and remembered, and long texts are put together part by part.
        """
        found, at = [], 0
        while at < len(text):
            space = SINGLE_SPACE.search(text, at + PART_CHARS)
            part = self._part(text[at:space.start() if space else len(text)])
            if part is None:
                return [b""] * len(GROUPS)
            found.append(part)
            at = space.end() if space else len(text)
        if not found:
            return [b""] * len(GROUPS)
        tokens = np.frombuffer(b"".join(found), "<u4")
        of_second = tokens & SECOND != 0
        lists = tokens[~of_second], tokens[of_second]
        return [*[(part & (SECOND - 1)).tobytes() for part in lists],
                *[np.packbits(part >= ENDS).tobytes() for part in lists]]

    def spell(self, *groups: np.ndarray) -> str:
        """The groups in order as ``a1,a2|b1;a3|b2,b3``: ids of both sides in decimal."""
        if self._written is None:  # every id before each of the marks that can follow it
            self._written = [f"{i}{mark}" for tokens, marks in ((self._byte_tokens, ",|"), (self._piece_tokens, ",;"))
                             for i in range(len(tokens)) for mark in marks]
        texts = []
        for first, second, *sizes in slices(*groups):
            ends = [np.cumsum(size) for size in sizes]
            order = np.empty(len(first) + len(second), np.int64)
            for ids, size, end, before, base in ((first, sizes[0], ends[0], ends[1] - sizes[1], 0),
                                                 (second, sizes[1], ends[1], ends[0], 2 * len(self._byte_tokens))):
                written = base + 2 * ids.astype(np.int64)
                written[end - 1] += 1
                order[np.arange(len(ids)) + np.repeat(before, size)] = written
            texts.append("".join(map(self._written.__getitem__, order.tolist())))
        return "".join(texts)[:-1]


@lru_cache(maxsize=2)
def token_pair(byte_tokenizer: str, piece_model: bytes) -> TokenPair:
    """One pair of tokenizers per worker process."""
    return TokenPair(byte_tokenizer, piece_model)


def slices(first: np.ndarray, second: np.ndarray, first_sizes: np.ndarray,
           second_sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The groups of a document in order, a bounded number at once, with their ids."""
    at = [0, 0]
    for low in range(0, len(first_sizes), SLICE_GROUPS):
        sizes = [part[low:low + SLICE_GROUPS] for part in (first_sizes, second_sizes)]
        ends = [begin + int(size.sum()) for begin, size in zip(at, sizes)]
        yield first[at[0]:ends[0]], second[at[1]:ends[1]], *sizes
        at = ends


def linked(first: np.ndarray, second: np.ndarray, *sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The id pairs of all links in a slice of groups: every id of a group with every one of its partners."""
    # One entry for each id of the first list: its group's partners start there and are so many.
    partners, begin = np.repeat(sizes[1], sizes[0]), np.repeat(np.cumsum(sizes[1]) - sizes[1], sizes[0])
    done, at = np.cumsum(partners), 0
    while at < len(first):
        stop = max(at + 1, int(np.searchsorted(done, done[at] - partners[at] + SLICE_LINKS, "right")))
        count = partners[at:stop]
        skipped = begin[at:stop] - (np.cumsum(count) - count)
        place = np.repeat(skipped, count) + np.arange(count.sum())
        yield np.repeat(first[at:stop].astype(np.int64) << PAIR_BITS, count) | second[place]
        at = stop


def distinct_links(*groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different id pairs linked in a document and how often each is."""
    pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for part in (links for some in slices(*groups) for links in linked(*some)):
        new, n = np.unique(part, return_counts=True)
        if len(pairs):
            new, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            n = np.bincount(place, np.concatenate([counts, n]), len(new)).astype(np.int64)
        pairs, counts = new, n
    return pairs, counts


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``row``, ``doc_id``, and both id lists with the ends of their groups, stored once.

    ``row`` numbers the rows. Ids are packed little-endian unsigned 32-bit integers: ``first_ids`` of a
    space and the text, ``second_ids`` of the text (the vocabulary adds the space). ``first_ends`` and
    ``second_ends`` have a bit for each id, set where it ends its group (see :func:`groups_of`).

    A NULL or empty text has no ids, nor does one whose bytes a tokenizer does not give back, such as
    with characters that it normalises. Repeated rows give a row each, a NULL id stays NULL, other
    columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = spark.sparkContext.broadcast((byte_tokenizer, piece_model))
    schema = docs.select("doc_id", *[F.lit(b"").alias(name) for name in GROUPS]).schema

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = token_pair(*shared.value)
        for batch in batches:
            rows, first, held = [], 0, 0
            for at, text in enumerate(batch.column(1), 1):
                rows.append(tokenizers.groups(text.as_py() or ""))
                held += sum(map(len, rows[-1]))
                if held >= BATCH_BYTES or at == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first:at], *[pa.array(part, pa.binary()) for part in zip(*rows)]],
                        names=schema.names)
                    rows, first, held = [], at, 0

    path = scratch_path(spark, "aligned-tokens")
    made = docs.mapInArrow(align, schema).withColumn("row", F.monotonically_increasing_id())
    made.write.option("compression", "zstd").parquet(path)  # ids have many zero bytes
    return spark.read.schema(made.schema).parquet(path)


def groups_of(first: bytes, second: bytes, *last: bytes) -> list[np.ndarray]:
    """Both id lists and how many ids of each the groups hold, from their packed form."""
    ids = [np.frombuffer(part, "<u4") for part in (first, second)]
    ends = [np.flatnonzero(np.unpackbits(np.frombuffer(part, np.uint8), count=len(own))) for part, own in zip(last, ids)]
    return [*ids, *[np.diff(end, prepend=-1) for end in ends]]


def unpacked(batch: pa.RecordBatch, row: int) -> list[np.ndarray]:
    return groups_of(*[batch.column(name)[row].as_buffer() for name in GROUPS])


def count_pairs(tokens: DataFrame) -> DataFrame:
    """``pair`` and ``documents``, the number of documents that hold it linked."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held = [], 0

        def counts() -> pa.RecordBatch:
            pairs, documents = np.unique(np.concatenate(gathered), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], names=["pair", "documents"])

        for batch in batches:
            for row in range(len(batch)):
                gathered.append(distinct_links(*unpacked(batch, row))[0])
                held += len(gathered[-1])
                if held >= SLICE_LINKS:
                    yield counts()
                    gathered, held = [], 0
        if held:
            yield counts()

    parts = tokens.select(*GROUPS).mapInArrow(counted, "pair long, documents long")
    return parts.groupBy("pair").agg(F.sum("documents").alias("documents"))


def document_links(tokens: DataFrame, frequent: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """Each row's numbers of ids, groups and links, sums over its frequent pairs, and its rare pairs.

    ``frequent`` holds sorted pairs, their numbers of documents and whether those are their id's highest.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(frequent)
    sums = ["row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = ", ".join(f"{name} long" for name in sums) + ", rare array<struct<pair: long, uses: long>>"

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = shared.value

        def sent(rows: list[tuple]) -> pa.RecordBatch:
            *numbers, pairs, uses = zip(*rows)
            ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            rare = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(uses))],
                                              names=["pair", "uses"])
            return pa.RecordBatch.from_arrays([*[pa.array(column, pa.int64()) for column in numbers],
                                               pa.ListArray.from_arrays(ends, rare)], names=[*sums, "rare"])

        for batch in batches:
            rows, held = [], 0
            for at, number in enumerate(batch.column("row").to_pylist()):
                groups = unpacked(batch, at)
                pairs, uses = distinct_links(*groups)
                place = np.searchsorted(known, pairs)
                found = known.take(place, mode="clip") == pairs if len(known) else np.zeros(len(pairs), bool)
                place, often = place[found], uses[found]
                rows.append((number, len(groups[0]), len(groups[1]), len(groups[2]), int(uses.sum()),
                             int(often[best[place]].sum()), int((often * documents[place]).sum()),
                             pairs[~found], uses[~found]))
                held += len(rows[-1][-1])
                if held >= SLICE_LINKS:
                    yield sent(rows)
                    rows, held = [], 0
            if rows:
                yield sent(rows)

    return tokens.select("row", *GROUPS).mapInArrow(summed, schema)


def score_links(tokens: DataFrame) -> DataFrame:
    """``row``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` and ``count_sum`` of aligned documents.

    A pair of ids counts the documents of the whole table that hold it linked. ``n_best`` are the
    links whose pair counts as many as any of its first id's pairs; ``count_sum`` adds up the counts
    of all links.
    """
    partners = Window.partitionBy(F.shiftright("pair", PAIR_BITS))  # at most the second vocabulary
    counts = count_pairs(tokens).withColumn("best", F.col("documents") == F.max("documents").over(partners))
    pairs = stored(counts, "linked-pairs")
    total = pairs.agg(F.sum("documents")).first()[0] or 0
    often = pairs.where(F.col("documents") >= total * FREQUENT_SHARE).toPandas().sort_values("pair")
    links = stored(document_links(tokens, tuple(often[name].to_numpy() for name in ("pair", "documents", "best"))),
                   "document-links")
    rare = (links.select("row", F.explode("rare").alias("link")).select("row", "link.*").join(pairs, "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("uses"))).alias("rare_best"),
                                F.sum(F.col("uses") * F.col("documents")).alias("rare_sum")))
    return links.join(rare, "row", "left").select(
        "row", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"))


def spell_groups(tokens: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """``row``, ``doc_id`` and ``groups`` (see :meth:`TokenPair.spell`; empty without tokens) of aligned documents."""
    shared = tokens.sparkSession.sparkContext.broadcast((byte_tokenizer, piece_model))
    schema = tokens.select("row", "doc_id", F.lit("").alias("groups")).schema

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = token_pair(*shared.value).spell
        for batch in batches:
            texts, first, held = [], 0, 0
            for row in range(len(batch)):
                texts.append(spell(*unpacked(batch, row)))
                held += len(texts[-1])
                if held >= BATCH_BYTES or row + 1 == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("row")[first:row + 1], batch.column("doc_id")[first:row + 1], pa.array(texts)],
                        names=schema.names)
                    texts, first, held = [], row + 1, 0

    return tokens.mapInArrow(spelled, schema)
