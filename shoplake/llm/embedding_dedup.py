"""Near-duplicate vectors by int8 tile products with exact error bounds.

Equal vectors are first counted as one. The others are dealt to cells, each around a pivot vector,
and packed into tiles of one cell. A tile knows how near its vectors come to every pivot and how far
they lie from their own. By the triangle inequality for angles, two tiles can hold a close pair only
if each comes near enough to the other's pivot, and only such tiles meet. They are read again for
each meeting and never copied, so the space taken grows with the table alone. Where two tiles meet,
vectors rounded to int8 are multiplied; each vector's rounding error is known, so most pairs are
decided by the rounded product and its error bound, and only pairs that may lie on either side of
the threshold are computed again in full precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components, local_labels, stored

# Pivot vectors at most; they and a count per cell are all that the driver holds.
PIVOTS = 1024
# Vectors of a tile multiplied at once, and pairs computed in full precision at once.
TILE = 1024
PAIRS = 1 << 17
# Covers the rounding of angles, and of single-precision products of short vectors.
SLACK = 1e-5
# The most that a single-precision product of unit vectors can be off, for each of their components.
PRODUCT_ERROR = 2.0 ** -22


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Finite non-zero rows scaled to length 1, in double precision."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Rounded(NamedTuple):
    """Unit rows, the same rounded to int8 times a step per row, and the length of each row's error."""

    units: np.ndarray
    whole: np.ndarray
    step: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, units: np.ndarray) -> Rounded:
        step = np.abs(units).max(axis=1, keepdims=True) / 127
        whole = np.rint(units / step).astype(np.int8)
        return cls(units, whole, step.astype(np.float32), np.linalg.norm(units - whole * step, axis=1))


def linked(left: Rounded, right: Rounded, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows, one from each side, whose cosine is at least ``threshold``."""
    near = (left.whole * left.step) @ (right.whole * right.step).T
    slack = max(SLACK, (left.units.shape[1] + 2) * PRODUCT_ERROR)
    widest = left.error.max() + (1 + left.error.max()) * right.error.max() + slack
    i, j = np.divmod(np.flatnonzero(near >= threshold - widest), near.shape[1])
    over = near[i, j] - threshold
    bound = left.error[i] + (1 + left.error[i]) * right.error[j] + slack
    links = over >= bound
    unsure = np.flatnonzero((over >= -bound) & ~links)
    for part in (unsure[at:at + PAIRS] for at in range(0, len(unsure), PAIRS)):
        links[part] = np.einsum("ij,ij->i", left.units[i[part]], right.units[j[part]]) >= threshold
    return i[links], j[links]


def matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and unit vectors of a batch, for each vector length in it."""
    lists = batch.column(column)
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, unit_rows(values[starts[rows][:, None] + np.arange(size)])


def dealt(classes: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Each vector with its length, its cell and its angle to that cell's pivot."""
    shared = classes.sparkSession.sparkContext.broadcast(pivots)
    schema = classes.select(F.lit(0).alias("size"), F.lit(0).alias("cell"), F.lit(0.0).alias("angle"),
                            "id", "copies", "vector").schema

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, units in matrices(batch, "vector"):
                far = angles(units, shared.value)
                size, own = np.full(len(rows), units.shape[1], np.int32), far.argmin(axis=1).astype(np.int32)
                part = batch.select(["id", "copies", "vector"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(size), pa.array(own), pa.array(far.min(axis=1)), *part.columns],
                                                 names=["size", "cell", "angle", "id", "copies", "vector"])

    return classes.select("id", "copies", "vector").mapInArrow(deal, schema)


def angles(units: np.ndarray, pivots: dict[int, np.ndarray]) -> np.ndarray:
    """The angle of each unit row to each pivot of its length; without any, to the first axis."""
    around = pivots.get(units.shape[1], np.eye(1, units.shape[1]))
    return np.arccos(np.clip(units @ around.T, -1, 1))


def tiles(cells: DataFrame, pivots: dict[int, np.ndarray], block: int) -> DataFrame:
    """Rows of up to ``block`` vectors of one cell, laid end to end in ``vectors``.

    ``reach`` is the widest angle to the cell's own pivot, ``near`` the smallest angle to each pivot.
    ``cells`` must be sorted by size and cell within its partitions.
    """
    shared = cells.sparkSession.sparkContext.broadcast(pivots)
    schema = cells.select("size", "cell", F.lit(0.0).alias("reach"), F.array(F.lit(0.0)).alias("near"),
                          F.array("id").alias("ids"), F.array("copies").alias("copies"),
                          F.col("vector").alias("vectors")).schema

    def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        whole = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        (_, units), = matrices(whole, "vector")
        near = angles(units, shared.value).min(axis=0)

        def one(values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

        return pa.RecordBatch.from_arrays(
            [whole.column("size")[:1], whole.column("cell")[:1],
             pa.array([whole.column("angle").to_numpy().max()]), one(pa.array(near)), one(whole.column("id")),
             one(whole.column("copies")), one(whole.column("vector").flatten())],
            names=["size", "cell", "reach", "near", "ids", "copies", "vectors"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, held = None, [], 0
        for batch in batches:
            size, cell = batch.column("size").to_numpy(), batch.column("cell").to_numpy()
            turns = np.flatnonzero((size[1:] != size[:-1]) | (cell[1:] != cell[:-1])) + 1
            for at, to in zip([0, *turns], [*turns, len(batch)]):
                while at < to:
                    if parts and (now != (size[at], cell[at]) or held == block):
                        yield packed(parts)
                        parts, held = [], 0
                    now, taken = (size[at], cell[at]), min(to - at, block - held)
                    parts.append(batch.slice(at, taken))
                    at, held = at + taken, held + taken
        if parts:
            yield packed(parts)

    return cells.mapInArrow(pack, schema)


def meetings(tiles: DataFrame, angle: float) -> DataFrame:
    """Every two tiles that may hold vectors within ``angle`` of each other, each tile with itself included."""
    def side(name: str) -> DataFrame:
        return tiles.select(*[F.col(c).alias(f"{name}_{c}") for c in tiles.columns])

    def reached(one: str, other: str) -> Column:
        return F.get(f"{one}_near", F.col(f"{other}_cell")) <= F.col(f"{other}_reach") + (angle + SLACK)

    # Two inequalities for equal sizes: an equality would gather all vectors of a length in one task.
    return side("a").hint("shuffle_replicate_nl").join(
        side("b"), (F.col("a_tile") <= F.col("b_tile")) & (F.col("a_size") <= F.col("b_size"))
        & (F.col("a_size") >= F.col("b_size")) & reached("a", "b") & reached("b", "a"))


class Tile(NamedTuple):
    """The ids, numbers of copies and rounded unit vectors of a tile."""

    ids: np.ndarray
    copies: np.ndarray
    rows: Rounded

    @classmethod
    def of(cls, batch: pa.RecordBatch, at: int, side: str) -> Tile:
        ids, copies, values = (batch.column(f"{side}_{c}")[at].values.to_numpy(zero_copy_only=False)
                               for c in ("ids", "copies", "vectors"))
        return cls(ids, copies, Rounded.of(unit_rows(values.astype(np.float64).reshape(len(ids), -1))))

    def part(self, at: int) -> Tile:
        """The vectors from position ``at`` on that are multiplied at once."""
        return Tile(self.ids[at:at + TILE], self.copies[at:at + TILE], Rounded(*(x[at:at + TILE] for x in self.rows)))


def compared(pairs: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all close vectors, and for ``a`` the rows linked in this meeting."""
    def meet(one: Tile, other: Tile, same: bool) -> pa.RecordBatch:
        size = len(one.ids)
        ids = one.ids if same else np.concatenate([one.ids, other.ids])
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in range(0, len(other.ids), TILE):
            part = other.part(at)
            i, j = linked(one.rows, part.rows, threshold)
            np.add.at(links, i, part.copies[j])
            place = j + at + (0 if same else size)
            if not same:
                np.add.at(links, place, one.copies[i])
            labels = local_labels(len(ids), i, place, labels)
        found = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[labels[found]]), pa.array(links[found])],
                                          names=["a", "b", "n_links"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, one = None, None
        for batch in batches:
            first, second = batch.column("a_tile").to_numpy(), batch.column("b_tile").to_numpy()
            for at in range(len(batch)):
                if first[at] != now:
                    now, one = first[at], Tile.of(batch, at, "a")
                same = first[at] == second[at]
                yield meet(one, one if same else Tile.of(batch, at, "b"), same)

    wanted = [f"{side}_{c}" for side in "ab" for c in ("tile", "ids", "copies", "vectors")]
    return pairs.select(*wanted).mapInArrow(compare, "a long, b long, n_links long")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95, block: int = 4096) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Vectors with a cosine of at least ``threshold`` are linked. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest vec_id that links reach, and the row with that
    id is kept.

    A vector that is NULL, empty or zero, or holds a NULL or non-finite component, links with
    nothing, and neither do vectors of different lengths. Repeated rows are linked to each other. A
    NULL id is a component's id only if the component has no other. Other columns are ignored, and
    an empty table gives no rows.
    """
    def finite(x):
        return F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))

    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    usable = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    classes = stored(rows.where("vector is not null").groupBy("vector")
                     .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
                     .withColumn("id", F.monotonically_increasing_id()), "vectors")

    wanted = min(PIVOTS, math.ceil(classes.count() / block))
    chosen = classes.select("vector").orderBy(F.xxhash64("vector")).limit(wanted).collect()
    sample = [np.array(row["vector"]) for row in chosen]
    pivots = {n: unit_rows(np.stack([v for v in sample if len(v) == n])) for n in {len(v) for v in sample}}
    cells = dealt(classes, pivots).repartitionByRange("size", "cell", "angle").sortWithinPartitions("size", "cell", "angle")
    packed = stored(tiles(cells, pivots, block).withColumn("tile", F.monotonically_increasing_id()), "vector-tiles")
    found = stored(compared(meetings(packed, math.acos(threshold)), threshold), "vector-links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("n_links"))

    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    linked_classes = (classes.join(links, "id")
                      .join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    least = linked_classes.groupBy("component").agg(F.min("least").alias("component_id"))
    result = linked_classes.join(least, "component").select(
        F.col("vector").alias("of_vector"), (F.col("n_links") - 1).alias("n_links"), "component_id")
    return (rows.join(result, F.col("vector") == F.col("of_vector"), "left")
            .withColumn("component_id", F.when(F.col("of_vector").isNull(), F.col("vec_id"))
                        .otherwise(F.col("component_id")))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))
