"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Every row is a leaf. The leaves of each group (say, a language) form a tree of their own, and the
groups' roots form a last one over them. In every tree two neighbours become their joint hash, a
node without a neighbour its own, until one is left.

Trees grow by blocks: the nodes under one ancestor ten levels up meet in a task, which hashes those
levels, so a billion leaves take three shuffles and no task holds more than 1024 nodes of a block.
Proofs come from pointer jumping. Every node first knows its parent and the sibling on the way
there. Joining the table with itself doubles the distance that each node looks up and appends the
ancestor's siblings to its own, until every leaf has reached the root: six joins for 32 levels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.components import stored

# The tree over the groups' roots; groups are numbered from 0.
TOP = -1


def field(column: Column) -> Column:
    """A value as its UTF-8 length, a colon and itself; ``-`` if missing. Joined fields stay apart."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(*columns: Column) -> Column:
    """The SHA-256 (lowercase hex) of a row's fields."""
    return F.sha2(F.concat(*map(field, columns)), 256)


def numbered(rows: DataFrame, tree: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``pos``, their place in their tree from 0 in the given order.

    The rows are sorted in ranges and stored. A tree's rows in earlier ranges are then added up from
    one count per range, so a tree may hold all rows without filling a task.
    """
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()), "merkle-sorted")
    part = F.shiftright("_at", 33)  # the number of the range
    earlier = Window.partitionBy(tree).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(tree, part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
              .select(tree, "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    return (ranged.withColumn("_part", part).join(starts, [tree, "_part"])
            .withColumn("pos", F.col("_start") + F.col("_at") - F.col("_first"))
            .drop("_part", "_at", "_first", "_start"))


def hashed_levels(blocks: DataFrame, levels: int) -> DataFrame:
    """The nodes of each block and their ancestors, up to the tree's root or the next block's level.

    ``blocks`` holds ``hashes``, a block's nodes in order, and ``size``, the number of the tree's nodes
    on that level. Nodes that go on into the next block have no siblings yet.
    """
    last = "element_at(levels, -1)"
    parents = f"transform(sequence(0, (size({last}) - 1) div 2)," \
              f" i -> sha2(concat(get({last}, 2 * i), coalesce(get({last}, 2 * i + 1), '')), 256))"
    siblings = "transform(hashes, (own, i) -> struct(i, own as hash, unhex(if(i % 2 = 1, hashes[i - 1], '')) as left," \
               " unhex(if(i % 2 = 1, '', coalesce(get(hashes, i + 1), ''))) as right))"
    steps = F.when(F.col("size") > 1, F.least(F.lit(levels), F.length(F.bin(F.col("size") - 1)))).otherwise(0)
    hashed = (blocks.withColumn("steps", steps)
              .withColumn("levels", F.expr("aggregate(if(steps = 0, array(), sequence(1, steps)), array(hashes),"
                                           f" (levels, step) -> concat(levels, array({parents})))"))
              .select("tree", "block", "level", "size", "steps", F.posexplode("levels").alias("up", "hashes"))
              .select("tree", "block", "level", "size", "steps", "up", F.explode(F.expr(siblings)).alias("node")))
    size = F.expr("shiftright(size + shiftleft(1L, up) - 1, up)")
    goes_on = (F.col("up") == levels) & (size > 1)
    return hashed.select(
        "tree", (F.col("level") + F.col("up")).alias("level"),
        F.expr(f"shiftright(shiftleft(block, {levels}), up) + node.i").alias("pos"), size.alias("size"), "node.hash",
        F.when(~goes_on, F.col("node.left")).alias("left"), F.when(~goes_on, F.col("node.right")).alias("right"))


def grown(leaves: DataFrame, levels: int) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree``, ``pos``, ``size`` and ``hash``) with their siblings."""
    now, done = leaves.withColumn("level", F.lit(0)), []
    while not done or not now.isEmpty():
        nodes = F.array_sort(F.collect_list(F.struct("pos", "hash")))["hash"]
        blocks = (now.groupBy("tree", F.shiftright("pos", levels).alias("block"), "level", "size")
                  .agg(nodes.alias("hashes")))
        made = stored(hashed_levels(blocks, levels), "merkle-nodes")
        done.append(made.where("left is not null"))
        now = made.where("left is null")
    return reduce(DataFrame.unionByName, done)


def jumped(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` with their whole ``path`` to the root, by doubling the distance looked up.

    Both have ``up``, the ancestor known so far (NULL at the root), and ``path``, the siblings on the
    way there; ``nodes`` also have ``tree``, ``level`` and ``pos``. A leaf first looks up its own node.
    Nodes below those that leaves have reached are dropped, so the table looked up in shrinks faster
    than the paths grow.
    """
    distance, done = 1, []
    path = F.concat("path", F.coalesce("more", F.array().cast(nodes.schema["path"].dataType))).alias("path")
    while True:
        done.append(leaves.where("up is null"))
        leaves = leaves.where("up is not null")
        if leaves.isEmpty():
            return reduce(DataFrame.unionByName, done).drop("up")
        above = nodes.select(F.struct("tree", "level", "pos").alias("up"), F.col("up").alias("next"),
                             F.col("path").alias("more"))
        kept = [name for name in leaves.columns if name not in ("up", "path")]
        leaves = stored(leaves.join(above, "up").select(*kept, F.col("next").alias("up"), path), "merkle-proofs")
        distance *= 2
        high = nodes.where((F.col("level") >= distance - 1) | (F.col("tree") == TOP))
        nodes = stored(high.join(above, "up", "left").select("tree", "level", "pos", F.col("next").alias("up"), path),
                       "merkle-paths")


def manifest(rows: DataFrame, group_col: str, order_col: str, hash_col: str, block_levels: int = 10) -> DataFrame:
    """The columns of ``rows`` in ``row``, with ``subroot`` (of its group), ``root`` (of all) and ``proof``.

    ``hash_col`` holds the rows' leaf hashes (see :func:`leaf_hash`). Groups are ordered by name,
    NULL first, and their rows by ``order_col``, NULL first and equal ones by hash. ``proof`` lists,
    from the leaf up, the hashes ``left`` and ``right`` of the way to the root; one is empty, and
    both are where a node has no neighbour. Repeated rows are leaves of their own, and an empty
    table gives no rows. A task hashes ``block_levels`` levels at once.
    """
    rows = stored(rows.select(F.col(group_col).alias("group"), F.col(order_col).alias("order"),
                              F.col(hash_col).alias("hash"), F.struct("*").alias("row")), "merkle-leaves")
    sizes = rows.groupBy("group").agg(F.count("*").alias("size")).withColumn("all", F.lit(TOP).cast("long"))
    groups = stored(numbered(sizes, "all", [F.col("group").asc_nulls_first()])
                    .select("group", "size", F.col("pos").alias("tree")), "merkle-groups")
    grouped = (rows.join(groups.withColumnRenamed("group", "name"), F.col("group").eqNullSafe(F.col("name")))
               .select("tree", "size", "order", "hash", "row"))
    order = [F.col("tree"), F.col("order").asc_nulls_first(), F.col("hash")]
    leaves = stored(numbered(grouped, "tree", order), "merkle-numbered")

    trees = grown(leaves.select("tree", "pos", "size", "hash"), block_levels)
    subroots = trees.where("size = 1").select("tree", F.col("hash").alias("subroot"))
    top = grown(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"),
                                F.lit(groups.count()).alias("size"), F.col("subroot").alias("hash")), block_levels)
    root = top.where("size = 1").select(F.col("hash").alias("root"))  # one row

    place = "named_struct('tree', {}, 'level', {}, 'pos', {})"
    up = F.expr(f"case when size > 1 then {place.format('tree', 'level + 1', 'shiftright(pos, 1)')}"
                f" when tree <> {TOP} then {place.format(f'{TOP}L', '0', 'tree')} end")
    siblings = F.array(F.struct("left", "right"))
    nodes = trees.unionByName(top).select(
        "tree", "level", "pos", up.alias("up"), F.when(F.col("size") > 1, siblings).otherwise(F.array()).alias("path"))
    own = leaves.select("row", F.struct("tree", F.lit(0).alias("level"), "pos").alias("up"), "tree",
                        F.array().cast(nodes.schema["path"].dataType).alias("path"))
    return (jumped(own, nodes).join(subroots, "tree").join(F.broadcast(root))
            .select("row", "subroot", "root", F.col("path").alias("proof")))


def proven_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf hash and its proof lead to; a changed leaf or proof leads elsewhere."""
    def parent(own: Column, step: Column) -> Column:
        return F.sha2(F.concat(F.lower(F.hex(step["left"])), own, F.lower(F.hex(step["right"]))), 256)

    return F.aggregate(proof, leaf, parent)


def proof_hash(proof: Column) -> Column:
    """The SHA-256 (lowercase hex) of a proof's hashes, from the leaf up."""
    hashes = F.transform(proof, lambda step: F.lower(F.concat(F.hex(step["left"]), F.hex(step["right"]))))
    return F.sha2(F.array_join(hashes, ""), 256)
