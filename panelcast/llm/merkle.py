"""A Merkle tree over a dataset: one hash for all rows, and a short proof for each of them.

Every row becomes a leaf. The leaves of a group, in the order of their ids, are hashed
``fanout`` at a time until one node remains, and the groups' nodes are hashed together in
the same way up to the root. Whoever knows the root can check a single row with the hashes
beside its path, without the rest of the dataset.

Nodes are dealt into aligned blocks of ``fanout ** BLOCK_LEVELS``. A block keeps each of its
levels as one string of hexadecimal digests: fixed-width substrings of a level hash to the
next one, and the substrings on both sides of a node are its siblings. The last nodes of the
blocks form a much smaller level that is treated the same way again.

Odd rows: nulls in any column count as ``-``, so they differ from empty texts; rows with one
id are ordered by their digests, and equal rows are equal leaves side by side. An empty
dataset has no root and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import stored
from panelcast.operators.ordering import ordered_position

#: Hexadecimal digits of a SHA-256 digest.
WIDTH = 64
#: Levels that a block of nodes covers.
BLOCK_LEVELS = 8
STEP = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """The leaf of a row: each value with its length in bytes, so that no two rows look alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _part(level: Column, start: Column, count: Column | int) -> Column:
    """``count`` digests of a level from node ``start`` on."""
    return F.substring(level, (start * WIDTH + 1).cast("int"), (F.lit(count) * WIDTH).cast("int"))


def _parents(level: Column, fanout: int) -> Column:
    runs = F.ceil(F.length(level) / (WIDTH * fanout)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), runs - 1), lambda i: F.sha2(_part(level, i * fanout, fanout), 256)), "")


def _blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    """Blocks (tree, block, members, levels, last) of nodes (tree, position from 0, digest, ...).

    A tree that fits one block ends at its top node. In a larger tree, every block goes up all
    levels, so that the last one stays in step with the others.
    """
    size = fanout**BLOCK_LEVELS
    trees = nodes.groupBy("tree").agg(F.count("*").alias("tree_nodes"))
    member = F.struct("position", *[c for c in nodes.columns if c not in ("tree", "position")])
    block = nodes.groupBy("tree", F.floor(F.col("position") / size).alias("block"))
    members = block.agg(F.sort_array(F.collect_list(member)).alias("members")).join(trees, "tree")
    height = sum((F.col("tree_nodes") > fanout**k).cast("int") for k in range(BLOCK_LEVELS))
    leaves = F.array_join(F.transform("members", lambda m: m["digest"]), "")
    steps = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
    grow = lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1), fanout)))
    levels = F.aggregate(steps, F.array(leaves), grow)
    return members.select("tree", "block", "members", levels.alias("levels"), (F.col("tree_nodes") > size).alias("goes_on"))


def _path(fanout: int) -> Column:
    """The siblings before and after a node's way up its block, from exploded ``position``."""
    steps = []
    place = F.col("position") % fanout**BLOCK_LEVELS
    for k in range(BLOCK_LEVELS):
        level = F.get(F.col("levels"), F.lit(k))
        node = F.floor(place / fanout**k)
        first = node - node % fanout
        after = _part(level, node + 1, first + fanout - node - 1)
        # The level above exists if this one was hashed.
        hashed = F.size("levels") > k + 1
        steps.append(F.when(hashed, F.struct(_part(level, first, node - first).alias("before"), after.alias("after"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull()).cast(STEP)


def build(nodes: DataFrame, fanout: int = 2) -> DataFrame:
    """All ``nodes`` (tree, position from 0, digest, ...) with ``top`` and ``path``.

    ``top`` is the last node of the tree; ``path`` lists the siblings on the way to it.
    """
    blocks = stored(_blocks(nodes, fanout), "merkle-blocks")
    last = F.element_at("levels", -1)
    if blocks.where("goes_on").isEmpty():
        above = blocks.select("tree", "block", last.alias("top"), F.array().cast(STEP).alias("rest"))
    else:
        upper = build(blocks.select("tree", F.col("block").alias("position"), last.alias("digest")), fanout)
        above = upper.select("tree", F.col("position").alias("block"), "top", F.col("path").alias("rest"))
    rows = blocks.join(above, ["tree", "block"]).select("tree", "levels", "top", "rest", F.explode("members").alias("member"))
    rows = rows.select("tree", "levels", "top", "rest", "member.*")
    return rows.withColumn("path", F.concat(_path(fanout), "rest")).drop("levels", "rest")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def manifest(rows: DataFrame, group: str, key: str, fanout: int = 2) -> DataFrame:
    """Adds each row's ``subroot`` (its group's node), ``root`` and ``path``.

    ``rows`` hold their leaves in ``digest``. Groups ascend by name, a null group first;
    leaves ascend by ``key``, null keys first. Other columns come along, except those that
    have the names of the added ones.
    """
    found = ("subroot", "root", "path")
    leaves = rows.select(
        F.struct(F.col(group).isNotNull(), F.coalesce(group, F.lit(""))).alias("tree"),
        F.col(key).alias("key"),
        "digest",
        F.struct(*[c for c in rows.columns if c not in found]).alias("row"),
    )
    leaves = stored(ordered_position(leaves, [F.col("tree"), F.col("key"), F.col("digest")]), "merkle-leaves")
    first = leaves.groupBy("tree").agg(F.min("position").alias("first"))
    leaves = leaves.join(first, "tree").select("tree", (F.col("position") - F.col("first")).alias("position"), "digest", "row")
    inner = stored(build(leaves, fanout), "merkle-groups")

    tops = inner.where("position = 0").select(F.col("tree").alias("group_tree"), F.col("top").alias("digest"))
    groups = ordered_position(tops, [F.col("group_tree")]).withColumn("position", F.col("position") - 1)
    outer = build(groups.withColumn("tree", F.lit(0)), fanout)
    outer = outer.select(F.col("group_tree").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    return inner.join(outer, "tree").select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)
