"""Merkle tree over a table's rows, with a proof for every row.

Each row is a leaf.  Within its group (a language, say) leaves are ordered by
id, and runs of eight digests are hashed into their parent until one digest
is left, the group's subroot.  Subroots are joined into the root likewise.  A
row's proof holds the digests beside its path to the root.

The tree is worked through forward in time: every node has a label, its level
and place, and a queue ordered by label hands child digests to their parents,
which are hashed once all children have arrived.  Blocks of neighbouring
leaves have queues of their own; between them the queue is Spark's shuffle,
which keeps it on disk.  A second sweep runs from the root back to the leaves
and hands each node the proof of its parent to put behind its own siblings.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.joins import BROADCAST_MAX_ROWS
from cohortlens.functions.ranking import range_positions

#: Children of a node.
RUN = 8
#: Levels that one block of neighbouring nodes covers, 4,096 nodes at most.
BLOCK_LEVELS = 4
PROOF = [T.StructField(c, T.ArrayType(T.StringType())) for c in ("left", "right")] + [T.StructField("subroot", T.StringType())]


def digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value: Column) -> Column:
    """A value as its UTF-8 byte count, a colon and its text; '-' for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of a row's values."""
    return F.sha2(F.concat(*[written(v) for v in values]).cast("binary"), 256)


def send_up(digests: list[str], height: int) -> list[list[str]]:
    """Digests of all nodes over neighbouring leaves, level by level up to `height`.

    The queue hands out digests in order of their nodes' labels; those of one
    parent come one after the other, and the parent's digest joins the queue.
    """
    queue = [(0, place, d) for place, d in enumerate(digests)]
    levels: list[list[str]] = [[] for _ in range(height + 1)]
    while queue:
        level, place, _ = queue[0]
        parent, children = place // RUN, []
        while queue and queue[0][0] == level and queue[0][1] // RUN == parent:
            children.append(heapq.heappop(queue)[2])
        levels[level] += children
        if level < height:
            heapq.heappush(queue, (level + 1, parent, digest(children)))
    return levels


def send_down(levels: list[list[str]], left: list[str], right: list[str]) -> tuple[list[list[str]], list[list[str]]]:
    """For each leaf, the digests left and right of its path, level by level; left and right are those of the top node."""
    lefts, rights = [left], [right]
    for nodes in reversed(levels[:-1]):
        runs = [nodes[i : i + RUN] for i in range(0, len(nodes), RUN)]
        lefts = [["".join(run[:i]), *lefts[p]] for p, run in enumerate(runs) for i in range(len(run))]
        rights = [["".join(run[i + 1 :]), *rights[p]] for p, run in enumerate(runs) for i in range(len(run))]
    return lefts, rights


def _block_levels(nodes: pa.Table) -> tuple[pa.Table, list[list[str]], int]:
    nodes = nodes.sort_by("_place")
    height = nodes["_height"][0].as_py()
    return nodes, send_up(nodes["_digest"].to_pylist(), min(height, BLOCK_LEVELS)), height


def _top_node(nodes: pa.Table) -> pa.Table:
    """The one node that a block of nodes is hashed into."""
    nodes, levels, height = _block_levels(nodes)
    top = {"_tree": nodes["_tree"][:1], "_place": nodes["_block"][:1], "_digest": levels[-1]}
    return pa.table(top | {"_height": pa.array([max(0, height - BLOCK_LEVELS)], pa.int32())})


def _proofs(nodes: pa.Table, top: pa.Table) -> pa.Table:
    """A block's nodes with their proofs, which continue that of the block's top node."""
    nodes, levels, _ = _block_levels(nodes)
    left, right = send_down(levels, top["left"][0].as_py(), top["right"][0].as_py())
    strings = pa.list_(pa.string())
    added = {"left": pa.array(left, strings), "right": pa.array(right, strings), "subroot": pa.array(top["subroot"].to_pylist() * len(nodes), pa.string())}
    return pa.table({c: nodes[c] for c in nodes.schema.names if c not in ("_block", "_height", "_digest")} | added)


def tree_height(size: Column) -> Column:
    """Levels between that many leaves and the one node above them."""
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(20)), lambda level: F.pow(F.lit(RUN), level) < size))


def upward(leaves: DataFrame) -> list[DataFrame]:
    """Tables of nodes from the leaves (_tree, _place, _digest, _height) to the one top node of every tree."""
    layers = [leaves.withColumn("_block", F.shiftright("_place", 3 * BLOCK_LEVELS))]
    highest = leaves.agg(F.max("_height")).first()[0] or 0
    for _ in range(max(1, -(-highest // BLOCK_LEVELS))):
        nodes = layers[-1].select("_tree", "_place", "_digest", "_height", "_block")
        tops = nodes.groupBy("_tree", "_block").applyInArrow(_top_node, "_tree long, _place long, _digest string, _height int")
        layers.append(tops.withColumn("_block", F.shiftright("_place", 3 * BLOCK_LEVELS)).checkpoint())
    return layers


def downward(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with left, right and subroot, handed down from the top nodes (_tree, _place, left, right, subroot)."""
    for nodes in reversed(layers[:-1]):
        kept = [f for f in nodes.schema.fields if f.name not in ("_block", "_height", "_digest")]
        both = nodes.groupBy("_tree", "_block").cogroup(tops.groupBy("_tree", "_place"))
        tops = both.applyInArrow(_proofs, T.StructType(kept + PROOF))
    return tops


def prove_leaves(leaves: DataFrame, group_col: str, order_cols: list[str], leaf_col: str = "leaf") -> DataFrame:
    """leaves with subroot, root and the proof: left and right, arrays with the siblings' digests per level.

    A null group is a group, ordered first.  Leaves that tie in order_cols
    are ordered by their digest, so repeated rows are leaves of their own and
    the root does not depend on how rows arrive.  Input columns named like a
    result are replaced.  An empty table gives an empty table.
    """
    own = [c for c in leaves.columns if c not in ("subroot", "root", "left", "right")]
    ordered = {f"_order{i}": F.col(c) for i, c in enumerate([*order_cols, leaf_col])}
    rows = leaves.select(F.struct(*own).alias("_row"), F.col(group_col).alias("_group"), *[c.alias(n) for n, c in ordered.items()])
    placed = range_positions(rows, ["_group"], list(ordered), "_place", "_size")
    groups = placed.groupBy(F.col("_group").alias("_name")).agg(F.max("_size").alias("_size"))
    groups = range_positions(groups, [], ["_name"], "_tree").checkpoint()
    n_groups = groups.count()
    small = F.broadcast(groups) if n_groups <= BROADCAST_MAX_ROWS else groups
    nodes = placed.drop("_size").join(small, F.col("_group").eqNullSafe(F.col("_name")))
    digests = F.col(f"_order{len(order_cols)}").alias("_digest")
    trees = upward(nodes.select("_row", "_tree", "_place", digests, tree_height(F.col("_size")).alias("_height")).checkpoint())

    subroots = trees[-1].select(
        F.lit(0).cast("long").alias("_tree"), F.col("_tree").alias("_place"), "_digest", F.col("_digest").alias("_own"),
        tree_height(F.lit(n_groups)).alias("_height"),
    )
    above = upward(subroots)
    root = above[-1].first()
    nothing = [F.array().cast("array<string>").alias("left"), F.array().cast("array<string>").alias("right"), F.lit("").alias("subroot")]
    found = downward(above, above[-1].select("_tree", "_place", *nothing))
    found = found.select(F.col("_place").alias("_tree"), F.lit(0).cast("long").alias("_place"), "left", "right", F.col("_own").alias("subroot"))
    proved = downward(trees, found)
    return proved.select("_row.*", "subroot", F.lit(root["_digest"] if root else None).cast("string").alias("root"), "left", "right")


def folded_root(leaf: Column, left: Column, right: Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the manifest's root only if the row is unchanged."""
    beside = F.zip_with(left, right, lambda a, b: F.struct(a.alias("before"), b.alias("after")))
    return F.aggregate(beside, leaf, lambda h, x: F.sha2(F.concat(x["before"], h, x["after"]).cast("binary"), 256))


def proof_digest(left: Column, right: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.flatten(F.zip_with(left, right, lambda a, b: F.array(a, b))), "").cast("binary"), 256)
