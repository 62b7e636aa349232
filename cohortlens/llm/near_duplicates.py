"""Near-duplicate documents by bottom-k sketches, verified on full shingle sets.

One hash function orders all word shingles.  A document's sketch holds the
lowest hashes of its set.  Two sets with a Jaccard similarity of 0.8 share
most values at the low end, so four neighbouring values of one sketch (fewer
in sets of up to 15 shingles) are neighbours in the other one too.  Such runs
are the keys of the inverted lists: unlike single values they are hardly ever
shared by chance, however common some shingles are.  For sets that fit in the
sketch a shared run is certain; of larger ones just at the threshold, two
pairs in a million have none.

Lists can be as long as the largest group of near copies.  Members of short
lists are paired.  Those of crowded lists are compared with one leading member
each, which links most of a group; only the members left over are compared
with the whole group, block by block inside tasks, so that no link between
components is missed and no table of all pairs arises.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.quality_rules import let, text_words
from cohortlens.operators.dbscan import connected_components
from cohortlens.sources.storage import new_run, shared_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Values in a sketch.
SKETCH = 56
#: Least similarity that the runs below are made for.
LEAST_SIMILARITY = 0.8
#: Length of runs, and least and most shingles of the sets that have them.
RUNS = [(4, 13, None), (3, 5, 15), (2, 4, 5)]
#: Lists with more members are crowded.
CROWD = 16
#: Sets of a crowded group that one task compares with as many others.
BLOCK = 1_000


def shingle_set(text: Column, words_per_shingle: int) -> Column:
    """Sorted distinct hashes of a text's word shingles, ASCII capitals lowered.

    A text with fewer words is one shingle; a text without words has none.
    """

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - words_per_shingle)
        many = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(words_per_shingle)]))
        few = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(words) >= words_per_shingle, many).otherwise(few)

    return F.sort_array(F.array_distinct(let(text_words(F.translate(text, UPPER, LOWER)), hashed)))


def set_node(shingles: Column) -> Column:
    """A number for a whole shingle set; equal sets have equal numbers."""
    return F.xxhash64(shingles, F.size(shingles))


def run_keys(sketch: Column, size: Column) -> Column:
    """Hashes of the runs of neighbouring values in a sketch."""
    kinds = []
    for length, least, most in RUNS:
        inside = (size >= least) & (size <= most if most else F.lit(True))
        starts = F.when(inside, F.sequence(F.lit(0), F.size(sketch) - length)).otherwise(F.array().cast("array<int>"))
        kinds.append(_runs(sketch, starts, length))
    return F.array_distinct(F.concat(*kinds))


def _runs(sketch: Column, starts: Column, length: int) -> Column:
    return F.transform(starts, lambda i: F.xxhash64(F.lit(length), *[F.get(sketch, i + k) for k in range(length)]))


def list_members(sketches: DataFrame) -> DataFrame:
    """key, node: the members of all inverted lists with two different sets or more."""
    entries = sketches.where("n >= 4").select(F.explode(run_keys(F.col("sketch"), F.col("n"))).alias("key"), "node")
    lists = entries.groupBy("key").agg(F.min("node").alias("_a"), F.max("node").alias("_b"))
    return entries.join(lists.where("_a < _b").select("key"), "key").distinct()


def short_hashes(shingles: Column) -> Column:
    """The upper halves of sorted hashes, which keep their order: half the bytes for comparing two sets."""
    return F.array_distinct(F.transform(shingles, lambda h: F.shiftright(h, 32).cast("int")))


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (u, v) of nodes whose full sets are similar."""
    a = sets.select(F.col("node").alias("u"), F.col("shingles").alias("_a"))
    b = sets.select(F.col("node").alias("v"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    exact = 100 * both >= round(100 * similarity) * (F.size("_a") + F.size("_b") - both)
    return pairs.join(a, "u").join(b, "v").where(exact).select("u", "v")


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node and root of every node, linked by edges (u, v)."""
    ends = edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct()
    linked = connected_components(ends, edges)
    return nodes.join(linked, "node", "left").select("node", F.coalesce("root", "node").alias("root")).checkpoint()


def _links_in_blocks(similarity: float):
    """Compares the left sets of a pair of blocks with the right ones: one link per component that a left set reaches."""

    def compare(blocks: pd.DataFrame) -> pd.DataFrame:
        left, right = blocks[blocks["is_left"]], blocks[~blocks["is_left"]]
        found: list[tuple[int, int]] = []
        if len(left) and len(right):
            sizes, roots, nodes = right["n"].to_numpy(), right["root"].to_numpy(), right["node"].to_numpy()
            hashes = np.concatenate(right["shingles"].to_list())
            order = np.argsort(hashes, kind="stable")
            hashes, owners = hashes[order], np.repeat(np.arange(len(right)), right["shingles"].map(len))[order]
            for node, root, n, own in zip(left["node"], left["root"], left["n"], left["shingles"]):
                begin, end = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
                holders = [owners[a:b] for a, b in zip(begin, end) if a < b]
                both = np.bincount(np.concatenate(holders), minlength=len(right)) if holders else np.zeros(len(right), int)
                near = np.flatnonzero((100 * both >= round(100 * similarity) * (n + sizes - both)) & (roots != root))
                found += [(node, nodes[near[i]]) for i in np.unique(roots[near], return_index=True)[1]]
        return pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    return compare


def links_left_over(crowds: DataFrame, sets: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Links (u, v) between components inside each crowd (node, crowd), found by comparing blocks of sets."""
    placed = crowds.join(roots, "node")
    main = placed.groupBy("crowd").agg(F.mode("root").alias("_main"), F.count("*").alias("_size"), F.min("root").alias("_a"), F.max("root").alias("_b"))
    n_blocks = F.ceil(F.col("_size") / BLOCK)
    placed = placed.join(main.where("_a < _b"), "crowd").join(sets, "node").withColumns(
        {"own": F.pmod(F.xxhash64("node"), n_blocks), "other": F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))}
    )
    columns = ["crowd", "node", "root", "n", "shingles"]
    left = placed.where("root != _main").select(*columns, F.col("own").alias("i"), F.col("other").alias("j"), F.lit(True).alias("is_left"))
    right = placed.select(*columns, F.col("other").alias("i"), F.col("own").alias("j"), F.lit(False).alias("is_left"))
    return left.union(right).groupBy("crowd", "i", "j").applyInPandas(_links_in_blocks(similarity), "u long, v long")


def link_sets(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """node and root of every set in the lists; sets linked directly or by others have the same root."""
    nodes = members.select("node").distinct().checkpoint()
    lists = members.groupBy("key").agg(F.count("*").alias("length"), F.min("node").alias("leader"))
    sized = members.join(lists, "key").join(sets.select("node", "n"), "node").checkpoint()

    short = sized.where(F.col("length") <= CROWD).select("key", "node", "n")
    others = short.select("key", F.col("node").alias("_node"), F.col("n").alias("_n"))
    close = F.least("n", "_n") >= similarity * F.greatest("n", "_n")
    pairs = short.join(others, "key").where((F.col("node") < F.col("_node")) & close).select(F.col("node").alias("u"), F.col("_node").alias("v"))
    stars = sized.where((F.col("length") > CROWD) & (F.col("leader") < F.col("node"))).select(F.col("leader").alias("u"), F.col("node").alias("v"))
    stars = stars.distinct().checkpoint()
    edges = similar_pairs(pairs.union(stars).distinct(), sets, similarity).checkpoint()
    roots = components(nodes, edges)

    crowds = components(stars.select(F.col("u").alias("node")).union(stars.select("v")).distinct(), stars)
    more = links_left_over(crowds.withColumnRenamed("root", "crowd"), sets, roots, similarity).checkpoint()
    return components(nodes, edges.union(more))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 5,
    similarity: float = LEAST_SIMILARITY,
) -> DataFrame:
    """Per row of docs: the id, n_shingles, component_id and kept.

    component_id is the smallest id that links lead to, and kept marks the
    rows with that id.  Texts link when the Jaccard similarity of their
    shingle sets reaches `similarity` (0.8 or more).  A null or empty text has
    no shingles and no links.  Repeated rows are the same document.  Other
    input columns are not read; an empty table gives an empty table.
    """
    if similarity < LEAST_SIMILARITY:
        raise ValueError(f"similarity must be at least {LEAST_SIMILARITY}")
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    shingles = shingle_set(F.col("text"), words_per_shingle)

    folder = new_run(f"{shared_root(spark).rstrip('/')}/cohortlens/sketches")
    own.select("id", shingles.alias("_s")).select(
        "id", F.size("_s").alias("n"), set_node(F.col("_s")).alias("node"), F.slice("_s", 1, SKETCH).alias("sketch")
    ).write.parquet(folder)
    sketches = spark.read.parquet(folder)

    members = list_members(sketches).checkpoint()
    first = sketches.select("node", "id").join(members.select("node").distinct(), "node").groupBy("node").agg(F.min("id").alias("id"))
    sets = (
        own.join(first, "id")
        .select("id", "node", shingles.alias("_s"))
        .where(set_node(F.col("_s")) == F.col("node"))
        .select("id", "node", F.size("_s").alias("n"), short_hashes(F.col("_s")).alias("shingles"))
        .dropDuplicates(["id", "node"])  # rows repeated in the input
        .drop("id")
        .checkpoint()
    )
    roots = link_sets(members, sets, similarity)

    smallest = sketches.where("n > 0").groupBy("node").agg(F.min("id").alias("_id")).join(roots, "node", "left")
    smallest = smallest.select("node", "_id", F.coalesce("root", "node").alias("root"))
    component = smallest.groupBy("root").agg(F.min("_id").alias("component_id"))
    found = smallest.join(component, "root").select("node", "component_id")
    alone = F.when(F.col("n") == 0, F.col("id"))
    joined = sketches.select("id", "n", "node").join(found, "node", "left")
    component_id = F.coalesce(alone, "component_id")
    return joined.select(
        F.col("id").alias(id_col),
        F.col("n").cast("long").alias("n_shingles"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )
