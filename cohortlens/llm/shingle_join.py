"""Similarity join of texts on word shingles, partitioned vertically.

All shingles have one global order: rare ones first, by hash, then common
ones.  Two sets with a Jaccard similarity of 0.8 have a shingle in common
among the first fifth of each, so texts meet in the inverted lists of those
few.  Passages that many texts share stand last in the order and bring
nobody together.

For a pair of texts that met, small bit maps bound how much the sets can have
in common.  Only where that is enough are the texts read again.  The order is
cut into fragments of equal hash ranges; each fragment's part of the overlap is
counted on its own and the parts are added up, so that no row carries the
whole set of a long text.

A group of thousands of near copies is not compared pair by pair.  The
members of a list are compared with one of them first; then those not yet
linked with a member of the largest linked part, and with the few that their
bit maps are closest to.  Only members that are still in different parts are
compared with each other.  Every pair that is left out
is in one component already.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.joins import join_small
from cohortlens.llm.near_duplicates import components
from cohortlens.sources.storage import new_run, shared_root

#: Texts that share a shingle before it counts as common.
COMMON = 50
#: Common shingles that are moved to the end of the order, the most frequent ones; 4 bytes each.
COMMON_KEPT = 2_000_000
#: Hashes that a task collects before it passes them on.
HELD_HASHES = 8_000_000
#: Hash ranges whose overlaps are counted apart.
FRAGMENTS = 8
#: Most words of 64 bits in the bit map of a set.
MAP_WORDS = 256
#: Longer lists are compared in blocks inside tasks.
CROWD = 64
BLOCK = 1_000
#: Sets that a set left over in a crowded list is compared with first.
CLOSEST = 3
#: Pairs of one text that a task verifies before they are split over several tasks.
PAIRS_PER_TASK = 20_000
#: Ids that are broadcast to find their texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


#: Bytes of text whose words are hashed together.
SLICE_BYTES = 4_000_000

#: ASCII capitals lowered, white space as 0.
_LETTERS = np.arange(256, dtype=np.uint64)
_LETTERS[ord("A") : ord("Z") + 1] += 32
_LETTERS[[9, 10, 11, 12, 13, 32]] = 0
_BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of h."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@functools.lru_cache(maxsize=8)
def powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, np.uint64))])


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts that offsets cut data into, and each text's number of words."""
    letters = _LETTERS[data]
    begins = letters != 0
    begins[1:] &= letters[:-1] == 0
    own = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[own] = letters[own] != 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    # a word's letters are the digits of a number, moved to the place of the word's first letter
    longest = max(len(data), SLICE_BYTES)
    sums = np.add.reduceat(letters * powers(_BASE, longest)[: len(data)], starts)
    words = mixed(sums * powers(pow(_BASE, -1, 2**64), longest)[starts])
    return words, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of texts, one after the other, and their numbers; in slices of the texts.

    Words are runs of characters other than ASCII white space, without regard
    to ASCII capitals.  Fewer words than a shingle has are one shingle.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    factors = powers(_BASE ^ 0xFF00, words_per_shingle)[1:]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES)) - 1)
        own = offsets[first : last + 1]
        words, counts = hashed_words(data[own[0] : own[-1]], own - own[0])
        words = np.concatenate([words, np.zeros(words_per_shingle, np.uint64)])
        begin = np.concatenate([[0], np.cumsum(counts)])
        hashes = sum(words[k : len(words) - words_per_shingle + k] * factors[k] for k in range(words_per_shingle))
        few = np.flatnonzero((counts > 0) & (counts < words_per_shingle))
        hashes[begin[few]] = sum(np.where(counts[few] > k, words[begin[few] + k] * factors[k], 0) for k in range(words_per_shingle)) + counts[few].astype(np.uint64)
        hashes = mixed(hashes).view(np.int64)
        ends = begin[:-1] + np.where(counts > 0, np.maximum(1, counts - words_per_shingle + 1), 0)
        sets = [np.unique(hashes[a:b]) for a, b in zip(begin, ends)]
        yield np.concatenate([*sets, hashes[:0]]), np.array([len(x) for x in sets], np.int64)
        first = last


def parity_maps(hashes: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> pa.ListArray:
    """A bit map per set: each bit tells whether an odd number of the set's hashes falls on it.

    Bits that differ between two maps need a shingle that only one of the sets
    has, so their number is never above that of such shingles.  Maps have two
    bits a shingle or more; a map folds into one of half the length.
    """
    words = 2 ** np.clip(np.ceil(np.log2(np.maximum(sizes, 1) / 32)), 0, np.log2(MAP_WORDS)).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(words)])
    odd = np.bincount(begin[own] * 64 + (hashes & (words[own] * 64 - 1)), minlength=begin[-1] * 64) & 1
    return pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)))


def folded(bits: Column, other: Column) -> Column:
    """A bit map, at half its length if the other one is shorter; sets of similar sizes differ by one fold at most."""
    half = F.size(bits) / 2
    halved = F.transform(F.slice(bits, 1, half.cast("int")), lambda x, i: x.bitwiseXOR(F.get(bits, i + half.cast("int"))))
    return F.when(F.size(bits) > F.size(other), halved).otherwise(bits)


def common_shingles(docs: DataFrame, words_per_shingle: int) -> np.ndarray:
    """The upper halves of the hashes of common shingles, sorted; counted over all texts."""
    buckets = min(100_000, max(64, docs.count() // 2_000))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hashes as binary numbers, by range; each at most COMMON times from one round."""
        held: list[np.ndarray] = []

        def passed_on() -> pa.RecordBatch:
            hashes = np.sort(np.concatenate(held))
            again = np.zeros(len(hashes), bool)
            again[COMMON:] = hashes[COMMON:] == hashes[:-COMMON]
            hashes = hashes[~again]
            edges = np.searchsorted(hashes, np.linspace(-(2**31), 2**31, buckets + 1))
            parts = [(i, hashes[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            return pa.RecordBatch.from_pydict({"bucket": pa.array([i for i, _ in parts], pa.int32()), "hashes": pa.array([h for _, h in parts], pa.binary())})

        for batch in batches:
            for hashes, _ in shingle_sets(batch["text"], words_per_shingle):
                held.append((hashes >> 32).astype("<i4"))
                if sum(map(len, held)) > HELD_HASHES:
                    yield passed_on()
                    held = []
        if held:
            yield passed_on()

    def frequent(bucket: pa.Table) -> pa.Table:
        hashes, n = np.unique(np.frombuffer(b"".join(bucket["hashes"].to_pylist()), "<i4"), return_counts=True)
        return pa.table({"hash": hashes[n >= COMMON], "n": n[n >= COMMON]})

    counted = docs.select("text").mapInArrow(deal, "bucket int, hashes binary").groupBy("bucket").applyInArrow(frequent, "hash int, n long")
    top = counted.orderBy(F.desc("n"), "hash").limit(COMMON_KEPT).select("hash").toPandas()
    return np.sort(top["hash"].to_numpy())


def sketched(docs: DataFrame, common: np.ndarray, words_per_shingle: int, percent: int) -> DataFrame:
    """id and row of docs with their sets' node (equal for equal sets), n, bits and `first`.

    bits is the parity map; `first` holds the shingles of which any similar
    set has one among its own first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def first_ones(hashes: np.ndarray, sizes: np.ndarray, own: np.ndarray, starts: np.ndarray) -> pa.ListArray:
        order, upper = shared.value, (hashes >> 32).astype("<i4")
        last = order[np.minimum(np.searchsorted(order, upper), len(order) - 1)] == upper if len(order) else np.zeros(len(upper), bool)
        before = np.concatenate([[0], np.cumsum(~last)])
        rare = np.diff(before[starts])
        at = before[:-1] - before[starts[own]]  # rare shingles of the same text before this one
        place = np.where(last, rare[own] + np.arange(len(hashes)) - starts[own] - at, at)
        chosen = place < (sizes - (percent * sizes + 99) // 100 + 1)[own]
        offsets = np.concatenate([[0], np.cumsum(chosen)])[starts]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[chosen]))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for hashes, sizes in shingle_sets(batch["text"], words_per_shingle):
                starts, own = np.concatenate([[0], np.cumsum(sizes)]), np.repeat(np.arange(len(sizes)), sizes)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes.view(np.uint64)))])
                yield pa.RecordBatch.from_pydict({
                    **{c: batch[c].slice(done, len(sizes)) for c in ("id", "row")},
                    "node": mixed(np.diff(sums[starts]) + sizes.astype(np.uint64)).view(np.int64),
                    "n": pa.array(sizes, pa.int32()),
                    "bits": parity_maps(hashes, sizes, own),
                    "first": first_ones(hashes, sizes, own, starts),
                })
                done += len(sizes)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, row long, node long, n int, bits array<bigint>, first array<long>")


def in_fragments(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """node, fragment and part, the shingles of docs (node, text) in that hash range."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for hashes, sizes in shingle_sets(batch["text"], words_per_shingle):
                own = np.repeat(np.arange(len(sizes)), sizes)
                ends = np.cumsum(np.bincount(own * FRAGMENTS + (hashes >> 61) + FRAGMENTS // 2, minlength=len(sizes) * FRAGMENTS))
                yield pa.RecordBatch.from_pydict({
                    "node": pc.take(batch["node"], pa.array(done + np.repeat(np.arange(len(sizes)), FRAGMENTS))),
                    "fragment": pa.array(np.tile(np.arange(FRAGMENTS), len(sizes)), pa.int32()),
                    "part": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(hashes)),
                })
                done += len(sizes)

    return docs.mapInArrow(split, "node long, fragment int, part array<long>")


def may_link(apart, sizes, percent: int):
    """Whether two sets with `sizes` shingles together, `apart` of them in one set only, are similar enough.

    Takes columns or arrays.  With fewer than the real number apart it tells which sets cannot be.
    """
    return (100 + percent) * apart <= (100 - percent) * sizes


class Linker:
    """Finds links between the sets of inverted lists."""

    def __init__(self, docs: DataFrame, sketches: DataFrame, words_per_shingle: int, percent: int):
        self.docs, self.words_per_shingle, self.percent = docs, words_per_shingle, percent
        one_each = sketches.groupBy("node").agg(F.min_by(F.struct("row", "n", "bits"), "row").alias("one"))
        self.shapes = one_each.select("node", "one.*").checkpoint()

    def parts(self, pairs: DataFrame) -> DataFrame:
        """Fragments of the sets in pairs (u, v), from one text each."""
        nodes = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct()
        rows = self.shapes.join(nodes, "node").select("node", "row")
        texts = join_small(self.docs, rows, "row", max_rows=BROADCAST_IDS).select("node", "text")
        return in_fragments(texts, self.words_per_shingle).dropDuplicates(["node", "fragment"]).checkpoint()

    def similar(self, pairs: DataFrame) -> DataFrame:
        """The pairs (u, v) of similar sets.  A text in very many pairs is u there, and is split over tasks."""
        pairs = pairs.distinct().checkpoint()
        often = pairs.groupBy("u").agg(F.ceil(F.count("*") / PAIRS_PER_TASK).alias("tasks")).where("tasks > 1").checkpoint()
        dealt = join_small(pairs, often, "u", "left").withColumn("task", F.pmod(F.xxhash64("v"), F.coalesce("tasks", F.lit(1))))
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("tasks", F.lit(1)) - 1)).alias("task")
        spread = lambda rows: join_small(rows, often, "u", "left").select(*rows.columns, copies)

        shape = lambda side: self.shapes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}"))
        u, v, sizes = F.col("bits_u"), F.col("bits_v"), F.col("n_u") + F.col("n_v")
        apart = F.aggregate(F.zip_with(folded(u, v), folded(v, u), lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, x: total + x)
        near = dealt.drop("tasks").join(shape("v"), "v").join(spread(shape("u")), ["u", "task"])
        near = near.where(may_link(F.abs(F.col("n_u") - F.col("n_v")), sizes, self.percent)).where(may_link(apart, sizes, self.percent))
        near = near.select("u", "v", "task", sizes.alias("sizes")).checkpoint()

        parts = self.parts(near)
        part = lambda side: parts.select(F.col("node").alias(side), "fragment", F.col("part").alias(f"part_{side}"))
        both = near.join(part("v"), "v").join(spread(part("u")), ["u", "fragment", "task"])
        overlap = both.groupBy("u", "v", "sizes").agg(F.sum(F.size(F.array_intersect("part_u", "part_v"))).alias("overlap"))
        return overlap.where(may_link(F.col("sizes") - 2 * F.col("overlap"), F.col("sizes"), self.percent)).select("u", "v").checkpoint()

    def still_apart(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Members (key, node, root) of lists that hold sets of several components, with the list's main root and length."""
        placed = members.join(roots, "node")
        lists = placed.groupBy("key").agg(
            F.min("root").alias("_a"), F.max("root").alias("_b"), F.count("*").alias("length"), F.mode("root").alias("main")
        )
        return placed.join(lists.where("_a < _b").select("key", "length", "main"), "key")

    def in_blocks(self, rows: DataFrame, closest: int | None = None) -> DataFrame:
        """Pairs (u, v) of one list that lie in different components and may be similar.

        With `closest`, each set outside the main component is paired only with that many of a block, the likeliest.
        """
        percent = self.percent

        def compare(block: pd.DataFrame) -> pd.DataFrame:
            found = []
            block = block.assign(words=block["bits"].map(len))
            for words, right in block[~block["is_left"]].groupby("words"):
                maps, n, root, node = np.stack(right["bits"]).view(np.uint64), right["n"].to_numpy(), right["root"].to_numpy(), right["node"].to_numpy()
                halves = maps[:, : words // 2] ^ maps[:, words // 2 :] if words > 1 else maps
                for own in block[block["is_left"] & block["words"].isin([words // 2, words, words * 2])].itertuples():
                    bits = own.bits.view(np.uint64)
                    bits = bits[:words] ^ bits[words:] if own.words > words else bits
                    apart = np.bitwise_count((halves if own.words < words else maps) ^ bits).sum(1, dtype=np.int64)
                    near = np.flatnonzero(may_link(np.maximum(apart, abs(n - own.n)), n + own.n, percent) & (root != own.root))
                    if closest:
                        near = near[np.argsort(apart[near], kind="stable")[:closest]]
                    found += [(own.node, other) for other in node[near]]
            return pd.DataFrame(found, columns=["u", "v"], dtype="int64")

        blocks = F.ceil(F.col("length") / BLOCK)
        rows = rows.join(self.shapes, "node").withColumns(
            {"own": F.pmod(F.xxhash64("node"), blocks), "other": F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))}
        )
        columns = ["key", "node", "root", "n", "bits"]
        left = rows.where("root != main").select(*columns, F.col("own").alias("i"), F.col("other").alias("j"), F.lit(True).alias("is_left"))
        right = rows.select(*columns, F.col("other").alias("i"), F.col("own").alias("j"), F.lit(False).alias("is_left"))
        return left.union(right).groupBy("key", "i", "j").applyInPandas(compare, "u long, v long")

    def spread(self, roots: DataFrame, edges: DataFrame) -> DataFrame:
        """roots with the smallest root within two links; sets with the same root are linked, if only through others."""
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        for _ in range(2):
            near = both.join(roots, both["u"] == roots["node"]).groupBy("v").agg(F.min("root").alias("_near"))
            roots = roots.join(near, F.col("node") == F.col("v"), "left").select("node", F.least("root", "_near").alias("root")).checkpoint()
        return roots

    def roots(self, members: DataFrame) -> DataFrame:
        """node and root of all members (key, node, leader, length) of lists; linked sets have the same root.

        The leader is the smallest node of a list; lists of two are done after
        the first round.  Between rounds, roots are only carried along a few
        links: what they leave apart is compared once more than it needs.
        """
        nodes = members.select("node").distinct().checkpoint()
        edges = self.similar(members.where("leader < node").select(F.col("leader").alias("u"), F.col("node").alias("v")))
        members = members.where("length > 2").select("key", "node").checkpoint()
        roots = self.spread(nodes.select("node", F.col("node").alias("root")), edges)

        apart = self.still_apart(members, roots).checkpoint()
        drawn = F.min_by("node", F.xxhash64("key", "node"))
        leaders = apart.where("root = main").groupBy("key").agg(drawn.alias("u"))
        drawn_ones = apart.where("root != main").join(leaders, "key").select("u", F.col("node").alias("v"))
        closest = self.in_blocks(apart.where(F.col("length") > CROWD), CLOSEST)
        edges = edges.union(self.similar(drawn_ones.union(closest)))
        roots = self.spread(roots, edges)

        apart = self.still_apart(members, roots).checkpoint()
        short = apart.where(F.col("length") <= CROWD).select("key", "node", "root")
        others = short.select("key", F.col("node").alias("v"), F.col("root").alias("_root"))
        pairs = short.join(others, "key").where("node < v and root != _root").select(F.col("node").alias("u"), "v")
        pairs = pairs.union(self.in_blocks(apart.where(F.col("length") > CROWD)))
        return components(nodes, edges.union(self.similar(pairs)))


def join_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Per row of docs: the id, n_shingles and component_id, the smallest id that links lead to.

    Texts link when the Jaccard similarity of their sets of word shingles
    reaches `similarity`, in whole percent.  A text with fewer words than a
    shingle is one shingle; a null text or one without words has none and no
    links.  Repeated rows come out each; a row with a null id is in its texts'
    component but never names one.  Other input columns are not read; an
    empty table gives an empty table.
    """
    spark, percent = docs.sparkSession, round(100 * similarity)
    folder = new_run(f"{shared_root(spark).rstrip('/')}/cohortlens/shingle_join")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(id_col, text).alias("row"))
    sketched(own, common_shingles(own, words_per_shingle), words_per_shingle, percent).write.parquet(folder)
    sketches = spark.read.parquet(folder)

    entries = sketches.select(F.explode("first").alias("key"), "node")
    lists = entries.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("_last"), F.count("*").alias("length"))
    lists = lists.where("leader < _last").drop("_last")
    members = entries.join(lists, "key").distinct().checkpoint()
    met = sketches.join(members.select("node").distinct(), "node", "left_semi")
    roots = Linker(own, met, words_per_shingle, percent).roots(members)

    smallest = sketches.where("n > 0").groupBy("node").agg(F.min("id").alias("_id"), F.count("*").alias("_rows")).join(roots, "node", "left")
    smallest = smallest.where("root is not null or _rows > 1").select("node", "_id", F.coalesce("root", "node").alias("root"))
    component = smallest.groupBy("root").agg(F.min("_id").alias("component_id"))
    found = smallest.join(component, "root").select("node", "component_id")
    joined = join_small(sketches.select("id", "n", "node"), found, "node", "left", max_rows=BROADCAST_IDS)
    alone = F.when(F.col("n") == 0, F.col("id"))
    return joined.select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), F.coalesce(alone, "component_id", "id").alias("component_id"))
