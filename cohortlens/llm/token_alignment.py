"""Alignment of two tokenizers' tokens on the same texts.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends
at the same byte, a group of tokens closes; inside a group, tokens whose byte
ranges overlap are linked.  How many documents of the corpus link a pair of
ids tells which id of one tokenizer stands for an id of the other.

The work on tokens is done on Arrow arrays inside tasks.  Both tokenizers end
a token wherever a lone space or a line feed follows a word, so texts are cut
there and each distinct piece is aligned once per worker: token lists are
flattened, byte lengths summed up within each piece, and the ends of both
tokenizers joined.  A text takes its pieces' results together.  Tasks count
their id pairs with a group-by, and Spark merges those partial counts.  Counts of the most frequent pairs are then
looked up in a broadcast table of bounded size, the rest by a shuffle join.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tokens import cut, ids_of_words, line_feed_id, new_tokenizer, stands_alone
from cohortlens.sources.storage import new_run, shared_root

#: Id pairs whose counts are broadcast; about 20 bytes each.
FREQUENT_PAIRS = 1_000_000
#: Bytes that a task's table writer holds in memory.
ROW_GROUP_BYTES = 16 * 2**20
#: Partial counts that a task holds before it passes them on.
HELD_COUNTS = 2_000_000
#: A lone space between two other characters: both tokenizers can be applied to the parts alone.
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
#: Pieces that a worker remembers; about 300 bytes each.
KNOWN_PIECES = 600_000
#: Characters of text that are aligned together.
SLICE_CHARS = 1_000_000
#: Pieces given to a tokenizer at once; its answers take far more memory than the ids kept of them.
ENCODED_PIECES = 5_000

COUNTED = "n_a long, n_b long, n_groups long, n_links long, groups string"


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if printable, else one from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def joined_lists(values: pa.Array, offsets: np.ndarray, separator: str | bytes) -> pa.Array:
    """Strings joined within the lists that offsets cut them into."""
    return pc.binary_join(lists_of(values, offsets), separator)


def lists_of(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def ends_of(sizes: np.ndarray) -> np.ndarray:
    """Offsets of lists of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes)])


class Tokens:
    """One tokenizer's ids of pieces of text, with the bytes that its ids stand for."""

    def __init__(self, token_bytes: list[bytes]):
        self.bytes = pa.array(token_bytes, pa.binary())
        self.lengths = pc.binary_length(self.bytes).cast(pa.int64())
        self.numbers = pa.array([str(i) for i in range(len(token_bytes))])

    def restores(self, ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
        """Which pieces are the joined bytes of their tokens."""
        return pc.equal(joined_lists(pc.take(self.bytes, ids.values), ids.offsets, b""), pieces)

    def ends(self, ids: pa.ListArray, name: str) -> pa.Table:
        """The place of every token, keyed by its piece and the byte there that it ends at."""
        pieces, flat = pc.list_parent_indices(ids).cast(pa.int64()), pc.list_flatten(ids)
        total = pc.cumulative_sum(pc.take(self.lengths, flat))
        before = np.concatenate([[0], total])[ids.offsets.to_numpy()[:-1]]
        ends = pc.subtract(total, pc.take(pa.array(before, pa.int64()), pieces))
        return pa.table({"piece_end": pc.add(pc.shift_left(pieces, 32), ends), name: np.arange(len(flat))})


def id_lists(portions: Iterable[list[list[int]]]) -> pa.ListArray:
    """The lists of all portions; only one portion at a time is held as Python numbers."""
    flat, sizes = [np.zeros(0, np.int64)], []
    for ids in portions:
        flat.append(np.fromiter(itertools.chain.from_iterable(ids), np.int64))
        sizes += map(len, ids)
    return lists_of(pa.array(np.concatenate(flat)), ends_of(np.array(sizes, np.int64)))


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) on whole texts."""

    def __init__(self, definition: str, model: bytes, hashed: bool):
        self.hashed = hashed
        self.model_a = new_tokenizer(definition)
        self.model_a.encode_special_tokens = True
        self.line_feed = line_feed_id(self.model_a)
        self.model_b = sentencepiece.SentencePieceProcessor(model_proto=model)
        to_byte = byte_of_character()
        self.a = Tokens([bytes(to_byte.get(c, 63) for c in self.model_a.id_to_token(i) or "") for i in range(self.model_a.get_vocab_size())])
        self.b = Tokens([self._piece_bytes(i) for i in range(self.model_b.get_piece_size())])
        self.after_line = len(self.model_b.encode("\n"))
        self._forget()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.model_b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model_b.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.results = self._align_pieces([])
        self._learn(["\n"])

    def _ids_b(self, pieces: list[str]) -> list[list[int]]:
        """B puts a space before its input; a piece that has none is encoded behind a line feed."""
        spaced = [p[1:] if p[0] == " " else "\n" + p for p in pieces]
        return [ids if p[0] == " " else ids[self.after_line :] for p, ids in zip(pieces, self.model_b.encode(spaced, num_threads=1))]

    def _align_pieces(self, pieces: list[str], words: bool = False) -> dict[str, pa.Array]:
        """Counts, groups and id pairs of each piece; `restored` tells whether its tokens give it back.

        words: all pieces stand alone, and none is a line feed.
        """
        portions = [pieces[i : i + ENCODED_PIECES] for i in range(0, len(pieces), ENCODED_PIECES)]
        if words:
            ids, counts = ids_of_words(self.model_a, pieces, self.line_feed)
            a = lists_of(pa.array(ids.astype(np.int64)), ends_of(counts))
        else:
            a = id_lists([e.ids for e in self.model_a.encode_batch_fast(part, add_special_tokens=False)] for part in portions)
        b = id_lists(map(self._ids_b, portions))
        texts = pa.array([p.encode("utf-8", "replace") for p in pieces], pa.binary())
        restored = pc.and_(self.a.restores(a, texts), self.b.restores(b, texts))
        if pc.any(pc.invert(restored)).as_py():
            a, b = (id_lists([[ids if same else [] for ids, same in zip(x.to_pylist(), restored.to_pylist())]]) for x in (a, b))
        links = self.a.ends(a, "a").join(self.b.ends(b, "b"), "piece_end", join_type="full outer", use_threads=False).sort_by("piece_end")
        closing = links.filter(pc.and_(pc.is_valid(links["a"]), pc.is_valid(links["b"])))
        per_piece = lambda t: np.bincount(pc.shift_right(t["piece_end"], 32).to_numpy(), minlength=len(pieces))
        n_groups, n_links = per_piece(closing), per_piece(links)

        # every stretch between two neighbouring ends lies in one token of each: the next that ends there or later
        ids = [pc.take(x.values, pa.array(pc.fill_null_backward(links[side]).to_numpy(), pa.int64())) for x, side in ((a, "a"), (b, "b"))]
        sides = [
            joined_lists(pc.take(t.numbers, x.values), np.concatenate([[0], closing[side].to_numpy() + 1]), ",")
            for t, x, side in ((self.a, a, "a"), (self.b, b, "b"))
        ]
        return {
            "restored": restored,
            "n_a": pc.list_value_length(a).cast(pa.int64()),
            "n_b": pc.list_value_length(b).cast(pa.int64()),
            "n_groups": pa.array(n_groups, pa.int64()),
            "n_links": pa.array(n_links, pa.int64()),
            "groups": joined_lists(pc.binary_join_element_wise(*sides, "|"), ends_of(n_groups), ";"),
            "pairs": lists_of(pc.bit_wise_or(pc.shift_left(ids[0], 32), ids[1]), ends_of(n_links)),
        }

    def _learn(self, pieces: list[str], words: bool = False) -> None:
        if pieces:
            self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
            for name, new in self._align_pieces(pieces, words).items():  # one column after the other, so that no copy of all arises
                self.results[name] = pa.concat_arrays([self.results[name], new])
            pa.default_memory_pool().release_unused()

    def _cut(self, texts: list[str]) -> list[list[str]]:
        """The known pieces of a space and each text; none for an empty text."""
        parts = [cut(" " + t)[1:] if t else [] for t in texts]
        new = set().union(*parts).difference(self.known)
        bound = {p for p in new if not stands_alone(p)}
        self._learn(list(new - bound), words=True)
        for i, part in enumerate(parts):
            if "\0" in texts[i] or not bound.isdisjoint(part):
                parts[i] = _BETWEEN_WORDS.split(" " + texts[i])
        self._learn(list(set().union(*parts).difference(self.known)))
        return parts

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Counts, groups and id pairs with how often each is linked, one entry per text."""
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        parts = self._cut(texts)
        column = self.results.__getitem__
        places = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(parts)), np.int64)
        offsets = ends_of([len(p) for p in parts])
        lost = np.diff(ends_of(~column("restored").to_numpy(zero_copy_only=False)[places])[offsets]) > 0
        if lost.any():
            places, offsets = places[np.repeat(~lost, np.diff(offsets))], ends_of(np.where(lost, 0, np.diff(offsets)))
        sums = {c: pa.array(np.diff(ends_of(column(c).to_numpy()[places])[offsets]), pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")}

        groups = joined_lists(pc.take(column("groups"), pa.array(places)), offsets, ";")
        if self.hashed:
            groups = pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups.to_pylist()], pa.string())
        n, texts_of = len(texts), np.repeat(np.arange(len(texts)), np.diff(offsets))
        taken = pc.take(column("pairs"), pa.array(places))
        pairs = pa.table({"text": texts_of[pc.list_parent_indices(taken).to_numpy()], "pair": pc.list_flatten(taken)})
        pairs = pairs.group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
        ends = ends_of(np.bincount(pairs["text"].to_numpy(), minlength=n))
        lists = lambda c, kind: lists_of(pa.array(pairs[c].to_numpy(), kind), ends)
        return {**sums, "groups": groups, "pairs": lists("pair", pa.int64()), "times": lists("count_all", pa.int32())}


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the task's documents hold each id pair."""
    held: list[pa.Table] = []
    rows = 0

    def merged() -> pa.Table:
        return pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])

    for batch in batches:
        pairs = pa.table({"pair": pc.list_flatten(batch.column(0))})
        held.append(pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"]))
        rows += len(held[-1])
        if rows > HELD_COUNTS:
            held = [merged()]
            rows = len(held[0])
            if rows > HELD_COUNTS // 2:
                yield from held.pop().to_batches()
                rows = 0
    if held:
        yield from merged().to_batches()


def align_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    model_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    hashed: bool = False,
    frequent_pairs: int = FREQUENT_PAIRS,
) -> DataFrame:
    """Per row of docs: the id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

    A is a byte-level tokenizer, B a SentencePiece model; both see a space
    and the text.  n_best counts links to the B id that most documents link
    with the A id (ties included), count_sum adds up the links' document
    counts.  groups writes the ids of each group, `a1,a2|b1;a3|b2`; with
    `hashed` it is their SHA-256, so that long texts need not be stored.  A
    null or empty text, or one that its tokens do not give back, has no
    tokens: zeros and ''.  Repeated rows come out each and count as documents
    of their own; other input columns are not read; an empty table gives an
    empty table.  `frequent_pairs` bounds the broadcast counts and changes no
    result.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((Path(tokenizer_file).read_text(encoding="utf-8"), Path(model_file).read_bytes(), hashed))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            done = 0
            chars = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            while done < len(batch):
                end = max(done + 1, int(np.searchsorted(chars, (chars[done - 1] if done else 0) + SLICE_CHARS, "right")))
                own = batch.slice(done, end - done)
                yield pa.RecordBatch.from_pydict({"row": own["row"], "id": own["id"], **aligner.align([t or "" for t in own["text"].to_pylist()])})
                done = end

    folder = new_run(f"{shared_root(spark).rstrip('/')}/cohortlens/aligned_tokens")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    own = f"row long, id {rows.schema['id'].dataType.simpleString()}, {COUNTED}"
    rows.mapInArrow(aligned, f"{own}, pairs array<long>, times array<int>").write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    found = spark.read.parquet(folder)

    counts = pair_counts(found)
    summed = _sums_of_frequent(found, own, counts.orderBy(F.desc("n"), "pair").limit(frequent_pairs)).checkpoint()
    rare = summed.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*").withColumnRenamed("pairs", "pair")
    rare = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum")
    )
    joined = summed.join(rare, "row", "left")
    return joined.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
        "groups",
    )


def pair_counts(found: DataFrame) -> DataFrame:
    """pair, n (documents that link its two ids) and best (no other pair of its A id has a higher n)."""
    partial = found.select("pairs").mapInArrow(_pair_counts, "pair long, n long")
    counts = partial.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 32)).checkpoint()
    highest = counts.groupBy("a").agg(F.max("n").alias("_most"))  # at most one row per id of the vocabulary
    return counts.join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("_most")).alias("best"))


def _sums_of_frequent(found: DataFrame, own: str, frequent: DataFrame) -> DataFrame:
    """found with n_best and count_sum over the links in `frequent`; pairs and times keep the other ones."""
    table = frequent.toPandas().sort_values("pair")
    shared = found.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        for batch in batches:
            pairs, times = (pc.list_flatten(batch[c]).to_numpy(zero_copy_only=False) for c in ("pairs", "times"))
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(batch["pairs"]).to_numpy(zero_copy_only=False))])
            at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
            known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            per_doc = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends])
            left = pa.array(np.concatenate([[0], np.cumsum(~known)])[ends], pa.int32())
            columns = {c: batch[c] for c in batch.schema.names if c not in ("pairs", "times")}
            columns["n_best"] = pa.array(per_doc(times * (known & best[at])) if len(keys) else np.zeros(len(batch)), pa.int64())
            columns["count_sum"] = pa.array(per_doc(times * (known * n[at])) if len(keys) else np.zeros(len(batch)), pa.int64())
            columns["pairs"] = pa.ListArray.from_arrays(left, pa.array(pairs[~known], pa.int64()))
            columns["times"] = pa.ListArray.from_arrays(left, pa.array(times[~known], pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return found.mapInArrow(summed, f"{own}, n_best long, count_sum long, pairs array<long>, times array<int>")
