"""Best-fit-decreasing packing of token ids into rows of fixed length.

Overlong documents are split without loss.  The pieces are placed longest
first, each into the fullest row that still has room for it; a segment tree
over free capacities finds that row in a few steps.  A packed row holds its
ids as bytes, where its segments begin and end, and position numbers that
start again at 0 with each segment.  Every task packs its own documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tokens import ids_as_bytes, slices, worker_table

#: Tokens that a task holds and packs at a time.
BLOCK_TOKENS = 4_000_000

ROWS = (
    "row_id long, n_tokens int, ids binary, segment_ends array<int>, position_ids binary, "
    "doc_ids array<long>, doc_starts array<long>"
)


class FreeRows:
    """Open rows by free capacity, with a segment tree that finds the least capacity that is enough."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.size)  # rows below each node
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, free: int, change: int) -> None:
        node = free + self.size
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._count(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (free capacity, row) of the fullest row with room for `need`."""
        node = need + self.size
        while not self.filled[node]:
            while node & 1:  # a right child: its parent has nothing further right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        free = node - self.size
        self._count(free, -1)
        return free, self.rows[free].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items of each row: all items, longest first, each in the fullest row that has room."""
    free_rows, rows = FreeRows(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free, row = free_rows.take(lengths[item]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        free_rows.add(free - lengths[item], row)
    return rows


def pack_rows(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_tokens: int = 2048,
    end_id: int = 50256,
    pad_id: int = 50256,
) -> DataFrame:
    """Packed rows of row_tokens ids: every document's ids and its end_id, once.

    ids and position_ids are little-endian unsigned 32-bit numbers, padded to
    the row's length; segment_ends are the cumulated lengths of the row's
    segments, and segment i holds the ids of doc_ids[i] from doc_starts[i] on.
    A null or empty text is its end_id alone; repeated rows are packed each;
    other input columns are not read; an empty table gives no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def packed(pieces: list[tuple], first: int) -> pa.RecordBatch:
        out = []
        for number, items in enumerate(best_fit_decreasing([len(p[2]) for p in pieces], row_tokens)):
            own = [pieces[i] for i in items]
            sizes = [len(p[2]) for p in own]
            ids = np.full(row_tokens, pad_id, dtype="<u4")
            places = np.zeros(row_tokens, dtype="<u4")
            ids[: sum(sizes)] = np.concatenate([p[2] for p in own])
            places[: sum(sizes)] = np.concatenate([np.arange(n) for n in sizes])
            out.append((first + number, sum(sizes), ids.tobytes(), np.cumsum(sizes).tolist(), places.tobytes(), [p[0] for p in own], [p[1] for p in own]))
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        columns = zip(*out) if out else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(definition.value, ids_as_bytes, b"".join)
        first, pieces, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for part in slices(batch.column(1).to_pylist()):
                for key, body in zip([next(keys) for _ in part], table.fold_texts(part)):
                    ids = np.frombuffer(body + end, dtype="<u4")
                    pieces += [(key, at, ids[at : at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                    size += len(ids)
                if size >= BLOCK_TOKENS:
                    made = packed(pieces, first)
                    yield made
                    first, pieces, size = first + made.num_rows, [], 0
        yield packed(pieces, first)

    names = [column.split()[0] for column in ROWS.split(", ")]
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pack, ROWS)


def write_packed(rows: DataFrame, folder: str) -> None:
    """Writes packed rows as a new Parquet table; training reads the ids of a file as one matrix."""
    rows.write.parquet(folder)


def unpacked(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids and token ids (with end_id) of a written table, put together again from their segments."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                begin = 0
                for doc, start, stop in zip(row["doc_ids"], row["doc_starts"], row["segment_ends"]):
                    out.append((doc, start, row["ids"][4 * begin : 4 * stop]))
                    begin = stop
            doc, start, ids = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()), "ids": pa.array(ids, pa.binary())})

    pieces = spark.read.parquet(folder).select("ids", "segment_ends", "doc_ids", "doc_starts").mapInArrow(segments, "doc_id long, start long, ids binary")
    ordered = F.sort_array(F.collect_list(F.struct("start", "ids")))
    return pieces.groupBy("doc_id").agg(F.aggregate(ordered, F.lit(b""), lambda made, p: F.concat(made, p["ids"])).alias("ids"))
