"""Vector bin packing of tokenized examples into training sequences.

A sequence has three capacities: tokens, segments (pieces of examples) and
loss-bearing tokens.  The open sequence takes the waiting example whose
demand vector has the largest dot product with the capacity that is left, as
long as one fits.  When none fits, the longest waiting example is cut so that
its head fills the gap; the tail waits on.  Every token ends up in exactly
one piece.

Each task packs its own rows with a bounded pool of waiting examples, so
nothing is shuffled and a lost task is simply run again with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tokens import ids_as_bytes, slices, worker_table

#: Examples and tokens that wait in a task at most before sequences are filled.
POOL_EXAMPLES = 400
POOL_TOKENS = 4_000_000
#: The shortest head that is cut off an example to fill a gap.
LEAST_CUT = 16

PIECES = (
    "{id} long, start long, length long, ids binary, doc_tokens long, loss_tokens long, "
    "sequence_id long, offset long"
)


class SequencePacker:
    """Fills sequences from a pool of waiting examples.

    An example is (key, ids, prompt length); its tokens after the prompt bear
    loss.  Finished pieces are (key, start, ids, example length, loss-bearing
    tokens, sequence number, offset).
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int):
        self.limits = np.array([max_tokens, max_segments, max_loss], dtype=np.int64)
        self.left = self.limits.copy()
        self.sequence = 0
        self.examples: list[tuple] = []
        self.demand = np.zeros((0, 3), dtype=np.int64)
        self.start: np.ndarray = np.zeros(0, dtype=np.int64)

    def fill(self, new: list[tuple], keep: int) -> Iterator[tuple]:
        """Adds examples to the pool and packs until at most `keep` of them wait."""
        self.examples += new
        demand = np.array([(len(ids), 1, len(ids) - min(prompt, len(ids))) for _, ids, prompt in new], dtype=np.int64)
        self.demand = np.concatenate([self.demand, demand.reshape(-1, 3)])
        self.start = np.concatenate([self.start, np.zeros(len(new), dtype=np.int64)])
        waiting = np.ones(len(self.examples), dtype=bool)
        n_waiting = len(self.examples)
        while n_waiting > keep:
            fits = waiting & (self.demand <= self.left).all(axis=1)
            if fits.any():
                score = self.demand @ (self.left / self.limits.astype(float) ** 2)
                i = int(np.where(fits, score, -1.0).argmax())
                take = int(self.demand[i, 0])
            else:
                i = int(np.where(waiting, self.demand[:, 0], -1).argmax())
                take = self._head(i)
            if take:
                yield self._place(i, take)
                if not self.demand[i, 0]:
                    waiting[i] = False
                    n_waiting -= 1
            else:
                self.close()
            if not self.left[0]:
                self.close()
        self.examples = [x for x, w in zip(self.examples, waiting) if w]
        self.demand, self.start = self.demand[waiting], self.start[waiting]

    def _head(self, i: int) -> int:
        """Tokens of example i to cut off for the gap, or 0 to leave the gap."""
        if not self.left[1]:
            return 0
        tokens, _, loss = self.demand[i]
        head = min(int(self.left[0]), int(tokens - loss + self.left[2]))
        return head if head >= LEAST_CUT or self.left[0] == self.limits[0] else 0

    def _place(self, i: int, take: int) -> tuple:
        key, ids, prompt = self.examples[i]
        start = int(self.start[i])
        loss = max(0, start + take - max(start, prompt))
        piece = (key, start, ids[start : start + take], len(ids), loss, self.sequence, int(self.limits[0] - self.left[0]))
        self.left -= [take, 1, loss]
        self.demand[i] -= [take, 0, loss]
        self.start[i] += take
        return piece

    def close(self) -> None:
        """Starts the next sequence."""
        if self.left[0] < self.limits[0]:
            self.sequence += 1
            self.left = self.limits.copy()


def pack_examples(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    end_id: int = 1,
    max_tokens: int = 2048,
    max_segments: int = 64,
    max_loss: int | None = None,
) -> DataFrame:
    """Pieces of all examples with their place in packed sequences.

    An example is the ids of its prompt (if prompt_col is given), its text
    and end_id.  Returned per piece: the id column, start (ids of the example
    before it), length, ids (little-endian unsigned 32-bit), doc_tokens,
    loss_tokens, sequence_id and offset in the sequence, without gaps from 0.
    All three limits hold in every sequence; max_loss None means no limit of
    its own.  A null or empty text is an example of end_id alone; repeated
    rows are packed each; other input columns are not read; an empty table
    gives no pieces.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        table = worker_table(definition.value, ids_as_bytes, b"".join)
        for batch in batches:
            keys, row = batch.column(0).to_pylist(), 0
            prompts = batch.column(2).to_pylist()
            for part in slices(text.as_py() for text in batch.column(1)):
                own = prompts[row : row + len(part)]
                heads = table.fold_texts([p or "" for p in own]) if prompt_col else [b""] * len(part)
                for head, body in zip(heads, table.fold_texts(part)):
                    yield keys[row], np.frombuffer(head + body + end, dtype="<u4"), len(head) // 4
                    row += 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SequencePacker(max_tokens, max_segments, max_loss or max_tokens)
        first = TaskContext.get().partitionId() << 32
        pool: list[tuple] = []
        size = 0

        def filled(keep: int) -> pa.RecordBatch:
            rows = list(packer.fill(pool, keep))
            key, start, ids, total, loss, sequence, offset = zip(*rows) if rows else [()] * 7
            columns = [key, start, [len(x) for x in ids], [x.tobytes() for x in ids], total, loss, [first + s for s in sequence], offset]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns)], names=names)

        for example in examples(batches):
            pool.append(example)
            size += len(example[1])
            if len(pool) >= POOL_EXAMPLES or size >= POOL_TOKENS:
                yield filled(POOL_EXAMPLES // 4)
                pool, size = [], 0
        yield filled(0)

    names = [id_col, "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
    prompt = F.col(prompt_col).cast("string") if prompt_col else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), prompt.alias("_prompt"))
    return rows.mapInArrow(pack, PIECES.format(id=f"`{id_col}`"))
