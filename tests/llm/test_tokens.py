"""Token counts, ids and packed sequences against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import best_fit_packing, instruction_packing, token_alignment, tokens
from cohortlens.llm.queries import PIECE_MODEL, tokenizer_path
from tests.conftest import scale_dir

TEXTS = [
    None,
    "",
    " ",
    "word",
    " leading and trailing ",
    "two  spaces\n\nand lines\r\n\ttabs",
    "special <|endoftext|> inside<|endoftext|>",
    "no-break space,  wide and \x1c odd",
    "nul\0byte it's we'll 12345 é中ß 🙂🙂",
    "word",
    "again and " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, -1, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, source string")


@pytest.fixture(scope="module")
def bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_hold_every_id_once_within_all_limits(docs, bpe):
    packed = instruction_packing.pack_examples(docs, bpe, max_tokens=64, max_segments=3, max_loss=50)
    pieces = packed.orderBy("doc_id", "start").toPandas()
    for i, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == [*library_ids(bpe, TEXTS[i]), 1]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() <= 64 and len(own) <= 3 and own["loss_tokens"].sum() <= 50


def test_prompt_tokens_bear_no_loss(spark, bpe):
    # invented instruction data
    rows = [(1, "Name a colour.", "Blue."), (2, None, "Yes."), (3, "Say nothing.", None)]
    chats = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    got = {r["doc_id"]: r for r in instruction_packing.pack_examples(chats, bpe, prompt_col="prompt").collect()}
    for i, prompt, answer in rows:
        assert got[i]["loss_tokens"] == len(library_ids(bpe, answer)) + 1
        assert got[i]["doc_tokens"] == len(library_ids(bpe, prompt)) + got[i]["loss_tokens"]


def test_documents_pack_with_little_padding(spark, bpe):
    docs = spark.read.parquet(f"{scale_dir('sf0.01')}/documents.parquet")
    sizes = instruction_packing.pack_examples(docs, bpe).groupBy("sequence_id").sum("length").toPandas().iloc[:, 1]
    assert sizes.max() <= 2048
    assert sizes.sum() > 0.99 * 2048 * len(sizes)


def test_packed_rows_unpack_to_the_same_ids(spark, docs, bpe, tmp_path):
    best_fit_packing.write_packed(best_fit_packing.pack_rows(docs, bpe, row_tokens=32), str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows")).toPandas()
    for row in rows.itertuples():
        positions = np.frombuffer(row.position_ids, dtype="<u4")
        starts = [0, *row.segment_ends[:-1]]
        assert all(positions[s] == 0 for s in starts) and len(row.ids) == 4 * 32
    back = {r["doc_id"]: r["ids"] for r in best_fit_packing.unpacked(spark, str(tmp_path / "rows")).collect()}
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(back[i], dtype="<u4").tolist() == [*library_ids(bpe, text), 50256]


def test_best_fit_takes_the_fullest_row():
    rows = best_fit_packing.best_fit_decreasing([5, 7, 3, 2, 3], 10)
    assert [sorted(r) for r in rows] == [[1, 2], [0, 3, 4]] or [sorted(r) for r in rows] == [[1, 4], [0, 2, 3]]
    assert best_fit_packing.best_fit_decreasing([], 10) == []


class Recorder:
    """A tokenizer that notes how many texts it is given at once."""

    def __init__(self, tokenizer):
        self.tokenizer, self.sizes = tokenizer, []

    def encode_batch_fast(self, texts, **options):
        self.sizes.append(len(texts))
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_pieces_are_encoded_in_portions(bpe):
    words = [f"w{i}" for i in range(12_000)]
    with open(bpe, encoding="utf-8") as file:
        table = tokens.PieceTable(file.read(), len, sum)
    table.tokenizer = Recorder(table.tokenizer)
    assert table.fold_texts([" ".join(words)]) == [len(library_ids(bpe, " ".join(words)))]
    assert max(table.tokenizer.sizes) <= tokens.ENCODED_PIECES


def test_alignment_encodes_new_pieces_in_portions(bpe):
    with open(bpe, encoding="utf-8") as file, open(tokenizer_path(PIECE_MODEL), "rb") as model:
        aligner = token_alignment.Aligner(file.read(), model.read(), False)
    aligner.model_a = Recorder(aligner.model_a)
    words = " ".join(f"w{i}" for i in range(12_000))
    assert aligner.align([words])["n_a"].to_pylist() == [len(library_ids(bpe, " " + words))]
    assert max(aligner.model_a.sizes) <= token_alignment.ENCODED_PIECES


# Made up for the test: words with marks, other scripts, white space inside, a special token's string.
ODD_WORDS = [" it's", "it's", " a\tb", "x\r", " é中ß", "🙂🙂", " <|endoftext|>", "<|endoftext|>x", " 12345", "...", " a\u00a0b", "\u2028x", " I'll,", "#"]


@pytest.mark.parametrize("line_feed", [None, -1])
def test_words_encoded_as_lines_have_the_ids_of_each_alone(bpe, line_feed):
    tokenizer = Recorder(Tokenizer.from_file(bpe))
    words = [w for w in ODD_WORDS if tokens.stands_alone(w)] + [f" w{i}" for i in range(6_000)]
    ids, counts = tokens.ids_of_words(tokenizer, words, tokens.line_feed_id(tokenizer.tokenizer) if line_feed is None else line_feed)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [tokenizer.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert line_feed or len(tokenizer.sizes) == sum(tokenizer.sizes) == 2


def test_new_words_share_a_few_texts(bpe):
    words = " ".join(f"w{i}" for i in range(12_000))
    with open(bpe, encoding="utf-8") as file, open(tokenizer_path(PIECE_MODEL), "rb") as model:
        definition = file.read()
        aligner = token_alignment.Aligner(definition, model.read(), False)
    table = tokens.PieceTable(definition, len, sum)
    table.tokenizer, aligner.model_a = Recorder(table.tokenizer), Recorder(aligner.model_a)
    table.fold_texts([words + "\nx"])
    aligner.align([words])
    assert sum(table.tokenizer.sizes) < 20 and sum(aligner.model_a.sizes) < 20
