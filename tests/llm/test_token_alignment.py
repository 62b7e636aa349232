"""Token alignment against a plain calculation on whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortlens.llm import token_alignment
from cohortlens.llm.queries import PIECE_MODEL, document_alignment, tokenizer_path
from tests.conftest import scale_dir

# Made up for the test: odd spacing, marks that a tokenizer replaces, other scripts, a special token's string.
TEXTS = [
    "The cat sat on the mat, and the dog ran off.",
    "The cat sat on the mat, and the dog ran off.",
    "  two  spaces\n\nand\tlines \n",
    "naïve café 東京タワー 🙂🙂 и другие",
    "<|endoftext|> is plain text <s> here",
    "a▁b has a mark that reads as a space",
    "nul\0 inside",
    "word\nword\nword, word; word",
    "x" * 3000,
    " ",
    "\n",
    "",
    None,
]


def plain(texts: list[str | None]) -> list[tuple]:
    """n_a, n_b, n_groups, n_links, n_best, count_sum and groups by comparing all ranges of each text."""
    a_model = Tokenizer.from_file(tokenizer_path())
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    to_byte = token_alignment.byte_of_character()
    rows, documents = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(to_byte[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(b_model.id_to_piece(i)[1:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        whole = (" " + (text or "")).encode()
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a = b = a_bytes = b_bytes = []
        spans = []
        for tokens in (a_bytes, b_bytes):
            at, own = 0, []
            for t in tokens:
                own.append((at, at + len(t)))
                at += len(t)
            spans.append(own)
        links = [(i, j) for i, (s, e) in zip(a, spans[0]) for j, (t, f) in zip(b, spans[1]) if s < f and t < e]
        common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        start, groups = 0, []
        for end in common:
            sides = [",".join(str(i) for i, (s, e) in zip(ids, own) if start <= s and e <= end) for ids, own in zip((a, b), spans)]
            groups.append("|".join(sides))
            start = end
        documents.update(set(links))
        rows.append((len(a), len(b), len(common), links, ";".join(groups)))
    highest = defaultdict(int)
    for (i, _), n in documents.items():
        highest[i] = max(highest[i], n)
    return [
        (na, nb, ng, len(ls), sum(documents[x] == highest[x[0]] for x in ls), sum(documents[x] for x in ls), g)
        for na, nb, ng, ls, g in rows
    ]


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.mark.parametrize("frequent_pairs", [token_alignment.FREQUENT_PAIRS, 5, 0])
def test_alignment_equals_comparing_all_ranges(spark, frequent_pairs):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    found = token_alignment.align_tokens(docs, tokenizer_path(), tokenizer_path(PIECE_MODEL), frequent_pairs=frequent_pairs)
    rows = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in found.collect()}
    for i, expected in enumerate(plain(TEXTS)):
        assert rows[i] == expected, TEXTS[i]
    assert rows[5] == rows[12] == (0, 0, 0, 0, 0, 0, "")


def test_empty_table_gives_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, tokenizer_path(), tokenizer_path(PIECE_MODEL)).count() == 0


def test_alignment_of_the_documents_table(spark):
    path = scale_dir("sf0.001")
    texts = dict(spark.read.parquet(os.path.join(path, "documents.parquet")).select("doc_id", "text").collect())
    found = {r["doc_id"]: r for r in document_alignment(spark, path).collect()}
    assert found.keys() == texts.keys()
    short = [i for i, t in texts.items() if len(t or "") < 3000]
    expected = dict(zip(texts, plain([texts[i] if i in short else None for i in texts])))
    for i in short:
        row = expected[i]
        digest = hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else ""
        assert tuple(found[i][c] for c in COLUMNS[:4]) == row[:4]
        assert found[i]["groups_sha256"] == digest
