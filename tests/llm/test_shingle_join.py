"""The shingle join against comparing every text with every other one."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest

from cohortlens.llm import shingle_join
from cohortlens.llm.queries import document_links
from tests.conftest import scale_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """n_shingles and component of each text; overlaps come from plain inverted lists over all shingles."""
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i in sorted(sets):
        both = defaultdict(int)
        for s in sets[i]:
            for j in holders[s]:
                both[j] += 1
            holders[s].append(i)
        for j, n in both.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: (len(sets[i]), top(i)) for i in texts}


def found(rows) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


def test_components_of_the_documents_table(spark):
    texts = dict(spark.read.parquet(os.path.join(scale_dir("sf0.01"), "documents.parquet")).select("doc_id", "text").collect())
    assert found(document_links(spark, scale_dir("sf0.01")).collect()) == plain(texts)


@pytest.mark.parametrize("crowd", [2, 64])
def test_large_groups_of_near_copies_and_shared_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(shingle_join, "CROWD", crowd)
    monkeypatch.setattr(shingle_join, "BLOCK", 40)
    monkeypatch.setattr(shingle_join, "COMMON", 20)
    monkeypatch.setattr(shingle_join, "PAIRS_PER_TASK", 30)
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(5000)}"
    base, passage = [word() for _ in range(120)], [word() for _ in range(60)]
    texts: dict[int, str | None] = {}
    for i in range(300):  # copies with one to six changed words: some are linked only through others
        copy = list(base)
        for _ in range(draw.randrange(1, 7)):
            copy[draw.randrange(len(copy))] = word()
        texts[i] = " ".join(copy)
    for i in range(300, 400):
        texts[i] = " ".join([*passage, *(word() for _ in range(draw.randrange(3, 60)))])
    # exactly 0.8: 8 of 10 shingles of the union
    texts[500], texts[501] = "a b c d e f g h i j k l m", "a b c d e f g h i j k l x"
    texts |= {502: "One two", 503: "one  TWO", 504: "one two three", 505: "", 506: None, 507: " \n", 508: "é È", 509: "é è"}
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, node long").repartition(7)
    assert found(shingle_join.join_similar(docs).collect()) == plain(texts)


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (7, "A b c d e f"), (None, "alone here")]
    got = [tuple(r) for r in shingle_join.join_similar(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == sorted([(None, 2, 2), (2, 2, 2), (2, 2, 2), (7, 2, 2), (None, 1, None)], key=str)
    assert shingle_join.join_similar(spark.createDataFrame([], schema)).count() == 0
