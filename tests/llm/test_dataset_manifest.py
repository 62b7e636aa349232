"""The manifest against a tree built plainly from whole lists."""

from __future__ import annotations

import os
import zlib
from hashlib import sha256

import pytest

from cohortlens.llm import dataset_manifest
from cohortlens.llm.queries import document_manifest
from tests.conftest import scale_dir

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row: dict) -> str:
    return digest("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def levels_over(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def path(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    beside = []
    for nodes in levels[:-1]:
        first = place // 8 * 8
        beside.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 8])))
        place //= 8
    return beside


def plain(rows: list[dict]) -> dict[int, tuple]:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"])
        trees[lang] = own, levels_over([leaf_of(r) for r in own])
    above = levels_over([levels[-1][0] for _, levels in trees.values()])
    out = {}
    for i, (own, levels) in enumerate(trees.values()):
        for place, row in enumerate(own):
            beside = path(levels, place) + path(above, i)
            shown = dict(row)
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and row["text"] is not None:
                shown["text"] = "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])
            folded = leaf_of(shown)
            for before, after in beside:
                folded = digest(before + folded + after)
            proof = digest("".join(a + b for a, b in beside))
            out[row["doc_id"]] = (levels[0][place], levels[-1][0], above[-1][0], proof, folded, folded == above[-1][0])
    return out


def test_manifest_of_the_documents_table(spark):
    found = document_manifest(spark, scale_dir("sf0.01")).collect()
    rows = [r.asDict() for r in spark.read.parquet(os.path.join(scale_dir("sf0.01"), "documents.parquet")).collect()]
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == plain(rows)


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "b": 1}, {"a": 8, "b": 9, "c": 65}, {"a": 4097, None: 1}, {str(i): 1 for i in range(70)}])
def test_trees_of_all_shapes(spark, sizes):
    rows = [{"doc_id": i * 100 + n, "source": None, "lang": lang, "n_chars": n, "text": f"T{n}"} for i, lang in enumerate(sizes) for n in range(sizes[lang])]
    rows = [r | {"doc_id": k * 7 % 100_003} for k, r in enumerate(rows)]
    leaves = spark.createDataFrame([(r["doc_id"], r["lang"], leaf_of(r), "kept") for r in rows], "doc_id long, lang string, leaf string, _tree string")
    proved = dataset_manifest.prove_leaves(leaves, "lang", ["doc_id"])
    proved = proved.withColumn("proof", dataset_manifest.proof_digest(proved.left, proved.right))
    proved = proved.withColumn("folded", dataset_manifest.folded_root(proved.leaf, proved.left, proved.right))
    expected = plain(rows)
    got = {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"]) for r in proved.collect()}
    assert got == {i: e[:4] for i, e in expected.items()}
    assert proved.where("folded != root or _tree != 'kept'").count() == 0


def test_nulls_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id long, lang string, leaf string"
    rows = [(None, None, "aa"), (1, "x", "bb"), (1, "x", "bb"), (1, "x", "cc"), (None, None, "aa")]
    first = dataset_manifest.prove_leaves(spark.createDataFrame(rows, schema), "lang", ["doc_id"]).collect()
    again = dataset_manifest.prove_leaves(spark.createDataFrame(rows[::-1], schema), "lang", ["doc_id"]).collect()
    assert len(first) == 5 and {r["root"] for r in first} == {r["root"] for r in again}
    assert {r["subroot"] for r in first} == {digest("aaaa"), digest("bbbbcc")}
    assert dataset_manifest.prove_leaves(spark.createDataFrame([], schema), "lang", ["doc_id"]).count() == 0
