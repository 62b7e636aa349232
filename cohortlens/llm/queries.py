"""Corpus jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import best_fit_packing, dataset_manifest, fingerprints, instruction_packing, languages, near_duplicates, quality_rules, secret_scan, shingle_join, token_alignment, url_rules
from cohortlens.sources.storage import shared_root

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def checkpoints(spark: SparkSession) -> None:
    """Makes sure that checkpoint() has the cluster's shared folder to write to."""
    shared_root(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's text and whether the voting rules keep it."""
    checkpoints(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge_quality(docs)
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "quality")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by their ids, that no language model learns from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids with segment ends and position resets."""
    return best_fit_packing.pack_rows(read_table(spark, data_dir, "documents"), tokenizer_path())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = languages.train_languages(docs.where(~held_out()))
    found = languages.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_spans")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, with the likeness that they show."""
    checkpoints(spark)
    found = fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))
    written = [F.array_join(F.col(c).cast("array<string>"), " ").alias(c) for c in ("fingerprint", "edited_fingerprint")]
    digest = F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256")
    return found.select("doc_id", "n_chars", digest, *written, "near_edited", "near_next")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    scanned = secret_scan.scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256")
    return scanned.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their two-word shingles, with the one to keep of each."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), words_per_shingle=2)


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their five-word shingles."""
    return shingle_join.join_similar(read_table(spark, data_dir, "documents"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level tokenizer's tokens line up with those of a SentencePiece model in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = token_alignment.align_tokens(docs, tokenizer_path(), tokenizer_path(PIECE_MODEL), hashed=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against copies of which a third have their capitals lowered."""
    docs = read_table(spark, data_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    chosen = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 0
    lowered = F.translate("text", near_duplicates.UPPER, near_duplicates.LOWER)
    leaf = dataset_manifest.leaf_digest(columns)
    presented = F.when(chosen, dataset_manifest.leaf_digest([*columns[:-1], lowered])).otherwise(leaf)
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), presented.alias("presented"))
    proved = dataset_manifest.prove_leaves(leaves, "lang", ["doc_id"])
    proof = F.col("left"), F.col("right")
    folded = proved.withColumns(
        {"proof_sha256": dataset_manifest.proof_digest(*proof), "folded_root": dataset_manifest.folded_root(F.col("presented"), *proof)}
    )
    verified = F.col("folded_root") == F.col("root")
    return folded.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", verified.alias("verified"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    pieces = instruction_packing.pack_examples(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )


#: Curated rules: host, path prefix, verdict.
HOST_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """url and unwanted: what is known about pages before any rule is mined.

    The first number in a page's path names the document that it shows, whose
    label (low quality or toxic) holds for the page.  A page that names an
    unwanted trade is unwanted, too.  Other pages without a label have null.
    """
    number = F.regexp_extract(url_rules.url_path(F.col("url")), r"/(\d{1,18})(?:[/.]|$)", 1)
    shown = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id"))
    judged = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("_bad"))
    trade = F.when(url_rules.names_unwanted_trade(F.col("url")), F.lit(True))
    return shown.join(judged, "doc_id", "left").select("url", F.coalesce(trade, "_bad").alias("unwanted"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL, with rules mined from labelled documents and unwanted trades."""
    checkpoints(spark)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    known = page_labels(pages, read_table(spark, data_dir, "labels"))
    judged = url_rules.judge_urls(pages, known, HOST_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
