"""From raw documents to packed training sequences, stage by stage.

Every stage takes a session, the documents its predecessor kept and the
folder of tables, and returns a DataFrame that is written as Parquet and read
again by the next stage.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import instruction_packing, languages, near_duplicates, quality_rules, secret_scan
from cohortlens.llm.queries import checkpoints, tokenizer_path
from cohortlens.sources.storage import new_run, shared_root

#: Least share of a text's words that must be in its main language.
LEAST_LANGUAGE_SCORE = 0.5


def whole_rows(docs: DataFrame) -> DataFrame:
    """The text, and each row as one column beside it, which no result can overwrite."""
    return docs.select("text", F.struct(*docs.columns).alias("_row"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters that are mostly in one of the languages of the labelled documents."""
    model = languages.train_languages(docs)
    found = languages.identify_languages(whole_rows(docs), model)
    return found.where(F.col("score") >= LEAST_LANGUAGE_SCORE).select("_row.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the voting quality rules keep."""
    checkpoints(spark)
    return quality_rules.judge_quality(whole_rows(docs)).where("kept").select("_row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles and a similarity of 0.8."""
    found = near_duplicates.near_duplicates(docs)
    return docs.join(found.where("kept").select("doc_id"), "doc_id", "left_semi")


def secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secret_scan.without_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 2048 tokens."""
    return instruction_packing.pack_examples(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("secrets", secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on the documents table; each result is kept in a new folder of the shared storage."""
    folder = new_run(f"{shared_root(spark).rstrip('/')}/cohortlens/corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
