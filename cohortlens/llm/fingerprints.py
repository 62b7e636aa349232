"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint is the k lowest hashes of a text's distinct five-word shingles.
Fingerprints of parts merge into that of the whole, and two of them estimate
how alike two texts are, how much of one is in the other, and how many
distinct shingles a text has.  Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.ranking import slice_column
from cohortlens.llm.near_duplicates import shingle_set, short_hashes
from cohortlens.llm.quality_rules import let

#: Hashes in a fingerprint; the standard error of a likeness is at most 0.045.
HASHES = 128
#: Documents ordered in one task when looking for the next one.
IDS_PER_SLICE = 50_000


def fingerprint(text: Column, words_per_shingle: int = 5) -> Column:
    """The lowest 32-bit hashes of a text's shingles, in order; none for a text without words."""
    return F.slice(short_hashes(shingle_set(text, words_per_shingle)), 1, HASHES)


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of all shingles of two parts."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, HASHES)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of two texts; 1 for two texts without words."""
    shared = let(merged(a, b), lambda u: F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(shared)


def distinct_shingles(a: Column) -> Column:
    """Number of distinct shingles: exact below HASHES, else estimated from the highest hash kept."""
    share = (F.element_at(a, -1).cast("double") + 2.0**31) / 2.0**32
    return F.when(F.size(a) < HASHES, F.size(a).cast("double")).otherwise((HASHES - 1) / share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that b has too; null where a has none."""
    both = resemblance(a, b) / (1 + resemblance(a, b)) * (distinct_shingles(a) + distinct_shingles(b))
    return F.when(F.size(a) > 0, F.least(F.lit(1.0), both / distinct_shingles(a)))


def following_ids(ids: DataFrame, id_col: str) -> DataFrame:
    """id and next_id, the next larger id, for each distinct id; the smallest follows the largest.

    Ids are ordered within slices of their range; the first id of each slice
    follows the last one of the slice before.
    """
    ids = ids.select(id_col).dropna().distinct().checkpoint()
    sliced = slice_column(ids, id_col, ids.count(), IDS_PER_SLICE)
    starts = sliced.groupBy("_slice").agg(F.min(id_col).alias("_start"))
    by_slice = Window.orderBy("_slice")
    first = F.min("_start").over(Window.partitionBy())
    after = starts.select("_slice", F.coalesce(F.lead("_start").over(by_slice), first).alias("_after"))
    following = F.lead(id_col).over(Window.partitionBy("_slice").orderBy(id_col))
    return sliced.withColumn("next_id", following).join(after, "_slice").select(id_col, F.coalesce("next_id", "_after").alias("next_id"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, with their likeness.

    The edited text has its last quarter replaced by as many first characters
    of the document with the next id.  Returned: the id, n_chars,
    edited_text, fingerprint and edited_fingerprint (arrays), near_edited and
    near_next (likeness to the edited and to the next text).  A null text is
    empty; a row with a null id has no next document, so its quarter is cut
    off and near_next is null.  Repeated rows come out each; other input
    columns are not read; an empty table gives an empty table.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    # both joins read the same rows without null ids, so Spark shuffles the texts once for the two
    own = rows.where("id is not null").withColumn("prints", fingerprint(F.col("text")))
    sizes = rows.select("id", F.floor(F.length("text") / 4).cast("int").alias("gap")).dropDuplicates(["id"])
    before = following_ids(rows.select("id"), "id").join(sizes, "id")
    before = before.select(F.col("next_id").alias("id"), F.col("id").alias("_to"), "gap")
    heads = own.join(before, "id").select(
        F.col("_to").alias("id"), F.expr("substring(text, 1, gap)").alias("head"), F.col("prints").alias("next_prints")
    ).dropDuplicates(["id"])
    alone = rows.where("id is null").withColumn("prints", fingerprint(F.col("text")))
    alone = alone.withColumns({"head": F.lit(None).cast("string"), "next_prints": F.lit(None).cast("array<int>")})
    kept = F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 4) as int))")
    edited = own.join(heads, "id", "left").unionByName(alone).select(
        "id",
        F.length("text").cast("long").alias("n_chars"),
        "prints",
        "next_prints",
        F.concat(kept, F.coalesce("head", F.lit(""))).alias("edited_text"),
    )
    edited = edited.withColumn("edited_prints", fingerprint(F.col("edited_text")))
    return edited.select(
        F.col("id").alias(id_col), "n_chars", "edited_text",
        F.col("prints").alias("fingerprint"), F.col("edited_prints").alias("edited_fingerprint"),
        resemblance(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        F.when(F.col("next_prints").isNotNull(), resemblance(F.col("prints"), F.col("next_prints"))).alias("near_next"),
    )
