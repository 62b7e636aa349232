"""Branch CSV uploads stored one text line per row, parsed by header name.

Each upload's lines in line_no order form one CSV file whose first line is
the header.  Parsing is plain Spark SQL: a possessive regular expression
checks the quoting and splits the fields, the header's field positions map
names to cells, and typed casts that return null on failure mark bad cells.
Lines that cannot be read are returned in a quarantine table with a reason
instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.joins import join_small
from cohortlens.sources.storage import shared_root

# Cell texts read as missing values.
NULL_TOKENS = ["", "NA", "N/A", "null", "None", "NaN"]

# One CSV field: a double-quoted run (a doubled quote inside is one quote) or
# an unquoted run without commas or quotes.  Possessive quantifiers keep the
# match linear on long free-text fields.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
LINE = rf"^(?:{FIELD})(?:,(?:{FIELD}))*+$"

# A decimal number; a cast alone would also take "12.5d", "nan" and "inf".
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"

# Column name -> Spark type of the parsed transaction rows.
COLUMNS = {
    "customer_id": "bigint",
    "transaction_date": "timestamp_ntz",
    "amount": "double",
    "channel": "string",
    "product_type": "string",
    "balance": "double",
    "age": "bigint",
    "tenure_months": "bigint",
}


def _strip_cr(c: Column) -> Column:
    """Removes one trailing carriage return."""
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - F.lit(1))).otherwise(c)


def _fields(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({FIELD})"), 1)


def _parse_date(cell: Column) -> Column:
    parts = [F.regexp_extract(cell, DATE_PATTERN, i).cast("int") for i in range(1, 7)]
    ok = cell.rlike(DATE_PATTERN)
    return F.when(ok, F.try_make_timestamp_ntz(*parts))


def _typed(cell: Column, kind: str) -> Column:
    if kind == "string":
        return cell
    if kind == "timestamp_ntz":
        return _parse_date(cell)
    if kind == "double":
        return F.when(cell.rlike(NUMBER), cell.try_cast(kind))
    return cell.try_cast(kind)


def _clean_cell(c: Column) -> Column:
    """Unquotes a quoted cell (a doubled quote is one quote) and nulls the missing-value tokens."""
    inner = F.substring(c, F.lit(2), F.length(c) - F.lit(2))
    unq = F.when(c.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)
    return F.when(~unq.isin(*NULL_TOKENS), unq)


def parse_transaction_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns (rows, quarantine) from upload lines.

    rows: upload_id, line_no and the eight typed transaction columns, one per
    data line (repeated lines kept).  quarantine: upload_id, line_no, reason
    for lines with unbalanced quotes, a field count unlike the header's, or a
    cell that does not parse as its column's type.
    """
    return split_judged(judge_transaction_lines(lines))


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits judged lines into parsed rows (no reason) and the quarantine (with reason)."""
    rows = judged.where(F.col("reason").isNull()).select("upload_id", "line_no", *COLUMNS)
    quarantine = judged.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason")
    return rows, quarantine


def judge_transaction_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed columns and the reason it is rejected (null when it parses)."""
    text = lines.select("upload_id", "line_no", _strip_cr(F.col("line").alias("_raw")).alias("_text"))
    headers = text.groupBy("upload_id").agg(
        F.min("line_no").alias("_header_no"), F.min_by("_text", "line_no").alias("_header")
    )
    names = F.transform(_fields(F.col("_header")), lambda c: F.regexp_replace(c, '^"|"$', ""))
    headers = headers.select("upload_id", "_header_no", "_header", names.alias("_names")).select(
        "upload_id",
        "_header_no",
        "_header",
        F.size("_names").alias("_width"),
        *[F.array_position(F.col("_names"), F.lit(n)).cast("int").alias(f"_p_{n}") for n in COLUMNS],
    )
    body = join_small(text, headers, "upload_id").where(
        (F.col("line_no") != F.col("_header_no")) & (F.col("_text") != F.lit("")) & (F.col("_text") != F.col("_header"))
    )
    split = body.select(
        "upload_id",
        "line_no",
        F.col("_text").rlike(LINE).alias("_quotes_ok"),
        F.transform(_fields(F.col("_text")), _clean_cell).alias("_cells"),
        "_width",
        *[f"_p_{n}" for n in COLUMNS],
    )
    picked = split.select(
        "upload_id",
        "line_no",
        "_quotes_ok",
        (F.size("_cells") == F.col("_width")).alias("_count_ok"),
        *[F.when(F.col(f"_p_{n}") > 0, F.try_element_at(F.col("_cells"), F.col(f"_p_{n}"))).alias(f"_c_{n}") for n in COLUMNS],
    )
    typed = picked.select("*", *[_typed(F.col(f"_c_{n}"), kind).alias(n) for n, kind in COLUMNS.items()])
    reason = F.when(~F.col("_quotes_ok"), F.lit("unbalanced_quotes")).when(~F.col("_count_ok"), F.lit("field_count"))
    for n in COLUMNS:
        reason = reason.when(F.col(f"_c_{n}").isNotNull() & F.col(n).isNull(), F.lit(f"bad_value:{n}"))
    return typed.select("upload_id", "line_no", *COLUMNS, reason.alias("reason"))


def read_transactions_csv(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Reads headed CSV files under path (or several) and parses them by header name.

    Each file is one upload, named by its folder where that is `upload_id=...`.  Large files are read by several tasks: a line's
    number is its place in its part of the file plus the lines of the parts
    before it.
    """
    shared_root(spark)
    part = ["file_name", "_start"]
    file_path = F.col("_metadata.file_path")
    named = F.regexp_extract(file_path, "/upload_id=([0-9]+)/", 1).try_cast("long")
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        F.coalesce(named, F.xxhash64(file_path)).alias("upload_id"),
        file_path.alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    ).checkpoint()
    parts = lines.groupBy(*part).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*part, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = join_small(lines, parts, part).select(
        "upload_id",
        "file_name",
        (F.col("_before") + F.col("_place") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )
    return parse_transaction_lines(numbered)
