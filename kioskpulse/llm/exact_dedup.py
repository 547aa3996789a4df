"""Exact de-duplication by content-defined chunk recipes, in DataFrame operations only.

A text is cut where its own content says so, so equal texts always give equal
chunks and shared passages mostly do. Distinct chunks are gathered once, to
prove that no two of them share an identifier; from then on documents are
compared by their short ordered identifier lists, and no long text moves again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskpulse.llm.tables import keep_marked, normalised, text_digest, written

# A chunk ends at the first word start of this shape after 512 characters, or at 8192.
CHUNK_PATTERN = r"(?s).{512,8192}?(?<=\s[a-f][n-z][a-f])|.{1,8192}"


def chunk_digest(chunk: Column, salt: str) -> Column:
    """128-bit identifier of a chunk; another salt gives unrelated identifiers."""
    return F.md5(F.concat(F.lit(salt), chunk))


def chunk_recipes(docs: DataFrame, identify: Callable[[Column, str], Column] = chunk_digest) -> DataFrame:
    """Add ``recipe``, the ordered identifiers of the chunks of column ``body``.

    The identifiers are verified: distinct chunks are compared by content, and
    if two of them ever share an identifier, all are named anew with another salt.
    """
    chunks = F.regexp_extract_all("body", F.lit(CHUNK_PATTERN), F.lit(0))
    for attempt in range(32):
        salt = str(attempt) if attempt else ""
        distinct = (
            docs.select(F.explode(chunks).alias("chunk")).select(identify(F.col("chunk"), salt).alias("id"), "chunk").distinct()
        )
        clashes = distinct.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1")
        if clashes.isEmpty():
            return docs.withColumn("recipe", F.transform(chunks, lambda c: identify(c, salt)))
    raise ValueError("chunk identifiers clash under every salt; use a wider identifier")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     identify: Callable[[Column, str], Column] = chunk_digest) -> DataFrame:
    """One row per document row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest id stays (a null id is smallest;
    of rows repeating that id, one stays). An empty table gives an empty result.
    """
    source = docs.select(docs[id_col].alias("doc_id"), normalised(docs[text_col]).alias("body"))
    rows = written(
        chunk_recipes(source, identify).select(
            "doc_id", F.monotonically_increasing_id().alias("row"), F.sha2("body", 256).alias("text_sha256"), "recipe"),
        "recipes",
    )
    groups = written(
        rows.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("group_size"))
        .filter("group_size > 1"),
        "groups",
    )
    return rows.join(groups, "recipe", "left").select(
        "doc_id",
        F.when(F.col("keeper").isNull(), F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("keeper.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies, columns unchanged."""
    return keep_marked(docs, exact_duplicates(docs, id_col, text_col), id_col, text_col)
