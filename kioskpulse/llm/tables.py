"""Helpers shared by the corpus operators: tables written to the shared folder, row removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskpulse.context import work_dir

# Ids with digests take about 130 bytes each in memory.
MOST_BROADCAST = 200_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def quoted(name: str) -> Column:
    """The column of exactly this name, whatever signs it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table as Parquet to a new folder under the shared working folder and read it back.

    The plan above it then runs once, survives lost executors, and the rows keep
    the same values in every later use.
    """
    path = f"{work_dir(df.sparkSession, 'llm')}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(table: DataFrame, rows: int) -> DataFrame:
    """A written table of short rows, marked for broadcasting if it has at most ``rows``; a larger one is joined by shuffling.

    Spares moving whole texts to join a few decisions to them.
    """
    return F.broadcast(table) if table.count() <= rows else table


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and null as empty: the form in which copies are compared."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def text_digest(text: Column) -> Column:
    return F.sha2(normalised(text), 256)


def keep_marked(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of docs that a decision table keeps, with their columns as they are.

    marks holds one row per document row: doc_id, text_sha256 (of the normalised
    text) and kept. Only the rows to drop are joined back. When a kept row is
    repeated (same id, same text), one of the repeats stays.
    """
    dropped = written(
        marks.groupBy("doc_id", "text_sha256")
        .agg(F.bool_or("kept").alias("repeat"), F.bool_and("kept").alias("all"), F.count("*").alias("rows"))
        .filter(~F.col("all") | (F.col("rows") > 1))
        .select(F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_sha"), "repeat"), "dropped")
    # The row travels as one struct, so its columns may have any name.
    tagged = docs.select(docs[id_col].alias("own_id"), text_digest(docs[text_col]).alias("own_sha"), F.struct(*map(quoted, docs.columns)).alias("row"))
    matched = tagged.join(
        broadcast_up_to(dropped, MOST_BROADCAST),
        F.col("own_id").eqNullSafe(F.col("dropped_id")) & (F.col("own_sha") == F.col("dropped_sha")), "left")
    kept = matched.filter(F.col("repeat").isNull()).select("row.*")
    if dropped.filter("repeat").isEmpty():
        return kept
    return kept.unionByName(matched.filter("repeat").dropDuplicates(["own_id", "own_sha"]).select("row.*"))
