"""Token counts through a persistent digest cache: each distinct text is encoded once, ever."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskpulse.context import work_dir
from kioskpulse.llm.tables import written
from kioskpulse.llm.tokenizing import text_encoder

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def token_counter(tokenizer_file: str):
    """A column function counting the tokens of whole texts."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = text_encoder(tokenizer_file).encode
        return pa.array([len(encode(t.as_py())) // 4 for t in texts], pa.int64())

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str | None = None, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``cache`` is a folder of counts by (content digest, tokenizer digest), made
    on first use and appended to; later runs encode only texts not yet in it.
    Without it the run starts a new cache. The digest covers the whole text
    with null as empty; a byte-level tokenizer tells any other difference apart.
    """
    spark = docs.sparkSession
    cache = cache or f"{work_dir(spark, 'llm')}/token_counts"
    version = hashlib.sha256(Path(tokenizer_file).read_bytes()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)

    body = F.coalesce(docs[text_col], F.lit(""))
    texts = docs.select(docs[id_col].alias("doc_id"), body.alias("body"), F.sha2(body, 256).alias("content"))
    # Equal texts are combined within each task first, so a text with many copies moves once per task.
    misses = texts.select("content", "body").dropDuplicates(["content"]).join(
        stored().select("content"), "content", "left_anti")
    misses.select(
        "content", F.lit(version).alias("tokenizer"), token_counter(tokenizer_file)("body").alias("n_tokens")
    ).write.mode("append").parquet(cache)
    # Two runs may have stored the same text at once; both counts are equal.
    # Written first: both sides of the join are then dealt out anew, and a text with very many copies can be split.
    counts = written(stored().groupBy("content").agg(F.max("n_tokens").alias("n_tokens")), "counts")
    sized = texts.select("doc_id", "content", F.octet_length("body").cast("long").alias("n_bytes"))
    return sized.join(counts, "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
