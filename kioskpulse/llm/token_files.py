"""Token-id files with Elias-Fano document boundaries.

Documents are written in id order as blocks of concatenated token ids. A block
does not store one 64-bit offset a document: its boundaries are an Elias-Fano
sequence (low bits packed, high bits unary, sampled positions for selection),
about two bits plus the low bits each. Blocks are rows of Parquet files, so
Spark's commit protocol covers lost executors and any file system will do.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kioskpulse.llm.tokenizing import text_encoder

BLOCK = ("shard int, block int, ids_before long, n_ids long, doc_ids array<long>, ids binary, id_type string, "
         "low_bits int, low binary, high binary, samples binary")
SAMPLE = 64


@dataclass
class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space."""

    size: int
    low_bits: int
    low: np.ndarray  # packed bits, lowest first
    high: np.ndarray  # packed unary gaps: value i sets bit (value >> low_bits) + i
    samples: np.ndarray  # position of every SAMPLE-th set bit

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        values = values.astype(np.int64)
        low_bits = max(0, int(math.log2(max(1, int(values[-1])) / n))) if n and values[-1] > n else 0
        positions = (values >> low_bits) + np.arange(n)
        unary = np.zeros(int(positions[-1]) + 1 if n else 0, dtype=np.uint8)
        unary[positions] = 1
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(unary, bitorder="little"), positions[::SAMPLE].astype("<u4"))

    def select(self, i: int) -> int:
        """Value i, reading only the bits from the last sampled position on."""
        at = int(self.samples[i // SAMPLE])
        byte, left = at // 8, i % SAMPLE
        width = 64
        while True:
            bits = np.unpackbits(self.high[byte : byte + width], bitorder="little")
            ones = np.flatnonzero(bits[at - byte * 8 :])
            if len(ones) > left:
                high = at + int(ones[left]) - i
                break
            width *= 2
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")
        low = bits[first % 8 : first % 8 + self.low_bits].astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (high << self.low_bits) | int(low)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        n = self.size
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:n] - np.arange(n)
        bits = np.unpackbits(self.low, count=n * self.low_bits, bitorder="little").reshape(n, self.low_bits)
        return (high << self.low_bits) | (bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64)))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      block_ids: int = 1_000_000, shards: int | None = None) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending doc_id order.

    Null texts count as empty; null ids come first; rows repeating an id follow
    each other. A block ends at ``block_ids`` ids.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        small = encoder.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 and end_id < 1 << 16
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        parts: list[bytes] = []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            ends = EliasFano.build(np.cumsum([len(p) // 4 for p in parts]))
            kind = "<u2" if small else "<u4"
            row = (shard, number, before, len(ids), doc_ids, ids.astype(kind).tobytes(), kind, ends.low_bits,
                   ends.low.tobytes(), ends.high.tobytes(), ends.samples.tobytes())
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.string(),
                     pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            names = [column.split()[0] for column in BLOCK.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                parts.append(encoder.encode(text) + end)
                doc_ids.append(doc_id)
                held += len(parts[-1]) // 4
                if held >= block_ids:
                    yield block()
                    number, before, held = number + 1, before + held, 0
                    doc_ids, parts = [], []
        if parts:
            yield block()

    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(shards, *keys).sortWithinPartitions(*keys)
    ordered.mapInArrow(blocks, BLOCK).write.parquet(path)


def _boundaries(block: dict) -> EliasFano:
    """The ends of a block's documents within its ids."""
    kinds = (("low", np.uint8), ("high", np.uint8), ("samples", "<u4"))
    return EliasFano(len(block["doc_ids"]), block["low_bits"], *(np.frombuffer(block[c], dtype=t) for c, t in kinds))


def read_documents(spark, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of a few documents: doc_id, ids. Only their own ends are looked up in the blocks that hold them."""
    wanted = F.array(*map(F.lit, doc_ids)).cast("array<bigint>")
    blocks = spark.read.schema(BLOCK).parquet(path).filter(F.arrays_overlap("doc_ids", wanted))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends, ids = _boundaries(row), np.frombuffer(row["ids"], dtype=row["id_type"])
                own = [i for i, doc in enumerate(row["doc_ids"]) if doc in doc_ids]
                parts = [ids[ends.select(i - 1) if i else 0 : ends.select(i)].astype(np.int32) for i in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"][i] for i in own], pa.int64()), pa.array(parts, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return blocks.mapInArrow(found, "doc_id long, ids array<int>")


def read_token_files(spark, path: str) -> DataFrame:
    """One row per document from the files: doc_id, start (ids of all documents before it), ids."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    earlier = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    # One row a shard, however large the shards are.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(earlier, F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = _boundaries(row).values()
                bounds = np.concatenate(([0], ends))
                ids = np.frombuffer(row["ids"], dtype=row["id_type"]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(bounds[:-1] + row["base"] + row["ids_before"]),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))], ["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(shards), "shard").mapInArrow(documents, "doc_id long, start long, ids array<int>")


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned crc32 of token ids as little-endian unsigned 32-bit integers."""
    return pa.array([zlib.crc32(i.values.to_numpy().astype("<u4").tobytes()) for i in ids], pa.int64())
