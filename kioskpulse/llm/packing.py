"""Packing of token sequences into fixed windows by best-fit decreasing.

Overlong documents first fill whole windows of their own. The remainders are
sorted by length, longest first, and each goes into the open window it fills
best, found by a segment tree over remaining capacities. Only the lengths of the
remainders are gathered, into tasks of bounded size, so the padding does not depend on
how the documents are spread over partitions.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskpulse.llm.tables import broadcast_up_to, written
from kioskpulse.llm.tokenizing import text_encoder

PIECE = "piece long, doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids array<int>"


class OpenWindows:
    """Open windows by remaining capacity; each tree node counts the windows below it."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(self.size)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += change
            node //= 2

    def put(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least ``length``."""
        node = length + self.size
        while not self.counts[node]:
            while node % 2:  # a right child: the next larger capacities hang higher up
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Window number and offset for each length (1 to capacity), in the order given."""
    open_windows, used = OpenWindows(capacity), 0
    places = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take_tightest(lengths[i])
        if found is None:
            found, used = (used, capacity), used + 1
        window, room = found
        places[i] = (window, capacity - room)
        open_windows.put(window, room - lengths[i])
    return places


def _pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """The documents' ids in pieces of at most ``capacity``, each numbered and with its checksum."""
    end = np.array([end_id], dtype="<u4").tobytes()
    names = [column.split()[0] for column in PIECE.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_file).encode
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows: list[tuple] = []
            parts: list[bytes] = []

            def finished() -> pa.RecordBatch:
                bounds = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
                tokens = pa.array(np.frombuffer(b"".join(parts), dtype="<i4"))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(bounds), tokens)], names)

            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                for start in range(0, len(ids), 4 * capacity):
                    parts.append(ids[start : start + 4 * capacity])
                    rows.append((number, doc, start // 4, len(parts[-1]) // 4, len(ids) // 4, zlib.crc32(parts[-1])))
                    number += 1
                if len(parts) > 5_000:
                    yield finished()
                    rows, parts = [], []
            if parts:
                yield finished()

    return docs.mapInArrow(cut, PIECE)


def _place(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack all lengths of a task."""
    held = list(batches)
    if any(map(len, held)):
        table = pa.Table.from_batches(held)
        windows, offsets = zip(*best_fit_decreasing(table["length"].to_pylist(), capacity))
        first = TaskContext.get().partitionId() << 33
        # Even numbers; whole windows have the odd ones.
        numbers = pa.array((np.array(windows, dtype=np.int64) + first) * 2)
        yield pa.RecordBatch.from_arrays([table["piece"].combine_chunks(), numbers, pa.array(offsets, pa.int64())], ["placed", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 1024,
                   together: int = 500_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset, ids_crc32, ids.

    Every whole text (null counts as empty) is followed by ``end_id``. Pieces of
    a sequence follow each other from offset 0; what is left up to ``capacity``
    is padding. About ``together`` remainders are packed with each other. Rows that repeat
    an id are packed each for itself, other columns are ignored, and an empty table gives none.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("body"))
    pieces = written(_pieces(texts, tokenizer_file, end_id, capacity), "pieces")
    rest = pieces.filter(F.col("length") < capacity).select("piece", "length")
    tasks = max(1, math.ceil(rest.count() / together))
    placed = rest.repartition(tasks, "piece").mapInArrow(lambda b: _place(b, capacity), "placed long, sequence_id long, offset long")
    # Places take about 50 bytes each in memory.
    joined = pieces.join(broadcast_up_to(written(placed, "placed"), together), F.col("piece") == F.col("placed"), "left")
    return joined.select(
        "doc_id", "start", "length", "doc_tokens", F.coalesce("sequence_id", F.col("piece") * 2 + 1).alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"), "ids_crc32", "ids")
