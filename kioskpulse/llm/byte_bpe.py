"""Byte-level BPE encoding and decoding from a file of merge ranks.

Token boundaries are found without regular expressions. Every character gets a
class, and every class is a transition function on a few scanner states.
Composing functions is associative, so the state before each character comes
from a block-wise prefix scan over whole arrays. The slices between boundaries
are merged pair by pair, lowest rank first, and the result of each distinct
slice is cached. Byte offsets are kept so that any part can be decoded alone.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODED = "struct<ids: array<int>, offsets: array<int>, decoded: binary>"

# Scanner states: what the character before the current one leaves open.
LETTERS, NUMBERS, OTHERS, JOINING, SPACES, ENDED, ONE_MORE, TWO_MORE = range(8)
# Character classes. An apostrophe class says how many letters of a contraction
# follow; a space is INNER while white space (or the text's end) follows it.
LETTER, NUMBER, OTHER, SHORT, LONG, BLANK, BREAK, INNER, END = range(9)
# The state after a character, by class, where it does not depend on the state before.
AFTER = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: ONE_MORE, LONG: TWO_MORE, BLANK: JOINING, BREAK: ENDED,
         INNER: SPACES, END: ENDED}
# The states in which a character of the class continues the open token.
CONTINUES = {LETTER: (LETTERS, JOINING, ONE_MORE, TWO_MORE), NUMBER: (NUMBERS, JOINING), OTHER: (OTHERS, JOINING),
             SHORT: (OTHERS, JOINING), LONG: (OTHERS, JOINING), BLANK: (), BREAK: (), INNER: (SPACES,), END: ()}


def _step(kind: int, state: int) -> int:
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return ENDED if state == ONE_MORE else ONE_MORE
    if kind in (SHORT, LONG) and state in (OTHERS, JOINING):  # within a run, an apostrophe opens no contraction
        return OTHERS
    return AFTER[kind]


@functools.lru_cache(maxsize=1)
def transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that classes can compose to: function by class, composition table, results by function and state."""
    by_class = [tuple(_step(kind, s) for s in range(8)) for kind in AFTER]
    functions = list(dict.fromkeys(by_class))
    known = {f: n for n, f in enumerate(functions)}
    for f in functions:  # grows while it is read
        for g in by_class:
            if (h := tuple(g[s] for s in f)) not in known:
                known[h] = len(functions)
                functions.append(h)
    compose = [[known[tuple(g[s] for s in f)] for g in functions] for f in functions]
    return tuple(np.array(x, dtype=np.uint8) for x in ([known[f] for f in by_class], compose, functions))


@functools.lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """Class by code point: letter, number, other or (as BREAK) white space; one more entry ends a text."""
    kinds = np.full(0x110001, OTHER, dtype=np.uint8)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, name in ((LETTER, "L"), (NUMBER, "N")):  # from the newest Unicode tables at hand
        kinds[[ord(c) for c in regex.findall(rf"\p{{{name}}}", characters)]] = kind
    spaces = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds[spaces] = BREAK
    kinds[0x110000] = END
    return kinds


def states_before(kinds: np.ndarray) -> np.ndarray:
    """The scanner state before each character, by a prefix scan in blocks."""
    by_class, compose, results = transition_tables()
    n = len(kinds)
    width = max(1, int(n**0.5))
    rows = -(-n // width)
    scan = np.full(rows * width, by_class[END], dtype=np.uint8)
    scan[:n] = by_class[kinds]
    scan = np.ascontiguousarray(scan.reshape(rows, width).T)
    for j in range(1, width):  # within all blocks at once
        scan[j] = compose[scan[j - 1], scan[j]]
    entry = np.empty(rows, dtype=np.uint8)
    state = ENDED
    for row, total in enumerate(scan[-1]):  # across blocks
        entry[row] = state
        state = results[total, state]
    after = results[scan, entry].T.reshape(-1)[:n]
    return np.concatenate(([ENDED], after[:-1])).astype(np.uint8)


def token_starts(codes: np.ndarray) -> np.ndarray:
    """Positions at which a pre-token starts; 0x110000 in ``codes`` ends a text."""
    kinds = class_table()[codes]
    space = kinds == BREAK
    following = np.append(kinds[1:], END)
    kinds[space & ((following == BREAK) | (following == END))] = INNER
    kinds[(codes == 0x20) & (kinds == BREAK)] = BLANK
    quotes = np.flatnonzero(codes == 0x27)
    if len(quotes):
        padded = np.append(codes, [0x110000] * 2)
        one, two = padded[quotes + 1], padded[quotes + 2]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[quotes[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = LONG
    continues = np.zeros((len(AFTER), 8), dtype=bool)
    for kind, states in CONTINUES.items():
        continues[kind, list(states)] = True
    return np.flatnonzero(~continues[kinds, states_before(kinds)])


class _Slices(dict):
    """Ids by pre-token; a missing one is merged, a full cache starts anew."""

    def __init__(self, merge: Callable[[bytes], list[int]], limit: int):
        super().__init__()
        self.merge, self.limit = merge, limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        found = self[piece] = np.array(self.merge(piece.encode()), dtype="<i4").tobytes()
        return found


class ByteBpe:
    """Encoder and decoder over a rank file (one base64 token and its rank a line)."""

    def __init__(self, rank_file: str, cache_size: int = 250_000):
        with open(rank_file, "rb") as lines:
            pairs = [line.split() for line in lines]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.cache = _Slices(self.merge, cache_size)
        self.lengths = np.zeros(max(self.ranks.values()) + 1, dtype=np.int64)
        for token, rank in self.ranks.items():
            self.lengths[rank] = len(token)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.__getitem__)), dtype=np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: the adjacent pair of lowest rank merges first."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) > 256:
            return self._merge_long(piece)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        rank = self.ranks.get
        pairs = [rank(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) < 1 << 60:
            i = pairs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], 1 << 60)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], 1 << 60)
        return [self.ranks[p] for p in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges through a heap, for pre-tokens of any length."""
        import heapq

        n = len(piece)
        ends, left = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part starting at each position
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := self.ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)

        def offer(i: int) -> None:
            if i >= 0 and ends[i] < n and (r := self.ranks.get(piece[i : ends[ends[i]]])) is not None:
                heapq.heappush(heap, (r, i, ends[ends[i]]))

        while heap:
            _, i, end = heapq.heappop(heap)
            if ends[i] in (0, n) or ends[ends[i]] != end or ends[i] == end:
                continue  # a part of this pair has merged since
            middle, ends[i] = ends[i], end
            ends[middle] = 0
            if end < n:
                left[end] = i
            offer(i)
            offer(left[i])
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : ends[i]]])
            i = ends[i]
        return ids

    def encode(self, texts: list[str], slab: int = 2_000_000) -> Iterator[np.ndarray]:
        """Ids of each text, in order; boundaries are found for about ``slab`` characters at a time."""
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) < slab):
                size += len(texts[last]) + 1
                last += 1
            joined = "\0".join([*texts[first:last], ""])
            ends = np.cumsum([len(t) + 1 for t in texts[first:last]]) - 1
            codes = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4").copy()
            codes[ends] = 0x110000
            starts = token_starts(codes)
            cuts, places = np.searchsorted(starts, ends).tolist(), starts.tolist()
            begin = 0
            for cut in cuts:  # places[cut] is the end mark of the text
                own = places[begin : cut + 1]
                pieces = [joined[a:b] for a, b in zip(own, own[1:])]
                yield np.frombuffer(b"".join(map(self.cache.__getitem__, pieces)), dtype="<i4")
                begin = cut + 1
            first = last

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset of each token in the UTF-8 text."""
        lengths = self.lengths[ids]
        return np.cumsum(lengths) - lengths

    def decode(self, ids: np.ndarray, offsets: np.ndarray, block: int = 1_000_000) -> bytes:
        """Bytes of consecutive tokens; ``offsets`` are those the encoder gave, for any part of a text."""
        out = []
        for k in range(0, len(ids), block):
            part, at = ids[k : k + block], offsets[k : k + block].astype(np.int64)
            lengths = self.lengths[part]
            total = int(lengths.sum())
            out.append(self.bytes[np.arange(total) + np.repeat(self.places[part] - (at - at[0]), lengths)].tobytes())
        return b"".join(out)


@functools.lru_cache(maxsize=2)
def byte_bpe(rank_file: str) -> ByteBpe:
    """The encoder of a rank file, one per Python worker."""
    return ByteBpe(rank_file)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *arrays]).astype(np.int32)))


def encode_round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: doc_id, ids, byte offsets of the tokens, and the bytes decoded from both again.

    Null texts count as empty; other columns are ignored.
    """

    @F.arrow_udf(CODED)
    def code(texts: pa.Array) -> pa.Array:
        bpe = byte_bpe(rank_file)
        ids = list(bpe.encode([t or "" for t in texts.to_pylist()]))
        offsets = [bpe.offsets(x) for x in ids]
        decoded = pa.array([bpe.decode(i, o) for i, o in zip(ids, offsets)], pa.binary())
        return pa.StructArray.from_arrays([_lists(ids), _lists(offsets), decoded], ["ids", "offsets", "decoded"])

    # Kept in an array, so that reading three fields does not run the function three times.
    coded = docs.select(docs[id_col].alias("doc_id"), F.explode(F.array(code(docs[text_col]))).alias("coded"))
    return coded.select("doc_id", "coded.*")
