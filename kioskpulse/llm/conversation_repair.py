"""Repair of broken chat conversations by lightest derivation.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Repairing is a weighted deduction system: the item
(place, last) stands for "the turns from place on can be repaired when the last
repaired turn before them had this role", and every edit deduces a further item
at a cost. An agenda pops items by cost, then by turns covered, then by edit
letter, so each item is final when it is popped first, and the search ends as soon
as the goal item is popped.

Conversations are cut into segments of a bounded number of turns. A segment is
solved for every role that may precede and end it, and the few segments of a
long conversation are then joined, so no task holds all of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskpulse.llm.tables import written

REROLE, DELETE, INSERT, CUT = 3, 4, 3, 3
# The roles (initials; empty at the start) that a repaired turn may follow.
FOLLOWS = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
ENDS = ("", "a")
LAST_ROLES = ("", "s", "u", "a")
NEIGHBOURS = ("su", "ua", "au")
NAMES = {"u": "user", "a": "assistant"}
SPACES = "\x20\t\n\x0b\x0c\r"

PLACE = ["conv", "turn", "role", "lead", "digest"]
SEGMENT = "conv string, turn long, role string, lead string, digest string, number long, "
PARTS = SEGMENT + "first string, last string, illegal long, whole boolean, entry string, end string, cost long, audit string"
PLANNED = SEGMENT + "illegal long, cost long, audit string"

Row = tuple[str, bool, int]  # initial of the role, whether the text is cut off, and copies that must go


def lightest_repairs(rows: list[Row], ends: Iterable[str] = ENDS, entries: Iterable[str] = ("",)) -> dict[str, tuple[int, str]]:
    """The cheapest edits of ``rows`` for each role in ``entries`` before them: cost and edit letters.

    After the edits the last role is one of ``ends``. K keeps a turn, R gives it
    the role that fits, D deletes it, I inserts an empty turn. A row with a third
    value above 0 stands for that many turns that must all be deleted. Among
    equal costs the letters that sort first win. Entries that cannot reach an end are left out.
    """
    agenda = [(0, 0, "", len(rows), end, None) for end in ends]
    final: dict[tuple[int, str], tuple[int, str, tuple | None]] = {}
    goals = set(entries)

    def deduce(cost: int, edit: str, at: int, last: str, rest: tuple[int, str]) -> None:
        if (at, last) not in final:
            heappush(agenda, (cost, len(rows) - at, edit, at, last, rest))

    while agenda and goals:
        cost, _, edit, at, last, rest = heappop(agenda)
        if (at, last) in final:
            continue
        final[at, last] = (cost, edit, rest)
        item = (at, last)
        if at == 0:
            goals.discard(last)
        fitting = FOLLOWS[last] if last in NAMES else ()
        for before in fitting:
            deduce(cost + INSERT, "I", at, before, item)
        if at == 0:
            continue
        initial, cut, doomed = rows[at - 1]
        if doomed:
            deduce(cost + DELETE * doomed, "D", at - 1, last, item)
            continue
        deduce(cost + DELETE, "D", at - 1, last, item)
        extra = CUT if cut else 0
        if initial == last:
            for before in FOLLOWS[last]:
                deduce(cost + extra, "K", at - 1, before, item)
        for before in fitting:
            deduce(cost + extra + REROLE, "R", at - 1, before, item)

    found = {}
    for entry in entries:
        if (0, entry) in final:
            letters, item = [], (0, entry)
            while (step := final[item])[2] is not None:
                letters.append("D" * (rows[item[0]][2] or 1) if step[1] == "D" else step[1])
                item = step[2]
            found[entry] = (final[0, entry][0], "".join(letters))
    return found


def _narrow(turns: DataFrame) -> DataFrame:
    """Turns without their texts: identical ones as one row with their number ``n``, faults marked."""
    keyed = _keyed(turns)
    body = F.rtrim("text", F.lit(SPACES))
    ended = body.endswith(".") | body.endswith("!") | body.endswith("?")
    rows = keyed.select(*PLACE, (body == "").alias("blank"), (~ended).alias("cut")).groupBy(*PLACE, "blank", "cut").agg(F.count("*").alias("n"))
    said = ["conv", "role", "digest"]
    again = (
        rows.filter(~F.col("blank")).groupBy(*said)
        .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("places")).filter("places > 1")
        .select(F.struct(*said).alias("said"), "first")
    )
    joined = rows.join(again, F.struct(*said) == F.col("said"), "left")
    repeat = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    return joined.select(*PLACE, "n", "blank", (repeat & ~F.col("blank")).alias("repeat"), "cut")


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with null roles and texts as empty, and the columns that order them."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.select(
        turns["conv_id"].cast("string").alias("conv"), turns["turn"].cast("long").alias("turn"), role.alias("role"),
        F.substring(text, 1, 32).alias("lead"), F.md5(text).alias("digest"), text.alias("text"))


def _segments(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Solve each run of a conversation's turns; runs that may go on elsewhere, for every role around them."""
    schema = pa.schema([
        *((c, pa.int64() if c == "turn" else pa.string()) for c in PLACE), ("number", pa.int64()), ("first", pa.string()),
        ("last", pa.string()), ("illegal", pa.int64()), ("whole", pa.bool_()), ("entry", pa.string()), ("end", pa.string()),
        ("cost", pa.int64()), ("audit", pa.string())])
    number = TaskContext.get().partitionId() << 32
    start: tuple | None = None
    rows: list[Row] = []
    first, last, illegal = "", "", 0
    begun_elsewhere = True  # the first conversation of a partition may have begun in the one before
    out: list[tuple] = []

    def solve(whole: bool) -> None:
        head = (*start, number, first, last, illegal, whole)
        out.append((*head, "", None, *lightest_repairs(rows)[""]))
        if not whole:
            for end in LAST_ROLES:
                out.extend((*head, entry, end, *found) for entry, found in lightest_repairs(rows, [end], LAST_ROLES).items())

    def solved() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], f.type) for i, f in enumerate(schema)], schema=schema)
        out.clear()
        return batch

    for batch in batches:
        for *place, n, blank, repeat, cut in zip(*(c.to_pylist() for c in batch.columns)):
            other = start is not None and place[0] != start[0]
            initial = place[2][:1]
            if start is None or other or len(rows) >= most:
                if start is not None:
                    solve(whole=other and not begun_elsewhere)
                    begun_elsewhere = not other
                    number += 1
                start, rows, first, illegal = tuple(place), [], initial, 0
            elif last + initial not in NEIGHBOURS:
                illegal += 1
            illegal += n - 1
            last = initial
            if blank or repeat:
                rows.append(("", False, n))
            else:
                rows.append((initial, cut, 0))
                if n > 1:
                    rows.append(("", False, n - 1))
        if len(out) > 10_000:
            yield solved()
    if start is not None:
        solve(whole=False)
    yield solved()


def _joined(parts: pd.DataFrame) -> pd.DataFrame:
    """The lightest repair of a conversation from those of its segments, one row per segment."""
    groups = [g for _, g in parts.sort_values("number").groupby("number")]
    if len(groups) == 1:
        chosen = groups[0][groups[0]["end"].isna()]
        return chosen[["conv", "turn", "role", "lead", "digest", "number", "illegal", "cost", "audit"]]
    best: dict[str, tuple[int, str, tuple]] = {"": (0, "", ())}
    for group in groups:
        reached: dict[str, tuple[int, str, tuple]] = {}
        for place, entry, end, cost, audit in zip(group.index, group["entry"], group["end"], group["cost"], group["audit"]):
            if isinstance(end, str) and entry in best:
                before = best[entry]
                now = (before[0] + cost, before[1] + audit, (*before[2], place))
                if end not in reached or now[:2] < reached[end][:2]:
                    reached[end] = now
        best = reached
    chosen = parts.loc[list(min((best[e] for e in ENDS if e in best), key=lambda b: b[:2])[2])].copy()
    seams = chosen["last"].str.cat(chosen["first"].shift(-1, fill_value=""))[:-1]
    chosen.iloc[0, chosen.columns.get_loc("illegal")] += int((~seams.isin(NEIGHBOURS)).sum())
    return chosen[["conv", "turn", "role", "lead", "digest", "number", "illegal", "cost", "audit"]]


def _planned(narrow: DataFrame, most: int) -> DataFrame:
    """One row per segment with its edits, cost and illegal neighbours."""
    ordered = narrow.repartitionByRange(*PLACE).sortWithinPartitions(*PLACE)
    parts = written(ordered.mapInArrow(lambda batches: _segments(batches, most), PARTS), "segments")
    names = [c.split()[0] for c in PLANNED.split(", ")]
    joined = parts.filter(~F.col("whole")).groupBy("conv").applyInPandas(_joined, PLANNED)
    return parts.filter("whole").select(*names).unionByName(joined.select(*names))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, str, str]]:
    """Follow the edits through sorted turns: conversation, edit, role and text of every turn that stays."""
    conv, letters, last = object(), iter(()), ""

    def fitting() -> str:
        return NAMES["a" if last == "u" else "u"]

    for batch in batches:
        for new_conv, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "text", "audit"))):
            if audit is not None:
                for _ in letters:  # insertions after the last turn
                    role_now = fitting()
                    last = role_now[0]
                    yield conv, "I", role_now, ""
                if new_conv != conv:
                    last = ""
                conv, letters = new_conv, iter(audit)
                continue
            while (edit := next(letters)) == "I":
                role_now = fitting()
                last = role_now[0]
                yield conv, "I", role_now, ""
            if edit != "D":
                role_now = fitting() if edit == "R" else role
                last = role_now[0]
                yield conv, edit, role_now, text
    for _ in letters:
        role_now = fitting()
        last = role_now[0]
        yield conv, "I", role_now, ""


def _turn_batches(batches: Iterator[pa.RecordBatch], most_chars: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    names = ["conv", "place", "edit", "role", "text"]
    rows, size, place, current = [], 0, 0, object()
    for conv, edit, role, text in _walk(batches):
        place = place + 1 if conv == current else 1
        current = conv
        rows.append((conv, place, edit, role, text))
        size += len(text) + 50
        if size > most_chars:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    convs, found, running, current = [], [], None, None
    for conv, _, role, text in _walk(batches):
        if running is None or conv != current:
            if running is not None:
                convs.append(current)
                found.append(running.hexdigest())
            running, current = hashlib.sha256(), conv
        else:
            running.update(b"\n")
        running.update(f"{role}:{text}".encode())
    if running is not None:
        convs.append(current)
        found.append(running.hexdigest())
    yield pa.RecordBatch.from_arrays([pa.array(convs, pa.string()), pa.array(found, pa.string())], ["conv", "repaired_sha256"])


def _with_edits(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """Turns in order, each segment headed by a row that carries its edits."""
    rows = _keyed(turns).withColumns({"audit": F.lit(None).cast("string"), "number": F.lit(None).cast("long")})
    heads = plan.select(*PLACE, F.lit("").alias("text"), "audit", "number")
    both = rows.unionByName(heads)
    return both.repartition("conv").sortWithinPartitions(*PLACE, F.col("number").desc_nulls_last()).drop("number")


def plan_repairs(turns: DataFrame, most: int = 50_000) -> tuple[DataFrame, DataFrame]:
    """The marked turns (without texts) and the edits of every segment, both written down."""
    narrow = written(_narrow(turns), "turns")
    return narrow, written(_planned(narrow, most), "edits")


def repaired_turns(turns: DataFrame, most: int = 50_000) -> DataFrame:
    """The turns of every conversation after its cheapest repair: conv_id, place (from 1), edit, role, text.

    See :func:`repair_report` for the edits and for how odd rows are taken.
    """
    _, plan = plan_repairs(turns, most)
    done = _with_edits(turns, plan).mapInArrow(_turn_batches, "conv string, place long, edit string, role string, text string")
    return done.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "place", "edit", "role", "text")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, most: int = 50_000) -> DataFrame:
    """Faults and cheapest repair of every conversation, one row per conv_id.

    Columns: gaps (turn numbers missing), the turns whose first fault is blank, duplicate
    or truncated, illegal (neighbouring roles that do not fit), cost, audit (the edit
    letters in order) and repaired_sha256 (of ``role:text`` lines after the repair).

    Turns are taken by ``turn``, nulls first; turns that share a number by role and
    text. Null texts and roles count as empty; a role that is not system, user or
    assistant by its initial cannot be kept. Ids in ``conversations`` without a turn
    get zeros, an empty audit and the digest of an empty text. Other columns are ignored.
    """
    narrow, plan = plan_repairs(turns, most)
    n = F.col("n")
    whole = ~F.col("blank") & ~F.col("repeat")
    faults = narrow.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), n).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("repeat"), n).when(~F.col("blank"), n - 1).otherwise(0)).alias("duplicate"),
        F.sum((whole & F.col("cut")).cast("long")).alias("truncated"))
    repairs = plan.groupBy("conv").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "audit"))), lambda s: s["audit"]), "").alias("audit"))
    digests = _with_edits(turns, plan).mapInArrow(_digests, "conv string, repaired_sha256 string")
    known = turns if conversations is None else conversations
    every = known.select(F.col("conv_id").alias("id")).distinct().withColumn("conv", F.col("id").cast("string"))
    for part in (faults, repairs, digests):
        named = part.withColumnRenamed("conv", "part_conv")
        every = every.join(named, every["conv"].eqNullSafe(named["part_conv"]), "left").drop("part_conv")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return every.select(
        F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
