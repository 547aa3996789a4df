"""Secret scanning through a trigram index, in DataFrame operations only.

Each rule's regular expression is turned into a Boolean query over three-letter
strings that any match must contain. The index lists the documents of each such
trigram; intersecting its lists leaves the candidates on which the expression
itself is run. A rule that demands no trigram is run on every document.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskpulse.llm.spans import running_ends
from kioskpulse.llm.tables import quoted, written

# A query is a list of clauses that must all hold; a clause is a set of
# alternatives; an alternative holds if a text has all its trigrams.
Query = list[frozenset[frozenset[str]]]


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` (0: the match) has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
MOST_STRINGS = 64


def _strings(parsed) -> set[str] | None:
    """All strings that a part of an expression matches, if they are few."""
    found = {""}
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            own = {chr(value).lower()}
        elif kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif kind == "SUBPATTERN":
            own = _strings(value[-1])
        elif kind == "BRANCH":
            parts = [_strings(p) for p in value[1]]
            own = None if None in parts else set().union(*parts)
        elif kind == "MAX_REPEAT" and value[1] == 1:
            own = _strings(value[2])
            own = own if own is None or value[0] else own | {""}
        else:
            own = None
        if own is None or len(found) * len(own) > MOST_STRINGS:
            return None
        found = {a + b for a, b in itertools.product(found, own)}
    return found


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every match of the expression must contain."""
    clauses: Query = []
    run = {""}

    def close() -> None:
        nonlocal run
        if min(map(len, run)) >= 3:
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
            clauses.append(frozenset(s for s in sets if not any(other < s for other in sets)))
        run = {""}

    for item in re._parser.parse(pattern):
        own = _strings([item])
        if own is not None and len(run) * len(own) <= MOST_STRINGS:
            run = {a + b for a, b in itertools.product(run, own)}
            continue
        close()
        run = own or {""}
    close()
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row (trigram, doc_id) for each trigram that a ``body`` contains in either case."""
    lowered = docs.select("doc_id", F.lower("body").alias("low"))
    present = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select(F.explode(present).alias("trigram"), "doc_id")


def _holds(query: Query) -> Column:
    """Whether the trigrams gathered in column ``trigrams`` answer the query."""

    def has_all(alternative: frozenset[str]) -> Column:
        wanted = F.array(*map(F.lit, sorted(alternative)))
        return F.size(F.array_except(wanted, "trigrams")) == 0

    holds = F.lit(True)
    for clause in query:
        one = F.lit(False)
        for alternative in sorted(clause, key=sorted):
            one = one | has_all(alternative)
        holds = holds & one
    return holds


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per doc_id with the ``kinds`` whose trigram query its postings answer."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for alternative in clause for t in alternative})
    if not trigrams:
        return docs.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    gathered = trigram_postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    kinds = F.array_compact(F.array(*(F.when(_holds(q), F.lit(kind)) for kind, q in queries.items())))
    return gathered.select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _steps(body: Column, rule: Rule) -> Column:
    """Each match in order: length of the text before it since the last one, the match, and the measured group."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(body, pattern, F.lit(0))
    return F.arrays_zip(
        F.slice(F.split(body, rule.pattern, -1), F.lit(1), F.size(hits)).alias("gap"), hits.alias("hit"),
        F.regexp_extract_all(body, pattern, F.lit(rule.group)).alias("value"))


def match_spans(body: Column, rule: Rule) -> Column:
    """Spans (start, end) of the rule's leftmost non-overlapping matches, in code points, end exclusive."""

    def placed(steps: Column) -> Column:
        ends = running_ends(F.transform(steps, lambda s: F.char_length(s["gap"]) + F.char_length(s["hit"])))
        spans = F.zip_with(steps, ends, lambda s, end: F.struct(
            (end - F.char_length(s["hit"])).alias("start"), end.alias("end"), F.char_length(s["value"]).alias("size")))
        return F.filter(spans, lambda s: s["size"] >= rule.least)

    # Named once, so the expressions are not run again for every use.
    return F.transform(F.array(_steps(body, rule)), placed)[0]


def _long_runs(rule: Rule) -> Rule:
    """An equal rule for a single repeated class, which skips short runs at once."""
    if rule.group == 0 and (run := re.fullmatch(r"(\[[^\]]+\])\+", rule.pattern)):
        return Rule(rule.kind, f"{run[1]}{{{rule.least},}}", 0, rule.least)
    return rule


def _needs_scan(rule: Rule, body: Column, kinds: Column) -> Column:
    """Whether the rule is to be run: on its candidates, or wherever it matches if it demands no trigram."""
    if trigram_query(rule.pattern):
        return F.array_contains(kinds, rule.kind)
    return body.rlike(_long_runs(rule).pattern)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: doc_id, body and ``found``, an array of (start, place, end, kind) in text order.

    ``place`` is the rule's position in ``rules``. Null texts count as empty.
    Rows repeating an id share their candidate rules and are verified one by one.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("body"))
    marked = written(candidates(texts, rules), "candidates").withColumnRenamed("doc_id", "candidate_id")
    joined = texts.join(marked, texts["doc_id"].eqNullSafe(marked["candidate_id"]), "left")
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def labelled(place: int, rule: Rule) -> Column:
        fast = _long_runs(rule)
        spans = F.transform(match_spans(F.col("body"), fast), lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(rule.kind).alias("kind")))
        return F.when(_needs_scan(rule, F.col("body"), F.col("kinds")), spans).otherwise(none)

    found = [labelled(place, rule) for place, rule in enumerate(rules)]
    return joined.select("doc_id", "body", F.array_sort(F.concat(*found)).alias("found"))


def span_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """The documents with every found secret replaced by ``mark``; other texts and columns stay as they are.

    A column ``n_chars`` is brought in line with the new text. Null texts stay null, and
    rows that repeat an id are redacted each for itself.
    """
    texts = docs.select("doc_id", F.coalesce(docs[text_col], F.lit("")).alias("body"))
    marked = written(candidates(texts, rules), "candidates").withColumnRenamed("doc_id", "candidate_id")
    # The row travels as one struct, so its columns may have any name.
    rows = docs.select(docs["doc_id"].alias("own_id"), docs[text_col].alias("body"), F.struct(*map(quoted, docs.columns)).alias("row"))
    out = rows.join(marked, F.col("own_id").eqNullSafe(F.col("candidate_id")), "left")
    body = F.col("body")

    def redacted(rule: Rule) -> Column:
        fast = _long_runs(rule)
        kept = F.transform(_steps(body, fast), lambda s: F.concat(
            s["gap"], F.when(F.char_length(s["value"]) >= rule.least, F.lit(mark)).otherwise(s["hit"])))
        tail = F.element_at(F.split(body, fast.pattern, -1), -1)
        return F.when(_needs_scan(rule, body, F.col("kinds")), F.concat(F.array_join(kept, ""), tail)).otherwise(body)

    for rule in rules:
        out = out.withColumn("body", redacted(rule))
    new = {text_col: body}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(body.contains(mark), F.char_length(body).cast("long")).otherwise(F.col("row.n_chars"))
    return out.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
