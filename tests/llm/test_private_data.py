"""Personal data against a plain search with Python's expressions; all addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from kioskpulse.llm import queries
from kioskpulse.llm.private_data import find_private_data


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def count_digits(text: str) -> int:
    return len(re.sub("[^0-9]", "", text))


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= count_digits(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= count_digits(m) <= 15),
}


def plain_search(text: str) -> list[tuple[int, int, str]]:
    order = list(PLAIN)
    found = [(m.start(), order.index(kind), m.end(), kind) for kind, (pattern, valid) in PLAIN.items()
             for m in re.finditer(pattern, text) if valid(m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def search(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    return {r.doc_id: r.found for r in find_private_data(docs).collect()}


def test_equals_a_plain_search(spark):
    rng = random.Random(2)
    pieces = ["ann@ex-a.org", "a.b+c@d.e.f", "@", "x@y", "10.0.0.255", "1.2.3.456", "0010.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+62 (21) 555-0123", "+1", "(", ".", "-", " ", "é", "𝄞", "12", "7", "\n", "_"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(600)]
    found = search(spark, texts)
    for i, text in enumerate(texts):
        base = [(s.start, s.end, s.kind) for s in found[i] if s.kind in PLAIN]
        assert base == plain_search(text), text


def test_further_kinds_and_scores(spark):
    found = search(spark, ["Bank: GB82 WEST 1234 5698 7654 32.", "GB83 WEST 1234 5698 7654 32", "part 078-05-1120", "SSN 078-05-1120",
                           "call +1 555 010 9999", "+1 555 010 9999", None, ""])
    assert [[(s.kind, round(s.score, 1)) for s in found[i]] for i in range(8)] == [
        [("iban", 1.0)], [], [], [("ssn", 0.6)], [("phone", 1.0)], [("phone", 0.7)], [], []]
    assert (found[0][0].start, found[0][0].end) == (6, 33)


def test_long_texts(spark):
    many = "a@b.cd " * 50_000
    runs = ["7" * 300_000, "a." * 200_000, "+1" + " " * 300_000, "1.1." * 100_000, "- 1" * 100_000]
    found = search(spark, [many, *runs])
    assert len(found[0]) == 50_000 and found[0][-1].end == len(many) - 1
    for i, text in enumerate(runs, 1):
        assert len(found[i]) == (25_000 * 2 if i == 4 else 0), i


def test_registered_columns(spark, tmp_path):
    spark.createDataFrame([(1, "1.1.1.1 a@b.cd"), (1, "1.1.1.1 a@b.cd"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(tuple(r)[:5] + (r.spans,) for r in queries.document_private_data(spark, str(tmp_path)).collect())
    assert rows == [(1, 1, 1, 0, 0, "ip:0:7,email:8:14")] * 2 + [(2, 0, 0, 0, 0, "")]
