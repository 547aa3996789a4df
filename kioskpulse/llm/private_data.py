"""Personal data in texts, in DataFrame operations only.

Regular expressions propose spans; checksums and ranges confirm or drop them; words
near a span raise its score. Kinds that are too common as plain numbers need such a
word to be reported.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskpulse.llm.spans import matches

NEAR = 40  # characters before and after a span in which words count
WORD_GAIN = 0.3
ENOUGH = 0.5


@dataclass(frozen=True)
class Kind:
    """Spans matching ``pattern`` and passing ``valid``; ``sign`` is a cheaper expression that any text with one matches."""

    name: str
    pattern: str
    sign: str
    valid: Callable[[Column], Column]
    score: float
    words: str


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _ip(hit: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _card(hit: Column) -> Column:
    digits = _digits(hit)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _phone(hit: Column) -> Column:
    return F.length(_digits(hit)).between(9, 15)


def _iban(hit: Column) -> Column:
    """Whether the account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1 modulo 97."""
    plain = F.translate(hit, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        letter = sign >= "A"
        value = F.ascii(sign) - F.when(letter, 55).otherwise(48)
        return (rest * F.when(letter, 100).otherwise(10) + value) % 97

    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), add) == 1)


def _any(hit: Column) -> Column:
    return F.lit(True)


# The expressions start only where a run of their first characters starts, or where the
# last match ended, and never give characters back, so long runs are read once.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@[A-Za-z0-9-]", _any, 0.9,
         "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _ip, 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}", _card, 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _phone, 0.7, r"phone|call|\btel|mobile|fax"),
)
MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}", _iban, 0.8, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]", _any, 0.3, r"\bssn\b|social security"),
)
KINDS = BASE_KINDS + MORE_KINDS


def _spans(body: Column, place: int, kind: Kind) -> Column:
    def scored(m: Column) -> Column:
        near = F.lower(F.concat(F.right(m["before"], F.lit(NEAR)), F.lit(" "), F.left(m["after"], F.lit(NEAR))))
        score = F.lit(kind.score) + F.when(near.rlike(kind.words), WORD_GAIN).otherwise(0.0)
        return F.struct(m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"), F.lit(kind.name).alias("kind"),
                        F.least(score, F.lit(1.0)).alias("score"))

    valid = F.filter(matches(body, kind.pattern), lambda m: kind.valid(m["hit"]))
    found = F.filter(F.transform(valid, scored), lambda s: s["score"] >= ENOUGH)
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,score:double>>")
    return F.when(body.rlike(kind.sign), found).otherwise(none)


def find_private_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: doc_id and ``found``, its spans (start, place, end, kind, score) in text order.

    Starts and ends count code points, ends exclusive; ``place`` is the kind's position in
    ``kinds`` and orders spans with one start. Matches of one kind do not overlap; a
    match that fails its check is dropped and not tried again from a later character.
    Null texts count as empty. Repeated rows are searched each for itself, and other
    columns are ignored.
    """
    body = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(docs[id_col].alias("doc_id"), F.array_sort(F.concat(*(_spans(body, p, k) for p, k in enumerate(kinds)))).alias("found"))
