"""Column functions for keys, JSON text and report formatting."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

SESSION_CODE_LENGTH = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_key(public_id: Column | str, n: int = SESSION_CODE_LENGTH) -> Column:
    """First ``n`` characters of an asset's public id: the session code it names.

    Shorter ids are their own key, null stays null, and folder prefixes such
    as ``gif/`` are kept, so those assets name no session.
    """
    return F.substring(_col(public_id), 1, n)


def json_string_list(urls: Column | str) -> Column:
    """A list of strings as JSON text: ``["a", "b"]``, items separated by comma and space.

    Each element is encoded by Spark's JSON writer (quotes, backslashes and
    control characters escaped, other characters written as they are); a null
    element is written ``null``. A null list is written ``[]``.
    """
    items = F.coalesce(_col(urls), F.array().cast("array<string>"))

    def encode(x: Column) -> Column:
        one = F.to_json(F.array(x))
        return one.substr(F.lit(2), F.length(one) - 2)  # without the brackets

    encoded = F.transform(items, encode)
    return F.concat(F.lit("["), F.array_join(encoded, ", "), F.lit("]"))


def drop_error_keys(progress: Column | str) -> Column:
    """Progress map without the entries whose key contains lower-case ``error``."""
    return F.map_filter(_col(progress), lambda k, v: ~k.contains("error"))


def format_amount(x: Column | str, grouping: bool = True, null_text: str = "N/A") -> Column:
    """Number as text with two decimals, rounded half to even from the binary value.

    ``grouping`` adds comma thousands separators; a null becomes ``null_text``.
    """
    text = F.format_number(_col(x).cast("double"), 2)
    if not grouping:
        text = F.regexp_replace(text, ",", "")
    return F.coalesce(text, F.lit(null_text))


def with_unit(text: Column, prefix: str = "", suffix: str = "", null_text: str = "N/A") -> Column:
    """Attach a unit to formatted text, leaving the null marker bare."""
    return F.when(text == F.lit(null_text), text).otherwise(F.concat(F.lit(prefix), text, F.lit(suffix)))


@cache
def _accented() -> tuple[str, str]:
    """Every letter that decomposes into one plain character and combining marks, and those characters in the same order."""
    pairs = []
    for code in range(0x80, sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(code))
        if len(parts) > 1 and len(plain := "".join(p for p in parts if not unicodedata.combining(p))) == 1:
            pairs.append((chr(code), plain))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def folded(text: Column | str, empty: str = "unknown") -> Column:
    """Text without accents, case and outer white space, so that spellings of one choice are equal; ``empty`` for null or blank text."""
    plain = F.regexp_replace(F.translate(_col(text), *_accented()), r"\p{M}", "")
    bare = F.regexp_replace(F.lower(plain), r"(?U)^\s+|\s+$", "")
    return F.when(bare != "", bare).otherwise(F.lit(empty))
