"""Places of regular-expression matches in long texts, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRETCH = 256


def running_ends(lengths: Column) -> Column:
    """The running sum of an array of lengths.

    Appending to an array copies it, so sums are gathered in stretches of bounded
    size and the stretches joined at the end: the work stays near the number of lengths.
    """
    stretches = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(lengths) - 1, F.lit(0)), F.lit(STRETCH)), lambda at: F.slice(lengths, at + 1, F.lit(STRETCH)))
    none = F.array().cast("array<int>")

    def add(acc: Column, length: Column) -> Column:
        end = acc["at"] + length
        return F.struct(end.alias("at"), F.concat(acc["ends"], F.array(end)).alias("ends"))

    def add_stretch(acc: Column, part: Column) -> Column:
        inner = F.aggregate(part, F.struct(acc["at"].alias("at"), none.alias("ends")), add)
        return F.transform(F.array(inner), lambda done: F.struct(
            done["at"].alias("at"), F.concat(acc["parts"], F.array(done["ends"])).alias("parts")))[0]

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("parts"))
    return F.aggregate(stretches, start, add_stretch, lambda acc: F.flatten(acc["parts"]))


def matches(body: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches in order: start and end in code points, the match, and the text before and after it.

    The surrounding texts reach to the neighbouring matches. Patterns must not match the empty text.
    """
    hits = F.regexp_extract_all(body, F.lit(pattern), F.lit(0))
    around = F.split(body, pattern, -1)

    def placed(both: Column) -> Column:
        hits, around = both["hits"], both["around"]
        steps = F.zip_with(F.slice(around, F.lit(1), F.size(hits)), hits, lambda gap, hit: F.char_length(gap) + F.char_length(hit))
        return F.transform(
            F.arrays_zip(
                running_ends(steps).alias("end"), hits.alias("hit"), F.slice(around, F.lit(1), F.size(hits)).alias("before"),
                F.slice(around, F.lit(2), F.size(hits)).alias("after")),
            lambda m: F.struct((m["end"] - F.char_length(m["hit"])).alias("start"), m["end"].alias("end"), m["hit"].alias("hit"),
                               m["before"].alias("before"), m["after"].alias("after")))

    return F.transform(F.array(F.struct(hits.alias("hits"), around.alias("around"))), placed)[0]
