"""Join of names that differ in a few characters, without comparing every pair.

Cut into one part more than the characters that may differ, a name must keep one part whole in every misspelling,
moved by no more than the characters before it that were added or lost. So correct names are listed by their
length, part number and part; a misspelt name looks up its own stretches at the places where a part can lie. Only
names that share a part are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_analytics.operators.broadcast import has_at_most


def _begin(length: Column, part: int, parts: int) -> Column:
    """Where a part of a name of this length begins, from 0."""
    return F.floor(length * part / parts).cast("int")


def close_names(names: DataFrame, name: str, correct: DataFrame, correct_name: str, most: int = 2) -> DataFrame:
    """(name, correct_name, distance) for all pairs of distinct texts at distance 1 to ``most``.

    The distance counts characters to insert, delete or replace. Nulls match nothing.
    """
    parts = most + 1
    length = F.length(correct_name)
    listed = correct.select(correct_name).distinct().select(correct_name, F.explode(F.array(*[F.struct(
        length.alias("length"), F.lit(i).alias("part"),
        F.substring(F.col(correct_name), _begin(length, i, parts) + 1, _begin(length, i + 1, parts) - _begin(length, i, parts)).alias("text"))
        for i in range(parts)])).alias("_key"))

    own = F.length(name)
    tries = []
    for change in range(-most, most + 1):
        other = own + change
        for i in range(parts):
            size = _begin(other, i + 1, parts) - _begin(other, i, parts)
            for moved in range(-most, most + 1):
                begin = _begin(other, i, parts) + moved
                fits = (other >= 0) & (begin >= 0) & (begin + size <= own)
                tries.append(F.when(fits, F.struct(other.alias("length"), F.lit(i).alias("part"), F.substring(F.col(name), begin + 1, size).alias("text"))))
    asked = names.select(name).distinct().select(name, F.explode(F.array_distinct(F.array_compact(F.array(*tries)))).alias("_key"))
    if has_at_most(listed):
        listed = F.broadcast(listed)
    distance = F.levenshtein(name, correct_name, most)
    return asked.join(listed, "_key").select(name, correct_name).distinct().withColumn("distance", distance).where("distance > 0")
