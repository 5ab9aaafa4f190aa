"""The nearest known term for each unknown one, by edit distance.

Cut into one part more than the edits allowed, a known term keeps at least one part unchanged, moved by at
most that many places. Terms are therefore joined on length, part and text instead of each with each, and
only what shares a part is compared. Everything stays in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def allowed_edits(term: Column) -> Column:
    """Two edits from 6 characters on, one from 3, none below."""
    return F.when(F.length(term) > 5, 2).when(F.length(term) > 2, 1).otherwise(0)


def _begin(length: Column, part: int, edits: int) -> Column:
    return F.floor(length * part / (edits + 1)).cast("int")


def _keys(term: Column, lengths: list[Column], edits: int, reach: int) -> Column:
    """Keys of the parts that a known term of each of ``lengths`` has, as they stand in ``term`` up to ``reach`` places away."""
    found = []
    for length in lengths:
        for part in range(edits + 1):
            begin = _begin(length, part, edits)
            size = _begin(length, part + 1, edits) - begin
            for at in (begin + move for move in range(-reach, reach + 1)):
                inside = (at >= 0) & (at + size <= F.length(term))
                found.append(F.when(inside, F.struct(F.lit(edits).alias("edits"), length.alias("length"), F.lit(part).alias("part"),
                                                     F.substring(term, at + 1, size).alias("text"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def nearest_terms(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``unknown`` (term, ...) with the suggestion, distance and n_docs of the nearest of ``known`` (term, n_docs).

    Ties go to the term of more documents, then to the least. All three are null where no term is near enough.
    """
    size = F.length("term")
    parts, asked = [], []
    for edits in range(1, MAX_EDITS + 1):
        parts.append(known.select(F.col("term").alias("suggestion"), "n_docs", F.explode(_keys(F.col("term"), [size], edits, 0)).alias("key")))
        near = [size + more for more in range(-edits, edits + 1)]
        asked.append(unknown.filter(allowed_edits(F.col("term")) == edits).select(
            "term", F.lit(edits).alias("most"), F.explode(_keys(F.col("term"), near, edits, edits)).alias("key")))
    pairs = asked[0].unionByName(asked[1]).join(parts[0].unionByName(parts[1]), "key")
    distance = F.levenshtein("term", "suggestion")
    best = pairs.withColumn("distance", distance).filter("distance <= most").groupBy("term").agg(
        F.min(F.struct("distance", (-F.col("n_docs")).alias("rarity"), "suggestion")).alias("best"))
    return unknown.join(best, "term", "left").select(
        *unknown.columns, "best.suggestion", "best.distance", (-F.col("best.rarity")).alias("n_docs"))
