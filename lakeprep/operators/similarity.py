"""Near-duplicate clustering: exact Jaccard similarity join plus connected components.

Pairs are found by parts that both sets have in full (Arasu, Ganti and Kaushik, "PartEnum", VLDB 2006):
a pair with Jaccard similarity at least ``t`` differs in at most ``(1 - t) / (1 + t)`` of both sizes together.
Tokens are dealt by their hash over one part more than that, so at least one part is the same in both.
At high thresholds a part holds several tokens, which sets that are not near copies hardly ever share,
however common each token is. Every pair found is verified exactly. No pair is dropped by an
approximation, so the links are exactly those at or above the threshold. At low thresholds parts hold
few tokens or none, and many pairs are compared.

Identical token sets are collapsed to one representative before the join, so a text copied
many times costs one vertex and a star of edges, not all pairs of its copies.

Clusters are connected components (:mod:`lakeprep.operators.components`).
"""

from __future__ import annotations

from fractions import Fraction
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.text import tokens
from lakeprep.operators.components import connected_components


def likely_pairs(sets: DataFrame, t: Fraction) -> DataFrame:
    """(a, b) with a < b for pairs of ``sets`` (id, toks) that have a part in common: all with Jaccard similarity >= t, and few others."""
    n = F.size("toks")
    # Sets of a pair differ in size by a factor of at most 1/t, so their bands are the same or next to each other.
    width = 1.001 * log(t.denominator / t.numerator) or 1.0
    banded = sets.select("id", "toks", n.alias("n"), F.floor(F.ln(n) / F.lit(width)).alias("own"))
    banded = banded.select("*", F.explode(F.array("own", F.col("own") + 1)).alias("band"))
    # The larger set of a pair is in its own band; no set there has more tokens than this.
    most = F.ceil(F.exp((F.col("band") + 1) * F.lit(width))) + 1
    parts = F.floor(most * F.lit(2 * (t.denominator - t.numerator)) / F.lit(t.denominator + t.numerator)).cast("int") + 1
    dealt = banded.withColumn("parts", parts).select("id", "n", "own", "band", F.explode(F.concat(
        F.transform("toks", lambda x: F.struct(F.pmod(F.xxhash64(x), F.col("parts")).cast("int").alias("part"), F.xxhash64(x, F.lit(1)).alias("held"))),
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(i.alias("part"), F.lit(0).cast("long").alias("held"))))).alias("p"))
    held = dealt.groupBy("id", "n", "own", "band", "p.part").agg(F.bit_xor("p.held").alias("held"))
    a, b = held.alias("a"), held.filter("own = band").alias("b")
    # Length filter: |small| >= t * |large| is necessary for Jaccard >= t. Within a band each pair is met from both sides.
    return a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.held") == F.col("b.held"))
                  & (F.col("a.id") != F.col("b.id")) & ((F.col("a.own") < F.col("b.own")) | (F.col("a.id") < F.col("b.id")))
                  & (F.least("a.n", "b.n") * F.lit(t.denominator) >= F.greatest("a.n", "b.n") * F.lit(t.numerator)))\
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def similar_pairs(sets: DataFrame, t: Fraction) -> DataFrame:
    """(a, b) with a < b for every pair of ``sets`` (id, toks) whose Jaccard similarity >= t."""
    sa = sets.select(F.col("id").alias("a"), F.col("toks").alias("ta"))
    sb = sets.select(F.col("id").alias("b"), F.col("toks").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb")).cast("bigint")
    union = F.size("ta").cast("bigint") + F.size("tb").cast("bigint") - inter
    return likely_pairs(sets, t).join(sa, "a").join(sb, "b")\
        .filter(inter * F.lit(t.denominator) >= union * F.lit(t.numerator)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str, text: Column, threshold: Fraction = Fraction(9, 10)
                          ) -> DataFrame:
    """(doc_id, group_id, group_size) for documents in a near-copy cluster of two or more."""
    sets = docs.select(F.col(id_col).alias("doc_id"), F.array_sort(F.array_distinct(tokens(text))).alias("toks"))\
        .filter(F.size("toks") > 0)\
        .withColumn("set_key", F.sha2(F.to_json("toks"), 256))
    reps = sets.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.min("toks").alias("toks"))
    members = sets.join(reps.select("set_key", F.col("id").alias("rep")), "set_key")
    copy_edges = members.filter(F.col("doc_id") != F.col("rep")).select(F.col("rep").alias("a"), F.col("doc_id").alias("b"))
    near_edges = similar_pairs(reps.select("id", "toks"), threshold)
    comps = connected_components(copy_edges.unionByName(near_edges))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("v").alias("doc_id"), F.col("component").alias("group_id"), F.col("group_size").cast("bigint"))
