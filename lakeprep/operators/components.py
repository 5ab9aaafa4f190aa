"""Connected components of a graph stored as an edge table.

Large-star and small-star steps alternate until the edges form one star around the least vertex of
each component. The number of rounds grows with the logarithm of the graph's size, not with the
length of its chains; a step never makes more edges than it was given. Every round is written to the
checkpoint folder, so lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.workspace import materialize, run_dir


def _stars(edges: DataFrame, from_smaller: bool) -> DataFrame:
    """One step over ``edges`` (a > b). ``from_smaller``: each vertex looks at smaller neighbours only."""
    near = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if not from_smaller:
        near = near.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    if from_smaller:
        moved = near.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        moved = moved.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    else:
        moved = near.join(least, "u").filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, component) for every vertex of the undirected edges (a, b); component is the least vertex.

    Edges with a null end are passed over. A vertex whose only edge leads to itself has no row.
    """
    spark = edges.sparkSession
    ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    known = edges.filter("a is not null and b is not null and a <> b").select(*ends).distinct()
    known = materialize(known, run_dir(spark, "components"))
    state = None
    while True:
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        found = known.agg(F.count(F.lit(1)).alias("n"), digest.alias("digest")).first()
        if found == state or found["n"] == 0:
            break
        state = found
        known = materialize(_stars(_stars(known, False), True), run_dir(spark, "components"))
    members = known.select(F.col("a").alias("v"), F.col("b").alias("component"))
    return members.unionByName(known.select(F.col("b").alias("v"), F.col("b").alias("component")).distinct())
