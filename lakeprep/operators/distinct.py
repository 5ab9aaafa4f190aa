"""Exact numbers of distinct values for every choice of grouping columns, from bitmaps that can be merged."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.workspace import materialize, run_dir


def distinct_in_every_grouping(rows: DataFrame, value: str, by: list[str]) -> DataFrame:
    """(grouping, *by, n_distinct, n_rows): one row for each group of each subset of ``by``.

    ``grouping`` names the subset's columns with commas between, or is ``all`` for the empty one; the other columns are null.
    A null in a column of the subset is a group of its own. Rows without a ``value`` count as rows only.

    Values are numbered, those of like groups side by side, and become the bits of one bitmap for each of the finest groups and
    each 32,768 numbers. Coarser groups merge these bitmaps, so rows are not repeated for every grouping.
    """
    spark = rows.sparkSession
    out = run_dir(spark, "distinct")
    held = rows.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("__value")).agg(F.lit(1).alias("__one")).drop("__one")
    held = materialize(held, f"{out}/held")
    home = held.groupBy("__value").agg(F.min(F.struct(*by)).alias("home")).orderBy("home", "__value")
    # Numbers are kept once given: they depend on how the sorted values are divided.
    numbered = materialize(home.select("__value", F.monotonically_increasing_id().alias("number")), f"{out}/numbers")
    bits = held.join(numbered, "__value").groupBy(*by, F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    bits = materialize(bits, f"{out}/bitmaps")
    sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))

    subsets = [list(chosen) for size in range(len(by), -1, -1) for chosen in combinations(by, size)]
    name = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by]).alias("grouping")
    merged = bits.groupingSets([[*s, "bucket"] for s in subsets], *by, "bucket").agg(name, F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    distinct = merged.groupBy("grouping", *by).agg(F.sum("n").alias("n_distinct"))
    counted = sizes.groupingSets(subsets, *by).agg(name, F.sum("n").alias("n_rows")).filter("n_rows is not null")
    same = [counted[c].eqNullSafe(distinct[c]) for c in ("grouping", *by)]
    whole = counted.join(distinct, same, "left")
    label = F.when(counted["grouping"] == "", "all").otherwise(counted["grouping"])
    return whole.select(label.alias("grouping"), *[counted[c] for c in by], F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"), "n_rows")
