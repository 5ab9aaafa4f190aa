"""Importance of pages by the links between them (PageRank), to a stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.workspace import materialize, run_dir

#: How many steps are taken between two written results.
_STEPS = 5


def link_scores(links: DataFrame, pages: DataFrame, follow: float = 0.85, error: float = 1e-5) -> DataFrame:
    """(url, score, n_links, fetched): how often a reader is at each URL who follows links with the probability ``follow``.

    ``links`` has different pairs (page, url), ``pages`` the URLs of all pages read (page). At a URL without links, or else
    instead of following one, the reader goes to any URL. Scores add up to 1, each within a share of 2 ``error`` of the exact one.

    Up to a factor that is the same for all, a URL's score is 1 plus what pages linking to it pass on. Only pages that
    are linked to and link on themselves need several steps, so these run over the links between such pages alone. Scores rise
    from step to step; once none rises by more than ``error``, what is still to come is at most that share of each.
    """
    spark = links.sparkSession
    out = run_dir(spark, "link_scores")
    links = materialize(links.join(links.groupBy("page").agg((follow / F.count(F.lit(1))).alias("passed")), "page"), f"{out}/links")
    numbers = materialize(links.select("page").distinct().withColumn("id", F.monotonically_increasing_id()), f"{out}/numbers")
    inner = links.join(numbers.withColumnRenamed("id", "a"), "page").join(numbers.select(F.col("page").alias("url"), F.col("id").alias("b")), "url")
    inner = materialize(inner.select("a", "b", "passed"), f"{out}/inner")

    def step(more: DataFrame) -> DataFrame:
        brought = inner.join(more.select(F.col("id").alias("a"), "more"), "a", "left")
        return brought.groupBy(F.col("b").alias("id")).agg(F.sum(F.col("passed") * (1 + F.coalesce("more", F.lit(0.0)))).alias("more"))

    more, rise, run = spark.createDataFrame([], "id long, more double"), 1.0, 0
    while rise > error:
        start = more.select("id", F.col("more").alias("before"))
        for _ in range(_STEPS):
            more = step(more)
        more = materialize(more.join(start, "id", "left").withColumn("rise", F.col("more") - F.coalesce("before", F.lit(0.0))), f"{out}/steps/{run}")
        rise, run = more.agg(F.max("rise")).first()[0] or 0.0, run + 1

    passing = numbers.join(more, "id", "left").select("page", (1 + F.coalesce("more", F.lit(0.0))).alias("own"))
    linked = links.join(passing, "page").groupBy("url").agg(F.sum(F.col("passed") * F.col("own")).alias("more"), F.count(F.lit(1)).alias("n_links"))
    whole = linked.join(pages.select(F.col("page").alias("url"), F.lit(True).alias("fetched")).distinct(), "url", "full")
    whole = whole.select("url", (1 + F.coalesce("more", F.lit(0.0))).alias("score"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("fetched", F.lit(False)).alias("fetched"))
    whole = materialize(whole, f"{out}/scores")
    return whole.withColumn("score", F.col("score") / whole.select(F.sum("score")).scalar())
