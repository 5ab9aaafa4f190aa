"""Groups of messages that differ only in some of their words.

Two texts are alike when they have as many words and the same word at two thirds of the places or more; groups are what
likeness connects. A word that only one text has at a place matches no other text there, so it is marked. Texts that are
equal but for marked places have the same form, and a form stands for all its texts: with few marks they are
all alike, and with too many none is like any other text. What is left are as many forms as there are combinations of words that recur.

Forms that are alike have at least one of a few stretches of places in common, so only forms that share a stretch are compared. A
stretch that very many share is dealt out in pairs of slices, and each task reports only enough links to connect what it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.components import connected_components
from lakeprep.shipping import ship_by_value
from lakeprep.workspace import materialize, run_dir

_SLICE = 1024


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?U)\S+"), 0)


def _linked(forms: pa.Table) -> pa.Table:
    """(a, b): each form and the first of those that likeness connects it with here."""
    ids = forms["form"].to_numpy()
    ids, first = np.unique(ids, return_index=True)
    codes = forms["codes"].combine_chunks().flatten().to_numpy().reshape(len(forms), -1)[first]
    # A marked place is 0 and matches nothing.
    codes = np.where(codes == 0, -1 - np.arange(len(codes))[:, None], codes)
    least, left, edges = -(-2 * codes.shape[1] // 3), np.arange(len(ids)), []
    while len(left):
        start, waiting, left = left[0], [left[0]], left[1:]
        while waiting and len(left):
            near = (codes[left] == codes[waiting.pop()]).sum(axis=1) >= least
            waiting += left[near].tolist()
            edges += [(ids[start], ids[i]) for i in left[near].tolist()]
            left = left[~near]
    a, b = zip(*edges, strict=True) if edges else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def message_groups(texts: DataFrame, text: str = "text") -> DataFrame:
    """(text, words, group) of every different text; ``group`` is a number. A null text is empty."""
    spark = texts.sparkSession
    out = run_dir(spark, "message_groups")
    own = texts.select(F.coalesce(text, F.lit("")).alias("text")).distinct().select("text", words_of(F.col("text")).alias("words"))
    own = materialize(own.withColumn("id", F.monotonically_increasing_id()), f"{out}/texts")
    size, marks = F.size("words").alias("size"), F.size(F.filter("codes", lambda c: c == 0))
    placed = own.select("id", size, F.posexplode("words").alias("place", "word"))
    # Words that several texts have at a place keep a code there.
    recurring = placed.groupBy("size", "place", "word").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    coded = placed.join(recurring, ["size", "place", "word"]).groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("place", F.xxhash64("word").alias("code")))).alias("known"))
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1)).otherwise(F.array())
    forms = own.join(coded, "id", "left").select("id", "text", "words", F.transform(places, lambda p: F.coalesce(F.try_element_at("known", p), F.lit(0))).alias("codes"))
    alone = marks > F.floor(F.size("codes") / 3)
    # A form's number is that of one of its texts.
    forms = materialize(forms.withColumn("alone", alone), f"{out}/coded")
    numbers = materialize(forms.filter("not alone").groupBy("codes").agg(F.min("id").alias("form")), f"{out}/forms")

    pieces = F.floor(F.size("codes") / 3) + 1
    stretches = numbers.filter(F.size("codes") > 0).select("form", "codes", pieces.alias("pieces"), F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("piece"))
    begin, end = (F.floor((F.col("piece") + i) * F.size("codes") / F.col("pieces")).cast("int") for i in (0, 1))
    stretches = stretches.withColumn("part", F.slice("codes", begin + 1, end - begin)).filter(~F.array_contains("part", 0))
    stretches = stretches.select("form", "codes", F.xxhash64(F.size("codes"), "piece", "part").alias("stretch"))
    counts = stretches.groupBy("stretch").agg(F.ceil(F.count(F.lit(1)) / _SLICE).alias("slices"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    dealt = stretches.join(counts, "stretch").withColumn("own", F.pmod(F.xxhash64("form"), F.col("slices")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    pairs = dealt.select("form", "codes", "stretch", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    links = pairs.groupBy("stretch", "x", "y").applyInArrow(lambda table: _linked(table.select(["form", "codes"])), "a long, b long")
    groups = connected_components(links)
    found = forms.join(numbers, "codes", "left").join(groups.withColumnRenamed("v", "form"), "form", "left")
    return found.select("text", "words", F.when(F.col("alone"), F.col("id")).otherwise(F.coalesce("component", "form")).alias("group"))


def shared_template(grouped: DataFrame) -> DataFrame:
    """(group, template): the words that all texts of a group have at a place, and ``*`` elsewhere."""
    at = grouped.select("group", F.posexplode("words").alias("place", "word")).groupBy("group", "place").agg(F.min("word").alias("low"), F.max("word").alias("high"))
    word = F.struct("place", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise("*").alias("word"))
    return at.groupBy("group").agg(F.array_join(F.transform(F.sort_array(F.collect_list(word)), lambda w: w["word"]), " ").alias("template"))


ship_by_value(__name__)
