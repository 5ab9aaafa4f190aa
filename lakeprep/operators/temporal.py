"""Joins of two tables by time: what held at a moment, and what happened near it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.common import epoch_seconds


def _hours(time: Column) -> Column:
    return F.floor(epoch_seconds(time) / 3600).cast("long")


def latest_before(rows: DataFrame, changes: DataFrame, *, key: str, time: str, changed: str, order: list[str], values: list[str],
                  name: str = "latest", own_order: list[str] | None = None, most_rows: int = 4_000_000) -> DataFrame:
    """``rows`` with a struct ``name``: the key's latest change at or before each row's time, or null.

    ``changes`` has the same ``key``; of several at one time the greatest by ``order`` counts. With ``own_order``, columns of ``rows`` that
    compare with ``order``, a change at a row's very time counts only if it comes before the row in that order. ``name`` holds ``changed`` and ``values``.
    Rows without a key or a time have no change. Both tables are read twice, so they should be written results.

    Rows and changes are merged in order of time, key by key, with one sort. A key with over ``most_rows`` of them is cut into
    slices of whole hours, and each slice begins with the last change of those before it, so one busy key takes many tasks.
    """
    at, own = F.col("__time"), F.col("__key")
    change = changes.select(F.col(key).alias("__key"), F.col(changed).alias("__time"), F.struct(*order).alias("__order"),
                            F.struct(changed, *values).alias("__change")).filter(own.isNotNull() & at.isNotNull())
    asked = rows.select(F.col(key).alias("__key"), F.col(time).alias("__time"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("__row"),
                        *([F.struct(*own_order).alias("__order")] if own_order else []))

    spans = asked.select("__key", "__time").unionAll(change.select("__key", "__time")).groupBy("__key").agg(
        F.count(F.lit(1)).alias("number"), F.min(_hours(at)).alias("first"), F.max(_hours(at)).alias("last"))
    width = F.greatest(F.lit(1), F.floor((F.col("last") - F.col("first") + 1) / F.ceil(F.col("number") / most_rows)))
    # There are at most as many such keys as tasks' worth of rows.
    busy = F.broadcast(spans.filter((F.col("number") > most_rows) & own.isNotNull()).select("__key", "first", width.alias("width"), "last"))

    def sliced(df: DataFrame) -> DataFrame:
        place = F.floor((_hours(at) - F.col("first")) / F.col("width"))
        return df.join(busy, "__key", "left").withColumn("__slice", F.coalesce(place, F.lit(0)))

    change = sliced(change)
    ends = change.filter("width is not null").groupBy("__key", "__slice", "first", "width", "last").agg(
        F.max(F.struct("__time", "__order", "__change")).alias("end"))
    until = F.coalesce(F.lead("__slice").over(Window.partitionBy("__key").orderBy("__slice")), F.floor((F.col("last") - F.col("first")) / F.col("width")))
    later = F.when(F.col("until") > F.col("__slice"), F.sequence(F.col("__slice") + 1, F.col("until")))
    carried = ends.withColumn("until", until).select("__key", F.explode(later).alias("__slice"), F.lit(None).cast(change.schema["__time"].dataType).alias("__time"),
                          F.col("end.__order").alias("__order"), F.col("end.__change").alias("__change"))

    columns = ["__key", "__slice", "__time", "__order", "__change"]
    both = change.select(columns).unionByName(carried).unionByName(
        # Rows without a key are dealt out by time.
        sliced(asked).withColumn("__slice", F.when(own.isNull(), F.pmod(F.hash("__time", "__row"), F.lit(1000))).otherwise(F.col("__slice")))
        .select("__key", "__slice", *[c for c in asked.columns if c != "__key"]), allowMissingColumns=True)
    is_row = F.col("__row").isNotNull()
    ties = [F.when(F.col("__time").isNotNull(), F.col("__order")), ~is_row] if own_order else [is_row, "__order"]
    earlier = Window.partitionBy("__key", "__slice").orderBy(F.asc_nulls_first("__time"), *ties) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("__change", F.last("__change", ignorenulls=True).over(earlier)).filter("__row is not null")
    return found.select("__row.*", F.when(own.isNotNull() & at.isNotNull(), F.col("__change")).alias(name))


def near_in_time(rows: DataFrame, events: DataFrame, *, time: str, happened: str, seconds: int) -> DataFrame:
    """Each of ``rows`` beside every event at most ``seconds`` before or after it, limits included; rows without one have nulls.

    Their columns must differ. Time is cut into bins of twice the distance. An event is entered in the one or two bins that it
    reaches and a row only in its own, so each pair meets once, by an equality join.
    """
    moment = epoch_seconds(F.col(happened))

    def place(second: Column) -> Column:
        return F.floor(second / (2 * seconds)).cast("long")

    reached = F.sequence(place(moment - seconds), place(moment + seconds))
    entered = events.filter(F.col(happened).isNotNull()).withColumn("__bin", F.explode(reached))
    asked = rows.withColumn("__own", place(epoch_seconds(F.col(time))))
    near = F.abs(moment - epoch_seconds(F.col(time))) <= seconds
    return asked.join(entered, (F.col("__own") == F.col("__bin")) & near, "left").drop("__own", "__bin")
