"""Streams that tell what did not happen: feeds that fell silent, and failed fetches whose site came back or did not."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lakeprep.functions.common import epoch_seconds, url_host
from lakeprep.operators.temporal import latest_before
from lakeprep.shipping import ship_by_value
from lakeprep.streaming.jobs import EPOCH, ROCKSDB, parquet_stream, read_sink, run_available, write_batch
from lakeprep.workspace import materialize, session_settings

# --------------------------------------------------------------------------- silent feeds

ALERTS_SCHEMA = "source string, path_faculty string, silent_since timestamp_ntz, last_file string, alert_at timestamp_ntz"


class _Silence(StatefulProcessor):
    """Keeps each feed's last delivery, with a timer for when it will have been silent too long."""

    def __init__(self, patience: int) -> None:
        self.patience = patience

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "second long, file string, alerted boolean")

    def _alert(self, key: tuple, second: int, file: str) -> Row:
        return Row(source=key[0], path_faculty=key[1], second=second, last_file=file)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = self.last.get()
        second, file, alerted = before or (None, None, False)
        for at, name in sorted({(row.second, row.drop_file) for row in rows}):
            if second is not None and at - second > self.patience and not alerted:
                yield self._alert(key, second, file)
            if second is None or at > second:
                second, file, alerted = at, name, False
            elif at == second:
                file = max(file, name)
        if before and before[0] != second:
            self.handle.deleteTimer(self._due(before[0]))
        self.last.update((second, file, alerted))
        if not alerted:
            self.handle.registerTimer(self._due(second))

    def _due(self, second: int) -> int:
        return (second + self.patience) * 1000

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        second, file, alerted = self.last.get()
        if not alerted and self._due(second) == expiredTimerInfo.getExpiryTimeInMs():
            self.last.update((second, file, True))
            yield self._alert(key, second, file)


def silent_feeds(spark: SparkSession, root: str, sink: str, checkpoint: str, hours: int = 24, files_per_batch: int | None = None) -> None:
    """Write an alert for each feed that delivers nothing for over ``hours`` while others go on.

    Input: Parquet files of deliveries (source, path_faculty, drop_file, delivered_at) below ``root``, in order of time. The latest
    delivery of any feed is the stream's clock, so a feed is reported while it is silent. Each silence is reported once.
    """
    rows = parquet_stream(spark, root, "source string, path_faculty string, drop_file string, delivered_at timestamp_ntz", files_per_batch)
    second = F.floor(epoch_seconds(F.col("delivered_at"))).cast("long")
    # A second's delay, since a delivery at the watermark itself would count as too late.
    timed = rows.withColumn("second", second).withColumn("clock", F.timestamp_seconds("second")).withWatermark("clock", "1 second")
    alerts = timed.groupBy("source", "path_faculty").transformWithState(
        _Silence(hours * 3600), "source string, path_faculty string, second long, last_file string", "append", "eventTime")
    since = F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("second"))
    found = alerts.select("source", "path_faculty", since.alias("silent_since"), "last_file", (since + F.make_dt_interval(hours=F.lit(hours))).alias("alert_at"))
    with session_settings(spark, streaming__stateStore__providerClass=ROCKSDB):
        run_available(found, lambda df, i: write_batch(df, sink, i), checkpoint)


# --------------------------------------------------------------------------- recovery of failed fetches

RECOVERY_SCHEMA = ("fetch_id bigint, source_url string, fetched_at timestamp_ntz, site string, url_fetch_id bigint, site_fetch_id bigint, "
                   "site_back_at timestamp_ntz")


def _first_after(failed: DataFrame, answered: DataFrame, key: str) -> DataFrame:
    """``failed`` with a struct ``latest``: the first fetch of ``answered`` after each that has the same ``key``."""

    def turned(df: DataFrame) -> DataFrame:
        # With time and order turned round, the first one after is the latest before.
        start = F.lit(EPOCH).cast("timestamp_ntz")
        return df.withColumn("turned_time", start - (F.col("fetched_at") - start)).withColumn("turned_id", -F.col("fetch_id"))

    found = latest_before(turned(failed), turned(answered), key=key, time="turned_time", changed="turned_time", order=["turned_id"],
                          own_order=["turned_id"], values=["fetch_id", "fetched_at"])
    return found.drop("turned_time", "turned_id")


def fetch_recovery(spark: SparkSession, root: str, schema: str, sink: str, checkpoint: str, hours: int = 24,
                   files_per_batch: int | None = None) -> None:
    """Write for each failed fetch which fetch first succeeded after it, of the same URL and of the same site, within ``hours``.

    Input: Parquet files of fetch results below ``root``, in order of time. A failure is over when its URL answers or when its
    time runs out. A batch writes the failures that it ends, and apart from them those still open, which are all that the next
    batch needs to know. A batch that is run again reads what the one before it left, so a restart changes nothing.
    """
    rows = parquet_stream(spark, root, schema, files_per_batch)
    limit = F.make_dt_interval(hours=F.lit(hours))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
        fetches = materialize(batch.select("fetch_id", "source_url", "fetched_at", url_host("source_url").alias("site"), ok.alias("ok"),
                                           F.col("content").isNotNull().alias("has_content")), f"{checkpoint}/fetches/{batch_id}")
        answered, failed = fetches.filter("ok and has_content"), fetches.filter("not ok").drop("ok", "has_content")
        clock = fetches.agg(F.max("fetched_at")).first()[0]
        if batch_id:
            before = batch.sparkSession.read.schema(RECOVERY_SCHEMA + ", over boolean").parquet(f"{sink}/batch_id={batch_id - 1}")
            failed = failed.unionByName(before.filter("not over").drop("over"), allowMissingColumns=True)
        else:
            failed = failed.unionByName(batch.sparkSession.createDataFrame([], RECOVERY_SCHEMA), allowMissingColumns=True)

        def within(value: str) -> Column:
            return F.when(F.col("latest.fetched_at") - F.col("fetched_at") <= limit, F.col(f"latest.{value}"))

        told = _first_after(failed, answered, "source_url").withColumn("url_fetch_id", within("fetch_id")).drop("latest")
        told = _first_after(told, answered, "site").withColumn("site_back_at", F.coalesce("site_back_at", within("fetched_at"))) \
            .withColumn("site_fetch_id", F.coalesce("site_fetch_id", within("fetch_id"))).drop("latest")
        late = F.coalesce(F.lit(clock).cast("timestamp_ntz") - F.col("fetched_at") > limit, F.lit(False))
        told.withColumn("over", F.col("url_fetch_id").isNotNull() | late).write.mode("overwrite").partitionBy("over").parquet(f"{sink}/batch_id={batch_id}")

    run_available(rows, on_batch, checkpoint)


def all_failures(spark: SparkSession, sink: str) -> DataFrame:
    """Failures that :func:`fetch_recovery` has reported, and those that it still waits for, with what is known of them."""
    told = read_sink(spark, sink, RECOVERY_SCHEMA + ", over boolean")
    newest = told.agg(F.max("batch_id")).first()[0]
    return told.filter(F.col("over") | (F.col("batch_id") == newest)).drop("batch_id", "over")


ship_by_value(__name__)
