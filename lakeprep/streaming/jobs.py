"""Restartable incremental jobs on Structured Streaming.

Each job reads a folder as a file stream, so the checkpoint's log of files seen makes every file
count once: a restart on the same checkpoint reads only files not seen before, and a file
rewritten in place is not read again. Runs use ``trigger(availableNow=True)``: process what is
there, in as many micro-batches as the source limits allow, then stop, like a scheduled job.

Sinks are written per micro-batch under ``<sink>/batch_id=<n>`` with overwrite. Spark replays a
batch after a failure with exactly the same input, so a replay rewrites the same files and
nothing is appended twice. :func:`read_sink` reads every batch written so far.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.operators import changes as CH
from lakeprep.operators import contracts as C
from lakeprep.plans import logs as LOGS
from lakeprep.sinks.objects import original_key
from lakeprep.workspace import session_settings

BatchFn = Callable[[DataFrame, int], None]


def run_available(stream: DataFrame, on_batch: BatchFn, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then return."""
    q = (stream.writeStream.foreachBatch(on_batch).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def parquet_stream(spark: SparkSession, root: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """Parquet files as they arrive below ``root``; all that wait make one batch unless ``files_per_batch`` is given."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(root)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Every batch written to ``sink`` (with its ``batch_id``); empty with ``schema`` if none yet."""
    try:
        return spark.read.parquet(sink)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema + ", batch_id int")


def read_merged(spark: SparkSession, sink: str, schema: str, until: int | None = None) -> DataFrame:
    """The last merge of a sink's batches, which lies beside it, and the batches after that one; up to the batch ``until``."""
    rows, merged = (read_sink(spark, place, schema) for place in (sink, f"{sink}_merged"))
    if until is not None:
        rows, merged = (df.filter(F.col("batch_id") <= until) for df in (rows, merged))
    newest = merged.agg(F.max("batch_id")).first()[0]
    return rows if newest is None else merged.filter(F.col("batch_id") == newest).unionByName(rows.filter(F.col("batch_id") > newest))


def relative_path(path_col: str, root: str):
    """Path of a streamed file below ``root`` (URI scheme and root stripped)."""
    base = root.split("://", 1)[-1].strip("/")
    rel = F.expr(f"substr({path_col}, instr({path_col}, '{base}') + {len(base) + 1})")
    return original_key(F.regexp_replace(rel, "^/+", ""))


# --------------------------------------------------------------------------- feed drops

DROP_SCHEMA = ("drop_file string, line_no bigint, payload string, "
               "violations array<struct<field:string,reason:string>>, is_valid boolean")


def drop_lines(files: DataFrame, root: str) -> DataFrame:
    """(drop_file, line_no, payload) of whole-text JSON Lines files (``value``, ``path``)."""
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return files.select(relative_path("path", root).alias("drop_file"), F.posexplode(lines).alias("pos", "payload"))\
        .select("drop_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "payload")


def validate_new_drops(spark: SparkSession, root: str, contract: C.Contract, sink: str, quarantine: str,
                       checkpoint: str, files_per_batch: int | None = None) -> None:
    """Validate every JSON Lines drop file below ``root`` not seen before.

    Appends (drop_file, line_no, payload, violations, is_valid) to ``sink`` and the invalid rows,
    payload kept, to ``quarantine``. A drop file is read whole (it is one delivery of a few
    hundred lines), which numbers its lines without a shuffle.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(root).select("value", F.col("_metadata.file_path").alias("path"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        validated = C.validate(drop_lines(batch, root), contract).select(
            "drop_file", "line_no", "payload", "violations", "is_valid")
        write_batch(validated, sink, batch_id)
        stored = batch.sparkSession.read.parquet(f"{sink}/batch_id={batch_id}")
        write_batch(stored.filter(~F.col("is_valid")), quarantine, batch_id)

    run_available(files, on_batch, checkpoint)


# --------------------------------------------------------------------------- feed quality windows

def feed_quality_windows(spark: SparkSession, root: str, schema: str, contract: C.Contract, sink: str,
                         checkpoint: str, lateness: str = "1 day", window: str = "1 hour",
                         files_per_batch: int | None = None) -> None:
    """Valid and invalid records per hour of receipt and source, with a watermark on receipt time.

    Input: Parquet files of feed rows below ``root``, one delivery per file. The watermark moves with each
    delivery, in order of arrival, however many of them a batch takes: a row is dropped as too late when its window ends
    at or before the newest receipt of all earlier deliveries less ``lateness``. A window is written once, when the
    watermark has closed it. Open windows are kept in the checkpoint after each batch; :func:`all_windows` adds them.
    """
    late = F.expr(f"interval {lateness}")
    rows = parquet_stream(spark, root, schema, files_per_batch).select(
        "source", "received_at", "payload", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("delivery"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = C.validate(batch, contract).groupBy("delivery", F.window("received_at", window).alias("window"), "source").agg(
            F.count(F.lit(1)).alias("n_records"), F.count_if("is_valid").alias("n_valid"), F.max("received_at").alias("newest")).persist()
        held = read_sink(batch.sparkSession, f"{checkpoint}/windows", OPEN_WINDOWS_SCHEMA).filter(F.col("batch_id") == batch_id - 1)
        before, now = (F.lit(t and str(t)).cast("timestamp_ntz") for t in (df.agg(F.max("newest")).first()[0] for df in (held, held.select("newest").union(counts.select("newest")))))
        earlier = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
        deliveries = counts.groupBy("delivery").agg(F.max("newest").alias("newest")) \
            .select("delivery", F.greatest(F.max("newest").over(earlier), before).alias("earlier"))
        in_time = counts.join(deliveries, "delivery").filter(F.col("earlier").isNull() | (F.col("window.end") > F.col("earlier") - late))
        totals = in_time.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "source", "n_records", "n_valid") \
            .unionByName(held.drop("newest", "batch_id")).groupBy("window_start", "window_end", "source") \
            .agg(F.sum("n_records").alias("n_records"), F.sum("n_valid").alias("n_valid"))
        closed = F.col("window_end") <= now - late
        write_batch(totals.filter(closed).drop("window_end"), sink, batch_id)
        write_batch(totals.filter(~closed).withColumn("newest", now), f"{checkpoint}/windows", batch_id)
        counts.unpersist()

    with session_settings(spark, shuffle__partitions=STATE_PARTITIONS):
        run_available(rows, on_batch, checkpoint)


EPOCH = datetime(1970, 1, 1)
#: Counts by hour, day, source or faculty are few at any size of the input, and each partition of them costs time in every batch.
STATE_PARTITIONS = "4"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
WINDOWS_SCHEMA = "window_start timestamp_ntz, source string, n_records bigint, n_valid bigint"
OPEN_WINDOWS_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, source string, n_records bigint, n_valid bigint, newest timestamp_ntz"


def all_windows(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """Windows that :func:`feed_quality_windows` has closed, and those that its checkpoint still holds open."""
    closed, held = read_sink(spark, sink, WINDOWS_SCHEMA), read_sink(spark, f"{checkpoint}/windows", OPEN_WINDOWS_SCHEMA)
    last = held.agg(F.max("batch_id")).first()[0]
    still_open = held.filter(F.col("batch_id") == F.lit(last)).select("window_start", "source", "n_records", "n_valid")
    return closed.drop("batch_id").unionByName(still_open)


def latest_windows(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last written version of every key of an update-mode sink."""
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))\
        .select(*keys, *[F.col("v." + c).alias(c) for c in values])


# --------------------------------------------------------------------------- fetch outcomes

def fetch_outcomes(spark: SparkSession, root: str, schema: str, sink: str, checkpoint: str,
                   files_per_batch: int | None = None) -> None:
    """Running fetch outcome counts per faculty and day over Parquet files of fetch results.

    A stateful streaming aggregation: counts live in the checkpoint's state store, and each
    batch writes the keys it updated.
    """
    rows = parquet_stream(spark, root, schema, files_per_batch)
    ok = F.col("http_status") == 200
    fac = F.lower(F.trim("faculty"))
    counts = rows.groupBy(F.when(fac != "", fac).alias("faculty"), F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_fetched"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(F.col("http_status").isNotNull() & ~ok).alias("n_http_error"),
        F.count_if(F.col("http_status").isNull()).alias("n_no_response"),
        F.coalesce(F.sum(F.when(ok, F.octet_length("content"))), F.lit(0)).cast("bigint").alias("n_bytes"))
    with session_settings(spark, shuffle__partitions=STATE_PARTITIONS):
        run_available(counts, lambda df, i: write_batch(df, sink, i), checkpoint, output_mode="update")


# --------------------------------------------------------------------------- log errors

#: Log files lie in many folders. Spark lists each in a task of its own unless told to list several in one.
LISTING = {"sources__parallelPartitionDiscovery__parallelism": "32"}


def log_error_counts(spark: SparkSession, root: str, schema: str, sink: str, checkpoint: str,
                     files_per_batch: int | None = None) -> None:
    """Per-batch error counts per (host, family) over Parquet files of log files as they arrive.

    Every log file arrives in exactly one batch, so per-batch counts of entries and of distinct
    files add up across batches (see :func:`total_log_errors`).
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        from lakeprep.sources.logs import read_log_entries
        parsed = LOGS.parse_entries(read_log_entries(batch, keep=["host"]))
        errs = LOGS.classify_errors(parsed)
        counts = errs.groupBy("host", "family").agg(
            F.count(F.lit(1)).alias("n_errors"), F.count_distinct("file_id").alias("n_files"),
            F.max("ts").alias("last_error_at"))
        write_batch(counts, sink, batch_id)

    with session_settings(spark, **LISTING):
        run_available(parquet_stream(spark, root, schema, files_per_batch), on_batch, checkpoint)


def total_log_errors(batches: DataFrame) -> DataFrame:
    return batches.groupBy("host", "family").agg(
        F.sum("n_errors").cast("bigint").alias("n_errors"), F.sum("n_files").cast("bigint").alias("n_files"),
        F.max("last_error_at").alias("last_error_at"))


# --------------------------------------------------------------------------- new log files

def parse_new_log_files(spark: SparkSession, root: str, file_ids: DataFrame, sink: str, checkpoint: str) -> None:
    """Parse every log file below ``root`` not seen before.

    ``file_ids`` maps a file's path below ``root`` (``stored_path``) to its ``file_id`` and
    logical ``path``.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        from lakeprep.sources.logs import read_log_entries
        named = batch.join(file_ids, "stored_path")
        parsed = LOGS.parse_entries(read_log_entries(named))
        write_batch(parsed.select("file_id", "path", "pos", "style", "ts", "level", "module", "message", "parsed"),
                    sink, batch_id)

    with session_settings(spark, **LISTING):
        files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                 .option("recursiveFileLookup", "true").load(root)
                 .select(relative_path("path", root).alias("stored_path"), "content"))
        run_available(files, on_batch, checkpoint)


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


# --------------------------------------------------------------------------- students table

def upsert_commits(spark: SparkSession, root: str, schema: str, target: str, checkpoint: str,
                   files_per_batch: int | None = None, merge_every: int = 50) -> None:
    """Take up change files as they arrive: each batch adds its winning change per student, deletes included.

    The table is the latest change of each student over all batches (:func:`latest_students`), so a
    commit that arrives late never replaces a newer one, and a replayed batch changes nothing. Every ``merge_every``
    batches, what they hold is merged, so that readers never meet more parts than that.
    """
    rows = parquet_stream(spark, root, schema, files_per_batch)

    def winners(changes: DataFrame) -> DataFrame:
        return CH.latest_per_key(changes, [CH.KEY], CH.ORDER, ["op", *CH.VALUES])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(winners(CH.valid_changes(batch)), target, batch_id)
        if (batch_id + 1) % merge_every == 0:
            write_batch(winners(read_merged(batch.sparkSession, target, WINNERS_SCHEMA, batch_id)), f"{target}_merged", batch_id)

    run_available(rows, on_batch, checkpoint)


WINNERS_SCHEMA = ("student_id bigint, commit_id bigint, changed_at timestamp_ntz, change_id bigint, op string, "
                  "faculty string, program string, status string, grade double, enrolled_on date")


def latest_students(spark: SparkSession, target: str) -> DataFrame:
    """The students table that :func:`upsert_commits` has built so far."""
    return CH.snapshot_as_of(read_merged(spark, target, WINNERS_SCHEMA)).select(*CH.STATE_COLUMNS)
