"""Jobs over the pipeline's own log files (``log_files``) and logging hosts (``host_env``).

Entries are split and parsed row-locally in the JVM; only zipped rotations pass through a
Python worker to be unpacked. Run numbering needs each file's entries in order, which is one
shuffle by ``file_id`` (a file is bounded by the logger's rotation size); the per-run reports
group by ``(file_id, run)`` on that same partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions import logs as LG
from lakeprep.functions.common import epoch_seconds
from lakeprep.operators.templates import message_groups, shared_template
from lakeprep.operators.temporal import near_in_time
from lakeprep.sources.logs import read_log_entries
from lakeprep.sources.tables import read_table, spread
from lakeprep.workspace import materialize, run_dir

START_MODULE = "jobs.common.logger"
RETENTION_NOW = dt.datetime(2025, 1, 31)
RETENTION_DAYS = 5
PARSED = ["style", "ts", "level", "module", "func", "line", "message", "detail", "parsed"]


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "log_files"))


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log file's entries in order, tracebacks kept with their entry."""
    return read_log_entries(_files(spark, data_dir)).select("file_id", "path", "pos", "n_lines", "text")


def parse_entries(entries: DataFrame) -> DataFrame:
    """Entries with the parsed columns of :func:`lakeprep.functions.logs.parse_entry` added."""
    return entries.withColumn("__p", LG.parse_entry("text")).select(
        *[c for c in entries.columns], *[F.col("__p." + c).alias(c) for c in PARSED])


def _parsed(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return parse_entries(read_log_entries(_files(spark, data_dir), keep))


def parse_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries parsed into typed columns; entries in no known layout kept with parsed false."""
    return _parsed(spark, data_dir).select("file_id", "pos", *PARSED)


def format_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """File- and console-style entries rendered back in both layouts."""
    p = _parsed(spark, data_dir).filter(F.col("style").isin("file", "console"))
    args = [F.col(c) for c in ("ts", "level", "module", "func", "line", "message")]
    return p.select("file_id", "pos", LG.file_line(*args).alias("file_line"),
                    LG.console_line(*args).alias("console_line"))


def _set(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def host_components(hosts: DataFrame) -> DataFrame:
    """(host, app_env, component, log_file) from each host's environment; first rule wins."""
    comp = F.when(_set("spark_mode"), "transformation") \
        .when(_set("airflow_home") | F.coalesce(F.col("hostname").contains("airflow"), F.lit(False)), "orchestration") \
        .when(F.coalesce(F.col("pythonpath").contains("api"), F.lit(False)), "api") \
        .otherwise("ingestion")
    files = {"transformation": "transformation/spark_etl.log", "orchestration": "orchestration/airflow_pipeline.log",
             "api": "api/search_api.log", "ingestion": "ingestion/ingestion_run.log"}
    pairs = []
    for k, v in files.items():
        pairs += [F.lit(k), F.lit(v)]
    return hosts.select("host", "app_env", comp.alias("component")) \
        .withColumn("log_file", F.element_at(F.create_map(*pairs), F.col("component")))


def route_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and level: component, log file and whether console and file sinks accept it."""
    hosts = host_components(read_table(spark, data_dir, "host_env"))
    levels = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), F.lit(i).alias("rank"))
                                 for i, n in enumerate(LG.LEVELS)]))
    info = LG.LEVELS.index("INFO")
    console_min = F.when(F.lower(F.col("app_env")) == "dev", F.lit(0)).otherwise(F.lit(info))
    return hosts.select("host", "app_env", "component", "log_file", levels.alias("l")).select(
        "host", F.col("l.level").alias("level"), "component", "log_file",
        (F.col("l.rank") >= console_min).alias("to_console"), (F.col("l.rank") >= info).alias("to_file"))


def retain_recent_logs(spark: SparkSession, data_dir: str, now: dt.datetime = RETENTION_NOW,
                       days: int = RETENTION_DAYS) -> DataFrame:
    """Parsed entries no older than ``days`` before ``now`` (wall-clock times)."""
    since = F.lit(now).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    return _parsed(spark, data_dir).filter(F.col("parsed") & (F.col("ts") >= since)) \
        .select("file_id", "pos", "ts", "level", "module", "message")


def classify_errors(parsed: DataFrame) -> DataFrame:
    """ERROR and CRITICAL entries with error class, family, and message split from details."""
    errs = parsed.filter(F.col("level").isin(*LG.ERROR_LEVELS))
    text, details = LG.split_details("message")
    cls = LG.error_class("message", "detail")
    return errs.withColumn("error_class", cls).withColumn("family", LG.error_family("error_class")) \
        .withColumn("text", text).withColumn("details", details)


def classify_log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_errors(_parsed(spark, data_dir)).select(
        "file_id", "pos", "level", "error_class", "family", "text", "details")


def with_runs(parsed: DataFrame) -> DataFrame:
    """Add ``is_start`` and ``run``: the count of start-up entries up to each entry of its file."""
    is_start = F.coalesce(F.col("module") == START_MODULE, F.lit(False))
    w = Window.partitionBy("file_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parsed.withColumn("is_start", is_start) \
        .withColumn("run", F.sum(F.col("is_start").cast("bigint")).over(w))


def split_log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_runs(_parsed(spark, data_dir)).select("file_id", "pos", "run", "is_start")


def _contains_blocking(c: Column) -> Column:
    return F.coalesce(c.rlike(LG.BLOCKING_RE), F.lit(False))


def audit_runs(parsed: DataFrame) -> DataFrame:
    """Per (file_id, run): blocking and other errors, first SUCCESS, verdict, time span."""
    r = with_runs(parsed)
    blocking = _contains_blocking(F.col("message")) | _contains_blocking(F.col("detail"))
    is_error = F.col("level").isin(*LG.ERROR_LEVELS)
    return r.groupBy("file_id", "run").agg(
        F.count_if(blocking).alias("n_blocking"),
        F.count_if(is_error & ~blocking).alias("n_other_errors"),
        F.min(F.when(F.col("level") == "SUCCESS", F.col("ts"))).alias("first_success_at"),
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
    ).withColumn("passed", F.col("first_success_at").isNotNull() & (F.col("n_blocking") == 0))


def audit_log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_runs(_parsed(spark, data_dir)).select(
        "file_id", "run", "n_blocking", "n_other_errors", "first_success_at", "passed")


def log_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of every log file with its verdict: SUCCESS seen and no blocking error class
    anywhere in its entries, traceback lines included."""
    r = with_runs(_parsed(spark, data_dir))
    blocking = _contains_blocking(LG.strip_ansi("text"))
    return r.groupBy("file_id", "run").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("level").isin(*LG.ERROR_LEVELS)).alias("n_errors"),
        F.bool_or(F.coalesce(F.col("level") == "SUCCESS", F.lit(False))).alias("has_success"),
        F.bool_or(blocking).alias("blocking"),
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
    ).select("file_id", "run", "n_entries", "n_errors", "has_success", "blocking",
             (F.col("has_success") & ~F.col("blocking")).alias("passed"), "started_at", "ended_at")


def error_trend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified errors per day, family and class, with the files and hosts they came from.

    Distinct counts are taken in stages (per file, then per host), so each shuffle carries
    already-reduced rows and no distinct aggregate has to expand the input.
    """
    e = classify_errors(_parsed(spark, data_dir, keep=["host"])).filter(F.col("ts").isNotNull()) \
        .withColumn("day", F.to_date("ts"))
    keys = ["day", "family", "error_class"]
    per_file = e.groupBy(*keys, "host", "file_id").agg(F.count(F.lit(1)).alias("n"))
    per_host = per_file.groupBy(*keys, "host").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("f"))
    return per_host.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n_errors"), F.sum("f").cast("bigint").alias("n_files"),
        F.count(F.lit(1)).alias("n_hosts"))


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs (numbered 1 and up) per host component: counts, pass rate, mean and longest duration."""
    runs = audit_runs(_parsed(spark, data_dir)).filter(F.col("run") >= 1)
    file_host = _files(spark, data_dir).select("file_id", "host")
    comps = host_components(read_table(spark, data_dir, "host_env")).select("host", "component")
    dur = (F.col("ended_at") - F.col("started_at")).cast("interval second").cast("decimal(20,6)").cast("double")
    r = runs.join(file_host, "file_id").join(comps, "host").withColumn("seconds", dur)
    longest = F.min(F.when(F.col("seconds").isNotNull(),
                           F.struct((-F.col("seconds")).alias("neg"), "file_id", "run")))
    return r.groupBy("component").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if("passed").alias("n_passed"),
        F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds"),
        longest.alias("l")).select("component", "n_runs", "n_passed", "mean_seconds", "max_seconds",
                                   F.col("l.file_id").alias("longest_file_id"), F.col("l.run").alias("longest_run"))


def log_volume_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed entries per host, level and day, with multi-line entries and files counted."""
    p = _parsed(spark, data_dir, keep=["host"]).filter("parsed").withColumn("day", F.to_date("ts"))
    per_file = p.groupBy("host", "level", "day", "file_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("detail").alias("m"))
    return per_file.groupBy("host", "level", "day").agg(
        F.sum("n").cast("bigint").alias("n_entries"), F.sum("m").cast("bigint").alias("n_multiline"),
        F.count(F.lit(1)).alias("n_files"))


INCIDENT_GAP = "30 minutes"


def error_incidents(errors: DataFrame) -> DataFrame:
    """Each host's errors, grouped where at most half an hour lies between one and the next.

    Errors in the same half hour of the clock always belong together. They are counted by half hour
    first, so only half hours are put in order, however many errors a host has.
    """
    part = F.window("ts", INCIDENT_GAP)["start"].alias("part")
    counted = errors.filter("ts is not null").groupBy("host", part, "file_id", "error_class").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    w = Window.partitionBy("host").orderBy("part")
    parts = counted.groupBy("host", "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    new = F.coalesce(F.col("first") > F.lag("last").over(w) + F.expr(f"interval {INCIDENT_GAP}"), F.lit(True))
    parts = parts.withColumn("new", new.cast("int")).select(
        F.col("host").alias("h"), F.col("part").alias("p"), F.sum("new").over(w).alias("incident"))
    joined = counted.join(parts, F.col("host").eqNullSafe(F.col("h")) & (F.col("part") == F.col("p")))
    return joined.groupBy("host", "incident").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_errors"),
        F.count_distinct("file_id").alias("n_files"), F.array_sort(F.collect_set("error_class")).alias("error_classes")).drop("incident")


def group_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of every host: when they began and ended, and which errors they hold."""
    return error_incidents(classify_errors(_parsed(spark, data_dir, keep=["host"])))


def errors_near_failures(fetches: DataFrame, errors: DataFrame, seconds: int = 600) -> DataFrame:
    """Each failed fetch beside the classified errors that were logged within ``seconds`` of it; one row of nulls where there are none."""
    failed = fetches.filter(~F.col("http_status").eqNullSafe(F.lit(200))).select("fetch_id", "fetched_at", F.col("error_class").alias("fetch_error"))
    near = near_in_time(failed, errors.select("file_id", "pos", "host", "error_class", "ts"), time="fetched_at", happened="ts", seconds=seconds)
    after = (epoch_seconds(F.col("ts")) - epoch_seconds(F.col("fetched_at"))).cast("double")
    same = F.when(F.col("file_id").isNotNull(), F.coalesce(F.col("error_class") == F.col("fetch_error"), F.lit(False)))
    return near.select("fetch_id", "file_id", "pos", "host", "error_class", after.alias("seconds_after"), same.alias("same_class"))


def explain_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed fetch with the errors that any host logged within ten minutes of it, to trace it to its cause."""
    return errors_near_failures(read_table(spark, data_dir, "fetched_objects"), classify_errors(_parsed(spark, data_dir, ["host"])))


def error_templates(errors: DataFrame) -> DataFrame:
    """Classified errors grouped by the fixed part of their message: what the messages share, and which classes they have."""
    errors = errors.select(F.coalesce("text", F.lit("")).alias("text"), "error_class", "ts")
    counted = materialize(errors.groupBy("text").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("error_class").isNull()).alias("unclassified"), F.collect_set("error_class").alias("classes"),
        F.min("ts").alias("first"), F.max("ts").alias("last")), run_dir(errors.sparkSession, "error_texts"))
    grouped = materialize(message_groups(counted), run_dir(errors.sparkSession, "error_groups"))
    reported = counted.join(grouped.select("text", "group"), "text").groupBy("group").agg(
        F.min("text").alias("example"), F.count(F.lit(1)).alias("n_texts"), F.sum("n").alias("n_errors"), F.sum("unclassified").alias("n_unclassified"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("classes")))).alias("error_classes"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    return reported.join(shared_template(grouped), "group", "left").select(
        "example", F.coalesce("template", F.lit("")).alias("template"), "n_texts", "n_errors", "n_unclassified", "error_classes", "first_seen", "last_seen")


def group_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of all log files by the fixed part of their message, so that those without a class can be placed."""
    return error_templates(classify_errors(_parsed(spark, data_dir)))
