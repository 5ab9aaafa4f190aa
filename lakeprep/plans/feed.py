"""Jobs over the student API feed (``api_payloads``) checked against the ``students`` contract.

Each job takes ``(spark, data_dir)``, reads the lake's tables below ``data_dir`` and returns a
DataFrame. Validation is one JVM pass per record; reports are partially aggregated group-bys,
so the registrar test account (a tenth of all records) never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.common import monday_of, norm_faculty
from lakeprep.operators import contracts as C
from lakeprep.operators.distinct import distinct_in_every_grouping
from lakeprep.operators.tables import publish_table
from lakeprep.sources.tables import read_table, spread
from lakeprep.workspace import materialize, run_dir, table_name

FEED_COLUMNS = ["drop_file", "line_no", "faculty", "source", "received_at", "payload"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "api_payloads").select(*FEED_COLUMNS))


def students_contract(spark: SparkSession, data_dir: str) -> C.Contract:
    return C.load_contract(read_table(spark, data_dir, "schema_contracts"), "students")


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records that meet the students contract, with its fields' values in columns named ``c_`` and the field."""
    return C.validate(_feed(spark, data_dir), students_contract(spark, data_dir), with_values=True).filter("is_valid")


def split_accepted_quarantined(validated: DataFrame, contract: C.Contract, out_dir: str,
                               keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Write accepted records as a typed table and quarantined ones with payload and violations.

    ``validated`` must come from :func:`validate` with ``with_values=True``. Returns the two
    tables as read back, so accepted plus quarantined can be checked against the input.
    """
    spark = validated.sparkSession
    typed = [F.col("c_" + f.name).alias(f.name) for f in contract.fields]
    validated.filter("is_valid").select(*keep, *typed).write.mode("overwrite").parquet(f"{out_dir}/accepted")
    validated.filter(~F.col("is_valid")).select(*keep, "payload", "violations") \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantined")
    return spark.read.parquet(f"{out_dir}/accepted"), spark.read.parquet(f"{out_dir}/quarantined")


def student_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per faculty: records meeting the students contract and why the others fail.

    Validates once, stores the validated records, writes the accepted (typed) and quarantined
    (payload and violations kept) tables from that store, and reports per normalised faculty.
    """
    contract = students_contract(spark, data_dir)
    out = run_dir(spark, "student_feed_check")
    validated = C.validate(_feed(spark, data_dir), contract, with_values=True) \
        .withColumn("faculty", norm_faculty("faculty"))
    stored = materialize(validated, f"{out}/validated")
    split_accepted_quarantined(stored, contract, out, ["drop_file", "line_no", "faculty", "source", "received_at"])
    report = C.violation_counts(stored, ["faculty"])
    return report.withColumn("passed", F.col("n_valid") == F.col("n_records"))


def conform_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed payloads projected onto the students contract's names and types."""
    contract = students_contract(spark, data_dir)
    feed = _feed(spark, data_dir).withColumn("faculty", norm_faculty("faculty"))
    return C.conform(feed, contract, keep=["drop_file", "line_no", "faculty", "source"])


def validate_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed record with its violations and validity flag; input columns unchanged.

    Accepted and quarantined records are written apart, as the partitions ``is_valid=true`` and
    ``is_valid=false`` of one table, in one pass.
    """
    checked = C.validate(_feed(spark, data_dir), students_contract(spark, data_dir))
    out = run_dir(spark, "validate_student_records")
    checked.write.partitionBy("is_valid").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select(*checked.columns)


def feed_quality_report(spark: SparkSession, data_dir: str, max_bad_ratio: float = 0.02,
                        enforce: bool = False) -> DataFrame:
    """Violation counts per feed source with a pass flag against ``max_bad_ratio``.

    With ``enforce`` the job raises :class:`QualityGateError` when any source fails.
    """
    contract = students_contract(spark, data_dir)
    report = C.quality_report(C.validate(_feed(spark, data_dir), contract), ["source"], max_bad_ratio)
    return C.enforce(report, ["source"]) if enforce else report


def find_type_corruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed value present and non-null but invalid for its contract type."""
    contract = students_contract(spark, data_dir)
    return C.find_type_corruption(_feed(spark, data_dir), contract, ["drop_file", "line_no"])


def profile_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields per feed source with JSON type and record counts."""
    return C.profile_schema(_feed(spark, data_dir), ["source"])


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields added, missing, renamed and retyped against the students contract, per source."""
    contract = students_contract(spark, data_dir)
    return C.detect_drift(_feed(spark, data_dir), contract, ["source"])


def weekly_drift_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift per source and week of receipt, with the first record showing each change."""
    contract = students_contract(spark, data_dir)
    feed = _feed(spark, data_dir).withColumn("week", monday_of("received_at"))
    return C.detect_drift(feed, contract, ["source", "week"], time_col="received_at")


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per (faculty, source, field, reason) with the files and first example."""
    contract = students_contract(spark, data_dir)
    v = C.validate(_feed(spark, data_dir), contract).filter(~F.col("is_valid"))
    ex = v.select(norm_faculty("faculty").alias("faculty"), "source", "drop_file", "line_no",
                  F.explode("violations").alias("x"))
    return ex.groupBy("faculty", "source", F.col("x.field").alias("field"), F.col("x.reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("n_violations"),
        F.count_distinct("drop_file").alias("n_files"),
        F.min(F.struct("drop_file", "line_no")).alias("ex"),
    ).select("faculty", "source", "field", "reason", "n_violations", "n_files",
             F.col("ex.drop_file").alias("example_file"), F.col("ex.line_no").alias("example_line"))


def dedupe_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct feed row (all columns equal, nulls equal) with its copy count."""
    return read_table(spark, data_dir, "api_payloads").groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def latest_student_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently received valid record per student, as conformed values."""
    contract = students_contract(spark, data_dir)
    return latest_valid_records(C.validate(_feed(spark, data_dir), contract, with_values=True), contract)


def latest_valid_records(validated: DataFrame, contract: C.Contract) -> DataFrame:
    """Winner per student: greatest received_at, then drop_file, then line_no.

    ``max(struct)`` is a partial (map-side) aggregate, so a student with millions of records is
    reduced before the shuffle.
    """
    key = contract.fields[0].name
    values = [f.name for f in contract.fields[1:]]
    valid = validated.filter("is_valid").select(
        F.col("c_" + key).alias(key), "received_at", "drop_file", "line_no", "source",
        *[F.col("c_" + n).alias(n) for n in values])
    w = valid.groupBy(key).agg(
        F.max(F.struct("received_at", "drop_file", "line_no", "source", *values)).alias("w"),
        F.count(F.lit(1)).alias("n_records"))
    return w.select(key, *[F.col("w." + n).alias(n) for n in values],
                    F.col("w.received_at").alias("received_at"), F.col("w.source").alias("source"), "n_records")


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students per faculty among valid records, from a mergeable HLL sketch.

    The sketch keeps exact coupons while a group is small, so small counts come out exact, and
    its memory stays bounded (lgConfigK=12, about 1.6% relative error) as groups grow.
    """
    contract = students_contract(spark, data_dir)
    key = "c_" + contract.fields[0].name
    v = C.validate(_feed(spark, data_dir), contract, with_values=True).filter("is_valid")
    return v.groupBy(norm_faculty("faculty").alias("faculty")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), 12)).cast("double").alias("students_est"))


DROP_TIME_PATTERN = r"(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2})"


def late_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long before their drop file feed records were received, per source and path faculty."""
    feed = read_table(spark, data_dir, "api_payloads").select("drop_file", "source", "received_at")
    stamp = F.regexp_extract("drop_file", DROP_TIME_PATTERN, 1)
    drop_time = F.regexp_replace(stamp, r"^(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})$", "$1 $2:$3:$4") \
        .try_cast("timestamp_ntz")
    lag_us = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("drop_time"))
    return (feed.withColumn("drop_time", drop_time)
            .withColumn("lag_us", lag_us)
            .withColumn("path_faculty", F.split_part("drop_file", F.lit("/"), F.lit(1)))
            .groupBy("source", "path_faculty").agg(
                F.count(F.lit(1)).alias("n_records"),
                F.count_if(F.col("lag_us") > F.lit(86_400_000_000)).alias("n_late"),
                (F.max("lag_us") / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
                F.count_distinct("drop_file").alias("n_files")))


def delivery_gaps(feed: DataFrame) -> DataFrame:
    """Runs of days on which a source delivered nothing for a faculty, up to the last delivery of any.

    Deliveries are reduced to one row per source, faculty and day before they are put in order.
    """
    stamp = F.regexp_extract("drop_file", DROP_TIME_PATTERN, 1)
    days = feed.select("source", F.split_part("drop_file", F.lit("/"), F.lit(1)).alias("path_faculty"), stamp.alias("stamp"), "drop_file")\
        .withColumn("day", F.substring("stamp", 1, 10).try_cast("date")).filter("day is not null")\
        .groupBy("source", "path_faculty", "day").agg(F.max(F.struct("stamp", "drop_file")).alias("last"))
    w = Window.partitionBy("source", "path_faculty").orderBy("day")
    end = F.date_add(days.select(F.max("day")).scalar(), 1)
    gaps = days.withColumn("next", F.lead("day").over(w)).withColumn("until", F.coalesce("next", end))
    return gaps.filter(F.datediff("until", "day") > 1).select(
        "source", "path_faculty", F.date_add("day", 1).alias("gap_start"), F.date_sub("until", 1).alias("gap_end"),
        (F.datediff("until", "day") - 1).alias("n_days"), F.col("last.drop_file").alias("last_file"), F.col("next").isNull().alias("still_open"))


def find_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a drop of a student feed, so that what is missing can be asked for again."""
    return delivery_gaps(read_table(spark, data_dir, "api_payloads").select("source", "drop_file"))


def count_students_any_grouping(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """How many different students the valid feed records mention, for every choice of faculty, source and day of receipt.

    The counts are published as the catalog table ``name``, so that a dashboard can look up any combination.
    """
    records = valid_records(spark, data_dir).select(norm_faculty("faculty").alias("faculty"), "source", F.to_date("received_at").alias("day"),
                                                    F.col("c_id_etudiant").alias("student"))
    records = materialize(records, run_dir(spark, "valid_students"))
    counts = distinct_in_every_grouping(records, "student", ["faculty", "source", "day"])
    counts = counts.withColumnsRenamed({"n_distinct": "n_students", "n_rows": "n_records"})
    return publish_table(counts, name or table_name("students_any_grouping"), run_dir(spark, "students_any_grouping"), [], "refresh")
