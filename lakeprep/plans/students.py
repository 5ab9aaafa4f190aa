"""Jobs over the students table kept as the ``enrolment_changes`` change feed.

Snapshots, merges, deletes and net changes are ordinary plans over the change table (see
:mod:`lakeprep.operators.changes`); published tables are partitioned Parquet registered in the
session catalog. Every job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.common import norm_faculty
from lakeprep.functions.pseudonyms import invented_name, pseudonym
from lakeprep.operators import changes as CH
from lakeprep.operators.tables import publish_table, sync_partitions
from lakeprep.operators.temporal import latest_before
from lakeprep.plans import feed as FEED
from lakeprep.sources.tables import read_table
from lakeprep.workspace import materialize, run_dir, table_name

STATE = ["student_id", "faculty", "program", "status", "grade", "enrolled_on", "last_commit", "changed_at"]
MIDPOINT_COMMIT = 120
LAST_COMMIT = 240


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enrolment_changes")


def _max_commit(changes: DataFrame) -> int:
    """Greatest commit number of a change table (one scalar aggregate)."""
    m = changes.agg(F.max("commit_id")).first()[0]
    return int(m) if m is not None else 0


def students_as_of_commit(spark: SparkSession, data_dir: str, commit: int = MIDPOINT_COMMIT) -> DataFrame:
    """The students table as it stood after ``commit``."""
    return CH.snapshot_as_of(_changes(spark, data_dir), commit).select(*STATE)


def _ordered_state(state: DataFrame) -> DataFrame:
    """A snapshot in change-row shape: its winner's ordering columns kept for later merges."""
    return state.select("student_id", "faculty", "program", "status", "grade", "enrolled_on",
                        F.col("last_commit").alias("commit_id"), "changed_at", "change_id")


def upsert_students(spark: SparkSession, data_dir: str, commit: int = MIDPOINT_COMMIT) -> DataFrame:
    """Merge the upserts after ``commit`` into the snapshot at ``commit``; the newest row wins."""
    changes = _changes(spark, data_dir)
    base = _ordered_state(CH.snapshot_as_of(changes, commit))
    batch = changes.filter((F.col("op") == "upsert") & (F.col("commit_id") > commit)).select(
        "student_id", norm_faculty("faculty").alias("faculty"), "program", "status", "grade",
        "enrolled_on", "commit_id", "changed_at", "change_id")
    merged = CH.upsert(base, batch, ["student_id"], ["commit_id", "changed_at", "change_id"])
    return merged.select(*STATE[:6], F.col("commit_id").alias("last_commit"), "changed_at")


def delete_students(spark: SparkSession, data_dir: str, commit: int = MIDPOINT_COMMIT) -> DataFrame:
    """The snapshot at ``commit`` without the students deleted after it."""
    changes = _changes(spark, data_dir)
    base = CH.snapshot_as_of(changes, commit).select(*STATE)
    doomed = changes.filter((F.col("op") == "delete") & (F.col("commit_id") > commit))
    return CH.delete_keys(base, doomed, ["student_id"])


def student_changes_between(spark: SparkSession, data_dir: str, start: int = MIDPOINT_COMMIT,
                            end: int = LAST_COMMIT) -> DataFrame:
    """Net inserts, updates and deletes of students in the commit range ``(start, end]``."""
    return CH.changes_between(_changes(spark, data_dir), start, end)


def student_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: change counts, commit and time span, programs seen, and whether it is live.

    Exact repeats share a ``change_id``, so de-duplicating on it (a shuffle on a well spread key)
    makes every count ignore them; the per-student aggregate then combines map-side, so the test
    account's rows are reduced in each task before they meet.
    """
    changes = CH.valid_changes(_changes(spark, data_dir)).dropDuplicates(["change_id"])
    hist = changes.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(F.col("op") == "delete").alias("n_deletes"),
        F.min("commit_id").alias("first_commit"),
        F.max("commit_id").alias("last_commit"),
        F.size(F.collect_set("program")).cast("bigint").alias("n_programs"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"))
    live = CH.snapshot_as_of(_changes(spark, data_dir)).select("student_id", F.lit(True).alias("__live"))
    return hist.join(live, "student_id", "left").select(
        "student_id", "n_changes", "n_deletes", "first_commit", "last_commit", "n_programs",
        "first_changed_at", "last_changed_at", F.coalesce("__live", F.lit(False)).alias("present"))


def students_per_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and graded students per faculty after every commit."""
    changes = _changes(spark, data_dir)
    return CH.live_counts_per_commit(changes, _max_commit(changes))


def refresh_students_table(spark: SparkSession, data_dir: str, name: str | None = None,
                           path: str | None = None) -> DataFrame:
    """Apply the whole change feed and publish the current students table by faculty; a rerun replaces it.

    Rows with a null key are written to a ``rejected`` folder beside the table. The table is
    created at a fresh path, so a rerun never overwrites files its own plan reads.
    """
    changes = _changes(spark, data_dir)
    out = run_dir(spark, "refresh_students_table")
    name = name or table_name("students")
    CH.rejected_changes(changes).write.mode("overwrite").parquet(f"{out}/rejected")
    state = CH.snapshot_as_of(changes).select(*STATE)
    publish_table(state, name, f"{path.rstrip('/')}/{uuid.uuid4().hex}" if path else f"{out}/table", ["faculty"], "refresh")
    return spark.table(name).select(*STATE)


def publish_students_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the commit-120 students by faculty, then replace the fsac and fst partitions
    with their commit-240 rows, and read the table back by name."""
    changes = _changes(spark, data_dir)
    out = run_dir(spark, "publish_students_table")
    name = table_name("students_pub")
    cols = STATE[:6]
    publish_table(CH.snapshot_as_of(changes, MIDPOINT_COMMIT).select(*cols), name, f"{out}/table",
                  ["faculty"], "create")
    newer = CH.snapshot_as_of(changes, LAST_COMMIT).select(*cols).filter(F.col("faculty").isin("fsac", "fst"))
    publish_table(newer, name, f"{out}/table", ["faculty"], "replace_partitions")
    return spark.table(name).select(*cols)


def sync_table_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new faculties' partition folders straight to storage, then register and list them."""
    changes = _changes(spark, data_dir)
    out = run_dir(spark, "sync_table_partitions")
    name, path = table_name("students_sync"), f"{out}/table"
    cols = STATE
    publish_table(CH.snapshot_as_of(changes, MIDPOINT_COMMIT).select(*cols), name, path, ["faculty"], "create")
    known = spark.table(name).select(F.col("faculty").alias("__f")).distinct()
    later = CH.snapshot_as_of(changes, LAST_COMMIT).select(*cols)
    new_rows = later.join(known, later["faculty"].eqNullSafe(known["__f"]), "left_anti")
    # Written as plain files under the table's folder: the catalog does not know these yet.
    new_rows.select(*[c for c in cols if c != "faculty"], "faculty").write.mode("append") \
        .partitionBy("faculty").parquet(path)
    sync_partitions(spark, name)
    return sync_partitions(spark, name)


def merge_feed_into_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current students merged with the feed's latest valid records; the later time wins."""
    base = CH.snapshot_as_of(_changes(spark, data_dir)).select(
        "student_id", "faculty", "program", "status", "grade", "enrolled_on",
        F.col("changed_at").alias("t"), F.lit(0).alias("src"))
    latest = FEED.latest_student_record(spark, data_dir)
    batch = latest.select(F.col("id_etudiant").alias("student_id"), "grade", "enrolled_on",
                          F.col("received_at").alias("t"), F.lit(1).alias("src"))
    both = base.select("student_id", "grade", "enrolled_on", "t", "src").unionByName(batch)
    win = CH.latest_per_key(both, ["student_id"], ["t", "src"], ["grade", "enrolled_on"])
    attrs = base.select("student_id", "faculty", "program", "status")
    return win.join(attrs, "student_id", "left").select(
        "student_id", "faculty", "program", "status", "grade", "enrolled_on",
        F.col("t").alias("updated_at"),
        F.when(F.col("src") == 1, "feed").otherwise("changes").alias("origin"))


def reconcile_feed_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each student feed-only, table-only, differing or the same between feed and table."""
    table = CH.snapshot_as_of(_changes(spark, data_dir)).select(
        "student_id", F.col("grade").alias("table_grade"), F.col("enrolled_on").alias("table_enrolled_on"),
        F.lit(True).alias("__t"))
    feed = FEED.latest_student_record(spark, data_dir).select(
        F.col("id_etudiant").alias("student_id"), F.col("grade").alias("feed_grade"),
        F.col("enrolled_on").alias("feed_enrolled_on"), F.lit(True).alias("__f"))
    j = feed.join(table, "student_id", "full")
    same = F.col("feed_grade").eqNullSafe(F.col("table_grade")) & \
        F.col("feed_enrolled_on").eqNullSafe(F.col("table_enrolled_on"))
    status = F.when(F.col("__t").isNull(), "feed_only").when(F.col("__f").isNull(), "table_only") \
        .when(same, "same").otherwise("differs")
    return j.select("student_id", status.alias("status"), "feed_grade", "table_grade",
                    "feed_enrolled_on", "table_enrolled_on")


def build_enrolment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current students rolled up by faculty, status and enrolment month, saved as a table."""
    state = CH.snapshot_as_of(_changes(spark, data_dir)).withColumn(
        "month", F.trunc("enrolled_on", "month"))
    mart = state.rollup("faculty", "status", "month").agg(
        (F.grouping("faculty") + F.grouping("status") + F.grouping("month")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_students"),
        F.count("grade").alias("n_graded"),
        F.avg("grade").alias("avg_grade"),
        F.count_distinct("program").alias("n_programs"))
    out = run_dir(spark, "build_enrolment_mart")
    name = table_name("enrolment_mart")
    publish_table(mart, name, f"{out}/table", [], "create")
    return spark.table(name).select("faculty", "status", "month", "level", "n_students", "n_graded",
                                    "avg_grade", "n_programs")


def build_student_versions(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """The students' history as a catalog table: a row for each run of commits with the same values."""
    name = name or table_name("student_versions")
    return publish_table(CH.versions(_changes(spark, data_dir)), name, f"{run_dir(spark, 'build_student_versions')}/table", [], "refresh")


def cohort_outcomes(versions: DataFrame) -> DataFrame:
    """What became of the students of each year and first program, from their versions."""
    student = versions.groupBy("student_id").agg(
        F.min(F.struct("version", "enrolled_on", "program")).alias("first"),
        F.max(F.struct("version", "status", "program", "valid_to")).alias("last"))
    cohort = [F.year("first.enrolled_on").alias("cohort_year"), F.col("first.program").alias("first_program")]
    counts = student.groupBy(*cohort, F.col("last.status").alias("last_status")).agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count_if(~F.col("first.program").eqNullSafe(F.col("last.program"))).alias("n_moved"),
        F.count_if(F.col("last.valid_to").isNotNull()).alias("n_deleted"))
    whole = F.sum("n_students").over(Window.partitionBy("cohort_year", "first_program"))
    return counts.withColumn("share", F.col("n_students") / whole)


def track_cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of every intake reached which status, changed their program or left."""
    return cohort_outcomes(CH.versions(_changes(spark, data_dir)))


def refresh_table_in_place(spark: SparkSession, data_dir: str, name: str = "students_by_program",
                           commits: tuple[int, ...] = (60, 120, 180, 240)) -> DataFrame:
    """Replace the table ``name`` by the students at each of ``commits`` in turn, and count what readers of the name find."""
    out, changes = run_dir(spark, "refresh_table_in_place"), _changes(spark, data_dir)
    parts = ["program", "status"]
    for commit in commits:
        state = CH.snapshot_as_of(changes, commit).select(*STATE)
        state = state.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in parts})
        found = publish_table(state, name, f"{out}/{commit}", parts, "refresh").groupBy(*parts).agg(
            F.count(F.lit(1)).alias("n_students"), F.count("grade").alias("n_graded"))
        found.select(F.lit(commit).cast("long").alias("commit_id"), *parts, "n_students", "n_graded").write.mode("append").parquet(f"{out}/found")
    return spark.read.parquet(f"{out}/found")


def attach_student_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid feed record with the student's enrolment at the time it was received.

    A change counts from its own time, however late it was committed, so later changes never alter what a record shows.
    """
    records = FEED.valid_records(spark, data_dir).select("drop_file", "line_no", "received_at", F.col("c_id_etudiant").alias("student_id"))
    records = materialize(records, run_dir(spark, "valid_records"))
    changes = _changes(spark, data_dir).withColumn("faculty", norm_faculty("faculty"))
    found = latest_before(records, changes, key="student_id", time="received_at", changed="changed_at", order=["commit_id", "change_id"],
                          values=["op", "faculty", "program", "status"])
    state = F.when(F.col("latest").isNull(), "unknown").when(F.col("latest.op") == "delete", "deleted").otherwise("present")
    present = [F.when(state == "present", F.col(f"latest.{c}")).alias(c) for c in ("faculty", "program", "status")]
    return found.select("drop_file", "line_no", "received_at", F.col("student_id").alias("id_etudiant"), state.alias("state"),
                        F.col("latest.changed_at").alias("changed_at"), *present)


def build_dev_copy(spark: SparkSession, data_dir: str, key: bytes | None = None, names: tuple[str, str] | None = None) -> DataFrame:
    """The valid feed records and the students table with stand-ins for ids and names, so that developers can join and test.

    Both are published as catalog tables (``names``). ``key`` is up to 64 secret bytes: the same key gives the same stand-ins again.
    Without one, the copy gets a key of its own that nobody keeps.
    """
    key = key or token_bytes(32)
    empty = {"program": "string", "status": "string"}
    feed = FEED.valid_records(spark, data_dir).select(
        F.col("c_id_etudiant").alias("id"), F.col("c_name").isNotNull().alias("named"), "faculty", *[F.lit(None).cast(kind).alias(c) for c, kind in empty.items()],
        F.col("c_grade").alias("grade"), F.col("c_enrolled_on").alias("enrolled_on"))
    table = CH.snapshot_as_of(_changes(spark, data_dir)).select(
        F.col("student_id").alias("id"), F.lit(False).alias("named"), "faculty", "program", "status", "grade", "enrolled_on")
    copies = []
    for dataset, rows, name in zip(("feed", "students"), (feed, table), names or (table_name("dev_feed"), table_name("dev_students")), strict=True):
        copy = rows.select(F.lit(dataset).alias("dataset"), pseudonym("id", key).alias("student_ref"), F.when(F.col("named"), invented_name("id", key)).alias("name"),
                           norm_faculty("faculty").alias("faculty"), "program", "status", "grade", "enrolled_on")
        copies.append(publish_table(copy, name, f"{run_dir(spark, 'dev_copy')}/{dataset}", [], "refresh"))
    return copies[0].unionByName(copies[1])
