"""Jobs on the students' change feed against plain calculations, on made-up changes."""

import datetime as dt
import random
import threading

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeprep.operators import changes as CH
from lakeprep.operators.tables import publish_table, sync_partitions
from lakeprep.plans.students import cohort_outcomes
from lakeprep.workspace import run_dir, table_name

SCHEMA = ("change_id long, commit_id long, op string, student_id long, faculty string, program string, status string, "
          "grade double, enrolled_on date, changed_at timestamp_ntz")


def _changes(n: int = 400) -> list[tuple]:
    rng, rows = random.Random(7), []
    for i in range(n):
        op, day = rng.choice(["upsert"] * 4 + ["delete"]), rng.randrange(1, 28)
        values = (None,) * 5 if op == "delete" else (
            rng.choice(["fst", " FST", "fmp", None]), rng.choice(["a", "A"]), rng.choice(["in", None]), rng.choice([1.0, None]), dt.date(2020, 9, 1))
        rows.append((i, rng.choice([1, 2, 5, 9, 12]), op, rng.choice([*range(12), None]), *values, dt.datetime(2024, 10, day)))
    return rows + rows[:20]


def _state(rows: list[tuple], commit: int) -> dict:
    """Values of the students present after ``commit``."""
    last: dict = {}
    for r in rows:
        if r[3] is not None and r[1] <= commit:
            last[r[3]] = max(last.get(r[3], r), r, key=lambda x: (x[1], x[9], x[0]))
    return {k: (r[4] and r[4].strip().lower(), *r[5:9]) for k, r in last.items() if r[2] != "delete"}


def test_versions_hold_the_state_of_every_commit(spark):
    rows = _changes()
    found = CH.versions(spark.createDataFrame(rows, SCHEMA)).orderBy("student_id", "version").collect()
    for commit in (1, 2, 5, 9, 12):
        held = [r for r in found if r["valid_from"] <= commit and (r["valid_to"] is None or r["valid_to"] > commit)]
        assert {r["student_id"]: tuple(r)[4:] for r in held} == _state(rows, commit) and len(held) == len(_state(rows, commit))
    for a, b in zip(found, found[1:], strict=False):
        if a["student_id"] == b["student_id"]:
            assert b["version"] == a["version"] + 1
            assert a["valid_to"] < b["valid_from"] or tuple(a)[4:] != tuple(b)[4:]
    assert CH.versions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_net_changes_upserts_and_deletes(spark):
    rows = _changes()
    changes = spark.createDataFrame(rows, SCHEMA)
    before, after = _state(rows, 2), _state(rows, 9)
    expected = {k: "insert" if k not in before else "delete" if k not in after else "update"
                for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert {r["student_id"]: r["change"] for r in CH.changes_between(changes, 2, 9).collect()} == expected
    base = spark.createDataFrame([(1, 5, "old"), (2, 5, "old"), (3, 5, "old")], "k int, t int, v string")
    batch = spark.createDataFrame([(1, 6, "new"), (2, 4, "late"), (3, 5, "tie"), (4, 1, "own"), (None, 9, "x")], "k int, t int, v string")
    assert {r["k"]: r["v"] for r in CH.upsert(base, batch, ["k"], ["t"]).collect()} == {1: "new", 2: "old", 3: "tie", 4: "own"}
    doomed = spark.createDataFrame([(1,), (1,), (None,), (9,)], "k int")
    assert sorted(r["k"] for r in CH.delete_keys(base, doomed, ["k"]).collect()) == [2, 3]


def test_outcomes_of_cohorts(spark):
    day = dt.date(2020, 9, 1)
    rows = [(1, 1, 1, 3, "f", "a", "in", None, day), (1, 2, 3, None, "f", "b", "done", None, day),
            (2, 1, 1, 4, "f", "a", "done", None, day), (3, 1, 1, None, "f", "a", None, None, day), (4, 1, 1, None, "f", None, None, None, None)]
    versions = spark.createDataFrame(rows, "student_id long, version int, valid_from long, valid_to long, faculty string, program string, "
                                           "status string, grade double, enrolled_on date")
    assert {tuple(r) for r in cohort_outcomes(versions).collect()} == {
        (2020, "a", "done", 2, 1, 1, 2 / 3), (2020, "a", None, 1, 0, 0, 1 / 3), (None, None, None, 1, 0, 0, 1.0)}


def test_refreshed_table_keeps_text_partitions(spark):
    name = table_name("text_parts")
    for values in (["007", "7", "A", "a", "x y", None], ["7"]):
        rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, part string")
        found = publish_table(rows, name, run_dir(spark, "text_parts"), ["part"], "refresh")
        assert sorted((r["n"], r["part"]) for r in found.collect()) == list(enumerate(values))
    spark.sql(f"DROP TABLE {name}")


def test_readers_always_find_a_whole_table(spark):
    name, seen, stop = table_name("refreshed"), [], threading.Event()
    publish_table(spark.range(1).selectExpr("id", "'a' AS part"), name, run_dir(spark, "refreshed"), ["part"], "refresh")

    def read():
        while not stop.is_set():
            try:
                seen.append(tuple(spark.table(name).agg(F.count("*"), F.count_distinct("part")).first()))
            except AnalysisException as gone:
                seen.append(gone)

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for n in range(2, 12):
            rows = spark.range(100 * n).select("id", (F.col("id") % n).cast("string").alias("part"))
            assert publish_table(rows, name, run_dir(spark, "refreshed"), ["part"], "refresh").count() == 100 * n
    finally:
        stop.set()
        reader.join()
    assert len(seen) > 5 and set(seen) <= {(1, 1), *((100 * n, n) for n in range(2, 12))}
    spark.sql(f"DROP TABLE {name}")


def test_folders_written_to_storage_become_partitions(spark):
    name, path = table_name("synced"), run_dir(spark, "synced")
    rows = spark.createDataFrame([(1, "a"), (2, "b+c d"), (3, None)], "n int, part string")
    publish_table(rows.filter("part = 'a'"), name, path, ["part"], "create")
    rows.filter("part is null or part <> 'a'").write.mode("append").partitionBy("part").parquet(path)
    for _ in range(2):
        assert {tuple(r) for r in sync_partitions(spark, name).collect()} == {("a", 1), ("b+c d", 1), (None, 1)}
    assert spark.table(name).filter(F.col("part") == "b+c d").count() == 1
    spark.sql(f"DROP TABLE {name}")
