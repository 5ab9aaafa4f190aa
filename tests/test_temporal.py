"""Joins by time against plain loops, on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeprep.operators.temporal import latest_before, near_in_time
from lakeprep.plans import feed, logs, students

START = dt.datetime(2024, 12, 30)


def moments(rng, number, hours):
    return [START + dt.timedelta(minutes=10 * rng.randrange(6 * hours)) for _ in range(number)]


@pytest.mark.parametrize("most_rows", [1_000_000, 40, 3])
def test_latest_change_before_each_row(spark, most_rows):
    rng = random.Random(most_rows)
    # Half of all rows have one key, and many times are equal.
    keys = [7] * 6 + [None, 1, 2, 3, 4, 5]
    rows = [(i, rng.choice(keys), t, "mine") for i, t in enumerate([*moments(rng, 400, 90), None, None])]
    changes = [(rng.choice(keys), t, rng.randrange(3), rng.randrange(3), f"v{i}") for i, t in enumerate([*moments(rng, 200, 90), None])]
    found = latest_before(
        spark.createDataFrame(rows, "id int, student int, at timestamp_ntz, value string"),
        spark.createDataFrame(changes, "student int, since timestamp_ntz, a int, b int, value string").distinct(),
        key="student", time="at", changed="since", order=["a", "b", "value"], values=["value"], most_rows=most_rows).collect()
    assert len(found) == len(rows)
    for r in found:
        before = [(t, a, b, v) for k, t, a, b, v in changes if k is not None and t is not None and k == r["student"] and r["at"] and t <= r["at"]]
        assert r["latest"] == ((max(before)[0], max(before)[3]) if before else None), r


def test_events_near_each_row(spark):
    rng = random.Random(5)
    rows = list(enumerate([*moments(rng, 60, 30), None, START - dt.timedelta(days=30_000), START + dt.timedelta(microseconds=1)]))
    events = [(i, t + dt.timedelta(seconds=rng.choice([0, 600, -600, 601, 1]))) for i, t in enumerate(moments(rng, 200, 30))] + [(200, None)]
    found = near_in_time(spark.createDataFrame(rows, "row int, at timestamp_ntz"), spark.createDataFrame(events, "event int, ts timestamp_ntz"),
                         time="at", happened="ts", seconds=600).collect()
    pairs = {(i, j) for i, a in rows for j, t in events if a and t and abs(t - a) <= dt.timedelta(minutes=10)}
    alone = {(i, None) for i, _ in rows} - {(i, None) for i, _ in pairs}
    assert sorted(map(str, ((r["row"], r["event"]) for r in found))) == sorted(map(str, pairs | alone))


def test_a_busy_key_takes_many_tasks(spark):
    rows = spark.range(4000).select(F.lit(1).alias("k"), (F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id"))).alias("at"))
    changes = rows.limit(1).select("k", F.col("at").alias("since"), F.lit("v").alias("v"))
    found = latest_before(rows, changes, key="k", time="at", changed="since", order=["v"], values=["v"], most_rows=500)
    with_setting = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = found.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_setting)
    assert found.filter("latest.v = 'v'").count() == 4000 and len(spread) > 2 and max(r["count"] for r in spread) < 3000


def test_each_record_shows_the_state_at_its_time(spark, small):
    records = feed.valid_records(spark, small).select("drop_file", "line_no", "received_at", "c_id_etudiant").collect()
    changes = {}
    for c in spark.read.parquet(f"{small}/enrolment_changes.parquet").collect():
        changes.setdefault(c["student_id"], []).append(c)
    expected = []
    for r in records:
        before = [c for c in changes.get(r["c_id_etudiant"], []) if c["changed_at"] <= r["received_at"]]
        last = max(before, key=lambda c: (c["changed_at"], c["commit_id"], c["change_id"]), default=None)
        state = "unknown" if last is None else "deleted" if last["op"] == "delete" else "present"
        values = ((last["faculty"] or "").strip().lower() or None, last["program"], last["status"]) if state == "present" else (None,) * 3
        expected.append((*r, state, last and last["changed_at"], *values))
    found = students.attach_student_state(spark, small).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected)) and len({r["state"] for r in found}) > 1


def test_failed_fetches_beside_errors(spark):
    noon = dt.datetime(2025, 1, 1, 12)
    fetches = spark.createDataFrame([(1, noon, 503, "A"), (2, noon, None, None), (3, noon, 200, None), (4, noon + dt.timedelta(days=1), 404, "A")],
                                    "fetch_id long, fetched_at timestamp_ntz, http_status int, error_class string")
    errors = spark.createDataFrame([(1, 1, "h", "A", noon - dt.timedelta(minutes=10)), (1, 2, "h", None, noon + dt.timedelta(seconds=1.5)),
                                    (2, 1, "g", "A", None), (2, 2, "g", "A", noon + dt.timedelta(minutes=11))],
                                   "file_id long, pos long, host string, error_class string, ts timestamp_ntz")
    found = {tuple(r) for r in logs.errors_near_failures(fetches, errors).collect()}
    assert found == {(1, 1, 1, "h", "A", -600.0, True), (1, 1, 2, "h", None, 1.5, False), (2, 1, 1, "h", "A", -600.0, False),
                     (2, 1, 2, "h", None, 1.5, False), (4, None, None, None, None, None, None)}
