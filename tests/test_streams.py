"""Feed quality by hour as a stream, against a batch-by-batch calculation on made-up deliveries."""

import datetime as dt
import random
import time
from collections import Counter

import pytest

from lakeprep.operators import contracts as C
from lakeprep.streaming import jobs as J
from lakeprep.workspace import run_dir


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_each_window_is_counted_once(spark, zone):
    rng, out = random.Random(2), run_dir(spark, "quality_windows")
    schema = "source string, received_at timestamp_ntz, payload string"
    contract = C.load_contract(spark.createDataFrame(
        [("s", "id", 1, "bigint", True, [])], "contract string, field string, position int, data_type string, required boolean, aliases array<string>"), "s")
    expected, newest = Counter(), None
    assert J.all_windows(spark, f"{out}/sink", f"{out}/state").count() == 0
    with J.session_settings(spark, session__timeZone=zone):
        for day in (25, 26, 27, 27, 29):  # the clocks of Paris change on the 27th
            rows = [(rng.choice("ab"), dt.datetime(2024, 10, day) + dt.timedelta(minutes=rng.randrange(-4000, 300)), rng.choice(['{"id": 1}', "{"])) for _ in range(40)]
            for source, at, payload in rows:
                hour = at.replace(minute=0)
                if newest is None or hour + dt.timedelta(hours=1) > newest - dt.timedelta(days=1):
                    expected[hour, source, "all"] += 1
                    expected[hour, source, "valid"] += payload != "{"
            newest = max([r[1] for r in rows] + [newest or rows[0][1]])
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{out}/in")
            J.feed_quality_windows(spark, f"{out}/in", schema, contract, f"{out}/sink", f"{out}/state")
        found = J.all_windows(spark, f"{out}/sink", f"{out}/state").collect()
    assert len(found) == len({(r["window_start"], r["source"]) for r in found})
    counted = {(r["window_start"], r["source"], k): r[c] for r in found for k, c in (("all", "n_records"), ("valid", "n_valid"))}
    assert {k: v for k, v in counted.items() if v} == {k: v for k, v in expected.items() if v}


def test_lateness_goes_by_delivery_within_a_batch(spark):
    out, schema = run_dir(spark, "quality_windows"), "source string, received_at timestamp_ntz, payload string"
    contract = C.load_contract(spark.createDataFrame(
        [("s", "id", 1, "bigint", True, [])], "contract string, field string, position int, data_type string, required boolean, aliases array<string>"), "s")
    for i, day in enumerate((1, 5, 1, 4)):  # the third delivery is too late by the second
        spark.createDataFrame([("a", dt.datetime(2024, 10, day, 12, i), '{"id": 1}')], schema).coalesce(1).write.mode("append").parquet(f"{out}/in")
        time.sleep(0.01)
    J.feed_quality_windows(spark, f"{out}/in", schema, contract, f"{out}/sink", f"{out}/state")
    closed = J.read_sink(spark, f"{out}/sink", J.WINDOWS_SCHEMA)
    assert [tuple(r) for r in closed.select("window_start", "n_records", "batch_id").collect()] == [(dt.datetime(2024, 10, 1, 12), 1, 0)]
    found = J.all_windows(spark, f"{out}/sink", f"{out}/state").orderBy("window_start").collect()
    assert [(r["window_start"].day, r["n_records"]) for r in found] == [(1, 1), (4, 1), (5, 1)]
