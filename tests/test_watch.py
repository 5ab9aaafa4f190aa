"""Streams that watch for what does not happen, against plain loops, on deliveries and fetches made up for the tests."""

import datetime as dt
import random

import pytest

from lakeprep.streaming import watch
from lakeprep.streaming.jobs import read_sink
from lakeprep.workspace import run_dir

START = dt.datetime(2024, 10, 26)
DAY = dt.timedelta(days=1)


def write(spark, rows, schema, out):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_each_silence_is_reported_once(spark, seed):
    rng, out = random.Random(seed), run_dir(spark, "silence")
    # Times in steps of 12 hours: many are equal, and many gaps are exactly a day.
    times = sorted(START + dt.timedelta(hours=12 * rng.randrange(40)) for _ in range(60))
    rows = sorted((t, f"{rng.choice('ab')}/{i}") for i, t in enumerate(times))
    rows = [("s", name[0], name, t) for t, name in rows] + [("s", "c", "c/0", times[-1])]
    schema = "source string, path_faculty string, drop_file string, delivered_at timestamp_ntz"
    cuts = sorted(rng.sample(range(1, len(rows)), 3))
    alerts = []
    for first, last in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        write(spark, rows[first:last], schema, f"{out}/in")
        for _ in range(2):
            watch.silent_feeds(spark, f"{out}/in", f"{out}/sink", f"{out}/checkpoint")
        clock, found = rows[last - 1][3], read_sink(spark, f"{out}/sink", watch.ALERTS_SCHEMA).collect()
        expected = []
        for feed in "abc":
            own = [(t, name) for _, path, name, t in rows[:last] if path == feed]
            expected += [("s", feed, t, max(n for u, n in own if u == t), t + DAY) for t in {t for t, _ in own}
                         if min((u for u, _ in own if u > t), default=clock) - t > DAY]
        alerts.append(len(expected))
        assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    assert alerts[0] < alerts[-1]


def test_failures_and_their_recovery(spark):
    rng, out = random.Random(3), run_dir(spark, "recovery")
    urls = ["http://a.example/1", "http://A.example/2", "http://b.example/1", "no address"]
    times = sorted(START + dt.timedelta(hours=4 * rng.randrange(60)) for _ in range(90))
    rows = [(i, rng.choice(urls), t, rng.choice([200, 200, 503, None]), rng.choice([b"x", b"", None]), "web") for i, t in enumerate(times)]
    schema = "fetch_id long, source_url string, fetched_at timestamp_ntz, http_status int, content binary, kind string"

    def first_after(failure, same):
        later = [(r[2], r[0]) for r in rows if r[3] == 200 and r[4] is not None and (r[2], r[0]) > (failure[2], failure[0])
                 and r[2] - failure[2] <= DAY and same(r[1])]
        return min(later, default=(None, None))

    for first in range(0, 90, 30):
        write(spark, rows[first : first + 30], schema, f"{out}/in")
        watch.fetch_recovery(spark, f"{out}/in", schema, f"{out}/sink", f"{out}/checkpoint")
        watch.fetch_recovery(spark, f"{out}/in", schema, f"{out}/sink", f"{out}/checkpoint")
    expected = []
    for r in rows:
        if r[3] != 200:
            site = r[1].split("/")[2].lower() if "/" in r[1] else None
            at, by = first_after(r, lambda u, site=site: site is not None and "/" in u and u.split("/")[2].lower() == site)
            expected.append((r[0], r[1], r[2], site, first_after(r, lambda u, own=r[1]: u == own)[1], by, at))
    assert sorted(map(repr, map(tuple, watch.all_failures(spark, f"{out}/sink").collect()))) == sorted(map(repr, expected))
    told = read_sink(spark, f"{out}/sink", watch.RECOVERY_SCHEMA).filter("over and url_fetch_id is null and batch_id < 2").count()
    assert told > 0  # not only at the end
