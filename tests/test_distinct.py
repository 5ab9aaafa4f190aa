"""Distinct counts from bitmaps against sets, on rows made up for the tests."""

import random
from itertools import combinations

from lakeprep.operators.distinct import distinct_in_every_grouping
from lakeprep.plans import feed


def test_every_grouping_is_counted(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["x", "y", None]), rng.randrange(4), rng.choice([None, *range(60)])) for _ in range(600)]
    rows += [("y", 1, 10**12 + i) for i in range(70_000)] + [("only nulls", 1, None)]
    by = ("a", "b")
    expected = []
    for size in range(3):
        for chosen in combinations((0, 1), size):
            groups = {}
            for r in rows:
                groups.setdefault(tuple(r[i] if i in chosen else None for i in (0, 1)), []).append(r[2])
            expected += [(",".join(by[i] for i in chosen) or "all", *g, len(set(v) - {None}), len(v)) for g, v in groups.items()]
    table = spark.createDataFrame(rows, "a string, b int, id long").repartition(5)
    assert sorted(map(repr, map(tuple, distinct_in_every_grouping(table, "id", ["a", "b"]).collect()))) == sorted(map(repr, expected))
    assert distinct_in_every_grouping(table.filter("false"), "id", ["a", "b"]).count() == 0


def test_students_are_counted_once_in_every_group(spark, small):
    found = {(r["grouping"], r["faculty"], r["source"], r["day"]): (r["n_students"], r["n_records"]) for r in feed.count_students_any_grouping(spark, small).collect()}
    valid = feed.valid_records(spark, small).selectExpr("source", "c_id_etudiant AS id").collect()
    assert found["all", None, None, None] == (len({r["id"] for r in valid}), len(valid))
    for source in {r["source"] for r in valid}:
        own = [r["id"] for r in valid if r["source"] == source]
        assert found["source", None, source, None] == (len(set(own)), len(own))
