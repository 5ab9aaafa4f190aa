"""Landing, JSON checks, clustering, named tables and commit streams on small made-up rows."""

import json

import pytest
from pyspark.sql import functions as F

from lakeprep.functions.json import holds_one_value, is_json_object, is_json_value, parsed_once
from lakeprep.operators.components import connected_components
from lakeprep.operators.contracts import QualityGateError, enforce
from lakeprep.operators.tables import publish_table
from lakeprep.streaming import jobs as J
from lakeprep.workspace import run_dir, table_name


def test_one_json_value(spark):
    texts = {'{"a":1}': "object", ' {"a":[1,{"b":2}]} ': "object", '"' + "x" * 50_000 + '"': "value", "12": "value", "[1]": "value", "null": "value",
             '{"a":1}{"b":2}': "", '{"a":1} x}': "", '{"a":1,"a":2}': "", "1,2": "", '1,"b":2': "", "": "", '{"a":1': "", "x": ""}
    rows = spark.createDataFrame([(t, k) for t, k in texts.items()], "t string, k string")
    found = rows.select("t", "k", is_json_value("t").alias("v"), is_json_object("t").alias("o")).collect()
    assert [r["t"][:20] for r in found if (r["v"], r["o"]) != (r["k"] != "", r["k"] == "object")] == []


def test_one_parse_tells_what_two_did(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1}}', '{"a":1}]', '{"a":1}]}', '{"a":1},0]', '{"a":1},"b":2', "1,2", "1", '"x"', "", " ", None, '{"a":1,"a":2}', '{"a":{"b":1,"b":2}}',
             '{"a":1} x', '{"a":1}{"b":2}', '{"a":1', '{"a":1,}', "{}", "[1]", "null", '[{"a":1}', '{"a":1} ,', '{"a":1}//c']
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_value("t").alias("twice"), parsed_once("t").alias("p"))
    for r in found.select("t", "twice", holds_one_value(F.col("p"), "t").alias("once"), F.to_json(F.get("p", F.lit(0))).alias("v")).collect():
        assert r["once"] == bool(r["twice"]), r
        if r["once"]:
            assert json.loads(r["v"]) == json.loads(r["t"].removesuffix("//c"))


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (None, 5), (7, 7)], "a long, b long")
    found = {r["v"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}


def test_named_table_is_refreshed(spark):
    name, rows = table_name("refreshed"), spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    for state in (rows, rows, rows.filter("n = 1")):
        found = publish_table(state, name, run_dir(spark, "refreshed"), ["part"], "refresh")
        assert sorted(map(tuple, found.select("n", "part").collect())) == sorted(map(tuple, state.collect()))
    spark.sql(f"DROP TABLE {name}")


def test_gate_names_every_failing_group(spark):
    report = spark.range(30).select(F.concat(F.lit("g"), "id").alias("g"), F.lit(False).alias("passed"))
    try:
        enforce(report, ["g"])
    except QualityGateError as error:
        assert all(f"'g{i}'" in str(error) for i in range(30))
    else:
        raise AssertionError("the gate let failing groups pass")


@pytest.mark.parametrize("merge_every", [1, 2, 50])
def test_late_commit_changes_nothing(spark, merge_every):
    out = run_dir(spark, "commits")
    schema = ("change_id long, commit_id long, op string, student_id long, faculty string, program string, status string, "
              "grade double, enrolled_on date, changed_at timestamp_ntz")

    def arrive(*rows):
        made = [(c, m, op, s, "f", p, None, None, None) for c, m, op, s, p in rows]
        df = spark.createDataFrame(made, schema.rsplit(",", 1)[0]).withColumn("changed_at", F.expr("timestamp_ntz'2024-10-01 00:00:00'"))
        df.coalesce(1).write.mode("append").parquet(f"{out}/in")
        J.upsert_commits(spark, f"{out}/in", schema, f"{out}/table", f"{out}/state", merge_every=merge_every)
        return {r["student_id"]: r["program"] for r in J.latest_students(spark, f"{out}/table").collect()}

    assert arrive((1, 5, "upsert", 1, "new"), (2, 5, "delete", 2, None)) == {1: "new"}
    assert arrive((3, 4, "upsert", 1, "old"), (4, 4, "upsert", 2, "old"), (5, 4, "upsert", 3, "own")) == {1: "new", 3: "own"}
    assert arrive((6, 6, "delete", 3, None), (7, 3, "upsert", 2, "older")) == {1: "new"}
    assert arrive((8, 7, "upsert", 3, "back")) == {1: "new", 3: "back"}
