from pyspark.sql import functions as F

from lakeprep.operators import contracts as C
from lakeprep.plans import feed

CONTRACT = C.Contract("students", (
    C.ContractField("id_etudiant", 1, "bigint", True, ("student_id",)),
    C.ContractField("name", 2, "string", True),
    C.ContractField("grade", 3, "double", False),
    C.ContractField("enrolled_on", 4, "date", False),
))

# Made-up feed payloads covering each rule.
PAYLOADS = [
    (1, '{"id_etudiant": 7, "name": "Amal", "grade": 14.5, "enrolled_on": "2024-09-02"}'),
    (2, '{"student_id": "12", "name": "Badr"}'),
    (3, '{"id_etudiant": 12.5, "name": "Chama"}'),
    (4, '{"id_etudiant": 1, "id_etudiant": 2, "name": "dup"}'),
    (5, '{"name": null}'),
    (6, '[1, 2]'),
    (7, '{"id_etudiant": 3, "name": "Dina", "grade": "NaN", "enrolled_on": "2024-02-30"}'),
    (8, '{"id_etudiant": null, "student_id": 9, "name": "E"} trailing'),
    (9, '{"ID_ETUDIANT": 4, "name": "F", "grade": "14,5"}'),
    (10, ''),
]


def _raw(spark):
    return spark.createDataFrame(PAYLOADS, "line_no long, payload string")


def test_violations_follow_the_rules(spark):
    got = {r.line_no: sorted((v.field, v.reason) for v in r.violations)
           for r in C.validate(_raw(spark), CONTRACT).collect()}
    assert got[1] == [] and got[2] == []
    assert got[3] == [("id_etudiant", "type")]
    assert got[4] == got[6] == got[8] == got[10] == [(None, "malformed")]
    assert got[5] == [("id_etudiant", "missing"), ("name", "null")]
    assert got[7] == [("enrolled_on", "type"), ("grade", "type")]
    assert got[9] == [("grade", "type"), ("id_etudiant", "missing")]


def test_conform_resolves_alias_and_coerces(spark):
    rows = {r.line_no: r for r in C.conform(_raw(spark), CONTRACT, keep=["line_no"]).collect()}
    assert rows[2].id_etudiant == 12 and rows[1].grade == 14.5 and str(rows[1].enrolled_on) == "2024-09-02"
    assert rows[3].id_etudiant is None and rows[6].name is None


def test_accepted_plus_quarantined_is_the_input(spark):
    v = C.validate(_raw(spark), CONTRACT)
    assert v.filter("is_valid").count() + v.filter(~F.col("is_valid")).count() == len(PAYLOADS)


def test_drift_reports_rename_with_alias(spark):
    drift = {(r.change, r.field, r.detail) for r in C.detect_drift(_raw(spark).withColumn("s", F.lit("x")),
                                                                   CONTRACT, ["s"]).collect()}
    assert ("renamed", "id_etudiant", "student_id") in drift
    assert ("retyped", "id_etudiant", "string") in drift
    assert ("added", "ID_ETUDIANT", None) in drift


def test_feed_check_counts_add_up(spark, small):
    r = feed.student_feed_check(spark, small).collect()
    total = spark.read.parquet(f"{small}/api_payloads.parquet").count()
    assert sum(x.n_records for x in r) == total
    assert all(x.n_valid <= x.n_records and x.passed == (x.n_valid == x.n_records) for x in r)


def test_feed_check_independent_of_partitioning(spark, small):
    a = feed.feed_quality_report(spark, small)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = feed.feed_quality_report(spark, small)
        assert a.exceptAll(b).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
