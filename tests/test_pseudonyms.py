"""Stand-ins for ids and names. The keys are made up for the tests."""

import random

import pytest

from lakeprep.functions.pseudonyms import stand_in
from lakeprep.plans import feed, students


def test_ids_and_stand_ins_match_one_to_one():
    rng = random.Random(1)
    ids = {*range(-500, 3000), *(rng.randrange(-(1 << 62), 1 << 62) for _ in range(3000)), (1 << 62) - 1, -(1 << 62)}
    found = {i: stand_in(i, b"key") for i in ids}
    assert len(set(found.values())) == len(ids) and all(1 << 62 <= max(x, -1 - x) < 1 << 63 for x in found.values())
    assert found == {i: stand_in(i, b"key") for i in ids} and found[5] != stand_in(5, b"other key")
    with pytest.raises(ValueError, match="62 bits"):
        stand_in(1 << 62, b"key")


def test_copy_joins_as_the_source_does(spark, small):
    copy = students.build_dev_copy(spark, small, b"key").collect()
    valid = feed.valid_records(spark, small).select("c_id_etudiant", "c_name", "c_grade").collect()
    table = students.refresh_students_table(spark, small).select("student_id", "program", "grade").collect()
    assert sorted((r["student_ref"], r["name"] is None, repr(r["grade"])) for r in copy if r["dataset"] == "feed") == sorted(
        (stand_in(i, b"key"), name is None, repr(grade)) for i, name, grade in valid)
    assert sorted(map(repr, ((r["student_ref"], r["program"], r["grade"]) for r in copy if r["dataset"] == "students"))) == sorted(
        map(repr, ((stand_in(i, b"key"), program, grade) for i, program, grade in table)))
    assert not {r["name"] for r in copy} & {name for _, name, _ in valid if name}
    assert {r["student_ref"] for r in copy} == {r["student_ref"] for r in students.build_dev_copy(spark, small, b"key").collect()}
