"""Groups of like messages against comparing each with each, on messages made up for the tests."""

import datetime as dt
import random

import pytest

from lakeprep.operators import templates
from lakeprep.plans.logs import error_templates


def groups(texts):
    """The texts in groups, by comparing each with each until nothing more joins."""
    left, found = sorted(set(texts)), []
    while left:
        waiting, own = [left.pop()], []
        while waiting:
            own.append(waiting.pop())
            words = own[-1].split()
            near = [t for t in left if len(t.split()) == len(words) and 3 * sum(a == b for a, b in zip(t.split(), words, strict=True)) >= 2 * len(words)]
            left = [t for t in left if t not in near]
            waiting += near
        found.append(sorted(own))
    return sorted(found)


@pytest.mark.parametrize("size", [1024, 8])
def test_groups_of_messages(spark, monkeypatch, size):
    monkeypatch.setattr(templates, "_SLICE", size)
    rng = random.Random(5)
    texts = [f"request {i} to host{i % 7} failed after {rng.randrange(40)} ms" for i in range(150)]
    texts += [" ".join(rng.choices(["a", "b", "c", str(i)], k=rng.randint(0, 7))) for i in range(250)] + [f"{i} {i + 1} x" for i in range(20)] + [" ", ""]
    found = {}
    for r in templates.message_groups(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        found.setdefault(r["group"], []).append(r["text"])
    assert sorted(map(sorted, found.values())) == groups(texts)


def test_errors_by_template(spark):
    def at(i):
        return dt.datetime(2025, 1, 1, i)

    rows = [("cannot read file a.txt from disk", "A", at(3)), ("cannot read file b.txt from disk", None, at(1)), ("cannot read file b.txt from disk", "B", None), ("stop", None, None), (None, None, at(2))]
    found = {tuple(map(repr, r)) for r in error_templates(spark.createDataFrame(rows, "text string, error_class string, ts timestamp_ntz")).collect()}
    assert found == {tuple(map(repr, r)) for r in [
        ("cannot read file a.txt from disk", "cannot read file * from disk", 2, 3, 1, ["A", "B"], at(1), at(3)), ("stop", "stop", 1, 1, 1, [], None, None), ("", "", 1, 1, 1, [], at(2), at(2))]}
