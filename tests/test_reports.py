"""Delivery gaps, error incidents, term suggestions and page links on small made-up rows."""

import datetime as dt
import random

from lakeprep.functions.urls import resolve
from lakeprep.operators import contracts as C
from lakeprep.operators.extract import parse_page
from lakeprep.operators.spelling import nearest_terms
from lakeprep.plans.feed import delivery_gaps
from lakeprep.plans.logs import error_incidents
from lakeprep.plans.pages import uncrawled_links, unpack_items


def test_days_without_a_delivery(spark):
    files = [("v1", "fst/v1/2024-10-01T10-00-00_1.jsonl"), ("v1", "fst/v1/2024-10-01T10-00-00_2.jsonl"), ("v1", "fst/v1/2024-10-04T00-00-00_3.jsonl"),
             ("v2", "fmp/v2/2024-10-06T00-00-00_4.jsonl"), ("v1", "fst/v1/no-time.jsonl"), ("v1", None)]
    found = {tuple(r) for r in delivery_gaps(spark.createDataFrame(files * 2, "source string, drop_file string")).collect()}
    day = lambda d: dt.date(2024, 10, d)
    assert found == {("v1", "fst", day(2), day(3), 2, files[1][1], False), ("v1", "fst", day(5), day(6), 2, files[2][1], True)}


def test_incidents_end_after_half_an_hour(spark):
    rng, start = random.Random(3), dt.datetime(2024, 10, 1)
    rows = [(h, start + dt.timedelta(minutes=m), rng.randrange(3), rng.choice(["A", "B", None]))
            for h in ("x", "y", None) for m in [0, 30, 60, 91, *(rng.randrange(200, 3000) for _ in range(60))]]
    expected = set()
    for host in ("x", "y", None):
        group: list = []
        for row in sorted((r for r in rows if r[0] == host), key=lambda r: r[1]) + [None]:
            if group and (row is None or row[1] - group[-1][1] > dt.timedelta(minutes=30)):
                expected.add((host, group[0][1], group[-1][1], len(group), len({r[2] for r in group}), tuple(sorted({r[3] for r in group} - {None}))))
                group = []
            group.append(row)
    errors = spark.createDataFrame([*rows, ("x", None, 1, "A")], "host string, ts timestamp_ntz, file_id int, error_class string")
    assert {(*r[:5], tuple(r[5])) for r in error_incidents(errors).collect()} == expected


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_each_with_each(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(1, 10))) for _ in range(500)})
    rng.shuffle(words)
    known, unknown = [(w, rng.randrange(1, 4)) for w in words[:200]], words[200:] + ["z" * 5000]
    found = nearest_terms(spark.createDataFrame([(w,) for w in unknown], "term string"), spark.createDataFrame(known, "term string, n_docs long"))
    for term, *got in found.collect():
        most = 2 if len(term) > 5 else 1 if len(term) > 2 else 0
        near = [(_distance(term, w), -n, w) for w, n in known] if len(term) < 100 else []
        best = min((x for x in near if x[0] <= most), default=None)
        assert got == ([best[2], best[0], -best[1]] if best else [None] * 3), term
    assert found.count() == len(unknown)


def test_links_resolve_by_the_standard():
    # The examples of RFC 3986, section 5.4, without fragments.
    examples = {"g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
                "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q", "g#s": "http://a/b/c/g", ";x": "http://a/b/c/;x",
                "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "..": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../../g": "http://a/g",
                "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", "..g": "http://a/b/c/..g", "./g/.": "http://a/b/c/g/",
                "g/../h": "http://a/b/c/h", "g;x=1/../y": "http://a/b/c/y", "g?y/../x": "http://a/b/c/g?y/../x"}
    assert {link: resolve("http://a/b/c/d;p?q", link) for link in examples} == examples
    assert resolve("http://a", "g") == "http://a/g"


def test_links_that_nobody_fetched(spark):
    page = '<a href=" /new#part ">x</a><a href="new">y</a><a href="/old">z</a><a href="http://b/x">b</a><a href="mailto:x@a">m</a><a href="HTTP://A/é ?q">é</a>'
    t = dt.datetime(2024, 10, 1)
    rows = [("http://a/p", "web", 200, t, page.encode()), ("http://a/q", "web", 200, t - dt.timedelta(1), page.encode()),
            ("http://a/q", "web", 200, t, page.encode()), ("http://a/old", "pdf", 500, t, None), (None, "web", 200, t, page.encode())]
    objects = spark.createDataFrame(rows, "source_url string, kind string, http_status int, fetched_at timestamp_ntz, content binary")
    assert {tuple(r) for r in uncrawled_links(objects).collect()} == {
        ("http://a/new", 2, t - dt.timedelta(1)), ("HTTP://A/é ?q", 2, t - dt.timedelta(1))}


def test_first_element_counts_not_the_first_to_close():
    found = parse_page(b"<title>T</title><article>outer <article>inner</article> end</article><h1></h1><h1>second</h1>")
    assert (found["title"], found["article"], found["h1"], found["has_h1"]) == ("T", "outer inner end", None, True)


def test_items_of_api_pages(spark):
    contract = C.load_contract(spark.createDataFrame(
        [("s", "id", 1, "bigint", True, ["sid"]), ("s", "grade", 2, "double", False, [])],
        "contract string, field string, position int, data_type string, required boolean, aliases array<string>"), "s")
    bodies = [b'{"items": [{"id": 7, "grade": 1.5}, {"sid": "8"}, {"id": 7.0}, 5, null, "{\\"id\\": 1}", []], "next": null}',
              b'{"items": []}', b'{"items": {}}', b'{"items": [', b'{"items": [{"id": 1, "id": 2}]}', b"\xff", b"", None]
    objects = spark.createDataFrame([(i, "json", " FST ", 200, b) for i, b in enumerate(bodies)] + [(99, "web", "f", 200, bodies[0])],
                                    "fetch_id long, kind string, faculty string, http_status int, content binary")
    found = sorted(map(tuple, unpack_items(objects, contract).collect()), key=lambda r: r[:2])
    assert found == [(0, 1, "fst", 7, 1.5, None), (0, 2, "fst", 8, None, None), (0, 3, "fst", None, None, None),
                     *((0, i, "fst", None, None, "not_an_object") for i in (4, 5, 6, 7)),
                     *((i, 0, "fst", None, None, "unreadable") for i in (2, 3, 4, 5, 6))]
