"""Scores of links against the exact solution, on link graphs made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from lakeprep.operators.ranking import link_scores
from lakeprep.plans.pages import ranked_links


def exact(links, urls):
    """The reader's chances by solving for all URLs at once."""
    urls = sorted(urls)
    n, move = len(urls), np.zeros((len(urls), len(urls)))
    for page in urls:
        targets = [u for p, u in links if p == page]
        for u in targets or urls:
            move[urls.index(u), urls.index(page)] = 1 / (len(targets) or n)
    return dict(zip(urls, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("kind", ["any", "ring", "hub", "no links"])
def test_scores_are_exact(spark, kind):
    rng = random.Random(7)
    pages = [f"p{i}" for i in range(30)]
    links = {(p, rng.choice([*pages, "x", "y"])) for p in pages for _ in range(3)}
    if kind == "ring":
        links = {(p, pages[i - 1]) for i, p in enumerate(pages)} | {("p3", "x")}
    elif kind == "hub":
        links |= {(p, "p0") for p in pages} | {("p0", p) for p in pages}
    elif kind == "no links":
        links = set()
    links = {(p, u) for p, u in links if p != u}
    found = link_scores(spark.createDataFrame(sorted(links), "page string, url string"), spark.createDataFrame([(p,) for p in pages], "page string")).collect()
    expected = exact(links, {*pages, *(u for _, u in links)})
    assert {r["url"] for r in found} == set(expected) and sum(r["score"] for r in found) == pytest.approx(1)
    for r in found:
        assert r["score"] == pytest.approx(expected[r["url"]], rel=1e-4)
        assert (r["n_links"], r["fetched"]) == (sum(u == r["url"] for _, u in links), r["url"] in pages)


def test_links_of_fetched_pages(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [(1, "http://a/x", at, b"<a href='/old'>", 200), (2, "http://a/x", at, b"<a href=' y#top '><a href='y'><a href='x'><a href='mailto:m@a'><a href='https://b/'>", 200),
            (3, "http://a/y", at, b"none", 200), (4, "http://a/z", at, b"<a href='y'>", 404)]
    table = spark.createDataFrame([(*r, "web") for r in rows], "fetch_id long, source_url string, fetched_at timestamp_ntz, content binary, http_status int, kind string")
    found = {r["url"]: (r["n_links"], r["fetched"]) for r in ranked_links(table).collect()}
    assert found == {"http://a/x": (0, True), "http://a/y": (1, True), "https://b/": (1, False)}
