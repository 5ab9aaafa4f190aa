"""Labels of pages by their content, and URLs of pages that were left out when judging. All pages are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lakeprep.llm.urls import host_and_path, judge_urls, mostly_links, rule_for

PAGES = [("<p>Plain text without any link", False), ("<a href='x'>only links</a> <A HREF=y>here</A>", True), (None, None), ("", None), ("<script>x</script><br>", None),
         ("<title>a long title counts for nothing</title><a>link</a><p>abcde", False), ("<div class='ad box'>buy this now</div>short", True),
         ("<div class='shadow ad-free'>nothing to buy</div>", False), ("<!-- <p>much text in a comment --><a>link</a>x", True), ("<a>never ends", True)]


def test_pages_of_links_and_adverts(spark):
    table = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAGES)], "id int, html string")
    found = {r["id"]: r["bad"] for r in table.select("id", mostly_links(F.col("html")).alias("bad")).collect()}
    assert [found[i] for i in range(len(PAGES))] == [bad for _, bad in PAGES]


def plainly_mostly_links(page):
    def characters(text):
        return len(re.sub(r"<[^<>]*>?|\s+", "", text))

    def inside(text, start, end):
        return sum(characters("<" + part.lower().partition(end)[0]) for part in re.split(start, text, flags=re.I)[1:])

    text, *hidden = re.split(r"<(?=(?:script|style|title)\b|!--)", page, flags=re.I)
    for part in hidden:
        at = part.lower().find("-->" if part[0] == "!" else f"</{part[:5].lower()}")
        text += part[at:] if at >= 0 else ""
    advert = r"""\bclass(?a:\s*=\s*["']?[^"'<>=]{0,200}?(?<![\w-])(?:ads?|advert\w*|sponsored|promo)(?![\w-]))"""
    found = inside(text, r"<a\b", "</a") + inside(text, advert, "</")
    return found / characters(text) >= 0.5 if characters(text) else None


def test_labels_of_odd_pages_equal_plain_ones(spark):
    rng = random.Random(5)
    parts = ["<a", "<A href=x", "</a", "</A>", "</article>", ">", "<", "<!--", "-->", "--", "<script", "</ScRipt>", "<STYLE>", "</style", "<title>", "</Title>", "<titles>", "<p>",
             " ", "\n", "\t ", "x", "long text ", "İ", "é", "𝒳", " class = 'box ad'", "<b Class=promo", "subclass=ads", "class", "=", "'"]
    pages = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]
    table = spark.createDataFrame(list(enumerate(pages)), "id int, html string")
    found = dict(table.select("id", mostly_links(F.col("html"))).collect())
    assert [(p, found[i]) for i, p in enumerate(pages) if found[i] != plainly_mostly_links(p)] == []


def test_only_links_and_adverts_are_put_in_lower_case(spark):
    plan = spark.createDataFrame([("<p>", )], "html string").select(mostly_links(F.col("html")))._jdf.queryExecution().analyzed().toString()
    assert "lower(substring_index(" in plan and "substring_index(lower(" not in plan


@pytest.mark.parametrize("part", ["<a ", "<a>x", "<script>", "<div class=ad>", "<!-- "])
def test_long_pages_are_read_in_linear_time(spark, part):
    page = part * (300_000 // len(part))
    assert spark.createDataFrame([(page,)], "html string").select(mostly_links(F.col("html"))).count() == 1


def test_pages_left_out_are_judged_by_those_like_them(spark):
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        # A third of all pages are on one host. Bad pages stand in two of its sections, and everywhere on another host.
        host, section = rng.choice(["big", "big", "spam", "a", "b", "c"]), rng.choice(["news", "deals", "offers", "people", "sport"])
        likely = 0.95 if host == "spam" or host == "big" and section in ("deals", "offers") else 0.03
        rows.append((i, f"https://{host}.example/{section}/{rng.randrange(900)}", rng.random() < likely, i % 4 == 0))
    table = spark.createDataFrame(rows, "page_id long, url string, bad boolean, held_out boolean")
    found = {r["page_id"]: r["verdict"] for r in judge_urls(table, [], bad=F.when(~F.col("held_out"), F.col("bad"))).collect()}
    right = [(found[i] == "block") == bad for i, _, bad, held_out in rows if held_out]
    assert len(found) == len(rows) and sum(right) / len(right) > 0.94


def test_hosts_paths_and_rules_equal_plain_ones(spark):
    rng = random.Random(4)
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    urls = ["".join(rng.choices(["http", "://", "Example", "example", ".", "net", "com", "org", "/", "en", "de", "fr", "?", "#", "a", "é", "://"], k=rng.randint(0, 12))) for _ in range(3000)]
    urls += [f"https://{h}/{p}" for h in ("www.example.net", "example.com", "x.org", "notexample.net", "net") for p in ("en/1", "de/", "fr", "fr/x?y", "")]
    host, path = host_and_path(F.col("url"))
    table = spark.createDataFrame([(u,) for u in [*urls, None]], "url string")
    for url, found_host, found_path, rule in table.select("url", host, path, rule_for(host, path, rules)["rule"]).collect():
        rest = (url or "").partition("://")[2]
        end = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
        own, tail = rest[:end], rest[end:]
        own = "".join(c.lower() if c.isascii() else c for c in own)
        plain_path = tail[: min([i for i, c in enumerate(tail) if c in "?#"], default=len(tail))]
        fits = [r for _, r in rules if (own == r.split("/")[0] or own.endswith("." + r.split("/")[0])) and plain_path.startswith("/" + r.partition("/")[2])]
        assert (found_host, found_path, rule) == (own, plain_path, max(fits, key=len, default=None)), url
