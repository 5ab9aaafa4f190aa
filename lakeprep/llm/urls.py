"""Allowing and blocking pages by their URL.

Rules for hosts and paths come first, the longest that fits. All other URLs are judged by what is known of URLs like
them. Each host has a tree of path segments. Numbers and long hexadecimal names become a wildcard, and so do
branches whose share of bad URLs does not differ from their siblings' by more than chance would have it among
so many; however many there are, one that differs keeps its name. Each leaf is a template; one whose share
of bad URLs, drawn towards that of its host and of all URLs, reaches a limit is rejected with all it covers.

Everything is done with DataFrame functions. URLs are counted by host and path before the tree is built,
so a host with a third of all pages is as light as its paths are few.

Whether a URL is bad is a label that the caller gives, for all pages or for some. ``mostly_links`` labels a page that has been
read: one whose text is for the most part links and adverts. Without labels, words in the URL stand for them. A URL that is null
or has no host is judged by the share of bad URLs without one. Repeated rows count, and are judged, each for itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.workspace import materialize, run_dir

#: Levels of the tree. What is deeper counts as one last segment.
LEVELS = 5
#: Standard errors that keep a branch apart from its siblings.
APART = 3.0
#: URLs that the wider share of bad ones counts for.
PRIOR = 4.0
REJECTED = 0.5

#: Words that mark a URL as bad where they stand by themselves.
BAD_WORDS = ("adult", "porn", "xxx", "sex", "escort", "casino", "poker", "bet", "bets", "betting", "gambling", "pills", "viagra",
             "cialis", "pharmacy", "warez", "crack", "torrent")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both are empty for a URL that is null or has no ``://``."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (verdict, rule) of the longest of ``rules`` (verdict, ``host/path``) that fits, else null.

    A rule fits its host and all subdomains, where the path starts as the rule's does.
    """
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        fitting.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<verdict: string, rule: string>")


def is_bad(host: Column, path: Column, words: Sequence[str] = BAD_WORDS) -> Column:
    """Whether one of ``words`` stands by itself in the host or path."""
    return F.concat(host, path).rlike(rf"(?i)(?<![a-z])(?:{'|'.join(words)})(?![a-z])")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it stands in the result."""
    return F.transform(F.array(value), use)[0]


def _characters(html: Column) -> Column:
    """Characters of text, white space and tags aside."""
    return F.length(F.regexp_replace(F.replace(html, F.lit(" ")), r"<[^<>]*>?|\s+", ""))


def _behind(parts: Column) -> Column:
    return F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1)))


def _lower_length(text: Column) -> Column:
    """Characters in lower case, where the Turkish capital İ has two."""
    return F.length(F.lower(text))


def _visible(html: Column) -> Column:
    """The page without scripts, styles, title and comments; one without an end reaches to the next."""

    def rest(part: Column) -> Column:
        element = F.regexp_extract(part, r"(?is)^(scrip|style|title).*?(?=</\1|\z)", 0)
        hidden = F.when(part.startswith("!"), F.substring_index(part, "-->", 1)).otherwise(element)
        return F.substring(part, _lower_length(hidden) + 1, F.length(part))

    starts = F.split(html, r"(?i)<(?=(?:script|style|title)\b|!--)")
    return _with(starts, lambda parts: F.concat(parts[0], F.array_join(F.transform(_behind(parts), rest), "")))


def _characters_inside(html: Column, start: str, *ends: str) -> Column:
    """Characters of text in lower case from each ``start``, which may lie in a tag, to the first of ``ends`` after it."""

    def inside(part: Column) -> Column:
        for end in ends:
            part = F.substring_index(part, end, 1)
        return _characters(F.concat(F.lit("<"), F.lower(part)))

    sizes = _with(F.split(html, f"(?i){start}"), lambda parts: F.transform(_behind(parts), inside))
    return F.aggregate(sizes, F.lit(0), lambda total, n: total + n)


#: What stands before the word is looked at where the word is found, not at each character of a page.
_ADVERT = r"""class(?<=\bclass)\s*=\s*["']?[^"'<>=]{0,200}?(?<![\w-])(?:ads?|advert\w*|sponsored|promo)(?![\w-])"""


def mostly_links(html: Column, share: float = 0.5) -> Column:
    """Whether links and parts named as adverts make up ``share`` of a page's text; null for a page that is null or has no text."""

    def judged(text: Column) -> Column:
        found = _characters_inside(text, r"<a\b", "</a", "</A") + _characters_inside(text, _ADVERT, "</")
        return F.try_divide(found, _characters(text)) >= share

    return _with(_visible(html), judged)


def _segments(path: Column) -> Column:
    """Up to ``LEVELS`` segments, with a wildcard for numbers and long hexadecimal names."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    shaped = F.transform(parts, lambda s: F.when(s.rlike(r"^(?:\d+|[0-9a-fA-F-]{16,})(?:\.\w{1,5})?$"), F.lit("*")).otherwise(s))
    tail = F.array_join(F.slice(shaped, LEVELS, F.greatest(F.size(shaped) - LEVELS + 1, F.lit(0))), "/")
    return F.when(F.size(shaped) > LEVELS, F.concat(F.slice(shaped, 1, LEVELS - 1), F.array(tail))).otherwise(shaped)


def path_templates(counted: DataFrame) -> DataFrame:
    """``counted`` (host, segments, urls, bad) with the ``template`` that covers each row's segments."""
    spark = counted.sparkSession
    tree = counted.withColumn("template", F.array().cast("array<string>"))
    for level in range(1, LEVELS + 1):
        tree = materialize(tree, run_dir(spark, "url_templates"))
        segment = F.get("segments", F.lit(level - 1))
        branches = (tree.filter(segment.isNotNull()).groupBy("host", "template", segment.alias("segment"))
                    .agg(F.sum("urls").alias("urls"), F.sum("bad").alias("bad")))
        parents = branches.groupBy("host", "template").agg(F.count(F.lit(1)).alias("values"), F.sum("urls").alias("all_urls"), F.sum("bad").alias("all_bad"))
        share = (F.col("all_bad") + 0.5) / (F.col("all_urls") + 1)
        # Chance gives a branch its number of bad URLs with a probability of at most exp(-surprise), be they few or many.
        good = F.col("urls") - F.col("bad")
        surprise = (F.when(F.col("bad") > 0, F.col("bad") * F.log(F.col("bad") / (F.col("urls") * share))).otherwise(0.0)
                    + F.when(good > 0, good * F.log(good / (F.col("urls") * (1 - share)))).otherwise(0.0))
        alike = surprise <= APART**2 / 2 + F.log("values")
        merged = branches.join(parents, ["host", "template"]).select(
            "host", "template", "segment", F.when((F.col("values") > 1) & alike, F.lit("*")).otherwise(F.col("segment")).alias("step"))
        tree = (tree.withColumn("segment", segment).join(merged, ["host", "template", "segment"], "left")
                .withColumn("template", F.when(F.col("step").isNull(), F.col("template")).otherwise(F.concat("template", F.array("step"))))
                .drop("segment", "step"))
    return materialize(tree, run_dir(spark, "url_templates"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], *, key: str = "page_id", url: str = "url", bad: Column | None = None) -> DataFrame:
    """(``key``, host, path, rule, verdict, template) for every row; ``verdict`` is ``allow`` or ``block``.

    ``bad`` says of each page whether it is bad, or is null where that is not known; by default, ``is_bad`` tells by the URL.
    """
    host, path = host_and_path(F.col(url))
    split = pages.select(F.col(key), host.alias("host"), path.alias("path"), (is_bad(host, path) if bad is None else bad).alias("bad"))
    split = split.select(F.col(key), "host", "path", _segments(F.col("path")).alias("segments"), "bad")
    split = materialize(split, run_dir(pages.sparkSession, "labelled_urls"))
    counted = split.groupBy("host", "segments").agg(F.count("bad").alias("urls"), F.count_if("bad").alias("bad"))
    tree = path_templates(counted)
    totals = [tree.groupBy(*by).agg(F.sum("urls").alias(f"{name}_urls"), F.sum("bad").alias(f"{name}_bad"))
              for name, by in (("all", []), ("host", ["host"]), ("own", ["host", "template"]))]
    overall = totals[0].first()
    share = F.lit(((overall["all_bad"] or 0) + 0.5) / ((overall["all_urls"] or 0) + 1))
    for name in ("host", "own"):
        share = (F.col(f"{name}_bad") + PRIOR * share) / (F.col(f"{name}_urls") + PRIOR)
    judged = totals[2].join(totals[1], "host").select("host", "template", (share >= REJECTED).alias("rejected"))
    known = tree.join(judged, ["host", "template"]).select("host", "segments", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "rejected")
    ruled = rule_for(F.col("host"), F.col("path"), rules)
    return split.join(known, ["host", "segments"], "left").withColumn("ruled", ruled).select(
        F.col(key), "host", "path", "ruled.rule",
        F.coalesce("ruled.verdict", F.when(F.col("rejected"), F.lit("block")).otherwise("allow")).alias("verdict"), "template")
