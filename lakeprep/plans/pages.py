"""Jobs over fetch results (``fetched_objects``): page extraction, layout watch, fetch reports.

Pages are successful (HTTP 200) ``web`` fetches with a non-empty body. Row filters and the
columns a stage needs are applied in the JVM before any body reaches a Python worker, and only
the HTML parse itself runs there (see :mod:`lakeprep.operators.extract`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.common import byte_length, monday_of, norm_faculty, url_host
from lakeprep.functions.json import is_json_object
from lakeprep.functions.text import joined_text
from lakeprep.functions.urls import link_target, same_host_target
from lakeprep.operators import contracts as C
from lakeprep.operators import extract as X
from lakeprep.operators import search as S
from lakeprep.operators.ranking import link_scores
from lakeprep.operators.tables import publish_table
from lakeprep.plans.feed import students_contract
from lakeprep.sources.tables import read_table, spread
from lakeprep.workspace import materialize, run_dir, table_name

PAGE_KIND = "web"
API_KIND = "json"
TOP_K = 10
SIZE_QUANTILES = (0.5, 0.9, 0.99)
SIZE_SKETCH_K = 2048


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetched_objects")


def web_pages(objects: DataFrame) -> DataFrame:
    """Successful web fetches with a non-empty body."""
    return objects.filter((F.col("kind") == PAGE_KIND) & (F.col("http_status") == 200) & (F.octet_length("content") > 0))


def page_rows(objects: DataFrame) -> DataFrame:
    """What the parser needs of every page: fetch_id, site, fetched_at, content."""
    return web_pages(objects).select("fetch_id", url_host("source_url").alias("site"), "fetched_at", "content")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted fields of every page (fetch_id, site, fetched_at, title, h1, article, links, has_*)."""
    return X.extract_html(spread(page_rows(_objects(spark, data_dir))))


def extract_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, main heading, article text and link targets of every fetched page."""
    return pages(spark, data_dir).select("fetch_id", "site", "title", "h1", "article", "links")


def detect_layout_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: pages without a heading or article, and when complete pages were last seen."""
    p = pages(spark, data_dir)
    complete = F.col("h1").isNotNull() & F.col("article").isNotNull()
    return p.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("h1").isNull()).alias("n_no_h1"),
        F.count_if(F.col("article").isNull()).alias("n_no_article"),
        F.bool_or(~complete).alias("flagged"),
        F.max(F.when(complete, F.col("fetched_at"))).alias("last_complete_at"),
        F.min(F.when(~complete, F.col("fetched_at"))).alias("first_incomplete_at"))


def scrape_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and week: pages lacking a title, heading or article; flagged when most do.

    The extracted fields are written once as a table below this run's folder and the weekly
    report is computed from that table.
    """
    extracted = materialize(pages(spark, data_dir), f"{run_dir(spark, 'scrape_watch')}/pages")
    incomplete = ~(F.col("has_title") & F.col("has_h1") & F.col("has_article"))
    r = extracted.groupBy("site", monday_of("fetched_at").alias("week")).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(~F.col("has_title")).alias("n_no_title"),
        F.count_if(~F.col("has_h1")).alias("n_no_h1"),
        F.count_if(~F.col("has_article")).alias("n_no_article"),
        F.count_if(incomplete).alias("n_incomplete"))
    return r.withColumn("flagged", F.col("n_incomplete") * 2 > F.col("n_pages"))


def page_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best pages per search request by BM25 over title and article text."""
    docs = pages(spark, data_dir).select("fetch_id", "title", "article")
    postings, stats = S.build_index(docs, "fetch_id", joined_text("title", "article"))
    terms = S.request_terms(read_table(spark, data_dir, "search_requests"), "request_id", "query_text")
    return S.search(postings, stats, terms, TOP_K).select(
        "request_id", "rank", F.col("doc_id").alias("fetch_id"), "score")


def uncrawled_links(objects: DataFrame) -> DataFrame:
    """URLs on a page's own host that pages link to and that ``objects`` has no fetch of.

    A page's links are reduced to different ones before they are resolved.
    """
    found = X.extract_html(spread(web_pages(objects).select("source_url", "fetched_at", "content")))
    links = found.select("source_url", "fetched_at", F.explode("links").alias("link"))\
        .groupBy("source_url", "link").agg(F.min("fetched_at").alias("seen"))
    own = links.select("source_url", "seen", same_host_target("source_url", "link").alias("url")).filter("url is not null")
    known = objects.select(F.col("source_url").alias("url")).distinct()
    return own.join(known, "url", "left_anti").groupBy("url").agg(
        F.count_distinct("source_url").alias("n_pages"), F.min("seen").alias("first_seen"))


def list_uncrawled_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next crawl's work list: pages that fetched pages link to and nobody has fetched."""
    return uncrawled_links(_objects(spark, data_dir))


def ranked_links(objects: DataFrame) -> DataFrame:
    """Every fetched page and every URL that pages link to, by the links that lead there; of a page fetched again only the last state counts."""
    last = web_pages(objects).groupBy("source_url").agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
    latest = web_pages(objects).select("fetch_id", "content").join(last, "fetch_id")
    read = X.extract_html(spread(latest)).select(F.col("source_url").alias("page"), "links")
    read = materialize(read, run_dir(objects.sparkSession, "page_links"))
    found = read.select("page", F.explode(F.array_distinct("links")).alias("link")).select("page", link_target("page", "link").alias("url"))
    return link_scores(found.filter("url <> page").distinct(), read.select("page"))


def rank_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web addresses by importance, so that those that many or important pages link to are fetched and shown first."""
    return ranked_links(_objects(spark, data_dir))


def unpack_items(objects: DataFrame, contract: C.Contract) -> DataFrame:
    """One row for each element of the ``items`` of fetched API pages, read by ``contract``.

    A page that is no JSON object with an array of items gives one row with item 0 and the error
    ``unreadable``; an element that is no object has null fields and the error ``not_an_object``.
    """
    ok = (F.col("kind") == API_KIND) & (F.col("http_status") == 200) & F.col("content").isNotNull()
    text = F.col("content").cast("string")
    pages = spread(objects.filter(ok).select("fetch_id", norm_faculty("faculty").alias("faculty"), "content"))\
        .select("fetch_id", "faculty", F.when(F.is_valid_utf8(text), text).alias("text"))
    listed = F.try_variant_get(F.try_parse_json("text"), "$.items", "array<variant>")
    pages = pages.select("fetch_id", "faculty", F.when(is_json_object("text"), listed).alias("values"),
                         F.from_json("text", "items array<string>")["items"].alias("texts"))
    # The variant tells an object from a text that looks like one; the texts keep numbers as they are written.
    items = F.transform("values", lambda value, i: F.struct(
        (i + 1).alias("item_no"), F.when(F.schema_of_variant(value).startswith("OBJECT"), F.get("texts", i)).alias("payload"),
        F.when(~F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False)), "not_an_object").alias("error")))
    unreadable = F.array(F.struct(F.lit(0).alias("item_no"), F.lit(None).cast("string").alias("payload"), F.lit("unreadable").alias("error")))
    rows = pages.select("fetch_id", "faculty", F.inline(F.coalesce(items, unreadable)))
    fields = [f.name for f in contract.fields]
    return C.conform(rows, contract, keep=["fetch_id", "item_no", "faculty", "error"]).select("fetch_id", "item_no", "faculty", *fields, "error")


def unpack_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student records inside fetched API pages as typed rows."""
    return unpack_items(_objects(spark, data_dir), students_contract(spark, data_dir))


def page_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each successful re-fetch of a URL: the previous successful fetch and whether bytes changed.

    Only the digest and length of each body are carried into the per-URL window, not the body.
    """
    ok = _objects(spark, data_dir).filter((F.col("http_status") == 200) & F.col("content").isNotNull())\
        .select("fetch_id", "source_url", "fetched_at", F.sha2("content", 256).alias("digest"),
                byte_length("content").alias("size"))
    w = Window.partitionBy("source_url").orderBy("fetched_at", "fetch_id")
    prev = ok.select("*", F.lag("fetch_id").over(w).alias("prev_fetch_id"), F.lag("digest").over(w).alias("prev_digest"),
                     F.lag("size").over(w).alias("prev_size"))
    return prev.filter(F.col("prev_fetch_id").isNotNull()).select(
        "fetch_id", "source_url", "prev_fetch_id",
        ((F.col("digest") != F.col("prev_digest")) | (F.col("size") != F.col("prev_size"))).alias("changed"),
        (F.col("size") - F.col("prev_size")).alias("size_delta"))


def retry_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs whose latest fetch had no response or a server error, with attempts and last success."""
    objs = _objects(spark, data_dir).select("fetch_id", "source_url", "fetched_at", "http_status")
    per_url = objs.groupBy("source_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("fetch_id", "fetched_at", "http_status"), F.struct("fetched_at", "fetch_id")).alias("last"),
        F.max(F.when(F.col("http_status") == 200, F.col("fetched_at"))).alias("last_success_at"))
    status = F.col("last.http_status")
    reason = F.when(status.isNull(), "no_response").when((status >= 500) & (status <= 599), "server_error")
    return per_url.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "source_url", "reason", "attempts", F.col("last.fetch_id").alias("last_fetch_id"),
        F.col("last.fetched_at").alias("last_fetched_at"), "last_success_at")


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source host: requests, no-response and HTTP-error counts, error statuses and ratio."""
    objs = _objects(spark, data_dir).select(url_host("source_url").alias("host"), "http_status", "fetched_at")
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    r = objs.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("http_status").isNull()).alias("n_no_response"),
        F.count_if(F.col("http_status") != 200).alias("n_http_error"),
        F.array_sort(F.collect_set(F.when(F.col("http_status") != 200, F.col("http_status")))).alias("statuses"),
        F.max(F.when(failed, F.col("fetched_at"))).alias("last_failure_at"))
    ratio = (F.col("n_no_response") + F.col("n_http_error")).cast("double") / F.col("n_requests").cast("double")
    return r.select("host", "n_requests", "n_no_response", "n_http_error", "statuses",
                    ratio.alias("failure_ratio"), "last_failure_at")


def approx_object_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind: exact count and maximum, and size quantiles from a mergeable KLL sketch.

    Each task builds a sketch of bounded size and sketches merge in the shuffle, so the cost per
    kind does not grow with its count; k=2048 keeps the rank error well under one percent.
    """
    ok = _objects(spark, data_dir).filter((F.col("http_status") == 200) & F.col("content").isNotNull())\
        .select("kind", byte_length("content").alias("size"))
    agg = ok.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.kll_sketch_agg_bigint("size", F.lit(SIZE_SKETCH_K)).alias("sk"),
        F.max("size").alias("max_size"))
    qs = [F.kll_sketch_get_quantile_bigint("sk", F.lit(q)).alias(f"p{round(q * 100)}") for q in SIZE_QUANTILES]
    return agg.select("kind", "n_objects", *qs, "max_size")


def ingestion_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcomes and bytes by faculty, kind and day with rollup subtotals, published by name."""
    objs = _objects(spark, data_dir).select(
        norm_faculty("faculty").alias("faculty"), "kind", F.to_date("fetched_at").alias("day"),
        "http_status", "source_url", byte_length("content").alias("size"))
    ok = F.col("http_status") == 200
    mart = objs.rollup("faculty", "kind", "day").agg(
        F.grouping_id().cast("int").alias("gid"),
        F.count(F.lit(1)).alias("n_fetched"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(F.col("http_status").isNotNull() & ~ok).alias("n_http_error"),
        F.count_if(F.col("http_status").isNull()).alias("n_no_response"),
        F.coalesce(F.sum(F.when(ok, F.col("size"))), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.count_distinct("source_url").alias("n_sources"))
    # grouping_id has one bit per rolled-up column: 0, 1, 3, 7 -> level 0, 1, 2, 3.
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    out = mart.select("faculty", "kind", "day", level.cast("int").alias("level"), "n_fetched", "n_ok",
                      "n_http_error", "n_no_response", "n_bytes", "n_sources")
    name = table_name("ingestion_dashboard")
    return publish_table(out, name, f"{run_dir(spark, 'ingestion_dashboard')}/{name}")


# Expected-result SQL (DuckDB dialect, tables registered as views under their names) stating what
# the fetch reports return; tests compare the Spark jobs with them on small tables.
PAGE_CHANGE_HISTORY_SQL = r"""
WITH ok AS (
  SELECT fetch_id, source_url, fetched_at, sha256(content) AS digest, octet_length(content)::BIGINT AS size
  FROM fetched_objects WHERE http_status = 200 AND content IS NOT NULL),
w AS (
  SELECT *, lag(fetch_id) OVER (PARTITION BY source_url ORDER BY fetched_at, fetch_id) AS prev_fetch_id,
         lag(digest) OVER (PARTITION BY source_url ORDER BY fetched_at, fetch_id) AS prev_digest,
         lag(size) OVER (PARTITION BY source_url ORDER BY fetched_at, fetch_id) AS prev_size
  FROM ok)
SELECT fetch_id, source_url, prev_fetch_id, (digest <> prev_digest OR size <> prev_size) AS changed,
       size - prev_size AS size_delta
FROM w WHERE prev_fetch_id IS NOT NULL
"""

RETRY_FAILED_FETCHES_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
         count(*) OVER (PARTITION BY source_url) AS attempts,
         max(CASE WHEN http_status = 200 THEN fetched_at END) OVER (PARTITION BY source_url) AS last_success_at
  FROM fetched_objects)
SELECT source_url, CASE WHEN http_status IS NULL THEN 'no_response' ELSE 'server_error' END AS reason,
       attempts::BIGINT AS attempts, fetch_id AS last_fetch_id, fetched_at AS last_fetched_at, last_success_at
FROM r WHERE rn = 1 AND (http_status IS NULL OR http_status BETWEEN 500 AND 599)
"""
