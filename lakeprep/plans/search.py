"""Search and de-duplication jobs over faculty announcements and the search service's requests.

A document is an announcement's title and body joined by a space (a null part counts as empty).
Requests are ranked by BM25 over the whole corpus; a request's faculty scope (trimmed,
lower-cased; null or empty meaning every faculty) restricts which documents may be returned,
never the corpus statistics.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.common import norm_faculty
from lakeprep.functions.text import joined_text, tokens
from lakeprep.operators import search as S
from lakeprep.operators.phrases import phrase_places, position_postings
from lakeprep.operators.similarity import near_duplicate_groups
from lakeprep.operators.spelling import nearest_terms
from lakeprep.sources.tables import read_table
from lakeprep.workspace import materialize, run_dir

TOP_K = 10
TOP_K_GLOBAL = 5
TOP_TERMS = 20
FREQUENT_TERM_SHARE = 0.01
NEAR_COPY_JACCARD = Fraction(9, 10)
EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "announcements")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def _doc_text():
    return joined_text("title", "body")


def _index(spark: SparkSession, data_dir: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    docs = _announcements(spark, data_dir).select("doc_id", norm_faculty("faculty").alias("scope_faculty"),
                                                  "title", "body")
    return S.build_index(docs, "doc_id", _doc_text(), extra=["scope_faculty"], out=out)


def _scoped_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.request_terms(_requests(spark, data_dir), "request_id", "query_text",
                           extra=[norm_faculty("faculty_scope").alias("scope")])


def _allowed():
    return F.col("scope").isNull() | (F.col("scope") == F.col("scope_faculty"))


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term postings with document lengths, document frequencies and corpus statistics.

    The postings and statistics tables are written to this run's folder and the result is read
    from them, as a search service would load them.
    """
    postings, stats = _index(spark, data_dir, run_dir(spark, "build_search_index"))
    return postings.select("term", "doc_id", "tf", "doc_len", "df",
                           stats.select("n_docs").scalar().alias("n_docs"),
                           stats.select("avg_len").scalar().alias("avg_len"))


def search_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best announcements per request by BM25, every announcement allowed."""
    postings, stats = _index(spark, data_dir)
    terms = S.request_terms(_requests(spark, data_dir), "request_id", "query_text")
    return S.search(postings, stats, terms, TOP_K_GLOBAL)


def scoped_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best announcements per request within the request's faculty scope."""
    postings, stats = _index(spark, data_dir)
    return S.search(postings, stats, _scoped_terms(spark, data_dir), TOP_K, scope="scope", doc_scope="scope_faculty")


def search_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index as stored tables, then answer every request (ten best, scope applied)."""
    postings, stats = _index(spark, data_dir, run_dir(spark, "search_refresh"))
    return S.search(postings, stats, _scoped_terms(spark, data_dir), TOP_K, scope="scope", doc_scope="scope_faculty")


def zero_hit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that find no allowed announcement: no_tokens, out_of_scope or no_match."""
    reqs = _requests(spark, data_dir).select(
        "request_id", "asked_at", "query_text", norm_faculty("faculty_scope").alias("scope"),
        F.array_distinct(tokens(F.col("query_text"))).alias("toks"))
    docs = _announcements(spark, data_dir).select(norm_faculty("faculty").alias("scope_faculty"),
                                                  tokens(_doc_text()).alias("t"))
    term_faculties = docs.select("scope_faculty", F.explode("t").alias("term")).distinct()
    hits = reqs.select("request_id", "scope", F.explode("toks").alias("term")).join(term_faculties, "term")\
        .groupBy("request_id").agg(F.count_if(_allowed()).alias("n_allowed"), F.count(F.lit(1)).alias("n_any"))
    out = reqs.join(hits, "request_id", "left")
    reason = (F.when(F.size("toks") == 0, "no_tokens")
              .when(F.coalesce(F.col("n_allowed"), F.lit(0)) > 0, F.lit(None))
              .when(F.coalesce(F.col("n_any"), F.lit(0)) > 0, "out_of_scope")
              .otherwise("no_match"))
    return out.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "request_id", "asked_at", "query_text", F.size("toks").cast("bigint").alias("n_tokens"), "reason")


def _request_term_counts(spark: SparkSession, data_dir: str, by: list[str]) -> DataFrame:
    reqs = _requests(spark, data_dir)
    terms = reqs.select(*by, F.explode(F.array_distinct(tokens(F.col("query_text")))).alias("term"))
    return terms.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("n_requests"))


def top_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most requested terms per faculty scope (null scope = unscoped requests)."""
    counts = _request_term_counts(spark, data_dir, ["faculty_scope"])
    ranked = S.top_k(counts, ["faculty_scope"], [F.col("n_requests").desc(), F.col("term").asc()], TOP_TERMS,
                     salt=F.xxhash64("term"))
    return ranked.select("faculty_scope", F.col("rank").cast("int"), "term", "n_requests")


def approx_top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms used in at least one percent of requests, with their request counts.

    Counting is a partially aggregated ``groupBy(term)``: each task keeps one counter per term it
    has seen (spilling when needed), so memory per task stays bounded, and the counts are exact,
    which is within any error budget the report allows.
    """
    counts = _request_term_counts(spark, data_dir, [])
    n = _requests(spark, data_dir).select(F.count(F.lit(1)).cast("double")).scalar()
    return counts.filter(F.col("n_requests") >= n * F.lit(FREQUENT_TERM_SHARE)).select(
        "term", F.col("n_requests").cast("double").alias("est_requests"))


def suggest_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every searched term that no announcement has: how often it is asked for, and the nearest term that one has."""
    known = _announcements(spark, data_dir).select(F.explode(F.array_distinct(tokens(_doc_text()))).alias("term"))\
        .groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))
    known = materialize(known, run_dir(spark, "announcement_terms"))
    unknown = _request_term_counts(spark, data_dir, []).join(known, "term", "left_anti")
    return nearest_terms(unknown, known)


def duplicate_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of announcements with identical title and body (nulls equal)."""
    ann = _announcements(spark, data_dir)
    groups = ann.groupBy("title", "body").agg(
        F.min("doc_id").alias("keep_id"),
        F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
        F.count(F.lit(1)).alias("n_copies"),
        F.array_sort(F.collect_set("faculty")).alias("faculties"))
    return groups.filter(F.col("n_copies") >= 2).select("keep_id", "doc_ids", "n_copies", "faculties")


def near_duplicate_announcement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of announcements linked by token-set Jaccard similarity of at least 0.9."""
    ann = _announcements(spark, data_dir).select("doc_id", "title", "body")
    return near_duplicate_groups(ann, "doc_id", _doc_text(), NEAR_COPY_JACCARD)


def export_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per announcement, written as JSON Lines and read back.

    Keys: id (doc_id as a decimal string), faculty, lang, url, title, body, published_at. Null
    values are written as JSON null. The same input always gives the same documents.
    """
    ann = _announcements(spark, data_dir)
    doc = F.to_json(F.struct(
        F.col("doc_id").cast("string").alias("id"), "faculty", "lang", "url", "title", "body",
        F.date_format("published_at", EXPORT_TIME_FORMAT).alias("published_at")),
        {"ignoreNullFields": "false"})
    out = run_dir(spark, "export_search_documents")
    ann.select(doc.alias("value")).write.mode("overwrite").text(out)
    back = spark.read.text(out).select(F.from_json("value", "id string, faculty string, lang string, url string, "
                                                            "title string, body string, published_at string").alias("d"))
    return back.select("d.id", "d.faculty", "d.lang", "d.url", "d.title", "d.body",
                       F.to_timestamp_ntz("d.published_at", F.lit(EXPORT_TIME_FORMAT)).alias("published_at"))


# Expected-result SQL (DuckDB dialect, tables registered as views under their names) stating what
# search_announcements returns; tests compare the Spark job with it on small tables.
SEARCH_ANNOUNCEMENTS_SQL = r"""
WITH docs AS (
  SELECT doc_id, regexp_extract_all(lower(concat_ws(' ', coalesce(title, ''), coalesce(body, ''))),
                                    '[\p{L}\p{N}]+') AS toks
  FROM announcements),
stats AS (SELECT count(*)::DOUBLE AS n, avg(len(toks))::DOUBLE AS avg_len FROM docs),
post AS (SELECT doc_id, len(toks) AS doc_len, unnest(toks) AS term FROM docs),
tf AS (SELECT term, doc_id, doc_len, count(*) AS tf FROM post GROUP BY ALL),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
q AS (SELECT DISTINCT request_id,
             unnest(regexp_extract_all(lower(coalesce(query_text, '')), '[\p{L}\p{N}]+')) AS term
      FROM search_requests),
scored AS (
  SELECT q.request_id, tf.doc_id,
         round(sum(ln(1 + (s.n - dfs.df + 0.5) / (dfs.df + 0.5)) * tf.tf * 2.2
                   / (tf.tf + 1.2 * (0.25 + 0.75 * tf.doc_len / s.avg_len))), 6) AS score
  FROM q JOIN tf USING (term) JOIN dfs USING (term) CROSS JOIN stats s
  GROUP BY ALL),
ranked AS (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id) AS rank,
         doc_id, score FROM scored)
SELECT request_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM ranked WHERE rank <= 5
"""

DUPLICATE_ANNOUNCEMENTS_SQL = r"""
SELECT min(doc_id) AS keep_id, list_sort(list(doc_id)) AS doc_ids, count(*)::BIGINT AS n_copies,
       list_sort(list(DISTINCT faculty)) AS faculties
FROM announcements GROUP BY title, body HAVING count(*) >= 2
"""


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """All announcements that hold a request's words as a phrase, in the title or in the body, within the request's faculty scope."""
    docs = _announcements(spark, data_dir)
    requests = _requests(spark, data_dir).select("request_id", norm_faculty("faculty_scope").alias("scope"), tokens("query_text").alias("phrase"))
    places = phrase_places(position_postings(docs, "doc_id", ["title", "body"]), requests)
    counts = places.groupBy("phrase", "doc_id").agg(*[F.sum(F.when(F.col("field") == f, F.col("n")).otherwise(0)).alias(f"n_{f}") for f in ("title", "body")])
    scoped = counts.join(docs.select("doc_id", norm_faculty("faculty").alias("scope_faculty")), "doc_id")
    return requests.join(scoped, "phrase").filter(_allowed()).select("request_id", "doc_id", "n_title", "n_body")
