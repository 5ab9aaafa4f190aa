"""A search index of web pages, kept current as fetches come in.

Each batch adds a segment: the postings of pages that are new or changed, and for every page that it touched an entry that
says whether the page is there and how long it is. An older segment's postings of such a page no longer count, as each
page's latest entry names the segment that holds it. So an update reads only the new fetches. From time to time a batch merges
all segments into one, which keeps searches from reading ever more of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.text import joined_text, tokens
from lakeprep.operators.extract import extract_html
from lakeprep.operators.search import build_postings, document_frequencies
from lakeprep.streaming.jobs import parquet_stream, read_sink, run_available, write_batch
from lakeprep.workspace import materialize

FETCHES = "fetch_id bigint, source_url string, fetched_at timestamp_ntz, http_status int, kind string, content binary"
POSTINGS = "term string, source_url string, tf bigint, doc_len bigint, segment int"
PAGES = "source_url string, present boolean, doc_len bigint, segment int, changed_at timestamp_ntz, fetch_id bigint"
GONE = (404, 410)


def _outcomes(fetches: DataFrame) -> DataFrame:
    """The last fetch of each URL that says something about it: (source_url, changed_at, fetch_id, content), content null where it is gone."""
    there = F.coalesce((F.col("http_status") == 200) & (F.octet_length("content") > 0), F.lit(False))
    told = fetches.filter((F.col("kind") == "web") & (there | F.col("http_status").isin(*GONE)))
    last = F.max_by(F.struct("fetched_at", "fetch_id", F.when(there, F.col("content")).alias("content")), F.struct("fetched_at", "fetch_id"))
    return told.groupBy("source_url").agg(last.alias("l")).select("source_url", F.col("l.fetched_at").alias("changed_at"), "l.fetch_id", "l.content")


def _read(spark: SparkSession, index: str, before: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Postings and page entries since the last merge, up to the segment ``before``."""
    until = F.lit(True) if before is None else F.col("batch_id") < before
    merged = read_sink(spark, f"{index}/merged/pages", PAGES).filter(until).agg(F.max("batch_id")).first()[0]
    found = []
    for name, schema in (("postings", POSTINGS), ("pages", PAGES)):
        rows = read_sink(spark, f"{index}/{name}", schema).filter(until)
        if merged is not None:
            whole = read_sink(spark, f"{index}/merged/{name}", schema).filter(F.col("batch_id") == merged)
            rows = rows.filter(F.col("batch_id") > merged).unionByName(whole)
        found.append(rows.drop("batch_id"))
    return found[0], found[1]


def _latest(pages: DataFrame) -> DataFrame:
    """The last entry of each page, those that are gone included."""
    entry = F.struct("present", "doc_len", "segment", "changed_at", "fetch_id")
    return pages.groupBy("source_url").agg(F.max_by(entry, F.struct("changed_at", "fetch_id")).alias("p")).select("source_url", "p.*")


def _counting(postings: DataFrame, latest: DataFrame) -> DataFrame:
    """Postings of pages that are there, from the segments that hold them."""
    return postings.join(latest.filter("present").select("source_url", "segment"), ["source_url", "segment"], "left_semi")


def update_page_index(spark: SparkSession, root: str, index: str, checkpoint: str, merge_every: int = 20, files_per_batch: int | None = None) -> None:
    """Bring the index up to date with the fetches (Parquet files) that arrived below ``root``.

    A batch that is run again writes the same segment once more, so a restart neither loses nor repeats an update.
    """
    rows = parquet_stream(spark, root, FETCHES, files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session, segment = batch.sparkSession, F.lit(batch_id).alias("segment")
        outcomes = _outcomes(batch).withColumn("present", F.col("content").isNotNull())
        texts = extract_html(outcomes).select("source_url", "changed_at", "fetch_id", "present", joined_text("title", "article").alias("text"))
        texts = materialize(texts, f"{index}/texts/batch_id={batch_id}")
        postings = build_postings(texts.filter("present"), "source_url", F.col("text")).withColumnRenamed("doc_id", "source_url")
        write_batch(postings.select("term", "source_url", "tf", "doc_len", segment), f"{index}/postings", batch_id)
        length = F.size(tokens("text")).cast("long").alias("doc_len")
        write_batch(texts.select("source_url", "present", length, segment, "changed_at", "fetch_id"), f"{index}/pages", batch_id)
        if (batch_id + 1) % merge_every == 0:
            postings, pages = _read(session, index, batch_id + 1)
            latest = _latest(pages)
            # The pages come last, as they tell readers that the merge is there.
            write_batch(_counting(postings, latest), f"{index}/merged/postings", batch_id)
            write_batch(latest, f"{index}/merged/pages", batch_id)

    run_available(rows, on_batch, checkpoint)


def page_index(spark: SparkSession, index: str) -> tuple[DataFrame, DataFrame]:
    """The index as it stands: postings (term, source_url, tf, doc_len, df), and one row of statistics (n_docs, avg_len)."""
    postings, pages = _read(spark, index)
    latest = _latest(pages)
    counting = _counting(postings, latest).drop("segment")
    stats = latest.filter("present").agg(F.count(F.lit(1)).alias("n_docs"), F.coalesce(F.avg("doc_len"), F.lit(0.0)).alias("avg_len"))
    return counting.join(document_frequencies(counting), "term"), stats
