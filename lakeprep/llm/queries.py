"""The operators applied to the whole tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.decontamination import benchmark_scanner, words_hit
from lakeprep.llm.extraction import article_of
from lakeprep.llm.language import fit_language_model, language_of
from lakeprep.llm.licenses import license_texts, licenses_in
from lakeprep.llm.neighbours import nearest_neighbours
from lakeprep.llm.ngrams import score_documents
from lakeprep.llm.packing import pack_documents
from lakeprep.llm.pieces import encoded
from lakeprep.llm.prefixes import conversation_trie, digest_of_lists
from lakeprep.llm.secrets import secrets_in
from lakeprep.llm.simhash import near_duplicate_documents
from lakeprep.llm.urls import judge_urls, mostly_links
from lakeprep.llm.whitening import fit_whitening, identity_error, usable, whitened
from lakeprep.sources.tables import read_table
from lakeprep.workspace import materialize, run_dir


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that took no part in learning, for measuring accuracy.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    found = near_duplicate_documents(read_table(spark, data_dir, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are in passages of ten words of the benchmark, and of which items."""
    scan = benchmark_scanner(read_table(spark, data_dir, "benchmark"), window=10)
    found = read_table(spark, data_dir, "documents").select("doc_id", scan(F.col("text")).alias("found"))
    counted = found.select("doc_id", F.col("found.n_words").alias("n_words"), words_hit(F.col("found.hits")).alias("n_hit"),
                           F.array_sort(F.array_distinct("found.hits.item")).alias("items"))
    return counted.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all places as ``kind:start:end``."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secrets_in(F.col("text")).alias("spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), count("guess"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of at most 4,096; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer, capacity=4096, end_id=1)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each licence notice and each longer passage of a licence in the documents: its place, and how much of it is there."""
    found = read_table(spark, data_dir, "documents").select("doc_id", F.explode(licenses_in(F.col("text"), wholes=license_texts())).alias("notice"))
    return found.select("doc_id", "notice.*")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product with each twentieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


#: Which parts of the web to take pages from; the longest rule that fits a URL decides.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked: by a rule, or else by how many pages with URLs like it are mostly links and adverts."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, bad=mostly_links(F.col("html")))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = read_table(spark, data_dir, "pages").select("page_id", "url", article_of(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a trigram model of all documents predicts each one: summed logarithms and their mean per word."""
    scored = score_documents(read_table(spark, data_dir, "documents"), order=3)
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each opening that ``conversations`` have, how many share it, and the words that caching it saves.

    ``ends_sha256`` is a digest of the list of conversations that end there, for comparing runs.
    """
    nodes, ends = conversation_trie(turns, also=conversations)
    kept = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens")]
    ending = nodes.filter("ending is not null").join(digest_of_lists(ends, "ending", "conv_id"), "ending")
    passing = nodes.filter("ending is null").withColumn("sha256", F.sha2(F.lit(""), 256))
    return ending.unionByName(passing).select(*kept, F.col("sha256").alias("ends_sha256"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids and back: digests of both, and how many bytes of it the pieces reach.

    ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    parts = encoded(F.col("text"), model, parts=("packed", "decoded", "ends"))
    found = read_table(spark, data_dir, "documents").select("doc_id", parts.alias("found"))
    return found.select("doc_id", F.size("found.ends").cast("long").alias("n_tokens"), F.sha2("found.packed", 256).alias("ids_sha256"),
                        F.sha2("found.decoded", 256).alias("decoded_sha256"), F.element_at("found.ends", -1).cast("long").alias("n_bytes"))


#: Entries are whitened in whole steps of 1/64, moved up so that they are positive. Larger entries have no exact number of steps.
_STEPS, _ORIGIN, _LARGEST = 64, 1_000_000, 2.0**46


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's place along the 16 main components of all different embeddings, and its distance from their mean.

    ``deviation`` is the squared distance times the squared number ``n`` of different embeddings, a whole number that is equal
    in every run; null where it is too large for one. Embeddings with entries over 2^46 are left out, like those that are not finite.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", vector.alias("v")).filter(usable(F.col("v")))
    steps = rows.filter(F.forall("v", lambda c: F.abs(c) < _LARGEST)).select("vec_id", F.transform("v", lambda c: F.floor(c * _STEPS) + _ORIGIN).alias("x"))
    different = materialize(steps.select("x").distinct(), run_dir(spark, "different_embeddings"))
    model = fit_whitening(different, "x", components=16)
    if model is None:
        none = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], none)
    dims = len(model.origin)
    sums = different.filter(F.size("x") == dims).select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    away = F.zip_with("x", F.lit([r["total"] for r in sums]).cast("array<long>"), lambda x, total: model.number * x - total)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)))
    placed = steps.filter(F.size("x") == dims).select("vec_id", deviation.alias("deviation"), F.posexplode(whitened(F.col("x"), model)).alias("at", "whitened"))
    explained = F.lit((model.variances / model.total_variance).tolist()).cast("array<double>")
    return placed.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.number).cast("long").alias("n"), "deviation", "whitened",
                         explained[F.col("at")].alias("explained"), F.lit(identity_error(different, model, "x")).alias("identity_error"))
