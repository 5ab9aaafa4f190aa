"""Clean a table of documents and pack it into training sequences.

Each stage is a function of the session, the documents that the stage before it kept, and the data
folder, which also holds the benchmark. A stage's result is written before the next one reads it.
All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.decontamination import benchmark_scanner
from lakeprep.llm.language import fit_language_model, language_of, odd_scores
from lakeprep.llm.packing import pack_documents
from lakeprep.llm.secrets import redacted
from lakeprep.llm.simhash import near_duplicate_documents
from lakeprep.sources.tables import read_table
from lakeprep.workspace import materialize, run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like a language which the labelled ones teach.

    Texts that are null or without letters go, and so do those that score far lower than others of their size, like text
    broken up by symbols. Of each size, at most two in a hundred different texts can go for their score.
    """
    model = fit_language_model(docs)
    found = docs.withColumn("language of the text", language_of(F.col("text"), model, with_size=True))
    found = materialize(found, run_dir(spark, "document_languages"))
    odd = odd_scores(found, language="language of the text")
    return found.filter((F.col("language of the text")["language"] != "und") & ~odd).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id, and of repeated rows one."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key"), "text")
    groups = near_duplicate_documents(keyed, key="key", shingle_words=3, radius=2)
    firsts = groups.filter("key = component_id").groupBy("key.doc_id", "key.digest").agg(F.count(F.lit(1)).alias("copies"))
    firsts = materialize(firsts, run_dir(spark, "kept_documents"))

    def kept(of: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(of["doc_id"]) & (F.xxhash64(docs["text"]) == of["digest"])
        return docs.join(of, same, "left_semi")

    # Written by itself, the list of repeated rows is known to be short where it is, and is then sent to all.
    repeated = materialize(firsts.filter("copies > 1").select("doc_id", "digest"), run_dir(spark, "repeated_documents"))
    return kept(firsts.filter("copies = 1")).unionByName(kept(repeated).dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that have no passage of ten words in common with the benchmark."""
    scan = benchmark_scanner(read_table(spark, sf_dir, "benchmark"), window=10)
    return docs.filter(F.size(scan(F.col("text"))["hits"]) == 0)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 4,096, by the tokenizer in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=4096)


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("secret scans", without_secrets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), run_dir(spark, name.replace(" ", "_")))
    return docs
