"""Full-text search as batch jobs: term postings, corpus statistics and BM25 ranking.

Tokens are lower-cased maximal runs of Unicode letters and digits (no stemming, no stop words).
Scoring is Okapi BM25 with a non-negative IDF, summed over the distinct terms of a request:

    ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * doc_len / avg_len))

``N`` and ``avg_len`` count every document, empty ones included. Scores are rounded to 6 places
and ties are broken by ascending document id.

Scale notes. An index counts the terms of a document where it is read, and is stored once, as its
columns take far less room in files than in a shuffle. Document frequencies are a partial aggregate
by term, so a term present in every document is counted map-side first. Joins on ``term`` meet small
stored tables of terms, which Spark broadcasts while they are small. Requests meet the
documents in cells, some documents by some requests, and only the best documents leave a cell. A document
travels to its cells as one row of word numbers and counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from lakeprep.functions.text import tokens
from lakeprep.shipping import ship_by_value
from lakeprep.workspace import materialize, run_dir

K1 = 1.2
B = 0.75
TOPK_SALT_BUCKETS = 64


def build_postings(docs: DataFrame, id_col: str, text: Column, extra: list[str] | None = None) -> DataFrame:
    """(term, doc_id, tf, doc_len, *extra): one row per term occurring in a document."""
    extra = extra or []
    toks = docs.select(F.col(id_col).alias("doc_id"), *extra, tokens(text).alias("t"))
    exploded = toks.select("doc_id", *extra, F.size("t").cast("bigint").alias("doc_len"), F.explode("t").alias("term"))
    return exploded.groupBy("term", "doc_id", "doc_len", *extra).agg(F.count(F.lit(1)).alias("tf"))\
        .select("term", "doc_id", "tf", "doc_len", *extra)


def corpus_stats(docs: DataFrame, text: Column) -> DataFrame:
    """One row (n_docs, avg_len) over every document, empty ones included."""
    return docs.select(F.size(tokens(text)).alias("n")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_docs"),
        F.coalesce(F.avg("n"), F.lit(0.0)).cast("double").alias("avg_len"))


def document_frequencies(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def _sorted_terms(docs: DataFrame, id_col: str, text: Column, extra: list[str]) -> DataFrame:
    """(doc_id, *extra, doc_len, t, starts): the tokens of each row in order, and where each different one begins."""
    toks = docs.select(F.col(id_col).alias("doc_id"), *extra, F.sort_array(tokens(text)).alias("t"))
    first = F.transform("t", lambda term, i: F.when((i == 0) | (term != F.get("t", i - 1)), i))
    return toks.select("doc_id", *extra, F.size("t").cast("bigint").alias("doc_len"), "t", F.filter(first, lambda i: i.isNotNull()).alias("starts"))


def _counts() -> Column:
    """Each term of a row of :func:`_sorted_terms` and how often it occurs, without a shuffle."""
    return F.transform("starts", lambda at, i: F.struct(
        F.get("t", at).alias("term"), (F.coalesce(F.get("starts", i + 1), F.size("t")) - at).cast("bigint").alias("tf")))


def build_index(docs: DataFrame, id_col: str, text: Column, extra: list[str] | None = None, out: str | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """(postings with df, stats). Postings: term, doc_id, tf, doc_len, df, *extra.

    With a folder ``out`` the index is kept there as the tables ``postings`` (without df), ``terms`` (term, df) and ``stats``.
    Otherwise each document's counts are stored for this run, so that ``docs`` is read once, and postings are made from
    them when they are read. Only documents whose id is repeated are brought together by id.
    """
    extra, here, rows, key = extra or [], out or run_dir(docs.sparkSession, "index"), docs, id_col
    if not out:
        counted = _sorted_terms(docs, id_col, text, extra).select("doc_id", *extra, "doc_len", _counts().alias("counts"))
        rows, key = materialize(counted, f"{here}/counts"), "doc_id"
    repeated = rows.groupBy(F.col(key).alias("repeated")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("repeated")
    repeated = materialize(repeated, f"{here}/repeated")

    def listed(how: str) -> DataFrame:
        part = rows.join(repeated, F.col(key).eqNullSafe(F.col("repeated")), how)
        part, counts = (_sorted_terms(part, id_col, text, extra), _counts()) if out else (part, F.col("counts"))
        return part.select("doc_id", *extra, "doc_len", F.inline_outer(counts)).filter("term is not null")

    merged = listed("left_semi").groupBy("term", "doc_id", "doc_len", *extra).agg(F.sum("tf").alias("tf"))
    merged = merged if out else materialize(merged, f"{here}/merged")
    postings = listed("left_anti").unionByName(merged).select("term", "doc_id", "tf", "doc_len", *extra)
    if out:
        postings = materialize(postings, f"{here}/postings")
    dfs = materialize(document_frequencies(postings), f"{here}/terms")
    stats = corpus_stats(docs, text) if out else rows.agg(F.count(F.lit(1)).alias("n_docs"), F.coalesce(F.avg("doc_len"), F.lit(0.0)).alias("avg_len"))
    return postings.join(dfs, "term"), materialize(stats, f"{here}/stats")


def request_terms(requests: DataFrame, id_col: str, text_col: str, extra: list[str] | None = None) -> DataFrame:
    """(request_id, *extra, term): each distinct token of a request once."""
    extra = extra or []
    return requests.select(F.col(id_col).alias("request_id"), *extra,
                           F.explode(F.array_distinct(tokens(F.col(text_col)))).alias("term"))


def _idf(df: Column, n_docs: Column) -> Column:
    return F.ln(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))


def _damping(doc_len: Column, avg_len: Column) -> Column:
    return F.lit(K1) * (F.lit(1 - B) + F.lit(B) * doc_len / avg_len)


def bm25(tf: Column, df: Column, doc_len: Column, n_docs: Column, avg_len: Column) -> Column:
    return _idf(df, n_docs) * tf * F.lit(K1 + 1) / (tf + _damping(doc_len, avg_len))


def top_k(scored: DataFrame, group: list[str], order: list[Column], k: int, salt: Column,
          rank_col: str = "rank", buckets: int = TOPK_SALT_BUCKETS) -> DataFrame:
    """Keep ranks 1..k per group, ranking within salted sub-groups first.

    The first window sorts each (group, salt bucket) and keeps its k best; the second ranks at
    most ``buckets * k`` survivors per group. The result equals a single ranking per group.
    """
    s = scored.withColumn("__salt", F.pmod(salt, F.lit(buckets)))
    first = s.withColumn("__r", F.row_number().over(Window.partitionBy(*group, "__salt").orderBy(*order)))
    kept = first.filter(F.col("__r") <= k).drop("__r", "__salt")
    return kept.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))\
        .filter(F.col(rank_col) <= k)


#: Postings and questions in a cell, at most. Ranking takes more postings at once, as each cell returns its best documents for every question.
_POSTINGS, _QUESTIONS = 1_000_000, 200_000
_RANKED_POSTINGS = 3_000_000
#: Words are numbered in so many shares at once. The numbers stay small, so they take little room.
_SHARES = 64


def _questions(terms: DataFrame, words: DataFrame, scope: list[str]) -> DataFrame:
    """(request_id, question, scope, words, weights): requests for the same terms in the same scope are one question."""
    asked = terms.join(words, "term").groupBy("request_id", *scope).agg(F.array_sort(F.collect_set(F.struct("term", "word", "weight"))).alias("asked"))
    return asked.select("request_id", *scope, F.md5(F.to_json(F.struct(*scope, "asked.term"))).alias("question"),
                        F.col("asked.word").alias("words"), F.col("asked.weight").alias("weights"))


def crossed(questions: DataFrame, postings: DataFrame, size: int, most: int = _POSTINGS) -> PandasCogroupedOps:
    """Every question (``question`` and more) with all postings, in cells: some documents' postings and some questions fit a task's memory."""
    across, down = max(1, -(-size // most)), max(1, -(-questions.count() // _QUESTIONS))
    asked = questions.withColumn("y", F.pmod(F.xxhash64("question"), F.lit(down))).withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
    held = postings.withColumn("x", F.pmod(F.xxhash64("doc_id"), F.lit(across))).withColumn("y", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    by_cell = [side.withColumn("cell", F.col("y") * across + F.col("x")).drop("x", "y").groupBy("cell") for side in (asked, held)]
    return by_cell[0].cogroup(by_cell[1])


def numbered(values: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The different values in ascending order, null first, and which of them each row holds."""
    known = pc.unique(values)
    known = known.take(pc.sort_indices(known, null_placement="at_start"))
    return known, pc.index_in(values, value_set=known).to_numpy()


def places(values: pa.Array | pa.ChunkedArray, known: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.index_in(values, value_set=known), -1).to_numpy()


_DOCUMENT = ["doc_id", "doc_scope", "damping"]


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings that lie together as one row for each document; a document that two batches share gets a row from each."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(_DOCUMENT).aggregate([("word", "list"), ("tf", "list")])
        yield from rows.select([*_DOCUMENT, "word_list", "tf_list"]).rename_columns([*_DOCUMENT, "words", "tfs"]).to_batches()


def _cell(k: int):
    def best(questions: pa.Table, documents: pa.Table) -> pa.Table:
        """(question, doc_id, score): the ``k`` best of these documents for each question."""
        held, tf = (documents[c].combine_chunks() for c in ("words", "tfs"))
        row = np.repeat(np.arange(len(documents)), pc.list_value_length(held).to_numpy())
        tf, damped = tf.flatten().to_numpy().astype(np.float64), documents["damping"].to_numpy()[row]
        damped += tf
        ids, doc = numbered(documents["doc_id"])
        words, term = numbered(held.flatten())
        scopes, scope = numbered(documents["doc_scope"])
        doc, scope = doc[row], scope[row]
        order = np.argsort(term, kind="stable")
        doc, scope, term = doc[order], scope[order], term[order]
        ends = np.searchsorted(term, np.arange(len(words) + 1)).tolist()
        asked = questions["words"].combine_chunks()
        wanted, limits = places(asked.flatten(), words), np.concatenate([[0], np.cumsum(pc.list_value_length(asked).to_numpy())]).tolist()
        weight = np.zeros(len(words))
        weight[wanted[wanted >= 0]] = questions["weights"].combine_chunks().flatten().to_numpy()[wanted >= 0]
        part = weight[term] * tf[order] * (K1 + 1) / damped[order]
        wanted = wanted.tolist()
        everywhere, within = questions["in_scope"].is_null().to_numpy(), places(questions["in_scope"], scopes)
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        for i in range(len(questions)):
            held = [slice(ends[t], ends[t + 1]) for t in wanted[limits[i] : limits[i + 1]] if t >= 0]
            if not held:
                continue
            docs, parts = np.concatenate([doc[h] for h in held]), np.concatenate([part[h] for h in held])
            if not everywhere[i]:
                allowed = np.concatenate([scope[h] for h in held]) == within[i]
                docs, parts = docs[allowed], parts[allowed]
            if len(docs) * 16 < len(ids):
                docs, row = np.unique(docs, return_inverse=True)
                total = np.bincount(row, parts, len(docs))
            else:
                total = np.bincount(docs, parts, len(ids))
                docs = np.flatnonzero(total)
                total = total[docs]
            score = np.floor(total * 1e6 + 0.5) / 1e6
            if len(docs) > k:
                near = np.flatnonzero(score >= np.partition(score, -k)[-k])
                docs, score = docs[near], score[near]
            first = np.lexsort((docs, -score))[:k]
            found.append((i, docs[first], score[first]))
        rows = np.repeat([i for i, _, _ in found], [len(d) for _, d, _ in found]).astype(np.int64)
        docs, scores = (np.concatenate([f[n] for f in found]) if found else np.empty(0) for n in (1, 2))
        return pa.table({"question": questions["question"].take(pa.array(rows)), "doc_id": ids.take(pa.array(docs.astype(np.int64))), "score": scores})

    return best


def search(postings: DataFrame, stats: DataFrame, terms: DataFrame, k: int,
           scope: str | None = None, doc_scope: str | None = None) -> DataFrame:
    """(request_id, rank, doc_id, score) for the k best documents of every request.

    ``postings`` holds term, doc_id, tf, doc_len, df; ``terms`` holds request_id, term. Where column
    ``scope`` of ``terms`` is not null, only documents whose ``doc_scope`` in ``postings`` equals it may
    be returned. ``stats`` is the one row of corpus statistics, read through scalar subqueries.

    A task takes the postings of some documents and some of the questions, and keeps each question's k best
    of these documents. So what a question matches is added up in memory and never stored, however common
    its terms are.
    """
    out = run_dir(postings.sparkSession, "search")
    n_docs = stats.select(F.col("n_docs").cast("double")).scalar()
    avg_len = stats.select(F.col("avg_len").cast("double")).scalar()
    held = postings.groupBy("term").agg(F.first("df").cast("double").alias("df"), F.count(F.lit(1)).alias("n"))
    share = F.pmod(F.xxhash64("term"), F.lit(_SHARES))
    number = (F.row_number().over(Window.partitionBy(share).orderBy("term")) * _SHARES + share).cast("int")
    words = held.join(terms.select("term").distinct(), "term", "left_semi").select("term", number.alias("word"), _idf(F.col("df"), n_docs).alias("weight"), "n")
    words = materialize(words, f"{out}/words")
    asked = materialize(_questions(terms, words, [scope] if scope else []), f"{out}/questions")
    none = F.lit(None).cast("string")
    questions = asked.groupBy("question").agg(F.first("words").alias("words"), F.first("weights").alias("weights"), F.first(scope or none).alias("in_scope"))
    wanted = postings.join(words.select("term", "word"), "term").select(
        "doc_id", (F.col(doc_scope) if doc_scope else none).alias("doc_scope"),
        _damping(F.col("doc_len").cast("double"), avg_len).alias("damping"), "word", F.col("tf").cast("int").alias("tf"))
    kind = postings.schema["doc_id"].dataType.simpleString()
    documents = wanted.mapInArrow(_by_document, f"doc_id {kind}, doc_scope string, damping double, words array<int>, tfs array<int>")

    size = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    cells = crossed(questions, documents, size, _RANKED_POSTINGS)
    found = cells.applyInArrow(_cell(k), f"question string, doc_id {kind}, score double")
    order = Window.partitionBy("question").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return asked.select("request_id", "question").join(ranked, "question").select("request_id", "rank", "doc_id", "score")


ship_by_value(__name__)
