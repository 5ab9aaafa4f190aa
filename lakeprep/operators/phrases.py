"""Phrase search: texts that hold a request's words in a row, found from postings with positions and the word after each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.text import tokens
from lakeprep.operators.search import crossed, numbered, places
from lakeprep.shipping import ship_by_value
from lakeprep.workspace import materialize, run_dir


def _neighbours(words: Column) -> Column:
    """Each word with the one after it, null for the last."""
    return F.arrays_zip(words.alias("term"), F.slice(words, 2, F.size(words)).alias("next"))


def position_postings(docs: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """(term, next, doc_id, field, position): where each term stands in each field of a document, counted from 0, and the term after it.

    A row of ``docs`` gives its own postings, without a shuffle. Rows with the same id are one document: where one of them has
    a term, each term that another has at the next position follows it too.
    """
    parts = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), tokens(f).alias("tokens")) for f in fields]))

    def placed(rows: DataFrame) -> DataFrame:
        texts = rows.select(F.col(key).alias("doc_id"), parts.alias("part")).select("doc_id", "part.field", F.col("part.tokens").alias("tokens"))
        return texts.select("doc_id", "field", F.posexplode(_neighbours(F.col("tokens"))).alias("position", "at")).select("at.term", "at.next", "doc_id", "field", "position")

    repeated = docs.groupBy(F.col(key).alias("repeated")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("repeated")
    repeated = materialize(repeated, run_dir(docs.sparkSession, "repeated_ids"))
    if repeated.isEmpty():
        return placed(docs)
    words = placed(docs.join(repeated, F.col(key).eqNullSafe(F.col("repeated")), "left_semi")).drop("next").distinct()
    after = words.select(F.col("term").alias("next"), F.col("doc_id").alias("after_id"), F.col("field").alias("after_field"), (F.col("position") - 1).alias("after"))
    side_by_side = F.col("doc_id").eqNullSafe(F.col("after_id")) & (F.col("field") == F.col("after_field")) & (F.col("position") == F.col("after"))
    return placed(docs).unionByName(words.join(after, side_by_side).select("term", "next", "doc_id", "field", "position"))


def _found(phrases: pa.Table, postings: pa.Table) -> pa.Table:
    """(question, doc_id, field, n): the places of each phrase in these documents."""
    ids, doc = numbered(postings["doc_id"])
    fields, field = numbered(postings["field"])
    pairs, pair = numbered(postings["pair"])
    asked = phrases["pairs"].combine_chunks()
    lengths, at = pc.list_value_length(asked).to_numpy(), postings["position"].to_numpy().astype(np.int64)
    # A place is a number. Texts lie so far apart that no phrase reaches from one into the next.
    stride = int(at.max(initial=0)) + int(lengths.max(initial=0)) + 1
    at += (doc.astype(np.int64) * len(fields) + field) * stride
    order = np.lexsort((at, pair))
    at, ends = at[order], np.searchsorted(pair[order], np.arange(len(pairs) + 1)).tolist()
    wanted, limits = places(asked.flatten(), pairs).tolist(), np.concatenate([[0], np.cumsum(lengths)]).tolist()
    found: list[tuple[np.ndarray, ...]] = []
    for i in range(len(phrases)):
        steps = wanted[limits[i] : limits[i + 1]]
        if min(steps) < 0:
            continue
        held = sorted(((at[ends[t] : ends[t + 1]], offset) for offset, t in enumerate(steps)), key=lambda h: len(h[0]))
        starts = held[0][0] - held[0][1]
        for own, offset in held[1:]:
            next_to = np.minimum(np.searchsorted(own, starts + offset), len(own) - 1)
            starts = starts[own[next_to] == starts + offset]
        if len(starts):
            text, n = np.unique(np.unique(starts) // stride, return_counts=True)
            found.append((np.full(len(text), i), text, n))
    row, text, n = (np.concatenate([f[c] for f in found]) if found else np.empty(0, np.int64) for c in range(3))
    return pa.table({"question": phrases["question"].take(pa.array(row)), "doc_id": ids.take(pa.array(text // max(1, len(fields)))), "field": fields.take(pa.array(text % max(1, len(fields)))), "n": n})


def phrase_places(postings: DataFrame, phrases: DataFrame, phrase: str = "phrase") -> DataFrame:
    """(phrase, doc_id, field, n): how often each phrase, an array of two or more tokens, begins in each field; overlaps count.

    A phrase is looked up by its pairs of neighbouring words, which are far rarer than its words. A task takes the places of the
    pairs that are asked for in some documents, and some of the phrases. The rarest pair of a phrase brings the places where it could
    stand, and the other pairs are looked up beside them. Only places of whole phrases leave the task.
    """
    out = run_dir(postings.sparkSession, "phrases")
    wanted = materialize(phrases.select(F.col(phrase).alias("question")).filter(F.size("question") > 1).distinct(), f"{out}/phrases")
    steps = wanted.select("question", F.posexplode(_neighbours(F.col("question"))).alias("step", "at")).filter(F.col("step") < F.size("question") - 1)
    steps = steps.select("question", "step", "at.term", "at.next")
    pairs = materialize(steps.select("term", "next").distinct().withColumn("pair", F.monotonically_increasing_id()), f"{out}/pairs")
    asked = steps.join(pairs, ["term", "next"], "left").groupBy("question").agg(F.array_sort(F.collect_list(F.struct("step", "pair"))).alias("steps"))
    held = materialize(postings.join(pairs, ["term", "next"]).select("pair", "doc_id", "field", "position"), f"{out}/places")
    kind = postings.schema["doc_id"].dataType.simpleString()
    cells = crossed(asked.select("question", F.col("steps.pair").alias("pairs")), held, held.count())
    return cells.applyInArrow(_found, f"question array<string>, doc_id {kind}, field string, n long").withColumnRenamed("question", "phrase")


ship_by_value(__name__)
