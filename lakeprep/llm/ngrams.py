"""Scores of documents by an n-gram model of the whole corpus, with stupid backoff.

A word scores the share of its context's occurrences that it follows. Where the corpus has the n-gram
less than ``least`` times, the next shorter one decides, at 0.4 times its share. A document's score is
the sum of its words' logarithms.

Text is cut into blocks of words. Each block states its different n-grams once, as hashes, with how
often it has them. These are dealt out by hash. Each partition adds up its part of the count table and
joins it back to the blocks that asked, which then sum their words' scores by document. So a frequent
n-gram takes an entry for each block that has it, not for each occurrence, and the counts of the
corpus are never in one place.

An n-gram's hash has 48 bits besides those that name its partition of about two million n-grams: at
every size of the corpus, about one lookup in 100 million meets another n-gram's count.

Words are what ASCII white space separates, with A-Z lower-cased. Documents that are null or have no
words score zero over zero words. Repeated rows count, and are scored, each for itself.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.arrays import each_utf8

BACKOFF = 0.4
_BLOCK = 1 << 19
_PART = 1 << 21
_WORD = r"[^\x20\x09-\x0D]+"


def _packed(values: np.ndarray, rising: bool = False) -> bytes:
    """Compressed numbers, those of each byte's weight side by side; where they rise, the steps between them."""
    if rising:
        values = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def _unpacked(data: bytes, kind: type, rising: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    values = np.ascontiguousarray(planes.T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if rising else values


def _blocks(order: int):
    """Blocks of up to ``_BLOCK`` words. A longer text goes on in the next block, after its last words in this one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row, number = TaskContext.get().partitionId() << 36, 0, 0
        parts: list[tuple] = []
        words: list[bytes] = []

        def block(kind: pa.DataType) -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            known, codes = np.unique(hashes, return_inverse=True)
            rows, keys, sizes, context = (list(x) for x in zip(*parts, strict=True))
            made = {"block": pa.array([task + number], pa.int64()), "rows": pa.array([rows], pa.list_(pa.int64())),
                    "keys": pa.array([keys], pa.list_(kind)), "sizes": pa.array([sizes], pa.list_(pa.int32())),
                    "context": pa.array([context], pa.list_(pa.int32())),
                    "known": pa.array([_packed(known, True)]), "codes": pa.array([_packed(codes.astype(np.uint32))])}
            parts.clear()
            words.clear()
            return pa.RecordBatch.from_pydict(made)

        for batch in batches:
            kind = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), each_utf8(batch.column(1)), strict=True):
                found = text.lower().split()
                row += 1
                start, more = 0, True
                while more:
                    before, end = min(start, order - 1), min(len(found), start + max(_BLOCK - len(words), 1))
                    parts.append((task + row, key, end - start + before, before))
                    words += found[start - before : end]
                    start, more = end, end < len(found)
                    if len(words) >= _BLOCK:
                        yield block(kind)
                        number += 1
        if parts:
            yield block(kind)

    return cut


class _Grams:
    """The different n-grams of a block by hash, how often it has them, and which of them end at each word."""

    def __init__(self, row: dict, order: int) -> None:
        words = _unpacked(row["known"], np.uint64, True)[_unpacked(row["codes"], np.uint32)]
        sizes = np.array(row["sizes"], np.int64)
        self.part = np.repeat(np.arange(len(sizes)), sizes)
        self.place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.scored = self.place >= np.repeat(row["context"], sizes)
        every, own = [], np.zeros(len(words), np.uint64)
        for n in range(order):
            own = np.roll(own, 1) * np.uint64(0x9E3779B97F4A7C15) + words + np.uint64(n)
            own ^= own >> np.uint64(31)
            own *= np.uint64(0xBF58476D1CE4E5B9)
            own ^= own >> np.uint64(29)
            every.append(np.where(self.place >= n, own, np.uint64(0)))
        self.hashes, ends = np.unique(np.concatenate(every), return_inverse=True)
        self.ends = ends.reshape(order, len(words))
        self.counts = sum(np.bincount(self.ends[n][self.scored & (self.place >= n)], minlength=len(self.hashes)) for n in range(order))


def _ask(order: int, bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams = _Grams(row, order)
                parts, starts = np.unique(grams.hashes >> np.uint64(64 - bits), return_index=True)
                edges = [*starts.tolist(), len(grams.hashes)]
                spans = list(itertools.pairwise(edges))
                keys = grams.hashes << np.uint64(bits) >> np.uint64(16)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(parts.astype(np.int64)), "block": pa.array([row["block"]] * len(parts), pa.int64()),
                    "keys": pa.array([_packed(keys[a:b], True) for a, b in spans], pa.binary()),
                    "counts": pa.array([_packed(grams.counts[a:b].astype(np.uint32)) for a, b in spans], pa.binary())})

    return ask


def _answer(least: int):
    """The corpus's counts for those n-grams of each block that it has ``least`` times, with their places in what was asked."""

    def answer(asked: pa.Table) -> pa.Table:
        keys = [_unpacked(x, np.uint64, True) for x in asked["keys"].to_pylist()]
        counts = np.concatenate([_unpacked(x, np.uint32) for x in asked["counts"].to_pylist()])
        known, same = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.split(np.bincount(same, counts, len(known)).astype(np.int64)[same], np.cumsum([len(x) for x in keys])[:-1])
        places = [np.flatnonzero(own >= least) for own in totals]
        return pa.table({"block": asked["block"], "part": asked["part"],
                         "places": pa.array([_packed(at.astype(np.uint32), True) for at in places], pa.binary()),
                         "totals": pa.array([_packed(own[at]) for own, at in zip(totals, places, strict=True)], pa.binary())})

    return answer


def _score(order: int, bits: int, corpus: int):
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        grams = _Grams(row, order)
        totals = np.ones(len(grams.hashes))
        enough = np.zeros(len(grams.hashes), bool)
        for part, places, found in zip(*(answers[c].to_pylist() for c in ("part", "places", "totals")), strict=True):
            at = np.searchsorted(grams.hashes, np.uint64(part) << np.uint64(64 - bits)) + _unpacked(places, np.uint32, True)
            totals[at], enough[at] = _unpacked(found, np.int64), True
        value = np.log(totals[grams.ends[0]] / corpus)
        for n in range(1, order):
            context = np.roll(totals[grams.ends[n - 1]], 1)
            whole = grams.ends[n]
            shorter = value + np.where(grams.place >= n, np.log(BACKOFF), 0)
            value = np.where(enough[whole] & (grams.place >= n), np.log(totals[whole] / context), shorter)
        sums = np.bincount(grams.part, value * grams.scored, len(row["rows"]))
        sizes = np.array(row["sizes"], np.int64) - np.array(row["context"], np.int64)
        return pa.table({"row": pa.array(row["rows"], pa.int64()), "key": blocks["keys"].combine_chunks().flatten(),
                         "words": pa.array(sizes), "score": pa.array(sums.astype(np.float64))})

    return score


def score_documents(documents: DataFrame, *, key: str = "doc_id", text: str = "text", order: int = 3, least: int = 2) -> DataFrame:
    """(``key``, n_words, log_score) for every row: the natural logarithms of all its words' scores, summed."""
    kind = documents.schema[key].dataType.simpleString()
    corpus = max(documents.agg(F.sum(F.regexp_count(text, F.lit(_WORD)))).first()[0] or 0, 1)
    bits = max(1, (order * corpus // _PART).bit_length())
    cut = documents.select(key, text).mapInArrow(
        _blocks(order), f"block long, rows array<long>, keys array<{kind}>, sizes array<int>, context array<int>, known binary, codes binary")
    # Dealt out once, for asking as well as for scoring.
    blocks = cut.repartition("block")
    asked = blocks.mapInArrow(_ask(order, bits), "part long, block long, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_answer(least), "block long, part long, places binary, totals binary")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(order, bits, corpus), f"row long, key {kind}, words long, score double")
    # The parts of a text that several blocks share come together here.
    return scored.groupBy("row").agg(F.first("key").alias(key), F.sum("words").alias("n_words"), F.sum("score").alias("log_score")).drop("row")
