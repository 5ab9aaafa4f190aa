"""Packing tokenised documents into training sequences of a fixed length.

Each task cuts its documents into pieces and numbers those of each length. The numbers of pieces by
length, at most as many as a sequence has tokens, are all that is needed to plan: best-fit decreasing
over counts puts the longest pieces first and each into the fullest sequences that still hold it.
A plan's run says where pieces of one length go, from their first to their last rank; a piece
takes its place by joining on its length and rank. Nothing is sorted or gathered but counts.

Documents that are null or empty are one end mark. Only documents longer than a sequence are cut.
Repeated rows are packed each for itself.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.workspace import materialize, run_dir

#: Words whose ids a task remembers.
_REMEMBERED = 500_000
#: Characters that it tokenises together.
_TOGETHER = 1 << 22


#: Byte-level vocabularies write a byte as itself where it is a visible Latin-1 character, and the others as those from 256 on.
_SEEN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _SEEN)}


#: A full stop or comma after something else than a letter, digit or white space.
_RUN = re.compile(r"[^a-z0-9 \n\xdf-\xf6\xf8-\xff][.,]")


def _latin(text: str) -> bool:
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class _Ids(dict):
    """Ids of the stretches between white space, as little-endian 32-bit numbers.

    The tokenizer lower-cases text, and parts words at white space and letters from full stops and commas.
    Doing so beforehand, where it changes no ids, leaves far fewer different stretches to tokenise.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_str(tokenizer)
        self.model = self.whole.model

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and word.islower() and max(word) < "\u0100":
            tokens = self.model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES))
            found = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        else:
            found = np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found

    def of(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; its words are numbered first, so that each is looked up once."""
        if len(self) > _REMEMBERED:
            self.clear()
        words = pc.split_pattern(pa.array(map(_parted, texts), pa.large_string()), " ")
        coded = words.values.dictionary_encode()
        ids = list(map(self.__getitem__, coded.dictionary.to_pylist()))
        every, codes = np.frombuffer(b"".join(ids), "<u4"), coded.indices.to_numpy()
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        own = sizes[codes]
        ends = np.append(0, np.cumsum(own))
        place = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], own) + np.arange(ends[-1])
        return np.split(every[place], ends[words.offsets.to_numpy()[1:-1]])


def _parted(text: str) -> str:
    # Special tokens are told by their case, so a text that may name one stays as it is.
    if "<|" not in text and _latin(text):
        text = text.lower()
        if not _RUN.search(text):
            text = text.replace(".", " .").replace(",", " ,")
    return text.replace("\n", " ")


_PIECE = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long", "task": "int", "nth": "long"}


def _pieces(tokenizer: str, end_id: int, capacity: int):
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, task, seen = _Ids(tokenizer), TaskContext.get().partitionId(), Counter()

        def pieces(keys: pa.Array, texts: list[str]) -> pa.RecordBatch:
            row, found = [], []
            for at, own in enumerate(ids.of(texts)):
                whole = np.append(own, end)
                for piece, start in enumerate(range(0, len(whole), capacity)):
                    part = whole[start : start + capacity]
                    row.append(at)
                    found.append((piece, start, len(part), zlib.crc32(part), task, seen[len(part)]))
                    seen[len(part)] += 1
            kinds = [pa.int32() if kind == "int" else pa.int64() for kind in _PIECE.values()]
            return pa.RecordBatch.from_arrays([keys.take(pa.array(row, pa.int64())), *map(pa.array, zip(*found, strict=True), kinds)], names)

        for batch in batches:
            names = [batch.schema.names[0], *_PIECE]
            first, size, texts = 0, 0, []
            for at, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= _TOGETHER or at == len(batch):
                    yield pieces(batch.column(0).slice(first, at - first), texts)
                    first, size, texts = at, 0, []

    return cut


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` of pieces by length.

    Each run (length, first, last, sequence, each, offset) places the pieces of that length whose
    ranks are from first to last: ``each`` to a sequence, from ``sequence`` and ``offset`` on.
    """
    runs, room, left, used = [], defaultdict(list), [], 0

    def leave(free: int, first: int, number: int) -> None:
        if free and number:
            if not room[free]:
                insort(left, free)
            room[free].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            place = bisect_left(left, length)
            if place < len(left):
                free = left[place]
                first, number = room[free].pop()
                if not room[free]:
                    del left[place]
            else:
                free, first, number = capacity, used, -(-(total - rank) // (capacity // length))
                used += number
            each = free // length
            taken = min(total - rank, each * number)
            full, more = divmod(taken, each)
            runs.append((length, rank, rank + taken - 1, first, each, capacity - free))
            leave(free - each * length, first, full)
            leave(free - more * length, first + full, int(more > 0))
            leave(free, first + full + (more > 0), number - full - (more > 0))
            rank += taken
    return runs


def pack_documents(documents: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text",
                   capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: ``key``, piece, start, length, ids_crc32, sequence_id and offset.

    ``tokenizer_file`` is read where this is called and sent to the tasks. ``ids_crc32`` is the
    CRC-32 of the piece's ids as little-endian 32-bit numbers. Sequences have no gaps.
    """
    spark = documents.sparkSession
    kind = documents.schema[key].dataType.simpleString()
    schema = ", ".join([f"`{key}` {kind}", *(f"{name} {kind}" for name, kind in _PIECE.items())])
    cut = documents.select(key, text).mapInArrow(_pieces(Path(tokenizer_file).read_text(), end_id, capacity), schema)
    pieces = materialize(cut, run_dir(spark, "pieces"))
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = spark.createDataFrame(plan_best_fit(counts, capacity),
                                 "length long, first long, last long, sequence long, each long, at long")
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    # A plan has a few runs for each length, however many documents there are.
    placed = ranked.join(F.broadcast(runs), "length").filter("rank between first and last")
    nth = F.col("rank") - F.col("first")
    return placed.select(key, "piece", "start", "length", "ids_crc32",
                         (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
                         (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"))
