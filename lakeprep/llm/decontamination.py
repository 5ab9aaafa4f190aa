"""Benchmark passages in training text.

One Aho-Corasick automaton over normalised text finds benchmark questions and answers in documents, and reads each
document once. It holds each item's words in short runs that lie end to end, just long enough that every passage of
``window`` words has a whole run in it. Where a run is found, the item and the document are compared to either side. What they
have in common counts from ``window`` words on. An item with fewer words is one run and counts when it is found whole. So an
item takes the memory of its own text, not of all its passages. Positions are mapped back to the original text.

Words are runs of digits, A-Z regardless of case, and all characters beyond ASCII. Nulls and texts
without words match nothing; items without an id or words are passed over; repeated items count once. Repeated documents
have the same result each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.arrays import each_utf8

#: Most characters of a benchmark. Every Python worker holds its automaton, about 30 bytes for each of them.
MOST_CHARS = 20_000_000

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_HIT = pa.struct([("item", pa.string()), *((x, pa.int32()) for x in ("first", "last", "start", "end"))])
_FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(_HIT))])


def _words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _automaton(items: list[list[bytes]], window: int) -> ahocorasick.Automaton:
    """Runs of words with a space at either end; each with its number of words, and the items and places in them that have it."""
    size = (window + 1) // 2
    runs: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
    for number, words in enumerate(items):
        for start in range(0, len(words) - size + 1, size) if len(words) >= window else (0,):
            runs[b" %b " % b" ".join(words[start : start + size] if len(words) >= window else words)].append((number, start))
    automaton = ahocorasick.Automaton()
    for pattern, places in runs.items():
        automaton.add_word(pattern.decode("latin-1"), (pattern.count(b" ") - 1, places))
    if runs:
        automaton.make_automaton()
    return automaton


def _stretches(words: list[bytes], automaton: ahocorasick.Automaton, items: list[list[bytes]], names: list[str], window: int) -> list[tuple[str, int, int]]:
    """(item, first, last) of each stretch of words that an item covers."""
    line = b" %b " % b" ".join(words)
    found = list(automaton.iter(line.decode("latin-1"))) if len(automaton) else []
    if not found:
        return []
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in found]).tolist()
    seen: dict[tuple[int, int], int] = {}
    covered: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for end, (_, (size, places)) in zip(ends, found, strict=True):
        for number, place in places:
            item, first, last = items[number], end - size, end
            if len(item) >= window:
                shift = first - place
                if seen.get((number, shift), 0) >= last:
                    continue
                while first and first > shift and words[first - 1] == item[first - 1 - shift]:
                    first -= 1
                while last < len(words) and last - shift < len(item) and words[last] == item[last - shift]:
                    last += 1
                seen[number, shift] = last
                if last - first < window:
                    continue
            covered[names[number]].append((first, last - 1))
    stretches: list[tuple[str, int, int]] = []
    for name in sorted(covered):
        for first, last in sorted(covered[name]):
            if stretches and stretches[-1][0] == name and first <= stretches[-1][2] + 1:
                stretches[-1] = name, stretches[-1][1], max(stretches[-1][2], last)
            else:
                stretches.append((name, first, last))
    return stretches


def benchmark_scanner(benchmark: DataFrame, *, key: str = "item_id", text: str = "text", window: int = 10) -> Callable[[Column], Column]:
    """A function from a text column to a struct: ``n_words``, and ``hits`` with each stretch that an item covers.

    A hit has the item's id as a string, its first and last word, and its start and end in the
    original text (code points, end exclusive). The automaton is built here and sent to each worker once. A benchmark
    of over ``MOST_CHARS`` characters is refused: scan for parts of it one after another.
    """
    items = benchmark.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text")).dropna().distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MOST_CHARS:
        raise ValueError(f"the benchmark has {size} characters; at most {MOST_CHARS} can be sought at once")
    known = sorted((r["item"], _words(r["text"].encode())) for r in items.collect())
    known = [(item, words) for item, words in known if words]
    texts = [words for _, words in known]
    shared = benchmark.sparkSession.sparkContext.broadcast((_automaton(texts, window), texts, [item for item, _ in known]))

    @F.arrow_udf("n_words long, hits array<struct<item: string, first: int, last: int, start: int, end: int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton, texts, names = shared.value
        for batch in batches:
            rows = []
            for text in each_utf8(batch):
                words = _words(text)
                found = _stretches(words, automaton, texts, names, window)
                places = [m.span() for m in _WORD.finditer(text.decode())] if found else []
                rows.append({"n_words": len(words), "hits": [
                    {"item": item, "first": a, "last": b, "start": places[a][0], "end": places[b][1]} for item, a, b in found]})
            yield pa.array(rows, _FOUND)

    return scan


def words_hit(hits: Column) -> Column:
    """How many different words the stretches in ``hits`` cover."""
    covered = F.flatten(F.transform(hits, lambda h: F.sequence(h["first"], h["last"])))
    return F.size(F.array_distinct(covered)).cast("long")
