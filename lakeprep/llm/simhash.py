"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit for each of the 64 in which over half of its shingles' hashes have
a one. Documents whose fingerprints differ in few bits are linked, and links are followed to groups.

Finding the links takes no comparison of all fingerprints. Cut into four parts, two fingerprints that
differ in up to two bits agree in at least two parts, so each pair of parts is a bucket key. Buckets
that are still large are cut again by the bits that are left, which bounds them by 65,536 different
fingerprints, and then dealt over tasks in pairs of slices. A task compares blocks bit by bit: bit planes are
stored vertically, carry-save counters add up 64 distances at once, and a block is left as soon as all
its distances exceed the radius. It reports only enough links to connect what is near.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.arrays import each_utf8
from lakeprep.operators.components import connected_components
from lakeprep.workspace import materialize, run_dir

_SLICE = 256
_BLOCK = 512
_SHINGLES = 1 << 16
MAX_RADIUS = 2


def _fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    count = max(len(words) - size + 1, 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)) if len(words) >= size else [b" ".join(words)]
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _SHINGLES):
        part = np.fromiter(hashes, np.uint64, min(_SHINGLES, count - start))
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint_of(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint of each text as a signed integer; zero for a text without words or null.

    Words are what ASCII white space separates, with A-Z lower-cased; a text of fewer words than a
    shingle is one shingle. Repeated shingles count each time.
    """

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_fingerprint(t, shingle_words) for t in each_utf8(texts)], pa.int64())

    return fingerprints(text)


def near_bits(queries: np.ndarray, rows: np.ndarray, radius: int) -> np.ndarray:
    """Matrix of booleans: which of ``rows`` differ from each of ``queries`` in up to ``radius`` (0 to 2) bits."""
    width = -(-len(rows) // 64)
    bits = np.unpackbits(rows.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).T
    planes = np.ascontiguousarray(np.packbits(np.pad(bits, ((0, 0), (0, 64 * width - len(rows)))), axis=1)).view(np.uint64)
    once, twice, beyond = (np.zeros((len(queries), width), np.uint64) for _ in range(3))
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for b in range(64):
        flip = np.where(queries >> np.uint64(63 - b) & np.uint64(1), full, np.uint64(0))
        differ = planes[b][None, :] ^ flip[:, None]
        carry = once & differ
        once ^= differ
        beyond |= twice & carry
        twice ^= carry
        if b % 8 == 7 and (beyond | twice & once).min() == full:
            break
    far = beyond | (twice & once if radius == 2 else twice if radius == 1 else twice | once)
    return ~np.unpackbits(far.view(np.uint8), axis=1)[:, : len(rows)].astype(bool)


def _links(rows: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected among ``rows``, at most one for each row."""
    root = np.arange(len(rows))
    for start in range(0, len(rows), _SLICE):
        left, right = np.nonzero(near_bits(rows[start : start + _SLICE], rows, radius))
        left += start
        while True:
            a, b = root[left], root[right]
            apart = a != b
            if not apart.any():
                break
            left, right = left[apart], right[apart]
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (root != root[root]).any():
                root = root[root]
    moved = np.flatnonzero(root != np.arange(len(rows)))
    return rows[moved], rows[root[moved]]


def _compare(radius: int):
    """Compares within blocks of whole cells; rows of a cell come one after another."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, prints = np.empty(0, np.int64), np.empty(0, np.int64)

        def blocks(last: bool) -> Iterator[np.ndarray]:
            nonlocal cells, prints
            ends = np.append(np.flatnonzero(np.diff(cells)) + 1, [len(cells)] if last and len(cells) else [])
            start = 0
            while start < (ends[-1] if len(ends) else 0):
                end = int(ends[min(np.searchsorted(ends, start + _BLOCK), len(ends) - 1)])
                yield np.unique(prints[start:end])
                start = end
            cells, prints = cells[start:], prints[start:]

        def linked(last: bool) -> Iterator[pa.RecordBatch]:
            for block in blocks(last):
                a, b = _links(block.view(np.uint64), radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            cells = np.append(cells, batch.column(0).to_numpy(zero_copy_only=False))
            prints = np.append(prints, batch.column(1).to_numpy(zero_copy_only=False))
            yield from linked(False)
        yield from linked(True)

    return compare


def _agreeing(prints: Column, within: int, width: int) -> Column:
    """A key for each two of the four parts of ``width`` bits above bit ``within``, with those bits alone."""
    parts = [((1 << width) - 1) << within + width * i for i in range(4)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(parts, 2))]
    return F.array(*[F.struct(F.lit(i).alias("pair"), prints.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])


def _shared(keyed: DataFrame) -> DataFrame:
    """``keyed`` with the size of each row's bucket; rows that are alone in theirs are gone."""
    return keyed.join(keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "bucket")


def near_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(a, b): links that connect all different values of ``prints`` (fp) within ``radius`` bits of each other."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")
    fp = F.col("fp")
    coarse = prints.select("fp", F.explode(_agreeing(fp, 0, 16)).alias("k"))
    coarse = _shared(coarse.select("fp", F.xxhash64("k.pair", "k.bits").alias("bucket"), "k.pair"))
    small = coarse.filter(F.col("size") <= _SLICE).select("fp", F.col("bucket").alias("cell"))
    # The 32 bits that a bucket leaves open, side by side; parts are numbered from the lowest.
    part = [F.shiftrightunsigned(fp, 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    free = F.lit(None).cast("long")
    for i, pair in enumerate(combinations(range(4), 2)):
        low, high = (part[x] for x in range(4) if x not in pair)
        free = F.when(F.col("pair") == i, F.shiftleft(high, 16).bitwiseOR(low)).otherwise(free)
    fine = coarse.filter(F.col("size") > _SLICE).select("fp", "bucket", F.explode(_agreeing(free, 0, 8)).alias("k"))
    fine = _shared(fine.select("fp", F.xxhash64("bucket", "k.pair", "k.bits").alias("bucket")))
    slices = F.ceil(F.col("size") / _SLICE).cast("int")
    own = F.pmod(F.xxhash64("fp"), slices).cast("int")
    dealt = fine.select("fp", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("other"))
    dealt = dealt.select("fp", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    cells = small.unionByName(dealt).select("cell", "fp")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartition(parts, "cell").sortWithinPartitions("cell").mapInArrow(_compare(radius), "a long, b long")


def near_duplicate_documents(documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                             shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(``key``, fp, component_id) for every row: its fingerprint and the least key that links reach.

    Links lead between documents whose fingerprints differ in up to ``radius`` bits, equal ones
    included; texts that are null or have no words have fingerprint zero and link like any other.
    Repeated rows stay. A null key never stands for a group that has another.
    """
    spark = documents.sparkSession
    prints = documents.select(key, fingerprint_of(F.col(text), shingle_words).alias("fp"))
    prints = materialize(prints, run_dir(spark, "fingerprints"))
    firsts = materialize(prints.groupBy("fp").agg(F.min(key).alias("first")), run_dir(spark, "first_documents"))
    groups = connected_components(near_fingerprints(firsts.select("fp"), radius))
    reached = firsts.join(groups.withColumnRenamed("v", "fp"), "fp")
    least = reached.groupBy("component").agg(F.min("first").alias("least"))
    moved = reached.join(least, "component").select("fp", "least")
    named = firsts.join(moved, "fp", "left").select("fp", F.coalesce("least", "first").alias("component_id"))
    # Written first, so that the join below can split a fingerprint with many documents.
    named = materialize(named, run_dir(spark, "named_fingerprints"))
    return prints.join(named, "fp").select(key, "fp", "component_id")
