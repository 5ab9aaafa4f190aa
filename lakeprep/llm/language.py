"""Language identification with a string kernel.

Two texts are as alike as the byte n-grams of two to four bytes they have in common, however often
each occurs (a blended-spectrum presence kernel, divided by the geometric mean of both texts'
numbers of n-grams). Kernel ridge regression learns one language against the rest from a bounded
sample of labelled texts; the Nystroem method expresses the kernel by a few landmark texts. As the
kernel is an inner product of presence vectors, landmarks and regression coefficients fold into one
weight per n-gram slot and language, and a batch of texts is scored by one matrix product.

Defined results: a text that is null or has no letter is ``und`` with score 0, as is every text
when nothing was learned. Letter case is ignored. Texts are used whole, whatever their length, with a
space on either side, so that a single letter has n-grams too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.arrays import utf8

SLOTS = 1 << 16
_BATCH = 64
_PIECE = 1 << 20


def _mark(row: np.ndarray, data: np.ndarray) -> None:
    """Set the slots of the n-grams of ``data``."""
    for start in range(0, len(data), _PIECE):
        single = data[start : start + _PIECE + 3].astype(np.uint32)
        grams = single
        for n in (2, 3, 4):
            grams = (grams[:-1] << np.uint32(8)) | single[n - 1 :]
            row[(grams * np.uint32(2654435761) + np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) >> np.uint32(16)] = 1


def _presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Presence vectors of the texts, in matrices of up to ``_BATCH`` rows."""
    data, ends = utf8(texts)
    block = np.empty((_BATCH, SLOTS), np.float32)
    for first in range(0, len(texts), _BATCH):
        rows = min(_BATCH, len(texts) - first)
        block[:rows] = 0
        for i in range(rows):
            _mark(block[i], np.pad(data[ends[first + i] : ends[first + i + 1]], 1, constant_values=32))
        yield block[:rows]


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: slots x languages; a text scores the sum over its slots, over the root of their number."""

    languages: tuple[str, ...]
    weights: np.ndarray


def _sample(labelled: DataFrame, key: str, text: str, language: str, per_language: int) -> list:
    """About ``per_language`` rows of each language, drawn by a hash of their key; a repeated key counts once."""
    known = labelled.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = known.groupBy(F.col(language).alias("language")).agg(F.approx_count_distinct(key).alias("n")).collect()
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["language"], 1.2 * per_language / max(r["n"], 1))])
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (known.filter(place < F.element_at(share, F.col(language)))
            .groupBy(F.col(language).alias("language"), F.col(key).alias("key"))
            .agg(F.min(F.lower(text)).alias("text")).collect())


def fit_language_model(labelled: DataFrame, *, key: str = "doc_id", text: str = "text", language: str = "lang",
                       per_language: int = 100, landmarks_per_language: int = 40, ridge: float = 0.01) -> LanguageModel:
    """Learn the languages of ``labelled`` from about ``per_language`` texts of each.

    The sample is all that reaches the caller's process; rows without text or language are passed over.
    """
    rows = sorted(_sample(labelled, key, text, language, per_language), key=lambda r: (r["language"], str(r["key"])))
    languages = tuple(sorted({r["language"] for r in rows}))
    if not rows:
        return LanguageModel((), np.zeros((SLOTS, 0), np.float32))
    texts = pa.array([r["text"] for r in rows], pa.large_string())
    packed = np.concatenate([np.packbits(block.astype(bool), axis=1) for block in _presence(texts)])
    sizes = np.sqrt(np.maximum(np.bitwise_count(packed).sum(axis=1, dtype=np.int64), 1))
    label = np.array([languages.index(r["language"]) for r in rows])
    chosen = np.concatenate([np.flatnonzero(label == i)[:landmarks_per_language] for i in range(len(languages))])

    def unpacked(index: np.ndarray) -> np.ndarray:
        return np.unpackbits(packed[index], axis=1).astype(np.float32) / sizes[index, None].astype(np.float32)

    landmarks = unpacked(chosen)
    kernel = np.concatenate([unpacked(np.arange(i, min(i + _BATCH, len(rows)))) @ landmarks.T
                             for i in range(0, len(rows), _BATCH)]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[chosen])
    keep = values > 1e-6 * values[-1]
    project = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel @ project
    targets = (label[:, None] == np.arange(len(languages))).astype(np.float64)
    balance = 1 / np.bincount(label, minlength=len(languages))[label]
    weighted = features * balance[:, None]
    coefficients = np.linalg.solve(features.T @ weighted + ridge * np.eye(features.shape[1]) / len(languages),
                                   weighted.T @ targets)
    return LanguageModel(languages, (landmarks.T @ (project @ coefficients)).astype(np.float32))


def language_of(text: Column, model: LanguageModel, with_size: bool = False) -> Column:
    """Struct ``language string, score double``: the best language of each text and its regression value, within 0 and 1.

    ``with_size`` adds ``size int``, the number of slots that the text's different n-grams take.
    """
    languages = pa.array([*model.languages, "und"], pa.string())
    weights = np.hstack([model.weights, np.ones((SLOTS, 1), np.float32)])

    @F.arrow_udf("struct<language: string, score: double, size: int>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            best, score, size = [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0)]
            for block in _presence(texts):
                sums = block @ weights
                values = sums[:, :-1] / np.sqrt(np.maximum(sums[:, -1:], 1))
                top = values.argmax(axis=1)
                size.append(sums[:, -1])
                best.append(np.where(sums[:, -1] > 0, top, len(languages) - 1))
                score.append(np.where(sums[:, -1] > 0, values[np.arange(len(top)), top], 0.0).clip(0, 1))
            yield pa.StructArray.from_arrays(
                [languages.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(score).astype(np.float64)),
                 pa.array(np.concatenate(size).astype(np.int32))], ["language", "score", "size"])

    nothing = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"), F.lit(0).alias("size"))
    lettered = F.when(text.rlike(r"\p{L}"), F.lower(text))
    found = F.when(lettered.isNull(), nothing).otherwise(classify(lettered)) if model.languages else nothing
    return found if with_size else found.dropFields("size")


def odd_scores(found: DataFrame, *, text: str = "text", language: str = "language", deviations: float = 4.0, below: float = 0.15, most: float = 0.02) -> Column:
    """Whether a text scores far lower than others with as many different n-grams, as text broken up by symbols does.

    ``found`` has texts and what ``language_of`` tells of them, sizes included. For each doubling of the size there is a limit: as many
    standard deviations below the median, both measured so that outliers do not move them. It is at least the share ``below`` under the
    median, as many near copies can make the deviation tiny, and no more than the share ``most`` of the texts lies below it.
    Equal texts count once. Sizes that fewer than 100 different texts have get no limit.
    """
    size, score = F.floor(F.log2(F.col(language)["size"] + F.lit(1.0))).cast("int"), F.col(language)["score"]
    different = found.filter(F.col(text).isNotNull()).select(size.alias("size"), F.xxhash64(text).alias("text"), score.alias("score")).distinct()
    middle = different.groupBy("size").agg(F.count(F.lit(1)).alias("number"), F.percentile_approx("score", [0.5, most], 10_000).alias("at"))
    middle = {r["size"]: r["at"] for r in middle.filter("number >= 100").collect()}
    if not middle:
        return F.lit(False)
    medians = F.create_map(*[F.lit(x) for own, (median, _) in middle.items() for x in (own, median)])
    away = F.abs(F.col("score") - F.element_at(medians, F.col("size")))
    spread = different.filter(F.col("size").isin(list(middle))).groupBy("size").agg(F.percentile_approx(away, 0.5, 10_000).alias("away")).collect()
    # For a normal distribution, the standard deviation is 1.4826 times the median distance from the median.
    limits = {r["size"]: min(median - deviations * 1.4826 * r["away"], median * (1 - below), lowest) for r in spread for median, lowest in [middle[r["size"]]]}
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), size)
    return F.coalesce(score < limit, F.lit(False))
