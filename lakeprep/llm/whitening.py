"""Whitening of embeddings: principal components of all vectors, scaled so that each has a variance of one.

Each task keeps the spectrum (eigenvalues and eigenvectors) of the scatter of the rows that it has read. A new row, centred,
changes the scatter by a matrix of rank one, whose effect on the spectrum is found from the roots of a secular equation.
Directions that a row does not touch, and all but one of those with equal eigenvalues, are deflated: they stay as they are. Rows
come in blocks. A QR step first turns a block into at most as many rows as the vectors are long, with the same scatter.
Tasks' spectra are combined in the same way, eigenvector by eigenvector, over two levels of tasks.

For vectors longer than ``rank`` a spectrum keeps only its largest part. So the directions found are refined on all rows: each
pass multiplies them by the covariance and takes the best directions in their span (Rayleigh-Ritz), with what they still miss
added to the span for the next pass, until that is down to rounding. Where the spectrum was whole, one pass is enough.

Vectors that are null, of another length than most, or hold a null or a value that is not finite take no part and have a null result.
Repeated rows count as often as they occur. Directions without variance are no components, so a table of equal vectors has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = float(np.finfo(np.float64).eps)
_BLOCK = 1024
#: Passes of refinement after which a spectrum with hardly any gaps is taken as it is.
_PASSES = 60
_SPECTRUM = "number long, mean array<double>, rows array<double>"


def _roots(d: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots x of 1 + sum(squares / (d - x)) = 0, one after each of the rising ``d``, and every d_j - x_i.

    Roots are sought as distances from the nearer of their neighbours in ``d``, which keeps the differences exact.
    """
    own, last = np.arange(len(d)), len(d) - 1
    upper = np.append(d[1:], d[-1] + squares.sum())
    half = (upper - d) / 2
    beyond = 1 + (squares / (d - (d + half)[:, None])).sum(axis=1) < 0
    origin = np.where(beyond & (own < last), upper, d)
    low, high = np.where(origin == d, 0.0, -half), np.where(origin == d, half, 0.0)
    high[last] = 2 * half[last]
    base, above, below = d - origin[:, None], upper - origin, np.tri(len(d))
    x = (low + high) / 2
    for _ in range(100):
        delta = base - x[:, None]
        terms = squares / delta
        slopes = terms / delta
        f, slope, left = 1 + terms.sum(axis=1), slopes.sum(axis=1), (slopes * below).sum(axis=1)
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        # A hyperbola with poles at both neighbours has the same value and slopes here; its root is the next guess.
        near, far = delta[own, own], above - x
        a, b, c = (near + far) * f - near * far * slope, near * far * f, f - near * left - far * (slope - left)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        new = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)
        still = np.abs(new - x) > 4 * _EPS * np.abs(new)
        x = new
        if not still.any():
            break
    return origin + x, base - x[:, None]


def updated_spectrum(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues, and eigenvectors as columns, of diag(d) + z zᵀ, for rising ``d`` of at least 0."""
    d, z, turn = d.copy(), z.copy(), np.eye(len(d))
    least = 8 * _EPS * max(d[-1], z @ z)
    live = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > least)
    if not len(live):
        return d, turn
    gaps, a, b = np.diff(d[live]), z[live[:-1]], z[live[1:]]
    if (gaps * np.abs(a * b) <= least * (a * a + b * b)).any():
        kept = [live[0]]
        for i in live[1:]:
            before, length = kept[-1], np.hypot(z[kept[-1]], z[i])
            c, s = z[i] / length, z[before] / length
            if (d[i] - d[before]) * abs(c * s) <= least:
                # Of two equal eigenvalues' vectors, one can be turned away from the row.
                turn[:, [before, i]] = turn[:, [before, i]] @ np.array([[c, s], [-s, c]])
                z[before], z[i] = 0, length
                d[before], d[i] = c * c * d[before] + s * s * d[i], s * s * d[before] + c * c * d[i]
                kept.pop()
            kept.append(i)
        live = np.array(kept)
    poles = d[live]
    with np.errstate(divide="ignore", invalid="ignore"):
        roots, delta = _roots(poles, z[live] ** 2)
        # The row for which these roots are exact; its vectors are at right angles however close the roots are.
        apart = poles - poles[:, None]
        np.fill_diagonal(apart, -1)
        exact = np.sqrt(np.abs(np.prod(delta / apart, axis=0))) * np.sign(z[live])
        vectors = (exact / delta).T
    d[live] = roots
    turn[:, live] = turn[:, live] @ (vectors / np.linalg.norm(vectors, axis=0))
    order = np.argsort(d, kind="stable")
    return d[order], turn[:, order]


class Spectrum:
    """Number and mean of the rows read, and the largest eigenvalues and the eigenvectors of their scatter."""

    def __init__(self, dims: int, rank: int) -> None:
        self.number, self.mean, self.rank = 0, np.zeros(dims), min(rank, dims)
        self.values, self.vectors = np.zeros(0), np.zeros((dims, 0))

    def _add(self, row: np.ndarray) -> None:
        length = np.linalg.norm(row)
        if not length:
            return
        along = self.vectors.T @ row
        rest = row - self.vectors @ along
        if len(self.values) < len(row):
            again = self.vectors.T @ rest
            along, rest = along + again, rest - self.vectors @ again
            new = np.linalg.norm(rest)
            if new > 1e-12 * length:
                self.values, along = np.append(0.0, self.values), np.append(new, along)
                self.vectors = np.column_stack([rest / new, self.vectors])
        self.values, turn = updated_spectrum(self.values, along)
        self.values, self.vectors = self.values[-self.rank :], (self.vectors @ turn)[:, -self.rank :]

    def take(self, number: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add ``number`` rows with this mean, whose scatter around it is that of ``rows`` around zero."""
        if not number:
            return
        total = self.number + number
        for row in rows:
            self._add(row)
        self._add((mean - self.mean) * np.sqrt(self.number * number / total))
        self.mean = self.mean + (mean - self.mean) * (number / total)
        self.number = total

    def batch(self) -> pa.RecordBatch:
        rows = (self.vectors * np.sqrt(np.maximum(self.values, 0))).T
        lists = [pa.array([x.ravel()], pa.list_(pa.float64())) for x in (self.mean, rows)]
        return pa.RecordBatch.from_arrays([pa.array([self.number], pa.int64()), *lists], ["number", "mean", "rows"])


def _matrices(column: pa.Array, origin: np.ndarray) -> Iterator[np.ndarray]:
    """Vectors less ``origin``, some at a time."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(origin))
    for start in range(0, len(flat), _BLOCK):
        yield flat[start : start + _BLOCK] - origin


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: a point near the mean, the mean as seen from there, and the components as columns, largest first."""

    number: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def __call__(self, near: np.ndarray) -> np.ndarray:
        """Whitened rows, from rows less ``origin``."""
        return (near - self.offset) @ self.components / np.sqrt(self.variances)


def usable(vector: Column) -> Column:
    """Whether the vector has values, all of them finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _summed(rows: DataFrame, origin: np.ndarray, size: int, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``terms`` over blocks of all rows; an array of ``size``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for block in _matrices(batch.column(0), origin):
                total += terms(block)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["part"])

    parts = rows.mapInArrow(add, "part array<double>").select(F.posexplode("part").alias("place", "part"))
    sums = np.zeros(size)
    for r in parts.groupBy("place").agg(F.sum("part").alias("part")).collect():
        sums[r["place"]] = r["part"]
    return sums


def _spectrum_of(rows: DataFrame, origin: np.ndarray, rank: int) -> Spectrum:
    """The spectrum of all rows, each less ``origin``."""
    dims = len(origin)

    def track(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(dims, rank)
        for batch in batches:
            for block in _matrices(batch.column(0), origin):
                mean = block.mean(axis=0)
                spectrum.take(len(block), mean, np.linalg.qr(block - mean, mode="r"))
        yield spectrum.batch()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(dims, rank)
        for batch in batches:
            for r in batch.to_pylist():
                spectrum.take(r["number"], np.array(r["mean"]), np.array(r["rows"]).reshape(-1, dims))
        yield spectrum.batch()

    parts = rows.mapInArrow(track, _SPECTRUM)
    some = max(1, isqrt(rows.rdd.getNumPartitions()))
    whole = parts.repartition(some).mapInArrow(combine, _SPECTRUM).coalesce(1).mapInArrow(combine, _SPECTRUM).first()
    found = Spectrum(dims, rank)
    found.take(whole["number"], np.array(whole["mean"]), np.array(whole["rows"]).reshape(-1, dims))
    return found


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 16, rank: int = 64) -> Whitening | None:
    """The components of the vectors' covariance (divided by their number), or None where no vector can be used.

    ``vectors`` is read several times, so it should be a table or a written result. ``rank`` is how
    much of a spectrum is kept, at least four times ``components``.
    """
    rank = max(rank, 4 * components)
    values = F.col(vector).cast("array<double>")
    rows = vectors.select(values.alias("vector")).filter(usable(F.col("vector")))
    most = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if most is None:
        return None
    dims, number = most["dims"], most["count"]
    rows = rows.filter(F.size("vector") == dims)
    origin = np.array(rows.first()["vector"])
    spectrum = _spectrum_of(rows, origin, rank)
    offset, basis = spectrum.mean, np.linalg.qr(spectrum.vectors[:, ::-1])[0]
    found, theta, total, before, missed = basis[:, :0], np.zeros(0), 0.0, None, np.inf
    for _ in range(_PASSES if basis.shape[1] else 0):

        def terms(block: np.ndarray, basis: np.ndarray = basis) -> np.ndarray:
            centred = block - offset
            return np.append((centred.T @ (centred @ basis)).ravel(), (centred * centred).sum())

        sums = _summed(rows, origin, basis.size + 1, terms) / number
        image, total = sums[:-1].reshape(basis.shape), float(sums[-1])
        inner = basis.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1][:, : rank // 3]
        found = basis @ turn
        rest = image @ turn - found * theta[: found.shape[1]]
        now = np.linalg.norm(rest[:, :components], axis=0).max()
        if basis.shape[1] == dims or now <= 1e-14 * theta[0] or (now <= 1e-12 * theta[0] and now > missed / 2):
            break
        # The next span: what was found, what it misses, and how it moved.
        moved = found - before @ (before.T @ found) if before is not None else found[:, :0]
        span = np.column_stack([found, *(part / np.maximum(np.linalg.norm(part, axis=0), 1e-300) for part in (rest, moved))])
        left, sizes, _ = np.linalg.svd(span, full_matrices=False)
        basis, before, missed = left[:, sizes > 1e-10], found, now
    kept = int((theta[:components] > 1e-11 * theta[0]).sum()) if len(theta) else 0
    return Whitening(number, origin, offset, found[:, :kept], theta[:kept], total)


def whitened(vector: Column, model: Whitening) -> Column:
    """The vector's place along each component, in standard deviations; null for vectors that can't be used."""
    values = vector.cast("array<double>")

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        width = len(model.variances)
        for column in batches:
            blocks = [model(block).ravel() for block in _matrices(column.drop_null(), model.origin)]
            sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), width, 0)
            ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(blocks) if blocks else [], pa.float64()), mask=column.is_null())
            yield lists

    return project(F.when(usable(values) & (F.size(values) == len(model.origin)), values))


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of an entry."""
    width = len(model.variances)
    rows = vectors.select(F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter(usable(F.col("vector")) & (F.size("vector") == len(model.origin)))

    def terms(block: np.ndarray) -> np.ndarray:
        white = model(block)
        return np.append((white.T @ white).ravel(), white.sum(axis=0))

    sums = _summed(rows, model.origin, width * width + width, terms) / model.number
    mean = sums[width * width :]
    return float(np.abs(sums[: width * width].reshape(width, width) - np.outer(mean, mean) - np.eye(width)).max(initial=0.0))
