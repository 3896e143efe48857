"""Whiten vectors: project them on the strongest directions of their covariance, each scaled to variance one.

Sums and covariance come from all vectors; each task adds up its own part,
and only the square matrix of the dimensions reaches one place. Its
eigenvectors are found with contour integrals: quadrature points around an
interval of eigenvalues each take one complex shifted solve, and their sum
projects a random block of vectors onto the interval's eigenspace, from which
a Rayleigh-Ritz step extracts the eigenpairs. The signs of a triangular
factorisation count the eigenvalues above any shift. That count places the
interval's lower end and proves in the end that no eigenvalue is missing.

Vectors that are null or empty, or hold a null or non-finite entry, take no part and
map to null; so do those of another length than the most common one. Repeated
vectors count as often as they occur. Directions without variance are left
out, so there may be fewer components than asked for, and none without vectors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Quadrature points on the upper half of the contour.
POINTS = 12
MAX_ROUNDS = 60


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


# --- eigenvalues of a symmetric matrix within an interval ------------------------------

def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(), np.finfo(float).tiny)
    positive = 0
    while len(rest):
        # the largest pivot left keeps the factors small
        at = int(np.abs(np.diag(rest)).argmax())
        pivot = rest[at, at]
        if abs(pivot) < tiny:
            pivot = tiny
        positive += pivot > 0
        others = np.delete(np.arange(len(rest)), at)
        column = rest[others, at]
        rest = rest[np.ix_(others, others)] - np.outer(column, column / pivot)
    return positive


def lower_end(matrix: np.ndarray, wanted: int) -> tuple[float, int]:
    """A shift with exactly ``wanted`` eigenvalues above it, or with a few more where equal ones can't be parted."""
    top = float(np.abs(matrix).sum(axis=1).max())
    floor = top * len(matrix) * np.finfo(float).eps * 8
    most = count_above(matrix, floor)
    if most <= wanted:
        return floor, most
    low, high, above = floor, top, most
    while high - low > 1e-12 * top:
        middle = (low + high) / 2
        n = count_above(matrix, middle)
        if n == wanted:
            return middle, n
        low, high, above = (middle, high, n) if n > wanted else (low, middle, above)
    return low, above


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    block = np.random.default_rng(3).standard_normal((size, min(size, count + max(8, count // 2))))
    places, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(1j * np.pi * (1 - places) / 2)
    centre, radius = (low + high) / 2, (high - low) / 2
    solvers = [(w * radius * t / 2, np.linalg.inv((centre + radius * t) * np.eye(size) - matrix)) for w, t in zip(weights, turn)]
    best = None
    for _ in range(MAX_ROUNDS):
        projected = sum((factor * (solver @ block)).real for factor, solver in solvers)
        basis, _ = np.linalg.qr(projected)
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ inner
        inside = np.flatnonzero(values > low)[::-1]
        values, vectors = values[inside], block[:, inside]
        error = np.abs(matrix @ vectors - vectors * values).max(initial=0) / high
        if len(values) == count and (best is None or error < best[0]):
            best = error, values, vectors
        elif best is not None and best[0] < 1e-12:
            # rounding allows no better
            break
    if best is None or best[0] > 1e-9:
        raise ArithmeticError(f"{count} eigenvalues lie above {low}, but the contour integral found {len(values)}")
    return best[1], best[2]


# --- fitting and applying ----------------------------------------------------------------

def _matrix(vectors, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable rows of an Arrow list column as a matrix, and where they stand."""
    import pyarrow.compute as pc

    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(zero_copy_only=False)
    rows = vectors.filter(fits)
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size), np.flatnonzero(fits)


def _added_up(vectors: DataFrame, part: Callable, kind: str) -> np.ndarray:
    """The sum over all batches of the flat arrays that ``part`` makes of each; every task sends one."""
    def add(batches):
        import pyarrow as pa

        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(batch.column(0))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.from_numpy_dtype(total.dtype)))], ["part"])

    sums = (vectors.mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part").alias("k", "v"))
            .groupBy("k").agg(F.sum("v").alias("v")).orderBy("k").collect())
    return np.array([r["v"] for r in sums])


@dataclass(frozen=True)
class Whitening:
    """Sums, variances and directions of ``n`` vectors; ``variances`` falls, and ``directions`` has a column for each."""

    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    directions: np.ndarray

    def _centred(self, rows: np.ndarray) -> np.ndarray:
        near = np.rint(self.sums / max(self.n, 1)).astype(rows.dtype)
        # the difference to a whole number near the mean is exact, and small beside it
        return (rows - near) - ((self.sums - self.n * near) / max(self.n, 1))

    def whiten(self, vector: Column) -> Column:
        """The vector's coordinates along the directions, over the square roots of their variances."""
        import pyarrow as pa

        scaled = self.directions / np.sqrt(self.variances)

        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                rows, places = _matrix(vectors, len(self.sums))
                out = np.full(len(vectors), None, object)
                for place, row in zip(places, self._centred(rows) @ scaled):
                    out[place] = row
                yield pa.array(out, pa.list_(pa.float64()))

        return F.arrow_udf(project, "array<double>")(F.when(usable(vector), vector))

    def deviation(self, vector: Column) -> Column:
        """The squared distance from the mean times ``n`` squared, for vectors of whole numbers, and exact."""
        import pyarrow as pa

        def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                rows, places = _matrix(vectors, len(self.sums))
                far = np.abs(self._centred(rows)).max(initial=0) * self.n + 1
                whole = np.int64 if far * far * len(self.sums) < 2 ** 63 and self.n * np.abs(rows).max(initial=0) < 2 ** 63 else object
                apart = self.n * rows.astype(whole) - self.sums.astype(whole)
                out = np.full(len(vectors), None, object)
                out[places] = [int(d) for d in (apart * apart).sum(axis=1)]
                yield pa.array(out, pa.decimal128(38, 0))

        return F.arrow_udf(measure, "decimal(38,0)")(F.when(usable(vector), vector))


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of the only column of ``vectors``, divided by ``n``; each vector is centred first."""
    size, centre = len(sums), Whitening(n, sums, 0.0, np.zeros(0), np.zeros((len(sums), 0)))._centred

    def products(column):
        rows = centre(_matrix(column, size)[0])
        return rows.T @ rows

    return _added_up(vectors, products, "double").reshape(size, size) / n


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn the up to ``components`` strongest directions from all vectors in the only column of ``vectors``."""
    name = vectors.columns[0]
    vectors = vectors.select(F.col(f"`{name}`").alias("v")).where(usable(F.col("v")))
    lengths = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return Whitening(0, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)))
    size, n = lengths["size"], lengths["count"]
    whole = vectors.schema["v"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = "bigint" if whole else "double"
    vectors = vectors.where(F.size("v") == size).select(F.col("v").cast(f"array<{kind}>").alias("v"))
    sums = _added_up(vectors, lambda column: _matrix(column, size)[0].sum(axis=0), kind)
    matrix = covariance(vectors, n, sums)
    matrix = (matrix + matrix.T) / 2
    top = float(np.abs(matrix).sum(axis=1).max())
    low, count = lower_end(matrix, components) if top > 0 else (0.0, 0)
    if not count:
        return Whitening(n, sums, float(np.trace(matrix)), np.zeros(0), np.zeros((size, 0)))
    values, directions = eigenpairs_within(matrix, low, 1.01 * top, count)
    return Whitening(n, sums, float(np.trace(matrix)), values[:components], directions[:, :components])


def identity_error(whitened: DataFrame, n: int) -> float:
    """How far the covariance of whitened vectors is from the identity, in its worst entry."""
    size = whitened.agg(F.max(F.size(whitened.columns[0]))).first()[0]
    if not size or size < 0:
        return 0.0
    sums = _added_up(whitened, lambda column: _matrix(column, size)[0].sum(axis=0), "double")
    return float(np.abs(covariance(whitened, n, sums) - np.eye(size)).max())
