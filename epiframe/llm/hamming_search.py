"""Nearest vectors through binary codes that are indexed by their parts.

A rotation learned from a bounded sample turns each vector into one bit per
dimension, such that near vectors differ in few bits. The code is cut into
substrings, and each has a table from its value to the vectors holding it. If
two codes differ in at most r bits, some substring differs in at most
r / substrings of them, so probing the values that near finds every code within
the radius. Those are then ranked by their exact distance.

The vectors stand in blocks, each with its own tables; every block of queries
meets every block of vectors, and only the nearest few of each meeting go on.
A query that finds too few codes in a block is compared with the whole block,
so small tables and odd vectors lose nothing.

Null vectors, and those holding null, non-finite or only zero components, or
another number of components than most, take no part. Repeated vectors are all
kept, ties going to the smaller id.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
#: Rows that the rotation and the radius are learned from; all rows are indexed.
SAMPLE_ROWS = 20_000


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and the vector as doubles, for vectors that can be compared."""
    v = F.col(f"`{vector}`").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), v.alias("v")).filter(
        fine & F.exists("v", lambda x: x != 0))


def learn_rotation(sample: np.ndarray, rounds: int = 25, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation that bring the sample close to the corners of a cube."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    axes = np.linalg.eigh(centred.T @ centred)[1]
    flat = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, w = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (u @ w).T
    return mean, axes @ turn


def bits(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return (vectors - mean) @ rotation > 0


def distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - queries) ** 2).sum(axis=-1))


def learn_radius(sample: np.ndarray, code: np.ndarray, k: int, wanted: float = 0.98) -> int:
    """Bits within which ``wanted`` of the sample's true neighbours lie.

    Neighbours in a sample are farther off than in the whole table, so the
    radius errs on the wide side.
    """
    far = []
    for q in range(0, len(sample), max(1, len(sample) // 200)):
        d = distances(sample[q], sample)
        d[q] = np.inf
        far.append((code[np.argsort(d, kind="stable")[: min(k, len(sample) - 1)]] != code[q]).sum(axis=1))
    return int(np.quantile(np.concatenate(far), wanted)) if far and len(far[0]) else code.shape[1]


class SubstringIndex:
    """Tables from substring values to rows, for one block of codes."""

    def __init__(self, code: np.ndarray, width: int = 4):
        pad = -code.shape[1] % width
        self.width, self.packed = width, np.packbits(code, axis=1)
        self.values = self._values(np.pad(code, ((0, 0), (0, pad))))
        self.order = np.argsort(self.values, axis=0, kind="stable")
        self.starts = [np.searchsorted(self.values[o, s], np.arange(2 ** width + 1)) for s, o in enumerate(self.order.T)]

    def _values(self, code: np.ndarray) -> np.ndarray:
        return code.reshape(len(code), -1, self.width) @ (1 << np.arange(self.width))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from this one in at most ``radius`` bits."""
        own = self._values(np.pad(code, (0, -len(code) % self.width))[None])[0]
        near = min(radius // len(own), self.width)
        flips = [sum(1 << b for b in c) for n in range(near + 1) for c in itertools.combinations(range(self.width), n)]
        found = np.zeros(len(self.packed), bool)
        for s, value in enumerate(own):
            for flip in flips:
                a, b = self.starts[s][value ^ flip: (value ^ flip) + 2]
                found[self.order[a:b, s]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.packed[rows] ^ np.packbits(code)).sum(axis=1, dtype=np.int64) <= radius]


def _blocks(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """Pack rows of vec_id and v into few rows of binary arrays."""
    def pack(batches):
        import pyarrow as pa

        ids, vectors = [], []

        def block():
            return pa.RecordBatch.from_arrays(
                [pa.array([np.concatenate(ids).astype("<i8").tobytes()]), pa.array([np.concatenate(vectors).tobytes()])],
                names=[f"{prefix}_ids", f"{prefix}_vectors"])

        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                ids.append(part.column("vec_id").to_numpy())
                vectors.append(part.column("v").flatten().to_numpy())
                if sum(map(len, ids)) >= size:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return rows.mapInArrow(pack, f"{prefix}_ids binary, {prefix}_vectors binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vector: str = "embedding") -> DataFrame:
    """The k nearest rows of ``vectors`` for each row of ``queries``, never the query's own id.

    Returns query_id, rank from 1, vec_id and the Euclidean distance as score.
    """
    rows, asked = usable(vectors, vector), usable(queries, vector)
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    fields = "query_id bigint, vec_id bigint, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = size["n"]
    rows, asked = rows.filter(F.size("v") == width), asked.filter(F.size("v") == width)
    drawn = rows.orderBy(F.xxhash64("vec_id", "v")).limit(SAMPLE_ROWS).collect()
    sample = np.array([r["v"] for r in drawn])
    mean, rotation = learn_rotation(sample)
    radius = learn_radius(sample, bits(sample, mean, rotation), k)

    def meet(batches):
        import pyarrow as pa

        last, index = None, None
        for batch in batches:
            for b in range(batch.num_rows):
                q_ids, q, r_ids, r = (batch.column(c)[b].as_py() for c in ("q_ids", "q_vectors", "r_ids", "r_vectors"))
                ids, rows = np.frombuffer(r_ids, "<i8"), np.frombuffer(r).reshape(-1, width)
                if r_ids != last:
                    last, index = r_ids, SubstringIndex(bits(rows, mean, rotation))
                out = []
                asked = np.frombuffer(q).reshape(-1, width)
                for own, v, code in zip(np.frombuffer(q_ids, "<i8").tolist(), asked, bits(asked, mean, rotation)):
                    found = index.within(code, radius)
                    found = found[ids[found] != own]
                    if len(found) < k:
                        found = np.flatnonzero(ids != own)
                    d = distances(v, rows[found])
                    best = np.lexsort((ids[found], d))[:k]
                    out.append((np.full(len(best), own), ids[found][best], d[best]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                     names=["query_id", "vec_id", "score"])

    pairs = _blocks(rows, BLOCK_ROWS, "r").crossJoin(_blocks(asked, BLOCK_ROWS, "q"))
    order = W.partitionBy("query_id").orderBy("score", "vec_id")
    return (pairs.mapInArrow(meet, fields).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
