"""Pack tokenized documents into training sequences whose sources stay in proportion.

Each source is a queue of documents. A window of a few sequences takes from
every queue its share of all tokens, and what rounding leaves over or short is
carried into the next window, as deficit round-robin does. Because every
queue's deficit after w windows follows from w and the queues' totals alone, a
task can cut its own documents without seeing any other: no text is shuffled,
deficits carry over from partition to partition, and a source holding most of
the data is as spread out as it was in the input.

The largest sources have a queue each. The others share one, in which each
document stands as far along as it does in its own source, so they too are
spread evenly over all windows.

The token ids are written once to the cluster's shared folder, so a lost
executor costs only the tasks it was running.

Null texts count as empty and give the end id alone; null sources form a queue
of their own; identical rows are packed separately. An empty table gives no
pieces.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiframe.llm.token_ids import END_ID, TextEncoder, text_slices
from epiframe.session import run_dir

SEQUENCE_TOKENS = 2048
#: Sources beyond this many share one queue in even turns, so the table of totals stays small.
MAX_QUEUES = 1024


def store_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write each document's ids with its place in its source's part of this input split."""
    def encode(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, ends = TextEncoder(tokenizer), {}
        part = TaskContext.get().partitionId()
        for batch in text_slices(batches, "text"):
            sources, ids, starts = batch.column("source").to_pylist(), [], []
            for source, x in zip(sources, encoder.encode(batch.column("text").to_pylist())):
                x = np.append(x, END_ID).astype("<u4")
                ids.append(x.astype(encoder.dtype).tobytes())
                starts.append(ends.get(source, 0))
                ends[source] = starts[-1] + len(x)
            n = [len(x) // encoder.dtype.itemsize for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(ids, pa.binary()),
                 pa.array(n, pa.int64()), pa.array(starts, pa.int64()), pa.array([part] * len(n), pa.int32())],
                names=["doc_id", "source", "ids", "doc_tokens", "queue_start", "part"])

    spark = docs.sparkSession
    path = run_dir(spark, "packed-ids")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.col("text").cast("string").alias("text"))
    rows.mapInArrow(encode, "doc_id bigint, source string, ids binary, doc_tokens bigint, queue_start bigint, part int"
                    ).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


class Allotment:
    """How many tokens each queue has given by the end of every window.

    Queues are served in turn: each takes its share, rounded down, of what the
    earlier ones left. Every window is full, no queue ever gives back, and none
    strays from its exact share by more than a few tokens.
    """

    BLOCK = 256

    def __init__(self, totals: list[int], window_tokens: int):
        self.totals, self.window = totals, window_tokens
        self.total = sum(totals)
        self.block = lru_cache(maxsize=16)(self._block)

    def _block(self, number: int) -> np.ndarray:
        """Rows: window borders of one block; columns: tokens given by each queue."""
        border = np.arange(number * self.BLOCK, (number + 1) * self.BLOCK + 1, dtype=np.int64)
        left, pool = np.minimum(border * self.window, self.total), self.total
        given = np.empty((len(border), len(self.totals)), np.int64)
        for q, own in enumerate(self.totals):
            share = np.floor(left.astype(np.longdouble) * own / max(pool, 1)).astype(np.int64)
            given[:, q] = np.clip(share, left - (pool - own), np.minimum(own, left))
            left, pool = left - given[:, q], pool - own
        return given

    def pieces(self, queue: int, start: int, end: int):
        """Cut queue places [start, end) into (start, end, window, place in window)."""
        window = int(start / max(self.totals[queue], 1) * self.total / self.window)
        while window and self.at(window)[queue] > start:
            window -= 1
        while start < end:
            before, after = self.at(window), self.at(window + 1)
            stop = min(end, int(after[queue]))
            if stop > start:
                place = int((after[:queue] - before[:queue]).sum()) + start - int(before[queue])
                yield start, stop, window, place
                start = stop
            window += 1

    def at(self, border: int) -> np.ndarray:
        return self.block(border // self.BLOCK)[border % self.BLOCK]


def _interleaved(placed: DataFrame, windows: int) -> DataFrame:
    """Documents of many sources with ``base`` set so that each source is spread over one shared queue.

    The queue has a slot for each window. A document goes to the slot at a point
    inside its own stretch of its source, chosen by hash, so sources of a single
    document are spread out as well.
    """
    point = F.pmod(F.xxhash64("source", "part", "queue_start"), F.lit(1 << 20)) / float(1 << 20)
    along = (F.col("base") + F.col("queue_start") + point * F.col("doc_tokens")) / F.col("source_tokens")
    placed = placed.withColumn("slot", F.least(F.floor(along * windows), F.lit(windows - 1)))
    groups = placed.groupBy("slot", "source", "part").agg(F.sum("doc_tokens").alias("n"), F.min("queue_start").alias("first"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    slots = groups.groupBy("slot").agg(F.sum("n").alias("n")).select(
        F.col("slot").alias("in_slot"), earlier(W.partitionBy(F.lit(0)).orderBy("slot")).alias("slot_base"))
    shifts = groups.join(slots, F.col("slot") == F.col("in_slot")).select(
        "in_slot", F.col("source").alias("in_source"), F.col("part").alias("in_part"),
        (F.col("slot_base") + earlier(W.partitionBy("slot").orderBy("source", "part")) - F.col("first")).alias("shift"))
    return placed.join(shifts, (F.col("slot") == F.col("in_slot")) & F.col("source").eqNullSafe(F.col("in_source"))
                       & (F.col("part") == F.col("in_part"))).withColumn("base", F.col("shift"))


def pack(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
         sequences_per_window: int = 16) -> DataFrame:
    """Pieces of documents with their places in the sequences.

    Takes columns doc_id, source and text; returns doc_id, start and length of
    the piece in its document, doc_tokens, sequence_id, offset in the sequence
    and ``ids`` (little-endian unsigned 32-bit integers). Only the very last
    sequence can be shorter than ``sequence_tokens``.
    """
    tokens = store_tokens(docs, tokenizer)
    parts = tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n"))
    largest = (parts.groupBy("source").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), F.col("source")).limit(MAX_QUEUES).collect())
    rest = parts.agg(F.sum("n")).first()[0] or 0
    totals = [r["n"] for r in largest]
    totals.append(rest - sum(totals))
    known = docs.sparkSession.createDataFrame([(r["source"], q) for q, r in enumerate(largest)],
                                              "known string, queue int")
    before = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    bases = (parts.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("known")), "left")
             .withColumn("queue", F.coalesce("queue", F.lit(len(largest))))
             .select(F.col("source").alias("of_source"), F.col("part").alias("of_part"), "queue",
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"),
                     F.sum("n").over(W.partitionBy("source")).alias("source_tokens")))
    placed = tokens.join(bases, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
    if totals[-1]:
        windows = -(-sum(totals) // (sequence_tokens * sequences_per_window))
        shared = F.col("queue") == len(largest)
        placed = placed.filter(~shared).unionByName(
            _interleaved(placed.filter(shared), windows).select(placed.columns))

    def cut(batches):
        import pyarrow as pa

        allotment = Allotment(totals, sequence_tokens * sequences_per_window)
        for batch in batches:
            out = []
            for doc_id, ids, n, start, queue, base in zip(*[batch.column(c).to_pylist() for c in (
                    "doc_id", "ids", "doc_tokens", "queue_start", "queue", "base")]):
                first, width = base + start, len(ids) // n
                for a, b, window, place in allotment.pieces(queue, first, first + n):
                    while a < b:
                        sequence, offset = divmod(place, sequence_tokens)
                        size = min(b - a, sequence_tokens - offset)
                        piece = np.frombuffer(ids, f"<u{width}", size, (a - first) * width)
                        out.append((doc_id, a - first, size, n, window * sequences_per_window + sequence, offset,
                                    piece.astype("<u4").tobytes()))
                        a, place = a + size, place + size
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 6 + [pa.binary()])],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.select("doc_id", "ids", "doc_tokens", "queue_start", "queue", "base").mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
