"""Store token ids as grammar-compressed blocks that can be read document by document.

A block holds the ids of neighbouring documents. Frequent pairs of ids are
replaced by new symbols, again and again, and the rules are kept with the
length each symbol expands to, so a reader finds and expands one document
without decoding the rest. No symbol spans two documents.

Blocks are rows of a Parquet table, in ascending doc_id order across its
files; Spark's writer commits them, so a lost executor leaves no half-written
block. Null texts count as empty and store the end id alone; a null doc_id
sorts first; rows that share a doc_id follow each other. An empty table gives
an empty store.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiframe.llm.token_ids import END_ID, TextEncoder, text_slices

BLOCK_TOKENS = 1_000_000
BLOCK_FIELDS = ("part int, block_start bigint, n_tokens bigint, first_doc bigint, last_doc bigint, "
                "doc_ids array<bigint>, doc_tokens array<int>, doc_symbols array<int>, rules binary, symbols binary")


def _replace_doubles(seq: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace pairs of equal symbols, counted from the start of each run; also the symbols that were doubled."""
    same = seq[:-1] == seq[1:]
    at = np.flatnonzero(same & ~ends[seq[:-1]])
    if len(at) < least:
        return seq, at[:0]
    run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
    at = at[(at - run) % 2 == 0]
    doubled, counts = np.unique(seq[at], return_counts=True)
    doubled = doubled[counts >= least]
    at = at[np.isin(seq[at], doubled)]
    seq[at] = len(ends) + np.searchsorted(doubled, seq[at])
    return np.delete(seq, at + 1), doubled


def compress(ids: np.ndarray, rules_per_round: int = 4096, least: int = 7) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols, rules (left, right) and the first rule's number.

    Rounds go on until no pair occurs ``least`` times. A stored rule takes 12
    bytes and each use of it saves a symbol of two, so rarer pairs save nothing.

    Each round takes the most frequent pairs such that no symbol stands first
    in one pair and second in another; their places then can't overlap, and
    all are replaced at once. Pairs of equal symbols are replaced before them.
    A symbol ending in the end id never stands first.
    """
    seq = ids.astype(np.int64)
    first = int(seq.max(initial=END_ID)) + 1
    rules = [np.zeros((0, 2), np.int64)]
    ends = np.arange(first) == END_ID
    while len(seq) > 1:
        seq, doubled = _replace_doubles(seq, ends, least)
        rules.append(np.stack([doubled, doubled], axis=1))
        ends = np.append(ends, np.zeros(len(doubled), bool))
        pairs, counts = np.unique((seq[:-1] << 32) | seq[1:], return_counts=True)
        a, b = pairs >> 32, pairs & 0xFFFFFFFF
        often = np.flatnonzero((counts >= least) & (a != b) & ~ends[a])
        often = often[np.argsort(-counts[often], kind="stable")[: 4 * rules_per_round]]
        left: dict[int, int] = {}
        right: dict[int, int] = {}
        chosen, places = [], []
        for x, y in zip(a[often].tolist(), b[often].tolist()):
            if x not in right and y not in left:
                places.append((left.setdefault(x, len(left) + 1), right.setdefault(y, len(right) + 1)))
                chosen.append((x, y))
                if len(chosen) == rules_per_round:
                    break
        if not chosen:
            if len(doubled):
                continue
            break
        size = len(ends)
        rules.append(np.array(chosen, np.int64))
        of_left, of_right = np.zeros(size, np.int32), np.zeros(size, np.int32)
        of_left[list(left)], of_right[list(right)] = list(left.values()), list(right.values())
        symbol = np.zeros((len(left) + 1, len(right) + 1), np.int32)
        symbol[tuple(np.array(places).T)] = np.arange(size, size + len(chosen))
        ends = np.append(ends, ends[rules[-1][:, 1]])
        new = symbol[of_left[seq[:-1]], of_right[seq[1:]]]
        at = np.flatnonzero(new)
        seq[at] = new[at]
        seq = np.delete(seq, at + 1)
    return seq, np.concatenate(rules), first


def symbol_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    lengths = [1] * first
    for a, b in rules.tolist():
        lengths.append(lengths[a] + lengths[b])
    return np.array(lengths, np.int64)


def expansions(rules: np.ndarray, first: int, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every symbol, from the rules and stored lengths: its length, and where its ids start in one flat array."""
    starts = np.cumsum(lengths) - lengths
    flat = np.empty(lengths.sum(), np.uint32)
    flat[:first] = np.arange(first)
    at, size = starts.tolist(), lengths.tolist()
    for k, (a, b) in enumerate(rules.tolist(), first):
        middle = at[k] + size[a]
        flat[at[k]:middle] = flat[at[a]:at[a] + size[a]]
        flat[middle:middle + size[b]] = flat[at[b]:at[b] + size[b]]
    return lengths, starts, flat


def expand(symbols: np.ndarray, lengths: np.ndarray, starts: np.ndarray, flat: np.ndarray) -> np.ndarray:
    n = lengths[symbols]
    ahead = np.cumsum(n) - n
    return flat[np.repeat(starts[symbols] - ahead, n) + np.arange(n.sum())]


def _block(part: int, start: int, doc_ids: list, docs: list[np.ndarray]) -> tuple:
    ids = np.concatenate(docs)
    sizes = np.array([len(d) for d in docs])
    symbols, rules, first = compress(ids)
    lengths = symbol_lengths(rules, first)
    ends = np.searchsorted(np.cumsum(lengths[symbols]), np.cumsum(sizes)) + 1
    known = [d for d in doc_ids if d is not None]
    width = "<u2" if first + len(rules) <= 65536 else "<u4"
    head = np.array([first, int(width[-1])], "<u4").tobytes()
    return (part, start, int(sizes.sum()), min(known, default=None), max(known, default=None), doc_ids,
            sizes.tolist(), np.diff(ends, prepend=0).tolist(), head + np.column_stack([rules, lengths[first:]]).astype("<u4").tobytes(),
            symbols.astype(width).tobytes())


def write_store(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Tokenize doc_id and text, append the end id to each document and write the blocks to a new folder."""
    def encode(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, part = TextEncoder(tokenizer), TaskContext.get().partitionId()
        doc_ids, texts, start, held = [], [], 0, 0
        schema = pa.schema([("part", pa.int32()), ("block_start", pa.int64()), ("n_tokens", pa.int64()),
                            ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("doc_tokens", pa.list_(pa.int32())), ("doc_symbols", pa.list_(pa.int32())),
                            ("rules", pa.binary()), ("symbols", pa.binary())])

        def row():
            values = _block(part, start, doc_ids, texts)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in text_slices(batches, "text"):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                doc_ids.append(doc_id)
                texts.append(np.append(ids, END_ID).astype(np.uint32))
                held += len(texts[-1])
                if held >= BLOCK_TOKENS:
                    yield row()
                    doc_ids, texts, start, held = [], [], start + held, 0
        if texts:
            yield row()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, BLOCK_FIELDS).write.option("compression", "zstd").parquet(path))


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it), n_tokens and ``ids``.

    With ``doc_ids``, only blocks that can hold them are read and only those
    documents are expanded. ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    # one row per file of the store, so a single task adds them up quickly
    bases = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select(F.col("part").alias("of_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    if doc_ids is not None:
        near = F.lit(False)
        for d in doc_ids:
            near = near | F.lit(d).between(F.col("first_doc"), F.col("last_doc"))
        blocks = blocks.filter(near)
    wanted = None if doc_ids is None else set(doc_ids)

    def decode(batches):
        import pyarrow as pa

        for batch in batches:
            for b in range(batch.num_rows):
                row = {n: batch.column(n)[b].as_py() for n in batch.schema.names}
                first, width = np.frombuffer(row["rules"], "<u4", 2).tolist()
                rules = np.frombuffer(row["rules"], "<u4", offset=8).reshape(-1, 3).astype(np.int64)
                lengths = np.concatenate([np.ones(first, np.int64), rules[:, 2]])
                symbols, table = np.frombuffer(row["symbols"], f"<u{width}"), expansions(rules[:, :2], first, lengths)
                start, at, out = row["base"] + row["block_start"], 0, []
                for doc_id, n, m in zip(row["doc_ids"], row["doc_tokens"], row["doc_symbols"]):
                    if wanted is None or doc_id in wanted:
                        out.append((doc_id, start, n, expand(symbols[at:at + m], *table).astype("<u4").tobytes()))
                    start, at = start + n, at + m
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()])],
                        names=["doc_id", "start", "n_tokens", "ids"])

    joined = blocks.join(bases, F.col("part") == F.col("of_part")).drop("of_part", "first_doc", "last_doc", "n_tokens")
    return joined.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
