"""Remove passages whose words already stand earlier in the corpus.

A window is a number of consecutive words of one document. Every word that a
window covers is removed if the same window also starts earlier: in a document
with a smaller id, or earlier in the same document.

Searching every document in an index of every other would not scale, so texts
are cut by content: neighbouring windows whose smallest word group is the same
form a stretch, and equal windows always lie in stretches with the same
smallest group. Groups that occur once in the corpus can't hold a repeat, and
their stretches go no further. The others are dealt out by that group. Each
shard indexes its distinct stretches in an FM-index and searches all of its
windows backwards; windows with the same range of suffixes are equal, and the
earliest owns them.

A group that occurs very often would fill one shard with different
surroundings of a common phrase, so its stretches are cut into single windows,
each dealt out by its own words.

Null and empty texts have no words. Rows that share a doc_id but not the text
are ordered by a hash of it; rows equal in both count as one document.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.fm_index import FMIndex
from epiframe.llm.rows import keyed
from epiframe.llm.token_ids import text_slices
from epiframe.llm.word_hashes import grams, split_words
from epiframe.session import run_dir

GROUP_WORDS = 8
#: Word groups with more occurrences are dealt out window by window.
COMMON = 5_000


def stretches(hashes: np.ndarray, window: int, group: int = GROUP_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest group hash, first window and number of windows of every stretch of a text."""
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, reach, width = grams(hashes, group), 1, window - group + 1
    while reach * 2 <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    if reach < width:
        low = np.minimum(low[:len(low) - (width - reach)], low[width - reach:])
    start = np.flatnonzero(np.diff(low, prepend=~low[:1]))
    return low[start].view(np.int64), start, np.diff(start, append=len(low))


def smallest_groups(hashes: np.ndarray, window: int, group: int = GROUP_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's smallest word groups, and how often each group stands in the text."""
    low = stretches(hashes, window, group)[0]
    each = grams(hashes, group).view(np.int64)
    return np.unique(each[np.isin(each, low)], return_counts=True)


def owned_windows(words, place: np.ndarray, window: int) -> np.ndarray:
    """For each window of each stretch, in order: whether no equal one stands at an earlier place.

    ``words`` are the stretches, ``place`` the rank of the document and the
    position of each stretch's first word, packed into one number.
    """
    symbols = np.unique(words.hashes, return_inverse=True)[1] + 1
    sizes = np.diff(words.first)
    text = np.zeros(len(symbols) + len(sizes), np.int64)
    text[np.arange(len(symbols)) + np.repeat(np.arange(len(sizes)), sizes)] = symbols
    n = sizes - window + 1
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    starts = np.repeat(words.first[:-1] + np.arange(len(sizes)), n) + inside
    places = np.repeat(place, n) + inside
    low, high = FMIndex(text, int(symbols.max()) + 1, window).search(text, starts, window)
    owned = high - low == 1
    rest = np.flatnonzero(~owned)
    order = rest[np.lexsort((places[rest], low[rest]))]
    owned[order[np.diff(low[order], prepend=-1) != 0]] = True
    return owned


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``, the words that stay, joined by single spaces."""
    spark = docs.sparkSession
    path = run_dir(spark, "passages")
    texts = keyed(docs, "text").withColumn("text", F.col("text").cast("string"))

    def groups_of(batches):
        import pyarrow as pa

        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"))
            found = [smallest_groups(words.hashes[words.of(d)], window) for d in range(batch.num_rows)]
            ids = np.repeat(batch.column("_id").to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([f[0] for f in found])), pa.array(ids),
                 pa.array(np.concatenate([f[1] for f in found]).astype(np.int32))], names=["low", "_id", "n"])

    groups = texts.select("_id", "text").mapInArrow(groups_of, "low bigint, _id bigint, n int")
    repeated = groups.groupBy("low").agg(F.sum("n").alias("n")).filter("n > 1").select("low", (F.col("n") > COMMON).alias("common"))
    (groups.select("low", "_id").join(repeated, "low").groupBy("_id")
     .agg(F.collect_set("low").alias("lows"), F.collect_set(F.when(F.col("common"), F.col("low"))).alias("common"))
     .write.parquet(f"{path}/groups"))
    suspects = spark.read.parquet(f"{path}/groups").select(
        F.coalesce("_id", F.lit(0)).alias("of_id"), "lows", "common")

    def squeeze(batches):
        import pyarrow as pa
        import zstandard

        packer = zstandard.ZstdCompressor(level=3)
        for batch in text_slices(batches, "text"):
            packed = [packer.compress((t or "").encode()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("_id", "_hash", "doc_id")), pa.array(packed, pa.binary())],
                                             names=["_id", "_hash", "doc_id", "body"])

    # both uses below read the same columns, so the texts are shuffled once
    columns = ["_id", "_hash", "doc_id", "body", "lows", "common"]
    joined = (texts.select("_id", "_hash", "doc_id", "text")
              .mapInArrow(squeeze, "_id bigint, _hash bigint, doc_id bigint, body binary")
              .withColumn("_id", F.coalesce("_id", F.lit(0)))
              .join(suspects, F.col("_id") == F.col("of_id"), "left").select(columns))

    def unpacked(batch):
        import pyarrow as pa
        import zstandard

        opener = zstandard.ZstdDecompressor()
        return pa.array([opener.decompress(b) for b in batch.column("body").to_pylist()], pa.large_binary())

    def cut(batches):
        import pyarrow as pa

        for batch in text_slices(batches, "body", 700_000):
            words, out = split_words(unpacked(batch)), []
            data = words.data.tobytes()
            for d, (own, key, lows, common) in enumerate(zip(*[batch.column(c).to_pylist() for c in (
                    "_id", "_hash", "lows", "common")])):
                if not lows:
                    continue
                at = words.first[d]
                low, start, n = stretches(words.hashes[words.of(d)], window)
                often = np.isin(low, common)
                alone = grams(words.hashes[words.of(d)], window).view(np.int64) if often.any() else None
                for k in np.flatnonzero(np.isin(low, lows)).tolist():
                    s, size = int(start[k]), int(n[k])
                    step = 1 if often[k] else size
                    for i in range(s, s + size, step):
                        a, b = at + i, at + i + step + window - 2
                        shard = int(alone[i] if often[k] else low[k])
                        out.append((shard, data[words.start[a]:words.end[b]], own, key, i))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()])],
                    names=["shard", "words", "_id", "_hash", "at"])

    pieces = joined.mapInArrow(
        cut, "shard bigint, words string, _id bigint, _hash bigint, at bigint")
    distinct = pieces.groupBy("shard", "words").agg(F.min(F.struct("_id", "_hash", "at")).alias("p"))

    def search(batches):
        import pyarrow as pa

        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        own, key, at = (table.column(c).to_numpy() for c in ("_id", "_hash", "at"))
        order = np.lexsort((key, own))
        new = (np.diff(own[order], prepend=~own[order[:1]]) != 0) | (np.diff(key[order], prepend=~key[order[:1]]) != 0)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)
        words = split_words(table.column("words").combine_chunks())
        first = owned_windows(words, (rank << 32) + at, window)
        n = np.diff(words.first) - window + 1
        row = np.repeat(np.arange(len(n)), n)[first]
        start = at[row] + (np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n))[first]
        yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(key[row]), pa.array(start.astype(np.int32))],
                                         names=["_id", "_hash", "start"])

    firsts = (distinct.select("shard", "words", "p.*").repartition("shard").select("words", "_id", "_hash", "at")
              .mapInArrow(search, "_id bigint, _hash bigint, start int")
              .groupBy(F.coalesce("_id", F.lit(0)).alias("i"))
              .agg(F.collect_list(F.struct("_hash", "start")).alias("firsts")))

    def clean(batches):
        import pyarrow as pa

        for batch in text_slices(batches, "body", 700_000):
            texts = unpacked(batch)
            words, out = split_words(texts), []
            for d, (doc_id, key, text, lows) in enumerate(zip(
                    batch.column("doc_id").to_pylist(), batch.column("_hash").to_pylist(), texts.to_pylist(),
                    batch.column("lows").to_pylist())):
                each = text.split()
                covered = np.zeros(len(each) + 1, np.int64)
                if lows:
                    low, start, n = stretches(words.hashes[words.of(d)], window)
                    later = np.repeat(np.isin(low, lows), n)
                    firsts = batch.column("firsts")[d].values
                    if firsts is not None:
                        later[firsts.field("start").to_numpy()[firsts.field("_hash").to_numpy() == key]] = False
                    begins = np.flatnonzero(later)
                    covered[begins] += 1
                    np.subtract.at(covered, begins + window, 1)
                keep = np.cumsum(covered)[:-1] == 0
                out.append((doc_id, len(each), len(each) - int(keep.sum()), b" ".join(compress(each, keep))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int64(), pa.int64(), pa.string()])],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return (joined.join(firsts, F.col("_id") == F.col("i"), "left")
            .select("doc_id", "_hash", "body", "lows", "firsts")
            .mapInArrow(clean, "doc_id bigint, n_words bigint, n_removed bigint, kept string"))
