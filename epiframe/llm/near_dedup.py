"""Link texts whose word shingles overlap, and name each linked group by its smallest document.

Copies with the same words are grouped first, and one of each goes on. MinHash
signatures are cut into bands; texts that agree in a band are candidates. A
candidate pair's signatures are compared batch by batch, and it is dropped as
soon as the chance that its similarity reaches the threshold falls below
``miss``. Survivors are verified on their full shingle sets.

Texts in one bucket are first compared with its smallest text only. Buckets
whose texts are all linked by then are done; elsewhere the texts of different
groups are compared as well, and verified where they meet. So a group of many
thousand near copies costs about one comparison a text, texts that are similar
but not linked never leave as pairs, and no two linked groups stay apart.

Texts with fewer words than a shingle count as one shingle. Null and empty
texts have none and are linked with nothing. Rows equal in doc_id and text
count as one document.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.components import components
from epiframe.llm.prefilter import probably_in
from epiframe.llm.rows import keyed
from epiframe.llm.token_ids import text_slices
from epiframe.llm.word_hashes import grams, split_words
from epiframe.session import run_dir

BANDS, BAND_ROWS = 32, 4
BATCH = 32
#: Signature values; the bands use the first of them, comparisons all.
SEEDS = np.random.default_rng(5).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
#: Texts of one bucket that a task compares with each other at a time.
GROUP_TEXTS = 4000
#: Pairs of them that it holds in memory at once.
PAIRS_AT_ONCE = 32_768
#: Shingles of texts met before that it keeps for further pairs.
SHINGLES_KEPT = 4_000_000


def shingle_set(hashes: np.ndarray, words: int) -> np.ndarray:
    """Distinct shingle hashes in ascending order."""
    if not len(hashes):
        return hashes
    return np.unique(grams(hashes, min(words, len(hashes))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of each hash function's values over a set: its lower 16 bits, which are enough to tell two apart."""
    out = np.full(len(SEEDS), 2 ** 32 - 1, np.uint32)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at:at + 4096, None] * SEEDS) >> np.uint64(32)
        np.minimum(out, part.min(axis=0).astype(np.uint32), out=out)
    return out.astype(np.uint16)


def least_matches(threshold: float, miss: float) -> list[int]:
    """After each batch of signature values, the fewest matches that leave a chance of ``miss``.

    The similarity's posterior after m matches in n, from an even prior, is a
    beta distribution; its part above the threshold is summed from binomial terms.
    """
    out = []
    for n in range(BATCH, len(SEEDS) + 1, BATCH):
        def chance(m: int) -> float:
            return sum(math.comb(n + 1, k) * threshold ** k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))
        out.append(next(m for m in range(n + 1) if chance(m) >= miss))
    return out


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sign(batches):
        import pyarrow as pa

        for batch in text_slices(batches, "text", 1_000_000):
            words = split_words(batch.column("text"), lower=True)
            out = []
            for d in range(batch.num_rows):
                hashes = words.hashes[words.of(d)]
                s = shingle_set(hashes, shingle_words)
                out.append((len(s), hashlib.md5(hashes.tobytes()).digest(), signature(s).tobytes() if len(s) else None))
            n, copy, sig = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_hash"), pa.array(n, pa.int64()), pa.array(copy, pa.binary()),
                 pa.array(sig, pa.binary())], names=["_id", "_hash", "n_shingles", "copy", "signature"])

    return (keyed(docs, "text").select("_id", "_hash", F.col("text").cast("string").alias("text"))
            .mapInArrow(sign, "_id bigint, _hash bigint, n_shingles bigint, copy binary, signature binary")
            .select(F.struct("_id", "_hash").alias("doc"), "n_shingles", "copy", "signature"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("doc")).distinct().union(pairs.select(F.col("b").alias("doc")).distinct())


def _likely(pairs: DataFrame, signed: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Pairs (a, b) that no batch of their signatures rules out."""
    least = least_matches(threshold, miss)

    def compare(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                    for c in ("sa", "sb"))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for k, enough in enumerate(least):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches[alive] += (x[alive, part] == y[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= enough]
            yield batch.select(["a", "b"]).take(alive)

    def side(name: str) -> DataFrame:
        return signed.select(F.col("doc").alias(name), F.col("signature").alias(f"s{name}"))

    signed = probably_in(signed, F.col("doc"), _ends(pairs))
    kind = "struct<_id:bigint,_hash:bigint>"
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb").mapInArrow(
        compare, f"a {kind}, b {kind}")


def _links_across(open_: DataFrame, signed: DataFrame, docs: DataFrame, shingle_words: int, percent: int,
                  miss: float) -> DataFrame:
    """Links (a, b) that join the different labels of a bucket, each pair looked at in its first common bucket only.

    Takes columns bucket, band, n (the bucket's texts), b and label. A large
    bucket is cut into parts, and each two parts meet in a task of their own.
    Pairs that the signatures leave are verified there on their full shingle
    sets, unless earlier links connect them already.
    """
    least = least_matches(percent / 100, miss)
    parts = F.ceil(F.col("n") / GROUP_TEXTS).cast("int")
    part = F.pmod(F.xxhash64("b"), parts).cast("int")
    signed = probably_in(signed, F.col("doc"), open_.select("b"))
    texts = _packed_texts(docs, open_.select("b")).withColumnRenamed("doc", "b")
    rows = (open_.join(signed.select(F.col("doc").alias("b"), "signature"), "b").join(texts, "b")
            .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .select("bucket", "band", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"),
                    "part", "b", F.xxhash64("label").alias("label"), "signature", "text"))

    def meet(table):
        import pyarrow as pa

        table = table.combine_chunks()
        n, band = table.num_rows, table.column("band")[0].as_py()
        apart = table.column("x")[0].as_py() != table.column("y")[0].as_py()
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(n, -1)
        label, own = table.column("label").to_numpy(), table.column("part").to_numpy()
        group, texts, left, right = label.copy(), table.column("text"), [], []
        sets, held = {}, 0

        def shingles(k: int) -> np.ndarray:
            nonlocal held
            if k not in sets:
                if held > SHINGLES_KEPT:
                    sets.clear()
                    held = 0
                sets[k] = packed_shingles(texts[k].as_py(), shingle_words)
                held += len(sets[k])
            return sets[k]

        step = max(1, PAIRS_AT_ONCE // n)
        for at in range(0, n, step):
            rows = slice(at, at + step)
            fits = (label[rows, None] != label) & (np.arange(n)[rows, None] < np.arange(n))
            if apart:
                fits &= own[rows, None] != own
            i, j = np.nonzero(fits)
            i, matches = i + at, np.zeros(len(i), np.int64)
            for k, enough in enumerate(least):
                batch = values[:, k * BATCH:(k + 1) * BATCH]
                matches += (batch[i] == batch[j]).sum(axis=1)
                alive = matches >= enough
                i, j, matches = i[alive], j[alive], matches[alive]
            if band and len(i):
                before = (values[i, :band * BAND_ROWS] == values[j, :band * BAND_ROWS]).reshape(len(i), band, BAND_ROWS)
                new = ~before.all(axis=2).any(axis=1)
                i, j = i[new], j[new]
            for one, two in zip(i.tolist(), j.tolist()):
                if group[one] != group[two] and linked(shingles(one), shingles(two), percent):
                    group[group == group[two]] = group[one]
                    left.append(one)
                    right.append(two)
        b = table.column("b")
        return pa.table({"x": b.take(pa.array(left, pa.int64())), "y": b.take(pa.array(right, pa.int64()))})

    kind = "struct<_id:bigint,_hash:bigint>"
    return (rows.groupBy("bucket", "x", "y").applyInArrow(meet, f"x {kind}, y {kind}")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))


def _packed_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Columns doc and text, compressed, of the documents in ``wanted`` and few others; repeated rows once.

    Packing in tasks of its own also keeps later joins from moving before the filter.
    """
    def pack(batches):
        import pyarrow as pa
        import zstandard

        packer = zstandard.ZstdCompressor()
        for batch in text_slices(batches, "text", 1_000_000):
            packed = pa.array([packer.compress((t.as_py() or "").encode()) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_hash"), packed], names=["_id", "_hash", "text"])

    texts = keyed(docs, "text").select("_id", "_hash", F.col("text").cast("string").alias("text"))
    return (probably_in(texts, F.struct("_id", "_hash"), wanted).mapInArrow(pack, "_id bigint, _hash bigint, text binary")
            .select(F.struct("_id", "_hash").alias("doc"), "text").dropDuplicates(["doc"]))


def packed_shingles(packed: bytes, words: int) -> np.ndarray:
    """The shingle set of a compressed text."""
    import pyarrow as pa
    import zstandard

    text = pa.array([zstandard.ZstdDecompressor().decompress(packed)], pa.binary())
    return shingle_set(split_words(text, lower=True).hashes, words)


def linked(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets overlap in at least ``percent`` of their union."""
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(two) - both)


def _verified(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap in at least ``percent`` of their union."""
    def check(batches):
        import pyarrow as pa

        last, one = None, None
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("ta"), batch.column("tb")):
                left = left.as_py()
                if left != last:
                    last, one = left, packed_shingles(left, shingle_words)
                keep.append(linked(one, packed_shingles(right.as_py(), shingle_words), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = _packed_texts(docs, _ends(pairs))
    kind = "struct<_id:bigint,_hash:bigint>"
    return (pairs.join(texts.select(F.col("doc").alias("b"), F.col("text").alias("tb")), "b")
            .join(texts.select(F.col("doc").alias("a"), F.col("text").alias("ta")), "a")
            .sortWithinPartitions("a").select("a", "b", "ta", "tb").mapInArrow(check, f"a {kind}, b {kind}"))


def near_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """Per document key ``doc``: n_shingles and ``first``, the smallest document it is linked with."""
    spark = docs.sparkSession
    path = run_dir(spark, "near")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    signed = kept(_signatures(docs, shingle_words), "signed")
    copies = signed.filter("n_shingles > 0").groupBy("copy").agg(F.min("doc").alias("doc"))
    own = kept(signed.select("doc", "signature").join(copies.select("doc"), "doc", "left_semi").dropDuplicates(["doc"]),
               "distinct")
    width = BAND_ROWS * 2  # bytes
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("signature"), i * width + 1, F.lit(width))))
    members = own.select("doc", F.posexplode(bands).alias("band", "bucket"))
    # most buckets hold one text and go no further
    shared = members.groupBy("bucket").count().filter("count > 1").select("bucket")
    members = probably_in(members, F.col("bucket"), shared)
    heads = members.groupBy("bucket").agg(F.min("doc").alias("a"), F.count("*").alias("n")).filter("n > 1")
    members = kept(members.join(heads, "bucket").select("bucket", "band", "n", "a", F.col("doc").alias("b")), "buckets")

    to_head = members.filter("a != b").select("a", "b").distinct()
    likely = kept(_likely(to_head, own, percent / 100, miss), "likely")
    found = kept(_verified(likely, docs, shingle_words, percent), "to-head")
    groups = components(found)
    placed = (members.join(groups.withColumnRenamed("node", "b"), "b", "left")
              .select("bucket", "band", "n", "a", "b", F.coalesce("label", "b").alias("label")))
    mixed = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    # pairs with the bucket's head have been compared
    open_ = kept(placed.filter("a != b").join(mixed.select("bucket"), "bucket").select("bucket", "band", "n", "b", "label"),
                 "open")
    more = kept(_links_across(open_, own, docs, shingle_words, percent, miss), "across")
    if not more.isEmpty():
        groups = components(found.unionByName(more))
    groups = groups.withColumnRenamed("node", "head")
    heads = copies.withColumnRenamed("doc", "head").join(groups, "head", "left").select(
        "copy", F.coalesce("label", "head").alias("first"))
    return (signed.select("doc", "n_shingles", "copy").join(heads, "copy", "left")
            .select("doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc")).alias("first")))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest document of each group stays, once."""
    groups = near_groups(docs, shingle_words, percent)
    stay = groups.filter("doc = first").select(F.col("doc._id").alias("_id"), F.col("doc._hash").alias("_hash")).distinct()
    rows = keyed(docs, "text", whole_row=True).select("_id", "_hash", "row")
    return rows.join(stay, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select("row.*")
