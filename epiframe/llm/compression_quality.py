"""Tell good from bad texts by which of two zstandard dictionaries compresses them better.

One dictionary is built from text labelled good, one from text labelled bad. A
text is cut into pieces, so that all of it meets the dictionaries and not just
its start, and each piece is compressed with both. Two measures of the sizes
count: their difference divided by their sum, and how small the better one is
for the text's length, which exposes endless repetition. A logistic curve,
fitted on labelled texts that no dictionary has seen, makes them a probability.

Training takes a bounded sample: at most ``pieces`` pieces a class for the
dictionaries and ``texts`` texts for the curve, chosen by hash, so reruns
agree. Scoring takes every text in full. Null and empty texts
measure zero in both. Rows with a null label are ignored; if a class is
missing, every text gets the share of good labels (a half without labels).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.session import run_dir

#: Characters of a piece to train a dictionary on, and bytes of one that is compressed on its own.
SAMPLE_PIECE, PIECE = 4096, 1024
DICTIONARY_BYTES = 112_640
LEVEL = 3


def build_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary of what the samples have in common; of their text itself where they are too few."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


class DictionarySizes:
    """Compresses texts with two dictionaries and compares the sizes."""

    def __init__(self, good: bytes, bad: bytes):
        import zstandard

        self.compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))

    def measure(self, text: bytes) -> tuple[float, float]:
        """The difference, from -1 to 1 and higher where the good dictionary does better, and the log of the size's share."""
        if not text:
            return 0.0, 0.0
        pieces = [text[at:at + PIECE] for at in range(0, len(text), PIECE)]
        good, bad = (sum(len(c.compress(p)) for p in pieces) for c in self.compressors)
        return (bad - good) / (bad + good), math.log(min(good, bad) / len(text))


def fit_curve(values: np.ndarray, labels: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of the logistic curve from columns of values to labels, the last one its offset, by Newton steps.

    Row k counts ``times[k]`` times. A slight pull to zero keeps the weights
    finite where the values separate the labels.
    """
    x = np.column_stack([values, np.ones(len(values))])
    weights, pull = np.zeros(x.shape[1]), 1e-3 * np.eye(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + pull,
                               x.T @ (times * (labels - p)) - pull @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return weights


@dataclass(frozen=True)
class CompressionClassifier:
    """Scores texts from 0 (bad) to 1 (good)."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def score(self, text: Column) -> Column:
        """The probability that a text is good, as a column."""
        difference, share, offset = self.weights
        if not self.good:
            return F.lit(1 / (1 + math.exp(-offset)))
        sizes = dictionary_sizes(self.good, self.bad)(text)
        return 1 / (1 + F.exp(-(difference * sizes["difference"] + share * sizes["share"] + offset)))


def dictionary_sizes(good: bytes, bad: bytes):
    """A function from a text column to its two measures."""
    import pyarrow as pa

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = DictionarySizes(good, bad)
        for texts in batches:
            # one text at a time is turned into bytes
            found = np.array([sizes.measure((t.as_py() or "").encode()) for t in texts], float).reshape(-1, 2)
            yield pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=["difference", "share"])

    return F.arrow_udf(measure, "difference double, share double")


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 40_000) -> DataFrame:
    """Columns text and label of at most ``rows`` labelled documents, chosen by a hash of doc_id and written once.

    ``labels`` has columns doc_id and label. Only the chosen ids are sent to
    the documents, so no text is shuffled.
    """
    order = [F.xxhash64(F.lit(3), "doc_id"), F.col("doc_id"), F.col("label")]
    chosen = labels.select("doc_id", "label").where("label IS NOT NULL").orderBy(*order).limit(rows)
    path = run_dir(docs.sparkSession, "labelled-texts")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _sample(rows: DataFrame, n: int) -> DataFrame:
    """The rows with the ``n`` smallest distinct hashes of their text; only the hashes are compared."""
    own = F.xxhash64(F.lit(1), "text")
    last = rows.select(own.alias("h")).distinct().orderBy("h").limit(n).agg(F.max("h")).first()[0]
    return rows.where(own <= F.lit(last))


def train(labelled: DataFrame, pieces: int = 3000, texts: int = 10_000) -> CompressionClassifier:
    """A classifier learned from columns ``text`` and ``label`` (1 for good, 0 for bad)."""
    rows = labelled.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                           F.col("label").cast("int").alias("label")).where("label IN (0, 1)")
    # copies of a text go to the same side
    side = F.pmod(F.xxhash64("text"), F.lit(2))
    cut = rows.where(side == 0).select("label", F.explode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{SAMPLE_PIECE}}}"), F.lit(0))).alias("text"))
    good, bad = ([r["text"].encode() for r in _sample(cut.where(F.col("label") == label), pieces)
                  .select("text").distinct().orderBy("text").collect()] for label in (1, 0))
    if not good or not bad:
        share = rows.agg(F.avg("label")).first()[0]
        p = min(max(0.5 if share is None else share, 1e-6), 1 - 1e-6)
        return CompressionClassifier(b"", b"", (0.0, 0.0, math.log(p / (1 - p))))
    good, bad = build_dictionary(good), build_dictionary(bad)
    sizes = dictionary_sizes(good, bad)(F.col("text"))
    seen = (_sample(rows.where(side == 1), texts).select("label", sizes.alias("sizes")).groupBy("label", "sizes").count()
            .select("label", "sizes.*", "count").orderBy("label", "difference", "share").toPandas())
    weights = fit_curve(seen[["difference", "share"]].to_numpy(float), seen["label"].to_numpy(float),
                        seen["count"].to_numpy(float))
    return CompressionClassifier(good, bad, tuple(map(float, weights)))
