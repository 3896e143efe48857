"""Score texts with a word model learned from the same corpus.

The model is a weighted backoff automaton. Its states are the contexts seen in
training: one word, or two words in a row. An arc from a state over a word
carries the smoothed probability of a continuation that was seen there and leads
to the longest context that the text then ends in. For any other word, a failure
arc leads to the context without its first word, at the price of the probability
that the state keeps for unseen words. The root has an arc for every word. One
pass over a text carries the state along and adds up the logarithms.

The whole automaton would not fit any one machine. Texts are stored in blocks;
each block asks for the counts of just the words, pairs and triples it holds, in
sorted runs that go to one task per range of hashes. That task adds up what all
blocks report and answers each in its own order. From the answers a block builds
the part of the automaton that its texts can reach. A frequent word is reported
once per block, however often it occurs.

Null and empty texts consist of the end mark alone. Repeated rows count each
time. A row without doc_id is learned from.
"""

from __future__ import annotations

import math
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.token_ids import text_slices
from epiframe.llm.word_hashes import mix, split_words
from epiframe.session import run_dir

BLOCK_BYTES = 6_000_000
#: Bytes of text for each range of hashes, so that one range's counts fit a task.
RANGE_BYTES = 50_000_000
#: Tokens whose arcs are held in one lookup table, small enough to stay in a processor's cache.
STRETCH = 20_000
END = np.uint64(1)
WIDE = np.uint64(2 ** 64 - 2 ** 8)
FLOOR = 0.1


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training: one in ten, by its id."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, with an end mark after each text, and where each text begins."""
    words = split_words(texts, lower=True)
    docs = len(words.first) - 1
    out = np.full(len(words.hashes) + docs, END, np.uint64)
    out[np.arange(len(words.hashes)) + np.repeat(np.arange(docs), np.diff(words.first))] = words.hashes
    return out, words.first + np.arange(docs + 1)


@dataclass
class Grams:
    """Distinct n-grams of a block: their hashes in ascending order, a place where each ends, and which one ends at each place."""

    keys: np.ndarray
    at: np.ndarray
    of: np.ndarray


def _grams(tokens: np.ndarray, first: np.ndarray) -> tuple[Grams, Grams, Grams, np.ndarray]:
    """Words, pairs and triples, and the places where triples end.

    The end mark before a text is its first context, so a text's first word ends a pair but no triple.
    Pairs and triples go by 56 bits of their hashes, which keeps what blocks send small.
    """
    pairs = mix(np.roll(tokens, 1) * np.uint64(3) + mix(tokens)) & WIDE
    inside = np.ones(len(tokens), bool)
    inside[first[:-1]] = False
    places = np.flatnonzero(inside)
    triples = mix(pairs[places - 1] * np.uint64(5) + mix(tokens[places])) & WIDE
    words, pairs, triples = (Grams(*np.unique(h, return_index=True, return_inverse=True)) for h in (tokens, pairs, triples))
    triples.at = places[triples.at]
    return words, pairs, triples, places


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, so that their empty high bytes compress away."""
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _flat(numbers: np.ndarray) -> array:
    """The numbers in an array whose single items plain Python reads quickly."""
    return array("d" if numbers.dtype.kind == "f" else "q", numbers.tobytes())


class Automaton:
    """The states and arcs that the texts of one block can reach.

    State 0 is the root; the block's words follow, then its pairs. ``counts``
    holds how often its words, pairs and triples occur in training. A context
    seen c times gives a word seen there n times the probability
    (n + strength * p) / (c + strength), p being the word's probability in the
    shorter context; that leaves strength / (c + strength) for the failure arc.
    """

    def __init__(self, words: Grams, pairs: Grams, triples: Grams, places: np.ndarray, counts: list[np.ndarray],
                 alone: np.ndarray, strength: float):
        one, two, three = counts
        n = len(words.keys)
        last, before = words.of[pairs.at], words.of[pairs.at - 1]
        after_pair = (two + strength * alone[last]) / (one[before] + strength)
        longer, shorter = pairs.of[triples.at - 1], pairs.of[triples.at]
        after_triple = (three + strength * after_pair[shorter]) / (two[longer] + strength)
        end = np.searchsorted(words.keys, END)
        home = np.where(one > 0, np.arange(1, n + 1), 0)
        # after its end mark, a text's last context is the next text's first one
        reached = np.where(last == end, home[end], 1 + n + np.arange(len(last)))
        self.words, self.pairs, self.triples, self.places = words.of, pairs.of, triples.of, places
        # an arc's key is its state and word; those not seen in training have none
        self.arcs = np.concatenate([np.where(two > 0, (1 + before) * n + last, -1),
                                    np.where(three > 0, (1 + n + longer) * n + last[shorter], -1)])
        self.weight = _flat(np.log10(np.concatenate([after_pair, after_triple])))
        self.target = _flat(np.concatenate([reached, reached[shorter]]))
        self.failure = _flat(np.concatenate([np.zeros(n + 1, np.int64), 1 + last]))
        self.price = _flat(np.log10(strength / (np.concatenate([[0], one, two]) + strength)))
        self.alone, self.home, self.start, self.n, self.n_pairs = _flat(np.log10(alone)), _flat(home), int(home[end]), n, len(last)

    def _arcs_of(self, at: int, to: int) -> dict[int, int]:
        """Numbers of the arcs that the tokens from ``at`` to ``to`` can take, by key."""
        low, high = np.searchsorted(self.places, [at, to])
        numbers = np.concatenate([self.pairs[at:to], self.n_pairs + self.triples[low:high]])
        keys = self.arcs[numbers]
        return dict(zip(keys[keys >= 0].tolist(), numbers[keys >= 0].tolist()))

    def read(self) -> np.ndarray:
        """The log10 probability of each token of the block, read from left to right."""
        weight, target, failure, price, alone, home, n = (
            self.weight, self.target, self.failure, self.price, self.alone, self.home, self.n)
        state, out = self.start, array("d")
        for at in range(0, len(self.words), STRETCH):
            arcs = self._arcs_of(at, at + STRETCH)
            for word in self.words[at:at + STRETCH].tolist():
                total = 0.0
                while state:
                    arc = arcs.get(state * n + word)
                    if arc is not None:
                        total += weight[arc]
                        state = target[arc]
                        break
                    total += price[state]
                    state = failure[state]
                else:
                    total += alone[word]
                    state = home[word]
                out.append(total)
        return np.array(out)


def _store(docs: DataFrame, path: str) -> None:
    """Write the texts as blocks, each compressed as a whole."""
    def gather(batches):
        import pyarrow as pa
        import zstandard
        from pyspark import TaskContext

        part, number, ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0
        packer = zstandard.ZstdCompressor(level=3)

        def row():
            return pa.RecordBatch.from_arrays(
                [pa.array([(part << 32) + number]), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([packer.compress(b"".join(texts))]),
                 pa.array([held], pa.int64())], names=["block", "doc_ids", "sizes", "body", "n_bytes"])

        for batch in text_slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(doc_id)
                texts.append((text or "").encode())
                held += len(texts[-1])
                if held >= BLOCK_BYTES:
                    yield row()
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield row()

    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .mapInArrow(gather, "block bigint, doc_ids array<bigint>, sizes array<bigint>, body binary, n_bytes bigint")
     .write.parquet(path))


def _blocks(batches):
    """Block number, document ids, token hashes and text starts of each stored block."""
    import pyarrow as pa
    import zstandard

    for batch in batches:
        for b in range(batch.num_rows):
            body = zstandard.ZstdDecompressor().decompress(batch.column("body")[b].as_py())
            ends = np.cumsum([0, *batch.column("sizes")[b].as_py()]).astype(np.int64)
            texts = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(body)])
            yield batch, b, batch.column("doc_ids")[b].as_py(), *_tokens(texts)


def _answer(table):
    """Add up the counts that blocks report for one range, and give each block the totals in its order."""
    import pyarrow as pa

    keys = [np.cumsum(_unpack(k), dtype=np.uint64) for k in table.column("keys").to_pylist()]
    counts = np.concatenate([_unpack(c) for c in table.column("counts").to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    answers = [_pack(totals[p]) for p in np.split(place, ends[:-1])]
    n = len(keys)
    once = lambda v: pa.array([int(v)] + [0] * (n - 1), pa.int64())
    return pa.table({"block": table.column("block"), "span": table.column("span"), "length": table.column("length"),
                     "totals": pa.array(answers, pa.binary()), "n_known": once((totals > 0).sum()), "n_seen": once(totals.sum())})


def score_texts(docs: DataFrame, strength: float = 200.0) -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the text's log10 probability from word frequencies alone,
    ``score`` the automaton's. ``strength`` is how many observations of a context
    weigh as much as what the shorter context says.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "language-model")
    _store(docs, f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    digits = max(0, math.ceil(math.log2(max(size / RANGE_BYTES, 1))))

    def spans(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - digits)).astype(np.int64) if digits else np.zeros(len(keys), np.int64)

    def ask(batches):
        import pyarrow as pa

        for batch, b, ids, tokens, first in _blocks(batches):
            learned = np.repeat([not held_out(i) for i in ids], np.diff(first))
            *found, places = _grams(tokens, first)
            for length, grams in enumerate(found, 1):
                if not len(grams.keys):
                    continue
                counts = np.bincount(grams.of, learned[places] if length == 3 else learned, len(grams.keys))
                span = spans(grams.keys)
                cuts = np.flatnonzero(np.diff(span, prepend=-1))
                runs = [slice(i, j) for i, j in zip(cuts, [*cuts[1:], len(span)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("block")[b].as_py()] * len(cuts), pa.int64()), pa.array(span[cuts]),
                     pa.array([length] * len(cuts), pa.int32()),
                     pa.array([_pack(np.diff(grams.keys[r], prepend=np.uint64(0))) for r in runs]),
                     pa.array([_pack(counts[r]) for r in runs])],
                    names=["block", "span", "length", "keys", "counts"])

    asked = blocks.select("block", "doc_ids", "sizes", "body").mapInArrow(
        ask, "block bigint, span bigint, length int, keys binary, counts binary")
    (asked.groupBy("span", "length").applyInArrow(
        _answer, "block bigint, span bigint, length int, totals binary, n_known bigint, n_seen bigint")
     .write.option("compression", "zstd").parquet(f"{path}/counts"))
    counts = spark.read.parquet(f"{path}/counts")
    seen = counts.filter("length = 1").agg(F.sum("n_known"), F.sum("n_seen")).first()
    n_known_words, n_trained = seen[0] or 0, seen[1] or 0

    def read(batches):
        import pyarrow as pa

        for batch, b, ids, tokens, first in _blocks(batches):
            runs = sorted(batch.column("runs")[b].as_py(), key=lambda r: (r["length"], r["span"]))
            totals = [np.concatenate([np.zeros(0, np.int64)] + [_unpack(r["totals"]).astype(np.int64) for r in runs if r["length"] == k])
                      for k in (1, 2, 3)]
            words, pairs, triples, places = _grams(tokens, first)
            alone = (totals[0] + FLOOR) / (n_trained + FLOOR * (n_known_words + 1))
            scores = Automaton(words, pairs, triples, places, totals, alone, strength).read()
            add = lambda x: pa.array(np.add.reduceat(x, first[:-1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([held_out(i) for i in ids]), pa.array(np.diff(first)),
                 add((totals[0] > 0)[words.of].astype(np.int64)), pa.array(np.full(len(ids), n_trained, np.int64)),
                 add(np.log10(alone)[words.of]), add(scores)],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    runs = counts.groupBy("block").agg(F.collect_list(F.struct("span", "length", "totals")).alias("runs"))
    return blocks.select("block", "doc_ids", "sizes", "body").join(runs, "block").select("doc_ids", "sizes", "body", "runs").mapInArrow(
        read, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
              "base_score double, score double")
