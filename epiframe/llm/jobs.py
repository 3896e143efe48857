"""Jobs over the stored ``documents`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm import (
    backoff_lm, compression_quality, grammar_store, hamming_search, licences, line_dedup, line_quality, mixing, near_dedup,
    packing, passage_dedup, whitening,
)
from epiframe.llm.rows import NO_ID
from epiframe.llm.token_ids import tokenizer_file
from epiframe.session import run_dir
from epiframe.sources.tables import read_table


def line_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    judged = line_quality.judge(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", "quality.*")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its closest licence notice, if any, and how many notices it holds."""
    found = licences.scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    best = F.array_max(F.transform("found", lambda h: F.struct(h["score"], -h["line"], h["licence"].alias("licence"))))
    return found.select("row.doc_id", best["licence"].alias("licence"), best["score"].alias("score"),
                        F.size("found").alias("n_notices"), "found")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed training sequences."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents into a grammar-compressed store and check sums of what it gives back."""
    path = run_dir(spark, "token-store")
    grammar_store.write_store(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return grammar_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return hamming_search.nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after later repeats of line runs are deleted."""
    cleaned = line_dedup.delete_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "text")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by four-word shingles."""
    groups = near_dedup.near_groups(read_table(spark, tables_dir, "documents"), shingle_words=4)
    # the smallest stored number stands for a null id
    known = lambda d: F.nullif(d["_id"], F.lit(NO_ID))
    return groups.select(known(F.col("doc")).alias("doc_id"), "n_shingles", known(F.col("first")).alias("component_id"),
                         (F.col("doc") == F.col("first")).alias("kept"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages that stand earlier are removed."""
    cleaned = passage_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from nine in ten of them."""
    return backoff_lm.score_texts(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document's text is, learned from the labels of four in five documents."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    learned = compression_quality.train(compression_quality.labelled_sample(docs, known))
    scored = docs.select("doc_id", held_out.alias("held_out"), learned.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the 32 strongest directions of all, on a grid of 64ths so that sums are exact."""
    vectors = read_table(spark, tables_dir, "embeddings").where(whitening.usable(F.col("embedding")))
    on_grid = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    grid = vectors.select("vec_id", on_grid.alias("x"))
    learned = whitening.fit(grid.select("x"))
    error = whitening.identity_error(grid.select(learned.whiten(F.col("x"))), learned.n)
    shares = F.array(*[F.lit(float(v / learned.total_variance)) for v in learned.variances]).cast("array<double>")
    return (grid.select("vec_id", learned.deviation(F.col("x")).try_cast("bigint").alias("deviation"),
                        learned.whiten(F.col("x")).alias("along"))
            .select("vec_id", "deviation", F.posexplode("along").alias("k", "whitened"))
            .select("vec_id", (F.col("k") + 1).alias("component"), F.lit(learned.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(shares, "k").alias("explained"), F.lit(error).alias("identity_error")))
