"""Turn the documents table into packed training sequences, stage by stage.

Each stage is written as Parquet and read again before the next one starts, so
a failed run can go on from the last finished stage. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm import line_dedup, line_quality, mixing, near_dedup, packing
from epiframe.llm.rows import keyed
from epiframe.llm.token_ids import tokenizer_file
from epiframe.session import run_dir
from epiframe.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the line rules, without the lines that fail them."""
    kept = line_quality.judge(docs).filter("quality.kept").select("row.*")
    return kept.withColumn("text", line_quality.clean_lines(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def line_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines that stand earlier; those left without any word go."""
    cleaned = line_dedup.delete_repeats(docs)
    left = cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("bigint"))
    return left.select(row.alias("row")).select("row.*")


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def source_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    copies = mixing.mix(docs).select("_id", "_hash", "copies").distinct()
    rows = keyed(docs, "source", "text", whole_row=True).select("_id", "_hash", "row")
    return (rows.join(copies, ["_id", "_hash"]).filter("copies > 0")
            .select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents' token ids with their places in sequences of equal length."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_repeats),
    ("near dedup", near_copies),
    ("source mix", source_weights),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs, path = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
