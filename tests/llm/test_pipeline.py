"""The corpus pipeline on a small table with odd rows. All texts are made up for the test."""

from __future__ import annotations

import collections
import random

import corpus_pipeline
from epiframe.session import run_dir


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


def test_every_stage_takes_effect(spark):
    rng = random.Random(8)
    good = ["\n".join(prose(rng, 40) for _ in range(3)) for _ in range(40)]
    passage = "\n".join(prose(rng, 20) for _ in range(4))
    first, middle, last = good[1].split("\n")
    near = "\n".join([first, middle[:-1] + " indeed.", last])  # no two neighbouring lines are equal
    texts = good + [good[0], near, passage + "\n" + prose(rng, 60), prose(rng, 60) + "\n" + passage,
                    None, "", "too short", "BUY!! NOW!! " * 30]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t or ""), "x", "y") for i, t in enumerate(texts)] * 2
    path = run_dir(spark, "tables")
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, _left string, label string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    docs, left = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, path).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
        assert docs.columns == schema.replace(" bigint", "").replace(" string", "").split(", ")
        left[name] = collections.Counter(r["doc_id"] for r in docs.collect())
    assert set(left["quality rules"]) == set(range(44))
    assert set(left["near dedup"]) >= set(range(40)) and not {40, 41} & set(left["near dedup"])
    assert max(left["near dedup"].values()) == 1
    words = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{path}/near dedup").collect()}
    assert passage in words[42] and passage not in words[43]
    packed = corpus_pipeline.run(spark, path).collect()
    assert packed and {p["doc_id"] for p in packed} == set(left["source mix"])


def test_empty_table(spark):
    path = run_dir(spark, "tables")
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{path}/documents.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
