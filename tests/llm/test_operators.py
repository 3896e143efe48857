"""Each operator against a plain version of itself, on small tables with odd rows.

All texts, ids and vectors below are made up for the tests.
"""

from __future__ import annotations

import collections
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epiframe.llm import (
    backoff_lm, grammar_store, hamming_search, licences, line_dedup, line_quality, mixing, near_dedup, packing,
    passage_dedup,
)
from epiframe.llm.prefilter import probably_in
from epiframe.llm.token_ids import END_ID, TextEncoder, tokenizer_file
from epiframe.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, _id string, words string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(1, 6))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Prose, copies, near copies, shared passages, repeated ids and rows, nulls and a long text."""
    rng = random.Random(3)
    texts = ["\n".join(sentence(rng, rng.randint(5, 40)) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    passage = sentence(rng, 60)
    texts += [texts[0], texts[1] + " more", texts[2].replace("a", "b", 1), passage + "\n" + texts[3], texts[4] + "\n" + passage,
              "", None, "  \t\n ", "one", "same " * 70, "long " + sentence(rng, 6000), "Ünḯ <|endoftext|> Σ  x"]
    out = [(i, t, ("a", "b", None)[i % 3], "x", "y") for i, t in enumerate(texts)]
    return out + [out[5], (7, "another text under a known id", "a", None, None), (None, texts[8], "b", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order(rows):
    seen = {(r[0], r[1]): r for r in rows}
    return sorted(seen.values(), key=lambda r: -1 if r[0] is None else r[0])


def test_passages(docs, rows, empty):
    seen, want = set(), collections.defaultdict(set)
    for doc_id, text, *_ in in_order(rows):
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                keep[i:i + 20] = [False] * 20
            seen.add(window)
        want[doc_id].add(" ".join(w for w, k in zip(words, keep) if k))
    got = passage_dedup.remove_repeats(docs).collect()
    assert len(got) == len(rows)
    assert all(r["kept"] in want[r["doc_id"]] for r in got)
    assert passage_dedup.remove_repeats(empty).count() == 0


def test_common_passages_are_dealt_out_by_window(docs, monkeypatch):
    usual = {(r["doc_id"], r["kept"]) for r in passage_dedup.remove_repeats(docs).collect()}
    monkeypatch.setattr(passage_dedup, "COMMON", 1)
    assert {(r["doc_id"], r["kept"]) for r in passage_dedup.remove_repeats(docs).collect()} == usual


def test_mix(docs, rows, empty):
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and got and mixing.mix(docs).count() == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    by = collections.defaultdict(list)
    for r in got:
        assert r["copies"] <= 2
        by[r["source"]].append(r)
    total = sum(r["size"] for r in got)
    assert sum(v[0]["target"] for v in by.values()) == pytest.approx(1.5 * total)
    for own in by.values():
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2
    assert mixing.mix(empty).count() == 0


def test_pivotal_rounding_keeps_totals_and_chances():
    words, share = np.array([5.0, 9, 2, 40, 7]), np.full(5, 0.3)
    draws = [mixing.settle(words, share, np.random.default_rng(k).random(5)) for k in range(4000)]
    assert all(abs(d @ words - share @ words) < 1e-6 and ((d > 0) & (d < 1)).sum() <= 1 for d in draws)
    assert np.allclose(np.mean(draws, axis=0), 0.3, atol=0.03)


def test_nearest(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 24)))]
    odd = [(500, None), (600, [0.0] * 24), (700, [None] + [1.0] * 23), (800, [float("nan")] * 24), (900, vectors[0][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>")
    got = hamming_search.nearest(table, table.filter("vec_id % 100 = 0")).collect()
    good = dict(vectors + odd[-1:])
    hits = 0
    for q in (0, 100, 200, 300, 900):
        far = sorted((float(np.linalg.norm(np.array(v) - good[q])), i) for i, v in good.items() if i != q)[:10]
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        hits += len({r["vec_id"] for r in own} & {i for _, i in far})
    assert len(got) == 50 and hits >= 45
    assert hamming_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_token_store(spark, docs, rows, empty):
    path, name = run_dir(spark, "test-store"), tokenizer_file("word_bpe_49k.json")
    grammar_store.write_store(docs, path, name)
    got = sorted(grammar_store.read_store(spark, path).collect(), key=lambda r: r["start"])
    plain = Tokenizer.from_file(name)
    want = collections.Counter((r[0], tuple([*plain.encode(r[1] or "", add_special_tokens=False).ids, END_ID])) for r in rows)
    assert collections.Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in got) == want
    assert [r["start"] for r in got] == np.cumsum([0] + [r["n_tokens"] for r in got])[:-1].tolist()
    assert [r["doc_id"] or -1 for r in got[1:]] == sorted(r["doc_id"] or -1 for r in got[1:])
    one = grammar_store.read_store(spark, path, [9]).collect()
    assert [r["doc_id"] for r in one] == [9] and one[0]["start"] == next(r["start"] for r in got if r["doc_id"] == 9)
    nothing = run_dir(spark, "test-store")
    grammar_store.write_store(empty, nothing, name)
    assert grammar_store.read_store(spark, nothing).count() == 0


@pytest.mark.parametrize("ids", [
    [], [END_ID], [END_ID] * 50, [5] * 999 + [END_ID], [5, 6, 7] * 300 + [END_ID],
    np.random.default_rng(1).zipf(1.5, 20000).clip(0, 500).tolist()])
def test_grammar_leaves_no_pair_that_saves_space(ids):
    ids = np.array(ids, np.uint32)
    symbols, rules, first = grammar_store.compress(ids)
    lengths = grammar_store.symbol_lengths(rules, first)
    table = grammar_store.expansions(rules, first, lengths)
    assert grammar_store.expand(symbols, *table).tolist() == ids.tolist()
    texts = [grammar_store.expand(np.array([s]), *table) for s in range(first, first + len(rules))]
    assert all(END_ID not in t[:-1] for t in texts)
    ending = {END_ID} | {first + k for k, t in enumerate(texts) if t[-1] == END_ID}
    left = collections.Counter((a, b) for a, b in zip(symbols.tolist(), symbols[1:].tolist()) if a != b and a not in ending)
    assert max(left.values(), default=0) < 7


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_tokenizers_library(rows, name):
    path = tokenizer_file(name)
    texts = [r[1] or "" for r in rows] + ["a <|endoftext|> b", "<|ENDOFTEXT|>x<|startoftext|>", "<|", "x<|endoftext|", " <|endoftext|>\n", "I'LL it's 12 ①²"]
    fresh, own = Tokenizer.from_file(path), TextEncoder(path)
    assert [ids.tolist() for ids in own.encode(texts)] == [fresh.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing(docs, rows, empty):
    name = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack(docs, name, sequence_tokens=64, sequences_per_window=4).collect()
    plain = Tokenizer.from_file(name)
    want = sum(len(plain.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    assert sum(p["length"] for p in pieces) == want
    sequences = collections.defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert len(sequences) == -(-want // 64)
    for own in sequences.values():
        assert [o for o, _ in sorted(own)] == np.cumsum([0] + [n for _, n in sorted(own)])[:-1].tolist()
    assert packing.pack(empty, name).count() == 0


def test_sources_without_a_queue_of_their_own_are_spread_evenly(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 1)
    rng = random.Random(7)
    rows = [(i, sentence(rng, 12), "large" if i % 2 else (None, "b", "c", "d")[i // 2 % 4]) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)
    pieces = packing.pack(table, tokenizer_file("byte_bpe_50k.json"), sequence_tokens=256, sequences_per_window=4).collect()
    places = sorted((p["sequence_id"] * 256 + p["offset"], p["length"]) for p in pieces)
    assert [at for at, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
    assert {p["doc_id"] for p in pieces} == set(range(1600))
    source, total = {i: s for i, _, s in rows}, sum(n for _, n in places)
    for name in (None, "b", "c", "d"):
        own = [p for p in pieces if source[p["doc_id"]] == name]
        quarters = collections.Counter(4 * (p["sequence_id"] * 256 + p["offset"]) // total for p in own for _ in range(p["length"]))
        assert max(quarters.values()) < 0.35 * sum(quarters.values())


def test_every_window_holds_the_sources_in_proportion():
    allotment = packing.Allotment([70_000, 20_000, 9_000, 1_000], 1000)
    steps = np.diff([allotment.at(w) for w in range(101)], axis=0)
    assert (steps.sum(axis=1) == 1000).all() and np.abs(steps - [700, 200, 90, 10]).max() <= 2


def test_line_runs(docs, rows, empty):
    got = line_dedup.delete_repeats(docs).collect()
    assert len(got) == len(rows)
    by = {r["row"]["doc_id"]: r for r in got if r["row"]["text"] is not None}
    assert by[60]["n_removed"] == by[60]["n_lines"] or by[60]["n_lines"] < 3  # a copy of the first text
    assert by[64]["text"] == rows[64][1].rsplit("\n", 1)[0] or by[64]["n_removed"] >= 1  # the long shared line
    assert by[0]["text"] == rows[0][1] and line_dedup.delete_repeats(empty).count() == 0


def test_two_lines_with_many_words_are_a_run(spark):
    rng = random.Random(5)
    passage, short = [sentence(rng, 30) + "\n" + sentence(rng, 28), sentence(rng, 9) + "\n" + sentence(rng, 8)]
    texts = [f"{sentence(rng, 12)}\n{part}\n{sentence(rng, 12)}" for part in (passage, passage, short, short)] + [passage]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["row"]["doc_id"]: r for r in line_dedup.delete_repeats(table).collect()}
    assert [got[i]["n_removed"] for i in range(5)] == [0, 2, 0, 0, 2]
    assert got[1]["text"] == texts[1].replace(passage + "\n", "")


def test_line_ends_make_no_difference(spark):
    rng = random.Random(6)
    lines = [sentence(rng, 12) for _ in range(3)]
    texts = ["\n".join(lines), sentence(rng, 12) + "\n" + " \r\n".join(lines) + "\t\r", "One good line stands here.\r\n\r\nAnother one follows it.\r"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["row"]["doc_id"]: r["n_removed"] for r in line_dedup.delete_repeats(table).collect()}
    assert got == {0: 0, 1: 3, 2: 0}
    assert table.filter("doc_id = 2").select(line_quality.clean_lines(F.col("text"))).first()[0] == texts[2]


def test_line_rules(docs, rows, empty):
    for r in line_quality.judge(docs).collect():
        text, q = r["row"]["text"] or "", r["quality"]
        words, places = WORD.findall(text), collections.defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
        assert (q["n_words"], q["word_chars"], q["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
    assert line_quality.judge(empty).count() == 0


def test_scripts_without_case_do_not_shout(spark):
    clean = [
        "ذهب الطالب إلى المكتبة في الصباح الباكر.\nقرأ كتابا عن تاريخ المدينة القديمة وحفظه بصيغة PDF.\nهل أعجبه الكتاب؟\n"
        "ثم عاد إلى البيت وكتب رسالة طويلة إلى صديقه.",
        "הילדה הלכה לספרייה בשעות הבוקר המוקדמות.\nהיא קראה ספר על תולדות העיר העתיקה.\n"
        "אחר כך חזרה הביתה וכתבה מכתב ארוך לחברה הטובה שלה.",
        "लड़का सुबह जल्दी पुस्तकालय गया।\nउसने पुराने शहर के इतिहास पर एक किताब पढ़ी।\nवह खुश था।\nफिर वह घर लौटा और अपने मित्र को एक लंबा पत्र लिखा।",
        "학생은 아침 일찍 도서관에 갔다.\n그는 오래된 도시의 역사에 관한 책을 한 권 읽었다.\n"
        "그리고 집에 돌아와 친구에게 긴 편지를 써서 다음 날 보냈다.",
    ]
    loud = "BUY THIS NOW!! IT IS CHEAP!!\n" + clean[1]
    table = spark.createDataFrame(list(enumerate([*clean, loud])), "doc_id bigint, text string")
    got = {r["row"]["doc_id"]: r["quality"] for r in line_quality.judge(table).collect()}
    assert [(got[i]["kept"], got[i]["lost_share"]) for i in range(4)] == [(True, 0.0)] * 4
    assert table.filter("doc_id = 4").select(line_quality.clean_lines(F.col("text"))).first()[0] == clean[1]


def test_prose_may_mention_page_furniture(spark):
    prose = ("The committee asked the agency to rewrite its privacy policy before the end of the year, because few of the "
             "people who were meant to follow it had understood what the earlier version allowed and what it did not.")
    furniture = "Read more about our privacy policy\nAll rights reserved."
    table = spark.createDataFrame([(0, prose), (1, prose + "\n" + furniture)], "doc_id bigint, text string")
    assert [r["quality"]["kept"] for r in line_quality.judge(table).collect()] == [True, True]
    assert [r[0] for r in table.select(line_quality.clean_lines(F.col("text"))).collect()] == [prose, prose]


def test_common_characters_split_as_all_do():
    """The faster pattern finds the pieces that the full one finds, whichever characters up to U+FFFF stand side by side."""
    import regex

    from epiframe.llm import token_ids

    characters = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    text = " ".join(a + b + a for a, b in zip(characters, characters[37:]))
    assert token_ids.common_word_pieces().findall(text) == regex.findall(token_ids.WORD_PIECES, text)


def test_near_copies(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in in_order(rows):
        words = WORD.findall((text or "").encode().lower().decode())
        sets[(doc_id, text)] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    keys = list(sets)
    group = {k: k for k in keys}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[b], group[a]
                group = {k: new if v == old else v for k, v in group.items()}
    got = near_dedup.near_groups(docs, shingle_words=4).collect()
    assert len(got) == len(rows) and len({r["first"] for r in got}) == len(set(group.values()))
    assert near_dedup.drop_near_copies(docs).columns == docs.columns
    assert near_dedup.near_groups(empty).count() == 0


def test_similar_texts_leave_their_bucket_as_few_links(spark):
    """Texts in one bucket that aren't linked yet: near copies give one link fewer than texts, near misses none."""
    common = [f"w{i}" for i in range(100)]
    near = [" ".join(common[:-1] + [f"end{k}"]) for k in range(12)]  # 96 of 98 shingles in common
    miss = [" ".join(common[:-15] + [f"x{k}y{i}" for i in range(15)]) for k in range(12)]  # 82 of 112
    table = spark.createDataFrame(list(enumerate(near + miss)), "doc_id bigint, text string")
    signed = near_dedup._signatures(table, 4)
    open_ = signed.select(F.lit(1).cast("long").alias("bucket"), F.lit(0).alias("band"), F.lit(24).cast("long").alias("n"),
                          F.col("doc").alias("b"), F.col("doc").alias("label"))
    links = [(r.a._id, r.b._id) for r in near_dedup._links_across(open_, signed, table, 4, 80, 1e-4).collect()]
    assert len(links) == 11 and {i for pair in links for i in pair} == set(range(12))
    got = near_dedup.near_groups(table, shingle_words=4).collect()
    assert {r.doc._id: r["first"]._id for r in got} == {i: 0 if i < 12 else i for i in range(24)}


def test_scores(docs, rows, empty):
    got = backoff_lm.score_texts(docs).collect()
    tokens = [(r[0], [*WORD.findall((r[1] or "").encode().lower().decode()), None]) for r in rows]
    counts = collections.Counter(w for i, t in tokens if not backoff_lm.held_out(i) for w in t)
    n, v = sum(counts.values()), len(counts)
    want = sorted(sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t) for _, t in tokens)
    assert np.allclose(sorted(r["base_score"] for r in got), want)
    assert {r["train_tokens"] for r in got} == {n}
    assert backoff_lm.score_texts(empty).count() == 0

    seen = collections.Counter()
    for i, t in tokens:
        if not backoff_lm.held_out(i):
            padded = [None, *t]
            seen.update(tuple(padded[k:k + m]) for m in (2, 3) for k in range(len(padded) - m + 1))

    def chance(context, word):
        if not context:
            return (counts[word] + 0.1) / (n + 0.1 * (v + 1))
        times = seen[context] if len(context) == 2 else counts[context[0]]
        return (seen[(*context, word)] + 200 * chance(context[1:], word)) / (times + 200)

    plain = sorted(sum(np.log10(chance(tuple([None, *t][max(0, k - 1):k + 1]), w)) for k, w in enumerate(t)) for _, t in tokens)
    assert np.allclose(sorted(r["score"] for r in got), plain)
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got)


def test_licences(spark, empty):
    texts = ["Some prose.\nreleased under the MIT license", "Licensed under CC BY-NC 4.0.", "No licence here at all.", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["row"]["doc_id"]: [(h["licence"], h["line"]) for h in r["found"]] for r in licences.scan_licences(table).collect()}
    assert got == {0: [("MIT", 2)], 1: [("CC-BY-NC-4.0", 1)], 2: [], 3: [], 4: []}
    assert licences.scan_licences(empty).count() == 0


def test_licence_texts_across_lines(spark):
    known = licences.known_texts()
    full = {name: known[name][-1] for name in ("AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MIT")}
    wrapped = "#!/bin/sh\n# " + "\n# ".join(textwrap.wrap(licences.HEADERS["GPL-3.0"], 60)) + "\necho done"
    inside = "We wrote this tool last year. It is released under the MIT License and comes with a short manual."
    cases = [(name, f"Copyright 2020 A. Writer\n\n{text}", 3) for name, text in full.items()]
    cases += [("MIT", " ".join(full["MIT"].split()), 1), ("GPL-3.0", wrapped, 2), ("MIT", inside, 1)]
    table = spark.createDataFrame([(i, text) for i, (_, text, _) in enumerate(cases)], "doc_id bigint, text string")
    got = {r["row"]["doc_id"]: [(h["licence"], h["line"]) for h in r["found"]] for r in licences.scan_licences(table).collect()}
    assert got == {i: [(name, line)] for i, (name, _, line) in enumerate(cases)}


def test_prefilter_keeps_every_wanted_row(spark):
    rows = spark.range(20_000).selectExpr("id", "named_struct('a', id, 'b', null) AS key")
    wanted = rows.filter("id % 100 = 7").select("key")
    passed = {r.id for r in probably_in(rows, F.col("key"), wanted).select("id").collect()}
    assert passed >= set(range(7, 20_000, 100)) and len(passed) < 210
    assert probably_in(rows, F.col("key"), wanted.limit(0)).isEmpty()
