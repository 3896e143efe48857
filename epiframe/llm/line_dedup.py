"""Delete runs of lines that stand earlier in the corpus already.

Each text's lines are hashed, and of every few neighbouring line pairs the one
with the smallest hash is kept as a fingerprint. Two texts that share a run of
``run_lines`` lines are sure to share a fingerprint inside it. Where a
fingerprint occurs more than once, the match is extended to both sides: every
run of that length around it is looked up, and all but its first occurrence
are deleted. Overlapping runs join up, so repeats of any length go as a whole.
A single long line counts as a run of its own, and so do two neighbouring lines
that hold as many words together.

Counting and finding the first occurrence combine before they shuffle, so a
line found in a third of all documents costs no more than any other.

Blank lines are neither compared nor deleted. Null and empty texts stay as they
are. Rows equal in doc_id and text count as one document: a repeat between the
two is not deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.line_quality import bind, strip_ascii
from epiframe.llm.rows import keyed

PAIR = 2


def _runs(text: Column, run_lines: int, long_line_words: int) -> Column:
    """Fingerprints of a text, each with the runs around it: array of (print, runs of (lines, run))."""
    reach = run_lines - PAIR + 1
    lines = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"),
                                 lambda l, i: F.struct(strip_ascii(l).alias("l"), i.alias("i"))),
                     lambda x: x["l"].rlike(r"[^ \t-\r]"))
    hashed = F.transform(lines, lambda x: F.struct(
        F.xxhash64(x["l"]).alias("h"), x["i"].alias("i"),
        F.size(F.split(x["l"], " ")).alias("words")))

    def run(full: Column, start: Column, n: int) -> Column:
        part = F.slice(full, start, F.lit(n))
        return F.struct(F.transform(part, lambda x: x["i"]).alias("lines"),
                        F.xxhash64(F.transform(part, lambda x: x["h"])).alias("run"))

    def is_long(full: Column, at: Column) -> Column:
        return F.get(full, at - 1)["words"] + F.get(full, at)["words"] >= long_line_words

    def from_pairs(full: Column, pairs: Column) -> Column:
        minima = F.when(F.size(full) >= run_lines, F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.size(pairs) - (reach - 1)),
            lambda j: F.array_min(F.slice(pairs, j, F.lit(reach)))))).otherwise(F.slice(pairs, 1, 0))
        long = F.transform(F.filter(pairs, lambda p: is_long(full, p["at"])), lambda p: p["at"])

        def prints(chosen: Column) -> Column:
            # one entry for each pair, or a pair would seem to be repeated by itself
            around = F.transform(chosen, lambda m: F.struct(m["print"].alias("print"), F.concat(
                F.transform(F.sequence(F.greatest(F.lit(1), m["at"] - (reach - 1)),
                                       F.least(m["at"], F.size(full) - (run_lines - 1))), lambda i: run(full, i, run_lines)),
                F.filter(F.array(run(full, m["at"], PAIR)), lambda _: is_long(full, m["at"]))).alias("runs")))
            others = F.array_except(long, F.transform(chosen, lambda m: m["at"]))
            return F.concat(around, F.transform(others, lambda i: F.struct(
                F.get(pairs, i - 1)["print"].alias("print"), F.array(run(full, i, PAIR)).alias("runs"))))

        return bind(minima, prints)

    def pick(full: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.size(full) - (PAIR - 1)),
                            lambda i: F.struct(run(full, i, PAIR)["run"].alias("print"), i.alias("at")))
        alone = F.transform(F.filter(full, lambda x: x["words"] >= long_line_words), lambda x: F.struct(
            x["h"].alias("print"),
            F.array(F.struct(F.array(x["i"]).alias("lines"), x["h"].alias("run"))).alias("runs")))
        return F.when(F.size(full) >= PAIR, F.concat(bind(pairs, lambda p: from_pairs(full, p)), alone)).otherwise(alone)

    return bind(hashed, pick)


def repeated_lines(docs: DataFrame, run_lines: int = 3, long_line_words: int = 50) -> DataFrame:
    """Per document key, the numbers (from 0) of the lines to delete."""
    prints = (keyed(docs, "text")
              .select(F.struct("_id", "_hash").alias("doc"), F.explode(_runs(F.col("text"), run_lines, long_line_words)).alias("p"))
              .select("doc", "p.print", "p.runs"))
    often = prints.groupBy("print").agg(F.count("*").alias("n")).filter("n > 1").select("print")
    runs = (prints.join(often, "print").select("doc", F.explode("runs").alias("r"))
            .select("r.run", F.struct("doc", "r.lines").alias("place")))
    first = runs.groupBy("run").agg(F.min("place").alias("first"))
    later = runs.join(first, "run").filter(F.col("place") != F.col("first"))
    return (later.groupBy("place.doc").agg(F.array_distinct(F.flatten(F.collect_set("place.lines"))).alias("gone"))
            .select(F.col("doc._id").alias("i"), F.col("doc._hash").alias("h"), "gone"))


def delete_repeats(docs: DataFrame, run_lines: int = 3, long_line_words: int = 50) -> DataFrame:
    """Each row of ``docs`` in struct ``row``, its text without later repeats, and the counts of lines."""
    rows = keyed(docs, "text", whole_row=True).drop("text", "doc_id").withColumn("text", F.col("row.text"))
    gone = repeated_lines(docs, run_lines, long_line_words)
    lines = F.split("text", "\n")
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(bind(lines, lambda l: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(l) - 1), F.col("gone")), lambda i: F.get(l, i)), "\n")))
    return (rows.join(gone, (F.col("_id") == F.col("i")) & (F.col("_hash") == F.col("h")), "left")
            .select("row", kept.alias("text"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed")))
