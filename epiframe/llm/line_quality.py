"""Line-first text cleaning with built-in SQL expressions only.

Every line of a text is judged by itself: navigation bars, symbol litter,
shouting, short fragments without closing punctuation and boilerplate phrases
fail. Failing lines are removed, and a text that loses too much is rejected as
a whole. Everything is one expression per row, so a document never leaves its
partition.

Null text counts as an empty text: no words, no lines, not kept. Identical
rows get identical verdicts. The functions return columns, so a table's own
column names can't clash with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WHITE_SPACE = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
#: Closing punctuation at the end of a line, with the marks of Arabic, Urdu, Indic and East Asian scripts.
CLOSED = r"[.!?…:;\"'”»)؟؛۔।॥。！？：；」』）]\s*$"
#: Phrases of page furniture, matched in lower case.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here to", "enable javascript",
    "lorem ipsum", "privacy policy", "read more", "sign up for our newsletter",
    "subscribe to our", "terms of use", "use cookies",
)
#: A line is furniture if such phrases make up one word in this many; prose may mention them.
FURNITURE_PART = 5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8


def strip_ascii(line: Column) -> Column:
    """The line without white space at its ends, carriage returns included."""
    return F.btrim(line, F.lit(" \t\n\x0b\f\r"))


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it inside a loop."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _shouts(line: Column) -> Column:
    """Whether a line is in capitals; scripts without case never are, whatever Latin initials they quote."""
    return ((F.upper(line) == line) & (F.lower(line) != line)
            & (_count(line, r"\p{Lu}") * 2 > _count(line, r"\p{L}")))


def line_fails(line: Column) -> Column:
    """Whether a non-blank line is page furniture or litter rather than prose."""
    def by_words(words: Column) -> Column:
        n = F.size(words)
        stutters = F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1)))
        return (
            ((F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))) * 5 >= n)
            | ((n >= 3) & _shouts(line))
            | ((n < 4) & ~line.rlike(CLOSED))
            | (stutters * 2 > n)
        )

    def furniture(small: Column) -> Column:
        phrases = F.regexp_extract_all(small, F.lit(rf"\b({'|'.join(BOILERPLATE)})\b"), F.lit(1))
        return (reduce(lambda a, b: a | b, [small.contains(p) for p in BOILERPLATE])
                & (F.size(words_of(F.array_join(phrases, " "))) * FURNITURE_PART >= F.size(words_of(small))))

    return ((_count(line, SYMBOLS) * 10 >= F.length(line)) | bind(F.split(line, " "), by_words)
            | bind(F.lower(line), furniture))


def clean_lines(text: Column) -> Column:
    """The text without its failing lines; blank lines stay where they are."""
    return F.array_join(
        F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                 lambda l: (strip_ascii(l) == "") | ~line_fails(l)), "\n")


def _covered(positions: Column, width: int) -> Column:
    """How many places the windows that start at these ascending positions cover."""
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(-width).alias("last"))
    return F.aggregate(
        positions, start,
        lambda a, p: F.struct((a["total"] + F.least(F.lit(width), p - a["last"])).alias("total"),
                              p.alias("last")),
        lambda a: a["total"])


def repeated_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of ``width`` words that occur twice or more in the same text.

    Texts whose windows are all different, which is nearly all of them, stop
    after one hash set; the others sort their windows, so even a text that
    repeats one phrase throughout takes n log n steps.
    """
    def windows(w: Column) -> Column:
        each = F.transform(w, lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, width)]))
        return F.slice(each, F.lit(1), F.size(w) - (width - 1))

    def starts(grams: Column) -> Column:
        placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def twins(s: Column) -> Column:
            same = F.filter(s, lambda x, j: (
                F.coalesce(x["g"] == F.get(s, j - 1)["g"], F.lit(False))
                | F.coalesce(x["g"] == F.get(s, j + 1)["g"], F.lit(False))))
            return F.array_sort(F.transform(same, lambda x: x["i"]))

        return bind(placed, twins)

    def count(grams: Column) -> Column:
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("bigint")).otherwise(
            _covered(starts(grams), width))

    return F.when(F.size(words) <= width, F.lit(0).cast("bigint")).otherwise(
        bind(words, lambda w: bind(windows(w), count)))


def text_measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words for a whole text."""
    text = F.coalesce(text, F.lit(""))

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("bigint").alias("n_words"),
                        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                        repeated_words(w).alias("n_repeat_words"))

    def of_lines(l: Column) -> Column:
        return (F.size(l) - F.size(F.array_distinct(l))).cast("bigint")

    full = F.filter(F.split(text, "\n"), lambda l: l.rlike(r"[^ \t-\r]"))
    return F.struct(bind(words_of(text), of_words).alias("words"),
                    _count(text, SYMBOLS).cast("bigint").alias("n_symbols"),
                    bind(full, of_lines).alias("n_dup_lines"))


def lost_share(text: Column) -> Column:
    """Share of a text's characters that stand in failing lines; null for a text without any."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(clean_lines(text))) / F.nullif(F.length(text), F.lit(0))


def judge(docs, text: str = "text", max_lost: float = 0.3):
    """Per row of ``docs``, a struct column ``quality`` beside its own columns replaced by none.

    The struct holds the measures, ``base_failed`` (too few words, or too many
    of them repeated) and ``kept``: whether the text passes those and loses at
    most ``max_lost`` of its characters to failing lines.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    body = F.col(f"`{text}`")
    measured = docs.select(own, text_measures(body).alias("m"), lost_share(body).alias("lost"))
    words = F.col("m.words")
    failed = ((words["n_words"] < MIN_WORDS)
              | (words["n_repeat_words"] * 100 > words["n_words"] * MAX_REPEATED_PERCENT))
    return measured.select("row", F.struct(
        words["n_words"].alias("n_words"), words["word_chars"].alias("word_chars"),
        F.col("m.n_symbols").alias("n_symbols"), F.col("m.n_dup_lines").alias("n_dup_lines"),
        words["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & (F.coalesce("lost", F.lit(1.0)) <= max_lost)).alias("kept"),
        F.coalesce("lost", F.lit(0.0)).alias("lost_share")).alias("quality"))
