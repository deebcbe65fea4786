"""Line-first cleaning of documents with column expressions only.

Each line is judged on its own: unusual punctuation, navigation bars and
boilerplate phrases.  Failing lines are removed, and a document that loses too
much of its text with them is rejected, as is one that fails the base rules on
length and repetition.  No row is exploded or shuffled: a plan is one scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Marks that prose seldom uses; a line is judged by their share of its characters.
ODD_MARKS = "#*$%&|<>!="
MAX_ODD_PERCENT = 10
# Signs between the entries of menus and breadcrumb trails.
MENU_SIGNS = "|»›·•"
MAX_MENU_PERCENT = 5
# Lines shorter than this many characters (white space aside) are too short to judge by shares.
MIN_JUDGED_CHARS = 20
# Phrases that web pages put around their text, lower case.
BOILERPLATE = [
    "accept all cookies", "all rights reserved", "click here to", "cookie policy", "enable javascript",
    "lorem ipsum", "privacy policy", "sign up for our newsletter", "skip to content", "terms of service",
    "terms of use", "uses cookies",
]
MAX_BOILERPLATE_CHARS = 200
MAX_LOST_PERCENT = 30


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``use``."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, marks: str) -> Column:
    for mark in marks:
        text = F.replace(text, F.lit(mark), F.lit(""))
    return text


def _count(text: Column, marks: str) -> Column:
    return F.length(text) - F.length(_without(text, marks))


def split_words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACES}]"), "")


def repeated_words(words: Column, size: int = 3) -> Column:
    """Number of words that lie in a window of ``size`` words found twice or more in the array.

    A window is known by the upper bits of a 63-bit hash: all but those that its place needs.
    """
    def starts(w: Column, places: Column) -> Column:
        # Sorting hashes with the place in their lower bits brings equal windows together.
        keys = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)])
                           .bitwiseAND((1 << 63) - 1 - (places - 1)) + i)
        return bind(F.sort_array(F.slice(keys, 1, F.size(w) - size + 1)), lambda k: F.sort_array(F.transform(
            F.filter(k, lambda x, i: (F.get(k, i + 1) - x.bitwiseAND(-places) < places) | (x - F.get(k, i - 1).bitwiseAND(-places) < places)),
            lambda x: x.bitwiseAND(places - 1))))

    def covered(at: Column) -> Column:
        # Each window adds the words up to the next window's start, or all of its own.
        return F.aggregate(F.transform(at, lambda x, i: F.coalesce(F.least(F.get(at, i + 1) - x, F.lit(size)), F.lit(size))),
                           F.lit(0).cast("long"), lambda total, x: total + x)

    places = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(w))).cast("int"))
    return bind(words, lambda w: F.when(F.size(w) > size, bind(places(w), lambda p: bind(starts(w, p), covered))).otherwise(0))


def mostly_repeated(words: Column, size: int = 3) -> Column:
    """Whether more than ``MAX_REPEAT_PERCENT`` of the words are :func:`repeated_words`.

    Where r windows are more than the distinct ones, at most 2 * r windows occur again, with at
    most 2 * r * size words.  That alone clears most texts; the words of the others are counted.
    """
    def judge(w: Column) -> Column:
        found = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)]))
        surplus = (F.size(w) - F.size(F.array_distinct(found))).cast("long")
        limit = F.size(w).cast("long") * MAX_REPEAT_PERCENT
        return (surplus * (2 * size * 100) > limit) & (repeated_words(w, size) * 100 > limit)

    return bind(words, judge)


def _has_phrase(text: Column) -> Column:
    return bind(F.lower(text), lambda low: reduce(lambda a, b: a | b, [low.contains(p) for p in BOILERPLATE]))


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule."""
    chars = F.length(_without(line, SPACES))
    return ((chars >= MIN_JUDGED_CHARS) & ((_count(line, ODD_MARKS) * 100 > chars * MAX_ODD_PERCENT)
                                           | (_count(line, MENU_SIGNS) * 100 > chars * MAX_MENU_PERCENT))) \
        | ((chars <= MAX_BOILERPLATE_CHARS) & _has_phrase(line))


def without_failing_lines(text: Column) -> Column:
    """``text`` without the lines that :func:`line_fails` names."""
    # Most texts hold none of the marks and phrases that the line rules look for.
    return F.when(text.rlike(f"[{ODD_MARKS}{MENU_SIGNS}]") | _has_phrase(text), F.array_join(
        F.filter(F.split(text, "\n"), lambda x: ~line_fails(x)), "\n")).otherwise(text)


def quality(text: Column, max_lost_percent: int = MAX_LOST_PERCENT) -> Column:
    """Struct of the cleaned text, the measures behind the verdict and the verdict.

    Fields: ``clean_text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    lost_chars, base_failed, kept``.  Words are runs of anything but ASCII white space.  A null
    text counts as empty: its measures are 0, it fails the length rule and its cleaned text is null.
    """
    full = F.coalesce(text, F.lit(""))
    worded = F.filter(F.split(full, "\n"), lambda x: F.length(_without(x, SPACES)) > 0)

    def measure(words: Column) -> Column:
        return bind(F.struct(
            F.when(text.isNotNull(), without_failing_lines(full)).alias("clean"), F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"), repeated_words(words).alias("n_repeat_words")), judge)

    def judge(m: Column) -> Column:
        lost = m["word_chars"] - F.length(_without(F.coalesce(m["clean"], F.lit("")), SPACES))
        failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEAT_PERCENT)
        return F.struct(
            m["clean"].alias("clean_text"), m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
            _count(full, SYMBOLS).cast("long").alias("n_symbols"),
            bind(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"), lost.alias("lost_chars"), failed.alias("base_failed"),
            (~failed & (lost * 100 <= m["word_chars"] * max_lost_percent)).alias("kept"))

    return bind(split_words(full), measure)


def passing_text(text: Column, max_lost_percent: int = MAX_LOST_PERCENT) -> Column:
    """The cleaned text where :func:`quality` keeps the document, else null.

    The rules are the same, but each is only applied to texts that the cheaper ones before it let pass.
    """
    def kept(clean: Column) -> Column:
        chars = lambda x: F.length(_without(x, SPACES)).cast("long")
        few_lost = (clean == text) | bind(chars(text), lambda n: (n - chars(clean)) * 100 <= n * max_lost_percent)
        return F.when(few_lost, clean)

    passes = bind(split_words(text), lambda w: (F.size(w) >= MIN_WORDS) & ~mostly_repeated(w))
    return F.when(passes, bind(without_failing_lines(text), kept))


def clean_documents(docs: DataFrame) -> DataFrame:
    """Keep documents that pass, without their failing lines; other columns stay, ``n_chars`` follows the text."""
    # A generator judges each row once; a filter on the verdict would judge it twice.
    passing = F.filter(F.array(F.struct(passing_text(F.col("text")).alias("clean_text"))), lambda q: q["clean_text"].isNotNull())
    judged = docs.select(F.struct("*").alias("doc"), F.inline(passing))
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document of the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", F.inline(F.array(quality(F.col("text"))))).drop("clean_text")
