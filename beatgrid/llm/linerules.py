"""Clean texts line by line, then reject documents that lose too much.

Everything here is a column expression, so Spark evaluates it where the rows
are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Lines that sites repeat on every page.
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|accept (all )?cookies"
    r"|enable javascript|javascript is (disabled|required)|(sign|log) in to (continue|view)|subscribe to our newsletter"
    r"|click here to|skip to (main )?content|lorem ipsum")
#: Marks between the entries of a menu or a path of links.
SEPARATOR = r"[|»›•·→]"
#: Shorter lines may be speech or prices, where marks are frequent.
SHORT = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def count_matches(text: Column, characters: str) -> Column:
    """How many characters of a class, given without brackets, a text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def repeated_words(words: Column, size: int = 8) -> Column:
    """Words that lie in a window of ``size`` words found twice or more, the first one included.

    Windows are compared by a 64-bit hash. Sorted with their places, equal ones
    are neighbours; each repeated window then adds the words up to the next.
    """
    places = F.sequence(F.lit(1), F.size(words) - (size - 1))

    def covered(hashes: Column) -> Column:
        marked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            def same(x: Column, at: Column) -> Column:
                return F.coalesce(F.get(s, at)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

        steps = let(let(marked, repeats), lambda r: F.transform(
            r, lambda i, k: F.least(F.lit(size), F.coalesce(F.get(r, k + 1) - i, F.lit(size)))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(covered(hashes))

    windows = F.transform(places, lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) < size + 1, F.lit(0).cast("bigint")).otherwise(let(windows, count))


def good_line(line: Column) -> Column:
    """Whether a line passes all rules; a blank one does.

    * punctuation: marks and symbols are at most a fifth of its characters, or half of a short line's, and marks
      but a dot stand in a row once, or once in 15 characters;
    * navigation: it has at most two separators, or 25 characters for each;
    * boilerplate: phrases that sites repeat on every page make up less than a tenth of it, so a paragraph may
      mention one.

    Lengths count characters, as many scripts don't put spaces between words.
    """
    size, marks = F.length(line), count_matches(line, r"\p{P}\p{S}")
    rows = F.size(F.split(line, "[!?$%&*#]{2,}")) - 1
    separators = count_matches(line, SEPARATOR.strip("[]"))
    return ((marks * F.when(size < SHORT, 2).otherwise(5) <= size) | (size < 10)) & (
        (rows <= 1) | (rows * 15 <= size)) & ((separators <= 2) | (separators * 25 <= size)) & ~(
        line.rlike(BOILERPLATE) & (F.length(F.regexp_replace(line, BOILERPLATE, "")) * 10 <= size * 9))


def judge_lines(docs: DataFrame, text: str = "text", least_kept: float = 0.5) -> DataFrame:
    """The documents, as the struct ``doc``, with their cleaned text, measures and verdict.

    ``cleaned`` holds the lines that pass ``good_line``. ``base_failed`` is true
    for fewer than 20 words, or more than 30 in 100 words in repeated windows;
    ``kept`` is true when that is false and ``cleaned`` has at least
    ``least_kept`` of the characters. A null text has no words, stays null and
    is not kept.
    """
    whole = F.coalesce(F.col("doc")[text], F.lit(""))
    spoken = F.filter(F.col("lines"), lambda x: x.rlike(WORD))
    measured = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.split(whole, "\n").alias("lines"),
        F.length(F.regexp_replace(whole, f"{SPACE}+", "")).cast("bigint").alias("word_chars"),
        count_matches(whole, SYMBOLS).cast("bigint").alias("n_symbols"),
        let(F.filter(F.split(whole, f"{SPACE}+"), lambda w: w != ""), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("found"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc", "word_chars", "n_symbols", "found.*",
        let(spoken, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("doc")[text].isNotNull(), F.array_join(F.filter("lines", good_line), "\n")).alias("cleaned"),
    ).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(
            F.length("cleaned") >= least_kept * F.length(F.col("doc")[text]), F.lit(False)))


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are kept, each with its cleaned text."""
    kept = judge_lines(docs, text).where("kept")
    return kept.select(*(F.col("cleaned").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns))
