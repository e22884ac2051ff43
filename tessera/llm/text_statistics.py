"""Whole-text statistics as built-in column expressions.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. A null text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\f\r"  # besides the blank
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a repeated passage


def without(text: Column, characters: str, put: str = "") -> Column:
    """``text`` with each of ``characters`` replaced by ``put``."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(put))
    return text


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    flat = without(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")
    return F.array_remove(F.split(flat, " "), "")


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def repeated_words(df: DataFrame, words: str, out: str) -> DataFrame:
    """Add ``out``: how many words lie in a WINDOW-word passage found twice or more in the text.

    Passages are compared by 64-bit hashes. Sorting (hash, position) pairs puts
    equal passages side by side, so the cost grows as n log n with the text.
    """
    hashes, grams, pairs = (free_name(df, f"_{out}_{x}") for x in ("hashes", "grams", "pairs"))
    n = F.size(hashes)
    df = df.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    df = df.withColumn(grams, F.when(n < WINDOW, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))))
    df = df.withColumn(pairs, F.when(
        F.size(F.array_distinct(grams)) < F.size(grams),
        F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = F.filter(pairs, lambda x, k: (F.get(pairs, k - 1)["h"] == x["h"]) | (F.get(pairs, k + 1)["h"] == x["h"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("n"))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])), start,
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"])
    return df.withColumn(out, F.coalesce(covered, F.lit(0).cast("bigint"))).drop(hashes, grams, pairs)


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
              "n_chars_all", "n_upper", "n_digits", "n_marks")


def with_statistics(df: DataFrame, text: str = "text", names: tuple[str, ...] = STATISTICS) -> DataFrame:
    """Add the statistics ``names`` of whole texts; n_marks counts exclamation and question marks.

    Columns of these names are replaced.
    """
    df = df.drop(*[c for c in df.columns if c.lower() in names])
    kept = [F.col(f"`{c}`") for c in df.columns]
    whole, words, lines = (free_name(df, f"_{x}") for x in ("whole", "words", "lines"))
    df = df.withColumn(whole, F.coalesce(F.col(text), F.lit("")))
    df = df.withColumn(words, words_of(F.col(whole)))
    df = df.withColumn(lines, F.filter(F.split(whole, "\n"), lambda line: F.length(without(line, " " + WHITE_SPACE)) > 0))
    size = F.length(whole)
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(without(F.col(whole), " " + WHITE_SPACE)),
        "n_symbols": size - F.length(without(F.col(whole), SYMBOLS)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_chars_all": size,
        "n_upper": size - F.length(F.regexp_replace(whole, r"\p{Lu}+", "")),
        "n_digits": size - F.length(F.regexp_replace(whole, "[0-9]+", "")),
        "n_marks": size - F.length(without(F.col(whole), "!?")),
    }
    df = df.withColumns({n: c.cast("bigint") for n, c in found.items() if n in names})
    if "n_repeat_words" in names:
        df = repeated_words(df, words, "n_repeat_words")
    # Filters on the statistics must not be pushed below them: they would compute each again for every word.
    # A generator, here of one row, stops them.
    return df.select(*kept, F.inline(F.array(F.struct(*names))))
