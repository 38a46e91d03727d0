"""Quality rules for texts, in built-in column functions.

A text is compared with every language of the corpus: the Jensen-Shannon distance
between its histogram and the language's, once over classes of characters and
once over common words.  The nearest language counts, so a missing or wrong
language label does no harm.  Short texts have uneven histograms and are guarded
by minimum lengths.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.session import ensure_checkpoint_dir

_BLANKS = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_MARKS = ".,!?"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, characters: str) -> Column:
    """How many of the given ASCII characters a text has."""
    size = F.octet_length(text)
    return sum((size - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0)).cast("long")


def _count_matches(text: Column, pattern: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def _repeat_words(words: Column) -> Column:
    """How many words lie in runs of three words that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda s: F.aggregate(
            F.sort_array(F.transform(
                F.filter(F.arrays_zip(s.alias("a"), F.concat(F.slice(s, 1, 1), s).alias("b"), F.slice(s, 2, F.size(s)).alias("c")),
                         lambda z: (z["a"]["h"] == z["c"]["h"]) | (z["a"]["h"] == z["b"]["h"]) & (z["a"]["i"] != z["b"]["i"])),
                lambda z: z["a"]["i"])),
            F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda total, i: F.struct(i.alias("last"), (total["n"] + F.least(F.lit(3), i - total["last"])).alias("n")),
            lambda total: total["n"]))

    runs = F.slice(F.arrays_zip(words.alias("x"), F.slice(words, 2, F.size(words)).alias("y"), F.slice(words, 3, F.size(words)).alias("z")),
                   1, F.greatest(F.size(words) - 2, F.lit(0)))
    return _let(F.transform(runs, lambda r: F.xxhash64(r)),
                lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def _word_counts(words: Column, common: tuple[str, ...]) -> Column:
    """How often each common word occurs, whatever its case and a mark behind it,
    and how many other words there are."""
    longest = max(len(c.encode()) for c in common)
    short = F.transform(F.filter(words, lambda x: F.octet_length(x) <= longest + 1), lambda x: F.lower(F.rtrim(x, F.lit(_MARKS))))
    return _let(F.filter(short, lambda x: x.isin(*common)), lambda found: F.concat(
        F.transform(F.array(*map(F.lit, common)), lambda c: F.size(F.filter(found, lambda x: x == c))),
        F.array(F.size(words) - F.size(found))))


def _shares(counts: Column) -> Column:
    return _let(counts, lambda all_counts: _let(
        F.greatest(F.aggregate(all_counts, F.lit(0.0), lambda a, b: a + b), F.lit(1.0)),
        lambda total: F.transform(all_counts, lambda c: c / total)))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, 0 to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def common_words(docs: DataFrame, for_each: int = 8, longest: int = 12, text_col: str = "text", lang_col: str = "lang") -> tuple[str, ...]:
    """The words that most texts of each language have, ``for_each`` of every one: letters
    only, at most ``longest`` bytes, in lower case.  All texts with a language are counted;
    without any such text, all texts are one language."""
    spaced = F.translate(F.lower(F.col(text_col)), _BLANKS + _MARKS, " " * len(_BLANKS + _MARKS))
    held = (docs.select(F.col(lang_col).alias("lang"), F.explode(F.array_distinct(F.split(spaced, " +"))).alias("word"))
            .where(F.octet_length("word") <= longest).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    held = held.where(F.col("word").rlike(r"^\p{L}+$"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    rows = held.withColumn("place", place).where(F.col("place") <= for_each).collect()  # a few for each language
    labelled = [r for r in rows if r.lang is not None] or rows
    return tuple(sorted({r.word for r in labelled}))


def judge_texts(docs: DataFrame, max_class_distance: float = 0.25, max_word_distance: float = 0.27, min_chars: int = 100,
                min_words: int = 120, common: tuple[str, ...] | None = None, text_col: str = "text",
                lang_col: str = "lang") -> DataFrame:
    """``docs`` with the counts, distances and verdict of every text:

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in runs of three that the text repeats),
    ``class_distance``, ``word_distance``, ``base_failed`` (under 50 words, or
    more than half of them repeated) and ``kept``.

    A language's histogram is the mean over all its texts of both minimum
    lengths; without any language label, all texts are one language.  The class distance counts from
    ``min_chars`` characters on, the word distance from ``min_words`` words on.
    ``common`` words are those of ``common_words`` by default, so each language of the corpus
    has its own.  A NULL text counts as empty.  Columns of these names are replaced."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = _words(text)
    common = common or common_words(docs, text_col=text_col, lang_col=lang_col) or ("",)
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)) != "")
    counts = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeat_words(w).alias("n_repeat_words"),
        _shares(_word_counts(w, common)).alias("_common")))
    measured = docs.withColumns({
        "_counts": counts, "_chars": F.char_length(text), "_blank": _count(text, _BLANKS), "n_symbols": _count(text, _SYMBOLS),
        "_marks": _count(text, _MARKS), "_capitals": _count_matches(text, r"\p{Lu}+"), "_digits": _count_matches(text, "[0-9]+"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    # What follows uses these columns several times, and they are costly.
    measured = measured.checkpoint()
    classes = ["_blank", "n_symbols", "_marks", "_capitals", "_digits"]
    others = F.col("_chars") - sum((F.col(c) for c in classes), F.lit(0))
    measured = (measured.withColumns({c: F.col("_counts")[c] for c in ("n_words", "n_repeat_words", "_common")})
                .withColumns({"word_chars": F.col("_chars") - F.col("_blank"), "_classes": _shares(F.array(*classes, others))})
                .drop("_counts", "_chars", "_blank", "_marks", "_capitals", "_digits"))
    bins = {"_classes": len(classes) + 1, "_common": len(common) + 1}
    means = [F.array(*[F.avg(F.col(c)[i]) for i in range(n)]).alias(c) for c, n in bins.items()]
    telling = measured.where((F.col("n_words") >= min_words) & (F.col("word_chars") >= min_chars))
    languages = telling.where(F.col(lang_col).isNotNull()).groupBy(lang_col).agg(*means).collect()
    languages = languages or telling.agg(*means).collect()

    def nearest(column: str) -> Column:
        known = [F.array(*map(F.lit, r[column])) for r in languages if r[column][0] is not None]
        if not known:
            return F.lit(0.0)
        return F.array_min(F.transform(F.array(*known), lambda reference: _distance(F.col(column), reference)))

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    odd = ((F.col("class_distance") > max_class_distance) & (F.col("word_chars") >= min_chars)
           | (F.col("word_distance") > max_word_distance) & (F.col("n_words") >= min_words))
    return (measured.withColumns({"class_distance": nearest("_classes"), "word_distance": nearest("_common")})
            .withColumns({"base_failed": failed, "kept": ~failed & ~odd}).drop("_classes", "_common"))
