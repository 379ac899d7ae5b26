"""Quality rules for texts: fixed limits, and distance from how the text's language is usually written.

The letters, signs and most common words of all texts of a language make its reference.
A text whose own shares lie far from them, by the Jensen-Shannon distance, is no running
text: a list, a table, shouting, or one word over and over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.llm.rows import with_value
from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet
from laborlake.sources.tables import read_table

# Fixed limits: words in a text, and the percentage of them in repeated runs of three.
LEAST_WORDS = 50
MOST_REPEATED = 50

# The words that hold sentences together are short and common: they have at most so many
# characters, and each makes up this share of a language's short words, so they are 50 at most.
SHORT = 4
COMMON_SHARE = 0.02
# Languages with fewer short words in all are no reference.
LEAST_REFERENCE = 2_000
# Distances, from 0 to 1, beyond which a text is unlike its language.
MOST_SIGN_DISTANCE = 0.32
MOST_WORD_DISTANCE = 0.36

_WHITE_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_PUNCTUATION = ".,;:!?'\"()-"
_DIGITS = "0123456789"
_SIGNS = ("small", "capital", "space", "punctuation", "digits")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "")


def _short_words(words: Column) -> Column:
    return F.transform(F.filter(words, lambda word: F.length(word) <= SHORT), lambda word: F.xxhash64(word))


def _run_hashes(hashes: str) -> Column:
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))
    return F.transform(starts, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))


def _repeat_words(words: str, runs: str) -> Column:
    """Words inside runs of three that the text has twice or more, from its words and its runs' hashes.

    Sorting the runs brings equal ones together. Most texts repeat none and need no sorting.
    """

    def same(x: Column, other: Column) -> Column:
        equal = x["hash"] == other["hash"]
        for k in range(3):
            equal = equal & (F.get(words, x["at"] + k) == F.get(words, other["at"] + k))
        return F.coalesce(equal, F.lit(False))

    def repeated(ordered: Column) -> Column:
        found = F.filter(ordered, lambda x, i: (i > 0) & same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
        return F.flatten(F.transform(found, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))

    ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # The sorted runs go through a lambda's argument, so that they are sorted once.
    places = F.transform(F.array(ordered), repeated)[0]
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(F.size(F.array_distinct(places)))


def _measures(docs: DataFrame) -> DataFrame:
    """Counts of each text's words, lines and signs, and the shares of its language's common words.

    ``docs`` has doc_id, text, lang and the array ``common``. The result has no text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = with_value(docs, "words", _words(text))
    rows = with_value(rows, "hashes", F.transform("words", lambda word: F.xxhash64(word)))
    rows = with_value(rows, "short", _short_words(F.col("words")))
    rows = with_value(rows, "runs", _run_hashes("hashes"))
    # All but small letters, so that other signs are looked for in a fifth of the text.
    rows = with_value(rows, "signs", F.regexp_replace(text, "[\\p{L}&&[^\\p{Lu}]]+", ""))
    rows = with_value(rows, "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]")))

    def number(signs: str) -> Column:
        return F.length("signs") - F.length(F.translate("signs", signs, ""))

    counts = {
        "n_words": F.size("words"),
        "n_symbols": number(_SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeat_words("words", "runs"),
        "length": F.length(text),
        "small": F.length(text) - F.length("signs"),
        "capital": F.length("signs") - F.length(F.regexp_replace("signs", "\\p{Lu}+", "")),
        "space": number(_WHITE_SPACE),
        "punctuation": number(_PUNCTUATION),
        "digits": number(_DIGITS),
    }
    own = F.transform("common", lambda word: F.size("short") - F.size(F.array_remove("short", word["hash"])))
    return rows.select("doc_id", "lang", *[c.cast("long").alias(n) for n, c in counts.items()], "common", own.alias("own"))


def common_words(docs: DataFrame) -> DataFrame:
    """(lang, common): each language's common short words, as written.

    ``common`` is an array of (count, hash), most common first. Languages with few short words in all are left out.
    """
    words = docs.where("lang is not null").select("lang", F.explode(_short_words(_words(F.col("text")))).alias("hash"))
    counts = write_parquet(words.groupBy("lang", "hash").count(), f"{new_run_dir(docs.sparkSession, 'common_words')}/counts")
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total")).where(F.col("total") >= LEAST_REFERENCE)
    common = counts.join(totals, "lang").where(F.col("count") >= COMMON_SHARE * F.col("total"))
    return common.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("count", "hash")), asc=False).alias("common"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _shares(numbers: Column, of: Column) -> Column:
    """The shares of ``numbers`` in ``of``, and the rest as the last one."""
    shares = F.transform(numbers, lambda n: n / F.greatest(of, F.lit(1)))
    return F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - _total(shares))))


def jensen_shannon(own: Column, usual: Column) -> Column:
    """The Jensen-Shannon distance of two arrays of shares, from 0 to 1."""

    def from_middle(a: Column, b: Column) -> Column:
        return _total(F.zip_with(a, b, lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)))

    return F.sqrt(F.greatest(F.lit(0.0), (from_middle(own, usual) + from_middle(usual, own)) / 2))


def judge_texts(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every text of ``docs`` (doc_id, text, lang), one row for each of its rows.

    n_words, word_chars (characters in words), n_symbols (any of ``#*$%&|<>``), n_dup_lines
    (lines equal to an earlier one) and n_repeat_words (words in runs of three that occur
    twice or more) are counted on the whole text. base_failed tells that it has under 50
    words or that over half of them repeat. sign_distance and word_distance say how far its
    kinds of signs and its common words are from those of all texts with the same ``lang``;
    kept is false if base_failed, or if one of them is beyond its limit.

    A null text is empty, so it fails. Where ``lang`` is null, or its texts are too few for a
    reference, the distances are null and the fixed limits decide alone.
    """
    folder = new_run_dir(docs.sparkSession, "quality_rules")
    common = write_parquet(common_words(docs), f"{folder}/common")
    source = docs.select("doc_id", "text", "lang").join(common, "lang", "left")
    rows = write_parquet(_measures(source), f"{folder}/measures")

    totals = [F.sum("length").alias("all_signs"), F.sum("n_words").alias("all_words")]
    usual = rows.groupBy("lang").agg(*totals, F.array(*[F.sum(c) for c in _SIGNS]).alias("usual"))
    rows = rows.join(usual, "lang", "left")
    signs = jensen_shannon(_shares(F.array(*_SIGNS), F.col("length")), _shares(F.col("usual"), F.col("all_signs")))
    usual_words = _shares(F.transform("common", lambda word: word["count"]), F.col("all_words"))
    words = jensen_shannon(_shares(F.col("own"), F.col("n_words")), usual_words)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    unlike = (F.col("sign_distance") > MOST_SIGN_DISTANCE) | (F.col("word_distance") > MOST_WORD_DISTANCE)
    compared = F.col("common").isNotNull()
    return rows.select(
        "doc_id",
        "n_words",
        (F.col("length") - F.col("space")).alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        F.when(compared, signs).alias("sign_distance"),
        F.when(compared, words).alias("word_distance"),
    ).withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unlike, F.lit(False)))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality rules on every text of ``documents``."""
    return judge_texts(read_table(spark, base, "documents"))
