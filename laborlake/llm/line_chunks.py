"""Removal of passages, as runs of whole lines, that an earlier document has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.llm.rows import unused, with_value
from laborlake.sources.tables import read_table

# A passage of so many words is removed where it is repeated.
LEAST_WORDS = 50


def _windows(docs: DataFrame) -> DataFrame:
    """The shortest runs of lines with 50 words from any line's start on, or back from any line's end.

    Returns doc_id, row, first and last line, counted from 1, and the run's digest. Every
    line of a longer passage is in a window that lies within the passage, so two texts
    share a passage exactly where they share windows. Their number grows with the lines.
    """
    lines = with_value(docs.select("doc_id", "text", _row().alias("row")), "lines", F.split("text", "\n")).drop("text")
    own_words = F.transform("lines", lambda line, at: F.array_repeat(at + 1, F.regexp_count(line, F.lit(r"\S+"))))
    lines = with_value(lines, "line_of", F.flatten(own_words))

    def line_of(word: Column) -> Column:
        return F.get("line_of", word)

    def at_line_end(word: Column) -> Column:
        last = word + (LEAST_WORDS - 1)
        return ~line_of(word - 1).eqNullSafe(line_of(word)) | ~line_of(last + 1).eqNullSafe(line_of(last))

    # First and last line as one number, as only plain numbers are told apart by hashing.
    def lines_from(word: Column) -> Column:
        return F.shiftleft(line_of(word).cast("long"), 32) + line_of(word + (LEAST_WORDS - 1))

    starts = F.when(F.size("line_of") >= LEAST_WORDS, F.sequence(F.lit(0), F.size("line_of") - LEAST_WORDS))
    found = lines.select("doc_id", "row", "lines", F.explode(F.array_distinct(F.transform(F.filter(starts, at_line_end), lines_from))).alias("both"))
    first, last = F.shiftright("both", 32).cast("int"), F.col("both").bitwiseAND(F.lit(2**32 - 1)).cast("int")
    run = F.concat_ws("\n", F.slice("lines", first, last - first + 1))
    return found.select("doc_id", "row", first.alias("first"), last.alias("last"), F.unhex(F.sha2(run.cast("binary"), 256)).alias("digest"))


def _row() -> Column:
    """Tells rows that repeat a doc_id apart by their texts."""
    return F.xxhash64("text")


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document has, and with removed_chunks, the number of lines removed.

    A passage is a run of neighbouring lines with 50 words or more in all, also a single
    line. It goes if a document with a smaller doc_id has the same lines in the same
    order, or the same document has them further up. Shorter runs stay, and some
    document keeps every line. Runs are compared by the SHA-256 digest of their bytes.
    Other text is not changed; n_chars follows the text if ``docs`` has it.

    A column removed_chunks of ``docs`` is replaced. Null and empty texts stay as they are, and so do rows without a doc_id, which make
    no other row lose anything. Rows that repeat a doc_id take nothing from each other.
    """
    windows = _windows(docs.where("doc_id is not null"))
    keepers = windows.groupBy("digest").agg(F.min(F.struct("doc_id", "row", "last")).alias("keeper"), F.count("*").alias("n")).where("n > 1")
    extra = windows.join(keepers, "digest").where(
        "doc_id > keeper.doc_id or (doc_id = keeper.doc_id and row = keeper.row and first > keeper.last)"
    )
    extra = extra.groupBy("doc_id", "row").agg(F.flatten(F.collect_list(F.sequence("first", "last"))).alias("__extra"))

    joined = docs.withColumn("__row", _row()).join(extra.withColumnRenamed("row", "__row"), ["doc_id", "__row"], "left")
    joined = with_value(joined, "__lines", F.when(F.col("__extra").isNotNull(), F.split("text", "\n")))
    joined = with_value(joined, "__kept", F.array_except(F.sequence(F.lit(1), F.size("__lines")), "__extra"))
    removed = F.when(F.col("__extra").isNull(), 0).otherwise(F.size("__lines") - F.size("__kept"))
    left = F.concat_ws("\n", F.transform("__kept", lambda at: F.element_at("__lines", at)))
    text = F.when(F.col("__extra").isNull(), F.col("text")).otherwise(left)
    columns = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    kept = [c for c in docs.columns if c != "removed_chunks"]
    return joined.select(*[columns.get(c, F.col(c)).alias(c) for c in kept], removed.alias("removed_chunks"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without passages that an earlier document has."""
    return drop_repeated_chunks(read_table(spark, base, "documents"))


def keep_new_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages; documents that had nothing else go, with no other."""
    own = unused(docs, "removed_chunks")
    cleaned = drop_repeated_chunks(docs.withColumnRenamed("removed_chunks", own))
    return cleaned.where(r"removed_chunks = 0 or text rlike r'\S'").drop("removed_chunks").withColumnRenamed(own, "removed_chunks").select(*docs.columns)
