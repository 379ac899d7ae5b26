"""One name for the spellings of a company or place that differ in case and white space alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_COLUMNS = ("company_name", "city", "state", "country")


def plain_name(name: Column) -> Column:
    """Lower case, no white space at the ends, one space between words; no-break spaces are white space."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def name_variants(rows: DataFrame, cols: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """Every spelling in ``cols`` with the spelling that stands for its name.

    Returns field, spelling, postings (rows with exactly this spelling), canonical_name
    (the most frequent spelling of the name, the first by code point among equals) and
    variants (spellings of the name). Nulls are no spelling.
    """
    names = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("spelling")) for c in cols])).alias("n"))
    counts = names.select("n.*").where("spelling is not null").groupBy("field", "spelling").agg(F.count("*").alias("postings"))
    counts = counts.withColumn("name", plain_name(F.col("spelling")))
    best = F.min_by("spelling", F.struct(-F.col("postings"), F.col("spelling")))
    canonical = counts.groupBy("field", "name").agg(best.alias("canonical_name"), F.count("*").alias("variants"))
    return counts.join(canonical, ["field", "name"]).select("field", "spelling", "postings", "canonical_name", "variants")


def with_canonical_names(rows: DataFrame, variants: DataFrame, cols: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """``rows`` with each spelling of ``cols`` replaced by its canonical name, so that marts count a name once."""
    for c in cols:
        names = variants.where(F.col("field") == c).select(F.col("spelling").alias(c), F.col("canonical_name").alias("__name"))
        rows = rows.join(names, c, "left").withColumn(c, F.coalesce("__name", c)).select(*rows.columns)
    return rows
