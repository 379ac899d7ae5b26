"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborlake.llm.rows import unused
from laborlake.sources.tables import read_table

# N-grams in a profile, of a language or of a document.
PROFILE_SIZE = 400
LONGEST = 3
UNKNOWN = "und"

_CHARACTER_BITS = 21


@cache
def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _counted_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams of 1 to 3 characters as integers, and how often each occurs.

    All but letters is one space between words; the space alone is no n-gram.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points[~_is_letter()[points]] = 32
    points = points[(points != 32) | (np.append(0, points[:-1]) != 32)]
    found, gram = [points[points != 32]], points
    for length in range(2, LONGEST + 1):
        gram = (gram[:-1] << _CHARACTER_BITS) | points[length - 1 :]
        found.append(gram)
    return np.unique(np.concatenate(found), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first, equal counts by n-gram."""
    if len(counts) > PROFILE_SIZE:
        least = np.partition(counts, len(counts) - PROFILE_SIZE)[len(counts) - PROFILE_SIZE]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:PROFILE_SIZE]


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram counts of each batch's texts by language."""
    for batch in batches:
        texts: dict[str, list] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            texts.setdefault(lang, []).append(_counted_grams(text.as_py()))
        for lang, found in texts.items():
            grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def language_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """Each language's most frequent n-grams over all texts of ``labelled`` (text, lang), most frequent first.

    Rows without text or lang are left out. The result has at most 400 numbers a language.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
    counts = rows.mapInArrow(_language_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in best.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class _Profiles:
    """The profiles as one sorted table of n-grams with each language's rank, to look up many at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.grams = np.unique(np.concatenate([np.array(profiles[x], np.int64) for x in self.names] or [np.zeros(1, np.int64)]))
        self.ranks = np.full((max(1, len(self.names)), len(self.grams)), -1, np.int64)
        for i, name in enumerate(self.names):
            self.ranks[i, np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        own = _ranked(*_counted_grams(text or ""))
        if not self.names or not len(own):
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], -1)
        distance = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(distance.argmin())
        return self.names[best], 1.0 - float(distance[best]) / (PROFILE_SIZE * len(own))


def predict_language(
    docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", names: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """``docs`` with columns ``names``, by default lang_pred and score, which replace older ones: the language of the nearest profile, and score from 0 (nothing in common) to 1.

    Distance is the sum, over the text's most frequent n-grams, of how far each one's
    rank is from its rank in the profile, or the profile's size if it isn't there. Of
    equally near languages the first by name wins. Texts that are null or have no
    letter are ``und`` with score 0, as all are if no language was learned.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Profiles(profiles)
        for batch in batches:
            found = [table.predict(x.as_py()) for x in batch.column(text)]
            best, scores = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, best, scores], [*batch.schema.names, *columns])

    columns = list(names)
    kept = docs.drop(*columns)
    schema = StructType(list(kept.schema.fields)).add(columns[0], "string").add(columns[1], "double")
    return kept.mapInArrow(label, schema)


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, base, "documents")
    profiles = language_profiles(docs.where(_fold() != 2))
    rows = docs.select("doc_id", F.coalesce(_fold() == 2, F.lit(False)).alias("held_out"), "text")
    return predict_language(rows, profiles).drop("text")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents whose language can be told by profiles of their own labels, with all their columns.

    Texts without a letter, and null ones, go. Documents that carry no label at all teach nothing and stay.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return docs
    names = unused(docs, "lang_pred"), unused(docs, "score")
    return predict_language(docs, profiles, names=names).where(F.col(names[0]) != UNKNOWN).select(*docs.columns)
