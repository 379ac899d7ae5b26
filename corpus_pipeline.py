"""Training corpus from raw documents: languages, repeated lines, near duplicates, benchmark leaks, source mix.

Every stage takes (spark, docs, base), where ``base`` is the folder of tables, and
returns the documents that go on. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlake.llm.decontamination import without_items
from laborlake.llm.language import keep_known_languages
from laborlake.llm.line_chunks import keep_new_lines
from laborlake.llm.mixing import mix_sources
from laborlake.llm.near_duplicates import keep_first_of_groups
from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet
from laborlake.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a language that can be told."""
    return keep_known_languages(docs)


def new_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the chunks of lines that an earlier one has."""
    return keep_new_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return keep_first_of_groups(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that contain no item of the table ``benchmark``."""
    return without_items(docs, read_table(spark, base, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents repeated to their sources' target shares, in a random order."""
    return mix_sources(docs)


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", new_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The corpus made of the table ``documents``; each stage's result is written to the shared work folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_parquet(stage(spark, docs, base), f"{folder}/{number}")
    return docs
