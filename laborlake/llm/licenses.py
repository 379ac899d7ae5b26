"""License notices in texts, found by diagonal voting of word pairs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlake.llm.rows import with_value
from laborlake.sources.tables import read_table

# Digits, lower-case letters and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 2
# The share of a long template's word pairs that a span must have.
COVERED = 0.8


@dataclass(frozen=True)
class Template:
    """Words of a license notice, and the label that a text with them gets.

    An exact notice must be complete, as one word, like the version, may tell it from another.
    """

    label: str
    words: str
    exact: bool = False


PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Names, file headers and opening sentences of common public licenses, and the titles of their full texts.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("mit", "released under the mit license"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("apache-2.0", "apache license version 2 0 january 2004"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2"),
    Template("gpl-2.0", "gnu general public license as published by the free software foundation either version 2", exact=True),
    Template("gpl-2.0", "gnu general public license version 2 as published by the free software foundation", exact=True),
    Template("gpl-2.0", "gnu general public license version 2 june 1991"),
    Template("gpl-3.0", "gnu general public license as published by the free software foundation either version 3", exact=True),
    Template("gpl-3.0", "gnu general public license version 3 as published by the free software foundation", exact=True),
    Template("gpl-3.0", "gnu general public license version 3 29 june 2007", exact=True),
    Template("lgpl-2.0", "gnu library general public license as published by the free software foundation either version 2", exact=True),
    Template("lgpl-2.1", "gnu lesser general public license as published by the free software foundation either version 2 1", exact=True),
    Template("lgpl-2.1", "gnu lesser general public license version 2 1 february 1999", exact=True),
    Template("lgpl-3.0", "gnu lesser general public license as published by the free software foundation either version 3", exact=True),
    Template("lgpl-3.0", "gnu lesser general public license version 3 29 june 2007", exact=True),
    Template("agpl-3.0", "gnu affero general public license as published by the free software foundation either version 3", exact=True),
    Template("agpl-3.0", "gnu affero general public license version 3 19 november 2007", exact=True),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    Template("mpl-2.0", "mozilla public license version 2 0"),
    Template("epl-2.0", "eclipse public license v 2 0"),
    Template("epl-2.0", "terms of the eclipse public license 2 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", exact=True),
    Template("cc-by-sa", "licensed under cc by sa"),
    Template("cc-by-4.0", "creative commons attribution 4 0 international"),
    Template("cc-by-sa-3.0", "creative commons attribution sharealike 3 0"),
    Template("cc-by-sa-3.0", "creative commons attribution share alike 3 0"),
    Template("cc-by-sa-4.0", "creative commons attribution sharealike 4 0 international"),
    Template("cc-by-sa-4.0", "creative commons attribution share alike 4 0 international"),
    Template("cc-by-nc-4.0", "creative commons attribution noncommercial 4 0 international"),
    Template("cc0-1.0", "cc0 1 0 universal"),
)


def license_spans(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Where each text has which notice: doc_id, n_words and spans of (template, label, start, end, covered).

    Every pair of neighbouring words votes for the diagonal (its place minus its place
    in the template) of each template that has the pair. Diagonals at most a tenth of
    the template's length apart are one span, so that a few words may be added or
    missing in a long notice, which needs 80 % of its pairs. Notices of fewer than ten
    words and exact ones must be complete. Places count words from 0, ends are exclusive, and
    ``template`` is the place in ``templates``.

    Every row of ``docs`` gives one row, also with a repeated or null doc_id. Null
    texts have no words. Templates need two words at least.
    """
    grams = [(0, -1, 0, "", "", 0, 0)]  # stands for the end of a text, which every text has once
    for number, template in enumerate(templates):
        words = template.words.split()
        for at in range(len(words) - GRAM + 1):
            grams.append((None, number, at, words[at], words[at + 1], len(words) - GRAM + 1, 0 if template.exact else len(words) // 10))
    known = docs.sparkSession.createDataFrame(
        grams, "gram long, template int, offset int, first_word string, next_word string, pairs int, slack int"
    ).withColumn("gram", F.coalesce("gram", F.xxhash64("first_word", "next_word")))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.lower("text").alias("text"))
    found = F.coalesce(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))
    rows = with_value(rows, "words", found).drop("text")
    pairs = F.transform("words", lambda word, at: F.xxhash64(word, F.get("words", at + 1)))
    rows = with_value(rows, "pairs", F.concat(pairs, F.array(F.lit(0).cast("long"))))
    votes = rows.select("row", "doc_id", "words", F.posexplode("pairs").alias("at", "gram"))
    # The templates are a constant of the program, not data.
    votes = votes.join(F.broadcast(known), "gram").where(
        "template = -1 or (get(words, at) = first_word and get(words, at + 1) = next_word)"
    )
    votes = votes.select("row", "doc_id", "template", "at", "offset", "pairs", "slack", (F.col("at") - F.col("offset")).alias("diagonal"))

    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.col("slack")
    votes = votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    votes = votes.withColumn("place", F.sum("apart").over(in_order))
    spans = votes.groupBy("row", "doc_id", "template", "place", "pairs", "slack").agg(
        F.min("at").alias("start"), (F.max("at") + GRAM).alias("end"), F.size(F.collect_set("offset")).alias("voted")
    )
    needed = F.when(F.col("slack") == 0, F.col("pairs")).otherwise(COVERED * F.col("pairs"))
    spans = spans.where((F.col("template") == -1) | (F.col("voted") >= needed))
    labels = F.array(*[F.lit(t.label) for t in templates])
    span = F.struct("template", F.get(labels, F.col("template")).alias("label"), "start", "end", (F.col("voted") / F.col("pairs")).alias("covered"))
    return spans.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template") == -1, F.col("start"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(F.col("template") >= 0, span))).alias("spans"),
    ).drop("row")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and notices of every document, counted and labelled."""
    spans = license_spans(read_table(spark, base, "documents"), PHRASES + NOTICES)
    phrases = F.filter("spans", lambda span: span["template"] < len(PHRASES))
    starts = F.transform(phrases, lambda span: span["start"].cast("long"))

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda span: span["label"]))), ",")

    return spans.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span["covered"])), F.lit(0.0)).alias("score"),
    )
