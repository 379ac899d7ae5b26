"""Openings that several ads describe: ads with nearly the same description are one opening."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.functions.text import WORD_CHAR
from laborlake.operators.components import linked_groups
from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet

# The parts of a posting that are taken whole from one ad, and the columns that tell whether an ad has them.
PARTS = {
    ("title",): ("title",),
    ("company_name",): ("company_name",),
    ("city", "state", "country"): ("city",),
    ("posted_date",): ("posted_date",),
    ("salary_min", "salary_max", "currency"): ("salary_min", "salary_max"),
    ("work_type",): ("work_type",),
    ("job_description",): ("job_description",),
}

# Consecutive words that make a shingle, and the share of all shingles that two ads must have in common.
WORDS = 5
PERCENT = 80
# Classes of shingles by which most unlike sets are told apart without comparing them.
OUTLINE_BITS = 128
# Classes of shingles whose holders are counted to tell rare shingles from common ones.
RARITY_CLASSES = 1 << 18


def word_shingles(text: Column, words: int = WORDS) -> Column:
    """The sorted distinct hashes of all runs of ``words`` words of the lowercased text; none if it has fewer."""
    found = F.regexp_extract_all(F.lower(text), F.lit(WORD_CHAR + "+"), F.lit(0))

    def runs(all_words: Column) -> Column:
        starts = F.slice(all_words, F.lit(1), F.greatest(F.size(all_words) - (words - 1), F.lit(0)))
        return F.transform(starts, lambda _, i: F.xxhash64(*[F.get(all_words, i + k) for k in range(words)]))

    # The words go through a lambda's argument, so that they are looked for once.
    return F.sort_array(F.array_distinct(F.flatten(F.transform(F.array(found), runs))))


def _outlines_allow(a: Column, b: Column, percent: int) -> Column:
    """Whether sets with these outlines can be similar: they differ in a shingle at least for each class that tells them apart."""
    apart = F.abs(a["size"] - b["size"])
    classes = sum((F.bit_count(a[f"odd_{part}"].bitwiseXOR(b[f"odd_{part}"])) for part in range(OUTLINE_BITS // 64)), F.lit(0))
    return (100 + percent) * F.greatest(apart, classes) <= (100 - percent) * (a["size"] + b["size"])


def _class_sizes(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each of ``RARITY_CLASSES``."""
    classes = sets.select(F.explode("shingles").alias("shingle")).groupBy(F.col("shingle").bitwiseAND(RARITY_CLASSES - 1).cast("int").alias("class"))
    found = classes.count().toArrow()
    sizes = np.zeros(RARITY_CLASSES, np.int64)
    sizes[found["class"].to_numpy()] = found["count"].to_numpy()
    return sizes


def _sketches(batches: Iterator[pa.RecordBatch], class_sizes: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """(id, digest, size, odd_0, ..., rare) of each set of shingles; no set is empty.

    ``odd`` has a bit for each of ``OUTLINE_BITS`` classes of shingles: whether the set has an
    odd number of them. ``rare`` are the set's first shingles if all sets are ordered alike,
    rare classes first. Similar sets share ``percent`` of the larger one, so they can't
    differ in all of its first ones.
    """
    for batch in batches:
        for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
            sizes = part["shingles"].value_lengths().to_numpy().astype(np.int64)
            shingles = part["shingles"].flatten().to_numpy()
            starts, row = sizes.cumsum() - sizes, np.repeat(np.arange(len(sizes)), sizes)
            digests = [sha256(shingles[a : a + n].tobytes()).digest() for a, n in zip(starts.tolist(), sizes.tolist())]
            bits = np.left_shift(np.uint64(1), (shingles >> 8 & 63).astype(np.uint64))
            words = shingles % (OUTLINE_BITS // 64)
            odd = [np.bitwise_xor.reduceat(np.where(words == w, bits, np.uint64(0)), starts).view(np.int64) for w in range(OUTLINE_BITS // 64)]
            ranked = shingles[np.lexsort((shingles, class_sizes[shingles & (RARITY_CLASSES - 1)], row))]
            first = sizes - (sizes * percent + 99) // 100 + 1
            taken = np.arange(len(row)) - starts[row] < first[row]
            ends = np.append(0, np.minimum(first, sizes).cumsum()).astype(np.int32)
            columns = {"id": part["id"], "digest": pa.array(digests, pa.binary()), "size": pa.array(sizes, pa.int32())}
            columns |= {f"odd_{w}": pa.array(o) for w, o in enumerate(odd)}
            yield pa.RecordBatch.from_pydict(columns | {"rare": pa.ListArray.from_arrays(ends, ranked[taken])})


def _similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose texts have ``percent`` of all their shingles in common."""
    a, b = (texts.select(F.col("id").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", *[word_shingles(F.col(f"{x}_text"), words).alias(f"{x}_set") for x in "ab"])
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def similar_text_groups(rows: DataFrame, key: str, text: str, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(key, group): the smallest key among all rows that ``key`` reaches through similar texts.

    Two texts are similar if ``percent`` of the distinct shingles of both together are in
    both. The result is that of comparing all pairs, with fewer comparisons: equal sets
    are one; every set is compared with one set that shares a rare shingle; and only sets
    still in different groups are compared further. So copies of one text, however many,
    cost one comparison each. Sets whose sizes, outlines or rarest common shingle rule out
    that they are similar aren't compared: common phrases make many such pairs. Only
    outlines and rare shingles are sent between machines; the texts of the pairs left are
    read again. Keys are unique. Texts with fewer words are similar to none.
    """
    folder = new_run_dir(rows.sparkSession, "similar_texts")
    texts = rows.select(F.col(key).alias("id"), F.col(text).alias("text"))
    whole = texts.select("id", word_shingles(F.col("text"), words).alias("shingles")).where(F.size("shingles") > 0)
    class_sizes = _class_sizes(whole)
    odd = [f"odd_{part}" for part in range(OUTLINE_BITS // 64)]
    schema = f"id {whole.schema['id'].dataType.simpleString()}, digest binary, size int, {', '.join(f'{o} long' for o in odd)}, rare array<long>"
    whole = write_parquet(whole.mapInArrow(lambda batches: _sketches(batches, class_sizes, percent), schema), f"{folder}/rows")
    one = whole.groupBy("digest").agg(F.min(F.struct("id", "size", *odd, "rare")).alias("one"))
    sets = write_parquet(one.select("digest", "one.id", F.struct("one.size", *[f"one.{o}" for o in odd]).alias("outline"), "one.rare"), f"{folder}/sets")

    holders = Window.partitionBy("shingle")
    near = sets.select("id", "outline", F.explode("rare").alias("shingle")).withColumn("centre", F.min(F.struct("id", "outline")).over(holders))
    near = near.where("id <> centre.id").where(_outlines_allow(F.col("outline"), F.col("centre.outline"), percent))
    near = write_parquet(near.select(F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct(), f"{folder}/near")
    links = write_parquet(_similar(near, texts, words, percent), f"{folder}/first")
    groups = linked_groups(links)

    own = sets.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("first", F.coalesce("first", "id"))
    own = own.select("id", "outline", "first", F.posexplode("rare").alias("place", "shingle")).repartition("shingle")
    # Of each shingle's holders, those outside its largest group meet all that are in other groups.
    own = own.withColumn("members", F.count("*").over(Window.partitionBy("shingle", "first")))
    own = own.withColumn("main", F.max(F.struct("members", "first")).over(holders)["first"])
    outside = own.where("first <> main").select("shingle", F.struct("id", "outline", "first", "place").alias("a"))
    rest = outside.join(own, "shingle").where("first <> a.first and (first = main or a.id < id)")
    rest = rest.where(_outlines_allow(F.col("a.outline"), F.col("outline"), percent))
    # Two sets' rarest common shingle comes before all others that they share.
    most = F.least(F.col("a.outline.size") - F.col("a.place"), F.col("outline.size") - F.col("place"))
    rest = rest.where((100 + percent) * most >= percent * (F.col("a.outline.size") + F.col("outline.size")))
    rest = write_parquet(rest.select(F.least("a.id", "id").alias("a"), F.greatest("a.id", "id").alias("b")).distinct(), f"{folder}/rest")
    more = write_parquet(_similar(rest, texts, words, percent), f"{folder}/more")

    found = linked_groups(links.unionByName(more)).withColumnRenamed("node", "id")
    found = sets.select("digest", "id").join(found, "id", "left").select("digest", F.coalesce("first", "id").alias("group"))
    found = whole.select(F.col("id").alias(key), "digest").join(found, "digest").select(key, "group")
    return rows.select(key).join(found, key, "left").withColumn("group", F.coalesce("group", key))


def unique_openings(ads: DataFrame) -> DataFrame:
    """(job_id, board, opening_id, ads, boards): the opening of each ad, and on how many boards it stands."""
    groups = similar_text_groups(ads, "job_id", "job_description").withColumnRenamed("group", "opening_id")
    listed = ads.select("job_id", "board").join(groups, "job_id")
    sizes = listed.groupBy("opening_id", "board").count()
    sizes = sizes.groupBy("opening_id").agg(F.sum("count").alias("ads"), F.count("*").alias("boards"))
    return listed.join(sizes, "opening_id").select("job_id", "board", "opening_id", "ads", "boards")


def merged_openings(ads: DataFrame, opening_ads: DataFrame, skills: DataFrame) -> DataFrame:
    """One posting record for each opening, put together from its ads.

    Each of ``PARTS`` comes unchanged from the opening's newest ad that has it, or from its
    newest ad if none has it; of ads landed together, the one with the smallest job_id is
    the newest. ``opening_ads`` is the result of ``unique_openings`` for ``ads``, and
    ``skills`` (job_id, skill_name) adds the skills that any of the ads names.
    """

    def newest_with(columns: tuple[str, ...], tells: tuple[str, ...]) -> Column:
        has = F.lit(False)
        for column in tells:
            has = has | F.coalesce(F.regexp_like(column, F.lit(r"(?U)\S")), F.lit(False))
        return F.min_by(F.struct(*columns), F.struct(~has, -F.unix_micros(F.col("landed_at").cast("timestamp")), "job_id"))

    listed = ads.drop("board").join(opening_ads, "job_id")
    parts = [newest_with(columns, tells).alias(f"part_{i}") for i, (columns, tells) in enumerate(PARTS.items())]
    records = listed.groupBy("opening_id").agg(*parts, F.first("ads").alias("ads"), F.first("boards").alias("boards"))
    named = skills.join(opening_ads.select("job_id", "opening_id"), "job_id")
    named = named.groupBy("opening_id").agg(F.array_sort(F.collect_set("skill_name")).alias("skills"))
    return records.join(named, "opening_id", "left").select(
        "opening_id",
        *[f"part_{i}.{column}" for i, columns in enumerate(PARTS) for column in columns],
        F.coalesce("skills", F.array().cast("array<string>")).alias("skills"),
        "ads",
        "boards",
    )
