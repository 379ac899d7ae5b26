"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.llm.components import connected_components
from laborlake.llm.shingles import shingle_hashes, spaced_words
from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet
from laborlake.sources.tables import read_table

# 32 bands of 5 coordinates miss a pair at Jaccard similarity 0.8 about 3 times in a million.
BANDS = 32
BAND_ROWS = 5
# Members of a bucket's main group that its other members are compared with before
# the complete comparison. This saves comparisons and decides nothing.
MORE_CENTRES = 4

_PERMUTE_1 = np.uint32(0x85EBCA6B)
_PERMUTE_2 = np.uint32(0xC2B2AE35)
_BLOCK = 2048


def circulant_signature(hashes: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash coordinates from two permutations of the 32-bit circle.

    The first permutation places each shingle on the circle. Coordinate k is the
    minimum of the second one after a circular shift by k.
    """
    placed = (hashes >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(placed), _BLOCK):
        values = placed[start : start + _BLOCK] + shifts
        values *= _PERMUTE_1
        values ^= values >> np.uint32(15)
        values *= _PERMUTE_2
        values ^= values >> np.uint32(16)
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _band_keys(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in range(BAND_ROWS):
        keys = (keys ^ rows[:, column]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, low, high, bands = [], [], [], []
        for text in batch.column("text"):
            found = np.unique(shingle_hashes(spaced_words(text.as_py()), words))
            sizes.append(len(found))
            if len(found):
                low.append(int(np.bitwise_xor.reduce(found * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)))
                high.append(int(found.sum(dtype=np.uint64).view(np.int64)))
                bands.append(_band_keys(circulant_signature(found, BANDS * BAND_ROWS)))
            else:
                low.append(None)
                high.append(None)
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(low, pa.int64()),
                pa.array(high, pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_low", "set_high", "bands"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(shingle_hashes(spaced_words(text.as_py()), words)).view(np.int64) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set")), "b"
    )
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(100 * common >= int(percent) * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, own, size, left, shingle): so many of each set's rarest shingles that similar sets have one in common.

    ``sets`` holds doc_id, its group ``own`` and shingles. All sets order their shingles
    alike: first those that no other group has, then by the number of holders. ``left``
    counts the set's shingles from this one on. Two sets have at most the smaller of
    their ``left`` in common if this is the first shingle that they share.
    """
    held = sets.select("doc_id", "own", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    holders = F.when(F.min("own") == F.max("own"), 1).otherwise(F.count("*"))
    ranked = held.join(held.groupBy("shingle").agg(holders.alias("holders")), "shingle")
    ranked = ranked.groupBy("doc_id", "own", "size").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("all"))
    needed = F.expr(f"size - (size * {int(percent)} + 99) div 100 + 1").cast("int")
    rarest = ranked.select("doc_id", "own", "size", F.posexplode(F.slice("all", F.lit(1), needed)).alias("place", "one"))
    return rarest.where("one.holders > 1").select("doc_id", "own", "size", (F.col("size") - F.col("place")).alias("left"), "one.shingle")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's shingle count and near-duplicate group: doc_id, n_shingles, component_id.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; a group is a connected component, named
    by its smallest doc_id. A text of fewer words is one shingle; null, empty and blank
    texts have none and link with nothing. Rows that repeat a doc_id are one document.
    A row without a doc_id is linked with nothing and has no component_id.

    Equal sets are merged first, so copies cost one row each. In every bucket all
    members are compared with one centre. Members that this leaves in another group
    than the centre's are compared with a few more members of the centre's group, and
    at last with every document of another group that has one of their rarest shingles,
    as any similar one must. So no pair that could join two groups is skipped, yet a
    large group of copies takes about as many comparisons as it has members.
    """
    folder = new_run_dir(docs.sparkSession, "near_duplicates")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = source.mapInArrow(
        lambda rows: _signatures(rows, words),
        "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>",
    )
    signed = write_parquet(signed, f"{folder}/signatures")
    usable = signed.where("doc_id is not null and n_shingles > 0")
    same_set = ["n_shingles", "set_low", "set_high"]
    classes = usable.groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    copies = usable.join(classes, same_set).where("doc_id <> class_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))

    leaders = usable.join(classes.select(*same_set, F.col("class_id").alias("doc_id")), [*same_set, "doc_id"])
    members = leaders.select("doc_id", "n_shingles", F.explode("bands").alias("bucket")).distinct()
    centres = members.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.count("*").alias("size")).where("size > 1")
    members = write_parquet(members.join(centres.drop("size"), "bucket"), f"{folder}/buckets")

    texts = source.join(members.select("doc_id").distinct(), "doc_id")
    sets = texts.mapInArrow(lambda rows: _shingle_sets(rows, words), "doc_id long, shingles array<long>")
    sets = write_parquet(sets, f"{folder}/sets")
    to_centre = members.where("doc_id <> centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    links = write_parquet(_confirmed(to_centre, sets, percent).unionByName(copies), f"{folder}/links")
    groups = connected_components(links)

    labelled = _with_groups(members, groups)
    outside = labelled.where("own <> centre_own")
    picks = [F.min_by("doc_id", F.xxhash64("doc_id", F.lit(n))) for n in range(MORE_CENTRES)]
    more_centres = labelled.where("own = centre_own").groupBy("bucket").agg(F.array(*picks).alias("picks"))
    pairs = outside.join(more_centres, "bucket").select(F.col("doc_id").alias("a"), F.explode("picks").alias("b")).distinct()
    groups = _merged(groups, write_parquet(_confirmed(pairs, sets, percent), f"{folder}/more_links"))

    labelled = _with_groups(members, groups)
    outside = labelled.where("own <> centre_own")
    mixed = labelled.join(outside.select("bucket").distinct(), "bucket", "left_semi").select("doc_id", "own").distinct()
    rarest = write_parquet(_rarest_shingles(sets.join(mixed, "doc_id"), percent), f"{folder}/rarest")
    loose = rarest.join(outside.select("doc_id").distinct(), "doc_id", "left_semi")
    loose = loose.select("shingle", *[F.col(c).alias(f"a_{c}") for c in ("doc_id", "own", "size", "left")])
    common = F.least("a_left", "left")
    rest = (
        loose.join(rarest, "shingle")
        .where("own <> a_own")
        .where(100 * common >= int(percent) * (F.col("a_size") + F.col("size") - common))
        .select(F.least("a_doc_id", "doc_id").alias("a"), F.greatest("a_doc_id", "doc_id").alias("b"))
        .distinct()
    )
    groups = _merged(groups, write_parquet(_confirmed(rest, sets, percent), f"{folder}/last_links"))
    return _grouped(signed.select("doc_id", "n_shingles"), groups, "doc_id", "component_id")


def _grouped(rows: DataFrame, groups: DataFrame, node: str, name: str) -> DataFrame:
    found = groups.select(F.col("node").alias(node), F.col("component").alias(name))
    return rows.join(found, node, "left").withColumn(name, F.coalesce(name, node))


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    return _grouped(_grouped(members, groups, "doc_id", "own"), groups, "centre", "centre_own")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining those that ``links`` connect."""
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on four-word shingles, and whether each one is its group's first."""
    groups = near_duplicate_groups(read_table(spark, base, "documents"), words=4)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_first_of_groups(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group; rows without a doc_id stay."""
    groups = near_duplicate_groups(docs)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
