"""Documents that contain benchmark items, by an exact search for the items' word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.llm.shingles import plain_words, shingle_hashes
from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet
from laborlake.sources.tables import read_table

WORDS = 5
PERCENT = 80
# Bits of the filter that tells tasks which shingles occur in any item: 16 MB whatever the items' number.
FILTER_BITS = 27


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's distinct shingles; items of fewer than five words have none."""
    for batch in batches:
        words = [plain_words(text.as_py()) for text in batch.column("text")]
        sets = [np.unique(shingle_hashes(x, WORDS)).view(np.int64) if len(x) >= WORDS else [] for x in words]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(sets, pa.list_(pa.int64()))], ["item_id", "shingles"])


def _shingles_like_items(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each document that pass the filter, for documents that have any."""
    for batch in batches:
        ids, sets = [], []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = plain_words(text.as_py())
            if len(words) < WORDS:
                continue
            hashes = shingle_hashes(words, WORDS)
            at = hashes >> np.uint64(64 - FILTER_BITS)
            hit = (known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
            if hit.any():
                ids.append(doc)
                sets.append(np.unique(hashes[hit > 0]).view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "found"])


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which ``items`` (item_id, text) occur in which ``docs``: doc_id, item_id, contained.

    An item occurs if the document has at least 80 % of its distinct five-word shingles,
    wherever they stand; ``contained`` is that share. Words are compared in lower case
    and without punctuation. A document with 80 % of an item's shingles has one at least
    of any 20 % and one more, so only pairs that share one of these are compared in
    full. They are the ones that the fewest items have.

    Items of fewer than five words occur nowhere, as do null and empty ones; such
    documents contain nothing. Rows without an id are left out. Of rows that repeat an
    id, the pair with the largest share counts.
    """
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null")
    sets = texts.mapInArrow(_item_shingles, "item_id long, shingles array<long>")
    single = sets.select("item_id", F.xxhash64("shingles").alias("row"), F.explode("shingles").alias("shingle")).distinct()
    owners = single.groupBy("shingle").agg(F.count("*").alias("owners"))
    by_rarity = F.array_sort(F.collect_list(F.struct("owners", "shingle")))["shingle"]
    wanted = single.join(owners, "shingle").groupBy("item_id", "row").agg(by_rarity.alias("wanted"))
    needed = F.ceil(F.size("wanted") * PERCENT / 100).cast("int")
    keys = wanted.select("item_id", "row", F.size("wanted").alias("size"), F.explode(F.slice("wanted", 1, F.size("wanted") - needed + 1)).alias("key"))

    place = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    bits = owners.select(F.shiftright(place, 3).alias("byte"), place.alias("place"))
    bits = bits.groupBy("byte").agg(F.bit_or(F.expr("shiftleft(1, cast(place & 7 as int))")).alias("bits")).collect()
    known = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    known[[row.byte for row in bits]] = [row.bits for row in bits]
    shared = docs.sparkSession.sparkContext.broadcast(known)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    found = rows.mapInArrow(lambda x: _shingles_like_items(x, shared.value), "doc_id long, found array<long>").distinct()
    found = write_parquet(found, new_run_dir(docs.sparkSession, "decontamination"))
    # Plain rows, since a document may hold very many items: pairs first, then their common shingles.
    held = found.select("doc_id", F.xxhash64("found").alias("text"), F.explode("found").alias("shingle"))
    pairs = held.join(keys, held["shingle"] == keys["key"]).select("doc_id", "text", "item_id", "row", "size").distinct()
    common = pairs.join(single, ["item_id", "row"]).join(held, ["doc_id", "text", "shingle"])
    common = common.groupBy("doc_id", "text", "item_id", "row", "size").agg(F.count("*").alias("common"))
    leaks = common.where(100 * F.col("common") >= PERCENT * F.col("size"))
    return leaks.groupBy("doc_id", "item_id").agg(F.max(F.col("common") / F.col("size")).alias("contained"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return contained_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain any of ``items``."""
    leaks = contained_items(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
