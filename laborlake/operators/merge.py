"""Keyed merges of stored tables, expressed as joins and unions.

Parquet has no in-place update, so every merge returns a new frame that
the caller writes to a fresh folder; the stored input is never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.schema import POSTING_COLUMNS, RAW_COLUMNS


def latest_version(lines: DataFrame, key: str = "job_id", order: Sequence[str] = ("landed_at", "source_file")) -> DataFrame:
    """One row per key: the line of the latest arrival by ``order``.

    The latest arrival is found on the key and ``order`` alone and joined back,
    so whole lines are shuffled once and never aggregated. A key is not null and
    stands on one line of an arrival at most, as the load constraints demand.
    """
    latest = lines.groupBy(key).agg(F.max(F.struct(*order)).alias("__m")).select(key, "__m.*")
    return lines.join(latest, [key, *order], "left_semi")


def upsert(
    target: DataFrame,
    rows: DataFrame,
    key: str = "job_id",
    loaded_at: str = "landed_at",
) -> DataFrame:
    """Insert new keys and replace matched rows whole, nulls included.

    Every inserted or replaced row gets is_parsed false and ingested_at from
    ``loaded_at``, even when nothing changed; other target rows stay. ``rows``
    holds at most one row per key.
    """
    stamped = rows.select(
        *POSTING_COLUMNS,
        F.lit(False).alias("is_parsed"),
        F.col(loaded_at).cast("timestamp_ntz").alias("ingested_at"),
    )
    kept = target.join(rows.select(key), key, "left_anti")
    return kept.select(*RAW_COLUMNS).unionByName(stamped)


def replay(target: DataFrame, lines: DataFrame, loadable_files: DataFrame) -> DataFrame:
    """The stored table after applying every loadable file in arrival order.

    Each key ends as its line in the latest loadable file holding it, which
    is what applying the files one by one leaves, so the whole replay is one
    grouped aggregation and one anti join. ``loadable_files`` lists the
    source_file values to apply.
    """
    applied = lines.join(loadable_files.select("source_file"), "source_file", "left_semi")
    return upsert(target, latest_version(applied))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str] = ("job_id", "skill_name")) -> DataFrame:
    """Set union of the target and the new rows: one row per key, stored rows never removed.

    One grouped aggregation over both sides (partial aggregation map-side),
    which also collapses repeated rows the target may already hold.
    """
    return target.select(*keys).unionByName(rows.select(*keys)).distinct()


def replace_for_keys(
    target: DataFrame, replaced_ids: DataFrame, rows: DataFrame, key: str = "job_id", cols: Sequence[str] = ("job_id", "skill_name")
) -> DataFrame:
    """Drop every target row whose ``key`` is in ``replaced_ids``, then add ``rows``; one row per pair."""
    kept = target.select(*cols).join(replaced_ids.select(key).distinct(), key, "left_anti")
    return kept.unionByName(rows.select(*cols)).distinct()


def mark_parsed(raw: DataFrame) -> DataFrame:
    """is_parsed false becomes true; true stays true, null stays null; all else unchanged."""
    flag = F.col("is_parsed")
    return raw.withColumn("is_parsed", F.when(flag == F.lit(False), F.lit(True)).otherwise(flag))
