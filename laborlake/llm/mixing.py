"""Mixing sources to target weights by Poisson replication of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet
from laborlake.sources.tables import read_table

# A higher mean number of copies is drawn in equal parts of so many at most, which add up to the same distribution.
LARGEST_DRAW = 16
# Without given targets, a source weighs its size to this power: small ones gain, large ones lose.
SIZE_POWER = 0.5
# A rate table of up to so many sources is sent to all tasks; a longer one is joined.
SMALL_TABLE = 10_000


def _poisson_steps(rate: Column) -> Column:
    """P(N <= k) for k = 0, 1, ... of a Poisson distribution, until the rest is negligible."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(-rate, F.array(F.exp(-rate))).cast("struct<log_p: double, steps: array<double>>")

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        steps = F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log_p)))
        return F.struct(log_p.alias("log_p"), steps.alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])


def repetition_rates(docs: DataFrame, targets: dict[str, float] | None = None, most_repeats: float | None = None) -> DataFrame:
    """(source, rate): mean copies per document that bring each source to its target share of all characters.

    ``targets`` weighs the sources that it names and drops all others. Without it a
    source weighs the square root of its size. The whole stays as large as it was. With
    ``most_repeats`` no rate is higher than that; small sources may then miss their share,
    and the whole shrinks. A null source is one source; it cannot be named in ``targets``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    if targets is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(SIZE_POWER)))
    else:
        named = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in targets.items()], "source string, weight double")
        weighed = sizes.join(named.where("weight > 0"), "source")
    # One row of totals, whatever the number of sources.
    totals = sizes.agg(F.sum("size").alias("all")).crossJoin(weighed.agg(F.sum("weight").alias("weights")))
    rate = F.col("all") * F.col("weight") / F.col("weights") / F.col("size")
    # least() skips a null limit.
    return weighed.crossJoin(F.broadcast(totals)).select("source", F.least(rate, F.lit(most_repeats).cast("double")).alias("rate"))


def mix_sources(docs: DataFrame, targets: dict[str, float] | None = None, seed: int = 0, most_repeats: float | None = None) -> DataFrame:
    """Copies of ``docs`` that bring each source to its target share, in a random order.

    A document's number of copies is Poisson distributed around its source's rate (see
    ``repetition_rates``), drawn from a hash of doc_id and ``seed``: a repeated run gives
    the same rows. Added columns are copy, from 1, and shuffle_key: rows are dealt to
    partitions by it and sorted by it within them. They replace columns of the same names. Null and empty texts are copied like
    others. Rows that repeat a doc_id, or have none, draw the same number.
    """
    rates = write_parquet(repetition_rates(docs, targets, most_repeats), new_run_dir(docs.sparkSession, "mixing"))
    parts = F.ceil(F.col("rate") / LARGEST_DRAW).cast("int")
    steps = rates.select(F.col("source").alias("__source"), parts.alias("__parts"), _poisson_steps(F.col("rate") / parts).alias("__steps"))
    if rates.count() <= SMALL_TABLE:
        steps = F.broadcast(steps)
    joined = docs.join(steps, F.col("source").eqNullSafe(F.col("__source")))

    def with_part(copies: Column, part: Column) -> Column:
        own = F.xxhash64("doc_id", F.lit(seed))
        drawn = F.shiftrightunsigned(F.when(part == 1, own).otherwise(F.xxhash64(own, part)), 11) / F.lit(float(2**53))
        return copies + F.size(F.filter("__steps", lambda step: step <= drawn))

    copies = F.aggregate(F.sequence(F.lit(1), "__parts"), F.lit(0), with_part)
    kept = [c for c in docs.columns if c not in ("copy", "shuffle_key")]
    repeated = joined.select(*kept, F.posexplode(F.array_repeat(F.lit(0), copies)).alias("__at", "__zero"))
    mixed = repeated.select(*kept, (F.col("__at") + 1).alias("copy"))
    mixed = mixed.withColumn("shuffle_key", F.xxhash64("doc_id", "copy", F.lit(seed + 1)))
    return mixed.repartition("shuffle_key").sortWithinPartitions("shuffle_key")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents, repeated so that each source has a share by the square root of its size."""
    return mix_sources(read_table(spark, base, "documents"))
