"""The labour market over time and by selection: live openings, skills asked for together,
dashboard panels of every selection, and the versions of each posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.functions.money import frequency_table
from laborlake.operators.analytics import Marts, box_stats, job_skill_pairs
from laborlake.schema import POSTING_COLUMNS

LIVE_DAYS = 120
TOP_LOCATIONS = 15
FILTERS = ("country_filter", "work_type_filter")


def skill_cooccurrence(marts: Marts) -> DataFrame:
    """Pairs of skills that a posting has both of, with the shares of each skill's postings and the lift.

    A posting holds each skill of the dictionary once at most, which bounds the
    pairs it gives; they are counted before the shuffle.
    """
    pairs = job_skill_pairs(marts).select("job_id", "skill_name").distinct()
    postings = marts["fct_jobs"].agg(F.count(F.lit(1))).scalar()
    per_skill = pairs.groupBy("skill_name").agg(F.count(F.lit(1)).cast("double").alias("n"))
    a = pairs.withColumnRenamed("skill_name", "skill_a")
    b = pairs.withColumnRenamed("skill_name", "skill_b")
    both = (
        a.join(b, "job_id")
        .where(F.col("skill_a") < F.col("skill_b"))
        .groupBy("skill_a", "skill_b")
        .agg(F.count(F.lit(1)).alias("postings_both"))
    )
    return (
        both.join(per_skill.toDF("skill_a", "n_a"), "skill_a")
        .join(per_skill.toDF("skill_b", "n_b"), "skill_b")
        .select(
            "skill_a",
            "skill_b",
            "postings_both",
            (F.col("postings_both") / F.col("n_a")).alias("share_of_a"),
            (F.col("postings_both") / F.col("n_b")).alias("share_of_b"),
            (F.col("postings_both").cast("double") * postings / (F.col("n_a") * F.col("n_b"))).alias("lift"),
        )
    )


def live_postings_daily(staged: DataFrame, live_days: int = LIVE_DAYS) -> DataFrame:
    """Openings live, new and expiring per day, country and work type.

    A posting is live from its posted_date to ``live_days`` days later; days after
    the newest posted_date are left out. Postings are counted per posting date
    first, so only those counts are repeated for each live day.
    """
    newest = staged.agg(F.max("posted_date")).scalar()
    posted = (
        staged.where(F.col("posted_date").isNotNull())
        .groupBy("posted_date", "country", "work_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    age = F.explode(F.sequence(F.lit(0), F.lit(live_days))).alias("age")
    live = posted.select("*", age).withColumn("day", F.date_add("posted_date", F.col("age")))
    return (
        live.where(F.col("day") <= newest)
        .groupBy("day", "country", "work_type")
        .agg(
            F.sum("n").alias("live_postings"),
            F.sum(F.when(F.col("age") == 0, F.col("n")).otherwise(0)).alias("new_postings"),
            F.sum(F.when(F.col("age") == live_days, F.col("n")).otherwise(0)).alias("expiring_postings"),
        )
    )


def _per_selection(counts: DataFrame) -> DataFrame:
    # Each row once for every selection that it matches; a null filter matches all rows.
    none = F.lit(None).cast("string")
    country, work_type = F.col("country"), F.col("work_type")

    def selection(c, w):
        return F.struct(c.alias(FILTERS[0]), w.alias(FILTERS[1]))

    matching = F.array_compact(
        F.array(
            selection(none, none),
            F.when(country.isNotNull(), selection(country, none)),
            F.when(work_type.isNotNull(), selection(none, work_type)),
            F.when(country.isNotNull() & work_type.isNotNull(), selection(country, work_type)),
        )
    )
    return counts.select("*", F.inline(matching))


def filtered_dashboard(details: DataFrame, k: int = TOP_LOCATIONS) -> DataFrame:
    """Salary, work-type and location panels of every selection of a country and a work type.

    Postings are counted per value before they are repeated for the selections
    they match, so the repeated rows are counts, not postings.
    """
    pay = _per_selection(frequency_table(details, ["job_title", "country", "work_type"], "salary_midpoint"))
    keys = [*FILTERS, "job_title", "work_type"]
    salary = (
        box_stats(pay.groupBy(*keys, "__u").agg(F.sum("__c").alias("__c")), keys)
        .withColumnRenamed("n", "postings")
        .withColumn("panel", F.lit("salary"))
    )

    places = _per_selection(
        details.groupBy("city", "country", "work_type").agg(F.count(F.lit(1)).alias("n"))
    )
    work_types = (
        places.where(F.col("work_type").isNotNull())
        .groupBy(*FILTERS, "work_type")
        .agg(F.sum("n").alias("postings"))
        .withColumn("share", F.col("postings") / F.sum("postings").over(Window.partitionBy(*FILTERS)))
        .withColumn("panel", F.lit("work_type"))
    )
    most_first = Window.partitionBy(*FILTERS).orderBy(F.desc("postings"), "city", "country")
    locations = (
        places.groupBy(*FILTERS, "city", "country")
        .agg(F.sum("n").alias("postings"))
        .withColumn("place", F.row_number().over(most_first))
        .where(F.col("place") <= k)
        .withColumn("panel", F.lit("location"))
    )
    return (
        salary.unionByName(work_types, allowMissingColumns=True)
        .unionByName(locations, allowMissingColumns=True)
        .select(
            *FILTERS,
            "panel",
            "job_title",
            "work_type",
            "city",
            "country",
            "postings",
            "share",
            "q1",
            "median",
            "q3",
            "lower_whisker",
            "upper_whisker",
            "outliers",
        )
    )


def posting_history(stored: DataFrame, lines: DataFrame, loadable_files: DataFrame) -> DataFrame:
    """Every version of each posting: the stored one, then one for each loaded file that changed a text.

    Both inputs have empty strings as null. A delivery equal to the one before it
    adds no version, so each delivery need only be compared with its predecessor.
    A posting's deliveries are one per file at most.
    """
    applied = lines.join(loadable_files, "source_file", "left_semi")
    deliveries = stored.select(
        *POSTING_COLUMNS, F.col("ingested_at").alias("valid_from"), F.lit(False).alias("delivered"), F.lit("").alias("source_file")
    ).unionByName(
        applied.select(*POSTING_COLUMNS, F.col("landed_at").alias("valid_from"), F.lit(True).alias("delivered"), "source_file")
    )
    arrival = Window.partitionBy("job_id").orderBy("delivered", "valid_from", "source_file")
    texts = [c for c in POSTING_COLUMNS if c != "job_id"]
    before = F.lag(F.struct(*texts)).over(arrival)
    changed = [F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in sorted(texts)]
    return (
        deliveries.withColumn("before", before)
        .withColumn(
            "changed_columns",
            F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changed))),
        )
        .where(F.col("before").isNull() | (F.size("changed_columns") > 0))
        .select(
            "job_id",
            F.row_number().over(arrival).alias("version"),
            "valid_from",
            F.lead("valid_from").over(arrival).alias("valid_to"),
            "changed_columns",
            *texts,
        )
    )
