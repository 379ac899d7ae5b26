"""Dashboard and BI-workbook queries over the marts.

Every function takes the dict of mart frames from ``marts.build_all`` and
returns a lazy frame. Joins are plain equi-joins: AQE measures each side
at runtime and broadcasts the small dimensions, and splits skewed
partitions (a hot company or city) when a side is too large to broadcast.
Money aggregates use the exact fixed-point helpers so results do not depend
on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.functions.money import MONEY_SCALE, exact_sum, frequency_table, grouped_medians, mean_rounded

Marts = dict[str, DataFrame]

DETAIL_COLUMNS = (
    "job_id",
    "job_title",
    "company_name",
    "city",
    "state",
    "country",
    "posted_date",
    "salary_min",
    "salary_max",
    "salary_midpoint",
    "currency",
    "work_type",
)

ALL = "All"


def job_details(marts: Marts) -> DataFrame:
    """Fact inner-joined to its company and location rows.

    A location key shared by two triples yields one row per triple.
    """
    fact = marts["fct_jobs"]
    return (
        fact.join(marts["dim_companies"], "company_key", "inner")
        .join(marts["dim_locations"], "location_key", "inner")
        .select(*DETAIL_COLUMNS)
    )


def job_skill_pairs(marts: Marts, with_posted_date: bool = False) -> DataFrame:
    """Skill to bridge to fact, inner joins: one row per bridge row finding both."""
    fact_cols = ["job_key", "job_id", "salary_midpoint"] + (["posted_date"] if with_posted_date else [])
    pairs = (
        marts["dim_skills"]
        .join(marts["bridge_job_skills"], "skill_key", "inner")
        .join(marts["fct_jobs"].select(*fact_cols), "job_key", "inner")
    )
    out = ["skill_name", "skill_category", "job_id", "salary_midpoint"]
    return pairs.select(*out, *(["posted_date"] if with_posted_date else []))


def bi_wide_extract(marts: Marts) -> DataFrame:
    """Posting details with one row per tagged skill, or one row with null skill.

    Four left joins from the fact; salaries repeat on every skill row, so a
    sum over this extract counts a posting once per skill.
    """
    return (
        marts["fct_jobs"]
        .join(marts["dim_companies"], "company_key", "left")
        .join(marts["dim_locations"], "location_key", "left")
        .join(marts["bridge_job_skills"], "job_key", "left")
        .join(marts["dim_skills"], "skill_key", "left")
        .select(*DETAIL_COLUMNS, "skill_name", "skill_category")
    )


def dashboard_kpis(marts: Marts) -> DataFrame:
    """One row: postings, companies, skills, and the mean midpoint above zero
    rounded to cents (null when no midpoint is positive)."""
    companies = marts["dim_companies"].agg(F.count(F.lit(1))).scalar()
    skills = marts["dim_skills"].agg(F.count(F.lit(1))).scalar()
    return marts["fct_jobs"].agg(
        F.count(F.lit(1)).alias("total_jobs"),
        mean_rounded("CASE WHEN salary_midpoint > 0 THEN salary_midpoint END").alias("avg_salary"),
    ).select("total_jobs", companies.alias("total_companies"), skills.alias("total_skills"), "avg_salary")


def demand_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per (skill_name, skill_category): pair count and mean midpoint (zeros included)
    rounded to cents half away from zero."""
    return pairs.groupBy("skill_name", "skill_category").agg(
        F.count(F.lit(1)).alias("job_count"),
        mean_rounded("salary_midpoint").alias("avg_salary"),
    )


def skill_demand(marts: Marts) -> DataFrame:
    """Tagged postings and mean salary midpoint per skill; filters do not apply."""
    return demand_from_pairs(job_skill_pairs(marts))


def skill_ranking(marts: Marts) -> DataFrame:
    """skill_demand ranked by job_count descending, ties by skill_name (code point).

    The ranking window is global, but it runs over the already-aggregated
    per-skill rows, whose number is the number of distinct skills.
    """
    demand = skill_demand(marts)
    order = Window.orderBy(F.desc("job_count"), F.asc("skill_name"))
    return demand.select(
        F.row_number().over(order).cast("int").alias("demand_rank"),
        "skill_name",
        "skill_category",
        "job_count",
        "avg_salary",
    )


def work_type_mix(details: DataFrame) -> DataFrame:
    """Postings per non-null work type and each type's share of them."""
    counts = details.where(F.col("work_type").isNotNull()).groupBy("work_type").agg(
        F.count(F.lit(1)).alias("postings")
    )
    total = Window.partitionBy(F.lit(1))
    return counts.select(
        "work_type",
        "postings",
        (F.col("postings") / F.sum("postings").over(total)).cast("double").alias("share"),
    )


def location_counts(details: DataFrame) -> DataFrame:
    """Postings per exact (city, country); state is not part of the key."""
    return details.groupBy("city", "country").agg(F.count(F.lit(1)).alias("job_count"))


def top_locations(details: DataFrame, k: int = 15) -> DataFrame:
    """The k (city, country) groups with the most postings (a top-k, not a full sort)."""
    return location_counts(details).orderBy(F.desc("job_count"), "city", "country").limit(k)


def salary_box_stats(details: DataFrame) -> DataFrame:
    """Box-plot statistics of salary_midpoint per (job_title, work_type)."""
    keys = ["job_title", "work_type"]
    return box_stats(frequency_table(details, keys, "salary_midpoint"), keys)


def box_stats(freq: DataFrame, keys: list[str]) -> DataFrame:
    """Box-plot statistics per group of a ``frequency_table`` of money values.

    Quartiles are continuous percentiles (rank p*(n-1), linear); whiskers are
    the most extreme values within 1.5 IQR of the box; outliers lie beyond
    the whiskers, which is the same as beyond the 1.5 IQR fences. The table's
    shuffle is keyed by the value too, so a hot group is spread over many
    tasks; a null key is a group of its own. Comparisons run on exact
    fixed-point units.
    """
    unit = float(10**MONEY_SCALE)
    u, c = F.col("__u"), F.col("__c")
    stats = (
        freq.groupBy(*keys)
        .agg(
            F.sum(c).alias("n"),
            F.percentile(u, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), c).alias("q"),
        )
        .select(*keys, "n", F.col("q")[0].alias("q1u"), F.col("q")[1].alias("medu"), F.col("q")[2].alias("q3u"))
        .withColumn("lo", F.col("q1u") - F.lit(1.5) * (F.col("q3u") - F.col("q1u")))
        .withColumn("hi", F.col("q3u") + F.lit(1.5) * (F.col("q3u") - F.col("q1u")))
    ).alias("s")
    f = freq.alias("f")
    cond = [F.col(f"f.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    v, w = F.col("f.__u"), F.col("f.__c")
    return (
        f.join(stats, cond, "inner")
        .groupBy(*[F.col(f"s.{k}").alias(k) for k in keys], "s.n", "s.q1u", "s.medu", "s.q3u")
        .agg(
            F.min(F.when(v >= F.col("s.lo"), v)).alias("lwu"),
            F.max(F.when(v <= F.col("s.hi"), v)).alias("uwu"),
            F.coalesce(F.sum(F.when((v < F.col("s.lo")) | (v > F.col("s.hi")), w)), F.lit(0)).alias("outliers"),
        )
        .select(
            *keys,
            F.col("n").cast("long").alias("n"),
            (F.col("q1u") / unit).alias("q1"),
            (F.col("medu") / unit).alias("median"),
            (F.col("q3u") / unit).alias("q3"),
            (F.col("lwu") / unit).alias("lower_whisker"),
            (F.col("uwu") / unit).alias("upper_whisker"),
            F.col("outliers").cast("long").alias("outliers"),
        )
    )


def filter_options(details: DataFrame) -> DataFrame:
    """Distinct non-null countries, work types and job titles, one row per option value."""
    options = F.array(
        *[
            F.struct(F.lit(name).alias("option"), F.col(name).alias("value"))
            for name in ("country", "work_type", "job_title")
        ]
    )
    return (
        details.select(F.inline(options))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def slice_job_details(
    details: DataFrame, country: str | None = "USA", work_type: str | None = "Remote", job_title: str | None = ALL
) -> DataFrame:
    """Rows whose staged country, work_type and job_title equal the selectors exactly;
    None or 'All' switches a selector off. Repeats are kept."""
    out = details
    for name, chosen in (("country", country), ("work_type", work_type), ("job_title", job_title)):
        if chosen not in (None, ALL):
            out = out.where(F.col(name) == F.lit(chosen))
    return out


def skill_demand_sliced(marts: Marts, country: str | None = "USA", work_type: str | None = "Remote") -> DataFrame:
    """skill_demand restricted to postings in the dashboard slice (a posting counts once)."""
    chosen = slice_job_details(job_details(marts), country, work_type).select("job_id").distinct()
    pairs = job_skill_pairs(marts).join(chosen, "job_id", "left_semi")
    return demand_from_pairs(pairs)


def bi_job_list(wide: DataFrame) -> DataFrame:
    """Every posting id of the wide extract once."""
    return wide.select("job_id").distinct()


def bi_salary_by_title(wide: DataFrame) -> DataFrame:
    """salary_midpoint summed per job_title over the wide extract (once per skill row)."""
    return wide.groupBy("job_title").agg(exact_sum(F.col("salary_midpoint")).alias("salary_midpoint_sum"))


def bi_skill_job_matrix(wide: DataFrame) -> DataFrame:
    """Distinct (skill_name, job_id) incidence, kept long; untagged postings have a null skill."""
    return wide.select("skill_name", "job_id").distinct()


def geo_salary(details: DataFrame) -> DataFrame:
    """Postings and median midpoint per exact (city, state); country is ignored."""
    return grouped_medians(details, ["city", "state"], {"salary_midpoint": "median_midpoint"}, count_as="postings")


def mart_sanity(marts: Marts, work_types: tuple[str, ...] = ("Remote", "Hybrid", "Onsite")) -> DataFrame:
    """One row of mart health checks: bad work types, min above max, zero
    midpoints, untagged postings and bridge rows per posting."""
    fact = marts["fct_jobs"]
    bridge = marts["bridge_job_skills"]
    untagged = fact.join(bridge, "job_key", "left_anti").agg(F.count(F.lit(1))).scalar()
    linked = bridge.join(fact.select("job_key"), "job_key", "left_semi").agg(F.count(F.lit(1))).scalar()
    checks = fact.agg(
        F.count(F.lit(1)).alias("__facts"),
        F.count_if(F.col("work_type").isNull() | ~F.col("work_type").isin(*work_types)).alias("bad_work_types"),
        F.count_if(F.col("salary_min") > F.col("salary_max")).alias("min_above_max"),
        F.count_if(F.col("salary_midpoint") == 0).alias("zero_midpoint"),
    )
    return checks.select(
        "bad_work_types",
        "min_above_max",
        "zero_midpoint",
        untagged.alias("untagged_postings"),
        (linked / F.col("__facts")).cast("double").alias("skills_per_posting"),
    )


def posting_trend_monthly(fact: DataFrame) -> DataFrame:
    """Postings and median midpoint per (month of posted_date, work_type);
    undated postings are left out and a null work_type is its own group."""
    dated = fact.where(F.col("posted_date").isNotNull()).withColumn("month", F.trunc("posted_date", "month"))
    return grouped_medians(dated, ["month", "work_type"], {"salary_midpoint": "median_midpoint"}, count_as="postings")


def skill_trend_monthly(marts: Marts) -> DataFrame:
    """Tagged pairs per (month, skill) and their share of that month's dated postings."""
    pairs = job_skill_pairs(marts, with_posted_date=True).where(F.col("posted_date").isNotNull())
    per_skill = pairs.groupBy(F.trunc("posted_date", "month").alias("month"), "skill_name").agg(
        F.count(F.lit(1)).alias("job_count")
    )
    per_month = (
        marts["fct_jobs"]
        .where(F.col("posted_date").isNotNull())
        .groupBy(F.trunc("posted_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("__postings"))
    )
    return per_skill.join(per_month, "month", "inner").select(
        "month",
        "skill_name",
        "job_count",
        (F.col("job_count") / F.col("__postings")).cast("double").alias("share"),
    )
