"""Jobs on the labour market over time and by selection, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlake.operators import landing as load_rules
from laborlake.operators import market, quality
from laborlake.plans import landing, star
from laborlake.schema import POSTING_COLUMNS
from laborlake.sources import tables


def skill_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Which skills employers ask for together, and how much more often than chance."""
    return market.skill_cooccurrence(star.built_marts(spark, base))


def live_postings_daily(spark: SparkSession, base: str) -> DataFrame:
    """Openings live on each day, by country and work type."""
    return market.live_postings_daily(star.staged_postings(spark, base))


def filtered_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's filtered panels, computed for every selection at once."""
    return market.filtered_dashboard(star.job_details(spark, base))


def posting_history(spark: SparkSession, base: str) -> DataFrame:
    """All versions of each posting, from the stored table and the files that pass the gate and load."""
    gate = quality.gate_verdicts(quality.quality_report(landing.profiled_feed(spark, base)))
    return market.posting_history(
        load_rules.blanks_as_null(tables.posting_store(spark, base)),
        landing.loadable_lines(spark, base),
        landing.loadable_files(spark, base, gate),
    )


# ================================================================ reference SQL

SKILL_COOCCURRENCE_SQL = f"""
WITH {star.MARTS_CTE},
p AS (SELECT DISTINCT job_id, skill_name FROM job_skill_pairs),
s AS (SELECT skill_name, count(*) AS n FROM p GROUP BY skill_name),
b AS (SELECT x.skill_name AS skill_a, y.skill_name AS skill_b, count(*) AS postings_both
      FROM p x JOIN p y ON x.job_id = y.job_id AND x.skill_name < y.skill_name GROUP BY ALL)
SELECT skill_a, skill_b, postings_both, postings_both / sa.n AS share_of_a, postings_both / sb.n AS share_of_b,
       postings_both * (SELECT count(*) FROM fct_jobs) / (sa.n * sb.n) AS lift
FROM b JOIN s sa ON skill_a = sa.skill_name JOIN s sb ON skill_b = sb.skill_name
"""

LIVE_POSTINGS_DAILY_SQL = f"""
WITH stg AS ({star.STAGE_POSTINGS_SQL}),
days AS (SELECT CAST(unnest(generate_series(min(posted_date), max(posted_date), INTERVAL 1 DAY)) AS DATE) AS day FROM stg)
SELECT day, country, work_type, count(*) AS live_postings,
       count(*) FILTER (WHERE day = posted_date) AS new_postings,
       count(*) FILTER (WHERE day = posted_date + {market.LIVE_DAYS}) AS expiring_postings
FROM days JOIN stg ON day BETWEEN posted_date AND posted_date + {market.LIVE_DAYS}
GROUP BY day, country, work_type
"""

FILTERED_DASHBOARD_SQL = f"""
WITH {star.MARTS_CTE},
s AS (SELECT DISTINCT c AS country_filter, w AS work_type_filter
      FROM (SELECT unnest([NULL, country]) AS c, work_type FROM job_details) t, unnest([NULL, t.work_type]) u(w)),
d AS (SELECT s.*, j.*, CAST(round(salary_midpoint * 10000) AS BIGINT) AS u FROM s JOIN job_details j
      ON (country_filter IS NULL OR country = country_filter) AND (work_type_filter IS NULL OR work_type = work_type_filter)),
q AS (SELECT country_filter, work_type_filter, job_title, work_type, count(*) AS postings, list(u) AS us,
             quantile_cont(u, 0.25) AS q1, quantile_cont(u, 0.5) AS med, quantile_cont(u, 0.75) AS q3
      FROM d GROUP BY ALL),
f AS (SELECT *, list_filter(us, lambda x: x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS inside FROM q),
w AS (SELECT country_filter, work_type_filter, work_type, count(*) AS postings
      FROM d WHERE work_type IS NOT NULL GROUP BY ALL),
l AS (SELECT country_filter, work_type_filter, city, country, count(*) AS postings
      FROM d GROUP BY country_filter, work_type_filter, city, country
      QUALIFY row_number() OVER (PARTITION BY country_filter, work_type_filter
                                 ORDER BY count(*) DESC, city, country) <= {market.TOP_LOCATIONS})
SELECT country_filter, work_type_filter, 'salary' AS panel, job_title, work_type, NULL AS city, NULL AS country, postings,
       NULL AS share, q1 / 10000.0 AS q1, med / 10000.0 AS median, q3 / 10000.0 AS q3,
       list_min(inside) / 10000.0 AS lower_whisker, list_max(inside) / 10000.0 AS upper_whisker,
       postings - len(inside) AS outliers FROM f
UNION ALL
SELECT country_filter, work_type_filter, 'work_type', NULL, work_type, NULL, NULL, postings,
       postings / sum(postings) OVER (PARTITION BY country_filter, work_type_filter),
       NULL, NULL, NULL, NULL, NULL, NULL FROM w
UNION ALL
SELECT country_filter, work_type_filter, 'location', NULL, NULL, city, country, postings,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM l
"""

_TEXTS = [c for c in POSTING_COLUMNS if c != "job_id"]
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in sorted(_TEXTS))

POSTING_HISTORY_SQL = f"""
WITH loaded AS (SELECT source_file FROM ({landing.LANDING_CONSTRAINTS_SQL}) WHERE loadable
                INTERSECT SELECT source_file FROM ({landing.QUALITY_GATE_SQL}) WHERE passed),
v AS (SELECT job_id, {", ".join(f"nullif({c}, '') AS {c}" for c in _TEXTS)}, ingested_at AS valid_from, 0 AS step, '' AS source_file
      FROM posting_store
      UNION ALL
      SELECT job_id, {", ".join(f"nullif({c}, '') AS {c}" for c in _TEXTS)}, landed_at, 1, source_file
      FROM posting_feed WHERE source_file IN (SELECT source_file FROM loaded)),
c AS (SELECT *, row_number() OVER w AS delivery, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
      FROM v WINDOW w AS (PARTITION BY job_id ORDER BY step, valid_from, source_file))
SELECT job_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       CASE WHEN delivery = 1 THEN CAST([] AS VARCHAR[]) ELSE changed END AS changed_columns, {", ".join(_TEXTS)}
FROM c WHERE delivery = 1 OR len(changed) > 0 WINDOW w AS (PARTITION BY job_id ORDER BY delivery)
"""
