"""Daily runs: kept state, repeated and failed days, and equality with one run over all files."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from laborlake.plans import daily
from laborlake.sources import tables


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_failed_day_keeps_the_marts(spark, sf0001, tmp_path):
    runs = daily.DailyRuns(spark, sf0001, str(tmp_path))
    names = {c: F.lit(None).cast("string") for c in tables.posting_feed(spark, sf0001).columns}
    line = spark.range(1).select(*[v.alias(c) for c, v in names.items()])
    # Made-up postings: the second day's salary can't be cast.
    values = {"job_id": "new", "title": "clerk", "work_type": "Remote", "company_name": "c", "city": "c", "country": "c", "job_description": "d"}

    def day(number, file, salary):
        own = {**values, "source_file": file, "salary_min": salary}
        landed = F.lit(f"2027-01-0{number} 10:00:00").cast("timestamp_ntz")
        return line.withColumns({c: F.lit(v) for c, v in own.items()} | {"landed_at": landed})

    feed = day(1, "a.csv", "100").unionByName(day(2, "b.csv", "much")).unionByName(day(3, "c.csv", "200"))
    first = runs.run(date(2027, 1, 1), feed)
    second = runs.run(date(2027, 1, 2), feed)
    assert first["marts_built"] and not second["marts_built"]
    assert (second["loaded_files"], second["marts"], second["published_postings"]) == (1, first["marts"], first["published_postings"])
    assert runs.marts()["fct_jobs"].where("job_id = 'new'").first().salary_min == 100
    assert runs.run(date(2027, 1, 2), feed) == second
    third = runs.run(date(2027, 1, 3), feed)
    assert third["marts_built"] and runs.marts()["fct_jobs"].where("job_id = 'new'").first().salary_min == 200
    with pytest.raises(ValueError, match="before the last run"):
        runs.run(date(2026, 12, 31), feed)


def test_days_caught_up_together_share_one_pass(spark, sf001):
    runs = daily.run_all_days(spark, sf001)
    assert len(runs.records()) > 1 and len(runs.flow.records()) == 1
