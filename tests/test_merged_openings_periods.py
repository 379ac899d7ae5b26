"""Merged openings and period numbers, against plain Python on rows made up for these tests."""

import random
import statistics
from datetime import date, datetime, timedelta

from laborlake.operators import openings, summaries
from laborlake.schema import POSTING_COLUMNS

ADS = ", ".join(f"{c} string" for c in POSTING_COLUMNS) + ", board string, landed_at timestamp_ntz"
TEXT = "We look for a clerk who knows SQL and can write letters in two languages every day"


def ad(job_id, day, **values):
    row = dict.fromkeys(POSTING_COLUMNS) | {"job_id": job_id, "job_description": TEXT} | values
    return (*[row[c] for c in POSTING_COLUMNS], job_id[0], datetime(2026, 3, day))


def test_parts_come_from_the_newest_ad_that_has_them(spark):
    rows = [
        ad("a-1", 1, title="Clerk", city="Rome", state="Lazio", salary_max="9", currency="EUR"),
        ad("b-1", 3, title="\u00a0", city=" ", state="Oslo", salary_min="", currency="USD", work_type="Remote"),
        ad("c-1", 3, title="", company_name="Late", work_type="Hybrid"),
        ad("d-1", 2, title=" Old ", job_description="Alone"),
    ]
    ads = spark.createDataFrame(rows, ADS)
    skills = spark.createDataFrame([("a-1", "SQL"), ("c-1", "SQL"), ("c-1", "Excel")], "job_id string, skill_name string")
    found = {r.opening_id: r for r in openings.merged_openings(ads, openings.unique_openings(ads), skills).collect()}
    assert found.keys() == {"a-1", "d-1"}
    one = found["a-1"]
    assert (one.title, one.company_name, one.work_type) == ("Clerk", "Late", "Remote")
    assert (one.city, one.state, one.country) == ("Rome", "Lazio", None)
    assert (one.salary_min, one.salary_max, one.currency) == (None, "9", "EUR")
    # No ad has a posting date, so it is that of the newest one.
    assert (one.posted_date, one.skills, one.ads, one.boards) == (None, ["Excel", "SQL"], 3, 3)
    assert (found["d-1"].title, found["d-1"].job_description, found["d-1"].skills, found["d-1"].ads) == (" Old ", "Alone", [], 1)


def test_period_numbers_are_close_to_exact_ones(spark):
    rng = random.Random(4)
    start, rows = datetime(2026, 1, 1, 23), []
    for at in (0, 0, 3, 9, 50):
        for _ in range(1500):
            low = rng.choice([None, float(rng.randrange(1000))])
            name = f"file{at}-{len(rows) // 1500}"
            rows.append((f"j{rng.randrange(3000)}", f"c{rng.randrange(40)}", low, 1000.0, name, start + timedelta(days=at)))
    columns = "job_id string, company_name string, salary_min double, salary_max double, source_file string, landed_at timestamp_ntz"
    lines = spark.createDataFrame(rows, columns)
    found = summaries.period_kpis(summaries.file_summaries(lines)).collect()
    assert len(found) == 51 * 3
    for r in found:
        own = [x for x in rows if r.day - timedelta(days=r.window_days) < x[5].date() <= r.day]
        middles = [(x[2] + x[3]) / 2 for x in own if x[2] is not None]
        assert r.lines == len(own)
        for value, exact in ((r.postings, len({x[0] for x in own})), (r.companies, len({x[1] for x in own}))):
            assert abs(value - exact) <= max(1, 0.05 * exact)
        if middles:
            below, upto = sum(x < r.median_midpoint for x in middles), sum(x <= r.median_midpoint for x in middles)
            assert upto > below and below + 1 - len(middles) / 2 <= 0.02 * len(middles) + 1 and len(middles) / 2 - upto <= 0.02 * len(middles) + 1
        else:
            assert r.median_midpoint is None
    assert statistics.mean(r.lines for r in found if r.day == date(2026, 1, 20) and r.window_days == 7) == 0
    assert summaries.period_kpis(summaries.file_summaries(lines.limit(0))).count() == 0
