"""Marts can be published with the violations that their tests found."""

from laborlake.plans import marts_publish


def test_violations_are_reported_beside_the_marts(spark, tmp_path):
    # Made-up postings in two places whose names joined by '-' are equal.
    columns = "job_id string, title string, company_name string, city string, state string, country string, work_type string, currency string"
    columns += ", salary_min decimal(12,2), salary_max decimal(12,2), posted_date date"
    rows = [(i, "t", "c", *place, "u", "Remote", "USD", None, None, None) for i, place in (("a", ("x-y", "z")), ("b", ("x", "y-z")))]
    tags = spark.createDataFrame([("a", "SQL")], "job_id string, skill_name string")
    folder = str(tmp_path / "marts")
    marts_publish.publish_marts(marts_publish.models_of(spark.createDataFrame(rows, columns), tags), folder, must_pass=False)
    assert marts_publish.read_marts(spark, folder)["fct_jobs"].count() == 2
    found = spark.read.parquet(f"{folder}/model_tests").where("violations > 0").collect()
    assert [(r.model, r.column_name, r.test, r.violations) for r in found] == [("dim_locations", "location_key", "unique", 1)]
