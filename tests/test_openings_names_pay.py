"""Openings, name variants and pay prediction on small made-up postings."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from laborlake.operators import names, openings, pay
from laborlake.operators.components import linked_groups

ADS = "job_id string, board string, job_description string"


def test_groups_along_a_long_chain(spark):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(200)] + [("x", "y"), ("z", "y"), ("x", "x")]
    groups = {r.node: r.first for r in linked_groups(spark.createDataFrame(links, "a string, b string")).select("node", "first").collect()}
    assert groups == {f"{i:03}": "000" for i in range(201)} | dict.fromkeys("xyz", "x")
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_openings_match_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"word{i}" for i in range(400)]
    texts = [None, "", "only four words here", "Only four words here"]
    for _ in range(20):
        original = rng.choices(vocabulary, k=rng.randint(20, 80))
        for _ in range(rng.randint(1, 25)):
            copy = list(original)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", ", ", "\n- "]).join(copy).upper())
    ads = [(f"job-{i}", rng.choice("abc"), text) for i, text in enumerate(texts)]
    plain = ["".join(c if c.isalnum() else " " for c in (text or "").lower()).split() for text in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in plain]
    group = {job_id: job_id for job_id, *_ in ads}
    linked = 0
    for a, b in itertools.combinations(range(len(ads)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            linked += 1
            old, new = sorted((group[ads[a][0]], group[ads[b][0]]), reverse=True)
            group = {job_id: new if first == old else first for job_id, first in group.items()}
    assert linked > 200 and len(set(group.values())) > 20
    rows = openings.unique_openings(spark.createDataFrame(ads, ADS)).collect()
    board = {job_id: b for job_id, b, _ in ads}
    members = {first: [j for j in group if group[j] == first] for first in group.values()}
    expected = {(j, board[j], first, len(members[first]), len({board[m] for m in members[first]})) for j, first in group.items()}
    assert {tuple(r) for r in rows} == expected and len(rows) == len(ads)
    assert openings.unique_openings(spark.createDataFrame([], ADS)).count() == 0


def test_stock_phrases_cause_few_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    phrases = [[f"w{p}x{i}" for i in range(30)] for p in range(30)]
    ads = [(f"{i:03}", "a", " ".join(sum(rng.sample(phrases, 3), []))) for i in range(300)]
    sets = {key: {tuple(w[i : i + 5]) for i in range(len(w) - 4)} for key, w in ((key, text.split()) for key, _, text in ads)}
    similar = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    compared, compare = [], openings._similar

    def counted(pairs, *others):
        compared.append(pairs.distinct().count())
        return compare(pairs, *others)

    monkeypatch.setattr(openings, "_similar", counted)
    found = {r.job_id: r.group for r in openings.similar_text_groups(spark.createDataFrame(ads, ADS), "job_id", "job_description").collect()}
    expected = {r.node: r.first for r in linked_groups(spark.createDataFrame(similar, "a string, b string")).collect()}
    assert similar and found == {key: expected.get(key, key) for key in sets}
    assert sum(compared) <= 2 * len(similar)


def test_grouping_stores_little_of_each_text(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(openings, "new_run_dir", lambda *_: str(tmp_path / "run"))
    rng = random.Random(3)
    ads = [(f"{i:03}", "a", " ".join(f"w{rng.randrange(10**6)}" for _ in range(2000))) for i in range(100)]
    groups = openings.similar_text_groups(spark.createDataFrame(ads, ADS), "job_id", "job_description").collect()
    assert all(r.group == r.job_id for r in groups) and len(groups) == 100
    # One copy of all shingles takes more than this.
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 8 * 100 * 1990


def test_variants_share_one_name(spark):
    spellings = ["ACME  Ltd", "acme ltd", "acme ltd", "Acme Ltd.", " Acme\tLtd", "Émile", "Emile", None]
    rows = spark.createDataFrame([(s,) for s in spellings], "city string")
    variants = names.name_variants(rows, ["city"])
    found = {r.spelling: (r.postings, r.canonical_name, r.variants) for r in variants.collect()}
    acme = "acme ltd"
    assert found == {
        "ACME  Ltd": (1, acme, 3),
        acme: (2, acme, 3),
        " Acme\tLtd": (1, acme, 3),
        "Acme Ltd.": (1, "Acme Ltd.", 1),
        "Émile": (1, "Émile", 1),
        "Emile": (1, "Emile", 1),
    }
    once = names.with_canonical_names(rows, variants, ["city"])
    assert sorted(r.city or "" for r in once.collect()) == ["", "Acme Ltd.", "Emile", acme, acme, acme, acme, "Émile"]
    assert once.exceptAll(names.with_canonical_names(once, variants, ["city"])).count() == 0


@pytest.fixture(scope="module")
def postings(spark):
    """Made-up postings whose pay follows from title, place and one skill."""
    rng = random.Random(2)
    rows, skills = [], []
    for i in range(400):
        title, city = rng.choice(["clerk", "chief", "driver"]), rng.choice(["Oslo", "Rome"])
        middle = {"clerk": 30_000, "chief": 90_000, "driver": 40_000}[title] * (2 if city == "Oslo" else 1) * (1.5 if i % 2 else 1)
        middle *= rng.uniform(0.95, 1.05)
        paid = i % 7 > 0
        rows.append((str(i), title, "c", city, "s", "x", "Remote", "EUR", middle * 0.9 if paid else None, middle * 1.1))
        if i % 2:
            skills.append((str(i), "SQL"))
    columns = "job_id string, title string, company_name string, city string, state string, country string, work_type string, currency string, salary_min double, salary_max double"
    return spark.createDataFrame(rows, columns), spark.createDataFrame(skills, "job_id string, skill_name string")


def test_predictions_beat_title_medians(postings):
    staged, skills = postings
    rows = pay.predict_pay(staged, skills).join(staged.select("job_id", "title"), "job_id").collect()
    assert len(rows) == 400 and all(r.predicted_midpoint > 0 for r in rows)
    known = [r for r in rows if r.observed_midpoint]
    medians = {t: statistics.median(r.observed_midpoint for r in known if r.title == t) for t in ("clerk", "chief", "driver")}
    wrong = statistics.mean(abs(r.predicted_midpoint / r.observed_midpoint - 1) for r in known)
    assert wrong < 0.1 < statistics.mean(abs(medians[r.title] / r.observed_midpoint - 1) for r in known)


def test_own_pay_teaches_nothing(postings):
    staged, skills = postings
    changed = staged.withColumns({c: F.when(F.col("job_id") == "8", 1_000_000.0).otherwise(F.col(c)) for c in ("salary_min", "salary_max")})
    first, second = (pay.predict_pay(rows, skills).where("job_id = '8'").first() for rows in (staged, changed))
    assert first.predicted_midpoint == pytest.approx(second.predicted_midpoint) and second.observed_midpoint == 1_000_000
    nothing = staged.withColumn("salary_min", F.lit(None).cast("double"))
    assert {r.predicted_midpoint for r in pay.predict_pay(nothing, skills).collect()} == {1.0}
