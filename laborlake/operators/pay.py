"""Pay predicted from everything else that is known about a posting."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.text import WORD_CHAR
from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet

# Each posting is predicted by a model that learned from the other folds.
FOLDS = 5
FEATURES = 1 << 16
PENALTY = 0.003
FACTS = ("currency", "country", "state", "city", "company_name", "work_type", "title")


def observed_midpoint() -> Column:
    """The middle of a posting's two bounds; null if one is missing or the middle is not above zero."""
    middle = (F.col("salary_min") + F.col("salary_max")).cast("double") / 2
    return F.when(middle > 0, middle)


def _facts(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """(job_id, fold, observed, facts): what is known about a posting but for its pay, as texts like ``city=Oslo``."""
    tagged = skills.groupBy("job_id").agg(F.collect_set(F.concat(F.lit("skill="), "skill_name")).alias("skills"))
    words = F.regexp_extract_all(F.lower(F.coalesce("title", F.lit(""))), F.lit(WORD_CHAR + "+"), F.lit(0))
    known = [F.concat(F.lit(f"{c}="), F.lower(F.col(c))) for c in FACTS]
    pay_level = F.concat_ws(" ", F.lit("paid"), F.lower("currency"), F.lower("country"))
    none = F.array().cast("array<string>")
    facts = F.concat(F.array_compact(F.array(*known, pay_level)), F.transform(words, lambda w: F.concat(F.lit("word="), w)), F.coalesce("skills", none))
    rows = postings.join(tagged, "job_id", "left")
    fold = F.pmod(F.xxhash64("job_id"), F.lit(FOLDS)).cast("int")
    return rows.select("job_id", fold.alias("fold"), observed_midpoint().alias("observed"), F.array_distinct(facts).alias("facts"))


def predict_pay(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """(job_id, observed_midpoint, predicted_midpoint) for every staged posting, in its own currency.

    A linear model of the logarithm of pay weighs each fact: place, employer, work type,
    title, its words, currency and tagged skills. Postings are dealt into ``FOLDS`` folds by
    job_id, and each fold is predicted by a model fitted to the others, so a posting's own
    pay never teaches its prediction. Predictions stay within the range of pay that their
    model has seen. Where the other folds hold no pay at all, the prediction is 1.
    """
    facts = write_parquet(_facts(postings, skills), f"{new_run_dir(postings.sparkSession, 'predict_pay')}/facts")
    rows = HashingTF(inputCol="facts", outputCol="features", numFeatures=FEATURES, binary=True).transform(facts)
    rows = rows.withColumn("label", F.log("observed"))
    seen = {r.fold: r for r in rows.where("label is not null").groupBy("fold").agg(F.min("label").alias("low"), F.max("label").alias("high")).collect()}
    parts = []
    for fold in range(FOLDS):
        others = [seen[f] for f in seen if f != fold]
        own = rows.where(F.col("fold") == fold)
        if others:
            model = LinearRegression(regParam=PENALTY, standardization=False, maxIter=60, solver="l-bfgs", loss="squaredError")
            own = model.fit(rows.where((F.col("fold") != fold) & F.col("label").isNotNull())).transform(own)
            log_pay = F.least(F.greatest("prediction", F.lit(min(r.low for r in others))), F.lit(max(r.high for r in others)))
        else:
            log_pay = F.lit(0.0)
        parts.append(own.select("job_id", F.col("observed").alias("observed_midpoint"), F.exp(log_pay).alias("predicted_midpoint")))
    return reduce(DataFrame.unionByName, parts)
