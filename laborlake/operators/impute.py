"""Salary medians and median imputation.

Medians are grouped aggregates joined back to the rows, never windows. Exact
medians first count rows per (group, value), a shuffle keyed by the value
as well, then take weighted percentiles of that frequency table, so a hot
title holding a third of all postings is spread over many tasks and its
final step is bounded by its distinct salaries. The overall median is a
one-row aggregate attached as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.money import exact_median, grouped_medians

SALARY_COLUMNS = ("salary_min", "salary_max")

# Rank accuracy of approximate medians: rank error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def _median(c: Column, approx: bool) -> Column:
    if approx:
        return F.percentile_approx(c.cast("double"), F.lit(0.5), F.lit(APPROX_ACCURACY))
    return exact_median(c)


def overall_medians(
    staged: DataFrame, cols: Sequence[str] = SALARY_COLUMNS, approx: bool = False
) -> DataFrame:
    """One row: the median of each column over all non-null values (``median_<suffix>``)."""
    if not approx:
        return grouped_medians(staged, [], {c: _median_name(c) for c in cols})
    return staged.agg(*[_median(F.col(c), approx).alias(_median_name(c)) for c in cols])


def group_medians(
    staged: DataFrame,
    by: Sequence[str],
    cols: Sequence[str] = SALARY_COLUMNS,
    approx: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Per group of ``by``: the median of each column's non-null values (null
    for an all-null group), and optionally the group's row count."""
    if not approx:
        return grouped_medians(staged, list(by), {c: _median_name(c) for c in cols}, count_as)
    aggs = [_median(F.col(c), approx).alias(_median_name(c)) for c in cols]
    if count_as:
        aggs = [F.count(F.lit(1)).alias(count_as)] + aggs
    return staged.groupBy(*by).agg(*aggs)


def _median_name(c: str) -> str:
    return "median_" + c.removeprefix("salary_")


def impute_by_levels(
    staged: DataFrame,
    levels: Sequence[Sequence[str]],
    cols: Sequence[str] = SALARY_COLUMNS,
    overall: bool = True,
    fallback: float | None = 0.0,
    approx: bool = False,
    level_names: Sequence[str] | None = None,
    medians_from: DataFrame | None = None,
) -> DataFrame:
    """Fill each missing value from the first median that exists.

    ``levels`` are grouping key lists tried in order (for instance
    [["title", "city", "state", "country"], ["title"]]); then, if
    ``overall``, the median of all rows; then ``fallback`` (None for no
    fallback). Each column is imputed on its own and observed values never
    change. Output columns are doubles. With ``level_names`` a string column
    ``level_<suffix>`` per column names the level used: 'own', one name per
    level, 'overall' or 'zero'. ``medians_from`` computes the medians from
    another frame (default: ``staged`` itself). Grouping keys match null-safely
    nowhere: a null key matches no group, as in an SQL equi-join.
    """
    source = staged if medians_from is None else medians_from
    out = staged
    for i, by in enumerate(levels):
        stats = group_medians(source, by, cols, approx)
        renamed = stats.select(
            *by, *[F.col(_median_name(c)).alias(f"__l{i}_{c}") for c in cols]
        )
        out = out.join(renamed, list(by), "left")
    if overall:
        # One-row medians attached as scalar subqueries, evaluated once.
        total = overall_medians(source, cols, approx).select(F.struct(*[_median_name(c) for c in cols])).scalar()
        out = out.withColumns({f"__all_{c}": total[_median_name(c)] for c in cols})
    fills = {}
    levels_used = {}
    for c in cols:
        candidates = [F.col(c).cast("double")] + [F.col(f"__l{i}_{c}") for i in range(len(levels))]
        names = ["own"] + list(level_names or [f"level{i}" for i in range(len(levels))])
        if overall:
            candidates.append(F.col(f"__all_{c}"))
            names.append("overall")
        if fallback is not None:
            candidates.append(F.lit(float(fallback)))
            names.append("zero")
        fills[c] = F.coalesce(*candidates)
        chosen = F.lit(None).cast("string")
        for cand, name in reversed(list(zip(candidates, names))):
            chosen = F.when(cand.isNotNull(), F.lit(name)).otherwise(chosen)
        levels_used["level_" + c.removeprefix("salary_")] = chosen
    if level_names is not None:
        fills.update(levels_used)
    # One projection: the level columns see the values before filling.
    out = out.withColumns(fills)
    helper = [c for c in out.columns if c.startswith("__")]
    return out.drop(*helper)


def impute_salaries(staged: DataFrame, approx: bool = False) -> DataFrame:
    """Own value, else trimmed-title median, else overall median, else 0.0."""
    return impute_by_levels(staged, [["title"]], approx=approx)


def impute_title_only(staged: DataFrame) -> DataFrame:
    """Own value, else trimmed-title median, else null: no further fallback."""
    return impute_by_levels(staged, [["title"]], overall=False, fallback=None)


def impute_title_location(staged: DataFrame) -> DataFrame:
    """Own value, else the (title, city, state, country) median, else title,
    else overall, else 0.0, naming the level used in level_min and level_max."""
    return impute_by_levels(
        staged,
        [["title", "city", "state", "country"], ["title"]],
        level_names=["title_location", "title"],
    )
