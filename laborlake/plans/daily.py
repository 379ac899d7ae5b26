"""Daily runs of the flow on the state that the last run left.

A run takes the landing files of one day that no run has applied, gates, loads and tags
them in order, and then rebuilds the marts once. Days that are caught up together share the
passes over the data; each has its own record and marts, as if run alone. Marts are published by the run's record,
which is written last: until then, and after a run that failed, the record before it still
names the marts that passed their tests.
"""

from __future__ import annotations

import json
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators import tagging
from laborlake.plans.flow import FILE, LandingFlow, feed_files, read_text, write_text
from laborlake.plans.marts_publish import read_marts
from laborlake.session import new_run_dir
from laborlake.sources import tables
from laborlake.sources.output import list_files

RUN_COLUMNS = (
    "run_date date, new_files bigint, loaded_files bigint, stored_postings bigint, stored_pairs bigint, "
    "marts_built boolean, published_postings bigint"
)


class DailyRuns:
    """The stored tables, published marts and records of all runs in ``root``, starting from the tables of ``base``."""

    def __init__(self, spark: SparkSession, base: str, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        terms = tagging.dictionary_spellings(tables.skill_terms(spark, base))
        stored = (f"{base}/posting_store.parquet", f"{base}/job_skill_store.parquet")
        self.flow = LandingFlow(spark, f"{self.root}/state", *stored, terms, build_marts=False)

    def records(self) -> list[dict]:
        """The records of all finished runs, by day."""
        return [json.loads(read_text(self.spark, path)) for path in list_files(self.spark, f"{self.root}/runs", ".json")]

    def run(self, day: date, feed: DataFrame) -> dict:
        """Run one day on the lines of ``feed`` that landed on it; a finished day changes nothing."""
        lines = feed.where(F.to_date("landed_at") == F.lit(day))
        self.run_days({day: feed_files(lines)}, lines)
        return next(record for record in self.records() if record["run_date"] == str(day))

    def run_days(self, days: dict[date, list[tuple[str, object]]], feed: DataFrame) -> None:
        """Run several days, given with their files and arrival times in order; finished days change nothing.

        A run that died is done again: files that it has applied are not applied a second time.
        A day before one that is finished is refused, since its files would replace newer ones.
        """
        records = self.records()
        finished = {record["run_date"] for record in records}
        todo = sorted((day, files) for day, files in days.items() if str(day) not in finished)
        if not todo:
            return
        if records and records[-1]["run_date"] > str(todo[0][0]):
            raise ValueError(f"{todo[0][0]} is before the last run, {records[-1]['run_date']}")

        outcomes = self.flow.committed_outcomes()
        applied = {outcome[FILE] for outcome in outcomes}
        new = [(name, landed_at) for _, files in todo for name, landed_at in files if name not in applied]
        if new:
            lines = feed.where(F.col(FILE).isin([name for name, _ in new]))
            outcomes += self.flow.apply_all(len(outcomes), lines, new)

        steps = {outcome[FILE]: step for step, outcome in enumerate(outcomes)}
        first = min((steps[name] for _, files in todo for name, _ in files), default=len(outcomes))
        ends, loaded, end = {}, {}, first - 1
        for day, files in todo:
            end = ends[day] = max([end, *(steps[name] for name, _ in files)])
            loaded[day] = sum(outcomes[steps[name]]["loaded"] for name, _ in files)
        sizes = self.flow.sizes_after(first, list(ends.values()))
        castable = set(self.flow.castable_steps(self.flow.state_before(first), self.flow.wrote_since(first), list(ends.values())))
        folders = {day: f"{self.root}/marts/{day}-{uuid.uuid4().hex[:8]}" for day, _ in todo if loaded[day] and ends[day] in castable}
        states = {folder: self.flow.state_before(ends[day] + 1) for day, folder in folders.items()}
        built = {folder for folder, passed in zip(states, self.flow.publish_states(states)) if passed}

        last = records[-1] if records else {"marts": None, "published_postings": None}
        for day, files in todo:
            folder = folders.get(day)
            is_built = folder in built
            last = {
                "run_date": str(day),
                "new_files": len(files),
                "loaded_files": loaded[day],
                "stored_postings": sizes[ends[day]][0],
                "stored_pairs": sizes[ends[day]][1],
                "marts_built": is_built,
                "published_postings": read_marts(self.spark, folder)["fct_jobs"].count() if is_built else last["published_postings"],
                "marts": folder if is_built else last["marts"],
            }
            write_text(self.spark, f"{self.root}/runs/{day}.json", json.dumps(last))

    def marts(self) -> dict[str, DataFrame] | None:
        """The marts published last; None before the first."""
        records = self.records()
        return read_marts(self.spark, records[-1]["marts"]) if records and records[-1]["marts"] else None


def run_all_days(spark: SparkSession, base: str, root: str | None = None) -> DailyRuns:
    """Run every day on which files of ``posting_feed`` landed, after those that ``root`` has."""
    runs = DailyRuns(spark, base, root or new_run_dir(spark, "daily_runs"))
    feed = tables.posting_feed(spark, base)
    days: dict[date, list] = {}
    for name, landed_at in feed_files(feed):
        days.setdefault(landed_at.date(), []).append((name, landed_at))
    runs.run_days(days, feed)
    return runs


def daily_runs(spark: SparkSession, base: str) -> DataFrame:
    """One row for each day's run: its files, the stored tables after it, and the marts then published."""
    names = [column.split()[0] for column in RUN_COLUMNS.split(", ")]
    rows = [(date.fromisoformat(r["run_date"]), *[r[n] for n in names[1:]]) for r in run_all_days(spark, base).records()]
    return spark.createDataFrame(rows, RUN_COLUMNS)
