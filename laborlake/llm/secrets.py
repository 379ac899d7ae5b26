"""Secrets in every version of every file, scanning each content once per rule."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.llm.rows import unused, with_value
from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet
from laborlake.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise ``version`` with every change, so that old contents are scanned again.

    A match counts if the pattern's group ``value`` (0: the whole) has ``least`` characters.
    Every match has one of ``hints``, lower-case texts, in some case; texts without them
    are not searched.
    """

    kind: str
    pattern: str
    least: int
    hints: tuple[str, ...] = ()
    value: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, ASSIGNED, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 20, ("akia",)),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1, ("private key-----",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40, ("eyj",)),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40, ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
)

SPANS = "array<struct<start: int, kind: int, end: int>>"


def _matches(text: Column, lower: Column, rule: Rule, number: int) -> Column:
    """The rule's leftmost non-overlapping matches as (start, kind, end) in code points."""
    # Each find starts where the last one ended: group 1 is what lies between, group 2 the match.
    pattern = F.lit(rf"\G(?s:(.*?))({rule.pattern})")
    gaps, found = (F.regexp_extract_all(text, pattern, F.lit(group)) for group in (1, 2))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value + 2))
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("found"), values.alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        spans = F.when(F.length(part["value"]) >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    empty = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    hinted = reduce(or_, [F.contains(lower, F.lit(hint)) for hint in rule.hints], F.lit(not rule.hints))
    return F.when(hinted & text.rlike(rule.pattern), F.aggregate(parts, start, add, lambda state: state["spans"])).otherwise(empty)


def scan_new_blobs(files: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for contents of ``files`` (blob, text) that some rule hasn't scanned: blob, rules, spans.

    A blob is named by the SHA-256 of its content. ``rules`` lists the rule versions of
    this scan, so blobs without a secret are not scanned again either; ``spans`` has the
    place of each match's rule in ``rules`` as kind.
    """
    blobs = files.groupBy("blob").agg(F.first("text").alias("text"))
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    if ledger is None:
        blobs = blobs.withColumn("unseen", keys)
    else:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        unseen = F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left").withColumn("unseen", unseen).where(F.size("unseen") > 0)
    blobs = with_value(blobs, "lower", F.lower("text"))
    text, lower, none = F.col("text"), F.col("lower"), F.array().cast(SPANS)
    found = [F.when(F.array_contains("unseen", rule.key), _matches(text, lower, rule, n)).otherwise(none) for n, rule in enumerate(rules)]
    by_key = F.transform(F.concat(*found), lambda x: F.struct(F.get(keys, x["kind"]).alias("rule"), x["start"].alias("start"), x["end"].alias("end")))
    return blobs.select("blob", F.col("unseen").alias("rules"), by_key.alias("spans"))


def find_secrets(files: DataFrame, ledger_path: str, rules: tuple[Rule, ...], ledger: DataFrame | None = None) -> DataFrame:
    """``files`` with spans: the secrets in each row's text, as (start, kind, end) by start, then rule order.

    Rows may be any versions of any files: equal texts are one blob, scanned once for
    each rule version that ``ledger``, the rows of earlier runs, doesn't have. What is
    new is written to ``ledger_path``, which must not exist. Places count code points,
    ends are exclusive. A column ``spans`` of ``files`` is replaced. A null text is empty. Repeated rows are all returned.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blob = unused(files, "blob")
    named = files.withColumn(blob, F.unhex(F.sha2(text, 256)))
    new = write_parquet(scan_new_blobs(named.select(F.col(blob).alias("blob"), text.alias("text")), ledger, rules), ledger_path)
    known = new if ledger is None else ledger.unionByName(new)
    kinds = F.array(*[F.lit(rule.key) for rule in rules])
    places = known.select("blob", F.explode("spans").alias("at")).where(F.array_contains(kinds, F.col("at.rule")))
    place = F.struct("at.start", (F.array_position(kinds, F.col("at.rule")) - 1).cast("int").alias("kind"), "at.end")
    found = unused(files, "found")
    places = places.groupBy(F.col("blob").alias(blob)).agg(F.array_sort(F.collect_set(place)).alias(found))
    spans = F.coalesce(found, F.array().cast(SPANS)).alias("spans")
    return named.join(places, blob, "left").select(*[c for c in files.columns if c != "spans"], spans)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    rules = BASE_RULES + MORE_RULES
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_secrets(docs, f"{new_run_dir(spark, 'secrets')}/ledger", rules)
    names = F.array(*[F.lit(rule.kind) for rule in rules])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    base_spans = F.filter("spans", lambda x: x["kind"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[count(n).alias(f"n_{rule.kind}") for n, rule in enumerate(BASE_RULES)],
        F.sha2(listed(base_spans), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
