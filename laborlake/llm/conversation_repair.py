"""Repair of conversations whose turns are lost, empty, repeated, cut off or given to the wrong speaker.

A good conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. The cheapest edits that make one are found by dynamic programming over
a string with one character for each turn. Going backwards, only the cost vectors at about
sqrt(n) checkpoints are stored. Going forwards, the vectors of one block at a time are
computed again to choose the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Turns whose characters are put together first, so that no group is larger.
PIECE_BITS = 16

_WHITE_SPACE = " \t\n\v\f\r"
_FAULTS = ("none", "blank", "duplicate", "truncated")
_INITIALS = "sua"

# States: at the start, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NEXT_ROLE = ("user", "user", "assistant", "user")
_END = (0, 2 * INSERT, INSERT, 0)


def _last_visible(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(_WHITE_SPACE)), F.lit(1))


def _in_order(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _turn_codes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, at, code): each turn's place in the order, and a character for its role's initial and first fault."""
    placed = _in_order(turns).repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    last, role = _last_visible(F.col("text")), F.col("role")
    initial = F.when(role.startswith("s"), 1).when(role.startswith("u"), 2).when(role.startswith("a"), 3).otherwise(0)
    placed = placed.select(
        "conv_id",
        "turn",
        F.monotonically_increasing_id().alias("at"),
        initial.alias("initial"),
        F.when(last == "", 1).when(last.isin(".", "!", "?"), 0).otherwise(3).alias("fault"),
        F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256).alias("content"),
    )
    placed = write_parquet(placed, f"{new_run_dir(turns.sparkSession, 'conversation_repair')}/turns")
    first = placed.groupBy("conv_id", "content").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_new"))
    fault = F.when((F.col("fault") != 1) & F.col("is_new").isNull(), 2).otherwise(F.col("fault"))
    return placed.join(first, "at", "left").select("conv_id", "turn", "at", F.char(ord("A") + 4 * F.col("initial") + fault).alias("code"))


def _joined(order: str, codes: str) -> Column:
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, codes))), lambda x: x[codes]), "")


def _costs(code: str, after: tuple) -> tuple:
    """The least cost of all edits from a turn on, for each state before it, from the costs after it."""
    initial, fault = divmod(ord(code) - ord("A"), 4)
    best = [DELETE + x for x in after]
    if _FAULTS[fault] in ("none", "truncated"):
        more = TRUNCATED if _FAULTS[fault] == "truncated" else 0
        for state in range(4):
            best[state] = min(best[state], more + REROLE + after[_AFTER_NEXT[state]])
            if _fits(initial, state):
                best[state] = min(best[state], more + after[initial])
    user, assistant = min(best[_USER], INSERT + best[_ASSISTANT]), min(best[_ASSISTANT], INSERT + best[_USER])
    return min(best[_START], INSERT + user), min(best[_SYSTEM], INSERT + user), user, assistant


def _fits(initial: int, state: int) -> bool:
    """Whether a turn may be kept: a system turn at the start, else the speaker whose turn it is."""
    return state == _START if initial == _SYSTEM else initial == _AFTER_NEXT[state]


def _edits(code: str, before: tuple, after: tuple, state: int) -> tuple[str, int]:
    """The edits at one turn that keep the cost least, first in ASCII order, and the state after them."""
    initial, fault = divmod(ord(code) - ord("A"), 4)
    more = {"none": 0, "truncated": TRUNCATED}.get(_FAULTS[fault], inf)
    letters = ""
    while True:
        left = before[state]
        if left == DELETE + after[state]:
            return letters + "D", state
        if left == INSERT + before[_AFTER_NEXT[state]]:
            letters, state = letters + "I", _AFTER_NEXT[state]
        elif _fits(initial, state) and left == more + after[initial]:
            return letters + "K", initial
        else:
            return letters + "R", _AFTER_NEXT[state]


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost and the first of the cheapest audits for a conversation's turn characters."""
    size = isqrt(len(codes)) + 1
    starts = range(0, len(codes), size)
    vector, checkpoints = _END, {len(codes): _END}
    for at in range(len(codes) - 1, -1, -1):
        vector = _costs(codes[at], vector)
        if at % size == 0:
            checkpoints[at] = vector
    cost, state, audit = vector[_START], _START, []
    for start in starts:
        end = min(start + size, len(codes))
        block = [checkpoints[end]]
        for at in range(end - 1, start - 1, -1):
            block.append(_costs(codes[at], block[-1]))
        for at in range(start, end):
            block_at = end - at
            letters, state = _edits(codes[at], block[block_at], block[block_at - 1], state)
            audit.append(letters)
    while _END[state]:
        audit.append("I")
        state = _AFTER_NEXT[state]
    return cost, "".join(audit)


def _illegal(codes: str) -> int:
    """Adjacent turns whose initials are not su, ua or au."""
    initials = [(ord(c) - ord("A")) // 4 for c in codes]
    legal = {(_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)}
    return sum(pair not in legal for pair in zip(initials, initials[1:]))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for codes in batch.column("codes").to_pylist():
            faults = [sum(map(codes.count, (chr(ord("A") + 4 * i + f) for i in range(4)))) for f in (1, 2, 3)]
            found.append((*faults, _illegal(codes), *cheapest_edits(codes)))
        columns = [pa.array(x, pa.int64()) for x in list(zip(*found))[:-1] or [[]] * 5]
        audits = pa.array([x[-1] for x in found], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"), *columns, audits],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
        )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and the cheapest edits.

    Turns are taken by turn, nulls first, then role and text. gaps is the number of turn
    numbers missing between the first and the last. Each turn counts for its first fault:
    blank (nothing but white space), duplicate (role and text of an earlier turn of the
    conversation) or truncated (its last visible character is none of ``.!?``). illegal
    counts neighbours that may not follow each other. audit has a letter for each edit:
    K keeps a turn at no cost, R gives it to the speaker whose turn it is for 1, D deletes
    it for 2, as blank and duplicate turns must be, and I inserts an empty turn for 5. A
    truncated turn that stays adds 5. Of equally cheap audits the first in ASCII order is taken.

    A null role or text is an empty one. Turns without a conv_id are one conversation. The
    audit of a conversation is one value, so a task holds about a byte for each of its turns.
    """
    codes = _turn_codes(turns)
    numbers = codes.groupBy("conv_id", "turn").agg(F.lit(1).alias("one"))
    numbers = numbers.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    pieces = codes.groupBy("conv_id", F.shiftright("at", PIECE_BITS)).agg(F.min("at").alias("start"), _joined("at", "code").alias("piece"))
    whole = pieces.groupBy("conv_id").agg(_joined("start", "piece").alias("codes"))
    whole = whole.join(numbers.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")))
    whole = whole.select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "codes")
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return whole.mapInArrow(_plans, f"conv_id {kind}, {counts}, audit string")


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a row with its audit."""
    rows = _in_order(turns).withColumn("audit", F.lit(None).cast("string"))
    first = plans.select("conv_id", "audit")
    rows = first.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, role, text) of each repaired turn; role is null at the start of a conversation."""
    edits, state = iter(""), _START

    def inserted(edit: str | None) -> Iterator[tuple]:
        nonlocal state, letter
        letter = edit
        while letter == "I":
            yield conv_id, _NEXT_ROLE[state], ""
            state, letter = _AFTER_NEXT[state], next(edits, None)

    letter = None
    for batch in batches:
        for conv_id, audit, role, text in zip(*(batch.column(c) for c in ("conv_id", "audit", "role", "text"))):
            conv_id = conv_id.as_py()
            if audit.is_valid:
                edits, state = iter(audit.as_py()), _START
                yield conv_id, None, None
                yield from inserted(next(edits, None))
                continue
            if letter == "K":
                role = role.as_py()
                state = _INITIALS.index(role[0]) + 1
                yield conv_id, role, text.as_py()
            elif letter == "R":
                yield conv_id, _NEXT_ROLE[state], text.as_py()
                state = _AFTER_NEXT[state]
            yield from inserted(next(edits, None))


def _repaired_rows(batches: Iterator[pa.RecordBatch], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    rows, place, size = [], 0, 0

    def batch() -> pa.RecordBatch:
        types = (conv_type, pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", "place", "role", "text"])

    for conv_id, role, text in _repaired(batches):
        place = 0 if role is None else place + 1
        if role is not None:
            rows.append((conv_id, place - 1, role, text))
            size += len(text) + 1
        if size > 1 << 22:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _repaired_digests(batches: Iterator[pa.RecordBatch], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    ids, digests = [], []
    for conv_id, role, text in _repaired(batches):
        if role is None:
            ids.append(conv_id)
            digests.append(sha256())
            between = b""
        else:
            digests[-1].update(between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            between = b"\n"
        if len(ids) > 10_000:
            yield _digest_rows(ids[:-1], digests[:-1], conv_type)
            ids, digests = ids[-1:], digests[-1:]
    yield _digest_rows(ids, digests, conv_type)


def _digest_rows(ids: list, digests: list, conv_type: pa.DataType) -> pa.RecordBatch:
    found = pa.array([d.hexdigest() for d in digests], pa.string())
    return pa.RecordBatch.from_arrays([pa.array(ids, conv_type), found], ["conv_id", "repaired_sha256"])


def _streamed(turns: DataFrame, plans: DataFrame, write, columns: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_type

    kind = turns.schema["conv_id"].dataType
    conv_type = to_arrow_type(kind)
    return _with_plans(turns, plans).mapInArrow(lambda rows: write(rows, conv_type), f"conv_id {kind.simpleString()}, {columns}")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the conversations of ``turns`` after the edits of ``plans``, places from 0.

    A conversation's turns pass through one task, but none holds more than a few megabytes of them.
    """
    return _streamed(turns, plans, _repaired_rows, "place long, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the digest of each repaired conversation's lines ``role:text``."""
    return _streamed(turns, plans, _repaired_digests, "repaired_sha256 string")
