"""Mend the turn structure of conversations at least cost.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with the assistant. Turns may be kept,
deleted, given the other role, or inserted without text. A turn without text or
one that repeats an earlier turn must go; one that stops without a full stop costs
extra if it stays.

What matters of a turn is one symbol: its role and its fault. Runs of equal symbols
are collapsed. One turn is a transition between four states (what the repaired
conversation ends with), a matrix under minimum and plus; its powers of two are
cached, so a run of n turns costs log n steps. The edits are then unrolled, also by
cached powers. Among the cheapest edits the ones whose initials come first win.

Null roles and texts count as empty, so such turns have a fault or no role. Turns of
equal number are ordered by role and text. Repeated rows are repeated turns. Rows
without a ``conv_id`` are left out, and an empty table gives empty results. Other
columns are dropped. A conversation of any length needs one character a turn in the
task that mends it; its texts stay spread out.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mutascreen.llm.ordering import BLOCK, in_order, joined_sha256
from mutascreen.llm.staging import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
ROLES, FAULTS = ("system", "user", "assistant", "other"), ("none", "blank", "duplicate", "truncated")
#: State after the next user or assistant turn; states are the role of the last turn: none, system, user, assistant.
_NEXT = (2, 2, 3, 2)
_NEVER = 1 << 60
#: Cost to stop in each state: a user or system turn still needs its answer.
_STOP = (0, 2 * INSERT, INSERT, 0)
#: Edits in one letter each (kept; reroled to or inserted as user or assistant; deleted), and their initials.
EDITS, INITIALS = "kuaUAd", "KRRIID"

Matrix = tuple[tuple[int, ...], ...]


def _fates(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What may become of a turn: edit, cost and new state, by the edits' initials."""
    fault, role = divmod(int(symbol, 16), 4)
    fates = [("d", DELETE, state)]
    if FAULTS[fault] in ("blank", "duplicate"):
        return fates
    extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
    if (state, role) == (0, 0):
        fates.append(("k", KEEP + extra, 1))
    elif role in (1, 2) and _NEXT[state] == role + 1:
        fates.append(("k", KEEP + extra, role + 1))
    return [*fates, ("ua"[_NEXT[state] - 2], REROLE + extra, _NEXT[state])]


def _product(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(_NEVER, *(x + y for x, y in zip(row, column))) for column in zip(*b)) for row in a)


@cache
def _power(symbol: str, doubled: int) -> Matrix:
    """Cheapest transitions over 2 ** ``doubled`` turns of one symbol, insertions before each included."""
    if doubled:
        half = _power(symbol, doubled - 1)
        return _product(half, half)
    rows = []
    for start in range(4):
        row, state, spent = [_NEVER] * 4, start, 0
        for _ in range(3):
            for _, cost, end in _fates(symbol, state):
                row[end] = min(row[end], spent + cost)
            state, spent = _NEXT[state], spent + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def _before(symbol: str, turns: int, after: Sequence[int]) -> tuple[int, ...]:
    """Cost from each state to the end, ``turns`` turns earlier."""
    for doubled in range(turns.bit_length()):
        if turns >> doubled & 1:
            after = [min(x + y for x, y in zip(row, after)) for row in _power(symbol, doubled)]
    return tuple(after)


@cache
def _unrolled(symbol: str, doubled: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """Edits for 2 ** ``doubled`` equal turns and the state they end in; ``after`` counts from its least."""
    if doubled:
        first, state = _unrolled(symbol, doubled - 1, state, _relative(_before(symbol, 1 << doubled - 1, after)))
        second, state = _unrolled(symbol, doubled - 1, state, after)
        return first + second, state
    edits, left = "", _before(symbol, 1, after)
    while True:
        fates = {edit: (cost + after[end], end) for edit, cost, end in _fates(symbol, state)}
        if "d" in fates and fates["d"][0] == left[state]:
            return edits + "d", state
        if INSERT + left[_NEXT[state]] == left[state]:
            state = _NEXT[state]
            edits += "UA"[state - 2]
            continue
        edit = next(e for e, (cost, _) in fates.items() if cost == left[state])
        return edits + edit, fates[edit][1]


def _relative(costs: Sequence[int]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(blocks: Sequence[str]) -> tuple[int, list[str]]:
    """The cost of mending a conversation and the edits for each block of its symbols."""
    runs = [(k, symbol, len(list(same))) for k, block in enumerate(blocks) for symbol, same in groupby(block)]
    after = [_STOP]
    for _, symbol, turns in reversed(runs):
        after.append(_before(symbol, turns, after[-1]))
    edits, state = [[] for _ in blocks], 0
    for (k, symbol, turns), end in zip(runs, reversed(after[:-1])):
        for doubled in reversed(range(turns.bit_length())):
            if turns >> doubled & 1:
                turns -= 1 << doubled
                done, state = _unrolled(symbol, doubled, state, _relative(_before(symbol, turns, end)))
                edits[k].append(done)
    while _STOP[state]:
        state = _NEXT[state]
        edits[-1].append("UA"[state - 2])
    return after[-1][0], ["".join(e) for e in edits]


_MENDED = T.StructType().add("illegal", "long").add("cost", "long").add("edits", T.ArrayType(T.StringType()))


@F.udf(_MENDED, useArrow=True)
def _mended(blocks):
    roles = [(int(symbol, 16) % 4, len(list(same))) for symbol, same in groupby("".join(blocks))]
    cost, edits = cheapest_edits(blocks)
    pairs = zip([r for r, _ in roles], [r for r, _ in roles[1:]])
    illegal = sum(n - 1 for _, n in roles) + sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in pairs)
    return {"illegal": illegal, "cost": cost, "edits": edits}


def _symbols(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``id``, ``turn``, ``fault`` and ``symbol`` (a hexadecimal digit) of every turn."""
    seen = ["conv_id", "role", "text_key"]
    small = turns.select(
        "conv_id", "id", "turn", "role", F.md5("text").alias("text_key"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"),
    )
    first = small.groupBy(*seen).agg(F.min("id").alias("first"))
    fault = F.when(F.col("blank"), 1).when(F.col("id") > F.col("first"), 2).when(~F.col("ended"), 3).otherwise(0)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return small.join(first, seen).select("conv_id", "id", "turn", fault.alias("fault"), F.lower(F.hex(4 * fault + role)).alias("symbol"))


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mend ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    The first result has a row for each conversation: ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours, the ``cost``
    of mending and the edits' initials as ``audit``. The second has the mended turns:
    ``conv_id``, ``role``, ``text``, in the order of ``id`` and ``step``.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    known = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", *texts)
    turns = in_order(known, ["conv_id", "turn", "role"], "text", "turns")
    symbols = stored(_symbols(turns), "turn-symbols")

    def joined(rows: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(rows), lambda r: r["symbol"]), "")

    blocks = symbols.groupBy("conv_id", F.expr(f"id div {BLOCK}").alias("block")).agg(
        F.min("id").alias("first"), joined(F.collect_list(F.struct("id", "symbol"))).alias("symbol")
    )
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "symbol"))).alias("blocks"))
    mended = stored(whole.select("conv_id", "blocks.first", _mended("blocks.symbol").alias("m")).select("conv_id", "first", "m.*"), "turn-edits")

    counts = symbols.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == k).alias(name) for k, name in enumerate(FAULTS) if k],
    )
    audit = F.translate(F.array_join("edits", ""), EDITS, INITIALS)
    report = counts.join(mended.select("conv_id", "illegal", "cost", audit.alias("audit")), "conv_id")

    edits = mended.select(F.inline(F.arrays_zip("first", "edits"))).select(
        "first", F.posexplode(F.regexp_extract_all("edits", F.lit("[UA]*[kuad](?:[UA]+$)?"), F.lit(0))).alias("k", "edits")
    )
    edited = turns.join(edits.select((F.col("first") + F.col("k")).alias("id"), "edits"), "id")
    single = edited.select("conv_id", "id", "role", "text", F.posexplode(F.regexp_extract_all("edits", F.lit("."), F.lit(0))).alias("step", "edit"))
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text"))
    return report, single.where("edit != 'd'").select("conv_id", "id", "step", role.alias("role"), text.alias("text"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """The report of ``repair`` with ``repaired_sha256``, the digest of the mended ``role:text`` lines."""
    report, turns = repair(conversations)
    pieces = turns.withColumn("piece", F.concat("role", F.lit(":"), "text"))
    digests = joined_sha256(pieces, ["conv_id"], ["id", "step"], "\n").withColumnRenamed("sha256", "repaired_sha256")
    return report.join(digests, "conv_id", "left").na.fill(NO_TURNS)


#: What a conversation without turns has in the columns of ``repair_report``.
NO_TURNS = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {
    "audit": "", "repaired_sha256": "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
}
