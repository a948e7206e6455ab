"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn.
Every turn can be kept, given to the other speaker or deleted, and empty turns can be inserted; the
cheapest series of such edits wins.  What an edit costs depends on the turns before it only through
one of four states, so the costs of the best way to the end form a vector of four numbers.

Keeping these vectors for every turn would cost memory by the length of a conversation.  They are
kept only at the borders of blocks, of about as many turns as there are blocks.  A block works out
its own vectors again while it walks forward and emits the edits.  The blocks of one long
conversation are worked on side by side: each first gives the costs between all states at its ends.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklab.llm.frames import shuffle_partitions, stored

INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1
LEAST_BLOCK_BITS = 10
WHITE = r"\x20\x09-\x0D"

# States: nothing yet, after the system turn, after a user's, after an assistant's.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
WANTED = "uuau"  # the speaker that an inserted turn, or one given to another speaker, has in each state
STATES = range(4)
AT_END = (0, 2 * INSERT, INSERT, 0)


@lru_cache(maxsize=None)
def ways(turn: str) -> tuple[tuple[tuple[str, int, int], ...], ...]:
    """For each state the edits of a turn with their costs and next states, in ASCII order.

    ``turn`` is the initial of its role and its fault: ``b``lank, ``d``uplicate, ``t``runcated or none.
    """
    role, fault = turn[0], turn[1]
    extra = CUT_OFF * (fault == "t")
    out = []
    for state in STATES:
        own = [("D", DELETE, state)]
        if fault not in "bd":
            if (state, role) in NEXT:
                own.append(("K", extra, NEXT[state, role]))
            own.append(("R", REROLE + extra, NEXT[state, WANTED[state]]))
        out.append(tuple(own))
    return tuple(out)


def before(turn: str, costs: tuple) -> tuple:
    """The costs to the end from before ``turn``, given those from behind it."""
    low = [min(cost + costs[to] for _, cost, to in own) for own in ways(turn)]
    for state in (2, 3, 2, 0, 1):  # an inserted turn leads to the next state
        low[state] = min(low[state], INSERT + low[NEXT[state, WANTED[state]]])
    return tuple(low)


def between(turns: list[str]) -> list[tuple]:
    """For each state behind ``turns``: the costs from every state before them to that one."""
    out = []
    for last in STATES:
        costs = tuple(0 if s == last else inf for s in STATES)
        for turn in reversed(turns):
            costs = before(turn, costs)
        out.append(costs)
    return out


def walk(turns: list[str], state: int, costs: tuple, last: bool) -> tuple[list[str], list[str], int]:
    """The ASCII-least of the cheapest edits, given the ``costs`` from behind ``turns``.

    Returns for each turn its edits (inserted turns first), the roles they lead to (``-`` for the turn's own
    and for none), and the state reached.
    """
    later = [costs]
    for turn in reversed(turns):
        later.append(before(turn, later[-1]))
    edits, roles = [], []
    for turn in turns:
        now, own, names = later.pop(), "", ""
        while True:
            step = next((w for w in ways(turn)[state] if w[0] == "D" and w[1] + later[-1][w[2]] == now[state]), None)
            to = NEXT[state, WANTED[state]]
            if step is None and INSERT + now[to] == now[state]:
                own, names, state = own + "I", names + WANTED[state], to
                continue
            step = step or next(w for w in ways(turn)[state] if w[1] + later[-1][w[2]] == now[state])
            own, names = own + step[0], names + (WANTED[state] if step[0] == "R" else "-")
            state = step[2]
            break
        edits.append(own)
        roles.append(names)
    while last and AT_END[state]:
        edits[-1], roles[-1], state = edits[-1] + "I", roles[-1] + WANTED[state], NEXT[state, WANTED[state]]
    return edits, roles, state


def fault(text: F.Column, seen: F.Column) -> F.Column:
    """``blank``, ``duplicate``, ``truncated`` (no full stop, question or exclamation mark at the end) or null."""
    return F.when(~text.rlike(f"[^{WHITE}]"), "blank").when(seen, "duplicate") \
        .when(~text.rlike(rf"[.!?][{WHITE}]*\z"), "truncated")


def _transfers(batches):
    """The costs of each block between all states at its ends; null where there is no way."""
    for batch in batches:
        costs = [[None if x == inf else x for own in between(t) for x in own] for t in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"), pa.array(costs, pa.list_(pa.int64()))],
                                         ["conv_id", "block", "costs"])


def _costs_behind(blocks: pa.Table) -> pa.Table:
    """From the end of one conversation: the costs behind each of its blocks."""
    costs, out = AT_END, []
    blocks = blocks.sort_by([("block", "descending")])
    for between_ends in blocks.column("costs").to_pylist():
        out.append(list(costs))
        own = [inf if x is None else x for x in between_ends]
        costs = tuple(min(own[4 * to + state] + costs[to] for to in STATES) for state in STATES)
    return pa.table([blocks.column("conv_id"), blocks.column("block"), pa.array(out, pa.list_(pa.int64())),
                     pa.array([i == 0 for i in range(len(out))], pa.bool_())], ["conv_id", "block", "costs", "last"])


def _walks(batches):
    """The edits of each block and the state behind it, for every state in which the walk can come in.

    A block without ``costs`` is a whole conversation.
    """
    strings = pa.list_(pa.list_(pa.string()))
    for batch in batches:
        found = [[walk(turns, state, tuple(costs or AT_END), costs is None or last) for state in (STATES if costs else (0,))]
                 for turns, costs, last in zip(*(batch.column(c).to_pylist() for c in ("turns", "costs", "last")), strict=True)]
        edits, roles, leaves = ([[x[i] for x in own] for own in found] for i in range(3))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("block"), batch.column("rows"), pa.array(edits, strings),
             pa.array(roles, strings), pa.array(leaves, pa.list_(pa.int64()))],
            ["conv_id", "block", "rows", "edits", "roles", "leaves"])


def _arrivals(blocks: pa.Table) -> pa.Table:
    """From the start of one conversation: the state before each of its blocks."""
    state, out = 0, []
    blocks = blocks.sort_by("block")
    for leaves in blocks.column("leaves").to_pylist():
        out.append(state)
        state = leaves[state]
    return pa.table([blocks.column("conv_id"), blocks.column("block"), pa.array(out, pa.int32())], ["conv_id", "block", "state"])


def repair(turns: DataFrame, least_block_bits: int = LEAST_BLOCK_BITS) -> DataFrame:
    """Every turn with its fault, its edits and the turns that take its place.

    ``turns`` has ``conv_id``, ``turn`` (the order, nulls first), ``role`` and ``text``; other columns are
    not read.  Returns ``conv_id``, ``place`` (a number that grows in that order), the four columns,
    ``fault``, ``edits`` and ``repaired``, an array of roles and texts.  ``edits`` has ``K`` for a turn kept,
    ``R`` given to the other speaker, ``D`` deleted, and ``I`` for each empty one inserted beside it.

    Blank turns and repeats of an earlier role and text are always deleted.  Null roles and texts count
    as empty.  Equal ``turn`` numbers are ordered by role, then in a fixed order of their texts.  Turns without a
    ``conv_id`` belong to no conversation and are left out.
    """
    rows = stored(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("row", F.monotonically_increasing_id()), "turns")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "row"]
    unseen = fault(F.col("text"), F.lit(False))
    placed = stored(rows.select(
        "conv_id", "turn", "role", "row", unseen.alias("fault"), F.unhex(F.sha2("text", 256)).alias("digest"))
        .repartitionByRange(shuffle_partitions(rows), *order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()), "placed_turns")
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("-")
    placed = placed.join(first, "place", "left").withColumn(
        "fault", F.when((F.col("first").isNull()) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))) \
        .select("conv_id", "row", "place", "fault", F.concat(initial, F.coalesce(F.substring("fault", 1, 1), F.lit("-"))).alias("code"))
    placed = stored(placed, "turn_faults")

    longest = placed.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    bits = max(least_block_bits, (longest.bit_length() + 1) // 2)
    blocks = placed.groupBy("conv_id", F.shiftright("place", bits).alias("block")) \
        .agg(F.array_sort(F.collect_list(F.struct("place", "row", "code"))).alias("own")) \
        .select("conv_id", "block", F.col("own.row").alias("rows"), F.col("own.code").alias("turns"))
    blocks = stored(blocks, "turn_blocks")
    long = blocks.groupBy("conv_id").count().where("count > 1").select("conv_id")
    costs = blocks.join(long, "conv_id", "left_semi").select("conv_id", "block", "turns") \
        .mapInArrow(_transfers, "conv_id long, block long, costs array<long>") \
        .groupBy("conv_id").applyInArrow(_costs_behind, "conv_id long, block long, costs array<long>, last boolean")
    walks = stored(blocks.join(costs, ["conv_id", "block"], "left").mapInArrow(
        _walks, "conv_id long, block long, rows array<long>, edits array<array<string>>, roles array<array<string>>, leaves array<long>"),
        "turn_edits")
    states = walks.where("size(leaves) > 1").select("conv_id", "block", "leaves") \
        .groupBy("conv_id").applyInArrow(_arrivals, "conv_id long, block long, state int")
    state = F.coalesce("state", F.lit(0))
    edits = walks.join(states, ["conv_id", "block"], "left").select(F.explode(F.arrays_zip(
        "rows", F.get("edits", state).alias("edits"), F.get("roles", state).alias("roles"))).alias("e")) \
        .select(F.col("e.rows").alias("row"), F.col("e.edits").alias("edits"), F.col("e.roles").alias("roles"))
    repaired = F.expr("""transform(filter(sequence(1, length(edits)), i -> substring(edits, i, 1) != 'D'), i -> struct(
        CASE substring(roles, i, 1) WHEN 'u' THEN 'user' WHEN 'a' THEN 'assistant' ELSE role END AS role,
        if(substring(edits, i, 1) = 'I', '', text) AS text))""")
    return rows.join(edits, "row").join(placed.select("row", "place", "fault"), "row") \
        .select("conv_id", "place", "turn", "role", "text", "fault", "edits", repaired.alias("repaired"))


REPORT = {"conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
          "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}


class Summary:
    """The report of one conversation, from its turns in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.last, self.span = conv_id, 0, None, [None, None]
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.speaker, self.edits, self.digest, self.empty = None, [], hashlib.sha256(), True

    def add(self, turn, role, fault, edits, repaired):
        if turn is not None and turn != self.last:
            self.turns, self.last, self.span = self.turns + 1, turn, [turn if self.last is None else self.span[0], turn]
        if fault:
            self.faults[fault] += 1
        if self.speaker is not None:
            self.illegal += self.speaker + role[:1] not in ("su", "ua", "au")
        self.speaker = role[:1]
        self.cost += INSERT * edits.count("I") + REROLE * edits.count("R") + DELETE * edits.count("D") \
            + CUT_OFF * (fault == "truncated" and "D" not in edits)
        self.edits.append(edits)
        for line in repaired:
            self.digest.update(f"{'' if self.empty else chr(10)}{line['role']}:{line['text']}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.span[1] - self.span[0] + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``, ``duplicate`` and
    ``truncated`` the faults, ``illegal`` the neighbours that may not follow each other.  ``cost`` is that of
    all edits and ``audit`` has them in order.  ``repaired_sha256`` is the digest of the repaired lines
    ``role:text``; as such a digest needs its text in order, a conversation passes one task, turn by turn.
    """
    def summaries(batches):
        now = None
        for batch in batches:
            done = []
            for conv, *turn in zip(*(batch.column(c).to_pylist() for c in
                                     ("conv_id", "turn", "role", "fault", "edits", "repaired")), strict=True):
                if now is None or conv != now.conv_id:
                    done += [now.row()] if now else []
                    now = Summary(conv)
                now.add(*turn)
            yield as_batch(done)
        if now:
            yield as_batch([now.row()])

    def as_batch(rows):
        columns = zip(*rows, strict=True) if rows else [()] * len(REPORT)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, REPORT.values(), strict=True)], list(REPORT))

    schema = ", ".join(f"{n} {'string' if t == pa.string() else 'long'}" for n, t in REPORT.items())
    return repaired.select("conv_id", "place", "turn", "role", "fault", "edits", "repaired") \
        .repartition(shuffle_partitions(repaired), "conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(summaries, schema)
