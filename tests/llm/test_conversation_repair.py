import hashlib
import heapq
import random
import re

import pytest

from ranklab.llm import conversation_repair

ROLES = ["user", "assistant", "system", "tool", "", "user", "assistant", "user", "assistant"]
# Made-up turns, some blank, cut off or said twice.
TEXTS = ["Hi.", "Why?", "No!", "well", "", " \n", "Yes. ", "so then", "A.", "B.", "C.", "D.", "E.", "F.", "G.\n"]


def cheapest_edits(turns):
    """Cost, edits and repaired lines by a best-first search over whole edit strings."""
    seen, marks = set(), []
    for role, text in turns:
        marks.append("b" if not text.strip(" \t\n\v\f\r") else "d" if (role, text) in seen else
                     "" if text.strip(" \t\n\v\f\r")[-1] in ".!?" else "t")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines), marks
        key = at, roles[-1:]
        if key in done:
            continue
        done.add(key)
        options = [("I", 2, at, r[0], (r + ":",)) for r in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            options.append(("D", 3, at + 1, "", ()))
            if marks[at] not in ("b", "d"):
                cut = marks[at] == "t"
                options.append(("K", cut, at + 1, role[:1] or "?", (f"{role}:{text}",)))
                options += [("R", 2 + cut, at + 1, r[0], (f"{r}:{text}",)) for r in ("user", "assistant")]
        for letter, more, to, r, line in options:
            if re.fullmatch("|s|s?(ua)*u?", roles + r):
                heapq.heappush(queue, (cost + more, audit + letter, to, roles + r, lines + line))


def conversations():
    rng, rows = random.Random(2), []
    for conv in range(200):
        for turn in range(rng.randint(1, 9)):
            rows.append((conv, turn * rng.choice([1, 1, 1, 2]) if turn else None if rng.random() < 0.2 else 0,
                         rng.choice(ROLES), rng.choice(TEXTS)))
    return [r for n, r in enumerate(rows) if r[:2] not in {x[:2] for x in rows[:n]}]


@pytest.mark.parametrize("bits", [1, 10])  # blocks of two turns, and one for each conversation
def test_repairs_are_the_cheapest_and_least(spark, bits):
    rows, want = conversations(), {}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        cost, audit, text, marks = cheapest_edits([r[2:] for r in own])
        numbers = {r[1] for r in own} - {None}
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
        want[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(marks.count, "bdt"), illegal,
                      cost, audit, hashlib.sha256(text.encode()).hexdigest())
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = conversation_repair.repair_report(conversation_repair.repair(turns, bits)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_long_conversation_is_split_and_stays_whole(spark):
    rows = [(1, n, "user" if n % 2 else "assistant", f"Turn {n}.") for n in range(1, 9001) if n % 1000]
    out = conversation_repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 5)
    report = conversation_repair.repair_report(out).first()
    assert (report.gaps, report.illegal, report.cost) == (8, 8, 18)
    assert report.audit.count("K") == len(rows) and report.audit.count("I") == 9


def test_odd_rows(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Lost."), (1, None, None, None), (1, None, None, None), (2, 5, "user", "Hi."),
                                   (2, 5, "user", "Hi.")], "conv_id long, turn long, role string, text string") \
        .selectExpr("*", "'x' as place", "1 as row", "2 as edits")
    got = {r.conv_id: (r.blank, r.duplicate, r.audit) for r in
           conversation_repair.repair_report(conversation_repair.repair(turns)).collect()}
    assert got == {1: (2, 0, "DD"), 2: (0, 1, "KDI")}
    assert conversation_repair.repair_report(conversation_repair.repair(turns.limit(0))).count() == 0
