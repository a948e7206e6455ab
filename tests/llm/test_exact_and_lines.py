import hashlib
import re

from ranklab.llm import exact_dedup, line_dedup, repeats
from tests.llm.samples import frame, invented_documents

import numpy as np


def test_equal_groups_match_a_dictionary(spark):
    rows = invented_documents()
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {}
    for body, members in groups.items():
        for _, i in members:
            want[i] = (min(members)[1], len(members), min(members)[1] == i, hashlib.sha256(body.encode()).hexdigest())
    got = exact_dedup.duplicate_groups(frame(spark, rows), bucket_rows=4).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in got} == want
    assert len(got) == len(rows)


def test_equal_groups_of_odd_rows(spark):
    docs = frame(spark, [(None, "same"), (None, "same"), (4, "same"), (4, "same"), (2, "other")])
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs).collect())
    assert got == [(0, None, 1, True), (0, None, 1, True), (2, 2, 1, True), (4, 4, 2, True), (4, 4, 2, True)]
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_overfull_buckets_are_halved_until_they_fit():
    counts = {-4: 10, -3: 1, 0: 2, 3: 2}  # leading three bits of signed keys
    starts = exact_dedup.bucket_starts(counts, 3, 4)
    assert starts.tolist() == [-4 << 61, -3 << 61, -2 << 61, 0]


def test_lines_match_a_direct_count(spark):
    rows = invented_documents(11)
    rows += [(2000 + n, f"Shared   line {n % 3}\nown {n}\n shared   LINE {n % 3} \nétéétééét\nété été étés") for n in range(7)]
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    want = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    got = line_dedup.remove_repeated_lines(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text, r.kept_sha256) for r in got} == want
    assert len(got) == len(rows) and any(x[1] for x in want.values())


def test_lines_of_odd_rows(spark):
    line = "a line that is long enough"
    docs = frame(spark, [(None, line), (None, line), (5, line), (5, line), (6, None)])
    got = sorted((r.doc_id or 0, r.n_lines, r.n_dropped) for r in line_dedup.remove_repeated_lines(docs).collect())
    assert got == [(0, 1, 0), (0, 1, 0), (5, 1, 0), (5, 1, 0), (6, 1, 0)]
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_filter_finds_every_repeat_and_few_others(spark):
    values = np.arange(1, 20001, dtype=np.int64) * 7919
    df = spark.createDataFrame([(int(v),) for v in values] + [(int(v),) for v in values[:500]], "key long").repartition(7)
    seen = repeats.build(df, lambda b: b.column("key").to_numpy().view(np.uint64), repeats.filter_bits(len(values)))
    found = seen.repeated(values.view(np.uint64))
    assert found[:500].all() and found[500:].mean() < 0.02


def test_texts_stay_where_they_are_when_copies_are_dropped(spark):
    docs = frame(spark, [(1, "same"), (2, "same "), (3, "other"), (3, "third"), (3, "third"), (None, "same")])
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        kept = exact_dedup.distinct_documents(docs)
        plan = kept._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
        assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "same"), (2, "same "), (3, "other"), (3, "third")]
    finally:
        spark.conf.set(setting, before)
