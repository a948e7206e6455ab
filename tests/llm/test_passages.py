import hashlib
from collections import Counter
from functools import partial

import numpy as np

from ranklab.llm import passages, substring_dedup, suffix_dedup
from tests.llm.samples import frame, invented_documents


def passage_rows():
    rows = invented_documents(21, 50)
    shared = " ".join(f"s{n}" for n in range(60))
    for n in range(30):  # one passage in many texts, each with surroundings of its own
        rows.append((2000 + n, f"a{n} " * (n % 7) + shared[n % 5:240 - n % 9] + f" z{n}" * (n % 4)))
    rows.append((1999, "ab" * 300))
    return rows


def test_repeated_words_match_a_count_of_windows(spark):
    rows, width = passage_rows(), 35
    split = {i: (t or "").encode().split() for i, t in rows}
    seen = Counter(tuple(w[s:s + width]) for w in split.values() for s in range(len(w) - width + 1))
    want = {}
    for i, own in split.items():
        gone = {x for s in range(len(own) - width + 1) if seen[tuple(own[s:s + width])] > 1 for x in range(s, s + width)}
        left = b" ".join(w for n, w in enumerate(own) if n not in gone)
        want[i] = len(own), len(gone), hashlib.sha256(left).hexdigest()
    got = substring_dedup.remove_repeated_passages(frame(spark, rows), width).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
    assert len(got) == len(rows) and sum(x[1] > 0 for x in want.values()) > 20


def test_factors_equal_their_sources(spark):
    rows = passage_rows()
    split = {i: (t or "").encode().split() for i, t in rows}
    found = substring_dedup.factors(frame(spark, rows), 35).collect()
    assert found
    for r in found:
        assert (r.doc_id, r.start) != (r.source_id, r.source_start) and r.length >= 35
        assert split[r.doc_id][r.start:r.start + r.length] == split[r.source_id][r.source_start:r.source_start + r.length]


def test_factors_are_whole_and_cover_every_repeated_window(spark):
    rows, width = passage_rows(), 35
    long = " ".join(f"w{n}" for n in range(400))
    rows += [(3000, "one " + long), (3001, long + " two"), (3002, f"three {long} four")]
    split = {i: (t or "").encode().split() for i, t in rows}
    seen = Counter(tuple(w[s:s + width]) for w in split.values() for s in range(len(w) - width + 1))
    found = {i: [] for i in split}
    for r in substring_dedup.factors(frame(spark, rows), width).collect():
        own, source, end, at = split[r.doc_id], split[r.source_id], r.start + r.length, r.source_start + r.length
        assert end == len(own) or at == len(source) or own[end] != source[at]
        assert not r.start or not r.source_start or own[r.start - 1] != source[r.source_start - 1]
        found[r.doc_id].append((r.start, end))
    assert [found[i] for i in (3000, 3001, 3002)] == [[(1, 401)], [(0, 400)], [(1, 401)]]
    for i, own in split.items():
        spans = sorted(found[i])
        assert all(a < c and b < d for (a, b), (c, d) in zip(spans, spans[1:], strict=False))
        for s in range(len(own) - width + 1):
            assert seen[tuple(own[s:s + width])] == 1 or any(a <= s and s + width <= b for a, b in spans)


def test_repeated_bytes_match_a_search_for_earlier_strings(spark):
    rows, length = passage_rows(), 100
    first, want = {}, {}
    bodies = {i: (t or "").encode() for i, t in rows}
    for i in sorted(bodies):
        own, gone = bodies[i], set()
        for s in range(len(own) - length + 1):
            if first.setdefault(own[s:s + length], (i, s)) != (i, s):
                gone.update(range(s, s + length))
        left = bytes(c for n, c in enumerate(own) if n not in gone)
        want[i] = len(own), len(gone), sum(n - 1 not in gone for n in gone), hashlib.sha256(left).hexdigest()
    got = suffix_dedup.remove_repeated_strings(frame(spark, rows), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert len(got) == len(rows) and sum(x[1] > 0 for x in want.values()) > 20


def test_copies_far_apart_in_one_task_are_found(spark, monkeypatch):
    monkeypatch.setattr(passages, "RECORDS_AT_ONCE", 4)
    monkeypatch.setattr(passages, "stored", partial(passages.stored, batch_rows=80))
    rows = []
    for n in range(40):  # a short text comes twice, and a longer one quotes it
        short = " ".join(f"p{n}q{x}" for x in range(35))
        rows += [(n, f"before{n} {short} after{n}"), (100 + n, short), (200 + n, short)]
    docs = frame(spark, rows, 1).sortWithinPartitions("doc_id")  # the last 40 come in a later batch
    words = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeated_passages(docs, 35).collect()}
    assert words == {i: 35 for i, _ in rows}
    left = {r.doc_id: r.n_bytes - r.n_removed for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    assert left == {i: len(t) if i < 100 else 0 for i, t in rows}


def test_odd_rows_lose_nothing(spark):
    text = " ".join(f"word{n}" for n in range(80))
    docs = frame(spark, [(None, text), (None, text), (3, text), (3, text), (4, None)])
    for found in (substring_dedup.remove_repeated_passages(docs), suffix_dedup.remove_repeated_strings(docs)):
        assert [r.n_removed for r in found.collect()] == [0] * 5
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).count() == 0
    assert suffix_dedup.remove_repeated_strings(docs.limit(0)).count() == 0


def test_leads_are_the_first_places_of_their_names(monkeypatch):
    leads = passages.Leads()
    names, docs, starts = np.array([7, 7, 9, 7], np.uint64), np.array([5, 4, 4, 4]), np.array([0, 3, 0, 2])
    assert leads.new(names, docs, starts).tolist() == [2, 3]
    assert leads.new(names, docs, starts).tolist() == []
    assert leads.new(names[:1], np.array([1]), starts[:1]).tolist() == [0]
    monkeypatch.setattr(passages, "RECORDS_AT_ONCE", 1)  # too many names: all are forgotten, none is lost
    assert leads.new(np.array([11], np.uint64), docs[:1], starts[:1]).tolist() == [0]
    assert leads.new(names, docs, starts).tolist() == [2, 3]
