import hashlib
import random

import numpy as np

from ranklab.llm import periodic_runs
from tests.llm.samples import frame, invented_documents


def runs_by_trial(words, least=2):
    """Every run with its smallest period, by comparing each word with the one a period before."""
    found = {}
    for p in range(1, len(words) // least + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= least * p:
                    found.setdefault((start, i), p)
                start = i - p + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def test_runs_match_a_trial_of_all_periods():
    rng = random.Random(4)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 40))]
        if rng.random() < 0.5:
            words = words[:7] * rng.randint(1, 6) + words
        got = periodic_runs.find_runs(np.array(words, np.int64))
        assert list(zip(*(x.tolist() for x in got), strict=True)) == runs_by_trial(words), words


def looping_rows():
    """Made-up documents, some with loops of words, repeated loops and one very long loop."""
    rng, rows = random.Random(8), invented_documents(8)
    for n in range(60):
        words = [rng.choice("ab cd ef gh".split()) for _ in range(rng.randint(1, 5))]
        rows.append((3000 + n, f"start{n} " + " ".join(words * rng.randint(1, 9)) + "\n" + " ".join(words * rng.randint(0, 5))))
    return rows + [(4000, "la " * 70_000), (4001, "one two three " * 30_000 + "end"), (4002, "a b a b a b a b")]


def test_report_matches_direct_counts(spark):
    rows, want = looping_rows(), {}
    for i, t in rows:
        words = (t or "").encode().split()
        runs = [(0, 70_000, 1)] if i == 4000 else [(0, 90_000, 3)] if i == 4001 else runs_by_trial(words)
        runs = [r for r in runs if r[1] >= max(6, 4 * r[2])]
        gone = {x for s, n, p in runs for x in range(s + p, s + n)}
        s, n, p = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        left = b" ".join(w for x, w in enumerate(words) if x not in gone)
        text = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        want[i] = (len(runs), s, n, p, runs and 1000 * n // p or None, hashlib.sha256(text.encode()).hexdigest(),
                   hashlib.sha256(left).hexdigest())
    found = periodic_runs.run_report(periodic_runs.periodic_runs(frame(spark, rows))).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == want and len(found) == len(rows)
    assert sum(x[0] > 0 for x in want.values()) > 30


def test_odd_rows(spark):
    docs = frame(spark, [(None, "a " * 9), (5, None), (5, "b " * 9), (6, " \n")])
    found = periodic_runs.periodic_runs(docs).collect()
    assert sorted((len(r.runs), r.n_words, r.collapsed) for r in found) == [(0, 0, ""), (0, 0, ""), (1, 9, "a"), (1, 9, "b")]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
