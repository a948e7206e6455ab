import random
import re

import numpy as np

from ranklab.llm import frames, minhash_dedup
from tests.llm.samples import frame, invented_documents


def shingles(text, words):
    own = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    own = [w.lower() for w in own]
    return {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    find = lambda i: i if group[i] == i else find(group[i])
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        group[b] = a
    return {i: find(i) for i in ids}


def edited(rng, text, edits):
    """A near copy, made up for the test: some words replaced."""
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_components_match_all_pairs(spark):
    rng = random.Random(3)
    rows = invented_documents(5)
    base = " ".join(f"v{rng.randrange(400)}" for _ in range(150))
    chain = base
    for n in range(40):
        rows.append((3000 + n, edited(rng, base, rng.randint(0, 6))))
        chain = edited(rng, chain, 2)  # each is near the one before, the last far from the first
        rows.append((4000 + n, chain))
    sets = {i: shingles(t, 3) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and
              100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, linked)
    got = minhash_dedup.near_duplicates(frame(spark, rows), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == \
        {i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert len(got) == len(rows)


def test_odd_rows_stay(spark):
    text = "the same eight words stand in this text"
    docs = frame(spark, [(None, text), (None, text), (3, text), (3, text), (1, ""), (2, None), (9, text + " too")])
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in minhash_dedup.near_duplicates(docs).collect())
    assert got == [(0, None, True), (0, None, True), (1, 1, True), (2, 2, True), (3, 3, True), (3, 3, True), (9, 3, False)]
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 16, (200, minhash_dedup.LANES), np.uint16)
    two = one.copy()
    for row in two:
        row[rng.choice(minhash_dedup.LANES, minhash_dedup.MAX_DISTANCE, replace=False)] ^= 1
    assert (minhash_dedup._index_keys(one) == minhash_dedup._index_keys(two)).any(axis=1).all()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(159, 61), (300, 200), (5, 5)]
    got = {r.id: r.component for r in frames.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = smallest_reachable({x for e in edges for x in e}, edges)
    assert got == want
