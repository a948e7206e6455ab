import numpy as np

from ranklab.llm import embedding_dedup
from tests.llm.test_minhash import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int, unit string, id int"


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 20))
    rows = []
    for n in range(500):
        vector = (centres[n % 12] + rng.normal(size=20) * rng.choice([0.02, 0.12, 0.3])) * rng.choice([1, 7.5])
        rows.append([n * 3, vector.astype(np.float32).tolist(), int(n % 12 % 3)])
    for n in range(40):  # equal vectors, some under another label
        rows.append([5000 + n, rows[n % 4][1], rows[n % 4][2] if n % 5 else 9])
    odd = [[9000, None, 1], [9001, [0.0] * 20, 1], [9002, [float("nan")] + [1.0] * 19, 1], [9003, [None] + [1.0] * 19, 1],
           [9004, rows[0][1], None], [9005, [1.0, 2.0], 1], [9006, [2.0, 4.0], 1], [9007, [], 1], [9008, [float("inf")] * 20, 1]]
    good = {i: (label, np.array(v, np.float64) / np.linalg.norm(v)) for i, v, label in rows}
    good |= {9005: (1, np.array([1, 2]) / 5 ** 0.5), 9006: (1, np.array([1, 2]) / 5 ** 0.5)}
    linked = [(a, b) for a, (k, x) in good.items() for b, (m, y) in good.items()
              if a < b and k == m and len(x) == len(y) and x @ y >= 0.98]
    want = smallest_reachable([r[0] for r in rows + odd], linked)
    docs = spark.createDataFrame([(*r, "u", 0) for r in rows + odd], SCHEMA).repartition(3)
    got = embedding_dedup.near_vectors(docs, tile_rows=40).collect()
    count = {i: sum(i in pair for pair in linked) for i in want}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (count[i], want[i], want[i] == i) for i in want}
    assert len(got) == len(want) and max(count.values()) > 10


def test_odd_rows_link_with_nothing(spark):
    docs = spark.createDataFrame([(None, [1.0], 1, "", 0), (None, [1.0], 1, "", 0), (4, [1.0], 1, "", 0), (4, [1.0], 1, "", 0)], SCHEMA)
    got = sorted((r.vec_id or 0, r.n_links, r.kept) for r in embedding_dedup.near_vectors(docs).collect())
    assert got == [(0, 0, True), (0, 0, True), (4, 1, True), (4, 1, True)]
    assert embedding_dedup.near_vectors(docs.limit(0)).count() == 0
