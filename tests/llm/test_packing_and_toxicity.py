import random
import zlib
from array import array

from tokenizers import Tokenizer

from ranklab.llm import packing, toxicity
from tests.llm.samples import frame, invented_documents


def test_pieces_match_the_tokenizer_and_fill_sequences(spark):
    definition = packing.tokenizer_definition()
    plain = Tokenizer.from_str(definition)
    rows = invented_documents(9, 150) + [(5000, "It's 'S WE'LL ÀÉ×÷ªµ Σίσυφος İstanbul é nb sp a b 12.5 <|endoftext|> x\x1cy ß中文"), (None, "no id")]
    capacity = 64
    found = packing.pack(packing.token_pieces(frame(spark, rows), definition, capacity), capacity).collect()
    want = {}
    for doc, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        for n, at in enumerate(range(0, len(ids), capacity)):
            own = ids[at:at + capacity]
            want[doc, n] = at, len(own), zlib.crc32(array("I", own).tobytes())
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == want and len(found) == len(want)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    gaps = []  # one piece after another, largest first, into the smallest gap that holds it
    for length in sorted((r.length for r in found), reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is None:
            gap = capacity
        else:
            gaps.remove(gap)
        gaps.append(gap - length)
    assert len(sequences) <= len(gaps)


def test_runs_place_every_piece_once():
    rng = random.Random(4)
    counts = {n: rng.randint(1, 400) for n in rng.sample(range(1, 101), 60)}
    used = {}
    for length, rank, many, first, width, offset in packing.best_fit_runs(counts, 100):
        for n in range(many):
            used.setdefault(first + n % width, []).append((offset + n // width * length, length))
        counts[length] -= many
    assert not any(counts.values())
    for places in used.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 100


def test_packed_sequences_hold_all_tokens(spark):
    docs = frame(spark, invented_documents(2, 40))
    pieces = packing.token_pieces(docs, packing.tokenizer_definition(), 64, with_ids=True)
    found = packing.packed_sequences(docs, packing.tokenizer_definition(), 64).collect()
    assert sum(len(r.ids) for r in found) == sum(r.length for r in pieces.collect())
    assert packing.packed_sequences(docs.limit(0), packing.tokenizer_definition()).count() == 0


def test_toxicity_generalises_to_unseen_texts(spark):
    # Made up for the test: a text is toxic when it holds one of three invented words.
    rng = random.Random(1)
    rows = []
    for n in range(1500):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(5, 60))]
        if n % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["Blarg", "zonk", "fnord!"])
        rows.append((n, " ".join(words)))
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(1000)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = frame(spark, rows)
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.score for r in model.score(docs).collect()}
    right = [(scores[n] >= 0.5) == (n % 3 == 0) for n in range(1000, 1500)]
    assert sum(right) / len(right) > 0.97
    accepted = model.accepted(docs)
    assert accepted.columns == docs.columns and accepted.count() == sum(s < 0.5 for s in scores.values())


def test_toxicity_of_odd_rows(spark):
    docs = frame(spark, [(None, None), (1, ""), (1, "word")])
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in model.score(docs).collect()] == [0.5] * 3
    assert model.score(docs.limit(0)).count() == 0
