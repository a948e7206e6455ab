import hashlib
import itertools
import math
import os
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ranklab.llm import subword_sampling
from tests.llm.samples import frame, invented_documents


@pytest.fixture(scope="module")
def model():
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def test_samples_differ_and_decode_to_their_text(spark, model):
    rows = [*invented_documents(), (5000, "a ▁ b   tab\t\n 中文 " + "z" * 3000)]
    texts = {i: t or "" for i, t in rows}
    found = subword_sampling.sampled_segmentations(frame(spark, rows), ["doc_id"], model).collect()
    sampler = subword_sampling.SubwordSampler(model)
    seen = Counter()
    for r in found:
        assert sampler.decode(r.ids) == texts[r.doc_id] and 0 <= r.inclusion <= 1
        seen[r.doc_id] += 1
    assert len({(r.doc_id, tuple(r.ids)) for r in found}) == len(found)
    # Very short texts may have fewer segmentations than samples asked for.
    assert all(seen[i] == 3 if len(t) > 5 else 1 <= seen[i] <= 3 for i, t in texts.items())


def test_tables_of_ids_decode_to_their_texts(spark, model):
    rows = [*invented_documents(), (5000, "a ▁ b   tab\t\n 中文 " + "z" * 3000)]
    samples = subword_sampling.sampled_segmentations(frame(spark, rows), ["doc_id"], model)
    found = subword_sampling.decoded_texts(samples, model).collect()
    assert {(r.doc_id, r.text) for r in found} == {(i, t or "") for i, t in rows}
    half = subword_sampling.SubwordSampler(model).bytes[0xC3]  # the first byte of a character alone
    odd = spark.createDataFrame([(1, None), (2, []), (3, [half, half])], "n int, ids array<int>")
    assert {r.n: r.text for r in subword_sampling.decoded_texts(odd, model).collect()} == {1: None, 2: "", 3: "\ufffd"}


def test_every_document_is_sampled_and_decoded(spark, small_root):
    want = {(i, hashlib.sha256((t or "").encode()).hexdigest())
            for i, t in spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()}
    found = subword_sampling.sampled_documents(spark, small_root).select("doc_id", "text_sha256").collect()
    assert {tuple(r) for r in found} == want


def test_pairs_come_as_often_as_drawing_without_replacement_says(model):
    sampler = subword_sampling.SubwordSampler(model)
    rounds = list(sampler.sample(["the"], 1000, np.zeros(1, np.uint64)))
    everything = {tuple(ids.to_pylist()[0]): math.exp(p[0]) for _, ids, p, _ in rounds}
    assert len(everything) == len(rounds)
    assert sum(everything.values()) == pytest.approx(1)
    draws = 200_000
    first, second = (ids.to_pylist() for _, ids, _, _ in sampler.sample(["the"] * draws, 2, np.arange(draws, dtype=np.uint64)))
    pairs = Counter((tuple(a), tuple(b)) for a, b in zip(first, second, strict=True))
    for a, b in itertools.permutations(everything, 2):
        want = everything[a] * everything[b] / (1 - everything[a])
        assert pairs[a, b] / draws == pytest.approx(want, abs=4 * math.sqrt(want / draws) + 2e-5)


def test_inclusion_weighs_samples_back_to_the_whole(model):
    sampler = subword_sampling.SubwordSampler(model)
    draws = 50_000
    texts = ["other words"] * draws
    weighed = sum((np.exp(p) / inclusion).sum() for _, _, p, inclusion in sampler.sample(texts, 3, np.arange(draws, dtype=np.uint64)))
    assert weighed / draws == pytest.approx(1, abs=0.02)


def test_samples_do_not_depend_on_the_texts_beside(model):
    sampler = subword_sampling.SubwordSampler(model)
    texts = ["same words here", "", "other words", "same  words here "]
    seeds = np.arange(4, dtype=np.uint64)
    together = [dict(zip(rows.tolist(), ids.to_pylist(), strict=True)) for rows, ids, _, _ in sampler.sample(texts, 3, seeds)]
    for i, text in enumerate(texts):
        alone = [ids.to_pylist()[0] for _, ids, _, _ in sampler.sample([text], 3, seeds[i:i + 1])]
        assert alone == [r[i] for r in together if i in r]


def test_pieces_can_lie_anywhere_in_a_very_long_word(model):
    sampler = subword_sampling.SubwordSampler(model)
    word = "the" * 700
    inner = set()
    for _, found, _, _ in sampler.sample([word] * 40, 1, np.arange(40, dtype=np.uint64)):
        for ids in found.to_pylist():
            at = -1  # the space before the word
            for i in ids:
                inner |= set(range(at + 1, at + len(sampler.texts[i])))
                at += len(sampler.texts[i])
    assert inner >= {p for p in range(1, len(word)) if p % 3}


def test_a_slice_decodes_only_its_own_ids(model):
    decoder = subword_sampling.SubwordDecoder(model)
    ids = pa.array([[decoder.bytes[ord(" ")], decoder.bytes[b]] for b in b"abcdef"], pa.list_(pa.int32()))
    taken = []
    spelled = decoder.spelled
    decoder.spelled = SimpleNamespace(take=lambda x: taken.append(len(x)) or spelled.take(x))
    assert decoder.decode_all(ids.slice(2, 3)).to_pylist() == ["c", "d", "e"]
    assert taken == [6]
