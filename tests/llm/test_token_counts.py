import random

import pytest
from tokenizers import Tokenizer

from ranklab.llm import token_counts
from ranklab.llm.packing import tokenizer_definition
from tests.llm.samples import frame, invented_documents


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition(name="byte_bpe_50k.json")


def odd_texts():
    """Made-up texts with runs of white space, special strings and rare characters."""
    rng = random.Random(3)
    parts = [" ", "  ", "\n", " \n", "\t", "\r\n", "\xa0", "\x1c", "　", "\x85", "the", "Spark", "naïve", "don't",
             "'ll", "12345", "x9", "!!", "...", "<|endoftext|>", "<|endo", "日本語", "😀", "привет", "՘", "é", "\0",
             "zqxj", "࢏", "ʼs", "́"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(3000)]


def test_counts_equal_the_tokenizer(spark, definition):
    rows = invented_documents(5) + list(enumerate(odd_texts(), 5000)) + [(9000, "lorem  ipsum, " * 60_000), (9001, "x" * 3000)]
    tokenizer = Tokenizer.from_str(definition)
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows}
    got = token_counts.token_counts(frame(spark, rows), definition, 40).collect()
    assert {r.doc_id: r.n_tokens for r in got} == want and len(got) == len(rows)
    assert {r.doc_id: r.n_bytes for r in got} == {i: len((t or "").encode()) for i, t in rows}
    assert all(r.over_limit == (r.n_tokens > 40) for r in got)


def test_single_tokens_are_tokens(definition):
    tokenizer, singles = Tokenizer.from_str(definition), token_counts.single_tokens(definition)
    assert len(singles) > 40_000 and " the" in singles and "<|endoftext|>" not in singles
    assert all(len(tokenizer.encode(t).ids) == 1 for t in random.Random(1).sample(sorted(singles), 2000))


def test_settled_characters_split_alike(definition):
    split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
    for c in map(chr, range(0x530)):
        text = f"x{c}x1{c}1!{c}! {c} "
        assert [x[1] for x in split(text)] == [m.span() for m in token_counts.PRE_TOKENS.finditer(text)]


def test_odd_rows_and_other_tokenizers(spark, definition):
    docs = frame(spark, [(None, "a b"), (7, None), (7, "a b c"), (8, "")])
    assert sorted(r.n_tokens for r in token_counts.token_counts(docs, definition).collect()) == [0, 0, 2, 3]
    assert token_counts.token_counts(docs.limit(0), definition).count() == 0
    with pytest.raises(ValueError):
        token_counts.token_counts(docs, tokenizer_definition())
