"""Token counts of whole texts, without building their tokens.

Most words of a text are themselves entries of the vocabulary.  ``single_tokens`` finds out
beforehand which entries the tokenizer gives back as one token; a pre-token among them counts one
without any merging.  Only the rest goes through the merges, and each worker remembers its counts.

Texts are cut before every space that a visible character follows.  Byte-level tokenizers never
form a pre-token across such a place, so the counts of the parts add up to that of the text.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from ranklab.llm.frames import ids_and_texts, table
from ranklab.llm.packing import tokenizer_definition

TOKEN_LIMIT = 512
CACHED_PARTS = 1 << 19
CACHED_LENGTH = 64
# The pre-tokens of byte-level tokenizers: contractions, words, numbers, other marks, white space.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Beyond the Cyrillic letters, libraries can differ in the Unicode version that they know.
UNSETTLED = re.compile("[^\0-ԯ]")
UNSAFE_SPACE = re.compile(r"\s \s|\s \Z")
SAFE_SPACE = re.compile(r" (?=\S)")


def single_tokens(definition: str) -> frozenset[str]:
    """The pre-tokens that the tokenizer encodes as exactly one token, each by its own trial."""
    tokenizer = Tokenizer.from_str(definition)
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ids = [i for text, i in tokenizer.get_vocab().items() if text not in added]
    texts = [t for t in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
             if "�" not in t and not UNSETTLED.search(t) and PRE_TOKENS.fullmatch(t)]
    texts = [t for t in texts if PRE_TOKENS.findall(t) == [t]]
    return frozenset(t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True)
                     if len(e.ids) == 1)


class Counts(dict):
    """Token counts by text; missing ones are computed, and forgotten again when there are too many."""

    def __init__(self, count, known: frozenset[str] = frozenset()):
        super().__init__(dict.fromkeys(known, 1))
        self.count, self.known, self.limit = count, known, len(known) + CACHED_PARTS

    def __missing__(self, text: str) -> int:
        many = self.count(text)
        if len(text) <= CACHED_LENGTH:
            if len(self) >= self.limit:
                self.clear()
                self.update(dict.fromkeys(self.known, 1))
            self[text] = many
        return many


class TokenCounter:
    """Counts tokens as ``len(Tokenizer.encode(text, add_special_tokens=False).ids)`` does.

    It serves byte-level tokenizers without normaliser, prefix space or truncation.  Added tokens
    in a text count one each, as they do by default.
    """

    def __init__(self, definition: str, singles: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0x530)}
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.merged = Counts(lambda t: len(self.tokenizer.model.tokenize(t.translate(self.as_bytes))), singles)
        self.parts = Counts(lambda t: self._part(" " + t))

    def _part(self, part: str) -> int:
        if UNSETTLED.search(part):
            return len(self.tokenizer.encode(part, add_special_tokens=False).ids)
        return sum(map(self.merged.__getitem__, PRE_TOKENS.findall(part)))

    def count(self, text: str) -> int:
        if self.added and self.added.search(text):
            pieces = self.added.split(text)
            return len(pieces) - 1 + sum(map(self.count, pieces))
        if not text:
            return 0
        first, *parts = SAFE_SPACE.split(text) if UNSAFE_SPACE.search(text) else text.split(" ")
        return (self._part(first) if first else 0) + sum(map(self.parts.__getitem__, parts))


def check(definition: str) -> None:
    """Raise ``ValueError`` for tokenizers whose counts the cuts of this module could change."""
    parts = json.loads(definition)
    level = parts.get("pre_tokenizer") or {}
    plain = level.get("type") == "ByteLevel" and level.get("use_regex", True) and not level.get("add_prefix_space")
    flags = any(t[f] for t in parts.get("added_tokens", ()) for f in ("single_word", "lstrip", "rstrip"))
    if not plain or flags or parts.get("normalizer") or parts.get("truncation") or parts.get("padding"):
        raise ValueError("token counts need a byte-level tokenizer without normaliser, prefix space or truncation")


@lru_cache(maxsize=1)
def counter_of(definition: str, singles: frozenset[str]) -> TokenCounter:
    """One counter a worker process, kept between tasks."""
    return TokenCounter(definition, singles)


def token_counts(documents: DataFrame, definition: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``documents``.

    A null text counts as empty and has no tokens.  Rows with a null or repeated ``doc_id`` are
    counted one by one; other columns are not read.  ``definition`` is the tokenizer's JSON.
    """
    check(definition)
    docs = ids_and_texts(documents)
    shared = docs.sparkSession.sparkContext.broadcast((definition, single_tokens(definition)))

    def count(batches):
        counter = counter_of(*shared.value)
        for batch in batches:
            texts = batch.column("text")
            many = pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), many,
                 pc.greater(many, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of every document, and whether they exceed a context of 512."""
    return token_counts(table(spark, root, "documents"), tokenizer_definition(name="byte_bpe_50k.json"))
