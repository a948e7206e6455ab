"""Token ids of whole texts, with a cache of the words that a worker has met."""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer, pre_tokenizers

CACHED_WORDS = 1 << 18

# Words of these characters are normalised by lower-casing alone: ASCII and the Latin-1 letters.
SIMPLE = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordTokenizer:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    It serves tokenizers that drop white space, lower-case, and split words at digits and
    punctuation before merging, so that each word's ids depend on that word alone.  Words of
    simple characters go straight to the merge model; all others take the tokenizer's full path.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7)]
        self.as_bytes = {ord(c): level.pre_tokenize_str(c)[0][0] for c in letters}
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= CACHED_WORDS:
                self.parts.clear()
            ids = self.parts[part] = array(
                "I", [t.id for t in self.model.tokenize(part.translate(self.as_bytes))]).tobytes()
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if SIMPLE.fullmatch(text) and "<|" not in text:
            ids = b"".join(map(self._part, PARTS.findall(text.lower())))
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        self.words[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids as unsigned 32-bit integers in the machine's (little-endian) order."""
        words = text.split()
        ids = list(map(self.words.get, words))
        if None in ids:
            ids = [self._word(w) if x is None else x for w, x in zip(words, ids, strict=True)]
        return b"".join(ids)

    def forget(self) -> None:
        """Drop the cached words."""
        self.words.clear()
        self.parts.clear()


_ready: dict[int, WordTokenizer] = {}


def tokenizer_of(definition: str) -> WordTokenizer:
    """One tokenizer a worker process, kept between tasks."""
    key = hash(definition)
    if key not in _ready:
        _ready.clear()
        _ready[key] = WordTokenizer(definition)
    return _ready[key]
