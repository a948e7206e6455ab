"""Removal of word passages that occur more than once, by a relative Lempel-Ziv parse.

The corpus is its own reference, indexed in blocks that each own a range of phrase hashes.  A
document is looked up in every block that can hold a match, first by runs of windows and then,
at the edges of repeated passages, window by window.  ``passages`` does the lookups.  From each
match a factor goes on, in both directions, while the text and its source agree.  Removal needs
only the words that matches cover, which longer factors don't change, so it takes the matches.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklab.llm import arrays, repeats
from ranklab.llm.frames import ids_and_texts, table
from ranklab.llm.passages import Windows, covered, repeated_spans

WORDS = 50


def _word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, first = arrays.words(data, offsets)
    return arrays.Ranges(arrays.BYTE_CODES[data]).hash(start, end), first


def _kind(words: int) -> Windows:
    return Windows(words, (words + 1) // 2, False, _word_codes)


def _extended(own: list[bytes], source: list[bytes], matches: list[dict], words: int):
    """Start, length and start in the source of each match, taken as far as both texts agree."""
    ends: dict[int, int] = {}
    for start, at in sorted((m["start"], m["source_start"]) for m in matches):
        shift = at - start
        if start < ends.get(shift, 0):  # lies in the factor before
            continue
        end = start
        while end < len(own) and end + shift < len(source) and own[end] == source[end + shift]:
            end += 1
        if end - start < words:
            continue
        while start and start + shift and own[start - 1] == source[start - 1 + shift]:
            start -= 1
        ends[shift] = end
        yield start, end - start, start + shift


def factors(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """The factors of all documents: ``doc_id``, ``start``, ``length``, ``source_id``, ``source_start``, in words.

    Every window of ``words`` words that starts anywhere else too lies in a factor.  No factor can
    go on in its source, and none lies within another one of its document.
    """
    docs = ids_and_texts(documents)
    matches = repeated_spans(docs, _kind(words)).groupBy("doc_id", "source_id") \
        .agg(F.collect_list(F.struct("start", "source_start")).alias("matches"))
    texts = docs.dropDuplicates(["doc_id"])
    pairs = matches.join(texts, "doc_id").join(
        texts.select(F.col("doc_id").alias("source_id"), F.col("text").alias("source")), "source_id")

    def extend(batches):
        for batch in batches:
            texts, sources = (batch.column(x).cast(pa.large_binary()).to_pylist() for x in ("text", "source"))
            rows = [(doc, start, length, source_id, at) for doc, source_id, text, source, found in zip(
                        batch.column("doc_id").to_pylist(), batch.column("source_id").to_pylist(), texts, sources,
                        batch.column("matches").to_pylist(), strict=True)
                    for start, length, at in _extended(text.split(), source.split(), found, words)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else ((),) * 5)],
                ["doc_id", "start", "length", "source_id", "source_start"])

    before = Window.partitionBy("doc_id").orderBy("start", F.desc("length"), "source_id", "source_start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    return pairs.mapInArrow(extend, "doc_id long, start long, length long, source_id long, source_start long") \
        .withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0))).where(end > F.col("reached")).drop("reached")


def remove_repeated_passages(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the SHA-256 of the text.

    Every occurrence goes, the first too.  Kept words are joined by one space.  A null text has
    no words.  Rows that repeat a ``doc_id`` are one document; rows without one lose nothing.
    """
    docs = ids_and_texts(documents)
    found = repeated_spans(docs, _kind(words)).groupBy("doc_id") \
        .agg(F.collect_list(F.struct("start", "many")).alias("spans"))

    def clean(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()).to_pylist(),
                                   batch.column("spans").to_pylist(), strict=True):
                own = (text or b"").split()
                gone = covered(spans, words, len(own)) if spans else np.zeros(len(own), bool)
                left = b" ".join([w for w, out in zip(own, gone.tolist(), strict=True) if not out] if spans else own)
                rows.append((left, len(own), int(gone.sum()), hashlib.sha256(left).hexdigest()))
            left, n, removed, digest = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(left, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(digest, pa.string())],
                ["doc_id", "text", "n_words", "n_removed", "kept_sha256"])

    return repeats.join_few(docs, found).mapInArrow(
        clean, "doc_id long, text string, n_words long, n_removed long, kept_sha256 string")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the words of any 35-word window that occurs elsewhere."""
    return remove_repeated_passages(table(spark, root, "documents"), words=35).drop("text")
