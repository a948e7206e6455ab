"""Removal of byte strings that occurred before, by bucket-pointer refinement of suffixes.

Suffixes start in the bucket of a gram of half the length sought.  Buckets are refined by the
bucket identifiers of later offsets: first for whole runs of suffixes at once, then, where a
bucket splits, suffix by suffix, until the full length is covered.  The identifiers made for the
first step serve the later one.  ``passages`` holds the buckets; a full suffix array, which would need
a row for every byte, is never built.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklab.llm import arrays, repeats
from ranklab.llm.frames import ids_and_texts, table
from ranklab.llm.passages import Windows, covered, repeated_spans

LENGTH = 100


def _byte_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return arrays.BYTE_CODES[data], offsets


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, the remaining bytes as ``body``, ``n_bytes``, ``n_removed``, ``n_spans`` and the SHA-256.

    The first occurrence, by ``doc_id`` and then by place, stays.  ``body`` is binary, as a cut may
    fall inside a character.  A null text counts as empty.  Rows that repeat a ``doc_id`` are one
    document; rows without one lose nothing.
    """
    docs = ids_and_texts(documents)
    found = repeated_spans(docs, Windows(length, (length + 1) // 2, True, _byte_codes)).groupBy("doc_id") \
        .agg(F.collect_list(F.struct("start", "many")).alias("spans"))

    def clean(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()).to_pylist(),
                                   batch.column("spans").to_pylist(), strict=True):
                left, removed, runs = text or b"", 0, 0
                if spans:
                    gone = covered(spans, length, len(left))
                    removed, runs = int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                    left = np.frombuffer(left, np.uint8)[~gone].tobytes()
                rows.append((left, len(text or b""), removed, runs, hashlib.sha256(left).hexdigest()))
            left, n, removed, runs, digest = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(left, pa.binary()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(digest, pa.string())],
                ["doc_id", "body", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return repeats.join_few(docs, found).mapInArrow(
        clean, "doc_id long, body binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the bytes of any 100-byte string that occurred before."""
    return remove_repeated_strings(table(spark, root, "documents")).drop("body")
