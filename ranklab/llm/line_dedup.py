"""Removal of lines that several documents share, keeping each in its first document.

A line's key is the line without white space at its ends and with A-Z lower-cased.  Two Bloom
filters, of keys seen once and of keys seen again, are filled from all lines.  Only lines that
the second filter reports are shuffled: grouping by the whole key confirms them and chooses
the smallest ``doc_id``.  Documents that lose nothing are finished where they are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklab.llm import repeats
from ranklab.llm.frames import ids_and_texts, stored, table

MIN_CHARACTERS = 10
BYTES_A_LINE = 160  # only sizes the filters
WHITE = b" \t\n\v\f\r"


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
    return zip(batch.column("doc_id").to_pylist(),
               (x or b"" for x in batch.column("text").cast(pa.large_binary()).to_pylist()), strict=True)


def _keys(text: bytes, least: int) -> Iterator[tuple[int, bytes]]:
    """Number and key of the lines that are long enough to count."""
    for number, line in enumerate(text.split(b"\n")):
        if len(line) >= least and len(key := line.strip(WHITE).lower()) >= least \
                and (len(key) >= 4 * least or len(key.decode("utf-8", "replace")) >= least):
            yield number, key


def _name(key: bytes) -> bytes:
    return xxhash.xxh3_128_digest(key)


def repeated_lines(documents: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """The documents with the lines that they lose: ``doc_id``, ``text``, ``drop``.

    ``drop`` holds 128-bit names of keys and is null where nothing is dropped.  Rows that share a
    ``doc_id`` are one document; rows without one are never compared and lose nothing.  A null
    text counts as empty.
    """
    docs = ids_and_texts(documents)

    def keys_of(batch) -> tuple[list[int], list[bytes], np.ndarray]:
        # A document's own repeats don't make a line shared.
        own = [(i, k) for i, t in _texts(batch) if i is not None for k in {k for _, k in _keys(t, min_characters)}]
        ids, keys = zip(*own, strict=True) if own else ((), ())
        return ids, keys, np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    expected = repeats.text_bytes(docs) // BYTES_A_LINE
    seen = docs.sparkSession.sparkContext.broadcast(
        repeats.build(docs, lambda batch: keys_of(batch)[2], repeats.filter_bits(expected)))

    def suspected_lines(batches):
        for batch in batches:
            ids, keys, hashes = keys_of(batch)
            found = np.flatnonzero(seen.value.repeated(hashes)).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[n] for n in found], pa.int64()), pa.array([keys[n] for n in found], pa.binary()),
                 pa.array([_name(keys[n]) for n in found], pa.binary())], ["doc_id", "key", "name"])

    lines = stored(docs.mapInArrow(suspected_lines, "doc_id long, key binary, name binary"), "suspected_lines")
    # Stored apart, both sides of the join are shuffled by themselves, so a line of very many
    # documents is split over tasks.
    shared = stored(lines.groupBy("key", "name").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("name", "first"), "shared_lines")
    drop = lines.select("doc_id", "name").join(shared, "name").where("doc_id > first") \
        .groupBy("doc_id").agg(F.collect_set("name").alias("drop"))
    return repeats.join_few(docs, stored(drop, "dropped_lines"))


def remove_repeated_lines(documents: DataFrame, min_characters: int = MIN_CHARACTERS,
                          with_text: bool = True) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_lines`` before and ``n_dropped``, and its SHA-256.

    Without ``with_text`` the texts stay in the tasks, which is all that counting needs.
    """
    def clean(batches):
        for batch in batches:
            texts, lines, dropped = [], [], []
            for (_, text), drop in zip(_texts(batch), batch.column("drop").to_pylist(), strict=True):
                lines.append(text.count(b"\n") + 1)
                gone = set()
                if drop:
                    names = set(drop)
                    gone = {n for n, key in _keys(text, min_characters) if _name(key) in names}
                    text = b"\n".join(x for n, x in enumerate(text.split(b"\n")) if n not in gone)
                texts.append(text)
                dropped.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()),
                 *[pa.array(texts, pa.binary()).cast(pa.string())] * with_text],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"] + ["text"] * with_text)

    return repeated_lines(documents, min_characters).mapInArrow(
        clean, "doc_id long, n_lines long, n_dropped long, kept_sha256 string" + ", text string" * with_text)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document: how many lines it has and loses, and a digest of what is left."""
    return remove_repeated_lines(table(spark, root, "documents"), with_text=False)
