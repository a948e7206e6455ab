"""Groups of documents that are equal apart from white space.

The index is an extendible hash table.  A directory over the leading bits of the keys doubles
until no bucket holds more than ``BUCKET_ROWS`` entries, and each bucket belongs to one task.
That task walks its key range in order, compares the bytes of the texts that share a key, chains
those that differ, and writes the finished chains to the shared folder.

Only texts whose key may occur twice travel to an owner, and equal texts of one batch travel
as one entry.  So a text with very many copies costs its owner one entry per batch.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklab.llm import repeats
from ranklab.llm.frames import ids_and_texts, shared_ids, shuffle_partitions, stored, table, tidy, without

BUCKET_ROWS = 20_000
WHITE = b" \t\n\v\f\r"


def _normal(texts: pa.Array) -> list[bytes]:
    return [(x or b"").translate(None, WHITE) for x in texts.cast(pa.large_binary()).to_pylist()]


def _fingerprints(batches):
    for batch in batches:
        digests = [hashlib.sha256(x).digest() for x in _normal(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([int.from_bytes(d[:8], "big", signed=True) for d in digests], pa.int64()),
             pa.array(digests, pa.binary())], ["doc_id", "key", "digest"])


def bucket_starts(counts: dict[int, int], depth: int, capacity: int) -> np.ndarray:
    """First key of every bucket, when overfull ones are halved up to ``depth`` leading bits.

    ``counts`` has the entries by the leading ``depth`` bits of the signed key.
    """
    half = 1 << depth >> 1
    sums = np.concatenate([[0], np.cumsum([counts.get(x - half, 0) for x in range(1 << depth)])])
    starts, open_ = [], [(0, 1 << depth)]
    while open_:
        low, high = open_.pop()
        if sums[high] - sums[low] <= capacity or high - low == 1:
            starts.append((low - half) << (64 - depth) if depth else -(1 << 63))
        else:
            open_ += [(low, (low + high) // 2), ((low + high) // 2, high)]
    return np.sort(np.array(starts, np.int64))


def _chains(batches):
    """Entries in key order to one row per distinct text of a key: its best row and its size."""
    key, chain = None, []

    def rows():
        return pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in done], kind) for i, kind in
             enumerate((pa.binary(), pa.int64(), pa.int64()))], ["digest", "keep_id", "group_size"])

    done: list = []
    for batch in batches:
        for k, body, n, chars, doc in zip(*(batch.column(c).to_pylist() for c in
                                            ("key", "body", "n", "n_chars", "best_id")), strict=True):
            if k != key:
                done += [(hashlib.sha256(x[0]).digest(), -x[3], x[1]) for x in chain if x[1] > 1]
                key, chain = k, []
                if len(done) >= 1000:
                    yield rows()
                    done = []
            for link in chain:
                if link[0] == body:
                    link[1] += n
                    link[2:] = max(link[2:], [chars, -doc])
                    break
            else:
                chain.append([body, n, chars, -doc])
    done += [(hashlib.sha256(x[0]).digest(), -x[3], x[1]) for x in chain if x[1] > 1]
    yield rows()


def duplicate_groups(documents: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``kept``.

    The row with the most characters stays, then the one with the smallest ``doc_id``.  A null
    text counts as empty.  Rows without a ``doc_id`` stay and are compared with nothing.  Rows
    that repeat a ``doc_id`` count one by one and share its fate.
    """
    docs = ids_and_texts(documents)
    prints = stored(docs.mapInArrow(tidy(_fingerprints), "doc_id long, key long, digest binary"), "fingerprints")
    with_id = prints.where("doc_id is not null")
    rows = with_id.count()
    seen = repeats.build(with_id.select("key"), lambda b: b.column("key").to_numpy().view(np.uint64),
                         repeats.filter_bits(rows))
    # The directory needs counts only a few bits deeper than an even spread would.
    depth = min(20, max(0, (rows // bucket_rows).bit_length() + 2))
    counts = {x[0]: x[1] for x in with_id.groupBy(F.expr(f"shiftright(key, {64 - depth})") if depth else F.lit(0))
              .count().toLocalIterator()}
    shared = docs.sparkSession.sparkContext.broadcast((seen, bucket_starts(counts, depth, bucket_rows)))

    def entries(batches):
        seen, starts = shared.value
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("doc_id")))
            own: dict[bytes, list[int]] = {}
            sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
            for doc, size, body in zip(batch.column("doc_id").to_pylist(), sizes, _normal(batch.column("text")), strict=True):
                entry = own.setdefault(body, [0, size, -doc])
                entry[0] += 1
                entry[1:] = max(entry[1:], [size, -doc])
            keys = np.array([int.from_bytes(hashlib.sha256(x).digest()[:8], "big", signed=True) for x in own], np.int64)
            few = [(int(k), body, *x) for k, maybe, (body, x) in
                   zip(keys, seen.repeated(keys.view(np.uint64)), own.items(), strict=True) if maybe]
            k, body, n, size, doc = zip(*few, strict=True) if few else ((),) * 5
            bucket = np.searchsorted(starts, np.array(k, np.int64), "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket, pa.int32()), pa.array(k, pa.int64()), pa.array(body, pa.binary()), pa.array(n, pa.int64()),
                 pa.array(size, pa.int64()), pa.array([-x for x in doc], pa.int64())],
                ["bucket", "key", "body", "n", "n_chars", "best_id"])

    index = stored(
        docs.mapInArrow(tidy(entries), "bucket int, key long, body binary, n long, n_chars long, best_id long")
        .repartition(shuffle_partitions(docs), "bucket").sortWithinPartitions("bucket", "key")
        .mapInArrow(tidy(_chains), "digest binary, keep_id long, group_size long"), "exact_index")
    joined = prints.join(index, (prints.digest == index.digest) & prints.doc_id.isNotNull(), "left")
    return joined.select(
        "doc_id", prints.digest, F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for it, the size of its group and its digest."""
    return duplicate_groups(table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def distinct_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stay, with all their columns.

    Of rows that repeat both a ``doc_id`` and its text one stays; rows without a ``doc_id`` all stay.
    """
    groups = stored(duplicate_groups(documents).select("doc_id", "kept"), "kept_documents")
    kept = without(documents, groups.where(~F.col("kept")))
    twice = shared_ids(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1"), "repeated_ids")
    body = next(n for n in (f"body{i}" for i in range(len(documents.columns) + 1)) if n not in documents.columns)
    once = kept.join(twice, "doc_id", "left_semi").withColumn(body, F.regexp_replace("text", r"[\x20\x09-\x0D]", "")) \
        .dropDuplicates(["doc_id", body]).select(documents.columns)
    return without(kept, twice).unionByName(once)
