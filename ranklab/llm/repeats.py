"""Two Bloom filters over 64-bit hashes: one of those seen once, one of those seen again.

A hash that occurs twice is always found in the second filter; one that occurs once is found
there only by chance.  The filters have a fixed largest size, so they can be sent to every
task.  Past that size they let more single hashes through, and callers confirm exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklab.llm.arrays import mix

LEAST_BITS, MOST_BITS = 20, 28
SEGMENT_BYTES = 1 << 14
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class RepeatFilter:
    def __init__(self, bits: int, once: np.ndarray | None = None, again: np.ndarray | None = None):
        self.bits = bits
        self.once = np.zeros(1 << (bits - 3), np.uint8) if once is None else once
        self.again = np.zeros(1 << (bits - 3), np.uint8) if again is None else again

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for probe in PROBES:
            place = (hashes * np.uint64(probe)) >> np.uint64(64 - self.bits)
            yield (place >> np.uint64(3)).astype(np.int64), \
                np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    def _test(self, filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for byte, bit in self._places(hashes):
            found &= (filled[byte] & bit) != 0
        return found

    def _set(self, filled: np.ndarray, hashes: np.ndarray) -> None:
        for byte, bit in self._places(hashes):
            np.bitwise_or.at(filled, byte, bit)

    def add(self, hashes: np.ndarray) -> None:
        hashes, counts = np.unique(hashes, return_counts=True)
        self._set(self.again, hashes[(counts > 1) | self._test(self.once, hashes)])
        self._set(self.once, hashes)

    def added(self, hashes: np.ndarray) -> np.ndarray:
        """True where a hash may have been added; never False where it was."""
        return self._test(self.once, hashes)

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """True where a hash may have been added more than once; never False where it was."""
        return self._test(self.again, hashes)


def filter_bits(expected: int) -> int:
    """About ten bits for each expected hash, as a power of two between the fixed limits."""
    return min(MOST_BITS, max(LEAST_BITS, int(10 * max(expected, 1)).bit_length()))


def build(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], bits: int) -> RepeatFilter:
    """Fill the filters from every row of ``df``.

    One filter pair is filled per task slot, not per input split, so what is shuffled depends
    on the cluster and not on the data.  Segments of the pairs are then merged by position.
    """
    def fill(batches):
        own = RepeatFilter(bits)
        for batch in batches:
            own.add(hashes_of(batch))
        step = min(SEGMENT_BYTES, len(own.once))
        for at in range(0, len(own.once), step):
            once, again = own.once[at:at + step], own.again[at:at + step]
            if once.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at], pa.int64()), pa.array([once.tobytes()], pa.binary()),
                     pa.array([again.tobytes()], pa.binary())], ["at", "once", "again"])

    def merge(table: pa.Table) -> pa.Table:
        once = again = None
        for o, a in zip(table.column("once"), table.column("again"), strict=True):
            o, a = np.frombuffer(o.as_py(), np.uint8), np.frombuffer(a.as_py(), np.uint8)
            once, again = (o, a) if once is None else (once | o, again | a | (once & o))
        return pa.table({"at": table.column("at")[:1], "once": [once.tobytes()],
                         "again": [again.tobytes()]}, schema=table.schema)

    schema = "at long, once binary, again binary"
    slots = df.sparkSession.sparkContext.defaultParallelism
    merged = RepeatFilter(bits)
    for row in df.coalesce(slots).mapInArrow(fill, schema).groupBy("at").applyInArrow(merge, schema) \
            .toLocalIterator():
        merged.once[row.at:row.at + len(row.once)] = np.frombuffer(row.once, np.uint8)
        merged.again[row.at:row.at + len(row.again)] = np.frombuffer(row.again, np.uint8)
    return merged


def text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def join_few(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents`` with the columns of ``found`` for their ``doc_id``, or nulls.

    ``found`` has one row an id and covers a part of the documents.  Only documents whose id may
    be among them are shuffled; the others are passed on where they are read.
    """
    def hashes(batch):
        ids = batch.column("doc_id")
        return mix(ids.fill_null(0).to_numpy().view(np.uint64)), np.asarray(ids.is_valid())

    known = documents.sparkSession.sparkContext.broadcast(
        build(found.select("doc_id"), lambda batch: hashes(batch)[0], filter_bits(found.count())))

    def choose(inside: bool):
        def run(batches):
            for batch in batches:
                ids, valid = hashes(batch)
                yield batch.filter(pa.array((known.value.added(ids) & valid) == inside, pa.bool_()))
        return documents.mapInArrow(run, documents.schema)

    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in found.schema if f.name != "doc_id"]
    return choose(True).join(found, "doc_id", "left").unionByName(choose(False).select("*", *rest))
