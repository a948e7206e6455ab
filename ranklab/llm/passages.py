"""Windows of a fixed width that occur again elsewhere, in texts taken as words or as bytes.

Comparing every window would mean a row for every word or byte.  Instead each window is given to
the short gram inside it that hashes lowest.  Neighbouring windows mostly share that gram, and
equal windows always do, so a run of windows travels as one record: the bucket of its gram and
the hash of all that the run covers.

* Equal runs are repeats as a whole.
* A bucket with different runs is refined: its windows are compared one by one, each by the
  buckets of the grams at its later offsets.  These are the edges of repeated passages.

Each task settles what repeats among its own texts, some at a time, and sends on one record for
each different run, in the second step for each different window.  The owner of a bucket thus
meets all its runs, and the copies of a passage that very many texts share cost it few records.
Spark sorts the records by owner, and a task settles its owners one after another, so that what it
holds at a time is a small share of what it gets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklab.llm import arrays, repeats
from ranklab.llm.frames import release_memory, shuffle_partitions, stored

RECORDS_AT_ONCE = 1 << 18
OWNERS_A_TASK = 16
SPANS = "doc_id long, start long, many long, source_id long, source_start long, bucket long"
SPAN_COLUMNS = [x.split()[0] for x in SPANS.split(", ")]
BLOBS = "owner int, buckets binary, docs binary, starts binary, many binary"


@dataclass(frozen=True)
class Windows:
    """``width`` units make a window and ``gram`` units a gram.  ``codes`` turns the bytes and
    offsets of a run of texts into a 64-bit code for every unit and the first unit of every text.
    With ``keep_first`` the first occurrence, by ``doc_id`` and place, is no repeat."""

    width: int
    gram: int
    keep_first: bool
    codes: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _runs(kind: Windows, codes: np.ndarray, first: np.ndarray):
    """Every run of windows with the same lowest gram: text, start, length, bucket and whole hash."""
    ranges = arrays.Ranges(codes)
    grams = ranges.windows(kind.gram)
    counts = np.maximum(np.diff(first) - kind.width + 1, 0)
    starts, text = arrays.within(first[:-1], counts), np.repeat(np.arange(len(counts)), counts)
    if not len(starts):
        empty = np.empty(0, np.int64)
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64), grams
    lowest = arrays.lowest_in_window(grams, kind.width - kind.gram + 1)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    many = np.diff(np.append(at, len(starts)))
    start, lowest = starts[at], lowest[at]
    whole = arrays.mix(ranges.hash(start, start + many - 1 + kind.width) + (lowest - start).astype(np.uint64))
    return text[at], start, many, grams[lowest], whole, grams


def _settle(kind: Windows, kept: list[list[np.ndarray]]):
    """Compare records by their buckets, the first column and then the later ones.

    Returns spans that repeat, as columns of ``SPANS``, the buckets that hold different records, and
    the first of each kind of equal records.  ``kept`` is emptied, so that records are held only once.
    """
    records = [np.concatenate(x) for x in zip(*kept, strict=True)]
    kept.clear()
    order = np.lexsort((records[2], records[1], *records[0].T[::-1]))
    buckets, doc, start, many = (records.pop(0)[order] for _ in range(4))
    del order
    new = np.ones((2, len(doc)), bool)
    new[0, 1:] = buckets[1:, 0] != buckets[:-1, 0]
    new[1, 1:] = (buckets[1:] != buckets[:-1]).any(axis=1)
    top, same = np.cumsum(new, axis=1) - 1
    head = np.flatnonzero(new[1])
    # Rows that repeat a doc_id are one document: the same place in it is no other occurrence.
    other = (doc != doc[head][same]) | (start != start[head][same])
    size = np.bincount(same, other, len(head))
    source = head[same]
    if not kind.keep_first:
        second = np.full(len(head), len(doc))
        np.minimum.at(second, same[other], np.flatnonzero(other))
        source = np.where(other, source, np.minimum(second[same], len(doc) - 1))
    repeat = np.flatnonzero(other if kind.keep_first else size[same] > 0)
    spans = [doc[repeat], start[repeat], many[repeat], doc[source[repeat]], start[source[repeat]]]
    apart = np.bincount(top[head]) > 1
    return spans, buckets[new[0], 0][apart], [x[head] for x in (buckets, doc, start, many)]


def _joined(spans: list[np.ndarray]) -> list[np.ndarray]:
    """Spans, joined where one goes on in the text and in its source."""
    order = np.lexsort((spans[1], spans[0]))
    doc, start, many, source, at = (x[order] for x in spans)
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + many[:-1]) | (source[1:] != source[:-1]) \
        | (at[1:] - at[:-1] != start[1:] - start[:-1])
    first = np.flatnonzero(new)
    many = np.add.reduceat(many, first) if len(first) else many
    return [doc[first], start[first], many, source[first], at[first]]


def _span_rows(spans: list[np.ndarray], refine: np.ndarray) -> pa.RecordBatch:
    """A row for each span and for each bucket to refine."""
    none = pa.nulls(len(refine), pa.int64())
    both = lambda x: pa.concat_arrays([pa.array(x.astype(np.int64)), none])
    return pa.RecordBatch.from_arrays(
        [*map(both, spans), pa.concat_arrays([pa.nulls(len(spans[0]), pa.int64()), pa.array(refine.view(np.int64))])],
        SPAN_COLUMNS)


class Leads:
    """The least place, by ``doc_id`` and start, at which a task has met each of its runs.

    Beyond ``RECORDS_AT_ONCE`` runs it starts anew; runs are then only looked into once more.
    """

    def __init__(self):
        self.seen = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)

    def new(self, names: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Indices of the rows that are the first of their name so far."""
        before = len(self.seen[0])
        both = [np.concatenate(x) for x in zip(self.seen, (names, docs, starts), strict=True)]
        order = np.lexsort((both[2], both[1], both[0]))
        head = np.ones(len(order), bool)
        head[1:] = both[0][order][1:] != both[0][order][:-1]
        lead = order[head]
        if len(lead) > RECORDS_AT_ONCE:
            self.__init__()
        else:
            self.seen = tuple(x[lead] for x in both)
        return np.sort(lead[lead >= before]) - before


def _matched(docs: DataFrame, kind: Windows, records_of: Callable, last_step: bool) -> DataFrame:
    """Spans (and buckets to refine) from the records that ``records_of()`` makes of each batch."""
    tasks = shuffle_partitions(docs)
    owners = tasks * OWNERS_A_TASK
    types = (np.uint64, np.int64, np.int64, np.int64)

    def send(batches):
        kept, held = [], 0

        def flush():
            spans, _, on = _settle(kind, kept)
            if len(spans[0]):
                yield -1, [np.stack(_joined(spans)).tobytes()] + [b""] * 3
            owner = (on[0][:, 0] >> np.uint64(20)) % np.uint64(owners)
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(owners + 1))
            on = [x[order] for x in on]
            for own, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if b > a:
                    yield own, [x[a:b].tobytes() for x in on]

        def batch_of(rows):
            owner, blobs = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(owner, pa.int32()), *[pa.array(x, pa.binary()) for x in zip(*blobs, strict=True)]],
                                              [x.split()[0] for x in BLOBS.split(", ")])

        of_batch = records_of()
        for batch in batches:
            for records in of_batch(batch):
                kept.append(records)
                held += len(records[1])
                if held >= RECORDS_AT_ONCE:
                    yield batch_of(flush())
                    held = 0
        if held:
            yield batch_of(flush())
        release_memory()

    def receive(batches):
        kept, current = [], -1

        def settled():
            spans, refine, _ = _settle(kind, kept)
            return _span_rows(_joined(spans), refine[:0] if last_step else refine)

        for batch in batches:
            for row in range(batch.num_rows):
                owner, *blobs = (x[row].as_py() for x in batch.columns)
                if owner < 0:
                    yield _span_rows(list(np.frombuffer(blobs[0], np.int64).reshape(5, -1)), np.empty(0, np.uint64))
                    continue
                if owner != current and kept:
                    yield settled()
                current = owner
                kept.append([np.frombuffer(x, t) for x, t in zip(blobs, types, strict=True)])
                kept[-1][0] = kept[-1][0].reshape(-1, 2)
        if kept:
            yield settled()
        release_memory()

    # Spans that a task has settled itself go anywhere; records go to the owner of their bucket.
    target = F.when(F.col("owner") < 0, F.xxhash64("buckets")).otherwise(F.col("owner"))
    return docs.mapInArrow(send, BLOBS).repartition(tasks, target).sortWithinPartitions("owner").mapInArrow(receive, SPANS)


def repeated_spans(docs: DataFrame, kind: Windows) -> DataFrame:
    """Stored rows of ``SPANS``: ``many`` windows from ``start`` in ``doc_id`` repeat those at the source.

    ``docs`` has ``doc_id`` and ``text``; rows without a ``doc_id`` are left out.
    """
    def texts_of(batch):
        batch = batch.filter(batch.column("doc_id").is_valid())
        ids = batch.column("doc_id").to_numpy()
        for first, data, offsets in arrays.slices(batch.column("text")):
            codes, units = kind.codes(data, offsets)
            yield ids[first:first + len(offsets) - 1], units, _runs(kind, codes, units)

    def runs(batch):
        for ids, units, (text, start, many, bucket, whole, _) in texts_of(batch):
            yield np.stack([bucket, whole], axis=1), ids[text], start - units[text], many

    found = stored(_matched(docs, kind, lambda: runs, False), "repeated_runs")
    refine = found.where("bucket is not null").select("bucket")
    split = docs.sparkSession.sparkContext.broadcast(repeats.build(
        refine, lambda batch: batch.column("bucket").to_numpy().view(np.uint64), repeats.filter_bits(refine.count())))
    later = [*range(kind.gram, kind.width - kind.gram, kind.gram), kind.width - kind.gram]

    def windows_of_task():
        # Equal runs are settled, so only the first of them, by doc_id and place, is looked into.
        leads = Leads()

        def windows(batch):
            for ids, units, (text, start, many, bucket, whole, grams) in texts_of(batch):
                some = np.flatnonzero(split.value.added(bucket))
                some = some[leads.new(whole[some], ids[text[some]], (start - units[text])[some])]
                at, text = arrays.within(start[some], many[some]), np.repeat(text[some], many[some])
                name = grams[at]
                for offset in later:
                    name = arrays.mix(name * np.uint64(0x9E3779B97F4A7C15) + grams[at + offset])
                # Under the bucket of its run a window meets its equals, and its neighbours stay close.
                yield np.stack([np.repeat(bucket[some], many[some]), name], axis=1), ids[text], at - units[text], \
                    np.ones(len(at), np.int64)
        return windows

    edges = stored(_matched(docs, kind, windows_of_task, True), "repeated_edges")
    return found.where("bucket is null").unionByName(edges).drop("bucket")


def covered(spans, width: int, size: int) -> np.ndarray:
    """Which of ``size`` units the windows of ``spans`` cover."""
    change = np.zeros(size + 1, np.int64)
    for span in spans or ():
        change[min(span["start"], size)] += 1
        change[min(span["start"] + span["many"] - 1 + width, size)] -= 1
    return np.cumsum(change[:-1]) > 0
