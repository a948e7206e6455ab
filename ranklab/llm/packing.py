"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Documents and gaps are sorted by size, and each document looks for its successor among the
gaps: the smallest one that holds it.  Where several want the same gap their rank decides, the
others move on to the next larger size, the gaps shrink, and the next size follows.

All pieces of one length are alike, and so are all gaps of one size.  The sweep therefore runs
over at most ``capacity`` classes with counts, whatever the number of documents, and gives
runs such as "ranks 0 to 9,999 of length 512 go to sequences 70,000 to 79,999 at 1,536".  Spark
ranks the pieces within their length and matches every piece with its run.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklab.llm.frames import ids_and_texts, release_memory, stored, table
from ranklab.llm.tokens import tokenizer_of

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = b"\0\0\0\0"
RUN_SCHEMA = "length long, first_rank long, many long, first_sequence long, width long, first_offset long"


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of equal pieces for runs of equal gaps, largest pieces first.

    A run ``(length, first_rank, many, first_sequence, width, offset)`` puts the pieces of that
    length with ranks from ``first_rank`` into ``width`` sequences in turn, one layer after another.
    """
    runs, sequences = [], 0
    sizes: list[int] = []
    gaps: dict[int, list[tuple[int, int]]] = {}

    def leave(size: int, first: int, width: int) -> None:
        if size and width:
            if size not in gaps:
                insort(sizes, size)
            gaps.setdefault(size, []).append((first, width))

    for length in sorted(counts, reverse=True):
        rank, many = 0, counts[length]
        while rank < many and (at := bisect_left(sizes, length)) < len(sizes):
            size = sizes[at]
            first, width = gaps[size].pop()
            taken = min(width, many - rank)
            if taken < width:
                gaps[size].append((first + taken, width - taken))
            if not gaps[size]:
                del gaps[size], sizes[at]
            runs.append((length, rank, taken, first, taken, capacity - size))
            leave(size - length, first, taken)
            rank += taken
        fit = capacity // length
        for width, layers in (((many - rank) // fit, fit), (1, (many - rank) % fit)):
            if width and layers:
                runs.append((length, rank, width * layers, sequences, width, 0))
                leave(capacity - layers * length, sequences, width)
                sequences, rank = sequences + width, rank + width * layers
    return runs


def numbered(batches):
    """Adds the task's number ``slot`` and each row's ``place`` among its rows of that length."""
    slot, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        order = np.argsort(lengths, kind="stable")
        kinds, first, many = np.unique(lengths[order], return_index=True, return_counts=True)
        before = np.array([seen.get(k, 0) for k in kinds.tolist()], np.int64)
        place = np.empty(len(lengths), np.int64)
        place[order] = np.arange(len(lengths)) + np.repeat(before - first, many)
        seen.update(zip(kinds.tolist(), (before + many).tolist(), strict=True))
        yield batch.append_column("slot", pa.array(np.full(len(lengths), slot), pa.int32())) \
            .append_column("place", pa.array(place, pa.int64()))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored rows that ``numbered`` has numbered."""
    spark = pieces.sparkSession
    by_slot = stored(pieces.groupBy("slot", "length").agg(F.count("*").alias("here")), "piece_lengths")
    counts = {r.length: r.many for r in by_slot.groupBy("length").agg(F.sum("here").alias("many")).collect()}
    runs = spark.createDataFrame(best_fit_runs(counts, capacity), RUN_SCHEMA)
    earlier = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    by_slot = by_slot.select("slot", "length", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(by_slot, ["slot", "length"]).withColumn("rank", F.col("place") + F.col("before"))
    turn = F.col("rank") - F.col("first_rank")
    # The runs are bounded by the number of lengths, so they can go to every task.
    return ranked.join(F.broadcast(runs), "length").where((turn >= 0) & (turn < F.col("many"))).select(
        *[c for c in pieces.columns if c not in ("slot", "place")],
        (F.col("first_sequence") + turn % F.col("width")).alias("sequence_id"),
        (F.col("first_offset") + F.expr("(rank - first_rank) div width") * F.col("length")).alias("offset"))


def token_pieces(documents: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """The token ids of every document and its end mark 0, cut only where they exceed ``capacity``.

    A null text counts as empty and gives the end mark alone.  Every row gives its own pieces,
    also where a ``doc_id`` is null or repeated.  ``definition`` is the tokenizer's JSON.
    """
    docs = ids_and_texts(documents)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids

    def cut(batches):
        tokenizer = tokenizer_of(shared.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(),
                                 batch.column("text").cast(pa.large_binary()).to_pylist(), strict=True):
                ids = tokenizer.encode(text or b"") + END_OF_DOCUMENT
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own),
                                 *[np.frombuffer(own, np.int32)] * with_ids))
            columns = zip(*rows, strict=True) if rows else [()] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, (_, kind) in
                                              zip(columns, fields, strict=True)], [n for n, _ in fields])
        tokenizer.forget()
        release_memory()

    return stored(docs.mapInArrow(
        lambda batches: numbered(cut(batches)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, "
        + "ids array<int>, " * with_ids + "slot int, place long"), "pieces")


def packed_sequences(documents: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, its ``ids`` and the ``doc_ids`` in order."""
    pieces = pack(token_pieces(documents, definition, capacity, with_ids=True), capacity)
    own = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(own.alias("own")).select(
        "sequence_id", F.flatten("own.ids").alias("ids"), F.col("own.doc_id").alias("doc_ids"))


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    return pack(token_pieces(table(spark, root, "documents"), tokenizer_definition()))
