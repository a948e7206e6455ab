"""Stretches of a text in which the same words come round again and again.

A stretch with period p holds many squares, pairs of equal neighbours of p words each.  Only the
last of them is followed by a word that breaks the period; such a square is called branching.
Branching squares are found in an enhanced suffix array of the words: in an interval of suffixes
that agree on their first d words, a suffix i of one child and a suffix i + d or i - d of another
are a square.  It is enough to look from the smaller child, by the inverse suffix array, so n words
cost about n log n lookups, and no tree is built.  Each branching square is then rotated to the
left while the words allow it, which gives the whole run.

The texts of a batch share one array.  The codes of their words differ, so suffixes of different
texts never agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklab.llm import arrays
from ranklab.llm.frames import ids_and_texts

MIN_WORDS = 6
MIN_REPEATS = 4
SLICE_WORDS = 1 << 16
RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of the substrings of 1, 2, 4, ... codes from every place, until all of them differ.

    A rank is the number of smaller substrings plus one.  Each list ends with a rank 0 for the place
    behind the last code.
    """
    n = len(codes)
    _, code, size = np.unique(codes, return_inverse=True, return_counts=True)
    levels, width = [np.append((np.cumsum(size) - size)[code] + 1, 0)], 1
    while True:
        rank = levels[-1]
        size = np.bincount(rank, minlength=n + 2)
        open_ = np.flatnonzero(size[rank] > 1)
        if not len(open_):
            return levels
        later = rank[np.minimum(open_ + width, n)]
        order = np.lexsort((later, rank[open_]))
        place, own, later = open_[order], rank[open_][order], later[order]
        group = np.ones(len(place), bool)
        group[1:] = own[1:] != own[:-1]
        new = group.copy()
        new[1:] |= later[1:] != later[:-1]
        at = np.arange(len(place))
        rank = rank.copy()
        rank[place] = own + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        levels.append(rank)
        width *= 2


def common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many codes from the places ``a`` and ``b`` on, or before them, are equal."""
    n, total = len(levels[0]) - 1, np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        width = 1 << level
        x, y = (a - total - width, b - total - width) if backwards else (a + total, b + total)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) + width <= n)
        same = inside & (levels[level][np.where(inside, x, n)] == levels[level][np.where(inside, y, 0)])
        total += width * same
    return total


def extents(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border of neighbouring suffixes: where its interval begins and its next child ends."""
    begin, end = np.zeros(len(depth), np.int64), np.full(len(depth), len(depth))
    values, stack = depth.tolist(), []
    for i, d in enumerate(values):
        while stack and values[stack[-1]] >= d:
            end[stack.pop()] = i
        begin[i] = stack[-1] if stack else 0
        stack.append(i)
    return begin, end


def find_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run: a stretch of at least two periods that no
    neighbour continues.  Sorted by start, then period."""
    if len(codes) < 2:
        return (np.empty(0, np.int64),) * 3
    levels = suffix_ranks(codes)
    place = levels[-1][:-1] - 1
    suffixes = np.argsort(place)
    place = np.append(place, -1)
    depth = np.append(0, common(levels, suffixes[:-1], suffixes[1:]))
    begin, end = extents(depth)
    border = np.flatnonzero(depth)
    begin, end, depth = begin[border], end[border], depth[border]
    left = border - begin <= end - border  # the smaller side looks for partners in the other one
    many = np.where(left, border - begin, end - border)
    i = suffixes[arrays.within(np.where(left, begin, border), many)]
    low, high, d = (np.repeat(x, many) for x in (np.where(left, border, begin), np.where(left, end, border), depth))
    squares = []
    for first, other in ((i, i + d), (i - d, i - d)):
        at = np.where((other >= 0) & (other < len(codes)), place[np.clip(other, 0, len(codes))], -1)
        found = (at >= low) & (at < high)
        squares.append((first[found], d[found]))
    first, period = (np.concatenate(x) for x in zip(*squares, strict=True))
    start, stop = first - common(levels, first, first + period, backwards=True), first + 2 * period
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    new = np.ones(len(start), bool)  # multiples of a period give the same stretch
    new[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[new], stop[new], period[new]
    order = np.lexsort((period, start))
    return start[order], (stop - start)[order], period[order]


def _groups(texts: list[list[bytes]]):
    """Neighbouring texts with about ``SLICE_WORDS`` words together: the first one and the next group's."""
    first, held = 0, 0
    for i, words in enumerate(texts):
        if held and held + len(words) > SLICE_WORDS:
            yield first, i
            first, held = i, 0
        held += len(words)
    yield first, len(texts)


def _runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    sizes = np.array([len(w) for w in texts], np.int64)
    offsets = np.append(0, np.cumsum(sizes))
    words = pa.array([w for own in texts for w in own], pa.large_binary()).dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64) + np.repeat(np.arange(len(texts)), sizes) * (len(words.dictionary) + 1)
    start, length, period = find_runs(codes)
    text = np.searchsorted(offsets, start, "right") - 1
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for t, *run in zip(text.tolist(), (start - offsets[text]).tolist(), length.tolist(), period.tolist(), strict=True):
        out[t].append(tuple(run))
    return out


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` of every text, and the text ``collapsed`` to one round of each.

    A run counts from ``min_words`` words and ``min_repeats`` periods on.  Its start is a word's number
    from 0.  ``collapsed`` has the words left, joined by one space: those that no run holds behind its
    first period.  A null or empty text has no words and no runs.  Every row is looked at by itself,
    also where a ``doc_id`` is null or repeated; other columns are not read.
    """
    def search(batches):
        for batch in batches:
            texts = [(t or b"").split() for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            runs, collapsed = [], []
            for a, b in _groups(texts):
                runs += _runs_of(texts[a:b])
            for i, words in enumerate(texts):
                runs[i] = own = [r for r in runs[i] if r[1] >= max(min_words, min_repeats * r[2])]
                if own:
                    gone = np.zeros(len(words), bool)
                    for start, length, period in own:
                        gone[start + period:start + length] = True
                    words = [w for w, drop in zip(words, gone.tolist(), strict=True) if not drop]
                collapsed.append(b" ".join(words))
            fields = [(n, pa.int64()) for n in ("start", "length", "period")]
            as_rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(w) for w in texts], pa.int64()),
                 pa.array(as_rows, pa.list_(pa.struct(fields))), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return ids_and_texts(documents).mapInArrow(search, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One row per text: how many runs it has, its longest one, and digests of all runs and of what is left.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    ranked = F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_min("ranked")
    return found.withColumn("ranked", ranked).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        (-F.col("best.size")).alias("length"), F.col("best.period").alias("period"),
        F.expr("-1000 * best.size div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
