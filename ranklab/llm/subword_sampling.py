"""Sampled subword segmentations of texts, without replacement, and their decoding.

A text's segmentations are the paths through a lattice of pieces.  Each path's log probability
gets Gumbel noise, and the k largest are a sample without replacement.  The paths are not listed:
an A-star search keeps sets of paths that share a beginning, each with the largest perturbed
value in it.  The best set gives up its best path and falls into the sets of paths that leave
it at each step.

Many texts are searched side by side, each round taking every text's best set.  The lattice falls
apart between words, as pieces hold spaces at their start only, so words are walked side by side
too, and equal words share one lattice.
"""

from __future__ import annotations

import math
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklab.llm import arrays
from ranklab.llm.frames import table, tidy

SAMPLES = 3
TEXT_CHARS = 1 << 17  # texts are searched together up to about this size
DECODED_ROWS = 500  # lists of ids that are decoded together
SPACE, LITERAL_SPACE = ord("▁"), 0xD800  # the second stands for a SPACE sign of the text itself; no text can hold it
CODE_BITS = 21
LEAST = 1e-17  # what is left of a chance that rounds to one


class Lattice:
    """The words of some texts, and for every place in them the ways on with their chances.

    Ways of one place lie together: ``ways[p]`` of them from ``first[p]``.  Equal words share the
    places of the first one, to which ``same`` leads.
    """

    def __init__(self, sampler: SubwordSampler, codes: np.ndarray, edges: np.ndarray):
        size = len(codes)
        place = np.arange(size)
        starts = codes == SPACE
        starts[1:] &= codes[:-1] != SPACE
        starts[edges[edges < size]] = True
        word = self._set_bounds(starts)
        ends = np.append(self.starts[1:], size)
        hashes = arrays.Ranges(arrays.mix(codes.astype(np.uint64) + np.uint64(1))).hash(self.starts, ends)
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        self.same = place + (self.starts[one[which]] - self.starts)[word]
        if (self.same >= size).any() or (codes[self.same] != codes).any():  # different words with one hash
            self.same = place
        self._find_ways(sampler, codes, np.flatnonzero(self.same == place))
        # Where no piece reaches across, a word falls apart too.
        across = np.bincount(self.at + 1, minlength=size + 1) - np.bincount(self.at + self.long, minlength=size + 1)
        self._set_bounds(starts | (np.cumsum(across)[:-1] == 0)[self.same])
        self._weigh_ways(size)

    def _set_bounds(self, starts: np.ndarray) -> np.ndarray:
        """Keep where the marked words start and, for each place, end; gives each place's word."""
        self.starts = np.flatnonzero(starts)
        word = np.cumsum(starts) - 1
        self.end = np.append(self.starts[1:], len(starts))[word]
        return word

    def _find_ways(self, sampler: SubwordSampler, codes: np.ndarray, places: np.ndarray) -> None:
        found, spellings, at, node, long = [], [], places, np.zeros(len(places), np.int64), 0
        while len(at):
            key = node << CODE_BITS | codes[at + long]
            spot = np.searchsorted(sampler.keys, key)
            known = sampler.keys[spot] == key
            node, long = sampler.nodes[spot], long + 1
            piece = np.where(known, sampler.piece[node], -1)
            if long == 1:  # a character without a piece of its own is spelled in bytes
                other = piece < 0
                spelled, which = np.unique(codes[at[other]], return_inverse=True)
                spellings = [[sampler.bytes[b] for b in chr(c if c != LITERAL_SPACE else SPACE).encode()] for c in spelled.tolist()]
                piece[other] = len(sampler.weight) + which
            has = piece >= 0
            found.append((at[has], piece[has], np.full(has.sum(), long)))
            known &= at + long < self.end[at]
            at, node = at[known], node[known]
        lengths = np.array([len(x) for x in spellings], np.int64)
        self.weight = np.append(sampler.weight, -math.log(len(sampler.weight)) * lengths)
        # The ids that each piece or spelling stands for.
        self.ids = np.append(np.arange(len(sampler.weight)), [i for x in spellings for i in x]).astype(np.int32)
        self.many_ids = np.append(np.ones(len(sampler.weight), np.int64), lengths)
        self.at, self.piece, self.long = (np.concatenate(x) for x in zip(*reversed(found), strict=True)) if found else [np.empty(0, np.int64)] * 3

    def _weigh_ways(self, size: int) -> None:
        # Ways go by how far from the end of their word they start, then by place, long ones first.
        order = np.argsort((self.end[self.at] - self.at) * size + self.at, kind="stable")
        self.at, self.piece, self.long = self.at[order], self.piece[order], self.long[order]
        new = np.flatnonzero(np.diff(self.at, prepend=-1))
        self.first, self.ways = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.first[self.at[new]] = new
        self.ways[self.at[new]] = np.diff(np.append(new, len(self.at)))
        to, away = self.at + self.long, self.end[self.at] - self.at
        rest, self.log = np.zeros(size + 1), self.weight[self.piece]
        levels = np.append(np.flatnonzero(np.diff(away, prepend=-1)), len(away))
        bounds = np.searchsorted(new, levels)
        for low, high, a, b in zip(levels[:-1], levels[1:], bounds[:-1], bounds[1:], strict=True):
            own, many = new[a:b] - low, self.ways[self.at[new[a:b]]]
            log = self.log[low:high] + np.where(self.long[low:high] < away[low], rest[to[low:high]], 0)
            top = np.maximum.reduceat(log, own)
            total = top + np.log(np.add.reduceat(np.exp(log - np.repeat(top, many)), own))
            rest[self.at[new[a:b]]] = total
            self.log[low:high] = log - np.repeat(total, many)
        self.chance = np.append(np.exp(self.log), 0)  # the last stands for no way

    def choose(self, place: np.ndarray, draw: np.ndarray, barred: np.ndarray | None = None) -> np.ndarray:
        """One way on from each place by chance, none of the ``barred`` ones."""
        way = self.first[self.same[place]]
        last = way + self.ways[self.same[place]] - 1
        point = draw * (1 if barred is None else 1 - self.chance[barred].sum(1))
        chosen, open_ = way.copy(), np.arange(len(way))
        while len(open_):
            now = way[open_]
            free = np.ones(len(now), bool) if barred is None else (barred[open_] != now[:, None]).all(1)
            chosen[open_[free]] = now[free]
            point[open_[free]] -= self.chance[now[free]]
            way[open_] += 1
            open_ = open_[~(free & (point[open_] < 0)) & (now < last[open_])]
        return chosen


class SubwordDecoder:
    """The texts that the pieces of a SentencePiece model stand for."""

    def __init__(self, model: bytes):
        self._read(sentencepiece.SentencePieceProcessor(model_proto=model))

    def _read(self, pieces: sentencepiece.SentencePieceProcessor) -> None:
        size = pieces.get_piece_size()
        self.texts = {i: pieces.id_to_piece(i) for i in range(size) if not (
            pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))}
        self.bytes = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        spelled = {i: t.replace(chr(SPACE), " ").encode() for i, t in self.texts.items()}
        spelled |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.spelled = pa.array([spelled.get(i, b"") for i in range(size)], pa.binary())  # control pieces have no text

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The text that each list of ids stands for."""
        first, last = ids.offsets[0].as_py(), ids.offsets[-1].as_py()  # a slice shares the values of the whole
        pieces = pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), self.spelled.take(ids.values.slice(first, last - first)))
        joined = pc.if_else(ids.is_valid(), pc.binary_join(pieces, b""), None)
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that make no character
            texts = pa.array([None if x is None else x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(texts, 1)

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


class SubwordSampler(SubwordDecoder):
    """The pieces of a SentencePiece model, weighted by Zipf's law where scores are merge ranks."""

    def _read(self, pieces: sentencepiece.SentencePieceProcessor) -> None:
        super()._read(pieces)
        size = pieces.get_piece_size()
        scores = np.maximum([pieces.get_score(i) for i in range(size)], -1e6)
        self.weight = -np.log((1 - scores) * (math.log(size) + 0.58)) if scores.min() < -1000 else scores
        # A tree of the pieces' beginnings: a node and the next character lead to a node.
        steps: dict[int, int] = {}
        ends = {}
        for i, text in self.texts.items():
            node = 0
            for c in text:
                node = steps.setdefault(node << CODE_BITS | ord(c), len(steps) + 1)
            ends[node] = i
        self.keys = np.array([*sorted(steps), 1 << 62])
        self.nodes = np.array([*(steps[k] for k in sorted(steps)), 0])
        self.piece = np.full(len(steps) + 1, -1)
        self.piece[list(ends)] = list(ends.values())

    def sample(self, texts: list[str], count: int, seeds: np.ndarray):
        """Up to ``count`` different segmentations of every text, drawn by its seed.

        For each round: which texts have one, their ids as lists, log probabilities and chances
        of inclusion.  An empty text has one segmentation, without pieces.
        """
        edges = np.cumsum([0, *(len(t) + 1 if t else 0 for t in texts)])
        codes = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le"), np.uint32).astype(np.int64)
        codes[codes == SPACE] = LITERAL_SPACE
        codes[codes == ord(" ")] = SPACE
        lattice = Lattice(self, codes, edges[:-1])
        text = np.repeat(np.arange(len(texts)), np.diff(edges))
        rows = np.arange(len(texts))

        def draw(own, place, purpose):
            key = (place - edges[own]).astype(np.uint64) * np.uint64(4 * count + 4) + np.uint64(purpose)
            return ((arrays.mix(seeds[own] ^ arrays.mix(key + np.uint64(1))) >> np.uint64(11)) + 0.5) * 2.0 ** -53

        def gumbel(own, place, purpose):
            return -np.log(-np.log(draw(own, place, purpose)))

        # Sets of paths: largest value, the path they begin like, where they leave it, and the ways not to take there.
        value, parent = gumbel(rows, edges[:-1], 0)[:, None], np.zeros((len(texts), 1), np.int64)
        leave, barred = edges[:-1, None], np.full((len(texts), 1, count), -1)
        paths, found = [], []
        for n in range(count):
            pick = value.argmax(1)
            best, at, bars = value[rows, pick], leave[rows, pick], barred[rows, pick]
            live = best > -np.inf
            if not live.any():
                break
            value[rows, pick] = -np.inf
            path = np.full(len(codes), -1)
            if n:
                begun = np.flatnonzero(live[text] & (np.arange(len(codes)) < at[text]))
                path[begun] = np.stack(paths)[parent[rows, pick][text[begun]], begun]
            # The set's own step first, then what follows in its word and all later words.
            place = at[live & (at < edges[1:])]
            path[place] = lattice.choose(place, draw(text[place], place, 4 * n + 1), bars[text[place]])
            later = lattice.starts[live[text[lattice.starts]] & (lattice.starts > at[text[lattice.starts]])]
            stop = np.append(lattice.end[place], lattice.end[later])
            place = np.append(place + lattice.long[path[place]], later)
            while len(place):
                open_ = place < stop
                place, stop = place[open_], stop[open_]
                path[place] = lattice.choose(place, draw(text[place], place, 4 * n + 2))
                place = place + lattice.long[path[place]]
            paths.append(path)

            steps = np.flatnonzero(path >= 0)
            way, own = path[steps], text[steps]
            total = np.bincount(own, lattice.log[way], len(texts))
            before = np.cumsum(lattice.log[way]) - lattice.log[way] - (np.cumsum(total) - total)[own]
            found.append((live, steps, way, total))
            # Each set that leaves the path has its own chance; its largest value is below the best one.
            left, ways = 1 - lattice.chance[way], lattice.ways[lattice.same[steps]] - 1
            first = steps == at[own]
            left[first] -= lattice.chance[bars[own[first]]].sum(1)
            ways[first] -= (bars[own[first]] >= 0).sum(1)
            new = (steps >= at[own]) & (ways > 0)
            steps, way, own = steps[new], way[new], own[new]
            leaving = _below(best[own], before[new] + np.log(np.maximum(left[new], LEAST)) + gumbel(own, steps, 4 * n + 3))
            for _ in range(count - n):
                top = np.full(len(texts), -np.inf)
                np.maximum.at(top, own, leaving)
                if not (top > -np.inf).any():
                    break
                which = np.flatnonzero((leaving == top[own]) & (leaving > -np.inf))
                which = which[np.unique(own[which], return_index=True)[1]]
                spot, ban = edges[:-1].copy(), np.full((len(texts), count), -1)
                spot[own[which]] = steps[which]
                again = which[steps[which] == at[own[which]]]
                ban[own[again]] = bars[own[again]]
                ban[own[which], (ban[own[which]] >= 0).sum(1) % count] = way[which]
                value, leave = np.column_stack([value, top]), np.column_stack([leave, spot])
                parent = np.column_stack([parent, np.full(len(texts), n)])
                barred = np.concatenate([barred, ban[:, None]], axis=1)
                leaving[which] = -np.inf
        limit = value.max(1)
        for live, steps, way, total in found:
            pieces = lattice.piece[way]
            many = lattice.many_ids[pieces]
            ids = lattice.ids[arrays.within((np.cumsum(lattice.many_ids) - lattice.many_ids)[pieces], many)]
            sizes = np.bincount(text[steps], many, len(texts)).astype(np.int64)[live]
            yield np.flatnonzero(live), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids)), \
                total[live], -np.expm1(-np.exp(np.minimum(total[live] - limit[live], 50)))


def _below(best: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Gumbel values moved below ``best``: -log(exp(-best) + exp(-noise))."""
    return -np.logaddexp(-best, -noise)


_ready: dict[int, SubwordDecoder] = {}


def _of(kind: type, model: bytes):
    """One object a worker process, kept between tasks; a sampler decodes too."""
    key = hash(model)
    if not isinstance(_ready.get(key), kind):
        _ready.clear()
        _ready[key] = kind(model)
    return _ready[key]


def sampled_segmentations(rows: DataFrame, keys: list[str], model: bytes, samples: int = SAMPLES, seed: int = 42) -> DataFrame:
    """``keys``, ``sample``, ``ids``, ``log_probability`` and ``inclusion`` for up to ``samples`` segmentations a row.

    Draws depend on the text, the values of ``keys`` and ``seed`` alone, so repeated rows give equal
    samples.  A null or empty text has one segmentation, without pieces.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    few = rows.select(*keys, "text")
    schema = few.drop("text").schema
    for name, kind in (("sample", T.IntegerType()), ("ids", T.ArrayType(T.IntegerType())),
                       ("log_probability", T.DoubleType()), ("inclusion", T.DoubleType())):
        schema = schema.add(name, kind)

    def run(batches):
        sampler = _of(SubwordSampler, shared.value)
        for batch in batches:
            own = zip(*(batch.column(k).to_pylist() for k in keys), strict=True)
            seeds = np.array([xxhash.xxh3_64_intdigest(f"{seed}:{k}") for k in own], np.uint64)
            for first, _, offsets in arrays.slices(batch.column("text"), TEXT_CHARS):
                part = batch.slice(first, len(offsets) - 1)
                texts = [t or "" for t in part.column("text").to_pylist()]
                for n, (at, ids, chance, inclusion) in enumerate(sampler.sample(texts, samples, seeds[first:first + len(texts)])):
                    yield pa.RecordBatch.from_arrays(
                        [*part.select(keys).take(pa.array(at)).columns, pa.array(np.full(len(at), n), pa.int32()), ids,
                         pa.array(chance), pa.array(inclusion)], [*keys, "sample", "ids", "log_probability", "inclusion"])

    return few.mapInArrow(tidy(run), schema)


def decoded_texts(rows: DataFrame, model: bytes) -> DataFrame:
    """``rows`` with the ``text`` that their ``ids`` stand for."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())])

    def run(batches):
        decoder = _of(SubwordDecoder, shared.value)
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, decoder.decode_all(part.column("ids"))], schema.names)

    return rows.mapInArrow(tidy(run), schema)


def sampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Three sampled segmentations of every document, each with the SHA-256 of the text it decodes to."""
    model = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    samples = sampled_segmentations(table(spark, root, "documents"), ["doc_id"], model)
    return decoded_texts(samples, model).withColumn("text_sha256", F.sha2("text", 256)).drop("text")
