"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained by FTRL-proximal: every coordinate has its own learning rate, and the L1
term keeps most weights at zero.  What remains is small enough to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklab.llm import arrays
from ranklab.llm.frames import ids_and_texts, table, tidy

TRAINING_ROWS = 12_000
HASH_BITS = 20
EPOCHS = 5
LEARNING_RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 5.0, 0.0
MIN_TEXTS = 8  # a feature of fewer training texts gets no weight
# Words are runs of letters and digits; bytes above 127 belong to letters.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _features(texts: pa.Array, bits: int):
    """For runs of texts: index of the first, and the text and hashed feature of every n-gram."""
    for first, data, offsets in arrays.slices(texts):
        start, end, own = arrays.words(data, offsets, BETWEEN)
        word = arrays.Ranges(arrays.BYTE_CODES[arrays.lower_ascii(data)]).hash(start, end)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(own))
        grams, texts_of = [word], [text]
        for apart, odd in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):  # neighbours; one word between
            same = text[:-apart] == text[apart:]
            grams.append(arrays.mix(word[:-apart][same] * np.uint64(odd) + word[apart:][same]))
            texts_of.append(text[apart:][same])
        yield first, len(offsets) - 1, np.concatenate(texts_of), \
            (np.concatenate(grams) >> np.uint64(64 - bits)).astype(np.int64)


def _once_each(text: np.ndarray, feature: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((text << bits) | feature)
    return pairs >> bits, pairs & ((1 << bits) - 1)


def _ftrl(examples: list[tuple[int, np.ndarray]], bits: int, epochs: int) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero weights as indices and values; index ``2**bits`` is the intercept."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(at):
        own = z[at]
        w = -(own - np.sign(own) * L1) / ((SMOOTHING + np.sqrt(n[at])) / LEARNING_RATE + L2)
        return np.where(np.abs(own) <= L1, 0.0, w)

    for _ in range(epochs):
        for label, features in examples:
            at = np.append(features, 1 << bits)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / LEARNING_RATE * w
            n[at] += g * g
    w = weights(np.arange(len(z)))
    return np.flatnonzero(w), w[w != 0]


@dataclass
class ToxicityModel:
    index: np.ndarray
    weight: np.ndarray
    bits: int

    def dense(self) -> np.ndarray:
        dense = np.zeros((1 << self.bits) + 1)
        dense[self.index] = self.weight
        return dense

    def _scores(self, texts: pa.Array, dense: np.ndarray) -> np.ndarray:
        scores = np.full(len(texts), dense[-1])
        for first, many, text, feature in _features(texts, self.bits):
            weighs = dense[feature] != 0
            text, feature = _once_each(text[weighs], feature[weighs], self.bits)
            scores[first:first + many] += np.bincount(text, dense[feature], many)
        return 1 / (1 + np.exp(-np.clip(scores, -35, 35)))

    def score(self, documents: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) of every row; a null text scores as an empty one."""
        model = documents.sparkSession.sparkContext.broadcast(self)

        def run(batches):
            dense = model.value.dense()
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(model.value._scores(batch.column("text"), dense))],
                    ["doc_id", "score"])

        return ids_and_texts(documents).mapInArrow(tidy(run), "doc_id long, score double")

    def accepted(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """The rows that score below ``threshold``, with all their columns, in one pass."""
        model = documents.sparkSession.sparkContext.broadcast(self)

        def run(batches):
            dense = model.value.dense()
            for batch in batches:
                yield batch.filter(pa.array(model.value._scores(batch.column("text"), dense) < threshold))

        return documents.mapInArrow(tidy(run), documents.schema)


def fit(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
        bits: int = HASH_BITS, epochs: int = EPOCHS) -> ToxicityModel:
    """Learn from at most ``training_rows`` labelled rows, chosen by a hash of their ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); nulls are left out, and of repeated rows
    one counts.  Features are extracted where the texts are read; the bounded set of
    feature lists is then fitted by one task.  Without labelled rows every text scores 0.5.
    """
    chosen = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")) \
        .where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    rows = ids_and_texts(documents).join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")

    def extract(batches):
        for batch in batches:
            lists = []
            for _, many, text, feature in _features(batch.column("text"), bits):
                text, feature = _once_each(text, feature, bits)
                lists += np.split(feature.astype(np.int32), np.searchsorted(text, np.arange(1, many)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([x.tobytes() for x in lists], pa.binary())],
                ["doc_id", "toxic", "features"])

    def learn(batches):
        examples = {}
        for batch in batches:
            for doc, toxic, features in zip(*batch.to_pydict().values(), strict=True):
                examples[doc] = toxic, np.frombuffer(features, np.int32)
        texts_with = np.bincount(np.concatenate([x for _, x in examples.values()] or [np.empty(0, int)]),
                                 minlength=1 << bits)
        examples = {doc: (toxic, x[texts_with[x] >= MIN_TEXTS]) for doc, (toxic, x) in examples.items()}
        order = sorted(examples, key=lambda doc: (doc * 0x9E3779B97F4A7C15 & (1 << 64) - 1, doc))
        index, weight = _ftrl([examples[doc] for doc in order], bits, epochs)
        yield pa.RecordBatch.from_arrays([pa.array(index, pa.int64()), pa.array(weight)], ["index", "weight"])

    found = rows.mapInArrow(tidy(extract), "doc_id long, toxic int, features binary").repartition(1) \
        .mapInArrow(tidy(learn), "index long, weight double").toArrow()
    return ToxicityModel(found.column("index").to_numpy(), found.column("weight").to_numpy(), bits)


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by a checksum of their id, from which nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out fifth."""
    documents = table(spark, root, "documents")
    model = fit(documents, table(spark, root, "labels").where(~held_out()))
    return model.score(documents).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
