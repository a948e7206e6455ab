"""Near duplicates by the overlap of their word shingles, found through MinHash signatures.

Every distinct set of shingles gets a signature of ``LANES`` short values; two sets differ in a
lane about as often as their similarity leaves.  Signatures within ``MAX_DISTANCE`` lanes of each other are
found by a multi-index join: cut into ``CHUNKS`` chunks, two such signatures must have a chunk
with at most one differing lane, so each chunk is indexed once for every lane left out.  Pairs
that meet are confirmed on their full sets.

Documents with the same set are one class from the start.  Classes that the index leads to each
other form a cluster.  All of a cluster is first compared with its pivot, the class that most
entries point to.  Only those that differ from the pivot are then compared with all others, in
tiles that return no pairs but the smallest id each class is linked to.  A large group of near
copies so costs about one comparison a member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklab.llm import arrays, repeats
from ranklab.llm.frames import components, ids_and_texts, shuffle_partitions, stored, table, tidy

WORDS = 5
PERCENT = 80
TILE_ROWS, TILE_BYTES = 512, 1 << 22
LANES = 32
CHUNKS = 7
MAX_DISTANCE = 2 * CHUNKS - 1
FACTORS = arrays.mix(np.arange(1, LANES + 1, dtype=np.uint64)) | np.uint64(1)
SHIFTS = arrays.mix(np.arange(1001, LANES + 1001, dtype=np.uint64))


def shingle_sets(texts: pa.Array, words: int):
    """For runs of texts: index of the first, and all texts' distinct shingle hashes with their offsets."""
    for first, data, offsets in arrays.slices(texts):
        start, end, own = arrays.words(data, offsets)
        word = arrays.Ranges(arrays.BYTE_CODES[arrays.lower_ascii(data)]).hash(start, end)
        many = np.diff(own)
        # A text with fewer words has one shingle: all of them.
        counts = np.where(many == 0, 0, np.maximum(many - words + 1, 1))
        begin = arrays.within(own[:-1], counts)
        text = np.repeat(np.arange(len(many)), counts)
        hashes = arrays.Ranges(word).hash(begin, np.minimum(begin + words, own[text + 1])) \
            if len(word) else np.empty(0, np.uint64)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[new], text[new]
        yield first, hashes, np.searchsorted(text, np.arange(len(many) + 1))


def _signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of 16-bit lanes for every non-empty set."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    lanes = np.empty((len(starts), LANES), np.uint16)
    for lane in range(LANES if len(starts) else 0):
        lowest = np.minimum.reduceat(hashes * FACTORS[lane] + SHIFTS[lane], starts)
        lanes[:, lane] = arrays.mix(lowest) >> np.uint64(48)
    return lanes


def _index_keys(lanes: np.ndarray) -> np.ndarray:
    """For each signature one key for every lane left out of its chunk."""
    keys = []
    for chunk in np.array_split(np.arange(LANES), CHUNKS):
        for out in chunk:
            key = np.full(len(lanes), out, np.uint64)
            for lane in chunk[chunk != out]:
                key = arrays.mix(key * np.uint64(0x9E3779B97F4A7C15) + lanes[:, lane])
            keys.append(key)
    return np.stack(keys, axis=1)


def near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked when ``100 * shared shingles >= percent * all shingles`` of both;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts without a word, null
    ones too, and rows without a ``doc_id`` link with nothing and stay.
    """
    docs = ids_and_texts(documents)

    def sets(batches):
        for batch in batches:
            sizes, names, signed = [], [], []
            for _, hashes, offsets in shingle_sets(batch.column("text"), words):
                lanes = iter(_signatures(hashes, offsets))
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    sizes.append(b - a)
                    names.append(xxhash.xxh3_128_digest(hashes[a:b].tobytes()) if b > a else None)
                    signed.append(next(lanes).tobytes() if b > a else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(signed, pa.binary())],
                ["doc_id", "n_shingles", "name", "signature"])

    rows = stored(docs.mapInArrow(tidy(sets), "doc_id long, n_shingles long, name binary, signature binary"), "shingle_sets")
    classes = stored(rows.where("doc_id is not null and name is not null").groupBy("name")
                     .agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")), "shingle_classes")

    def index(batches):
        for batch in batches:
            if batch.num_rows:
                lanes = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, LANES)
                keys = _index_keys(lanes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(batch.column("id").to_numpy(), keys.shape[1]))],
                    ["key", "id"])

    entries = classes.mapInArrow(tidy(index), "key long, id long")
    lead = entries.groupBy("key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last").drop("last")
    # Only entries that some other class shares matter from here on.
    entries = stored(entries.join(lead, "key"), "signature_index")
    members = entries.select("id").union(entries.select(F.col("lead").alias("id"))).distinct()
    sets_of = _sets_of(docs, members, words)

    cluster = components(entries, "id", "lead")
    popular = entries.groupBy("lead").count().join(cluster, F.col("lead") == cluster.id) \
        .groupBy("component").agg(F.max_by("lead", F.struct("count", "lead")).alias("pivot"))
    clusters = stored(cluster.join(popular, "component").select("id", "pivot"), "near_clusters")
    links = stored(_confirmed(clusters.where("id <> pivot").select("id", F.col("pivot").alias("other")), sets_of, percent), "near_links", batch_rows=500)
    apart = clusters.where("id <> pivot").join(links.select("id"), "id", "left_anti")
    links = links.unionByName(_compared(apart, clusters, sets_of, percent))
    group = components(links, "id", "other")

    named = classes.join(group, "id", "left").select("name", F.coalesce("component", "id").alias("component"))
    return rows.where("doc_id is not null").join(named, "name", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .unionByName(rows.where("doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _sets_of(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the documents in ``members``, made where the texts are read."""
    members = stored(members, "near_members")
    ids_of = lambda batch, name="id": arrays.mix(batch.column(name).to_numpy().view(np.uint64))
    wanted = docs.sparkSession.sparkContext.broadcast(
        repeats.build(members, ids_of, repeats.filter_bits(members.count())))

    def make(batches):
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("doc_id")))
            batch = batch.filter(pa.array(wanted.value.added(ids_of(batch, "doc_id")), pa.bool_()))
            found = [hashes[a:b].tobytes() for _, hashes, offsets in shingle_sets(batch.column("text"), words)
                     for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["id", "shingles"])

    made = docs.mapInArrow(tidy(make), "id long, shingles binary").dropDuplicates(["id"])
    return stored(made.join(members, "id", "left_semi"), "near_sets")


def _confirmed(pairs: DataFrame, sets_of: DataFrame, percent: int) -> DataFrame:
    """The pairs ``id``, ``other`` whose full sets overlap enough."""
    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles").to_pylist(), batch.column("others").to_pylist(), strict=True):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                close = 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
                shared = len(np.intersect1d(a, b, assume_unique=True)) if close else 0
                keep.append(close and 100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["id", "other"]).filter(pa.array(keep, pa.bool_()))

    others = sets_of.select(F.col("id").alias("other"), F.col("shingles").alias("others"))
    return pairs.join(sets_of, "id").join(others, "other").select("id", "other", "shingles", "others") \
        .mapInArrow(tidy(compare), "id long, other long")


def _compared(some: DataFrame, clusters: DataFrame, sets_of: DataFrame, percent: int) -> DataFrame:
    """Links ``id``, ``other`` that join ``some`` with whatever they are near to in their cluster."""
    some = stored(some, "near_apart")
    open_ = clusters.join(some.select("pivot").distinct(), "pivot", "left_semi").join(sets_of, "id")
    sized = stored(open_, "near_open")
    tiles = stored(sized.groupBy("pivot").agg(F.greatest(F.ceil(F.sum(F.octet_length("shingles")) / TILE_BYTES),
                                                         F.ceil(F.count("*") / TILE_ROWS)).alias("tiles")), "near_tile_counts")
    tiled = sized.join(tiles, "pivot").withColumn("tile", F.expr("pmod(xxhash64(id), tiles)"))

    def pack(df: DataFrame, side: str) -> DataFrame:
        # Dealt by tile, so that no task gathers a whole cluster.
        own = df.repartition(shuffle_partitions(sets_of), "pivot", "tile").groupBy("pivot", "tile") \
            .agg(F.collect_list(F.struct("id", "shingles")).alias("own"))
        return stored(own.select("pivot", F.col("tile").alias(f"tile_{side}"), F.col("own.id").alias(f"ids_{side}"),
                                 F.col("own.shingles").alias(f"sets_{side}")), "near_tiles")

    a, b = pack(tiled.join(some.select("id"), "id", "left_semi"), "a"), pack(tiled, "b")
    # Tiles meet by their numbers; their sets follow each pair.
    pairs = a.select("pivot", "tile_a").join(b.select("pivot", "tile_b"), "pivot") \
        .join(a, ["pivot", "tile_a"]).join(b, ["pivot", "tile_b"])

    def compare(batches):
        for batch in batches:
            for ids_a, sets_a, ids_b, sets_b in zip(*(batch.column(c).to_pylist() for c in ("ids_a", "sets_a", "ids_b", "sets_b")), strict=True):
                i, j = _near(sets_a, sets_b, percent)
                ids = np.array(ids_a + ids_b, np.int64)
                other = arrays.stars(ids, i, j + len(ids_a))
                yield pa.RecordBatch.from_arrays([pa.array(ids[ids != other]), pa.array(other[ids != other])], ["id", "other"])

    # One cluster's pairs of tiles spread over all tasks.
    pairs = pairs.repartition(shuffle_partitions(sets_of), "pivot", "tile_a", "tile_b")
    return stored(pairs.select("ids_a", "sets_a", "ids_b", "sets_b").mapInArrow(tidy(compare), "id long, other long"), "near_compared", batch_rows=4)


def _near(some: list[bytes], others: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``some`` are near which of ``others``, from the counts of shingles they share."""
    sizes = [np.array([len(x) // 8 for x in side]) for side in (some, others)]
    hashes = np.frombuffer(b"".join(some + others), np.uint64)
    row = np.repeat(np.arange(len(some) + len(others)), np.concatenate(sizes))
    names, column, many = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    keep = many[column] > 1
    column, row = column[keep], row[keep]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0) if len(column) else column
    shared = np.zeros((len(some), len(others)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        low, high = np.searchsorted(column, [at, at + 2048])
        has = np.zeros((len(some) + len(others), 2048), np.float32)
        has[row[low:high], column[low:high] - at] = 1
        shared += has[:len(some)] @ has[len(some):].T
    return np.nonzero(100 * shared >= percent * (sizes[0][:, None] + sizes[1] - shared))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates: three-word shingles, 85 % in common."""
    return near_duplicates(table(spark, root, "documents"), words=3, percent=85)
