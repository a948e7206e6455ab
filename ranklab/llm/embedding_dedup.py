"""Links and groups of vectors whose cosine reaches a threshold, within equal labels.

Vectors are turned onto their principal axes, so that the first coordinates hold most of their
length.  Tiles of neighbouring vectors are compared only where the boxes around them come close
enough.  A pair of tiles adds up the products of the leading coordinates first; the lengths of
what remains bound the rest, and only pairs that can still reach the threshold go on.

Equal vectors are one class with a weight.  A pair of tiles returns each vector's number of
links and one edge a vector that keeps linked ones together, never the linked pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklab.llm.arrays import stars
from ranklab.llm.frames import components, shuffle_partitions, stored, table

COSINE = 0.98
TILE_ROWS = 2048
BOX_AXES = 6
SLACK = 1e-9  # rounding of the bounds, never of the final comparison


def _unit_vectors(batch: pa.RecordBatch):
    """For every length of vector in the batch: row numbers and unit vectors of the usable ones."""
    lists = batch.column("embedding").cast(pa.large_list(pa.float64()))
    values = lists.values.to_numpy(zero_copy_only=False) if len(lists.values) else np.empty(0)
    offsets = lists.offsets.to_numpy()
    sizes = np.where(np.asarray(lists.is_valid()), np.diff(offsets), 0)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        own = values[offsets[rows][:, None] + np.arange(size)]
        good = np.isfinite(own).all(axis=1) & (own != 0).any(axis=1)  # a null component reads as NaN
        rows, own = rows[good], own[good]
        own = own / np.abs(own).max(axis=1, keepdims=True)
        yield size, rows, own / np.linalg.norm(own, axis=1, keepdims=True)


def _named(batches):
    for batch in batches:
        ids, names, units = [], [], []
        for _, rows, own in _unit_vectors(batch):
            ids.append(rows)
            units += [x.tobytes() for x in own]
        rows = np.concatenate(ids) if ids else np.empty(0, np.int64)
        names = [xxhash.xxh3_128_digest(x) for x in units]
        few = batch.select(["vec_id", "label"]).take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([*few.columns, pa.array(names, pa.binary()), pa.array(units, pa.binary())],
                                         ["vec_id", "label", "name", "unit"])


def principal_axes(units: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector an orthonormal basis, the axis that holds most first."""
    def moments(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = batch.column("unit").to_pylist()
            for size in {len(x) for x in vectors}:
                own = np.frombuffer(b"".join(x for x in vectors if len(x) == size)).reshape(-1, size // 8)
                sums[size // 8] = sums.get(size // 8, 0) + own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                         ["size", "moment"])

    total: dict[int, np.ndarray] = {}
    slots = units.sparkSession.sparkContext.defaultParallelism
    for row in units.select("unit").coalesce(slots).mapInArrow(moments, "size int, moment binary").toLocalIterator():
        total[row.size] = total.get(row.size, 0) + np.frombuffer(row.moment).reshape(row.size, -1)
    return {size: np.linalg.eigh(x)[1][:, ::-1].copy() for size, x in total.items()}


def _linked(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of unit vectors that reach ``cosine``."""
    size, done, step = a.shape[1], 0, 8
    rest = lambda x, k: np.sqrt(np.maximum(0, np.square(x[:, k:]).sum(axis=1)))
    products = a[:, :step] @ b[:, :step].T
    done = min(step, size)
    i, j = np.nonzero(products + np.outer(rest(a, done), rest(b, done)) >= cosine - SLACK)
    sums = products[i, j]
    while done < size:
        step = min(2 * done, size)
        for at in range(0, len(i), 1 << 17):
            part = slice(at, at + (1 << 17))
            sums[part] += np.einsum("ij,ij->i", a[i[part], done:step], b[j[part], done:step])
        done = step
        open_ = sums + rest(a, done)[i] * rest(b, done)[j] >= cosine - SLACK
        i, j, sums = i[open_], j[open_], sums[open_]
    reached = sums >= cosine - 1e-14
    return i[reached], j[reached]


def near_vectors(embeddings: DataFrame, cosine: float = COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    Vectors link when their labels are equal, their lengths are too, and their cosine reaches
    ``cosine``.  Null or zero vectors, ones with a null or non-finite component, and rows without
    a label or ``vec_id`` link with nothing.  Rows that repeat a ``vec_id`` are vectors of their own.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    named = stored(rows.where("vec_id is not null and label is not null").mapInArrow(
        _named, "vec_id long, label string, name binary, unit binary"), "vectors")
    classes = stored(named.groupBy("label", "name").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("unit").alias("unit")), "vector_classes")
    axes = named.sparkSession.sparkContext.broadcast(principal_axes(classes))
    width = float(np.sqrt(max(0.0, 2 - 2 * cosine)))  # linked unit vectors are no further apart

    def turn(batches):
        for batch in batches:
            turned, strips, seconds = [], [], []
            for unit in batch.column("unit").to_pylist():
                own = np.frombuffer(unit) @ axes.value[len(unit) // 8]
                turned.append(own.tobytes())
                strips.append(int(own[0] // max(width, 1e-6)))
                seconds.append(float(own[min(1, len(own) - 1)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([len(x) // 8 for x in turned], pa.int32()), pa.array(strips, pa.int64()),
                 pa.array(seconds, pa.float64()), batch.column("id"), batch.column("weight"), pa.array(turned, pa.binary())],
                ["label", "size", "strip", "second", "id", "weight", "unit"])

    def tiles(batches):
        slot, count, own, key = TaskContext.get().partitionId(), 0, [], None

        def tile():
            units = np.frombuffer(b"".join(x[2] for x in own)).reshape(len(own), -1)
            box = units[:, :BOX_AXES]
            return pa.RecordBatch.from_pylist([{
                "label": key[0], "size": key[1], "tile": (slot << 32) + count, "low": box.min(axis=0).tolist(),
                "high": box.max(axis=0).tolist(), "ids": np.array([x[0] for x in own], np.int64).tobytes(),
                "weights": np.array([x[1] for x in own], np.int64).tobytes(), "units": units.tobytes()}], schema=schema)

        schema = pa.schema([("label", pa.string()), ("size", pa.int32()), ("tile", pa.int64()), ("low", pa.list_(pa.float64())),
                            ("high", pa.list_(pa.float64())), ("ids", pa.binary()), ("weights", pa.binary()), ("units", pa.binary())])
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("label", "size", "id", "weight", "unit")]
            for label, size, *row in zip(*columns, strict=True):
                if own and (key != (label, size) or len(own) == tile_rows):
                    yield tile()
                    count, own = count + 1, []
                key = label, size
                own.append(row)
        if own:
            yield tile()

    order = ["label", "size", "strip", "second", "id"]
    tiled = stored(
        classes.mapInArrow(turn, "label string, size int, strip long, second double, id long, weight long, unit binary")
        .repartitionByRange(shuffle_partitions(embeddings), *order).sortWithinPartitions(*order)
        .mapInArrow(tiles, "label string, size int, tile long, low array<double>, high array<double>, "
                           "ids binary, weights binary, units binary"), "vector_tiles")
    side = lambda s, *cols: tiled.select("label", "size", *[F.col(c).alias(f"{c}_{s}") for c in cols])
    apart = F.aggregate(F.arrays_zip("low_a", "high_a", "low_b", "high_b"), F.lit(0.0), lambda sum_, x: sum_ + F.pow(F.greatest(
        x.low_a - x.high_b, x.low_b - x.high_a, F.lit(0.0)), F.lit(2.0)))
    meet = side("a", "tile", "low", "high").join(side("b", "tile", "low", "high"), ["label", "size"]) \
        .where(F.col("tile_a") <= F.col("tile_b")).where(apart <= width * width + SLACK).select("tile_a", "tile_b")

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, weights, units = ([np.frombuffer(row[f"{c}_{s}"], kind) for s in "ab"]
                                       for c, kind in (("ids", np.int64), ("weights", np.int64), ("units", np.float64)))
                units = [x.reshape(len(i), -1) for x, i in zip(units, ids, strict=True)]
                i, j = _linked(*units, cosine)
                if row["tile_a"] == row["tile_b"]:
                    i, j = i[i < j], j[i < j]
                    links = np.bincount(i, weights[0][j], len(ids[0])) + np.bincount(j, weights[0][i], len(ids[0]))
                    ids = ids[0]
                else:
                    links = np.concatenate([np.bincount(i, weights[1][j], len(ids[0])), np.bincount(j, weights[0][i], len(ids[1]))])
                    ids, j = np.concatenate(ids), j + len(ids[0])
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)),
                                                  pa.array(stars(ids, i, j)[some])], ["id", "links", "other"])

    found = stored(meet.join(side("a", "tile", "ids", "weights", "units").drop("label", "size"), "tile_a")
                   .join(side("b", "tile", "ids", "weights", "units").drop("label", "size"), "tile_b")
                   .repartition(shuffle_partitions(embeddings), "tile_a", "tile_b")
                   .mapInArrow(compare, "id long, links long, other long"), "vector_links", batch_rows=4)
    group = components(found.where("id <> other"), "id", "other")
    linked = classes.select("label", "name", "id", "weight") \
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(group, "id", "left") \
        .select("label", "name", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    # Each usable row has its class; the others are rows that no class names.
    usable = named.select("vec_id", "label", "name").join(linked, ["label", "name"]).select("vec_id", "n_links", "component_id")
    alone = rows.mapInArrow(_unusable, "vec_id long").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _unusable(batches):
    for batch in batches:
        out = np.asarray(batch.column("vec_id").is_null()) | np.asarray(batch.column("label").is_null())
        good = np.zeros(batch.num_rows, bool)
        for _, rows, _ in _unit_vectors(batch):
            good[rows] = True
        yield batch.select(["vec_id"]).filter(pa.array(out | ~good))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of links and its group, at a cosine of 0.98 or more."""
    return near_vectors(table(spark, root, "embeddings"))
