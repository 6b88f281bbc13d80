"""Nearest neighbours by inner product: shifted Hilbert curves find good candidates, bounded blocks complete them.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each over a grid shifted at random. Neighbours often stand close
together on one of the curves, so the rows around a query on each curve give it
good candidates, and with them a score that a better neighbour must beat. The
first curve also cuts the table into blocks of vectors that lie close together;
a query then visits every block that may hold a better one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.llm.storage import stored

CURVES = 4
GRID_DIMS, GRID_BITS = 6, 10

# Rows looked at on either side of a query on each curve.
WINDOW = 48

# Vectors of a block, and queries that one task compares with a block. Larger
# tables get larger blocks, so that there are never more than MOST_BLOCKS.
BLOCK_ROWS, QUERY_ROWS, MOST_BLOCKS = 4096, 4096, 50_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (one row each, coordinates below 2**bits) along a Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    # Undo the rotations and reflections of each level, from coarse to fine.
    for level in range(bits - 1, 0, -1):
        high, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            flip = (x[axis] & high) != 0
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & below)
            x[0] = np.where(flip, x[0] ^ below, x[0] ^ swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turned
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of the vectors' directions on one of the curves."""
    rng = np.random.default_rng(curve)
    turn = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(GRID_DIMS, vectors.shape[1]))))[0]
    spots = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ turn
    # Coordinates are between -1 and 1; the shift moves the grid's borders.
    return hilbert_keys(((spots + 1 + rng.random(spots.shape[1])) / 3 * (1 << GRID_BITS)).astype(np.int64), GRID_BITS)


def scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in double precision, the same for a pair wherever it is computed."""
    return (vectors.astype(np.float64) * query.astype(np.float64)).sum(axis=-1)


def best(query: np.ndarray, vectors: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the vectors that may be among the k nearest; equal scores stay together."""
    if len(rough) > k:
        near = np.flatnonzero(rough >= np.partition(rough, -k)[-k] - 1e-9)
    else:
        near = np.arange(len(rough))
    return near, scores(query, vectors[near])


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    values = column.to_pylist() if isinstance(column, pa.Array) else list(column)
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def _usable(vector: Column) -> Column:
    """No null, NaN or infinite component, and one that isn't zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0)


def _distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Each different vector once, as bytes, with its k + 1 smallest ids; more can't be in any answer."""
    order = Window.partitionBy("vector").orderBy("id")
    first = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    grouped = first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.max("asks").alias("asks"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, np.float64).tobytes() for v in batch["vector"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch["ids"], batch["asks"]], ["vector", "ids", "asks"])

    return grouped.mapInArrow(pack, "vector binary, ids array<long>, asks boolean")


def _around_on_curves(vectors: DataFrame, k: int) -> DataFrame:
    """Candidates of each asking vector from the rows around it on every curve: ``query``, ``ids``, ``score``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch["vector"])
                for curve in range(CURVES):
                    keys = pa.array(curve_keys(matrix, curve))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), curve, np.int32)), keys, *batch.columns], ["curve", "key", *batch.schema.names])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, 0  # rows not yet left behind, and how many of them have been asked
        for batch in _with_end(batches):
            if batch is not None:
                held = batch if held is None else pa.concat_batches([held, batch])
            if held is None:
                return
            upto = held.num_rows - (WINDOW if batch is not None else 0)
            if upto <= done:
                continue
            asking = done + np.flatnonzero(held["asks"].slice(done, upto - done).to_numpy(zero_copy_only=False))
            matrix, curve = _matrix(held["vector"]), held["curve"].to_numpy()
            queries, places, found = [], [], []
            for i in asking.tolist():
                a, b = max(0, i - WINDOW), min(held.num_rows, i + WINDOW + 1)
                near, score = best(matrix[i], matrix[a:b], np.where(curve[a:b] == curve[i], matrix[a:b] @ matrix[i], -np.inf), k + 1)
                same = curve[a:b][near] == curve[i]
                queries += [i] * int(same.sum())
                places += (a + near[same]).tolist()
                found += score[same].tolist()
            yield pa.RecordBatch.from_arrays(
                [held["vector"].take(pa.array(queries, pa.int64())), held["ids"].take(pa.array(places, pa.int64())), pa.array(found, pa.float64())], ["query", "ids", "score"]
            )
            keep = max(0, upto - WINDOW)
            held, done = held.slice(keep), upto - keep

    placed = vectors.mapInArrow(place, "curve int, key long, vector binary, ids array<long>, asks boolean")
    ordered = placed.repartitionByRange("curve", "key", "vector").sortWithinPartitions("curve", "key", "vector")
    return ordered.mapInArrow(look, "query binary, ids array<long>, score double")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _from_blocks(vectors: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Every neighbour that may beat a query's ``least`` score, by blocks of the first curve."""
    block_rows = max(BLOCK_ROWS, -(-vectors.count() // MOST_BLOCKS))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(curve_keys(_matrix(batch["vector"]), 0)), batch["vector"], batch["ids"]], ["key", "vector", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            blocks = first + (row + np.arange(batch.num_rows)) // block_rows
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(blocks), batch["vector"], batch["ids"]], ["block", "vector", "ids"])

    parts = max(1, -(-vectors.count() // block_rows))
    ordered = vectors.mapInArrow(key, "key long, vector binary, ids array<long>").repartitionByRange(parts, "key", "vector").sortWithinPartitions("key", "vector")
    blocks = stored(ordered.mapInArrow(cut, "block long, vector binary, ids array<long>"), "vector-blocks")

    def outline(group: pd.DataFrame) -> pd.DataFrame:
        matrix = _matrix(group["vector"])
        center = matrix.mean(axis=0)
        return pd.DataFrame({"block": [group["block"].iloc[0]], "center": [center.tobytes()], "radius": [np.linalg.norm(matrix - center, axis=1).max()]})

    # At most about MOST_BLOCKS rows.
    outlines = blocks.groupBy("block").applyInPandas(outline, "block long, center binary, radius double").toPandas()
    if not len(outlines):
        return asked.select("query", F.lit(None).cast("array<long>").alias("ids"), F.col("least").alias("score")).limit(0)
    shared = vectors.sparkSession.sparkContext.broadcast((outlines["block"].to_numpy(), _matrix(outlines["center"]), outlines["radius"].to_numpy()))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, centers, radius = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                queries = _matrix(part["query"])
                most = queries @ centers.T + np.linalg.norm(queries, axis=1)[:, None] * radius
                query, block = np.nonzero(most >= part["least"].to_numpy()[:, None] - 1e-9)
                yield pa.RecordBatch.from_arrays([pa.array(names[block]), part["query"].take(pa.array(query)), part["least"].take(pa.array(query))], ["block", "query", "least"])

    groups = max(1, -(-asked.count() // QUERY_ROWS))
    visiting = asked.mapInArrow(visits, "block long, query binary, least double").withColumn("part", F.pmod(F.xxhash64("query"), F.lit(groups)))
    spread = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            asking, matrix, ids = _matrix(queries["query"]), _matrix(rows["vector"]), rows["ids"].to_numpy()
            for at in range(0, len(asking), 256):
                rough = asking[at : at + 256] @ matrix.T
                for i, row in enumerate(rough, at):
                    near, score = best(asking[i], matrix, row, k + 1)
                    good = score >= queries["least"].iat[i]
                    out.append(pd.DataFrame({"query": [queries["query"].iat[i]] * int(good.sum()), "ids": ids[near[good]], "score": score[good]}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "ids": [], "score": []})

    return visiting.groupBy("block", "part").cogroup(spread.groupBy("block", "part")).applyInPandas(compare, "query binary, ids array<long>, score double")


def nearest_neighbours(rows: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest rows of each query row by largest inner product.

    ``queries`` is a condition that picks the query rows; every row but the
    query itself is a candidate. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (the inner product in double precision). Ties go
    to the smaller id. With fewer candidates than k all are returned.

    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do rows without an id or with another number of components than
    most rows have. Equal vectors are compared once. The result is complete:
    curves find candidates, and blocks that may hold better ones are searched.
    """
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    usable = usable.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    lengths = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.col("count").desc(), "dims").first()
    usable = usable.where(F.size("vector") == (lengths.dims if lengths else 0)).distinct()
    asked_rows = usable.where("asks").select("id", F.col("vector").alias("asked"))
    wanted = usable.groupBy("vector").agg(F.max("asks").alias("asks"))
    vectors = stored(_distinct_vectors(usable.drop("asks").join(wanted, "vector"), k), "vectors")

    around = stored(_around_on_curves(vectors, k), "curve-candidates")
    # A query has at most CURVES * (k + 1) different vectors here, but for ties.
    reached = around.distinct().withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc())))
    least = reached.groupBy("query").agg(F.max(F.when(F.col("place") == k + 1, F.col("score"))).alias("least"))
    asked = stored(least.select("query", F.coalesce("least", F.lit(float("-inf"))).alias("least")), "queries")
    found = around.unionByName(_from_blocks(vectors, asked, k)).distinct().select("query", "score", F.explode("ids").alias("vec_id"))
    nearest = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    answers = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, np.float64).tobytes() for v in batch["asked"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(packed, pa.binary())], ["query_id", "query"])

    of_rows = asked_rows.mapInArrow(pack, "query_id long, query binary").join(answers, "query").where("query_id <> vec_id")
    # A query that isn't among its own k + 1 nearest leaves one too many.
    ranked = of_rows.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("place")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
