"""Exact top-k search by inner product as a Voronoi nearest-neighbour join.

One more coordinate gives all data vectors the same length, so that the largest
inner products belong to the smallest distances. Queries and data are grouped by
their nearest pivot. Distances between pivots, each query group's radius, and the
nearest members of each data group bound how far a group's k-th neighbour can be.
Data rows go, in blocks, only to the query groups whose bound they can meet, and
every block is solved there by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS, BLOCK_ROWS = 16, 4096
#: Query results that a task keeps before it passes them on.
MAX_HELD = 200_000


@dataclass
class Space:
    """Pivots with their extra coordinate, and the squared length that all data vectors share."""

    pivots: np.ndarray
    length2: float

    def extra(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, self.length2 - (rows**2).sum(axis=1)))

    def nearest(self, rows: np.ndarray, is_query: bool) -> tuple[np.ndarray, np.ndarray]:
        """The closest pivot of each row and the distance to it; the extra coordinate of a query is 0."""
        extra = np.zeros(len(rows)) if is_query else self.extra(rows)
        gap = (rows**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * rows @ self.pivots.T
        far = np.sqrt(np.maximum(0, gap + (extra[:, None] - self.extra(self.pivots)) ** 2))
        return far.argmin(axis=1), far.min(axis=1)

    def between(self) -> np.ndarray:
        whole = np.column_stack([self.pivots, self.extra(self.pivots)])
        return np.sqrt(((whole[:, None] - whole[None]) ** 2).sum(axis=2))


def matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors as float64 rows, shorter ones filled up with 0."""
    column = batch.column("v")
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(batch), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def with_cells(rows: DataFrame, space: Space, is_query: bool) -> DataFrame:
    """(id, v, cell, far): the nearest pivot of each row and its distance."""
    width = space.pivots.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = space.nearest(matrix(batch, width), is_query)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(far)], ["id", "v", "cell", "far"])

    return rows.mapInArrow(assign, "id bigint, v array<bigint>, cell int, far double")


def reaches(space: Space, queries: DataFrame, data: DataFrame, k: int) -> np.ndarray:
    """query cell × data cell × (from, to): distances to its pivot at which a data row can be among the k nearest."""
    radius = np.full(len(space.pivots), -np.inf)
    for r in queries.groupBy("cell").agg(F.max("far").alias("far")).collect():
        radius[r.cell] = r.far
    # At most k + 1 rows per pivot: a query may be one of them itself.
    closest = data.select("cell", "far").withColumn("n", F.row_number().over(Window.partitionBy("cell").orderBy("far")))
    near = [(r.cell, r.far) for r in closest.where(F.col("n") <= k + 1).collect()]
    apart = space.between()
    out = np.full((*apart.shape, 2), np.inf)
    for i in np.flatnonzero(radius >= 0):
        bounds = sorted(radius[i] + apart[i, cell] + far for cell, far in near)
        bound = bounds[k] if len(bounds) > k else np.inf
        slack = 1e-6 * (1 + space.length2**0.5)
        out[i] = np.stack([apart[i] - radius[i] - bound - slack, apart[i] + radius[i] + bound + slack], axis=1)
    return out


def blocks(rows: DataFrame, width: int, reach: np.ndarray | None) -> DataFrame:
    """(cell, ids, vectors): rows in blocks, either by their own cell or for each query cell that they can matter to."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids, cell, far = (part.column(c).to_numpy() for c in ("id", "cell", "far"))
                vectors = matrix(part, width).astype("<i8")
                small = vectors.astype("<i4") if np.abs(vectors).max(initial=0) < 1 << 31 else vectors
                out: dict[str, list] = {"cell": [], "ids": [], "vectors": []}
                for i in range(PIVOTS if reach is None else len(reach)):
                    mine = cell == i if reach is None else (far >= reach[i, cell, 0]) & (far <= reach[i, cell, 1])
                    if mine.any():
                        out["cell"].append(i)
                        out["ids"].append(ids[mine].astype("<i8").tobytes())
                        out["vectors"].append(small[mine].tobytes())
                yield pa.RecordBatch.from_pydict(out, pa.schema([("cell", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    return rows.mapInArrow(pack, "cell int, ids binary, vectors binary")


def unpacked(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(vectors, "<i8" if len(vectors) == 8 * width * len(ids) else "<i4").reshape(len(ids), width)


def products(q: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in floating point while every sum fits its 53 bits."""
    if float(np.abs(q).max(initial=0)) * float(np.abs(d).max(initial=0)) * q.shape[1] < 1 << 53:
        return (q.astype(np.float64) @ d.T.astype(np.float64)).astype(np.int64)
    return q.astype(np.int64) @ d.T.astype(np.int64)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id."""
    if len(scores) > k:
        enough = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def exact_top_k(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k largest inner products with other rows.

    Both tables hold (id bigint, v array<bigint>). A data row with the query's
    id is the query itself and doesn't count. With fewer than k other rows, all
    are returned; shorter vectors count as filled up with 0.
    """
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    limits = data.agg(F.max(F.size("v")).alias("width"), F.max(norm).alias("length2")).first()
    widest = queries.agg(F.max(F.size("v"))).first()[0]
    width = max(limits.width or 0, widest or 0, 1)
    sample = data.orderBy(F.xxhash64("id"), "id").limit(8 * PIVOTS).collect()
    different = sorted({tuple(r.v) + (0,) * (width - len(r.v)) for r in sample}, key=hash)[:PIVOTS] or [(0,) * width]
    space = Space(np.array(different, float), limits.length2 or 0.0)

    asked, held = with_cells(queries, space, True), with_cells(data, space, False)
    reach = reaches(space, asked, held, k)
    pairs = blocks(held, width, reach).join(
        blocks(asked.repartition("cell"), width, None).toDF("cell", "query_ids", "query_vectors"), "cell"
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def result() -> pa.RecordBatch:
            counts = [len(i) for i, _ in found.values()]
            ids, scores = (np.concatenate([f[n] for f in found.values()] or [np.zeros(0, np.int64)]) for n in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(list(found), np.int64), counts)), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = unpacked(row["ids"], row["vectors"], width)
                asked_ids, asked_vectors = unpacked(row["query_ids"], row["query_vectors"], width)
                for query, scores in zip(asked_ids.tolist(), products(asked_vectors, vectors)):
                    other = ids != query
                    new = best(ids[other], scores[other], k)
                    if query in found:
                        new = best(*(np.concatenate(x) for x in zip(found[query], new)), k)
                    found[query] = new
                if len(found) > MAX_HELD:
                    yield result()
                    found.clear()
        yield result()

    scored = pairs.select("ids", "vectors", "query_ids", "query_vectors").mapInArrow(solve, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: str, scale: int) -> Column:
    """floor(scale · x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def top_k_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), whole_numbers("embedding", 64).alias("v"))
    rows = rows.where("v IS NOT NULL AND id IS NOT NULL")
    return exact_top_k(rows.where("id % 20 = 0"), rows, 20)
