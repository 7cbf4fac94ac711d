"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut in half, and each half is quantised by its own centroids.  A pair
of centroids is a cell; with ``k`` centroids a half there are ``k * k`` cells from
little training.  A query visits cells in order of the summed distance of its two
halves to the cell's centroids, kept by a heap, until they hold a given share of
all vectors.  The vectors in these cells are then ranked by their exact inner
product with the query.

The share sets the balance of recall and work.  Vectors that hardly cluster need a
large one: at 0.45, random directions around ten centres in 64 dimensions keep over
0.9 of the true neighbours.  With clearer clusters a few hundredths do.

Cells are laid out in blocks of bounded size; a large cell fills several.  Queries
meet the vectors of a block in batches, so no task holds more than one block and
one batch.  Equal vectors are indexed once, with as many of their smallest ids as a
query can return, and equal queries are answered once.

Vectors that are null or zero, or hold nulls, NaN or infinities, take no part; nor
do those of another length than the first of the sample.  Ties go to the smaller
id.  Repeated rows count once.  Centroids are fitted on a bounded sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.words import stored

BLOCK, BATCH, SLICE = 16_384, 2_048, 128


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def centroids(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """At most ``k`` centres of ``vectors`` by k-means; the same for the same rows."""
    random = np.random.default_rng(0)
    distinct = np.unique(vectors, axis=0)
    centres = distinct[random.permutation(len(distinct))[:k]].astype(float)
    for _ in range(rounds):
        own = nearest(vectors, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        counts = np.bincount(own, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


class MultiIndex:
    """Centroids of the two halves, and where the vectors of each cell lie."""

    def __init__(self, sample: np.ndarray, k: int):
        self.half = sample.shape[1] // 2
        self.left, self.right = centroids(sample[:, : self.half], k), centroids(sample[:, self.half :], k)
        self.cells = len(self.left) * len(self.right)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        return nearest(vectors[:, : self.half], self.left) * len(self.right) + nearest(vectors[:, self.half :], self.right)

    def lay_out(self, sizes: np.ndarray) -> None:
        """Give each cell its first block and its number of blocks."""
        self.sizes = sizes
        self.blocks = np.maximum(1, -(-sizes // BLOCK))
        self.first = np.zeros(self.cells, int)
        block, room = 0, BLOCK
        for cell, size in enumerate(sizes):
            if size > room:
                block, room = block + 1, BLOCK
            self.first[cell] = block
            if self.blocks[cell] > 1:
                block, room = block + int(self.blocks[cell]), BLOCK
            else:
                room -= size

    def visit(self, query: np.ndarray, wanted: float) -> list[int]:
        """The cells nearest to ``query`` that hold ``wanted`` vectors together."""
        from_left, from_right = -(self.left @ query[: self.half]), -(self.right @ query[self.half :])
        rows, columns = np.argsort(from_left, kind="stable"), np.argsort(from_right, kind="stable")
        a, b = from_left[rows].tolist(), from_right[columns].tolist()
        near, found, cells = [(a[0] + b[0], 0, 0)], 0, []
        while near and found < wanted:
            _, i, j = heapq.heappop(near)
            cell = int(rows[i]) * len(b) + int(columns[j])
            if self.sizes[cell]:
                cells.append(cell)
                found += self.sizes[cell]
            if j + 1 < len(b):
                heapq.heappush(near, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(near, (a[i + 1] + b[0], i + 1, 0))
        return cells


ANSWERS = "query_id long, rank int, vec_id long, score double"


def _matrix(vectors) -> np.ndarray:
    return np.stack(list(vectors)).astype(float) if len(vectors) else np.empty((0, 0))


def _best_of_block(found: int):
    """Ranks a batch of queries against a block: ``found`` rows for each query at most."""

    def rank(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        names, ids, scores = [], [], []
        if len(queries) and len(block):
            vectors, cells = _matrix(block["vector"]), block["cell"].to_numpy()
            for start in range(0, len(queries), SLICE):
                some = queries.iloc[start : start + SLICE]
                products = _matrix(some["vector"]) @ vectors.T
                for name, visited, row in zip(some["query"], some["cells"], products, strict=True):
                    inside = np.flatnonzero(np.isin(cells, visited))
                    if len(inside) > found:
                        least = np.partition(row[inside], len(inside) - found)[len(inside) - found]
                        inside = inside[row[inside] >= least]
                    best = sorted((-row[i], x) for i in inside for x in block["ids"].iat[i])[:found]
                    names += [name] * len(best)
                    ids += [x for _, x in best]
                    scores += [-score for score, _ in best]
        return pd.DataFrame({"query": pd.Series(names, dtype="int64"), "id": pd.Series(ids, dtype="int64"), "score": pd.Series(scores, dtype="float64")})

    return lambda _, queries, block: rank(queries, block)


def nearest_neighbours(vectors: DataFrame, is_query: Column, **options: int | float) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the rows of ``(id, vector)`` where ``is_query`` holds.

    Vectors of different lengths are not near each other: each length has an index of its
    own.  ``options`` are those of ``neighbours_of_one_length``.
    """
    rows = vectors.select("id", "vector", is_query.alias("asks"))
    lengths = sorted(row[0] for row in rows.where(usable(F.col("vector"))).select(F.size("vector")).distinct().collect())
    parts = [neighbours_of_one_length(rows.where(F.size("vector") == n), F.col("asks"), **options) for n in lengths]
    return reduce(DataFrame.union, parts) if parts else vectors.sparkSession.createDataFrame([], ANSWERS)


def neighbours_of_one_length(
    vectors: DataFrame,
    is_query: Column,
    count: int = 20,
    k: int = 64,
    share: float = 0.45,
    least: int = 5_000,
    sample: int = 10_000,
) -> DataFrame:
    """The answers for vectors that all have the same length.

    Each query gets the ``count`` other rows with the largest inner product among those
    visited: ``share`` of all distinct vectors, and ``least`` of them at least.
    ``sample`` bounds the vectors that centroids are fitted on.
    """
    rows = vectors.select("id", "vector", is_query.alias("asks")).where("id IS NOT NULL").where(usable(F.col("vector")))
    # An answer may hold its own query: one more than asked for is kept throughout.
    by_vector = Window.partitionBy("vector").orderBy("id")
    distinct = (
        rows.withColumn("place", F.dense_rank().over(by_vector))
        .where(F.col("place") <= count + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .withColumn("name", F.col("ids")[0])
    )
    distinct = stored(distinct, "vectors")
    some = distinct.orderBy(F.xxhash64("name"), "name").limit(sample).select("name", "vector").collect()
    if not some:
        return vectors.sparkSession.createDataFrame([], ANSWERS)
    index = MultiIndex(np.array([r.vector for r in some], float), k)

    @F.arrow_udf("int")
    def cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(index.cell_of(_matrix(batch.to_pylist())) if len(batch) else [], pa.int32())

    placed = stored(distinct.withColumn("cell", cell("vector")), "cells")
    sizes = np.zeros(index.cells, int)
    for row in placed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    index.lay_out(sizes)
    wanted = max(least, share * sizes.sum())

    @F.arrow_udf("cells array<int>, blocks array<int>")
    def visit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            cells = [index.visit(np.array(v.as_py(), float), wanted) for v in batch]
            blocks = [sorted({int(index.first[c]) + i for c in found for i in range(index.blocks[c])}) for found in cells]
            yield pa.StructArray.from_arrays(
                [pa.array(cells, pa.list_(pa.int32())), pa.array(blocks, pa.list_(pa.int32()))], ["cells", "blocks"]
            )

    asking = rows.where("asks").select("id", "vector").distinct()
    asking = stored(asking.join(placed.select("vector", "name"), "vector").select("id", F.col("name").alias("query")), "queries")
    queries = asking.select(F.col("query").alias("name")).distinct().join(placed.select("name", "vector"), "name")
    batches = -(-asking.select("query").distinct().count() // BATCH) or 1
    queries = (
        queries.withColumn("visited", visit("vector"))
        .select(F.col("name").alias("query"), "vector", "visited.cells", F.explode("visited.blocks").alias("block"))
        .withColumn("batch", F.pmod(F.xxhash64("query"), F.lit(batches)))
    )
    queries = stored(queries, "visits")
    # The layout has a row for each cell, at most k * k.
    layout = vectors.sparkSession.createDataFrame(
        [(i, int(index.first[i]), int(index.blocks[i])) for i in range(index.cells)], "cell int, first int, blocks int"
    )
    blocks = (
        placed.join(F.broadcast(layout), "cell")
        .withColumn("block", (F.col("first") + F.pmod(F.xxhash64("name"), F.col("blocks"))).cast("int"))
        .select("block", "cell", "vector", "ids", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long"))).alias("batch"))
    )
    ranked = (
        queries.groupBy("block", "batch")
        .cogroup(blocks.groupBy("block", "batch"))
        .applyInPandas(_best_of_block(count + 1), "query long, id long, score double")
    )
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    answers = (
        ranked.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= count + 1)
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("found"))
    )
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, count)
    return (
        asking.withColumnRenamed("id", "query_id")
        .join(answers, "query")
        .select("query_id", F.posexplode(others).alias("rank", "found"))
        .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("found.id").alias("vec_id"), F.col("found.score").alias("score"))
    )
