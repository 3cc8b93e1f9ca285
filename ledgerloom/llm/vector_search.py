"""Nearest neighbours by inner product over an inverted multi-index.

Every vector is cut into two halves, and each half is assigned to the nearest of a few
centroids. A pair of centroids names a cell, and a cell lists its vectors. A query visits
cells by rising summed distance of its halves to the two centroids, until the cells hold
enough vectors; those are then ranked by their exact inner products.

Cells are packed into blocks of bounded size, and queries are dealt into parts, so that each
task ranks one part of the queries over one block. A cell larger than a block is split.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans.materialize import materialize


class IndexSettings(NamedTuple):
    """``centroids`` of each half are fitted on about ``sample_rows`` vectors. A query visits
    cells that hold ``share`` of all vectors, and ``least_visited`` at least. The share sets recall: on
    vectors without any structure, 0.65 finds about 96 % of the true nearest 20."""

    centroids: int = 32
    sample_rows: int = 15_000
    share: float = 0.65
    least_visited: int = 1_000
    block_rows: int = 4_096
    query_rows: int = 4_096


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, every component finite."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda v: v != 0), F.lit(False))


def _halves(vectors: np.ndarray, largest: float) -> tuple[np.ndarray, np.ndarray]:
    """Both halves, the second with one more component that gives all vectors the same length.
    Then the nearest vector is the one with the largest inner product."""
    rest = np.sqrt(np.maximum(largest - (vectors ** 2).sum(axis=1), 0))
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], np.column_stack([vectors[:, middle:], rest])


def _query_halves(vectors: np.ndarray, largest: float) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of queries, brought to the length of the filled-up vectors, since a query's own length
    does not change which inner product is largest. Their additional component is 0, so that
    those of the other vectors do not count."""
    scaled = vectors * np.sqrt(largest / (vectors ** 2).sum(axis=1))[:, None]
    middle = vectors.shape[1] // 2
    return scaled[:, :middle], np.column_stack([scaled[:, middle:], np.zeros(len(scaled))])


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points ** 2).sum(axis=1)[:, None] - 2 * points @ centroids.T
            + (centroids ** 2).sum(axis=1))


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's rounds from ``count`` of the points."""
    chosen = np.unique(points, axis=0)
    chosen = chosen[np.random.default_rng(1).permutation(len(chosen))[:count]]
    for _ in range(rounds):
        nearest = _distances(points, chosen).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(chosen))
        sums = np.zeros_like(chosen)
        np.add.at(sums, nearest, points)
        chosen = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], chosen)
    return chosen


def visited_cells(near_first: np.ndarray, near_second: np.ndarray, sizes: np.ndarray,
                  wanted: int) -> list[int]:
    """Cells by rising summed distance until they hold ``wanted`` vectors. A heap holds the
    next pairs; a pair enters it once both pairs before it have left."""
    first, second = near_first.argsort(kind="stable"), near_second.argsort(kind="stable")
    a, b = near_first[first].tolist(), near_second[second].tolist()
    first, second, width = first.tolist(), second.tolist(), len(second)
    done = [0] * (len(a) + 1)  # pairs (i, 0), (i, 1) ... that have left the heap, for each i
    done[-1] = -1
    heap, cells, found = [(a[0] + b[0], 0, 0)], [], 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = first[i] * width + second[j]
        cells.append(cell)
        found += sizes[cell]
        done[i] = j + 1
        if j + 1 < width and (i == 0 or done[i - 1] > j + 1):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if i + 1 < len(a) and done[i + 1] == j:
            heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
    return cells


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20, vec_id: str = "vec_id",
                    vector: str = "embedding", settings: IndexSettings = IndexSettings()) -> DataFrame:
    """The ``count`` nearest vectors found for every row that ``is_query`` picks, among all
    other rows: query_id, rank (from 1), vec_id, score (the inner product in double
    precision). Equal scores go by the smaller id.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do
    vectors of another length than most. A row with an id equal to the query's is not a
    candidate; other rows that repeat an id are candidates each. Where there are fewer
    candidates than ``count``, all are returned.
    """
    column = F.col(vector)
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), column.cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(
        usable(F.col("vector")) & F.col("vec_id").isNotNull())
    result = "query_id bigint, rank int, vec_id bigint, score double"
    length = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.count_if("is_query").alias("queries"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)).alias("largest")
    ).orderBy(F.desc("n"), "length").first()
    if length is None or length["length"] < 2:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.filter(F.size("vector") == length["length"])
    total, largest = length["n"], length["largest"]

    place = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = rows.filter(place < min(1.0, max(settings.sample_rows, 1) / total)).select("vector").toPandas()
    if not len(sample):
        sample = rows.limit(settings.centroids).select("vector").toPandas()
    books = [_centroids(half, settings.centroids) for half in _halves(np.stack(sample["vector"]), largest)]
    width = len(books[1])

    @F.pandas_udf("int")
    def cell_of(batch: pd.Series) -> pd.Series:
        near = [_distances(half, book).argmin(axis=1)
                for half, book in zip(_halves(np.stack(batch), largest), books)]
        return pd.Series(near[0] * width + near[1])

    listed = materialize(rows.withColumn("cell", cell_of("vector")))
    sizes = np.zeros(len(books[0]) * width, np.int64)
    for cell, n in listed.groupBy("cell").count().collect():
        sizes[cell] = n
    # Cells in order fill one block after another; a cell larger than a block has its own.
    starts = np.concatenate([[0], sizes.cumsum()[:-1]])
    splits = np.maximum(1, -(-sizes // settings.block_rows))
    groups = starts // settings.block_rows
    is_large = splits > 1
    groups = np.where(is_large, groups.max() + 1 + np.where(is_large, splits, 0).cumsum() - splits, groups)
    parts = max(1, -(-length["queries"] // settings.query_rows))
    wanted = max(int(settings.share * total), settings.least_visited)

    @F.pandas_udf("array<struct<block:bigint,cells:array<int>>>")
    def visits(batch: pd.Series) -> pd.Series:
        near = [_distances(half, book) for half, book in zip(_query_halves(np.stack(batch), largest), books)]
        out = []
        for first, second in zip(*near):
            blocks: dict[int, list[int]] = {}
            for cell in visited_cells(first, second, sizes, wanted):
                if sizes[cell]:
                    for split in range(splits[cell]):
                        blocks.setdefault(int(groups[cell]) + split, []).append(cell)
            out.append([{"block": b, "cells": c} for b, c in blocks.items()])
        return pd.Series(out, dtype=object)

    @F.pandas_udf("bigint")
    def block_of(cells: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series(groups[cells] + (ids.to_numpy() * 2654435761 >> 16) % splits[cells])

    queries = (listed.filter("is_query")
               .select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"),
                       F.explode(visits("vector")).alias("visit"))
               .select("vec_id", "vector", "part", "visit.*"))
    entries = listed.select("vec_id", "vector", "cell", block_of("cell", "vec_id").alias("block"),
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"))

    def rank(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_ranked(asking, block, count), columns=["query_id", "vec_id", "score"])

    found = queries.groupBy("block", "part").cogroup(entries.groupBy("block", "part")).applyInPandas(
        rank, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def _ranked(asking: pd.DataFrame, block: pd.DataFrame, count: int) -> Iterator[tuple[int, int, float]]:
    """The best ``count`` entries of a block for each query, among the cells that it visits."""
    if not len(asking) or not len(block):
        return
    block = block.sort_values(["cell", "vec_id"])
    entries, ids = np.stack(block["vector"]), block["vec_id"].to_numpy()
    cells, starts = np.unique(block["cell"].to_numpy(), return_index=True)
    ends = [*starts[1:], len(ids)]
    for start in range(0, len(asking), 256):
        some = asking.iloc[start:start + 256]
        queries = np.stack(some["vector"])
        visited = np.zeros((len(some), len(cells)), bool)
        for i, wanted in enumerate(some["cells"]):
            visited[i] = np.isin(cells, wanted)
        products = np.full((len(some), len(ids)), -np.inf)
        for j, (first, end) in enumerate(zip(starts, ends)):
            here = np.flatnonzero(visited[:, j])
            products[here, first:end] = queries[here] @ entries[first:end].T
        for i, query_id in enumerate(some["vec_id"].to_numpy()):
            row = np.where(ids == query_id, -np.inf, products[i])
            least = np.partition(row, -count)[-count] if len(row) > count else -np.inf
            margin = 1e-9 * (1 + abs(least)) if np.isfinite(least) else 0.0
            near = np.flatnonzero((row >= least - margin) & (row > -np.inf))
            # Summed row by row, equal vectors get equal scores wherever they stand.
            scores = (entries[near] * queries[i]).sum(axis=1)
            for k in np.lexsort((ids[near], -scores))[:count]:
                yield int(query_id), int(ids[near[k]]), float(scores[k])
