"""Exact top-k search by inner product over a bit-sliced index.

Vectors become whole numbers.  The index holds, for each block of rows, dimension and
binary digit, one bitmap with a bit per row: the digit of that row's component.  A
query adds up the slices of all dimensions, each as often as the query's component
says, with full adders that treat 64 rows at once.  The result is the score of every
row, again as slices.  The best rows are then picked from the most significant slice
down: rows with a one come first while there are no more than wanted.  Rows left at
the boundary have equal scores, and the smallest ids among them are taken.

All arithmetic is exact, so the search finds what a full comparison finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlake.session import new_run_folder

SCALE = 256
BLOCK_ROWS = 1 << 14
QUERIES_AT_ONCE = 20_000


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Each component times ``SCALE``, rounded down."""
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64)


class Block(NamedTuple):
    """Slices of up to ``BLOCK_ROWS`` rows in the order of their ids: dimension, digit, then 64 rows a word."""

    ids: np.ndarray
    low: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, values: np.ndarray) -> Block:
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        low = values.min(axis=0)
        above = np.zeros((values.shape[1], -(-len(ids) // 64) * 64), np.int64)
        above[:, : len(ids)] = (values - low).T
        digits = max(int(above.max()).bit_length(), 1)
        slices = [np.packbits(above >> digit & 1, axis=1, bitorder="little").view(np.uint64) for digit in range(digits)]
        return cls(ids, low, np.stack(slices, axis=1))

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Slices of every row's score, lowest digit first, and what is to be added to each score.

        A negative factor takes the complement of the slices, so that only sums remain.
        """
        _, digits, words = self.slices.shape
        factors = np.abs(query)
        flipped = np.where(query < 0, ~np.uint64(0), np.uint64(0))
        dimension, shift = np.nonzero(factors[:, None] >> np.arange(int(factors.max()).bit_length()) & 1)
        terms: list[list[np.ndarray]] = [[] for _ in range(shift.max(initial=0) + digits)]
        for digit in range(digits):
            for place in range(len(terms) - digits + 1):
                used = dimension[shift == place]
                terms[digit + place].append(self.slices[used, digit] ^ flipped[used, None])
        base = int(query @ self.low) + int(np.minimum(query, 0).sum()) * ((1 << digits) - 1)
        return _add(terms, words), base

    def best(self, query_id: int, query: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``wanted`` best rows other than the query's own, equal scores by id."""
        total, base = self.scores(query)
        open_rows = np.zeros(self.slices.shape[2] * 64, bool)
        open_rows[: len(self.ids)] = self.ids != query_id
        boundary = np.packbits(open_rows, bitorder="little").view(np.uint64)
        chosen = np.zeros_like(boundary)
        missing = wanted
        for own in total[::-1]:
            ones = boundary & own
            found = int(np.bitwise_count(ones).sum())
            if found > missing:
                boundary = ones
            else:
                chosen |= ones
                boundary = boundary & ~own
                missing -= found
            if not missing:
                break
        rows = np.concatenate([_rows(chosen), _rows(boundary)[:missing]])
        score = np.full(len(rows), base, np.int64)
        for digit, own in enumerate(total):
            score += (own[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << digit
        return self.ids[rows], score


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _add(terms: list[list[np.ndarray]], words: int) -> np.ndarray:
    """Sum bitmaps by digit: full adders turn three of a digit into one and a carry, until one is left of each."""
    total = []
    carries: list[np.ndarray] = []
    for digit in count(0):
        here = np.concatenate([np.zeros((0, words), np.uint64), *(terms[digit] if digit < len(terms) else []), *carries])
        if not len(here) and digit >= len(terms):
            return np.stack(total)
        carries = []
        while len(here) > 1:
            third = max(len(here) // 3, 1)
            a, b = here[:third], here[third : 2 * third]
            c = here[2 * third : 3 * third] if len(here) > 2 else np.zeros_like(a)
            differ = a ^ b
            carries.append((a & b) | (differ & c))
            here = np.concatenate([differ ^ c, here[3 * third :]])
        total.append(here[0] if len(here) else np.zeros(words, np.uint64))


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and any at all."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & (F.size(vector) > 0), F.lit(False))


def build_index(vectors: DataFrame) -> DataFrame:
    """Write the bit-sliced index of ``vec_id`` and ``vector`` to the shared folder and return it, one row a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(pa.float64()))])).combine_chunks()
        sizes = pc.list_value_length(rows["vector"]).to_numpy()
        ids, components = rows["vec_id"].to_numpy(), pc.list_flatten(rows["vector"]).to_numpy()
        for size in np.unique(sizes):  # vectors of different length are never compared
            mine = sizes == size
            block = Block.build(ids[mine], whole_numbers(components[np.repeat(mine, sizes)].reshape(-1, size)))
            columns = [[block.ids.tobytes()], [block.low.tobytes()], [block.slices.shape], [block.slices.tobytes()]]
            types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["ids", "low", "shape", "slices"])

    spark = vectors.sparkSession
    folder = new_run_folder(spark, "bit-slices")
    blocks = max(-(-vectors.count() // BLOCK_ROWS), 1)
    vectors.repartition(blocks).mapInArrow(run, "ids binary, low binary, shape array<int>, slices binary").write.parquet(folder)
    return spark.read.parquet(folder)


def search(index: DataFrame, queries: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` best rows of the index for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries go over the index in blocks of bounded size, each of which is written before
    the next starts.  A block of rows answers with its own best, which a window merges.
    """
    spark = index.sparkSession
    folder = new_run_folder(spark, "found")
    schema = "query_id bigint, vec_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(folder)
    for some in batched(queries.select("vec_id", "vector").toLocalIterator(), QUERIES_AT_ONCE):
        shared = spark.sparkContext.broadcast([(row["vec_id"], whole_numbers(np.array(row["vector"]))) for row in some])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                slices = np.frombuffer(row["slices"], np.uint64).reshape(row["shape"])
                block = Block(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["low"], np.int64), slices)
                for query_id, query in shared.value:
                    if len(query) == len(block.low):
                        ids, scores = block.best(query_id, query, wanted)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

        index.mapInArrow(run, schema).write.mode("append").parquet(folder)
        shared.unpersist()
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(schema).parquet(folder).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= wanted)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest(embeddings: DataFrame, every: int, wanted: int = 5) -> DataFrame:
    """The ``wanted`` rows with the highest inner product for each row whose ``vec_id`` is divisible by ``every``.

    Components count in whole 256ths, rounded down.  Equal scores go by ``vec_id``; with
    fewer rows than ``wanted``, all are returned.  Vectors that are null or empty or hold a
    null or non-finite component take no part, nor do rows without a ``vec_id``.  Of
    queries that share a ``vec_id`` the one with the smallest vector counts; as results,
    such rows are listed one by one, and none of them for their own id.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    queries = vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return search(build_index(vectors), queries, wanted)
