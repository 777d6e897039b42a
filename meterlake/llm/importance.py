"""Draw the documents that look most like a target text collection.

Features are the runs of one to three consecutive words, hashed into buckets.  A
bucket gains what its share in the target exceeds its share in the corpus, as a
logarithm; a document weighs what its features gain.  Adding one random number of a
Gumbel distribution to each weight and taking the highest scores draws without
replacement, with chances in proportion to the exponentiated weights.

Texts are scanned once.  The bucket numbers of every document (two bytes a feature)
are kept as a table in the shared folder, from which first the totals and then the
weights are summed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.sequence import consecutive_ids
from meterlake.session import new_run_folder

BUCKETS = 10_000
LONGEST_RUN = 3
ROWS_AT_ONCE = 500

_SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# From a space on, up to three words: the third group is the first word, the second adds
# the next and the first the one after it.  Matches overlap, so one starts at every word.
_RUNS = regex.compile(rb" ((([^ ]++)(?: [^ ]++)?+)(?: [^ ]++)?+)(?= )")
_groups = itemgetter(3, 2, 1)


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three words."""
    spaced = b" %b " % b" ".join((text or "").encode().lower().translate(_SEPARATORS).split())
    runs = chain.from_iterable(map(_groups, _RUNS.finditer(spaced, overlapped=True)))
    codes = np.fromiter(map(crc32, runs), np.uint32).reshape(-1, LONGEST_RUN)
    # The last words start fewer runs; their groups repeat the shorter ones.
    whole = np.arange(len(codes))[:, None] + np.arange(LONGEST_RUN) < len(codes)
    return len(codes), (codes[whole] % buckets).astype(np.uint16)


def _features(rows: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """The key columns with ``n_words`` and ``buckets``, two bytes for each feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                words, found = zip(*(feature_buckets(text.as_py(), buckets) for text in part["text"]))
                columns = [pa.array(words, pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())]
                yield pa.RecordBatch.from_arrays([*(part[k] for k in keys), *columns], [*keys, "n_words", "buckets"])

    schema = "".join(f"{k} {rows.schema[k].dataType.simpleString()}, " for k in keys)
    return rows.select(*keys, "text").mapInArrow(run, f"{schema}n_words bigint, buckets binary")


def _totals(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; each task sends at most one row a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch["buckets"]:
                counts += np.bincount(np.frombuffer(found.as_buffer(), np.uint16), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in features.select("buckets").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of each bucket's share in the target over that in the corpus, smoothed by one."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; undrawn ones have no rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn, rounded down.  Equal scores go by ``doc_id``.  Null texts count as empty and
    weigh nothing.  Rows that share a ``doc_id`` are drawn one by one with the same
    random number; rows without one have no score and are never drawn.  Without any
    target text, documents weigh the more the rarer their features are.  ``buckets`` is
    at most 65,536.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "features")
    _features(docs, ["doc_id"], buckets).write.parquet(folder)
    features = spark.read.parquet(folder)
    shared = spark.sparkContext.broadcast(gains(_totals(features, buckets), _totals(_features(target, [], buckets), buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(f.as_buffer(), np.uint16) for f in batch["buckets"]]
            columns = [pa.array([len(f) for f in found], pa.int64()), pa.array([int(shared.value[f].sum()) for f in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], *columns], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    uniform = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((uniform + 0.5) / 2**32)))
    scored = weighed.withColumn("score", F.col("weight") + gumbel)
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    scored = scored.withColumns({"left_out": ~eligible, "behind": -F.col("score")})
    drawn = features.where(f"n_words >= {int(min_words)} and doc_id is not null").count() * percent // 100
    placed = consecutive_ids(scored, ["left_out", "behind", "doc_id"], "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
