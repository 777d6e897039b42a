"""Hashed word and character n-gram features of texts, for models that average over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.llm.words import Slice, slices

BUCKETS = 1 << 16
GRAMS = (3, 4)


def _features(part: Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text row of each word, then of each character n-gram."""
    mask = np.uint64(BUCKETS - 1)
    yield (part.word_hashes() & mask).astype(np.int64), part.row
    for width in GRAMS:
        hashes, word = part.char_grams(width)
        yield ((hashes >> np.uint64(16 * (width - 2))) & mask).astype(np.int64), part.row[word]


def averages(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's features; 0 for a text without any."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for part in slices(texts):
        for bucket, row in _features(part):
            total += np.bincount(row, weights[bucket], len(texts))
            count += np.bincount(row, minlength=len(texts))
    return total / np.maximum(count, 1)


def feature_rows(sample: DataFrame) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """Label, fold, buckets and relative frequencies of each document of a bounded sample, in a fixed order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                counts = np.zeros(BUCKETS)
                for part in slices(batch["text"].slice(i, 1)):
                    for bucket, _ in _features(part):
                        counts += np.bincount(bucket, minlength=BUCKETS)
                used = np.flatnonzero(counts)
                share = (counts[used] / max(counts.sum(), 1)).astype(np.float32)
                row = batch.slice(i, 1)
                values = [pa.array([used.astype(np.int32).tobytes()]), pa.array([share.tobytes()])]
                yield pa.RecordBatch.from_arrays(
                    [row["doc_id"], row["label"], row["fold"], *values], ["doc_id", "label", "fold", "buckets", "shares"]
                )

    wanted = sample.selectExpr("cast(doc_id as bigint) doc_id", "cast(label as int) label", "fold", "text")
    found = wanted.mapInArrow(run, "doc_id bigint, label int, fold int, buckets binary, shares binary").collect()
    return [
        (r.label, r.fold, np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32))
        for r in sorted(found, key=lambda r: (r.doc_id, r.label, bytes(r.buckets)))
    ]
