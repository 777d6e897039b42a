"""Document quality from supervised subword embeddings.

Every word and character n-gram has a learned vector, found by hash.  A document
is the average of its vectors; a softmax over two classes reads the average.
Training is plain stochastic gradient descent in numpy on a bounded sample.  As
the average is linear, each bucket's vector is folded into one number for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import labelled, subwords

SAMPLE_PER_CLASS = 2_000
DIMENSIONS = 16
EPOCHS = 12
RATE = 8.0
KEEP_FROM = 0.3


def train(rows: list, share: float, seed: int = 7) -> tuple[np.ndarray, float]:
    """One number per bucket and an offset: their average and sum is the log-odds of label 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (subwords.BUCKETS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.log(np.array([1 - share, share], np.float32))
    labels = np.array([r[0] for r in rows])
    weights = labelled.class_weights(labels, share) if len(rows) else labels
    for epoch in range(EPOCHS if len(set(labels.tolist())) == 2 else 0):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(rows)):
            label, _, buckets, shares = rows[i]
            if not len(buckets):
                continue
            document = shares @ vectors[buckets]
            logits = document @ output + bias
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[label] -= 1
            error *= min(weights[i], 4.0)
            back = output @ error
            output -= 0.05 * rate * np.outer(document, error)
            vectors[buckets] -= rate * shares[:, None] * back
            bias -= 0.002 * rate * error
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0])


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of label 1) and ``predicted`` (1 from 0.3 up) per document.

    Learns from at most ``sample_per_class`` documents of each label, none of them
    held out, and scores every whole text.  Texts without a word get the score of
    the offset alone, as do all texts where labels of one kind are missing.  Only
    ``doc_id`` and ``text`` of the documents are read.
    """
    share = labelled.label_share(labels, label)
    model = train(subwords.feature_rows(labelled.sample(docs, labels, label, sample_per_class)), share)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = shared.value
        for batch in batches:
            logits = subwords.averages(batch["text"], weights) + offset
            score = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return narrow.mapInArrow(run, "doc_id bigint, score double").select(
        "doc_id",
        (labelled.fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
