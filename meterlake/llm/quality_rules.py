"""Quality rules: exact text statistics with fixed limits, then a calibrated linear model.

The model is a logistic regression over hashed word and character n-gram
frequencies.  A fold of labelled documents that it never saw turns its raw score
into a probability, so that a fixed threshold means the same after each training.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import labelled, subwords
from meterlake.llm.words import Stretches, word_groups

SAMPLE_PER_CLASS = 2_000
EPOCHS = 15
RATE = 400.0
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
KEEP_FROM = 0.3
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def train(rows: list, share: float, seed: int = 11) -> tuple[np.ndarray, float]:
    """Weight per bucket and offset of the calibrated log-odds of label 1."""
    rng = np.random.default_rng(seed)
    learn, check = ([r for r in rows if (r[1] == 1) == held] for held in (False, True))
    weights, offset = np.zeros(subwords.BUCKETS), 0.0
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(learn)):
            label, _, buckets, shares = learn[i]
            error = 1 / (1 + np.exp(-np.clip(shares @ weights[buckets] + offset, -30, 30))) - label
            weights[buckets] -= rate * error * shares
            offset -= 0.0001 * rate * error
    if not check:
        return weights, offset
    labels = np.array([r[0] for r in check])
    raw = np.array([shares @ weights[buckets] + offset for _, _, buckets, shares in check])
    slope, shift = labelled.calibrate(raw, labels, labelled.class_weights(labels, share))
    return weights * slope, offset * slope + shift


def repeated_words(hashes: np.ndarray, rows: np.ndarray, first: int, end: int) -> np.ndarray:
    """Words of each text inside word windows that the text holds twice or more."""
    count = len(hashes) - REPEAT_WINDOW + 1
    if count < 1:
        return np.zeros(end - first, np.int64)
    start = np.flatnonzero(rows[REPEAT_WINDOW - 1 :] == rows[:count])
    keys = Stretches(hashes).windows(REPEAT_WINDOW)[start] + rows[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.append(same, False) | np.insert(same, 0, False)
    covered = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        covered[start[order[twice]] + shift] = True
    return np.bincount(rows[covered] - first, minlength=end - first)


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The exact statistics of each whole text."""
    found = {name: np.zeros(len(texts), np.int64) for name in STATISTICS}
    for first, end, hashes, rows in word_groups(texts, fold=False):
        found["n_words"][first:end] = np.bincount(rows - first, minlength=end - first)
        found["n_repeat_words"][first:end] = repeated_words(hashes, rows, first, end)
    for i, value in enumerate(texts):
        text = (value.as_py() or "").encode()
        words = text.translate(None, SPACES)
        found["word_chars"][i] = len(words.decode())
        found["n_symbols"][i] = len(words) - len(words.translate(None, SYMBOLS))
        lines = Counter(text.split(b"\n"))
        found["n_dup_lines"][i] = sum(n - 1 for line, n in lines.items() if n > 1 and line.strip())
    return found


def apply_quality_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Text statistics, ``base_failed``, ``kept`` and the model's ``probability`` of every document.

    ``base_failed``: under ten words, or over 20 % of the words in repeated
    five-word windows.  ``kept``: not failed, and a probability of good quality of
    0.3 or more.  Null texts count as empty and fail.  Learns from at most
    ``sample_per_class`` documents of each label outside the held-out fifth.  Only
    ``doc_id`` and ``text`` of the documents are read.
    """
    share = labelled.label_share(labels, label)
    model = train(subwords.feature_rows(labelled.sample(docs, labels, label, sample_per_class)), share)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = shared.value
        for batch in batches:
            found = statistics(batch["text"])
            logits = subwords.averages(batch["text"], weights) + offset
            score = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            columns = [batch["doc_id"], *(pa.array(found[n]) for n in STATISTICS), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *STATISTICS, "probability"])

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counts = ", ".join(f"{n} bigint" for n in STATISTICS)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        narrow.mapInArrow(run, f"doc_id bigint, {counts}, probability double")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= KEEP_FROM))
        .select("doc_id", *STATISTICS, "base_failed", "kept", "probability")
    )
