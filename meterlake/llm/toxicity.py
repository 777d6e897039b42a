"""Toxicity of documents: a recurrent network scores all overlapping word windows, the worst one counts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import labelled
from meterlake.llm.recurrent import STRIDE, WINDOW, Network, Vocabulary, encode, windows

SAMPLE_PER_CLASS = 2_000
LONGEST_SAMPLE = 50_000
STEPS = 600
STEPS_A_ROUND = 150
WORST_TOXIC = 1
WORST_CLEAN = 8
BATCH = 256
RATE = 0.01
ROWS_AT_ONCE = 200
WINDOWS_AT_ONCE = 2_048
SECTION_WORDS = STRIDE * 10_000
REJECT_FROM = 0.5


def _sections(text: str | None) -> list[str]:
    """A long text in parts that together have exactly the windows of the whole."""
    text = text or ""
    if len(text) <= SECTION_WORDS:
        return [text]
    words = text.encode().split()
    ends = range(0, max(len(words) - (WINDOW - STRIDE), 1), SECTION_WORDS)
    return [b" ".join(words[at : at + SECTION_WORDS + WINDOW - STRIDE]).decode() for at in ends]


def worst_windows(network: Network, texts: list[str | None]) -> np.ndarray:
    """Highest log-odds among each text's windows."""
    parts = [(i, section) for i, text in enumerate(texts) for section in _sections(text)]
    worst = np.full(len(texts), -np.inf)
    for at in range(0, len(parts), ROWS_AT_ONCE):
        owners, sections = zip(*parts[at : at + ROWS_AT_ONCE])
        vocabulary, numbers, rows = encode(pa.array(sections, pa.large_string()))
        batch, row = windows(numbers, rows, len(sections))
        projected = network.project(network.features(vocabulary)[0])
        for first in range(0, len(batch), WINDOWS_AT_ONCE):
            logits = network.forward(projected, batch[first : first + WINDOWS_AT_ONCE])
            np.maximum.at(worst, np.array(owners)[row[first : first + WINDOWS_AT_ONCE]], logits)
    return worst


def _pick(vocabulary: Vocabulary, batch: np.ndarray) -> tuple[Vocabulary, np.ndarray]:
    """The part of the vocabulary that a batch uses, and the batch in its numbers."""
    used, numbers = np.unique(np.append(batch.ravel(), 0), return_inverse=True)
    words = used[1:] - 1
    place = np.full(len(vocabulary.word), -1)
    place[words] = np.arange(len(words))
    chosen = place[vocabulary.owner] >= 0
    picked = Vocabulary(vocabulary.word[words], vocabulary.gram[chosen], place[vocabulary.owner[chosen]])
    return picked, numbers[:-1].reshape(batch.shape)


def _strongest(logits: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Place of each window among those of its text, by falling score."""
    order = np.lexsort((-logits, row))
    place = np.empty(len(row), np.int64)
    place[order] = np.arange(len(row)) - np.searchsorted(row[order], row[order])
    return place


def train(texts: list[str | None], labels: np.ndarray, seed: int = 5) -> Network:
    """Learn from labels of whole texts which windows are toxic.

    The first steps give each window its text's label.  Then, as one bad window
    makes a text toxic, only the windows that the network itself finds worst stand
    for their text.  Each step takes as many windows of either label.
    """
    network, rng = Network(seed), np.random.default_rng(seed)
    if len(set(labels.tolist())) < 2:
        return network
    vocabulary, numbers, rows = encode(pa.array([t or "" for t in texts], pa.large_string()))
    batch, row = windows(numbers, rows, len(texts))
    toxic = labels[row] == 1
    place = np.zeros(len(batch), np.int64)
    for step in range(STEPS):
        if step and step % STEPS_A_ROUND == 0:
            parts = (_pick(vocabulary, batch[at : at + WINDOWS_AT_ONCE]) for at in range(0, len(batch), WINDOWS_AT_ONCE))
            logits = np.concatenate([network.forward(network.project(network.features(words)[0]), part) for words, part in parts])
            place = _strongest(logits, row)
        if step % STEPS_A_ROUND == 0:
            sides = [np.flatnonzero(~toxic & (place < WORST_CLEAN)), np.flatnonzero(toxic & (place < WORST_TOXIC))]
        chosen = np.concatenate([rng.choice(side, BATCH // 2) for side in sides])
        rate = RATE * (1 - 0.9 * step / STEPS)
        network.learn(*_pick(vocabulary, batch[chosen]), labels[row[chosen]].astype(np.float32), rate)
    return network


class Judge(NamedTuple):
    """A trained network with the logistic curve that turns its scores into probabilities."""

    network: Network
    slope: float
    offset: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Calibrated log-odds of each text."""
        parts = (texts.slice(at, ROWS_AT_ONCE).to_pylist() for at in range(0, len(texts), ROWS_AT_ONCE))
        worst = np.concatenate([np.empty(0), *(worst_windows(self.network, part) for part in parts)])
        return worst * self.slope + self.offset


def fit_judge(docs: DataFrame, labels: DataFrame, label: str, sample_per_class: int) -> Judge:
    """Train on the labelled sample, calibrate on the fold kept aside for it."""
    share = labelled.label_share(labels, label)
    sample = labelled.sample(docs, labels, label, sample_per_class).where(F.length("text") <= LONGEST_SAMPLE)
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id, r.label, r.text or ""))
    learn, check = ([r for r in rows if (r.fold == 1) == held] for held in (False, True))
    network = train([r.text for r in learn], np.array([r.label for r in learn]))
    slope, offset = 1.0, 0.0
    if check:
        known = np.array([r.label for r in check])
        raw = worst_windows(network, [r.text for r in check])
        slope, offset = labelled.calibrate(raw, known, labelled.class_weights(known, share))
    return Judge(network, slope, offset)


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of label 1) and ``predicted`` (1 from 0.5 up) per document.

    Learns from at most ``sample_per_class`` documents of each label, none of them
    held out nor over 50,000 characters long, and scores all windows of every whole
    text.  Null, empty and blank texts are scored as one window of padding.  Only
    ``doc_id`` and ``text`` of the documents are read.
    """
    judge = docs.sparkSession.sparkContext.broadcast(fit_judge(docs, labels, label, sample_per_class))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = 1 / (1 + np.exp(-judge.value.logits(batch["text"])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return narrow.mapInArrow(run, "doc_id bigint, score double").select(
        "doc_id",
        (labelled.fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """The documents with a probability of toxicity under 0.5, with all their columns."""
    judge = docs.sparkSession.sparkContext.broadcast(fit_judge(docs, labels, label, sample_per_class))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge.value.logits(batch["text"]) < 0))

    return docs.mapInArrow(run, docs.schema)
