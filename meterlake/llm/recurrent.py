"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are windows of word numbers into a table of word features.  A word's
feature vector joins a vector for the whole word and the average of its character
trigrams' vectors, both found by hash; number 0 is padding.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterlake.llm.words import slices

WORD_BUCKETS = 1 << 14
CHAR_BUCKETS = 1 << 12
SIDE = 12
HIDDEN = 12
WINDOW = 24
STRIDE = 12
WORD_SCALE = 0.05
DECAY = 0.1
CAUTION = 1e-4


class Vocabulary(NamedTuple):
    """Distinct words: hash bucket of each, and its trigram buckets with the word each belongs to."""

    word: np.ndarray
    gram: np.ndarray
    owner: np.ndarray


def encode(texts: pa.Array) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """Distinct words of the texts, the number of each word in text order (from 1), and its text."""
    words, grams, owners, numbers, rows, known = [], [], [], [], [], 0
    for part in slices(texts):
        hashes, first, number = np.unique(part.word_hashes(), return_index=True, return_inverse=True)
        place = np.full(len(part.start), -1)
        place[first] = np.arange(len(first))
        gram, word = part.char_grams(3)
        chosen = place[word] >= 0
        words.append((hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64))
        grams.append((gram[chosen] & np.uint64(CHAR_BUCKETS - 1)).astype(np.int64))
        owners.append(place[word[chosen]] + known)
        numbers.append(number + known + 1)
        rows.append(part.row)
        known += len(first)
    empty = [np.empty(0, np.int64)]
    word, gram, owner, number, row = (np.concatenate(empty + x) for x in (words, grams, owners, numbers, rows))
    return Vocabulary(word, gram, owner), number, row


def windows(numbers: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows of each text, padded with 0, and the text of each; a text has one at least."""
    length = np.bincount(rows, minlength=count)
    each = np.maximum(-(-(length - (WINDOW - STRIDE)) // STRIDE), 1)
    row = np.repeat(np.arange(count), each)
    step = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    at = (step[:, None] * STRIDE + np.arange(WINDOW)).astype(np.int32)
    begin = (np.cumsum(length) - length).astype(np.int32)[row][:, None]
    padded = np.append(numbers, 0).astype(np.int32)
    return padded[np.where(at < length[row][:, None], begin + at, len(numbers))], row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Weights by name; the first axis of ``input``, ``state`` and ``bias`` is the reading direction."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {
            "word": (WORD_BUCKETS, SIDE), "char": (CHAR_BUCKETS, SIDE), "input": (2, 2 * SIDE, 3 * HIDDEN),
            "state": (2, HIDDEN, 3 * HIDDEN), "bias": (2, 1, 3 * HIDDEN), "attend": (2 * HIDDEN,), "output": (2 * HIDDEN,), "offset": (1,),
        }
        scale = {"word": WORD_SCALE, "char": WORD_SCALE, "input": 0.3, "state": 0.3, "attend": 0.3, "output": 0.3}
        self.weights = {k: rng.normal(0, scale.get(k, 0.0), v).astype(np.float32) for k, v in shapes.items()}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self.steps = 0

    def features(self, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Feature vector of each distinct word after a zero row for padding, and its number of trigrams."""
        w, count = self.weights, len(vocabulary.word)
        grams = np.maximum(np.bincount(vocabulary.owner, minlength=count), 1).astype(np.float32)[:, None]
        table = np.zeros((count + 1, 2 * SIDE), np.float32)
        table[1:, :SIDE] = w["word"][vocabulary.word]
        for i in range(SIDE):
            table[1:, SIDE + i] = np.bincount(vocabulary.owner, w["char"][vocabulary.gram, i], count)
        table[1:, SIDE:] /= grams
        return table, grams

    def forward(self, projected: np.ndarray, batch: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Log-odds of each window; ``projected`` holds the words' inputs to the gates by direction."""
        w, steps = self.weights, batch.shape[1]
        state = np.zeros((2, len(batch), HIDDEN), np.float32)
        seen = np.empty((steps, len(batch), 2 * HIDDEN), np.float32)
        for t in range(steps):
            x = np.stack([projected[0][batch[:, t]], projected[1][batch[:, steps - 1 - t]]])
            s = state @ w["state"]
            gates = _sigmoid(x[..., : 2 * HIDDEN] + s[..., : 2 * HIDDEN])
            update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN :] + reset * s[..., 2 * HIDDEN :])
            if keep is not None:
                keep.append((state, update, reset, new, s[..., 2 * HIDDEN :]))
            state = state + update * (new - state)
            seen[t, :, :HIDDEN], seen[steps - 1 - t, :, HIDDEN:] = state
        attention = np.exp(np.clip(seen @ w["attend"], -20, 20))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", attention, seen)
        if keep is not None:
            keep.append((seen, attention, pooled))
        return pooled @ w["output"] + w["offset"][0]

    def project(self, table: np.ndarray) -> np.ndarray:
        return table @ self.weights["input"] + self.weights["bias"]

    def learn(self, vocabulary: Vocabulary, batch: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent (Adam) on the windows' log loss."""
        w, steps = self.weights, batch.shape[1]
        table, grams = self.features(vocabulary)
        kept: list = []
        logits = self.forward(self.project(table), batch, kept)
        seen, attention, pooled = kept.pop()
        error = (_sigmoid(logits) - labels) / len(batch)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["output"], grad["offset"][0] = pooled.T @ error, error.sum()
        to_pooled = error[:, None] * w["output"]
        share = attention * (np.einsum("tbh,bh->tb", seen, to_pooled) - (pooled * to_pooled).sum(axis=1))
        grad["attend"] = np.einsum("tb,tbh->h", share, seen)
        to_seen = attention[..., None] * to_pooled + share[..., None] * w["attend"]
        to_words = np.zeros((2, len(table), 3 * HIDDEN), np.float32)
        back = np.zeros((2, len(batch), HIDDEN), np.float32)
        for t in reversed(range(steps)):
            state, update, reset, new, inner = kept[t]
            back += np.stack([to_seen[t, :, :HIDDEN], to_seen[steps - 1 - t, :, HIDDEN:]])
            to_new = back * update * (1 - new * new)
            to_update = back * (new - state) * update * (1 - update)
            to_reset = to_new * inner * reset * (1 - reset)
            from_state = np.concatenate([to_update, to_reset, to_new * reset], axis=2)
            from_input = np.concatenate([to_update, to_reset, to_new], axis=2)
            grad["state"] += state.transpose(0, 2, 1) @ from_state
            np.add.at(to_words[0], batch[:, t], from_input[0])
            np.add.at(to_words[1], batch[:, steps - 1 - t], from_input[1])
            back = back * (1 - update) + from_state @ w["state"].transpose(0, 2, 1)
        grad["bias"] = to_words.sum(axis=1, keepdims=True)
        grad["input"] = table.T @ to_words
        to_table = (to_words @ w["input"].transpose(0, 2, 1)).sum(axis=0)[1:]
        np.add.at(grad["word"], vocabulary.word, to_table[:, :SIDE])
        np.add.at(grad["char"], vocabulary.gram, (to_table[:, SIDE:] / grams)[vocabulary.owner])
        self.steps += 1
        for k, g in grad.items():
            mean, square = self.moments[k]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            if k in ("word", "char"):
                w[k] *= 1 - rate * DECAY
            w[k] -= rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + CAUTION)
