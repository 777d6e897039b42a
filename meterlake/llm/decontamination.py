"""Benchmark passages inside documents, found by SimHash of windows as long as the items.

Every window of a document gets a 64-bit fingerprint over its words.  Fingerprints
within eleven bits of an item's are looked up in four 16-bit blocks: eleven bits
spread over four blocks leave one block with at most two bits changed, so looking up
each block and its variants of one and two bits finds all of them.  The weighted similarity of
five-word shingles then decides each candidate.

Case and punctuation do not count, so a passage in capitals or in quotes is found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.words import Stretches, positions, word_groups

RADIUS = 11
BLOCKS = 4
SIMILARITY = 0.8
SHINGLE_WORDS = 5
ITEMS_AT_ONCE = 20_000
WORDS_AT_ONCE = 1 << 16
LONGEST_WINDOW = 10_000

_PUNCTUATION = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_CHANGES = np.array([0, *(1 << i for i in range(16)), *(1 << i | 1 << j for i in range(16) for j in range(i))])


def plain(text: str | None) -> str:
    """Lower-case words, with spaces for everything but letters and digits."""
    return (text or "").lower().encode().translate(_PUNCTUATION).decode()


def window_size(words: int) -> int:
    """Longest window of a series growing by a fifth that fits an item of ``words`` words."""
    size = 1
    while max(size + 1, size * 6 // 5) <= min(words, LONGEST_WINDOW):
        size = max(size + 1, size * 6 // 5)
    return size


def bit_sums(words: np.ndarray) -> np.ndarray:
    """Running count of words with each hash bit set; differences hold for windows below 2**15 words.

    Adds up runs of 256 words side by side, which numpy does much faster than one long run.
    """
    padded = np.zeros(-(-len(words) // 256) * 256, np.uint64)
    padded[: len(words)] = words
    sums = np.unpackbits(padded.view(np.uint8), bitorder="little").astype(np.int16).reshape(-1, 256, 64)
    for i in range(1, 256):
        sums[:, i] += sums[:, i - 1]
    sums[1:] += np.cumsum(sums[:-1, -1], axis=0, dtype=np.int16)[:, None]
    return np.concatenate([np.zeros((1, 64), np.int16), sums.reshape(-1, 64)[: len(words)]])


def window_prints(sums: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of each window of ``size`` words: the bits that over half of its words have."""
    return np.packbits(sums[size:] - sums[:-size] > size // 2, axis=1, bitorder="little").view(np.uint64).ravel()


def shingles(words: np.ndarray) -> Counter:
    """Each run of five words with the number of times it occurs; a shorter text is one run."""
    return Counter(Stretches(words).windows(min(SHINGLE_WORDS, len(words))).tolist())


def best_window(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, distance: np.ndarray, reach: np.ndarray, item: Counter
) -> tuple[float, int] | None:
    """Highest similarity of a window to the item's shingles, and which window has it; None below the threshold.

    Similarity is shared weight over joint weight.  ``reach`` is the most that each window
    can share.  Moving a window by a word changes one
    shingle at most, so each window compared bounds what those around it can share.  Only
    windows that may still beat the best are compared, nearest fingerprints first; among
    equals the first compared counts.
    """
    best = None
    own, sizes = item.total(), np.maximum(ends - starts - SHINGLE_WORDS + 1, 1)
    left = np.lexsort((starts, distance))
    while True:
        most = reach[left] / (sizes + own - reach)[left]
        left = left[most > best[0] if best else most >= SIMILARITY]
        if not len(left):
            return best
        at, left = left[0], left[1:]
        shared = (shingles(words[starts[at] : ends[at]]) & item).total()
        like = shared / (int(sizes[at]) + own - shared)
        if like >= SIMILARITY and (best is None or like > best[0]):
            best = like, int(at)
        reach = np.minimum(reach, shared + np.abs(starts - starts[at]))


class Items(NamedTuple):
    """Items with the same window size, and for each 16-bit block which of them lie within two bits of a value."""

    size: int
    ids: list[int]
    lengths: list[int]
    shingles: list[Counter]
    prints: np.ndarray
    starts: list[np.ndarray]
    near: list[np.ndarray]

    def candidates(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, item number and distance of every pair within the radius."""
        windows, items = [], []
        for block, values in enumerate(prints.view(np.uint16).reshape(-1, BLOCKS).T):
            first = self.starts[block]
            hit = np.flatnonzero((first[1:] > first[:-1])[values])
            count = first[values[hit].astype(np.int64) + 1] - first[values[hit]]
            window = np.repeat(hit, count)
            offset = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
            item = self.near[block][first[values[window]] + offset]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            windows.append(window[close])
            items.append(item[close])
        pairs = np.unique(np.concatenate(windows) * len(self.ids) + np.concatenate(items))
        window, item = pairs // len(self.ids), pairs % len(self.ids)
        return window, item, np.bitwise_count(prints[window] ^ self.prints[item])


class Index(NamedTuple):
    """Items by window size, and the hashes of all their shingles in order."""

    sizes: list[Items]
    known: np.ndarray

    def running_count(self, words: np.ndarray) -> np.ndarray:
        """How many shingles that any item has start before each word."""
        hashes = Stretches(words).windows(SHINGLE_WORDS)
        place = np.searchsorted(self.known, hashes)
        counts = np.zeros(len(words) + 1, np.int64)
        hit = self.known[np.minimum(place, len(self.known) - 1)] == hashes if len(self.known) else np.zeros(len(hashes), bool)
        np.cumsum(hit, out=counts[1 : len(hashes) + 1])
        counts[len(hashes) + 1 :] = counts[len(hashes)]
        return counts


def index_items(items: list[tuple[int, str | None]]) -> Index:
    """Items by window size; those without a word are left out."""
    texts = pa.array([plain(text) for _, text in items], pa.large_string())
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for first, end, words, rows in word_groups(texts, fold=False):
        for row in range(first, end):
            own = words[rows == row] if end - first == 1 else words[np.searchsorted(rows, row) : np.searchsorted(rows, row + 1)]
            if len(own):
                by_size.setdefault(window_size(len(own)), []).append((items[row][0], own))
    found = []
    for size, members in sorted(by_size.items()):
        prints = np.concatenate([window_prints(bit_sums(own[:size]), size) for _, own in members])
        starts, near = [], []
        for values in prints.view(np.uint16).reshape(-1, BLOCKS).T:
            keys = (values[:, None].astype(np.int64) ^ _CHANGES).ravel()
            starts.append(np.append(0, np.cumsum(np.bincount(keys, minlength=1 << 16))))
            near.append((np.argsort(keys, kind="stable") // len(_CHANGES)).astype(np.int32))
        found.append(Items(size, [i for i, _ in members], [len(w) for _, w in members], [shingles(w) for _, w in members], prints, starts, near))
    known = {shingle for same in found for item in same.shingles for shingle in item}
    return Index(found, np.array(sorted(known), np.uint64))


def passages(texts: pa.Array, index: Index) -> dict[tuple[int, int], tuple[float, int]]:
    """Best similarity and first word of each item found in each text, by text row and item id."""
    best: dict[tuple[int, int], tuple[float, int]] = {}
    cleaned = pa.array([plain(t.as_py()) for t in texts], pa.large_string())
    longest = max((items.size for items in index.sizes), default=1)
    for _, _, words, rows in word_groups(cleaned, fold=False):
        at, known = positions(rows), index.running_count(words)
        for begin in range(0, len(words), WORDS_AT_ONCE):
            sums = bit_sums(words[begin : begin + WORDS_AT_ONCE + longest - 1])
            for items in index.sizes:
                if len(sums) <= items.size:
                    continue
                start, item, distance = items.candidates(window_prints(sums[: WORDS_AT_ONCE + items.size], items.size))
                start += begin
                row, length = rows[start], np.array(items.lengths)[item]
                end = np.minimum(start + length, np.searchsorted(rows, row, side="right"))
                size = np.maximum(end - start - SHINGLE_WORDS + 1, 1)
                # An item below five words is a single shorter shingle, which is not counted.
                own = np.maximum(length - SHINGLE_WORDS + 1, 1)
                reach = np.where(length < SHINGLE_WORDS, 1, np.minimum(known[start + size] - known[start], np.minimum(size, own)))
                likely = (rows[start + items.size - 1] == row) & (reach / (size + own - reach) >= SIMILARITY)
                start, end, row, item, distance, reach = (x[likely] for x in (start, end, row, item, distance, reach))
                order = np.lexsort((item, row))
                for pairs in np.split(order, np.flatnonzero(np.diff(row[order]) | np.diff(item[order])) + 1 if len(order) else []):
                    if len(pairs):
                        one = item[pairs[0]]
                        found = best_window(words, start[pairs], end[pairs], distance[pairs], reach[pairs], items.shingles[one])
                        key = (int(row[pairs[0]]), items.ids[one])
                        if found and found[0] > best.get(key, (0.0, 0))[0]:
                            best[key] = found[0], int(at[start[pairs[found[1]]]])
    return best


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """The whole benchmark in blocks of bounded size; each block is one more pass over the documents."""
    rows = benchmark.selectExpr("cast(item_id as bigint) item_id", "text").where("item_id is not null and text is not null")
    for some in batched(rows.toLocalIterator(), ITEMS_AT_ONCE):
        yield index_items([(r.item_id, r.text) for r in some])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` and ``similarity`` of each benchmark item that a document holds.

    One row per document and item, for the most similar window.  ``first_word``
    counts the document's words from 0, punctuation left out.  Null and empty texts
    hold nothing and are found nowhere; items without an id are skipped.  Documents
    that share a ``doc_id``, or have none, are searched one by one.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, item_id bigint, first_word bigint, similarity double"
    found = spark.createDataFrame([], schema)
    for index in _indexes(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = passages(batch["text"], shared.value)
                ids = batch["doc_id"].take(pa.array([row for row, _ in hits], pa.int64()))
                items = pa.array([item for _, item in hits], pa.int64())
                like, at = pa.array([v[0] for v in hits.values()], pa.float64()), pa.array([v[1] for v in hits.values()], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, items, at, like], ["doc_id", "item_id", "first_word", "similarity"])

        found = found.union(narrow.mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, _ in passages(batch["text"], shared.value)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
