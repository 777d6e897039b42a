"""Remove passages that an earlier document already holds, by level-wise doubling.

A long passage can only repeat if its parts do.  The search starts with short
word windows, keeps those that occur in several documents, and extends them alone
to twice the length, up to the length asked for or until no candidate is left.

The first level need not shuffle every window: of each passage of the full length
only the short window with the smallest hash is counted.  Equal passages choose
equal windows, so no repeat is lost.  What repeats at a level is passed to the next
scan as a bitmap with eight bits or more for each repeat.  The bitmap can only let extra
candidates through; the last level compares the full windows themselves (by 64-bit
hash).  Bitmaps have an upper size: one that fills up on a very large corpus costs time
and never changes the result.

Only documents that may hold a repeat are joined with what is to go; the others pass
straight through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.words import Stretches, positions, word_groups
from meterlake.session import new_run_folder

PASSAGE_WORDS = 13
SHORTEST_WINDOW = 7
SMALLEST_BITMAP, LARGEST_BITMAP = 1 << 20, 1 << 30
BUCKET_BITS = 1 << 15


def levels(passage_words: int) -> list[int]:
    """Window lengths from the first level to the full length, each at most twice the one before."""
    found = [passage_words]
    while found[0] > SHORTEST_WINDOW:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _least(hashes: np.ndarray, count: int) -> np.ndarray:
    """Smallest of each ``count`` neighbouring hashes."""
    done = 1
    while done < count:
        step = min(done, count - done)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        done += step
    return hashes


class _Repeats:
    """Bitmap of hashes, by their low bits."""

    def __init__(self, bits: bytes):
        self.bits = np.frombuffer(bits, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes & np.uint64(8 * len(self.bits) - 1)).astype(np.int64)
        return (self.bits[at >> 3] >> (at & 7) & 1).astype(bool)


def _candidates(words: np.ndarray, rows: np.ndarray, lengths: list[int], known: list[_Repeats]) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows to compare at the level after the known ones."""
    full = lengths[-1]
    stretches = Stretches(words)
    if len(words) < full:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    anchors = _least(stretches.windows(lengths[0]), full - lengths[0] + 1)
    start = np.flatnonzero(rows[full - 1 :] == rows[: len(rows) - full + 1])
    if not known:
        return start, anchors[start]
    start = start[known[0].has(anchors[start])]
    for length, repeats in zip(lengths[1:], known[1:]):
        # every window of this length inside the passage starts or ends it, or lies between
        for shift in {0, full - length}:
            start = start[repeats.has(stretches.hash(start + shift, start + shift + length))]
    length = lengths[len(known)]
    if length == full:
        return start, stretches.hash(start, start + full)
    start = np.unique(np.concatenate([start, start + full - length]))
    return start, stretches.hash(start, start + length)


def _windows(docs: DataFrame, lengths: list[int], known: list) -> DataFrame:
    """``hash``, ``doc_id`` and ``at`` (first word) of the windows to compare at one level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = [_Repeats(k.value) for k in known]
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for _, _, words, rows in word_groups(batch["text"], fold=False):
                start, hashes = _candidates(words, rows, lengths, repeats)
                if len(repeats) < len(lengths) - 1:  # only whether a document has it matters
                    _, first = np.unique(hashes ^ rows[start].astype(np.uint64), return_index=True)
                    start, hashes = start[first], hashes[first]
                at = positions(rows)[start] if len(start) else start
                columns = [pa.array(hashes.view(np.int64)), pa.array(ids[rows[start]]), pa.array(at.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "at"])

    narrow = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return narrow.mapInArrow(run, "hash bigint, doc_id bigint, at int")


def _bitmap(hashes: DataFrame) -> bytes | None:
    """The values of the column ``hash`` as a bitmap sized by their number; None if there are none."""
    count = hashes.count()
    if not count:
        return None
    size = min(max(1 << (8 * count - 1).bit_length(), SMALLEST_BITMAP), LARGEST_BITMAP)
    bit = F.col("hash").bitwiseAND(size - 1)
    parts = (
        hashes.select(F.floor(bit / BUCKET_BITS).alias("bucket"), (bit % BUCKET_BITS).alias("bit"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    whole = bytearray(size // 8)
    for part in parts.toLocalIterator():
        at = part["bucket"] * (BUCKET_BITS // 8)
        whole[at : at + len(part["bits"])] = part["bits"]
    return bytes(whole)


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read again."""
    folder = new_run_folder(rows.sparkSession, "passages")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def repeated_windows(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id`` and ``at``, the first word of each passage that also starts in a document with a smaller id."""
    spark = docs.sparkSession
    lengths, known = levels(passage_words), []
    for _ in lengths[:-1]:
        shared = _windows(docs, lengths, known).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
        bits = _bitmap(_stored(shared.select("hash")))
        if bits is None:
            return spark.createDataFrame([], "doc_id bigint, at int")
        known.append(spark.sparkContext.broadcast(bits))
    windows = _windows(docs, lengths, known)
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    # Read from storage, the join's sides are dealt out anew, so that Spark can split a passage that very many documents hold.
    return windows.join(_stored(first.select("hash", "first_id")), "hash").where("first_id < doc_id").select("doc_id", "at")


def kept_words(text: str | None, starts: list[int] | None, passage_words: int) -> tuple[str, int, int]:
    """The text's words outside the passages, joined by one space; the number of words, and of those removed."""
    words = (text or "").encode().split()
    if not starts:
        return b" ".join(words).decode(), len(words), 0
    kept, end = [], 0
    for at in sorted(starts):
        if at > end:
            kept += words[end:at]
        end = max(end, at + passage_words)
    kept += words[end:]
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)


def remove_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id``, ``kept_text``, ``n_words`` and ``n_removed`` of every document.

    A word goes if it lies in a window of ``passage_words`` words that also starts
    in a document with a smaller ``doc_id``; all windows are judged on the input.
    Null texts count as empty.  Rows without a ``doc_id`` stay whole and take
    nothing from others; rows that share one count as one document.  Only
    ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                rows = [kept_words(t.as_py(), s.as_py(), passage_words) for t, s in zip(part["text"], part["starts"])]
                texts, words, removed = zip(*rows)
                columns = [part["doc_id"], pa.array(texts, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept_text", "n_words", "n_removed"])

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    starts = _stored(repeated_windows(docs, passage_words).groupBy("doc_id").agg(F.collect_list("at").alias("starts")))
    bits = _bitmap(starts.select(F.xxhash64("doc_id").alias("hash")))
    result = "doc_id bigint, kept_text string, n_words bigint, n_removed bigint"
    whole = narrow.withColumn("starts", F.lit(None).cast("array<int>"))
    if not bits:
        return whole.mapInArrow(run, result)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    # The rows are picked where they are worked on: a separate filter would keep a second Python process for each task.
    def picked(batches: Iterator[pa.RecordBatch], may_repeat: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _Repeats(shared.value).has(batch["hash"].to_numpy(zero_copy_only=False).view(np.uint64))
            yield batch.filter(pa.array(found == may_repeat))

    hashed = whole.withColumn("hash", F.xxhash64("doc_id"))
    repeating = hashed.drop("starts").mapInArrow(
        lambda batches: (b.select(["doc_id", "text"]) for b in picked(batches, True)), "doc_id bigint, text string"
    )
    joined = repeating.join(starts, "doc_id", "left").mapInArrow(run, result)
    return joined.union(hashed.mapInArrow(lambda batches: run(picked(batches, False)), result))
