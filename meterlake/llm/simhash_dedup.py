"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

A fingerprint has 64 bits; two documents link if at most three differ.  Half of
three bits rounds down to one, so each fingerprint emits itself and all variants
with one bit changed, once for each of four 16-bit blocks that is left out of the
comparison.  The block left out takes up the odd third bit:

* up to two differing bits outside a block meet in a shared variant;
* one more differing bit inside it is looked up within the variant's bucket;
* three differing bits in one block meet in the unchanged variant.

A bucket's members are tied in chains and to direct neighbours, never in all
pairs, so a large group of near copies costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterlake.llm.components import components

MAX_BITS = 3
SEED = 42
BLOCKS = 4
BLOCK_BITS = 16
SHINGLES_AT_ONCE = 50_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ONE_BIT = 1 << np.arange(BLOCK_BITS)
_THREE_BITS = np.array([sum(1 << i for i in c) for c in combinations(range(BLOCK_BITS), 3)])


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    count = max(len(words) - shingle_words + 1, 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        some = words[at : at + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(some[i:] for i in range(shingle_words))) if len(some) >= shingle_words else [some]
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and signed 64-bit ``fingerprint`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (fingerprint(t.as_py(), shingle_words) for t in batch["text"])
            prints = np.fromiter(found, np.uint64, len(batch)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(prints)], ["doc_id", "text_hash", "fingerprint"])

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return narrow.mapInArrow(run, "doc_id bigint, text_hash bigint, fingerprint bigint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _variants(prints: DataFrame) -> DataFrame:
    """Each fingerprint once per block left out and per bit changed outside it."""
    ways = []
    for block in range(BLOCKS):
        left_out = range(block * BLOCK_BITS, (block + 1) * BLOCK_BITS)
        kept = _signed(~sum(1 << i for i in left_out) & (1 << 64) - 1)
        changes = [0, *(_signed(1 << i) for i in range(64) if i not in left_out)]
        ways += [F.struct(F.lit(block).alias("block"), F.lit(kept).alias("kept"), F.lit(c).alias("change")) for c in changes]
    variant = F.col("fingerprint").bitwiseAND(F.col("way.kept")).bitwiseXOR(F.col("way.change"))
    return prints.withColumn("way", F.explode(F.array(*ways))).select(
        F.col("way.block").alias("block"), variant.alias("variant"), "fingerprint", "doc_id"
    )


def _neighbours(keys: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of sorted distinct keys that differ by one of the changes."""
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    step = max(1, 1_000_000 // len(changes))
    for at in range(0, len(keys), step):
        wanted = keys[at : at + step, None] ^ changes
        found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        i, j = np.nonzero((keys[found] == wanted) & (wanted > keys[at : at + step, None]))
        left.append(i + at)
        right.append(found[i, j])
    return np.concatenate(left), np.concatenate(right)


def _bucket_links(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Links within whole buckets, given in order of block and variant."""
    block, variant, prints = rows["block"], rows["variant"], rows["fingerprint"]
    starts = np.ones(len(block), bool)
    starts[1:] = (block[1:] != block[:-1]) | (variant[1:] != variant[:-1])
    shared = ~(starts & np.append(starts[1:], True))
    bucket = np.cumsum(starts)[shared]
    block, variant, prints, docs = (rows[c][shared] for c in ("block", "variant", "fingerprint", "doc_id"))
    shift = block.astype(np.int64) * BLOCK_BITS
    inside = (prints >> shift) & 0xFFFF
    key = bucket << BLOCK_BITS | inside
    order = np.argsort(key, kind="stable")
    key, prints, docs = key[order], prints[order], docs[order]
    unchanged = ((prints ^ variant[order]) & ~(np.int64(0xFFFF) << shift[order])) == 0
    same = np.flatnonzero(key[1:] == key[:-1])
    pairs = [(same, same + 1)]
    for some, changes in ((np.arange(len(key)), _ONE_BIT), (np.flatnonzero(unchanged), _THREE_BITS)):
        distinct, first = np.unique(key[some], return_index=True)
        if len(distinct) > 1:
            i, j = _neighbours(distinct, changes)
            pairs.append((some[first[i]], some[first[j]]))
    i, j = (np.concatenate(side) for side in zip(*pairs))
    near = np.bitwise_count((prints[i] ^ prints[j]).view(np.uint64)) <= MAX_BITS
    return pa.RecordBatch.from_arrays([pa.array(docs[i[near]]), pa.array(docs[j[near]])], ["a", "b"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        rows = {c: batch[c].to_numpy(zero_copy_only=False) for c in batch.schema.names}
        if held:
            rows = {c: np.concatenate([held[c], v]) for c, v in rows.items()}
        if not len(rows["block"]):
            continue
        last = (rows["block"] == rows["block"][-1]) & (rows["variant"] == rows["variant"][-1])
        end = int(np.argmax(last))  # the last bucket may go on in the next batch
        held = {c: v[end:] for c, v in rows.items()}
        if end:
            yield _bucket_links({c: v[:end] for c, v in rows.items()})
    if held:
        yield _bucket_links(held)


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The fingerprints with the smallest ``doc_id`` reachable from each as ``component_id``."""
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    variants = _variants(distinct.where("doc_id is not null"))
    dealt = variants.repartition("block", "variant").sortWithinPartitions("block", "variant")
    roots = components(dealt.mapInArrow(_links, "a bigint, b bigint"))
    groups = distinct.withColumnRenamed("doc_id", "node").join(roots, "node", "left")
    groups = groups.select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    three bits.  Null, empty and blank texts have fingerprint zero and link like
    others.  Rows with a null ``doc_id`` get the component of their own
    fingerprint, or null if it has no other document.  Rows that share a
    ``doc_id`` are judged one by one.  Only ``doc_id`` and ``text`` are read.
    """
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return _grouped(docs, shingle_words).select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: that with the smallest ``doc_id``.

    Of rows that share this id, one text stays, once.  A document without an id
    stays only if its group has none with one.
    """
    alone = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = _grouped(docs, shingle_words).groupBy("component_id", alone).agg(F.min(order).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    same = docs["doc_id"].cast("bigint").eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
