"""Mix sources to target weights by balanced sampling of documents.

A source whose target is, say, 1.4 times its size takes every document once and
40 % of them a second time.  Which ones is drawn by the cube method: the documents'
fractional chances move at random, but only along directions that keep the expected
words and the expected number of documents, until each chance is 0 or 1.  At most
two documents per block stay undecided.  Blocks of bounded size are drawn in
parallel, and what they leave undecided is drawn again together.  The last two
documents of a source are rounded, and a few others turned over to meet the total.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_DOCUMENTS = 4_000
WORD = r"[^\x20\x09-\x0D]+"
EXACT = 1e-9


def targets(sizes: list[int], weights: list[float], most_copies: float = MOST_COPIES) -> list[float]:
    """Words to take from each source: the total by weight, no source above ``most_copies`` times its size.

    What a source cannot take is shared among the others by weight until none is above.
    """
    found, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most_copies * sizes[i]}
        for i in full or free:
            found[i] = float(most_copies * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(found[i] for i in full)
        free -= full
    return found


def _direction(units: list[tuple[float, float]]) -> tuple[float, float, float]:
    """A move of three chances that changes neither the words nor the documents taken."""
    (a, x), (b, y), (c, z) = units
    found = (b * z - c * y, c * x - a * z, a * y - b * x)
    return found if any(found) else (y, -x, 0.0)


def draw(words: list[float], rows: list[float], chances: list[float], rng: np.random.Generator) -> list[float]:
    """Move chances to 0 or 1 with both totals kept; at most two stay in between."""
    chances, luck = list(chances), iter(rng.random(len(chances)).tolist())
    open_units: list[int] = []
    for unit in range(len(chances)):
        open_units.append(unit)
        if len(open_units) < 3:
            continue
        move = _direction([(words[i], rows[i]) for i in open_units])
        up, down = np.inf, np.inf
        for i, step in zip(open_units, move):
            if step:
                ends = ((1 - chances[i]) / step, -chances[i] / step)
                up, down = min(up, max(ends)), min(down, -min(ends))
        length = up if next(luck) * (up + down) < down else -down
        for i, step in zip(open_units, move):
            chances[i] = min(max(chances[i] + length * step, 0.0), 1.0)
            if min(chances[i], 1 - chances[i]) < EXACT:
                chances[i] = float(round(chances[i]))
        open_units = [i for i in open_units if 0 < chances[i] < 1]
    return chances


def land(words: list[float], expected: list[float], chances: list[float]) -> list[float]:
    """Round the chances that are left, then turn single documents over while that brings the words nearer to those expected."""
    size, ends = np.array(words), np.round(chances)
    excess = float(size @ (ends - expected))
    for _ in range(len(words)):
        change = size * (1 - 2 * ends)
        best = int(np.argmin(np.abs(excess + change)))
        if abs(excess + change[best]) >= abs(excess):
            break
        excess += float(change[best])
        ends[best] = 1 - ends[best]
    return ends.tolist()


def _draw_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Draw one block, the largest documents first, and land if it is its source's only one."""
    rows = rows.sort_values(["words", "lot"], ascending=[False, True], kind="stable")
    words, copies = rows["words"].astype(float).tolist(), rows["rows"].astype(float).tolist()
    seed = [int(rows["source_no"].iloc[0]), int(rows["block"].iloc[0]), int(rows["blocks"].iloc[0])]
    expected = rows["chance"].tolist()
    chances = draw(words, copies, expected, np.random.default_rng(seed))
    if rows["blocks"].iloc[0] == 1:
        chances = land(words, expected, chances)
    return rows.assign(chance=chances)


def _sample(units: DataFrame, counts: dict[int, int], block_documents: int) -> DataFrame:
    """``units`` with every ``chance`` drawn to 0 or 1; ``counts`` has the documents of each source."""
    spark = units.sparkSession
    done = units.where("chance = 0 or chance = 1")
    left = units.where("chance > 0 and chance < 1")
    schema = units.select("*", F.lit(0).alias("blocks"), F.lit(0).alias("block")).schema
    while counts:
        blocks = [(no, -(-count // block_documents)) for no, count in sorted(counts.items())]
        dealt = left.join(F.broadcast(spark.createDataFrame(blocks, "source_no int, blocks int")), "source_no")
        dealt = dealt.withColumn("block", F.pmod(F.col("lot"), F.col("blocks")).cast("int")).select(schema.names)
        drawn = dealt.groupBy("source_no", "block").applyInPandas(_draw_block, schema).drop("blocks", "block").checkpoint()
        done = done.union(drawn.where("chance = 0 or chance = 1"))
        left = drawn.where("chance > 0 and chance < 1")
        counts = {r["source_no"]: r["count"] for r in left.groupBy("source_no").count().collect()}
    return done


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """All columns of ``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``size`` counts the words of the text (none in a null text), ``copies`` says how
    often the mix takes the document, and ``taken`` is their product.  Sources in
    order of code points, null last, have the weights in turn.  Rows that share
    ``doc_id``, source and size are taken alike.  Columns of ``docs`` with one of the
    new names are replaced.  Reruns agree.

    One row per source passes through the driver.
    """
    spark = docs.sparkSession
    key = ["doc_id", "source", "size"]
    sized = docs.withColumn("size", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint"))
    sized = sized.drop("source_size", "target", "copies", "taken")
    units = sized.groupBy(key).agg(F.count("*").alias("rows")).withColumn("words", F.col("size") * F.col("rows")).checkpoint()
    totals = units.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("units")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in totals]
    wanted = targets(sizes, [w for _, w in zip(totals, cycle(weights))])
    plan, counts = [], {}
    for no, (row, size, target) in enumerate(zip(totals, sizes, wanted)):
        whole, part = divmod(target / size, 1) if size else (0.0, 0.0)
        part = part if EXACT < part < 1 - EXACT else float(round(part))
        plan.append((no, row["source"], size, target, int(whole), part))
        if 0 < part < 1:
            counts[no] = row["units"]
    schema = "source_no int, planned_source string, source_size bigint, target double, whole bigint, chance double"
    planned = F.broadcast(spark.createDataFrame(plan, schema))
    lot = F.xxhash64("doc_id", "size").alias("lot")
    listed = units.join(planned, units["source"].eqNullSafe(planned["planned_source"]))
    listed = listed.select("source_no", *key, "rows", "words", lot, "source_size", "target", "whole", "chance")
    drawn = _sample(listed, counts, block_documents).select(
        *(F.col(k).alias(f"drawn_{k}") for k in key), "source_size", "target", (F.col("whole") + F.col("chance").cast("bigint")).alias("copies")
    )
    same = F.lit(True)
    for name in key:
        same &= sized[name].eqNullSafe(drawn[f"drawn_{name}"])
    joined = sized.join(drawn, same).drop(*(f"drawn_{k}" for k in key))
    return joined.withColumn("taken", F.col("size") * F.col("copies"))
