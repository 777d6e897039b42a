"""Conversation repair, importance resampling and top-k search against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from meterlake.llm import bit_sliced, importance
from meterlake.llm.conversation_repair import Turn, apply_edits, cheapest_edits, repair_conversations


def every_repair(turns):
    """The cheapest, alphabetically first of all edits that give a sound conversation, with the roles they give."""
    ways = []
    for turn in turns:
        extra = 3 if turn.fault == "truncated" else 0
        ways.append([("D", "", 4)])
        if turn.fault not in ("blank", "duplicate"):
            ways[-1] += [("K", turn.role[:1], extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
    inserts = ["", "u", "a", "ua", "au"]
    found = []
    for edits in product(*ways):
        for gaps in product(inserts, repeat=len(turns) + 1):
            roles, letters = gaps[0], "I" * len(gaps[0])
            for (letter, role, _), gap in zip(edits, gaps[1:]):
                roles, letters = roles + role + gap, letters + letter + "I" * len(gap)
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((sum(e[2] for e in edits) + 3 * len("".join(gaps)), letters, roles))
    return min(found)


def test_edits_are_the_cheapest_of_all():
    pick = random.Random(3)
    for _ in range(80):
        roles = [pick.choice(["system", "user", "assistant", "tool", " "]) for _ in range(pick.randint(0, 3))]
        turns = [Turn(role, "Made up.", pick.choice([None, None, "blank", "duplicate", "truncated"])) for role in roles]
        cost, letters, initials = every_repair(turns)
        assert cheapest_edits(turns) == (cost, letters)
        assert "".join(role[0] for role, _ in apply_edits(turns, letters)) == initials


def test_long_conversation_is_repaired_whole():
    turns = [Turn("user", f"Made up {i}.", None) for i in range(3000)]
    assert cheapest_edits(turns) == (3 * 1500, "KR" * 1500)


def test_conversation_columns(spark):
    rows = [  # chat turns made up for this test
        (1, 3, "assistant", "Fine."), (1, 0, "user", "Well?"), (1, 1, "assistant", "No end"), (1, 3, "assistant", "Fine."),
        (2, None, "user", None), (2, None, None, "Hm."), (3, 5, "system", "Be kind."), (3, 6, "user", "Hi!"), (3, 7, "assistant", "Yo. "),
        (None, 1, "user", ""),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn bigint, role string, text string, cost int")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert {k: tuple(v)[1:8] for k, v in got.items()} == {
        1: (1, 0, 1, 1, 2, 8, "KDKD"),
        2: (0, 1, 0, 0, 1, 8, "DD"),
        3: (0, 0, 0, 0, 0, 0, "KKK"),
        None: (0, 1, 0, 0, 0, 4, "D"),
    }
    assert [tuple(t) for t in got[1].turns] == [("user", "Well?"), ("assistant", "Fine.")]
    assert got[2].turns == []
    assert repair_conversations(turns.where("false")).count() == 0


WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_features(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_resample(docs, target):
    own = Counter(b for _, text in docs for b in plain_features(text)[1])
    wanted = Counter(b for text in target for b in plain_features(text)[1])

    def gain(bucket):
        ratio = (wanted[bucket] + 1) * (own.total() + 10_000) / ((own[bucket] + 1) * (wanted.total() + 10_000))
        return math.floor(1000 * math.log(ratio))

    rows = []
    for doc_id, text in docs:
        words, buckets = plain_features(text)
        weight, score = sum(map(gain, buckets)), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc_id, len(buckets), weight, score, len(words)))
    open_rows = sorted((-r[3], r[0]) for r in rows if r[4] >= 20 and r[0] is not None)
    ranks = {key: place for place, key in enumerate(open_rows[: len(open_rows) * 5 // 100], 1)}
    return [(*r[:4], ranks.get((-r[3], r[0])) if r[4] >= 20 and r[0] is not None else None) for r in rows]


def test_resampling_matches_plain_version(spark):
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice("abcdeÉß1") for _ in range(pick.randint(1, 6))) for _ in range(200)]
    docs = [(i, pick.choice(["\n", "-", ", "]).join(pick.choice(vocabulary).title() for _ in range(pick.choice([1, 2, 3, 19, 20, 60])))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, " ,."), (903, "Ab" * 40_000), (904, "one two " * 20_000), (None, "x " * 30)]
    target = [" ".join(vocabulary[:40]), None, "", " ".join(vocabulary[20:50])]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, rank int")
    for texts in (target, []):
        got = importance.resample(frame, spark.createDataFrame([(t,) for t in texts], "text string")).collect()
        assert sorted(map(tuple, got), key=str) == sorted(plain_resample(docs, texts), key=str)
    assert importance.resample(frame.where("false"), frame).count() == 0


@pytest.mark.parametrize("rows_in_block", [64, 1 << 14])
def test_search_finds_what_a_full_comparison_finds(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(bit_sliced, "BLOCK_ROWS", rows_in_block)
    values = np.random.default_rng(2)
    vectors = values.normal(0, 0.3, (300, 7)).astype(np.float32)
    vectors[100:180] = vectors[0]  # many equal scores
    vectors[200] = 0
    usable = {i: v.tolist() for i, v in enumerate(vectors)}
    odd = [(500, None), (510, []), (520, [None] * 7), (530, [math.nan] * 7), (540, [math.inf] * 7), (None, usable[1])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in [*usable.items(), *odd]], "vec_id bigint, embedding array<float>, score string")
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    want = []
    for query in range(0, 300, 10):
        scores = whole @ whole[query]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:5]
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, bit_sliced.nearest(frame, every=10).collect())) == want
    few = bit_sliced.nearest(frame.where("vec_id < 3"), every=10).collect()
    assert [r.vec_id for r in sorted(few, key=lambda r: r["rank"])] == [i for _, i in sorted((-int(whole[i] @ whole[0]), i) for i in (1, 2))]
    assert bit_sliced.nearest(frame.where("false"), every=10).count() == 0
