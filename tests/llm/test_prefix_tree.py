"""The tree of shared beginnings against a brute-force version, on made-up turns."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from plantwatch.llm import prefix_tree as P
from plantwatch.llm.scans import MODULUS, running_sums

SCHEMA = "conv_id long, turn long, role string, text string, depth string, part string"


def made_up_turns():
    """Short conversations from few words, so that many begin alike, and one that is far longer."""
    pick = random.Random(8)
    rows = []
    for conv in range(0, 240, 3):
        for turn in range(pick.randint(1, 6)):
            text = pick.choice(["a b", "c", "", None, "d  e\tf"]) if turn else pick.choice(["hello there", "hi"])
            rows.append((conv, turn, pick.choice(["user", None]) if turn == 2 else "user", text, "x", "y"))
    rows += [(500, k, "user", "ab"[bin(k).count("1") % 2], "x", "y") for k in range(700)]
    rows += [(501, k, "user", "ba"[bin(k).count("1") % 2], "x", "y") for k in range(700)]
    rows += [(502, None, "user", "first", "x", "y"), (502, 0, "user", "next", "x", "y"), (502, 0, "user", "next", "x", "y")]
    return rows


def brute_force(rows, ids):
    talks = {c: [] for c in ids}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks[conv].append((role or "", text or ""))
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children, out = {}, {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = own + sum(saved[x] for x in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        out[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("block", [1 << 17, 7])
def test_tree_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(P, "_BLOCK", block)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5 if block == 7 else 10_000)
    rows = made_up_turns()
    ids = sorted({r[0] for r in rows} | {-4, 900})  # two conversations have no turn
    found = P.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5),
                          spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == brute_force(rows, ids)
    assert len(found) == len({(r.conv_id, r.depth) for r in found})


def test_no_conversation_gives_no_tree(spark):
    assert P.prefix_tree(spark.createDataFrame([(None, 1, "user", "x", "", "")], SCHEMA)).count() == 0
    assert P.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_running_sums_cross_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = spark.range(3000).select(F.when(F.col("id") < 2500, 1).otherwise(F.col("id") % 7).cast("long").alias("g"),
                                    "id", F.lit(MODULUS - 1).alias("v"), F.lit(1).cast("long").alias("one"))
    found = running_sums(rows, ["g"], ["id"], {"v": "total", "one": "place"}).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    place = {}
    for r in sorted(found, key=lambda r: (r.g, r.id)):
        place[r.g] = place.get(r.g, 0) + 1
        assert (r.place, r.total) == (place[r.g], (MODULUS - 1) * place[r.g] % MODULUS)
    assert len(found) == 3000
