"""The tree of common beginnings of conversations, and what sharing them would save.

Two conversations share a node for as long as their turns are equal.  Sums over
subtrees come from an Euler tour: every node has an arc that enters it and one
that leaves it, and each arc knows the next.  The tour is ranked as a list, with
the weights of the arcs: blocks of nearby nodes first follow their own arcs,
which leaves a short list of the places where the tour changes blocks, and
pointer jumping ranks that.  A node's total is the difference between its arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.scans import MODULUS, running_sums
from plantwatch.llm.tables import stored

_BLOCK = 1 << 17
_WORD = r"[^\x20\x09-\x0D]+"
_EMPTY = hashlib.sha256(b"").hexdigest()
_ENTER, _LEAVE = 0, 1
_ARC = ("conv", "depth", "side")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Every turn as ``conv_id``, ``turn`` (its place, from 1), ``role`` and ``text``.

    Turns are ordered by ``turn``, null first; turns with equal numbers by role
    and text, as far as their first 64 characters tell them apart, then by
    digest.  A null role or text becomes empty.  Rows without a ``conv_id``
    belong to no conversation and are left out.
    """
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("given"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.substring("role", 1, 64).alias("r"), F.substring("text", 1, 64).alias("t"),
                       _digest().alias("digest"), F.lit(1).cast("long").alias("one"))
    return running_sums(rows, ["conv_id"], ["given", "r", "t", "digest"], {"one": "place"}).select(
        "conv_id", F.col("place").alias("turn"), "role", "text")


def _digest():
    return F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256)


def _named(turns: DataFrame) -> DataFrame:
    """Each turn with the name (``a``, ``b``) of the conversation up to it, and up to the turn before."""
    rows = stored(turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("given"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).select(
        "conv_id", "given", F.substring("role", 1, 64).alias("r"), F.substring("text", 1, 64).alias("t"),
        _digest().alias("digest"), F.regexp_count("text", F.lit(_WORD)).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("one")), "turns")
    placed = running_sums(rows, ["conv_id"], ["given", "r", "t", "digest"], {"one": "depth"})
    part = lambda salt: F.pmod(F.xxhash64("digest", "depth", F.lit(salt)), F.lit(MODULUS))
    named = running_sums(placed.select("conv_id", "depth", "tokens", part("a").alias("x"), part("b").alias("y")),
                         ["conv_id"], ["depth"], {"x": "a", "y": "b"})
    return named.withColumns({"pa": F.pmod(F.col("a") - F.col("x"), F.lit(MODULUS)),
                              "pb": F.pmod(F.col("b") - F.col("y"), F.lit(MODULUS))})


def _id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted ids of each node as text, one row for each node of a batch."""
    for batch in batches:
        a, b, ids = (batch[name].to_numpy() for name in ("a", "b", "conv_id"))
        cuts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else []
        runs = [",".join(map(str, run.tolist())) for run in np.split(ids, cuts[1:])] if len(a) else []
        yield pa.RecordBatch.from_pydict({
            "a": pa.array(a[cuts] if len(a) else a), "b": pa.array(b[cuts] if len(b) else b),
            "first": pa.array(ids[cuts] if len(a) else ids), "run": pa.array(runs, pa.string())})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, whose runs follow each other."""
    row = lambda: pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}])
    node = digest = None
    for batch in batches:
        for a, b, run in zip(*(batch[name].to_pylist() for name in ("a", "b", "run"))):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    yield row()
                node, digest = (a, b), hashlib.sha256()
            digest.update(run.encode())
    if node:
        yield row()


def _ends(named: DataFrame, ids: DataFrame) -> DataFrame:
    """For each node at which conversations end: the digest of their ids."""
    last = named.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    zero = F.lit(0).cast("long")
    ends = ids.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("last.a", zero).alias("a"), F.coalesce("last.b", zero).alias("b"))
    keys = ["a", "b", "conv_id"]
    runs = ends.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        _id_runs, "a long, b long, first long, run string")
    return runs.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(
        _digests, "a long, b long, ends_sha256 string")


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank the arcs of each block of nodes up to where the tour leaves the block."""
    held, size = [], 0
    for batch in batches:
        held, size = [*held, batch], size + len(batch)
        if size >= _BLOCK:
            yield _followed(pa.Table.from_batches(held))
            held, size = [], 0
    if size:
        yield _followed(pa.Table.from_batches(held))


def _followed(nodes: pa.Table) -> pa.RecordBatch:
    get = lambda name: nodes[name].combine_chunks().fill_null(0).to_numpy()
    has = lambda name: nodes[name].combine_chunks().is_valid().to_numpy(zero_copy_only=False)
    conv, depth, n = get("conv_id"), get("depth"), len(nodes)
    child, sibling = has("child"), has("sibling")
    # The arc after entering a node, then the arc after leaving it.
    to = {
        "conv": np.append(np.where(child, get("child"), conv),
                          np.where(sibling, get("sibling"), get("parent_conv_id"))),
        "depth": np.append(depth + child, depth - ~sibling),
        "side": np.append(np.where(child, _ENTER, _LEAVE), np.where(sibling, _ENTER, _LEAVE)),
    }
    # A conversation's nodes have successive depths, so its first one tells where the others are.
    first = np.minimum(np.searchsorted(conv, to["conv"]), n - 1)
    at = first + to["depth"] - depth[first]
    here = (at >= first) & (at < n) & (to["depth"] >= 0)
    here &= conv[np.where(here, at, 0)] == to["conv"]
    arcs = np.arange(2 * n)
    ahead = np.where(here, at + n * to["side"], arcs)
    entry = np.ones(2 * n, bool)
    entry[ahead[here]] = False
    weights = np.zeros((2 * n, 2), np.int64)
    weights[:n, 0], weights[:n, 1] = ~child, get("saved")
    sums = np.where(here[:, None], weights, 0)
    while True:
        further = ahead[ahead]
        if (further == ahead).all():
            break
        sums, ahead = sums + sums[ahead], further
    sums += weights[ahead]
    out = {"conv_id": conv, "depth": depth}
    for side, name in ((_ENTER, "enter"), (_LEAVE, "leave")):
        part = slice(side * n, side * n + n)
        out |= {f"{name}_entry": entry[part], f"{name}_leaves": sums[part, 0], f"{name}_saved": sums[part, 1]}
        out |= {f"{name}_{key}": to[key][ahead[part]].astype(np.int64) for key in _ARC}
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in out.items()})


def _ranked(places: DataFrame) -> DataFrame:
    """Sums to the end of the tour for each arc at which it enters a block, by pointer jumping."""
    entries = None
    for side, name in ((_ENTER, "enter"), (_LEAVE, "leave")):
        some = places.filter(f"{name}_entry").select(
            F.col("conv_id").alias("conv"), "depth", F.lit(side).cast("long").alias("side"),
            F.col(f"{name}_leaves").alias("leaves"), F.col(f"{name}_saved").alias("saved"),
            *(F.col(f"{name}_{key}").alias(f"to_{key}") for key in _ARC))
        entries = some if entries is None else entries.union(some)
    entries = stored(entries, "tour")
    while entries.filter("to_depth >= 0").limit(1).count():
        after = entries.select(*(F.col(c).alias(f"n_{c}") for c in entries.columns))
        met = [F.col(f"to_{key}") == F.col(f"n_{key}") for key in _ARC]
        more = lambda c: (F.col(c) + F.coalesce(f"n_{c}", F.lit(0))).alias(c)
        entries = stored(entries.join(after, met, "left").select(
            *_ARC, more("leaves"), more("saved"),
            *(F.coalesce(f"n_to_{key}", f"to_{key}").alias(f"to_{key}") for key in _ARC)), "tour")
    return entries


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of the subtree under each node."""
    places = stored(nodes.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth").mapInArrow(
        _follow, "conv_id long, depth long, " + ", ".join(
            f"{s}_entry boolean, {s}_leaves long, {s}_saved long, {s}_conv long, {s}_depth long, {s}_side long"
            for s in ("enter", "leave"))), "tour")
    ranks = _ranked(places)
    same = " and ".join(f"enter_{key} = leave_{key}" for key in _ARC)
    inner = places.filter(same).select("conv_id", "depth", (F.col("enter_leaves") - F.col("leave_leaves")).alias(
        "n_leaves"), (F.col("enter_saved") - F.col("leave_saved")).alias("saved_tokens"))
    wide = places.filter(f"not ({same})")
    for name in ("enter", "leave"):
        rank = ranks.select(*(F.col(key).alias(f"{name}_{key}") for key in _ARC),
                            F.col("leaves").alias(f"{name}_l"), F.col("saved").alias(f"{name}_s"))
        wide = wide.join(rank, [f"{name}_{key}" for key in _ARC], "left").fillna(0, [f"{name}_l", f"{name}_s"])
    return inner.union(wide.selectExpr(
        "conv_id", "depth", "enter_leaves + enter_l - leave_leaves - leave_l",
        "enter_saved + enter_s - leave_saved - leave_s"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text`` (see
    ``numbered_turns`` for their order and for nulls; other columns are
    ignored).  ``conversations`` lists the ids of all conversations, so that
    ones without turns count too; by default, all have turns.

    A node at ``depth`` d stands for the first d turns of its ``n_convs``
    members, and ``conv_id``, the smallest of them, names it; the root is at
    depth 0.  Returns also ``parent_conv_id`` (null for the root),
    ``n_children``, ``n_leaves`` and ``saved_tokens`` (words that need no second
    pass if each node is processed once) over its subtree, and ``ends_sha256``,
    the digest of the comma-joined ids of the members that end there.  Without
    any conversation there is no tree and no row.
    """
    ids = (turns if conversations is None else conversations).select(
        F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
    ids = stored(ids, "conversations")
    top = ids.agg(F.min("conv_id").alias("least"), F.count("*").alias("n")).first()
    named = _named(turns)
    nodes = stored(named.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.min("tokens").alias("tokens"), F.min("pa").alias("pa"), F.min("pb").alias("pb")), "nodes")
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["a", "b", "conv_id", "depth", "n_convs", "tokens", "parent_conv_id"]
    below = nodes.filter("depth > 1").join(parents, ["pa", "pb"]).select(*columns).union(
        nodes.filter("depth = 1").withColumn("parent_conv_id", F.lit(top.least).cast("long")).select(*columns))
    below = running_sums(stored(below.withColumn("one", F.lit(1).cast("long")), "nodes"),
                         ["parent_conv_id", "depth"], ["conv_id"], {"one": "place"})
    below = stored(below.drop("one"), "nodes")
    root = ids.limit(1).select(*(F.lit(v).cast("long").alias(c) for c, v in zip(
        [*columns, "place"], [0, 0, top.least, 0, top.n, 0, None, 1])))
    earlier = below.select("parent_conv_id", "depth", (F.col("place") - 1).alias("place"),
                           F.col("conv_id").alias("sibling"))
    children = below.groupBy("parent_conv_id", "depth").agg(
        F.min("conv_id").alias("child"), F.count("*").alias("n_children")).select(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "child", "n_children")
    tree = below.join(earlier, ["parent_conv_id", "depth", "place"], "left").select(*columns, "sibling").union(
        root.select(*columns, F.lit(None).cast("long")))
    tree = stored(tree.join(children, ["conv_id", "depth"], "left").withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("tokens")), "nodes")
    return tree.join(_subtree_sums(tree), ["conv_id", "depth"]).join(_ends(named, ids), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256"))
