r"""Trie of conversations: what their beginnings have in common.

Each distinct sequence of first turns (role and text) is a node below the textless root. A node's key is a
hash of the sums of its turns' hashes, each salted with its place, so a very long conversation is
summed in blocks that many tasks share.

Totals of subtrees come from centroid decomposition. A piece of the trie is split at its centroid, the
lowest node that more than half of the piece's turns pass. The centroid's own subtree within the piece is
summed, and the sum is added to the centroid and to all nodes on the path from it to the piece's top. Every
part then holds at most half of the piece and is split in turn, so a chain of any length takes a
logarithmic number of rounds. Large pieces are split by joins over all tasks, small ones within a task.

Turns are ordered by turn (null first), then role and text; a null role or text is ''. Repeated rows are turns
of their own. Turns without a conv_id are left out. An empty table gives an empty trie. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfheat.llm.columns import stored

# Nodes that one task splits by itself, and turns of one conversation that it sums up.
PIECE_NODES = 10_000
BLOCK_TURNS = 10_000
# Centroids sent to every task; a split of more pieces at once joins them by shuffle.
CENTROIDS_SENT = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def number_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its place (from 1) in its conversation: conv_id, place, role, text.

    Turns are dealt out in order, so that one very long conversation spreads over many tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(column, F.lit("")).alias(column) for column in ("role", "text")))
    dealt = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    # A row's number says its task (upper bits) and its place there; stored, as a second run might deal anew.
    dealt = stored(dealt.withColumn("task", F.shiftright("at", 33)), "dealt-turns")
    parts = dealt.groupBy("conv_id", "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return dealt.join(parts, ["conv_id", "task"]).select(
        "conv_id", (F.col("before") + F.col("at") - F.col("first") + 1).alias("place"), "role", "text")


def _key(place: Column, one: Column, two: Column) -> Column:
    """The node reached after `place` turns whose hashes sum up to `one` and `two`."""
    return F.unhex(F.md5(F.concat_ws(" ", place.cast("string"), one.cast("string"), two.cast("string")).cast("binary")))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node of every conversation at every depth: conv_id, depth, node, parent, words, below.

    `below` counts the conversation's turns from here to its end, this one included. The root counts as one.
    """
    wide = "decimal(38,0)"
    hashes = [F.xxhash64(F.lit(seed), "place", "role", "text").cast(wide).alias(name) for seed, name in enumerate(("one", "two"))]
    hashed = turns.select("conv_id", "place", F.floor(F.col("place") / BLOCK_TURNS).alias("block"), *hashes,
                          F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    hashed = stored(hashed, "turn-hashes")
    sums = hashed.groupBy("conv_id", "block").agg(
        F.sum("one").cast(wide).alias("one"), F.sum("two").cast(wide).alias("two"), F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sums.select("conv_id", "block", F.sum("n").over(whole).alias("turns"), *(
        F.coalesce(F.sum(name).over(earlier), F.lit(0)).cast(wide).alias(f"{name}_before") for name in ("one", "two")))
    so_far = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    summed = hashed.join(blocks, ["conv_id", "block"]).select("conv_id", "place", "words", "turns", "one", "two", *(
        (F.col(f"{name}_before") + F.sum(name).over(so_far)).cast(wide).alias(f"{name}_sum") for name in ("one", "two")))
    root, place = _key(F.lit(0), F.lit(0), F.lit(0)), F.col("place")
    below_root = summed.select(
        "conv_id", place.alias("depth"), _key(place, F.col("one_sum"), F.col("two_sum")).alias("node"),
        _key(place - 1, F.col("one_sum") - F.col("one"), F.col("two_sum") - F.col("two")).alias("parent"),
        "words", (F.col("turns") - place + 1).alias("below"))
    lengths = sums.groupBy("conv_id").agg(F.sum("n").alias("turns"))
    at_root = conversations.join(lengths, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("words"), (F.coalesce("turns", F.lit(0)) + 1).alias("below"))
    return at_root.union(below_root)


def split_at_centroids(parent: np.ndarray, weight: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Subtree sums of `own` (a row per node) in a forest given by parents; -1 marks a top.

    `weight` grows from every node to its parent; half of a top's weight is the measure for its centroid.
    """
    weight, result = weight.astype(object), np.zeros_like(own)
    children: list[list[int]] = [[] for _ in parent]
    for node, above in enumerate(parent):
        if above >= 0:
            children[above].append(node)
    split = np.zeros(len(parent), bool)

    def settle(top: int) -> np.ndarray:
        """Split the piece below `top`; the sum of the whole piece."""
        centroid = heavier = top
        while heavier is not None:
            centroid = heavier
            heavier = next((node for node in children[centroid] if not split[node] and 2 * weight[node] > weight[top]), None)
        split[centroid] = True
        total = own[centroid] + sum(settle(node) for node in children[centroid] if not split[node])
        result[centroid] += total
        if centroid == top:
            return total
        at = centroid
        while at != top:
            at = parent[at]
            weight[at] -= weight[centroid]
            result[at] += total
        return total + settle(top)

    for top in np.flatnonzero(parent < 0):
        settle(top)
    return result


def _settle_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Subtree sums within pieces, whose rows come one piece after another."""

    def settled(rows: pd.DataFrame) -> pd.DataFrame:
        places = pd.Series(np.arange(len(rows)), rows["node"])
        parent = np.where(rows["node"] == rows["piece"], -1, places.reindex(rows["parent"]).fillna(-1).astype(int))
        sums = split_at_centroids(parent, rows["weight"].to_numpy(), rows[["leaves", "saved"]].to_numpy())
        return pd.DataFrame({"node": rows["node"], "leaves": sums[:, 0], "saved": sums[:, 1]})

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        unfinished = held["piece"] == held["piece"].iloc[-1]
        if not unfinished.all():
            yield settled(held[~unfinished].reset_index(drop=True))
            held = held[unfinished].reset_index(drop=True)
    if held is not None and len(held):
        yield settled(held)


def _split_large(pieces: DataFrame, paths: DataFrame, limit: int) -> tuple[DataFrame, DataFrame] | None:
    """One round: every piece of more than `limit` nodes split at its centroid.

    Returns the new pieces and what their nodes gain, or None if no piece is too large.
    """
    sizes = pieces.groupBy("piece").agg(F.count("*").alias("n"), F.max("weight").alias("whole"), F.min("depth").alias("top"))
    large = stored(sizes.where(F.col("n") > limit).select("piece", "whole", "top"), "large-pieces")
    n = large.count()
    if not n:
        return None
    near = F.broadcast if n <= CENTROIDS_SENT else lambda table: table
    centroid = F.min_by(F.struct("node", "depth", "conv_id", "weight"), "weight").alias("at")
    cuts = pieces.join(near(large), "piece").where("2 * weight > whole").groupBy("piece", "top").agg(centroid)
    cuts = stored(cuts.select("piece", "top", *(F.col(f"at.{name}").alias(f"cut_{name}") for name in ("node", "depth", "conv_id", "weight"))), "centroids")

    # The conversation of a node below the centroid tells which of the centroid's children it passes.
    steps = paths.select("conv_id", F.col("depth").alias("step"), F.col("node").alias("child"), F.col("parent").alias("child_of"))
    marked = pieces.join(near(cuts), "piece", "left").withColumn("step", F.when(F.col("depth") > F.col("cut_depth"), F.col("cut_depth") + 1))
    marked = marked.join(steps, ["conv_id", "step"], "left").withColumn("inside", F.coalesce(F.col("child_of") == F.col("cut_node"), F.lit(False)))
    marked = stored(marked.drop("step", "child_of"), "marked-nodes")

    is_cut = F.coalesce(F.col("node") == F.col("cut_node"), F.lit(False))
    totals = marked.where(F.col("inside") | is_cut).groupBy("piece").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    found = near(cuts.join(totals, "piece").select(F.col("cut_conv_id").alias("conv_id"), "top", "cut_depth", "cut_weight", "leaves", "saved"))
    above = paths.join(found, "conv_id").where("depth between top and cut_depth").select("node", "leaves", "saved", "cut_weight")
    above = stored(above, "paths-to-tops")
    rest = marked.where(~is_cut).withColumn("piece", F.when(F.col("inside"), F.col("child")).otherwise(F.col("piece")))
    lighter = rest.drop("cut_weight").join(above.select("node", "cut_weight"), "node", "left")
    left = lighter.withColumn("weight", F.col("weight") - F.coalesce("cut_weight", F.lit(0))).select(pieces.columns)
    return stored(left, "pieces"), above.drop("cut_weight")


def subtree_totals(pieces: DataFrame, paths: DataFrame, limit: int = PIECE_NODES) -> DataFrame:
    """node, leaves and saved, each summed over the node's subtree.

    `pieces` has the nodes with their own values: node, parent, depth, conv_id (a conversation that passes the
    node), piece (the top of the node's tree), weight (greater than any child's), leaves and saved.
    """
    gains = []
    while split := _split_large(pieces, paths, limit):
        pieces, gained = split
        gains.append(gained)
    gathered = pieces.repartition("piece").sortWithinPartitions("piece", "depth")
    totals = gathered.mapInPandas(_settle_pieces, "node binary, leaves long, saved long")
    for gained in gains:
        totals = totals.union(gained)
    return totals.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbouring rows of a node as one row: their first conv_id and all of them, comma-joined."""
    for batch in batches:
        groups = batch.groupby("node", sort=False)["conv_id"]
        yield groups.agg(first="first", ids=lambda ids: ",".join(map(str, ids))).reset_index()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node, digest = None, None
    for batch in batches:
        done = []
        for at, ids in zip(batch["node"], batch["ids"]):
            if at == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def digest_of_ends(paths: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in ascending order, comma-joined."""
    ends = paths.where("below = 1").select("node", "conv_id")
    # Ids are joined where they lie in order, so a node of very many copies reaches its digest in few rows.
    ordered = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ordered.mapInPandas(_joined_ids, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInPandas(_digests, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, piece_nodes: int = PIECE_NODES) -> DataFrame:
    """One row per node of the trie of `turns`, which `number_turns` has numbered.

    `conversations` (conv_id) may name conversations without turns, which end at the root. A node is known by
    conv_id, the smallest that passes it, and depth. Further columns: parent_conv_id, n_convs (conversations that
    pass), n_children, n_leaves (below or at the node), saved_tokens (words of turns that need not be
    repeated if conversations shared the subtree's turns) and ends_sha256 (a digest of the conversations that end here).
    """
    named = turns.select("conv_id")
    if conversations is not None:
        named = named.union(conversations.where("conv_id is not null").select("conv_id"))
    paths = stored(_paths(turns, named.distinct()), "conversation-paths")
    nodes = paths.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("parent").alias("parent"),
        F.max("words").alias("words"), F.sum("below").alias("weight"))
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    root = _key(F.lit(0), F.lit(0), F.lit(0))
    pieces = nodes.select(
        "node", "parent", "depth", "conv_id", root.alias("piece"), "weight",
        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    totals = subtree_totals(stored(pieces, "pieces"), paths, piece_nodes)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(parents, "parent", "left").join(digest_of_ends(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
