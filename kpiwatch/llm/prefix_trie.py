"""Prefix trie of conversations, with totals for every subtree.

Every distinct opening of a conversation (its first turns) is a node.  The
totals travel up the trie by time-forward processing: a shard reads its nodes
in reverse level order, deepest first, and each node sends its total to its
parent through a priority queue that spills to disk.  A parent comes later in
that order and finds the totals of its children in front of the queue.

A shard holds all openings of its conversations, so nodes near the root occur
in many shards.  Each node's own figures are counted in one shard only, and
the last step adds up the totals that shards have for the same node.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.tables import saved, skewed_lookup

ROOT = hashlib.md5(b"").digest()


class SpillingQueue:
    """Priority queue of tuples; beyond ``held`` of them, those in memory move to disk as a sorted run.

    The files are private to the task and vanish with it; a repeated task
    starts with an empty queue.
    """

    def __init__(self, held: int = 500_000):
        self.held, self.heap, self.runs, self.number = held, [], [], count()

    def push(self, item: tuple) -> None:
        heappush(self.heap, item)
        if len(self.heap) > self.held:
            run = tempfile.TemporaryFile()
            for spilled in sorted(self.heap):
                pickle.dump(spilled, run)
            run.seek(0)
            self.heap = []
            self._advance(run)

    def _advance(self, run) -> None:
        try:
            heappush(self.runs, (pickle.load(run), next(self.number), run))
        except EOFError:
            run.close()

    def pop_with(self, key: tuple) -> Iterator[tuple]:
        """Take all items that start with ``key``, which must be the smallest key in the queue, if it is there."""
        n = len(key)
        while self.heap and self.heap[0][:n] == key:
            yield heappop(self.heap)
        while self.runs and self.runs[0][0][:n] == key:
            item, _, run = heappop(self.runs)
            yield item
            self._advance(run)


def _openings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for every opening of each conversation, the empty one included; turns come in order."""
    names = ["conv_id", "depth", "node", "parent", "size", "first", "ends"]
    conv_id, row = None, None  # the last opening, kept back until it is known whether the conversation goes on
    for batch in batches:
        out = []
        for conv, content, size in zip(batch["conv_id"].tolist(), batch["content"], batch["size"].tolist()):
            if row is None or conv != conv_id:
                if row:
                    out.append((*row, True))
                conv_id, row = conv, (conv, 0, ROOT, None, 0, ROOT)
            if content is None:  # stands for the conversation, not for a turn
                continue
            _, depth, parent, _, _, first = row
            node = hashlib.md5(parent + content).digest()
            first = first if depth else node
            out.append((*(row[:5]), first, False))
            row = (conv, depth + 1, node, parent, size, first)
        yield pd.DataFrame(out, columns=names)
    if row:
        yield pd.DataFrame([(*row, True)], columns=names)


def _send_totals_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Children, leaves and saved tokens of each node, from those openings that are in this shard."""
    queue, node = SpillingQueue(), None

    def finish() -> tuple:
        depth, key, parent, own, leaves, saved_tokens = node
        children = 0
        for *_, child, more_leaves, more_tokens in queue.pop_with((-depth, key)):
            children, leaves, saved_tokens = children + child, leaves + more_leaves, saved_tokens + more_tokens
        if depth:
            queue.push((1 - depth, parent, own, leaves, saved_tokens))
        return key, children, leaves, saved_tokens

    for batch in batches:
        out = []
        for depth, key, parent, own, leaf, saved_tokens in zip(
                *(batch[c].tolist() for c in ("depth", "node", "parent", "own", "leaf", "saved_tokens"))):
            if node and node[1] == key:
                node = (*node[:3], node[3] + own, node[4] + leaf, node[5] + saved_tokens)
                continue
            if node:
                out.append(finish())
            node = (depth, key, parent, own, leaf, saved_tokens)
        yield pd.DataFrame(out, columns=["node", "n_children", "n_leaves", "saved_tokens"])
    if node:
        yield pd.DataFrame([finish()], columns=["node", "n_children", "n_leaves", "saved_tokens"])


def _hash_id_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's id lists, joined by commas in their order."""
    node, digest = None, None
    for batch in batches:
        out = []
        for key, ids in zip(batch["node"], batch["ids"]):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    out.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(out, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def _end_lists(openings: DataFrame) -> DataFrame:
    """``ends_sha256`` of each ``node`` at which conversations end: a checksum of their ids in ascending order."""
    span = F.shiftright("conv_id", 16).alias("span")  # at most 65,536 ids, so no list grows with the data
    lists = openings.where("ends").groupBy("node", span).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))
    return lists.repartition("node").sortWithinPartitions("node", "span").mapInPandas(
        _hash_id_lists, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening of the conversations, from the empty one (depth 0) to whole ones.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns stand in
    the order of ``turn``, null first; those with the same number in the order
    of role and content.  A null role or text counts as empty, and repeated
    rows as repeated turns.  ``conversations`` may add ids (``conv_id``)
    without any turn.  Rows without an id take no part; without rows the
    result is empty.

    ``conv_id`` is the smallest id that starts with the opening,
    ``parent_conv_id`` that of the opening one turn shorter, ``n_convs`` the
    number of conversations that start with it.  ``n_children``, ``n_leaves``
    and ``saved_tokens`` describe the subtree: openings one turn longer,
    openings that no conversation continues, and the characters that are
    stored once instead of once for every conversation.  ``ends_sha256`` is a
    checksum of the ids of those conversations that end here.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    light = turns.select("conv_id", F.lit(1).alias("kind"), "turn", role.alias("role"),
                         F.unhex(F.md5(F.concat(F.md5(role), text))).alias("content"), F.char_length(text).cast("long").alias("size"))
    if conversations is not None:
        none = {"kind": F.lit(0), "turn": F.lit(None).cast("long"), "role": F.lit(""), "content": F.lit(None).cast("binary"), "size": F.lit(0).cast("long")}
        light = light.unionByName(conversations.select("conv_id", *[v.alias(k) for k, v in none.items()]))
    openings = saved(light.where("conv_id IS NOT NULL").repartition("conv_id")
                     .sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "content")
                     .select("conv_id", "content", "size")
                     .mapInPandas(_openings, "conv_id long, depth long, node binary, parent binary, size long, first binary, ends boolean"),
                     "openings")

    ending = F.sum(F.col("ends").cast("long"))
    nodes = saved(openings.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), (ending == F.count("*")).cast("long").alias("leaf"),
        ((F.count("*") - 1) * F.first("size")).alias("saved_tokens")), "nodes")
    # A node's own figures go with the row of its smallest conversation.
    own = nodes.select("conv_id", "depth", F.lit(1).cast("long").alias("own"), "leaf", "saved_tokens")
    shards = (openings.select("conv_id", "depth", "node", "parent", "first").join(own, ["conv_id", "depth"], "left")
              .fillna(0, ["own", "leaf", "saved_tokens"]).repartitionByRange("first", "conv_id")
              .select("depth", "node", "parent", "own", "leaf", "saved_tokens").sortWithinPartitions(F.desc("depth"), "node"))
    totals = shards.mapInPandas(_send_totals_up, "node binary, n_children long, n_leaves long, saved_tokens long")
    totals = totals.groupBy("node").agg(*[F.sum(c).alias(c) for c in totals.columns[1:]])

    found = saved(nodes.select("node", "conv_id", "depth", "parent", "n_convs").join(totals, "node")
                  .join(_end_lists(openings), "node", "left"), "subtrees")
    parents = found.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = skewed_lookup(found.where("depth > 0"), parents.withColumnRenamed("n_children", "uses"), "parent", "uses")
    top = found.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below.unionByName(top).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
