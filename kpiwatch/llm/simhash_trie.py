"""Near-duplicate documents by SimHash, found by joining a binary trie of the fingerprints with itself.

A fingerprint's bits are a path through the trie.  The join walks down two
nodes together, counts the levels at which their paths part, and leaves a pair
of nodes as soon as that count exceeds the number of bits that may differ.

To spread the work, the 64 bits are cut into blocks, one more than bits may
differ, so two linked fingerprints agree in at least one whole block.  For
each block there is a trie that starts with it, and every value of that block
is the root of a part of its own.  Parts with very many fingerprints are split
again, into pairs of nodes further down.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.components import connected_components
from kpiwatch.llm.tables import read_table, saved, skewed_lookup, whole_groups

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHINGLE, SEED, BITS, DIFFERING = 3, 42, 64, 3
BLOCK = BITS // (DIFFERING + 1)

#: Hashes, and pairs of nodes, that are worked on at once.
CHUNK = 1 << 16
#: Fingerprints below one value of a first block from which on their part is split.
PART = 1 << 18


def simhash(text: str) -> int:
    """Fingerprint of all runs of three words; a bit is 1 if it is set in over half of their hashes.

    A text with fewer words is one run; without words its fingerprint is 0.
    """
    words = WORD.findall(text.encode("utf-8", "replace").lower())
    n = min(SHINGLE, len(words))
    if not n:
        return 0
    runs = map(b" ".join, zip(*(islice(words, i, None) for i in range(n))))
    hashes = map(xxhash.xxh64_intdigest, runs, repeat(SEED))
    count, ones = len(words) - n + 1, np.zeros(BITS, np.int64)
    for start in range(0, count, CHUNK):
        part = np.fromiter(islice(hashes, CHUNK), np.uint64, min(count - start, CHUNK)).astype(">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def near_pairs(bits: np.ndarray, nodes: np.ndarray, parted: np.ndarray, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``bits`` of values that differ in at most ``DIFFERING`` bits, for pairs of trie nodes.

    A row of ``nodes`` holds two nodes of depth ``level`` as start and end
    positions (start, end, start, end) of their sorted values; ``parted``
    says in how many bits their paths differ.  The walk goes depth first, in
    parts of bounded size.
    """
    ones: dict[int, np.ndarray] = {}  # for each level, how many of the first values have a 1 there
    stack = [(level, nodes, parted)]
    while stack:
        level, nodes, parted = stack.pop()
        if len(nodes) > CHUNK:
            stack.append((level, nodes[CHUNK:], parted[CHUNK:]))
            nodes, parted = nodes[:CHUNK], parted[:CHUNK]
        alive = (nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3]) & (parted <= DIFFERING)
        a, a_end, b, b_end = nodes[alive].T
        parted = parted[alive]
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = (x != y) & (np.bitwise_count(bits[x] ^ bits[y]) <= DIFFERING)
        if near.any():
            yield x[near], y[near]
        a, a_end, b, b_end, parted = (v[~single] for v in (a, a_end, b, b_end, parted))
        if not len(a):
            continue
        if level not in ones:
            ones[level] = np.append(0, np.cumsum(bits >> np.uint64(BITS - 1 - level) & np.uint64(1))).astype(np.int32)
        a_mid, b_mid = (end - (ones[level][end] - ones[level][start]) for start, end in ((a, a_end), (b, b_end)))
        two = a != b  # the halves of a node that is paired with itself meet only once
        children = [(a, a_mid, b, b_mid, parted), (a_mid, a_end, b_mid, b_end, parted), (a, a_mid, b_mid, b_end, parted + 1),
                    [v[two] for v in (a_mid, a_end, b, b_mid, parted + 1)]]
        *nodes, parted = map(np.concatenate, zip(*children))
        stack.append((level + 1, np.column_stack(nodes), parted))


def _connect(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Smallest connected position of each position, after linking ``x`` with ``y``."""
    while (root[x] != root[y]).any():
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _join_tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links (``a``, ``b``) that connect the near fingerprints of each pair of nodes."""
    keys = ["turn", "block", "low", "high"]
    for rows in whole_groups(batches, keys):
        bits, turn = rows["bits"].to_numpy().view(np.uint64), rows["turn"].to_numpy().astype(np.uint64)
        turned = np.where(turn > 0, bits << turn | bits >> (np.uint64(BITS) - turn) % np.uint64(BITS), bits)
        part = (rows[keys] != rows[keys].shift()).any(axis=1).cumsum().to_numpy()
        order = np.lexsort([turned, part])
        bits, turned, part = bits[order], turned[order], part[order]
        start = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        end = np.append(start[1:], len(part))
        levels, low, high = (rows[c].to_numpy()[order][start] for c in ("levels", "low", "high"))
        root = np.arange(len(bits))
        for deep in np.unique(levels):
            a, z, lower, upper = (v[levels == deep] for v in (start, end, low, high))
            if deep:  # the values of the lower node come first
                node = (turned << np.uint64(BLOCK)) >> np.uint64(BITS - deep)
                before = np.append(0, np.cumsum(node == np.repeat(low, end - start)))
                middle = a + before[z] - before[a]
            else:
                middle = z
            same = lower == upper
            nodes = np.column_stack([a, np.where(same, z, middle), np.where(same, a, middle), z])
            for x, y in near_pairs(turned, nodes, np.bitwise_count(lower ^ upper).astype(np.int64), BLOCK + int(deep)):
                root = _connect(root, x, y)
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pd.DataFrame({"a": bits[linked].view(np.int64), "b": bits[root[linked]].view(np.int64)})


def near_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``bits`` within ``DIFFERING`` bits of each other."""
    turns = F.explode(F.lit(list(range(0, BITS, BLOCK)))).alias("turn")
    turned = f"(shiftleft(bits, turn) | IF(turn = 0, 0L, shiftrightunsigned(bits, {BITS} - turn)))"
    parts = (fingerprints.select("bits", turns)
             .withColumn("block", F.expr(f"shiftrightunsigned({turned}, {BITS - BLOCK})")))
    # One row for each value of a block at most, and only for those with many fingerprints.
    large = (parts.groupBy("turn", "block").agg(F.count("*").alias("size")).where(F.col("size") > PART)
             .select("turn", "block", F.least(F.ceil(F.log2(F.col("size") / PART)), F.lit(12)).cast("int").alias("levels")))
    parts = parts.join(F.broadcast(large), ["turn", "block"], "left").fillna(0, ["levels"])
    node = F.expr(f"IF(levels = 0, 0L, shiftrightunsigned(shiftleft({turned}, {BLOCK}), {BITS} - levels))")
    near = F.expr(f"filter(sequence(0L, shiftleft(1L, levels) - 1), other -> bit_count(other ^ node) <= {DIFFERING})")
    pairs = (parts.withColumn("node", node).withColumn("other", F.explode(near))
             .select("bits", "turn", "block", "levels", F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high")))
    keys = ["turn", "block", "low", "high"]
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_join_tries, "a long, b long")


def simhash_components(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``documents``.

    Documents are linked if their fingerprints differ in at most three bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  Null texts count as empty, and all texts without
    words are linked.  Repeated rows stay; null ids are no component id beside
    others; an empty table gives an empty result.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t) for t in texts], np.uint64).view(np.int64))

    read = saved(documents.select("doc_id", fingerprint(F.coalesce("text", F.lit(""))).alias("bits")), "fingerprints")
    distinct = saved(read.groupBy("bits").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(distinct.select("bits")))
    classed = distinct.join(roots, distinct["bits"] == roots["node"], "left").withColumn("root", F.coalesce("root", "bits"))
    least = classed.groupBy("root").agg(F.min("least").alias("component_id"))
    table = saved(classed.join(least, "root").select("bits", "component_id", "rows"), "components")
    return skewed_lookup(read, table, "bits", "rows").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and component of every document."""
    return simhash_components(read_table(spark, data_dir, "documents"))
