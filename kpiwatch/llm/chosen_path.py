"""Near-duplicate documents by a chosen-path join over word shingles.

Every set of five-word shingles is drawn as a row of minimum hashes, its
tokens; two rows agree at a position as often as their sets are similar.  A
run sends each set down a few paths: every step picks positions by a hash of
the path so far and splits the sets by their tokens there.  Small buckets are
compared by brute force; buckets that are still large after the last step, or
that a step hardly divides, as it does with near-copies, are linked whole.  Runs repeat until a pair at the threshold is met with the
target probability.  Inside the groups so linked, all pairs are then compared
exactly, block by block, so nothing rests on the estimates but the groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.components import connected_components
from kpiwatch.llm.tables import groups, read_table, saved
from kpiwatch.llm.words import shingles, word_hashes

WORDS, SIMILARITY = 5, 0.8
TOKENS, BRANCHES, DEPTH, SMALL, BLOCK = 128, 2, 4, 1024, 256
#: Share of a large bucket that must stay together in a step for the bucket to be linked whole.
TOGETHER = 0.7

_random = np.random.Generator(np.random.PCG64(29))
_FACTOR = _random.integers(0, 2**31, TOKENS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 2**32, TOKENS).astype(np.uint32)


def runs_needed(recall: float, similarity: float = SIMILARITY) -> int:
    """Runs after which a pair at the threshold shares a bucket with probability ``recall``, at full depth."""
    met = 1.0
    for _ in range(DEPTH):
        met = 1 - (1 - similarity * met) ** BRANCHES
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - met)))


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a text without words is one shingle of its own."""
    found = np.unique(shingles(word_hashes(text), WORDS))
    return found if len(found) else np.frombuffer(hashlib.blake2b(text.strip().encode(), digest_size=8).digest(), "<u8")


def tokens_of(found: np.ndarray) -> np.ndarray:
    """The minimum of each of ``TOKENS`` hash functions over a set."""
    least, values = np.full(TOKENS, 2**32 - 1, np.uint32), (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 8192):
        part = values[start:start + 8192]
        hashed = part[:, None] * _FACTOR + _SHIFT
        hashed ^= hashed >> np.uint32(15)
        np.minimum(least, (hashed * np.uint32(0x2C1B3C6D)).min(axis=0), out=least)
    return least


def _read_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch["text"]]
        yield batch[["doc_id", "text_key"]].assign(
            set_key=[hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            tokens=[tokens_of(s).tobytes() for s in sets])


def _similar_in_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect the sets of each small bucket whose tokens agree nearly as often as the threshold asks.

    Pairs that earlier links already connect are passed over, so a bucket of
    near-copies costs a few comparisons a set and yields a few links a set.
    """
    least = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / TOKENS)
    rest = None
    for batch in _with_end(batches):
        if batch is not None:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rest["path"].to_numpy() == rest["path"].iloc[-1]
            now, rest = rest[~last], rest[last]
        else:
            now, rest = rest, None
        if now is None or len(now) < 2:
            continue
        path, node = now["path"].to_numpy(), now["node"].to_numpy()
        tokens = np.frombuffer(b"".join(now["tokens"]), "<u4").reshape(-1, TOKENS)
        links, root = [], np.arange(len(now))
        for step in range(1, SMALL):
            i = np.flatnonzero(path[step:] == path[:-step])
            if not len(i):
                break
            i = i[root[i] != root[i + step]]
            for part in np.array_split(i, len(i) // 50_000 + 1):
                a = part[(tokens[part] == tokens[part + step]).mean(axis=1) >= least]
                links.append(np.stack([node[a], node[a + step]], axis=1))
                np.minimum.at(root, np.maximum(root[a], root[a + step]), np.minimum(root[a], root[a + step]))
            while (root[root] != root).any():
                root = root[root]
        if links:
            yield pd.DataFrame(np.concatenate(links), columns=["a", "b"]).drop_duplicates()


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    for batch in batches:
        if len(batch):
            yield batch
    yield None


def candidate_links(sets: DataFrame, recall: float) -> DataFrame:
    """Links (``a``, ``b``) that join sets which may be similar; ``sets`` has ``node`` and ``tokens``."""
    runs = runs_needed(recall)
    token = lambda at: F.substring("tokens", (4 * at + 1).cast("int"), F.lit(4))
    found, settled = [], []
    # A path is a hash of the positions and tokens it went through; ``before`` is the size of the bucket that is split.
    paths = sets.select("node", "tokens", F.lit(0).cast("long").alias("before"),
                        F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))).alias("path"))
    for depth in range(1, DEPTH + 1):
        branch = F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))).alias("branch")
        position = F.pmod(F.xxhash64("path", "branch"), F.lit(TOKENS))
        split = (paths.select("node", "tokens", "before", "path", branch)
                 .select("node", "before", F.xxhash64("path", "branch", token(position)).alias("path")))
        split = saved(split, "paths")
        sizes = split.groupBy("path").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1")
        split = saved(split.join(sizes, "path"), "buckets")
        found.append(split.where(F.col("size") <= SMALL).select("path", "node"))
        large = split.where(F.col("size") > SMALL)
        together = F.lit(depth == DEPTH) | (F.col("before") > 0) & (F.col("size") >= TOGETHER * F.col("before"))
        settled.append(large.where(together & (F.col("node") != F.col("first"))).select(F.col("node").alias("a"), F.col("first").alias("b")))
        paths = large.where(~together)
        if depth < DEPTH and paths.isEmpty():
            break
        paths = paths.select("node", F.col("size").alias("before"), "path").join(sets, "node")
    whole = reduce(DataFrame.union, settled)
    buckets = found[0]
    for more in found[1:]:
        buckets = buckets.union(more)
    links = (buckets.join(sets, "node").select("path", "node", "tokens").repartition("path").sortWithinPartitions("path")
             .mapInPandas(_similar_in_buckets, "a long, b long"))
    return links.union(whole)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    first = np.append(True, flat[1:] != flat[:-1])
    term = np.cumsum(first) - 1
    shared = np.bincount(term)[term] > 1  # shingles of one set alone add to no intersection
    term, owner = np.unique(term[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    cuts = np.searchsorted(term, np.arange(0, (term[-1] + 1 if len(term) else 0) + 4096, 4096))
    for start, stop in zip(cuts, cuts[1:]):
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[start:stop], term[start:stop] % 4096] = 1
        common += part @ part.T
    return common


def _compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact links between the sets of each pair of blocks: their number for each set, and enough to connect them."""
    out = []
    for group in groups(batches, ["cluster", "low", "high"]):
        group = group.drop_duplicates("node")  # repeated rows that different tasks have read
        sets = [np.frombuffer(s, "<u8") for s in group["shingles"]]
        sizes, copies, node = np.array([len(s) for s in sets]), group["copies"].to_numpy(), group["node"].to_numpy()
        common = _overlaps(sets)
        alike = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(alike, False)
        block = group["block"].to_numpy()
        if group["low"].iloc[0] != group["high"].iloc[0]:
            alike &= block[:, None] != block
        root = np.arange(len(sets))
        while True:  # each set takes the smallest root among those it is linked to
            near = np.minimum(root, np.where(alike, root, len(sets)).min(axis=1))
            if (near == root).all():
                break
            root = near
        out.append(pd.DataFrame({"node": node, "links": alike @ copies, "root": node[root]}))
        if len(out) == 1000:
            yield pd.concat(out)
            out = []
    if out:
        yield pd.concat(out)


def near_duplicates(documents: DataFrame, recall: float = 0.9999) -> DataFrame:
    """``doc_id``, ``text_key``, ``class_id``, ``links`` and ``first`` for every row of ``documents``.

    Two documents are linked if their sets of five-word shingles have a
    Jaccard similarity of 0.8 or more; case and punctuation do not count.
    ``links`` is the number of other rows linked to a row, ``class_id`` the
    smallest ``doc_id`` that it is connected to, itself included, and
    ``first`` the ``text_key`` of that document.  Texts under five words are
    one shingle; null texts count as empty, and texts without words equal
    only each other.  Null ids are never a class id beside others.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.md5("text"))
    read = saved(rows.mapInPandas(_read_sets, "doc_id long, text_key string, set_key binary, tokens binary"), "sets")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("null"), "doc_id", "text_key")).alias("least")
    sets = saved(read.groupBy("set_key").agg(least, F.count("*").alias("copies"), F.first("tokens").alias("tokens"))
                 .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    clusters = connected_components(candidate_links(sets.select("node", "tokens"), recall))
    clusters = saved(clusters.select("node", F.col("root").alias("cluster")), "clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (clusters.join(blocks, "cluster").join(sets.select("node", "copies", "least"), "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .select("*", F.col("least.doc_id").alias("doc_id"), F.col("least.text_key").alias("text_key")).drop("least"))

    def take_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # a row that occurs again, with its id and text, stands for the same set
        for batch in batches:
            batch = batch[~batch["node"].isin(seen)].drop_duplicates("node")
            seen.update(batch["node"])
            yield batch.drop(columns="text").assign(shingles=[shingle_set(t).tobytes() for t in batch["text"]])

    texts = rows.join(members, rows["doc_id"].eqNullSafe(members["doc_id"]) & (rows["text_key"] == members["text_key"]))
    named = "node long, cluster long, copies long, block int, blocks int"
    texts = (texts.select("node", "cluster", "copies", "block", "blocks", "text")
             .mapInPandas(take_shingles, f"{named}, shingles binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = (texts.select("*", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .drop("other", "blocks").repartition("cluster", "low", "high")
             .sortWithinPartitions("cluster", "low", "high", "node"))
    compared = saved(pairs.mapInPandas(_compare_blocks, "node long, links long, root long"), "compared")

    roots = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classed = (sets.select("node", "set_key", "copies", "least").join(links, "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    firsts = classed.groupBy("root").agg(F.min("least").alias("class"))
    classed = classed.join(firsts, "root").select(
        "set_key", F.col("class.doc_id").alias("class_id"), F.col("class.text_key").alias("first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return read.select("doc_id", "text_key", "set_key").join(classed, "set_key").drop("set_key")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "links")
