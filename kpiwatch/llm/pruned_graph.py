"""Nearest neighbours by inner product, over robust-pruned directed graphs.

Vectors are dealt into shards of bounded size.  In each shard a greedy search
proposes neighbours for every vector, and relaxed distance pruning keeps those
that lead in different directions.  A beam search then answers queries shard
by shard, and their best answers are merged.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.llm.tables import read_table, saved


class Graph:
    """Vectors of one shard and their outgoing edges; -1 stands for no edge.

    Inner products are searched as distances: one more coordinate gives all
    vectors the same length, so the largest product is the smallest distance.
    """

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None, start: int = 0):
        self.vectors, self.edges, self.start = vectors.astype(np.float32), edges, start
        norms = (self.vectors.astype(float) ** 2).sum(axis=1)
        self.points = np.column_stack([self.vectors, np.sqrt(np.maximum(norms.max() - norms, 0))]).astype(np.float32)
        self.squares = (self.points ** 2).sum(axis=1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest nodes of each query and their distances, nearest first, from a beam of so many nodes."""
        n = len(queries)
        rows = np.arange(n)
        nodes = np.full((n, beam), -1)
        distances = np.full((n, beam), np.inf, np.float32)
        nodes[:, 0] = self.start
        distances[:, 0] = self.squares[self.start] - 2 * (queries @ self.points[self.start])
        open_ = np.zeros((n, beam), bool)
        open_[:, 0] = True
        active = rows
        while len(active):
            at = open_[active].argmax(axis=1)  # the nearest node not yet visited
            open_[active, at] = False
            near = self.edges[nodes[active, at]]
            found = self.squares[near] - 2 * np.einsum("ijk,ik->ij", self.points[near], queries[active])
            known = (near[:, :, None] == nodes[active][:, None, :]).any(axis=2)
            found[(near < 0) | known] = np.inf
            all_distances = np.concatenate([distances[active], found], axis=1)
            all_nodes = np.concatenate([nodes[active], near], axis=1)
            all_open = np.concatenate([open_[active], np.ones_like(near, bool)], axis=1)
            order = np.argsort(all_distances, axis=1, kind="stable")[:, :beam]
            pick = np.arange(len(active))[:, None]
            distances[active], nodes[active] = all_distances[pick, order], all_nodes[pick, order]
            open_[active] = all_open[pick, order] & np.isfinite(distances[active])
            active = active[open_[active].any(axis=1)]
        return np.where(np.isfinite(distances), nodes, -1), distances

    def prune(self, node: int, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
        """Keep near candidates, and drop those that a kept one is ``slack`` times nearer to than the node is."""
        candidates = np.unique(candidates[(candidates >= 0) & (candidates != node)])
        points = self.points[candidates]
        to_node = ((points - self.points[node]) ** 2).sum(axis=1)
        order = np.argsort(to_node, kind="stable")
        candidates, points, to_node = candidates[order], points[order], to_node[order]
        between = self.squares[candidates][:, None] + self.squares[candidates] - 2 * points @ points.T
        covered, kept = np.zeros(len(candidates), bool), []
        for i in range(len(candidates)):
            if not covered[i]:
                kept.append(i)
                if len(kept) == degree:
                    break
                covered |= slack * slack * between[i] <= to_node
        return candidates[kept]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.2, seed: int = 5) -> Graph:
        """Insert the vectors in random order, in growing groups that search the graph made so far.

        Nodes keep ``degree`` edges when they are pruned; up to half as many
        may join before the next time.
        """
        graph, n = cls(vectors), len(vectors)
        room = degree + degree // 2
        graph.edges = np.full((n, room), -1)
        order = np.random.Generator(np.random.PCG64(seed)).permutation(n)
        graph.start = int(order[0])
        filled = np.zeros(n, int)

        def link(node: int, to: np.ndarray) -> None:
            graph.edges[node, :len(to)], graph.edges[node, len(to):], filled[node] = to, -1, len(to)

        done = 1
        while done < n:
            group = order[done:done + min(256, max(1, done // 2))]
            found, _ = graph.search(graph.points[group], beam)
            for node, near in zip(group.tolist(), found):
                kept = graph.prune(node, near, degree, slack)
                link(node, kept)
                for other in kept.tolist():
                    if filled[other] < room:
                        graph.edges[other, filled[other]] = node
                        filled[other] += 1
                    else:
                        link(other, graph.prune(other, np.append(graph.edges[other], node), degree, slack))
            done += len(group)
        return graph

    def pack(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, vectors=self.vectors, edges=self.edges.astype(np.int32), start=self.start)
        return out.getvalue()

    @classmethod
    def unpack(cls, data: bytes) -> Graph:
        parts = np.load(io.BytesIO(data))
        return cls(parts["vectors"], parts["edges"].astype(np.int64), int(parts["start"]))


def usable_vectors(rows: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``vector``, without vectors that are null, empty or zero or hold null or non-finite parts."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vector = F.col(embedding)
    return (rows.select(F.col(vec_id).alias("vec_id"), vector.cast("array<float>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)))


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
                       embedding: str = "embedding", shard_rows: int = 8192, block_rows: int = 8192,
                       beam: int = 96) -> DataFrame:
    """The ``k`` rows with the largest inner product to each query: ``query_id, rank, vec_id, score``.

    A query's own row is not among its candidates.  Equal vectors are indexed
    once and all of them are answers; ties go to the smaller id.  All vectors
    must have one length.  Vectors that are null or zero or hold null or
    non-finite parts take no part; an empty table gives an empty result.
    Repeated ids count once.
    """
    usable = usable_vectors(rows, vec_id, embedding)
    same = Window.partitionBy("vector").orderBy("vec_id")  # no answer needs more than k + 1 rows of one vector
    members = (usable.distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
               .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    members = saved(members, "vectors")
    shards = members.count() // shard_rows + 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        graph = Graph.build(np.array(group["vector"].tolist(), np.float32))
        ids = np.array([i for row in group["ids"] for i in row], np.int64)
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "graph": [graph.pack()], "ids": [ids],
                             "ends": [np.cumsum(group["ids"].map(len)).to_numpy()]})

    index = saved(members.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
                  .groupBy("shard").applyInPandas(build, "shard int, graph binary, ids array<long>, ends array<long>"),
                  "graphs")
    asked = usable_vectors(queries, vec_id, embedding).dropDuplicates(["vec_id"])
    blocks = asked.count() // block_rows + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))
    asked, index = asked.withColumn("shard", each(shards)), index.withColumn("block", each(blocks))

    def answer(questions: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(questions) and len(shard):
            graph, ids, ends = Graph.unpack(shard["graph"].iloc[0]), shard["ids"].iloc[0], shard["ends"].iloc[0]
            starts = np.append(0, ends[:-1])
            exact = graph.vectors.astype(float)
            vectors = np.array(questions["vector"].tolist(), np.float32)
            for begin in range(0, len(vectors), 512):
                part = vectors[begin:begin + 512]
                found, _ = graph.search(np.column_stack([part, np.zeros(len(part), np.float32)]), max(beam, k + 1))
                for query_id, vector, nodes in zip(questions["vec_id"].iloc[begin:begin + 512], part, found):
                    nodes = nodes[nodes >= 0]
                    scores = exact[nodes] @ vector.astype(float)
                    near = np.concatenate([ids[starts[n]:ends[n]] for n in nodes])
                    scores = np.repeat(scores, ends[nodes] - starts[nodes])
                    scores, near = scores[near != query_id], near[near != query_id]
                    best = np.lexsort([near, -scores])[:k]
                    out["query_id"].append(np.full(len(best), query_id))
                    out["vec_id"].append(near[best])
                    out["score"].append(scores[best])
        return pd.DataFrame({c: np.concatenate(v) if v else [] for c, v in out.items()})

    found = (asked.groupBy("shard", "block").cogroup(index.groupBy("shard", "block"))
             .applyInPandas(answer, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every vector whose id is divisible by 20."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
