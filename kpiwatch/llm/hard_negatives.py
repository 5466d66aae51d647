"""Hard negatives by inner product: rows of another label that come close to an anchor's positives.

Scores are integer inner products.  Every row stores its angles to a few
reference directions.  The angle between two rows lies between the difference
and the sum of their angles to any reference, so its cosine, times both
lengths, bounds their score from both sides.  Rows are kept in small tiles of
similar angles, and a tile is scored only for those anchors whose bounds reach
the scores that the anchor still looks for.  The bounds leave room for
rounding, so the references decide how much work is saved, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.llm.tables import find_package, saved

REFERENCES, SAMPLE, TILE = 16, 4096, 256
#: Squared length up to which rows take part, so that a hundred times a score fits 64 bits.
LONGEST = 2.0 ** 55

ROW = "vec_id long, label long, vector binary, angles binary, length double"


def choose_references(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors far apart from each other: each next one is the row furthest from those chosen."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    chosen, nearest = [0], np.full(len(units), -np.inf)
    while len(chosen) < min(REFERENCES, len(units)):
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
        chosen.append(int(nearest.argmin()))
    return units[chosen]


class Rows:
    """Rows of one block as arrays."""

    def __init__(self, frame: pd.DataFrame):
        self.ids, self.labels, self.length = (frame[c].to_numpy() for c in ("vec_id", "label", "length"))
        self.vectors = np.frombuffer(b"".join(frame["vector"]), np.int32).reshape(len(frame), -1)
        self.angles = np.frombuffer(b"".join(frame["angles"]), np.float32).reshape(len(frame), -1).astype(float)

    def tiles(self) -> list[np.ndarray]:
        """Positions of rows with the same nearest reference and similar angles to it."""
        order = np.lexsort([self.angles.min(axis=1), self.angles.argmin(axis=1)])
        return np.array_split(order, -(-len(order) // TILE))


def score_bounds(anchors: Rows, rows: Rows, tiles: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor (row) can have with any row of each tile (column)."""
    least, most = (np.array([pick(rows.angles[t], axis=0) for t in tiles]) for pick in (np.min, np.max))
    short, long = (np.array([pick(rows.length[t]) for t in tiles]) for pick in (np.min, np.max))
    near, far = np.zeros((len(anchors.ids), len(tiles))), np.full((len(anchors.ids), len(tiles)), np.pi)
    for own, low, high in zip(anchors.angles.T[:, :, None], least.T, most.T):
        near = np.maximum(near, np.maximum(own - high, low - own))
        far = np.minimum(far, np.minimum(own + high, 2 * np.pi - own - low))
    highest, lowest, own = np.cos(near), np.cos(far), anchors.length[:, None]
    room = 1 + 1e-5 * own * long  # more than the stored angles and the cosines can be off
    return (own * lowest * np.where(lowest < 0, long, short) - room, own * highest * np.where(highest < 0, short, long) + room)


def exact_scores(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Integer inner products; ``largest`` bounds them and all their partial sums."""
    kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


class Best:
    """The ``k`` best candidates of each of ``n`` searches: highest score first, ties to the smaller id."""

    def __init__(self, n: int, k: int):
        self.k, self.least = k, np.full(n, np.iinfo(np.int64).min)
        self.search, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))

    def add(self, search: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(search):
            return
        search, ids, scores = (np.concatenate(p) for p in zip((self.search, self.ids, self.scores), (search, ids, scores)))
        order = np.lexsort([ids, -scores, search])
        search = search[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept = order[place < self.k]
        self.least[search[place == self.k - 1]] = scores[order[place == self.k - 1]]
        self.search, self.ids, self.scores = search[place < self.k], ids[kept], scores[kept]


def _best_of_block(anchors: Rows, rows: Rows, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> Best:
    """Best rows for each window of each anchor; ``low`` and ``high`` (anchors x windows) limit the scores."""
    windows, tiles = low.shape[1], rows.tiles()
    best = Best(low.size, k)
    lowest, highest = score_bounds(anchors, rows, tiles)
    for t in np.argsort(-highest.mean(axis=0)):
        tile = tiles[t]
        wanted = np.maximum(low, best.least.reshape(low.shape))
        asking = np.flatnonzero(((highest[:, [t]] >= wanted) & (lowest[:, [t]] <= high)).any(axis=1))
        for part in np.array_split(asking, len(asking) // 4096 + 1):
            scores = exact_scores(anchors.vectors[part], rows.vectors[tile],
                                  anchors.length[part].max(initial=0) * rows.length[tile].max())
            fits = (anchors.labels[part, None] == rows.labels[tile]) == same
            fits &= anchors.ids[part, None] != rows.ids[tile]
            for w in range(windows):
                i, j = np.nonzero(fits & (scores >= wanted[part, w, None]) & (scores <= high[part, w, None]))
                best.add(part[i] * windows + w, rows.ids[tile[j]], scores[i, j])
    return best


def _in_blocks(rows: DataFrame, anchors: DataFrame, block_rows: int, search, schema: str) -> DataFrame:
    """Apply ``search`` to every block of anchors with every block of rows."""
    blocks = {"anchors": -(-anchors.count() // block_rows) or 1, "rows": -(-rows.count() // block_rows) or 1}
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    a = anchors.withColumn("anchor_block", dealt(blocks["anchors"])).withColumn("row_block", every(blocks["rows"]))
    b = rows.withColumn("row_block", dealt(blocks["rows"])).withColumn("anchor_block", every(blocks["anchors"]))
    keys = ["anchor_block", "row_block"]
    return a.groupBy(*keys).cogroup(b.groupBy(*keys)).applyInPandas(search, schema)


def _prepare(rows: DataFrame, scale: int) -> DataFrame:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = rows.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = usable.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite))
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    size, number = one.agg(F.coalesce(F.max(F.size("vector")), F.lit(1)), F.greatest(F.count("*"), F.lit(1))).first()

    def whole(vectors: pd.Series) -> np.ndarray:
        padded = np.zeros((len(vectors), size))
        for out, vector in zip(padded, vectors):
            out[:len(vector)] = vector
        return np.floor(scale * padded)

    # About SAMPLE rows, chosen by a hash of their id.
    sample = one.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE / number)).toPandas()
    references = choose_references(whole(sample["vector"])) if len(sample) else np.zeros((1, size))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = whole(batch["vector"])
            length = np.sqrt((vectors ** 2).sum(axis=1))
            kept = length ** 2 <= LONGEST
            batch, vectors, length = batch[kept], vectors[kept], length[kept]
            angles = np.arccos(np.clip(vectors @ references.T / np.maximum(length, 1e-300)[:, None], -1, 1)).astype(np.float32)
            yield batch[["vec_id", "label"]].assign(vector=[v.tobytes() for v in vectors.astype(np.int32)],
                                                    angles=[a.tobytes() for a in angles], length=length)

    return saved(one.mapInPandas(measure, ROW), "measured-vectors")


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
                   scale: int = 256, block_rows: int = 16384) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its best rows of the same label.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a
    condition on ``vec_id`` and ``label``.  A component ``x`` counts as
    ``floor(scale * x)``, and a score is the inner product of those integers.
    The positives of an anchor are its ``positives`` highest-scoring other rows
    of the same label.  For each, the result has the ``negatives`` highest-scoring
    rows of other labels whose score is ``least`` to ``most`` percent of the
    positive's: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Ties go to the smaller id.

    Rows with a null id, label, vector or component, or a component that is not
    finite, take no part, nor do vectors so long that scores would not fit
    64 bits.  Shorter vectors are continued with zeros.  An id that occurs
    again counts once, with its smallest label and vector.
    """
    find_package(rows.sparkSession)
    measured = _prepare(rows, scale)
    asking = measured.where(anchors)

    def find_positives(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []})
        a, b = Rows(a), Rows(b)
        limit = np.iinfo(np.int64)
        best = _best_of_block(a, b, np.full((len(a.ids), 1), limit.min), np.full((len(a.ids), 1), limit.max), True, positives)
        return pd.DataFrame({"anchor_id": a.ids[best.search], "positive_id": best.ids, "positive_score": best.scores})

    found = _in_blocks(measured, asking, block_rows, find_positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place")
    lists = found.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"),
                                           F.collect_list("positive_score").alias("positive_scores"))
    asking = saved(asking.join(lists, asking["vec_id"] == lists["anchor_id"]).drop("anchor_id"), "anchors")

    def find_negatives(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({c: [] for c in ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")})
        # An anchor with fewer positives has windows left that no score fits.
        ids, scores = np.zeros((len(a), positives), np.int64), np.full((len(a), positives), -1)
        for i, (some, their) in enumerate(zip(a["positive_ids"], a["positive_scores"])):
            ids[i, :len(some)], scores[i, :len(some)] = some, their
        low, high = -(-least * scores // 100), most * scores // 100
        a, b = Rows(a), Rows(b)
        best = _best_of_block(a, b, low, high, False, negatives)
        return pd.DataFrame({"anchor_id": a.ids[best.search // positives], "positive_id": ids.ravel()[best.search],
                             "negative_id": best.ids, "positive_score": scores.ravel()[best.search], "negative_score": best.scores})

    found = _in_blocks(measured, asking, block_rows, find_negatives, """
        anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long""")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
