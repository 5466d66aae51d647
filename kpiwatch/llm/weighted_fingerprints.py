"""Document fingerprints by consistent weighted sampling.

A document is a bag of five-word shingles, weighted by how often they occur.
Each position of the fingerprint holds one sample of this bag.  Two documents
draw the same sample with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
This holds for texts of any length.  Of each sample 16 bits are kept, so that
one in 65,536 different samples looks equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.tables import count_at_most, read_table
from kpiwatch.llm.words import mix, shingles, word_hashes

SAMPLES, WORDS = 128, 5
_MARK = np.full(WORDS - 1, 0x5851F42D4C957F2D, np.uint64)  # stands before the first word
#: One odd factor for each sample: its product with a term's hash is that term's own random number for the sample.
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 512


def terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes and weights of a text's shingles; they also reach over its start, so short texts have some too."""
    words = word_hashes(text)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.unique(shingles(np.append(_MARK, words), WORDS), return_counts=True)


def _unit(x: np.ndarray, bits: int) -> np.ndarray:
    """Numbers of so many bits as fractions above 0."""
    return (x + 0.5) * 2.0**-bits


def fingerprint(text: str) -> np.ndarray:
    """``SAMPLES`` 16-bit samples; texts without words share a fingerprint of their own.

    A term of weight w has the score c * exp(-r * (t + 1 - b)) with
    t = floor(ln(w) / r + b), where r and c are from Gamma(2, 1) and b is
    uniform; the term with the least score is drawn, together with its t.
    r * b, r * (1 - b) and the score at weight 1 are exponential variables, so
    single terms are compared by their random numbers alone.
    """
    term, weight = terms(text)
    if not len(term):
        return np.zeros(SAMPLES, ">u2")
    chosen = np.full(SAMPLES, 2**64 - 1, np.uint64)
    for start in range(0, len(term), _BLOCK):
        np.minimum(chosen, (term[start:start + _BLOCK, None] * _FACTORS).min(axis=0), out=chosen)
    best = -np.log1p(-_unit(chosen, 64))  # more weight only lowers a score
    level = np.zeros(SAMPLES, np.uint64)
    term, weight = term[weight > 1], weight[weight > 1]
    for start in range(0, len(term), _BLOCK):
        drawn = term[start:start + _BLOCK, None] * _FACTORS
        more = mix(drawn)
        falloff = _unit(more & np.uint64(2**32 - 1), 32)  # exp(-r * b)
        # A score is at least the one at weight 1, times exp(-r * b), over the weight: most terms are out by that.
        row, column = np.nonzero(_unit(drawn, 64) * falloff <= best * weight[start:start + _BLOCK, None])
        drawn, rb = drawn[row, column], -np.log(falloff[row, column])
        single = -np.log1p(-_unit(drawn, 64))
        r = rb + np.log1p(-np.log(_unit(more[row, column] >> np.uint64(32), 32)) / single)
        t = np.floor((np.log(weight[start + row]) + rb) / r)
        score = single * np.exp(-r * t)
        np.minimum.at(best, column, score)
        least = score == best[column]
        chosen[column[least]], level[column[least]] = drawn[least], t[least].astype(np.uint64)
    return (mix(mix(chosen) + level) >> np.uint64(48)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples: the estimated generalised Jaccard similarity."""
    return float((a == b).mean())


def with_next(documents: DataFrame, pieces: int) -> DataFrame:
    """Rows dealt into ``pieces`` runs of descending ``doc_id``, each followed by the next run's first row.

    The last run is followed by the very first row.  Null ids come last.
    Adds ``piece``, ``follows`` (1 for the added row) and ``place``.  Only one
    boundary for each piece reaches the driver.
    """
    place = F.coalesce(F.col("doc_id"), F.lit(-2**63))
    keys = documents.select(place.alias("place"))
    marks = [i / pieces for i in range(1, pieces)]
    bounds = sorted({int(q) for q in keys.approxQuantile("place", marks, 0.1 / pieces)}) if pieces > 1 else []
    piece = count_at_most(F.col("place"), bounds)
    firsts = sorted(keys.groupBy(piece.alias("piece")).agg(F.max("place")).collect())
    before = {top: firsts[(i + 1) % len(firsts)][0] for i, (_, top) in enumerate(firsts)}
    placed = documents.withColumn("place", place).withColumn("piece", piece)
    if not before:
        return placed.withColumn("follows", F.lit(0))
    added = documents.sparkSession.createDataFrame(list(before.items()), "place long, target int")
    return (placed.join(F.broadcast(added), "place", "left")
            .withColumn("to", F.explode(F.array_compact(F.array(
                F.struct(F.col("piece"), F.lit(0).alias("follows")),
                F.when(F.col("target").isNotNull(), F.struct(F.col("target").alias("piece"), F.lit(1).alias("follows")))))))
            .drop("piece", "target").select("*", "to.piece", "to.follows").drop("to"))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_neighbours(documents: DataFrame, pieces: int | None = None) -> DataFrame:
    """Fingerprint of every text and of its edited form, with their likeness to each other and to the next text.

    The next document is the one with the next smaller ``doc_id``; the first
    one follows the last.  A null text counts as empty; rows with equal or
    null ids are ordered by their texts' hash.  An empty table gives an empty
    result, and a single document is its own neighbour.
    """
    pieces = pieces or 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dealt = with_next(rows, pieces).withColumn("tie", F.xxhash64("text"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, out = None, []
        result = lambda: pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint",
                                                    "edited_fingerprint", "near_edited", "near_next"])
        for batch in batches:
            for piece, follows, place, text in zip(batch["piece"], batch["follows"], batch["place"], batch["text"]):
                own = fingerprint(text)
                if held and held[0] == piece:
                    _, last, words, prints = held
                    new = edited(words, text)
                    changed = fingerprint(new)
                    out.append((None if last == -2**63 else last, len(words),
                                hashlib.sha256(new.encode()).hexdigest(), prints.tobytes().hex(),
                                changed.tobytes().hex(), likeness(prints, changed), likeness(prints, own)))
                held = None if follows else (piece, place, text, own)
            yield result().astype({"doc_id": "Int64"})
            out = []

    return (dealt.select("piece", "follows", "place", "text", "tie").repartition("piece")
            .sortWithinPartitions("piece", "follows", F.desc("place"), "tie").drop("tie")
            .mapInPandas(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_neighbours(read_table(spark, data_dir, "documents"))
