"""Mix sources to target weights by systematic sampling.

Within a source every document is expected the same number of times.  The
running sum of these expectations starts at one random offset, and a document
is taken once for each whole number that the sum passes.  Documents are laid
out by length first, so that short and long ones are taken in proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.llm.tables import read_table
from kpiwatch.operators.common import null_safe_join

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    The targets share the sum of all sizes by weight, but none exceeds
    ``most`` times its source.  With sources in the order in which they reach
    that limit, the level (words for each unit of weight) rises while limited
    sources are taken out and falls afterwards, so the highest level is the
    one at which all excess has been shared out.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(in_order) - 1) % len(weights))
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(F.col("__limit") / F.col("__weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("__limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("__weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / weight_left
    return (sizes.withColumns({"__weight": weight, "__limit": limit}).withColumn("__level", level)
            .withColumn("target", F.least("__limit", F.max("__level").over(everything) * F.col("__weight")))
            .drop("__weight", "__limit", "__level"))


def mix_sources(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, seed: int = 17,
                salts: int = 64) -> DataFrame:
    """All rows and columns of ``documents`` with how often the mix takes them.

    New columns: ``size`` (words), ``source_size``, ``target`` (words wanted
    from the source), ``copies`` (0 to ``most``) and ``taken`` (``copies *
    size``).  Weights repeat along the sources, which are ordered by code
    point with null last.  A null text has no words, and a source without
    words is not taken.  Reruns with the same ``seed`` agree.

    Counts for each source and length class give a row's place in its source,
    so that no task holds a whole source; ``salts`` splits classes further.
    """
    new = ("size", "source_size", "target", "copies", "taken")
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in new]
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    rows = documents.select(*kept, size.alias("size"), F.xxhash64(doc_id, text, F.lit(seed)).alias("__order"))
    rows = rows.withColumns({"__class": F.floor(16 * F.log2(F.col("size") + 1.0)).cast("int"),
                             "__salt": F.pmod("__order", F.lit(salts)).cast("int")})
    cells = (rows.groupBy(F.col(source).alias("source"), "__class", "__salt")
             .agg(F.count("*").alias("__rows"), F.sum("size").alias("__words")))
    targets = source_targets(cells.groupBy("source").agg(F.sum("__words").alias("source_size")), weights, most)
    before = Window.partitionBy("source").orderBy("__class", "__salt").rowsBetween(Window.unboundedPreceding, -1)
    cells = null_safe_join(cells.withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0))),
                           targets, ["source"]).drop("__rows", "__words")
    cells = cells.select(*[F.col(c).alias(source) if c == "source" else F.col(c) for c in cells.columns])

    place = Window.partitionBy(source, "__class", "__salt").orderBy("size", "__order")
    placed = null_safe_join(rows.withColumn("__row", F.row_number().over(place)), cells, [source, "__class", "__salt"])
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(source, F.lit(seed)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    passed = lambda n: F.floor(n * expected + offset)
    rank = F.col("__before") + F.col("__row")
    return (placed.withColumn("copies", (passed(rank) - passed(rank - 1)).cast("int"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("__order", "__class", "__salt", "__row", "__before"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of all documents takes from each of them."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
