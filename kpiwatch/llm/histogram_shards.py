"""Even shards by histogram sort.

Every document gets a 64-bit sort key whose upper half comes from its text
and whose lower half from its id.  Equal texts are neighbours in this order,
yet a large group of them can still be cut.  Exact bytes below candidate
boundaries are counted in all partitions at once; boundaries that miss their
target get new candidates in between, until all are within tolerance.  Then
the documents move once.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.llm.tables import count_at_most, read_table, saved


def splitters(keys: DataFrame, parts: int, tolerance: float = 0.001, probes: int = 64) -> list[int]:
    """Boundaries that cut ``keys`` (columns ``key``, ``size``) into ``parts`` ranges of nearly equal size.

    A boundary is accepted when the bytes below it are within ``tolerance``
    of a range's share of its target, or when a single key lies between the
    nearest candidates.  Only ``parts * probes`` sums reach the driver.
    """
    total, least, most = keys.agg(F.sum("size"), F.min("key"), F.max("key")).first()
    if total is None:
        return []
    targets = [total * i / parts for i in range(1, parts)]
    below = {least: 0, most + 1: total}  # exact bytes of the keys below each candidate
    spans = {least: (least, most)}       # first and last key from each candidate up to the next
    while True:
        known, chosen, asked = sorted(below.items()), [], set()
        sums = [b for _, b in known]
        for target in targets:
            at = min(max(bisect_left(sums, target), 1), len(known) - 1)
            (low, low_bytes), (high, high_bytes) = known[at - 1], known[at]
            chosen.append(low if target - low_bytes <= high_bytes - target else high)
            first, last = spans.get(low, (low, low))
            if min(target - low_bytes, high_bytes - target) > tolerance * total / parts and first < last:
                asked.update((low, high), (first + (last - first) * i // probes + 1 for i in range(probes)))
        if not asked:
            return sorted(chosen)
        asked = sorted(asked)
        counted = {i: rest for i, *rest in keys.groupBy(count_at_most(F.col("key"), asked).alias("i"))
                   .agg(F.sum("size"), F.min("key"), F.max("key")).collect()}
        running = counted.get(0, [0])[0]
        for i, key in enumerate(asked, 1):
            below[key] = running
            size, *spans[key] = counted.get(i, [0, key, key])
            running += size


def shard_documents(documents: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                    overhead: int = 16, piece_bytes: int = 256 << 20) -> DataFrame:
    """All rows and columns of ``documents`` with their ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus ``overhead``; shards have nearly
    equal sums of sizes.  ``slot`` numbers the rows of a shard from 0 without
    gaps, in a fixed pseudo-random order.  Each shard is dealt to tasks in
    pieces of about ``piece_bytes``.  A null text counts as empty, null ids
    are ordinary rows, and an empty table gives an empty result.  Columns
    named like the new ones are replaced.
    """
    half = F.lit(0xFFFFFFFF).cast("long")
    # The lower half also takes bits from the text, so that ids that repeat in different texts differ.
    key = F.xxhash64(text).bitwiseAND(F.bitwise_not(half)).bitwiseOR(F.xxhash64(doc_id, text).bitwiseAND(half))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead
    keys = saved(documents.select(key.alias("key"), size.alias("size")), "shard-keys")
    bounds = splitters(keys, shards)
    total = keys.agg(F.sum("size")).first()[0] or 0
    pieces = int(total // (shards * piece_bytes)) + 1
    where = lambda k: [count_at_most(k, bounds).cast("int").alias("shard"),
                       F.pmod(F.xxhash64(k), F.lit(pieces)).cast("int").alias("__piece")]
    counted = keys.select(*where(F.col("key"))).groupBy("shard", "__piece").count()
    first = counted.withColumn("__first", F.coalesce(F.sum("count").over(
        Window.partitionBy("shard").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("size", "shard", "slot")]
    placed = documents.select(*kept, size.alias("size"), key.alias("__key")).select("*", *where(F.col("__key")))
    place = Window.partitionBy("shard", "__piece").orderBy("__key")
    return (placed.withColumn("__row", F.row_number().over(place))
            .join(first.drop("count"), ["shard", "__piece"])
            .withColumn("slot", F.col("__first") + F.col("__row") - 1)
            .drop("__key", "__piece", "__row", "__first"))


def even_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard, slot, size and text checksum of every document, for shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), shards)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
