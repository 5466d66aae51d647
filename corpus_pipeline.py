"""Documents to training tokens: filter, de-duplicate, mix and encode a folder of documents.

    from corpus_pipeline import run
    tokens = run(spark, "/path/to/tables")

The folder holds ``documents.parquet`` (``doc_id, text, lang, source,
n_chars``) and ``labels.parquet`` (``doc_id, toxic``).  Each stage's result is
written to the shared folder in ``spark.checkpoint.dir`` and read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.chosen_path import near_duplicates
from kpiwatch.llm.language_backoff import fit_languages, identify_languages, least_belief
from kpiwatch.llm.rank_queue_bpe import encode_documents
from kpiwatch.llm.samples import learnable
from kpiwatch.llm.source_mix import mix_sources
from kpiwatch.llm.tables import prepare_workers, read_table, saved
from kpiwatch.llm.toxic_grammar import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are more likely toxic than not.

    Null and empty texts are scored like each other and stay, and so do repeated rows.
    """
    prepare_workers(spark)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("score < 0.5").select(docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without letters, null texts among them, and those whose words fit no learned language.

    Repeated rows are judged alike.  Null languages are not learned from.
    """
    prepare_workers(spark)
    learned = learnable("doc_id", 5, 0)  # a fifth of the documents is left to measure the model
    model = fit_languages(docs.where(learned))
    least = least_belief(model, docs.where(~learned))
    found = identify_languages(docs, model)
    return found.where(F.col("score") >= least).select(docs.columns)  # one condition, so texts are read once; without letters it is 0


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of repeated rows.

    Null and empty texts are one group.
    """
    prepare_workers(spark)
    kept = (near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("first")))
            .select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__kept")).distinct())
    keyed = docs.withColumn("__key", F.md5(F.coalesce("text", F.lit(""))))
    return (keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["__id"]) & (keyed["__key"] == kept["__kept"]), "left_semi")
            .dropDuplicates(["doc_id", "__key"]).select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    Documents without words, null texts among them, go; a null source is a source of its own.
    """
    return (mix_sources(docs).where("copies > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit) and ``n_tokens``; null and empty texts have none."""
    prepare_workers(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(docs, ranks).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
