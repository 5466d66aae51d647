"""Language identification by words first, then by shorter and shorter character n-grams.

A known word counts with its log frequency in each language.  An unseen word
counts with its longest character n-grams that are known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.llm.pieces import PieceEncoder, text_slices
from kpiwatch.llm.samples import labelled_sample, learnable
from kpiwatch.llm.tables import read_table, saved

UNKNOWN = "und"
GRAMS = 5
_WORDS, _LETTERS = re.compile(r"[^\W\d_]+"), regex.compile(r"\p{L}+")


def words_of(text: str) -> list[str]:
    """Runs of letters of the lower-cased text."""
    found = _WORDS.findall(text.lower())  # may also hold signs such as the letterless "½"
    return found if all(map(str.isalpha, found)) else _LETTERS.findall(text.lower())


def grams_of(word: str, n: int) -> list[str]:
    """Character n-grams of the word with its borders; single characters without them."""
    word = f"<{word}>" if n > 1 else word
    return [word[i:i + n] for i in range(len(word) - n + 1)]


class LanguageModel:
    """Log frequencies of words and n-grams, one column for each language."""

    def __init__(self, languages: list[str], counts: Iterable[pd.DataFrame]):
        """``counts`` gives ``term``, ``lang`` and ``count`` of words, then of n-grams of each length from 1 on."""
        self.languages, self.encoder = languages, None
        self.tables: list[tuple[dict[str, int], np.ndarray]] = []
        for part in counts:
            terms = {t: i for i, t in enumerate(part["term"].unique())}
            table = np.full((len(terms), len(languages)), 0.5)
            np.add.at(table, (part["term"].map(terms).to_numpy(int), part["lang"].map(languages.index).to_numpy(int)),
                      part["count"].to_numpy(float))
            self.tables.append((terms, np.log(table / table.sum(axis=0, keepdims=True)).astype(np.float32)))

    def likelihoods(self, words: list[str]) -> list[bytes]:
        """For each word the log likelihood of every language, less that of the likeliest."""
        found = np.zeros((len(words), len(self.languages)), np.float32)
        terms, table = self.tables[0]
        at = np.fromiter((terms.get(w, -1) for w in words), np.int64, len(words))
        found[at >= 0] = table[at[at >= 0]]
        unseen = np.flatnonzero(at < 0).tolist()
        for n in range(GRAMS, 0, -1):
            terms, table = self.tables[n]
            known = [(i, [terms[g] for g in grams_of(words[i], n) if g in terms]) for i in unseen]
            unseen = [i for i, grams in known if not grams]
            known = [(i, grams) for i, grams in known if grams]
            if known:
                sizes = np.array([len(grams) for _, grams in known])
                flat = table[np.concatenate([grams for _, grams in known])]
                found[[i for i, _ in known]] = np.add.reduceat(flat, np.cumsum(sizes) - sizes) / sizes[:, None]
        found -= found.max(axis=1, keepdims=True)
        return [row.tobytes() for row in found.astype("<f4")]

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Likeliest language of each text, and the mean share of belief that its words give to it."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        if self.encoder is None:  # kept with the model, so that a worker's next task knows the words already
            self.encoder = PieceEncoder(words_of, self.likelihoods, 150_000)
        found = []
        for row in self.encoder(texts):
            likelihoods = np.frombuffer(row, "<f4").reshape(-1, len(self.languages))
            if not len(likelihoods):
                found.append((UNKNOWN, 0.0))
                continue
            best = int(likelihoods.sum(axis=0, dtype=float).argmax())
            belief = np.exp(likelihoods)
            found.append((self.languages[best], float((belief[:, best] / belief.sum(axis=1)).mean())))
        return found


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                  most_documents: int = 2000, most_terms: int = 50_000) -> LanguageModel:
    """Fit on ``labelled`` rows: about ``most_documents`` of each language at most.

    The model keeps the ``most_terms`` most frequent words of each language,
    and as many n-grams of each length, without those seen only once; further
    words are left to the n-grams.
    Rows with a null text or language are not used.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sample = labelled_sample(usable, lang, doc_id, most_documents).select(lang, text)

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby(lang)[text]:
                found = Counter(word for t in texts for word in words_of(t))
                yield pd.DataFrame([(0, word, language, n) for word, n in found.items()], columns=["n", "term", "lang", "count"])

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for word, language, times in zip(batch["term"], batch["lang"], batch["count"]):
                for n in range(1, GRAMS + 1):
                    for gram in grams_of(word, n):
                        found[n, gram, language] += times
            yield pd.DataFrame([(*k, v) for k, v in found.items()], columns=["n", "term", "lang", "count"])

    schema, keys = "n int, term string, lang string, count long", ["n", "term", "lang"]
    words = saved(sample.mapInPandas(count_words, schema).groupBy(keys).agg(F.sum("count").alias("count")), "words")
    grams = words.mapInPandas(count_grams, schema).groupBy(keys).agg(F.sum("count").alias("count"))
    counts = words.union(grams).where("count > 1")
    place = F.row_number().over(Window.partitionBy("n", "lang").orderBy(F.desc("count"), "term"))
    table = saved(counts.withColumn("place", place).where(F.col("place") <= most_terms).drop("place"), "terms")
    languages = sorted(r.lang for r in table.select("lang").distinct().collect())
    return LanguageModel(languages, (table.where(F.col("n") == n).drop("n").toPandas() for n in range(GRAMS + 1)))


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), from the whole text alone.

    A text that is null, empty or without letters gets the language ``und``
    and score 0.  All rows and other columns stay; columns with the new names
    are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # its size is bounded by most_terms

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model, texts = shared.value, texts.tolist()
        found = [x for part in text_slices(texts, 1_000_000) for x in model.predict(texts[part])]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    found = documents.drop("lang_pred", "score").withColumn("__found", identify(F.coalesce(text, F.lit(""))))
    return found.select("*", "__found.lang_pred", "__found.score").drop("__found")


def least_belief(model: LanguageModel, unseen: DataFrame) -> float:
    """The score below which a text's words fit none of the model's languages.

    It is as many times the score of chance, one over the number of languages,
    as it is below the median score of all ``unseen`` rows (``text``, ``lang``)
    whose language the model finds.  Without such rows it is that of chance.
    """
    usable = unseen.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = identify_languages(usable.select("lang", "text"), model)
    right = F.when(F.col("lang") == F.col("lang_pred"), F.col("score"))  # a filter would have each text scored twice
    usual = found.agg(F.percentile_approx(right, 0.5)).first()[0]
    chance = 1 / max(1, len(model.languages))
    return float(np.sqrt(chance * (usual or chance)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_languages(documents.where(learnable("doc_id", 3, 1)))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (~learnable("doc_id", 3, 1)).alias("held_out"), "lang_pred", "score")
