"""Toxicity by a weighted grammar of clauses.

A lexicon turns words into symbols: insults and threats (learned word stems),
targets, negations and verbs of reported speech.  Small transducers, composed
into one machine, then rewrite each insult or threat by its context: aimed at
somebody, negated, or reported.  The weight of every such reading is learned,
and a text is judged by its matched clauses, not by isolated words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.samples import labelled_sample, learnable
from kpiwatch.llm.tables import read_table, saved

#: A threat word counts beside a target of its own language only: the English "die" is also a German article.
THREATS = {language: words.split() for language, words in {
    "en": "kill hurt beat burn shoot stab destroy murder strangle die",
    "de": "töte töten umbringen schlage schlagen verprügeln erschießen erstechen",
    "fr": "tue tuer tuerai frapper frapperai brûler égorger poignarder",
    "es": "mato matar mataré golpear golpearé quemar apuñalar disparar"}.items()}
TARGETS = {language: words.split() for language, words in {
    "en": "you your u he him she her they them",
    "de": "du dich dir ihr euch sie ihn",
    "fr": "tu te toi vous il elle ils",
    "es": "tú te ti usted ustedes él ellos"}.items()}
NEGATIONS = "not no never don't isn't aren't without nicht kein keine nie ne pas jamais sin nunca".split()
REPORTS = ("said says wrote writes called calls quoted reported claimed sagte schrieb nannte "
           "dit écrit appelé dijo escribió llamó").split()

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "itynr."
ENDS = ".!?;:\n"
_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")
STEM_LENGTHS = range(3, 11)
REPORTED = 12  # words behind a verb of reported speech
SURPRISE = 23.9  # chance exceeds it once in a million times


def _languages(lists: dict[str, list[str]]) -> dict[str, set[str]]:
    return {word: {language for language, words in lists.items() if word in words} for some in lists.values() for word in some}


_THREATENS, _TARGETED = _languages(THREATS), _languages(TARGETS)
_AIMED = {language: frozenset(words) for language, words in TARGETS.items()}


@dataclass(frozen=True)
class Transducer:
    """A finite-state machine that rewrites symbols; pairs without an arc keep state and symbol."""

    arcs: dict = field(hash=False)
    start: int = 0

    def step(self, state, symbol: str):
        return self.arcs.get((state, symbol), (state, symbol))


def after(trigger: str, reach: int, marked: str) -> Transducer:
    """Mark insults and threats among the ``reach`` symbols behind a ``trigger``; state: how many are left."""
    arcs = {}
    hits = [i + m for i in (INSULT, THREAT) for m in ("", *MARKS)]
    for left in range(reach + 1):
        arcs[left, trigger] = (reach, trigger)
        for symbol in (OTHER, TARGET, NEGATION, REPORT, *hits):
            if symbol != trigger:
                arcs[left, symbol] = (max(0, left - 1), symbol + marked if left and symbol in hits else symbol)
    return Transducer(arcs)


def compose(first: Transducer, second: Transducer, alphabet: list[str]) -> Transducer:
    """One machine that does what ``second`` does with the output of ``first``."""
    start = (first.start, second.start)
    arcs, open_states, seen = {}, [start], {start}
    while open_states:
        a, b = open_states.pop()
        for symbol in alphabet:
            next_a, middle = first.step(a, symbol)
            next_b, out = second.step(b, middle)
            arcs[(a, b), symbol] = ((next_a, next_b), out)
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                open_states.append((next_a, next_b))
    return Transducer(arcs, start)


MARKS = ("-", "\"", "-\"", ">", "->", "\">", "-\">")
ALPHABET = [INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER]
#: Aimed at a target at most three words later; this machine reads a clause from its end.
AIMED_AHEAD = after(TARGET, 3, ">")
#: Negated within three words, reported within ``REPORTED``, aimed at a target at most four words before.
GRAMMAR = compose(compose(after(NEGATION, 3, "-"), after(REPORT, REPORTED, "\""), ALPHABET), after(TARGET, 4, ">"), ALPHABET)
READINGS = [i + m for i in (INSULT, THREAT) for m in ("", *MARKS)]


class ToxicModel:
    """Weighted stems, weights of the readings, and a logistic curve over a text's evidence."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        listed = lambda words: [w for some in words.values() for w in some]
        self.fixed = {w: s for words, s in ((listed(TARGETS), TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT),
                                            (listed(THREATS), THREAT)) for w in words}
        # A threat weighs as much as a middling insult.
        self.threat = float(np.median([*stems.values()])) if stems else 1.0
        self.known: dict[str, tuple[str, float]] = {}
        self.readings = dict.fromkeys(READINGS, 1.0)
        self.curve, self.center, self.scale = np.zeros(6), np.zeros(5), np.ones(5)

    def symbol(self, word: str) -> tuple[str, float]:
        """Symbol and weight of a word; the longest learned stem decides."""
        found = self.known.get(word)
        if found is None:
            fixed = self.fixed.get(word, OTHER)
            found = (fixed, self.threat if fixed == THREAT else 1.0)
            for n in range(min(len(word), STEM_LENGTHS[-1]), STEM_LENGTHS[0] - 1, -1):
                if fixed != THREAT and word[:n] in self.stems:
                    found = (INSULT, self.stems[word[:n]])
                    break
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[word] = found
        return found

    @staticmethod
    def ends_clause(tokens: list[str], symbols: list[tuple[str, float]], at: int) -> bool:
        """Whether a clause ends here; the colon before a quotation, and a line break behind it, do not end one."""
        if tokens[at] == "\n" and at and tokens[at - 1] == ":":
            at -= 1
        if tokens[at] != ":":
            return tokens[at] in ENDS
        for before in range(at - 1, max(-1, at - 1 - REPORTED), -1):
            if tokens[before] in ENDS:
                break
            if symbols[before][0] == REPORT:
                return False
        return True

    def matches(self, text: str) -> tuple[list[list[tuple[str, float]]], int]:
        """Readings and weights of each clause that has some, and the number of words."""
        tokens = _TOKEN.findall(text.lower())
        symbols = [self.symbol(t) for t in tokens]
        threats = {language for language, words in _AIMED.items() if not words.isdisjoint(tokens)}
        hits = [i for i, (s, _) in enumerate(symbols)
                if s == INSULT or s == THREAT and not threats.isdisjoint(_THREATENS[tokens[i]])]
        clauses, done = [], -1
        for hit in hits:
            if hit < done:
                continue
            begin = hit
            while begin and not self.ends_clause(tokens, symbols, begin - 1):
                begin -= 1
            end = hit
            while end < len(tokens) and not self.ends_clause(tokens, symbols, end):
                end += 1
            done = end
            found = self.read_clause([(t, *symbols[i]) for i, t in enumerate(tokens[begin:end], begin) if t not in ENDS])
            if found:
                clauses.append(found)
        return clauses, len(tokens)

    @staticmethod
    def read_clause(words: list[tuple[str, str, float]]) -> list[tuple[str, float]]:
        """Readings and weights of the insults and threats among the words, symbols and weights of a clause."""
        spoken = {language for word, symbol, _ in words if symbol == TARGET for language in _TARGETED[word]}
        read = [OTHER if symbol == THREAT and spoken.isdisjoint(_THREATENS[word]) else symbol for word, symbol, _ in words]
        state, ahead = AIMED_AHEAD.start, []
        for symbol in reversed(read):
            state, out = AIMED_AHEAD.step(state, symbol)
            ahead.append(out == THREAT + ">")
        state, found = GRAMMAR.start, []
        for symbol, aimed, (_, _, weight) in zip(read, reversed(ahead), words):
            state, out = GRAMMAR.step(state, symbol)
            if out[0] in (INSULT, THREAT):
                found.append((out + ">" if aimed and out[-1] != ">" else out, weight))
        return found

    def evidence(self, text: str) -> np.ndarray:
        clauses, n = self.matches(text)
        weights = [sum(self.readings[r] * w for r, w in c) for c in clauses]
        total = sum(weights)
        return np.array([np.log1p(max(total, 0)), max(weights, default=0), total / np.sqrt(n + 1),
                         float(bool(weights)), 100 * total / (n + 20)])

    def score(self, text: str) -> float:
        x = (self.evidence(text) - self.center) / self.scale
        return float(1 / (1 + np.exp(-np.clip(self.curve[0] + x @ self.curve[1:], -30, 30))))


def surprise(counts: pd.DataFrame, toxic: int, clean: int) -> pd.Series:
    """Likelihood-ratio statistic of each stem's toxic and clean texts against the shares of all texts."""
    n, share = counts["toxic"] + counts["clean"], toxic / (toxic + clean)
    part = lambda seen, expected: seen * np.log(np.maximum(seen, 1e-9) / expected)
    return 2 * (part(counts["toxic"], n * share) + part(counts["clean"], n * (1 - share)))


def choose_stems(counts: pd.DataFrame, toxic: int, clean: int, least: int = 3) -> dict[str, float]:
    """Stems that mark toxic texts, with their log odds; ``counts`` has ``stem``, ``toxic`` and ``clean`` texts.

    Stems are taken by the weight of their evidence, the longer of equal ones
    first; a stem that starts with a chosen one, or starts one, is left out.
    A stem needs ``least`` toxic texts, and more of them than chance gives any
    of a million stems, so that insults of a rare language are learned too.
    """
    odds = np.log((counts["toxic"] + 0.5) / (toxic + 1) * (clean + 1) / (counts["clean"] + 0.5))
    ranked = counts.assign(odds=odds, gain=odds * counts["toxic"], size=counts["stem"].str.len())
    ranked = ranked[(ranked["toxic"] >= least) & (ranked["odds"] > 1.5) & (surprise(counts, toxic, clean) > SURPRISE)]
    chosen: dict[str, float] = {}
    begun: set[str] = set()
    for stem, weight in ranked.sort_values(["gain", "size", "stem"], ascending=[False, False, True])[["stem", "odds"]].values:
        starts = {stem[:i] for i in range(STEM_LENGTHS[0], len(stem) + 1)}
        if not starts & chosen.keys() and stem not in begun:
            chosen[stem] = float(weight)
            begun |= starts
    return chosen


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps; the first coefficient is the intercept."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), ridge * np.diag([1e-6, *[1.0] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.clip(np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + penalty, x.T @ (p - y) + penalty @ w), -5, 5)
    return w


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_documents: int = 10_000, most_stems: int = 100_000) -> ToxicModel:
    """Fit on ``labels`` (``doc_id``, ``toxic``): about ``most_documents`` of each label at most.

    Insults are chosen from the ``most_stems`` word stems that toxic texts have
    most often beyond their share.  Readings that the labels hardly show keep
    a set weight, so threats count where no labelled text has one.
    Null labels and texts are not used.  Without both labels the model scores
    every text 0.
    """
    usable = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null").distinct()
    sample = F.broadcast(labelled_sample(usable, "toxic", "doc_id", most_documents))  # bounded by most_documents
    rows = saved(documents.select("doc_id", "text").where("text is not null").join(sample, "doc_id")
                 .select("text", "toxic"), "toxic-sample")
    sizes = dict(rows.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    model = ToxicModel({})
    if not toxic or not clean:
        model.curve[0] = -30
        return model

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter(), Counter()
        for batch in batches:
            for text, label in batch.itertuples(index=False):
                words = set(_TOKEN.findall(text.lower()))
                found[label].update({w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)})
        yield pd.DataFrame([(s, found[1][s], found[0][s]) for s in {**found[0], **found[1]}],
                           columns=["stem", "toxic", "clean"])

    counts = (rows.mapInPandas(count, "stem string, toxic long, clean long").groupBy("stem")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(f"toxic >= 3 and toxic * {clean} > 3 * clean * {toxic}")
              .orderBy(F.desc(F.col("toxic") - F.col("clean") * (toxic / clean)), "stem").limit(most_stems))
    model = ToxicModel(choose_stems(counts.toPandas(), toxic, clean))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "readings": [
                sorted({r for clause in model.matches(t)[0] for r, _ in clause}) for t in batch["text"]]})

    seen = rows.mapInPandas(read, "toxic int, readings array<string>").select("toxic", F.explode("readings").alias("r"))
    table = {(r, label): n for r, label, n in seen.groupBy("r", "toxic").count().collect()}
    # Log odds of each reading, relative to plain insults; readings hardly seen stay close to them.
    odds = {r: np.log((table.get((r, 1), 0) + 2) / (table.get((r, 0), 0) + 2) * clean / toxic) for r in READINGS}
    top = max(max(odds.values()), 1e-9)
    unseen = lambda r: 0.2 if r[0] == THREAT and not {"-", '"'}.isdisjoint(r) else 0.7
    model.readings = {r: max(0.0, odds[r] / top) if table.get((r, 1), 0) + table.get((r, 0), 0) > 10 else unseen(r)
                      for r in READINGS}

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "x": [model.evidence(t) for t in batch["text"]]})

    table = rows.mapInPandas(weigh, "toxic int, x array<double>").toPandas()
    x, y = np.array(table["x"].tolist()), table["toxic"].to_numpy(float)
    model.center, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    model.curve = _fit_curve((x - model.center) / model.scale, y)
    return model


def score_toxicity(documents: DataFrame, model: ToxicModel, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, from 0 to 1: how likely the whole text is labelled toxic.

    A null text counts as empty and is scored like it.  All rows and other
    columns stay; a column named ``score`` is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return documents.withColumn("score", score(F.coalesce(text, F.lit(""))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(learnable("doc_id", 5, 0))
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select("doc_id", (~learnable("doc_id", 5, 0)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
