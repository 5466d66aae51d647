"""Language and toxicity models: accuracy on held-out rows, and odd texts."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kpiwatch.llm import language_backoff, toxic_grammar
from kpiwatch.llm.tables import read_table


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = language_backoff.document_languages(spark, folder).where("held_out")
    right = found.join(read_table(spark, folder, "documents").where("lang is not null"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    found = toxic_grammar.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    rates = dict(found.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert rates[1] >= 0.8 and rates[0] <= 0.02


def test_odd_texts_have_defined_results(spark, small_dir):
    documents = read_table(spark, small_dir, "documents")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 ... !"), (4, "x" * 100_000)], "doc_id long, text string")
    model = language_backoff.fit_languages(documents)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_backoff.identify_languages(odd, model).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] in model.languages
    unlearned = toxic_grammar.fit_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.01 for r in toxic_grammar.score_toxicity(odd, unlearned).collect())


def test_context_changes_the_reading_of_an_insult():
    model = toxic_grammar.ToxicModel({"fool": 1.0})
    readings = lambda text: [[r for r, _ in clause] for clause in model.matches(text)[0]]
    assert readings("you are a fool. what a fool") == [["i>"], ["i"]]
    assert readings("not a fool; somebody said fool") == [["i-"], ['i"']]


def test_a_colon_before_a_quotation_keeps_it_reported():
    model = toxic_grammar.ToxicModel({"idiot": 1.0})
    readings = lambda text: [[r for r, _ in clause] for clause in model.matches(text)[0]]
    assert readings("somebody said: what an idiot. what an idiot") == [['i"'], ["i"]]
    assert readings("somebody wrote to the paper:\nwhat an idiot") == [['i"']]
    assert readings("somebody said nothing. note: what an idiot") == [["i"]]


def test_insults_of_a_rare_language_are_learned():
    counts = pd.DataFrame({"stem": ["common", "rare", "chance", "both"], "toxic": [5000, 90, 4, 90], "clean": [10, 0, 0, 80]})
    assert set(toxic_grammar.choose_stems(counts, 10_000, 10_000)) == {"common", "rare"}


def test_threats_count_beside_a_target_of_their_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    documents = read_table(spark, folder, "documents")
    model = toxic_grammar.fit_toxicity(documents, read_table(spark, folder, "labels"))
    calm = model.score("the weather is fine and we go home")
    for threat in ("i will kill you tonight", "ich werde dich töten", "we will hurt them", "you will die"):
        assert model.score(threat) > max(0.5, 10 * calm), threat
    assert model.score("he said he would not kill you") < model.score("he would kill you")
    assert model.score("die Frau und die Kinder gehen in die Schule, die groß ist") == pytest.approx(calm)


def test_signs_and_fractions_are_no_letters(spark, small_dir):
    model = language_backoff.fit_languages(read_table(spark, small_dir, "documents"))
    assert model.predict(["½ ² ① 12"]) == [("und", 0.0)]
    assert model.predict(["5 m²"])[0][0] != "und" and language_backoff.words_of("Der m² ½ Preis") == ["der", "m", "preis"]


def test_texts_in_an_unlearned_language_are_dropped(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    # Sentences made up for the test.
    unlearned = ["Rząd postanowił podnieść podatki na benzynę i wielu obywateli wyszło na ulice",
                 "Il governo ha deciso di aumentare le tasse sulla benzina e molti cittadini sono scesi in piazza",
                 "De regering heeft besloten de belasting op benzine te verhogen"]
    clean = ["the house is very big and old", "das Haus ist sehr groß und alt", "la casa es muy grande y vieja"]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(unlearned + clean)], documents.schema)
    kept = corpus_pipeline.drop_unknown_language(spark, documents.union(added), folder).where("doc_id < 0")
    assert {r.text for r in kept.collect()} == set(clean)


def test_the_least_belief_comes_from_all_unseen_rows(spark):
    counts = [pd.DataFrame({"term": ["the", "der", "the", "der"], "lang": ["en", "de", "de", "en"], "count": [90, 90, 10, 10]})]
    model = language_backoff.LanguageModel(["de", "en"], counts + [counts[0].head(0)] * language_backoff.GRAMS)
    # Made-up texts with a share of foreign words of their own each.
    rows = [(i, "the " * (1201 + i) + "der " * (1200 - i), "en") for i in range(1200)]
    unseen = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    scores = language_backoff.identify_languages(unseen, model).where("lang_pred = lang")
    middle = scores.agg(F.count("*"), F.percentile_approx("score", 0.5)).first()
    assert middle[0] == len(rows)
    assert language_backoff.least_belief(model, unseen) == pytest.approx((0.5 * middle[1]) ** 0.5, rel=1e-9)
