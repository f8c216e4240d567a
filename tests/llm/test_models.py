"""Learned operators: held-out accuracy, recall, and odd rows."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from meterline.llm import language, personal_data, quality, toxicity

ODD = [(1, None), (2, ""), (3, "12 !!"), (4, "x" * 300_000), (5, "a b"), (5, "a b")]


def agreement(spark, scores, folder, table, label, predicted):
    truth = spark.read.parquet(f"{folder}/{table}.parquet").select("doc_id", label)
    return scores.where("held_out").join(truth, "doc_id").agg(F.avg((F.col(label) == F.col(predicted)).cast("int"))).first()[0]


def test_held_out_accuracy(spark, sf_dir):
    assert agreement(spark, quality.quality_scores_job(spark, sf_dir), sf_dir, "labels", "quality", "predicted") >= 0.95
    assert agreement(spark, language.languages_job(spark, sf_dir), sf_dir, "documents", "lang", "lang_pred") >= 0.97
    assert agreement(spark, toxicity.toxicity_scores_job(spark, sf_dir), sf_dir, "labels", "toxic", "predicted") >= 0.9


def test_models_without_examples_take_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in ODD], "doc_id long, text string, lang string, score string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.quality_scores(docs, quality.learn(docs, labels)).count() == len(ODD)
    assert toxicity.toxicity_scores(docs, *toxicity.learn(docs, labels)).count() == len(ODD)
    assert {r.lang_pred for r in language.languages(docs, language.learn(docs)).collect()} == {"und"}


def test_clauses_weigh_context():
    grammar = toxicity.Grammar({"idiot": 4.0, "lowe*": 3.0})
    weight = lambda text: sum(grammar.clauses(text))
    assert weight("you idiot") > weight("an idiot") > weight("not an idiot") > 0 == weight("hello there")
    assert weight("loweling") == 3.0 and weight("i kill time") == 0 < weight("they kill you")


def test_threats_count_with_a_target_on_either_side():
    # made-up threats
    weight = lambda text: sum(toxicity.Grammar({}).clauses(text))
    assert weight("I will kill you") == weight("you I will kill") > weight("I will not kill you") > 0
    assert weight("i kill time") == weight("I kill time. You wait.") == 0


def test_threats_in_other_words_and_negation_up_to_the_verb():
    # made-up threats
    weight = lambda text: sum(toxicity.Grammar({}).clauses(text))
    threats = ["I will shoot you", "I am going to stab you", "killing you tonight", "he kills them", "ich erschieße dich", "je te tuerai", "voy a matarte, tú"]
    assert {weight(t) for t in threats} == {weight("I will kill you")}
    for negated in ("I do not want to kill you", "I am not going to stab you", "I would never hurt you"):
        assert weight(negated) <= weight("I will kill you") / 4
    assert weight("the police shot him") == weight("a killer film, you know") == 0


def test_any_number_of_languages(spark):
    # each made-up language has letters of its own
    words = {f"l{n:02}": "".join(chr(0x4E00 + 40 * n + i) for i in range(30)) for n in range(70)}
    docs = spark.createDataFrame([(100 * n + i, text[i:] + text[:i], lang) for n, (lang, text) in enumerate(words.items()) for i in range(8)],
                                 "doc_id long, text string, lang string")
    filters = language.learn(docs)
    assert len(filters.languages) == 70
    found = language.languages(docs, filters).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() == docs.count()


#: Made up for the test, like every address and number here.
LETTER = "Call +1 (319) 555-5132, later (319) 555-5132. Write a.b@mail.example.com or a.b (at) mail.example.com. 10.1.2.3 999.1.1.1; 4111 1111 1111 1111"


def test_personal_data_spans():
    base = personal_data.base_spans(LETTER)
    assert [LETTER[s.start:s.end] for s in base] == ["a.b@mail.example.com", "10.1.2.3", "4111 1111 1111 1111", "+1 (319) 555-5132"]
    forms = {"": np.log([1, 1, 1, 1, 2])}
    added = personal_data.label_mentions(LETTER, base, forms)
    assert {(personal_data.KINDS[s.kind], LETTER[s.start:s.end]) for s in added} == {
        ("phone", "(319) 555-5132"), ("email", "a.b (at) mail.example.com")}
    assert re.findall("<[A-Z]+>", personal_data.redact(LETTER, base + added)) == ["<PHONE>", "<PHONE>", "<EMAIL>", "<EMAIL>", "<IP>", "<CARD>"]


def test_mentions_alone_are_labelled_by_their_form(spark):
    # made-up addresses and numbers; the open mentions repeat no pattern's find
    known = [f"Call +1 (319) 555-{n} or write to c{n}@mail.example.com, card 4111 1111 1111 1111, host 10.1.22.{n % 250}" for n in range(1000, 1040)]
    alone = ["Ring (212) 555-0188", "Ring (212) 555-0188, yes, (212) 555-0188", "a.b (at) mail.example.com",
             "On 2026-03-04 we met", "Part 9807915762804490", "Part 4111 1111 1111 1112 555-0188"]
    docs = spark.createDataFrame(list(enumerate(alone + known)), "doc_id long, text string")
    redacted = {r.doc_id: r.text for r in personal_data.redact_documents(docs).where(f"doc_id < {len(alone)}").collect()}
    assert [redacted[i] for i in range(len(alone))] == ["Ring <PHONE>", "Ring <PHONE>, yes, <PHONE>", "<EMAIL>", *alone[3:]]


def test_common_forms_outside_stay_outside(spark):
    # made-up order numbers, written like the one telephone number
    docs = spark.createDataFrame([(i, f"Order 200 555-{i}") for i in range(1000, 1040)] + [(1, "Call +1 (319) 555-5132")], "doc_id long, text string")
    assert personal_data.redact_documents(docs).where("text like '%<PHONE>%'").count() == 1


def test_redaction_keeps_columns_and_nulls(spark):
    docs = spark.createDataFrame([(1, LETTER, 5, "a"), (2, None, None, None), (2, "", 0, "b")], "doc_id long, text string, n_chars int, clean string")
    out = personal_data.redact_documents(docs)
    assert out.dtypes == docs.dtypes
    assert sorted((r.doc_id, r.text is None) for r in out.collect()) == [(1, False), (2, False), (2, True)]


def test_a_label_reaches_every_repetition():
    # made-up numbers, one of them written so that a pattern finds it
    text = "(319) 555-5132, " * 300 + "+1 (319) 555-5132"
    added = personal_data.label_mentions(text, personal_data.base_spans(text), {"": np.log([1, 1, 1, 1, 2])})
    assert len(added) == 300 and {personal_data.KINDS[s.kind] for s in added} == {"phone"}
