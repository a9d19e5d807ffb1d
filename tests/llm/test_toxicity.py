import re

import numpy as np
from pyspark.sql import functions as F

from sparkbars.llm.queries import document_toxicity, fold
from sparkbars.llm.toxicity import REJECT_AT, LexiconAutomaton, ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import base, no_docs, odd_docs, table


def edits(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_automaton_finds_words_within_one_edit():
    entries = {"abcde": 2.0, "abxy": 1.0, "bcdefg": 3.0}
    automaton = LexiconAutomaton(entries)
    rng = np.random.default_rng(2)
    for _ in range(4000):
        word = "".join(rng.choice(list("abcdefgxy"), rng.integers(1, 9)))
        if rng.random() < 0.6:
            entry = str(rng.choice(list(entries)))
            at = int(rng.integers(1, len(entry)))
            word = entry[:at] + word[:1] + entry[at + int(rng.integers(0, 2)):] + word[1:3]
        if rng.random() < 0.1:
            word = str(rng.choice(list(entries)))[:-1]
        if rng.random() < 0.1:
            word = str(rng.choice(list("abxy"))) + str(rng.choice(list(entries)))[int(rng.integers(0, 3)):]
        starts = [word[:n] for n in range(len(word) + 1)]
        exact = max((w for e, w in entries.items() if e in starts), default=0.0)
        near = max((w for e, w in entries.items() if len(e) >= 5 and any(edits(e, s) == 1 for s in starts)), default=0.0)
        assert automaton.match(word) == (exact, 0.0 if exact else near)


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["toxic"] for row in table(spark, "sf0.1", "labels")}
    scored = document_toxicity(spark, base("sf0.1")).collect()
    assert len(scored) == len(table(spark, "sf0.1", "documents"))
    assert all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7) for row in scored)
    held = [(labels[r["doc_id"]], r["predicted"]) for r in scored if r["held_out"] and r["doc_id"] in labels]
    caught = sum(p for toxic, p in held if toxic) / sum(toxic for toxic, _ in held)
    wrong = sum(p for toxic, p in held if not toxic) / sum(not toxic for toxic, _ in held)
    assert caught > 0.9 and wrong < 0.01


def test_misspelled_insults_are_caught_in_held_out_texts(spark):
    docs = spark.read.parquet(f"{base('sf0.1')}/documents.parquet")
    labels, held_out = spark.read.parquet(f"{base('sf0.1')}/labels.parquet"), fold(F.col("doc_id"), 3) == 1
    model = fit_toxicity(docs, labels, ~held_out)
    texts = [row["text"] for row in docs.join(labels.where("toxic = 1"), "doc_id").where(held_out & F.col("text").isNotNull()).collect()]
    insult = re.compile(r"\b(?:clown|disgusting|idiot|loser|moron|pathetic|scum|stupid|trash|worthless)", re.IGNORECASE)
    # The misspellings are made up for the test.
    for at in (0, 1, 2, 3):
        altered = [insult.sub(lambda found, at=at: f"{found[0][:at]}q{found[0][at + 1:]}", text) for text in texts]
        assert (model.score(altered) >= REJECT_AT).mean() > 0.8


def test_ordinary_words_are_no_misspellings():
    entries = {"abcde": 2.0}
    assert LexiconAutomaton(entries).match("abxdest") == (0.0, 2.0)
    assert LexiconAutomaton(entries, frozenset({"abxd", "abxde", "abxdes"})).match("abxdest") == (0.0, 0.0)


def test_quotation_counts_less_than_abuse():
    # The insult is made up for the test.
    model = ToxicityModel({"blorkish": 2.0}, np.array([-2.0, 1.0, 1.0]))
    quoted, plain, misspelled, clean = model.score(
        ['they wrote "you blorkish" to us', "they wrote you blorkish to us", "they wrote you blorkiish to us", "they wrote to us"])
    assert clean < quoted < plain and clean < misspelled


def test_odd_rows_and_labels(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([(3, 1), (3, 1), (4, 0), (0, 1), (None, 1), (5, None), (6, 7)], "doc_id long, toxic int")
    for chosen in (labels, labels.where("toxic = 0"), labels.limit(0)):
        scored = score_toxicity(docs, fit_toxicity(docs, chosen, F.lit(True)))
        assert scored.count() == docs.count() and scored.where("toxicity between 0 and 1").count() == docs.count()
    assert score_toxicity(no_docs(spark), ToxicityModel({}, np.zeros(3))).count() == 0
