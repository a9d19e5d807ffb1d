import math
import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sparkbars.llm import attention_model, language_scores
from sparkbars.llm.attention_model import CLASSES, CONTEXT, GROUPS, PADDING, SCORED, gradients, train, windows_of
from sparkbars.llm.byte_bpe import read_ranks, tokenizer_of
from sparkbars.llm.language_scores import SubwordIds, counted, fit_model, score_texts, words_of
from sparkbars.llm.queries import document_language_scores
from sparkbars.llm.scratch import saved
from tests.llm.corpus import base, each_scale, no_docs, odd_docs, table

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def words(text):
    return [*(text or "").encode().lower().split(), b""]


@each_scale
def test_baseline_by_definition(spark, scale):
    docs = {d["doc_id"]: words(d["text"]) for d in table(spark, scale, "documents")}
    held = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in docs}
    counts = Counter(word for doc_id, each in docs.items() if not held[doc_id] for word in each)
    total, scale_by = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    found = document_language_scores(spark, base(scale)).collect()
    assert len(found) == len(docs)
    for row in found:
        each = docs[row["doc_id"]]
        expected = math.fsum(math.log10((counts[word] + 0.1) / scale_by) for word in each)
        assert abs(row["base_score"] - expected) < 1e-6 * max(1, -expected)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            held[row["doc_id"]], len(each), sum(word in counts for word in each), total)
        assert -math.inf < row["score"] < 0


def test_attention_and_context_help_on_held_out_texts(spark):
    ranks = read_ranks(RANKS)
    subwords, vocabulary = SubwordIds(ranks), max(ranks.values()) + 1
    ids = [subwords.of(words_of(d["text"] or "")).astype(np.int64) for d in table(spark, "sf0.01", "documents")[:500]]
    model, held_out = train(ids[100:], vocabulary), ids[:100]
    full = model.score(held_out).sum()
    model.weights["out"] *= 0
    model.weights["out_group"] *= 0
    last_subword_only = model.score(held_out).sum()
    counts = np.bincount(np.concatenate(ids[100:]), minlength=vocabulary) + 0.02
    no_context = sum(np.log10(counts[each] / counts.sum()).sum() for each in held_out)
    assert full > 0.95 * last_subword_only > 0.95 * no_context


def test_model_trained_in_tasks(spark, monkeypatch):
    monkeypatch.setattr(language_scores, "TASK_WINDOWS", 300)
    ranks = read_ranks(RANKS)
    subwords, vocabulary = SubwordIds(ranks), max(ranks.values()) + 1
    docs = spark.read.parquet(f"{base('sf0.01')}/documents.parquet").where("text is not null").select("doc_id", "text")
    ids = [subwords.of(words_of(row["text"])).astype(np.int64) for row in docs.collect()]
    counts = saved(counted(docs, spark.sparkContext.broadcast(subwords), vocabulary), "counted")
    # The attention learns from every subword of every text.
    learned = [bytes(row["subwords"]) for row in counts.where("subwords is not null").collect()]
    assert sorted(learned) == sorted(each.astype("<u4").tobytes() for each in ids)
    found, whole = fit_model(counts, vocabulary), train(ids, vocabulary, steps=1)
    # Subwords and their successions come from all texts, in whatever parts they were counted.
    assert (found.class_of == whole.class_of).all() and np.allclose(found.share, whole.share)
    assert np.allclose(found.weights["after"], whole.weights["after"])
    with_attention = found.score(ids).sum()
    found.weights["out"] *= 0
    found.weights["out_group"] *= 0
    assert with_attention > found.score(ids).sum()


def test_subwords_of_words_are_those_of_the_text():
    ranks = read_ranks(RANKS)
    subwords, tokenizer = SubwordIds(ranks), tokenizer_of(ranks)
    for text in ("", "One  two\nTHREE's 4.5!", "déjà vu 東京 は 晴れ", "x" * 300 + " x"):
        spaced = "".join(f" {word.decode()}" for word in words(text)[:-1])
        assert subwords.of(words_of(text)).tolist() == tokenizer.encode(spaced, add_special_tokens=False).ids


def test_windows_score_each_subword_once():
    for length in (0, 1, SCORED - 1, SCORED, 3 * SCORED + 5):
        classes = np.arange(length) % 50
        inputs, targets = windows_of(classes)
        assert targets[targets != PADDING].tolist() == [*classes, attention_model.END]
        assert (inputs[1:, :CONTEXT] == inputs[:-1, -CONTEXT:]).all()


def test_model_is_a_distribution_and_slopes_are_right():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 400, 90) for _ in range(30)]
    model = train(texts, 500, steps=5)
    assert np.allclose(np.bincount(model.class_of, model.share, CLASSES)[np.unique(model.class_of)], 1)
    one_word = np.exp(np.log(10) * model.score([np.array([i]) for i in range(500)])).sum() + 10 ** model.score([np.array([], int)])[0]
    assert 0 < one_word <= 1.0001
    inputs, targets = windows_of(model.class_of[texts[0]])

    def loss():
        seen, last = model.attend(inputs)["seen"], inputs[:, CONTEXT:]
        groups = (seen @ model.weights["out_group"] + model.weights["after_group"][last]).astype(float)
        groups -= np.log(np.exp(groups).sum(axis=2, keepdims=True))
        inside = (seen @ model.weights["out"] + model.weights["after"][last]).astype(float).reshape(*last.shape, GROUPS, -1)
        inside -= np.log(np.exp(inside).sum(axis=3, keepdims=True))
        logs = (groups[..., None] + inside).reshape(*last.shape, CLASSES)
        rows, places = np.nonzero(targets != PADDING)
        return -logs[rows, places, targets[rows, places]].mean()

    expected = np.log(model.share[texts[0]]).sum() - loss() * (len(texts[0]) + 1)
    assert abs(model.score([texts[0]])[0] * np.log(10) - expected) < 1e-3

    for name, slopes in gradients(model, inputs, targets).items():
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        before, weight = model.weights[name][at], model.weights[name]
        weight[at] = before + 0.02
        high = loss()
        weight[at] = before - 0.02
        low = loss()
        weight[at] = before
        assert abs((high - low) / 0.04 - slopes[at]) < 0.05 * abs(slopes[at]) + 1e-5, name


def test_steep_weights_leave_scores_finite():
    texts = [np.arange(start, start + 90) for start in range(30)]
    model = train(texts, 500, steps=5)
    for name in ("out", "out_group"):
        model.weights[name] *= 1e5
    assert np.isfinite(model.score(texts)).all()
    assert all(np.isfinite(slopes).all() for slopes in gradients(model, *windows_of(model.class_of[texts[0]])).values())


def test_sums_by_class():
    rng = np.random.default_rng(5)
    rows, classes = rng.normal(size=(900, 8)).astype("f4"), rng.integers(0, 200, 900)
    expected = np.stack([rows[classes == each].sum(axis=0) for each in range(CLASSES)])
    assert np.allclose(attention_model.summed_by_class(rows, classes), expected, atol=1e-5)


def test_odd_rows(spark):
    docs = odd_docs(spark)
    for learn in (F.lit(True), F.col("doc_id") > 3, F.lit(False)):
        found = score_texts(docs, learn, RANKS)
        assert found.count() == docs.count()
        assert found.where("score <= 0 and base_score <= 0 and n_known <= n_tokens").count() == docs.count()
    assert score_texts(no_docs(spark), F.lit(True), RANKS).count() == 0
