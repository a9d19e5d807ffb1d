"""Language-model scores of whole texts, beside a word-frequency baseline over the corpus.

Word counts are exact over all texts learned from.  The most frequent words,
a bounded number, go to every task; a text's other words are counted there and
joined with the full table of counts, so the vocabulary may grow without limit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.attention_model import (
    BATCH, LEAST_STEPS, SCORED, AttentionModel, Tally, learn, successions, untrained, windows_of,
)
from sparkbars.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from sparkbars.llm.scratch import saved

# Attention weights are averaged over all tasks that train them so many times, and one task takes so many windows.
ROUNDS, TASK_WINDOWS = 4, 100_000
FREQUENT_WORDS = 100_000
# Distinct words a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000
# Successive subwords a task holds before it counts them.
PAIRS_AT_ONCE = 2_000_000
# Distinct words whose subwords a Python worker remembers, and the longest of them in bytes.
REMEMBERED_WORDS, REMEMBERED_BYTES = 500_000, 100
SMOOTHING = 0.1
# Stands for the end of a text, which counts as a word.
END = b""

SCORES = ("n_tokens long, n_known long, frequent_logs double, score double, rare array<struct<word: string, n: long>>")


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z as a-z, and the end."""
    return [*text.encode().lower().split(), END]


class SubwordIds(dict):
    """Subword ids of words already met, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encoding = tiktoken.Encoding("subwords", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __reduce__(self):
        return SubwordIds, (self.encoding._mergeable_ranks,)

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(f" {word.decode()}" if word else ""), dtype="<u4").tobytes()
        if len(word) <= REMEMBERED_BYTES:
            self[word] = ids
        return ids

    def of(self, words: list[bytes]) -> np.ndarray:
        """The subwords of a text's words, each of which follows a space."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, words)), dtype="<u4")


COUNTED = "word string, first int, second int, n long, subwords binary"


def counted(texts: DataFrame, subwords: Broadcast, vocabulary: int) -> DataFrame:
    """What can be learned from ``texts`` (text), gathered in one pass.

    Rows hold either a ``word`` or successive subwords ``first`` and ``second``,
    with their uses ``n`` in a part of the texts, ends included, or all
    ``subwords`` of one text in order, as little-endian unsigned 32-bit integers.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter = Counter()
        held, size = [], 0

        def rows(**columns) -> pd.DataFrame:
            part = pd.DataFrame(columns).reindex(columns=["word", "first", "second", "n", "subwords"])
            return part.astype({"first": "Int32", "second": "Int32", "n": "Int64"}).astype({"word": object, "subwords": object})

        def word_rows() -> Iterator[pd.DataFrame]:
            uses = iter(words.items())
            while part := [*islice(uses, 50_000)]:
                yield rows(word=[word.decode() for word, _ in part], n=[n for _, n in part])
            words.clear()

        def pair_rows() -> pd.DataFrame:
            return rows(**dict(zip(("first", "second", "n"), successions(held, vocabulary), strict=True)))

        for batch in batches:
            packed = []
            for text in batch["text"]:
                each = words_of(text)
                words.update(each)
                held.append(subwords.value.of(each))
                size += len(held[-1]) + 1
                packed.append(held[-1].tobytes())
                if size > PAIRS_AT_ONCE:
                    yield pair_rows()
                    held, size = [], 0
            yield rows(subwords=packed)
            if len(words) > COUNTED_AT_ONCE:
                yield from word_rows()
        if held:
            yield pair_rows()
        yield from word_rows()

    return texts.select("text").mapInPandas(count, COUNTED)


def summed(counts: DataFrame, *key: str) -> DataFrame:
    """Uses ``n`` of each word or pair over all parts."""
    return counts.where(F.col(key[0]).isNotNull()).groupBy(*key).agg(F.sum("n").alias("n"))


def tally_pairs(pairs: DataFrame) -> Tally:
    """Sums over a table of ``subword_pairs``; only the sums reach the driver."""

    def tally(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in batches:
                placed = pd.DataFrame({"row": rows[part["first"]], "column": columns[part["second"]], "n": part["n"]})
                yield placed[(placed["row"] >= 0) & (placed["column"] >= 0)]

        sums = (pairs.mapInPandas(place, "row int, column int, n long").groupBy("row", "column")
                .agg(F.sum("n").alias("n")).toPandas())
        table = np.zeros((rows.max() + 1, columns.max() + 1))
        table[sums["row"], sums["column"]] = sums["n"]
        return table

    return tally


def fit_model(counts: DataFrame, vocabulary: int) -> AttentionModel:
    """Train the attention model on what ``counted`` found.

    What subwords there are and which follow each other is known from all texts.
    The attention weights learn from every window of every text, in tasks that
    start from the same weights; these are averaged and handed out again for the
    next part of the texts.  Only sums of weights reach the driver.
    """
    spark = counts.sparkSession
    model = untrained(tally_pairs(saved(summed(counts, "first", "second"), "subword-pairs")), vocabulary)
    texts = counts.where("subwords is not null").select("subwords")
    number = texts.agg(F.coalesce(F.sum(F.floor(F.octet_length("subwords") / (4 * SCORED)) + 1), F.lit(0))).first()[0]
    tasks = 1 + number // TASK_WINDOWS
    # A few windows are used again and again.
    repeats = max(1, LEAST_STEPS * BATCH / max(1, number))
    sizes = {name: weight.shape for name, weight in model.weights.items() if not name.startswith("after")}

    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def improve(batches: Iterator[pd.DataFrame], shared=shared, turn=turn) -> Iterator[pd.DataFrame]:
            # Sorted, so that the model does not depend on the order in which tasks end.
            packed = sorted(bytes(ids) for rows in batches for ids in rows["subwords"])
            if not packed:
                return
            learned = AttentionModel(shared.value.class_of, shared.value.share,
                                     {name: weight.copy() for name, weight in shared.value.weights.items()})
            windows = (windows_of(learned.class_of[np.frombuffer(ids, "<u4")]) for ids in packed)
            inputs, targets = (np.concatenate(each) for each in zip(*((i.astype("i2"), t.astype("i2")) for i, t in windows), strict=True))
            learn(learned, inputs, targets, math.ceil(repeats * len(inputs) / BATCH), turn / ROUNDS, (turn + 1) / ROUNDS)
            found = np.concatenate([learned.weights[name].ravel() for name in sizes]).astype(float)
            yield pd.DataFrame({"place": np.arange(len(found)), "total": found * len(inputs), "n": len(inputs)})

        part = texts.where(F.pmod(F.xxhash64("subwords"), F.lit(ROUNDS)) == turn).repartition(tasks)
        found = (part.mapInPandas(improve, "place int, total double, n long").groupBy("place")
                 .agg((F.sum("total") / F.sum("n")).alias("weight")).toPandas().sort_values("place")["weight"].to_numpy("f4"))
        if len(found):
            ends = np.cumsum([math.prod(size) for size in sizes.values()])[:-1]
            averaged = {name: each.reshape(sizes[name]) for name, each in zip(sizes, np.split(found, ends), strict=True)}
            model = AttentionModel(model.class_of, model.share, model.weights | averaged)
    return model


def score_texts(docs: DataFrame, may_learn: Column, ranks_file: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): how likely its whole text is.

    Learns only from rows whose ``may_learn`` holds.  Returns doc_id, n_tokens
    (words and the end), n_known (those learned from), train_tokens, base_score
    (smoothed word frequencies) and score (attention model), both as log10
    probabilities; the model's subwords are those of the words.  NULL and empty texts consist of their end.  Other columns
    are ignored; repeated rows each get their row.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(may_learn, F.lit(False)).alias("learn"))
    learned = texts.where("learn").drop("learn")
    ranks = read_ranks(ranks_file)
    vocabulary = max(ranks.values()) + 1
    subwords = spark.sparkContext.broadcast(SubwordIds(ranks))
    found = saved(counted(learned, subwords, vocabulary), "counted")
    counts = saved(summed(found, "word"), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    scale = total + SMOOTHING * (distinct + 1)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    frequent = {row["word"].encode(): math.log10((row["n"] + SMOOTHING) / scale) for row in top}
    shared = spark.sparkContext.broadcast((frequent, fit_model(found, vocabulary)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, attention = shared.value
        for rows in batches:
            for first in range(0, len(rows), 100):
                part = rows.iloc[first:first + 100]
                found, ids = [], []
                for words in map(words_of, part["text"]):
                    ids.append(subwords.value.of(words))
                    logs = [log for log in map(known.get, words) if log is not None]
                    rare = Counter(word for word in words if word not in known) if len(logs) < len(words) else {}
                    found.append((len(words), len(logs), math.fsum(logs), [{"word": w.decode(), "n": n} for w, n in rare.items()]))
                scored = pd.DataFrame(found, columns=["n_tokens", "n_known", "frequent_logs", "rare"])
                yield scored.assign(doc_id=part["doc_id"].to_numpy(), score=attention.score(ids))

    scored = saved(texts.select("doc_id", "text").mapInPandas(score, f"doc_id long, {SCORES}")
                   .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("use")).select("row", "use.word", F.col("use.n").alias("uses"))
    logs = F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / scale)
    others = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("uses") * logs).alias("rare_logs"), F.sum(F.when(F.col("n") > 0, F.col("uses"))).alias("rare_known"))
    return scored.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0))).alias("base_score"), "score")
