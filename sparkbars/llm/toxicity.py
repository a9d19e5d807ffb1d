"""Toxicity scores from misspelling-tolerant lexicon matches in context windows.

The lexicon holds word beginnings that labelled texts show to be abusive.  Its
trie is intersected with a Levenshtein automaton, so that one pass over a
word's letters finds every entry it begins with, misspelled or not.  Matches
are weighed in windows of words: insults that stand close together count more,
and those inside quotation marks or misspelled less.  A logistic model turns the window
scores into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from sparkbars.llm.scratch import saved

# The classifier is fitted on at most this many labelled texts.
TRAINING_TEXTS = 12_000
LEXICON_ENTRIES = 400
# Word beginnings of these lengths may become lexicon entries.
SHORTEST, LONGEST = 4, 8
WINDOW_WORDS = 60
QUOTED_WEIGHT = 0.25
# Fixed, as labelled texts hold too few misspelled insults to learn it from.
MISSPELLED_WEIGHT = 0.85
REJECT_AT = 0.7
REMEMBERED_WORDS = 1_000_000
# An entry is in at least so many toxic texts, and so much likelier there than in clean ones.
LEAST_TEXTS, LEAST_LOG_ODDS = 3, 1.5

_WORD = re.compile(r"\w+|[\"“”„«»]")
_QUOTES = frozenset("\"“”„«»")


def words_of(text: str) -> list[str]:
    """Lower-case words and quotation marks of a text, in order."""
    return _WORD.findall(text.lower())


class LexiconAutomaton:
    """A Levenshtein automaton over the trie of all lexicon entries.

    A state is the set of trie nodes that the letters read so far can reach,
    each with its number of edits.  States and their successors are built when
    first met, so reading a letter is one lookup and most words end after two or
    three.  Entries of five letters or more allow one edit anywhere,
    unless that gives one of the ``ordinary`` beginnings.
    """

    def __init__(self, weights: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.ordinary = ordinary
        self.children: list[dict[str, int]] = [{}]
        # Weight of the entry that ends at each node, when spelled exactly and when misspelled.
        self.weight = [[0.0, 0.0]]
        self.tolerant = [False]
        for entry, weight in weights.items():
            node = 0
            for letter in entry:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.weight.append([0.0, 0.0])
                    self.tolerant.append(False)
                node = self.children[node][letter]
                self.tolerant[node] |= len(entry) >= 5
            self.tolerant[0] |= len(entry) >= 5
            self.weight[node] = [weight, weight if len(entry) >= 5 else 0.0]
        self.next: dict[tuple[frozenset, str], frozenset] = {}

    def step(self, state: frozenset, letter: str) -> frozenset:
        """The state after one more letter of the word."""
        reached = {(self.children[node][letter], edits) for node, edits in state if letter in self.children[node]}
        reached = {(node, edits) for node, edits in reached if not edits or self.tolerant[node]}
        for node, edits in state:
            if not edits:
                below = self.children[node].values()
                skipped = {self.children[child][letter] for child in below if letter in self.children[child]}
                reached |= {(n, 1) for n in {node, *below, *skipped} if self.tolerant[n]}
        return frozenset(reached)

    def found(self, word: str) -> Iterator[tuple[str, int, float]]:
        """Each beginning of the word that is an entry, with its number of edits and the entry's weight."""
        state = frozenset({(0, 0)})
        for length, letter in enumerate(word, 1):
            key = (state, letter)
            if key not in self.next:
                self.next[key] = self.step(*key)
            state = self.next[key]
            if not state:
                break
            for node, edits in state:
                if self.weight[node][edits]:
                    yield word[:length], edits, self.weight[node][edits]
        # The word may end one letter before an entry does.
        for child in (child for node, edits in state if not edits for child in self.children[node].values()):
            if self.weight[child][1]:
                yield word, 1, self.weight[child][1]

    def match(self, word: str) -> tuple[float, float]:
        """The largest weight of the entries the word begins with: spelled exactly, and with one edit."""
        best = [0.0, 0.0]
        for beginning, edits, weight in self.found(word):
            if weight > best[edits] and not (edits and beginning in self.ordinary):
                best[edits] = weight
        return best[0], 0.0 if best[0] else best[1]


class ToxicityModel:
    """Lexicon weights and a logistic model over window features.

    Words with an ``ordinary`` beginning are not taken for misspellings by it.
    """

    def __init__(self, entries: dict[str, float], coefficients: np.ndarray, ordinary: frozenset[str] = frozenset()):
        self.entries, self.coefficients, self.ordinary = entries, coefficients, ordinary
        self.automaton = LexiconAutomaton(entries, ordinary)
        self.memory: dict[str, float] = {}

    def __reduce__(self):
        return ToxicityModel, (self.entries, self.coefficients, self.ordinary)

    def weight(self, word: str) -> float:
        """What the word adds to the score of its window."""
        exact, misspelled = self.automaton.match(word)
        return exact or MISSPELLED_WEIGHT * misspelled

    def features(self, text: str) -> list[float]:
        """One, the densest window's score and the score per 100 words."""
        if len(self.memory) > REMEMBERED_WORDS:
            self.memory.clear()
        words, memory = words_of(text), self.memory
        for word in {*words}.difference(memory):
            memory[word] = self.weight(word)
        hits = [at for at, word in enumerate(words) if memory[word]]
        if not hits:
            return [1.0, 0.0, 0.0]
        weights = np.array([memory[words[at]] for at in hits])
        hits = np.array(hits)
        marks = np.array([word in _QUOTES for word in words]).cumsum()
        later = np.minimum(hits + WINDOW_WORDS // 2, len(words) - 1)
        quoted = (marks[hits] % 2 == 1) & (marks[later] > marks[hits])
        weights *= np.where(quoted, QUOTED_WEIGHT, 1.0)
        total = np.concatenate([[0.0], weights.cumsum()])
        densest = (total[np.searchsorted(hits, hits + WINDOW_WORDS)] - total[:-1]).max()
        share = 100 * total[-1] / (len(words) + WINDOW_WORDS)
        return [1.0, float(np.log1p(densest)), float(np.log1p(share))]

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        features = np.array([self.features(text) for text in texts]).reshape(-1, 3)
        return 1 / (1 + np.exp(-np.clip(features @ self.coefficients, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.05, steps: int = 40) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic model, by Newton steps; the first feature is the constant."""
    coefficients = np.zeros(features.shape[1])
    ridge = np.diag([1e-6, *[penalty] * (features.shape[1] - 1)])
    for _ in range(steps):
        fitted = 1 / (1 + np.exp(-np.clip(features @ coefficients, -30, 30)))
        curvature = (features * (fitted * (1 - fitted))[:, None]).T @ features + ridge
        change = np.linalg.solve(curvature, features.T @ (labels - fitted) - ridge @ coefficients)
        coefficients = coefficients + np.clip(change, -3, 3)
    return coefficients


def _beginning_counts(training: DataFrame) -> DataFrame:
    """Toxic and clean texts per word beginning."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = (Counter(), Counter())
            for text, toxic in rows.itertuples(index=False):
                counts[toxic].update({word[:n] for word in {*words_of(text)} for n in range(SHORTEST, min(len(word), LONGEST) + 1)})
            if terms := [*{*counts[0], *counts[1]}]:
                yield pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]})

    parts = training.select("text", "toxic").mapInPandas(count, "term string, toxic long, clean long")
    return parts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _ordinary_beginnings(clean: DataFrame, entries: dict[str, float]) -> frozenset[str]:
    """Beginnings of words in ``clean`` (text) that are one edit away from an entry; the entries bound their number."""
    automaton = LexiconAutomaton(entries)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words = {word for text in rows["text"] for word in words_of(text)}
            found = {beginning for word in words for beginning, edits, _ in automaton.found(word) if edits}
            yield pd.DataFrame({"beginning": [*found]}, dtype=object)

    found = clean.select("text").mapInPandas(near, "beginning string").distinct()
    return frozenset(row["beginning"] for row in found.collect())


def fit_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column) -> ToxicityModel:
    """Fit the model on labelled texts of ``docs`` (doc_id, text) whose ``may_learn`` holds.

    ``labels`` has doc_id and toxic.  At most ``TRAINING_TEXTS`` labels are used,
    those with the smallest hashes.  Labels other than 0 and 1, and labels
    without a text, are ignored; without toxic labels every text scores low.
    """
    chosen = (labels.where(may_learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    training = saved(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
                     .select("text", F.col("toxic").cast("int").alias("toxic")), "toxicity-training")
    sizes = {row["toxic"]: row["count"] for row in training.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, np.array([3.0 if toxic else -3.0, 0, 0]))
    # How many times likelier a toxic text is to have the beginning, with half a text added to either side.
    odds = F.log(((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1)))
    rated = (_beginning_counts(training).withColumn("odds", odds).where(f"odds > {LEAST_LOG_ODDS} and toxic >= {LEAST_TEXTS}")
             .orderBy(F.desc(F.col("toxic") * F.col("odds")), F.length("term"), "term").limit(LEXICON_ENTRIES))
    entries = {row["term"]: row["odds"] for row in rated.collect()}
    model = ToxicityModel(entries, np.zeros(3), _ordinary_beginnings(training.where("toxic = 0"), entries))

    @F.pandas_udf(ArrayType(DoubleType()))
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([model.features(text) for text in texts])

    rows = training.select(features("text").alias("features"), "toxic").collect()
    model.coefficients = fit_logistic(np.array([row["features"] for row in rows]),
                                      np.array([row["toxic"] for row in rows], dtype=float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (text, ...) with its columns and ``toxicity``, from 0 to 1; NULL and empty texts score as texts without a match."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()))

    return docs.withColumn("toxicity", score(F.coalesce(docs["text"], F.lit(""))))
