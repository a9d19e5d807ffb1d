from collections import Counter

import numpy as np
import pytest

from sparkbars.llm import repeated_passages
from sparkbars.llm.repeated_passages import LENGTH, SURE, WINDOW, chosen_positions, drop_repeated_passages
from tests.llm.corpus import each_scale, no_docs, odd_docs, table


def brute_force(texts):
    """Each text's removed spans and kept bytes, from a count of all strings."""
    texts = [(text or "").encode() for text in texts]
    strings = Counter(hash(data[i: i + LENGTH]) for data in texts for i in range(len(data) - LENGTH + 1))
    found = []
    for data in texts:
        change = np.zeros(len(data) + 1, dtype=int)
        for i in range(len(data) - LENGTH + 1):
            if strings[hash(data[i: i + LENGTH])] > 1:
                change[i] += 1
                change[i + LENGTH] -= 1
        gone = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        spans = list(zip(edges[::2], edges[1::2]))
        kept = b"".join(data[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(data)]))
        found.append((len(data), spans, kept))
    return found


def check(spark, docs):
    """Compare rows in any order; equal rows have equal results."""
    found = [(row["n_bytes"], [tuple(span) for span in row["removed"]], bytes(row["kept"]))
             for row in drop_repeated_passages(docs).collect()]
    assert sorted(found) == sorted(brute_force([row["text"] for row in docs.collect()]))


@each_scale
def test_corpus_against_brute_force(spark, scale):
    rows = [(doc["doc_id"], doc["text"]) for doc in table(spark, scale, "documents")]
    check(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(6))


def letters(seed, size):
    """Made-up text without repeats."""
    return "".join(map(chr, np.random.default_rng(seed).integers(97, 123, size)))


def test_planted_passages(spark):
    """Passages around the least length, overlapping, repeated inside one text, and with different surroundings."""
    shared, other = letters(0, 2000), letters(1, 900)
    texts = [letters(10 + n, 300) + shared[n: n + size] + letters(50 + n, 250)
             for n, size in enumerate([399, 400, 401, 402, 450, 600, 1999 - 6, 520, 700])]
    texts += [shared[:700] + other + shared[650:1500], other[:420] + other[200:], other, "é" * 150 + shared[:333] + "é" * 150]
    texts += [letters(90, 400), letters(90, 400), letters(91, 399), letters(91, 399), "ab" * 450, "z" * 401, "y" * 400]
    check(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5))


def test_odd_rows(spark):
    check(spark, odd_docs(spark))
    assert drop_repeated_passages(no_docs(spark)).count() == 0


@pytest.mark.parametrize("text", [letters(3, 5000), "ab" * 900, letters(4, 160) * 12])
def test_positions_do_not_depend_on_what_surrounds_or_on_steps(monkeypatch, text):
    """Each window of a text has one chosen position, and the same one wherever the text stands."""
    places, firsts = chosen_positions(text.encode())
    assert np.diff(places).max() <= WINDOW
    moved, moved_firsts = chosen_positions((letters(5, 77) + text).encode())
    assert set(zip((moved[1:] - 77).tolist(), (moved_firsts[1:] - 77).tolist())) >= set(zip(places[1:].tolist(), firsts[1:].tolist()))
    monkeypatch.setattr(repeated_passages, "_STEP", 100)
    again, again_firsts = chosen_positions(text.encode())
    assert (again.tolist(), again_firsts.tolist()) == (places.tolist(), firsts.tolist())


def test_every_string_holds_the_positions_that_ranks_cover():
    places, firsts = chosen_positions(letters(6, 60_000).encode())
    for place, start in zip(range(len(places) - SURE), firsts):
        assert places[place + SURE] + repeated_passages.GRAM <= start + LENGTH
