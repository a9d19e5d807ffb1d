import random
import re

import numpy as np

from sparkbars.llm.decontamination import LEAST_COVERAGE, LEAST_RUN, contaminated, greedy_tiles
from sparkbars.llm.queries import benchmark_leaks
from tests.llm.corpus import base, each_scale, no_docs, odd_docs, table


def test_leaks_hold_every_verbatim_item(spark):
    items = table(spark, "sf0.01", "benchmark")
    docs = table(spark, "sf0.01", "documents")
    verbatim = {(d["doc_id"], i["item_id"]) for d in docs for i in items if i["text"] in (d["text"] or "")}
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(spark, base("sf0.01")).collect()}
    assert verbatim and verbatim <= found and len(found) <= 1.1 * len(verbatim)


def slow_tiles(doc, item):
    """Greedy string tiling by its definition: mark the longest free common run until none is left."""
    doc_free, item_free, lengths = [True] * len(doc), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and doc[d + n] == item[i + n] and doc_free[d + n] and item_free[i + n]:
                    n += 1
                best = max(best, (n, -i, -d))
        if best[0] < LEAST_RUN:
            return lengths
        n, i, d = best[0], -best[1], -best[2]
        item_free[i:i + n] = doc_free[d:d + n] = [False] * n
        lengths.append(n)


def test_tiles_follow_the_definition():
    rng = random.Random(4)
    for _ in range(60):
        item = [rng.randrange(3) for _ in range(rng.randrange(5, 40))]
        doc = item[10:] + [9] + item[:14] + [rng.randrange(3) for _ in range(20)]
        tiles = greedy_tiles(np.array(doc, np.uint64), np.array(item, np.uint64))
        assert [n for _, _, n in tiles] == slow_tiles(doc, item)
        assert all(doc[d:d + n] == item[i:i + n] for d, i, n in tiles)


def slow_coverage(text, item):
    """Share of an item's words in tiles, by the definition."""
    doc, item = ([word for word in re.sub(r"[!-/:-@\[-`{-~]", "", each.lower()).split()] for each in (text, item))
    return sum(slow_tiles(doc, item)) / len(item)


def test_pairs_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    items = [" ".join(rng.choices("abcdefgh", k=rng.randrange(5, 30))) for _ in range(12)]
    texts = []
    for _ in range(40):
        words = rng.choice(items).split()
        cut = rng.randrange(len(words))
        texts.append(" ".join([*words[cut:], "X,", *words[:cut], *rng.choices("abcdefgh", k=10)]))
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if slow_coverage(text, item) >= LEAST_COVERAGE}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert len(expected) > 20
    assert {(r["doc_id"], r["item_id"]) for r in contaminated(docs, bench).collect()} == expected


def test_long_texts_of_repeated_words(spark):
    docs = spark.createDataFrame([(0, "again " * 50_000), (1, "now and then " * 20_000)], "doc_id long, text string")
    bench = spark.createDataFrame([(5, "again " * 3000), (6, "then now and " * 1000)], "item_id long, text string")
    found = [(r["doc_id"], r["item_id"], r["tiled_words"], len(r["tiles"])) for r in contaminated(docs, bench).collect()]
    assert sorted(found) == [(0, 5, 3000, 1), (1, 6, 3000, 1)]


def test_reordered_passage_is_caught_and_others_are_not(spark):
    item = " ".join(f"q{i}" for i in range(40))
    words = item.split()
    texts = [item.upper(), " ".join(["a b", *words[20:], "and, then:", *words[:20], "c"]), " ".join(words[:20]), "q1 q2 " * 40, item + "!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item, 1), (8, "q1 q2", 1), (9, None, 1), (None, "", 1)], "item_id long, text string, doc_id int")
    found = {(r["doc_id"], r["item_id"]): len(r["tiles"]) for r in contaminated(docs, bench).collect()}
    assert found == {(0, 7): 1, (1, 7): 2, (4, 7): 1}
    assert contaminated(odd_docs(spark), bench).count() == 0 and contaminated(no_docs(spark), bench).count() == 0
    assert contaminated(docs, bench.limit(0)).count() == 0


@each_scale
def test_report_has_one_row_per_pair(spark, scale):
    found = benchmark_leaks(spark, base(scale)).collect()
    assert len({(r["doc_id"], r["item_id"]) for r in found}) == len(found)
