import math
import re
from collections import Counter

from sparkbars.llm import lexical_search
from sparkbars.llm.lexical_search import search
from tests.llm.corpus import each_scale, no_docs, odd_docs, table

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(items, docs):
    """(item_id, rank, doc_id, score) by scoring every document for every item."""
    bags = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    bags = [(doc_id, bag, sum(bag.values())) for doc_id, bag in bags if bag]
    n_docs, total = len(bags), sum(n for _, _, n in bags)
    holding = Counter(term for _, bag, _ in bags for term in bag)
    found = []
    for item_id, text in items:
        asked = [(term, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))) for term in words(text)]
        scores = []
        for doc_id, bag, n in bags:
            m = 100 - 75 + 75 * n * n_docs // total
            score = sum(w * (10**9 * bag[term] // (1000 * bag[term] + 8 * m)) for term, w in asked if term in bag)
            scores.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        best = [row for row in sorted(scores, key=lambda row: row[:2]) if row[0] < 0][:10]
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(found, key=repr)


def rows(df):
    return sorted((tuple(row) for row in df.select("item_id", "rank", "doc_id", "score").collect()), key=repr)


@each_scale
def test_corpus_against_brute_force(spark, scale):
    docs, items = ([tuple(row.values())[:2] for row in table(spark, scale, name)] for name in ("documents", "benchmark"))
    found = search(spark.createDataFrame(items, "item_id long, text string"),
                   spark.createDataFrame(docs, "doc_id long, text string").repartition(7))
    assert rows(found) == brute_force(items, docs)


def test_odd_texts_ties_and_blocks(spark, monkeypatch):
    """More equal documents than a result holds, repeated terms, NULLs, and items in several blocks."""
    copies = [(100 - i, f"Same bag{'!' * (i % 3)}") for i in range(30)] + [(200 + i, "bag same") for i in range(30)]
    docs = odd_docs(spark).select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id long, text string"))
    items = [(1, "same bag bag"), (2, None), (3, ""), (4, "unheard"), (5, "One TWO é́"), (5, "one"), (None, "12 x \U0001F600")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(items, [tuple(row) for row in docs.collect()])
    assert rows(search(asked, docs)) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 3)
    assert rows(search(asked, docs.repartition(5))) == expected


def test_empty_tables(spark):
    none, one = no_docs(spark), spark.createDataFrame([(1, "one")], "doc_id long, text string")
    assert rows(search(one.withColumnRenamed("doc_id", "item_id"), none)) == []
    assert rows(search(none.withColumnRenamed("doc_id", "item_id"), one)) == []
